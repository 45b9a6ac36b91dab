"""Streaming jobs that update tables incrementally, reusing the batch jobs' aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from emberkit.operators.graph.degrees import degrees
from emberkit.operators.graph.edges import simple_edges
from emberkit.operators.recommend.movies import latest_ratings
from emberkit.operators.recommend.plays import PAIR, canonical_plays, pair_totals
from emberkit.streaming.jobs import StreamJob, UpsertJob
from emberkit.streaming.sinks import UpsertSink


class PlayTotals(StreamJob):
    """Sums plays per user and canonical artist from a stream of submissions.

    Each micro-batch is aggregated as a static DataFrame, so the alias join can split skewed artist
    keys. The result is added to the stored totals, which are the only state.
    """

    def __init__(self, aliases: DataFrame, folder: str):
        super().__init__(aliases.sparkSession, folder)
        self._aliases = aliases
        schema = "user_id bigint, artist_id bigint, entries bigint, total_plays bigint"
        self.table = UpsertSink(
            self.spark, f"{folder}/table", schema, PAIR, additive=True
        )

    def _add(self, plays: DataFrame, batch_id: int) -> None:
        self.table.upsert(pair_totals(canonical_plays(plays, self._aliases)), batch_id)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(stream, self._add, "append")]

    def result(self) -> DataFrame:
        return self.table.read()


class LatestRatings(UpsertJob):
    """Keeps the latest valid rating per user and movie, by line number, not arrival order."""

    SCHEMA = "split string, user_id bigint, movie_id bigint, line_no bigint, stars int, versions bigint"
    KEYS = ("split", "user_id", "movie_id")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return latest_ratings(stream)


class VertexDegrees(UpsertJob):
    """Counts distinct neighbours per vertex from a stream of edges.

    Duplicates can arrive at any time, so the state store retains every edge. State is keyed by
    edge rather than vertex, which distributes high-degree vertices across all partitions.
    """

    SCHEMA = "network string, vertex bigint, degree bigint"
    KEYS = ("network", "vertex")

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return degrees(simple_edges(stream))
