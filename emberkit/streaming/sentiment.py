"""Streaming sentiment analysis: word counts (overall, by time and by author) and post labeling."""

import logging
from collections import defaultdict

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamWriter

from emberkit.functions.numbers import int_divide
from emberkit.functions.text import has_token, tokens
from emberkit.functions.times import epoch_seconds, floor_seconds, from_epoch_seconds
from emberkit.operators.learning.bayes import BernoulliBayes, bayes_predictions
from emberkit.operators.ordering import with_running_totals
from emberkit.operators.text.features import encode_words
from emberkit.operators.text.lexicon import (
    SENTIMENTS,
    classify_tokens,
    sentiment_counts,
)
from emberkit.runtime import MaterializedTable
from emberkit.sources.tables import SCHEMAS
from emberkit.streaming.jobs import StreamJob, UpsertJob
from emberkit.streaming.sinks import AppendSink, UpsertSink

log = logging.getLogger("emberkit")

INTERVAL_SECONDS = 10
# Maximum clock skew between a post's event time and arrival time for it to count as on time.
CLOCK_TOLERANCE_SECONDS = 600


class SentimentTotals(StreamJob):
    """Maintains running totals of positive and negative words across all delivered messages.

    Each batch appends one row to ``history`` with its own counts and the updated totals.
    These totals are the only state carried to the next batch.
    """

    def __init__(self, lexicon: DataFrame, folder: str):
        super().__init__(lexicon.sparkSession, folder)
        self._lexicon = lexicon
        schema = "positive bigint, negative bigint, positive_total bigint, negative_total bigint"
        self.history = AppendSink(self.spark, f"{folder}/history", schema)

    def _count(self, messages: DataFrame, batch_id: int) -> None:
        prev_row = self.history.batch(batch_id - 1).first()
        totals = {
            f"{name}_total": col(name) + (prev_row[f"{name}_total"] if prev_row else 0)
            for name in SENTIMENTS
        }
        counts = classify_tokens(messages, self._lexicon).agg(*sentiment_counts())
        self.history.append(counts.withColumns(totals), batch_id)
        if log.isEnabledFor(logging.INFO):
            log.info("%s", self.history.batch(batch_id).first().asDict())

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(stream.select("body"), self._count, "append")]

    def result(self) -> DataFrame:
        totals = [zeroifnull(F.max(f"{name}_total")).alias(name) for name in SENTIMENTS]
        latest_batch = self.history.batch(self.history.last_id())
        return latest_batch.agg(*totals).unpivot(
            [], list(SENTIMENTS), "sentiment", "words"
        )


class BatchHistory(StreamJob):
    """Builds a gap-filled series of arrival-time intervals with word counts and running totals.

    An interval is appended to ``history`` once a post arrives in a later one, along with any empty
    intervals in between. The latest interval stays open and is the only state. Out-of-order posts
    are counted in the open interval.
    """

    _COUNTS = ("messages", *SENTIMENTS)

    def __init__(self, lexicon: DataFrame, folder: str):
        super().__init__(lexicon.sparkSession, folder)
        self._lexicon = lexicon
        schema = (
            "batch_no bigint, batch_start timestamp_ntz, messages bigint, positive bigint, "
            "negative bigint, positive_total bigint, negative_total bigint"
        )
        self.history = AppendSink(self.spark, f"{folder}/history", schema)
        self._open = AppendSink(
            self.spark, f"{folder}/open", f"{schema}, second bigint"
        )

    def _arrivals(self, posts: DataFrame, prev_row: Row | None) -> MaterializedTable:
        """Aggregate counts per non-empty interval, keyed by its start time in ``second``."""
        start = floor_seconds("received_at", INTERVAL_SECONDS).cast("bigint")
        binned = posts.withColumn(
            "second", greatest(start, lit(prev_row and prev_row.second))
        )
        classified = classify_tokens(binned, self._lexicon, ["second"])
        counts = (
            classified.groupBy("second")
            .agg(*sentiment_counts())
            .toDF("second", *self._COUNTS)
        )
        return MaterializedTable(counts, first=F.min("second"), last=F.max("second"))

    def _count(self, posts: DataFrame, batch_id: int) -> None:
        open_interval = self._open.batch(batch_id - 1)
        arrivals = self._arrivals(posts, prev_row := open_interval.first())
        if not arrivals.rows:
            self._open.append(open_interval, batch_id)
            return
        state = defaultdict(int, prev_row.asDict() if prev_row else {})
        first = state.get("second", arrivals.metrics["first"])
        last = arrivals.metrics["last"]
        intervals = self.spark.range(first, last + 1, INTERVAL_SECONDS).toDF("second")
        interval_index = int_divide(col("second") - first, INTERVAL_SECONDS)
        counts = {
            name: zeroifnull(name) + when(interval_index == 0, state[name]).otherwise(0)
            for name in self._COUNTS
        }
        series = intervals.join(arrivals.frame, "second", "left").withColumns(counts)
        totals = {f"{name}_total": name for name in SENTIMENTS}
        series = with_running_totals(series, ["second"], **totals).withColumns(
            {
                "batch_no": interval_index + state["batch_no"],
                "batch_start": from_epoch_seconds(col("second")),
                **{t: col(t) + (state[t] - state[name]) for t, name in totals.items()},
            }
        )
        self.history.append(series.filter(col("second") < last), batch_id)
        self._open.append(series.filter(col("second") == last), batch_id)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(
                stream.select("received_at", "body"), self._count, "append"
            )
        ]

    def result(self) -> DataFrame:
        dfs = self.history.read(), self._open.batch(self._open.last_id())
        return (
            dfs[0]
            .select(self.history.columns)
            .union(dfs[1].select(self.history.columns))
        )


class _WordCountJob(UpsertJob):
    """Base class for jobs that upsert positive and negative word counts from posts."""

    def __init__(self, lexicon: DataFrame, folder: str):
        super().__init__(lexicon.sparkSession, folder)
        self._lexicon = lexicon


class SentimentHistory(_WordCountJob):
    """Counts words per arrival-time interval, with running totals and no deduplication."""

    SCHEMA = "interval_start timestamp_ntz, positive bigint, negative bigint"
    KEYS = ("interval_start",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        start = from_epoch_seconds(floor_seconds("received_at", INTERVAL_SECONDS))
        classified = classify_tokens(
            stream.withColumn("interval_start", start), self._lexicon, self.KEYS
        )
        return classified.groupBy(*self.KEYS).agg(*sentiment_counts())

    def result(self) -> DataFrame:
        return with_running_totals(
            self.table.read(),
            self.KEYS,
            positive_total="positive",
            negative_total="negative",
        )


class AuthorSentiment(_WordCountJob):
    """Counts words per author. Duplicates can arrive at any time, so all post IDs stay in state."""

    SCHEMA = (
        "author_id bigint, posts bigint, positive bigint, negative bigint, "
        "last_received timestamp_ntz"
    )
    KEYS = ("author_id",)

    def aggregate(self, stream: DataFrame) -> DataFrame:
        posts = stream.dropna(subset="author_id").dropDuplicates(["post_id"])
        classified = classify_tokens(posts, self._lexicon, ["author_id", "received_at"])
        last_received = F.max("received_at").alias("last_received")
        return classified.groupBy("author_id").agg(*sentiment_counts(), last_received)


class SentimentWindows(_WordCountJob):
    """Counts words per event-time window. Assumes the stream is ordered by arrival time.

    Posts whose event time is null or outside the clock skew tolerance are quarantined in
    ``set_aside``. The rest can be out of order by at most twice the tolerance, so a watermark
    covering that delay bounds the state without dropping any posts.
    """

    SCHEMA = (
        "window_start timestamp_ntz, posts bigint, positive bigint, negative bigint"
    )
    KEYS = ("window_start",)

    def __init__(self, lexicon: DataFrame, folder: str):
        super().__init__(lexicon, folder)
        self.set_aside = UpsertSink(
            self.spark, f"{folder}/set_aside", SCHEMAS["posts"], ["post_id"]
        )
        clock_skew = F.abs(epoch_seconds("posted_at") - epoch_seconds("received_at"))
        self._on_time = coalesce(clock_skew <= CLOCK_TOLERANCE_SECONDS, lit(False))

    def aggregate(self, stream: DataFrame) -> DataFrame:
        # Watermarks require a timestamp with time zone, so use that type for the window start.
        start = timestamp_seconds(floor_seconds("posted_at", INTERVAL_SECONDS))
        watermark_delay = 2 * (CLOCK_TOLERANCE_SECONDS + INTERVAL_SECONDS)
        posts = (
            stream.filter(self._on_time)
            .select("post_id", "body", start.alias("start"))
            .withWatermark("start", f"{watermark_delay} seconds")
            .dropDuplicates(["post_id", "start"])
        )
        counts = (
            classify_tokens(posts, self._lexicon, ["start"])
            .groupBy("start")
            .agg(*sentiment_counts())
        )
        return counts.withColumn(
            "window_start", from_epoch_seconds(unix_seconds("start"))
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        quarantine_writer = self._each_batch(
            stream.filter(~self._on_time), self.set_aside.upsert, "append", "late"
        )
        return [*super().writers(stream), quarantine_writer]


class PostLabelingJob(StreamJob):
    """Labels each post exactly once with a fitted model, even with duplicate or late delivery."""

    def __init__(self, model: BernoulliBayes | None, features: DataFrame, folder: str):
        super().__init__(features.sparkSession, folder)
        self._model, self._features = model, features
        schema = "post_id bigint, pos_score double, neg_score double, predicted string"
        self._labels = AppendSink(self.spark, f"{folder}/labels", schema)

    def _label(self, posts: DataFrame, batch_id: int) -> None:
        encoded = encode_words(
            posts.select("post_id", tokens("body").alias("words")), self._features
        )
        self._labels.append(
            bayes_predictions(encoded, self._model, "post_id"), batch_id
        )

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        unique_posts = (
            stream.select("post_id", "body")
            .filter(has_token("body"))
            .dropDuplicates(["post_id"])
        )
        return (
            [self._each_batch(unique_posts, self._label, "append")]
            if self._model
            else []
        )

    def result(self) -> DataFrame:
        return self._labels.read().drop("batch_id")
