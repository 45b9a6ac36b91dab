"""Idempotent Parquet sinks for exactly-once writes from ``foreachBatch``.

Spark replays a micro-batch that fails before it is committed. A fully written batch is skipped
on replay. A partially written batch is rewritten to a new path, and readers ignore the partial
output. No files are overwritten or deleted, so these sinks are safe to use on object stores.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, max_by
from pyspark.sql.types import StructType

from emberkit.runtime import create_local_df
from emberkit.sources.parts import list_completed_parts, new_attempt_path


class AppendSink:
    """An append-only table that tags each micro-batch's rows with ``batch_id``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.columns = StructType.fromDDL(schema).names
        self._spark = spark
        self._folder = folder
        self._schema = f"{schema}, batch_id bigint"

    def path(self, batch_id: int) -> str | None:
        """Return the batch's path if it is fully written, else None. Lists only this batch."""
        return list_completed_parts(self._spark, self._folder, batch_id).get(batch_id)

    def last_id(self) -> int:
        """Return the latest completed batch ID, or -1 if there is none. Lists all batches."""
        return max(list_completed_parts(self._spark, self._folder), default=-1)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` as batch ``batch_id``, unless that batch has already been written."""
        if self.path(batch_id):
            # A stateful query commits its state only when the batch is fully consumed.
            df.write.format("noop").mode("append").save()
        else:
            batch_df = df.select(
                *self.columns, lit(batch_id).cast("bigint").alias("batch_id")
            )
            batch_df.write.parquet(new_attempt_path(self._folder, batch_id))

    def read(self) -> DataFrame:
        """Read all completed batches."""
        return self._scan(list_completed_parts(self._spark, self._folder).values())

    def batch(self, *batch_ids: int) -> DataFrame:
        """Read the given batches, skipping any that are missing or incomplete."""
        return self._scan(filter(None, map(self.path, batch_ids)))

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        if paths := list(paths):
            return self._spark.read.schema(self._schema).parquet(*paths)
        return create_local_df(self._spark, [], self._schema)


class UpsertSink:
    """A merge-on-read table that keeps the latest row for each key.

    Each batch writes only its changes, so write cost does not grow with table size. Reads merge
    the latest snapshot with subsequent changes. A new snapshot is written every
    ``snapshot_interval`` batches, after which older folders are no longer read. If ``additive``
    is set, values are summed per key instead of replaced.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        snapshot_interval: int = 50,
        additive: bool = False,
    ):
        self._changes = AppendSink(spark, f"{folder}/changes", schema)
        self._snapshots = AppendSink(spark, f"{folder}/snapshots", schema)
        self._keys = list(keys)
        self._snapshot_every = snapshot_interval
        self._additive = additive

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must have at most one row per key. Idempotent on batch replay."""
        self._changes.append(df, batch_id)
        if (batch_id + 1) % self._snapshot_every == 0:
            self._snapshots.append(self._as_of(batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._as_of(self._changes.last_id())

    def _as_of(self, batch_id: int) -> DataFrame:
        due_ids = range(
            batch_id - (batch_id + 1) % self._snapshot_every, -1, -self._snapshot_every
        )
        snapshot_id = next(filter(self._snapshots.path, due_ids), -1)
        changes = self._changes.batch(*range(snapshot_id + 1, batch_id + 1))
        agg_exprs = [
            (F.sum(name) if self._additive else max_by(name, "batch_id")).alias(name)
            for name in self._changes.columns
            if name not in self._keys
        ]
        versions = self._snapshots.batch(snapshot_id).union(changes)
        return (
            versions.groupBy(*self._keys).agg(*agg_exprs).select(*self._changes.columns)
        )
