"""Exact deduplication against a persistent digest index, using only DataFrame operations.

The index consists of a few *sorted runs*: Parquet tables bucketed and sorted by digest, with one
file per bucket. Each new batch is reduced to one row per digest and sort-merge anti-joined with the
runs, and the remaining rows are appended as a new run. The joins neither shuffle nor sort the
index, and text is never shuffled. Runs that span the same number of batches are compacted, so the
number of runs grows logarithmically.
"""

import uuid
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnull,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
    when,
)

from emberkit.functions.numbers import bucket
from emberkit.llm.documents import (
    WHITESPACE_PATTERN,
    ROW_KEY,
    id_sort_fields,
    select_keyed_texts,
)
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, resolve_hadoop_path, materialize

# Without this setting, Spark re-sorts a bucket even when it is known to be a single sorted file.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
_MERGE_FAN_IN = 4
_COMPLETE = "_COMPLETE"


class _SortedRun(NamedTuple):
    """A directory containing the index entries for batches ``first`` through ``last``."""

    first: int
    last: int
    path: str


def _rank(doc: Column) -> Column:
    """Return the sort key for choosing a canonical document: longest, then smallest id, nulls last."""
    fields = -doc["length"], isnull(doc["keep_id"]), doc["keep_id"]
    return struct(*[field.alias(f"by{i}") for i, field in enumerate(fields)])


def _canonical_doc_struct() -> Column:
    return struct("keep_id", "length")


class DigestIndex:
    """A persistent mapping from the digest of each text seen so far to its canonical document id.

    The index at ``index_dir`` is created if missing and reopened otherwise. ``buckets`` (by default
    the number of shuffle partitions) applies only on creation, so choose it for the index's eventual
    size. Only one writer may use an index at a time. A run becomes visible only once it is
    complete, so a failed job leaves the index as of its last committed batch.
    """

    def __init__(self, spark: SparkSession, index_dir: str, buckets: int | None = None):
        self._files, path = resolve_hadoop_path(spark, str(index_dir))
        self._spark, self._folder = spark, self._files.makeQualified(path).toString()
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        layout = spark.range(1, numPartitions=1).select(lit(buckets).alias("buckets"))
        layout.write.mode("ignore").parquet(f"{self._folder}/layout")
        saved_layout = spark.read.schema(layout.schema).parquet(
            f"{self._folder}/layout"
        )
        self.buckets: int = saved_layout.first()[0]
        self._files.mkdirs(self._located(f"{self._folder}/runs"))
        self._runs = {run: self._read(run) for run in self._live_runs()}
        self._trusted_before = spark.conf.get(_BUCKET_ORDERING_CONF)
        spark.conf.set(_BUCKET_ORDERING_CONF, True)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        """Restore the session's bucket ordering setting. The index files are left in place."""
        self._spark.conf.set(_BUCKET_ORDERING_CONF, self._trusted_before)

    def _located(self, path: str):
        return resolve_hadoop_path(self._spark, path)[1]

    def _run_folders(self) -> list[str]:
        statuses = self._files.listStatus(self._located(f"{self._folder}/runs"))
        return sorted(
            f"{self._folder}/runs/{status.getPath().getName()}" for status in statuses
        )

    def _live_runs(self) -> list[_SortedRun]:
        """Return the complete runs not superseded by another run, oldest first."""
        # If the index was created as a single table, treat that table as its oldest run.
        legacy_path = f"{self._folder}/digests"
        complete_runs = (
            [_SortedRun(0, 0, legacy_path)]
            if self._files.exists(self._located(legacy_path))
            else []
        )
        for path in self._run_folders():
            if self._files.exists(self._located(f"{path}/{_COMPLETE}")):
                first, last, _ = path.rpartition("/")[2].split("-")
                complete_runs.append(_SortedRun(int(first), int(last), path))
        live_runs = []
        for run in sorted(complete_runs, key=lambda run: (run.first, -run.last)):
            if not live_runs or run.first > live_runs[-1].last:
                live_runs.append(run)
        return live_runs

    def _read(self, run: _SortedRun) -> DataFrame:
        """Read a run as a bucketed table.

        Bucketing can only be declared through the catalog, so the table is registered briefly. The
        DataFrame remains valid after the table is dropped.
        """
        table_name = f"emberkit_{uuid.uuid4().hex}"
        location = run.path.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"CREATE TABLE {table_name} (digest binary, keep_id bigint, length int) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{location}'"
        )
        try:
            return self._spark.table(table_name)
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")

    def _write(self, entries: DataFrame, first: int, last: int) -> int:
        """Write ``entries``, already partitioned like the index, as a run; return the row count."""
        run_id = uuid.uuid4().hex
        observation = Observation()
        run = _SortedRun(
            first, last, f"{self._folder}/runs/{first:08}-{last:08}-{run_id}"
        )
        writer = entries.observe(observation, count("*").alias("rows")).write
        writer = writer.bucketBy(self.buckets, "digest").sortBy("digest")
        writer.saveAsTable(f"emberkit_{run_id}", "parquet", path=run.path)
        self._spark.sql(f"DROP TABLE emberkit_{run_id}")
        if row_count := observation.get["rows"]:
            self._files.create(self._located(f"{run.path}/{_COMPLETE}")).close()
            self._runs[run] = self._read(run)
        return row_count

    def _newest(self, runs: list[_SortedRun]) -> DataFrame:
        run_dfs = (self._runs[run].withColumn("batch", lit(run.last)) for run in runs)
        entries = reduce(DataFrame.union, run_dfs).repartition(self.buckets, "digest")
        latest = entries.groupBy("digest").agg(
            max_by(_canonical_doc_struct(), "batch").alias("holder")
        )
        return latest.select("digest", "holder.*")

    def _merge_equal_runs(self) -> None:
        while len(runs := list(self._runs)[-_MERGE_FAN_IN:]) == _MERGE_FAN_IN:
            if len({run.last - run.first for run in runs}) > 1:
                return
            self._write(self._newest(runs), runs[0].first, runs[-1].last)
            for run in runs:
                del self._runs[run]

    def _sides(self) -> list[DataFrame]:
        """Return each run as ``(indexed, held)`` with a sort-merge join hint, oldest first."""
        columns = col("digest").alias("indexed"), _canonical_doc_struct().alias("held")
        return [run.select(*columns).hint("merge") for run in self._runs.values()]

    def entries(self) -> DataFrame:
        """Return ``(digest, keep_id, length)`` per canonical document, with length in code points."""
        if not self._runs:
            return self._spark.createDataFrame(
                [], "digest binary, keep_id bigint, length int"
            )
        return self._newest(list(self._runs))

    def obsolete(self) -> list[str]:
        """List the directories of compacted, empty and incomplete runs, which the owner may delete."""
        live_paths = {run.path for run in self._runs}
        return [path for path in self._run_folders() if path not in live_paths]

    def unseen(self, digests: DataFrame, or_better: bool = False) -> DataFrame:
        """Return the rows of ``digests`` that are not in the index, partitioned like the index.

        With ``or_better``, also return rows whose ``length`` and ``keep_id`` outrank those of the
        current canonical document.
        """
        join_condition = col("digest") == col("indexed")
        if or_better:
            join_condition &= _rank(col("held")) <= _rank(_canonical_doc_struct())
        partitioned = digests.repartition(self.buckets, "digest")
        return reduce(
            lambda acc, run: acc.join(run, join_condition, "anti"),
            self._sides(),
            partitioned,
        )

    def append(self, entries: DataFrame, or_better: bool = False) -> int:
        """Append the :meth:`unseen` ``entries`` and return their count. Digests must be unique."""
        batch_id = max((run.last for run in self._runs), default=-1) + 1
        new_entries = self.unseen(
            entries.select("digest", "keep_id", "length"), or_better
        )
        added_count = self._write(new_entries, batch_id, batch_id)
        self._merge_equal_runs()
        return added_count

    def _with_holders(self, digests: DataFrame) -> DataFrame:
        result = digests.repartition(self.buckets, "digest")
        result = result.withColumn("keep_id", lit(None).cast("bigint"))
        for run in self._sides():
            latest_id = when(isnull("indexed"), col("keep_id")).otherwise(
                col("held.keep_id")
            )
            joined = result.join(run, col("digest") == col("indexed"), "left")
            result = joined.select(*digests.columns, latest_id.alias("keep_id"))
        return result

    def _ingest(self, docs: DataFrame, num_batches: int, or_better: bool) -> DataFrame:
        doc_digests = materialize(
            select_keyed_texts(docs).select(
                *ROW_KEY,
                unhex(sha2(regexp_replace("text", WHITESPACE_PATTERN, ""), 256)).alias(
                    "digest"
                ),
                (-length("text")).alias("shortness"),
                monotonically_increasing_id().alias("row"),
            )
        )
        best_row = F.min(struct("shortness", *id_sort_fields(), "row")).alias("best")
        by_batch = doc_digests.groupBy(
            "digest", bucket(num_batches, "doc_id").alias("batch")
        )
        groups = MaterializedTable(by_batch.agg(best_row, count("*").alias("copies")))
        candidates = groups.frame.withColumns(
            {"keep_id": col("best.doc_id"), "length": -col("best.shortness")}
        )
        for batch in range(num_batches):
            self.append(candidates.filter(col("batch") == batch), or_better)

        is_canonical = col("best.doc_id").eqNullSafe(col("keep_id"))
        decisions = (
            self._with_holders(groups.frame)
            .groupBy("digest")
            .agg(
                F.max("keep_id").alias("keep_id"),
                F.sum("copies").alias("group_size"),
                F.min(when(is_canonical, col("best")))["row"].alias("kept_row"),
            )
        )
        canonical_docs = MaterializedTable(decisions, largest=F.max("group_size"))
        groups.discard()
        is_kept = col("row").eqNullSafe(col("kept_row")).alias("kept")
        joined = lookup_join(
            doc_digests,
            canonical_docs.frame,
            "digest",
            at_most=canonical_docs.metrics["largest"],
        )
        return joined.select(*ROW_KEY, "keep_id", "group_size", is_kept, "digest")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch and return ``(doc_id, text_key, keep_id, group_size, kept, digest)``.

        Texts are duplicates if they match after removing ASCII whitespace; ``digest`` is the SHA-256
        of the full normalized text. An already indexed text keeps its canonical document. Otherwise
        the row with the most code points is kept, with ties broken by smallest id, nulls last.
        ``group_size`` counts the rows in this batch with the same digest.

        Null, empty and blank texts are treated as equal. Only one of several identical rows is
        kept. Other columns are ignored, and an empty batch is a no-op. The operation is idempotent:
        retrying a batch, for example after a failure, returns the same result and adds no entries.
        """
        return self._ingest(docs, 1, or_better=False)

    def backfill(self, docs: DataFrame, num_batches: int) -> DataFrame:
        """Index a whole corpus like :meth:`add`, committing it in ``num_batches`` batches by id.

        Unlike in :meth:`add`, a row that outranks the canonical document replaces it. The best copy
        is therefore kept regardless of batching, and a rerun appends only the missing entries.
        ``group_size`` counts rows across all batches.
        """
        if num_batches < 1:
            raise ValueError("a corpus needs at least one batch")
        return self._ingest(docs, num_batches, or_better=True)
