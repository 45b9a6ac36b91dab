"""Session configuration, task sizing, and intermediate tables that survive executor loss."""

import math
import pickle
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any, Self

import pyarrow as pa
from pyspark import Broadcast, cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, pmod, split
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_TASK_ROWS_SETTING = "spark.emberkit.maxTaskRows"
DEFAULT_MAX_TASK_ROWS = 1_000_000
_MAX_PARTITIONS = 100_000
_CANDIDATE_KEYS_PER_BUCKET = 32
_SCRATCH_PROPERTY = "emberkit.scratch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_SMALL_BROADCAST_BYTES = 256 * 1024

# Use RocksDB to keep growing streaming state on disk instead of on the executor heap.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if that adds a shuffle for the downstream operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site for every column makes plan construction several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **STREAM_DEFAULTS,
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults, overridden by ``settings``."""
    conf = {**SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("emberkit").config(map=conf).getOrCreate()


def max_task_rows(spark: SparkSession) -> int:
    """Return the limit on narrow rows a task may hold in memory; larger groups are split."""
    return int(spark.conf.get(MAX_TASK_ROWS_SETTING, str(DEFAULT_MAX_TASK_ROWS)))


def compute_num_partitions(
    spark: SparkSession, num_rows: int, min_task_rows: int = 100_000
) -> int:
    """Return the number of partitions to use for ``num_rows`` rows.

    Always uses enough to respect :func:`max_task_rows`, and one per core as long as each task
    still gets roughly ``min_task_rows`` rows or more.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_task_rows)
    )
    return max(1, parallelism, math.ceil(num_rows / max_task_rows(spark)))


def repartition_by_keys(
    frame: DataFrame, *keys: str, num_rows: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` across the whole cluster before a compute-intensive stage.

    AQE coalesces partitions by byte size alone, which would run such a stage on too few cores.
    If ``num_rows`` is given, :func:`compute_num_partitions` caps the partition count.
    """
    spark = frame.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(shuffle_partitions, spark.sparkContext.defaultParallelism)
    if num_rows is not None:
        num_partitions = min(num_partitions, compute_num_partitions(spark, num_rows))
    return frame.repartition(num_partitions, *keys)


def partition_by_index(frame: DataFrame, key: str, count: int) -> DataFrame:
    """Repartition using ``key``, an int column with values below ``count``, as the partition ID.

    Hash partitioning a few large groups would give some tasks several groups and others none.
    """
    return frame.repartitionById(min(count, _MAX_PARTITIONS), key)


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(frame: DataFrame) -> bool:
    """Whether the planner finds ``frame`` within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _broadcast_threshold(frame.sparkSession)
    return (
        int(str(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def new_shared_path(spark: SparkSession, prefix: str) -> str:
    """A path that does not exist yet, in the shared folder named by ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="emberkit-"))
        shared_dir = sc.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/emberkit/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate data, scoped to the enclosing :func:`scratch` block."""
    root = spark.sparkContext.getLocalProperty(_SCRATCH_PROPERTY)
    return (
        f"{root}/{prefix}-{uuid.uuid4().hex}"
        if root
        else new_shared_path(spark, prefix)
    )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Store the block's intermediate tables in a temporary directory that is deleted on exit.

    Write or collect results before exiting. Threads and streams started in the block inherit
    the directory.
    """
    sc = spark.sparkContext
    scratch_dir = new_shared_path(spark, "scratch")
    previous_dir = sc.getLocalProperty(_SCRATCH_PROPERTY)
    sc.setLocalProperty(_SCRATCH_PROPERTY, scratch_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_PROPERTY, previous_dir)
        fs, path = resolve_hadoop_path(spark, scratch_dir)
        fs.delete(path, True)


# Maps (session, config key) to (reference count, original value).
_active_conf_overrides: dict[tuple[SparkSession, str], tuple[int, str]] = {}
_conf_overrides_lock = threading.Lock()


@contextmanager
def using_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session setting, restoring it when the last thread using the override exits.

    Use only for settings that do not affect results.
    """
    with _conf_overrides_lock:
        ref_count, original = _active_conf_overrides.get((spark, key)) or (
            0,
            spark.conf.get(key),
        )
        spark.conf.set(key, value)
        _active_conf_overrides[spark, key] = ref_count + 1, original
    try:
        yield
    finally:
        with _conf_overrides_lock:
            ref_count, original = _active_conf_overrides.pop((spark, key))
            if ref_count > 1:
                _active_conf_overrides[spark, key] = ref_count - 1, original
            else:
                spark.conf.set(key, original)


def enable_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Delete shuffle files after each query in the block, for loops that materialize each step.

    Otherwise the files remain until garbage collection runs on the driver.
    """
    return using_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextmanager
def cached(frame: DataFrame) -> Iterator[None]:
    """Cache ``frame`` for the queries in the block and unpersist it on exit.

    Also deletes its upstream shuffle files, which :func:`enable_shuffle_cleanup` does not cover.
    """
    frame.persist()
    try:
        yield
        rdd = frame.rdd
        # Resolve the lineage first, as Spark only cleans up dependencies it has already resolved.
        rdd.getNumPartitions()
    finally:
        frame.unpersist()
    rdd.cleanShuffleDependencies(blocking=True)


def limit_broadcast_size(spark: SparkSession) -> AbstractContextManager:
    """Restrict automatic broadcast joins in the block to very small tables.

    The planner uses a table's compressed size. A million vertex IDs fit under the default
    threshold but need many times that much driver memory, and each join adds another copy.
    """
    threshold = min(_broadcast_threshold(spark), _SMALL_BROADCAST_BYTES)
    return using_setting(spark, _BROADCAST_THRESHOLD_CONF, str(threshold))


class MaterializedTable:
    """An intermediate result materialized as Parquet in the shared directory.

    Materializing truncates the lineage, protects against executor loss, and gives the planner the
    actual size, so it only broadcasts the table if it is small. ``rows`` and the aggregates in
    ``metrics`` are observed during the write and need no extra pass.
    """

    def __init__(
        self, frame: DataFrame, partition_by: Sequence[str] = (), **metrics: Column
    ):
        spark = frame.sparkSession
        self._path = new_scratch_path(spark, "table")
        observation = Observation()
        metric_cols = [metric.alias(name) for name, metric in metrics.items()]
        observed_df = frame.observe(
            observation, F.count("*").alias("rows"), *metric_cols
        )
        self.frame: DataFrame = self._write(observed_df, partition_by)
        self.metrics: dict[str, Any] = observation.get
        self.rows: int = self.metrics["rows"]

    def _write(self, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
        frame.write.partitionBy(*keys).parquet(self._path)
        return frame.sparkSession.read.schema(frame.schema).parquet(self._path)

    def discard(self) -> None:
        """Delete the table's files; iterative jobs call this once a result is superseded."""
        fs, path = resolve_hadoop_path(self.frame.sparkSession, self._path)
        fs.delete(path, True)


class Bucketed(MaterializedTable):
    """A materialized table bucketed by ``key`` and read back as ``buckets`` partitions.

    Joins and aggregations on that key never reshuffle this table, only the other side of a join.
    Each task writes one file per bucket it has rows for, so repartition narrow rows by key first.
    """

    def __init__(self, frame: DataFrame, key: str, buckets: int, **metrics: Column):
        self._key, self._buckets = key, self.limited(buckets)
        super().__init__(frame, [key], **metrics)

    @staticmethod
    def limited(buckets: int) -> int:
        """Clamp the bucket count to the range that Spark can store and use."""
        return min(max(2, buckets), _MAX_PARTITIONS)

    @classmethod
    def shuffled(
        cls, frame: DataFrame, key: str, buckets: int, **metrics: Column
    ) -> Self:
        """Repartition ``frame`` by ``key`` and materialize it with one file per bucket."""
        return cls(
            frame.repartition(cls.limited(buckets), key), key, buckets, **metrics
        )

    def aligned(self, other: DataFrame) -> DataFrame:
        """Co-partition ``other`` with this table so that a join does not shuffle both sides."""
        return other.repartition(self._buckets, self._key)

    def _write(self, frame: DataFrame, keys: Sequence[str]) -> DataFrame:
        # Bucketing requires a catalog table. The DataFrame retains the bucket spec, so the table
        # can be dropped immediately; it is external, so its files remain.
        spark = frame.sparkSession
        name = f"emberkit_{uuid.uuid4().hex}"
        frame.write.bucketBy(self._buckets, *keys).saveAsTable(
            name, "parquet", path=self._path
        )
        try:
            return spark.table(name)
        finally:
            spark.sql(f"DROP TABLE {name}")


class BucketKeyMap:
    """Maps each index below ``count`` to a key that hashes to a distinct one of ``count`` buckets.

    This is the equivalent of :func:`partition_by_index` for a :class:`Bucketed` table with a few
    large groups. Groups share a bucket only when ``count`` exceeds Spark's bucket limit.
    """

    def __init__(self, spark: SparkSession, count: int):
        buckets = Bucketed.limited(count)
        candidates = spark.range(_CANDIDATE_KEYS_PER_BUCKET * buckets, numPartitions=1)
        rows = (
            candidates.groupBy(pmod(F.hash("id"), lit(buckets)))
            .agg(F.min("id"))
            .collect()
        )
        self.keys: list[int] = sorted(key for _, key in rows)[:count]
        self.keys += range(len(self.keys) - count, 0)

    def of(self, index: Column) -> Column:
        """Return the bucket key for ``index``."""
        keys = split(lit(",".join(map(str, self.keys))), ",").cast("array<bigint>")
        return get(keys, index.cast("int"))


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to intermediate storage and return a DataFrame that reads it back."""
    return MaterializedTable(frame).frame


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows (e.g. model parameters) without a Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


class _PickledByValue:
    """A wrapper that unpickles as ``value``, even on workers without its classes installed."""

    def __init__(self, value: Any):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an emberkit object. Each worker shares one copy across all of its tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps in a thread pool and return their results in submission order."""
    with ThreadPoolExecutor(max(1, len(steps))) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
