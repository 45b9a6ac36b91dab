"""Streaming sources: a directory of files, a Kafka topic, or a replay of a stored table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from emberkit.functions.numbers import bucket
from emberkit.runtime import STREAM_DEFAULTS, compute_num_partitions
from emberkit.sources.parts import list_completed_parts, new_attempt_path
from emberkit.streaming.jobs import StreamJob

_MIN_ROWS_PER_TASK = 20_000


def read_text_stream(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream the lines of text files arriving in ``input_dir`` as a ``body`` column."""
    return spark.readStream.text(input_dir).toDF("body")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a topic's message values as a ``body`` column. Requires Spark's Kafka connector."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
    return (
        reader.option("subscribe", topic)
        .load()
        .select(col("value").cast("string").alias("body"))
    )


def create_stream_session(
    spark: SparkSession, num_partitions: int | None = None
) -> SparkSession:
    """Create a session with ``spark``'s config, isolating streaming settings from other jobs.

    Its streams store state in RocksDB unless another state store is configured. State uses
    ``num_partitions`` partitions, which cannot be changed once a stream has started.
    """
    session = spark.newSession()
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(num_partitions)} if num_partitions else {}
    )
    conf = {**STREAM_DEFAULTS, **spark.conf.getAll, **shuffle_conf}
    for key, value in conf.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def replay_as_stream(
    df: DataFrame, job: StreamJob, order_col: Column | None = None, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table through ``job`` as a file stream and return the job's result.

    Rows are split into ``num_batches`` batches: by equal-width ranges of the numeric ``order_col``
    if given, otherwise by hash. The job stops after each batch and resumes from its checkpoint for
    the next, which also keeps multi-file batches together and in order. Rerunning an interrupted
    replay in the same directory continues with the missing batches.
    """
    spark = df.sparkSession
    input_dir = f"{job.folder}/inbox"
    if order_col is None:
        num_rows = df.count()
        batch_col = bucket(num_batches, *df.columns)
    else:
        num_rows, low, high = df.agg(
            count("*"), F.min(order_col), F.max(order_col)
        ).first()
        bounds = [
            low + (high - low) * i // num_batches
            for i in range(1, num_batches)
            if num_rows
        ]
        batch_col = sum(((order_col > bound).cast("int") for bound in bounds), lit(0))

    written_batches = list_completed_parts(spark, input_dir)
    session = create_stream_session(
        spark, compute_num_partitions(spark, num_rows, _MIN_ROWS_PER_TASK)
    )
    for batch_idx in range(num_batches):
        if batch_idx not in written_batches:
            df.filter(batch_col == batch_idx).write.parquet(
                new_attempt_path(input_dir, batch_idx)
            )
        reader = session.readStream.schema(df.schema)
        job.run_available(reader.parquet(input_dir, recursiveFileLookup=True))
    return job.result()
