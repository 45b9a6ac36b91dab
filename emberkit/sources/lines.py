"""Parallel text file readers and writers that preserve line order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    url_decode,
    url_encode,
)

from emberkit.functions.text import tagged_tokens, words
from emberkit.operators.ordering import with_running_totals
from emberkit.runtime import resolve_hadoop_path, materialize


def natural_sort_key(path: Column | str) -> Column:
    """Zero-pad part-file numbers in ``path`` for sorting, as Spark only pads to five digits."""
    padded = regexp_replace(path, r"\bpart-(\d{5,})", "part-00000$1")
    return regexp_replace(padded, r"\bpart-0*(\d{10})(?!\d)", "part-$1")


def add_row_numbers(
    df: DataFrame, col_name: str = "line_no", by: Sequence[str] = ()
) -> DataFrame:
    """Add zero-based row numbers to a file scan, ordered by file name and position in the file.

    Numbering restarts for each value of the ``by`` columns, which must be constant within a
    file. Only one summary row per file split is sorted, not the lines themselves.
    """
    split_key = ["_file", "_offset"]
    indexed_df = materialize(
        df.select(
            "*",
            col("_metadata.file_path").alias("_file"),
            col("_metadata.file_block_start").alias("_offset"),
            monotonically_increasing_id().alias("_serial"),
        )
    )
    split_stats = indexed_df.groupBy(*by, *split_key).agg(
        count("*").alias("_lines"), F.max("_serial").alias("_last")
    )
    sort_cols = [natural_sort_key("_file"), *split_key]
    row_offsets = with_running_totals(
        split_stats, sort_cols, by, _through="_lines"
    ).select(*split_key, (col("_through") - col("_last") - 1).alias("_shift"))
    row_number = (col("_serial") + col("_shift")).alias(col_name)
    return indexed_df.join(row_offsets, split_key).select(row_number, *df.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed text files as ``(line_no, line)`` rows."""
    return add_row_numbers(spark.read.text(path)).withColumnRenamed("value", "line")


def read_tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sentences of ``WORD/TAG`` tokens, one per line, as ``(file, line_no, tag, tokens)``.

    ``tag`` combines the file name without its extension and the zero-based line number, e.g.
    ``news_SENT_7``. Lines with no valid tokens are dropped after numbering. Subdirectories are
    skipped.
    """
    fs, path = resolve_hadoop_path(spark, data_dir)
    paths = [
        status.getPath().toString() for status in fs.listStatus(path) if status.isFile()
    ]
    raw_df = spark.read.text(paths, lineSep="\n").withColumn(
        "name", col("_metadata.file_name")
    )
    # Spark encodes the file name as a URL path, where "+" is literal, so escape it before decoding.
    file_name = url_decode(replace("name", lit("+"), lit("%2B")))
    file_stem = regexp_replace(file_name, r"\.[^.]*(\.gz|\.bz2)?$", "")
    sentences = add_row_numbers(raw_df, by=["name"]).select(
        file_stem.alias("file"),
        "line_no",
        concat_ws("_SENT_", file_stem, "line_no").alias("tag"),
        tagged_tokens("value").alias("tokens"),
    )
    return sentences.filter(size("tokens") > 0)


def read_word_stream(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus stored as a single long line into ``(sentence_id, words)`` rows.

    Records are split on spaces instead of newlines, so the full line is never loaded into memory
    and the file is still read in parallel. Sorting by ``sentence_id`` restores the word order.
    """
    tokens_df = add_row_numbers(spark.read.text(path, lineSep=" "), "sentence_id")
    return tokens_df.select("sentence_id", words("value").alias("words"))


def write_network_text(
    df: DataFrame,
    line: Column,
    sort_cols: Sequence[str],
    path: str,
    parent_cols: Sequence[str] = (),
) -> None:
    """Write ``line`` for each row, partitioned by ``network`` and sorted by ``sort_cols``.

    A large network spans several files, whose names sort in line order. ``parent_cols`` are
    additional partition columns placed above ``network`` in the directory layout.
    """
    partition_cols = [*parent_cols, "network"]
    output_df = df.withColumns({"network": url_encode("network"), "value": line})
    output_df.orderBy(*partition_cols, *sort_cols).select(
        *partition_cols, "value"
    ).write.partitionBy(*partition_cols).text(path)


def scan_network_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(value, network)`` rows from text in ``network=<name>`` partition directories.

    For unpartitioned files, ``network`` is the empty string.
    """
    raw_df = spark.read.text(path)
    if "network" not in raw_df.columns:
        return raw_df.withColumn("network", lit(""))
    # Use an explicit schema so that a partition value such as 007 is not inferred as a number.
    raw_df = spark.read.schema("value string, network string").text(path)
    return raw_df.withColumn("network", coalesce(url_decode("network"), lit("")))
