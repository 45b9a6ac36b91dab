"""Sliding window generation and validation for time series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    sequence,
    size,
    struct,
    when,
)

from emberkit.functions.numbers import is_finite, int_divide
from emberkit.functions.vectors import all_finite
from emberkit.operators.ordering import collect_in_order, with_row_number
from emberkit.operators.skew import with_duplicate_index

HISTORY = "train1"
FITTING = "train2"
TEST = "test"
HORIZONS = (90, 180, 360)
USABLE = "usable"

_WINDOWS_PER_BLOCK = 2_048


def window_status() -> Column:
    """Return the first validation error of a ``(horizon, changes, y)`` window, or ``usable``."""
    has_expected_length = coalesce(array_size("changes") == col("horizon"), lit(False))
    has_variance = coalesce(array_min("changes") < array_max("changes"), lit(False))
    return (
        when(~has_expected_length, "wrong_length")
        .when(~all_finite("changes"), "bad_value")
        .when(~has_variance, "flat")
        .when(~is_finite("y"), "bad_target")
        .otherwise(USABLE)
    )


def filter_usable_windows(windows: DataFrame) -> DataFrame:
    """Return the windows that pass validation."""
    return windows.filter(window_status() == USABLE)


def sliding_windows(points: DataFrame, order: Sequence[str], length: int) -> DataFrame:
    """Build ``(series, position, ts, recent, y)`` from non-null ``(series, ts, value)`` points.

    ``recent`` holds the ``length`` values up to ``position`` (1-based, in ``order``), and ``y`` is
    the next change. Each series is split into blocks that overlap by one window, so even a single
    very long series is distributed across the cluster.
    """
    block_size = max(_WINDOWS_PER_BLOCK, length)
    # Indexing duplicate points lets the sort split a long run of them across partitions.
    indexed = with_row_number(
        with_duplicate_index(points, "copy"), [*order, "copy"], "index", ["series"]
    )
    # A block holds the windows that start in its index range, so it needs the next `length` points.
    first_block = int_divide(greatest(col("index") - length, lit(0)), block_size)
    blocks = (
        indexed.withColumn(
            "block", explode(sequence(first_block, int_divide("index", block_size)))
        )
        .groupBy("series", "block")
        .agg(collect_in_order("index", struct("ts", "value")).alias("points"))
        .filter(size("points") > length)
        .select("series", "block", "points.ts", "points.value")
    )
    start = col("start")
    last = start + (length - 1)
    starts = explode(sequence(lit(0), size("value") - length - 1))
    return blocks.withColumn("start", starts).select(
        "series",
        (col("block") * block_size + last + 1).alias("position"),
        col("ts")[last].alias("ts"),
        F.slice("value", start + 1, length).alias("recent"),
        (col("value")[last + 1] - col("value")[last]).alias("y"),
    )
