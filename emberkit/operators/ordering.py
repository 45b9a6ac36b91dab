"""Row numbers, running totals and top-k selection for groups too large for a single task.

A standard window sorts each group in a single task. These operators instead sort rows into
similarly sized range partitions (spans), regardless of grouping. Only one summary row per group
and span is needed to propagate counts or totals across spans.
"""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    named_struct,
    sort_array,
    spark_partition_id,
    split,
    when,
    zeroifnull,
)

from emberkit.runtime import MaterializedTable, max_task_rows

SortOrder = Sequence[Column | str]

# monotonically_increasing_id() stores the row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _sort_into_spans(
    df: DataFrame, order: SortOrder, by: Sequence[str]
) -> MaterializedTable:
    sorted_df = df.orderBy(*by, *order).select(
        "*",
        spark_partition_id().alias("_span"),
        monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK).alias("_row"),
    )
    return MaterializedTable(sorted_df, last_span=F.max("_span"))


def _as_single_partition(spans: MaterializedTable) -> DataFrame:
    """Coalesce a single-span table to one partition so that windows over it need no shuffle."""
    return spans.frame.coalesce(1)


def _span_offsets(
    spans: MaterializedTable, value_cols: Sequence[Column | str]
) -> list[Column]:
    """Return each column's sum over all preceding spans, as a lookup in a per-span array."""
    if not spans.metrics["last_span"]:
        return [lit(0)] * len(value_cols)
    sums = spans.frame.groupBy("_span").agg(*map(F.sum, value_cols))
    sums_by_span = {span: totals for span, *totals in sums.collect()}
    offsets = []
    for i, (_, dtype) in enumerate(sums.dtypes[1:]):
        span_sums = (
            sums_by_span[s][i] if s in sums_by_span else 0
            for s in range(spans.metrics["last_span"])
        )
        # Pass a single string, because a list literal costs one JVM call per element.
        prefix_sums = split(
            lit(" ".join(map(str, accumulate(span_sums, initial=0)))), " "
        )
        offsets.append(prefix_sums.cast(f"array<{dtype}>")[col("_span")])
    return offsets


def with_row_number(
    df: DataFrame,
    order: SortOrder,
    output_col: str,
    by: Sequence[str] = (),
    start: int = 0,
    size: str | None = None,
    at_most: float = math.inf,
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers in ``order`` per non-null ``by`` key.

    If ``size`` is given, a column of that name holds the group's row count. ``at_most`` is a known
    upper bound on group size; if it fits in one task, the materialized sort is skipped.
    """

    def number_with_window(input_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*by)
        row_number = F.row_number().over(group_window.orderBy(*order)).cast(
            "bigint"
        ) + (start - 1)
        size_cols = [count("*").over(group_window).alias(size)] if size else []
        return input_df.select(*df.columns, row_number.alias(output_col), *size_cols)

    if by and at_most <= max_task_rows(df.sparkSession):
        return number_with_window(df)
    spans = _sort_into_spans(df, order, by)
    if by and not spans.metrics["last_span"]:
        return number_with_window(_as_single_partition(spans))

    if by:
        group_window = Window.partitionBy(*by)
        span_stats = spans.frame.groupBy(*by, "_span").agg(
            count("*").alias("_rows"), F.min("_row").alias("_first")
        )
        preceding_count = F.sum("_rows").over(group_window.orderBy("_span")) - col(
            "_rows"
        )
        offsets = span_stats.select(
            *by,
            "_span",
            (preceding_count - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("_size"),
        )
        with_offsets = spans.frame.join(offsets, [*by, "_span"])
    else:
        (offset,) = _span_offsets(spans, [lit(1)])
        total_rows = lit(spans.rows).cast("bigint")
        with_offsets = spans.frame.withColumns({"_shift": offset, "_size": total_rows})
    row_number = (col("_row") + col("_shift") + start).alias(output_col)
    return with_offsets.select(
        *df.columns, row_number, *([col("_size").alias(size)] if size else [])
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), **totals: str
) -> DataFrame:
    """Add a running total in ``order``, including the current row, for each ``name=column``.

    Totals reset for every non-null ``by`` key. The summed columns must not contain nulls.
    """
    spans = _sort_into_spans(df, order, by)
    sorted_df = (
        spans.frame if spans.metrics["last_span"] else _as_single_partition(spans)
    )
    span_window = Window.partitionBy(*by, "_span").orderBy("_row")
    span_window = span_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if by and spans.metrics["last_span"]:
        preceding_spans = (
            Window.partitionBy(*by)
            .orderBy("_span")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_sums = [
            F.sum(F.sum(column)).over(preceding_spans).alias(f"_{name}")
            for name, column in totals.items()
        ]
        sorted_df = sorted_df.join(
            sorted_df.groupBy(*by, "_span").agg(*prefix_sums), [*by, "_span"]
        )
        offsets = [zeroifnull(f"_{name}") for name in totals]
    else:
        offsets = _span_offsets(spans, list(totals.values()))
    running_totals = (
        F.sum(column).over(span_window) + offset
        for column, offset in zip(totals.values(), offsets)
    )
    return sorted_df.select(
        *df.columns, *[total.alias(name) for total, name in zip(running_totals, totals)]
    )


def top_k_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group in ``order``, with a 1-based rank in ``place``.

    Spark limits each group to ``k`` rows per map task before the shuffle, for any ``k``
    below ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000).
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(col("place") <= k)


def collect_in_order(position: Column | str, value: Column | str) -> Column:
    """Aggregate non-null values into a list sorted by ``position``. Group size must be bounded."""
    pair = named_struct(lit("position"), position, lit("value"), value)
    return sort_array(collect_list(when(isnotnull(value), pair)))["value"]
