"""Helpers for skewed data, where a group may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from emberkit.functions.numbers import bucket
from emberkit.runtime import (
    MaterializedTable,
    is_broadcastable,
    materialize,
    max_task_rows,
    repartition_by_keys,
)

_MAX_SEQUENCE_LENGTH = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | list[str],
    how: str = "inner",
    at_most: float | None = None,
    measure: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, with a ``lookup_df`` that has few rows per key.

    ``how`` is "inner", "left" or "semi". The lookup table is broadcast if it is small enough.
    Otherwise ``df`` is counted by join key, and keys above the per-task row limit are salted.
    Adaptive query execution is not sufficient: it does not split a join with an aggregate.
    ``at_most`` is a known upper bound on rows per key; if it fits in one task, the count is
    skipped. If ``df`` is expensive to compute twice, pass ``measure`` to count its keys instead.
    """
    on = [on] if isinstance(on, str) else on
    if (
        df.isStreaming
        or is_broadcastable(lookup_df)
        or is_broadcastable(lookup_df := materialize(lookup_df))
    ):
        return df.join(lookup_df, on, how)
    if at_most is not None and at_most <= max_task_rows(df.sparkSession):
        return df.join(lookup_df, on, how)
    salts_per_key = ceil(count("*") / max_task_rows(df.sparkSession)).alias("_salts")
    count_source = df if measure is None else measure
    hot_keys = MaterializedTable(
        count_source.groupBy(*on).agg(salts_per_key).filter(col("_salts") > 1)
    )
    if not hot_keys.rows:
        return df.join(lookup_df, on, how)
    # Rows with a null join key never match, so they can take any salt.
    has_null_key = exists(
        array(*[isnull(name) for name in on]), lambda is_null: is_null
    )
    num_salts = coalesce("_salts", lit(1))
    salt = when(has_null_key, xxhash64(*df.columns)).otherwise(
        bucket(num_salts, *df.columns)
    )
    salted_df = df.join(hot_keys.frame, on, "left").select(
        *df.columns, salt.alias("_salt")
    )
    all_salts = explode(sequence(lit(0), num_salts - 1)).alias("_salt")
    replicated_df = lookup_df.join(hot_keys.frame, on, "left").select(
        *lookup_df.columns, all_salts
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def find_oversize_groups(
    df: DataFrame, by: Sequence[str], limit: int | None = None
) -> DataFrame | None:
    """Return keys with over ``limit`` rows (default: the per-task limit), or None if none exist."""
    limit = limit or max_task_rows(df.sparkSession)
    oversize_keys = df.groupBy(*by).count().filter(col("count") > limit).select(*by)
    return None if oversize_keys.isEmpty() else materialize(oversize_keys)


def split_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    limit: int | None = None,
    measure: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into normal and oversize groups using :func:`find_oversize_groups`.

    The second result is None if there are no oversize groups. Sizes are counted in ``measure``
    if given, otherwise in ``df``, which is then read twice.
    """
    oversize_keys = find_oversize_groups(df if measure is None else measure, by, limit)
    if oversize_keys is None:
        return df, None
    return df.join(oversize_keys, list(by), "anti"), df.join(
        oversize_keys, list(by), "semi"
    )


def explode_range(
    df: DataFrame, first: Column, last: Column, output_col: str
) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from ``first`` to ``last`` inclusive.

    Long ranges are generated in chunks, so even a billion values are distributed across tasks.
    """
    chunk_size = min(_MAX_SEQUENCE_LENGTH, max_task_rows(df.sparkSession))
    ranges = df.withColumns({"_first": first.cast("bigint"), "_last": last})
    is_short = col("_last") - col("_first") < chunk_size
    chunk_starts = explode(sequence("_first", "_last", lit(chunk_size)))
    split_ranges = ranges.filter(~is_short).withColumn("_first", chunk_starts)
    chunks = ranges.filter(is_short).unionByName(
        repartition_by_keys(split_ranges, *df.columns, "_first")
    )
    numbers = sequence("_first", least("_last", col("_first") + (chunk_size - 1)))
    return chunks.select(*df.columns, explode(numbers).alias(output_col))


def with_duplicate_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col``, a 0-based index within each set of duplicate rows.

    Duplicates are counted and then regenerated, so the result does not depend on row order.
    """
    row_counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    return explode_range(row_counts, lit(0), col("_copies") - 1, output_col).drop(
        "_copies"
    )
