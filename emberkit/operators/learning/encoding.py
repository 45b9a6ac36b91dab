"""Target rates, level merging and one-hot encoding for categorical columns.

Encoded rows are sparse: ``indices`` holds the feature indices in ascending order and ``values``
holds the corresponding values. All other features are 0.
"""

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from emberkit.operators.ordering import with_row_number


def _unpivot_levels(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    return df.unpivot(list(id_columns), list(columns), "predictor", "level").dropna(
        subset="level"
    )


def level_rates(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute the mean ``target`` per level in one pass, as ``(predictor, level, rows, rate)``."""
    by_level = _unpivot_levels(df, columns, [target]).groupBy("predictor", "level")
    return by_level.agg(count("*").alias("rows"), avg(target).alias("rate"))


def merge_levels(
    df: DataFrame, groups: Mapping[str, Mapping[str, Sequence[str]]]
) -> DataFrame:
    """Remap levels using ``{column: {new level: old levels}}``, leaving other values unchanged."""

    def remap_column(column: str) -> Column:
        pairs = (
            (old, new)
            for new, old_levels in groups[column].items()
            for old in old_levels
        )
        level_map = create_map(*map(lit, chain.from_iterable(pairs)))
        return coalesce(try_element_at(level_map, col(column)), col(column))

    return df.withColumns({column: remap_column(column) for column in groups})


def fit_features(
    train: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
) -> DataFrame:
    """Build the ``(index, feature, predictor, level)`` feature vocabulary from ``train``.

    Numeric columns come first, followed by one indicator per level. Indicators are named
    ``<column>_<level>`` and indexed in name order.
    """
    feature_name = concat_ws("_", "predictor", "level")
    levels = (
        _unpivot_levels(train, categorical)
        .distinct()
        .withColumn("feature", feature_name)
    )
    indicators = with_row_number(levels, ["feature"], "index", start=len(numeric))
    numeric_features = train.sparkSession.tvf.posexplode(lit(list(numeric))).toDF(
        "index", "feature"
    )
    features = numeric_features.unionByName(indicators, allowMissingColumns=True)
    return features.withColumn("index", col("index").cast("int"))


def encode(
    df: DataFrame,
    features: DataFrame,
    numeric: Sequence[str],
    categorical: Sequence[str],
) -> DataFrame:
    """Add sparse ``indices`` and ``values``, plus ``active``, the names of indicators set to 1.

    Null levels and levels missing from ``features`` set no indicator.
    """
    encoded = df
    for column in categorical:
        level_lookup = features.filter(col("predictor") == column).select(
            col("level").alias(column), struct("index", "feature").alias(f"_{column}")
        )
        encoded = encoded.join(level_lookup, column, "left")
    active_indicators = sort_array(
        array_compact(array(*[f"_{column}" for column in categorical]))
    )
    numeric_values = array(*[col(column).cast("double") for column in numeric])
    return encoded.withColumn("_hits", active_indicators).select(
        *df.columns,
        concat(lit(list(range(len(numeric)))), "_hits.index").alias("indices"),
        concat(numeric_values, array_repeat(lit(1.0), size("_hits"))).alias("values"),
        col("_hits.feature").alias("active"),
    )


def dense_features(width: int) -> Column:
    """Convert a sparse encoded row to a dense array of ``width`` feature values."""
    positions = transform(
        sequence(lit(0), lit(width - 1)), lambda index: array_position("indices", index)
    )
    return transform(
        positions, lambda position: zeroifnull(get("values", position.cast("int") - 1))
    )
