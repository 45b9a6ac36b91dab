"""Univariate chi-square scores of non-negative features against a 0/1 label."""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    coalesce,
    col,
    inline,
    lit,
    try_divide,
    when,
)


def _chi2_p_values(statistics: pa.Array) -> pa.Array:
    """Return upper-tail p-values for chi-square statistics with one degree of freedom."""
    p_values = [
        None if x is None else math.erfc(math.sqrt(x / 2))
        for x in statistics.to_pylist()
    ]
    return pa.array(p_values, pa.float64())


def chi2_scores(
    train: DataFrame, features: DataFrame, alpha: float = 0.05
) -> DataFrame:
    """Compute ``(index, feature, chi2, p_value, significant)`` from ``(indices, values, label)``.

    Compares each feature's observed sum per class with the sum expected from the class
    proportions; this is not a contingency-table test. A feature with a negative value, or an
    expected sum of zero in either class, has a null score and is not significant.
    """
    positive_rate = train.agg(avg("label")).first()[0] or 0.0
    entries = train.select("label", inline(arrays_zip("indices", "values")))
    feature_stats = entries.groupBy(col("indices").alias("index")).agg(
        F.sum("values").alias("total"),
        F.sum(col("values") * col("label")).alias("positive"),
        F.min("values").alias("lowest"),
    )
    # The two classes deviate from their expected sums by equal and opposite amounts.
    deviation = col("positive") - col("total") * positive_rate
    chi2 = try_divide(
        deviation * deviation, col("total") * (positive_rate * (1 - positive_rate))
    )
    scored = features.join(feature_stats, "index", "left").select(
        "index", "feature", when(col("lowest") >= 0, chi2).alias("chi2")
    )
    scored = scored.withColumn(
        "p_value", F.round(arrow_udf(_chi2_p_values, "double")("chi2"), 4)
    )
    return scored.withColumn(
        "significant", coalesce(col("p_value") <= alpha, lit(False))
    )
