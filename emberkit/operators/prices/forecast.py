"""Blending the estimates of the three horizons into one forecast per sample."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, forall, when, zeroifnull

from emberkit.operators.learning.regression import fit_least_squares, linear_prediction
from emberkit.operators.prices.kernel import WINDOW_KEY, kernel_estimates
from emberkit.operators.prices.windows import FITTING, HORIZONS, TEST

SAMPLE_KEY = ["symbol", "split", "sample_no"]
ESTIMATE_COLUMNS = [f"d{horizon}" for horizon in HORIZONS]


def horizon_estimates(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return one sample row per usable window, with only that horizon's estimate populated.

    The longest horizon also supplies ``actual``, the observed next change.
    """
    current = current.filter(col("horizon").isin(*HORIZONS))
    estimates = kernel_estimates(current, history).filter(col("compared") > 0)
    horizon = col("horizon")
    return estimates.join(current.select(*WINDOW_KEY, "y"), WINDOW_KEY).select(
        *SAMPLE_KEY,
        *[
            when(horizon == h, col("estimate")).alias(name)
            for h, name in zip(HORIZONS, ESTIMATE_COLUMNS)
        ],
        when(horizon == HORIZONS[-1], col("y")).alias("actual"),
    )


def merge_samples(partial_samples: DataFrame) -> DataFrame:
    """Merge partial rows into one per sample; ``complete`` is true if no estimate is null."""
    merged = partial_samples.groupBy(*SAMPLE_KEY).agg(
        *[F.max(c).alias(c) for c in [*ESTIMATE_COLUMNS, "actual"]]
    )
    return merged.withColumn(
        "complete", forall(array(*ESTIMATE_COLUMNS), lambda x: x.isNotNull())
    )


def build_complete_samples(current: DataFrame, history: DataFrame) -> DataFrame:
    """Return ``(symbol, split, sample_no, d90, d180, d360, actual)`` rows with all horizons."""
    return (
        merge_samples(horizon_estimates(current, history))
        .filter("complete")
        .drop("complete")
    )


def fit_blends(samples: DataFrame) -> DataFrame:
    """Fit ``actual`` to the estimates by least squares per symbol, using the fitting split."""
    fit_samples = samples.filter(col("split") == FITTING)
    return fit_least_squares(fit_samples, ["symbol"], ESTIMATE_COLUMNS, "actual")


def forecast(samples: DataFrame, blends: DataFrame) -> DataFrame:
    """Return test samples with ``predicted``, which is null if the symbol has no unique fit."""
    test_samples = samples.filter(col("split") == TEST).join(blends, "symbol", "left")
    predicted = linear_prediction(ESTIMATE_COLUMNS).alias("predicted")
    return test_samples.select(
        "symbol", "sample_no", *ESTIMATE_COLUMNS, "actual", predicted
    )


def build_blend_report(
    symbols: DataFrame, blends: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Report each symbol's sample counts, blend weights and test mean squared error."""
    test_metrics = forecasts.groupBy("symbol").agg(
        count("*").alias("tested"),
        avg((col("actual") - col("predicted")) ** 2).alias("mse"),
    )
    return (
        symbols.join(blends, "symbol", "left")
        .join(test_metrics, "symbol", "left")
        .select(
            "symbol",
            zeroifnull("rows").alias("fit_samples"),
            zeroifnull("tested").alias("test_samples"),
            "intercept",
            *[
                col("weights")[i].alias(f"w{horizon}")
                for i, horizon in enumerate(HORIZONS)
            ],
            "mse",
        )
    )
