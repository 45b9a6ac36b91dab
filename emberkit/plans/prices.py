"""Price forecasting jobs over ``price_windows``, and sliding windows over ``events``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from emberkit.functions.numbers import is_finite
from emberkit.operators.prices.forecast import (
    build_blend_report,
    build_complete_samples,
    fit_blends,
    forecast,
)
from emberkit.operators.prices.kernel import (
    approximate_kernel_estimates,
    kernel_estimates,
    find_similar_windows,
)
from emberkit.operators.prices.windows import (
    FITTING,
    HISTORY,
    HORIZONS,
    TEST,
    USABLE,
    sliding_windows,
    filter_usable_windows,
    window_status,
)
from emberkit.runtime import materialize, run_concurrently
from emberkit.sources.outputs import Output
from emberkit.sources.tables import read_table


def split_current_and_history(
    windows: DataFrame, *splits: str
) -> tuple[DataFrame, DataFrame]:
    """Return the usable windows in ``splits`` and in the history, validating each only once."""
    usable_df = materialize(
        filter_usable_windows(windows.filter(col("split").isin(HISTORY, *splits)))
    )
    return usable_df.filter(col("split") != HISTORY), usable_df.filter(
        col("split") == HISTORY
    )


def _fit_and_forecast(windows: DataFrame) -> tuple[DataFrame, DataFrame]:
    samples = materialize(
        build_complete_samples(*split_current_and_history(windows, FITTING, TEST))
    )
    blends = materialize(fit_blends(samples))
    return blends, forecast(samples, blends)


def run_price_forecast(windows: DataFrame, output: Output) -> DataFrame:
    """Forecast the test samples and report each symbol's weights and mean squared error."""
    blends, forecasts = _fit_and_forecast(windows)
    forecasts = output.table("forecasts", forecasts)
    output.report(
        "blends",
        build_blend_report(windows.select("symbol").distinct(), blends, forecasts),
    )
    return forecasts


def price_change_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast price changes as a linear blend of kernel estimates at three horizons."""
    return run_price_forecast(
        read_table(spark, data_dir, "price_windows"), Output(spark, out_dir)
    )


def price_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's blend weights and forecast error on the test period."""
    windows = read_table(spark, data_dir, "price_windows")
    return build_blend_report(
        windows.select("symbol").distinct(), *_fit_and_forecast(windows)
    )


def price_window_validation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write usable windows, quarantine the rest, and return counts by validation status."""
    status_df = read_table(spark, data_dir, "price_windows").withColumn(
        "status", window_status()
    )
    output = Output(spark, out_dir)
    is_usable = col("status") == USABLE
    usable_df, rejected_df = run_concurrently(
        spark,
        lambda: output.table(
            "windows", status_df.filter(is_usable), ["split", "horizon"]
        ),
        lambda: output.quarantine("windows", status_df.filter(~is_usable)),
    )
    # An empty string in the split partition column is read back as null.
    written_df = usable_df.fillna("", "split").unionByName(rejected_df)
    return written_df.groupBy("symbol", "split", "horizon", "status").agg(
        count("*").alias("windows")
    )


def price_kernel_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each window's next change as a similarity-weighted mean over all history windows."""
    windows = read_table(spark, data_dir, "price_windows")
    return kernel_estimates(*split_current_and_history(windows, FITTING, TEST))


def price_kernel_estimates_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate kernel estimates in linear time, for histories too large to compare pairwise."""
    windows = read_table(spark, data_dir, "price_windows")
    return approximate_kernel_estimates(
        *split_current_and_history(windows, FITTING, TEST)
    )


def price_similar_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar history windows for each test window."""
    return find_similar_windows(
        *split_current_and_history(read_table(spark, data_dir, "price_windows"), TEST)
    )


def series_sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build shortest-horizon sliding windows per event type, with the next change as the target."""
    events = read_table(spark, data_dir, "events").withColumnRenamed(
        "event_type", "series"
    )
    points = events.dropna(subset=["series", "ts"]).filter(is_finite("value"))
    return sliding_windows(points, ["ts", "event_id", "value"], HORIZONS[0])
