"""Forecasting from a stream of price windows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from emberkit.operators.prices.forecast import (
    ESTIMATE_COLUMNS,
    forecast,
    horizon_estimates,
    merge_samples,
)
from emberkit.operators.prices.windows import filter_usable_windows
from emberkit.streaming.jobs import StreamJob
from emberkit.streaming.sinks import AppendSink


class StreamingForecastJob(StreamJob):
    """Forecasts each test sample once, in the micro-batch that completes its three windows.

    Each window is reduced to an estimate on arrival. Every batch writes both completed and
    pending samples, and only the pending ones carry over to the next batch.
    """

    def __init__(self, history: DataFrame, blends: DataFrame, folder: str):
        super().__init__(history.sparkSession, folder)
        self._history, self._blends = history, blends
        value_ddl = ", ".join(
            f"{name} double" for name in [*ESTIMATE_COLUMNS, "actual"]
        )
        sample_ddl = f"symbol string, split string, sample_no bigint, {value_ddl}, complete boolean"
        self._samples = AppendSink(self.spark, f"{folder}/samples", sample_ddl)
        forecast_ddl = "symbol string, sample_no bigint, predicted double"
        self._forecasts = AppendSink(self.spark, f"{folder}/forecasts", forecast_ddl)

    def _forecast(self, windows: DataFrame, batch_id: int) -> None:
        pending = self._samples.batch(batch_id - 1).filter(~col("complete"))
        new_estimates = horizon_estimates(windows, self._history)
        self._samples.append(
            merge_samples(new_estimates.union(pending.select(new_estimates.columns))),
            batch_id,
        )
        completed = self._samples.batch(batch_id).filter("complete")
        self._forecasts.append(forecast(completed, self._blends), batch_id)

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [
            self._each_batch(filter_usable_windows(stream), self._forecast, "append")
        ]

    def result(self) -> DataFrame:
        return self._forecasts.read().drop("batch_id")
