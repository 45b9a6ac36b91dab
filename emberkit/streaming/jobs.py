"""Base classes for streaming jobs, run with an available-now or processing-time trigger."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from emberkit.runtime import scratch
from emberkit.streaming.sinks import UpsertSink

_POLL_SECONDS = 0.1


class StreamJob(ABC):
    """A streaming job that stores its checkpoints and output tables under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        """Return the writers for ``stream``. The caller sets their trigger and starts them."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def _each_batch(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame, int], None],
        output_mode: str,
        checkpoint_name: str = "main",
    ) -> DataStreamWriter:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch(self.spark):
                batch_handler(batch_df, batch_id)

        writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        return writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{checkpoint_name}"
        )

    def run_available(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        queries = [
            writer.trigger(availableNow=True).start() for writer in self.writers(stream)
        ]
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def run_for(
        self, stream: DataFrame, interval: float = 10, duration: float = 100
    ) -> None:
        """Trigger a micro-batch every ``interval`` seconds for ``duration`` seconds.

        Any in-flight micro-batch completes before the job stops.
        """
        period = f"{round(interval * 1000)} milliseconds"
        queries = [
            writer.trigger(processingTime=period).start()
            for writer in self.writers(stream)
        ]
        deadline = time.monotonic() + duration
        try:
            while time.monotonic() < deadline:
                for query in queries:
                    query.awaitTermination(_POLL_SECONDS)
            for query in queries:
                last_progress = query.lastProgress
                while (
                    query.status["isTriggerActive"]
                    and query.lastProgress == last_progress
                ):
                    query.awaitTermination(_POLL_SECONDS)
        finally:
            for query in queries:
                query.stop()


class UpsertJob(StreamJob):
    """Materializes a streaming aggregation in a table, upserting only the changed rows."""

    SCHEMA: ClassVar[str]
    KEYS: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = UpsertSink(spark, f"{folder}/table", self.SCHEMA, self.KEYS)

    @abstractmethod
    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Aggregate ``stream`` into a DataFrame with the columns in ``SCHEMA``."""

    def writers(self, stream: DataFrame) -> list[DataStreamWriter]:
        return [self._each_batch(self.aggregate(stream), self.table.upsert, "update")]

    def result(self) -> DataFrame:
        return self.table.read()
