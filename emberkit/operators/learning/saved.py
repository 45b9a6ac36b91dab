"""Saving and loading of fitted models."""

from dataclasses import astuple
from typing import ClassVar, Self

from pyspark.sql import SparkSession

from emberkit.runtime import create_local_df


class SavedModel:
    """Base class for dataclass models whose fields are persisted as a one-row Parquet table."""

    SCHEMA: ClassVar[str]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        create_local_df(spark, [astuple(self)], self.SCHEMA).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        (row,) = spark.read.schema(cls.SCHEMA).parquet(path).collect()
        return cls(*row)
