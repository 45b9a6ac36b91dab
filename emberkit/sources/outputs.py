"""Writer for a job's output tables, rejected rows and reports."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberkit.runtime import resolve_hadoop_path, new_shared_path

log = logging.getLogger("emberkit")

_MAX_LOGGED_ROWS = 100


class Output:
    """Writes a run's outputs to ``folder``, which defaults to a new path in the shared directory.

    Outputs are never overwritten: writing to an existing name raises an error.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_shared_path(spark, "output")
        )

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Check if output ``name`` has a ``_SUCCESS`` marker from this run or an earlier one."""
        fs, marker = resolve_hadoop_path(self.spark, f"{self.path(name)}/_SUCCESS")
        return fs.exists(marker)

    def read(self, name: str) -> DataFrame:
        """Read table ``name`` from an earlier run; raise ValueError if missing or incomplete."""
        if not self.has(name):
            raise ValueError(f"{self.folder} holds no table {name}")
        return self.spark.read.parquet(self.path(name))

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.partitionBy(*partition_by).parquet(self.path(name))
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(df.columns)
        )

    def quarantine(self, name: str, rejected_df: DataFrame) -> DataFrame:
        """Write rejected rows to the ``quarantine/<name>`` table."""
        return self.table(f"quarantine/{name}", rejected_df)

    def csv(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Write CSV files, each with a header line."""
        df.write.partitionBy(*partition_by).csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def report(self, name: str, summary_df: DataFrame) -> None:
        """Write a summary as CSV to ``reports/<name>`` and log its first rows at INFO level."""
        self.csv(f"reports/{name}", summary_df)
        if log.isEnabledFor(logging.INFO):
            path = self.path(f"reports/{name}")
            schema = ", ".join(f"`{column}` string" for column in summary_df.columns)
            report_df = self.spark.read.csv(
                path, schema, header=True, escape='"', multiLine=True
            )
            preview = report_df.limit(_MAX_LOGGED_ROWS).toPandas().fillna("")
            log.info("%s (%s)\n%s", name, path, preview.to_string(index=False))
