"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def epoch_seconds(column: str) -> Column:
    """Return the exact seconds since the Unix epoch, including the fractional part."""
    return expr(f"CAST({column} - {_EPOCH} AS DECIMAL(20, 6))")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert integer epoch seconds to a ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + seconds.cast("interval second")


def floor_seconds(column: str, interval_seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``interval_seconds``, in epoch seconds."""
    seconds = epoch_seconds(column)
    return (seconds - pmod(seconds, lit(interval_seconds))).cast("bigint")
