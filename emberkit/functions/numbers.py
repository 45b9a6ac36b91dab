"""Numeric column expressions: finiteness checks, rating rounding and deterministic sampling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    greatest,
    least,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

STAR_RATINGS = (1, 2, 3, 4, 5)


def is_finite(value: Column | str) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise; never returns null."""
    value = col(value) if isinstance(value, str) else value
    # Spark orders NaN above infinity, so the upper bound excludes both.
    return coalesce((value > -math.inf) & (value < math.inf), lit(False))


def to_star_rating(rating: Column | str) -> Column:
    """Clamp a finite rating to the star scale and round it half up."""
    clamped = least(greatest(rating, lit(STAR_RATINGS[0])), lit(STAR_RATINGS[-1]))
    return F.round(clamped).cast("int")


def uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniform random value in [0, 1) that depends only on ``seed`` and ``keys``.

    Unlike ``rand()``, it is deterministic regardless of row order, partitioning and task retries.
    """
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 11) / float(2**53)


def long_hash(*values: Column | str | int) -> Column:
    """Return a 64-bit hash of non-null integers, reproducible in NumPy with ``hash_longs``."""
    columns = (col(value) if isinstance(value, str) else lit(value) for value in values)
    return xxhash64(*(column.cast("bigint") for column in columns))


def bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` to a uniformly distributed bucket id in ``[0, num_buckets)``."""
    return pmod(xxhash64(*keys), lit(num_buckets))


def int_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero; exact over the full 64-bit range."""
    return call_function("div", dividend, lit(divisor))
