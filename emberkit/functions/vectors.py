"""Column expressions for vectors stored as numeric arrays."""

import json
from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    array_min,
    array_remove,
    array_repeat,
    coalesce,
    expr,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    unwrap_udt,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from emberkit.functions.numbers import is_finite


def all_finite(vector: Column | str) -> Column:
    """Check that no element is null, NaN or infinite."""
    # array_contains() supports codegen, unlike forall(), and returns null for a null element.
    nan, pos_inf, neg_inf = (
        lit(literal).cast("float") for literal in ("NaN", "Infinity", "-Infinity")
    )
    has_nan_or_pos_inf = array_contains(vector, nan) | array_contains(vector, pos_inf)
    return (has_nan_or_pos_inf | array_contains(vector, neg_inf)).eqNullSafe(False)


def _not_all_zero(vector: Column | str) -> Column:
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def is_valid_vector(vector: Column | str, width: int) -> Column:
    """Check that ``vector`` has exactly ``width`` elements, all finite and not all zero."""
    is_valid = (F.size(vector) == width) & all_finite(vector) & _not_all_zero(vector)
    return coalesce(is_valid, lit(False))


def zero_non_finite(vector: Column | str) -> Column:
    """Replace null, NaN and infinite elements with 0."""
    return transform(
        vector, lambda x: when(is_finite(x), x).otherwise(lit(0).cast("float"))
    )


def add(left: Column | str, right: Column | str) -> Column:
    """Return the element-wise sum."""
    return zip_with(left, right, lambda x, y: x.cast("double") + y)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def l2_norm(vector: Column | str) -> Column:
    """Return the Euclidean (L2) norm."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def cosine(left: Column | str, right: Column | str) -> Column:
    """Return the cosine similarity of two vectors, or null if either is null or zero."""
    return try_divide(dot(left, right), l2_norm(left) * l2_norm(right))


def divide_by_scalar(vector: Column | str, divisor: Column | str) -> Column:
    """Divide each element by ``divisor``, which is evaluated once rather than per element."""
    return zip_with(vector, array_repeat(divisor, F.size(vector)), lambda x, y: x / y)


def l2_normalize(vector: Column | str) -> Column:
    """Scale ``vector`` to unit length, or return null if it is null or zero."""
    return when(_not_all_zero(vector), divide_by_scalar(vector, l2_norm(vector)))


def aggregate_elementwise(agg_func: str, column: str, width: int) -> Column:
    """Apply the SQL aggregate ``agg_func`` (e.g. ``sum``, ``avg``) element-wise to a vector column.

    One scalar aggregate per element preserves map-side combining, so a hot key's rows are never
    collected into an array.
    """
    return expr(
        f"array({', '.join(f'{agg_func}({column}[{i}])' for i in range(width))})"
    )


def constant_vector(values: Iterable[float]) -> Column:
    """Build an array literal from finite ``values``, passing them to Spark in a single call."""
    return from_json(lit(json.dumps([float(x) for x in values])), "array<double>")


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a Spark ML sparse vector from ascending ``indices`` and their ``values``."""
    # A JSON round trip is the only way to build sparse vectors without leaving the JVM.
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    return from_json(
        to_json(struct(vector)), StructType().add("vector", VectorUDT())
    ).vector


def sparse_entries(vector: Column | str) -> tuple[Column, Column]:
    """Return the ``indices`` and ``values`` of the non-zero elements of a Spark ML vector."""
    vector_struct = unwrap_udt(vector)
    values = vector_struct["values"]
    indices = coalesce(vector_struct["indices"], transform(values, lambda _, i: i))
    return (
        F.filter(indices, lambda _, i: values[i] != 0).alias("indices"),
        array_remove(values, 0.0).alias("values"),
    )
