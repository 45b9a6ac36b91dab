"""Mergeable community summaries, used to compute the gain of moving a vertex.

A summary is ``(community, size, degree_sum, described, total)``: the member count, the sum of
their degrees, the number of members with attributes, and the sum of their direction vectors. All
are sums, so they are partially aggregated before the shuffle and any community takes one row.

Directions are fixed-point unit vectors, so their sums are exact and independent of row order.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, isnotnull, rint, when

from emberkit.functions.arrays import hyperplane_signs, to_list_array
from emberkit.functions.vectors import dot, aggregate_elementwise
from emberkit.operators.communities.gain import directions

SIGNATURE_BITS = 64

_FIXED_POINT_SCALE = 2**30
# Round similarities to this precision so that edges break ties between equal attributes.
_ROUNDING_SCALE = 1e7


def _compute_direction_and_signature(attrs: pa.Array) -> pa.Array:
    unit_vectors, is_valid = directions(pa.chunked_array([attrs]))
    signature = (
        np.packbits(hyperplane_signs(unit_vectors, SIGNATURE_BITS), axis=1)
        .view("<i8")
        .ravel()
    )
    direction = pc.if_else(
        is_valid,
        to_list_array(np.rint(unit_vectors * _FIXED_POINT_SCALE).astype(np.int64)),
        None,
    )
    return pa.StructArray.from_arrays(
        [direction, signature], ["direction", "signature"]
    )


def with_directions(vertices: DataFrame) -> DataFrame:
    """Replace ``attrs`` with a nullable ``direction`` and a random-hyperplane LSH ``signature``.

    The smaller the angle between two directions, the more bits of their signatures match.
    """
    other_columns = vertices.drop("attrs").columns
    direction_udf = arrow_udf(
        _compute_direction_and_signature, "direction array<bigint>, signature bigint"
    )
    return vertices.withColumn("attrs", direction_udf("attrs")).select(
        *other_columns, "attrs.*"
    )


def summarise_communities(members: DataFrame, width: int) -> DataFrame:
    """Aggregate vertices with ``degree`` and ``direction`` into one summary per ``community``."""
    direction_sum = aggregate_elementwise("sum", "direction", width).cast(
        "array<bigint>"
    )
    return members.groupBy("community").agg(
        count("*").alias("size"),
        F.sum("degree").alias("degree_sum"),
        count("direction").alias("described"),
        when(count("direction") > 0, direction_sum).alias("total"),
    )


def _cosine_to_similarity(cosine: Column) -> Column:
    return rint(_ROUNDING_SCALE / (2 - cosine)) / _ROUNDING_SCALE


def similarity_to_others(is_member: Column) -> Column:
    """Estimate a vertex's total similarity to the other members of a community.

    Expects the vertex's ``direction`` joined to the community's summary. ``is_member`` is 1 if the
    summary includes the vertex, else 0. The estimate uses the mean cosine for every other member.
    It is exact for a single other member or identical ones, and otherwise a slight underestimate,
    since similarity is convex in the cosine.
    """
    num_others = col("described") - is_member
    cosine_sum = dot("direction", "total") / float(_FIXED_POINT_SCALE**2) - is_member
    is_comparable = isnotnull("direction") & (num_others > 0)
    return when(
        is_comparable, num_others * _cosine_to_similarity(cosine_sum / num_others)
    ).otherwise(0.0)


def cohesion_sum() -> Column:
    """Estimate the sum of each member's mean similarity to the others, using the mean cosine."""
    num_with_attrs = col("described").cast("double")
    num_pairs = num_with_attrs * (num_with_attrs - 1)
    cosine_sum = dot("total", "total") / float(_FIXED_POINT_SCALE**2) - num_with_attrs
    cohesion = (
        num_pairs * _cosine_to_similarity(cosine_sum / num_pairs) / (col("size") - 1)
    )
    return when(num_pairs > 0, cohesion).otherwise(0.0)
