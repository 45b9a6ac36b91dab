"""K-means with cosine distance, run on many groups at once with a separate k per group.

Vectors with the same direction are merged into one weighted point. Centres are initialized from a
group's first k points in a seeded order, and Lloyd's algorithm runs over all points until the share
of reassignments is negligible. Groups that fit in one task are clustered there. Larger groups are
clustered in tiles, with the same update rule and the same result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    greatest,
    isnull,
    lit,
    rint,
    some,
    struct,
    transform,
    when,
    xxhash64,
)

from emberkit.functions.arrays import to_matrix, sum_rows_by, normalize_rows
from emberkit.functions.vectors import (
    divide_by_scalar,
    aggregate_elementwise,
    l2_normalize,
)
from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.operators.tiles import map_tiles
from emberkit.runtime import MaterializedTable, materialize, max_task_rows

MAX_ITERATIONS = 500

_POINTS_PER_TASK = 20_000
_PAIRS_PER_BATCH = 2_000_000
# Compare cosine similarities at 9 decimals so that floating-point error does not break ties.
_SCORE_SCALE = 1e9
_CONVERGENCE_THRESHOLD = 0.002
_UNASSIGNED = -1


def nearest_centres(
    points: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centre's index and cosine similarity per unit vector in ``points``."""
    batches = np.array_split(points, 1 + len(points) * len(centres) // _PAIRS_PER_BATCH)
    closest = np.concatenate([(batch @ centres.T).argmax(axis=1) for batch in batches])
    return closest, np.einsum("ij,ij->i", points, centres[closest])


def _score_points(
    unit_vectors: np.ndarray, centres: np.ndarray, assignments: np.ndarray
) -> dict[str, np.ndarray]:
    """Score each point against the centres.

    Returns the ``closest`` centre, the scaled and rounded similarity to it (``grade``), and the
    cosine ``similarity`` to the currently assigned centre.
    """
    batches = np.array_split(
        unit_vectors, 1 + len(unit_vectors) * len(centres) // _PAIRS_PER_BATCH
    )
    batch_scores = (np.rint(batch @ centres.T * _SCORE_SCALE) for batch in batches)
    closest, best_score = map(
        np.concatenate, zip(*((s.argmax(axis=1), s.max(axis=1)) for s in batch_scores))
    )
    similarity = np.einsum("ij,ij->i", unit_vectors, centres[assignments])
    return {"closest": closest, "grade": best_score, "similarity": similarity}


def _convergence_error() -> ArithmeticError:
    return ArithmeticError(f"k-means did not settle in {MAX_ITERATIONS} passes")


def _cluster_in_task(points):
    """Cluster one whole group in memory, adding each point's final ``label`` and ``similarity``."""
    points = points.sort_by("point")
    unit_vectors = to_matrix(points["direction"])
    weights = points["weight"].to_numpy()
    labels = points["label"].to_numpy()
    for _ in range(MAX_ITERATIONS):
        is_assigned = labels != _UNASSIGNED
        sums = sum_rows_by(
            labels[is_assigned],
            (unit_vectors * weights[:, None])[is_assigned],
            labels.max() + 1,
        )
        scores = _score_points(unit_vectors, normalize_rows(sums), labels)
        gains = np.where(
            is_assigned,
            scores["grade"] - np.rint(scores["similarity"] * _SCORE_SCALE),
            np.inf,
        )
        if (
            is_assigned.all()
            and weights[gains > 0].sum() <= _CONVERGENCE_THRESHOLD * weights.sum()
        ):
            clustered = points.drop_columns("label").append_column("label", [labels])
            return clustered.append_column("similarity", [scores["similarity"]])
        sort_order = np.lexsort((gains, labels))
        gains[sort_order[np.diff(labels[sort_order], prepend=_UNASSIGNED) > 0]] = 0
        labels = np.where(gains > 0, scores["closest"], labels)
    raise _convergence_error()


def _score_tile(points, centres):
    """Run :func:`_score_points` on a subset of centres that may omit a point's assigned centre."""
    centre_labels = centres["label"].to_numpy()
    point_labels = points["label"].to_numpy()
    assignments = np.searchsorted(centre_labels, point_labels).clip(
        max=len(centre_labels) - 1
    )
    scores = _score_points(
        to_matrix(points["direction"]),
        normalize_rows(to_matrix(centres["centre"])),
        assignments,
    )
    return {
        "point": points["point"],
        "closest": centre_labels[scores["closest"]],
        "grade": scores["grade"],
        "similarity": pa.array(
            scores["similarity"], mask=centre_labels[assignments] != point_labels
        ),
    }


def _score_in_tiles(points: DataFrame, by: str, width: int) -> DataFrame:
    """Add ``similarity`` to the assigned centre, the ``closest`` one and reassignment ``gain``."""
    weighted = transform("direction", lambda x: x * col("weight"))
    members = points.filter(col("label") != _UNASSIGNED).withColumn("scaled", weighted)
    centres = members.groupBy(by, "label").agg(
        aggregate_elementwise("sum", "scaled", width).alias("centre")
    )
    tile_scores = map_tiles(
        points.select(by, "point", "label", "direction"),
        materialize(centres),
        _score_tile,
        "point bigint, closest bigint, grade double, similarity double",
        ids=("point", "label"),
        side=_POINTS_PER_TASK,
        by=[by],
    )
    point_scores = tile_scores.groupBy(by, "point").agg(
        F.min(struct(-col("grade"), "closest"))["closest"].alias("closest"),
        F.max("similarity").alias("similarity"),
        (F.max("grade") - rint(F.max("similarity") * _SCORE_SCALE)).alias("gain"),
    )
    return points.join(point_scores, [by, "point"])


def _cluster_in_tiles(points: DataFrame, by: str, width: int) -> DataFrame:
    """Run the distributed equivalent of :func:`_cluster_in_task` on groups of any size."""
    gain = col("gain")
    columns = points.columns
    state = MaterializedTable(points)
    exceeds_threshold = F.sum(
        when(gain > 0, col("weight"))
    ) > _CONVERGENCE_THRESHOLD * F.sum("weight")
    for _ in range(MAX_ITERATIONS):
        scored = MaterializedTable(_score_in_tiles(state.frame, by, width))
        state.discard()
        groups = scored.frame.groupBy(by).agg(
            (some(gain.isNull()) | exceeds_threshold).alias("open")
        )
        unconverged = MaterializedTable(groups.filter("open"))
        if not unconverged.rows:
            return scored.frame.select(*columns, "similarity")
        # Pin each cluster's lowest-gain point to prevent empty clusters.
        anchors = scored.frame.filter(gain.isNotNull()).groupBy(by, "label")
        anchors = anchors.agg(F.min(struct(gain, "point"))["point"].alias("point"))
        anchors = anchors.select(by, "point", lit(True).alias("anchor"))
        flagged = lookup_join(scored.frame, unconverged.frame, by, "left")
        flagged = flagged.join(anchors, [by, "point"], "left")
        should_reassign = col("open") & isnull("anchor") & (gain.isNull() | (gain > 0))
        label = when(should_reassign, col("closest")).otherwise(col("label"))
        state = MaterializedTable(flagged.withColumn("label", label).select(columns))
        scored.discard()
    raise _convergence_error()


def cosine_kmeans(
    df: DataFrame,
    cluster_counts: DataFrame,
    by: str,
    key: str,
    vector_col: str,
    width: int,
    seed: int = 0,
) -> DataFrame:
    """Cluster the non-zero vectors in ``vector_col`` and return ``(key, by, cluster, similarity)``.

    ``cluster_counts`` holds ``(by, k)``. A group gets exactly k non-empty clusters, or one per
    distinct direction if it has fewer. A cluster's id is its smallest ``key``, and ``similarity``
    is the row's cosine similarity to the mean of its cluster's unit vectors.
    """
    # Max-abs scaling first prevents overflow and makes positive multiples exactly equal.
    max_abs = greatest(array_max(vector_col), -array_min(vector_col))
    scaled = df.select(by, key, divide_by_scalar(vector_col, max_abs).alias("scaled"))
    direction = transform(l2_normalize("scaled"), lambda x: rint(x * 1e12) / 1e12 + 0.0)
    normalized = scaled.select(by, key, direction.alias("direction"))
    points = normalized.groupBy(by, "direction").agg(
        count("*").alias("weight"), F.min(key).alias("first")
    )
    seeded_order = [xxhash64(lit(seed), "first"), "first"]
    points = lookup_join(
        with_row_number(points, seeded_order, "point", [by], size="points"),
        cluster_counts,
        by,
    )
    is_initial_centre = col("point") < greatest("k", lit(1))
    points = points.withColumn(
        "label", when(is_initial_centre, col("point")).otherwise(_UNASSIGNED)
    )

    fits_in_task = col("points") <= min(
        _POINTS_PER_TASK, max_task_rows(df.sparkSession)
    )
    schema = points.schema.toNullable().add("similarity", "double")
    clustered = (
        points.filter(fits_in_task).groupBy(by).applyInArrow(_cluster_in_task, schema)
    )
    if not points.filter(~fits_in_task).isEmpty():
        clustered = clustered.unionByName(
            _cluster_in_tiles(points.filter(~fits_in_task), by, width)
        )
    points = materialize(clustered)

    cluster_ids = points.groupBy(by, "label").agg(F.min("first").alias("cluster"))
    assignments = lookup_join(points, cluster_ids, [by, "label"]).select(
        by, "direction", "cluster", "similarity"
    )
    return lookup_join(normalized, assignments, [by, "direction"]).select(
        key, by, "cluster", "similarity"
    )
