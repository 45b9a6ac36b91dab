"""Kernel regression of a window's next change on the history of its symbol and horizon.

The estimate is the mean of the historical windows' next changes ``y``, weighted by
``exp(sharpness * r)``, where r is the Pearson correlation between the current and historical
window. All windows must be usable.
"""

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from emberkit.functions.arrays import (
    to_list_array,
    to_matrix,
    sum_rows_by,
    normalize_rows,
)
from emberkit.operators.ordering import top_k_per_group
from emberkit.operators.tiles import map_tiles
from emberkit.operators.vectors.kmeans import nearest_centres
from emberkit.operators.vectors.nearest import best, candidates
from emberkit.runtime import materialize

SERIES_KEY = ["symbol", "horizon"]
WINDOW_KEY = ["symbol", "split", "horizon", "sample_no"]

_TILE_SIZE = 8_192
_BATCH_SIZE = 256
_VOTES_SCHEMA = "split string, sample_no bigint, weighted double, weight double"


def standardized(windows: np.ndarray) -> np.ndarray:
    """Centre and scale rows so that their inner products are Pearson correlations."""
    return normalize_rows(
        windows - (windows / windows.shape[1]).sum(axis=1, keepdims=True)
    )


def _compute_votes(current, sum_batch) -> dict:
    """Standardize a block of windows and apply ``sum_batch`` to them in batches."""
    vectors = standardized(to_matrix(current["changes"]))
    batches = np.array_split(vectors, 1 + len(vectors) // _BATCH_SIZE)
    weighted_sum, total_weight = map(np.concatenate, zip(*map(sum_batch, batches)))
    ids = {name: current[name] for name in ("split", "sample_no")}
    return {**ids, "weighted": weighted_sum, "weight": total_weight}


def _weighted_means(
    current: DataFrame, history: DataFrame, partial_sums: DataFrame
) -> DataFrame:
    """Combine per-tile sums into weighted means; windows without history get a null estimate."""
    all_windows = partial_sums.unionByName(
        current.select(*WINDOW_KEY), allowMissingColumns=True
    )
    means = all_windows.groupBy(*WINDOW_KEY).agg(
        (F.sum("weighted") / F.sum("weight")).alias("mean")
    )
    history_stats = history.groupBy(*SERIES_KEY).agg(
        count("*").alias("compared"), F.min("y").alias("low"), F.max("y").alias("high")
    )
    return means.join(history_stats, SERIES_KEY, "left").select(
        *WINDOW_KEY,
        zeroifnull("compared").alias("compared"),
        least(greatest("mean", "low"), "high").alias("estimate"),
    )


def kernel_estimates(
    current: DataFrame, history: DataFrame, sharpness: float = 2.0
) -> DataFrame:
    """Compute ``(symbol, split, horizon, sample_no, compared, estimate)`` from the full history.

    Both sums of the weighted mean are additive, so each tile emits two partial sums per window.
    """

    def sum_tile(current_block, history_block):
        history_vectors = standardized(to_matrix(history_block["changes"]))
        targets = history_block["y"].to_numpy()

        def sum_batch(vectors):
            weights = np.exp(sharpness * (vectors @ history_vectors.T))
            return weights @ targets, weights.sum(axis=1)

        return _compute_votes(current_block, sum_batch)

    partial_sums = map_tiles(
        current.select(*WINDOW_KEY, "changes"),
        history.select(*SERIES_KEY, "sample_no", "changes", "y"),
        sum_tile,
        _VOTES_SCHEMA,
        ids=("sample_no", "sample_no"),
        side=_TILE_SIZE,
        by=SERIES_KEY,
    )
    return _weighted_means(current, history, partial_sums)


def _cell_sums(history_block, pivots) -> dict:
    """Assign windows to the nearest pivot's cell and sum 1, y, vector and y * vector per cell."""
    vectors = standardized(to_matrix(history_block["changes"]))
    cells, _ = nearest_centres(vectors, standardized(to_matrix(pivots["changes"])))
    y = history_block["y"].to_numpy()[:, None]
    sums = sum_rows_by(
        cells, np.hstack([np.ones_like(y), y, vectors, y * vectors]), len(pivots)
    )
    non_empty = np.flatnonzero(sums[:, 0])
    return {
        "cell": pivots["place"].take(non_empty),
        "sums": to_list_array(sums[non_empty]),
    }


def _summarize_history(history: DataFrame, cells: int) -> DataFrame:
    """Aggregate history into up to ``cells`` ``(symbol, horizon, cell, sums)`` rows per series."""
    history_windows = history.select(*SERIES_KEY, "sample_no", "changes", "y")
    pivots = materialize(
        top_k_per_group(
            history_windows, SERIES_KEY, [xxhash64("sample_no"), "sample_no"], cells
        )
    )
    partial_sums = map_tiles(
        history_windows,
        pivots,
        _cell_sums,
        "cell int, sums array<double>",
        ids=("sample_no", "place"),
        side=_TILE_SIZE,
        by=SERIES_KEY,
        split_right=False,
    )
    total = vector_to_array(Summarizer.sum(array_to_vector("sums")))
    return materialize(
        partial_sums.groupBy(*SERIES_KEY, "cell").agg(total.alias("sums"))
    )


def approximate_kernel_estimates(
    current: DataFrame, history: DataFrame, sharpness: float = 2.0, cells: int = 256
) -> DataFrame:
    """Approximate :func:`kernel_estimates` in time linear in the number of windows.

    Each historical window is assigned to the most similar of ``cells`` pivot windows. The kernel
    is expanded to first order around each cell's mean, as in the fast Gauss transform, so only
    four sums are needed per cell. The result is exact for a history of at most ``cells`` windows.
    """

    def sum_tile(current_block, summary):
        sums = to_matrix(summary["sums"])
        counts, target_sums = sums[:, 0], sums[:, 1]
        vector_sums, target_vector_sums = np.hsplit(sums[:, 2:], 2)
        centroids = vector_sums / counts[:, None]
        slopes = sharpness * (target_vector_sums - target_sums[:, None] * centroids)

        def sum_batch(vectors):
            weights = np.exp(sharpness * (vectors @ centroids.T))
            return (weights * (target_sums + vectors @ slopes.T)).sum(
                axis=1
            ), weights @ counts

        return _compute_votes(current_block, sum_batch)

    partial_sums = map_tiles(
        current.select(*WINDOW_KEY, "changes"),
        _summarize_history(history, cells),
        sum_tile,
        _VOTES_SCHEMA,
        ids=("sample_no", "cell"),
        side=_TILE_SIZE,
        by=SERIES_KEY,
    )
    return _weighted_means(current, history, partial_sums)


def find_similar_windows(
    current: DataFrame, history: DataFrame, k: int = 5
) -> DataFrame:
    """Find the ``k`` most correlated historical windows per ``current`` window of one split."""
    vector = col("changes").alias("vec")
    sample_no = col("sample_no")
    candidate_matches = candidates(
        current.select(
            *SERIES_KEY, sample_no.alias("query"), vector, lit(k).alias("wanted")
        ),
        history.select(*SERIES_KEY, struct(sample_no, "y").alias("item"), vector),
        by=SERIES_KEY,
        prepare=standardized,
        decimals=9,
        side=_TILE_SIZE,
    )
    return best(candidate_matches, k, SERIES_KEY).select(
        *SERIES_KEY,
        col("query").alias("sample_no"),
        "place",
        col("item.sample_no").alias("match_no"),
        col("score").alias("correlation"),
        col("item.y").alias("match_y"),
    )
