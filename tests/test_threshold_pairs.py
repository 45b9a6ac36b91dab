import csv
import math

import numpy as np
import pytest

from emberkit.operators.vectors.threshold import Bands, ThresholdJoin
from emberkit.runtime import materialize, create_local_df
from tests.made_up import write_table
from tests.support import text_of, l2_normalize


@pytest.fixture(scope="module")
def vectors() -> np.ndarray:
    """Generate loose clusters, with a third of the vectors in one dense cluster to skew buckets."""
    rng = np.random.default_rng(0)
    loose_clusters = rng.normal(size=(200, 12)).repeat(8, axis=0) + 0.5 * rng.normal(
        size=(1_600, 12)
    )
    return np.vstack([loose_clusters, 1 + 0.75 * rng.normal(size=(800, 12))])


def make_threshold_join(spark, keyed_vectors) -> ThresholdJoin:
    rows = [(key, list(vector)) for key, vector in keyed_vectors]
    return ThresholdJoin(
        create_local_df(spark, rows, "key bigint, v array<double>"), "key", "v"
    )


def brute_force_pairs(vectors: np.ndarray, threshold: float) -> dict:
    cosines = l2_normalize(vectors) @ l2_normalize(vectors).T
    return {
        (a, b): cosines[a, b]
        for a, b in np.argwhere(np.triu(cosines >= threshold, 1)).tolist()
    }


def test_skewed_buckets_are_split_without_changing_pairs(spark, vectors, limit_tasks):
    join = make_threshold_join(spark, enumerate(vectors))
    exact_pairs = brute_force_pairs(vectors, 0.85)
    assert join.bands(0.85, 0.95) == Bands(bits=4, count=5)
    pairs_df = materialize(join.pairs(0.85, recall=0.95))
    actual = sorted(pairs_df.collect())
    assert (
        0.95 * len(exact_pairs)
        <= len({row[:2] for row in actual})
        == len(actual)
        < len(exact_pairs)
    )
    assert all(math.isclose(row.cosine, exact_pairs[row[:2]]) for row in actual)
    recall_stats = join.measured_recall(pairs_df, 0.85, probes=len(vectors)).first()
    assert recall_stats[:2] == (2 * len(exact_pairs), 2 * len(actual))

    limit_tasks(150)
    reversed_join = make_threshold_join(spark, list(enumerate(vectors))[::-1])
    assert sorted(reversed_join.pairs(0.85, recall=0.95).collect()) == actual
    assert {
        row[:2] for row in reversed_join.pairs(0.85, recall=1).collect()
    } == exact_pairs.keys()


def test_candidate_pair_fraction_decreases_with_dataset_size():
    band_configs = [
        Bands.for_recall(0.995, 0.75, 10**exponent) for exponent in (5, 7, 9)
    ]
    fractions = [bands.count / 2**bands.bits for bands in band_configs]
    assert (
        fractions[0] < 0.2
        and fractions[1] < fractions[0] / 10
        and fractions[2] < fractions[1] / 10
    )
