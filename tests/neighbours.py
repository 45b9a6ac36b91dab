"""Validate approximate nearest-neighbour results against a brute-force search."""

import numpy as np

from tests.support import group_by_key, l2_normalize


def assert_near_neighbours(
    rows: list[tuple], vectors: dict, min_recall: float = 0.9
) -> None:
    """Check the ranking, similarities and recall of ``(key, rank, neighbour, cosine)`` rows."""
    index = {key: i for i, key in enumerate(vectors)}
    unit_vectors = l2_normalize(list(vectors.values()))
    neighbours_by_key = group_by_key(sorted(rows))
    k = min(10, len(vectors) - 1)
    hits = 0
    assert neighbours_by_key.keys() == vectors.keys()
    for key, entries in neighbours_by_key.items():
        ranks, neighbours, cosines = zip(*entries)
        exact = unit_vectors @ unit_vectors[index[key]]
        assert ranks == tuple(range(1, k + 1)) and len({key, *neighbours}) == k + 1
        assert list(cosines) == sorted(cosines, reverse=True)
        assert np.allclose(
            cosines,
            exact[[index[neighbour] for neighbour in neighbours]],
            rtol=0,
            atol=1e-9,
        )
        kth_cosine = np.partition(exact, -k - 1)[-k - 1]
        hits += sum(cosine >= kth_cosine - 1e-9 for cosine in cosines)
    assert hits >= min_recall * len(rows)
