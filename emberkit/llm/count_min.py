"""A count-min sketch (Cormode and Muthukrishnan, 2005) that scales with the corpus.

The sketch is sharded by hash, so it is never broadcast and never saturates. Each block produces a
sparse sketch whose updates hold a 27-bit key, which selects one cell per row, and an increment. A
shard merges the sketches of all blocks by summing them, and estimates each key's count as the
minimum of its cells. Collisions only increase counts, so the sketch never underestimates.
"""

from collections.abc import Generator

import numpy as np

from emberkit.llm.exchange import Block, ShardLookup, ShardRequests

_UPDATE_DTYPE = np.dtype([("key", "<u4"), ("amount", "<u4")])

# In a shard of 600,000 keys, about one in 200 collides with another.
_KEY_BITS = 27

# One odd multiplier for each row of the sketch.
_ROW_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# With three rows, about one in 600 unique keys is falsely reported as a duplicate.
_CELLS_PER_UPDATE = 8


def estimate_counts(updates: np.ndarray, width: int) -> np.ndarray:
    """Sketch ``updates`` with ``width`` cells per row and estimate the count of each one's key."""
    keys = updates["key"].astype(np.uint64)
    increments = updates["amount"].astype(np.float64)
    estimates = np.full(len(keys), np.inf)
    shift = np.uint64(32)
    for multiplier in _ROW_HASH_MULTIPLIERS:
        cells = (
            (keys * np.uint64(multiplier) >> shift) * np.uint64(width) >> shift
        ).view(np.int64)
        np.minimum(estimates, np.bincount(cells, increments)[cells], out=estimates)
    return estimates


def make_sketch_lookup(*thresholds: int) -> ShardLookup:
    """Build a lookup that counts how many ascending ``thresholds`` each key's estimate reaches."""

    def count_thresholds_reached(updates: np.ndarray) -> np.ndarray:
        counts = estimate_counts(updates, _CELLS_PER_UPDATE * len(updates))
        return np.searchsorted(thresholds, counts, side="right").astype(np.uint8)

    return ShardLookup(_UPDATE_DTYPE, np.dtype(np.uint8), count_thresholds_reached)


def add_and_estimate(
    block: Block, hashes: np.ndarray
) -> Generator[ShardRequests, np.ndarray, np.ndarray]:
    """Add a block's 64-bit ``hashes`` to the sketch and return the lookup result for each.

    See :func:`make_sketch_lookup` for the meaning of the results.
    """
    keys = (hashes % 2**_KEY_BITS).view(np.int64)
    sharded_keys = block.shard_of(hashes).astype(np.int64) << _KEY_BITS | keys
    unique_keys, inverse, counts = np.unique(
        sharded_keys, return_inverse=True, return_counts=True
    )
    updates = np.empty(len(unique_keys), _UPDATE_DTYPE)
    updates["key"], updates["amount"] = unique_keys % 2**_KEY_BITS, counts
    thresholds_reached = yield ShardRequests(unique_keys >> _KEY_BITS, updates)
    return thresholds_reached[inverse]
