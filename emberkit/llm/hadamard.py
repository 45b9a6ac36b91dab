"""Exact nearest-neighbour search in the Walsh-Hadamard domain, for use inside tasks.

The transform of n integers needs only additions and subtractions, and scales every squared distance
by exactly n. Smooth vectors have most of their energy at low sequencies (the rows with few sign
changes). When squared differences are summed in that order, the partial distance soon exceeds the
best distance so far, and the entry is pruned without reading its remaining coefficients.
"""

import numpy as np


def padded_width(width: int) -> int:
    """Return the smallest power of two that is at least ``width``."""
    return 1 << max(0, width - 1).bit_length()


def _fast_walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    num_rows, size = rows.shape
    for stage in range(size.bit_length() - 1):
        low, high = rows.reshape(num_rows, size >> stage + 1, 2, 1 << stage).transpose(
            2, 0, 1, 3
        )
        rows = np.stack([low + high, low - high], axis=2)
    return rows.reshape(num_rows, size)


def _sequency_order(size: int) -> np.ndarray:
    """Return row indices in sequency order: the bit-reversed Gray code of k for k sign changes."""
    gray = np.arange(size) ^ np.arange(size) >> 1
    order = np.zeros(size, np.int64)
    for bit in range(size.bit_length() - 1):
        order = order << 1 | gray >> bit & 1
    return order


def transform(rows: np.ndarray) -> np.ndarray:
    """Return the unnormalized transform of each zero-padded integer row, in sequency order."""
    size = padded_width(rows.shape[1])
    padded = np.pad(rows, ((0, 0), (0, size - rows.shape[1])))
    return _fast_walsh_hadamard(padded)[:, _sequency_order(size)]


def find_nearest_entries(
    rows: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest entry index and squared distance; ties go to the first entry."""
    spectra = np.ascontiguousarray(transform(rows).T)
    best_index = np.zeros(len(rows), np.int64)
    best_dist = np.full(len(rows), np.iinfo(np.int64).max)
    for entry_index, entry in enumerate(transform(entries)):
        active = np.arange(len(rows))
        partial_dist = np.zeros(len(rows), np.int64)
        for row_coeffs, entry_coeff in zip(spectra, entry):
            partial_dist = partial_dist + (row_coeffs[active] - entry_coeff) ** 2
            is_closer = partial_dist < best_dist[active]
            active = active[is_closer]
            partial_dist = partial_dist[is_closer]
            if not len(active):
                break
        best_index[active], best_dist[active] = entry_index, partial_dist
    return best_index, best_dist // len(spectra)
