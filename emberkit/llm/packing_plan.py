"""Build a packing plan from a length histogram by non-negative least squares (Krell et al., 2021).

All patterns of a few length buckets that exactly fill the context window are enumerated, and their
repeat counts are fitted to the histogram and rounded. The remaining pieces are packed greedily. The
problem size depends only on the window size, not on the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np


def integer_partitions(
    total: int, num_parts: int, max_part: int
) -> Iterator[tuple[int, ...]]:
    """Yield each partition of ``total`` into ``num_parts`` non-increasing parts in ``[0, max_part]``."""
    if num_parts == 1:
        yield (total,)
        return
    for first in range(min(total, max_part), (total - 1) // num_parts, -1):
        for rest in integer_partitions(total - first, num_parts - 1, first):
            yield first, *rest


def solve_pattern_counts(patterns: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Return the non-negative repeat counts for ``patterns`` that best fit ``target_counts``.

    Each row of ``patterns`` lists length buckets, where bucket 0 is an empty slot. This is the
    Lawson-Hanson active-set method, which selects at most as many patterns as there are buckets, so
    the rounding error stays small.
    """

    def build_design_matrix(pattern_indices: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(target_counts), len(pattern_indices)))
        np.add.at(
            matrix,
            (patterns[pattern_indices], np.arange(len(pattern_indices))[:, None]),
            1,
        )
        return matrix[1:]

    active = np.zeros(0, np.int64)
    counts = np.zeros(0)
    residual = target_counts[1:].astype(np.float64)
    while True:
        gains = np.append(0, residual)[patterns].sum(axis=1)
        if gains.max() <= max(0.1, 1e-7 * target_counts.max()):
            break
        active = np.append(active, gains.argmax())
        counts = np.append(counts, 0)
        while True:
            matrix = build_design_matrix(active)
            unconstrained = np.linalg.solve(
                matrix.T @ matrix, matrix.T @ target_counts[1:]
            )
            if (unconstrained >= 0).all():
                break
            # Step towards the unconstrained solution until a count reaches zero, then drop its pattern.
            steps = np.divide(
                counts,
                counts - unconstrained,
                out=np.full(len(unconstrained), np.inf),
                where=unconstrained < 0,
            )
            counts = np.delete(
                counts + steps.min() * (unconstrained - counts), steps.argmin()
            ).clip(0)
            active = np.delete(active, steps.argmin())
        counts = unconstrained
        prev_residual = residual
        residual = target_counts[1:] - matrix @ unconstrained
        if residual @ residual >= prev_residual @ prev_residual:
            break
    return np.bincount(active, counts, len(patterns))


def _greedy_pattern(histogram: np.ndarray) -> Counter:
    """Choose lengths for one sequence, longest first unless one or two pieces fill it exactly."""
    remaining = histogram.copy()
    capacity = len(histogram) - 1
    pattern = Counter()
    while len(candidates := np.flatnonzero(remaining[: capacity + 1])):
        length = candidates[-1]
        if pattern and length != capacity:
            exact_pair_lengths = candidates[
                remaining[capacity - candidates] > (2 * candidates == capacity)
            ]
            fallback_lengths = candidates[candidates <= capacity - 2 * candidates[0]]
            length = (
                exact_pair_lengths[-1]
                if len(exact_pair_lengths)
                else fallback_lengths[-1] if len(fallback_lengths) else length
            )
        # While plenty of capacity remains, add several pieces of the same length in one step.
        multiplicity = min(remaining[length], max(1, capacity // length - 2))
        pattern[int(length)] += int(multiplicity)
        remaining[length] -= multiplicity
        capacity -= multiplicity * length
    return pattern


class PackingPlan:
    """An assignment of pieces to sequences, where ``histogram[n]`` counts the pieces of length n.

    The window size is the last index of the histogram. Pieces are ranked from 0 by descending
    length. For the least-squares fit, lengths are rounded up to multiples of ``bucket_width``, and
    a sequence holds at most ``depth`` pieces. Each row ``(first_rank, first_sequence,
    multiplicity)`` of ``slots`` assigns the pieces starting at ``first_rank`` to consecutive
    sequences starting at ``first_sequence``, with ``multiplicity`` pieces per sequence.
    """

    def __init__(self, histogram: np.ndarray, bucket_width: int, depth: int):
        self.sequences = 0
        self._slots: list[tuple[int, int, int]] = []
        end_ranks = histogram[::-1].cumsum()[::-1]
        remaining = self._fit(histogram, end_ranks, bucket_width, depth)
        self.fitted_sequences = self.sequences
        while remaining.any():
            pattern = _greedy_pattern(remaining)
            self._repeat(pattern, remaining[max(pattern)], remaining, end_ranks)
        self.slots = np.array(sorted(self._slots), np.int64).reshape(-1, 3)

    def _repeat(
        self,
        pattern: Counter,
        repeats: int,
        remaining: np.ndarray,
        end_ranks: np.ndarray,
    ) -> None:
        """Fill up to ``repeats`` sequences with ``pattern``, updating ``remaining`` in place.

        Length or bucket k has ``remaining[k]`` unassigned ranks just before ``end_ranks[k]``.
        """
        repeats = min(
            repeats,
            *(
                remaining[bucket] // multiplicity
                for bucket, multiplicity in pattern.items()
            ),
        )
        for bucket, multiplicity in pattern.items() if repeats else ():
            self._slots.append(
                (
                    int(end_ranks[bucket] - remaining[bucket]),
                    self.sequences,
                    multiplicity,
                )
            )
            remaining[bucket] -= repeats * multiplicity
        self.sequences += int(repeats)

    def _fit(
        self,
        histogram: np.ndarray,
        end_ranks: np.ndarray,
        bucket_width: int,
        depth: int,
    ) -> np.ndarray:
        """Assign pieces by the rounded least-squares counts and return the unassigned histogram."""
        num_buckets = (len(histogram) - 1) // bucket_width
        length_to_bucket = -(-np.arange(len(histogram)) // bucket_width)
        bucket_starts = np.flatnonzero(np.diff(length_to_bucket, prepend=-1))
        remaining = np.add.reduceat(histogram, bucket_starts)
        bucket_end_ranks = end_ranks[bucket_starts]
        patterns = np.array(list(integer_partitions(num_buckets, depth, num_buckets)))
        counts = np.rint(
            solve_pattern_counts(patterns, remaining[: num_buckets + 1])
        ).astype(np.int64)
        for pattern, repeats in zip(patterns[counts > 0], counts[counts > 0]):
            self._repeat(
                Counter(pattern[pattern > 0].tolist()),
                repeats,
                remaining,
                bucket_end_ranks,
            )
        return np.clip(
            end_ranks - (bucket_end_ranks - remaining)[length_to_bucket], 0, histogram
        )


def assign_sequence_ids(ranks: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Return the zero-based sequence id that a plan's ``slots`` assign to each piece rank."""
    first_ranks, first_sequences, multiplicities = slots.T
    slot_idx = np.searchsorted(first_ranks, ranks, side="right") - 1
    return (
        first_sequences[slot_idx]
        + (ranks - first_ranks[slot_idx]) // multiplicities[slot_idx]
    )
