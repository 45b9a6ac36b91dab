"""Compute the log-likelihood gain from moving a word to another class in a class bigram model.

Let ``bigram_counts[c, d]`` be the number of times class c precedes class d, and
``f(x) = x log x``. The class-dependent part of the log likelihood is the sum of f over all cells,
minus twice its sum over the row totals (Brown et al., 1992; Kneser and Ney, 1993). Moving a word
changes two rows and two columns.
"""

import numpy as np


def _xlogx_delta(count: np.ndarray, increment: np.ndarray) -> np.ndarray:
    """Compute ``f(count + increment) - f(count)`` without losing precision on very large counts."""
    safe_count = np.maximum(count, 1)
    return increment * np.log(np.maximum(count + increment, 1)) + count * np.log1p(
        increment / safe_count
    )


def log_likelihood(bigram_counts: np.ndarray) -> float:
    """Return the part of the model's log likelihood that depends on the class assignment."""
    return (
        _xlogx_delta(0, bigram_counts).sum()
        - 2 * _xlogx_delta(0, bigram_counts.sum(axis=1)).sum()
    )


def _row_likelihood_deltas(
    bigram_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return the increase in the sum of f from adding each word's counts to each bigram row."""
    deltas = np.zeros(word_counts.shape)
    for cells, column in zip(bigram_counts.T, word_counts.T):
        words = np.flatnonzero(column)
        unique_counts, inverse = np.unique(column[words], return_inverse=True)
        deltas[words] += _xlogx_delta(cells, unique_counts[:, None])[inverse]
    return deltas


def exchange_gains(
    bigram_counts: np.ndarray,
    current: np.ndarray,
    right: np.ndarray,
    left: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the exact log-likelihood change from moving each word (row) to each class (column).

    Each move is evaluated with all other words fixed. ``current`` is the word's current class.
    ``right`` and ``left`` count the other words that follow and precede it, by class, and
    ``self_counts`` counts how often it follows itself.
    """
    words = np.arange(len(current))
    diagonal = bigram_counts.diagonal()
    totals = bigram_counts.sum(axis=1)
    word_counts = right.sum(axis=1) + self_counts
    intra_class = right + left + self_counts[:, None]
    move_gain = _row_likelihood_deltas(bigram_counts, right) + _row_likelihood_deltas(
        bigram_counts.T, left
    )
    move_gain += (
        _xlogx_delta(diagonal, intra_class)
        - _xlogx_delta(diagonal, right)
        - _xlogx_delta(diagonal, left)
    )
    move_gain -= 2 * _xlogx_delta(totals, word_counts[:, None])
    stay_gain = _xlogx_delta(
        diagonal[current] - intra_class[words, current], intra_class[words, current]
    )
    stay_gain -= 2 * _xlogx_delta(totals[current] - word_counts, word_counts)

    # The two cells shared by the old and new class lose some bigrams before they gain others.
    for cells, removed, added in (
        (bigram_counts[current], right, left),
        (bigram_counts.T[current], left, right),
    ):
        remaining = cells - removed
        added = added[words, current, None]
        move_gain += _xlogx_delta(remaining, added) - _xlogx_delta(cells, added)
        restore_gain = _xlogx_delta(remaining, removed)
        stay_gain += restore_gain.sum(axis=1) - restore_gain[words, current]
    move_gain[words, current] = stay_gain
    return move_gain - stay_gain[:, None]
