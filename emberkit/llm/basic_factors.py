"""Finding periodic runs with a dictionary of basic factors, for use inside tasks.

A *basic factor* is a stretch of words whose length is a power of two. Equal ones get equal names,
and a name is made from those of the two halves (Karp, Miller and Rosenberg, 1972). Where a factor
recurs within twice its length, its occurrences form an arithmetic progression, whose step is the
smallest period of the text that they cover. A run with period q that repeats three times or more
shows up so at the first length that reaches q.

A factor that occurs once in its text is part of no longer factor that recurs, and is forgotten. So
ordinary prose is done after three or four lengths, and only one length is in memory at a time.
"""

from collections.abc import Iterator

import numpy as np

from emberkit.functions.arrays import concatenated_ranges

_UNIQUE = -1


def _build_factor_dictionary(codes: np.ndarray, text_of: np.ndarray) -> Iterator[tuple]:
    """For the lengths 1, 2, 4, ...: ``(length, places, steps)`` of the factors that may recur.

    ``places`` lists the occurrences factor by factor, in text order. ``steps`` holds the distance
    from each to its successor in the same text, or 0.
    """
    places = np.arange(len(codes))
    keys = text_of << 32 | codes
    length = 1
    while len(places):
        order = np.argsort(keys, kind="stable")
        places = places[order]
        same = np.diff(keys[order]) == 0
        yield length, places, np.append(np.diff(places) * same, 0)

        follows = np.append(False, same)
        recurs = follows | np.append(same, False)
        names = np.full(len(codes) + 1, _UNIQUE)
        names[places[recurs]] = np.cumsum(~follows[recurs])
        places = np.flatnonzero(
            (names[:-length] != _UNIQUE) & (names[length:] != _UNIQUE)
        )
        keys = names[places] << 32 | names[places + length]
        length = 2 * length


def _find_progressions(
    length: int, places: np.ndarray, steps: np.ndarray
) -> np.ndarray:
    """Rows of ``first``, ``last`` and ``step`` of the maximal progressions that are new here.

    A step of half the ``length`` or less was proposed by a shorter factor already.
    """
    proposes = (2 * steps > length) & (steps <= length)
    changes = np.diff(steps, prepend=0, append=0) != 0
    heads, tails = (
        np.flatnonzero(proposes & edge) for edge in (changes[:-1], changes[1:])
    )
    return np.stack([places[heads], places[tails + 1], steps[heads]])


def _keep_leftmost_progressions(progressions: np.ndarray) -> np.ndarray:
    """One progression per run. The others are copies of it, each starting one word later."""
    first, _, step = ordered = progressions[:, np.argsort(progressions[0])]
    return ordered[
        :, (np.diff(first, prepend=-2) != 1) | (np.diff(step, prepend=0) != 0)
    ]


def _extended(
    codes: np.ndarray, text_of: np.ndarray, ends: np.ndarray, periods: np.ndarray
):
    """Where each period breaks. That is within one period, or its progression had another term."""
    ahead = concatenated_ranges(ends, periods)
    back = ahead - periods.repeat(periods)
    inside = np.minimum(ahead, len(codes) - 1)
    keeps = (
        (ahead == inside)
        & (codes[inside] == codes[back])
        & (text_of[inside] == text_of[back])
    )
    breaks = np.flatnonzero(~keeps)
    return ahead[breaks[breaks.searchsorted(np.cumsum(periods) - periods)]]


def find_runs(
    codes: np.ndarray, text_of: np.ndarray, min_length: int, min_repeats: int
) -> np.ndarray:
    """Rows of ``start``, ``length`` and ``period`` of all runs, by start and then by period.

    ``codes`` are the words of some texts laid end to end, and ``text_of`` numbers their texts.
    """
    runs = [np.zeros((3, 0), np.int64)]
    for length, places, steps in _build_factor_dictionary(codes, text_of):
        first, last, period = _keep_leftmost_progressions(
            _find_progressions(length, places, steps)
        )
        size = _extended(codes, text_of, last + length, period) - first
        long_enough = size >= np.maximum(min_length, min_repeats * period)
        runs.append(np.stack([first, size, period])[:, long_enough])
    start, _, period = found = np.hstack(runs)
    return found[:, np.lexsort((period, start))]
