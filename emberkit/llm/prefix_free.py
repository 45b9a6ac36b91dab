"""Sort suffixes to a fixed depth using prefix-free parsing (Boucher et al., 2019).

A *trigger* is a window of text whose minimum rolling hash is at its first or last position. This
depends only on the window's content, so duplicate text is split at the same boundaries, and every
string of ``depth`` bytes contains a trigger. A *phrase* runs from just after the start of one
trigger to the end of the next. No phrase suffix that includes its trigger is a proper prefix of
another. Text suffixes can therefore be sorted first by the rest of their phrase and then by what
follows in the parse, so the suffixes of a phrase are sorted only once, however often it occurs.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from emberkit.functions.arrays import concatenated_ranges

_HASH_WINDOW_BYTES = 4
_HASH_BASE = np.uint32(0x9E3779B1)

# Bit k of a mask represents the suffix that starts k bytes before an entry's trigger.
MASK_DTYPE = np.dtype(np.uint32)


def _rolling_hashes(data: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(data) - _HASH_WINDOW_BYTES + 1, np.uint32)
    for offset in range(_HASH_WINDOW_BYTES):
        hashes += data[offset : offset + len(hashes)]
        hashes *= _HASH_BASE
    return hashes


def _rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


def _fixed_width_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, dtype: np.dtype
):
    """Extract substrings of ``data`` as zero-padded strings of the fixed-width ``dtype``."""
    rows = sliding_window_view(np.pad(data, (0, dtype.itemsize)), dtype.itemsize)[
        starts
    ]
    rows *= (
        np.arange(dtype.itemsize, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]
    )
    return rows.view(dtype).ravel()


class PrefixFreeParser:
    """Splits texts into parse entries and sorts their suffixes by the first ``depth`` bytes.

    An entry holds a ``phrase``, the number of bytes before its trigger (``lead``), the text after
    the phrase (``next``), the number of those bytes that its suffixes need (``trail``), and its
    document (``doc``).
    """

    def __init__(self, depth: int):
        if not 8 <= depth <= 4_096:
            raise ValueError("the length of a match must be between 8 and 4,096 bytes")
        self.depth = depth
        # The minimum of any 2n - 2 consecutive hashes starts or ends a window of n of them.
        self._hashes = min(
            (depth - _HASH_WINDOW_BYTES + 3) // 2, 8 * MASK_DTYPE.itemsize
        )
        self.trigger_bytes = self._hashes + _HASH_WINDOW_BYTES - 1
        self._reach = depth - self.trigger_bytes
        self.entry = np.dtype(
            [
                ("phrase", f"S{self._hashes - 2 + self.trigger_bytes}"),
                ("lead", "u1"),
                ("next", f"S{self._reach}"),
                ("trail", "<u2"),
                ("doc", "<i8"),
            ]
        )

    def triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the start offsets of the triggers in ``data``."""
        if len(data) < self.depth:
            return np.zeros(0, np.int64)
        hashes = _rolling_hashes(data)
        minima = _rolling_minima(hashes, self._hashes)
        return np.flatnonzero(
            (minima == hashes[: len(minima)]) | (minima == hashes[-len(minima) :])
        )

    def entries(self, data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
        """Build the entries for suffixes that start ``near`` to ``far`` bytes before each trigger."""
        entries = np.empty(len(boundaries), self.entry)
        entries["lead"], entries["doc"] = boundaries["far"], boundaries["doc"]
        entries["trail"] = self._reach - boundaries["near"].astype(np.int64)
        starts = boundaries["trigger"] - boundaries["far"]
        ends = boundaries["trigger"] + self.trigger_bytes
        entries["phrase"] = _fixed_width_substrings(
            data, starts, ends - starts, self.entry["phrase"]
        )
        entries["next"] = _fixed_width_substrings(
            data, ends, entries["trail"], self.entry["next"]
        )
        return entries

    def _dictionary_order(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank the suffixes of the distinct phrases and return ``(ranks, base)``.

        ``ranks[base[e] + k]`` is the rank of the suffix starting k bytes before entry e's trigger.
        """
        phrases, first_idx, phrase_idx = np.unique(
            entries["phrase"], return_index=True, return_inverse=True
        )
        leads = entries["lead"][first_idx].astype(np.int64)
        lookback = concatenated_ranges(np.zeros_like(leads), leads + 1)
        triggers = np.repeat(
            np.arange(len(phrases)) * phrases.itemsize + leads, leads + 1
        )
        suffixes = _fixed_width_substrings(
            phrases.view(np.uint8),
            triggers - lookback,
            lookback + self.trigger_bytes,
            phrases.dtype,
        )
        base = np.cumsum(leads + 1) - (leads + 1)
        return np.unique(suffixes, return_inverse=True)[1], base[phrase_idx]

    def _parse_order(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order of the entries by ``next``, and its longest common prefix array."""
        order = np.lexsort((entries["trail"], entries["next"]))
        next_bytes = entries["next"][order].view(np.uint8).reshape(len(order), -1)
        lcp = np.logical_and.accumulate(next_bytes[1:] == next_bytes[:-1], axis=1).sum(
            axis=1
        )
        trails = entries["trail"][order]
        return order, np.append(0, np.minimum(lcp, np.minimum(trails[1:], trails[:-1])))

    def suffix_array(
        self, entries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort all suffixes of ``entries`` and return ``(entry_idx, lookback, is_group_start)``.

        Suffixes are in lexicographic order, and each starts ``lookback`` bytes before the trigger
        of entry ``entry_idx``. ``is_group_start`` is true unless the suffix shares its first
        ``depth`` bytes with the previous one.
        """
        ranks, base = self._dictionary_order(entries)
        parse_order, lcp = self._parse_order(entries)
        min_lookback = self._reach - entries["trail"][parse_order].astype(np.int64)
        counts = entries["lead"][parse_order] - min_lookback + 1
        parse_rank = np.repeat(np.arange(len(counts)), counts)
        lookback = concatenated_ranges(min_lookback, counts)
        dict_rank = ranks[base[parse_order][parse_rank] + lookback]
        order = np.argsort(dict_rank * len(entries) + parse_rank)
        dict_rank = dict_rank[order]
        parse_rank = parse_rank[order]
        lookback = lookback[order]

        # Row k groups adjacent entries in parse order whose LCP covers a suffix with lookback k.
        required_lcp = self._reach - np.arange(self._hashes - 1)
        group_ids = np.cumsum(lcp < required_lcp[:, None], axis=1, dtype=np.int32)[
            lookback, parse_rank
        ]
        is_group_start = (np.diff(dict_rank, prepend=-1) != 0) | (
            np.diff(group_ids, prepend=-1) != 0
        )
        return parse_order[parse_rank], lookback, is_group_start

    def seen_earlier(self, entries: np.ndarray) -> np.ndarray:
        """Return each entry's bitmask of suffixes whose ``depth``-byte prefix is in an earlier document."""
        entry_idx, lookback, is_group_start = self.suffix_array(entries)
        docs = entries["doc"][entry_idx]
        is_duplicate = (
            docs
            > np.minimum.reduceat(docs, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        )
        return np.bincount(
            entry_idx[is_duplicate], 1 << lookback[is_duplicate], len(entries)
        ).astype(MASK_DTYPE)
