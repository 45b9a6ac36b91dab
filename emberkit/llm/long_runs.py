"""Periodic run detection for texts too long for one dictionary of basic factors, inside a task.

A dictionary takes about 100 bytes per word, so it is built for one window of words at a time.
Windows overlap enough to detect the start of every short-period run. A long-period run contains so
many basic factors of that length that it is enough to find the next occurrence of a few evenly
spaced ones. Both kinds of candidate are then extended over the whole text, so no run is truncated.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from emberkit.llm.basic_factors import find_runs
from emberkit.llm.words import Words, join_as_bytes

WINDOW_WORDS = 1 << 19

_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")
_PIECE_BYTES = 1 << 20


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the number of equal leading bytes, in time proportional to that number."""
    size, matched = min(len(left), len(right)), 0
    while matched < size:
        end = min(size, matched + min(matched + 64, _PIECE_BYTES))
        if (mismatches := left[matched:end] != right[matched:end]).any():
            return matched + int(mismatches.argmax())
        matched = end
    return size


class LongText:
    """A text of ``count`` words delimited by single spaces, with a four-byte offset per word."""

    def __init__(self, text: pa.Buffer | bytes):
        self._spelled = bytearray(b" ")
        space_offsets = [np.zeros(1, np.uint32)]
        start = 0
        while start < len(text):
            boundary = _WHITESPACE_RE.search(text, start + _PIECE_BYTES)
            end = boundary.end() if boundary else len(text)
            if len(words := self._words(text[start:end]).flat):
                chunk = join_as_bytes(words, b" ") + b" "
                chunk_offsets = np.flatnonzero(
                    np.frombuffer(chunk, np.uint8) == ord(" ")
                )
                space_offsets.append(
                    (len(self._spelled) + chunk_offsets).astype(np.uint32)
                )
                self._spelled += chunk
            start = end
        self._bytes = np.frombuffer(self._spelled, np.uint8)
        # Word i lies between the byte offsets _spaces[i] and _spaces[i + 1].
        self._spaces = np.concatenate(space_offsets)
        self.count: int = len(self._spaces) - 1

    @staticmethod
    def _words(chunk: pa.Buffer | bytes) -> Words:
        return Words(pa.array([bytes(chunk)]).view(pa.string()))

    def _place(self, word_index: int) -> int:
        return int(self._spaces[min(word_index, self.count)])

    def _word_from(self, byte_offset: int) -> int:
        return int(self._spaces.searchsorted(np.uint32(byte_offset)))

    def _factor(self, start: int, end: int) -> memoryview:
        return memoryview(self._spelled)[self._place(start) : self._place(end) + 1]

    def _extended(self, word_index: int, period: int) -> tuple[int, int]:
        """Return the start and end of the maximal span with ``period`` around a repeat at ``word_index``."""
        left = self._place(word_index)
        right = self._place(word_index + period)
        suffix_len = _common_prefix_length(
            self._bytes[:left][::-1], self._bytes[:right][::-1]
        )
        prefix_len = _common_prefix_length(self._bytes[left:], self._bytes[right:])
        return (
            self._word_from(left - suffix_len),
            self._word_from(right + prefix_len) - 1,
        )

    def _in_window(
        self, window_start: int, window_end: int, max_period: int, *thresholds: int
    ) -> np.ndarray:
        """Find the runs with periods up to ``max_period`` that start in ``[window_start, window_end)``."""
        min_length, min_repeats = thresholds
        # Include the preceding word to check whether a run actually starts inside the window.
        left = max(0, window_start - 1)
        right = window_end + max(min_length, min_repeats * max_period)
        words = self._words(self._factor(left, right))
        start, _, period = runs = find_runs(words.codes, words.text_of, *thresholds)
        start += left
        start, length, period = runs = runs[
            :, (start >= window_start) & (start < window_end) & (period <= max_period)
        ]
        for truncated in np.flatnonzero(start + length == right):
            length[truncated] = (
                self._extended(start[truncated], period[truncated])[1]
                - start[truncated]
            )
        return runs

    def _from_anchors(
        self, prev_max_period: int, length: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield maximal spans with periods above ``prev_max_period``, seeded by factors of ``length``."""
        covered_end = 0
        for anchor in range(0, self.count - length, max(1, length // 3)):
            if anchor + length <= covered_end:
                continue
            factor = self._factor(anchor, anchor + length)
            limit = self._place(anchor + 2 * length)
            next_match = self._spelled.find(factor, self._place(anchor) + 1, limit + 1)
            if (
                next_match >= 0
                and (period := self._word_from(next_match) - anchor) > prev_max_period
            ):
                start, end = self._extended(anchor, period)
                covered_end = end - period
                yield start, end - start, period

    def runs(
        self, min_length: int, min_repeats: int, window_size: int = WINDOW_WORDS
    ) -> np.ndarray:
        """Return the same runs as ``find_runs`` on the whole text, regardless of ``window_size``."""
        # Use the largest power of two that keeps the overlap within an eighth of a window.
        max_period = 1 << max(1, window_size // (8 * min_repeats)).bit_length() - 1
        results = [np.zeros((3, 0), np.int64)]
        for offset in range(0, self.count, window_size):
            results.append(
                self._in_window(
                    offset, offset + window_size, max_period, min_length, min_repeats
                )
            )
        while max_period * min_repeats < self.count:
            # With only three repeats, a factor of nearly twice the period could miss all anchors.
            prev_max_period = max_period
            max_period = (
                2 * max_period
                if min_repeats > 3
                else max_period + max(1, max_period // 2)
            )
            for start, length, period in self._from_anchors(
                prev_max_period, max_period
            ):
                if length >= max(min_length, min_repeats * period):
                    results.append(np.array([[start], [length], [period]]))
        start, _, period = runs = np.hstack(results)
        return runs[:, np.lexsort((period, start))]

    def without(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[int, pa.StringArray]:
        """Remove the given word ranges and return the number of words removed and the remaining text."""
        order = np.argsort(starts)
        keep_starts = np.append(0, np.maximum.accumulate(ends[order]))
        keep_ends = np.append(starts[order], self.count)
        non_empty = keep_starts < keep_ends
        remaining = bytearray()
        for start, end in zip(keep_starts[non_empty], keep_ends[non_empty]):
            remaining += self._factor(start, end)[1:]
        offsets = pa.py_buffer(np.array([0, max(0, len(remaining) - 1)], np.int32))
        text = pa.StringArray.from_buffers(1, offsets, pa.py_buffer(remaining))
        return self.count - int((keep_ends - keep_starts)[non_empty].sum()), text
