"""Per-text counts that quality rules are evaluated on, for use inside tasks."""

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from emberkit.llm.documents import WORD_PATTERN
from emberkit.llm.words import Words, window_coverage_mask, is_long_text, segments

_REPEAT_WINDOW = 3
_WINDOWS_AT_ONCE = 1 << 20


class TextBatch:
    """A batch of non-null texts, lazily split into words or lines."""

    def __init__(self, strings: pa.Array):
        self.strings = strings

    @cached_property
    def words(self) -> Words:
        """The words of all texts."""
        return Words(self.strings)

    def segments(self) -> Iterable[Words]:
        """Return the words, one segment at a time for a long text to limit memory use."""
        if is_long_text(self.strings):
            return (words for words, _ in segments(self.strings))
        return [self.words]

    @cached_property
    def lines(self) -> tuple[pa.Array, np.ndarray]:
        """The non-blank lines, and the index of the text each belongs to."""
        line_lists = pc.split_pattern(self.strings, "\n")
        has_word = pc.match_substring_regex(line_lists.flatten(), WORD_PATTERN)
        text_indices = pc.list_parent_indices(line_lists).filter(has_word).to_numpy()
        return line_lists.flatten().filter(has_word), text_indices

    def count_lines(self, mask: pa.Array | np.ndarray) -> np.ndarray:
        """Count the :attr:`lines` selected by ``mask`` in each text."""
        return np.bincount(self.lines[1][np.asarray(mask)], minlength=len(self.strings))


def _sum_over_words(word_metric: Callable[[pa.Array], pa.Array]) -> Callable:
    return lambda texts: sum(
        w.per_text(np.asarray(word_metric(w.flat))) for w in texts.segments()
    )


def _matches(pattern: str) -> Callable:
    return lambda texts: pc.count_substring_regex(texts.strings, pattern).to_numpy()


def _count_matching_lines(pattern: str) -> Callable:
    return lambda texts: texts.count_lines(
        pc.match_substring_regex(texts.lines[0], pattern)
    )


def _has_letter(words: pa.Array) -> np.ndarray:
    mask = np.array(pc.utf8_is_alpha(words))
    mask[~mask] = pc.match_substring_regex(words.filter(~mask), r"\pL")
    return mask


def _count_duplicate_lines(texts: TextBatch) -> np.ndarray:
    lines, text_indices = texts.lines
    codes = lines.dictionary_encode().indices.to_numpy()
    return texts.count_lines(pd.Series(text_indices << 32 | codes).duplicated())


def _extend_window_keys(window_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
    keys = window_ids.astype(np.int64)
    keys <<= 32
    keys |= codes[: len(window_ids)]
    return keys


def _find_duplicate_keys(keys: np.ndarray) -> np.ndarray:
    """Return each duplicated non-negative key once, in ascending order. Sorts ``keys`` in place."""
    keys.sort()
    is_duplicate = (keys[1:] == keys[:-1]) & (keys[1:] >= 0)
    is_duplicate[1:] &= ~is_duplicate[:-1]
    return keys[1:][is_duplicate]


def _count_repeated_words_in_long_text(texts: TextBatch) -> int:
    """Count words in repeated windows using 16 bytes per word. Non-repeating windows get id -1."""
    encoded = pa.chunked_array(
        [words.flat for words in texts.segments()]
    ).dictionary_encode()
    codes = np.concatenate(
        [np.empty(0, np.int32), *(chunk.indices for chunk in encoded.chunks)]
    )
    del encoded
    window_ids = codes[: max(0, len(codes) - _REPEAT_WINDOW + 1)].copy()
    for offset in range(1, _REPEAT_WINDOW):
        duplicates = np.append(
            _find_duplicate_keys(_extend_window_keys(window_ids, codes[offset:])),
            np.iinfo(np.int64).max,
        )
        for start in range(0, len(window_ids), _WINDOWS_AT_ONCE):
            batch_ids = window_ids[start : start + _WINDOWS_AT_ONCE]
            keys, inverse = np.unique(
                _extend_window_keys(batch_ids, codes[start + offset :]),
                return_inverse=True,
            )
            positions = np.searchsorted(duplicates, keys)
            batch_ids[:] = np.where(duplicates[positions] == keys, positions, -1)[
                inverse
            ]
    is_covered = np.zeros(len(codes), bool)
    for offset in range(_REPEAT_WINDOW):
        is_covered[offset : offset + len(window_ids)] |= window_ids >= 0
    return np.count_nonzero(is_covered)


def _count_words_in_repeated_windows(texts: TextBatch) -> np.ndarray:
    """Count the words covered by windows (n-grams) that repeat within their text.

    Windows are extended one word at a time, and dropped as soon as they no longer repeat.
    """
    if is_long_text(texts.strings):
        return np.array([_count_repeated_words_in_long_text(texts)])
    words = texts.words
    starts = words.window_starts(_REPEAT_WINDOW)
    window_ids = words.text_of[starts]
    for offset in range(_REPEAT_WINDOW):
        window_ids = pd.factorize(
            window_ids * len(words.distinct) + words.codes[starts + offset]
        )[0]
        is_repeated = np.bincount(window_ids)[window_ids] > 1
        starts = starts[is_repeated]
        window_ids = window_ids[is_repeated]
    return words.per_text(window_coverage_mask(starts, _REPEAT_WINDOW, len(words.flat)))


MEASURES: dict[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": lambda texts: sum(words.counts for words in texts.segments()),
    "word_chars": _sum_over_words(pc.utf8_length),
    "n_letter_words": _sum_over_words(_has_letter),
    "n_upper_words": _sum_over_words(pc.utf8_is_upper),
    "n_repeat_words": _count_words_in_repeated_windows,
    "n_symbols": _matches("[#*$%&|<>]"),
    "n_placeholders": _matches("(?i)lorem ipsum"),
    "n_lines": _count_matching_lines(WORD_PATTERN),
    "n_dup_lines": _count_duplicate_lines,
    "n_bullet_lines": _count_matching_lines(r"^\s*[-*•]"),
    "n_ellipsis_lines": _count_matching_lines(r"(\.\.\.|…)\s*$"),
}
