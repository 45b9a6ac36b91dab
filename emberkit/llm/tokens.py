"""Token ids of texts, from a ``tokenizers`` vocabulary file, for use inside tasks."""

from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from emberkit.llm.words import (
    Words,
    split_into_byte_strings,
    join_as_bytes,
    segments,
    string_hashes,
)

TOKEN_DTYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 2_000

_LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PROBE_TEXT = "It's  12 o'clock,\tÖtzi\r\n said .\x0b\x0c Größe, CamelCase ÀÞàÿ. "


class _WordCache:
    """Words with their ids, in flat arrays that take a fraction of the memory of a dictionary."""

    def __init__(self):
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        # The words' hashes in rising order, each with the row of its word.
        self._hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    def find(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """The ids of each word, or null if it is not remembered."""
        if not len(self._rows):
            return pa.nulls(len(words), pa.binary())
        rows = self._rows.take(self._hashes.searchsorted(hashes), mode="clip")
        return pc.if_else(
            pc.equal(self._words.take(rows), words), self._ids.take(rows), None
        )

    def add(self, words: pa.Array, hashes: np.ndarray, ids: pa.Array) -> None:
        """Remember the short ones of some new words, as far as there is room."""
        short = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        short = short[: _MAX_CACHED_WORDS - len(self._rows)]
        if not len(short):
            return
        short = short[np.argsort(hashes[short])]
        places = self._hashes.searchsorted(hashes[short])
        self._hashes = np.insert(self._hashes, places, hashes[short])
        self._rows = np.insert(
            self._rows, places, len(self._rows) + np.arange(len(short))
        )
        self._words = pa.concat_arrays(
            [self._words, words.take(short).cast(pa.string())]
        )
        self._ids = pa.concat_arrays([self._ids, ids.take(short)])
        pa.default_memory_pool().release_unused()


class Encoder:
    """Encodes texts without special tokens, truncation or padding.

    A lower-casing tokenizer with word ends gives a word the same ids wherever it stands. Then each
    distinct word is encoded once and remembered, which is many times faster than encoding the
    texts. A probe tells whether the tokenizer is of that kind; any other gets whole texts.
    Broadcast the encoder, and a worker keeps its words from one task to the next.
    """

    def __init__(self, tokenizer_file: str | Path):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @cached_property
    def _known(self) -> _WordCache:
        return _WordCache()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def goes_by_words(self) -> bool:
        """Whether encoding word by word gives the tokenizer's own result."""
        added = self._tokenizer.get_added_tokens_decoder().values()
        probe = _PROBE_TEXT + " ".join(token.content for token in added)
        return self._by_words(pa.array([probe]))[0].tolist() == self._ids(probe)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _any_words(self, words: Sequence[str]) -> tuple[list[int], np.ndarray]:
        encoded = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return encoded.ids, np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(words)
        )

    def _plain_words(self, words: Sequence[str]) -> tuple[list[int], np.ndarray]:
        """Lower-case Latin words need no normalising or splitting, and go straight to the model."""
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        ((spelled, _),) = to_bytes.pre_tokenize_str(",".join(words))
        tokens = list(map(self._tokenizer.model.tokenize, spelled.split(",")))
        return [token.id for word in tokens for token in word], np.array(
            list(map(len, tokens))
        )

    def _look_up(self, distinct: pa.Array) -> pa.Array:
        """The ids of each word as bytes, learning the words that are new."""
        hashes = string_hashes(distinct)[0]
        known = self._known.find(distinct, hashes)
        is_new = known.is_null()
        new = distinct.filter(is_new)
        if not len(new):
            return known
        found = np.empty(len(new), object)
        plain = np.array(pc.match_substring_regex(new, f"^[{_LATIN_LETTERS}]+$"))
        for chosen, encode in ((plain, self._plain_words), (~plain, self._any_words)):
            places = np.flatnonzero(chosen)
            for start in range(0, len(places), _WORDS_PER_CALL):
                some = places[start : start + _WORDS_PER_CALL]
                ids, counts = encode(new.take(some).to_pylist())
                found[some] = split_into_byte_strings(
                    np.array(ids, TOKEN_DTYPE), counts * TOKEN_DTYPE.itemsize
                )
        learned = pa.array(found, pa.binary())
        self._known.add(new, hashes[np.array(is_new)], learned)
        return pc.replace_with_mask(known, is_new, learned)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = zip(*(self._of_words(words) for words, _ in segments(texts)))
        return np.concatenate(ids), sum(counts)

    def _of_words(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        # A Latin word is looked up in lower case, and apart from a full stop or comma after it.
        latin = pc.match_substring_regex(words.distinct, f"^[{_LATIN_LETTERS}]+[.,]?$")
        stems = pc.if_else(latin, pc.ascii_rtrim(words.distinct, ".,"), words.distinct)
        last = pc.utf8_slice_codeunits(words.distinct, -1)
        marks = pc.if_else(pc.equal(stems, words.distinct), "", last)
        parts = pa.concat_arrays(
            [pc.if_else(latin, pc.utf8_lower(stems), stems), marks]
        )
        parts = parts.dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        ids = pc.binary_join_element_wise(ids[: len(stems)], ids[len(stems) :], b"")
        ids = ids.take(words.codes)
        counts = words.per_text(
            pc.binary_length(ids).to_numpy() // TOKEN_DTYPE.itemsize
        )
        return np.frombuffer(join_as_bytes(ids), TOKEN_DTYPE), counts

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts`` laid end to end, and how many of them each text has."""
        if self.goes_by_words:
            return self._by_words(texts)
        each = [np.array(self._ids(text), TOKEN_DTYPE) for text in texts.to_pylist()]
        return np.concatenate(each), np.array([len(ids) for ids in each])
