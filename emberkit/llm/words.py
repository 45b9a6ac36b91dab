"""Executor-side text batching, tokenization and hashing on Arrow and NumPy arrays."""

import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

_SLICE_BYTES = 4 << 20
_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so each holds at most ``size`` bytes of ``text``, excluding its last row.

    A text larger than ``size`` gets its own batch.
    """
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        batch_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // size
        is_batch_start = (np.diff(batch_ids, prepend=-1) > 0) | (sizes > size)
        for start, end in pairwise([*np.flatnonzero(is_batch_start), len(batch)]):
            yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain memory that Arrow has freed.
    pa.default_memory_pool().release_unused()


def map_texts(
    df: DataFrame, measure: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the columns in ``schema``, computed by ``measure``."""
    passthrough_schema = df.drop("text").schema

    def process_batches(batches):
        for batch in split_batches(batches):
            passthrough_cols = {name: batch[name] for name in passthrough_schema.names}
            yield pa.record_batch({**passthrough_cols, **measure(batch["text"])})

    return df.mapInArrow(
        process_batches, StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    )


def split_into_lists(
    values: pa.Array | np.ndarray, lengths: np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def split_into_byte_strings(data: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Split the bytes of ``data`` into consecutive byte strings of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def join_as_bytes(strings: pa.Array, separator: bytes = b"") -> bytes:
    """Concatenate non-null strings into UTF-8 bytes."""
    as_list = split_into_lists(strings.cast(pa.binary()), np.array([len(strings)]))
    return pc.binary_join(as_list, separator)[0].as_py()


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Mark which of ``size`` positions fall in a window of ``width``. ``starts`` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class Words:
    """A flattened array of the words in non-null texts, split on ASCII whitespace.

    ``flat`` holds the words, ``text_of`` the index of each word's text, and ``counts`` the number
    of words in each text. Texts may also be passed as pre-tokenized lists of words.
    """

    def __init__(self, texts: pa.Array):
        tokens = (
            texts if pa.types.is_list(texts.type) else pc.ascii_split_whitespace(texts)
        )
        is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
        self.flat: pa.Array = tokens.flatten().filter(is_nonempty)
        self.text_of: np.ndarray = pc.list_parent_indices(tokens).to_numpy()[
            is_nonempty
        ]
        self.counts: np.ndarray = np.bincount(self.text_of, minlength=len(texts))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.flat.dictionary_encode()

    @property
    def distinct(self) -> pa.Array:
        """The distinct words, used to avoid repeating work for every occurrence."""
        return self._encoded.dictionary

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in :attr:`distinct`."""
        return self._encoded.indices.to_numpy()

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words within a single text."""
        end_text_ids = self.text_of[width - 1 :]
        return np.flatnonzero(self.text_of[: len(end_text_ids)] == end_text_ids)

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` by text."""
        return np.bincount(self.text_of, values, len(self.counts)).astype(np.int64)


def is_long_text(texts: pa.Array, size: int | None = None) -> bool:
    """Return whether ``texts`` is a single text over ``size`` bytes (default ``_SLICE_BYTES``)."""
    return len(texts) == 1 and pc.binary_length(texts)[0].as_py() > (
        size or _SLICE_BYTES
    )


def _split_at_whitespace(text: pa.Buffer, size: int) -> Iterator[pa.Array]:
    """Split ``text`` into chunks that end at the first whitespace after ``size`` bytes."""
    data, start = np.frombuffer(text, np.uint8), 0
    while start < len(data):
        match = _WHITESPACE_RE.search(text, start + size)
        end = match.end() if match else len(data)
        yield split_into_byte_strings(data[start:end], np.array([end - start])).view(
            pa.string()
        )
        start = end


def segments(
    texts: pa.Array, before: int = 0, after: int = 0, size: int | None = None
) -> Iterator[tuple[Words, slice]]:
    """Tokenize ``texts`` in bounded memory, yielding ``(words, core_slice)`` for each segment.

    Only a long text (see :func:`is_long_text`) yields multiple segments. Every word belongs to
    exactly one core slice, with ``before`` and ``after`` words of context where the text has them.
    """
    if not is_long_text(texts, size):
        words = Words(texts)
        yield words, slice(0, len(words.flat))
        return
    buffered, start = pa.array([], pa.string()), 0
    for chunk in _split_at_whitespace(texts[0].as_buffer(), size or _SLICE_BYTES):
        chunk_words = Words(chunk).flat
        end = len(buffered) - after
        if len(chunk_words) and end > max(start, before):
            yield Words(split_into_lists(buffered, np.array([len(buffered)]))), slice(
                start, end
            )
            buffered, start = buffered[end - before :], before
        buffered = pa.concat_arrays([buffered, chunk_words])
    yield Words(split_into_lists(buffered, np.array([len(buffered)]))), slice(
        start, len(buffered)
    )


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return the 128-bit XXH3 hash of each string, as a matrix with two rows of 64-bit halves."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, strings.cast(pa.binary()).to_numpy(False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` consecutive ``hashes``."""
    num_windows = max(0, len(hashes) - width + 1)
    state = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        state += hashes[offset : offset + num_windows]
        state *= np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> np.uint64(32)
    return state
