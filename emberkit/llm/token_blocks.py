"""Dictionary-encoded token blocks for counting words and joining a corpus with a lookup table.

Each block stores a few megabytes of text as a local vocabulary and one compressed code per token.
Blocks are written once to a bucketed table and never shuffled. Only their distinct words are
shuffled, bundled into one row per vocabulary shard. This avoids skew, since even a word that makes
up a third of the corpus is one record per block, and no vocabulary needs to be broadcast.
"""

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, monotonically_increasing_id, octet_length

from emberkit.functions.numbers import bucket
from emberkit.llm.documents import ROW_KEY, select_keyed_texts
from emberkit.llm.words import (
    Words,
    split_into_byte_strings,
    join_as_bytes,
    split_into_lists,
    split_batches,
)
from emberkit.runtime import Bucketed, partition_by_index

BLOCK_BYTES = 6 << 20
# End-of-text sentinel. Words are never empty, so it cannot collide with one.
END_TOKEN = ""

_BLOCKS_PER_SHARD = 4
_MIN_BLOCK_BYTES = 1 << 20
_WHITESPACE_RE = re.compile(rb"[\x20\x09-\x0D]")
_OWNER_COLUMNS = ["row", *ROW_KEY]
_BLOCK_SCHEMA = (
    "block bigint, owners array<struct<row: bigint, doc_id: bigint, text_key: bigint>>, "
    "lengths binary, codes binary, shards binary, "
    "bundles array<struct<shard: int, words: string, counts: binary>>"
)

Result = TypeVar("Result")


def pack(numbers: np.ndarray) -> bytes:
    """Downcast non-negative integers to the smallest dtype, then byte-shuffle and compress them."""
    downcast = numbers.astype(
        np.min_scalar_type(numbers.max(initial=0)).newbyteorder("<")
    )
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(byte_planes.tobytes(), 1)


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress the output of :func:`pack` into an int64 array."""
    data = packed.as_py()
    byte_planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return (
        np.stack(list(byte_planes), axis=1)
        .view(f"<u{data[0]}")
        .ravel()
        .astype(np.int64)
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[tuple[pa.RecordBatch, bool]]:
    """Yield ``(batch, ends_text)`` pairs with about ``size`` bytes of text each.

    A longer text is split at whitespace into single-row batches, and ``ends_text`` is true only
    for the last of them.
    """
    for batch in split_batches(batches, size):
        last_text = batch["text"][-1].as_buffer()
        start = 0
        if len(last_text) <= size:
            yield batch, True
            continue
        if len(batch) > 1:
            yield batch[:-1], True
        while start < len(last_text):
            whitespace = _WHITESPACE_RE.search(last_text, start + size)
            end = whitespace.end() if whitespace else len(last_text)
            segment = pa.array([last_text[start:end].to_pybytes()]).cast(pa.string())
            yield batch[-1:].select(_OWNER_COLUMNS).append_column(
                "text", segment
            ), end == len(last_text)
            start = end


def _to_single_list_array(batch: pa.RecordBatch) -> pa.ListArray:
    return split_into_lists(batch.to_struct_array(), np.array([len(batch)]))


def _release_arrow_memory(result: Result) -> Result:
    """Release unused Arrow pool memory, which NumPy cannot otherwise reuse; return ``result``."""
    pa.default_memory_pool().release_unused()
    return result


def _dictionary_encode_tokens(
    texts: pa.Array, prev_token: str, ends_text: bool
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return token counts per text, token codes with ``prev_token`` first, and the vocabulary."""
    words = _release_arrow_memory(Words(pc.ascii_lower(texts)))
    vocab_tokens = pa.concat_arrays(
        [words.distinct.cast(pa.string()), pa.array([END_TOKEN, prev_token])]
    )
    vocabulary = vocab_tokens.dictionary_encode()
    end_code, prev_code = vocabulary.indices[-2:].to_numpy()
    codes = (
        np.insert(words.codes, np.cumsum(words.counts), end_code)
        if ends_text
        else words.codes
    )
    return words.counts + ends_text, np.append(prev_code, codes), vocabulary.dictionary


def _partition_vocabulary(vocabulary: pa.Array, codes: np.ndarray, shards: int) -> dict:
    """Build a block's ``shards`` and ``bundles`` columns, sharding words by Spark's xxhash64."""
    word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, word_bytes, repeat(42)), np.uint64)
    word_shards = hashes.view(np.int64) % shards
    order, (shard_ids, sizes) = np.argsort(
        word_shards, kind="stable"
    ), np.unique_counts(word_shards)
    counts = np.bincount(codes, minlength=len(vocabulary)).astype("<u4")[order]
    bundles = {
        "shard": shard_ids.astype(np.int32),
        "words": pc.binary_join(split_into_lists(vocabulary.take(order), sizes), " "),
        "counts": split_into_byte_strings(counts, sizes * counts.itemsize),
    }
    return {
        "shards": [pack(word_shards)],
        "bundles": _to_single_list_array(pa.record_batch(bundles)),
    }


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    prev_token = END_TOKEN
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, (batch, ends_text) in enumerate(
        _iter_segments(batches, size), first_block_id
    ):
        lengths, codes, vocabulary = _release_arrow_memory(
            _dictionary_encode_tokens(batch["text"], prev_token, ends_text)
        )
        prev_token = vocabulary[codes[-1]].as_py()
        yield pa.record_batch(
            {
                "block": [block_id],
                "owners": _to_single_list_array(batch.select(_OWNER_COLUMNS)),
                "lengths": [pack(lengths)],
                "codes": [pack(codes)],
                **_release_arrow_memory(
                    _partition_vocabulary(vocabulary, codes[1:], shards)
                ),
            }
        )


def _count_words(bundles: pa.Table) -> pa.Table:
    words = pc.list_flatten(pc.split_pattern(bundles["words"], " "))
    counts = np.frombuffer(
        join_as_bytes(bundles["counts"].combine_chunks()), "<u4"
    ).astype(np.int64)
    grouped = pa.table({"word": words, "count": counts}).group_by(
        "word", use_threads=False
    )
    return grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})


def _lookup_token_values(
    bundles: pa.Table, lookup_table: pa.Table, default: int
) -> pa.Table:
    word_lists = pc.split_pattern(bundles["words"], " ")
    indices = pc.index_in(
        pc.list_flatten(word_lists), lookup_table["word"].combine_chunks()
    )
    values = (
        lookup_table["value"].take(indices).fill_null(default).to_numpy().astype("<i8")
    )
    sizes = pc.list_value_length(word_lists).to_numpy() * values.itemsize
    return bundles.select(["block", "shard"]).append_column(
        "values", split_into_byte_strings(values, sizes)
    )


@dataclass(frozen=True)
class Block:
    """A batch of texts, or a segment of a long text, with a lookup value per distinct token.

    ``codes`` are indices into ``values``. The first code is the token preceding the block and is
    context only. ``lengths`` splits the rest among the ``(row, doc_id, text_key)`` in ``owners``.
    """

    number: int
    owners: pa.RecordBatch
    lengths: np.ndarray
    codes: np.ndarray
    values: np.ndarray


class TokenBlocks:
    """Tokenized ``docs``: each text's ASCII-lowercased words, followed by :data:`END_TOKEN`."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        texts_df = select_keyed_texts(docs, monotonically_increasing_id().alias("row"))
        total_bytes = texts_df.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
        parallelism = min(
            docs.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _MIN_BLOCK_BYTES,
        )
        self._shards = max(
            math.ceil(total_bytes / block_bytes / _BLOCKS_PER_SHARD), parallelism
        )
        encode = partial(
            _encode_blocks,
            size=min(block_bytes, total_bytes // max(1, parallelism)),
            shards=self._shards,
        )
        self._stored = Bucketed(
            texts_df.mapInArrow(encode, _BLOCK_SCHEMA), "block", 2 * self._shards
        )

    def _by_shard(self, df: DataFrame) -> GroupedData:
        return partition_by_index(df, "shard", self._shards).groupBy("shard")

    def _bundles(self, *columns: str) -> GroupedData:
        bundles_df = self._stored.frame.select("block", inline("bundles"))
        return self._by_shard(bundles_df.select("shard", *columns))

    def word_counts(self) -> DataFrame:
        """Return ``(word, count)`` for every distinct token in the corpus."""
        return self._bundles("words", "counts").applyInArrow(
            lambda bundles: _release_arrow_memory(_count_words(bundles)),
            "word string, count bigint",
        )

    def map(
        self,
        lookup_df: DataFrame,
        default: int,
        func: Callable[[Block], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up tokens in the ``(word, value)`` table and apply ``func`` to each block."""

        def process_block(block_table, lookup_results):
            value_bytes = join_as_bytes(
                lookup_results.sort_by("shard")["values"].combine_chunks()
            )
            order = np.argsort(unpack(block_table["shards"][0]), kind="stable")
            values = np.empty(len(order), np.int64)
            values[order] = np.frombuffer(value_bytes, "<i8")
            owners = pa.RecordBatch.from_struct_array(block_table["owners"][0].values)
            lengths, codes = (
                unpack(block_table[name][0]) for name in ("lengths", "codes")
            )
            return func(
                Block(block_table["block"][0].as_py(), owners, lengths, codes, values)
            )

        shard = bucket(self._shards, "word").cast("int").alias("shard")
        lookup_by_shard = self._by_shard(lookup_df.select("word", "value", shard))
        lookup_results = (
            self._bundles("block", "words")
            .cogroup(lookup_by_shard)
            .applyInArrow(
                lambda bundles, lookup_table: _release_arrow_memory(
                    _lookup_token_values(bundles, lookup_table, default)
                ),
                "block bigint, shard int, values binary",
            )
        )
        blocks = self._stored.frame.drop("bundles").groupBy("block")
        lookup_results = self._stored.aligned(lookup_results).groupBy("block")
        return blocks.cogroup(lookup_results).applyInArrow(process_block, schema)

    def discard(self) -> None:
        """Free the stored blocks."""
        self._stored.discard()
