"""Corpus-wide lookups for the billions of windows in a corpus, without a row per window.

Documents are batched into blocks of bounded size within their input partitions. The blocks are
stored once, compressed and bucketed, so no text is shuffled. A block sends requests to the shards
as compressed arrays and gets the replies in the same order, so no ids or positions are shuffled.

Block processing is written as a generator: it yields :class:`ShardRequests`, receives the replies,
and returns its result. Each step replays it from the start with the replies received so far. No
state is kept between steps, so a failed task can simply be retried.

With n blocks and n shards, n * n direct messages would shrink to one record each on a large corpus.
Messages are therefore always routed through a square grid of relays. A relay batches the requests
from one row of blocks to one column of shards, so each task writes and reads about sqrt(n) messages.

A text larger than a block is split into overlapping segments, each stored as its own block. The
segments keep the document id, so they are not treated as duplicates of each other. Only their
results are shuffled, to be merged per document.
"""

import math
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, octet_length

from emberkit.functions.arrays import hash_longs
from emberkit.llm.documents import texts
from emberkit.runtime import Bucketed, partition_by_index, materialize

BLOCK_BYTES = 4 << 20

_ROW_OVERHEAD_BYTES = 32
_MIN_BLOCK_BYTES = 1 << 19
_COMPRESSION_LEVEL = 3
_BLOCK_SCHEMA = "block bigint, rows binary"
# In a message to a relay, ``onward`` holds the destination shard of each record.
_MESSAGE_SCHEMA = "asker bigint, asked int, payload binary, onward binary"
_RELAY_DTYPE = np.dtype([("shard", "<u4")])


@dataclass(frozen=True)
class Block:
    """A batch of documents sorted by id, and the number of shards available for lookups.

    A segment produces results only for its ``own`` range of words or bytes, which starts at
    ``offset`` in the full text.
    """

    doc_ids: pa.Array
    texts: pa.Array
    shards: int
    own: slice | None = None
    offset: int = 0

    @property
    def ranks(self) -> np.ndarray:
        """The document ids as a NumPy array, with nulls mapped to the maximum so they sort last."""
        return self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the shard for each 64-bit hash, using only its high 32 bits."""
        shift = np.uint64(32)
        return ((hashes >> shift) * np.uint64(self.shards) >> shift).astype(np.int32)


class ShardRequests(NamedTuple):
    """Fixed-width request records and the destination shard of each.

    If the first field is an unsigned integer, it is the *key*. Keys are sent sorted and delta-encoded.
    """

    shards: np.ndarray
    records: np.ndarray

    def order(self) -> np.ndarray:
        """Return the indices that sort the records by shard, then by the top 32 bits of the key."""
        sort_keys = self.shards.astype(np.uint64) << np.uint64(32)
        if key_field := _get_key_field(self.records.dtype):
            keys = self.records[key_field]
            sort_keys |= keys >> 8 * max(0, keys.itemsize - 4)
        return np.argsort(sort_keys, kind="stable")


class ShardLookup(NamedTuple):
    """A shard-side lookup: ``answer`` maps all of a shard's ``question`` records to one ``reply`` each."""

    question: np.dtype
    reply: np.dtype
    answer: Callable[[np.ndarray], np.ndarray]


class SegmentationSpec(NamedTuple):
    """How to split a long text into segments and merge their results.

    ``cut`` maps a text and a size to segments, each with the range it owns. ``joined`` holds the
    aggregate expressions that merge the segment results in ``offset`` order.
    """

    cut: Callable[[pa.Array, int], Iterator[tuple[pa.Array, slice]]]
    joined: Sequence[Column]


BlockCoroutine = Generator[ShardRequests, np.ndarray, pa.Table]


def _get_key_field(dtype: np.dtype) -> str | None:
    return dtype.names[0] if dtype.names and dtype[0].kind == "u" else None


def _serialize_records(records: np.ndarray) -> bytes:
    """Compress each field separately, delta-encoding the key and splitting it into byte planes."""
    parts = [records[name] for name in records.dtype.names or ()] or [records]
    if _get_key_field(records.dtype):
        deltas = np.diff(parts[0], prepend=parts[0].dtype.type(0))
        parts[:1] = deltas.view(np.uint8).reshape(-1, deltas.itemsize).T
    encoder = zstandard.ZstdCompressor(_COMPRESSION_LEVEL).compressobj(records.nbytes)
    flush_block = partial(encoder.flush, zstandard.COMPRESSOBJ_FLUSH_BLOCK)
    return (
        b"".join(encoder.compress(part.tobytes()) + flush_block() for part in parts)
        + encoder.flush()
    )


def _deserialize_records(payload: bytes, dtype: np.dtype) -> np.ndarray:
    data = zstandard.decompress(payload)
    if not dtype.names:
        return np.frombuffer(data, dtype)
    records = np.empty(len(data) // dtype.itemsize, dtype)
    for name, (field_dtype, offset) in dtype.fields.items():
        values = np.frombuffer(data, field_dtype, len(records), offset * len(records))
        if name == _get_key_field(dtype):
            planes = values.view(np.uint8).reshape(field_dtype.itemsize, -1)
            values = np.cumsum(
                np.stack(list(planes), axis=1).view(field_dtype), dtype=field_dtype
            )
        records[name] = values
    return records


def _build_request_messages(
    sender_id: int, requests: ShardRequests, side: int | None = None
) -> pa.Table:
    """Build one message per destination shard, or per relay if the grid's ``side`` is given."""
    order = requests.order()
    receivers = shards = requests.shards[order].astype(np.int32, copy=False)
    if side:
        receivers = int(hash_longs(sender_id)[0]) % side * side + shards // side
    starts = np.flatnonzero(np.diff(receivers, prepend=-1))
    spans = [slice(*bounds) for bounds in pairwise([*starts, len(order)])]
    payloads = [
        _serialize_records(requests.records.take(order[span])) for span in spans
    ]
    routing = [
        _serialize_records(shards[span].view(_RELAY_DTYPE)) if side else None
        for span in spans
    ]
    return pa.table(
        {
            "asker": np.full(len(spans), sender_id, np.int64),
            "asked": receivers[starts],
            "payload": pa.array(payloads, pa.binary()),
            "onward": pa.array(routing, pa.binary()),
        }
    )


def _decode_messages(
    payloads: pa.ChunkedArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated records of all messages and the end offset of each message."""
    parts = [_deserialize_records(payload, dtype) for payload in payloads.to_pylist()]
    return np.concatenate([np.empty(0, dtype), *parts]), np.cumsum(
        [len(part) for part in parts]
    )


def _build_reply_messages(
    messages: pa.Table, results: np.ndarray, ends: np.ndarray
) -> pa.Table:
    payloads = pa.array(
        map(_serialize_records, np.split(results, ends[:-1])), pa.binary()
    )
    replies = messages.select(["asker", "asked"]).append_column("payload", payloads)
    return replies.append_column("onward", pa.nulls(len(messages), pa.binary()))


def _decode_replies(
    requests: ShardRequests, replies: pa.Table, dtype: np.dtype
) -> np.ndarray:
    """Decode ``replies`` and return their records in the original order of ``requests``."""
    decoded, _ = _decode_messages(replies.sort_by("asked")["payload"], dtype)
    results = np.empty(len(requests.shards), dtype)
    results[requests.order()] = decoded
    return results


@dataclass(frozen=True)
class _ShardRouter:
    """Routes requests from about ``count`` blocks to ``count`` shards, and the replies back."""

    count: int

    @property
    def side(self) -> int:
        return math.isqrt(self.count - 1) + 1

    def _by_relay(self, messages: DataFrame, key: str) -> GroupedData:
        keyed_df = messages.withColumn(key, col(key).cast("int"))
        return partition_by_index(keyed_df, key, self.side**2).groupBy(key)

    def replies(self, requests_df: DataFrame, lookup: ShardLookup) -> DataFrame:
        """Run ``lookup`` on the shards and return one reply per message in ``requests_df``."""

        def merge_requests(messages: pa.Table) -> tuple[ShardRequests, np.ndarray]:
            routing, ends = _decode_messages(messages["onward"], _RELAY_DTYPE)
            records, _ = _decode_messages(messages["payload"], lookup.question)
            return ShardRequests(routing["shard"], records), ends

        def forward_requests(messages):
            requests, _ = merge_requests(messages.sort_by("asker"))
            return _build_request_messages(messages["asked"][0].as_py(), requests)

        def run_lookup(messages):
            records, ends = _decode_messages(messages["payload"], lookup.question)
            return _build_reply_messages(messages, lookup.answer(records), ends)

        def route_replies(messages, replies):
            requests, ends = merge_requests(messages := messages.sort_by("asker"))
            return _build_reply_messages(
                messages, _decode_replies(requests, replies, lookup.reply), ends
            )

        by_relay = self._by_relay(requests_df, "asked")
        forwarded_df = partition_by_index(
            by_relay.applyInArrow(forward_requests, _MESSAGE_SCHEMA),
            "asked",
            self.count,
        )
        replies_df = forwarded_df.groupBy("asked").applyInArrow(
            run_lookup, _MESSAGE_SCHEMA
        )
        cogrouped = by_relay.cogroup(self._by_relay(replies_df, "asker"))
        return cogrouped.applyInArrow(route_replies, _MESSAGE_SCHEMA)


def _make_router(size: int, block_bytes: int, cores: int) -> _ShardRouter:
    return _ShardRouter(
        max(math.ceil(size / block_bytes), min(cores, size // _MIN_BLOCK_BYTES))
    )


def _rebatch_by_size(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Regroup rows into tables, ending each with the row that brings it to at least ``size`` bytes."""
    pending, remaining = [], size
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
            + _ROW_OVERHEAD_BYTES
        )
        offsets = np.append(0, np.cumsum(row_sizes))
        start = 0
        while start < len(batch):
            end = min(len(batch), int(offsets.searchsorted(offsets[start] + remaining)))
            pending.append(batch[start:end])
            start, remaining = end, remaining - (offsets[end] - offsets[start])
            if remaining <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining = [], size
    if pending:
        yield pa.Table.from_batches(pending)


def _stored(block_id: int, rows: pa.Table) -> pa.RecordBatch:
    options = pa.ipc.IpcWriteOptions(
        compression=pa.Codec("zstd", _COMPRESSION_LEVEL), use_threads=False
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, rows.schema, options=options) as stream:
        stream.write_table(rows)
    return pa.record_batch(
        {"block": [block_id], "rows": [sink.getvalue().to_pybytes()]}
    )


def _encode_blocks(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``(block, rows)``: a unique block id and its sorted rows as a compressed Arrow stream."""
    for block_id, rows in enumerate(
        _rebatch_by_size(batches, size), TaskContext.get().partitionId() << 32
    ):
        yield _stored(block_id, rows.sort_by("doc_id"))


def _encode_segments(
    batches: Iterable[pa.RecordBatch], size: int, cut: Callable
) -> Iterator[pa.RecordBatch]:
    """Yield a single-row block with a negative id per segment; ``whole`` identifies its source text."""
    ids = count(-1 - (TaskContext.get().partitionId() << 32), -1)
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        text_id, offset = next(ids), 0
        for text, owned in cut(row["text"], size):
            metadata = {
                "first": [owned.start],
                "end": [owned.stop],
                "whole": [text_id],
                "offset": [offset],
            }
            yield _stored(
                next(ids), pa.table({"doc_id": row["doc_id"], "text": text, **metadata})
            )
            offset += owned.stop - owned.start


def _make_block_step(
    process_block: Callable[[Block], BlockCoroutine],
    completed_lookups: Sequence[ShardLookup],
    router: _ShardRouter,
) -> Callable:
    def step(encoded, replies):
        block_id = encoded["block"][0].as_py()
        options = pa.ipc.IpcReadOptions(use_threads=False)
        rows = pa.ipc.open_stream(
            encoded["rows"][0].as_buffer(), options=options
        ).read_all()
        block = Block(
            *(column.combine_chunks() for column in rows.columns[:2]), router.count
        )
        if block_id < 0:
            start, end, text_id, offset = (
                column[0].as_py() for column in rows.columns[2:]
            )
            block = replace(block, own=slice(start, end), offset=offset)
        coroutine = process_block(block)
        requests = next(coroutine)
        try:
            for round_index, lookup in enumerate(completed_lookups):
                round_replies = replies.filter(pc.field("turn") == round_index)
                requests = coroutine.send(
                    _decode_replies(requests, round_replies, lookup.reply)
                )
        except StopIteration as stop:
            if block_id >= 0:
                return stop.value
            segment_result = stop.value.append_column("whole", [[text_id]])
            return segment_result.append_column("offset", [[offset]])
        return _build_request_messages(block_id, requests, router.side)

    return step if completed_lookups else lambda encoded: step(encoded, None)


def run_in_blocks(
    docs: DataFrame,
    process_block: Callable[[Block], BlockCoroutine],
    lookups: Sequence[ShardLookup],
    segmentation: SegmentationSpec,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Run ``process_block`` on every block of ``docs`` and return the combined results.

    ``process_block`` must yield once per lookup. A task needs 30 to 100 times ``block_bytes`` of
    memory, plus a few times the size of the longest text.
    """
    texts_df = texts(docs)
    length = octet_length("text")
    is_long = length > block_bytes
    cores = docs.sparkSession.sparkContext.defaultParallelism
    total_bytes, num_long_texts = texts_df.agg(
        F.sum(length + _ROW_OVERHEAD_BYTES), count_if(is_long)
    ).first()
    router = _make_router(total_bytes or 1, block_bytes, cores)
    encode = partial(_encode_blocks, size=math.ceil((total_bytes or 1) / router.count))
    blocks_df = texts_df.filter(~is_long).mapInArrow(encode, _BLOCK_SCHEMA)
    if num_long_texts:
        encode = partial(_encode_segments, size=block_bytes, cut=segmentation.cut)
        blocks_df = blocks_df.union(
            texts_df.filter(is_long).mapInArrow(encode, _BLOCK_SCHEMA)
        )
    bucketed = Bucketed(blocks_df, "block", router.count)
    reply_dfs = []

    def run_step(predicate: str, output_schema: str) -> DataFrame:
        """Replay blocks matching ``predicate`` with the replies so far and return their next output."""
        step = _make_block_step(process_block, lookups[: len(reply_dfs)], router)
        groups = bucketed.frame.filter(predicate).groupBy("block")
        if reply_dfs:
            replies_df = reduce(DataFrame.unionByName, reply_dfs).withColumnRenamed(
                "asker", "block"
            )
            groups = groups.cogroup(
                bucketed.aligned(replies_df.filter(predicate)).groupBy("block")
            )
        return groups.applyInArrow(step, output_schema)

    for round_index, lookup in enumerate(lookups):
        # Materialize the small replies so that later stages do not depend on this round's large shuffles.
        round_replies_df = materialize(
            router.replies(run_step("true", _MESSAGE_SCHEMA), lookup)
        )
        reply_dfs.append(round_replies_df.withColumn("turn", lit(round_index)))
    if not num_long_texts:
        return run_step("true", schema)
    segments_df = run_step("block < 0", f"{schema}, whole bigint, offset bigint")
    merged_df = (
        segments_df.repartition("whole")
        .groupBy("whole", "doc_id")
        .agg(*segmentation.joined)
    )
    return run_step("block >= 0", schema).unionByName(merged_df.drop("whole"))
