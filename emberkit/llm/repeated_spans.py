"""Suffix-array deduplication of byte substrings, using prefix-free parsing of the whole corpus.

Equal substrings contain the same first trigger, so the suffix array is sharded by trigger and each
task sees only its own shard. A count-min sketch first estimates trigger frequencies, which gives
three cases:

* Unique triggers cannot be part of a duplicate, so their suffixes are not sorted.
* Phrases that end in a repeated trigger are sent to that trigger's shard, once per block.
* Hot triggers would skew a single shard, so each suffix is partitioned by its full substring.
"""

from collections.abc import Generator, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    flatten,
    get,
    transform,
    zip_with,
)

from emberkit.functions.arrays import concatenated_ranges
from emberkit.llm import count_min
from emberkit.llm.exchange import (
    BLOCK_BYTES,
    Block,
    BlockCoroutine,
    ShardLookup,
    ShardRequests,
    SegmentationSpec,
    run_in_blocks,
)
from emberkit.llm.prefix_free import MASK_DTYPE, PrefixFreeParser
from emberkit.llm.words import split_into_byte_strings, join_as_bytes, split_into_lists
from emberkit.operators.ordering import collect_in_order

# A cut is the range of a document's suffixes that start ``far`` to ``near`` bytes before a trigger.
_CUT_DTYPE = np.dtype(
    [("trigger", "<i8"), ("far", "u1"), ("near", "u1"), ("doc", "<i8")]
)

_REPEATED, _CROWDED = 1, 2
_CUT_BATCH_SIZE = 200_000


def _hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each offset in ``starts``."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    state = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        excess_bits = np.uint64(8 * max(0, offset + 8 - length))
        state = pd.util.hash_array(
            state + (uint64_view[starts + offset] << excess_bits)
        )
    return state


def _compute_cuts(
    parser: PrefixFreeParser, data: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return cuts that cover each suffix of at least ``parser.depth`` bytes exactly once."""
    triggers = parser.triggers(data)
    text_idx = np.searchsorted(bounds, triggers, side="right") - 1
    far = np.minimum(np.diff(triggers, prepend=-1) - 1, triggers - bounds[text_idx])
    near = np.maximum(0, triggers + parser.depth - bounds[text_idx + 1])
    cuts = np.empty(len(triggers), _CUT_DTYPE)
    cuts["trigger"], cuts["far"], cuts["near"], cuts["doc"] = (
        triggers,
        far,
        near,
        ranks[text_idx],
    )
    return cuts[near <= far]


def _find_first_occurrences(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct entry, ignoring ``doc``, and the inverse indices."""
    key_width = entries.itemsize - entries["doc"].itemsize
    key_bytes = entries.view(np.uint8).reshape(-1, entries.itemsize)[:, :key_width]
    encoded = split_into_byte_strings(
        key_bytes.ravel(), np.full(len(entries), key_width)
    ).dictionary_encode()
    inverse = encoded.indices.to_numpy()
    return np.flatnonzero(np.diff(np.maximum.accumulate(inverse), prepend=-1)), inverse


def _find_local_first_occurrences(
    parser: PrefixFreeParser, data: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run :func:`_find_first_occurrences` in batches, as a single-character run has a cut per byte."""
    first_idx_batches, inverse_batches = [], []
    for start in range(0, max(1, len(cuts)), _CUT_BATCH_SIZE):
        first_idx, inverse = _find_first_occurrences(
            parser.entries(data, cuts[start : start + _CUT_BATCH_SIZE])
        )
        inverse_batches.append(inverse + sum(map(len, first_idx_batches)))
        first_idx_batches.append(first_idx + start)
    return np.concatenate(first_idx_batches), np.concatenate(inverse_batches)


def _propagate_masks_to_duplicates(
    masks: np.ndarray, cuts: np.ndarray, first_idx: np.ndarray, inverse: np.ndarray
):
    """Expand first-occurrence masks to all cuts; duplicates in later documents are fully masked."""
    full_masks = (2 << cuts["far"].astype(np.int64)) - (
        1 << cuts["near"].astype(np.int64)
    )
    return np.where(
        cuts["doc"] > cuts["doc"][first_idx][inverse], full_masks, masks[inverse]
    ).astype(MASK_DTYPE)


def _query_shards(
    block: Block,
    parser: PrefixFreeParser,
    data: np.ndarray,
    cuts: np.ndarray,
    crowded: np.ndarray,
) -> Generator[ShardRequests, np.ndarray, np.ndarray]:
    """Return, for each cut, a bitmask of its suffixes that match an earlier document."""
    counts = np.where(crowded, cuts["far"].astype(np.int64) - cuts["near"] + 1, 1)
    parent_idx = np.repeat(np.arange(len(cuts)), counts)
    subcuts = cuts[parent_idx]
    is_hot = crowded[parent_idx]
    subcuts["near"] = concatenated_ranges(cuts["near"], counts)
    subcuts["far"][is_hot] = subcuts["near"][is_hot]

    entries = parser.entries(data, subcuts)
    first_idx, inverse = _find_first_occurrences(entries)
    unique_cuts = subcuts[first_idx]
    is_hot = is_hot[first_idx]
    shard_keys = _hashes(data, unique_cuts["trigger"], parser.trigger_bytes)
    shard_keys[is_hot] = _hashes(
        data, (unique_cuts["trigger"] - unique_cuts["far"])[is_hot], parser.depth
    )
    masks = yield ShardRequests(block.shard_of(shard_keys), entries[first_idx])
    return np.bincount(
        parent_idx,
        _propagate_masks_to_duplicates(masks, subcuts, first_idx, inverse),
        len(cuts),
    )


def _remove_spans(
    block: Block, data: np.ndarray, bounds: np.ndarray, starts, length
) -> pa.Table:
    """Build the block's output by removing ``length`` bytes at each of the sorted ``starts``."""
    text_idx = np.searchsorted(bounds, starts, side="right") - 1
    is_span_start = (np.diff(text_idx, prepend=-1) > 0) | (
        np.diff(starts, prepend=0) > length
    )
    text_idx, begin, end = (
        text_idx[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + length,
    )
    if block.own:
        data = data[block.own]
        bounds = np.array([0, len(data)])
        endpoints = np.stack([begin, end]) - block.own.start
        begin, end = endpoints.clip(*bounds)
        text_idx, begin, end = (
            column[begin < end] for column in (text_idx, begin, end)
        )
    run_lengths = np.diff(
        np.column_stack([begin, end]).ravel(), prepend=0, append=len(data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    sizes = np.diff(bounds)
    shift = block.offset - bounds[text_idx]
    spans = pa.StructArray.from_arrays([begin + shift, end + shift], ["start", "end"])
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": sizes,
            "spans": split_into_lists(
                spans, np.bincount(text_idx, minlength=len(sizes))
            ),
            "kept": split_into_byte_strings(
                data[keep_mask], sizes - np.bincount(text_idx, end - begin, len(sizes))
            ),
        }
    )


def _deduplicate_block(block: Block, parser: PrefixFreeParser) -> BlockCoroutine:
    data = np.frombuffer(join_as_bytes(block.texts), np.uint8)
    bounds = np.append(0, np.cumsum(pc.binary_length(block.texts).to_numpy()))
    cuts = _compute_cuts(parser, data, bounds, block.ranks)
    trigger_hashes = _hashes(data, cuts["trigger"], parser.trigger_bytes)
    freq_levels = yield from count_min.add_and_estimate(block, trigger_hashes)

    cuts = cuts[freq_levels >= _REPEATED]
    crowded = freq_levels[freq_levels >= _REPEATED] == _CROWDED
    first_idx, inverse = _find_local_first_occurrences(parser, data, cuts)
    masks = yield from _query_shards(
        block, parser, data, cuts[first_idx], crowded[first_idx]
    )

    masks = _propagate_masks_to_duplicates(masks, cuts, first_idx, inverse)
    is_duplicate = np.zeros(len(data), bool)
    trigger_offsets = cuts["trigger"].copy()
    for bit in range(int(masks.max(initial=0)).bit_length()):
        is_duplicate[trigger_offsets[(masks >> bit & 1) > 0] - bit] = True
    return _remove_spans(
        block, data, bounds, np.flatnonzero(is_duplicate), parser.depth
    )


def _merge_adjacent_spans(spans: Column) -> Column:
    """Merge adjacent spans. ``spans`` must be sorted in ascending order."""
    first_spans = F.filter(
        spans, lambda s, i: ~get(spans, i - 1)["end"].eqNullSafe(s["start"])
    )
    last_spans = F.filter(
        spans, lambda s, i: ~get(spans, i + 1)["start"].eqNullSafe(s["end"])
    )
    return zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last["end"])
    )


def _make_segmentation_spec(length: int) -> SegmentationSpec:
    """Build a spec whose segments include every ``length``-byte substring overlapping their range."""

    def split_text(text: pa.Array, size: int) -> Iterator[tuple[pa.Array, slice]]:
        data = np.frombuffer(text[0].as_buffer(), np.uint8)
        for start in range(0, len(data), size):
            overlap = min(start, length - 1)
            owned_size = min(size, len(data) - start)
            segment = data[start - overlap : start + owned_size + length - 1]
            yield split_into_byte_strings(segment, np.array([len(segment)])), slice(
                overlap, overlap + owned_size
            )

    # Bind the array to a lambda argument so that it is evaluated once rather than once per span.
    spans = transform(
        array(flatten(collect_in_order("offset", "spans"))), _merge_adjacent_spans
    )[0]
    kept_bytes = concat_ws(
        "", collect_in_order("offset", col("kept").cast("string"))
    ).cast("binary")
    aggregations = {"n_bytes": F.sum("n_bytes"), "spans": spans, "kept": kept_bytes}
    return SegmentationSpec(
        split_text, [column.alias(name) for name, column in aggregations.items()]
    )


def remove_repeated_spans(
    docs: DataFrame,
    length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = 20_000,
) -> DataFrame:
    """Remove duplicate byte spans from each document and return ``(doc_id, n_bytes, spans, kept)``.

    A byte of the UTF-8 text is removed if it is part of a ``length``-byte substring that also occurs
    in a document with a smaller id. ``spans`` lists the maximal removed ranges as ``(start, end)``,
    and ``kept`` holds the remaining bytes. A span boundary may split a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Rows that
    share an id are not deduplicated against each other, and each produces an output row. Null ids
    sort last. Other columns are ignored, and empty input returns no rows. ``crowded`` is the
    frequency at which a trigger is treated as a hot key and spread across all shards. Neither it
    nor ``block_bytes`` affects the result.
    """
    parser = PrefixFreeParser(length)
    lookups = [
        count_min.make_sketch_lookup(2, max(2, crowded)),
        ShardLookup(parser.entry, MASK_DTYPE, parser.seen_earlier),
    ]
    schema = (
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, "
        "kept binary"
    )
    process_block = partial(_deduplicate_block, parser=parser)
    return run_in_blocks(
        docs,
        process_block,
        lookups,
        _make_segmentation_spec(length),
        schema,
        block_bytes,
    )
