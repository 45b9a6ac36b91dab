"""Substring deduplication over sliding word windows, with a count-min sketch as a prefilter.

The first pass adds every window to a count-min sketch, at four bytes per window. The second pass
groups only the candidate duplicates, keyed by a 128-bit hash of their words, to find the first
document containing each. The sketch never underestimates, so there are no false negatives. Each
block deduplicates its windows before the shuffle, so even a passage shared by a third of the corpus
sends only one record per block to its shard.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, nullif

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
from emberkit.llm.words import (
    Words,
    window_coverage_mask,
    split_into_lists,
    segments,
    string_hashes,
    window_hashes,
)
from emberkit.operators.ordering import collect_in_order

_WINDOW_DTYPE = np.dtype([("high", "<u8"), ("low", "<u8"), ("doc", "<i8")])


def _find_first_occurrences(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct windows, each with its earliest document, and the inverse indices."""
    order = np.lexsort((windows["low"], windows["high"]))
    sorted_windows = windows[order]
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (
        np.diff(sorted_windows["high"]) | np.diff(sorted_windows["low"])
    ) != 0
    unique_windows = sorted_windows[is_group_start]
    unique_windows["doc"] = np.minimum.reduceat(
        sorted_windows["doc"], np.flatnonzero(is_group_start)
    )
    inverse = np.empty(len(order), np.int64)
    inverse[order] = np.cumsum(is_group_start) - 1
    return unique_windows, inverse


def _occurs_in_earlier_doc(windows: np.ndarray) -> np.ndarray:
    unique_windows, inverse = _find_first_occurrences(windows)
    return windows["doc"] > unique_windows["doc"][inverse]


def _deduplicate_block(block: Block, width: int) -> BlockCoroutine:
    words = Words(block.texts)
    starts = words.window_starts(width)
    high, low = (
        window_hashes(hash_half[words.codes], width)
        for hash_half in string_hashes(words.distinct)
    )
    freq_levels = yield from count_min.add_and_estimate(block, high[starts])

    starts = starts[freq_levels > 0]
    windows = np.empty(len(starts), _WINDOW_DTYPE)
    windows["high"], windows["low"] = high[starts], low[starts]
    windows["doc"] = block.ranks[words.text_of[starts]]
    unique_windows, inverse = _find_first_occurrences(windows)
    seen_earlier = yield ShardRequests(
        block.shard_of(unique_windows["high"]), unique_windows
    )

    is_duplicate = seen_earlier[inverse] | (
        windows["doc"] > unique_windows["doc"][inverse]
    )
    remove_mask = window_coverage_mask(starts[is_duplicate], width, len(words.flat))
    if block.own:
        remove_mask = remove_mask[block.own]
        words = Words(
            split_into_lists(words.flat[block.own], np.array([len(remove_mask)]))
        )
    n_removed = words.per_text(remove_mask)
    kept_words = split_into_lists(
        words.flat.filter(~remove_mask).cast(pa.string()), words.counts - n_removed
    )
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_words": words.counts,
            "n_removed": n_removed,
            "text": pc.binary_join(kept_words, " "),
        }
    )


def _make_segmentation_spec(width: int) -> SegmentationSpec:
    """Build a spec whose segments include every window overlapping their range of words."""

    def split_text(text: pa.Array, size: int) -> Iterator[tuple[pa.Array, slice]]:
        for words, owned_range in segments(text, width - 1, width - 1, size):
            yield pc.binary_join(
                split_into_lists(words.flat, words.counts), " "
            ), owned_range

    sums = [F.sum(name).alias(name) for name in ("n_words", "n_removed")]
    segment_texts = collect_in_order("offset", nullif("text", lit("")))
    return SegmentationSpec(
        split_text, [*sums, concat_ws(" ", segment_texts).alias("text")]
    )


def remove_repeated_windows(
    docs: DataFrame, width: int = 13, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove duplicate word windows and return ``(doc_id, n_words, n_removed, text)``.

    A word is removed if it is part of ``width`` consecutive words that also occur in a document
    with a smaller id. ``text`` holds the remaining words, joined by single spaces.

    No words are removed from null, empty or short texts, and long texts are not truncated. Rows
    that share an id are not deduplicated against each other, and each produces an output row. Null
    ids sort last. Other columns are ignored, and empty input returns no rows. ``block_bytes`` does
    not affect the result.
    """
    if width < 1:
        raise ValueError("a window needs at least one word")
    lookups = [
        count_min.make_sketch_lookup(2),
        ShardLookup(_WINDOW_DTYPE, np.dtype(bool), _occurs_in_earlier_doc),
    ]
    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    process_block = partial(_deduplicate_block, width=width)
    return run_in_blocks(
        docs,
        process_block,
        lookups,
        _make_segmentation_spec(width),
        schema,
        block_bytes,
    )
