"""A Hamming-distance self-join using a Gray-order hierarchical index (Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each index node stores the bits common to
all codes in its subtree, as a ``mask`` and a ``pattern``. If two nodes' patterns differ in a bit
that is set in both masks, all of their codes differ in that bit. The number of such bits can only
grow with depth, so a node pair is pruned with its subtrees once it exceeds the maximum distance.

Codes within distance d match exactly in at least one of d + 1 bit bands. The index is therefore
built d + 1 times, each with a different band rotated into the leading bits, which must be equal.

Levels above a page of codes are DataFrames and are searched with joins. Levels within a page are
searched inside a task, which returns a spanning forest of the matches instead of every edge.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    explode,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
)

from emberkit.functions.numbers import int_divide
from emberkit.operators.graph.components import label_components
from emberkit.operators.ordering import collect_in_order, with_row_number
from emberkit.runtime import MaterializedTable

_BITS = 64
_FANOUT = 32


def gray_rank(code: Column) -> Column:
    """Return a sort key that orders 64-bit codes by position in the reflected Gray sequence."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(shiftrightunsigned(code, shift))
    return code.bitwiseXOR(lit(-(2**63)))


def _rotate_left(code: Column, bits: int) -> Column:
    return shiftleft(code, bits).bitwiseOR(shiftrightunsigned(code, -bits % _BITS))


def _pages(codes: DataFrame, rotations: list[int], page_size: int) -> MaterializedTable:
    """Build ``(turn, node, codes, mask, pattern)`` for pages of ``page_size`` codes in Gray order."""
    variants = [
        struct(lit(bits).alias("turn"), _rotate_left(col("code"), bits).alias("code"))
        for bits in rotations
    ]
    rotated_df = codes.select(inline(array(*variants))).withColumn(
        "gray", gray_rank(col("code"))
    )
    ranked_df = with_row_number(rotated_df, ["turn", "gray"], "rank", size="rows")
    page_id = int_divide(col("rank") % int_divide("rows", len(rotations)), page_size)
    pages_df = ranked_df.groupBy("turn", page_id.alias("node")).agg(
        collect_in_order("rank", "code").alias("codes"),
        bitwise_not(bit_and("code").bitwiseXOR(bit_or("code"))).alias("mask"),
        bit_and("code").alias("pattern"),
    )
    return MaterializedTable(pages_df, last=F.max("node"))


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    common_bits = bitwise_not(bit_and("pattern").bitwiseXOR(bit_or("pattern")))
    return nodes.groupBy("turn", int_divide("node", _FANOUT).alias("node")).agg(
        bit_and("mask").bitwiseAND(common_bits).alias("mask"),
        bit_and("pattern").alias("pattern"),
    )


def _join_node_fields(pairs: DataFrame, nodes: DataFrame, *fields: str) -> DataFrame:
    """Join the ``fields`` of both nodes onto each pair, as structs ``of_left`` and ``of_right``."""
    for side in ("left", "right"):
        fields_df = nodes.select("turn", "node", struct(*fields)).toDF(
            "turn", side, f"of_{side}"
        )
        pairs = pairs.join(fields_df, ["turn", side])
    return pairs


def find_candidate_page_pairs(
    pages: MaterializedTable, max_distance: int, band_mask: int
) -> DataFrame:
    """Return ``(turn, left, right)`` for the page pairs not pruned by the upper index levels."""
    levels = [pages.frame]
    max_node_id = pages.metrics["last"]
    while max_node_id:
        levels.append(_build_parent_nodes(levels[-1]))
        max_node_id //= _FANOUT

    pairs = levels.pop().select(
        "turn", col("node").alias("left"), col("node").alias("right")
    )
    common_mask = col("of_left.mask").bitwiseAND(col("of_right.mask"))
    diff_bits = (
        col("of_left.pattern")
        .bitwiseXOR(col("of_right.pattern"))
        .bitwiseAND(common_mask)
    )
    is_candidate = (bit_count(diff_bits) <= max_distance) & (
        diff_bits.bitwiseAND(band_mask) == 0
    )
    for nodes in reversed(levels):
        for side in ("left", "right"):
            first_child = col(side) * _FANOUT
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FANOUT - 1))
            )
        pairs = _join_node_fields(
            pairs.filter(col("left") <= col("right")), nodes, "mask", "pattern"
        )
        pairs = pairs.filter(is_candidate).select("turn", "left", "right")
    return pairs


def _build_page_levels(
    codes: np.ndarray, height: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ``(masks, patterns)`` per level of a page's binary tree, from the root's children down."""
    patterns = np.pad(codes, (0, 2**height - len(codes)), mode="edge")
    levels = [(np.full_like(patterns, np.iinfo(np.uint64).max), patterns)]
    for _ in range(height - 1):
        masks, patterns = levels[-1]
        levels.append(
            (
                masks[::2] & masks[1::2] & ~(patterns[::2] ^ patterns[1::2]),
                patterns[::2],
            )
        )
    return levels[::-1]


def _search_page_pair(
    left: np.ndarray, right: np.ndarray, max_distance: int, band_mask: np.uint64
) -> np.ndarray:
    """Return a spanning forest of the matches between two pages, as a 2 x n array of codes."""
    height = max(1, math.ceil(math.log2(max(len(left), len(right)))))
    a = b = np.zeros(1, np.int32)
    for (a_masks, a_patterns), (b_masks, b_patterns) in zip(
        _build_page_levels(left, height), _build_page_levels(right, height)
    ):
        a = (2 * a[:, None] + np.int32([0, 0, 1, 1])).ravel()
        b = (2 * b[:, None] + np.int32([0, 1, 0, 1])).ravel()
        diff_bits = (a_patterns[a] ^ b_patterns[b]) & a_masks[a] & b_masks[b]
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            diff_bits & band_mask == 0
        )
        a, b = a[is_candidate], b[is_candidate]

    codes, vertex_ids = np.unique(
        np.append(a_patterns, b_patterns), return_inverse=True
    )
    roots = codes[
        label_components(vertex_ids[a], vertex_ids[b + len(a_patterns)], len(codes))
    ]
    return np.stack([codes, roots])[:, codes != roots]


def find_spanning_edges(
    codes: DataFrame, max_distance: int, page_size: int = 2_048
) -> DataFrame:
    """Return ``(src, dst)`` edges between the distinct 64-bit values in column ``code``.

    The edges have the same connected components as the graph of all pairs within ``max_distance``
    bits. Tasks process two pages at a time, regardless of skew in the codes.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"the distance must be between 0 and {_BITS - 1} bits")
    band_width = _BITS // (max_distance + 1)
    band_mask = -1 << (_BITS - band_width)

    def search_partition(batches):
        for batch in batches:
            code_columns = [
                batch[side].field("codes") for side in ("of_left", "of_right")
            ]
            forests = [np.zeros((2, 0), np.uint64)]
            for rotation, *page_pair in zip(batch["turn"].to_pylist(), *code_columns):
                left, right = (
                    page.values.to_numpy().view(np.uint64) for page in page_pair
                )
                edges = _search_page_pair(
                    left, right, max_distance, np.uint64(band_mask % 2**_BITS)
                )
                forests.append(
                    edges >> np.uint64(rotation) | edges << np.uint64(-rotation % _BITS)
                )
            yield pa.record_batch(
                list(np.hstack(forests).view(np.int64)), ["src", "dst"]
            )

    pages = _pages(
        codes, [band_width * band for band in range(max_distance + 1)], page_size
    )
    pairs = _join_node_fields(
        find_candidate_page_pairs(pages, max_distance, band_mask), pages.frame, "codes"
    )
    return pairs.mapInArrow(search_partition, "src bigint, dst bigint")
