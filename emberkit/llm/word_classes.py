"""Distributed exchange clustering of words over all their bigrams (Uszkoreit and Brants, 2008).

Word IDs are assigned by descending frequency and partitioned round-robin into *stripes*. Bigram
counts are materialized once as a grid of *tiles*, each holding the bigrams between two stripes. In
each step, a tile receives the class assignments of its two stripes and counts every word's
neighbours by class. Each stripe aggregates these counts and reassigns its words to the classes with
the largest likelihood gain. Simultaneous moves can conflict, so only a subset of the words is
active in a step. Tiles are never reshuffled, and the driver collects only one count per stripe and
one per class pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.pandas.types import from_arrow_schema

from emberkit.functions.arrays import hash_longs
from emberkit.llm.class_gains import exchange_gains, log_likelihood
from emberkit.llm.token_blocks import Block, TokenBlocks, pack, unpack
from emberkit.llm.words import split_into_byte_strings, join_as_bytes, split_into_lists
from emberkit.runtime import (
    Bucketed,
    MaterializedTable,
    partition_by_index,
    max_task_rows,
    create_local_df,
)

# The first two word IDs are reserved for the end token and all rare words, and double as class IDs.
END_CLASS, RARE_CLASS, RESERVED = 0, 1, 2
MAX_CLASSES = 256 - RESERVED

_STEPS_PER_SWEEP = 2
# A word's index within its stripe fits in 16 bits, so a bigram fits in 32.
_STRIPE_WORDS = 2**16
_PAIRS_PER_TASK_ROW = 4
_TILES_PER_TASK = 3
_WORD_BATCH_SIZE = 2_048
_MIN_GAIN = 1e-6
_MESSAGE_SCHEMA = pa.schema(
    {
        "stripe": pa.int32(),
        "cells": "binary",
        "counts": "binary",
        "pairs": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class _Grid:
    """Tile layout. Stripe s spans ``lanes[s]`` rows and columns to reduce skew from common words."""

    lanes: np.ndarray

    @classmethod
    def of(cls, words: DataFrame, size: int, num_tokens: int) -> "_Grid":
        """Build a grid for ``size`` word IDs, with roughly one task's worth of bigrams per tile."""
        num_tiles = num_tokens / (
            _PAIRS_PER_TASK_ROW * max_task_rows(words.sparkSession)
        )
        num_stripes = math.ceil(max(math.sqrt(num_tiles), size / _STRIPE_WORDS))
        lanes = np.ones(num_stripes, np.int64)
        for stripe, token_count in (
            words.groupBy(col("number") % num_stripes).sum("count").collect()
        ):
            lanes[stripe] = max(1, round(token_count * num_stripes / num_tokens))
        return cls(lanes)

    @property
    def stripe_of_lane(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lanes)), self.lanes)

    def pairs_of(self, block: Block) -> pa.Table:
        """Count each distinct bigram in a block of word IDs, as ``(tile, cells, counts)`` rows."""
        word_ids, inverse = np.unique(block.values, return_inverse=True)
        local_index, stripe = np.divmod(word_ids, len(self.lanes))
        first_lane = (np.cumsum(self.lanes) - self.lanes)[stripe]
        lanes = self.lanes[stripe]
        tile_row, tile_col = (
            first_lane + hash_longs(side, block.number) % lanes for side in (0, 1)
        )
        left = (tile_row * self.lanes.sum() << 32 | local_index << 16)[inverse]
        right = (tile_col << 32 | local_index)[inverse]
        keys, counts = np.unique_counts(left[block.codes[:-1]] + right[block.codes[1:]])
        tiles, sizes = np.unique_counts(keys >> 32)
        cells, counts = (
            split_into_byte_strings(arr.astype("<u4"), 4 * sizes)
            for arr in (keys, counts)
        )
        return pa.table({"tile": tiles, "cells": cells, "counts": counts})


def _merge_sparse_counts(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    cells, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(cells, kind="stable")
    cells = cells[order]
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))
    return cells[starts], np.add.reduceat(counts[order], starts, dtype=np.int64)


def _merge_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a tile's counts incrementally, so memory use scales with its distinct bigrams."""
    merged = []
    for batch in batches:
        batch_counts = tuple(
            np.frombuffer(join_as_bytes(batch[name]), "<u4")
            for name in ("cells", "counts")
        )
        tile = batch["tile"][:1]
        merged = [_merge_sparse_counts([*merged, batch_counts])]
    ((cells, counts),) = merged
    deltas = np.diff(cells, prepend=0)
    yield pa.record_batch(
        {"tile": tile, "gaps": [pack(deltas)], "counts": [pack(counts)]}
    )


@dataclass(frozen=True)
class _ExchangeStep:
    """One exchange step over ``words`` word IDs and ``width`` classes, including reserved ones."""

    number: int
    words: int
    width: int
    stripes: int

    def _movers(self, stripe: int, size: int) -> np.ndarray:
        """Return a mask of the stripe's active words. Non-reserved words are active once per sweep."""
        word_ids = np.arange(size) * self.stripes + stripe
        sweep, step_in_sweep = divmod(self.number, _STEPS_PER_SWEEP)
        return (hash_longs(sweep, word_ids) % _STEPS_PER_SWEEP == step_in_sweep) & (
            word_ids >= RESERVED
        )

    def count(self, tile: pa.Table, sides: pa.Table) -> pa.Table:
        """Return a row of class pair counts, plus a row per side of active words' neighbour counts."""
        if not len(tile):
            return _MESSAGE_SCHEMA.empty_table()
        sides, width = sides.sort_by("side"), self.width
        cells = np.cumsum(unpack(tile["gaps"][0]))
        counts = unpack(tile["counts"][0])
        local_indices = (cells >> 16, cells & 0xFFFF)
        stripes = sides["stripe"].to_pylist()
        classes = [
            np.frombuffer(packed, np.uint8) for packed in sides["classes"].to_pylist()
        ]
        pair_classes = [
            lookup[index].astype(np.int32)
            for lookup, index in zip(classes, local_indices)
        ]
        pair_counts = np.bincount(
            pair_classes[0] * width + pair_classes[1], counts, width**2
        ).astype(np.int64)
        rows = [{"pairs": pair_counts}]

        # Columns per word: successors by class, predecessors by class, self-bigrams (counted twice).
        is_self_bigram = (local_indices[0] == local_indices[1]) & (
            stripes[0] == stripes[1]
        )
        for side, (stripe, local_index) in enumerate(zip(stripes, local_indices)):
            is_active = self._movers(stripe, len(classes[side]))
            selected = np.flatnonzero(is_active[local_index])
            column = np.where(
                is_self_bigram[selected],
                2 * width,
                side * width + pair_classes[1 - side][selected],
            )
            row = (np.cumsum(is_active) - 1)[local_index[selected]]
            sums = np.bincount(row * (2 * width + 1) + column, counts[selected])
            nonzero = np.flatnonzero(sums > 0)
            packed = map(
                pack, (np.diff(nonzero, prepend=0), sums[nonzero].astype(np.int64))
            )
            rows.append(dict(zip(("cells", "counts"), packed), stripe=stripe))
        return pa.Table.from_pylist(rows, _MESSAGE_SCHEMA)

    def _barred(self, pair_counts: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Return a mask of disallowed moves: each empty class accepts only one sampled word.

        Any word gains slightly as a singleton class, but all lose if they move there at once. Word
        IDs are sampled log-uniformly, which favours frequent words.
        """
        samples = hash_longs(self.number, np.arange(self.width)) % 2**53 / 2**53
        allowed_ids = (RESERVED * (self.words / RESERVED) ** samples).astype(np.int64)
        return (pair_counts.sum(axis=1) == 0) & (words[:, None] != allowed_ids)

    def _exchange(
        self, pair_counts: np.ndarray, stripe: pa.Table, messages: pa.Table
    ) -> pa.Table:
        """Return the stripe's row with each active word in its best class (lowest ID on ties)."""
        classes = np.frombuffer(stripe["classes"][0].as_py(), np.uint8).copy()
        stripe_id = stripe["stripe"][0].as_py()
        active_indices = np.flatnonzero(self._movers(stripe_id, len(classes)))
        neighbours = np.zeros((len(active_indices), 2 * self.width + 1))
        for deltas, counts in zip(messages["cells"], messages["counts"]):
            neighbours.ravel()[np.cumsum(unpack(deltas))] += unpack(counts)
        for start in range(0, len(active_indices), _WORD_BATCH_SIZE):
            indices, rows = (
                arr[start : start + _WORD_BATCH_SIZE]
                for arr in (active_indices, neighbours)
            )
            successors, predecessors = np.split(rows[:, :-1], 2, axis=1)
            gains = exchange_gains(
                pair_counts, classes[indices], successors, predecessors, rows[:, -1] / 2
            )
            gains[self._barred(pair_counts, stripe_id + indices * self.stripes)] = 0
            best_classes = RESERVED + gains[:, RESERVED:].argmax(axis=1)
            should_move = gains[np.arange(len(indices)), best_classes] > _MIN_GAIN
            classes[indices[should_move]] = best_classes[should_move]
        return pa.table({"stripe": stripe["stripe"], "classes": [classes.tobytes()]})

    def exchanged(
        self, assignments: DataFrame, messages: DataFrame, pair_counts: np.ndarray
    ) -> MaterializedTable:
        """Apply this step using the tiles' ``messages`` and return new ``(stripe, classes)`` rows."""

        def update_stripe(stripe, stripe_messages):
            return self._exchange(
                pair_counts.astype(np.float64), stripe, stripe_messages
            )

        grouped_assignments, grouped_messages = (
            partition_by_index(df, "stripe", self.stripes).groupBy("stripe")
            for df in (assignments, messages.dropna(subset="stripe").drop("pairs"))
        )
        return MaterializedTable(
            grouped_assignments.cogroup(grouped_messages).applyInArrow(
                update_stripe, assignments.schema
            )
        )


class _BigramTiles:
    """Materialized bigram tiles for a ``(word, count, number)`` vocabulary with ``size`` IDs."""

    def __init__(
        self, corpus: TokenBlocks, words: DataFrame, size: int, num_tokens: int
    ):
        self.grid = grid = _Grid.of(words, size, num_tokens)
        self._side = int(grid.lanes.sum())
        word_ids = words.where(col("number") != RARE_CLASS).withColumnRenamed(
            "number", "value"
        )
        schema = "tile bigint, cells binary, counts binary"
        partial_counts = corpus.map(word_ids, RARE_CLASS, grid.pairs_of, schema)
        num_buckets = Bucketed.limited(self._side**2 // _TILES_PER_TASK)
        tiles = partial_counts.repartition(num_buckets, "tile").groupBy("tile")
        merged = tiles.applyInArrow(
            _merge_tile, "tile bigint, gaps binary, counts binary"
        )
        self.tiles = Bucketed(merged, "tile", num_buckets)
        lanes = list(enumerate(grid.stripe_of_lane.tolist()))
        self._lanes = create_local_df(
            words.sparkSession, lanes, "lane bigint, stripe int"
        )

    def counted(self, assignments: DataFrame, step: _ExchangeStep) -> MaterializedTable:
        """Compute every tile's count messages for the given ``(stripe, classes)`` assignments."""
        lane, other_lane = col("lane"), col("other")
        tile_ids = array(lane * self._side + other_lane, other_lane * self._side + lane)
        sides = (
            assignments.join(self._lanes, "stripe")
            .withColumn("other", explode(sequence(lit(0), lit(self._side - 1))))
            .select("stripe", "classes", posexplode(tile_ids).alias("side", "tile"))
        )
        cogrouped = self.tiles.frame.groupBy("tile").cogroup(
            self.tiles.aligned(sides).groupBy("tile")
        )
        schema = from_arrow_schema(_MESSAGE_SCHEMA)
        return MaterializedTable(
            cogrouped.applyInArrow(
                lambda tile, tile_sides: step.count(tile, tile_sides), schema
            )
        )


def _sum_class_pair_counts(messages: DataFrame, width: int) -> np.ndarray:
    cells = messages.select(posexplode("pairs").alias("cell", "count")).where(
        "count > 0"
    )
    totals = cells.groupBy("cell").sum("count").toArrow()
    pair_counts = np.zeros(width**2, np.int64)
    pair_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return pair_counts.reshape(width, width)


def cluster_words(
    corpus: TokenBlocks, words: DataFrame, num_classes: int, num_sweeps: int
) -> tuple[DataFrame, np.ndarray]:
    """Cluster the vocabulary and return ``(number, class)`` rows and the class pair counts.

    ``words`` holds materialized ``(word, count, number)`` rows with contiguous IDs. Classes are
    initialized round-robin by ID, and each word is considered for a move ``num_sweeps`` times. The
    result is the clustering with the highest likelihood seen at any step.
    """
    max_id, num_tokens = words.agg(F.max("number"), F.sum("count")).first()
    size = max(RESERVED, (max_id or 0) + 1)
    width = RESERVED + num_classes
    bigrams = _BigramTiles(corpus, words, size, num_tokens or 1)
    num_stripes = len(bigrams.grid.lanes)

    @arrow_udf("binary")
    def init_classes(stripe_ids: pa.Array) -> pa.Array:
        word_ids = (
            np.arange(stripe, size, num_stripes) for stripe in stripe_ids.to_pylist()
        )
        initial = (
            np.where(ids < RESERVED, ids, RESERVED + (ids - RESERVED) % num_classes)
            for ids in word_ids
        )
        return pa.array(
            [classes.astype(np.uint8).tobytes() for classes in initial], pa.binary()
        )

    stripes = words.sparkSession.range(num_stripes).select(
        col("id").cast("int").alias("stripe")
    )
    state = MaterializedTable(stripes.withColumn("classes", init_classes("stripe")))
    best = None
    for step_index in range(num_sweeps * _STEPS_PER_SWEEP + 1):
        step = _ExchangeStep(step_index, size, width, num_stripes)
        messages = bigrams.counted(state.frame, step)
        pair_counts = _sum_class_pair_counts(messages.frame, width)
        if best is None or log_likelihood(pair_counts) > log_likelihood(best[1]):
            best = state, pair_counts
        if step_index < num_sweeps * _STEPS_PER_SWEEP:
            state = step.exchanged(state.frame, messages.frame, pair_counts)
        messages.discard()
    bigrams.tiles.discard()

    @arrow_udf("array<int>")
    def unpack_classes(packed: pa.Array) -> pa.Array:
        classes = np.frombuffer(join_as_bytes(packed), np.uint8).astype(np.int32)
        return split_into_lists(classes, pc.binary_length(packed).to_numpy())

    state, pair_counts = best
    assignments = state.frame.withColumn("classes", unpack_classes("classes"))
    assignments = assignments.select(
        "stripe", posexplode("classes").alias("place", "class")
    )
    word_id = col("place").cast("bigint") * num_stripes + col("stripe")
    return assignments.select(word_id.alias("number"), "class"), pair_counts
