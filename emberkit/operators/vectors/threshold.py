"""Cosine similarity self-join that uses locality-sensitive hashing (LSH) to avoid a cross join.

Identical vectors are first deduplicated to one representative. Each representative is hashed into
one bucket per band of random hyperplanes (Charikar, 2002), and only vectors that share a bucket are
compared, using exact matrix products. Large buckets are split into tiles of bounded size. A pair is
emitted only by the first band in which it collides, so no shuffle is needed to deduplicate pairs.
"""

import math
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    posexplode,
    try_divide,
    xxhash64,
    zeroifnull,
)

from emberkit.functions.arrays import (
    hyperplane_signs,
    to_list_array,
    to_matrix,
    normalize_rows,
)
from emberkit.operators.skew import lookup_join
from emberkit.operators.tiles import map_tiles
from emberkit.runtime import MaterializedTable, materialize

_BUCKET_SIZE = 256
_PAIRS_PER_BATCH = 50_000
# Matrix products may round differently across tiles, so they are only used to select candidates.
_ROUNDING_TOLERANCE = 1e-12
_PAIRS_SCHEMA = "a bigint, b bigint, cosine double"

_map_pair_tiles = partial(map_tiles, ids=("id", "id"), side=2_048)


@dataclass(frozen=True)
class Bands:
    """``count`` LSH bands of ``bits`` hyperplanes each. One zero-bit band compares all pairs."""

    bits: int = 0
    count: int = 1

    @classmethod
    def for_recall(cls, recall: float, threshold: float, num_vectors: int) -> Self:
        """Choose bands with small buckets that achieve ``recall`` at the cosine ``threshold``."""
        if not 0 < recall <= 1:
            raise ValueError("recall must lie above 0, and at most at 1")
        bits = math.ceil(math.log2(max(1, num_vectors / _BUCKET_SIZE)))
        # Orthogonal vectors collide no more often than random ones, so no pairs can be pruned.
        if recall == 1 or threshold <= 0:
            return cls()
        collision_prob = (1 - math.acos(min(threshold, 1)) / math.pi) ** bits
        return cls(
            bits,
            (
                1
                if collision_prob >= recall
                else math.ceil(math.log(1 - recall, 1 - collision_prob))
            ),
        )

    def buckets(self, unit_vectors: np.ndarray, num_bands: int) -> np.ndarray:
        """Return each unit vector's bucket in each of the first ``num_bands`` bands."""
        signs = hyperplane_signs(unit_vectors, num_bands * self.bits).reshape(
            len(unit_vectors), num_bands, self.bits
        )
        return signs @ (1 << np.arange(self.bits))


def _find_similar_pairs(
    left: pa.Table, right: pa.Table, threshold: float, previous_bands: Bands
) -> dict:
    """Find a tile's pairs with cosine >= ``threshold`` and no collision in ``previous_bands``."""
    ids = [block["id"].to_numpy() for block in (left, right)]
    left_vecs, right_vecs = (
        normalize_rows(to_matrix(block["vec"])) for block in (left, right)
    )
    left_idx, right_idx = np.nonzero(
        left_vecs @ right_vecs.T >= threshold - _ROUNDING_TOLERANCE
    )
    buckets = (
        previous_bands.buckets(vecs, previous_bands.count).T
        for vecs in (left_vecs, right_vecs)
    )
    for left_buckets, right_buckets in zip(*buckets):
        no_collision = left_buckets[left_idx] != right_buckets[right_idx]
        left_idx = left_idx[no_collision]
        right_idx = right_idx[no_collision]
    similarities = np.empty(len(left_idx))
    for start in range(0, len(left_idx), _PAIRS_PER_BATCH):
        batch = slice(start, start + _PAIRS_PER_BATCH)
        similarities[batch] = (
            (left_vecs[left_idx[batch]] * right_vecs[right_idx[batch]])
            .sum(axis=1)
            .clip(-1, 1)
        )
    is_match = similarities >= threshold
    return {
        "a": ids[0][left_idx[is_match]],
        "b": ids[1][right_idx[is_match]],
        "cosine": similarities[is_match],
    }


class ThresholdJoin:
    """Similarity self-join that materializes one representative per group of identical vectors.

    Column ``key`` must hold unique integers, and ``vector_col`` non-zero vectors of equal length
    with finite values. A group's representative is its smallest key.
    """

    def __init__(self, rows: DataFrame, key: str, vector_col: str):
        self._rows = rows.select(
            col(key).cast("bigint").alias("id"), col(vector_col).alias("vec")
        )
        groups = self._rows.groupBy("vec").agg(
            F.min("id").alias("id"), F.count("*").alias("size")
        )
        self._groups = MaterializedTable(groups, largest=zeroifnull(F.max("size")))
        self._distinct = self._groups.frame.select("id", "vec")

    def members(self) -> DataFrame:
        """Return ``(representative, member)`` for every row, including the representatives."""
        representatives = self._distinct.toDF("representative", "vec")
        joined = lookup_join(
            self._rows, representatives, "vec", at_most=self._groups.metrics["largest"]
        )
        return joined.select("representative", col("id").alias("member"))

    def bands(self, threshold: float, recall: float) -> Bands:
        """Return the LSH bands that :meth:`pairs` searches."""
        return Bands.for_recall(recall, threshold, self._groups.rows)

    def pairs(self, threshold: float, recall: float = 0.995) -> DataFrame:
        """Return distinct ``(a, b, cosine)`` for representatives ``a < b`` that meet ``threshold``.

        Each such pair is found with probability at least ``recall``; a recall of 1 is exact. Which
        pairs are missed depends only on the vectors. There is no limit on pairs per vector.
        """
        bands = self.bands(threshold, recall)

        @arrow_udf("array<bigint>")
        def compute_buckets(vectors: pa.Array) -> pa.Array:
            return to_list_array(
                bands.buckets(normalize_rows(to_matrix(vectors)), bands.count)
            )

        def compare_blocks(left, right):
            matches = _find_similar_pairs(
                left, right, threshold, Bands(bands.bits, left["band"][0].as_py())
            )
            # Comparing a block with itself yields each pair in both orders, so keep only one.
            keep_mask = (matches["a"] < matches["b"]) | (
                left["id"][0] != right["id"][0]
            )
            a, b = np.sort([matches["a"][keep_mask], matches["b"][keep_mask]], axis=0)
            return {"a": a, "b": b, "cosine": matches["cosine"][keep_mask]}

        bucketed = self._distinct.withColumn("buckets", compute_buckets("vec"))
        bucketed = bucketed.select(
            "id", "vec", posexplode("buckets").alias("band", "bucket")
        )
        similar_pairs = _map_pair_tiles(
            bucketed,
            bucketed,
            compare_blocks,
            _PAIRS_SCHEMA,
            by=["band", "bucket"],
            symmetric=True,
        )
        return similar_pairs.drop("band", "bucket")

    def measured_recall(
        self, pairs: DataFrame, threshold: float, probes: int = 256
    ) -> DataFrame:
        """Estimate the recall of ``pairs`` from an exact search on ``probes`` sampled vectors.

        Returns a single ``(expected, found, recall)`` row.
        """
        sample = materialize(self._distinct.orderBy(xxhash64("id"), "id").limit(probes))

        def count_neighbours(left, right):
            matches = _find_similar_pairs(left, right, threshold, Bands(count=0))
            return {"partners": [np.count_nonzero(matches["a"] != matches["b"])]}

        expected_counts = _map_pair_tiles(
            sample, self._distinct, count_neighbours, "partners bigint"
        )
        matched_ids = pairs.select(explode(array("a", "b")).alias("id")).join(
            sample, "id", "semi"
        )
        counts = expected_counts.unionByName(matched_ids, allowMissingColumns=True).agg(
            zeroifnull(F.sum("partners")).alias("expected"),
            F.count("id").alias("found"),
        )
        return counts.withColumn("recall", try_divide("found", "expected"))
