"""Compress embeddings to a few bytes each with product quantization (Jégou et al., 2011).

Components are scaled and floored to integers, and all later arithmetic is exact. Codebooks and
codes are therefore bit-identical on any cluster and for any row order. Each k-means iteration is
one pass over all vectors, in which a task emits a single partial sum per codebook component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    greatest,
    size,
)
from pyspark.sql.types import StructType

from emberkit.functions.arrays import to_list_array
from emberkit.functions.vectors import all_finite
from emberkit.llm.hadamard import find_nearest_entries, padded_width
from emberkit.llm.words import split_into_byte_strings, join_as_bytes
from emberkit.operators.learning.saved import SavedModel
from emberkit.runtime import MaterializedTable


def _select_valid_vectors(vectors: DataFrame, *extra_cols: Column | str) -> DataFrame:
    valid_df = vectors.filter(all_finite("embedding"))
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), *extra_cols, "embedding"
    )


def _check_no_overflow(max_abs: float, parts: int, width: int) -> None:
    """Raise ValueError if integers up to ``max_abs`` could overflow a scaled or summed distance."""
    n_terms = max(1, width * max(parts, padded_width(width)))
    if 2 * max_abs >= math.sqrt(2**63 / n_terms):
        raise ValueError(
            "components are too large for exact 64-bit distances; lower the scale"
        )


def _to_integer_subvectors(
    vectors: pa.Array, parts: int, width: int, scale: int
) -> np.ndarray:
    """Convert vectors to zero-padded integer subvectors of shape ``(parts, len(vectors), width)``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = np.floor(pc.list_flatten(vectors).to_numpy().astype(np.float64) * scale)
    if lengths.max(initial=0) > parts * width:
        raise ValueError(f"the codebooks cover only {parts * width} components")
    _check_no_overflow(np.abs(values).max(initial=0), parts, width)
    padded = np.zeros((len(vectors), parts * width), np.int64)
    padded[np.arange(parts * width) < lengths[:, None]] = values
    return padded.reshape(len(vectors), parts, width).transpose(1, 0, 2)


@dataclass(frozen=True)
class Codebooks(SavedModel):
    """Per-subspace codebooks; ``entries[part][index]`` is a centroid times ``scale``, as integers."""

    SCHEMA = "entries array<array<array<bigint>>>, scale bigint"

    entries: list[list[list[int]]]
    scale: int

    def _assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared distances for each subspace."""
        codebooks = np.array(self.entries, np.int64)
        if codebooks.ndim < 3:
            raise ValueError("the codebooks were fitted to no vectors")
        for subvectors, codebook in zip(
            _to_integer_subvectors(
                vectors, len(codebooks), codebooks.shape[2], self.scale
            ),
            codebooks,
        ):
            yield subvectors, *find_nearest_entries(subvectors, codebook)

    def refined(self, vectors: DataFrame) -> "Codebooks":
        """Run one k-means iteration with floored means; empty clusters keep their centroid."""
        codebooks = np.array(self.entries, object)
        parts, n_centroids, width = codebooks.shape

        def compute_partial_sums(batches):
            # The extra last element counts the subvectors assigned to each centroid.
            sums = np.zeros((parts, n_centroids, width + 1), np.int64)
            for batch in batches:
                for subspace_sums, (subvectors, indices, _) in zip(
                    sums, self._assign(batch["embedding"])
                ):
                    np.add.at(
                        subspace_sums,
                        indices,
                        np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1),
                    )
            yield pa.record_batch({"cell": np.arange(sums.size), "sum": sums.ravel()})

        partial_sums_df = vectors.select("embedding").mapInArrow(
            compute_partial_sums, "cell bigint, sum bigint"
        )
        totals = (
            partial_sums_df.groupBy("cell")
            .agg(F.sum(col("sum").cast("decimal(28,0)")))
            .collect()
        )
        sums = np.array([int(total) for _, total in sorted(totals)], object)
        sums, counts = np.split(
            sums.reshape(parts, n_centroids, width + 1), [width], axis=2
        )
        means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)
        return Codebooks(means.tolist(), self.scale)

    def encode(self, vectors: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Encode ``(vec_id, embedding)`` rows as ``(vec_id, *extra_cols, code, error)``.

        ``code`` has one byte per subvector: the index of its nearest centroid, with ties going to
        the lowest index. ``error`` is the sum of squared distances. Vectors that are null or have a
        null or non-finite component are dropped; short or empty ones are zero-padded. Duplicate
        rows and null ids are kept. Other columns are ignored, and empty input returns no rows.
        """
        valid_df = _select_valid_vectors(vectors, *extra_cols)
        passthrough_schema = valid_df.drop("embedding").schema

        def encode_batches(batches):
            for batch in batches:
                _, indices, errors = zip(*self._assign(batch["embedding"]))
                code_matrix = np.column_stack(indices).astype(np.uint8)
                codes = split_into_byte_strings(
                    code_matrix.ravel(), np.full(len(batch), len(indices))
                )
                columns = {name: batch[name] for name in passthrough_schema.names}
                yield pa.record_batch({**columns, "code": codes, "error": sum(errors)})

        code_schema = StructType.fromDDL("code binary, error bigint")
        return valid_df.mapInArrow(
            encode_batches, StructType([*passthrough_schema, *code_schema])
        )

    def decode(self, code: Column | str) -> Column:
        """Reconstruct the approximate vector from a non-null ``code``."""
        codebooks = np.array(self.entries) / self.scale

        @arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            code_matrix = np.frombuffer(join_as_bytes(codes), np.uint8).reshape(
                -1, len(codebooks)
            )
            return to_list_array(
                np.hstack(
                    [
                        codebook[indices]
                        for codebook, indices in zip(codebooks, code_matrix.T)
                    ]
                )
            )

        return decoded(code)


def fit_codebooks(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4_096,
) -> Codebooks:
    """Fit a codebook for each of ``parts`` equal-width subspaces on all ``(vec_id, embedding)`` rows.

    Centroids are initialized from the vectors with the smallest ids (nulls last, ties broken by the
    smaller vector). With fewer than ``entries`` vectors, the codebooks are smaller. Rows are dropped
    and zero-padded as in :meth:`Codebooks.encode`, to the maximum vector length rounded up to a
    multiple of ``parts``. Raises ValueError if a squared distance could overflow 64 bits.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError("a code needs one or more parts, with 1 to 256 entries each")
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    valid_vectors = MaterializedTable(
        _select_valid_vectors(vectors),
        longest=F.max(size("embedding")),
        largest=F.max(max_abs),
    )
    codebooks = Codebooks([[] for _ in range(parts)], scale)
    if valid_vectors.rows:
        width = math.ceil(valid_vectors.metrics["longest"] / parts)
        _check_no_overflow(
            scale * (valid_vectors.metrics["largest"] or 0) + 1, parts, width
        )
        seeds_df = valid_vectors.frame.orderBy(
            asc_nulls_last("vec_id"), "embedding"
        ).limit(entries)
        seeds = pa.array(
            [row.embedding for row in seeds_df.collect()], pa.list_(pa.float64())
        )
        codebooks = Codebooks(
            _to_integer_subvectors(seeds, parts, width, scale).tolist(), scale
        )
        for _ in range(rounds):
            codebooks = codebooks.refined(valid_vectors.frame)
    valid_vectors.discard()
    return codebooks
