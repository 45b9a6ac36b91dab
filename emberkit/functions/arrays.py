"""Arrow/NumPy conversions and array helpers for use inside Spark tasks."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# The five prime constants of XXH64.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)


def to_matrix(
    vectors: pa.ChunkedArray | pa.Array, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a writable matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(dtype).reshape(
        len(vectors), len(values) // max(1, len(vectors))
    )


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ascontiguousarray(matrix).ravel())


def packed(matrix: np.ndarray) -> pa.BinaryArray:
    """Serialize each row as float32 bytes, which Spark copies in bulk rather than per element."""
    buffer = pa.py_buffer(np.ascontiguousarray(matrix, "<f4").tobytes())
    fixed_size_array = pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, buffer]
    )
    return fixed_size_array.cast(pa.binary())


def unpack_vectors(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Deserialize a :func:`packed` column into a writable float32 matrix."""
    return np.frombuffer(bytearray().join(vectors.to_pylist()), "<f4").reshape(
        -1, width
    )


def random_bits(seeds: pa.Array, num_samples: int) -> np.ndarray:
    """Generate ``num_samples`` random uint64 values per 64-bit seed, determined by it alone."""
    counters = seeds.to_numpy()[:, None] + np.arange(num_samples)
    return pd.util.hash_array(counters.ravel()).reshape(counters.shape)


def hash_longs(*values: np.ndarray | int) -> np.ndarray:
    """Compute Spark's ``xxhash64`` of int64 values, so NumPy and column-based sampling agree."""

    def rotate_left(bits: np.ndarray, shift: int) -> np.ndarray:
        return bits << shift | bits >> 64 - shift

    p1, p2, p3, p4, p5 = _XXHASH_PRIMES
    state = np.array([42], np.uint64)
    for value in values:
        lane = np.atleast_1d(np.asarray(value, np.int64)).view(np.uint64)
        state = (
            rotate_left((state + p5 + 8) ^ rotate_left(lane * p2, 31) * p1, 27) * p1
            + p4
        )
        state = (state ^ state >> 33) * p2
        state = (state ^ state >> 29) * p3
        state ^= state >> 32
    return state.view(np.int64)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow; all-zero rows are left unchanged."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True, initial=0)
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def hyperplane_signs(unit_vectors: np.ndarray, num_planes: int) -> np.ndarray:
    """Return each unit vector's sign bits for the first ``num_planes`` seeded random hyperplanes.

    Vectors and normals are quantized to integers, so dot products are exact and match across tasks.
    """
    normals = np.random.RandomState(0).standard_normal(
        (num_planes, unit_vectors.shape[1])
    )
    return np.rint(unit_vectors * 2**20) @ np.rint(normals * 2**10).T > 0


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every (start, length) pair."""
    ends = np.cumsum(lengths)
    offsets = np.repeat(starts - (ends - lengths), lengths)
    return offsets + np.arange(len(offsets))


def sum_rows_by(
    group_ids: np.ndarray, matrix: np.ndarray, num_groups: int
) -> np.ndarray:
    """Sum the rows of ``matrix`` by group, returning one row per id in ``range(num_groups)``."""
    return np.stack(
        [np.bincount(group_ids, column, num_groups) for column in matrix.T], axis=1
    )


def build_adjacency_index(
    src: np.ndarray, num_vertices: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a CSR index ``(order, indptr)`` of edges by source vertex.

    ``order[indptr[v]:indptr[v + 1]]`` holds the indices of the outgoing edges of vertex ``v``.
    """
    order = np.argsort(src, kind="stable")
    return order, np.searchsorted(src[order], np.arange(num_vertices + 1))
