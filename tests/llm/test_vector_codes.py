import math
import random

import numpy as np
import pytest

from emberkit.llm import hadamard, queries, queries_sql
from emberkit.llm.vector_codes import Codebooks, fit_codebooks
from emberkit.runtime import create_local_df
from tests.llm.corpus import counted, rank

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def frame(spark, rows):
    colliding_cols = [
        f"'extra' AS {name}" for name in ("code", "error", "label_error", "cell", "sum")
    ]
    return (
        create_local_df(spark, rows, SCHEMA)
        .selectExpr("*", *colliding_cols)
        .repartition(3)
    )


def make_edge_case_vectors(width: int) -> list[tuple]:
    """Build vectors from few distinct values to force ties, plus invalid, short and duplicate rows."""
    rng = random.Random(width)
    values = [-0.5, -(2**-13), 0.0, 2**-13, 0.25, 3.0]
    rows = [
        (3 * i - 9, rng.choices(values, k=width), rng.choice([1, 2, None]))
        for i in range(90)
    ]
    tail = rows[0][1][1:]
    invalid_vectors = [None, [None, *tail], [math.nan, *tail], [-math.inf, *tail]]
    rows += [(-100 - i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    return [
        *rows,
        rows[0],
        rows[0],
        (None, rows[5][1], 2),
        (500, tail[:3], 2),
        (501, [], None),
    ]


def reference_quantization(
    rows, n_subspaces: int, n_centroids: int, n_iter: int
) -> tuple[list, list]:
    valid_rows = [
        r
        for r in rows
        if r[1] is not None and all(x is not None and x - x == 0 for x in r[1])
    ]
    valid_rows.sort(key=lambda row: (rank(row[0]), row[1]))
    sub_dim = math.ceil(max(len(row[1]) for row in valid_rows) / n_subspaces)
    scaled = [
        [math.floor(4096 * x) for x in row[1]] + [0] * n_subspaces * sub_dim
        for row in valid_rows
    ]
    subspaces = [
        [vector[p * sub_dim : (p + 1) * sub_dim] for vector in scaled]
        for p in range(n_subspaces)
    ]
    codebooks = [subvectors[:n_centroids] for subvectors in subspaces]

    def assign_centroids(subvectors, codebook):
        distances = (
            [sum((a - b) ** 2 for a, b in zip(x, y)) for y in codebook]
            for x in subvectors
        )
        return [(row.index(min(row)), min(row)) for row in distances]

    for subvectors, codebook in list(zip(subspaces, codebooks)) * n_iter:
        assignments = [index for index, _ in assign_centroids(subvectors, codebook)]
        for index in set(assignments):
            cluster = [
                x
                for x, cluster_id in zip(subvectors, assignments)
                if cluster_id == index
            ]
            codebook[index] = [sum(column) // len(cluster) for column in zip(*cluster)]
    encoded = zip(valid_rows, zip(*map(assign_centroids, subspaces, codebooks)))
    return codebooks, [
        (r[0], r[2], bytes(i for i, _ in a), sum(d for _, d in a)) for r, a in encoded
    ]


@pytest.mark.parametrize("size", [1, 2, 8, 32])
def test_transform_is_orthogonal_and_in_sequency_order(size):
    basis = hadamard.transform(np.eye(size, dtype=np.int64)).T
    assert basis.dtype == np.int64 and (basis @ basis.T == size * np.eye(size)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(size))


@pytest.mark.parametrize("width, largest", [(1, 3), (3, 2), (8, 2), (12, 2**25)])
def test_pruned_search_finds_first_nearest_centroid(width, largest):
    samples = np.random.default_rng(0).integers(-largest, largest, (516, width))
    vectors, centroids = samples[16:], samples[:16]
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    indices, min_distances = hadamard.find_nearest_entries(vectors, centroids)
    assert (indices == distances.argmin(axis=1)).all() and (
        min_distances == distances.min(axis=1)
    ).all()


@pytest.mark.parametrize(
    "width, parts, entries, rounds", [(24, 8, 16, 6), (13, 3, 200, 1)]
)
def test_codes_match_brute_force(spark, width, parts, entries, rounds):
    rows = make_edge_case_vectors(width)
    codebooks, codes = reference_quantization(rows, parts, entries, rounds)
    fitted = fit_codebooks(frame(spark, rows), parts, entries, rounds)
    assert fitted.entries == codebooks
    assert counted(fitted.encode(frame(spark, rows), "label").collect()) == counted(
        codes
    )


def test_saved_codebooks_decode_with_reported_reconstruction_error(spark, tmp_path):
    vectors = frame(spark, make_edge_case_vectors(16)[:90])
    fit_codebooks(vectors, rounds=1).save(spark, f"{tmp_path}/books")
    codebooks = Codebooks.load(spark, f"{tmp_path}/books")
    codes = codebooks.encode(vectors, vectors.embedding.alias("given"))
    for original, decoded, error in codes.select(
        "given", codebooks.decode("code"), "error"
    ).collect():
        assert (
            (np.floor(4096 * np.array(original)) - 4096 * np.array(decoded)) ** 2
        ).sum() == error


def test_query_matches_reference_sql(sample_tables):
    sample_tables.check(queries.vector_compression, queries_sql.VECTOR_CODES_SQL)


@pytest.mark.parametrize("count", [0, 99], ids=["empty", "null labels"])
def test_errors_are_summed_by_label(spark, tmp_path, count):
    frame(spark, make_edge_case_vectors(32)[:count]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = queries.vector_compression(spark, str(tmp_path)).collect()
    codes = (
        reference_quantization(make_edge_case_vectors(32), 8, 16, 6)[1] if count else []
    )
    assert counted(row[:4] for row in actual) == counted(
        (
            vec_id,
            code.hex(),
            error,
            sum(other[3] for other in codes if other[1] == label),
        )
        for vec_id, label, code, error in codes
    )


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="too large"):
        fit_codebooks(frame(spark, [(1, [1e30] * 8, 1)]))
