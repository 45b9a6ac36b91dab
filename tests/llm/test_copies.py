import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unhex, xxhash64

from emberkit.functions.numbers import bucket
from emberkit.llm import gray_index, queries, queries_sql
from emberkit.llm.digest_index import DigestIndex
from emberkit.llm.documents import (
    filter_kept_rows,
    select_keyed_texts,
    lookup_rows_by_key,
)
from emberkit.llm.simhash import find_near_duplicates
from emberkit.runtime import materialize, create_local_df
from tests.llm.corpus import counted, frame, make_edge_case_rows, rank, split_words

DECISION_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")
ENTRIES_SCHEMA = "digest binary, keep_id bigint, length int"


def expected_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (-len(row[1] or ""), rank(row[0]))
    ):
        groups[hashlib.sha256("".join(split_words(text)).encode()).digest()].append(
            doc_id
        )
    for digest, ids in groups.items():
        yield from (
            (doc_id, ids[0], len(ids), i == 0, digest) for i, doc_id in enumerate(ids)
        )


@pytest.mark.parametrize("task_rows", [1_000_000, 2])
def test_exact_duplicates_match_brute_force(
    spark, tmp_path, settings, limit_tasks, task_rows
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    limit_tasks(task_rows)
    decisions = (
        DigestIndex(spark, tmp_path)
        .add(frame(spark, make_edge_case_rows()))
        .select(*DECISION_COLUMNS, "digest")
    )
    assert counted(decisions.collect()) == counted(
        expected_exact_duplicates(make_edge_case_rows())
    )


def test_index_persists_after_close_and_add_is_idempotent(spark, tmp_path):
    index_dir = tmp_path / "it's an index"
    with DigestIndex(spark, index_dir, buckets=3) as index:
        assert index.add(frame(spark, [])).collect() == []
        index.add(frame(spark, [(5, "old text", None)]))
    batch = frame(
        spark, [(1, "old   text", None), (2, "new", None), (3, "n e w", None)]
    )
    with DigestIndex(spark, index_dir, buckets=7) as index:
        assert index.buckets == 3
        for _ in range(2):
            actual = sorted(index.add(batch).select(*DECISION_COLUMNS).collect())
            assert actual == [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
        assert sorted(row.keep_id for row in index.entries().collect()) == [3, 5]


def test_anti_join_shuffles_only_the_batch(spark, tmp_path):
    index = DigestIndex(spark, tmp_path, buckets=3)
    index.add(frame(spark, make_edge_case_rows()))
    unseen = index.unseen(spark.range(9).select(unhex(F.hex("id")).alias("digest")))
    plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1


def test_anti_join_skips_sorting_index_runs(spark, tmp_path):
    with DigestIndex(spark, tmp_path, buckets=3) as index:
        index.backfill(frame(spark, make_edge_case_rows()), 3)
        unseen = index.unseen(spark.range(9).select(unhex(F.hex("id")).alias("digest")))
        plan = unseen._jdf.queryExecution().executedPlan().toString()
    assert [
        plan.count(operator) for operator in ("SortMergeJoin", "Sort [", "Exchange")
    ] == [3, 1, 1]


@pytest.mark.parametrize("batches", [2, 5])
def test_backfill_keeps_best_duplicate_and_skips_indexed_digests(
    spark, tmp_path, batches
):
    docs = frame(spark, make_edge_case_rows())
    expected = counted(expected_exact_duplicates(make_edge_case_rows()))
    for _ in range(2):
        with DigestIndex(spark, tmp_path, buckets=2) as index:
            decisions = index.backfill(docs, batches)
            assert (
                counted(decisions.select(*DECISION_COLUMNS, "digest").collect())
                == expected
            )
    candidate_count = (
        decisions.select("digest", bucket(batches, "doc_id")).distinct().count()
    )
    runs = [
        run for run in (tmp_path / "runs").iterdir() if run.name[:8] == run.name[9:17]
    ]
    appended_count = spark.read.parquet(*map(str, runs)).count()
    assert len({row[-1] for row in expected}) <= appended_count < candidate_count


def test_index_compacts_runs_and_ignores_uncommitted_run(spark, tmp_path):
    with DigestIndex(spark, tmp_path, buckets=2) as index:
        for i in range(5):
            entries = [(b"always", i, 6), (bytes([i]), i, 1)]
            assert index.append(create_local_df(spark, entries, ENTRIES_SCHEMA)) == (
                1 if i else 2
            )
        assert len(index.obsolete()) == 4
    # Simulate a failed job by writing a run without its commit marker.
    create_local_df(spark, [(b"lost", 9, 4)], ENTRIES_SCHEMA).write.parquet(
        f"{tmp_path}/runs/5-5-unfinished"
    )
    with DigestIndex(spark, tmp_path) as index:
        keep_id_by_digest = dict(index.entries().select("digest", "keep_id").collect())
        assert keep_id_by_digest == {b"always": 0, **{bytes([i]): i for i in range(5)}}
        assert len(index.obsolete()) == 5


def test_index_resumes_from_legacy_single_table_layout(spark, tmp_path):
    legacy_df = create_local_df(
        spark, [(hashlib.sha256(b"old").digest(), 5, 3)], ENTRIES_SCHEMA
    ).drop("length")
    legacy_df.write.bucketBy(2, "digest").saveAsTable(
        "single", "parquet", path=f"{tmp_path}/digests"
    )
    spark.sql("DROP TABLE single")
    with DigestIndex(spark, tmp_path, buckets=2) as index:
        decisions = index.add(frame(spark, [(1, "o l d", None), (2, "new", None)]))
        assert sorted(decisions.select(*DECISION_COLUMNS).collect()) == [
            (1, 5, 1, False),
            (2, 2, 1, True),
        ]


def test_exact_dedup_query_matches_sql(sample_tables):
    sample_tables.check(queries.exact_dedup, queries_sql.EXACT_DUPLICATES_SQL)


def test_lookup_by_key_returns_full_rows_in_one_shuffle(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    docs = frame(spark, make_edge_case_rows())
    deduped_df = lookup_rows_by_key(
        docs, queries.find_exact_duplicates(docs).filter("kept")
    )
    assert deduped_df.dtypes == docs.dtypes
    plan = deduped_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("hashpartitioning(key#") == 2 and plan.count("hashpartitioning") == 4
    )
    expected = [
        (row[0],) for row in expected_exact_duplicates(make_edge_case_rows()) if row[3]
    ]
    rows = deduped_df.collect()
    assert counted(row[:1] for row in rows) == counted(expected)
    assert {row[:3] for row in rows} <= set(make_edge_case_rows())


def test_filter_drops_few_rows_in_scan_and_many_by_join(spark, settings):
    rows = [
        (1, "a", "x"),
        (1, "a", "y"),
        (1, "b", None),
        (None, None, "x"),
        (2, "a", "x"),
    ]
    docs = materialize(frame(spark, rows))
    decisions = select_keyed_texts(docs).withColumn(
        "kept", ~col("doc_id").eqNullSafe(2)
    )
    scan_filtered_df = filter_kept_rows(docs, decisions.distinct())
    assert (
        "partitioning"
        not in scan_filtered_df._jdf.queryExecution().executedPlan().toString()
    )
    filtered_df = filter_kept_rows(docs, decisions)
    assert filtered_df.dtypes == docs.dtypes
    assert counted(row[:3] for row in filtered_df.collect()) == counted(
        [rows[0], *rows[2:4]]
    )
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert counted(filter_kept_rows(docs, decisions).collect()) == counted(
        filtered_df.collect()
    )


def fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        (2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit
        for bit in range(64)
    )


def find_duplicate_groups(codes, edges) -> dict:
    components = {code: {code} for code in codes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(codes, max_distance):
    return [
        (a, b)
        for a in codes
        for b in codes
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def expected_near_duplicates(rows):
    fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    codes = {code for _, code in fingerprints}
    components = find_duplicate_groups(codes, find_hamming_pairs(codes, 3))
    for doc_id, code in fingerprints:
        yield doc_id, code, min(
            (i for i, other in fingerprints if other in components[code]), key=rank
        )


def test_near_duplicates_match_brute_force(spark):
    decisions = find_near_duplicates(
        frame(spark, make_edge_case_rows()), page_size=8
    ).collect()
    rows = [
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in decisions
    ]
    assert counted(rows) == counted(expected_near_duplicates(make_edge_case_rows()))
    assert all(row.kept == (row.doc_id == row.component_id) for row in decisions)


def test_near_dedup_handles_empty_input(spark):
    assert find_near_duplicates(frame(spark, [])).collect() == []


def test_near_dedup_query_matches_brute_force(sample_tables):
    expected = expected_near_duplicates(sample_tables.sql("FROM documents"))
    expected_hex = [
        (doc_id, f"{code:016x}", component_id)
        for doc_id, code, component_id in expected
    ]
    assert counted(sample_tables.run(queries.simhash_near_dedup)) == counted(
        expected_hex
    )


@pytest.mark.parametrize("distance, page_size", [(3, 2_048), (3, 5), (6, 64), (0, 64)])
def test_spanning_edges_preserve_components_in_chains_and_dense_clusters(
    spark, distance, page_size
):
    rng = random.Random(distance)
    codes = [rng.getrandbits(64) for _ in range(100)] + [0, 2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 2))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    codes += [codes[0] ^ rng.getrandbits(12) << 30 for _ in range(300)]
    codes = set(np.array(codes, np.uint64).view(np.int64).tolist())
    codes_df = create_local_df(spark, [(code,) for code in codes], "code bigint")
    edges = gray_index.find_spanning_edges(codes_df, distance, page_size).collect()
    assert find_duplicate_groups(codes, edges) == find_duplicate_groups(
        codes, find_hamming_pairs(codes, distance)
    )


def test_upper_index_levels_prune_candidate_page_pairs(spark):
    pages = gray_index._pages(
        spark.range(20_000).select(xxhash64("id").alias("code")), [0], 50
    )
    assert (
        gray_index.find_candidate_page_pairs(pages, 3, -1 << 48).count()
        < 4 * pages.rows
    )


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    codes = [
        row.id
        for row in spark.range(64).orderBy(gray_index.gray_rank(col("id"))).collect()
    ]
    assert all((a ^ b).bit_count() == 1 for a, b in zip(codes, codes[1:]))
