import hashlib
import random
import re

import numpy as np
import pytest

from emberkit.llm import count_min, queries, queries_sql
from emberkit.llm.prefix_free import PrefixFreeParser
from emberkit.llm.repeated_spans import _compute_cuts, remove_repeated_spans
from emberkit.llm.repeated_windows import remove_repeated_windows
from tests.llm.corpus import (
    counted,
    frame,
    make_edge_case_rows,
    generate_text,
    rank,
    split_words,
)


def compute_removal_masks(sequences: list[tuple], width: int) -> list[bytearray]:
    """Return a mask per ``(doc_id, items)``: 1 for items in windows seen in an earlier document."""
    first_seen = {}
    for doc_id, items in sorted(sequences, key=lambda pair: rank(pair[0])):
        for i in range(len(items) - width + 1):
            first_seen.setdefault(items[i : i + width], rank(doc_id))
    masks = [bytearray(len(items)) for _, items in sequences]
    for (doc_id, items), mask in zip(sequences, masks):
        for i in range(len(items) - width + 1):
            if first_seen[items[i : i + width]] < rank(doc_id):
                mask[i : i + width] = b"\1" * width
    return masks


def remove_duplicate_windows(rows, width):
    docs = [(row[0], tuple(split_words(row[1]))) for row in rows]
    for (doc_id, words), mask in zip(docs, compute_removal_masks(docs, width)):
        yield doc_id, len(words), sum(mask), " ".join(
            w for w, m in zip(words, mask) if not m
        )


def remove_duplicate_spans(rows, length):
    docs = [(row[0], (row[1] or "").encode()) for row in rows]
    for (doc_id, data), mask in zip(docs, compute_removal_masks(docs, length)):
        spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
        yield doc_id, len(data), spans, bytes(b for b, m in zip(data, mask) if not m)


def collect_span_rows(df):
    return [
        (i, n, tuple(map(tuple, spans)), bytes(cleaned))
        for i, n, spans, cleaned in df.collect()
    ]


@pytest.mark.parametrize(
    "width, block_bytes", [(13, 1 << 22), (13, 20_000), (1, 50_000)]
)
def test_window_dedup_matches_brute_force(spark, width, block_bytes):
    actual = remove_repeated_windows(
        frame(spark, make_edge_case_rows()), width, block_bytes
    ).collect()
    assert counted(actual) == counted(
        remove_duplicate_windows(make_edge_case_rows(), width)
    )
    assert any(0 < row.n_removed < row.n_words for row in actual)


@pytest.mark.parametrize(
    "length, block_bytes, crowded",
    [(50, 1 << 22, 20_000), (50, 20_000, 10), (8, 50_000, 2), (301, 50_000, 8)],
)
def test_span_dedup_matches_brute_force(spark, length, block_bytes, crowded):
    actual_df = remove_repeated_spans(
        frame(spark, make_edge_case_rows()), length, block_bytes, crowded
    )
    assert counted(collect_span_rows(actual_df)) == counted(
        remove_duplicate_spans(make_edge_case_rows(), length)
    )


def test_dedup_is_independent_of_row_order_and_batch_size(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs = frame(spark, make_edge_case_rows()).coalesce(1).sortWithinPartitions("text")
    windows = remove_repeated_windows(docs, 13, 20_000).collect()
    assert counted(windows) == counted(
        remove_duplicate_windows(make_edge_case_rows(), 13)
    )
    spans = remove_repeated_spans(docs, 50, 20_000, 10)
    assert counted(collect_span_rows(spans)) == counted(
        remove_duplicate_spans(make_edge_case_rows(), 50)
    )


def test_span_dedup_on_binary_alphabet(spark):
    rng = random.Random(3)
    rows = [
        (i, "".join(rng.choices("a\0", k=rng.randint(0, 90))), None) for i in range(150)
    ]
    actual_df = remove_repeated_spans(frame(spark, rows), 15, 3_000, crowded=12)
    assert counted(collect_span_rows(actual_df)) == counted(
        remove_duplicate_spans(rows, 15)
    )


def test_dedup_on_long_repetitive_texts(spark):
    rows = [
        (1, "a" * 300_000, None),
        (2, "la " * 200_000 + "a" * 300_000 + " la" * 99, None),
    ]
    rows.append((3, "end " + "la " * 200_000 + "end", None))
    docs = frame(spark, rows)
    assert counted(collect_span_rows(remove_repeated_spans(docs))) == counted(
        remove_duplicate_spans(rows, 50)
    )
    assert counted(remove_repeated_windows(docs).collect()) == counted(
        remove_duplicate_windows(rows, 13)
    )


def test_multi_block_dedup_matches_brute_force(spark):
    rng = random.Random(8)
    passages = [generate_text(rng, rng.randint(8, 40)) for _ in range(60)]
    texts = [" ".join(rng.choices(passages, k=40)) for _ in range(4)]
    rows = list(zip([4, 2, 2, None, 9, 9], [*texts, texts[0], texts[0]], [None] * 6))
    rows += [
        (5, " " * 4_000, None),
        (6, "語" * 1_500, None),
        (7, "語" * 1_000 + " end", None),
    ]
    rows += [(1, passages[0], None), (8, passages[1], None)]
    docs = frame(spark, rows)
    windows = remove_repeated_windows(docs, 13, 2_500).collect()
    assert counted(windows) == counted(remove_duplicate_windows(rows, 13))
    spans = collect_span_rows(remove_repeated_spans(docs, 50, 2_500))
    assert counted(spans) == counted(remove_duplicate_spans(rows, 50))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None)], [(1, "a b", None), (2, "a b", None)]]
)
def test_dedup_on_empty_null_and_short_inputs(spark, rows):
    docs = frame(spark, rows)
    assert counted(remove_repeated_windows(docs).collect()) == counted(
        remove_duplicate_windows(rows, 13)
    )
    assert counted(collect_span_rows(remove_repeated_spans(docs))) == counted(
        remove_duplicate_spans(rows, 50)
    )


def test_texts_are_never_shuffled(spark, sample_tables):
    docs = queries.read_table(spark, sample_tables.folder, "documents")
    cleaned = remove_repeated_windows(docs)
    cleaned.collect()
    plan = (
        cleaned._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    blocks_plan, shuffle_plan = plan.split("Exchange ")
    assert (
        "rows:binary" in blocks_plan
        and "rows:binary" not in shuffle_plan
        and "text:string" not in plan
    )


def test_count_min_sketch_never_underestimates():
    rng = np.random.default_rng(0)
    updates = np.zeros(3_000, count_min.make_sketch_lookup(2).question)
    updates["key"], updates["amount"] = rng.integers(0, 2_000, 3_000), rng.integers(
        1, 4, 3_000
    )
    true_counts = np.bincount(updates["key"], updates["amount"])[updates["key"]]
    narrow, wide = (
        count_min.estimate_counts(updates, width) for width in (100, 50_000)
    )
    assert (narrow >= true_counts).all() and (narrow > true_counts).any()
    assert (wide >= true_counts).all() and (wide == true_counts).mean() > 0.99


def test_prefix_free_suffix_array_matches_sorted_substrings():
    text = " ".join(row[1] or "" for row in make_edge_case_rows()[:-6]).encode()
    data = np.frombuffer(text, np.uint8)
    parser = PrefixFreeParser(50)
    cuts = _compute_cuts(parser, data, np.array([0, len(data)]), np.array([0]))
    entry_indices, offsets, differs_from_prev = parser.suffix_array(
        parser.entries(data, cuts)
    )
    actual = [
        text[start : start + 50] for start in cuts["trigger"][entry_indices] - offsets
    ]
    assert actual == sorted(text[start : start + 50] for start in range(len(text) - 49))
    assert differs_from_prev.tolist() == [
        a != b for a, b in zip([None, *actual], actual)
    ]


def test_window_query_matches_reference_sql(sample_tables):
    sample_tables.check(
        queries.substring_dedup, queries_sql.REMOVE_REPEATED_WINDOWS_SQL
    )


def test_span_query_matches_brute_force(sample_tables):
    expected = [
        (i, size, size - len(cleaned), len(spans), hashlib.sha256(cleaned).hexdigest())
        for i, size, spans, cleaned in remove_duplicate_spans(
            sample_tables.sql("FROM documents"), 50
        )
    ]
    assert counted(sample_tables.run(queries.suffix_array_dedup)) == counted(expected)
