import os
from collections import Counter
from itertools import accumulate, cycle
from pathlib import Path

import numpy as np
import pytest

from emberkit.llm import queries
from emberkit.llm.curriculum import mix_sources
from emberkit.llm.documents import lookup_rows_by_key
from emberkit.runtime import create_local_df
from tests.llm.corpus import counted, frame, make_edge_case_rows, split_words
from tests.support import Tables

SCHEDULE_SCHEMA = "source string, weights array<double>"


def expected_target_sizes(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, capped = dict(zip(sources, cycle([3, 1, 2]))), {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= newly_capped


def assert_valid_mix(actual, input_rows):
    assert counted((r.doc_id, r.size, r.source) for r in actual) == counted(
        (doc_id, len(split_words(text)), source) for doc_id, text, source in input_rows
    )
    sizes = Counter()
    for row in actual:
        sizes[row.source] += row.size
    for source, target in expected_target_sizes(sizes).items():
        source_rows = [row for row in actual if row.source == source]
        assert all(row.source_size == sizes[source] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert all(0 <= row.taken <= 2 * row.size for row in source_rows)
        assert (
            sum(row.taken not in (0, row.size, 2 * row.size) for row in source_rows)
            <= 1
        )
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, rel=0.01, abs=0.5
        )


def test_edge_case_rows_meet_targets_regardless_of_partitioning(
    spark, tmp_path, settings
):
    rows = [*make_edge_case_rows(), (1_000, None, "silent")]
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.curriculum_mix(spark, tmp_path).collect()
    assert_valid_mix(actual, rows)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    assert counted(queries.curriculum_mix(spark, tmp_path).collect()) == counted(actual)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_mix_query_meets_target_sizes(spark, scale):
    tables = Tables(spark, Path(os.environ["TEST_DATA_DIR"], scale))
    rows = tables.sql("SELECT doc_id, text, source FROM documents")
    assert_valid_mix(tables.run(queries.curriculum_mix), rows)


def test_dominant_document_is_truncated_to_meet_target(spark):
    text = " one\ttwo \n three" * 100
    docs = frame(spark, [(1, text, "web")])
    mixed = lookup_rows_by_key(
        docs, queries.build_source_mix(docs).uses, "position", "part"
    )
    assert [row.text for row in mixed.collect()] == [text, text[: len(text) // 2]]


def test_training_order_follows_the_schedule(spark):
    weights = {
        "early": [4.0, 0.0, 0.0],
        "late": [0.0, 0.0, 2.0],
        "peak": [1.0, 3.0, 1.0],
    }
    rows = [
        (i, "w " * (1 + i % 5), [*weights, "unlisted"][i % 4]) for i in range(2_000)
    ]
    schedule = create_local_df(spark, list(weights.items()), SCHEDULE_SCHEMA)
    mix = mix_sources(frame(spark, rows), schedule, volume=1.0, epochs=3)
    samples = mix.uses.orderBy("position").collect()
    assert [row.position for row in samples] == [
        0,
        *accumulate(row.size for row in samples[:-1]),
    ]
    assert [row.moment for row in samples] == sorted(row.moment for row in samples)
    assert mix.unused.filter("source = 'unlisted'").count() == 500

    progress = (np.arange(1_000) + 0.5) / 1_000
    cumulative_weights = {
        source: np.interp(progress, [0, 0.5, 1], w).cumsum()
        for source, w in weights.items()
    }
    scale = 6_000 / sum(curve[-1] for curve in cumulative_weights.values())
    for source, curve in cumulative_weights.items():
        for step in (100, 300, 500, 800, 1_000):
            sampled_size = sum(
                r.size
                for r in samples
                if r.source == source and r.moment <= step / 1_000
            )
            assert sampled_size == pytest.approx(curve[step - 1] * scale, abs=3)


@pytest.mark.parametrize("seed", [0, 1])
def test_last_document_fits_remaining_budget(spark, seed):
    rows = [(i, "w " * i, "web") for i in range(1, 301)]
    schedule = create_local_df(spark, [("web", [1.0, 1.0])], SCHEDULE_SCHEMA)
    samples = mix_sources(
        frame(spark, rows), schedule, volume=0.1, seed=seed
    ).uses.collect()
    assert sum(row.size for row in samples) == pytest.approx(4_515, abs=1)


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, " ", "web")]])
def test_input_without_words_produces_empty_mix(spark, rows):
    samples, unused = queries.build_source_mix(frame(spark, rows))
    assert samples.collect() == []
    assert [row.target for row in unused.collect()] == [0] * len(rows)


def test_rejects_negative_weights(spark):
    schedule = create_local_df(spark, [("web", [1.0, -1.0])], SCHEDULE_SCHEMA)
    with pytest.raises(Exception, match="none below zero"):
        mix_sources(frame(spark, [(1, "a", "web")]), schedule)
