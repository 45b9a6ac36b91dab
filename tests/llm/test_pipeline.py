from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, concat, length, lit

import corpus_pipeline
from emberkit.llm import queries
from emberkit.runtime import materialize, create_local_df
from tests.llm.corpus import counted, frame, make_edge_case_rows
from tests.llm.test_copies import expected_exact_duplicates, expected_near_duplicates
from tests.llm.test_packing import expected_pieces


def read_stage_results(spark, data_dir) -> list[list]:
    """Return each stage's input documents, followed by the final stage's packed segments."""
    dfs = [queries.read_table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        assert dfs[-1].dtypes == dfs[0].dtypes
        dfs.append(materialize(stage(spark, dfs[-1], data_dir)))
    stage_inputs = [df.select("doc_id", "text", "source").collect() for df in dfs[:-1]]
    return [*stage_inputs, dfs[-1].collect()]


def ids(rows) -> Counter:
    return Counter(row[0] for row in rows)


def assert_valid_stages(docs, non_toxic, exact_deduped, near_deduped, mixed, segments):
    assert set(docs) >= set(non_toxic) >= set(exact_deduped) >= set(near_deduped)
    truncated = set(mixed) - set(near_deduped)
    assert len({row.source for row in truncated}) == len(truncated)
    for doc in truncated:
        assert any(
            row[::2] == doc[::2] and row.text.startswith(doc.text)
            for row in near_deduped
        )
    assert ids(exact_deduped) == ids(
        row for row in expected_exact_duplicates(non_toxic) if row[3]
    )
    assert ids(near_deduped) == ids(
        row for row in expected_near_duplicates(exact_deduped) if row[0] == row[2]
    )
    assert set(Counter(mixed).values()) <= {1, 2}
    assert counted(
        (row.doc_id, row.start, row.doc_tokens) for row in segments
    ) == counted(segment[:3] for segment in expected_pieces(mixed, 4_096))
    doc_spans = sorted(
        {(row.use_start, row.doc_tokens, row.doc_id) for row in segments}
    )
    assert Counter(doc_id for *_, doc_id in doc_spans) == ids(mixed)
    assert all(
        start + size == next_span[0]
        for (start, size, _), next_span in pairwise(doc_spans)
    )


def test_each_stage_transforms_its_input(spark, sample_tables, tmp_path):
    input_df = queries.read_table(spark, sample_tables.folder, "documents")
    near_duplicates_df = input_df.filter(length("text") > 10_000).withColumns(
        {"doc_id": -col("doc_id") - 1, "text": concat("text", lit(" end"))}
    )
    input_df.union(near_duplicates_df).write.parquet(f"{tmp_path}/documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(f"{sample_tables.folder}/labels.parquet")

    results = docs, non_toxic, exact_deduped, near_deduped, mixed, segments = (
        read_stage_results(spark, tmp_path)
    )
    assert_valid_stages(*results)
    predictions = queries.toxicity_scores(spark, tmp_path).collect()
    assert ids(non_toxic) == ids(row for row in predictions if not row.predicted)
    assert (
        len(docs) > len(non_toxic) > len(exact_deduped) > len(near_deduped) < len(mixed)
    )
    assert counted(corpus_pipeline.run(spark, tmp_path).collect()) == counted(segments)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_tables(spark, tmp_path, rows):
    frame(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    label_rows = [(row[0], [0, 0, 1, None][i % 4]) for i, row in enumerate(rows)]
    labels_df = create_local_df(spark, label_rows, "doc_id bigint, toxic int")
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert_valid_stages(*read_stage_results(spark, str(tmp_path)))
