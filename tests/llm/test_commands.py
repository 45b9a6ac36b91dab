import pytest

from emberkit.llm.__main__ import main
from tests.llm.corpus import frame, make_edge_case_rows


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, input_path, output_dir: str, *options):
        main([command, str(input_path), f"{tmp_path}/{output_dir}", *map(str, options)])
        return spark.read.parquet(f"{tmp_path}/{output_dir}/result")

    return run_command


@pytest.mark.parametrize(
    "command", ["apply-rules", "drop-near-copies", "cut-spans", "cut-loops"]
)
def test_commands_write_results_with_input_schema(spark, run, tmp_path, command):
    frame(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/docs")
    result = run(command, tmp_path / "docs", "out")
    assert result.collect() and result.dtypes == frame(spark, []).dtypes


def test_cut_mix_and_pack_commands_can_be_chained(spark, run, tmp_path):
    frame(spark, make_edge_case_rows()).write.parquet(f"{tmp_path}/docs")
    assert run("cut-passages", tmp_path / "docs", "cut").count() == len(
        make_edge_case_rows()
    )
    mixed = run("mix", tmp_path / "cut/result", "mixed").collect()
    sequences = run("pack", tmp_path / "mixed/result", "packed").collect()
    assert {i for row in sequences for i in row.doc_ids} == {
        row.doc_id for row in mixed
    }


@pytest.mark.parametrize(
    "command, table", [("perplexity", "documents"), ("compress-vectors", "embeddings")]
)
def test_saved_model_reproduces_output_for_every_row(
    sample_tables, run, tmp_path, command, table
):
    input_path = f"{sample_tables.folder}/{table}.parquet"
    expected = sorted(run(command, input_path, "first").collect())
    actual = sorted(
        run(
            command, input_path, "second", "--model", tmp_path / "first/model"
        ).collect()
    )
    assert expected == actual and len(actual) == len(sample_tables.sql(f"FROM {table}"))


def test_second_batch_is_deduplicated_against_existing_index(spark, run, tmp_path):
    for name, rows in {
        "a": [(1, "x", None)],
        "b": [(2, " x", None), (3, "y", None)],
    }.items():
        frame(spark, rows).write.parquet(f"{tmp_path}/{name}")
        deduped_df = run(
            "drop-copies", tmp_path / name, f"out-{name}", "--index", tmp_path / "index"
        )
        assert [row[:3] for row in deduped_df.collect()] == rows[-1:]


@pytest.mark.parametrize("command", ["drop-toxic", "drop-poor"])
def test_saved_model_reproduces_filter_results(sample_tables, run, tmp_path, command):
    docs_path, labels_path = (
        f"{sample_tables.folder}/{name}.parquet" for name in ("documents", "labels")
    )
    expected = sorted(
        run(command, docs_path, "first", "--labels", labels_path).collect()
    )
    actual = sorted(
        run(command, docs_path, "second", "--model", tmp_path / "first/model").collect()
    )
    assert (
        expected == actual
        and 0.8 < len(actual) / len(sample_tables.sql("FROM documents")) < 0.95
    )


def test_archive_manifest_counts_all_records(sample_tables, run):
    manifest = run("archive", f"{sample_tables.folder}/pages.parquet", "out").collect()
    assert sum(row.records for row in manifest) == len(sample_tables.sql("FROM pages"))
