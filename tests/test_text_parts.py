"""Multiple parts of a resumable text output are written in a single pass."""

from emberkit.sources.parts import list_completed_parts, write_text_parts


def test_writes_one_completed_attempt_per_part_without_leftover_files(spark, tmp_path):
    lines_df = spark.range(10).selectExpr("id % 2 + 1 AS part", "string(id) AS line")
    write_text_parts(lines_df, "part", [1, 2, 7], str(tmp_path))
    values_by_part = {
        part: sorted(int(line) for (line,) in spark.read.text(path).collect())
        for part, path in list_completed_parts(spark, str(tmp_path)).items()
    }
    assert values_by_part == {1: [0, 2, 4, 6, 8], 2: [1, 3, 5, 7, 9], 7: []}
    assert len(list(tmp_path.iterdir())) == 3
