"""Tests for text format readers. All file contents, including malformed lines, are synthetic."""

import gzip

import pytest
from emberkit.operators.text.corpus import rechunk
from emberkit.sources.delimited import read_catalog
from emberkit.sources.lines import read_lines, read_tagged_sentences, read_word_stream


@pytest.fixture
def small_splits(settings, many_partitions):
    settings("spark.sql.files.maxPartitionBytes", 700)


def test_line_order_is_preserved_across_splits_and_files(spark, tmp_path, small_splits):
    lines = [f"line {i}" if i % 9 else "" for i in range(1500)]
    (tmp_path / "a.txt").write_text("\n".join(lines[:200]))
    (tmp_path / "b.txt.gz").write_bytes(
        gzip.compress("\n".join(lines[200:300]).encode())
    )
    (tmp_path / "c.txt").write_text("\r\n".join(lines[300:]) + "\r\n")
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(enumerate(lines))


def test_continuous_word_stream_is_split_into_chunks(spark, tmp_path, small_splits):
    words = [f"w{i}" for i in range(2500)]
    (tmp_path / "stream.txt").write_text(
        " " + " ".join(words).replace("7 ", "7\n").replace("3 ", "3  ")
    )
    chunks = sorted(rechunk(read_word_stream(spark, str(tmp_path))).collect())
    assert [chunk.words for chunk in chunks] == [
        words[:1000],
        words[1000:2000],
        words[2000:],
    ]


def test_read_catalog_ignores_headers_and_invalid_bytes(spark, tmp_path):
    (tmp_path / "actors").write_bytes(b"movie\tactor\n1\tjos\xe9_x\tName\n")
    (tmp_path / "aliases").write_text("5\t6\n\t7\n")
    feed_paths = {feed: f"{tmp_path}/{feed}" for feed in ("actors", "aliases")}
    rows = (
        read_catalog(spark, feed_paths)
        .dropna(subset="subject_id")
        .drop("line_no")
        .collect()
    )
    assert sorted(rows) == [("actors", 1, None, "jos_x\tName"), ("aliases", 5, 6, "6")]


def test_tagged_sentence_ids_use_file_name_and_line_number(spark, tmp_path):
    (tmp_path / "drafts").mkdir()
    (tmp_path / "drafts/skipped").write_text("Never/rb\n")
    assert read_tagged_sentences(spark, str(tmp_path)).collect() == []
    (tmp_path / "news").write_text("The/at\rJury/nn-tl\n./.\n\nsaid/vbd a/b/c\n")
    (tmp_path / "a+b c.txt").write_text("Once/rb\n")
    assert sorted(read_tagged_sentences(spark, str(tmp_path)).collect()) == [
        ("a+b c", 0, "a+b c_SENT_0", ["once/rb"]),
        ("news", 0, "news_SENT_0", ["the/at", "jury/nn"]),
        ("news", 3, "news_SENT_3", ["said/vb"]),
    ]


def test_part_files_are_ordered_numerically_beyond_five_digits(spark, tmp_path):
    part_numbers = ["00002", "10001", "99999", "100000", "1000000"]
    for number in part_numbers:
        (tmp_path / f"part-{number}-c000.txt").write_text(number)
    assert sorted(read_lines(spark, str(tmp_path)).collect()) == list(
        enumerate(part_numbers)
    )
