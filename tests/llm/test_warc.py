import gzip
import hashlib
import re
import tracemalloc

import pytest
from pyspark.sql.functions import lit

from emberkit.llm import queries, warc
from emberkit.llm.page_archive import summarize_archived_pages, build_page_chunks
from emberkit.llm.warc import read_archives, write_archives
from emberkit.runtime import materialize
from tests.llm.corpus import counted, frame
from tests.support import group_by_key

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic pages. One payload mimics a WARC record, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    *[(i, f"http://example.org/{i}", "é" * 500) for i in (3, 9, 5)],
    *[(i, "http://example.org/", "x" * 999) for i in (10, 11)],
    *[(12, "http://example.org/twice", "y" * 1_400)] * 2,
    (13, None, None),
    (14, "http://example.org/a b\r\nContent-Length: 1", ""),
    (15, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (16, "http://example.org/語", "<p>語 long</p>" * 20_000),
    (None, "http://example.org/nameless", "é" * 500),
]


def described(pages):
    original_ids = {}
    for page_id, _, html in sorted(
        pages, key=lambda p: (p[0] is not None, p[0]), reverse=True
    ):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", original_ids[payload])
            if payload in original_ids
            else ("response", None)
        )
        if len(payload) >= 1_000:
            original_ids.setdefault(payload, page_id)
        yield page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref


def record(block: bytes, missing_bytes: int = 0) -> bytes:
    header = "WARC/1.0\r\nwarc-record-id: <a>\r\nX-Note: two\r\n lines\r\ncontent-length: %d\r\n\r\n"
    return (header % (len(block) + missing_bytes)).encode() + block + b"\r\n\r\n"


def test_round_trip_in_small_chunks(spark, tmp_path, many_partitions):
    output_dir = tmp_path / "new crawl"
    manifest = write_archives(
        build_page_chunks(frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), chunk_bytes=700),
        output_dir,
    )
    assert sum(row.records for row in manifest.collect()) == len(EDGE_CASE_PAGES)
    chunks = read_archives(spark, output_dir, chunk_bytes=333)
    assert counted(summarize_archived_pages(chunks).drop("url").collect()) == counted(
        described(EDGE_CASE_PAGES)
    )

    payloads = set()
    rows = chunks.select(
        "record_id", "chunk_no", "data", "bytes_so_far", "sha1_so_far"
    ).collect()
    for record_chunks in group_by_key(rows).values():
        payload = b""
        for _, data, size, digest in sorted(record_chunks):
            payload += data
            assert len(data) <= 333
            assert (size, digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        payloads.add(payload.decode())
    assert payloads == {html or "" for *_, html in EDGE_CASE_PAGES}

    write_archives(chunks, tmp_path / "copy")
    copied = summarize_archived_pages(read_archives(spark, tmp_path / "copy"))
    assert counted(copied.drop("url").collect()) == counted(described(EDGE_CASE_PAGES))


def test_only_chunks_are_shuffled_when_broadcast_is_disabled(
    spark, tmp_path, settings, limit_tasks
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    limit_tasks(5)
    pages = EDGE_CASE_PAGES + [(20, "u", "short")] * 30 + [(21, "u", "z" * 2_000)] * 30
    chunks = build_page_chunks(
        frame(spark, pages, PAGES_SCHEMA).transform(materialize), chunk_bytes=700
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        chunks._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(r"\) Exchange\nInput .*", plan)
    assert exchanges and not any(
        "payload#" in node or "html#" in node for node in exchanges
    )
    write_archives(chunks, tmp_path / "out")
    actual_df = summarize_archived_pages(read_archives(spark, tmp_path / "out")).drop(
        "url"
    )
    assert counted(actual_df.collect()) == counted(described(pages))


def test_distinct_rows_with_few_revisits_are_not_shuffled(spark):
    pages = materialize(
        frame(spark, list(dict.fromkeys(EDGE_CASE_PAGES)), PAGES_SCHEMA)
    )
    plan = build_page_chunks(pages)._jdf.queryExecution().executedPlan().toString()
    assert "partitioning" not in plan


def test_write_rejects_chunk_with_digest_mismatch(spark, tmp_path):
    # The payload is deliberately corrupted after chunking.
    chunks = build_page_chunks(frame(spark, [(1, None, "right")], PAGES_SCHEMA))
    with pytest.raises(Exception, match="fails its digest"):
        write_archives(chunks.withColumn("data", lit(b"wrong")), tmp_path / "out")


def test_output_conforms_to_warc_format(spark, tmp_path):
    write_archives(
        build_page_chunks(frame(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)), tmp_path / "out"
    )
    remaining = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    record_ids = set()
    while remaining:
        header, remaining = remaining.split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert version == "WARC/1.1" and remaining[size : size + 4] == b"\r\n\r\n"
        assert re.fullmatch(
            r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", fields["WARC-Record-ID"]
        )
        payload = remaining[:size].split(b"\r\n\r\n", 1)[1]
        remaining = remaining[size + 4 :]
        if fields["WARC-Type"] == "response":
            assert (
                fields["WARC-Payload-Digest"]
                == "sha1:" + hashlib.sha1(payload).hexdigest()
            )
        else:
            assert not payload and {"WARC-Profile", "WARC-Refers-To"} <= fields.keys()
        record_ids.add(fields["WARC-Record-ID"])
    assert len(record_ids) == len(EDGE_CASE_PAGES)
    with pytest.raises(FileExistsError):
        write_archives(read_archives(spark, tmp_path / "out"), tmp_path / "out")


def test_reads_third_party_archives(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(record(b"first") + record(b""))
    actual = read_archives(spark, tmp_path / "plain.warc").collect()
    assert [(row.record_id, row.data) for row in actual] == [
        ("<a>", b"first"),
        ("<a>", b""),
    ]
    assert actual[0].headers["X-Note"] == "two lines"


def test_multi_megabyte_headers_are_not_truncated(spark, tmp_path):
    url = "http://example.org/" + "a" * 2**21
    header = b"HTTP/1.1 200\r\nX: %s\r\n\r\n" % bytes(2**21)
    write_archives(
        build_page_chunks(frame(spark, [(1, url, "page")], PAGES_SCHEMA)),
        tmp_path / "own",
    )
    assert (
        summarize_archived_pages(read_archives(spark, tmp_path / "own")).first().url
        == url
    )
    http_record = record(header + b"body").replace(
        b"X-Note:", b"Content-Type: application/http\r\nX-Note:"
    )
    (tmp_path / "other.warc").write_bytes(http_record)
    (chunk,) = read_archives(spark, tmp_path / "other.warc").collect()
    assert (chunk.http_head, chunk.data) == (header, b"body")


# Both archives are deliberately corrupt.
@pytest.mark.parametrize(
    "content, complaint",
    [(record(b"cut", 99), "ends inside"), (b"junk\r\n", "has no record")],
)
def test_corrupt_archives_raise(spark, tmp_path, content, complaint):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match=complaint):
        read_archives(spark, tmp_path).collect()


def test_large_record_is_streamed_with_bounded_memory(tmp_path):
    (tmp_path / "large.gz").write_bytes(gzip.compress(record(bytes(40 << 20)), 1))
    tracemalloc.start()
    with gzip.open(tmp_path / "large.gz") as stream:
        size = sum(
            len(chunk["data"]) for chunk in warc._read_chunks(stream, "large", 1 << 18)
        )
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size == 40 << 20 and peak < 4 << 20


def test_empty_table(spark, tmp_path):
    frame(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.warc_round_trip(spark, tmp_path).collect() == []


def test_query_summarizes_every_page(sample_tables):
    expected = described(sample_tables.sql("SELECT page_id, url, html FROM pages"))
    assert counted(sample_tables.run(queries.warc_round_trip)) == counted(expected)
