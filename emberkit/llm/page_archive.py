"""Convert web pages to WARC records, deduplicating identical payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    map_filter,
    map_from_arrays,
    md5,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    when,
)

from emberkit.functions.numbers import int_divide
from emberkit.llm.warc import CHUNK_BYTES
from emberkit.operators.skew import explode_range, lookup_join
from emberkit.runtime import MaterializedTable, materialize

_PAGE_ID_HEADER = "Emberkit-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def _with_capture_digests(pages: DataFrame) -> DataFrame:
    """Add a digest of the payload (``content``) and a digest of the whole row (``capture``).

    Equality is based on SHA-256, because SHA-1 collisions can be crafted deliberately.
    """
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select(col("page_id").cast("bigint"), "url", payload.alias("payload"))
    df = df.withColumn("content", sha2("payload", 256))
    return df.withColumn(
        "capture", sha2(to_json(struct("page_id", "url", "content")), 256)
    )


def _select_capture_metadata(captures: DataFrame, *passthrough_cols: str) -> DataFrame:
    size = length("payload").cast("bigint").alias("size")
    sha1 = F.sha1("payload").alias("sha1")
    return captures.select(
        "page_id", "url", "content", "capture", size, sha1, *passthrough_cols
    )


def _find_revisits_and_duplicates(
    captures: DataFrame, min_revisit_bytes: int
) -> MaterializedTable:
    """Return the records for revisits and duplicate rows, identified from their digests alone.

    ``copy`` numbers the duplicates of a row from 1. ``original`` is the capture that a revisit
    refers to, and is null for a response.
    """
    metadata_df = _select_capture_metadata(captures)
    distinct_table = MaterializedTable(
        metadata_df.groupBy(metadata_df.columns).agg(count("*").alias("copies"))
    )
    canonical_capture = F.max(struct("page_id", "capture"))["capture"].alias("original")
    payload_groups = distinct_table.frame.filter(
        col("size") >= min_revisit_bytes
    ).groupBy("content")
    shared_payloads_df = (
        payload_groups.agg(canonical_capture, F.sum("copies").alias("pages"))
        .filter("pages > 1")
        .drop("pages")
    )
    is_non_canonical = col("original") != col("capture")
    duplicates_df = lookup_join(
        distinct_table.frame, shared_payloads_df, "content", "left"
    )
    duplicates_df = materialize(
        duplicates_df.filter(is_non_canonical | (col("copies") > 1))
    )
    distinct_table.discard()
    records = explode_range(duplicates_df, lit(1), col("copies"), "copy")
    original = when(is_non_canonical | (col("copy") > 1), col("original"))
    response_count = count_if(isnull("original"))
    return MaterializedTable(
        records.withColumn("original", original), responses=response_count
    )


def _record_id(capture_col: str, copy_number: Column) -> Column:
    """Build a name-based UUID, so that record ids are deterministic across reruns."""
    digest = md5(concat_ws("/", capture_col, copy_number))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.*)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri() -> Column:
    uri = coalesce("url", lit("about:blank"))
    for char in " \t\r\n":
        uri = replace(uri, lit(char), lit(f"%{ord(char):02X}"))
    return uri


def _build_record_headers(
    records: DataFrame, date: datetime, *passthrough_cols: str
) -> DataFrame:
    """Build the WARC and HTTP headers, returning ``(capture, record_id, headers, http_head, sha1)``.

    ``records`` must have the metadata, ``copy`` and ``original`` columns produced by
    :func:`_find_revisits_and_duplicates`.
    """
    is_revisit = isnotnull("original")
    http_head = format_string(_HTTP_HEADER_TEMPLATE, "size").cast("binary")
    stored_bytes = when(is_revisit, 0).otherwise(col("size"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("capture", col("copy")),
        "WARC-Date": lit(f"{date:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(),
        "WARC-Payload-Digest": concat(lit("sha1:"), "sha1"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", lit(1))),
        _PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length(http_head) + stored_bytes).cast("string"),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    return records.select(
        "capture",
        headers["WARC-Record-ID"].alias("record_id"),
        map_filter(header_map, lambda _, value: value.isNotNull()).alias("headers"),
        http_head.alias("http_head"),
        "sha1",
        *passthrough_cols,
    )


def _split_payloads(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``payload`` into ``(chunk_no, is_last, data)`` rows, slicing one chunk at a time."""
    last_chunk_no = int_divide(greatest(length("payload") - 1, lit(0)), chunk_bytes)
    chunk_no = col("chunk_no")
    exploded_df = df.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    data = substring("payload", chunk_no * chunk_bytes + 1, chunk_bytes)
    return exploded_df.withColumns(
        {"is_last": chunk_no == last_chunk_no, "data": data}
    ).drop("payload")


def _format_chunk_rows(chunks: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Keep the headers only on a record's first chunk and the digest only on its last."""
    header_cols = (
        when(col("chunk_no") == 0, col(name)).alias(name)
        for name in ("headers", "http_head")
    )
    digest = when(col("is_last"), col("sha1")).alias("sha1_so_far")
    return chunks.select(
        "record_id", "chunk_no", *header_cols, "data", digest, *passthrough_cols
    )


def build_page_chunks(
    pages: DataFrame,
    min_revisit_bytes: int = 1_000,
    chunk_bytes: int = CHUNK_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Build a ready-to-write chunk table with one WARC record per ``(page_id, url, html)`` row.

    Among identical payloads of at least ``min_revisit_bytes`` bytes, the page with the largest id
    becomes a response and the others become revisits that refer to it. A first scan determines this
    from digests, and a second scan splits the payloads into chunks. If the revisit keys are small
    enough to broadcast, the chunks are not shuffled. Otherwise they are shuffled by page, as are
    the chunks of duplicate rows.

    Null html is treated as an empty payload, and a long payload spans several chunks. A null url is
    written as ``about:blank``. Null ids sort first, and ties are broken by the row digest. Each
    duplicate row gets its own record. Other columns are ignored, and empty input returns no rows.
    """
    captures = _with_capture_digests(pages)
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    duplicates_table = _find_revisits_and_duplicates(captures, min_revisit_bytes)

    response_defaults = {"copy": lit(1), "original": lit(None).cast("string")}
    responses_df = _build_record_headers(
        _select_capture_metadata(captures, "payload").withColumns(response_defaults),
        date,
        "payload",
    )
    # Use a left join and filter: an anti-join would be pushed below the split and shuffle whole payloads.
    duplicate_flags_df = duplicates_table.frame.filter("copy = 1").select(
        "capture", lit(True).alias("special")
    )
    flagged_df = _format_chunk_rows(
        _split_payloads(responses_df, chunk_bytes), "capture"
    ).join(duplicate_flags_df, "capture", "left")
    chunks = flagged_df.filter(isnull("special")).drop("capture", "special")

    empty_chunk_cols = {"chunk_no": lit(0), "is_last": lit(False), "data": lit(b"")}
    revisits_df = _build_record_headers(
        duplicates_table.frame.dropna(subset="original"), date
    ).withColumns(empty_chunk_cols)
    chunks = chunks.unionByName(_format_chunk_rows(revisits_df))
    if not duplicates_table.metrics["responses"]:
        return chunks
    duplicate_responses_df = duplicates_table.frame.filter(isnull("original"))
    capture_keys_df = duplicate_responses_df.filter("copy = 1").select("capture")
    payload_chunks_df = _split_payloads(
        captures.select("capture", "payload"), chunk_bytes
    ).join(capture_keys_df, "capture")
    duplicate_chunks_df = lookup_join(
        duplicate_responses_df,
        payload_chunks_df.dropDuplicates(["capture", "chunk_no"]),
        "capture",
    )
    duplicate_chunks_df = _build_record_headers(
        duplicate_chunks_df, date, "chunk_no", "is_last", "data"
    )
    return chunks.unionByName(
        _format_chunk_rows(duplicate_chunks_df).repartition("record_id")
    )


def summarize_archived_pages(chunks: DataFrame) -> DataFrame:
    """Summarise the chunks read from a WARC archive as one row per page record.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to, url)``. The length
    and SHA-1 digest describe the bytes actually read. A revisit inherits them from the response it
    refers to, whose page id is ``refers_to``; they are null if that record is missing.
    """
    headers = col("headers")
    records = materialize(
        chunks.filter("is_last").select(
            "record_id",
            headers[_PAGE_ID_HEADER].cast("bigint").alias("page_id"),
            headers["WARC-Type"].alias("record_type"),
            headers["WARC-Refers-To"].alias("original"),
            headers["WARC-Target-URI"].alias("url"),
            col("bytes_so_far").alias("payload_bytes"),
            col("sha1_so_far").alias("payload_digest"),
        )
    )
    payload_cols = ("payload_bytes", "payload_digest")
    responses_df = records.filter(col("record_type") == "response")
    originals_df = responses_df.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *payload_cols,
    )
    revisits_df = records.filter(col("record_type") == "revisit").drop(*payload_cols)
    resolved_df = lookup_join(revisits_df, originals_df, "original", "left")
    return responses_df.unionByName(resolved_df, allowMissingColumns=True).select(
        "page_id", *payload_cols, "record_type", "refers_to", "url"
    )
