"""Read and write WARC archives (ISO 28500) in chunks, so that no record has to fit in memory.

A record spans one or more rows keyed by ``record_id`` and a zero-based ``chunk_no``, each holding
part of the payload in ``data``. Chunk 0 carries the WARC ``headers`` and the ``http_head`` that
precedes the payload. Tasks stream the files through any file system that PyArrow supports.
"""

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from emberkit.runtime import resolve_hadoop_path, materialize

CHUNK_BYTES = 1 << 20

_CHUNK_SCHEMA = (
    "archive string, record_id string, chunk_no bigint, is_last boolean, "
    "headers map<string, string>, http_head binary, data binary, bytes_so_far bigint, "
    "sha1_so_far string"
)
_BATCH_BYTES = 4 << 20
_ROW_OVERHEAD_BYTES = 1 << 10
_LINE_END = b"\r\n"


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Hadoop path for PyArrow, URL-encoding it and mapping ``s3a`` to ``s3``."""
    uri = quote(path, safe=":/@")
    return FileSystem.from_uri("s3:" + uri[4:] if uri.startswith("s3a:") else uri)


def _write_record(
    stream: BinaryIO, chunks: Iterator[dict], compression_level: int
) -> None:
    """Stream a record into its own gzip member so that readers can seek directly to it."""
    first_chunk = next(chunks)
    headers = dict(first_chunk["headers"] or ())
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    if any("\n" in line or "\r" in line for line in lines):
        raise ValueError(
            f"a header of record {first_chunk['record_id']} holds a line break"
        )
    with gzip.GzipFile("", "wb", compression_level, stream, mtime=0) as member:
        member.write("\r\n".join([*lines, "", ""]).encode())
        content_length, digest = (
            member.write(first_chunk["http_head"] or b""),
            hashlib.sha1(),
        )
        for chunk_no, chunk in enumerate(chain([first_chunk], chunks)):
            if chunk["chunk_no"] != chunk_no:
                raise ValueError(
                    f"record {first_chunk['record_id']} needs exactly one chunk {chunk_no}"
                )
            content_length += member.write(chunk["data"] or b"")
            digest.update(chunk["data"] or b"")
            if chunk.get("sha1_so_far") not in (None, digest.hexdigest()):
                raise ValueError(
                    f"record {first_chunk['record_id']} fails its digest at chunk {chunk_no}"
                )
        if str(content_length) != _get_header(headers, "Content-Length"):
            raise ValueError(
                f"record {first_chunk['record_id']} has {content_length} bytes, not as declared"
            )
        member.write(2 * _LINE_END)


def write_archives(
    chunks_df: DataFrame, output_dir: str, compression_level: int = 4
) -> DataFrame:
    """Write one archive per partition to a new ``output_dir`` and return ``(archive, records)``.

    All chunks of a record must be in the same partition. If a chunk has a ``sha1_so_far``, it must
    match the payload written up to the end of that chunk. Each file is written to a temporary path
    and renamed when complete, so a retried task leaves no partial or duplicate archive.
    """
    hadoop_fs, path = resolve_hadoop_path(chunks_df.sparkSession, str(output_dir))
    if hadoop_fs.exists(path):
        raise FileExistsError(output_dir)
    hadoop_fs.mkdirs(path)
    output_dir = hadoop_fs.makeQualified(path).toString()

    def write_partition(batches):
        rows = chain.from_iterable(map(_rows, batches))
        if (first_row := next(rows, None)) is None:
            return
        arrow_fs, dir_path = _resolve_filesystem(output_dir)
        filename = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
        n_records = 0
        with arrow_fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as stream:
            for _, record_chunks in groupby(
                chain([first_row], rows), itemgetter("record_id")
            ):
                _write_record(stream, record_chunks, compression_level)
                n_records += 1
        arrow_fs.move(temp_path, f"{dir_path}/{filename}")
        yield pa.record_batch(
            {"archive": [f"{output_dir}/{filename}"], "records": [n_records]}
        )

    digest_cols = {"sha1_so_far"}.intersection(chunks_df.columns)
    sorted_df = chunks_df.select(
        "record_id", "chunk_no", "headers", "http_head", "data", *digest_cols
    )
    sorted_df = sorted_df.sortWithinPartitions("record_id", "chunk_no")
    return materialize(
        sorted_df.mapInArrow(write_partition, "archive string, records bigint")
    )


def _rows(batch: pa.RecordBatch, at_once: int = 16) -> Iterator[dict]:
    for start in range(0, len(batch), at_once):
        yield from batch.slice(start, at_once).to_pylist()


def _get_header(headers: dict[str, str], name: str) -> str:
    """Look up a header case-insensitively, returning an empty string if it is missing."""
    return next(
        (value for key, value in headers.items() if key.lower() == name.lower()), ""
    )


def _read_header_block(stream: BinaryIO, limit: int | None = None) -> bytes:
    """Read lines of any length through the first empty line, or until ``limit`` bytes are read."""
    header_block = bytearray()
    while line := stream.readline(-1 if limit is None else limit - len(header_block)):
        header_block += line
        if not line.strip(_LINE_END):
            break
    return bytes(header_block)


def _read_headers(stream: BinaryIO, archive_path: str) -> dict[str, str] | None:
    """Parse the headers of the next record, or return None at the end of the archive."""
    while (version := stream.readline(_ROW_OVERHEAD_BYTES)) in (_LINE_END, b"\n"):
        pass
    if not version:
        return None
    header_block = (
        _read_header_block(stream).decode(errors="replace")
        if version.startswith(b"WARC/")
        else ""
    )
    unfolded = header_block.replace("\r\n ", " ").replace("\r\n\t", " ")
    fields = (line.partition(":") for line in unfolded.split("\n"))
    headers = {name: value.strip() for name, colon, value in fields if colon}
    if not _get_header(headers, "Content-Length").isdecimal():
        raise ValueError(f"{archive_path} has no record where one should start")
    return headers


def _read_chunks(
    stream: BinaryIO, archive_path: str, chunk_bytes: int
) -> Iterator[dict]:
    while (headers := _read_headers(stream, archive_path)) is not None:
        payload_length = int(_get_header(headers, "Content-Length"))
        http_head = b""
        if _get_header(headers, "Content-Type").startswith("application/http"):
            http_head = _read_header_block(stream, payload_length)
        payload_length -= len(http_head)
        record_id = _get_header(headers, "WARC-Record-ID")
        digest = hashlib.sha1()
        bytes_read = 0
        for chunk_no in count():
            data = stream.read(min(chunk_bytes, payload_length - bytes_read))
            if not data and bytes_read < payload_length:
                raise EOFError(f"{archive_path} ends inside record {record_id}")
            digest.update(data)
            bytes_read += len(data)
            yield {
                "archive": archive_path,
                "record_id": record_id,
                "chunk_no": chunk_no,
                "is_last": bytes_read == payload_length,
                "headers": (
                    headers if chunk_no == 0 or bytes_read == payload_length else None
                ),
                "http_head": None if chunk_no else http_head,
                "data": data,
                "bytes_so_far": bytes_read,
                "sha1_so_far": digest.hexdigest(),
            }
            if bytes_read == payload_length:
                break


def _to_record_batches(
    chunks: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += (
            len(chunk["data"]) + len(chunk["http_head"] or b"") + _ROW_OVERHEAD_BYTES
        )
        buffered_bytes += sum(map(len, (chunk["headers"] or {}).values()))
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def read_archives(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files at ``path`` as chunks of at most ``chunk_bytes``.

    Each row also has its source ``archive`` and the running length and SHA-1 of the payload. The
    ``is_last`` row repeats the headers, so it describes the whole record. An empty payload produces
    one empty chunk. A malformed or truncated archive raises an error.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CHUNK_SCHEMA))

    def read_partition(batches):
        for archive_path in chain.from_iterable(
            batch["path"].to_pylist() for batch in batches
        ):
            arrow_fs, file_path = _resolve_filesystem(archive_path)
            with io.BufferedReader(
                arrow_fs.open_input_stream(file_path), CHUNK_BYTES
            ) as stream:
                yield from _to_record_batches(
                    _read_chunks(stream, archive_path, chunk_bytes), schema
                )

    files_df = spark.read.load(
        str(path), "binaryFile", pathGlobFilter="*.{warc,warc.gz}"
    )
    return files_df.select("path").mapInArrow(read_partition, _CHUNK_SCHEMA)
