"""Helpers for writing output in numbered parts, so that a job can resume after a failure."""

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberkit.runtime import resolve_hadoop_path, using_setting

_SUCCESS_MARKER_PATTERN = re.compile(r"/(\d+)/(attempt-[0-9a-f]+)/_SUCCESS$")


def new_attempt_path(base_dir: str, part: int) -> str:
    """Return a unique attempt path for ``part``, which isolates retries from partial writes."""
    return f"{base_dir}/{part:08d}/attempt-{uuid.uuid4().hex}"


def write_text_parts(
    df: DataFrame, part_col: str, parts: Sequence[int], base_dir: str
) -> None:
    """Write an attempt for each of ``parts`` in one pass; ``part_col`` holds each line's part."""
    spark = df.sparkSession
    staging_dir = f"{base_dir}/_writing-{uuid.uuid4().hex}"
    # Allow a concurrent writer per part so that tasks do not have to sort their rows.
    with using_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", str(len(parts) + 1)
    ):
        df.write.partitionBy(part_col).text(staging_dir)
    for part in parts:
        fs, source_path = resolve_hadoop_path(spark, f"{staging_dir}/{part_col}={part}")
        _, attempt_path = resolve_hadoop_path(spark, new_attempt_path(base_dir, part))
        # Spark does not create a directory for an empty partition.
        fs.mkdirs(source_path)
        fs.mkdirs(attempt_path.getParent())
        if not fs.rename(source_path, attempt_path):
            raise OSError(f"could not move {source_path} to {attempt_path}")
        fs.create(attempt_path.suffix("/_SUCCESS")).close()
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.delete(staging_path, True)


def list_completed_parts(
    spark: SparkSession, base_dir: str, part: int | None = None
) -> dict[int, str]:
    """Map each completed part number to the path of one attempt with a ``_SUCCESS`` marker.

    If ``part`` is given, only that part is listed.
    """
    part_glob = "*" if part is None else f"{part:08d}"
    fs, marker_glob = resolve_hadoop_path(
        spark, f"{base_dir}/{part_glob}/attempt-*/_SUCCESS"
    )
    completed = {}
    for marker in sorted(
        status.getPath().toString() for status in fs.globStatus(marker_glob) or []
    ):
        if match := _SUCCESS_MARKER_PATTERN.search(marker):
            completed.setdefault(int(match[1]), f"{base_dir}/{match[1]}/{match[2]}")
    return completed
