"""Shared document columns, and helpers for joining operator decisions back to full rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    crc32,
    input_file_block_start,
    input_file_name,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    substring_index,
    to_json,
    when,
    xxhash64,
)

from emberkit.runtime import MaterializedTable, is_broadcastable
from emberkit.sources.lines import natural_sort_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Decisions identify a row by its id and a hash of its text, since ids may be null or duplicated.
ROW_KEY = ("doc_id", "text_key")


def _doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def _text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _text_key() -> Column:
    return xxhash64(_text()).alias("text_key")


def texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``(doc_id, text)`` and any ``extra_cols``, replacing null texts with empty strings."""
    return docs.select(_doc_id(), _text().alias("text"), *extra_cols)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the :func:`texts` columns plus the ``text_key`` for :func:`lookup_rows_by_key`."""
    return texts(docs, _text_key(), *extra_cols)


def id_checksum() -> Column:
    """Return the CRC-32 of ``doc_id`` as a string, used to assign documents to stable folds."""
    return crc32(col("doc_id").cast("string").cast("binary"))


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by id (nulls last), then by text hash."""
    return [isnull("doc_id").alias("nameless"), *map(col, ROW_KEY)]


def file_order_key() -> Column:
    """Return a key that sorts the rows of a file scan in the order they were written."""
    return struct(
        natural_sort_key(substring_index(input_file_name(), "/", -1)).alias("file"),
        input_file_block_start().alias("split"),
        monotonically_increasing_id().alias("row"),
    )


def truncate_to_words(text: Column | str, max_words: Column) -> Column:
    """Truncate ``text`` to its first ``max_words`` words, preserving the original whitespace."""
    segments = split(text, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    return array_join(F.slice(segments, 1, max_words.cast("int")), "")


def _deduplicate_by_key(docs: DataFrame, key: Column) -> DataFrame:
    """Return one ``(key, row)`` per key, choosing deterministically among duplicates."""
    tiebreaker = to_json(col("row").withField("text", lit("")))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    keyed_rows = docs.select(key, struct("*")).toDF("key", "row")
    return keyed_rows.withColumn("place", row_number).filter(col("place") == 1)


def lookup_rows_by_key(
    docs: DataFrame,
    selection: DataFrame,
    order: str | None = None,
    words: str | None = None,
) -> DataFrame:
    """Return the full row of ``docs`` matching the :data:`ROW_KEY` of each row in ``selection``.

    Among rows with the same id and text, one is chosen deterministically. ``order`` and ``words``
    name columns of ``selection``. The result is range-sorted by ``order``, and where ``words`` is
    not null, the text is truncated to that many words.
    """
    key = concat_ws(":", *ROW_KEY)
    extra_cols = (name or lit(0) for name in (order, words))
    selected_keys = selection.select(key, *extra_cols).toDF("key", "order", "words")
    matched = _deduplicate_by_key(docs, concat_ws(":", _doc_id(), _text_key())).join(
        selected_keys, "key"
    )
    if words:
        truncated = col("row").withField(
            "text", truncate_to_words("row.text", col("words"))
        )
        matched = matched.withColumn(
            "row", when(isnull("words"), col("row")).otherwise(truncated)
        )
    return (matched.orderBy("order") if order else matched).select("row.*")


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``decisions``, which has each row's key.

    Rows are matched on :data:`ROW_KEY`. Among rows with the same id and text, one is kept
    deterministically. If the measured size of the dropped rows' keys is small enough to broadcast,
    the texts are filtered during the scan. Otherwise they are shuffled once, as in
    :func:`lookup_rows_by_key`, with the same result.
    """
    decision_key = concat_ws(":", *ROW_KEY).alias("key")
    doc_key = concat_ws(":", _doc_id(), _text_key())
    key_stats = decisions.groupBy(decision_key).agg(
        F.max("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = MaterializedTable(
        key_stats.filter("NOT kept OR copies > 1"), thinned=count_if("kept")
    )
    if not is_broadcastable(affected_keys.frame):
        affected_keys.discard()
        return lookup_rows_by_key(
            docs, decisions.filter("kept").select(*ROW_KEY).distinct()
        )
    keyed_rows = docs.select(doc_key, struct("*")).toDF("key", "row")
    unique_rows = keyed_rows.join(broadcast(affected_keys.frame), "key", "anti").select(
        "row.*"
    )
    if not affected_keys.metrics["thinned"]:
        return unique_rows
    duplicate_rows = keyed_rows.join(
        broadcast(affected_keys.frame.filter("kept")), "key", "semi"
    ).select("row.*")
    return unique_rows.union(
        _deduplicate_by_key(duplicate_rows, doc_key).select("row.*")
    )


def replace_texts(docs: DataFrame, rewritten: DataFrame) -> DataFrame:
    """Join each ``(doc_id, text)`` in ``rewritten`` to a row of ``docs`` by id, replacing its text."""
    key = concat_ws(":", _doc_id()).alias("key")
    metadata = _deduplicate_by_key(docs.withColumn("text", lit("")), key)
    joined = rewritten.select(key, "text").join(metadata, "key")
    return joined.select(col("row").withField("text", col("text")).alias("row")).select(
        "row.*"
    )
