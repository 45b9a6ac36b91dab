"""Word feature selection and document encoding for binary classification."""

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    explode_outer,
    from_json,
    lit,
    posexplode_outer,
    sort_array,
    transform,
    when,
)

from emberkit.operators.ordering import collect_in_order, with_row_number
from emberkit.operators.skew import lookup_join

# Word lists up to this length are inlined as an array literal to avoid a shuffle.
MAX_LITERAL_WORDS = 1_024


def _as_array_literal(word_list: DataFrame, order: str) -> Column | None:
    """Return the words as an array literal sorted by ``order``, or None if there are too many."""
    rows = (
        word_list.dropna(subset="word")
        .orderBy(order)
        .limit(MAX_LITERAL_WORDS + 1)
        .collect()
    )
    if len(rows) > MAX_LITERAL_WORDS:
        return None
    return from_json(lit(json.dumps([row.word for row in rows])), "array<string>")


def remove_stop_words(documents: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Replace ``words`` with the original ``token_count`` and ``kept``, the non-stop words.

    The other columns must uniquely identify each document.
    """
    keys = documents.drop("words").columns
    if (stop_word_array := _as_array_literal(stop_words, "word")) is not None:
        words = array_compact(coalesce("words", array()))
        filtered_words = F.filter(
            words, lambda word: ~array_contains(stop_word_array, word)
        )
        token_count = F.size(words).cast("bigint")
        return documents.select(
            *keys, token_count.alias("token_count"), filtered_words.alias("kept")
        )
    stop_word_flags = stop_words.distinct().withColumn("stop", lit(True))
    tokens = documents.select(
        *keys, posexplode_outer("words").alias("position", "word")
    )
    filtered_words = collect_in_order(
        "position", when(col("stop").isNull(), col("word"))
    )
    by_document = lookup_join(tokens, stop_word_flags, "word", "left").groupBy(*keys)
    return by_document.agg(
        count("word").alias("token_count"), filtered_words.alias("kept")
    )


def _class_count_columns() -> list[Column]:
    return [
        count_if(col("label") == label).alias(f"{label}_docs")
        for label in ("pos", "neg")
    ]


def count_documents_by_class(train: DataFrame) -> list[int]:
    """Return the counts of documents labelled pos and neg."""
    return list(train.agg(*_class_count_columns()).first())


def select_discriminative_words(
    train: DataFrame,
    stop_words: DataFrame,
    min_doc_fraction: float = 0.01,
    min_ratio: float = 2,
    class_counts: Sequence[int] | None = None,
) -> DataFrame:
    """Select ``(word, pos_docs, neg_docs)`` from ``(words, label)`` documents labelled pos or neg.

    A word qualifies if it is not a stop word, appears in at least ``min_doc_fraction`` of either
    class's documents, and appears in at least ``min_ratio`` times as many documents of one class
    as of the other. The number of selected words is bounded by ``2 / min_doc_fraction`` times the
    mean document length, so models stay small regardless of corpus size. Pass ``class_counts`` to
    reuse the result of :func:`count_documents_by_class`.
    """
    fraction = Fraction(str(min_doc_fraction))
    min_pos_docs, min_neg_docs = (
        math.ceil(fraction * size)
        for size in class_counts or count_documents_by_class(train)
    )
    document_words = train.select(
        "label", explode(array_distinct("words")).alias("word")
    )
    pos, neg = col("pos_docs"), col("neg_docs")
    is_frequent = (pos >= min_pos_docs) | (neg >= min_neg_docs)
    is_discriminative = (pos >= min_ratio * neg) | (neg >= min_ratio * pos)
    selected_words = (
        document_words.groupBy("word")
        .agg(*_class_count_columns())
        .filter(is_frequent & is_discriminative)
    )
    return selected_words.join(stop_words, "word", "anti")


def index_words(selected_words: DataFrame) -> DataFrame:
    """Add ``index``, which numbers the words from 0 in code point order."""
    return with_row_number(selected_words, ["word"], "index").withColumn(
        "index", col("index").cast("int")
    )


def encode_words(documents: DataFrame, features: DataFrame) -> DataFrame:
    """Replace ``words`` with ``indices``, the ascending indices of the ``features`` present.

    The other columns must uniquely identify each document.
    """
    keys = documents.drop("words").columns
    if (feature_words := _as_array_literal(features, "index")) is not None:
        matched_words = array_intersect(feature_words, coalesce("words", array()))
        indices = transform(
            matched_words,
            lambda word: (array_position(feature_words, word) - 1).cast("int"),
        )
        return documents.select(*keys, indices.alias("indices"))
    document_words = documents.select(
        *keys, explode_outer(array_distinct("words")).alias("word")
    )
    indexed = lookup_join(
        document_words, features.select("word", "index"), "word", "left"
    )
    return indexed.groupBy(*keys).agg(
        sort_array(collect_list("index")).alias("indices")
    )
