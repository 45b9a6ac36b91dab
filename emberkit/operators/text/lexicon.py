"""Word lists and lexicon-based sentiment analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    posexplode,
    split,
    when,
)

from emberkit.operators.skew import lookup_join

SENTIMENTS = ("positive", "negative")


def get_word_list(word_lists: DataFrame, *names: str) -> DataFrame:
    """Return the lines of the named lists verbatim as ``(word)`` rows, without deduplication."""
    return word_lists.filter(col("list_name").isin(*names)).select(
        col("line").alias("word")
    )


def sentiment_lexicon(word_lists: DataFrame) -> DataFrame:
    """Build a ``(word, sentiment)`` lexicon; a word in both lists is treated as positive."""
    entries = word_lists.filter(
        col("list_name").isin(*SENTIMENTS) & (col("line") != "")
    )
    is_positive = bool_or(col("list_name") == "positive")
    sentiment = when(is_positive, "positive").otherwise("negative")
    return entries.groupBy(col("line").alias("word")).agg(sentiment.alias("sentiment"))


def classify_tokens(
    posts: DataFrame, lexicon: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Split ``body`` on spaces and look up each token's ``sentiment``. Supports streaming.

    Only lexicon matches and each post's first token are returned. Every post has exactly one row
    in which ``opens_post`` is true, even if it has no body.
    """
    tokens = posexplode(split(coalesce("body", lit("")), " ")).alias("position", "word")
    joined = lookup_join(posts.select(*keep_cols, tokens), lexicon, "word", "left")
    classified = joined.select(
        *keep_cols, "sentiment", (col("position") == 0).alias("opens_post")
    )
    return classified.filter(col("opens_post") | col("sentiment").isNotNull())


def sentiment_counts() -> list[Column]:
    """Return ``posts``, ``positive`` and ``negative`` count aggregates over classified tokens."""
    counts = [count_if(col("sentiment") == name).alias(name) for name in SENTIMENTS]
    return [count_if("opens_post").alias("posts"), *counts]
