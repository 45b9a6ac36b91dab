"""Corpus preprocessing for word vector training: word counts, subsampling and chunking."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    flatten,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    posexplode_outer,
    row_number,
    sequence,
    split,
    sqrt,
    try_divide,
    when,
)

from emberkit.functions.numbers import int_divide, uniform
from emberkit.functions.text import words
from emberkit.operators.ordering import collect_in_order, with_running_totals
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, repartition_by_keys

MIN_COUNT = 5
NOISE_POWER = 0.75


def word_counts(sentences: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Return ``(word, occurrences)`` for words that occur at least ``min_count`` times."""
    by_word = sentences.select(explode("words").alias("word")).groupBy("word")
    return by_word.agg(F.count("*").alias("occurrences")).filter(
        col("occurrences") >= min_count
    )


def vocabulary(counts: DataFrame, sample: float = 0.0001) -> DataFrame:
    """Index ``(word, occurrences)`` rows by descending count and add sampling probabilities.

    ``keep_probability`` downsamples words that make up more than about ``sample`` of the corpus.
    ``noise_probability`` is the negative sampling probability, and
    ``noise_cumulative`` is its running total (Mikolov et al., 2013).
    """
    count = col("occurrences")
    materialized = MaterializedTable(
        counts, total=F.sum(count), mass=F.sum(count**NOISE_POWER)
    )
    threshold = sample * (materialized.metrics["total"] or 0)
    keep_probability = least(
        (sqrt(try_divide(count, lit(threshold))) + 1) * threshold / count, lit(1)
    )
    noise_probability = count**NOISE_POWER / lit(materialized.metrics["mass"])
    ranked = with_running_totals(
        materialized.frame.withColumns(
            {"one": lit(1), "noise_probability": noise_probability}
        ),
        [count.desc(), "word"],
        place="one",
        noise_cumulative="noise_probability",
    )
    return ranked.select(
        "word",
        (col("place") - 1).alias("word_index"),
        "occurrences",
        keep_probability.alias("keep_probability"),
        "noise_probability",
        "noise_cumulative",
    )


def subsample(sentences: DataFrame, vocab: DataFrame, seed: int = 1) -> DataFrame:
    """Sample ``vocab`` words by keep probability; return ``(sentence_id, in_vocabulary, kept)``."""
    tokens = sentences.select(
        "sentence_id", posexplode_outer("words").alias("position", "word")
    )
    with_probabilities = lookup_join(
        tokens, vocab.select("word", "keep_probability"), "word", "left"
    )
    is_sampled = uniform(seed, "sentence_id", "position") < col("keep_probability")
    return with_probabilities.groupBy("sentence_id").agg(
        F.count("keep_probability").alias("in_vocabulary"),
        collect_in_order("position", when(is_sampled, col("word"))).alias("kept"),
    )


def known_tokens(sentences: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return ``(sentence_id, position, word)`` for ``vocab`` words, renumbered from 0."""
    tokens = sentences.select(
        "sentence_id", posexplode("words").alias("position", "word")
    )
    new_position = (
        row_number().over(Window.partitionBy("sentence_id").orderBy("position")) - 1
    )
    vocab_tokens = lookup_join(tokens, vocab.select("word"), "word", "semi")
    return vocab_tokens.select("sentence_id", new_position.alias("position"), "word")


def _build_context_windows(
    sentences: DataFrame, vocab: DataFrame, offsets: Sequence[int]
) -> DataFrame:
    """Filter tokens to ``vocab`` and add ``others``, the remaining words at ``offsets`` from each."""
    tokens = sentences.select(
        "sentence_id", posexplode("words").alias("position", "word")
    )
    sentence_window = Window.partitionBy("sentence_id").orderBy("position")
    context_words = array(
        *[lead("word", offset).over(sentence_window) for offset in offsets]
    )
    return lookup_join(tokens, vocab, "word", "semi").withColumn(
        "others", context_words
    )


def context_groups(
    sentences: DataFrame, vocab: DataFrame, window: int = 5
) -> DataFrame:
    """Return ``(sentence_id, position, centre, context)`` for each token in ``vocab``.

    ``context`` lists up to ``window`` in-vocabulary words on either side, in text order.
    ``position`` is the 0-based index in the original, unfiltered sentence.
    """
    offsets = [offset for offset in range(-window, window + 1) if offset]
    return _build_context_windows(sentences, vocab, offsets).select(
        "sentence_id",
        "position",
        col("word").alias("centre"),
        array_compact("others").alias("context"),
    )


def context_pairs(sentences: DataFrame, vocab: DataFrame, window: int = 5) -> DataFrame:
    """Count co-occurrences within ``window`` positions as ``(centre, context, pairs, weight)``.

    Out-of-vocabulary words are removed first. ``weight`` is the expected count when each centre
    word's window size is drawn uniformly from 1 to ``window``. Pairs are counted unordered and
    then emitted in both directions.
    """
    pairs = (
        _build_context_windows(sentences, vocab, range(1, window + 1))
        .select("word", posexplode("others").alias("between", "other"))
        .dropna(subset="other")
        .groupBy(
            least("word", "other").alias("low"), greatest("word", "other").alias("high")
        )
        .agg(
            F.count("*").alias("count"), F.sum(window - col("between")).alias("reaches")
        )
    )
    multiplier = when(col("low") == col("high"), 2).otherwise(1)
    return pairs.withColumn(
        "centre", explode(array_distinct(array("low", "high")))
    ).select(
        "centre",
        expr("if(centre = low, high, low)").alias("context"),
        (multiplier * col("count")).alias("pairs"),
        (multiplier * col("reaches") / window).alias("weight"),
    )


def rechunk(sentences: DataFrame, size: int = 1000) -> DataFrame:
    """Split all words, in ``sentence_id`` order, into fixed-size ``(chunk_no, size, words)`` rows.

    Only the sentence lengths are sorted. Words are shuffled once, as one slice per chunk.
    """
    non_empty = sentences.filter(F.size("words") > 0)
    lengths = non_empty.select("sentence_id", F.size("words").alias("length"))
    end_offsets = with_running_totals(lengths, ["sentence_id"], end="length")
    start = col("end") - col("length")
    end = col("end")
    chunk_start = col("chunk_no") * size
    chunk_numbers = explode(
        sequence(int_divide(start, size), int_divide(end - 1, size))
    )
    slice_start = greatest(start, chunk_start)
    slice_end = least(end, chunk_start + size)
    word_slice = F.slice(
        "words",
        (slice_start - start + 1).cast("int"),
        (slice_end - slice_start).cast("int"),
    )
    return (
        non_empty.join(end_offsets, "sentence_id")
        .withColumn("chunk_no", chunk_numbers)
        .groupBy("chunk_no")
        .agg(flatten(collect_in_order("end", word_slice)).alias("words"))
        .select("chunk_no", F.size("words").alias("size"), "words")
    )


def split_into_lines(texts: DataFrame, key: str) -> DataFrame:
    """Split non-null ``text`` into ``(key, line_no, line)``, numbered globally in ``key`` order."""
    split_texts = texts.dropna(subset="text").select(
        key, split("text", "\n").alias("lines")
    )
    end_offsets = with_running_totals(
        split_texts.select(key, F.size("lines").alias("count")), [key], end="count"
    )
    with_offsets = repartition_by_keys(split_texts, key).join(end_offsets, key)
    lines = with_offsets.select("*", posexplode("lines").alias("position", "line"))
    line_no = col("end") - col("count") + col("position")
    return lines.select(key, line_no.alias("line_no"), "line")


def tag_lines(lines: DataFrame) -> DataFrame:
    """Replace ``line_no`` with a ``tag`` such as SENT_0 and tokenize ``line`` into ``words``."""
    tag = concat(lit("SENT_"), col("line_no").cast("string")).alias("tag")
    return lines.select(
        tag, *lines.drop("line_no", "line").columns, words("line").alias("words")
    )
