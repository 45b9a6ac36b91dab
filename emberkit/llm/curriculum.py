"""Mix sources according to a curriculum: weights that change over the course of training.

A *schedule* is a ``(source, weights)`` table with one row per source. The array gives the source's
weight at two or more evenly spaced points from the start of training to the end, with linear
interpolation in between. The integral of the weight is the source's cumulative demand for words.
Inverting it gives each document's scheduled time, and sorting by that gives the training order.

Sources stay in a DataFrame throughout and running totals are computed in ranges, so this scales to
millions of sources, or to a single skewed source that holds most of the corpus.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    min_by,
    raise_error,
    regexp_count,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from emberkit.llm.documents import ROW_KEY, WORD_PATTERN, select_keyed_texts
from emberkit.operators.ordering import with_running_totals
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, materialize

_DOCUMENT_COLUMNS = (
    *ROW_KEY,
    "source",
    "size",
    "source_size",
    "target",
    "source_offset",
)


class SourceMix(NamedTuple):
    """Two tables with ``(doc_id, text_key, source, size, source_size, target, source_offset)``.

    ``uses`` has one row per use of a document. It adds ``epoch`` (zero-based), ``moment`` (the
    scheduled time, between 0 and 1), ``taken`` (the number of words used), ``part`` (equal to
    ``taken`` if the document is truncated, otherwise null) and ``position`` (the number of words
    trained on before it). ``unused`` has one row per remaining document. ``source_offset`` counts
    the words before a document in its source's shuffled order.
    """

    uses: DataFrame
    unused: DataFrame


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit("")).alias(
        "key"
    )


def _cumulative_weights(weights: Column) -> Column:
    """Integrate the weights up to each schedule point, using the trapezoidal rule with step 1."""
    n_steps = F.size(weights) - 1
    areas = zip_with(
        F.slice(weights, 1, n_steps),
        F.slice(weights, 2, n_steps),
        lambda a, b: (a + b) / 2,
    )
    return aggregate(
        areas,
        array(lit(0.0)).cast("array<double>"),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )


def _time_at_share(share: Column) -> Column:
    """Return the time at which a source's demand reaches ``share`` (above 0) of its total."""
    weights = col("weights")
    integrals = col("integrals")
    target_area = least(share, lit(1.0)) * element_at(integrals, -1)
    step = F.size(F.filter(integrals, lambda integral: integral < target_area)) - 1
    remainder = target_area - integrals[step]
    weight = weights[step]
    slope = weights[step + 1] - weights[step]
    # Solve weight * x + slope * x^2 / 2 = remainder, in a form that also holds for slope 0.
    step_fraction = (
        2
        * remainder
        / (weight + sqrt(greatest(weight**2 + 2 * slope * remainder, lit(0.0))))
    )
    return (step + step_fraction) / (F.size(weights) - 1)


def _with_target_sizes(
    source_sizes: DataFrame, schedule: DataFrame, volume: float, epochs: float
) -> DataFrame:
    """Allocate words by mean weight, redistributing any above ``epochs`` times a source's size."""
    weights = col("weights").cast("array<double>")
    is_valid = forall(weights, lambda weight: (weight >= 0) & (weight < float("inf")))
    validated_weights = when((F.size(weights) > 1) & is_valid, weights).otherwise(
        raise_error(lit("a schedule needs two or more finite weights, none below zero"))
    )
    mean_weight = element_at("integrals", -1) / (F.size("weights") - 1)
    weight, cap = col("weight"), col("cap")
    sources = MaterializedTable(
        source_sizes.join(
            schedule.select(_source_join_key(), validated_weights.alias("weights")),
            "key",
            "left",
        )
        .withColumn("integrals", _cumulative_weights(col("weights")))
        .withColumns(
            {
                "weight": zeroifnull(mean_weight),
                "cap": col("source_size") * float(epochs),
            }
        ),
        words=F.sum("source_size"),
        weight=F.sum(weight),
    )

    # Water-filling: sources reach their caps in order of cap / weight. Assuming that exactly the
    # preceding sources are capped gives a candidate words-per-weight level; the largest is correct.
    cumulative = with_running_totals(
        sources.frame.filter(weight > 0),
        [cap / weight, "key"],
        caps="cap",
        shares="weight",
    )
    remaining_words = volume * (sources.metrics["words"] or 0) - (col("caps") - cap)
    remaining_weight = (
        greatest(lit(sources.metrics["weight"]) - col("shares"), lit(0.0)) + weight
    )
    words_per_weight = (
        cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return sources.frame.withColumn("target", least(cap, weight * words_per_weight))


def _with_copy_counts(ordered_docs: DataFrame, tolerance: float) -> DataFrame:
    """Add ``copies``, plus ``gap`` (words to fill) and any ``part`` on each source's last document."""
    size = col("size")
    end_offset = col("reached")
    gap = col("gap")
    full_epochs = floor(try_divide("target", "source_size"))
    remainder = col("target") - full_epochs * col("source_size")
    boundary_docs = ordered_docs.filter(
        (end_offset - size <= remainder) & (remainder < end_offset)
    )
    gaps = boundary_docs.select("key", (remainder - (end_offset - size)).alias("gap"))
    candidates = lookup_join(
        ordered_docs.filter((end_offset > remainder) & (size > 0)), gaps, "key"
    )

    min_error = F.min(F.abs(size - gap))
    closest_fit = when(
        min_error < gap, min_by(end_offset, struct(F.abs(size - gap), end_offset))
    )
    must_truncate = least(min_error, gap) > greatest(
        tolerance * col("target"), lit(0.5)
    )
    smallest_covering = min_by(end_offset, struct(size < gap, size, end_offset))
    last_docs = candidates.groupBy("key", "gap", "target").agg(
        when(must_truncate, smallest_covering).otherwise(closest_fit).alias("last"),
        when(must_truncate, F.round(gap).cast("bigint")).alias("part"),
    )

    is_last = end_offset.eqNullSafe(col("last"))
    copies = when(
        size > 0, full_epochs + ((end_offset <= remainder) | is_last).cast("int")
    ).otherwise(0)
    joined = lookup_join(
        ordered_docs, materialize(last_docs.drop("target")), "key", "left"
    )
    last_doc_columns = {name: when(is_last, col(name)) for name in ("gap", "part")}
    return joined.withColumns({"copies": copies, **last_doc_columns})


def mix_sources(
    docs: DataFrame,
    schedule: DataFrame,
    volume: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
    tolerance: float = 0.01,
) -> SourceMix:
    """Sample ``volume`` times the word count of ``docs``, weighting each source by ``schedule``.

    No source's ``target`` exceeds ``epochs`` times its size. Each source is read in an order
    determined by ``seed``, wrapping around if needed. Whole documents of any length are taken until
    the next would exceed the target; the last one is then chosen as the best fit. It is truncated
    only if no document fits within ``tolerance``, a fraction of the target. A source therefore
    misses its target by at most that fraction or half a word, whichever is larger.

    A null source is treated like any other, and sources missing from the schedule have weight zero.
    Documents without words are unused. Duplicate rows count as separate documents, and ties in
    scheduled time are broken by source. Other columns are ignored, and empty input returns no rows.
    """
    size = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("size")
    doc_sizes = materialize(
        select_keyed_texts(docs, "source").select(
            *ROW_KEY, "source", _source_join_key(), size
        )
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = _with_target_sizes(source_sizes, schedule, volume, epochs)

    random_order = [xxhash64(lit(seed), *ROW_KEY), *ROW_KEY]
    ordered_docs = lookup_join(
        with_running_totals(doc_sizes, random_order, ["key"], reached="size"),
        sources,
        "key",
    )
    offset = col("reached") - col("size")
    ordered_docs = _with_copy_counts(
        materialize(ordered_docs.withColumn("source_offset", offset)), tolerance
    )

    sampled = ordered_docs.filter(col("copies") > 0)
    sampled = sampled.withColumn("epoch", explode(sequence(lit(0), col("copies") - 1)))
    midpoint = col("epoch") * col("source_size") + offset + col("size") / 2
    share = least(midpoint, col("target") - col("gap") / 2) / col("target")
    truncated_size = when(col("epoch") == col("copies") - 1, col("part"))
    size_columns = truncated_size.alias("part"), coalesce(truncated_size, "size").alias(
        "taken"
    )
    scheduled = sampled.select(
        *_DOCUMENT_COLUMNS,
        "epoch",
        _time_at_share(share).alias("moment"),
        *size_columns
    )
    positioned = with_running_totals(
        scheduled, ["moment", "source", "epoch", "source_offset"], position="taken"
    )
    return SourceMix(
        positioned.withColumn("position", col("position") - col("taken")),
        ordered_docs.filter(col("copies") <= 0).select(*_DOCUMENT_COLUMNS),
    )
