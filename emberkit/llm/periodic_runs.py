"""Collapse periodic runs of words, such as degenerate model output and repeated boilerplate.

Runs never span documents, so this takes a single pass over the texts and needs no shuffle.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, struct, transform

from emberkit.functions.numbers import int_divide
from emberkit.llm.basic_factors import find_runs
from emberkit.llm.documents import texts
from emberkit.llm.long_runs import LongText
from emberkit.llm.words import Words, split_into_lists, map_texts

_LONG_TEXT_BYTES = 4 << 20
_RUN_FIELDS = ("start", "length", "period")
_SCHEMA = (
    "n_words bigint, n_removed bigint, "
    "runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
)


def _collapse_short_texts(some: pa.Array, min_length: int, min_repeats: int) -> dict:
    words = Words(some)
    start, length, period = find_runs(
        words.codes, words.text_of, min_length, min_repeats
    )
    coverage_deltas = np.zeros(len(words.flat) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.subtract.at(coverage_deltas, start + length, 1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    text_idx = words.text_of[start]
    n_removed = words.per_text(is_removed)
    start = start - (np.cumsum(words.counts) - words.counts)[text_idx]
    runs = pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS)
    retained_words = split_into_lists(
        words.flat.filter(~is_removed).cast(pa.string()), words.counts - n_removed
    )
    return {
        "n_words": words.counts,
        "n_removed": n_removed,
        "runs": split_into_lists(runs, np.bincount(text_idx, minlength=len(some))),
        "text": pc.binary_join(retained_words, " "),
    }


def _collapse_long_text(one: pa.Array, min_length: int, min_repeats: int) -> dict:
    words = LongText(one[0].as_buffer())
    start, length, period = words.runs(min_length, min_repeats)
    n_removed, text = words.without(start + period, start + length)
    runs = split_into_lists(
        pa.StructArray.from_arrays([start, length, period], _RUN_FIELDS),
        np.array([len(start)]),
    )
    return {
        "n_words": [words.count],
        "n_removed": [n_removed],
        "runs": runs,
        "text": text,
    }


def _collapse_batch(some: pa.Array, min_length: int, min_repeats: int) -> dict:
    """Collapse runs in a batch, processing short texts together and each long text in windows."""
    is_long = pc.binary_length(some).to_numpy() > _LONG_TEXT_BYTES
    batches = []
    for start, end in pairwise(
        [0, *np.flatnonzero(is_long[:-1] | is_long[1:]) + 1, len(some)]
    ):
        collapse_fn = _collapse_long_text if is_long[start] else _collapse_short_texts
        batches.append(
            pa.record_batch(collapse_fn(some[start:end], min_length, min_repeats))
        )
    combined = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    return dict(zip(combined.column_names, combined.columns))


def collapse_runs(
    docs: DataFrame,
    *passthrough_cols: Column | str,
    min_length: int = 6,
    min_repeats: int = 4,
) -> DataFrame:
    """Collapse each periodic run in a document to its first period.

    Returns ``(doc_id, *passthrough_cols, n_words, n_removed, runs, text)``. A run is a maximal
    periodic span of words whose length is at least ``min_length`` and at least ``min_repeats``
    times its smallest period. ``runs`` lists every run as ``(start, length, period)``, sorted by
    start and then period; runs may overlap or nest. A word is removed if it falls in any run after
    that run's first period. ``text`` holds the remaining words, joined by single spaces.

    Null and empty texts have no runs and produce empty text. Long texts are searched in full for
    periods of any length, using a small multiple of their size in memory. Duplicate rows and null
    ids each produce a row. Columns not in ``passthrough_cols`` are ignored regardless of name, and
    empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError("a run must repeat its period at least three times")
    collapse_fn = partial(
        _collapse_batch, min_length=min_length, min_repeats=min_repeats
    )
    return map_texts(texts(docs, *passthrough_cols), collapse_fn, _SCHEMA)


def longest_run(runs: Column | str) -> Column:
    """Return the longest run as ``(start, length, period, exponent_milli)``, or null if none exist.

    Ties are broken by smallest start, then smallest period. ``exponent_milli`` is the length
    divided by the period, in thousandths.
    """

    def with_sort_key(run: Column) -> Column:
        exponent = int_divide(1_000 * run["length"], run["period"]).alias(
            "exponent_milli"
        )
        run_struct = struct(*[run[name].alias(name) for name in _RUN_FIELDS], exponent)
        return struct((-run["length"]).alias("shortness"), run_struct.alias("run"))

    return array_min(transform(runs, with_sort_key))["run"]
