"""Heuristic quality filters, run as a cascade in which each rule sees only rows that passed so far.

Each rule's cost and selectivity are estimated on a sample. Rules are then ordered greedily by
rejections per second on the documents that remain. The order affects the runtime and which rule a
rejection is attributed to, but never which documents are kept.
"""

import math
import time
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from emberkit.functions.arrays import to_list_array
from emberkit.functions.numbers import uniform
from emberkit.llm.documents import ROW_KEY, select_keyed_texts
from emberkit.llm.measures import MEASURES, TextBatch
from emberkit.llm.words import map_texts

# Minimum cost per rule: even a rule on precomputed measures takes nonzero time.
_MIN_SECONDS = 1e-6


@dataclass(frozen=True)
class Rule:
    """A filter that rejects texts whose ``measure``, or its ratio to ``per``, is out of bounds."""

    name: str
    measure: str
    per: str | None = None
    least: float = 0
    most: float = math.inf

    @property
    def measures(self) -> tuple[str, ...]:
        """The ``MEASURES`` keys that this rule depends on."""
        return (self.measure, self.per) if self.per else (self.measure,)

    def rejects(self, values: dict[str, np.ndarray]) -> np.ndarray:
        """Return a boolean mask of the texts that fail. A zero denominator is treated as 1."""
        ratio = values[self.measure] / (
            np.maximum(values[self.per], 1) if self.per else 1
        )
        return (ratio < self.least) | (ratio > self.most)


# Rules for any whitespace-delimited language, based on Rae et al. (2021).
PROSE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
    Rule("odd_word_length", "word_chars", "n_words", least=2, most=15),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("few_letters", "n_letter_words", "n_words", least=0.7),
    Rule("shouting", "n_upper_words", "n_words", most=0.5),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("bullets", "n_bullet_lines", "n_lines", most=0.9),
    Rule("ellipses", "n_ellipsis_lines", "n_lines", most=0.3),
    Rule("placeholder", "n_placeholders", most=0),
)


@dataclass(frozen=True)
class Cascade:
    """A list of ``rules`` in evaluation order, plus the measures to report for every document."""

    rules: Sequence[Rule] = PROSE_RULES
    reported: Sequence[str] = ()

    def _trial(self, strings: pa.Array) -> dict:
        """Profile each rule: its rejections and CPU seconds per text, excluding reported measures."""
        report_batch = TextBatch(strings)
        reported = {name: MEASURES[name](report_batch) for name in self.reported}
        reject_masks, seconds = [], []
        for rule in self.rules:
            batch, start_time = TextBatch(strings), time.thread_time()
            extra_values = {
                name: MEASURES[name](batch)
                for name in rule.measures
                if name not in reported
            }
            seconds.append(
                (time.thread_time() - start_time) / len(strings)
                if extra_values
                else 0.0
            )
            reject_masks.append(rule.rejects(reported | extra_values))
        return {
            "rejects": to_list_array(np.column_stack(reject_masks)),
            "seconds": to_list_array(np.tile(seconds, (len(strings), 1))),
        }

    def tuned(self, docs: DataFrame, sample_size: int = 2_000) -> "Cascade":
        """Return a cascade ordered by rejections per unit cost on about ``sample_size`` documents."""
        if len(self.rules) < 2:
            return self
        sample = select_keyed_texts(docs).filter(
            uniform(0, *ROW_KEY) * docs.count() < sample_size
        )
        profiled = map_texts(
            sample, self._trial, "rejects array<boolean>, seconds array<double>"
        )
        total_seconds = array(
            *[F.sum(col("seconds")[i]) for i in range(len(self.rules))]
        )
        outcomes = profiled.groupBy("rejects").agg(count("*"), total_seconds).collect()
        if not outcomes:
            return self
        rejects, pass_counts, seconds = (np.array(column) for column in zip(*outcomes))
        costs = seconds.sum(axis=0) + _MIN_SECONDS

        order = []
        remaining = sorted(range(len(self.rules)), key=costs.__getitem__)
        while remaining:
            order.append(
                remaining.pop((pass_counts @ rejects / costs)[remaining].argmax())
            )
            pass_counts = pass_counts * ~rejects[:, order[-1]]
        return replace(self, rules=tuple(self.rules[i] for i in order))

    def _judge(self, strings: pa.Array) -> dict:
        batch, active_idx = TextBatch(strings), np.arange(len(strings))
        reported = {
            name: MEASURES[name](batch).astype(np.int64) for name in self.reported
        }
        values, rejected_by = dict(reported), np.full(len(strings), None)
        for rule in self.rules:
            for name in set(rule.measures) - values.keys():
                if len(batch.strings) != len(active_idx):
                    batch = TextBatch(strings.take(active_idx))
                values[name] = MEASURES[name](batch)
            failed = rule.rejects(values)
            rejected_by[active_idx[failed]] = rule.name
            active_idx, values = active_idx[~failed], {
                name: value[~failed] for name, value in values.items()
            }
            if not len(active_idx):
                break
        reasons = pa.array(rejected_by, pa.string())
        return {**reported, "kept": reasons.is_null(), "rejected_by": reasons}

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_key, <reported measures>, kept, rejected_by)`` for every document.

        Texts are not truncated, and all measures are 0 for a null or empty text. Bounds are
        inclusive. Duplicate rows and null ids are evaluated like any other row. Other columns are
        ignored, and empty input returns no rows.
        """
        fields = [f"{name} bigint" for name in self.reported]
        schema = ", ".join([*fields, "kept boolean", "rejected_by string"])
        return map_texts(select_keyed_texts(docs), self._judge, schema)
