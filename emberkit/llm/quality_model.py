"""A quality classifier: logistic regression over hashed word n-grams, trained with FTRL.

Features come from two views of a text: its lower-cased words and their word shapes (case, length,
leading and trailing punctuation, and whether a word repeats the previous one). Shapes generalise to
languages and words not seen in training. The n-grams of both views are hashed, and each feature
value is the square root of its count divided by the number of words.

Training uses FTRL-Proximal (McMahan et al., 2013) with parameter mixing: in each epoch, every shard
updates its own copy of the state one example at a time, and Spark averages the copies.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from emberkit.functions.numbers import bucket
from emberkit.llm.documents import ROW_KEY, select_keyed_texts
from emberkit.llm.words import (
    Words,
    join_as_bytes,
    split_into_lists,
    map_texts,
    segments,
    string_hashes,
    window_hashes,
)
from emberkit.operators.learning.saved import SavedModel
from emberkit.runtime import MaterializedTable, partition_by_index

_LONG_WORD_LENGTH = 16

# Letters and non-ASCII bytes map to class 0, digits to 1, and other bytes (punctuation) to themselves.
_BYTE_CLASS = np.array(
    [
        0 if b > 127 or chr(b).isalpha() else 1 if chr(b).isdigit() else b
        for b in range(256)
    ]
)


def _word_shape_hashes(words: Words) -> np.ndarray:
    byte_lengths = pc.binary_length(words.distinct).to_numpy()
    ends = np.cumsum(byte_lengths)
    word_bytes = np.frombuffer(join_as_bytes(words.distinct), np.uint8)
    shape = np.zeros(len(byte_lengths), np.int64)
    for shape_feature in (
        _BYTE_CLASS[word_bytes[ends - byte_lengths]],
        _BYTE_CLASS[word_bytes[ends - 1]],
        pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False),
        pc.utf8_is_lower(words.distinct).to_numpy(zero_copy_only=False),
        pc.utf8_length(words.distinct).to_numpy() > _LONG_WORD_LENGTH,
    ):
        shape = shape * 256 + shape_feature
    return pd.util.hash_array(
        shape[words.codes] * 2 + (np.diff(words.codes, prepend=-1) == 0)
    )


def _ngram_feature_indices(
    words: Words, first_word: int, bits: int, order: int
) -> np.ndarray:
    """Return the flat index ``row << bits | column`` of each n-gram ending at or after ``first_word``."""
    hash_views = string_hashes(pc.utf8_lower(words.distinct))[0][
        words.codes
    ], _word_shape_hashes(words)
    flat_indices = []
    for width in range(1, order + 1):
        starts = words.window_starts(width)[max(0, first_word - width + 1) :]
        for hashes in hash_views:
            column = window_hashes(hashes, width)[starts] >> np.uint64(64 - bits)
            flat_indices.append(words.text_of[starts] << bits | column.view(np.int64))
    return np.concatenate(flat_indices)


def features(
    texts: pa.Array, bits: int, order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse matrix of n-grams up to ``order`` as ``(row, column, value)``, sorted by row."""
    segment_counts = (
        (
            *np.unique_counts(
                _ngram_feature_indices(words, core_range.start, bits, order)
            ),
            words.counts - core_range.start,
        )
        for words, core_range in segments(texts, before=order)
    )
    flat_indices, counts, n_words = next(segment_counts)
    for next_indices, next_counts, next_n_words in segment_counts:
        flat_indices, inverse = np.unique(
            np.append(flat_indices, next_indices), return_inverse=True
        )
        counts = np.bincount(inverse, np.append(counts, next_counts))
        n_words = n_words + next_n_words
    row = flat_indices >> bits
    return row, flat_indices & (2**bits - 1), np.sqrt(counts / n_words[row])


def _sigmoid(margin):
    return 0.5 + 0.5 * np.tanh(margin / 2)


@dataclass(frozen=True)
class QualityModel(SavedModel):
    """Logistic regression weights and intercept for hashed n-grams of up to ``order`` words."""

    SCHEMA = "weights array<double>, intercept double, order int"

    weights: list[float]
    intercept: float
    order: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, text_key, score)``, where ``score`` is the probability of label 1.

        The score is computed from the full text and nothing else. Null and empty texts are scored
        using only the intercept. Duplicate rows and null ids are scored like any other row. Other
        columns are ignored, and empty input returns no rows.
        """
        weights = docs.sparkSession.sparkContext.broadcast(np.array(self.weights))
        bits = len(self.weights).bit_length() - 1
        order = self.order
        intercept = self.intercept

        def score_batch(texts: pa.Array) -> dict:
            row, column, value = features(texts, bits, order)
            dot_products = np.bincount(row, weights.value[column] * value, len(texts))
            return {"score": _sigmoid(dot_products + intercept)}

        return map_texts(select_keyed_texts(docs), score_batch, "score double")


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: model size, learning rate, regularisation and training schedule."""

    bits: int = 18
    order: int = 2
    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 3
    shard_examples: int = 5_000

    def _weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised sum of all past linearised losses."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def _sparse_rows(self, texts: pa.Array) -> dict:
        row, column, value = features(texts, self.bits, self.order)
        nnz_per_row = np.bincount(row, minlength=len(texts))
        # Model the intercept as an extra feature with value 1 in every row.
        column = np.insert(column, np.cumsum(nnz_per_row), 2**self.bits).astype(
            np.int32
        )
        value = np.insert(value, np.cumsum(nnz_per_row), 1).astype(np.float32)
        return {
            "columns": split_into_lists(column, nnz_per_row + 1),
            "values": split_into_lists(value, nnz_per_row + 1),
        }

    def _learn(
        self, state: np.ndarray, label: int, indices: np.ndarray, values: np.ndarray
    ) -> None:
        """Update the ``z`` and ``n`` accumulators in ``state`` in place for one example."""
        z, n = state
        weights = self._weights(z[indices], n[indices])
        prev_n = n[indices]
        gradient = (_sigmoid(weights @ values) - label) * values
        n[indices] = prev_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(n[indices]) - np.sqrt(prev_n)) / self.alpha * weights
        )

    def _epoch(
        self, initial_state: np.ndarray, batches: Iterator
    ) -> Iterator[pa.RecordBatch]:
        """Run one pass over each shard and yield its state delta, weighted by its example count."""
        examples = chain.from_iterable(
            zip(
                batch["shard"].to_pylist(),
                batch["label"],
                batch["columns"],
                batch["values"],
            )
            for batch in batches
        )
        for _, shard in groupby(examples, itemgetter(0)):
            state, num_examples = initial_state.copy(), 0
            for _, label, *sparse_row in shard:
                self._learn(
                    state,
                    label.as_py(),
                    *(entries.values.to_numpy() for entries in sparse_row),
                )
                num_examples += 1
            updated_indices = np.flatnonzero(state[1] != initial_state[1])
            deltas = (state - initial_state)[:, updated_indices] * num_examples
            yield pa.record_batch(
                [updated_indices, *deltas.astype(np.float32)], ["feature", "z", "n"]
            )

    def _shards(self, examples: DataFrame) -> MaterializedTable:
        """Materialise sparse rows by shard in training order, so epochs need not shuffle them."""
        labelled_df = select_keyed_texts(
            examples.where(col("label").isin(0, 1)), "label"
        )
        num_shards = max(1, math.ceil(labelled_df.count() / self.shard_examples))
        shard = bucket(num_shards, *ROW_KEY).cast("int")
        partitioned_df = partition_by_index(
            labelled_df.withColumn("shard", shard), "shard", num_shards
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            "shard", xxhash64(*ROW_KEY), "label"
        ).drop(*ROW_KEY)
        schema = "columns array<int>, values array<float>"
        return MaterializedTable(map_texts(sorted_df, self._sparse_rows, schema))

    def fit(self, examples: DataFrame) -> QualityModel:
        """Train on ``(doc_id, text, label)`` rows. With no examples, every text scores 0.5."""
        training_table = self._shards(examples)
        state = np.zeros((2, 2**self.bits + 1))
        for _ in range(self.epochs):
            schema = "feature bigint, z float, n float"
            deltas_df = training_table.frame.mapInArrow(
                lambda batches: self._epoch(state, batches), schema
            )
            summed_deltas = deltas_df.groupBy("feature").sum("z", "n").toArrow()
            updated_indices, *sums = (
                column.to_numpy() for column in summed_deltas.columns
            )
            state[:, updated_indices] += np.stack(sums) / training_table.rows
        training_table.discard()
        *weights, intercept = self._weights(*state).tolist()
        return QualityModel(weights, intercept, self.order)
