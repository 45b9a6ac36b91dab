"""Score texts with a class-based bigram model (Brown et al., 1992).

A token's probability is the transition probability of its class given the previous class, times
the token's emission probability within its class. With few classes, transitions are well estimated
even where word bigrams would be sparse. The vocabulary stays in a DataFrame of any size and is
joined with the texts shard by shard.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, shiftleft, when

from emberkit.llm.documents import ROW_KEY
from emberkit.llm.token_blocks import BLOCK_BYTES, END_TOKEN, Block, TokenBlocks
from emberkit.llm.word_classes import (
    END_CLASS,
    MAX_CLASSES,
    RARE_CLASS,
    RESERVED,
    cluster_words,
)
from emberkit.operators.learning.saved import SavedModel
from emberkit.operators.ordering import with_row_number
from emberkit.runtime import MaterializedTable, materialize

# Absolute discount subtracted from each rare word's count; also the pseudocount of an unseen word.
_DISCOUNT = 0.5
_CLASS_BITS = 8
_SUM_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


@dataclass(frozen=True)
class ClassCounts(SavedModel):
    """Class bigram counts, plus the numbers of distinct and rare tokens."""

    SCHEMA = "pairs array<array<bigint>>, distinct bigint, rare bigint"

    pairs: list[list[int]]
    distinct: int
    rare: int

    @property
    def tokens(self) -> int:
        """The number of training tokens."""
        return sum(map(sum, self.pairs))

    def transitions(self) -> np.ndarray:
        """Return the probability of each class (column) given the previous class (row).

        Witten-Bell smoothing interpolates with the class unigram distribution, weighted by the
        row's number of distinct successors. Only classes that can emit a token get any mass.
        """
        bigrams = np.array(self.pairs, np.float64)
        unigrams = bigrams.sum(axis=0) + (np.arange(len(bigrams)) == RARE_CLASS)
        n_successors = np.maximum(np.count_nonzero(bigrams, axis=1, keepdims=True), 1)
        return (bigrams + n_successors * unigrams / unigrams.sum()) / (
            bigrams.sum(axis=1)[:, None] + n_successors
        )

    def emissions(self, counts: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Return each token's probability within its class. Unseen tokens are in the rare class.

        Unseen words share the discounted mass as if there were one per rare word, plus one more.
        A text of unknown words therefore scores poorly, which it would not if they all mapped to
        a single token.
        """
        discount = _DISCOUNT * (classes == RARE_CLASS)
        totals = np.sum(self.pairs, axis=0)[classes] + discount
        return np.maximum(counts - discount, discount) / totals

    def score_block(self, block: Block) -> pa.Table:
        """Sum token counts and scores per text, for a block whose values pack count and class."""
        counts, classes = np.divmod(block.values, 2**_CLASS_BITS)
        tokens = block.codes[1:]
        class_sequence = classes[block.codes]
        log_transitions = np.log10(self.transitions())[
            class_sequence[:-1], class_sequence[1:]
        ]
        text_ids = np.repeat(np.arange(len(block.lengths)), block.lengths)

        def sum_per_text(values: np.ndarray) -> np.ndarray:
            return np.bincount(text_ids, values, len(block.lengths)).astype(np.float64)

        sums = [
            block.lengths,
            sum_per_text((counts > 0)[tokens]).astype(np.int64),
            sum_per_text(
                np.log10((counts + 1) / (self.tokens + self.distinct + 1))[tokens]
            ),
            sum_per_text(
                log_transitions + np.log10(self.emissions(counts, classes))[tokens]
            ),
        ]
        return pa.table(
            [*block.owners.columns, *sums], [*block.owners.column_names, *_SUM_COLUMNS]
        )


@dataclass(frozen=True)
class ClassModel:
    """A ``(word, count, class)`` table of the training vocabulary, plus class bigram counts."""

    words: DataFrame
    counts: ClassCounts

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        self.words.write.parquet(f"{path}/words")
        self.counts.save(spark, f"{path}/counts")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ClassModel":
        """Load a model written by :meth:`save`."""
        return cls(
            spark.read.parquet(f"{path}/words"),
            ClassCounts.load(spark, f"{path}/counts"),
        )

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``(doc_id, text_key, n_tokens, n_known, base_score, score, perplexity)`` per text.

        The tokens are the text's words, with ASCII letters lowercased, plus an end token;
        ``n_known`` counts those seen in training. ``score`` is the text's log10 probability, and
        ``base_score`` is the same under an add-one smoothed unigram model. Both are always finite.

        A null or empty text consists of the end token only. Texts of any length are processed in
        blocks of bounded size, without affecting their tokens or context. Duplicate rows and rows
        with null ids each produce an output row. Other columns are ignored, and empty input
        returns no rows.
        """
        packed_value = shiftleft("count", _CLASS_BITS) + col("class")
        schema = (
            "row bigint, doc_id bigint, text_key bigint, "
            "n_tokens bigint, n_known bigint, base_score double, score double"
        )
        partial_scores = TokenBlocks(docs, block_bytes).map(
            self.words.withColumn("value", packed_value),
            RARE_CLASS,
            self.counts.score_block,
            schema,
        )
        scores = partial_scores.groupBy("row", *ROW_KEY).agg(
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS]
        )
        perplexity = F.pow(lit(10), -col("score") / col("n_tokens"))
        return scores.drop("row").withColumn("perplexity", perplexity)


def fit_class_model(
    docs: DataFrame,
    classes: int = 64,
    min_count: int = 10,
    sweeps: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> ClassModel:
    """Learn word classes and their transitions from every token of ``docs``.

    All words occurring at least ``min_count`` times are clustered, with no vocabulary limit. Rarer
    words would overfit their few contexts, so they share a class with unseen words but keep their
    counts. Ties in count are broken by code point and ties in gain by the lower class, so the model
    is independent of row order, cluster configuration and ``block_bytes``. Rows are handled as in
    :meth:`ClassModel.score`. A model fitted on empty input scores every text as 0.
    """
    if not 1 <= classes <= MAX_CLASSES:
        raise ValueError(f"there must be between 1 and {MAX_CLASSES} classes")
    corpus = TokenBlocks(docs, block_bytes)
    is_end = col("word") == END_TOKEN
    is_rare = col("count") < min_count
    vocabulary = MaterializedTable(
        corpus.word_counts(), rare=count_if(is_rare & ~is_end)
    )
    fixed_words = vocabulary.frame.filter(is_end | is_rare).withColumn(
        "number", when(is_end, END_CLASS).otherwise(RARE_CLASS)
    )
    frequent_words = vocabulary.frame.filter(~is_end & ~is_rare)
    frequent_words = with_row_number(
        frequent_words, [desc("count"), "word"], "number", start=RESERVED
    )

    assignments, bigram_counts = cluster_words(
        corpus, frequent_words.union(fixed_words), classes, sweeps
    )
    corpus.discard()
    # Force a sort-merge join: the assignments are stored so compactly that the planner would
    # broadcast far too many rows.
    clustered = frequent_words.join(assignments.hint("merge"), "number")
    clustered = materialize(clustered.select("word", "count", "class"))
    counts = ClassCounts(
        bigram_counts.tolist(), vocabulary.rows, vocabulary.metrics["rare"]
    )
    return ClassModel(clustered.union(fixed_words), counts)
