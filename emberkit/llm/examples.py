"""Select labelled training examples for the classifiers, with a deterministic 20% holdout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnotnull

from emberkit.functions.numbers import uniform
from emberkit.llm.documents import id_checksum, select_keyed_texts

MAX_EXAMPLES = 50_000


def is_held_out(folds: int = 5, fold: int = 0) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``folds`` equals ``fold``; false for null ids."""
    return (id_checksum() % folds).eqNullSafe(fold)


def training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``(doc_id, text, text_key, label)`` for documents that are not held out.

    Column ``label_col`` of ``labels`` holds 0 or 1. Other values, null ids and ids with conflicting
    labels are dropped. If more than ``max_examples`` ids remain, that many are sampled by hash.
    The limit allows the labels to be broadcast, which avoids shuffling the corpus.
    """
    int_labels = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_labels = int_labels.filter(
        col("label").isin(0, 1) & isnotnull("doc_id") & ~is_held_out()
    )
    consistent_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    consistent_labels = consistent_labels.filter(col("label") == col("highest")).drop(
        "highest"
    )
    # Downsample first so that the number of rows reaching the final top-k stays near the limit.
    sample_key = uniform(0, "doc_id")
    candidates = consistent_labels.filter(
        sample_key * consistent_labels.count() < 2 * max_examples + 100
    )
    sampled_labels = candidates.orderBy(sample_key, "doc_id").limit(max_examples)
    return select_keyed_texts(docs).join(broadcast(sampled_labels), "doc_id")
