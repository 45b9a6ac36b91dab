"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written as Parquet to shared storage and
read back as the next stage's input. Every stage but the last preserves the ``documents`` schema.

Extra columns pass through unchanged regardless of name, and empty input produces empty output.
Null text is treated as empty: it is not toxic, one such row survives deduplication, and mixing
drops it. Null ids sort last, and a null source is treated as its own source. Duplicate rows pass
the toxicity filter and are then deduplicated. Texts of any length are read in full.
"""

from pyspark.sql import DataFrame, SparkSession

from emberkit.llm import queries
from emberkit.llm.documents import filter_kept_rows, lookup_rows_by_key, file_order_key
from emberkit.llm.simhash import find_near_duplicates
from emberkit.runtime import MaterializedTable


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a lexicon learned from the ``labels`` table."""
    lexicon = queries.build_toxicity_lexicon(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return lexicon.civil(docs, queries.TOXICITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring whitespace differences."""
    return filter_kept_rows(docs, queries.find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return filter_kept_rows(docs, find_near_duplicates(docs))


def mix_by_curriculum(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, with one row each time the curriculum samples one.

    If whole documents would miss a source's target by over 1%, its last sample is truncated to fit.
    """
    return lookup_rows_by_key(
        docs, queries.build_source_mix(docs).uses, order="position", words="part"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split every row, including duplicates, into chunks and assign their sequence positions.

    Rows are packed in phases that follow file order, so the sequences preserve the curriculum.
    ``use_start`` is the token count of all preceding rows, which distinguishes repeated samples
    of the same document.
    """
    return queries.pack_documents(docs, file_order_key())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix_by_curriculum),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output."""
    docs = queries.read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = MaterializedTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.frame
        previous_table = stage_table
    return docs
