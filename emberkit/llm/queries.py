"""Queries that run the operators with production settings on a directory of Parquet tables.

The tables are ``documents (doc_id, text, source)``, ``labels (doc_id, quality, toxic)``,
``pages (page_id, url, html)`` and ``embeddings (vec_id, embedding, label)``. Each query reports on
every input row and returns hashes instead of full texts.
"""

import hashlib
import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from emberkit.llm.class_model import fit_class_model
from emberkit.llm.curriculum import SourceMix, mix_sources
from emberkit.llm.digest_index import DigestIndex
from emberkit.llm.examples import is_held_out, training_examples
from emberkit.llm.packing import tokenize_into_pieces, pack_pieces_in_order, pack_pieces
from emberkit.llm.page_archive import summarize_archived_pages, build_page_chunks
from emberkit.llm.periodic_runs import collapse_runs, longest_run
from emberkit.llm.quality_model import FtrlConfig
from emberkit.llm.repeated_spans import remove_repeated_spans
from emberkit.llm.repeated_windows import remove_repeated_windows
from emberkit.llm.rule_cascade import Cascade
from emberkit.llm.simhash import find_near_duplicates
from emberkit.llm.toxicity import Lexicon, learn_lexicon
from emberkit.llm.vector_codes import fit_codebooks
from emberkit.llm.warc import read_archives, write_archives
from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.runtime import materialize
from emberkit.sources.outputs import Output

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
INDEX_BATCHES = 3

# Mean source weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
MIX_VOLUME = 1.5
MIX_EPOCHS = 2

TOKENIZER_NAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4_096
END_ID = 2

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def build_toxicity_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn a lexicon of toxic terms from the training split of ``docs``."""
    return learn_lexicon(training_examples(docs, labels, "toxic"))


def find_exact_duplicates(docs: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Backfill ``docs`` in batches into ``<out_dir>/digest_index`` (a new index by default)."""
    spark = docs.sparkSession
    with DigestIndex(spark, Output(spark, out_dir).path("digest_index")) as index:
        return index.backfill(docs, INDEX_BATCHES)


def build_default_schedule(docs: DataFrame) -> DataFrame:
    """Build a schedule whose source weights start uniform and average to ``SOURCE_WEIGHTS``."""
    sources = with_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "number"
    )
    mean_weight = lit(list(SOURCE_WEIGHTS))[
        (col("number") % len(SOURCE_WEIGHTS)).cast("int")
    ]
    start_weight = lit(sum(SOURCE_WEIGHTS) / len(SOURCE_WEIGHTS))
    return sources.select(
        "source", array(start_weight, 2 * mean_weight - start_weight).alias("weights")
    )


def build_source_mix(docs: DataFrame, schedule: DataFrame | None = None) -> SourceMix:
    """Mix ``docs`` according to ``schedule``, which defaults to :func:`build_default_schedule`."""
    return mix_sources(
        docs, schedule or build_default_schedule(docs), MIX_VOLUME, MIX_EPOCHS
    )


def default_tokenizer_path(directory: str | None = None) -> Path:
    """Return the tokenizer file's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def pack_documents(docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Tokenize ``docs`` and return each piece's placement, packing in phases to keep any ``order``."""
    passthrough_cols = [] if order is None else [order.alias("order")]
    pieces = tokenize_into_pieces(
        docs, default_tokenizer_path(), SEQUENCE_TOKENS, END_ID, *passthrough_cols
    )
    pieces = pieces.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
    if order is None:
        return pack_pieces(pieces, SEQUENCE_TOKENS)
    packed = pack_pieces_in_order(pieces, "order", SEQUENCE_TOKENS, position="position")
    return packed.withColumn("use_start", col("position") - col("start")).drop(
        "position"
    )


def _scores_to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows that occur in an earlier document and summarize what remains."""
    deduplicated = remove_repeated_windows(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("kept_sha256", sha2("text", 256)).drop("text")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and summarize what remains."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_dedup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), out_dir
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 3."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    components = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return components.select("doc_id", fingerprint, "component_id")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and its first position in the curriculum."""
    samples, unsampled = build_source_mix(read_table(spark, data_dir, "documents"))
    sample_totals = samples.groupBy(*unsampled.columns).agg(
        F.sum("taken").alias("taken"), F.min("position").alias("first_position")
    )
    return sample_totals.unionByName(
        unsampled.withColumn("taken", lit(0)), allowMissingColumns=True
    ).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_position"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the placement of each piece."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality with a model fit on the training split."""
    docs = read_table(spark, data_dir, "documents")
    model = FtrlConfig().fit(
        training_examples(docs, read_table(spark, data_dir, "labels"), "quality")
    )
    return _scores_to_predictions(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability with a lexicon fit on the training split."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return _scores_to_predictions(
        build_toxicity_lexicon(docs, labels).score(docs), TOXICITY_THRESHOLD
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, a short-or-repetitive flag and the filter result."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = Cascade(reported=BASE_MEASURES).tuned(docs).apply(docs)
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return evaluated.select(
        "doc_id", *BASE_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages as WARC to ``<out_dir>/archives``, then read back and summarize each page."""
    archive_dir = Output(spark, out_dir).path("archives")
    write_archives(build_page_chunks(read_table(spark, data_dir, "pages")), archive_dir)
    return summarize_archived_pages(read_archives(spark, archive_dir)).drop("url")


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run, and hashes of its runs and collapsed text."""
    run_lines = transform(
        "runs", lambda run: concat_ws(",", run["start"], run["length"], run["period"])
    )
    return (
        collapse_runs(docs)
        .withColumn("longest", longest_run("runs"))
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "longest.*",
            sha2(array_join(array_append(run_lines, ""), "\n"), 256).alias(
                "runs_sha256"
            ),
            sha2("text", 256).alias("collapsed_sha256"),
        )
    )


def class_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model fit on the training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(folds=7, fold=2)
    model = fit_class_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.counts.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def vector_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an 8-byte code, reporting its error and its label's total error."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = fit_codebooks(vectors)
    # Wrap the label in a struct to make the join key null-safe.
    codes = materialize(codebooks.encode(vectors, struct("label").alias("label")))
    label_errors = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    serialized = ",".join(
        str(value)
        for codebook in codebooks.entries
        for centroid in codebook
        for value in centroid
    )
    return lookup_join(codes, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(hashlib.sha256(serialized.encode()).hexdigest()).alias("codebooks_sha256"),
    )
