"""Corpus jobs over ``posts`` and ``documents``: vocabulary, sentences and word-vector training."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, size

from emberkit.functions.text import tagged_tokens, words
from emberkit.operators.text.corpus import (
    context_groups,
    context_pairs,
    known_tokens,
    rechunk,
    subsample,
    tag_lines,
    split_into_lines,
    vocabulary,
    word_counts,
)
from emberkit.operators.text.embedding import (
    Training,
    learn_word_vectors,
    update_word_vectors,
)
from emberkit.operators.text.gradients import NOISE_WORDS
from emberkit.operators.text.lexicon import sentiment_lexicon
from emberkit.operators.text.noise import NoiseTable
from emberkit.runtime import materialize
from emberkit.sources.outputs import Output
from emberkit.sources.tables import read_table


def _load_sentences(
    spark: SparkSession, data_dir: str, condition: Column | str = "true"
) -> DataFrame:
    """Load and deduplicate the posts matching ``condition``, tokenising each as one sentence."""
    posts = (
        read_table(spark, data_dir, "posts")
        .filter(condition)
        .select("post_id", "body")
        .distinct()
    )
    return posts.select(
        col("post_id").alias("sentence_id"), words("body").alias("words")
    )


def corpus_vocabulary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the post vocabulary with subsampling probabilities and the noise distribution."""
    counts = word_counts(_load_sentences(spark, data_dir))
    return Output(spark, out_dir).table("vocabulary", vocabulary(counts))


def frequent_word_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rare words and subsample frequent words in each post."""
    sentences = _load_sentences(spark, data_dir)
    subsampled = subsample(sentences, vocabulary(word_counts(sentences)))
    return subsampled.withColumnRenamed("sentence_id", "post_id")


def context_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the (centre, context) word pairs used for skip-gram training."""
    sentences = _load_sentences(spark, data_dir)
    return context_pairs(sentences, materialize(word_counts(sentences)))


def context_word_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each centre word in the posts with its context window, as used for CBOW training."""
    sentences = _load_sentences(spark, data_dir)
    groups = context_groups(sentences, materialize(word_counts(sentences)))
    return groups.withColumnRenamed("sentence_id", "post_id")


def noise_word_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw five negative samples for each in-vocabulary token in the posts."""
    sentences = materialize(_load_sentences(spark, data_dir))
    noise_table = NoiseTable(word_counts(sentences))
    tokens = materialize(known_tokens(sentences, noise_table.words))
    negative_samples = noise_table.draw(
        tokens, ["sentence_id", "position"], NOISE_WORDS
    )
    return negative_samples.withColumnRenamed("sentence_id", "post_id")


def _with_sentiment(vectors: DataFrame, data_dir: str) -> DataFrame:
    lexicon = sentiment_lexicon(
        read_table(vectors.sparkSession, data_dir, "word_lists")
    )
    return vectors.join(lexicon, "word", "left")


def _save_word_vectors(
    sentences: DataFrame, settings: Training, data_dir: str, output: Output
) -> DataFrame:
    labelled_df = _with_sentiment(
        learn_word_vectors(materialize(sentences), settings), data_dir
    )
    return output.table(
        "word_vectors", labelled_df.select("word", "occurrences", "sentiment", "vec")
    )


def run_model_update(
    sentences: DataFrame, model_store: Output, settings: Training, output: Output
) -> DataFrame:
    """Resume training the ``word_vectors`` in ``model_store`` and write them in the same format."""
    model = model_store.read("word_vectors")
    vector_size = model.agg(F.max(size("vec"))).first()[0] or settings.size
    updated_model = update_word_vectors(
        materialize(sentences), model, replace(settings, size=vector_size)
    )
    return output.table("word_vectors", updated_model)


def word_vector_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train word vectors on the posts, adding sentiment labels to lexicon words for evaluation."""
    output = Output(spark, out_dir)
    return _save_word_vectors(
        _load_sentences(spark, data_dir), Training(), data_dir, output
    )


def word_vector_training_cbow(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train CBOW word vectors on the posts, predicting each word from its summed context."""
    settings = Training(architecture="cbow")
    output = Output(spark, out_dir)
    return _save_word_vectors(
        _load_sentences(spark, data_dir), settings, data_dir, output
    )


def saved_word_model_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on posts with a split, update on those without, and return the old and new vectors."""
    output = Output(spark, out_dir)
    is_new = isnull("split")
    model_store = Output(spark, output.path("saved"))
    base_model = _save_word_vectors(
        _load_sentences(spark, data_dir, ~is_new), Training(), data_dir, model_store
    )
    updated_model = run_model_update(
        _load_sentences(spark, data_dir, is_new), model_store, Training(), output
    )
    joined = base_model.toDF("word", "old_occurrences", "sentiment", "old_vec").join(
        updated_model, "word"
    )
    new_occurrences = (col("occurrences") - col("old_occurrences")).alias(
        "new_occurrences"
    )
    return joined.select(
        "word", "old_occurrences", new_occurrences, "sentiment", "old_vec", "vec"
    )


def numbered_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into one sentence per line and tag each with a sequence number."""
    return tag_lines(
        split_into_lines(read_table(spark, data_dir, "documents"), "doc_id")
    )


def token_stream_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the tokens of all posts and split them into chunks of 1,000."""
    return rechunk(_load_sentences(spark, data_dir))


def tagged_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each post's WORD/TAG tokens, dropping punctuation and malformed tokens."""
    posts = (
        read_table(spark, data_dir, "posts")
        .select("post_id", "tagged")
        .dropna()
        .distinct()
    )
    tokens = posts.select("post_id", tagged_tokens("tagged").alias("tokens"))
    return tokens.filter(size("tokens") > 0)
