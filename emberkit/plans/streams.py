"""Streaming jobs, each run to completion by replaying a stored table in micro-batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberkit.functions.times import epoch_seconds
from emberkit.operators.ads.bids import bid_book, get_eligible_bids
from emberkit.operators.learning.bayes import BernoulliBayes
from emberkit.operators.prices.forecast import build_complete_samples, fit_blends
from emberkit.operators.prices.windows import FITTING, TEST
from emberkit.operators.recommend.plays import artist_aliases
from emberkit.operators.text.lexicon import sentiment_lexicon
from emberkit.plans.prices import split_current_and_history
from emberkit.plans.sentiment import fit_word_bayes, build_word_features
from emberkit.runtime import materialize
from emberkit.sources.outputs import Output
from emberkit.sources.tables import read_table
from emberkit.streaming.ads import AdServer
from emberkit.streaming.feeds import replay_as_stream
from emberkit.streaming.jobs import StreamJob
from emberkit.streaming.prices import StreamingForecastJob
from emberkit.streaming.sentiment import (
    AuthorSentiment,
    BatchHistory,
    PostLabelingJob,
    SentimentHistory,
    SentimentTotals,
    SentimentWindows,
)
from emberkit.streaming.totals import LatestRatings, PlayTotals, VertexDegrees


def _replay_posts(spark: SparkSession, data_dir: str, job: StreamJob) -> DataFrame:
    return replay_as_stream(
        read_table(spark, data_dir, "posts"), job, epoch_seconds("received_at")
    )


def _count_words(
    spark: SparkSession, data_dir: str, out_dir: str | None, job_cls: type
) -> DataFrame:
    lexicon = materialize(sentiment_lexicon(read_table(spark, data_dir, "word_lists")))
    return _replay_posts(
        spark, data_dir, job_cls(lexicon, Output(spark, out_dir).folder)
    )


def stream_sentiment_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count positive and negative words across the entire stream of posts."""
    return _count_words(spark, data_dir, out_dir, SentimentTotals)


def stream_sentiment_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count positive and negative words per 10-second arrival interval, with running totals."""
    return _count_words(spark, data_dir, out_dir, SentimentHistory)


def stream_sentiment_batch_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the sentiment history as consecutively numbered intervals, zero-filling any gaps."""
    return _count_words(spark, data_dir, out_dir, BatchHistory)


def stream_sentiment_event_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sentiment words per 10-second event-time window, dropping duplicate and late posts."""
    return _count_words(spark, data_dir, out_dir, SentimentWindows)


def stream_author_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count posts, positive words and negative words per author."""
    return _count_words(spark, data_dir, out_dir, AuthorSentiment)


def stream_post_classification(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a naive Bayes model, then use it to classify posts as they arrive."""
    posts = read_table(spark, data_dir, "posts")
    word_lists = read_table(spark, data_dir, "word_lists")
    encoded, vocabulary, width = build_word_features(posts, word_lists)
    model = fit_word_bayes(encoded, width)
    output = Output(spark, out_dir)
    if model is not None:
        model.save(spark, output.path("model"))
        model = BernoulliBayes.load(spark, output.path("model"))
    job = PostLabelingJob(model, output.table("words", vocabulary), output.folder)
    return _replay_posts(spark, data_dir, job)


def stream_ad_allocation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Allocate ads to search queries by scaled bid; budgets persist across batches and restarts."""
    bids = materialize(
        get_eligible_bids(bid_book(read_table(spark, data_dir, "ad_bids")))
    )
    job = AdServer(bids, "scaled_bid", Output(spark, out_dir).folder)
    return replay_as_stream(
        read_table(spark, data_dir, "ad_queries"), job, col("query_no")
    )


def stream_price_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Forecast test samples as their price windows arrive, in any order."""
    windows = read_table(spark, data_dir, "price_windows")
    fitting_windows, history = split_current_and_history(windows, FITTING)
    blends = materialize(fit_blends(build_complete_samples(fitting_windows, history)))
    job = StreamingForecastJob(history, blends, Output(spark, out_dir).folder)
    return replay_as_stream(windows.filter(col("split") == TEST), job)


def stream_play_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate play counts per listener and canonical artist."""
    aliases = materialize(artist_aliases(read_table(spark, data_dir, "media_catalog")))
    job = PlayTotals(aliases, Output(spark, out_dir).folder)
    return replay_as_stream(read_table(spark, data_dir, "plays"), job)


def stream_ratings_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new and corrected ratings, keeping the latest per user and movie."""
    job = LatestRatings(spark, Output(spark, out_dir).folder)
    return replay_as_stream(read_table(spark, data_dir, "ratings"), job)


def stream_vertex_degrees(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update vertex degrees, ignoring duplicate and reversed edges."""
    job = VertexDegrees(spark, Output(spark, out_dir).folder)
    return replay_as_stream(read_table(spark, data_dir, "links"), job)
