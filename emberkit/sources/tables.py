"""Schemas and readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from emberkit.functions.vectors import is_valid_vector

SCHEMAS = {
    "ad_bids": (
        "line_no bigint, market string, advertiser_id bigint, keyword string, "
        "bid decimal(18,4), budget decimal(18,4)"
    ),
    "ad_queries": "query_no bigint, market string, keyword string",
    "auctions": (
        "auction_no bigint, category string, currency string, seller_rating int, duration int, "
        "end_day string, close_price double, open_price double, competitive int"
    ),
    "documents": "doc_id bigint, text string",
    "events": "event_id bigint, ts timestamp_ntz, event_type string, value double",
    "links": "network string, src bigint, dst bigint",
    "media_catalog": (
        "line_no bigint, feed string, subject_id bigint, target_id bigint, body string"
    ),
    "members": "member_id bigint, network string, dorm string, attrs array<double>",
    "plays": "user_id bigint, artist_id bigint, play_count bigint",
    "posts": (
        "post_id bigint, author_id bigint, received_at timestamp_ntz, posted_at timestamp_ntz, "
        "split string, label string, body string, tagged string"
    ),
    "price_windows": (
        "sample_no bigint, symbol string, split string, horizon int, changes array<double>, "
        "y double"
    ),
    "ratings": (
        "line_no bigint, split string, user_id bigint, movie_id bigint, rating double, "
        "rated_at timestamp_ntz"
    ),
    "word_lists": "line_no bigint, list_name string, line string",
    "word_vectors": "word string, frequency bigint, vec array<float>",
}

# Expected array lengths of members.attrs and word_vectors.vec.
ATTRIBUTE_DIM = 24
WORD_VECTOR_DIM = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``word_vectors`` rows that have a valid, non-zero vector."""
    return read_table(spark, data_dir, "word_vectors").filter(
        is_valid_vector("vec", WORD_VECTOR_DIM)
    )
