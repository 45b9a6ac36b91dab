"""Readers that load delimited and plain text files into the schemas in ``tables.SCHEMAS``.

Schemas are explicit, columns are matched by position, and malformed fields become null. A path
may be a file, a directory or a glob pattern, and files may be compressed.
"""

from collections.abc import Mapping
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, make_valid_utf8, replace, when

from emberkit.operators.prices.windows import FITTING, HISTORY, HORIZONS, TEST
from emberkit.runtime import run_concurrently
from emberkit.sources.lines import add_row_numbers, read_lines


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    separator: str = ",",
    header: bool = False,
) -> DataFrame:
    """Read a delimited file with an explicit ``schema``; quotes are escaped by doubling."""
    return spark.read.csv(path, schema, sep=separator, header=header, escape='"')


def read_bids(spark: SparkSession, path: str, market: str = "main") -> DataFrame:
    """Read ``ad_bids`` from CSV with a header: advertiser, keyword, bid, budget."""
    schema = (
        "advertiser_id bigint, keyword string, bid decimal(18,4), budget decimal(18,4)"
    )
    bids = add_row_numbers(read_delimited(spark, path, schema, header=True))
    return bids.withColumn("market", lit(market))


def read_query_log(spark: SparkSession, path: str, market: str = "main") -> DataFrame:
    """Read ``ad_queries`` from text with one keyword per line, in arrival order."""
    return (
        read_lines(spark, path)
        .toDF("query_no", "keyword")
        .withColumn("market", lit(market))
    )


def read_price_windows(
    spark: SparkSession, data_dir: str, symbol: str = "main"
) -> DataFrame:
    """Read ``price_windows`` from the nine ``<split>_<horizon>.csv`` files in ``data_dir``.

    Each file has a header and one window per line: its price changes, then the next change as
    the target.
    """

    def read_file(split: str, horizon: int) -> DataFrame:
        change_cols = [f"change{i}" for i in range(horizon)]
        schema = ", ".join(f"{name} double" for name in [*change_cols, "y"])
        raw_df = read_delimited(
            spark, f"{data_dir}/{split}_{horizon}.csv", schema, header=True
        )
        windows = raw_df.selectExpr(f"array({', '.join(change_cols)}) AS changes", "y")
        metadata_cols = {
            "symbol": lit(symbol),
            "split": lit(split),
            "horizon": lit(horizon),
        }
        return add_row_numbers(windows, "sample_no").withColumns(metadata_cols)

    file_keys = product((HISTORY, FITTING, TEST), HORIZONS)
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(read_file, *key) for key in file_keys]),
    )


def read_auctions(spark: SparkSession, path: str) -> DataFrame:
    """Read ``auctions`` from CSV with a header and every table column except ``auction_no``."""
    schema = (
        "category string, currency string, seller_rating int, duration int, end_day string, "
        "close_price double, open_price double, competitive int"
    )
    return add_row_numbers(
        read_delimited(spark, path, schema, header=True), "auction_no"
    )


def read_points(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(x, y)`` points from CSV without a header."""
    return read_delimited(spark, path, "x double, y double")


def read_attributes(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """Read numeric CSV with a header and return ``members`` and the attribute count.

    ``member_id`` is the zero-based row number, and ``network`` is the empty string.
    """
    names = [
        f"attribute{i}" for i, _ in enumerate(spark.read.csv(path, header=True).columns)
    ]
    raw_df = read_delimited(
        spark, path, ", ".join(f"{name} double" for name in names), header=True
    )
    members = add_row_numbers(raw_df.select(array(*names).alias("attrs")), "member_id")
    return members.withColumn("network", lit("")), len(names)


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """Read ``plays`` from space-separated text: user, artist, count."""
    return read_delimited(
        spark, path, "user_id bigint, artist_id bigint, play_count bigint", " "
    )


def read_catalog(spark: SparkSession, feed_paths: Mapping[str, str]) -> DataFrame:
    """Read ``media_catalog`` from a ``{feed: path}`` mapping of TSV files with a leading ID field.

    Header lines have no ID, so they get a null ``subject_id`` and are ignored downstream like any
    other such row. Invalid UTF-8 bytes are dropped.
    """

    def read_feed(feed: str) -> DataFrame:
        line = replace(make_valid_utf8("line"), lit("\N{REPLACEMENT CHARACTER}"))
        subject, body = (get(F.split(line, "\t", 2), i) for i in (0, 1))
        return read_lines(spark, feed_paths[feed]).select(
            "line_no",
            lit(feed).alias("feed"),
            subject.try_cast("bigint").alias("subject_id"),
            when(lit(feed == "aliases"), body.try_cast("bigint")).alias("target_id"),
            body.alias("body"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(read_feed, feed) for feed in feed_paths]),
    )


def read_ratings(spark: SparkSession, path: str, split: str) -> DataFrame:
    """Read ``ratings`` from TSV with a header: user, movie, rating. Extra columns are ignored."""
    raw_df = read_delimited(
        spark, path, "user_id bigint, movie_id bigint, rating double", "\t", True
    )
    return add_row_numbers(raw_df).withColumn("split", lit(split))


def read_labelled_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``posts`` from the four ``<train|test>-<pos|neg>.txt`` files, one document per line."""
    file_keys = list(product(("train", "test"), ("pos", "neg")))

    def read_file(split: str, label: str) -> DataFrame:
        return read_lines(spark, f"{data_dir}/{split}-{label}.txt").select(
            (col("line_no") * len(file_keys) + file_keys.index((split, label))).alias(
                "post_id"
            ),
            lit(split).alias("split"),
            lit(label).alias("label"),
            col("line").alias("body"),
        )

    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(read_file, *key) for key in file_keys]),
    )


def read_word_lists(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read ``word_lists`` from a ``{list name: path}`` mapping of files with one entry per line."""
    list_dfs = (
        read_lines(spark, path).withColumn("list_name", lit(name))
        for name, path in paths.items()
    )
    return reduce(DataFrame.union, list_dfs)
