"""The bid book: bid validation, deduplication and advertiser budgets per market."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    when,
    zeroifnull,
)

from emberkit.functions.text import strip
from emberkit.operators.skew import lookup_join

MONEY_TYPE = "decimal(18,4)"
ADVERTISER_KEY = ["market", "advertiser_id"]
KEYWORD_KEY = ["market", "keyword"]

# Tasks represent money as integer ticks (ten-thousandths of a unit) to keep arithmetic exact.
TICKS_PER_UNIT = 10_000


def to_ticks(amount_col: str) -> Column:
    """Convert a monetary amount to integer ticks."""
    return (col(amount_col) * TICKS_PER_UNIT).cast("bigint")


def from_ticks(ticks_col: str) -> Column:
    """Convert integer ticks to an exact decimal amount."""
    return col(ticks_col).cast("decimal(20,0)") / TICKS_PER_UNIT


def _rejection_reason() -> Column:
    return (
        when(col("advertiser_id").isNull(), "no_advertiser")
        .when(col("keyword").isNull(), "no_keyword")
        .when(col("bid").isNull(), "no_bid")
        .when(col("bid") <= 0, "bid_not_positive")
    )


def advertiser_budgets(bids: DataFrame) -> DataFrame:
    """Return ``(market, advertiser_id, budget)`` from each advertiser's first row, valid or not."""
    budget = zeroifnull(min_by("budget", "line_no")).cast(MONEY_TYPE)
    with_advertiser = bids.filter(col("advertiser_id").isNotNull())
    return with_advertiser.groupBy(*ADVERTISER_KEY).agg(budget.alias("budget"))


def market_budgets(bids: DataFrame) -> DataFrame:
    """Return ``(market, total_budget)`` for every market, even if all its advertiser IDs are null."""
    totals = (
        advertiser_budgets(bids).groupBy("market").agg(F.sum("budget").alias("total"))
    )
    markets = bids.select("market").distinct().join(totals, "market", "left")
    return markets.select("market", zeroifnull("total").alias("total_budget"))


def bid_book(bids: DataFrame) -> DataFrame:
    """Deduplicate bids, keeping the first valid one per market, advertiser and keyword.

    Returns ``(market, advertiser_id, keyword, line_no, bid, budget)`` rows.
    """
    first_valid_bids = (
        bids.filter(_rejection_reason().isNull())
        .groupBy(*ADVERTISER_KEY, "keyword")
        .agg(F.min("line_no").alias("line_no"), min_by("bid", "line_no").alias("bid"))
    )
    return lookup_join(first_valid_bids, advertiser_budgets(bids), ADVERTISER_KEY)


def rejected_bids(bids: DataFrame, book: DataFrame) -> DataFrame:
    """Return the rows of ``bids`` that are not in ``book``, each with a rejection ``reason``."""
    rejected = bids.join(book.select("line_no"), "line_no", "anti")
    return rejected.withColumn(
        "reason", coalesce(_rejection_reason(), lit("superseded"))
    )


def normalize_queries(queries: DataFrame) -> DataFrame:
    """Return ``(query_no, market, keyword)`` with the keyword trimmed for matching against bids."""
    return queries.select("query_no", "market", strip("keyword").alias("keyword"))


def keyword_coverage(queries: DataFrame, book: DataFrame) -> DataFrame:
    """Return the query count, bidder counts and top affordable bid for each searched keyword."""
    query_counts = (
        normalize_queries(queries)
        .dropna(subset="keyword")
        .groupBy(*KEYWORD_KEY)
        .count()
    )
    is_affordable = col("bid") <= col("budget")
    bid_stats = book.groupBy(*KEYWORD_KEY).agg(
        count("*").alias("bidders"),
        count_if(is_affordable).alias("affordable"),
        F.max(when(is_affordable, col("bid"))).alias("top_bid"),
    )
    return query_counts.join(bid_stats, KEYWORD_KEY, "left").select(
        *KEYWORD_KEY,
        col("count").alias("queries"),
        zeroifnull("bidders").alias("bidders"),
        zeroifnull("affordable").alias("affordable"),
        "top_bid",
    )


def get_eligible_bids(book: DataFrame) -> DataFrame:
    """Return the initially affordable bids, with ``remaining`` set to the advertiser's budget."""
    initial_bids = book.select(
        *ADVERTISER_KEY, "keyword", "bid", "budget", col("budget").alias("remaining")
    )
    return initial_bids.filter(col("bid") <= col("remaining"))


def aggregate_spend(sales: DataFrame) -> DataFrame:
    """Sum ``sales`` by advertiser into ``(market, advertiser_id, price)`` rows."""
    by_advertiser = sales.dropna(subset="advertiser_id").groupBy(*ADVERTISER_KEY)
    return by_advertiser.agg(F.sum("price").cast(MONEY_TYPE).alias("price"))


def deduct_spend(bids: DataFrame, spend: DataFrame) -> DataFrame:
    """Deduct ``spend`` (see :func:`aggregate_spend`) and return the bids that remain affordable."""
    remaining = (col("remaining") - zeroifnull("price")).cast(MONEY_TYPE)
    updated_bids = lookup_join(bids, spend, ADVERTISER_KEY, "left").withColumn(
        "remaining", remaining
    )
    return updated_bids.drop("price").filter(col("bid") <= col("remaining"))


def convert_to_ticks(bids: DataFrame) -> DataFrame:
    """Convert the monetary columns of eligible bids to integer ticks for use in tasks."""
    tick_cols = [to_ticks(name).alias(name) for name in ("bid", "budget", "remaining")]
    other_cols = [
        name for name in bids.columns if name not in ("bid", "budget", "remaining")
    ]
    return bids.select(*[col(name).alias(name) for name in other_cols], *tick_cols)
