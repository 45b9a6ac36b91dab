"""Advertising jobs over the bid file (``ad_bids``) and the search log (``ad_queries``)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from emberkit.operators.ads.allocation import (
    advertiser_spend,
    allocate,
    allocate_per_policy,
)
from emberkit.operators.ads.bids import (
    advertiser_budgets,
    bid_book,
    keyword_coverage,
    market_budgets,
    get_eligible_bids,
    rejected_bids,
)
from emberkit.operators.ads.lots import allocate_in_lots
from emberkit.operators.ads.policies import POLICIES
from emberkit.operators.ads.revenue import build_revenue_report
from emberkit.runtime import materialize
from emberkit.sources.outputs import Output
from emberkit.sources.tables import read_table


def run_revenue_report(
    bids: DataFrame,
    queries: DataFrame,
    writer: Output,
    policies: Sequence[str] = tuple(POLICIES),
) -> DataFrame:
    """Compare allocation policies, reporting revenue and competitive ratio to two decimals."""
    eligible_bids = materialize(get_eligible_bids(bid_book(bids)))
    revenue = build_revenue_report(
        queries, eligible_bids, market_budgets(bids), policies
    )
    revenue = writer.table("revenue", revenue)
    metrics = [
        col(name).cast("decimal(28,2)") for name in ("revenue", "competitive_ratio")
    ]
    writer.report("revenue", revenue.select("market", "policy", *metrics))
    return revenue


def ad_revenue_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the revenue and competitive ratio of each allocation policy in each market."""
    bids = read_table(spark, data_dir, "ad_bids")
    queries = read_table(spark, data_dir, "ad_queries")
    return run_revenue_report(bids, queries, Output(spark, out_dir))


def ad_bid_book(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return valid bids with their budgets, and quarantine invalid and duplicate rows."""
    bids = read_table(spark, data_dir, "ad_bids")
    writer = Output(spark, out_dir)
    book = writer.table("bid_book", bid_book(bids))
    writer.quarantine("bids", rejected_bids(bids, book))
    return book


def _load_eligible_bids(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        get_eligible_bids(bid_book(read_table(spark, data_dir, "ad_bids")))
    )


def _run_allocation(spark: SparkSession, data_dir: str, policy: str) -> DataFrame:
    queries = read_table(spark, data_dir, "ad_queries")
    return allocate(queries, _load_eligible_bids(spark, data_dir), policy)


def ad_greedy_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each search query to the highest bidder with enough remaining budget."""
    return _run_allocation(spark, data_dir, "greedy")


def ad_balance_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each search query to the bidder with the most remaining budget."""
    return _run_allocation(spark, data_dir, "balance")


def ad_scaled_bid_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each search query to the highest bid, discounted by the share of budget spent."""
    return _run_allocation(spark, data_dir, "scaled_bid")


def ad_balance_allocation_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the balance policy for markets with too many queries to process sequentially."""
    return allocate_in_lots(
        read_table(spark, data_dir, "ad_queries"), _load_eligible_bids(spark, data_dir)
    )


def ad_advertiser_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each advertiser's spend under each policy, and when its budget would be exhausted."""
    bids = read_table(spark, data_dir, "ad_bids")
    book = materialize(bid_book(bids))
    allocations = allocate_per_policy(
        read_table(spark, data_dir, "ad_queries"), get_eligible_bids(book)
    )
    return advertiser_spend(allocations, book, advertiser_budgets(bids))


def ad_keyword_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare search demand with bids to find keywords with no bids, or none within budget."""
    book = bid_book(read_table(spark, data_dir, "ad_bids"))
    return keyword_coverage(read_table(spark, data_dir, "ad_queries"), book)
