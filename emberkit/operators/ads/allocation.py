"""Exact allocation of a query log, in arrival order.

Each sale affects the next winner in its market, so markets run in parallel while queries within a
market run sequentially. A market too large for one task is split into slices with the same result.
Slices run in parallel under the greedy policy, and sequentially under policies that depend on exact
budgets.
"""

from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when, zeroifnull

from emberkit.operators.ads.auction import BidBook
from emberkit.operators.ads.bids import (
    ADVERTISER_KEY,
    MONEY_TYPE,
    from_ticks,
    convert_to_ticks,
    normalize_queries,
)
from emberkit.operators.ads.epochs import allocate_in_epochs
from emberkit.operators.ads.policies import POLICIES, Policy, policy_named
from emberkit.operators.ads.slices import allocate_in_slices, filter_sellable_queries
from emberkit.operators.skew import find_oversize_groups
from emberkit.runtime import repartition_by_keys, run_concurrently

SALES_SCHEMA = (
    f"query_no bigint, market string, advertiser_id bigint, price {MONEY_TYPE}"
)


def serve_in_tasks(
    terms: DataFrame, bids: DataFrame, key: list[str], policy: Policy
) -> DataFrame:
    """Allocate queries by ``key`` and return ``(query_no, *key, advertiser_id, price)`` rows.

    Each group must fit in a single task.
    """

    def allocate_market(market_queries, market_bids):
        market_queries = market_queries.sort_by("query_no")
        book = BidBook(market_bids)
        winners = book.winning_bids(book.numbers(market_queries["keyword"]), policy)
        query_keys = market_queries.select(["query_no", *key])
        return pa.table(
            query_keys.columns + winners.columns,
            query_keys.column_names + winners.column_names,
        )

    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in terms.select("query_no", *key).dtypes
    )
    cogrouped = (
        repartition_by_keys(terms, *key)
        .groupBy(*key)
        .cogroup(convert_to_ticks(bids).groupBy(*key))
    )
    allocations = cogrouped.applyInArrow(
        allocate_market, f"{key_schema}, advertiser_id bigint, price bigint"
    )
    return allocations.withColumn("price", from_ticks("price").cast(MONEY_TYPE))


def with_unsold_queries(terms: DataFrame, sales: DataFrame) -> DataFrame:
    """Left join queries to their sales. Unsold queries get a null advertiser and price 0."""
    return terms.join(sales, ["query_no", "market"], "left").select(
        "query_no",
        "market",
        "advertiser_id",
        zeroifnull("price").cast(MONEY_TYPE).alias("price"),
    )


def _find_skewed_markets(queries: DataFrame, bids: DataFrame) -> DataFrame | None:
    return find_oversize_groups(
        queries.select("market").union(bids.select("market")), ["market"]
    )


def _allocate(
    queries: DataFrame, bids: DataFrame, policy: Policy, busy: DataFrame | None
) -> DataFrame:
    allocate_fn = partial(serve_in_tasks, policy=policy)
    terms = normalize_queries(queries)
    if busy is None:
        return allocate_fn(terms, bids, ["market"])
    non_skewed = allocate_fn(
        terms.join(busy, "market", "anti"),
        bids.join(busy, "market", "anti"),
        ["market"],
    )
    terms = terms.join(busy, "market", "semi")
    if policy.by_price_alone:
        sales = allocate_in_epochs(
            filter_sellable_queries(terms, bids), bids, allocate_fn
        )
    else:
        sales = allocate_in_slices(
            filter_sellable_queries(terms, bids), bids, allocate_fn, lit(1)
        )
    return non_skewed.unionByName(with_unsold_queries(terms, sales))


def allocate(queries: DataFrame, bids: DataFrame, policy: str) -> DataFrame:
    """Return ``(query_no, market, advertiser_id, price)`` for every query under the named policy.

    ``bids`` must be eligible bids (see ``get_eligible_bids``) and is read more than once. The winner
    pays its bid and never exceeds its budget. A query with no affordable bid gets a null advertiser
    and price 0.
    """
    return _allocate(
        queries, bids, policy_named(policy), _find_skewed_markets(queries, bids)
    )


def allocate_per_policy(
    queries: DataFrame, bids: DataFrame, policies=tuple(POLICIES)
) -> DataFrame:
    """Allocate queries under each policy and union the results, labelled by a ``policy`` column."""
    resolved_policies = list(map(policy_named, policies))
    skewed_markets = _find_skewed_markets(queries, bids)
    jobs = [
        partial(_allocate, queries, bids, policy, skewed_markets)
        for policy in resolved_policies
    ]
    results = run_concurrently(queries.sparkSession, *jobs)
    labelled = [
        df.withColumn("policy", lit(policy)) for policy, df in zip(policies, results)
    ]
    return reduce(DataFrame.unionByName, labelled)


def advertiser_spend(
    allocations: DataFrame,
    book: DataFrame,
    budgets: DataFrame,
    policies=tuple(POLICIES),
) -> DataFrame:
    """Aggregate the output of ``allocate_per_policy`` into wins and spend by policy and advertiser.

    ``exhausted_at`` is the last query won by an advertiser that can no longer afford any of its bids.
    """
    wins = allocations.groupBy("policy", *ADVERTISER_KEY).agg(
        count("*").alias("wins"),
        F.sum("price").alias("spent"),
        F.max("query_no").alias("last"),
    )
    min_bids = book.groupBy(*ADVERTISER_KEY).agg(F.min("bid").alias("cheapest"))
    accounts = budgets.join(min_bids, ADVERTISER_KEY, "left")
    accounts = accounts.withColumn("policy", explode(lit(list(policies))))
    spent = zeroifnull("spent").cast(MONEY_TYPE)
    remaining = (col("budget") - spent).cast(MONEY_TYPE)
    return accounts.join(wins, ["policy", *ADVERTISER_KEY], "left").select(
        "policy",
        *ADVERTISER_KEY,
        "budget",
        zeroifnull("wins").alias("wins"),
        spent.alias("spent"),
        remaining.alias("remaining"),
        when(remaining < col("cheapest"), col("last")).alias("exhausted_at"),
    )
