import math
from collections import Counter
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from emberkit.functions.arrays import hash_longs
from emberkit.operators.ads.auction import (
    UNSOLD,
    BidBook,
    sell_by_water_filling,
    sell_in_order,
)
from emberkit.operators.ads.bids import bid_book, get_eligible_bids
from emberkit.operators.ads.policies import POLICIES, Policy, policy_named
from emberkit.operators.ads.revenue import simulate_shuffled_revenue
from emberkit.plans import ads, ads_sql, streams
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS
from tests.made_up import write_table
from tests.support import Tables, assert_same_rows, group_by_key

ALLOCATIONS = {
    "greedy": ads.ad_greedy_allocation,
    "balance": ads.ad_balance_allocation,
    "scaled_bid": ads.ad_scaled_bid_allocation,
}


class ReferenceAllocator:
    """In-memory reference implementation that allocates the query log sequentially."""

    def __init__(self, tables: Tables):
        book = tables.sql(
            f"SELECT market, keyword, advertiser_id, bid FROM ({ads_sql.BID_BOOK})"
        )
        self.bidders = group_by_key(book, 2)
        budgets = tables.sql(
            "SELECT market, advertiser_id, budget FROM ad_bids ORDER BY line_no DESC"
        )
        self.budgets = {
            (m, a): budget or Decimal(0) for m, a, budget in budgets if a is not None
        }
        log = tables.sql(
            "SELECT query_no, market, keyword FROM ad_queries ORDER BY query_no"
        )
        self.log = [
            (query_no, market, term and term.strip()) for query_no, market, term in log
        ]

    def serve(self, policy: str, log: list | None = None) -> list[tuple]:
        remaining_budgets, sales = dict(self.budgets), []
        for query_no, market, term in log or self.log:
            scores = {}
            for advertiser, bid in self.bidders[market, term]:
                remaining = remaining_budgets[market, advertiser]
                budget = self.budgets[market, advertiser]
                if remaining >= bid:
                    scaled_bid = float(bid) * (
                        1 - math.exp((budget - remaining) / budget - 1)
                    )
                    policy_scores = {
                        "greedy": bid,
                        "balance": remaining,
                        "scaled_bid": scaled_bid,
                    }
                    scores[advertiser, bid] = policy_scores[policy]
            top_offers = [
                offer
                for offer, score in scores.items()
                if max(scores.values()) - score <= 1e-12
            ]
            winner, price = min(top_offers, default=(None, Decimal("0.0000")))
            if top_offers:
                remaining_budgets[market, winner] -= price
            sales.append((query_no, market, winner, price))
        return sales


def revenue_by_market(sales) -> Counter:
    revenue = Counter()
    for _, market, _, price in sales:
        revenue[market] += price
    return revenue


@pytest.fixture(scope="module")
def markets(tables) -> ReferenceAllocator:
    return ReferenceAllocator(tables)


def test_every_bid_is_either_accepted_or_quarantined(spark, tables, tmp_path):
    book = tables.check(ads.ad_bid_book, ads_sql.BID_BOOK, tmp_path)
    rejected = spark.read.parquet(f"{tmp_path}/quarantine/bids").collect()
    line_numbers = [(row.line_no,) for row in book + rejected]
    assert_same_rows(line_numbers, tables.sql("SELECT line_no FROM ad_bids"))
    assert all(row.reason for row in rejected)


def test_keyword_coverage(tables):
    tables.check(ads.ad_keyword_coverage, ads_sql.KEYWORD_COVERAGE)


@pytest.mark.parametrize("policy", POLICIES)
def test_allocation_matches_sequential_reference(tables, markets, policy):
    assert_same_rows(tables.run(ALLOCATIONS[policy]), markets.serve(policy))


@pytest.mark.parametrize("policy", ["greedy", "scaled_bid"])
def test_oversized_market_allocation_matches_reference(
    tables, markets, limit_tasks, policy
):
    limit_tasks(max(Counter(market for _, market, _ in markets.log).values()) // 3)
    assert_same_rows(tables.run(ALLOCATIONS[policy]), markets.serve(policy))


def test_stream_allocation_matches_sequential_reference(tables, markets):
    assert_same_rows(
        tables.run(streams.stream_ad_allocation), markets.serve("scaled_bid")
    )


def test_unknown_policy_is_rejected():
    with pytest.raises(ValueError, match="unknown policy"):
        policy_named("random")


def test_advertiser_spend(tables, markets):
    offers = group_by_key(
        [(m, a, bid) for (m, _), bids in markets.bidders.items() for a, bid in bids], 2
    )
    expected = {}
    for policy in POLICIES:
        wins = group_by_key(
            [
                (m, a, query_no, price)
                for query_no, m, a, price in markets.serve(policy)
            ],
            2,
        )
        for key, budget in markets.budgets.items():
            spent = sum(price for _, price in wins[key])
            exhausted_at = (
                wins[key][-1][0]
                if wins[key] and budget - spent < min(offers[key])
                else None
            )
            expected[policy, *key] = [
                (budget, len(wins[key]), spent, budget - spent, exhausted_at)
            ]
    assert group_by_key(tables.run(ads.ad_advertiser_spend), 3) == expected


def test_revenue_report(tables, markets):
    report = tables.run(ads.ad_revenue_report)
    assert len(report) == 3 * len(tables.sql("SELECT DISTINCT market FROM ad_bids"))
    shuffled_logs = [
        Random(seed).sample(markets.log, len(markets.log)) for seed in range(10)
    ]
    for policy in POLICIES:
        in_order_revenue = revenue_by_market(markets.serve(policy))
        shuffled_revenue = revenue_by_market(
            sale for log in shuffled_logs for sale in markets.serve(policy, log)
        )
        for row in (row for row in report if row.policy == policy):
            total = sum(
                budget for (m, _), budget in markets.budgets.items() if m == row.market
            )
            assert (row.revenue, row.total_budget) == (
                in_order_revenue[row.market],
                total,
            )
            if total > 0:
                ratio = float(shuffled_revenue[row.market] / total) / len(shuffled_logs)
                assert row.competitive_ratio == pytest.approx(ratio, abs=0.02)
            else:
                assert row.competitive_ratio is None


def test_oversized_markets_produce_same_trial_results(tables, markets, limit_tasks):
    report = tables.run(ads.ad_revenue_report)
    limit_tasks(2 * len(markets.log))
    assert_same_rows(tables.run(ads.ad_revenue_report), report)


@pytest.mark.parametrize("task_rows", [1_000_000, 3], ids=["in step", "in slices"])
def test_trials_sample_permutations_uniformly(spark, limit_tasks, task_rows):
    # The budget covers only one query, so each trial's revenue is the bid on its first query.
    bids = [(bid, "m", 1, f"k{bid}", Decimal(bid), Decimal(8)) for bid in (5, 6, 7, 8)]
    log_df = create_local_df(
        spark, [(1, "m", "k5"), (2, "m", "k5"), (3, "m", "k8")], SCHEMAS["ad_queries"]
    )
    bids_df = get_eligible_bids(
        bid_book(create_local_df(spark, bids, SCHEMAS["ad_bids"]))
    )
    limit_tasks(task_rows)
    trials = simulate_shuffled_revenue(
        log_df, bids_df, ["greedy"], trials=600, seed=0
    ).collect()
    assert Counter(int(row.revenue) for row in trials) == pytest.approx(
        {5: 400, 8: 200}, abs=45
    )
    for row in trials:
        assert row.revenue == (5, 5, 8)[hash_longs(0, row.trial, [1, 2, 3]).argmin()]


def run_and_check_approximate_allocation(
    tables: Tables, reference: ReferenceAllocator
) -> list:
    """Run the approximate allocation and check it for overspending and missed sales."""
    sales = sorted(tables.run(ads.ad_balance_allocation_approx))
    remaining = dict(reference.budgets)
    for (query_no, market, term), sale in zip(reference.log, sales, strict=True):
        assert sale[:2] == (query_no, market)
        if sale.advertiser_id is not None:
            assert sale[2:] in reference.bidders[market, term]
            remaining[market, sale.advertiser_id] -= sale.price
            assert remaining[market, sale.advertiser_id] >= 0
    for (_, market, term), sale in zip(reference.log, sales):
        if sale.advertiser_id is None:
            assert sale.price == 0
            assert all(
                remaining[market, a] < bid for a, bid in reference.bidders[market, term]
            )
    return sales


def assert_close_to_balance(tables: Tables, reference: ReferenceAllocator) -> None:
    actual = group_by_key(
        (market, price)
        for _, market, _, price in run_and_check_approximate_allocation(
            tables, reference
        )
    )
    for market, prices in group_by_key(
        (m, price) for _, m, _, price in reference.serve("balance")
    ).items():
        if len(prices) >= 500:
            assert float(sum(actual[market])) == pytest.approx(
                float(sum(prices)), rel=0.05
            )
            assert sum(map(bool, actual[market])) == pytest.approx(
                sum(map(bool, prices)), rel=0.05
            )


def test_batched_allocation_approximates_balance(tables, markets):
    assert_close_to_balance(tables, markets)


def test_batched_allocation_approximates_balance_in_oversized_markets(
    tables, markets, limit_tasks
):
    limit_tasks(100)
    assert_close_to_balance(tables, markets)


def test_batched_allocation_error_is_bounded_with_thousands_of_bidders(spark, tmp_path):
    rng, bids, log = Random(4), [], []

    def add_market(name: str, num_bidders: int, num_keywords: int, budget: int) -> None:
        for bidder in range(num_bidders):
            for keyword in rng.sample(range(num_keywords), min(3, num_keywords)):
                price = Decimal(rng.randint(1, 9)) / 10
                bids.append(
                    (len(bids), name, bidder, f"k{keyword}", price, Decimal(budget))
                )
        for _ in range(100_000):
            log.append((len(log), name, f"k{int(num_keywords * rng.random() ** 2)}"))

    for num_bidders in (1_000, 2_000, 5_000):
        add_market(f"{num_bidders} on one keyword", num_bidders, 1, 100)
    add_market("shared budgets", 2_000, 20, 100)
    add_market("budgets that run out", 2_000, 20, 15)
    add_market("budgets that run out at once", 200, 20, 2)
    tables = Tables(
        spark, write_table(write_table(tmp_path, "ad_bids", bids), "ad_queries", log)
    )
    approx_df, exact_df = (
        query(spark, tables.folder)
        .groupBy("market")
        .agg(F.sum("price"), count("advertiser_id"))
        for query in (ads.ad_balance_allocation_approx, ads.ad_balance_allocation)
    )
    for approx, exact in zip(
        sorted(approx_df.collect()), sorted(exact_df.collect()), strict=True
    ):
        assert [*map(float, approx[1:])] == pytest.approx(
            [*map(float, exact[1:])], rel=0.01
        )


def make_single_keyword_book(prices: list[int], budgets: list[int]) -> BidBook:
    columns = {
        "advertiser_id": range(len(prices)),
        "keyword": ["k"] * len(prices),
        "bid": prices,
    }
    return BidBook(pa.table({**columns, "budget": budgets, "remaining": budgets}))


@pytest.mark.parametrize("queries", [1, 7, 300, 10_000])
def test_water_filling_matches_sequential_allocation(queries):
    rng = Random(queries)
    book_args = rng.choices([2, 3, 10], k=40), rng.choices([1, 50, 50, 97], k=40)
    winners = sell_in_order(
        make_single_keyword_book(*book_args),
        np.zeros(queries, int),
        POLICIES["balance"],
    )
    assert sell_by_water_filling(
        make_single_keyword_book(*book_args), 0, queries
    ) == Counter(winners[winners != UNSOLD])


@pytest.mark.parametrize("bidders", [10, 2_000])
def test_score_calls_per_sale_are_bounded_regardless_of_ties(bidders):
    calls, policy = [], POLICIES["scaled_bid"]
    spy_policy = Policy(
        lambda *args: calls.append(1) or policy.score(*args), policy.tolerance
    )
    book = make_single_keyword_book([5_000] * bidders, [10**8] * bidders)
    winners = sell_in_order(book, np.zeros(8_000, int), spy_policy)
    assert winners.tolist() == [i % bidders for i in range(8_000)]
    assert len(calls) <= bidders + 2 * 8_000


@pytest.mark.parametrize("task_rows", [1_000_000, 6_000], ids=["at once", "oversize"])
def test_large_batches_approximate_balance(spark, tmp_path, limit_tasks, task_rows):
    limit_tasks(task_rows)
    rng = Random(2)
    bids = [
        (
            i,
            "m",
            i // 4,
            f"k{rng.randrange(12)}",
            Decimal(rng.randint(1, 9)) / 10,
            Decimal(30 * i),
        )
        for i in range(48)
    ]
    log = [
        (i, "m", f"k{rng.choice([0, i // 4000, rng.randrange(12)])}")
        for i in range(20_000)
    ]
    tables = Tables(
        spark, write_table(write_table(tmp_path, "ad_bids", bids), "ad_queries", log)
    )
    assert_close_to_balance(tables, ReferenceAllocator(tables))
