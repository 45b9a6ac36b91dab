from decimal import Decimal
from functools import partial
from random import Random

import pytest

from emberkit.operators.ads.allocation import serve_in_tasks
from emberkit.operators.ads.bids import bid_book, get_eligible_bids, normalize_queries
from emberkit.operators.ads.epochs import allocate_in_epochs
from emberkit.operators.ads.policies import POLICIES
from emberkit.operators.ads.slices import (
    find_keyword_components,
    filter_sellable_queries,
)
from emberkit.plans import ads
from emberkit.runtime import materialize
from emberkit.sources.tables import read_table
from tests.made_up import write_table
from tests.support import Tables, assert_same_rows
from tests.test_ads import ReferenceAllocator


def make_single_market_tables(
    spark, data_dir, bids: list[tuple], keywords: list[str]
) -> Tables:
    write_table(data_dir, "ad_bids", [(i, "m", *bid) for i, bid in enumerate(bids)])
    query_log = [(7 * i, "m", keyword) for i, keyword in enumerate(keywords)]
    return Tables(spark, write_table(data_dir, "ad_queries", query_log))


def run_and_check_epoch_allocation(tables: Tables, horizon: int) -> list:
    """Allocate one connected market in epochs and check the rows against sequential allocation."""
    read = partial(read_table, tables.spark, tables.folder)
    bids_df = materialize(get_eligible_bids(bid_book(read("ad_bids"))))
    assert find_keyword_components(bids_df).select("circle").distinct().count() == 1
    queries_df = filter_sellable_queries(normalize_queries(read("ad_queries")), bids_df)
    allocate = partial(serve_in_tasks, policy=POLICIES["greedy"])
    rows = allocate_in_epochs(queries_df, bids_df, allocate, horizon).collect()
    assert_same_rows(
        [
            (row.query_no, "m", row.advertiser_id, row.price)
            for row in rows
            if row.price
        ],
        [sale for sale in ReferenceAllocator(tables).serve("greedy") if sale[3]],
    )
    return rows


def test_connected_market_is_allocated_by_many_tasks_in_few_epochs(
    spark, tmp_path, limit_tasks
):
    rng = Random(3)
    bids = [
        (
            bidder,
            f"k{keyword}",
            Decimal(rng.randint(1, 9)) / 10,
            Decimal(100 + 15 * bidder),
        )
        for bidder in range(60)
        for keyword in rng.sample(range(40), 4)
    ]
    keywords = [f"k{int(40 * rng.random() ** 2)}" for _ in range(30_000)]
    limit_tasks(500)
    rows = run_and_check_epoch_allocation(
        make_single_market_tables(spark, tmp_path, bids, keywords), horizon=100
    )
    num_slices = len({row.slice for row in rows})
    num_epochs = max(row.epoch for row in rows)
    winners = {
        (keywords[row.query_no // 7], row.advertiser_id) for row in rows if row.price
    }
    assert num_slices >= 50 and len(winners) >= 2 * 40 and num_epochs <= num_slices / 4


@pytest.mark.parametrize("horizon", [1, 4])
def test_low_bids_spend_budget_too_small_for_high_bids(
    spark, tmp_path, limit_tasks, horizon
):
    bids = [(bidder, "dear", Decimal(7 - bidder), Decimal(103)) for bidder in range(4)]
    bids += [(bidder, "cheap", Decimal(bidder + 1) / 10, None) for bidder in range(4)]
    keywords = ["dear"] * 60 + ["cheap", "dear", "dear"] * 60
    limit_tasks(30)
    rows = run_and_check_epoch_allocation(
        make_single_market_tables(spark, tmp_path, bids, keywords), horizon
    )
    assert max(row.epoch for row in rows) <= len({row.slice for row in rows})


def test_oversized_market_with_no_matching_bids(spark, tmp_path, limit_tasks):
    tables = make_single_market_tables(
        spark, tmp_path, [(1, "k", Decimal(1), Decimal(5))], ["other"] * 9
    )
    limit_tasks(3)
    assert_same_rows(
        tables.run(ads.ad_greedy_allocation), ReferenceAllocator(tables).serve("greedy")
    )
