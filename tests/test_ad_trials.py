"""Shuffled trials of an oversized market run in lockstep, without copying the log per trial."""

from decimal import Decimal
from random import Random

import numpy as np

from emberkit.functions.arrays import hash_longs
from emberkit.operators.ads import revenue
from emberkit.operators.ads.auction import BidBook
from emberkit.operators.ads.bids import (
    TICKS_PER_UNIT,
    bid_book,
    convert_to_ticks,
    get_eligible_bids,
)
from emberkit.operators.ads.policies import POLICIES
from emberkit.runtime import materialize, create_local_df
from emberkit.sources.tables import SCHEMAS


def test_oversized_market_distributes_trials_across_tasks(
    spark, limit_tasks, monkeypatch
):
    rng = Random(0)
    bid_rows = [
        (i, "m", i // 2, f"k{i % 7}", Decimal(rng.randint(1, 4)), Decimal(5 + 2 * i))
        for i in range(24)
    ]
    query_rows = [(i, "m", f"k{rng.randrange(8)}") for i in range(400)]
    log_df = create_local_df(spark, query_rows, SCHEMAS["ad_queries"])
    bids_df = materialize(
        get_eligible_bids(
            bid_book(create_local_df(spark, bid_rows, SCHEMAS["ad_bids"]))
        )
    )
    limit_tasks(100)
    monkeypatch.setattr(revenue, "_trials_as_markets", None)
    actual = revenue.simulate_shuffled_revenue(
        log_df, bids_df, list(POLICIES), trials=30, seed=0
    ).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 90

    tick_bids = convert_to_ticks(bids_df).toArrow()
    keywords = log_df.toArrow().sort_by("query_no")["keyword"]
    for row in actual:
        book = BidBook(tick_bids)
        order = hash_longs(0, row.trial, np.arange(400)).argsort()
        sales = book.winning_bids(book.numbers(keywords)[order], POLICIES[row.policy])
        assert row.revenue * TICKS_PER_UNIT == sum(sales["price"].to_pylist())
