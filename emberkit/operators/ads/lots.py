"""Batched balance allocation for markets too large to allocate one query at a time.

The query log is aggregated into lots: batches of consecutive queries for one keyword. Each lot is
allocated in one step, exactly as the balance policy would allocate its queries if no other keyword
were interleaved. Lots start as single queries and grow with the number of preceding queries, so
only a small fraction of any log prefix is processed out of order, however early the budgets run
out. The sequential work is therefore logarithmic in a keyword's query count, and a join maps the
results back to individual queries.
"""

from collections import Counter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    min_by,
    sequence,
    xxhash64,
)

from emberkit.operators.ads.allocation import with_unsold_queries
from emberkit.operators.ads.auction import (
    UNSOLD,
    Auction,
    BidBook,
    sell_by_water_filling,
)
from emberkit.operators.ads.bids import (
    KEYWORD_KEY,
    MONEY_TYPE,
    from_ticks,
    convert_to_ticks,
    normalize_queries,
)
from emberkit.operators.ads.policies import POLICIES
from emberkit.operators.ads.slices import allocate_in_slices, filter_sellable_queries
from emberkit.runtime import materialize, max_task_rows, repartition_by_keys

# Up to this lot size, per-query auctions are faster than water-filling and give the same result.
_SMALL_LOT_SIZE = 128
_MAX_RUN_LENGTH = 10_000


def _split_lots_into_runs(lots, bids):
    """Allocate each lot and split it into one run of consecutive queries per winning bid."""
    lots = lots.sort_by("query_no")
    book = BidBook(bids)
    runs = []
    auction = Auction(book, POLICIES["balance"])
    columns = (
        book.numbers(lots["keyword"]),
        lots["first"].to_numpy(),
        lots["queries"].to_numpy(),
    )
    for keyword, first_rank, num_queries in np.column_stack(columns).tolist():
        if keyword < 0:
            continue
        if num_queries <= _SMALL_LOT_SIZE:
            sold_by_bid = Counter(auction.sell(keyword) for _ in range(num_queries))
            del sold_by_bid[UNSOLD]
        else:
            sold_by_bid = sell_by_water_filling(book, keyword, num_queries)
        for bid_idx, num_sold in sorted(sold_by_bid.items()):
            runs.append((bid_idx, first_rank, num_sold))
            first_rank += num_sold
    bid_idx, first_rank, num_sold = np.array(runs, np.int64).reshape(-1, 3).T
    winning_bids = book.bids.select([*KEYWORD_KEY, "advertiser_id", "bid"]).take(
        bid_idx
    )
    return winning_bids.append_column("first", [first_rank]).append_column(
        "queries", [num_sold]
    )


def _allocate_runs(lots: DataFrame, bids: DataFrame, key: list[str]) -> DataFrame:
    """Return ``(market, keyword, advertiser_id, bid, first, queries, price)`` for each run."""
    cogrouped = (
        repartition_by_keys(lots, *key)
        .groupBy(*key)
        .cogroup(convert_to_ticks(bids).groupBy(*key))
    )
    runs = cogrouped.applyInArrow(
        _split_lots_into_runs,
        "market string, keyword string, advertiser_id bigint, bid bigint, first bigint, "
        "queries bigint",
    ).withColumn("bid", from_ticks("bid").cast(MONEY_TYPE))
    return runs.withColumn("price", (col("bid") * col("queries")).cast(MONEY_TYPE))


def _explode_runs(runs: DataFrame) -> DataFrame:
    """Explode runs into one ``(market, keyword, rank, advertiser_id, price)`` row per query.

    Long runs are chunked and repartitioned first to avoid skew.
    """
    runs = runs.withColumn("last", col("first") + col("queries") - 1)
    chunks = runs.withColumn(
        "first", explode(sequence("first", "last", lit(_MAX_RUN_LENGTH)))
    )
    ranks = sequence("first", least("last", col("first") + (_MAX_RUN_LENGTH - 1)))
    return repartition_by_keys(chunks, *KEYWORD_KEY, "first").select(
        *KEYWORD_KEY,
        explode(ranks).alias("rank"),
        "advertiser_id",
        col("bid").alias("price"),
    )


def allocate_in_lots(
    queries: DataFrame, bids: DataFrame, precision: int = 8
) -> DataFrame:
    """Approximate the balance policy, returning ``(query_no, market, advertiser_id, price)``.

    No advertiser exceeds its budget, and a query is left unsold only if none of its bidders can
    afford it at the end. A lot holds at most ``1 / 2 ** precision`` of its keyword's queries so far.
    """
    normalized = normalize_queries(queries)
    ranked = filter_sellable_queries(normalized, bids)
    shift_bits = greatest(length(F.bin("rank")) - 1 - precision, lit(0))
    lot_idx = call_function("shiftright", col("rank"), shift_bits)
    # Use a randomly sampled query as the lot's arrival time to avoid an early or late bias.
    lots = ranked.groupBy(*KEYWORD_KEY, "bidders", shift_bits, lot_idx).agg(
        min_by("query_no", xxhash64("query_no")).alias("query_no"),
        F.min("rank").alias("first"),
        count("*").alias("queries"),
    )
    lots = materialize(
        lots.select(*KEYWORD_KEY, "bidders", "query_no", "first", "queries")
    )

    max_winners = least("queries", "bidders")
    row_counts = lots.select("market", max_winners.alias("rows")).union(
        bids.select("market", lit(1))
    )
    max_market_rows = (
        row_counts.groupBy("market")
        .agg(F.sum("rows").alias("rows"))
        .agg(F.max("rows"))
        .first()[0]
    )
    if (max_market_rows or 0) <= max_task_rows(queries.sparkSession):
        runs = _allocate_runs(lots, bids, ["market"])
    else:
        runs = allocate_in_slices(lots, bids, _allocate_runs, max_winners)
    return with_unsold_queries(
        normalized, ranked.join(_explode_runs(runs), [*KEYWORD_KEY, "rank"])
    )
