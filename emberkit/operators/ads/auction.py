"""Executor-side auctions that match queries to the eligible bids of one market.

Each sale affects who can win the next, so a market's queries are processed in order. Three cases
are vectorized: runs of queries between two bids becoming unaffordable under the greedy policy, runs
of one keyword under the balance policy, and the same step across many independent trials.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from emberkit.functions.arrays import concatenated_ranges
from emberkit.operators.ads.policies import Policy

UNSOLD = -1

_MIN_RUN_LENGTH = 256
_OFFER_BATCH_SIZE = 32_768
_SHORTEST_STRETCH, _LONGEST_STRETCH = 64, 32_768


class BidBook:
    """Eligible bids in ticks, stored as arrays sorted by keyword and advertiser.

    The bids for keyword k span ``bounds[k]:bounds[k + 1]``. Bid b costs ``price[b]``, which is
    deducted from ``remaining[account[b]]``.
    """

    def __init__(self, bids: pa.Table):
        self.bids = bids.sort_by(
            [("keyword", "ascending"), ("advertiser_id", "ascending")]
        )
        keywords = pc.dictionary_encode(self.bids["keyword"].combine_chunks())
        self._keywords = keywords.dictionary
        self.bounds = np.append(0, np.cumsum(np.bincount(keywords.indices.to_numpy())))
        self.price, self.budget = (
            self.bids["bid"].to_numpy(),
            self.bids["budget"].to_numpy(),
        )
        _, first_indices, self.account, _ = np.unique_all(
            self.bids["advertiser_id"].to_numpy()
        )
        self.remaining = self.bids["remaining"].to_numpy()[first_indices]

    def numbers(self, keywords: pa.ChunkedArray) -> np.ndarray:
        """Return the ID of each keyword, or -1 if it has no bids."""
        return pc.index_in(keywords, self._keywords).fill_null(-1).to_numpy()

    def winning_bids(self, keyword_ids: np.ndarray, policy: Policy) -> pa.Table:
        """Sell queries by keyword ID (see :meth:`numbers`); return ``(advertiser_id, price)`` rows."""
        winners = np.full(len(keyword_ids), UNSOLD)
        winners[keyword_ids >= 0] = sell_in_order(
            self, keyword_ids[keyword_ids >= 0], policy
        )
        winning_rows = self.bids.select(["advertiser_id", "bid"]).take(
            pa.array(winners, mask=winners < 0)
        )
        return pa.table(
            {
                "advertiser_id": winning_rows["advertiser_id"],
                "price": winning_rows["bid"].fill_null(0),
            }
        )


class Auction:
    """Sells queries one at a time under any policy.

    Each keyword has a heap of distinct scores, and each score has a heap of tied bids, so a tie
    among thousands costs no more than a tie between two. Scores never increase, so a stale entry
    can only be too high and is refreshed lazily when it reaches the top of the heap.
    """

    def __init__(self, book: BidBook, policy: Policy):
        self._policy = policy
        arrays = book.bounds, book.price, book.budget, book.account, book.remaining
        self._bounds, self._price, self._budget, self._account, self._left = map(
            memoryview, arrays
        )
        self._ranking = cache(self._first_ranking)

    def _rank(self, bid: int) -> float | None:
        """Return the bid's negated score, or None if it is no longer affordable."""
        price = self._price[bid]
        remaining = self._left[self._account[bid]]
        return (
            -self._policy.score(price, remaining, self._budget[bid])
            if remaining >= price
            else None
        )

    def _first_ranking(self, keyword_id: int) -> tuple[list, dict]:
        bids_by_rank = defaultdict(list)
        for bid in range(self._bounds[keyword_id], self._bounds[keyword_id + 1]):
            bids_by_rank[self._rank(bid)].append(bid)
        bids_by_rank.pop(None, None)
        heapify(ranks := list(bids_by_rank))
        return ranks, bids_by_rank

    def sell(self, keyword_id: int) -> int:
        """Charge the winner of one query and return its bid index, or ``UNSOLD`` if there is none."""
        ranks, bids_by_rank = self._ranking(keyword_id)
        top_ranks = []
        while ranks and (
            not top_ranks or ranks[0] <= top_ranks[0] + self._policy.tolerance
        ):
            rank = ranks[0]
            current_rank = self._rank(bids_by_rank[rank][0])
            if current_rank == rank:
                top_ranks.append(heappop(ranks))
                continue
            bid = heappop(bids_by_rank[rank])
            if not bids_by_rank[rank]:
                del bids_by_rank[heappop(ranks)]
            if current_rank is not None:
                if current_rank not in bids_by_rank:
                    heappush(ranks, current_rank)
                heappush(bids_by_rank[current_rank], bid)
        if not top_ranks:
            return UNSOLD
        for rank in top_ranks:
            heappush(ranks, rank)
        winner = min([bids_by_rank[rank][0] for rank in top_ranks])
        self._left[self._account[winner]] -= self._price[winner]
        return winner


def _count_affordable_sales(
    accounts: np.ndarray, prices: np.ndarray, remaining: np.ndarray
) -> int:
    """Count the sales before the first unaffordable one, using prefix sums per account."""
    order = np.argsort(accounts, kind="stable")
    accounts = accounts[order]
    cumulative_spend = np.cumsum(prices[order])
    account_offsets = (cumulative_spend - prices[order])[
        np.searchsorted(accounts, accounts)
    ]
    return order[cumulative_spend - account_offsets > remaining[accounts]].min(
        initial=len(order)
    )


def _sell_by_price(book: BidBook, keyword_ids: np.ndarray) -> np.ndarray:
    """Sell queries greedily in batches, since a keyword's top bid wins until it is unaffordable."""
    bid_keyword_ids = np.repeat(np.arange(len(book.bounds) - 1), np.diff(book.bounds))
    sorted_bids = np.append(np.lexsort((-book.price, bid_keyword_ids)), UNSOLD)
    cursors = book.bounds[:-1].copy()
    price = np.append(book.price, 0)
    winners = np.empty(len(keyword_ids), np.int64)
    start = 0
    batch_size = _MIN_RUN_LENGTH
    while start < len(keyword_ids):
        bids = sorted_bids[cursors[keyword_ids[start : start + batch_size]]]
        num_sold = _count_affordable_sales(
            book.account[bids], price[bids], book.remaining
        )
        np.subtract.at(
            book.remaining, book.account[bids[:num_sold]], price[bids[:num_sold]]
        )
        winners[start : start + num_sold] = bids[:num_sold]
        start = start + num_sold
        batch_size = max(_MIN_RUN_LENGTH, 2 * num_sold)
        if num_sold < len(bids):
            keyword_id = keyword_ids[start]
            while (
                book.remaining[book.account[bid := sorted_bids[cursors[keyword_id]]]]
                < price[bid]
            ):
                next_index = cursors[keyword_id] + 1
                cursors[keyword_id] = (
                    next_index if next_index < book.bounds[keyword_id + 1] else UNSOLD
                )
    return winners


def sell_in_order(book: BidBook, keyword_ids: np.ndarray, policy: Policy) -> np.ndarray:
    """Sell queries in order, given their keyword IDs, and return each winning bid's index."""
    if policy.by_price_alone:
        return _sell_by_price(book, keyword_ids)
    return np.fromiter(map(Auction(book, policy).sell, keyword_ids.tolist()), np.int64)


def sell_by_water_filling(
    book: BidBook, keyword_id: int, num_queries: int
) -> dict[int, int]:
    """Sell a run of queries for one keyword under the balance policy and return wins per bid.

    The bidder with the most remaining budget always wins, so budgets converge to roughly the same
    level. Binary search finds that level at a cost independent of ``num_queries``.
    """
    bids = np.arange(book.bounds[keyword_id], book.bounds[keyword_id + 1])
    price = book.price[bids]
    remaining = book.remaining[book.account[bids]]

    def count_wins_above(level: int) -> np.ndarray:
        return np.clip(-((level - remaining) // price), 0, remaining // price)

    low, high = -1, int(remaining.max())
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (low, mid) if count_wins_above(mid).sum() <= num_queries else (mid, high)
        )
    wins = count_wins_above(high)
    wins[
        np.flatnonzero(count_wins_above(high - 1) > wins)[: num_queries - wins.sum()]
    ] += 1
    book.remaining[book.account[bids]] -= wins * price
    return dict(zip(bids[wins > 0].tolist(), wins[wins > 0].tolist()))


def _offers(
    book: BidBook, arrival_orders: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the concatenated bids of all trials for each row of ``arrival_orders``.

    Each tuple holds the accounts, prices and budgets, then each trial's start offset and bid count.
    None of these depend on earlier sales, so they are computed in batches of rows.
    """
    bids_per_keyword = np.diff(book.bounds)
    account_offsets = np.arange(arrival_orders.shape[1]) * len(book.remaining)
    batch_ids = (
        bids_per_keyword[arrival_orders].sum(axis=1).cumsum() // _OFFER_BATCH_SIZE
    )
    for batch in np.split(arrival_orders, np.flatnonzero(np.diff(batch_ids)) + 1):
        counts = bids_per_keyword[batch]
        bids = concatenated_ranges(book.bounds[batch].ravel(), counts.ravel())
        accounts = (
            np.tile(account_offsets, len(batch)).repeat(counts.ravel())
            + book.account[bids]
        )
        prices = book.price[bids]
        budgets = book.budget[bids]
        row_bounds = pairwise([0, *counts.sum(axis=1).cumsum().tolist()])
        for (lo, hi), starts, sizes in zip(
            row_bounds, counts.cumsum(axis=1) - counts, counts
        ):
            yield accounts[lo:hi], prices[lo:hi], budgets[lo:hi], starts, sizes


def _drop_unaffordable_queries(
    book: BidBook, arrival_orders: np.ndarray, remaining: np.ndarray
) -> np.ndarray:
    """Prune ``arrival_orders`` without changing the sales. ``remaining`` has one row per trial.

    Queries with no affordable bid have no effect, so they are moved to the end of each trial.
    Trailing rows that are unaffordable in every trial are then dropped.
    """
    is_affordable = remaining[:, book.account] >= book.price
    has_affordable_bid = np.logical_or.reduceat(is_affordable, book.bounds[:-1], axis=1)
    is_sellable = has_affordable_bid[np.arange(len(remaining)), arrival_orders]
    row_indices = np.argsort(~is_sellable, axis=0, kind="stable")[
        : is_sellable.sum(axis=0).max()
    ]
    return np.take_along_axis(arrival_orders, row_indices, axis=0)


def simulate_revenue(
    book: BidBook, arrival_orders: np.ndarray, policy: Policy
) -> np.ndarray:
    """Return revenue per trial (a column of keyword IDs), each starting from the book's budgets."""
    remaining_by_trial = np.tile(book.remaining, (arrival_orders.shape[1], 1))
    remaining = remaining_by_trial.reshape(-1)
    chunk_size = min(max(_SHORTEST_STRETCH, len(book.price)), _LONGEST_STRETCH)
    for offset in range(0, len(arrival_orders), chunk_size):
        chunk = _drop_unaffordable_queries(
            book, arrival_orders[offset : offset + chunk_size], remaining_by_trial
        )
        for accounts, price, budget, starts, counts in _offers(book, chunk):
            balances = remaining[accounts]
            scores = np.where(
                balances >= price, policy.score(price, balances, budget), -1
            )
            best_scores = np.maximum.reduceat(scores, starts)
            tied = (
                scores >= (best_scores - policy.tolerance).repeat(counts)
            ).nonzero()[0]
            winners = tied[tied.searchsorted(starts[best_scores >= 0])]
            remaining[accounts[winners]] -= price[winners]
    return (book.remaining - remaining_by_trial).sum(axis=1)
