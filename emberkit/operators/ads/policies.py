"""Ad allocation policies."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from emberkit.operators.ads.bids import TICKS_PER_UNIT


@dataclass(frozen=True)
class Policy:
    """A rule for ranking bidders: the highest ``score(bid, remaining, budget)`` wins.

    ``score`` accepts scalars or arrays and is non-decreasing in ``remaining``. Scores that differ
    by less than ``tolerance`` are tied, and ties go to the smaller advertiser id.
    """

    score: Callable
    tolerance: float = 0
    by_price_alone: bool = False


def _msvv_score(bid, remaining, budget):
    """Scale the bid by the trade-off function of Mehta, Saberi, Vazirani and Vazirani (2007)."""
    exp = np.exp if isinstance(remaining, np.ndarray) else math.exp
    return bid / TICKS_PER_UNIT * (1 - exp(-remaining / budget))


POLICIES = {
    "greedy": Policy(lambda bid, remaining, budget: bid, by_price_alone=True),
    "balance": Policy(lambda bid, remaining, budget: remaining),
    "scaled_bid": Policy(_msvv_score, tolerance=1e-12),
}


def policy_named(name: str) -> Policy:
    """Look up a policy by ``name``, raising ValueError if it is unknown."""
    if name not in POLICIES:
        raise ValueError(f"unknown policy {name!r}: choose from {', '.join(POLICIES)}")
    return POLICIES[name]
