"""One Louvain level on networks whose vertices are hash-partitioned into shards.

Each shard's arcs are stored once as arrays and never reshuffled. In each round, shards exchange
messages with only the state that changes: community totals and the communities of adjacent
vertices. Every arc has a reverse arc, so sender and receiver both know which vertices are needed.
Values are therefore sent in vertex id order, without the ids themselves.
"""

from collections.abc import Callable, Iterable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, concat_ws, count, pmod, when

from emberkit.functions.arrays import build_adjacency_index, hash_longs
from emberkit.functions.numbers import long_hash
from emberkit.operators.graph.edges import EDGE_KEY, VERTEX_KEY, symmetrize_edges
from emberkit.runtime import (
    Bucketed,
    MaterializedTable,
    enable_shuffle_cleanup,
    materialize,
    max_task_rows,
)

# Neighbours that move simultaneously can swap communities instead of merging, so only half of the
# vertices move in each round.
ROUNDS_PER_LEVEL = 6

_ARRAY_DTYPES = {
    "ids": "<i8",
    "fanout": "<i4",
    "reached": "<i8",
    "dst": "<i4",
    "weight": "<i8",
}
_SHARD_SCHEMA = "home string, shards bigint, arcs bigint, " + ", ".join(
    f"{name} binary" for name in _ARRAY_DTYPES
)
_MESSAGE_SCHEMA = (
    "home string, sender bigint, communities binary, totals binary, moves bigint"
)
# Sentinel sender id for the message a shard sends itself to retain its own vertex state.
_SELF_ADDRESS = -1


def modularity_gain(link_weight, community_volume, is_current, volume, arcs):
    """Compute the modularity gain of assigning a vertex to a community, on arrays or columns.

    ``is_current`` is 1 for the vertex's current community and 0 otherwise.
    """
    return link_weight - (community_volume - is_current * volume) * (volume / arcs)


def can_move_in_round(ids: np.ndarray, level: int, turn: int) -> np.ndarray:
    """Return a boolean mask of the vertices eligible to move in round ``turn``."""
    return hash_longs(level, turn // 2, ids) % 2 == turn % 2


def choose_best_communities(
    community: np.ndarray,
    volume: np.ndarray,
    offers: tuple[np.ndarray, np.ndarray, np.ndarray],
    totals: np.ndarray,
    tiebreaker: np.ndarray,
    arcs: int,
) -> np.ndarray:
    """Return the community with the highest modularity gain for each vertex.

    Candidates are the current ``community`` and the ``(vertex, candidate, weight)`` entries in
    ``offers``. Communities are indices into ``totals`` and ``tiebreaker``. Ties go to the current
    community, then to the highest ``tiebreaker``.
    """
    (vertex, candidate, weight), all_vertices, num_communities = (
        offers,
        np.arange(len(community)),
        len(totals),
    )
    pairs = np.append(
        all_vertices * num_communities + community, vertex * num_communities + candidate
    )
    pairs, inverse = np.unique(pairs, return_inverse=True)
    vertex, candidate = np.divmod(pairs, num_communities)
    link_weight = np.bincount(inverse[len(community) :], weight, len(pairs))
    is_current = candidate == community[vertex]
    gain = modularity_gain(
        link_weight, totals[candidate], is_current, volume[vertex], arcs
    )
    is_best = (
        gain == np.maximum.reduceat(gain, vertex.searchsorted(all_vertices))[vertex]
    )
    vertex = vertex[is_best]
    candidate = candidate[is_best]
    is_current = is_current[is_best]
    ranked = candidate[np.lexsort((tiebreaker[candidate], is_current, vertex))]
    return ranked[np.diff(vertex, append=len(community)) > 0]


def _encode_messages(
    network: str, letters: Iterable[tuple], num_moves: int = 0
) -> pa.Table:
    """Serialize each ``(receiver, sender, communities, totals)`` message as one row."""
    receivers, senders, *payloads = zip(*letters)
    serialized = (
        [np.asarray(part, "<i8").tobytes() for part in parts] for parts in payloads
    )
    shard_keys = [f"{receiver}:{network}" for receiver in receivers]
    columns = [
        shard_keys,
        np.array(senders, np.int64),
        *serialized,
        np.full(len(shard_keys), num_moves),
    ]
    return pa.table(columns, ["home", "sender", "communities", "totals", "moves"])


def _decode_messages(letters: pa.Table, column: str) -> np.ndarray:
    """Deserialize ``column`` from all messages into one array, ordered by sender."""
    return np.frombuffer(b"".join(letters.sort_by("sender")[column].to_pylist()), "<i8")


def _aggregate_partial_totals(letters):
    """Sum the partial totals by community and reply to each shard with its communities' totals."""
    letters = letters.sort_by("sender")
    shard_id, network = letters["home"][0].as_py().split(":", 1)
    codes, _ = pd.factorize(_decode_messages(letters, "communities"))
    totals = np.bincount(codes, _decode_messages(letters, "totals"))[codes]
    end_offsets = np.cumsum(pc.binary_length(letters["totals"]).to_numpy() // 8)
    replies = zip(letters["sender"].to_pylist(), np.split(totals, end_offsets[:-1]))
    return _encode_messages(
        network, [(requester, int(shard_id), [], part) for requester, part in replies]
    )


def _pack_shard(arcs):
    """Serialize a shard's arcs into one row, summing the weights of duplicate arcs."""
    (src, ids), (dst, neighbour_ids) = (
        pd.factorize(arcs[endpoint].to_numpy(), sort=True) for endpoint in EDGE_KEY[1:]
    )
    pairs, inverse = np.unique(src * len(neighbour_ids) + dst, return_inverse=True)
    src, dst = np.divmod(pairs, len(neighbour_ids))
    arrays = (
        ids,
        np.bincount(src),
        neighbour_ids,
        dst,
        np.bincount(inverse, arcs["weight"].to_numpy()),
    )
    row = arcs.select(["home", "shards", "arcs"]).slice(0, 1)
    for (name, dtype), array in zip(_ARRAY_DTYPES.items(), arrays):
        row = row.append_column(name, [[array.astype(dtype).tobytes()]])
    return row


class _Shard:
    """One shard's arcs, from ``ids[src]`` to ``reached[dst]``. Both id arrays are sorted."""

    def __init__(self, row: pa.Table, level: int):
        shard_id, self._network = row["home"][0].as_py().split(":", 1)
        self._number, self._level = int(shard_id), level
        self._shards = row["shards"][0].as_py()
        self._arcs = row["arcs"][0].as_py()
        self._ids, out_degree, self._reached, self._dst, self._weight = (
            np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in _ARRAY_DTYPES.items()
        )
        self._src = np.arange(len(self._ids)).repeat(out_degree)
        self._volume = np.bincount(self._src, self._weight)

    def _owners(self, ids: np.ndarray) -> np.ndarray:
        return hash_longs(ids) % self._shards

    def _by_shard(self, owners: np.ndarray) -> list[tuple[int, np.ndarray]]:
        order, offsets = build_adjacency_index(owners, self._shards)
        return [
            (shard, indices)
            for shard, indices in enumerate(np.split(order, offsets[1:]))
            if len(indices)
        ]

    def _place_in_letters(self, ids: np.ndarray) -> np.ndarray:
        """Return the position of each of the sorted ``ids`` in the messages from their owners."""
        positions = np.empty(len(ids), np.int64)
        positions[np.argsort(self._owners(ids), kind="stable")] = np.arange(len(ids))
        return positions

    def _heard(self, dst: np.ndarray) -> np.ndarray:
        """Return each neighbour's position in the decoded messages, after the local vertices."""
        is_needed = np.bincount(dst, minlength=len(self._reached)) > 0
        positions = len(self._ids) + self._place_in_letters(self._reached[is_needed])
        return positions[np.cumsum(is_needed)[dst] - 1]

    def _state(self, community: np.ndarray, num_moves: int = 0) -> pa.Table:
        """Encode the local assignment, plus a partial total for each community's owning shard."""
        community_ids, inverse = np.unique(community, return_inverse=True)
        partial_totals = np.bincount(inverse, self._volume)
        by_owner = self._by_shard(self._owners(community_ids))
        messages = [
            (owner, self._number, community_ids[indices], partial_totals[indices])
            for owner, indices in by_owner
        ]
        return _encode_messages(
            self._network,
            [(self._number, _SELF_ADDRESS, community, []), *messages],
            num_moves,
        )

    def alone(self) -> pa.Table:
        """Return the initial state, with each vertex in a singleton community."""
        return self._state(self._ids)

    def tell(self, letters: pa.Table, turn: int | None) -> pa.Table:
        """Send each vertex's community and its total to neighbours that can move in round ``turn``.

        If ``turn`` is None, send them to all neighbours.
        """
        community = _decode_messages(letters, "communities")
        community_ids, inverse = np.unique(community, return_inverse=True)
        total = _decode_messages(letters, "totals")[
            self._place_in_letters(community_ids)
        ][inverse]
        pairs = self._owners(self._reached)[self._dst] * len(community) + self._src
        if turn is not None:
            pairs = pairs[
                can_move_in_round(self._reached, self._level, turn)[self._dst]
            ]
        pairs.sort()
        receivers, vertices = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(community)
        )
        messages = [
            (
                receiver,
                self._number,
                community[vertices[indices]],
                total[vertices[indices]],
            )
            for receiver, indices in self._by_shard(receivers)
        ]
        return _encode_messages(
            self._network, [(self._number, _SELF_ADDRESS, community, total), *messages]
        )

    def move(self, letters: pa.Table, turn: int) -> pa.Table:
        """Move this round's eligible vertices to their best community and return the new state."""
        codes, community_ids = pd.factorize(_decode_messages(letters, "communities"))
        totals = np.empty(len(community_ids))
        prev_community = codes[: len(self._ids)]
        totals[codes] = _decode_messages(letters, "totals")
        is_eligible = can_move_in_round(self._ids, self._level, turn)[self._src]
        src = self._src[is_eligible]
        dst = self._dst[is_eligible]
        weight = self._weight[is_eligible]
        not_self_loop = self._ids[src] != self._reached[dst]
        candidates = (
            src[not_self_loop],
            codes[self._heard(dst)][not_self_loop],
            weight[not_self_loop],
        )
        tiebreaker = hash_longs(self._level, community_ids)
        new_community = choose_best_communities(
            prev_community, self._volume, candidates, totals, tiebreaker, self._arcs
        )
        return self._state(
            community_ids[new_community],
            np.count_nonzero(new_community != prev_community),
        )

    def members(self, letters: pa.Table) -> pa.Table:
        """Decode the shard's state into ``(network, vertex, community)`` rows."""
        community = _decode_messages(letters, "communities")
        network = pa.repeat(self._network, len(community))
        return pa.table([network, self._ids, community], [*VERTEX_KEY, "community"])

    def contract(self, letters: pa.Table) -> pa.Table:
        """Aggregate this shard's edges by community pair; self-loops hold the internal weight."""
        codes, community_ids = pd.factorize(
            _decode_messages(letters, "communities"), sort=True
        )
        src = self._ids[self._src]
        dst = self._reached[self._dst]
        # Count only one of each edge's two arcs. A self-loop's arcs were summed, so halve its weight.
        weight = np.where(src == dst, self._weight // 2, self._weight)[src <= dst]
        src_codes = codes[self._src][src <= dst]
        dst_codes = codes[self._heard(self._dst)][src <= dst]
        pairs = np.minimum(src_codes, dst_codes) * len(community_ids) + np.maximum(
            src_codes, dst_codes
        )
        pairs, inverse = np.unique(pairs, return_inverse=True)
        endpoints = (
            community_ids[endpoint] for endpoint in np.divmod(pairs, len(community_ids))
        )
        sums = np.full(len(pairs), self._arcs), np.bincount(inverse, weight).astype(
            np.int64
        )
        network = pa.repeat(self._network, len(pairs))
        return pa.table([network, *endpoints, *sums], [*EDGE_KEY, "arcs", "weight"])


def _build_shards(edges: DataFrame) -> Bucketed:
    """Build one :func:`_pack_shard` row per shard, bucketed by ``home`` (shard id and network)."""
    num_shards = ceil(2 * count("*") / max_task_rows(edges.sparkSession)).alias(
        "shards"
    )
    shard_counts = MaterializedTable(
        edges.groupBy("network").agg(num_shards), shards=F.sum("shards")
    )
    arcs = symmetrize_edges(edges.join(broadcast(shard_counts.frame), "network"))
    shard_key = concat_ws(":", pmod(long_hash("src"), "shards"), "network").alias(
        "home"
    )
    num_buckets = Bucketed.limited(2 * shard_counts.metrics["shards"])
    keyed_arcs = arcs.select(shard_key, "shards", "arcs", "src", "dst", "weight")
    packed = (
        keyed_arcs.repartition(num_buckets, "home")
        .groupBy("home")
        .applyInArrow(_pack_shard, _SHARD_SCHEMA)
    )
    return Bucketed(packed, "home", num_buckets)


def level_in_shards(edges: DataFrame, level: int) -> tuple[DataFrame, DataFrame | None]:
    """Run one Louvain level, returning ``(network, vertex, community)`` and the contracted edges.

    Edges have a ``weight`` and their network's number of ``arcs``, and may contain duplicates.
    The contracted edges are None if no vertex moved.
    """

    def apply_per_shard(
        func: Callable, letters: DataFrame, schema: str = _MESSAGE_SCHEMA
    ) -> DataFrame:
        # The messages derive from the shards, so re-alias both sides to avoid ambiguous columns.
        shard_df, message_df = (
            df.toDF(*df.columns) for df in (shards.frame, shards.aligned(letters))
        )
        cogrouped = shard_df.groupBy("home").cogroup(message_df.groupBy("home"))
        return cogrouped.applyInArrow(
            lambda row, messages: func(_Shard(row, level), messages), schema
        )

    def exchange_messages(turn: int | None) -> DataFrame:
        partial_totals = shards.aligned(state.frame.where(~is_self_message)).groupBy(
            "home"
        )
        with_totals = state.frame.where(is_self_message).union(
            partial_totals.applyInArrow(_aggregate_partial_totals, _MESSAGE_SCHEMA)
        )
        return apply_per_shard(partial(_Shard.tell, turn=turn), with_totals)

    with enable_shuffle_cleanup(edges.sparkSession):
        shards, is_self_message, num_moves = (
            _build_shards(edges),
            col("sender") == _SELF_ADDRESS,
            0,
        )
        by_shard = shards.frame.groupBy("home")
        state = MaterializedTable(
            by_shard.applyInArrow(
                lambda row: _Shard(row, level).alone(), _MESSAGE_SCHEMA
            )
        )
        for round_idx in range(ROUNDS_PER_LEVEL):
            prev_state, updated = state, apply_per_shard(
                partial(_Shard.move, turn=round_idx), exchange_messages(round_idx)
            )
            state = MaterializedTable(
                updated, moves=F.sum(when(is_self_message, col("moves")))
            )
            num_moves += state.metrics["moves"]
            prev_state.discard()
        schema = "network string, vertex bigint, community bigint"
        assignment = materialize(
            apply_per_shard(_Shard.members, state.frame.where(is_self_message), schema)
        )
        schema = "network string, src bigint, dst bigint, arcs bigint, weight bigint"
        contracted = (
            materialize(
                apply_per_shard(_Shard.contract, exchange_messages(None), schema)
            )
            if num_moves
            else None
        )
    state.discard()
    shards.discard()
    return assignment, contracted
