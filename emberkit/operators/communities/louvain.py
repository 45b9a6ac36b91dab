"""Parallel Louvain community detection, using graph structure only.

At each level, half of the vertices at a time move simultaneously to their best neighbouring
community, and the graph is then contracted. Levels repeat until no vertex moves. A level runs on
vertex shards by default, in a single task once the graph fits, or with joins while any vertex has
too many edges for a task. All three strategies make identical moves. Vertices only move along
edges, so no community spans two connected components.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    lit,
    max_by,
    pmod,
    struct,
)

from emberkit.functions.arrays import hash_longs
from emberkit.functions.numbers import long_hash
from emberkit.operators.communities.contraction import named_by_smallest
from emberkit.operators.communities.sharded import (
    ROUNDS_PER_LEVEL,
    choose_best_communities,
    can_move_in_round,
    level_in_shards,
    modularity_gain,
)
from emberkit.operators.graph.edges import (
    EDGE_KEY,
    VERTEX_KEY,
    rename_for_endpoint,
    symmetrize_edges,
    induced_subgraph,
    canonicalize_links,
    drop_self_loops,
)
from emberkit.operators.skew import (
    lookup_join,
    find_oversize_groups,
    split_by_group_size,
)
from emberkit.runtime import (
    MaterializedTable,
    materialize,
    max_task_rows,
    repartition_by_keys,
)

# While a task computes moves, each edge uses as much memory as this many narrow rows.
_ROWS_PER_EDGE = 2
# Maximum arcs a hub vertex may add to its shard, as a multiple of the normal shard size.
_SHARDS_PER_HUB = 4


def _run_local_level(
    ids: np.ndarray, endpoints: np.ndarray, weight: np.ndarray, level: int
) -> np.ndarray | None:
    """Return each vertex's community after one level, or None if no vertex moves.

    ``endpoints`` has shape ``(2, num_edges)``.
    """
    (src, dst), weight, num_vertices = (
        np.hstack([endpoints, endpoints[::-1]]),
        np.tile(weight, 2),
        len(ids),
    )
    volume = np.bincount(src, weight)
    arcs = weight.sum()
    community = np.arange(num_vertices)
    any_moved = False
    tiebreaker = hash_longs(level, ids)
    for round_idx in range(ROUNDS_PER_LEVEL):
        is_eligible = can_move_in_round(ids, level, round_idx)[src] & (src != dst)
        candidates = src[is_eligible], community[dst[is_eligible]], weight[is_eligible]
        totals = np.bincount(community, volume)
        prev_community = community
        community = choose_best_communities(
            community, volume, candidates, totals, tiebreaker, arcs
        )
        any_moved |= (community != prev_community).any()
    return community if any_moved else None


def _run_local_louvain(edges: pa.Table, first_level: int) -> pa.Table:
    ids, endpoints = np.unique(
        [edges["src"].to_numpy(), edges["dst"].to_numpy()], return_inverse=True
    )
    vertices = ids
    label = np.arange(len(ids))
    weight = edges["weight"].to_numpy()
    for level in count(first_level):
        community = _run_local_level(ids, endpoints, weight, level)
        if community is None:
            network = pa.repeat(edges["network"][0], len(vertices))
            return pa.table([network, vertices, ids[label]], [*VERTEX_KEY, "community"])
        ids, community = np.unique(ids[community], return_inverse=True)
        low, high = np.sort(community[endpoints], axis=0)
        pairs, inverse = np.unique(low * len(ids) + high, return_inverse=True)
        label = community[label]
        weight = np.bincount(inverse, weight)
        endpoints = np.stack(np.divmod(pairs, len(ids)))


def _level_by_joins(edges: DataFrame, level: int) -> tuple[DataFrame, DataFrame | None]:
    """Compute :func:`level_in_shards` with joins, never collecting a vertex's edges in one task."""
    edges = materialize(edges)
    arcs = symmetrize_edges(edges)
    singletons = arcs.groupBy("network", col("src").alias("vertex")).agg(
        F.sum("weight").alias("volume"), F.max("arcs").alias("arcs")
    )
    state = MaterializedTable(singletons.withColumn("community", col("vertex")))
    num_moves = 0
    for round_idx in range(ROUNDS_PER_LEVEL):
        is_eligible = pmod(long_hash(level, round_idx // 2, "src"), 2) == round_idx % 2
        current = state.frame.drop("previous")
        totals = current.groupBy("network", "community").agg(
            F.sum("volume").alias("total")
        )
        with_totals = lookup_join(current, totals, ["network", "community"])
        neighbours = lookup_join(
            drop_self_loops(arcs).filter(is_eligible),
            rename_for_endpoint(with_totals, "dst"),
            ["network", "dst"],
        )
        move_candidates = neighbours.select(
            "network", "src", "dst_community", "dst_total", "weight"
        )
        stay_candidates = with_totals.select(
            *VERTEX_KEY, "community", "total", lit(0).alias("links")
        )
        by_candidate = stay_candidates.union(move_candidates).groupBy(
            *VERTEX_KEY, col("community").alias("option"), "total"
        )
        candidates = lookup_join(
            by_candidate.agg(F.sum("links").alias("links")), current, VERTEX_KEY
        )
        is_current = (col("option") == col("community")).cast("int")
        link_weight = col("links")
        community_volume = col("total")
        gain = modularity_gain(
            link_weight, community_volume, is_current, col("volume"), col("arcs")
        )
        best_community = max_by(
            "option", struct(gain, is_current, long_hash(level, "option"))
        )
        updated = candidates.groupBy(
            *VERTEX_KEY, "volume", "arcs", col("community").alias("previous")
        )
        prev_state = state
        updated = updated.agg(best_community.alias("community"))
        state = MaterializedTable(
            updated, moves=count_if(col("community") != col("previous"))
        )
        num_moves += state.metrics["moves"]
        prev_state.discard()
    assignment = state.frame.select(*VERTEX_KEY, "community")
    if not num_moves:
        return assignment, None
    labelled_edges = induced_subgraph(edges, assignment)
    community_edges = labelled_edges.select(
        "network", "src_community", "dst_community", "arcs", "weight"
    )
    contracted = canonicalize_links(
        community_edges.toDF(*EDGE_KEY, "arcs", "weight")
    ).groupBy(*EDGE_KEY, "arcs")
    return assignment, materialize(contracted.agg(F.sum("weight").alias("weight")))


def _has_oversize_hub(edges: DataFrame) -> bool:
    max_degree = _SHARDS_PER_HUB * max_task_rows(edges.sparkSession)
    _, large_networks = split_by_group_size(edges, ["network"], max_degree)
    if large_networks is None:
        return False
    return (
        find_oversize_groups(
            symmetrize_edges(large_networks), ["network", "src"], max_degree
        )
        is not None
    )


def _cluster_weighted_edges(edges: DataFrame, level: int) -> DataFrame:
    """Run Louvain on weighted edges from ``level`` on, returning ``(network, vertex, community)``.

    Self-loops hold the internal weight of contracted communities.
    """
    max_edges = max(1, max_task_rows(edges.sparkSession) // _ROWS_PER_EDGE)
    small_networks, large_networks = split_by_group_size(edges, ["network"], max_edges)
    schema = "network string, vertex bigint, community bigint"
    by_network = repartition_by_keys(small_networks, "network").groupBy("network")
    local_assignment = by_network.applyInArrow(
        lambda graph: _run_local_louvain(graph, level), schema
    )
    if large_networks is None:
        return local_assignment

    run_level = (
        _level_by_joins if _has_oversize_hub(large_networks) else level_in_shards
    )
    assignment, contracted = run_level(large_networks, level)
    if contracted is None:
        return local_assignment.union(assignment)
    parents = _cluster_weighted_edges(contracted, level + 1).toDF(
        "network", "community", "merged"
    )
    return local_assignment.union(
        lookup_join(assignment, parents, ["network", "community"]).select(
            *VERTEX_KEY, "merged"
        )
    )


def louvain(edges: DataFrame) -> DataFrame:
    """Return ``(network, vertex, community)`` for every endpoint of ``edges``.

    Each community is labelled with its smallest vertex id.
    """
    arc_counts = edges.groupBy("network").agg((2 * F.count("*")).alias("arcs"))
    weighted = lookup_join(
        edges.select(*EDGE_KEY, lit(1).cast("bigint").alias("weight")),
        arc_counts,
        "network",
    )
    return named_by_smallest(
        materialize(_cluster_weighted_edges(materialize(weighted), 0))
    ).drop("size")


def modularity(edges: DataFrame, assignment: DataFrame) -> DataFrame:
    """Return ``(network, communities, modularity)``; modularity is null if there are no edges."""
    community_edges = induced_subgraph(edges, assignment).select(
        "network", "src_community", "dst_community"
    )
    community_stats = symmetrize_edges(community_edges.toDF(*EDGE_KEY)).groupBy(
        "network", "src"
    )
    community_stats = community_stats.agg(
        count_if(expr("src = dst")).alias("inner"), F.count("*").alias("volume")
    )
    num_arcs = F.sum("volume")
    score = F.sum("inner") / num_arcs - F.sum(col("volume") ** 2) / num_arcs**2
    counts = assignment.groupBy("network").agg(
        count_distinct("community").alias("communities")
    )
    return counts.join(
        community_stats.groupBy("network").agg(score.alias("modularity")),
        "network",
        "left",
    )
