"""Articulation points: the vertices whose removal disconnects their component.

Graphs that fit in one task are processed in parallel, each with a depth-first search. Larger
networks are split into components, and those still too large use the Tarjan-Vishkin parallel
algorithm (1985), which needs no DFS and is therefore insensitive to graph depth.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, sequence, when

from emberkit.functions.arrays import build_adjacency_index
from emberkit.operators.graph.components import find_component_roots, components
from emberkit.operators.graph.edges import (
    EDGE_KEY,
    VERTEX_KEY,
    symmetrize_edges,
    induced_subgraph,
)
from emberkit.operators.graph.forests import compute_preorder, spanning_forest
from emberkit.operators.graph.packing import pack_components
from emberkit.operators.skew import lookup_join, split_by_group_size
from emberkit.runtime import materialize, repartition_by_keys


def _find_cut_vertices_dfs(edges):
    """Find cut vertices with Hopcroft-Tarjan, using a stack to avoid the recursion limit."""
    ids, src = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    order, offsets = build_adjacency_index(src, len(ids))
    neighbours = np.roll(src, len(edges))[order].tolist()
    offsets = offsets.tolist()
    depth = [-1] * len(ids)
    low = [0] * len(ids)
    block_counts = [1] * len(ids)
    for root in range(len(ids)):
        if depth[root] >= 0:
            continue
        depth[root] = block_counts[root] = 0
        stack = [(root, iter(neighbours[offsets[root] : offsets[root + 1]]))]
        while stack:
            vertex, neighbour_iter = stack[-1]
            for neighbour in neighbour_iter:
                if depth[neighbour] < 0:
                    depth[neighbour] = low[neighbour] = len(stack)
                    stack.append(
                        (
                            neighbour,
                            iter(
                                neighbours[offsets[neighbour] : offsets[neighbour + 1]]
                            ),
                        )
                    )
                    break
                low[vertex] = min(low[vertex], depth[neighbour])
            else:
                stack.pop()
                if stack:
                    parent = stack[-1][0]
                    low[parent] = min(low[parent], low[vertex])
                    block_counts[parent] += low[vertex] >= depth[parent]
    cut_vertices = ids[np.array(block_counts) > 1]
    return pa.table(
        {
            "network": pa.repeat(edges["network"][0], len(cut_vertices)),
            "vertex": cut_vertices,
        }
    )


def _run_dfs_per_group(edges: DataFrame, *group_keys: str) -> DataFrame:
    graphs = repartition_by_keys(edges, *group_keys).groupBy(*group_keys)
    return graphs.applyInArrow(_find_cut_vertices_dfs, "network string, vertex bigint")


def _compute_subtree_low_high(tree: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return ``(first, low, high)``: the min and max preorder numbers adjacent to each subtree.

    A subtree is a contiguous preorder range. Minima and maxima are aggregated over aligned blocks
    of size 1, 2, 4, ... (a segment tree), and each range query reads at most two blocks per
    level.
    """
    num_levels = tree.agg(F.max(col("last") - col("first") + 1)).first()[0].bit_length()
    level = explode(sequence(lit(0), lit(num_levels - 1)))
    min_max_aggs = F.min("low").alias("low"), F.max("high").alias("high")
    segment_tree = (
        arcs.groupBy("src")
        .agg(F.min("dst").alias("low"), F.max("dst").alias("high"))
        .withColumn("level", level)
        .groupBy("level", expr("src >> level").alias("block"))
        .agg(*min_max_aggs)
    )
    start = expr("((first - 1) >> level) + 1")
    stop = expr("(last + 1) >> level")
    boundary_blocks = array(when(start % 2 == 1, start), when(stop % 2 == 1, stop - 1))
    segments = tree.withColumn("level", level).filter(start < stop)
    segments = segments.select(
        "first", "level", explode(boundary_blocks).alias("block")
    )
    return (
        lookup_join(segments.dropna(), segment_tree, ["level", "block"])
        .groupBy("first")
        .agg(*min_max_aggs)
    )


def _tarjan_vishkin(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Group spanning tree edges into biconnected components and return the vertices they share.

    Each vertex is identified by its preorder number and represents the tree edge to its parent.
    """
    tree = materialize(compute_preorder(spanning_forest(edges), labels))
    subtree_ranges = tree.drop("parent")
    preorder_ids = col("src_first").alias("src"), col("dst_first").alias("dst")
    preorder_edges = materialize(
        induced_subgraph(edges, subtree_ranges)
        .drop("src", "dst")
        .select("*", *preorder_ids)
    )
    low_high = _compute_subtree_low_high(
        tree, symmetrize_edges(preorder_edges.select("src", "dst"))
    )

    parents = subtree_ranges.toDF("network", "parent", "parent_first", "parent_last")
    children = materialize(
        lookup_join(tree, parents, ["network", "parent"]).join(low_high, "first")
    )
    exits_parent_subtree = (col("low") < col("parent_first")) | (
        col("high") > col("parent_last")
    )
    parent_or_self = when(exits_parent_subtree, col("parent_first")).otherwise(
        col("first")
    )
    is_cross_edge = (col("dst") > col("src_last")) | (col("src") > col("dst_last"))
    cross_edges = preorder_edges.filter(is_cross_edge).select(*EDGE_KEY)
    auxiliary_edges = cross_edges.union(
        children.select("network", "first", parent_or_self)
    )

    blocks = (
        find_component_roots(auxiliary_edges)
        .select("vertex", "root")
        .toDF("first", "block")
    )
    endpoints = explode(array("vertex", "parent")).alias("vertex")
    incident_blocks = children.join(blocks, "first").select(
        "network", endpoints, "block"
    )
    cut_flags = incident_blocks.groupBy(*VERTEX_KEY).agg(
        (F.min("block") < F.max("block")).alias("cuts")
    )
    return cut_flags.filter("cuts").select(*VERTEX_KEY)


def find_cut_vertices(edges: DataFrame) -> DataFrame:
    """Return the articulation points as ``(network, vertex)``; ``edges`` is read more than once."""
    small_networks, large_networks = split_by_group_size(edges, ["network"])
    cut_vertices = _run_dfs_per_group(small_networks, "network")
    if large_networks is None:
        return cut_vertices

    labels = materialize(components(large_networks))
    packed, _ = pack_components(large_networks, labels)
    small_packs, large_components = split_by_group_size(
        materialize(packed), ["network", "pack"]
    )
    cut_vertices = cut_vertices.unionByName(
        _run_dfs_per_group(small_packs, "network", "pack")
    )
    if large_components is None:
        return cut_vertices

    large_components = materialize(large_components)
    component_key = ["network", "component"]
    large_labels = lookup_join(
        labels,
        large_components.select(*component_key).distinct(),
        component_key,
        "semi",
    )
    return cut_vertices.unionByName(
        _tarjan_vishkin(large_components.select(*EDGE_KEY), large_labels)
    )
