"""Spanning forests and their preorder numbering, for graphs of any size and depth."""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc_nulls_first,
    min_by,
    when,
    xxhash64,
)

from emberkit.functions.numbers import int_divide
from emberkit.operators.graph.components import find_component_roots, label_components
from emberkit.operators.graph.edges import (
    EDGE_KEY,
    VERTEX_KEY,
    rename_for_endpoint,
    symmetrize_edges,
    induced_subgraph,
    canonicalize_links,
    drop_self_loops,
)
from emberkit.operators.graph.lists import follow_to_end
from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, materialize, max_task_rows


def _local_spanning_forest(links):
    """Return one network's spanning forest as ``(network, a, b)``, computed in memory.

    In each round, every component selects its first outgoing link in ``(a, b)`` order.
    """
    links = links.sort_by([("a", "ascending"), ("b", "ascending")])
    ids, endpoints = np.unique(
        [links["src"].to_numpy(), links["dst"].to_numpy()], return_inverse=True
    )
    row_indices = np.arange(len(links))
    is_selected = np.zeros(len(links), bool)
    while (roots_differ := endpoints[0] != endpoints[1]).any():
        row_indices = row_indices[roots_differ]
        endpoints = endpoints[:, roots_differ]
        first_link = np.full(len(ids), len(row_indices))
        for endpoint in endpoints:
            np.minimum.at(first_link, endpoint, np.arange(len(row_indices)))
        selected = first_link[first_link < len(row_indices)]
        is_selected[row_indices[selected]] = True
        endpoints = label_components(*endpoints[:, selected], len(ids))[endpoints]
    return links.select(["network", "a", "b"]).filter(is_selected)


def spanning_forest(edges: DataFrame) -> DataFrame:
    """Compute a spanning forest of ``edges`` with Boruvka's algorithm.

    Every vertex selects the edge to its smallest neighbour, which cannot create a cycle. The
    resulting components are contracted and the step repeats, at least halving the vertex count
    each time, until the remaining links fit in one task.
    """
    # Columns a and b preserve the original edge's endpoints through contraction.
    graph = MaterializedTable(
        edges.select(*EDGE_KEY, "src", "dst").toDF(*EDGE_KEY, "a", "b")
    )
    forest_dfs = [edges.select(*EDGE_KEY).limit(0)]
    while graph.rows > max_task_rows(edges.sparkSession):
        min_neighbour_aggs = [
            min_by(name, "dst").alias(name) for name in ("dst", "a", "b")
        ]
        selected = (
            symmetrize_edges(graph.frame)
            .groupBy("network", "src")
            .agg(*min_neighbour_aggs)
        )
        selected = materialize(canonicalize_links(selected).distinct())
        forest_dfs.append(selected.select("network", "a", "b"))
        contracted = induced_subgraph(graph.frame, find_component_roots(selected))
        contracted = contracted.select(
            "network", "src_root", "dst_root", "a", "b"
        ).toDF(*EDGE_KEY, "a", "b")
        dedup_aggs = [
            min_by(name, xxhash64("a", "b")).alias(name) for name in ("a", "b")
        ]
        previous_graph = graph
        graph = MaterializedTable(
            canonicalize_links(drop_self_loops(contracted))
            .groupBy(*EDGE_KEY)
            .agg(*dedup_aggs)
        )
        previous_graph.discard()
    schema = graph.frame.select("network", "a", "b").schema
    forest_dfs.append(
        graph.frame.groupBy("network").applyInArrow(_local_spanning_forest, schema)
    )
    return materialize(reduce(DataFrame.union, forest_dfs))


def compute_preorder(forest: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute ``(network, vertex, parent, first, last)`` from a forest and its ``components``.

    Each tree is rooted at the vertex used as its component label. ``first`` is the vertex's
    preorder number across all trees, and its subtree spans ``first`` to ``last`` inclusive. The
    order comes from an Euler tour, which traverses every edge once downward and once upward.
    """
    arcs = with_row_number(symmetrize_edges(forest), EDGE_KEY, "arc")
    arc_ranges = arcs.groupBy("network", "src").agg(
        F.min("arc").alias("low"), F.max("arc").alias("high")
    )
    # The tour enters a vertex on the reverse of one arc and exits on the next; it ends at the root.
    wraparound_arc = when(col("src") != col("src_component"), col("low"))
    next_arc = when(col("arc") < col("high"), col("arc") + 1).otherwise(wraparound_arc)
    successors = lookup_join(
        arcs,
        arc_ranges.join(rename_for_endpoint(labels, "src"), ["network", "src"]),
        ["network", "src"],
    )
    successors = successors.select("network", "dst", "src", "arc", next_arc).toDF(
        *EDGE_KEY, "back", "next"
    )
    tour = materialize(arcs.join(successors, EDGE_KEY))
    distance_to_end = follow_to_end(tour.select(col("arc").alias("item"), "next")).drop(
        "last"
    )

    # An edge's downward arc precedes its upward arc, so it is further from the end of the tour.
    ranked_arcs = tour.join(distance_to_end.toDF("arc", "ahead"), "arc").join(
        distance_to_end.toDF("back", "later"), "back"
    )
    num_descendants = int_divide(col("ahead") - col("later"), 2)
    downward_arcs = ranked_arcs.filter("ahead > later").select(
        "network", "dst", "src", "ahead", num_descendants
    )
    downward_arcs = downward_arcs.toDF(*VERTEX_KEY, "parent", "ahead", "below")
    all_vertices = labels.join(downward_arcs, VERTEX_KEY, "left")
    ordered = with_row_number(
        all_vertices, ["network", "component", desc_nulls_first("ahead")], "first"
    )
    last = col("first") + coalesce("below", col("size") - 1)
    return ordered.select(*VERTEX_KEY, "parent", "first", last.alias("last"))
