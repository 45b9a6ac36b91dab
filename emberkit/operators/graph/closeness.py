"""Closeness centrality: the reciprocal of the total hop distance to all reachable vertices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    greatest,
    least,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from emberkit.functions.numbers import int_divide
from emberkit.operators.graph.components import find_component_roots
from emberkit.operators.graph.degrees import degrees
from emberkit.operators.graph.distances import HopSearch
from emberkit.operators.graph.edges import VERTEX_KEY, symmetrize_edges, drop_self_loops
from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, materialize


def exact_closeness(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute exact closeness by running a search from every vertex.

    Returns ``(network, vertex, reachable, distance_sum, closeness, place)``. ``closeness`` is null
    for isolated vertices. ``place`` is the 1-based rank within a network by descending closeness,
    with nulls last and ties broken by the smaller id.
    """
    slots = with_row_number(
        vertices.select(*VERTEX_KEY), ["vertex"], "slot", ["network"]
    )
    sources = MaterializedTable(slots, largest=zeroifnull(F.max("slot")) + 1)
    distance_sums = HopSearch(symmetrize_edges(edges)).distance_sums(sources.frame)
    scored = distance_sums.select(
        *VERTEX_KEY,
        (col("sources") - 1).alias("reachable"),
        col("hops").alias("distance_sum"),
        try_divide(lit(1), "hops").alias("closeness"),
    )
    order = [desc_nulls_last("closeness"), "vertex"]
    max_network_size = sources.metrics["largest"]
    return with_row_number(
        scored, order, "place", ["network"], start=1, at_most=max_network_size
    )


def estimated_closeness(links: DataFrame, num_pivots: int = 128) -> DataFrame:
    """Estimate ``(network, vertex, reachable, closeness)`` by sampling pivots in each component.

    ``links`` are edges and may include self-loops. A search from each component's hub (its
    highest-degree vertex) gives every vertex a depth. Pivots are stratified by depth, so that
    peripheral regions are represented. The hub's exact distance sum is known, so its estimation
    error is used as a bias correction for every vertex. Results are exact for components with at
    most ``num_pivots`` vertices.
    """
    roots = find_component_roots(links)
    component_key = ["network", "root"]
    search = HopSearch(symmetrize_edges(drop_self_loops(links)), roots)
    max_degree_vertex = F.max(struct("degree", "vertex"))["vertex"].alias("vertex")
    hubs = materialize(
        roots.join(degrees(links), VERTEX_KEY)
        .groupBy(*component_key)
        .agg(max_degree_vertex)
    )
    depths = search.distance_sums(hubs.withColumn("slot", lit(0))).select(
        *VERTEX_KEY, col("hops").alias("depth")
    )

    order = ["depth", xxhash64("vertex"), "vertex"]
    ranked = with_row_number(
        roots.join(depths, VERTEX_KEY), order, "rank", component_key, size="size"
    )
    # Split the ranks into equal strata and use the middle vertex of each as its pivot.
    num_strata = least("size", lit(num_pivots))
    slot = int_divide((2 * col("rank") + 1) * num_strata, 2 * col("size"))
    pivot_rank = int_divide((2 * slot + 1) * col("size"), 2 * num_strata)
    ranked = materialize(
        ranked.withColumn("slot", when(col("rank") == pivot_rank, slot))
    )

    scale = F.max("size") / count("slot")
    residual = F.sum("depth") - scale * F.sum(
        when(col("slot").isNotNull(), col("depth"))
    )
    corrections = ranked.groupBy(*component_key).agg(
        scale.alias("scale"), residual.alias("missed")
    )
    distance_sums = search.distance_sums(ranked.dropna(subset="slot"))
    reachable = col("size") - 1
    estimated_sum = greatest(col("scale") * col("hops") + col("missed"), reachable)
    return (
        lookup_join(ranked, corrections, component_key)
        .join(distance_sums, VERTEX_KEY)
        .select(
            *VERTEX_KEY,
            reachable.alias("reachable"),
            try_divide(lit(1), estimated_sum).alias("closeness"),
        )
    )
