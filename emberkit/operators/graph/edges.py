"""Build simple graphs from raw links and extract subgraphs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.runtime import compute_num_partitions

VERTEX_KEY = ["network", "vertex"]
EDGE_KEY = ["network", "src", "dst"]


def drop_incomplete_links(links: DataFrame) -> DataFrame:
    """Drop links with a null endpoint."""
    return links.dropna(subset=["src", "dst"])


def canonicalize_links(links: DataFrame) -> DataFrame:
    """Drop incomplete links and order the endpoints so that ``src <= dst``."""
    endpoints = {"src": least("src", "dst"), "dst": greatest("src", "dst")}
    return drop_incomplete_links(links).withColumns(endpoints)


def drop_self_loops(links: DataFrame) -> DataFrame:
    """Keep only the links between two different vertices."""
    return links.filter(col("src") != col("dst"))


def simple_edges(links: DataFrame) -> DataFrame:
    """Convert batch or streaming links to deduplicated undirected edges without self-loops."""
    return canonicalize_links(drop_self_loops(links)).select(*EDGE_KEY).distinct()


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each row in both directions in a single scan, preserving the other columns."""
    forward = struct("src", "dst")
    backward = struct(col("dst").alias("src"), col("src").alias("dst"))
    other_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.select(*other_columns, inline(array(forward, backward)))


def vertices(links: DataFrame) -> DataFrame:
    """Return the distinct ``(network, vertex)`` endpoints of complete links, including self-loops."""
    endpoints = explode(array("src", "dst")).alias("vertex")
    return drop_incomplete_links(links).select("network", endpoints).distinct()


def simple_arcs(links: DataFrame) -> DataFrame:
    """Return both arcs of every edge; ``mutual`` is true if ``links`` contains both directions."""
    directed = canonicalize_links(
        drop_self_loops(links).withColumn("rising", col("src") < col("dst"))
    )
    mutual = (F.min("rising") != F.max("rising")).alias("mutual")
    return symmetrize_edges(directed.groupBy(*EDGE_KEY).agg(mutual)).select(
        *EDGE_KEY, "mutual"
    )


def build_adjacency_lists(links: DataFrame) -> DataFrame:
    """Build sorted, undirected ``(network, vertex, neighbours, degree)`` lists from complete links."""
    num_partitions = compute_num_partitions(links.sparkSession, 2 * links.count())
    arcs = (
        symmetrize_edges(links).repartition(num_partitions, "network", "src").distinct()
    )
    neighbours = sort_array(collect_list(nullif("dst", "src"))).alias("neighbours")
    adjacency = arcs.groupBy("network", col("src").alias("vertex")).agg(neighbours)
    return adjacency.withColumn("degree", size("neighbours").cast("bigint"))


def rename_for_endpoint(vertex_df: DataFrame, endpoint: str) -> DataFrame:
    """Rename ``(network, vertex, ...)`` columns for a join on ``endpoint`` ("src" or "dst").

    ``vertex`` becomes ``<endpoint>``, and any non-key column ``x`` becomes ``<endpoint>_x``.
    """
    other_columns = [name for name in vertex_df.columns if name not in VERTEX_KEY]
    renamed = [col(name).alias(f"{endpoint}_{name}") for name in other_columns]
    return vertex_df.select("network", col("vertex").alias(endpoint), *renamed)


def induced_subgraph(edges: DataFrame, vertex_df: DataFrame) -> DataFrame:
    """Return the edges with both endpoints in ``vertex_df``.

    ``vertex_df`` must be unique on ``(network, vertex)``. Any other column ``x`` is attached as
    ``src_x`` and ``dst_x``.
    """
    with_src = lookup_join(
        edges, rename_for_endpoint(vertex_df, "src"), ["network", "src"]
    )
    return lookup_join(
        with_src,
        rename_for_endpoint(vertex_df, "dst"),
        ["network", "dst"],
        measure=edges,
    )


def index_vertices(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the links with numeric vertex ids, and a ``(network, vertex, name)`` lookup table."""
    vertex_ids = with_row_number(vertices(links), VERTEX_KEY, "number")
    indexed_links = induced_subgraph(links, vertex_ids).select(
        "network", "src_number", "dst_number"
    )
    return indexed_links.toDF(*EDGE_KEY), vertex_ids.select(
        "network", "number", "vertex"
    ).toDF(*VERTEX_KEY, "name")


def delete_vertices(links: DataFrame, deleted: DataFrame) -> DataFrame:
    """Remove the ``deleted`` vertices from complete ``links``.

    A link that loses one endpoint becomes a self-loop, so the other endpoint stays in the graph.
    """
    flagged = deleted.select(*VERTEX_KEY, lit(True).alias("deleted"))
    for endpoint in ("src", "dst"):
        links = links.join(
            rename_for_endpoint(flagged, endpoint), ["network", endpoint], "left"
        )
    src, dst = (
        when(col(f"{endpoint}_deleted").isNull(), col(endpoint))
        for endpoint in ("src", "dst")
    )
    endpoints = coalesce(src, dst).alias("src"), coalesce(dst, src).alias("dst")
    return drop_incomplete_links(links.select("network", *endpoints))


def with_edge_flag(pairs: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``linked`` flag to ``(network, src, dst)`` pairs, true if an edge connects them."""
    arcs = symmetrize_edges(edges.select(*EDGE_KEY)).withColumn("linked", lit(True))
    return lookup_join(pairs, arcs.distinct(), EDGE_KEY, "left").fillna(False, "linked")


def look_up_pairs(pairs: DataFrame, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Apply :func:`with_edge_flag` and add ``known``, true if both endpoints are in ``nodes``.

    ``nodes`` must be unique on ``(network, vertex)``.
    """
    known_vertices = nodes.select(*VERTEX_KEY, lit(True).alias("known"))
    for endpoint in ("src", "dst"):
        pairs = lookup_join(
            pairs,
            rename_for_endpoint(known_vertices, endpoint),
            ["network", endpoint],
            "left",
        )
    both_known = isnotnull("src_known") & isnotnull("dst_known")
    return with_edge_flag(
        pairs.withColumn("known", both_known).drop("src_known", "dst_known"), edges
    )


def graph_sizes(links: DataFrame) -> DataFrame:
    """Compute ``(network, links, rejected, vertices, self_loops, edges)`` in a single scan.

    Links with a null endpoint count only towards ``rejected`` and ``links``.
    """
    is_complete = col("src").isNotNull() & col("dst").isNotNull()
    low = when(is_complete, least("src", "dst"))
    high = when(is_complete, greatest("src", "dst"))
    pair_counts = links.groupBy("network", low.alias("low"), high.alias("high")).count()
    endpoints = pair_counts.select(
        "*", posexplode(array("low", "high")).alias("end", "vertex")
    )
    link_count = when(col("end") == 0, col("count"))
    count_exprs = {
        "links": link_count,
        "rejected": when(col("vertex").isNull(), link_count),
        "self_loops": when(col("low") == col("high"), link_count),
        "edges": when(col("vertex") < col("high"), 1),
    }
    per_vertex = endpoints.groupBy(*VERTEX_KEY).agg(
        *[F.sum(expr).alias(name) for name, expr in count_exprs.items()]
    )
    totals = [zeroifnull(F.sum(name)).alias(name) for name in count_exprs]
    sizes = per_vertex.groupBy("network").agg(
        count("vertex").alias("vertices"), *totals
    )
    return sizes.select(
        "network", "links", "rejected", "vertices", "self_loops", "edges"
    )
