from random import Random

import numpy as np
import pytest
from emberkit.operators.graph.edges import with_edge_flag, vertices
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS
from tests.graphs import (
    find_connected_components,
    bfs_distances,
    is_cut_vertex,
    read_graphs,
    without,
)
from tests.made_up import write_table
from tests.support import Tables, text_of


@pytest.fixture(scope="module")
def graphs(tables) -> dict:
    return read_graphs(tables)


def test_edge_flag_matches_either_direction(spark):
    edges_df = create_local_df(spark, [("n", 1, 2)], SCHEMAS["links"])
    pairs_df = create_local_df(
        spark, [("n", 2, 1), ("n", 1, 3), ("other", 1, 2)], SCHEMAS["links"]
    )
    assert [
        row.linked for row in sorted(with_edge_flag(pairs_df, edges_df).collect())
    ] == [False, True, False]


def expected_components(graphs: dict) -> list[tuple]:
    components = [
        (n, members, min(members))
        for n, graph in graphs.items()
        for members in find_connected_components(graph)
    ]
    return [
        (network, v, component_id, len(members))
        for network, members, component_id in components
        for v in members
    ]


def expected_cut_vertex_flags(graphs: dict) -> list[tuple]:
    return [
        (n, v, int(is_cut_vertex(graph, v)))
        for n, graph in graphs.items()
        for v in graph
    ]


def expected_distances(tables: Tables) -> list[tuple]:
    return [
        (network, vertex, landmark, hops)
        for network, graph in read_graphs(tables, directed=True).items()
        for landmark in sorted(graph, key=lambda v: (-len(graph[v]), v))[:5]
        for vertex, hops in bfs_distances(graph, landmark).items()
    ]


def expected_distance_sums(links) -> dict:
    """Map each ``(network, vertex)`` to its reachable vertex count and total hop distance."""
    graph = {
        (network, vertex): set()
        for network, *endpoints in links
        for vertex in endpoints
    }
    for network, src, dst in links:
        graph[network, src].add((network, dst))
    return {
        v: (len(hops := bfs_distances(graph, v)) - 1, sum(hops.values())) for v in graph
    }
