import csv
from collections import Counter
from random import Random

import pytest
from pyspark.sql.functions import lit

from emberkit.operators.communities import synchronous
from emberkit.operators.communities.summaries import (
    similarity_to_others,
    summarise_communities,
    with_directions,
)
from emberkit.operators.communities.synchronous import detect_communities
from emberkit.runtime import create_local_df
from tests.graphs import compute_modularity, detect_communities_sequentially
from tests.support import group_by_key, text_of, l2_normalize

VERTICES = "vertex bigint, attrs array<double>"
EDGES = "src bigint, dst bigint"


def build_graph(vertices, edges) -> dict[int, set]:
    graph = {vertex: set() for vertex in vertices}
    for src, dst in edges:
        if src != dst and src in graph and dst in graph:
            graph[src].add(dst)
            graph[dst].add(src)
    return graph


def compute_cohesion(attrs: dict, assignment: dict) -> float:
    total = 0.0
    for members in group_by_key(
        (community, member) for member, community in assignment.items()
    ).values():
        if len(vectors := [attrs[member] for member in members if member in attrs]) > 1:
            total += (
                (1 / (2 - l2_normalize(vectors) @ l2_normalize(vectors).T)).sum()
                - len(vectors)
            ) / (len(members) - 1)
    return total / len(assignment)


def assert_comparable_to_sequential(
    graph: dict, attrs: dict, alpha: float, assignment: dict
) -> None:
    weights = {
        vertex: dict.fromkeys(neighbors, 1) for vertex, neighbors in graph.items()
    }
    sequential_assignment = detect_communities_sequentially(weights, attrs, alpha)
    assert assignment.keys() == graph.keys()
    if alpha > 0:
        assert (
            compute_modularity(graph, assignment)
            >= compute_modularity(graph, sequential_assignment) - 0.05
        )
    if alpha < 1:
        assert (
            compute_cohesion(attrs, assignment)
            >= compute_cohesion(attrs, sequential_assignment) - 0.05
        )


def make_social_graph(size: int) -> tuple[dict, list]:
    """Generate clusters and a hub linked to a third of the vertices; a third have no attributes."""
    rng = Random(size)
    active_features = {
        v: {v // 30 % 4, 4 + rng.randrange(3)} for v in range(size) if v % 3
    }
    edges = {(v, v // 30 * 30 + rng.randrange(30)) for v in [*range(size)] * 2}
    edges = {
        tuple(sorted(edge)) for edge in edges | {(1, v) for v in range(2, size, 3)}
    }
    attrs = {
        v: [float(i in indices) for i in range(24)]
        for v, indices in active_features.items()
    }
    return attrs, sorted(edge for edge in edges if edge[0] != edge[1])


def test_detects_communities_with_hub_and_missing_attributes(spark):
    attrs, edges = make_social_graph(450)
    vertices_df = create_local_df(
        spark, [(v, attrs.get(v)) for v in range(450)], VERTICES
    )
    result = detect_communities(
        vertices_df, create_local_df(spark, edges, EDGES), 0.5, 24
    )
    assignment = dict(result.assignment.select("vertex", "community").collect())
    assert_comparable_to_sequential(
        build_graph(range(450), edges), attrs, 0.5, assignment
    )
    assert result.count == len(Counter(assignment.values()))


def test_skewed_keys_and_row_order_do_not_affect_assignment(
    spark, settings, limit_tasks, monkeypatch
):
    monkeypatch.setattr(synchronous, "_TURNS_PER_LEVEL", 2)
    monkeypatch.setattr(synchronous, "_TOLERANCE", 1)
    attrs, edges = make_social_graph(90)

    def run_detection(step: int) -> list:
        vertices_df = create_local_df(
            spark, [(v, attrs.get(v)) for v in range(90)][::step], VERTICES
        )
        edges_df = create_local_df(
            spark, [edge[::step] for edge in edges[::step]], EDGES
        )
        return sorted(
            detect_communities(vertices_df, edges_df, 0.5, 24).assignment.collect()
        )

    expected = run_detection(1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.shuffle.partitions", 3)
    limit_tasks(20)
    assert run_detection(-1) == expected


def test_summary_similarity_is_exact_for_pairs_and_identical_vectors(spark):
    rows = [
        (1, [3.0, 4.0]),
        (1, [1e200, 0.0]),
        (1, None),
        *[(2, [0.0, 2.0])] * 4,
        (3, [1.0, 1.0]),
    ]
    members_df = with_directions(
        create_local_df(spark, rows, "community bigint, attrs array<double>")
    )
    summaries_df = summarise_communities(members_df.withColumn("degree", lit(0)), 2)
    similarities = (
        members_df.join(summaries_df, "community")
        .select(similarity_to_others(lit(1)))
        .collect()
    )
    assert sorted(sum(similarities, ())) == pytest.approx(
        [0, 0, 1 / 1.4, 1 / 1.4, 3, 3, 3, 3]
    )


@pytest.mark.parametrize("size", [0, 2])
def test_graphs_without_edges_or_attributes(spark, size):
    vertices_df = create_local_df(spark, [(v, None) for v in range(size)], VERTICES)
    result = detect_communities(vertices_df, create_local_df(spark, [], EDGES), 0.5, 24)
    assert sorted(result.assignment.collect()) == [(v, v, 1) for v in range(size)]
