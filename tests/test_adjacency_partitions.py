"""The number of adjacency list partitions scales with the edge count."""

from emberkit.operators.graph.edges import build_adjacency_lists
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS


def test_partition_count_scales_with_edge_count(spark, limit_tasks):
    ring_df = create_local_df(
        spark, [("n", v, (v + 1) % 1_000) for v in range(1_000)], SCHEMAS["links"]
    )
    limit_tasks(100)
    rows = (
        build_adjacency_lists(ring_df)
        .selectExpr("*", "spark_partition_id() task")
        .collect()
    )
    assert len({row.task for row in rows}) == 20
    expected = {v: sorted([(v - 1) % 1_000, (v + 1) % 1_000]) for v in range(1_000)}
    assert {row.vertex: row.neighbours for row in rows} == expected
