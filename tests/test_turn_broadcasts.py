"""Synchronous local-move iterations do not broadcast large vertex tables through the driver."""

from emberkit.operators.communities import synchronous
from emberkit.runtime import is_broadcastable, materialize


def test_local_moves_avoid_large_broadcasts(spark, monkeypatch):
    large_df = materialize(spark.range(200_000))
    broadcastable_flags = []

    def stub_local_moves(self, vertices):
        broadcastable_flags.append(is_broadcastable(large_df))
        return vertices.selectExpr("vertex", "vertex AS community")

    monkeypatch.setattr(synchronous._LevelOptimizer, "local_moves", stub_local_moves)
    vertices_df = spark.range(4).selectExpr("id AS vertex", "array(1D, id) AS attrs")
    edges_df = spark.range(3).selectExpr("id AS src", "id + 1 AS dst")
    assert synchronous.detect_communities(vertices_df, edges_df, 1, 2).count == 4
    assert (
        broadcastable_flags
        and not any(broadcastable_flags)
        and is_broadcastable(large_df)
    )
