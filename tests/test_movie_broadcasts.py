"""Tables with one row per movie graph node are not broadcast through the driver."""

import pytest
from pyspark.sql.functions import col
from emberkit.runtime import (
    MaterializedTable,
    is_broadcastable,
    materialize,
    limit_broadcast_size,
)
from emberkit.sources.outputs import Output


@pytest.fixture(scope="module")
def many_nodes(spark):
    return materialize(spark.range(1_000_000))


@pytest.fixture
def catalog_and_ratings(spark):
    base_df = spark.range(6).select(col("id").alias("line_no"))
    catalog_df = base_df.selectExpr(
        "*", "'movies' AS feed", "line_no AS subject_id", "'title' AS body"
    )
    rating_exprs = (
        "line_no % 2 AS user_id",
        "line_no AS movie_id",
        "4D AS rating",
        "'train' AS split",
    )
    return catalog_df, base_df.selectExpr("*", *rating_exprs)


@pytest.fixture
def risks(many_nodes, monkeypatch) -> list:
    """Record, for each table write, whether its query could broadcast a million-node table."""
    broadcastable_flags = []

    def with_broadcast_check(write):
        return lambda *args: broadcastable_flags.append(
            is_broadcastable(many_nodes)
        ) or write(*args)

    monkeypatch.setattr(
        MaterializedTable, "_write", with_broadcast_check(MaterializedTable._write)
    )
    monkeypatch.setattr(Output, "table", with_broadcast_check(Output.table))
    return broadcastable_flags


def test_broadcast_threshold_is_only_lowered_and_is_restored_on_exit(
    spark, settings, many_nodes
):
    with limit_broadcast_size(spark):
        assert is_broadcastable(spark.range(10)) and not is_broadcastable(many_nodes)
    assert is_broadcastable(many_nodes)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    with limit_broadcast_size(spark):
        assert not is_broadcastable(spark.range(10))
