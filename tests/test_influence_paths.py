"""Influence propagation gives the same results in a single task and with distributed joins."""

from random import Random

from emberkit.operators.communities import influence
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS


def test_networks_that_fit_in_one_task_skip_per_hop_joins(
    spark, limit_tasks, monkeypatch
):
    rng, sizes = Random(0), {"small": 6, "large": 80}
    member_rows = [
        (name, v, v % 2 or None) for name, size in sizes.items() for v in range(size)
    ]
    edge_rows = {
        (name, *sorted(rng.sample(range(sizes[name]), 2)))
        for name, _, _ in 2 * member_rows
    }
    members_df = create_local_df(
        spark, member_rows, "network string, vertex bigint, community bigint"
    )
    edges_df = create_local_df(spark, sorted(edge_rows), SCHEMAS["links"])
    hop_calls = []
    original_hop = influence._hop
    monkeypatch.setattr(
        influence, "_hop", lambda *args: hop_calls.append(1) or original_hop(*args)
    )

    def run_propagation() -> list:
        return sorted(
            influence.spread_influence(members_df, edges_df, timesteps=6).collect()
        )

    single_task_rows = run_propagation()
    assert (
        not hop_calls and sum(row.source is not None for row in single_task_rows) > 10
    )
    limit_tasks(100)
    assert run_propagation() == single_task_rows and hop_calls
