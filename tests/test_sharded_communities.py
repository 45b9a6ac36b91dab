"""Networks too large for one task get the same communities without an edge join per iteration."""

from random import Random

from emberkit.operators.communities import louvain
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS


def test_large_networks_are_clustered_in_shards(spark, limit_tasks, monkeypatch):
    rng, links = Random(0), set()
    vertex_ids = [rng.getrandbits(64) - 2**63 for _ in range(150)]
    for network, count in {"a:b": 400, "": 260, "small": 20}.items():
        links |= {(network, *sorted(rng.sample(vertex_ids, 2))) for _ in range(count)}
    edges_df = create_local_df(spark, sorted(links), SCHEMAS["links"])
    expected = sorted(louvain.louvain(edges_df).collect())
    limit_tasks(400)
    monkeypatch.setattr(louvain, "_level_by_joins", None)
    assert sorted(louvain.louvain(edges_df).collect()) == expected


def test_sharding_is_skipped_when_hub_edges_exceed_task_limit(
    spark, limit_tasks, monkeypatch
):
    links = [("n", 0, i) for i in range(1, 50)] + [
        ("n", i, i + 1) for i in range(49, 53)
    ]
    edges_df = create_local_df(spark, links, SCHEMAS["links"])
    expected = sorted(louvain.louvain(edges_df).collect())
    limit_tasks(12)
    monkeypatch.setattr(louvain, "level_in_shards", None)
    assert sorted(louvain.louvain(edges_df).collect()) == expected
