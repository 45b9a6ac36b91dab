from random import Random

import numpy as np
import pytest
from emberkit.operators.communities.influence import influence_curves, spread_influence
from emberkit.plans.vector_sql import is_usable
from emberkit.runtime import create_local_df
from emberkit.sources.tables import SCHEMAS
from tests.graphs import read_graphs
from tests.support import group_by_key, text_of


@pytest.fixture(scope="module")
def friends(tables) -> dict[str, dict[int, set]]:
    graphs = read_graphs(tables)
    members = {
        n: set(ids)
        for n, ids in group_by_key(
            tables.sql("SELECT network, member_id FROM members")
        ).items()
    }
    return {
        n: {m: graphs[n].get(m, set()) & ids for m in ids} for n, ids in members.items()
    }


@pytest.fixture(scope="module")
def attrs(tables) -> dict[int, list]:
    return dict(
        tables.sql(
            f"SELECT member_id, attrs FROM members WHERE {is_usable('attrs', 24)}"
        )
    )


@pytest.fixture(scope="module")
def dorms(tables) -> dict[int, str | None]:
    return dict(tables.sql("SELECT member_id, dorm FROM members"))


def test_influence_spread_matches_monte_carlo_simulation(spark):
    # Replicate a path graph many times, with each half forming one community.
    copies, size, rng = 600, 24, Random(0)
    assignments = [
        (str(n), v, 2 * v // size) for n in range(copies) for v in range(size)
    ]
    edges = [(str(n), v, v + 1) for n in range(copies) for v in range(size - 1)]
    spread_df = spread_influence(
        create_local_df(
            spark, assignments, "network string, vertex bigint, community int"
        ),
        create_local_df(spark, edges, SCHEMAS["links"]),
    )
    actual = group_by_key(
        influence_curves(spread_df).select("timestep", "influenced").collect()
    )

    runs = [
        {rng.randrange(size // 2), rng.randrange(size // 2, size)}
        for _ in range(copies)
    ]
    for timestep in range(1, 17):
        simulated_counts = [len(run) for run in runs]
        tolerance = 4 * np.std(simulated_counts) * np.sqrt(2 / copies)
        assert np.mean(actual[timestep]) == pytest.approx(
            np.mean(simulated_counts), abs=tolerance
        )
        for run in runs:
            for v in list(run):
                same_community = rng.random() < 0.7
                targets = [
                    u
                    for u in (v - 1, v + 1)
                    if (2 * u // size == 2 * v // size) == same_community
                ]
                run.update(u for u in targets if 0 <= u < size and rng.random() < 0.75)
