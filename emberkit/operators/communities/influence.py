"""Influence propagation from one random seed vertex per community.

At each timestep, every active vertex targets its neighbours either inside or outside its community,
and activates each with a fixed probability. All random draws are hash-based, so the first timestep
at which an arc transmits is known as soon as its source is activated. Propagation is therefore an
earliest-arrival search that traverses each arc once rather than once per timestep. Networks that
fit in a task are searched locally and larger ones use joins, with identical results.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    count,
    count_if,
    expr,
    lit,
    min_by,
    posexplode,
    when,
    xxhash64,
)

from emberkit.functions.numbers import uniform
from emberkit.operators.graph.edges import (
    VERTEX_KEY,
    symmetrize_edges,
    induced_subgraph,
)
from emberkit.operators.skew import lookup_join, find_oversize_groups
from emberkit.runtime import (
    MaterializedTable,
    is_broadcastable,
    materialize,
    compute_num_partitions,
)

TIMESTEPS = 16
INTRA_COMMUNITY_PROB = 0.7
TRANSMISSION_PROB = 0.75

_HOPS_PER_CHECK = 5


def _transmission_bitmask(
    seed: int, timesteps: int, intra_community_prob: float, transmission_prob: float
) -> Column:
    """Build a bitmask of the timesteps at which an arc would transmit if its source were active."""

    def bernoulli_sql(keys: str, prob: float) -> str:
        return f"((xxhash64({seed}L, network, {keys}) >>> 32) < {round(prob * 2**32)}L)"

    bits = (
        f"if({bernoulli_sql(f'src, {t}', intra_community_prob)} = (src_community <=> dst_community)"
        f" AND {bernoulli_sql(f'src, dst, {t}', transmission_prob)}, {1 << t}L, 0L)"
        for t in range(2, timesteps + 1)
    )
    return expr(" | ".join(["0L", *bits]))


def _hop(reached: DataFrame, arcs: DataFrame) -> DataFrame:
    """Expand the frontier (``fresh`` vertices) by one hop; self-loops carry state forward."""
    is_self_loop = col("dst") == col("vertex")
    future_successes = expr("successes >> (timestep + 1)")
    delay = bit_count(future_successes.bitwiseXOR(future_successes - 1))
    arrival = when(is_self_loop, col("timestep")).otherwise(col("timestep") + delay)
    source = when(is_self_loop, col("source")).otherwise(col("vertex"))
    is_unchanged = F.min(arrival).eqNullSafe(F.min(when(is_self_loop, col("timestep"))))
    joined = (
        reached.join(arcs, VERTEX_KEY)
        if is_broadcastable(arcs)
        else lookup_join(arcs, reached, VERTEX_KEY)
    )
    candidates = joined.filter(is_self_loop | (col("fresh") & (future_successes != 0)))
    earliest = candidates.groupBy("network", "dst").agg(
        F.min(arrival), min_by(source, arrival + uniform(0, source) / 2), ~is_unchanged
    )
    return earliest.toDF(*VERTEX_KEY, "timestep", "source", "fresh")


def _spread_by_joins(arcs: DataFrame, seeds: DataFrame, timesteps: int) -> DataFrame:
    reached = seeds.withColumns(
        {"timestep": lit(1), "source": lit(None).cast("bigint"), "fresh": lit(True)}
    )
    for _ in range(1, timesteps, _HOPS_PER_CHECK):
        for _ in range(_HOPS_PER_CHECK):
            reached = _hop(reached, arcs)
        state = MaterializedTable(reached, fresh=count_if("fresh"))
        reached = state.frame
        if not state.metrics["fresh"]:
            break
    return reached.drop("fresh")


def _spread_in_tasks(
    arcs: DataFrame, seeds: DataFrame, timesteps: int, num_partitions: int
) -> DataFrame:
    def propagate(network_arcs, network_seeds):
        ids, endpoints = np.unique(
            np.concatenate([network_arcs["vertex"], network_arcs["dst"]]),
            return_inverse=True,
        )
        order = np.argsort(network_arcs["luck"].to_numpy())
        (src, dst), successes = (
            endpoints.reshape(2, -1)[:, order],
            network_arcs["successes"].to_numpy()[order],
        )
        timestep = np.zeros(len(ids), np.int32)
        source = np.zeros(len(ids), np.int64)
        timestep[np.isin(ids, network_seeds["vertex"].to_numpy())] = 1
        for t in range(2, timesteps + 1):
            transmits = (
                (successes >> t & 1 > 0) & (timestep[src] > 0) & (timestep[dst] == 0)
            )
            activated, first_idx = np.unique(dst[transmits], return_index=True)
            timestep[activated], source[activated] = t, ids[src[transmits][first_idx]]
        network = network_arcs["network"].take(np.zeros(len(ids), np.int32))
        columns = [
            network,
            ids.astype(np.int64),
            timestep,
            pa.array(source, mask=timestep == 1),
        ]
        return pa.table(columns, [*VERTEX_KEY, "timestep", "source"]).filter(
            timestep > 0
        )

    partitioned_arcs, partitioned_seeds = (
        df.dropna(subset=VERTEX_KEY)
        .toDF(*df.columns)
        .repartition(num_partitions, "network")
        for df in (arcs, seeds)
    )
    by_network = partitioned_arcs.withColumn("luck", uniform(0, "vertex")).groupBy(
        "network"
    )
    schema = "network string, vertex bigint, timestep int, source bigint"
    return by_network.cogroup(partitioned_seeds.groupBy("network")).applyInArrow(
        propagate, schema
    )


def spread_influence(
    assignment: DataFrame,
    edges: DataFrame,
    seed: int = 0,
    timesteps: int = TIMESTEPS,
    intra_community_prob: float = INTRA_COMMUNITY_PROB,
    transmission_prob: float = TRANSMISSION_PROB,
) -> DataFrame:
    """Simulate influence propagation, returning ``(network, vertex, timestep, source)``.

    There is one output row per ``(network, vertex, community)`` row in ``assignment``. Seeds have
    timestep 1 and a null source; both are null for a vertex that is never influenced. A null
    community is treated like any other community.
    """
    if not 1 <= timesteps <= 62:
        raise ValueError("timesteps must lie between 1 and 62")
    assignment = assignment.select(*VERTEX_KEY, "community")
    successes = _transmission_bitmask(
        seed, timesteps, intra_community_prob, transmission_prob
    ).alias("successes")
    arcs = induced_subgraph(symmetrize_edges(edges), assignment)
    arcs = arcs.select("network", col("src").alias("vertex"), "dst", successes)
    arcs = MaterializedTable(
        arcs.union(assignment.select(*VERTEX_KEY, "vertex", lit(0)))
    )

    seed_vertex = min_by("vertex", xxhash64(lit(seed), *VERTEX_KEY)).alias("vertex")
    seeds = (
        assignment.groupBy("network", "community").agg(seed_vertex).select(*VERTEX_KEY)
    )
    oversize_networks = find_oversize_groups(arcs.frame, ["network"])
    num_partitions = compute_num_partitions(edges.sparkSession, arcs.rows)
    if oversize_networks is None:
        reached = materialize(
            _spread_in_tasks(arcs.frame, seeds, timesteps, num_partitions)
        )
    else:
        small_inputs, (large_arcs, large_seeds) = (
            [df.join(oversize_networks, "network", how) for df in (arcs.frame, seeds)]
            for how in ("anti", "semi")
        )
        large_reached = _spread_by_joins(
            materialize(large_arcs), large_seeds, timesteps
        )
        reached = materialize(
            _spread_in_tasks(*small_inputs, timesteps, num_partitions)
        ).unionByName(large_reached)
    return assignment.join(reached, VERTEX_KEY, "left").select(
        *VERTEX_KEY, "timestep", "source"
    )


def influence_curves(spread: DataFrame, timesteps: int = TIMESTEPS) -> DataFrame:
    """Compute cumulative coverage per timestep from the output of :func:`spread_influence`.

    Returns ``(network, timestep, members, influenced, coverage)``.
    """
    cumulative_counts = array(
        *[count_if(col("timestep") <= t) for t in range(1, timesteps + 1)]
    )
    totals = spread.groupBy("network").agg(
        count("*").alias("members"), cumulative_counts.alias("so_far")
    )
    return totals.select("*", posexplode("so_far").alias("index", "influenced")).select(
        "network",
        (col("index") + 1).alias("timestep"),
        "members",
        "influenced",
        (col("influenced") / col("members")).alias("coverage"),
    )
