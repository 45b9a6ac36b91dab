"""Community detection with synchronous updates on a single attributed graph of any size.

In each iteration (``turn``), every vertex uses community summaries to compute the
``composite_gain`` of a few candidates: its current community, those of its graph neighbours, and
those of the two adjacent vertices in a locality-sensitive hashing (LSH) order of the attributes.
The vertex is excluded when scoring its current community, since self-similarity would always
favour a singleton. An iteration takes a few joins and aggregations, is linear in the number of
edges, and never collects a community or an adjacency list in one task.

Simultaneous moves can conflict, so only some of the proposed moves are applied:

* Attribute gain drops sharply with community size. An attribute-based move is applied only if it
  is the best of all moves that leave or enter its source or target community.
* Purely structural gain is barely affected by other moves. Half of these vertices are active in
  each iteration, so that two neighbours do not keep swapping communities.

After a few iterations, each community is contracted to one vertex with its members' mean direction
and local moving restarts. Levels are added for as long as they improve the partition.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    lead,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    zeroifnull,
)

from emberkit.functions.numbers import long_hash, int_divide
from emberkit.operators.communities.gain import composite_gain
from emberkit.operators.communities.summaries import (
    SIGNATURE_BITS,
    cohesion_sum,
    similarity_to_others,
    summarise_communities,
    with_directions,
)
from emberkit.operators.graph.edges import symmetrize_edges, drop_self_loops
from emberkit.operators.ordering import with_row_number
from emberkit.operators.skew import lookup_join
from emberkit.runtime import (
    MaterializedTable,
    materialize,
    limit_broadcast_size,
    run_concurrently,
)

_TURNS_PER_LEVEL = 8
# Stop a level early if at most this fraction of the vertices moved during a full pass.
_CONVERGENCE_THRESHOLD = 0.05
# Modularity or cohesion changes below this are ignored when deciding whether to add a level.
_TOLERANCE = 0.01
# Rows per window partition when looking up adjacent vertices in signature order.
_SIGNATURE_BLOCK_SIZE = 1_024
_VERTEX_COLUMNS = ["vertex", "degree", "direction", "signature"]


@dataclass(frozen=True)
class Communities:
    """A partition into ``count`` communities, with its quality metrics.

    ``cohesion`` is each vertex's mean similarity to the rest of its community, averaged over all
    vertices. It is a lower bound computed from the summaries.
    """

    _members: DataFrame
    count: int
    modularity: float
    cohesion: float

    @property
    def assignment(self) -> DataFrame:
        """Return ``(vertex, community, size)``, labelling communities by their smallest vertex."""
        labelled = lookup_join(
            self._members, _get_community_labels(self._members), "community"
        )
        return labelled.select("vertex", col("name").alias("community"), "size")


def _get_community_labels(members: DataFrame) -> DataFrame:
    """Return ``(community, name, size)``, where ``name`` is the smallest vertex id."""
    by_community = members.groupBy("community")
    return by_community.agg(F.min("vertex").alias("name"), F.count("*").alias("size"))


def _find_similar_communities(state: DataFrame, turn: int) -> DataFrame:
    """Return ``(vertex, option, links)`` candidates from adjacent vertices in signature order.

    Singletons are sorted separately, as they gain most from merging with each other. Signatures
    are bit-rotated in each iteration, and ties are broken by a per-iteration hash.
    """
    shift = turn * SIGNATURE_BITS // _TURNS_PER_LEVEL
    rotated = shiftleft("signature", shift).bitwiseOR(
        shiftrightunsigned("signature", SIGNATURE_BITS - shift)
    )
    singletons = (
        _get_community_labels(state)
        .filter(col("size") == 1)
        .select(col("name").alias("vertex"), "size")
    )
    signatures = state.dropna(subset="direction").join(singletons, "vertex", "left")
    signatures = signatures.select(
        "vertex", "community", "size", rotated.alias("signature")
    )
    ranked = with_row_number(
        signatures, ["size", "signature", long_hash(turn, "vertex"), "vertex"], "rank"
    )
    block_window = Window.partitionBy(
        int_divide("rank", _SIGNATURE_BLOCK_SIZE)
    ).orderBy("rank")
    adjacent = array_compact(
        array(*(lead("community", offset).over(block_window) for offset in (-1, 1)))
    )
    candidates = ranked.select("vertex", adjacent.alias("options"))
    return candidates.select(
        "vertex", explode("options").alias("option"), lit(0).alias("links")
    )


@dataclass(frozen=True)
class _LevelOptimizer:
    """Runs local moving on one level of ``(src, dst, weight)`` arcs with total weight ``volume``.

    ``width`` is the dimension of the direction vectors, or 0 if attributes are ignored.
    """

    number: int
    arcs: DataFrame
    volume: int
    alpha: float
    width: int

    def _has_turn(self, vertex: str, turn: int) -> Column:
        return pmod(long_hash(self.number, turn // 2, vertex), 2) == turn % 2

    def _offers(self, state: MaterializedTable, turn: int) -> DataFrame:
        """Return this iteration's candidate communities as ``(vertex, option, links)``."""
        candidate_dfs = [
            state.frame.select("vertex", "community", lit(0).cast("bigint"))
        ]
        if self.alpha > 0:
            active_arcs = (
                self.arcs
                if self.width
                else self.arcs.filter(self._has_turn("src", turn))
            )
            dst_communities = state.frame.select(
                col("vertex").alias("dst"), "community"
            )
            neighbours = lookup_join(
                drop_self_loops(active_arcs),
                dst_communities,
                "dst",
                at_most=state.metrics["degree"],
            )
            candidate_dfs.append(neighbours.select("src", "community", "weight"))
        if self.width:
            candidate_dfs.append(_find_similar_communities(state.frame, turn))
        candidates = reduce(DataFrame.union, candidate_dfs).toDF(
            "vertex", "option", "links"
        )
        return candidates.groupBy("vertex", "option").agg(F.sum("links").alias("links"))

    def _wishes(self, state: MaterializedTable, turn: int) -> DataFrame:
        """Propose moves: each vertex's best ``option`` and its ``advantage`` over staying."""
        summary_df = summarise_communities(state.frame, self.width).withColumnRenamed(
            "community", "option"
        )
        # A community is a candidate for its members, their two LSH neighbours and graph neighbours.
        max_candidates = F.max(3 * col("size") + col("degree_sum"))
        summaries, candidates = run_concurrently(
            self.arcs.sparkSession,
            partial(MaterializedTable, summary_df, offers=max_candidates),
            partial(self._offers, state, turn),
        )
        enriched = lookup_join(
            candidates, summaries.frame, "option", at_most=summaries.metrics["offers"]
        )
        enriched = lookup_join(
            enriched, state.frame, "vertex", at_most=state.metrics["degree"] + 3
        )

        is_member = (col("option") == col("community")).cast("int")
        degree = col("degree")
        gain = composite_gain(
            self.alpha,
            col("links"),
            degree,
            col("degree_sum") - is_member * degree,
            max(1, self.volume),
            similarity_to_others(is_member) if self.width else lit(0.0),
            greatest(col("size") - is_member, lit(1)),
        )
        scored = enriched.withColumn("gain", gain)
        gain, is_current = col("gain"), is_member == 1
        sort_key = struct(gain, is_member, long_hash(self.number, "option"), "option")
        best_candidates = scored.groupBy("vertex", "community").agg(
            F.max(when(is_current | (gain > 0), sort_key)).alias("best"),
            F.max(when(is_current, gain)).alias("present"),
            F.max(isnotnull("direction")).alias("by_attributes"),
        )
        advantage = (col("best.gain") - col("present")).alias("advantage")
        proposals = best_candidates.select(
            "vertex", "community", "best.option", advantage, "by_attributes"
        )
        return proposals.filter(col("option") != col("community"))

    def _granted(self, proposals: DataFrame, turn: int) -> DataFrame:
        """Return ``(vertex, option)`` for the proposed moves that can be applied together."""
        if not self.width:
            return proposals.filter(self._has_turn("vertex", turn)).select(
                "vertex", "option"
            )
        proposals = materialize(proposals)
        structural_moves = proposals.filter(
            ~col("by_attributes") & self._has_turn("vertex", turn)
        )
        priority = struct("advantage", long_hash(turn, "vertex"), "vertex", "option")
        community_moves = proposals.filter("by_attributes").select(
            explode(array("community", "option")).alias("claimed"),
            priority.alias("claim"),
        )
        best_per_community = community_moves.groupBy("claimed").agg(
            F.max("claim").alias("claim")
        )
        attribute_moves = (
            best_per_community.groupBy("claim.vertex", "claim.option")
            .count()
            .filter("count = 2")
        )
        return structural_moves.select("vertex", "option").union(
            attribute_moves.drop("count")
        )

    def local_moves(self, vertices: DataFrame) -> DataFrame:
        """Run local moving from singleton communities and return ``(vertex, community)``."""
        max_degree = zeroifnull(F.max("degree"))
        singletons = vertices.select(*_VERTEX_COLUMNS, col("vertex").alias("community"))
        if not self.width:
            singletons = singletons.withColumn(
                "direction", lit(None).cast("array<bigint>")
            )
        state = MaterializedTable(singletons, degree=max_degree)
        move_counts = []
        for turn in range(_TURNS_PER_LEVEL):
            moves = self._granted(self._wishes(state, turn), turn)
            updated = state.frame.join(moves, "vertex", "left").select(
                *_VERTEX_COLUMNS,
                coalesce("option", "community").alias("community"),
                isnotnull("option").alias("moved"),
            )
            previous_state = state
            state = MaterializedTable(
                updated, degree=max_degree, moves=count_if("moved")
            )
            previous_state.discard()
            move_counts.append(state.metrics["moves"])
            if (
                turn % 2
                and sum(move_counts[-2:]) <= _CONVERGENCE_THRESHOLD * state.rows
            ):
                break
        return state.frame.select("vertex", "community")


def _relabel_vertices(rows: DataFrame, column: str, moved: DataFrame) -> DataFrame:
    """Replace the vertex ids in ``column`` with their community ids from ``moved``."""
    joined = lookup_join(rows, moved.toDF(column, "merged"), column)
    return joined.withColumn(column, col("merged")).select(rows.columns)


def _materialize_arcs(arcs: DataFrame) -> MaterializedTable:
    self_loop_weight = F.sum(when(col("src") == col("dst"), col("weight")))
    return MaterializedTable(
        arcs, volume=zeroifnull(F.sum("weight")), inner=zeroifnull(self_loop_weight)
    )


def _contract_arcs(arcs: DataFrame, moved: DataFrame) -> MaterializedTable:
    """Aggregate arcs by community; intra-community weight becomes a self-loop."""
    relabelled = _relabel_vertices(_relabel_vertices(arcs, "src", moved), "dst", moved)
    return _materialize_arcs(
        relabelled.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))
    )


def _evaluate_communities(
    members: DataFrame, summaries: MaterializedTable, arcs: MaterializedTable
) -> Communities:
    volume = max(1, arcs.metrics["volume"])
    metrics = summaries.metrics
    return Communities(
        members.select("vertex", "community"),
        summaries.rows,
        arcs.metrics["inner"] / volume - (metrics["squared_degrees"] or 0) / volume**2,
        metrics["cohesion"] or 0.0,
    )


def _find_best_level(
    vertices: DataFrame, edges: DataFrame, alpha: float, width: int
) -> Communities:
    spark = vertices.sparkSession
    arcs = symmetrize_edges(edges.select("src", "dst")).withColumn(
        "weight", lit(1).cast("bigint")
    )
    arcs = _materialize_arcs(arcs)
    degrees = arcs.frame.groupBy(col("src").alias("vertex")).agg(
        F.count("*").alias("degree")
    )
    with_degrees = (
        vertices.select("vertex", "attrs")
        .join(degrees, "vertex", "left")
        .fillna(0, "degree")
    )
    nodes = materialize(with_directions(with_degrees))
    members = nodes.withColumn("community", col("vertex"))
    best = None

    for level in count():
        optimizer = _LevelOptimizer(
            level, arcs.frame, arcs.metrics["volume"], alpha, width if alpha < 1 else 0
        )
        assignment = optimizer.local_moves(nodes)
        members = materialize(_relabel_vertices(members, "community", assignment))
        metric_exprs = {
            "squared_degrees": F.sum(col("degree_sum") ** 2),
            "cohesion": F.sum(cohesion_sum()) / F.sum("size"),
        }
        summaries, arcs = run_concurrently(
            spark,
            partial(
                MaterializedTable, summarise_communities(members, width), **metric_exprs
            ),
            partial(_contract_arcs, arcs.frame, assignment),
        )
        current = _evaluate_communities(members, summaries, arcs)
        if best is not None:
            deltas = [current.modularity - best.modularity] if alpha > 0 else []
            deltas += [current.cohesion - best.cohesion] if alpha < 1 else []
            if min(deltas) < -_TOLERANCE:
                return best
            if max(deltas) < _TOLERANCE:
                return current if sum(deltas) > 0 else best
        contracted = summaries.frame.select("community", "degree_sum", "total")
        best = current
        nodes = with_directions(contracted.toDF("vertex", "degree", "attrs"))


def detect_communities(
    vertices: DataFrame, edges: DataFrame, alpha: float, width: int
) -> Communities:
    """Cluster one graph of ``(vertex, attrs)`` rows and distinct ``(src, dst)`` edges among them.

    ``alpha`` weights graph structure against attributes, which have ``width`` entries or are null.
    The result is independent of row order and cluster configuration. An additional level is kept
    only if it does not degrade modularity (when ``alpha > 0``) or cohesion (when ``alpha < 1``).
    """
    # Each iteration joins several new vertex tables, and every broadcast goes through the driver.
    with limit_broadcast_size(vertices.sparkSession):
        return _find_best_level(vertices, edges, alpha, width)
