"""Connected components by iterative contraction, with a step count independent of the diameter.

Each task computes the components of its local edges and assigns a root to every vertex. If tasks
assign different roots to the same vertex, those roots are connected. These conflicts form a
smaller graph of roots, which is solved the same way. Edges are never grouped by vertex and a
high-degree vertex yields one row per task, which avoids skew. Roots are chosen by hash, so that
even a long path shrinks by a constant fraction at every level.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    size,
    sort_array,
)

from emberkit.operators.graph.edges import EDGE_KEY, VERTEX_KEY
from emberkit.operators.skew import lookup_join
from emberkit.runtime import MaterializedTable, max_task_rows, compute_num_partitions


def label_components(src: np.ndarray, dst: np.ndarray, num_vertices: int) -> np.ndarray:
    """Label each vertex in ``range(num_vertices)`` with the smallest index in its component."""
    root = np.arange(num_vertices)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    return root


def _find_local_roots(edges: pa.Table, level: int) -> pa.Table:
    """Return ``(network, vertex, root)`` for the components formed by this chunk of edges."""
    networks = pc.dictionary_encode(edges["network"].combine_chunks())
    id_codes, ids = pd.factorize(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    )
    network_codes = np.tile(networks.indices.to_numpy().astype(np.int64), 2)
    endpoints, keys = pd.factorize(network_codes * len(ids) + id_codes)
    hash_order = np.argsort(pd.util.hash_array(ids[keys % len(ids)] ^ (level << 40)))
    network = keys[hash_order] // len(ids)
    vertex = ids[keys[hash_order] % len(ids)]
    root = label_components(*np.split(np.argsort(hash_order)[endpoints], 2), len(keys))
    network_names = networks.dictionary.take(network)
    return pa.table({"network": network_names, "vertex": vertex, "root": vertex[root]})


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``(network, vertex, root)``, where ``root`` is an arbitrary component representative.

    ``links`` must have no null endpoints.
    """
    spark = links.sparkSession
    chunk_size = max_task_rows(spark)

    def find_partition_roots(edges: DataFrame, level: int) -> DataFrame:
        def process_partition(batches):
            for chunk in _iter_chunks(batches, chunk_size):
                yield from _find_local_roots(chunk, level).to_batches()

        # Sort the input so that a retried task produces the same chunks and the same roots.
        sorted_edges = edges.select(*EDGE_KEY).sortWithinPartitions(*EDGE_KEY)
        return sorted_edges.mapInArrow(
            process_partition, "network string, vertex bigint, root bigint"
        )

    levels, edges = [], links
    while True:
        root_sets = find_partition_roots(edges, len(levels)).groupBy(*VERTEX_KEY)
        root_sets = MaterializedTable(
            root_sets.agg(sort_array(collect_set("root")).alias("roots")),
            conflicts=F.sum(size("roots") - 1),
        )
        levels.append(
            root_sets.frame.select(*VERTEX_KEY, col("roots")[0].alias("root"))
        )
        if not root_sets.metrics["conflicts"]:
            break
        num_partitions = compute_num_partitions(spark, root_sets.metrics["conflicts"])
        conflicts = root_sets.frame.where(size("roots") > 1)
        conflicts = (
            conflicts.coalesce(1)
            if num_partitions == 1
            else conflicts.repartition(num_partitions, *VERTEX_KEY)
        )
        other_roots = explode(F.slice("roots", 2, size("roots"))).alias("dst")
        edges = conflicts.select("network", col("roots")[0].alias("src"), other_roots)
        if num_partitions == 1:
            levels.append(find_partition_roots(edges, len(levels)))
            break

    roots = levels.pop()
    for level_roots in reversed(levels):
        parent_roots = roots.toDF("network", "root", "higher")
        joined = lookup_join(level_roots, parent_roots, ["network", "root"], "left")
        roots = MaterializedTable(
            joined.select(*VERTEX_KEY, coalesce("higher", "root").alias("root"))
        ).frame
    return roots


def components(links: DataFrame) -> DataFrame:
    """Return ``(network, vertex, component, size)``; ``component`` is the smallest member id."""
    roots = find_component_roots(links)
    summary = roots.groupBy("network", "root").agg(
        F.min("vertex").alias("component"), count("*").alias("size")
    )
    return lookup_join(roots, summary, ["network", "root"]).select(
        *VERTEX_KEY, "component", "size"
    )


def cohesion(links: DataFrame) -> DataFrame:
    """Return ``(network, edges, components, largest)`` for edges that may include self-loops."""
    sizes = (
        find_component_roots(links)
        .groupBy("network", "root")
        .agg(count("*").alias("size"))
    )
    is_edge = (col("src") != col("dst")).alias("is_edge")
    combined = sizes.unionByName(
        links.select("network", is_edge), allowMissingColumns=True
    )
    return combined.groupBy("network").agg(
        count_if("is_edge").alias("edges"),
        count("size").alias("components"),
        F.max("size").alias("largest"),
    )
