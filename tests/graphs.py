"""Naive reference graph algorithms over adjacency sets: ``{vertex: set of neighbours}``."""

from collections import Counter, defaultdict

import numpy as np

from tests.support import Tables, l2_normalize


def read_graphs(tables: Tables, directed: bool = False) -> dict[str, dict[int, set]]:
    """Read each network's graph. Directed graphs map each vertex to its *incoming* neighbours."""
    graphs = defaultdict(dict)
    for network, src, dst in tables.sql(
        "SELECT * FROM links WHERE src + 0 * dst IS NOT NULL"
    ):
        graphs[network].setdefault(dst, set()).update({src} - {dst})
        graphs[network].setdefault(src, set()).update(() if directed else {dst} - {src})
    return graphs


def bfs_distances(graph: dict, source: int) -> dict[int, int]:
    distances, queue = {source: 0}, [source]
    for vertex in queue:
        for neighbour in graph[vertex]:
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


def find_connected_components(graph: dict) -> list[set]:
    components, unvisited = [], set(graph)
    while unvisited:
        components.append(set(bfs_distances(graph, unvisited.pop())))
        unvisited -= components[-1]
    return components


def without(graph: dict, removed: set) -> dict:
    return {
        v: neighbours - removed for v, neighbours in graph.items() if v not in removed
    }


def is_cut_vertex(graph: dict, vertex: int) -> bool:
    """Return whether removing ``vertex`` disconnects any of its neighbours from each other."""
    queue = sorted(graph[vertex], key=lambda neighbour: len(graph[neighbour]))[:1]
    visited = {vertex, *queue}
    unreached = graph[vertex] - set(queue)
    for current in queue:
        if not unreached:
            break
        discovered = graph[current] - visited
        visited |= discovered
        unreached -= discovered
        queue += discovered
    return bool(unreached)


def compute_modularity(graph: dict, community: dict) -> float:
    internal_arcs, volume = 0, Counter()
    for vertex, neighbours in graph.items():
        volume[community[vertex]] += len(neighbours)
        internal_arcs += sum(
            community[neighbour] == community[vertex] for neighbour in neighbours
        )
    return internal_arcs / volume.total() - sum(
        (v / volume.total()) ** 2 for v in volume.values()
    )


def detect_communities_sequentially(
    weights: dict, attrs: dict, alpha: float, max_passes: int = 16
) -> dict[int, int]:
    """Run Louvain-style local moves on ``{vertex: {neighbour: weight}}``, recomputing every sum."""
    ids = sorted(weights)
    vertex_index = {vertex: i for i, vertex in enumerate(ids)}
    n = len(ids)
    degree = np.array([len(weights[vertex]) for vertex in ids])
    valid = np.array([np.any(attrs.get(vertex)) for vertex in ids], bool)
    normed = np.array(
        [l2_normalize(attrs[v]) if ok else np.zeros(24) for v, ok in zip(ids, valid)]
    )
    community = np.arange(n)
    num_arcs = max(1, degree.sum())
    for _ in range(max_passes):
        prev_community = community.copy()
        for i, vertex in enumerate(ids):
            community_weights = np.zeros(n)
            for neighbour, weight in weights[vertex].items():
                community_weights[community[vertex_index[neighbour]]] += weight
            sizes = np.bincount(community, minlength=n)
            expected = np.bincount(community, degree, n) * degree[i] / num_arcs
            gains = alpha * (community_weights - expected) / num_arcs
            if valid[i]:
                similarity = np.bincount(community, valid / (2 - normed @ normed[i]), n)
                gains += (1 - alpha) * similarity / sizes.clip(1) ** 2
            gains[sizes == 0] = -np.inf
            if gains.max() > 1e-12:
                community[i] = np.argmax(gains >= gains.max() - 1e-12)
        if (prev_community == community).all():
            break
    labels = {}
    return {
        vertex: labels.setdefault(comm_id, vertex)
        for vertex, comm_id in zip(ids, community)
    }
