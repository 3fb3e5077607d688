"""A directed proximity graph with robust pruning for one shard, following Subramanya et al., "DiskANN" (2019).

Points are inserted in batches. A greedy search over the current graph finds candidate neighbours for each point;
pruning drops a candidate if an already selected neighbour is much closer to it. Reverse edges are then added, and
nodes that exceed the maximum degree are pruned again. Searches are vectorized across the batch.

A graph is a matrix with one adjacency list per row, padded with NO_NODE. It is built on unit vectors, for which a
larger inner product means a smaller distance, but can be searched with vectors of any norm.
"""

from dataclasses import dataclass

import numpy as np

from stationflow.llm.arrays import concat_ranges, run_offsets

NO_NODE = -1
BATCH_ROWS = 256

# Searches use the first ENTRY_NODES nodes as entry points to avoid getting stuck in a dense cluster.
ENTRY_NODES = 64
NODES_PER_STEP = 4

# Vectors are gathered in chunks of about this many bytes so that they stay in the CPU cache.
GATHERED_BYTES = 1 << 17


@dataclass(frozen=True)
class PruningConfig:
    """Parameters for robust pruning.

    A node keeps up to `degree` neighbours out of `proposals` candidates; reverse edges can raise that to twice
    `degree`. A candidate is dropped if a selected neighbour is `relaxation` times closer to it than the node is.
    Values above 1 keep more long-range edges.
    """

    degree: int = 24
    proposals: int = 64
    relaxation: float = 1.2


def build(points: np.ndarray, pruning: PruningConfig) -> np.ndarray:
    """Build the graph by inserting points in order. Each node also links to the next to guarantee reachability."""
    graph = np.full((len(points), 2 * pruning.degree), NO_NODE, np.int32)
    n_inserted = 1
    while n_inserted < len(points):
        nodes = np.arange(
            n_inserted,
            min(n_inserted + min(n_inserted // 4 + 1, BATCH_ROWS), len(points)),
        )
        candidates = beam_search(
            points[:n_inserted], graph, points[nodes], pruning.proposals
        )
        graph[nodes, : pruning.degree] = _prune(points, nodes, candidates, pruning)
        _add_reversed_edges(points, graph, nodes, pruning)
        n_inserted += len(nodes)
    return np.column_stack([graph, np.roll(np.arange(len(points), dtype=np.int32), -1)])


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, width: int
) -> np.ndarray:
    """Return the approximate top `width` nodes by inner product for each query, expanding the best nodes first."""
    n_entries = min(max(ENTRY_NODES, width), len(points))
    width = min(width, n_entries)
    query_ids = np.arange(len(queries))
    # `visited` is a flat mask with `stride` slots per query. Each query's first slot is reserved for NO_NODE.
    stride = len(points) + 1
    visited = np.tile(np.arange(stride) <= n_entries, len(queries))
    nodes = np.tile(np.arange(n_entries, dtype=np.int32), (len(queries), 1))
    scores = queries @ points[:n_entries].T
    is_open = np.ones(nodes.shape, bool)
    results = np.empty((len(queries), width), np.int32)

    while len(query_ids):
        top_indices = (
            np.argpartition(scores, -width, axis=1)[:, -width:]
            + np.arange(len(query_ids))[:, None] * scores.shape[1]
        )
        nodes = nodes.take(top_indices)
        scores = scores.take(top_indices)
        is_open = is_open.take(top_indices)
        is_active = is_open.any(axis=1)
        results[query_ids[~is_active]] = nodes[~is_active]
        query_ids = query_ids[is_active]
        nodes = nodes[is_active]
        scores = scores[is_active]
        is_open = is_open[is_active]

        neighbours = []
        is_new = []
        rows = np.arange(len(query_ids))
        open_scores = np.where(is_open, scores, -np.inf)
        for _ in range(NODES_PER_STEP):
            best_cols = open_scores.argmax(axis=1)
            neighbours.append(graph.take(nodes[rows, best_cols], axis=0))
            flat_indices = neighbours[-1] + (query_ids * stride + 1)[:, None]
            is_new.append(~visited.take(flat_indices))
            (
                is_open[rows, best_cols],
                open_scores[rows, best_cols],
                visited[flat_indices],
            ) = (False, -np.inf, True)
        neighbours = np.hstack(neighbours)
        is_new = np.hstack(is_new)
        new_indices = np.flatnonzero(is_new)
        new_scores = np.full(neighbours.shape, -np.inf, np.float32)
        new_scores.ravel()[new_indices] = _inner_products(
            points,
            neighbours.take(new_indices),
            queries,
            query_ids[new_indices // neighbours.shape[1]],
        )
        nodes, scores, is_open = map(
            np.hstack, [(nodes, neighbours), (scores, new_scores), (is_open, is_new)]
        )
    return results


def _inner_products(
    points: np.ndarray, nodes: np.ndarray, queries: np.ndarray, query_ids: np.ndarray
) -> np.ndarray:
    """Compute the inner product of `points[nodes[i]]` and `queries[query_ids[i]]` for each i."""
    products = np.empty(len(nodes), np.float32)
    chunk_size = GATHERED_BYTES // points[0].nbytes + 1
    for start in range(0, len(nodes), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.vecdot(
            points.take(nodes[chunk], axis=0), queries.take(query_ids[chunk], axis=0)
        )
    return products


def _prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    pruning: PruningConfig,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its row of candidates, nearest first."""
    candidates = np.pad(
        candidates,
        ((0, 0), (0, max(pruning.degree - candidates.shape[1], 0))),
        constant_values=NO_NODE,
    )
    # For unit vectors, one minus the inner product is half the squared Euclidean distance.
    distances = np.where(
        candidates == NO_NODE,
        np.inf,
        1 - (points[candidates] @ points[nodes, :, None])[..., 0],
    )
    nearest = np.argsort(distances, axis=1)[:, : max(pruning.proposals, pruning.degree)]
    candidates = np.take_along_axis(candidates, nearest, 1)
    distances = np.take_along_axis(distances, nearest, 1)

    vectors = points[candidates]
    occludes = (
        vectors @ vectors.transpose(0, 2, 1)
        >= 1 - distances[:, None, :] / pruning.relaxation**2
    )
    keep_mask = candidates != NO_NODE
    for i in range(candidates.shape[1] - 1):
        keep_mask[:, i + 1 :] &= ~(keep_mask[:, i, None] & occludes[:, i, i + 1 :])
    selected_indices = np.argsort(~keep_mask, axis=1, kind="stable")[
        :, : pruning.degree
    ]
    return np.take_along_axis(
        np.where(keep_mask, candidates, NO_NODE), selected_indices, 1
    )


def _add_reversed_edges(
    points: np.ndarray, graph: np.ndarray, nodes: np.ndarray, pruning: PruningConfig
) -> None:
    """Add reverse edges to the new `nodes` in place, and prune any neighbour that exceeds the maximum degree."""
    sources, slots = np.nonzero(graph[nodes] != NO_NODE)
    sources = nodes[sources]
    order = np.argsort(graph[sources, slots], kind="stable")
    sources, targets = sources[order], graph[sources, slots][order]
    offsets = run_offsets(targets)
    targets = targets[offsets[:-1]]
    n_new = np.diff(offsets)

    max_degree = graph.shape[1]
    n_existing = (graph[targets] != NO_NODE).sum(axis=1)
    candidates = np.pad(
        graph[targets], ((0, 0), (0, n_new.max())), constant_values=NO_NODE
    )
    candidates[
        np.repeat(np.arange(len(targets)), n_new), concat_ranges(n_existing, n_new)
    ] = sources
    graph[targets] = candidates[:, :max_degree]
    overflow_rows = np.flatnonzero(n_existing + n_new > max_degree)
    for start in range(0, len(overflow_rows), BATCH_ROWS):
        rows = overflow_rows[start : start + BATCH_ROWS]
        graph[targets[rows]] = NO_NODE
        graph[targets[rows], : pruning.degree] = _prune(
            points, targets[rows], candidates[rows], pruning
        )
