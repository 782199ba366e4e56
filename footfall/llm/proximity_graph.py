"""Proximity graph over one shard of unit vectors, with robust pruning, greedy search and range search.

Implements the Vamana graph (Subramanya et al., NeurIPS 2019). ``edges`` holds one row of neighbours per node, padded
with self-loops. Searches are batched and run in lockstep, so each step is a few vectorised array operations.
"""

import numpy as np

_QUERIES_PER_BATCH = 256
_ELEMENTS_PER_BATCH = 1 << 18
_MEDOIDS = 4
_LLOYD_STEPS = 4


def unit_vectors(values: np.ndarray, count: int) -> np.ndarray:
    """Reshape a flat array into ``count`` vectors and L2-normalise them in double precision, avoiding overflow."""
    vectors = values.reshape(count, -1).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def cluster_centres(vectors: np.ndarray, count: int) -> np.ndarray:
    """Return the centroids after a few iterations of spherical k-means, initialised from evenly spaced rows."""
    centroids = vectors[np.arange(count) * len(vectors) // count]
    for _ in range(_LLOYD_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, (vectors @ centroids.T).argmax(axis=1), vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _select_start_nodes(vectors: np.ndarray, entry_nodes: np.ndarray) -> np.ndarray:
    """Return each query's start nodes: the medoids of the shard's main clusters plus its own entry node."""
    medoids = (vectors @ cluster_centres(vectors, _MEDOIDS).T).argmax(axis=0)
    return np.column_stack([np.tile(medoids, (len(entry_nodes), 1)), entry_nodes])


def _batch_slices(count: int, batch_size: int = _QUERIES_PER_BATCH) -> list[slice]:
    return [slice(start, start + batch_size) for start in range(0, count, batch_size)]


def _cosines(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    cosines = np.zeros(len(rows), left.dtype)
    for batch in _batch_slices(len(rows), max(1, _ELEMENTS_PER_BATCH // left.shape[1])):
        cosines[batch] = np.einsum("ij,ij->i", left[rows[batch]], right[columns[batch]])
    return cosines


def _greedy_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    starts: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each query's nearest unexpanded node until its top ``beam_width`` nodes are all expanded.

    Returns each query's cosine similarity to every node (``-inf`` if not reached) and a mask of the expanded nodes.
    """
    scores = np.full((len(queries), len(vectors)), -np.inf, np.float32)
    frontier = scores.copy()
    query_indices = np.arange(len(queries))
    active, neighbours = query_indices, starts
    while len(active):
        flat_indices = active[:, None] * len(vectors) + neighbours
        unvisited = scores.ravel()[flat_indices] == -np.inf
        cosines = (vectors[neighbours] @ queries[active, :, None])[..., 0]
        scores.ravel()[flat_indices[unvisited]] = frontier.ravel()[
            flat_indices[unvisited]
        ] = cosines[unvisited]
        best_nodes = frontier.argmax(axis=1)
        best_scores = frontier[query_indices, best_nodes]
        ranks = np.bitwise_count(
            np.packbits(scores > best_scores[:, None], axis=1)
        ).sum(axis=1)
        active = np.flatnonzero((best_scores > -np.inf) & (ranks < beam_width))
        frontier[active, best_nodes[active]] = -np.inf
        neighbours = edges[best_nodes[active]]
    return scores, scores > frontier


def _robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select each node's neighbours, nearest first, from its row of cosine similarities in ``scores``.

    Selecting a neighbour prunes the candidates that are at least ``alpha`` times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    scores[rows, nodes] = -np.inf
    candidates = np.argsort(-scores, axis=1, kind="stable")[:, : 2 * degree]
    cosines = np.take_along_axis(scores, candidates, axis=1)
    points = vectors[candidates]
    occludes = (
        alpha**2 * (1 - points @ points.transpose(0, 2, 1)) <= (1 - cosines)[:, None, :]
    )
    eligible = cosines > -np.inf
    edges = np.repeat(nodes[:, None], degree, axis=1)
    for slot in range(degree):
        nearest = eligible.argmax(axis=1)
        edges[:, slot] = np.where(
            eligible[rows, nearest], candidates[rows, nearest], nodes
        )
        eligible &= ~occludes[rows, nearest]
        eligible[rows, nearest] = False
    return edges


def _symmetric_adjacency(edges: np.ndarray) -> np.ndarray:
    adjacency = np.zeros((len(edges), len(edges)), bool)
    adjacency[np.arange(len(edges))[:, None], edges] = True
    return adjacency | adjacency.T


def build_graph(
    vectors: np.ndarray, degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Refine a random graph in two passes: search for each node, prune the expanded set, add reverse edges and re-prune."""
    vectors, nodes = vectors.astype(np.float32), np.arange(len(vectors))
    edges = np.random.default_rng(0).integers(len(nodes), size=(len(nodes), degree))
    starts = _select_start_nodes(vectors, nodes)
    for pass_alpha in (1.0, alpha):
        refined = np.empty_like(edges)
        for batch in _batch_slices(len(nodes)):
            scores, candidates = _greedy_search(
                vectors, edges, vectors[batch], starts[batch], beam_width
            )
            np.put_along_axis(candidates, edges[batch], True, axis=1)
            refined[batch] = _robust_prune(
                vectors,
                nodes[batch],
                np.where(candidates, scores, -np.inf),
                degree,
                pass_alpha,
            )
        adjacency = _symmetric_adjacency(refined)
        for batch in _batch_slices(len(nodes)):
            rows, columns = np.nonzero(adjacency[batch])
            neighbour_scores = np.full(adjacency[batch].shape, -np.inf, np.float32)
            neighbour_scores[rows, columns] = _cosines(
                vectors[batch], rows, vectors, columns
            )
            edges[batch] = _robust_prune(
                vectors, nodes[batch], neighbour_scores, degree, pass_alpha
            )
    return edges


def range_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    entry_nodes: np.ndarray,
    beam_width: int,
    threshold: float,
) -> np.ndarray:
    """Return a mask of the nodes found to meet the cosine ``threshold`` for each query, verified in double precision.

    A greedy search locates the query's neighbourhood. From there, every node reached within twice the threshold
    angle is expanded with no beam limit, so clusters of any size are found in full.
    """
    vectors_f32 = vectors.astype(np.float32)
    queries_f32 = queries.astype(np.float32)
    starts = _select_start_nodes(vectors_f32, entry_nodes)
    adjacency = _symmetric_adjacency(edges).astype(np.float32)
    expansion_threshold = np.cos(min(2 * np.arccos(threshold), np.pi)) - 1e-5
    matches = np.zeros((len(queries), len(vectors)), bool)
    for batch in _batch_slices(len(queries)):
        scores, _ = _greedy_search(
            vectors_f32, edges, queries_f32[batch], starts[batch], beam_width
        )
        visited = scores > -np.inf
        frontier = scores >= expansion_threshold
        while frontier.any():
            rows, columns = np.nonzero(frontier)
            cosines = _cosines(queries[batch], rows, vectors, columns)
            matches[batch][rows, columns] = cosines >= threshold
            frontier[rows, columns] = cosines >= expansion_threshold
            active = np.flatnonzero(frontier.any(axis=1))
            frontier[active] = (
                frontier[active].astype(np.float32) @ adjacency > 0
            ) & ~visited[active]
            visited |= frontier
    return matches
