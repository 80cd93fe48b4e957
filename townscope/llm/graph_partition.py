"""Split the k-NN graph of a bounded sample into balanced partitions with a small edge cut.

The graph is bisected recursively. Each initial cut approximates spectral bisection by smoothing a
vector along the edges, and is then refined with Kernighan-Lin style swaps.
"""

import numpy as np

from townscope.models.distances import squared_distances

_CHUNK_ROWS = 256
_POWER_ITERATIONS = 8
_SMOOTHING_STEPS = 12
_SWAP_ROUNDS = 24


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return, for each point, its own index and those of its `degree` nearest neighbours."""
    width = min(degree + 1, len(points))
    graph = np.empty((len(points), width), np.int64)
    for start in range(0, len(points), _CHUNK_ROWS):
        distances = squared_distances(points[start : start + _CHUNK_ROWS], points)
        np.fill_diagonal(distances[:, start:], -1)
        graph[start : start + _CHUNK_ROWS] = distances.argpartition(width - 1)[
            :, :width
        ]
    return graph


def _initial_bisection(
    points: np.ndarray, edges: np.ndarray, left_size: int
) -> np.ndarray:
    """Label `left_size` nodes -1 and the rest 1, starting from the first principal component."""
    centred = points - points.mean(axis=0)
    scores = centred @ centred[0]
    for _ in range(_POWER_ITERATIONS):
        scores = centred @ (scores @ centred)
        scores /= np.abs(scores).max() or 1.0
    degrees = np.bincount(edges[0], minlength=len(points))
    for _ in range(_SMOOTHING_STEPS):
        scores = (scores + np.bincount(edges[0], scores[edges[1]], len(points))) / (
            degrees + 1
        )
    sides = np.ones(len(points))
    sides[np.argsort(scores, kind="stable")[:left_size]] = -1
    return sides


def _refine_bisection(sides: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Swap pairs of the highest-gain nodes between the sides while that reduces the edge cut."""

    def compute_gains(assignment: np.ndarray) -> np.ndarray:
        return -assignment * np.bincount(
            edges[0], assignment[edges[1]], len(assignment)
        )

    gains = compute_gains(sides)
    max_pairs = len(sides)
    for _ in range(_SWAP_ROUNDS):
        by_gain = np.argsort(-gains, kind="stable")
        left = by_gain[sides[by_gain] < 0]
        right = by_gain[sides[by_gain] > 0]
        num_pairs = min(len(left), len(right), max_pairs)
        num_pairs = np.count_nonzero(
            gains[left[:num_pairs]] + gains[right[:num_pairs]] > 0
        )
        if not num_pairs:
            break
        swapped = sides.copy()
        swapped[left[:num_pairs]], swapped[right[:num_pairs]] = 1, -1
        # Swapping adjacent nodes together can cancel their gains; if so, retry with fewer pairs.
        if (new_gains := compute_gains(swapped)).sum() < gains.sum():
            sides, gains = swapped, new_gains
        else:
            max_pairs = num_pairs // 2
    return sides


def partition_graph(points: np.ndarray, graph: np.ndarray, parts: int) -> np.ndarray:
    """Assign each node to one of `parts` balanced partitions. Requires at least `parts` nodes."""

    def split(nodes: np.ndarray, edges: np.ndarray, num_parts: int) -> np.ndarray:
        labels = np.zeros(len(nodes), np.int64)
        if num_parts == 1:
            return labels
        left_parts = num_parts // 2
        sides = _refine_bisection(
            _initial_bisection(nodes, edges, len(nodes) * left_parts // num_parts),
            edges,
        )
        for mask, label_offset, side_parts in (
            (sides < 0, 0, left_parts),
            (sides > 0, left_parts, num_parts - left_parts),
        ):
            subgraph_edges = (np.cumsum(mask) - 1)[edges[:, mask[edges].all(axis=0)]]
            labels[mask] = label_offset + split(nodes[mask], subgraph_edges, side_parts)
        return labels

    knn_edges = np.stack(
        [np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()]
    )
    knn_edges = knn_edges[:, knn_edges[0] != knn_edges[1]]
    return split(points, np.hstack([knn_edges, knn_edges[::-1]]), parts)
