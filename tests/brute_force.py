"""Brute-force reference implementations of the algorithms that cannot be expressed in SQL."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from itertools import product

import numpy as np

Weights = Mapping[tuple[int, int], int]


def _nodes(edges: Iterable[tuple[int, int]]) -> list[int]:
    return sorted({node for edge in edges for node in edge})


def _matrix(weights: Weights) -> np.ndarray:
    nodes = _nodes(weights)
    return np.array(
        [[weights.get((source, target), 0) for target in nodes] for source in nodes]
    )


def page_rank(weights: Weights, damping: float) -> list[tuple]:
    """Return (node, outgoing weight, PageRank score) tuples by solving the linear system directly."""
    adjacency = _matrix(weights)
    num_nodes = len(adjacency)
    out_weights = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_weights > 0, adjacency / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.linalg.solve(
        np.eye(num_nodes) - damping * transitions.T,
        np.full(num_nodes, (1 - damping) / num_nodes),
    )
    return list(zip(_nodes(weights), out_weights.ravel().tolist(), scores.tolist()))


def components(edges: Iterable[tuple[int, int]]) -> list[tuple]:
    """Return (node, smallest node in its connected component, component size) tuples."""
    component_by_node = {node: {node} for node in _nodes(edges)}
    for source, target in edges:
        merged = component_by_node[source] | component_by_node[target]
        component_by_node.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
    ]


def shortest_paths(weights: Weights) -> list[tuple]:
    """Return (source, target, distance, hops) tuples using the Floyd-Warshall algorithm."""
    nodes = _nodes(weights)
    adjacency = _matrix(weights)
    dist, hops = np.where(adjacency > 0, adjacency, np.inf), np.ones_like(adjacency)
    for via in range(len(nodes)):
        candidate_dist = dist[:, [via]] + dist[[via]]
        candidate_hops = hops[:, [via]] + hops[[via]]
        is_better = (candidate_dist < dist) | (
            (candidate_dist == dist) & (candidate_hops < hops)
        )
        dist, hops = np.where(is_better, candidate_dist, dist), np.where(
            is_better, candidate_hops, hops
        )
    reachable_pairs = np.argwhere(np.isfinite(dist))
    return [
        (nodes[i], nodes[j], int(dist[i, j]), int(hops[i, j]))
        for i, j in reachable_pairs
        if i != j
    ]


def huber_gradient(
    x: np.ndarray, y: np.ndarray, coefficients: Sequence[float], delta: float
) -> list[float]:
    """Return the negative gradient of the mean Huber loss. The loss is convex, so this is zero exactly at a minimum."""
    clipped_residuals = np.clip(
        y - coefficients[0] - coefficients[1] * x, -delta, delta
    )
    return [clipped_residuals.mean(), (clipped_residuals * x).mean()]


def distances_to_means(vectors: np.ndarray, labels: Sequence[int]) -> np.ndarray:
    """Return the squared distance from each vector to each cluster centroid."""
    centroids = [
        vectors[np.equal(labels, label)].mean(axis=0) for label in sorted(set(labels))
    ]
    return np.square(vectors[:, None] - centroids).sum(axis=2)


def min_k_means_cost(vectors: np.ndarray, num_clusters: int) -> float:
    assignments = product(range(num_clusters), repeat=len(vectors))
    return min(
        distances_to_means(vectors, labels).min(axis=1).sum() for labels in assignments
    )
