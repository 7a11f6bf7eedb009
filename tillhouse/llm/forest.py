"""A forest of random-projection trees (Dasgupta and Freund 2008).

Each tree level has one random direction, and each node splits at the median projection of a sample, so leaf
sizes are roughly balanced. Node n has children 2n and 2n + 1. Leaves are numbered consecutively across trees.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class RandomProjectionForest:
    """Projection `directions[tree, level]` and split thresholds `cuts[tree, node]`. Inputs must be unit vectors."""

    directions: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_trees: int, depth: int, rng: np.random.Generator
    ) -> RandomProjectionForest:
        """Fit trees with 2^`depth` leaves each. `sample` must contain at least that many vectors."""
        num_samples, dimensions = sample.shape
        directions = _sample_orthogonal_directions(
            num_trees * depth, dimensions, rng
        ).reshape(num_trees, depth, dimensions)
        thresholds = np.zeros((num_trees, 1 << depth))
        for tree in range(num_trees):
            indices = np.arange(num_samples)
            for level, projections in enumerate(directions[tree] @ sample.T):
                bounds = np.arange((2 << level) + 1) * num_samples >> (level + 1)
                nodes = np.repeat(np.arange(1 << level), np.diff(bounds[::2]))
                midpoints = bounds[1::2]
                indices = indices[np.lexsort((projections[indices], nodes))]
                sorted_values = projections[indices]
                thresholds[tree, 1 << level : 2 << level] = (
                    sorted_values[midpoints - 1] + sorted_values[midpoints]
                ) / 2
        return cls(directions, thresholds)

    @property
    def dimensions(self) -> int:
        return self.directions.shape[2]

    @property
    def leaves_per_tree(self) -> int:
        return self.cuts.shape[1]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id in every tree."""
        trees = np.arange(len(self.cuts))
        nodes = np.ones((len(points), len(trees)), np.int64)
        for level_directions in self.directions.transpose(1, 2, 0):
            nodes = 2 * nodes + (points @ level_directions > self.cuts[trees, nodes])
        return nodes + (trees - 1) * self.leaves_per_tree

    def nearest_leaves(self, query: np.ndarray, max_leaves: int) -> list[int]:
        """Return up to `max_leaves` leaves, across all trees, that are most likely to contain the query's neighbours.

        A single priority queue holds the unexplored branches of all trees, keyed by how unlikely their best leaf is
        to contain a neighbour. The log-odds against a neighbour crossing a split are approximately the query's
        distance from the threshold, in standard deviations of a projection. The search therefore prefers nearby
        splits, and trees that assign the query to a leaf with high confidence.
        """
        projections = (self.directions @ query).tolist()
        get_threshold = self.cuts.item
        scale = math.sqrt(self.dimensions)

        def descend(tree: int, node: int) -> Iterator[tuple[int, float]]:
            for projection in projections[tree][node.bit_length() - 1 :]:
                margin = projection - get_threshold(tree, node)
                node = 2 * node + (margin > 0)
                yield node, scale * abs(margin)

        def compute_query_leaf_cost(tree: int) -> float:
            return sum(
                math.log1p(math.exp(-log_odds)) for _, log_odds in descend(tree, 1)
            )

        queue = sorted(
            (compute_query_leaf_cost(tree), tree, 1) for tree in range(len(self.cuts))
        )
        leaves = []
        while queue and len(leaves) < max_leaves:
            cost, tree, node = heapq.heappop(queue)
            for node, log_odds in descend(tree, node):
                heapq.heappush(queue, (cost + log_odds, tree, node ^ 1))
            leaves.append(node + (tree - 1) * self.leaves_per_tree)
        return leaves


def _sample_orthogonal_directions(
    count: int, dimensions: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample unit vectors, orthogonal within blocks of `dimensions`, so consecutive splits aren't redundant."""
    directions = rng.standard_normal((count, dimensions))
    for start in range(0, count, dimensions):
        block = slice(start, start + dimensions)
        directions[block] = np.linalg.qr(directions[block].T)[0].T
    return directions
