"""A k-d tree with bounding boxes. The neighbour join uses it to partition rows and prune distant candidates."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np


@dataclass
class KDNode:
    """A k-d tree node: either a leaf with an ID, or two children split at a threshold on one axis."""

    leaf: int = -1
    axis: int = 0
    border: float = 0.0
    halves: tuple[KDNode, ...] = ()
    low: np.ndarray | float = np.inf
    high: np.ndarray | float = -np.inf

    @classmethod
    def around(cls, points: np.ndarray, leaf_size: int, node_id: int = 1) -> KDNode:
        """Build a tree by splitting until each leaf has at most ``leaf_size`` points, or only identical ones."""
        if len(points) <= leaf_size:
            return cls(leaf=node_id)
        sorted_coords = np.sort(points, axis=0)
        left_counts = np.arange(1, len(points))[:, None]
        # Prefer a high-variance axis and a balanced split; never split between equal values.
        split_scores = (
            (sorted_coords[1:] > sorted_coords[:-1])
            * np.minimum(left_counts, len(points) - left_counts)
            * points.std(axis=0)
        )
        split_index, axis = np.unravel_index(split_scores.argmax(), split_scores.shape)
        if split_scores[split_index, axis] == 0 or node_id >= 2**62:
            return cls(leaf=node_id)
        left_max, right_min = sorted_coords[split_index : split_index + 2, axis]
        threshold = min((left_max + right_min) / 2, np.nextafter(right_min, -np.inf))
        is_left = points[:, axis] <= threshold
        children = cls.around(points[is_left], leaf_size, 2 * node_id), cls.around(
            points[~is_left], leaf_size, 2 * node_id + 1
        )
        return cls(axis=axis, border=threshold, halves=children)

    def homes(
        self, points: np.ndarray, indices: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Assign points to leaves, yielding each leaf ID with the indices of its points."""
        indices = np.arange(len(points)) if indices is None else indices
        if len(indices) and self.halves:
            is_left = points[indices, self.axis] <= self.border
            yield from self.halves[0].homes(points, indices[is_left])
            yield from self.halves[1].homes(points, indices[~is_left])
        elif len(indices):
            yield self.leaf, indices

    def shrink_to(
        self, leaf_bounds: Mapping[int, tuple[np.ndarray, np.ndarray]]
    ) -> None:
        """Compute each node's bounding box from the (min, max) bounds of the points in its leaves."""
        for child in self.halves:
            child.shrink_to(leaf_bounds)
            self.low = np.minimum(self.low, child.low)
            self.high = np.maximum(self.high, child.high)
        if self.leaf in leaf_bounds:
            self.low, self.high = leaf_bounds[self.leaf]

    def within(
        self,
        points: np.ndarray,
        radius_fn: Callable[[np.ndarray], np.ndarray],
        indices: np.ndarray | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each leaf ID with the indices of the points within ``radius_fn(indices)`` of its bounding box."""
        indices = np.arange(len(points)) if indices is None else indices
        axis_distances = np.maximum(
            np.maximum(self.low - points[indices], points[indices] - self.high), 0
        )
        distance = np.sqrt(np.einsum("ij,ij->i", axis_distances, axis_distances))
        indices = indices[(distance <= radius_fn(indices)) & (distance < np.inf)]
        if len(indices) and self.halves:
            for child in self.halves:
                yield from child.within(points, radius_fn, indices)
        elif len(indices):
            yield self.leaf, indices
