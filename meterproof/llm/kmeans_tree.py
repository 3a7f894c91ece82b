"""A hierarchical k-means tree over unit vectors, with best-bin-first traversal.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
import math
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LLOYD_ITERATIONS = 12


def _split(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Run spherical k-means with k-means++ initialisation. Return the centres and each point's cluster index."""
    centres = points[rng.integers(len(points), size=1)]
    while len(centres) < n_clusters:
        distances = 1 - (points @ centres.T).max(axis=1).astype(np.float64)
        distances[distances < 1e-6] = 0
        if not distances.any():
            break
        centres = np.vstack(
            [centres, points[rng.choice(len(points), p=distances / distances.sum())]]
        )
    for _ in range(_LLOYD_ITERATIONS):
        labels = (points @ centres.T).argmax(axis=1)
        sums = np.eye(len(centres), dtype=points.dtype)[labels].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    return centres, (points @ centres.T).argmax(axis=1)


def _estimate_search_margins(centres: np.ndarray, children: list[range]) -> np.ndarray:
    """Estimate, for each node, how much more similar its best leaf is to a query point than its own centre is.

    Children are offset from their parent in roughly random directions. The maximum cosine similarity between
    a point and ``n`` such directions in ``d`` dimensions is approximately ``sqrt(2 * log(n) / d)``.
    """
    margins = np.zeros(len(centres))
    for node in reversed(range(len(centres))):
        if child_ids := children[node]:
            spread = max(1 - np.mean((centres[child_ids] @ centres[node]) ** 2), 0)
            margins[node] = (
                math.sqrt(spread * 2 * math.log(len(child_ids)) / centres.shape[1])
                + margins[child_ids].mean()
            )
    return margins


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree rooted at node 0. Each node has a unit centre and a range of child ids, empty for a leaf."""

    centres: np.ndarray
    children: list[range]
    leeways: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: int, seed: int = 0
    ) -> KMeansTree:
        """Split nodes until each leaf has at most ``leaf_size`` sample points, or only identical points."""
        rng = np.random.default_rng(seed)
        centres = [np.zeros(sample.shape[1], sample.dtype)]
        children = []
        queue = deque([sample])
        while queue:
            points, first_child = queue.popleft(), len(centres)
            if len(points) > leaf_size:
                child_centres, labels = _split(
                    points, min(branching, math.ceil(len(points) / leaf_size)), rng
                )
                nonempty_clusters = np.unique(labels)
                if len(nonempty_clusters) > 1:
                    centres.extend(child_centres[nonempty_clusters])
                    queue.extend(
                        points[labels == cluster] for cluster in nonempty_clusters
                    )
            children.append(range(first_child, len(centres)))
        return cls(
            np.array(centres),
            children,
            _estimate_search_margins(np.array(centres), children),
        )

    def _closeness(self, points: np.ndarray, nodes: range) -> np.ndarray:
        return points @ self.centres[nodes.start : nodes.stop].T

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, point_indices = stack.pop()
            leaves[point_indices] = node
            if children := self.children[node]:
                nearest = self._closeness(points[point_indices], children).argmax(
                    axis=1
                )
                stack += [
                    (children[i], point_indices[nearest == i])
                    for i in np.unique(nearest)
                ]
        return leaves

    def best_bins(self, point: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        The point's assigned leaf comes first. The remaining nodes are prioritised by the expected similarity
        of their best leaf. Ranking by centre alone would expand widely spread branches too late.
        """
        assigned_leaf = int(self.leaves_of(point[None])[0])
        yield assigned_leaf
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                expected_similarity = (
                    self._closeness(point, children)
                    + self.leeways[children.start : children.stop]
                )
                for entry in zip((-expected_similarity).tolist(), children):
                    heapq.heappush(queue, entry)
            elif node != assigned_leaf:
                yield node
