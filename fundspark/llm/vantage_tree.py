"""Vantage-point tree for exact nearest-neighbour search over integer points."""

import math
from dataclasses import dataclass

import numpy as np

# Bounds use floating-point square roots. Lowering them by this relative tolerance keeps rounding
# errors from pruning a tie.
_ROUNDING_TOLERANCE = 1e-12
_QUEUE_CELLS = 1 << 20


@dataclass(frozen=True)
class Shell:
    """A child `node` whose points are at distance `inner` to `outer` from the vantage point."""

    node: int
    inner: float
    outer: float


@dataclass(frozen=True)
class Node:
    """A leaf with sorted `members`, or an internal node with a vantage point and child `shells`."""

    members: np.ndarray
    shells: tuple[Shell, ...] = ()


@dataclass(frozen=True)
class NearestResult:
    """Search results, with one element per query vector.

    `number` is the index of the nearest point, `distance` is the squared distance to it, and
    `measured` is the number of distances computed.
    """

    number: np.ndarray
    distance: np.ndarray
    measured: np.ndarray


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    diffs = vectors - point
    return np.einsum("ij,ij->i", diffs, diffs)


class VantagePointTree:
    """A vantage-point tree over `points`, each identified by its row index.

    By default, both the leaf size and the node count scale with the square root of the point count,
    so maintaining a query's priority queue never costs more than computing the distances would.
    """

    def __init__(self, points: np.ndarray, leaf_size: int | None = None):
        self.points = points
        self.nodes: list[Node] = []
        self._leaf_size = leaf_size or max(2, math.isqrt(len(points)) // 2)
        self._root = self._grow(np.arange(len(points)))

    def nearest(self, vectors: np.ndarray) -> NearestResult:
        """Find the nearest point to each vector, breaking ties by lowest index."""
        num_vectors = len(vectors)
        max_distance = np.iinfo(np.int64).max
        result = NearestResult(
            np.full(num_vectors, -1),
            np.full(num_vectors, max_distance),
            np.zeros(num_vectors, np.int64),
        )
        batch_size = max(1, _QUEUE_CELLS // len(self.nodes))
        for start in range(0, num_vectors, batch_size):
            self._search(
                vectors, np.arange(start, min(start + batch_size, num_vectors)), result
            )
        return result

    def _grow(self, members: np.ndarray) -> int:
        """Build the subtree for `members` and return the index of its root node.

        The member farthest from the centroid becomes the vantage point, and the rest are split at
        their median distance from it.
        """
        if len(members) <= self._leaf_size:
            self.nodes.append(Node(np.sort(members)))
            return len(self.nodes) - 1
        member_points = self.points[members]
        vantage = members[
            squared_distances(member_points, member_points.mean(axis=0)).argmax()
        ]
        others = members[members != vantage]
        radii = np.sqrt(squared_distances(self.points[others], self.points[vantage]))
        shells = tuple(
            Shell(self._grow(others[half]), radii[half[0]], radii[half[-1]])
            for half in np.array_split(np.argsort(radii, kind="stable"), 2)
            if len(half)
        )
        self.nodes.append(Node(np.array([vantage]), shells))
        return len(self.nodes) - 1

    def _search(
        self, vectors: np.ndarray, rows: np.ndarray, result: NearestResult
    ) -> None:
        """Run a best-first branch-and-bound search, vectorised over a batch of queries.

        Each row of `queues` holds one query's lower bounds for the nodes it has yet to visit. A
        query visits the node with the lowest bound as long as that bound is within its best
        distance so far. The comparison is inclusive, as an equidistant point may have a lower index.
        """
        queues = np.full((len(rows), len(self.nodes)), np.inf)
        queues[:, self._root] = 0
        active = np.arange(len(rows))
        while len(active):
            node_ids = queues[active].argmin(axis=1)
            within_radius = queues[active, node_ids] <= np.sqrt(
                result.distance[rows[active]]
            )
            active = active[within_radius]
            node_ids = node_ids[within_radius]
            for node_id in np.unique(node_ids):
                node = self.nodes[node_id]
                queries = active[node_ids == node_id]
                vantage_dist = np.sqrt(
                    self._measure(vectors, rows[queries], node.members, result)
                )
                for shell in node.shells:
                    shell_dist = np.maximum(
                        shell.inner - vantage_dist, vantage_dist - shell.outer
                    )
                    lower_bound = shell_dist - _ROUNDING_TOLERANCE * (
                        vantage_dist + shell.outer
                    )
                    queues[queries, shell.node] = np.maximum(
                        lower_bound, queues[queries, node_id]
                    )
                queues[queries, node_id] = np.inf

    def _measure(
        self,
        vectors: np.ndarray,
        rows: np.ndarray,
        members: np.ndarray,
        result: NearestResult,
    ) -> np.ndarray:
        """Update `result` for `rows` wherever one of `members` is a better match.

        Return each row's exact squared distance to its nearest member.
        """
        queries = vectors[rows]
        distances = np.array(
            [squared_distances(queries, point) for point in self.points[members]]
        )
        min_dist = distances.min(axis=0)
        nearest_ids = members[distances.argmin(axis=0)]
        best_dist = result.distance[rows]
        is_better = (min_dist < best_dist) | (min_dist == best_dist) & (
            nearest_ids < result.number[rows]
        )
        result.distance[rows[is_better]], result.number[rows[is_better]] = (
            min_dist[is_better],
            nearest_ids[is_better],
        )
        result.measured[rows] += len(members)
        return min_dist
