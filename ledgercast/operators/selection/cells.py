"""NumPy helpers that run inside tasks to partition a plane into cells of bounded size and search a cell for neighbours.

Points are arrays of shape (2, n), and distances use the Chebyshev (maximum) norm.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from ledgercast.operators.selection.neighbours import BLOCK, smallest_columns

# Split position as a fraction of the value range. It is near the midpoint to keep cells compact, but avoids round
# numbers, where a discrete variable would put many points exactly on the boundary.
_SPLIT_FRACTION = 0.4714045208
_NEARBY_POINTS = 48


class KDTree(NamedTuple):
    """A k-d tree. Node n routes points below its ``cut`` on its ``axis`` to ``lower[n]``, and the rest to ``lower[n] + 1``.

    Leaves have ``lower`` set to -1, and their node indices are the cell IDs.
    """

    axis: np.ndarray
    cut: np.ndarray
    lower: np.ndarray

    @classmethod
    def grown_on(cls, sample: np.ndarray, leaf_size: int) -> KDTree:
        """Build a tree by splitting the widest axis until each cell has at most ``leaf_size`` distinct sample points."""
        nodes, queue = [], [np.unique(sample, axis=1)]
        for points in queue:
            if points.shape[1] <= leaf_size:
                nodes.append((0, 0.0, -1))
                continue
            axis = int(np.ptp(points, axis=1).argmax())
            low, high = points[axis].min(), points[axis].max()
            split = np.clip(
                low * (1 - _SPLIT_FRACTION) + high * _SPLIT_FRACTION,
                np.nextafter(low, high),
                high,
            )
            nodes.append((axis, split, len(queue)))
            queue += [points[:, points[axis] < split], points[:, points[axis] >= split]]
        return cls(*map(np.array, zip(*nodes)))

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        return self.cells_within(points, np.zeros(points.shape[1]))[1]

    def cells_within(
        self, points: np.ndarray, radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired point indices and cell IDs for every cell within a point's radius, sorted by point index."""
        low, high = _bounding_boxes(points, radius)
        point_ids = np.arange(points.shape[1])
        node_ids = np.zeros(points.shape[1], np.int64)
        matches = []
        while not matches or point_ids.size:
            is_leaf = self.lower[node_ids] < 0
            matches.append((point_ids[is_leaf], node_ids[is_leaf]))
            point_ids = point_ids[~is_leaf]
            node_ids = node_ids[~is_leaf]
            below = low[self.axis[node_ids], point_ids] < self.cut[node_ids]
            above = high[self.axis[node_ids], point_ids] >= self.cut[node_ids]
            point_ids = np.concatenate((point_ids[below], point_ids[above]))
            node_ids = np.concatenate(
                (self.lower[node_ids[below]], self.lower[node_ids[above]] + 1)
            )
        point_ids, cell_ids = map(np.concatenate, zip(*matches))
        order = np.argsort(point_ids, kind="stable")
        return point_ids[order], cell_ids[order]


def compute_radius_bounds(points: np.ndarray, k: int) -> np.ndarray:
    """Return an upper bound on each point's ``k``-nearest-neighbour radius (counting itself), using a few nearby points."""
    bounds = np.full(points.shape[1], np.inf)
    stack = [np.arange(points.shape[1])]
    while stack:
        indices = stack.pop()
        if indices.size > max(_NEARBY_POINTS, 2 * k):
            stack += _split_at_median(points, indices)
        elif indices.size >= k:
            nearby_points = points.take(indices, axis=1)
            bounds[indices] = np.partition(
                _chebyshev_distances(nearby_points, nearby_points), k - 1, axis=1
            )[:, k - 1]
    return bounds


def find_nearest_within_radius(
    points: np.ndarray, queries: np.ndarray, radius: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query indices and the indices of up to ``k`` nearest points for each, with shape (neighbours, queries).

    Results are exact within each query's ``radius``, and ties go to the lower index. The queries are split in half
    repeatedly, pruning candidates outside each half's bounding box, until few enough pairs remain to compare directly.
    """
    low, high = _bounding_boxes(queries, radius)
    stack = (
        [(np.arange(queries.shape[1]), np.arange(points.shape[1]))]
        if queries.size
        else []
    )
    while stack:
        query_ids, candidate_ids = stack.pop()
        candidate_points = points.take(candidate_ids, axis=1)
        box_min = low.take(query_ids, axis=1).min(axis=1)
        box_max = high.take(query_ids, axis=1).max(axis=1)
        in_box = (candidate_points >= box_min[:, None]) & (
            candidate_points <= box_max[:, None]
        )
        candidate_ids = candidate_ids[in_box[0] & in_box[1]]
        if query_ids.size > 1 and query_ids.size * candidate_ids.size > BLOCK:
            stack += [
                (half, candidate_ids) for half in _split_at_median(queries, query_ids)
            ]
        elif candidate_ids.size:
            distances = _chebyshev_distances(
                queries.take(query_ids, axis=1), points.take(candidate_ids, axis=1)
            )
            yield query_ids, candidate_ids[
                smallest_columns(distances, min(k, candidate_ids.size))
            ]


def _bounding_boxes(
    points: np.ndarray, radius: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the corners of each point's bounding box, padded so that rounding cannot exclude a point on its edge."""
    padded_radius = radius * (1 + 1e-12)
    return points - padded_radius, points + padded_radius


def _split_at_median(points: np.ndarray, indices: np.ndarray) -> list[np.ndarray]:
    subset = points.take(indices, axis=1)
    mid = indices.size // 2
    order = np.argpartition(subset[np.ptp(subset, axis=1).argmax()], mid)
    return [indices[order[:mid]], indices[order[mid:]]]


def _chebyshev_distances(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    dx = queries[0, :, None] - points[0]
    dy = queries[1, :, None] - points[1]
    return np.maximum(np.abs(dx, out=dx), np.abs(dy, out=dy), out=dx)
