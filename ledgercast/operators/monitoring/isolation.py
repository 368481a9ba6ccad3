"""An isolation forest (Liu, Ting and Zhou, 2008) over the rows of one series, as a NumPy helper for tasks.

All trees are grown together, level by level. Nodes are stored in that order: the roots first, and the children of
the i-th splitting node at ``trees + 2i`` and the place after it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAF = -1


@dataclass(frozen=True)
class IsolationForestSettings:
    """``contamination`` is the share of the fitting rows that the threshold leaves above it."""

    trees: int = 100
    sample_rows: int = 256
    contamination: float = 0.05
    seed: int = 42

    def threshold(self, scores: np.ndarray) -> float:
        """The score above which a row is an anomaly."""
        return float(np.quantile(scores, 1 - self.contamination))


@dataclass(frozen=True)
class IsolationForest:
    """Per node: the axis that it splits and the cut, or ``LEAF`` and its path length relative to the expected one."""

    axes: np.ndarray
    values: np.ndarray

    @classmethod
    def grow(
        cls, points: np.ndarray, settings: IsolationForestSettings
    ) -> IsolationForest:
        """Fit on points of shape (rows, axes). The same points in the same order give the same forest."""
        rng = np.random.default_rng(settings.seed)
        rows = min(settings.sample_rows, len(points))
        if rows < len(points):
            drawn = np.concatenate(
                [
                    rng.choice(len(points), rows, replace=False)
                    for _ in range(settings.trees)
                ]
            )
        else:
            drawn = np.tile(np.arange(rows), settings.trees)
        on_a_line = points.shape[1] == 1 and np.isfinite(points).all()
        level = (_Stretches if on_a_line else _Boxes)(
            points, drawn.reshape(settings.trees, rows)
        )
        max_depth = int(np.ceil(np.log2(rows)))
        expected = _average_path_lengths(rows)

        axes, values = [], []
        for depth in range(max_depth + 1):
            sizes = level.sizes
            axis, low, high = level.extents(rng.random((points.shape[1], sizes.size)))
            weight = rng.random(sizes.size)
            cut = np.clip(
                low * (1 - weight) + high * weight, low, np.nextafter(high, low)
            )
            splits = (low < high) & (depth < max_depth)
            path = (depth + expected[sizes]) / expected[rows] if rows > 1 else 1.0
            axes.append(np.where(splits, axis, LEAF).astype(np.int16))
            values.append(np.where(splits, cut, path))
            if not splits.any():
                break
            level.divide(splits, axis[splits], cut[splits])
        return cls(np.concatenate(axes), np.concatenate(values))

    def to_bytes(self) -> bytes:
        """The forest as ten bytes per node, for storing in a binary column."""
        return self.values.astype("<f8").tobytes() + self.axes.astype("<i2").tobytes()

    @classmethod
    def from_bytes(cls, stored: bytes) -> IsolationForest:
        """The inverse of :meth:`to_bytes`."""
        nodes = len(stored) // 10
        return cls(
            np.frombuffer(stored, "<i2", offset=8 * nodes),
            np.frombuffer(stored, "<f8", nodes),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Each point's anomaly score in (0, 1]; higher means more easily isolated."""
        left, trees = self._left_children()
        axis = np.maximum(self.axes, 0).astype(np.intp)
        cut = np.where(self.axes == LEAF, np.inf, self.values)
        paths = []
        for block in np.array_split(points, len(points) // 1024 + 1):
            offsets = np.arange(0, block.size, block.shape[1])[:, None]
            node = np.tile(np.arange(trees), (len(block), 1))
            while (self.axes[node] != LEAF).any():
                node = left[node] + (block.take(offsets + axis[node]) > cut[node])
            paths.append(self.values[node].mean(axis=1))
        return _anomaly_score(np.concatenate(paths))

    def steps(self) -> tuple[np.ndarray, np.ndarray]:
        """For a forest on one axis: its sorted cuts, and the score up to each cut and beyond the last."""
        left, trees = self._left_children()
        splits = self.axes != LEAF

        def leaf_below(node: np.ndarray, rightward: bool) -> np.ndarray:
            while splits[node].any():
                node = left[node] + (splits[node] & rightward)
            return self.values[node]

        nodes = np.flatnonzero(splits)
        nodes = nodes[np.argsort(self.values[nodes])]
        jumps = leaf_below(left[nodes] + 1, False) - leaf_below(left[nodes], True)
        paths = leaf_below(np.arange(trees), False).sum() + np.concatenate(
            ([0.0], np.cumsum(jumps))
        )
        return self.values[nodes], _anomaly_score(paths / trees)

    def _left_children(self) -> tuple[np.ndarray, int]:
        """Each node's left child, a leaf being its own, and the number of trees."""
        splits = self.axes != LEAF
        trees = splits.size - 2 * int(splits.sum())
        return (
            np.where(
                splits, trees + 2 * (np.cumsum(splits) - 1), np.arange(splits.size)
            ),
            trees,
        )


class _Boxes:
    """The nodes of a level, each with its own rows. ``drawn`` lists the rows of every root."""

    def __init__(self, points: np.ndarray, drawn: np.ndarray):
        self._sample = points.T.take(drawn.ravel(), axis=1)
        self.sizes = np.full(*drawn.shape)

    def extents(self, lots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per node: the axis with the highest lot among those that vary, and its lowest and highest value."""
        starts = np.cumsum(self.sizes) - self.sizes
        nodes = np.arange(self.sizes.size)
        low, high = (
            extreme.reduceat(self._sample, starts, axis=1)
            for extreme in (np.minimum, np.maximum)
        )
        axis = np.where(low < high, lots, -1.0).argmax(axis=0)
        return axis, low[axis, nodes], high[axis, nodes]

    def divide(self, splits: np.ndarray, axis: np.ndarray, cut: np.ndarray) -> None:
        """Go on to the children of the nodes marked in ``splits``."""
        moving = np.flatnonzero(np.repeat(splits, self.sizes))
        parent = np.repeat(np.arange(cut.size), self.sizes[splits])
        child = 2 * parent + (self._sample[axis[parent], moving] > cut[parent])
        self._sample = self._sample.take(
            moving[np.argsort(child, kind="stable")], axis=1
        )
        self.sizes = np.bincount(child)


class _Stretches:
    """The same on a single axis, where a node is a stretch of its tree's sorted sample and no row needs to move."""

    def __init__(self, points: np.ndarray, drawn: np.ndarray):
        (trees, rows), self._line = drawn.shape, np.sort(points[:, 0])
        self._offsets = np.arange(trees) * len(points)
        self._places = None
        if rows < len(points):
            ranks = np.sort(
                np.searchsorted(self._line, points[:, 0]).take(drawn), axis=1
            )
            self._sample, self._places = (
                self._line.take(ranks.ravel()),
                (ranks + self._offsets[:, None]).ravel(),
            )
        else:
            self._sample = np.tile(self._line, trees)
        self._starts = np.arange(trees) * rows
        self.sizes = np.full(trees, rows)

    def extents(self, lots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per node: the only axis, and the values at both ends of its stretch."""
        low = self._sample.take(self._starts)
        high = self._sample.take(self._starts + self.sizes - 1)
        return np.zeros(low.size, np.int16), low, high

    def divide(self, splits: np.ndarray, axis: np.ndarray, cut: np.ndarray) -> None:
        """Go on to the children of the nodes marked in ``splits``."""
        parents = np.flatnonzero(splits).repeat(2)
        starts, sizes, offsets = (
            column.take(parents) for column in (self._starts, self.sizes, self._offsets)
        )
        middle = offsets[::2] + np.searchsorted(self._line, cut, side="right")
        starts[1::2] = (
            middle if self._places is None else np.searchsorted(self._places, middle)
        )
        sizes[::2] = starts[1::2] - starts[::2]
        sizes[1::2] -= sizes[::2]
        self._starts, self.sizes, self._offsets = starts, sizes, offsets


def _average_path_lengths(largest: int) -> np.ndarray:
    """A table whose entry n is the mean depth at which a random tree isolates one of n rows."""
    n = np.arange(3, largest + 1)
    return np.concatenate(
        ([0.0, 0.0, 1.0], 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n)
    )


def _anomaly_score(relative_path: np.ndarray) -> np.ndarray:
    """Cut to ten decimals, so that equally isolated rows tie exactly instead of differing by summation order."""
    return np.round(2.0**-relative_path, 10)
