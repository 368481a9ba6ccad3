"""Sending a batch of rows down many trees, with one bit for each row. A NumPy helper for tasks.

Trees that were grown on the same bins ask the same few questions. Each is answered once for all rows, and a node then
parts 64 of them in one operation.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# A node sends a row to node ``right``, or to the one before that if its ``feature`` is at most the ``threshold``.
# A leaf is its own ``right``, and its threshold is NaN. Nodes are numbered level by level.
SPLIT_DTYPE = np.dtype([("feature", "<i4"), ("threshold", "<f8"), ("right", "<i4")])
# Every level doubles the sets of rows, so below this many it is cheaper to look up each row's own node.
BITMASK_LEVELS = 8


class TreeRouter:
    """The first ``levels`` of some trees.

    A row's *path* has a bit for each of the top levels, set if it turns right. It leads to ``ends[tree][path]``.
    """

    def __init__(self, trees: Sequence[np.ndarray], levels: int):
        self._trees = trees
        self._top = min(levels, BITMASK_LEVELS)
        self._rest = max(levels - BITMASK_LEVELS, 0)
        asked = np.zeros((len(trees), 1 << self._top), complex)
        self.ends = []
        for own, tree in zip(asked, trees):
            nodes = np.zeros(1, np.intp)
            for _ in range(self._top):
                level = tree[nodes]
                parts = level["right"] != nodes
                questions = own[nodes.size : 2 * nodes.size]
                questions.real, questions.imag = level["feature"], np.where(
                    parts, level["threshold"], 0
                )
                nodes = np.concatenate(
                    (level["right"] - parts, level["right"]), dtype=np.intp
                )
            self.ends.append(nodes)
        self._questions, places = np.unique(asked, return_inverse=True)
        self._asked = places.reshape(asked.shape)

    def answers(self, columns: np.ndarray) -> np.ndarray:
        """For values of shape (features, rows), the rows that each question sends left, as bits."""
        rows = columns.shape[1]
        features = self._questions.real.astype(np.intp)
        bits = np.zeros((len(features), -(-rows // 64) * 8), np.uint8)
        for own, feature, threshold in zip(
            bits, features, self._questions.imag.astype(columns.dtype)
        ):
            own[: -(-rows // 8)] = np.packbits(columns[feature] <= threshold)
        return bits.view(np.uint64)

    def paths(self, tree: int, answers: np.ndarray, rows: int) -> np.ndarray:
        """The path of each of so many rows through one tree."""
        members = np.empty((1 << self._top, answers.shape[1]), np.uint64)
        lefts = np.empty((self._top, answers.shape[1]), np.uint64)
        # The rows of each node of a level are the last sets. Those that turn right stay, and the others go before them.
        members[-1] = ~np.uint64(0)
        for level, turned in enumerate(lefts):
            width = 1 << level
            left = members[-2 * width : -width]
            right = members[-width:]
            answers.take(
                self._asked[tree, width : 2 * width], axis=0, out=left, mode="clip"
            )
            left &= right
            np.bitwise_or.reduce(left, axis=0, out=turned)
            if level + 1 < self._top:
                right ^= left
        turns = np.unpackbits((~lefts).view(np.uint8), axis=1).view(np.uint64)
        turns <<= np.arange(self._top, dtype=np.uint64)[:, None]
        return np.bitwise_or.reduce(turns, axis=0).view(np.uint8)[:rows]

    def look_up(
        self,
        tree: int,
        of_nodes: np.ndarray,
        paths: np.ndarray,
        columns: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        """The entry ``of_nodes`` at the node that each of these ``rows`` of ``columns`` reaches, given their paths."""
        if not self._rest:
            return of_nodes[self.ends[tree]].take(paths)
        splits = self._trees[tree]
        node = self.ends[tree].take(paths)
        start = splits["feature"].astype(np.intp) * columns.shape[1]
        right = splits["right"].astype(np.intp)
        threshold = splits["threshold"].copy()
        for _ in range(self._rest):
            node = right.take(node) - (
                columns.take(start.take(node) + rows) <= threshold.take(node)
            )
        return of_nodes.take(node)

    def total(self, columns: np.ndarray) -> np.ndarray:
        """For each row, the sum over all trees of the ``mean`` of the node that it reaches."""
        answers = self.answers(columns)
        rows = np.arange(columns.shape[1])
        total = np.zeros(columns.shape[1])
        for number, tree in enumerate(self._trees):
            total += self.look_up(
                number,
                tree["mean"],
                self.paths(number, answers, rows.size),
                columns,
                rows,
            )
        return total
