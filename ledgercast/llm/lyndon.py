"""Find all runs (maximal repetitions) in a sequence using Lyndon arrays.

Under either the alphabet order or its reverse, every run has a period that is the longest Lyndon word at its position
(Bannai et al., 2017). Those words are therefore the only candidates, and each is extended in both directions for as
long as it repeats.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np


def lyndon_array(symbols: list[int]) -> list[int]:
    """Return the length of the longest Lyndon word at each position, using phase 1 of Baier's suffix sorting (2016).

    ``symbols`` are zero-based ranks. Positions are grouped by their known Lyndon prefix, initially a single symbol, and
    the groups are processed in descending order. Each completed word is appended to the prefix of the nearest
    unprocessed position to its left, which then moves to a new group directly above its old one.
    """
    groups: list[list[int]] = [[] for _ in range(max(symbols, default=-1) + 1)]
    for position, symbol in enumerate(symbols):
        groups[symbol].append(position)
    prev_group = list(range(-1, len(groups) - 1))
    next_group = list(range(1, len(groups) + 1))
    group_ids = list(symbols)
    lengths = [1] * len(symbols)
    # The position each completed word was appended to, or -1. The extra entry, at index -1, is a sentinel for searches.
    parent: list[int | None] = [None] * (len(symbols) + 1)

    group = len(groups) - 1
    while group >= 0:
        increments: dict[int, int] = {}
        for position in groups[group]:
            if group_ids[position] == group:
                left = position - 1
                while parent[left] is not None:
                    left = parent[left]
                parent[position] = left
                increments[left] = increments.get(left, 0) + lengths[position]
        increments.pop(-1, None)

        positions_to_move = defaultdict(list)
        for position, increment in increments.items():
            lengths[position] += increment
            positions_to_move[increment, group_ids[position]].append(position)
        # Move the largest increments first, so that groups with smaller increments are inserted below them.
        for (_, old_group), members in sorted(positions_to_move.items(), reverse=True):
            new_group = len(groups)
            groups.append(members)
            prev_group.append(old_group)
            next_group.append(next_group[old_group])
            prev_group[next_group[old_group]] = new_group
            next_group[old_group] = new_group
            for position in members:
                group_ids[position] = new_group
        groups[group], group = [], prev_group[group]
    return lengths


class LCEIndex:
    """Index for exact longest common extension (LCE) queries, built by ranking all power-of-two-length substrings."""

    def __init__(self, symbols: np.ndarray):
        self._ranks = []
        ranks = symbols.astype(np.int64)
        n = len(symbols)
        while ranks.max(initial=-1) + 1 < n:
            width = 1 << len(self._ranks)
            self._ranks.append(np.append(ranks, -1).astype(np.int32))
            ranks = np.unique(
                ranks * (n + 1) + np.pad(ranks[width:] + 1, (0, width)),
                return_inverse=True,
            )[1]

    def after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the forward match length starting at each pair of positions, where ``first < second``."""
        match_lengths = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            match_lengths += (
                ranks[first + match_lengths] == ranks[second + match_lengths]
            ) << level
        return match_lengths

    def before(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the backward match length ending just before each pair of positions, where ``first < second``."""
        match_lengths = np.zeros(len(first), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks))):
            offset = match_lengths + (1 << level)
            is_match = ranks.take(first - offset, mode="clip") == ranks.take(
                second - offset, mode="clip"
            )
            match_lengths += (is_match & (offset <= first)) << level
        return match_lengths


def find_maximal_repetitions(
    sequence: np.ndarray, min_length: int, min_exponent: int
) -> np.ndarray:
    """Return sorted (start, length, smallest period) rows for all runs that meet both thresholds.

    A run must span at least ``min_length`` symbols and ``min_exponent`` periods. ``min_exponent`` must be at least 2.
    """
    alphabet, symbols = np.unique(sequence, return_inverse=True)
    lce_index, runs = LCEIndex(symbols), []
    for ranks in (symbols, len(alphabet) - 1 - symbols):
        root = np.arange(len(symbols))
        period = np.array(lyndon_array(ranks.tolist()), np.int64)
        left_extension = lce_index.before(root, root + period)
        length = left_extension + period + lce_index.after(root, root + period)
        is_run = length >= np.maximum(min_length, min_exponent * period)
        runs.append(
            np.column_stack((root - left_extension, length, period))[
                is_run & (left_extension < period)
            ]
        )
    return np.unique(np.concatenate(runs), axis=0)
