"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), run within a single task.

For any two positions, some shift smaller than the period moves both into the difference cover sample. Once the sampled
suffixes are ranked, any two suffixes can be compared by a fixed-length prefix and one pair of ranks, regardless of the
length of their common prefix. The remaining suffixes can then be sorted one bucket at a time, with only that bucket's
sort keys in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ledgercast.llm.arrays import changes, parent_indices, runs

# Every residue modulo the period is the difference of two members of the cover.
COVER_PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_COVER_SHIFTS = np.array(
    [
        [
            next(
                d
                for d in range(COVER_PERIOD)
                if {(a + d) % COVER_PERIOD, (b + d) % COVER_PERIOD}
                <= set(DIFFERENCE_COVER)
            )
            for b in range(COVER_PERIOD)
        ]
        for a in range(COVER_PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(COVER_PERIOD))


def suffix_prefixes(content: np.ndarray, length: int) -> np.ndarray:
    """Return the first ``length`` bytes of each suffix as strings in a strided view over one zero-padded buffer."""
    padded = np.concatenate((content, np.zeros(length, np.uint8)))
    return np.ndarray(len(content), dtype=f"S{length}", buffer=padded, strides=(1,))


class SuffixSorter:
    """Sorts any subset of a text's suffixes using precomputed ranks of the difference cover sample."""

    def __init__(self, content: np.ndarray):
        self._prefixes = suffix_prefixes(content, COVER_PERIOD)
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_sample(len(content))

    def buckets(
        self, positions: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given distinct positions in consecutive buckets of at most ``bucket_size``."""
        stack = [positions]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= bucket_size:
                yield self._sorted(bucket)
                continue
            pivot_candidates = self._sorted(
                self._random.choice(bucket, min(len(bucket), 31), replace=False)
            )
            pivot = pivot_candidates[len(pivot_candidates) // 2]
            chunks = np.array_split(bucket, -(-len(bucket) // bucket_size))
            below_pivot = np.concatenate(
                [self._precede(chunk, pivot) for chunk in chunks]
            )
            stack += [bucket[~below_pivot], bucket[below_pivot]]

    def _rank_sample(self, text_length: int) -> np.ndarray:
        """Rank the sampled suffixes by sorting their prefixes, then resolving ties with prefix doubling."""
        sample = (
            np.arange(0, text_length + 2 * COVER_PERIOD, COVER_PERIOD)[:, None]
            + DIFFERENCE_COVER
        ).ravel()
        # Ranks decrease past the end of the text, so the shorter of two otherwise equal suffixes sorts first.
        ranks = -1 - np.arange(len(sample))
        prefixes = self._prefixes[sample[sample < text_length]]
        tied = np.argsort(prefixes)
        sorted_indices = np.arange(len(tied))
        is_run_start = changes(prefixes[tied])
        step = len(DIFFERENCE_COVER)
        while len(tied):
            ranks[tied] = np.maximum.accumulate(
                np.where(is_run_start, sorted_indices, 0)
            )
            is_tied = ~_singleton_mask(is_run_start)
            tied = tied[is_tied]
            sorted_indices = sorted_indices[is_tied]
            next_ranks = np.where(
                tied + step < len(prefixes),
                ranks.take(tied + step, mode="clip"),
                -1 - tied,
            )
            keys = ranks[tied] * 2 * len(sample) + next_ranks
            order = np.argsort(keys)
            tied = tied[order]
            is_run_start = changes(keys[order])
            step = 2 * step
        return ranks

    def _sorted(self, bucket: np.ndarray) -> np.ndarray:
        """Sort suffixes by prefix, then resolve all ties with a vectorized quicksort on the sample ranks."""
        prefixes = self._prefixes[bucket]
        order = np.argsort(prefixes)
        bucket, sorted_indices, is_run_start = (
            bucket[order],
            np.arange(len(bucket)),
            changes(prefixes[order]),
        )
        while (is_tied := ~_singleton_mask(is_run_start)).any():
            sorted_indices = sorted_indices[is_tied]
            starts, sizes = runs(np.cumsum(is_run_start[is_tied]))
            tied = bucket[sorted_indices]
            run_ids = parent_indices(sizes)
            keys = 3 * run_ids + self._break_ties(
                tied, tied[starts + self._random.integers(sizes)][run_ids]
            )
            order = np.argsort(keys, kind="stable")
            bucket[sorted_indices], is_run_start = tied[order], changes(keys[order])
        return bucket

    def _precede(self, positions: np.ndarray, pivot: int) -> np.ndarray:
        prefixes = self._prefixes[positions]
        pivot_prefix = self._prefixes[[pivot]]
        below_pivot = prefixes < pivot_prefix
        tied = np.flatnonzero(prefixes == pivot_prefix)
        below_pivot[tied] = self._break_ties(positions[tied], pivot) < 0
        return below_pivot

    def _break_ties(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes whose first ``COVER_PERIOD`` bytes are equal, returning -1, 0 or 1 for each pair."""
        shift = _COVER_SHIFTS[left % COVER_PERIOD, right % COVER_PERIOD]
        return np.sign(self._rank_at(left + shift) - self._rank_at(right + shift))

    def _rank_at(self, sample_positions: np.ndarray) -> np.ndarray:
        return self._ranks[
            sample_positions // COVER_PERIOD * len(DIFFERENCE_COVER)
            + _COVER_INDEX[sample_positions % COVER_PERIOD]
        ]


def _singleton_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Given a mask of run starts, return a mask of the elements in runs of length one."""
    return is_run_start & np.roll(is_run_start, -1)
