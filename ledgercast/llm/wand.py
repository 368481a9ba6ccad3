"""Inverted index with block-max WAND search (Ding and Suel, 2011), vectorized over a batch of queries."""

from __future__ import annotations

import numpy as np

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    distinct,
    lookup_sorted,
    parent_indices,
    concat_ranges,
    runs,
)

# Fixed-point scale for impacts. They are rounded up, so sums are exact and upper bounds never underestimate.
IMPACT_SCALE = 1 << 20
# Maximum share of the threshold from an item's common terms. Raising it shortens posting lists but adds candidates.
COMMON_TERM_FRACTION = 0.8


class InvertedIndex:
    """Posting lists of zero-based item ids, with the maximum impact of each block and of each list suffix.

    A query's score for an item is the sum of the item's impacts, each from 0 to 1, over the query's distinct terms.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 16,
    ):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        # Sentinel item id that terminates every posting list.
        self._end = int(items.max(initial=-1)) + 1
        term_ids = np.concatenate((term_ids, np.arange(len(self.terms))))
        item_ids = np.pad(items, (0, len(self.terms)), constant_values=self._end)
        scaled_impacts = np.pad(
            np.ceil(impacts * IMPACT_SCALE).astype(np.int64), (0, len(self.terms))
        )

        # Postings are numbered in item order, so that sorting cursors by posting sorts them by item.
        item_order = np.argsort(item_ids, kind="stable")
        term_ids = term_ids[item_order]
        self._item = item_ids[item_order]
        self._impact = scaled_impacts[item_order]
        self._list_key = term_ids * (self._end + 1)
        self._lists = np.argsort(self._list_key + self._item)
        self._keys = (self._list_key + self._item)[self._lists]

        list_starts, lengths = runs(term_ids[self._lists])
        self._heads = self._lists[list_starts]
        # Suffix maximum per list. Decreasing offsets stop one list's maximum from leaking into the previous list.
        offsets = -2 * IMPACT_SCALE * term_ids[self._lists]
        self._rest_max = np.empty_like(self._impact)
        self._rest_max[self._lists] = (
            np.maximum.accumulate((self._impact[self._lists] + offsets)[::-1])[::-1]
            - offsets
        )
        block_starts, block_lengths = runs(
            term_ids[self._lists], concat_ranges(0, lengths) // block_size
        )
        self._block_max = np.maximum.reduceat(self._impact[self._lists], block_starts)
        self._block_keys = self._keys[block_starts + block_lengths - 1]
        self._after_block = np.minimum(
            self._block_keys % (self._end + 1) + 1, self._end
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return each (query, item, score) that meets a positive ``threshold``; ``terms`` index into ``self.terms``.

        Each iteration runs one WAND step for all active queries. A cursor packs a query id and a posting index.
        """
        min_score = max(1, int(threshold * IMPACT_SCALE))
        hits = []
        cursors = distinct(queries << 32 | self._heads[terms])
        while len(cursors):
            query_ids = cursors >> 32
            postings = cursors & 0xFFFFFFFF
            starts, counts = runs(query_ids)

            # The pivot is the first cursor whose cumulative upper bound meets the threshold; no earlier item can match.
            cumulative_bounds = lengths_to_offsets(self._rest_max.take(postings))
            pivots = (
                np.searchsorted(
                    cumulative_bounds, cumulative_bounds[starts] + min_score
                )
                - 1
            )
            has_pivot = pivots < starts + counts
            is_active = np.repeat(has_pivot, counts)
            starts, ends, candidates = (
                starts[has_pivot],
                (starts + counts)[has_pivot],
                self._item[postings[pivots[has_pivot]]],
            )
            lead_ends = np.searchsorted(
                cursors,
                query_ids[starts] << 32 | np.searchsorted(self._item, candidates + 1),
            )
            lead_idx = concat_ranges(starts, lead_ends - starts)
            query_idx = parent_indices(lead_ends - starts)
            lead_offsets = lengths_to_offsets(lead_ends - starts)[:-1]

            # Block maxima give a tighter upper bound. Score the candidate only if that bound meets the threshold.
            list_keys = self._list_key.take(postings.take(lead_idx))
            lookup_keys = list_keys + candidates.take(query_idx)
            blocks = np.searchsorted(self._block_keys, lookup_keys)
            passes_block_max = (
                np.add.reduceat(self._block_max.take(blocks), lead_offsets) >= min_score
            )
            scored_idx = np.flatnonzero(passes_block_max.take(query_idx))
            positions = np.searchsorted(self._keys, lookup_keys[scored_idx])
            impacts = self._impact[self._lists[positions]] * (
                self._keys[positions] == lookup_keys[scored_idx]
            )
            scores = np.bincount(query_idx[scored_idx], impacts, len(starts))
            hit_idx = np.flatnonzero(scores >= min_score)
            hits += zip(
                query_ids[starts[hit_idx]].tolist(),
                candidates[hit_idx].tolist(),
                (scores[hit_idx] / IMPACT_SCALE).tolist(),
            )

            # If the bound fails, no item can match until one of these blocks ends or the next list's cursor is reached.
            next_items = np.where(
                lead_ends < ends,
                self._item[postings.take(lead_ends, mode="clip")],
                self._end,
            )
            skip_to = np.minimum(
                np.minimum.reduceat(self._after_block.take(blocks), lead_offsets),
                next_items,
            )
            targets = np.where(passes_block_max, candidates + 1, skip_to)
            next_postings = self._lists.take(
                np.searchsorted(self._keys, list_keys + targets.take(query_idx))
            )
            cursors[lead_idx] = query_ids.take(lead_idx) << 32 | next_postings
            is_active[lead_idx] = self._item.take(next_postings) < self._end
            cursors = np.sort(cursors[is_active])
        return hits


class TieredIndex:
    """Two-tier index for a fixed threshold, where WAND traverses only the essential postings.

    Each item's most frequent terms, up to a fraction of the threshold, form the second tier (Rossi et al., 2013). They
    cannot produce a hit on their own but account for most of the traversal cost. Block-max WAND finds candidates that
    meet the remaining threshold in the first tier, and second-tier impacts are added only for those. Recall is exact.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        threshold: float,
    ):
        self.terms, term_ids, frequencies = np.unique(
            terms, return_inverse=True, return_counts=True
        )
        order = np.lexsort((impacts / frequencies[term_ids], items))
        term_ids = term_ids[order]
        item_ids = items[order]
        scaled_impacts = np.ceil(impacts[order] * IMPACT_SCALE).astype(np.int64)
        self._needed = max(1, int(threshold * IMPACT_SCALE))
        self._common_at_most = int(COMMON_TERM_FRACTION * self._needed)

        prefix_sums = lengths_to_offsets(scaled_impacts)
        is_common = (
            prefix_sums[1:] - prefix_sums[np.searchsorted(item_ids, item_ids)]
            <= self._common_at_most
        )
        self._first_tier = InvertedIndex(
            term_ids[~is_common],
            item_ids[~is_common],
            scaled_impacts[~is_common] / IMPACT_SCALE,
        )
        self._in_first_tier = lookup_sorted(
            self._first_tier.terms, np.arange(len(self.terms))
        )
        self._item = item_ids[is_common]
        self._term = term_ids[is_common]
        self._impact = scaled_impacts[is_common]

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return each (query, item, score) that meets the threshold; ``terms`` index into ``self.terms``."""
        tier_terms = self._in_first_tier[terms]
        tier_threshold = (self._needed - self._common_at_most) / IMPACT_SCALE
        if not (
            candidates := self._first_tier.search(
                queries[tier_terms >= 0], tier_terms[tier_terms >= 0], tier_threshold
            )
        ):
            return []
        query_ids, item_ids, scores = map(np.array, zip(*candidates))
        starts = np.searchsorted(self._item, item_ids)
        counts = np.searchsorted(self._item, item_ids, side="right") - starts
        postings = concat_ranges(starts, counts)
        candidate_idx = parent_indices(counts)
        in_query = (
            lookup_sorted(
                np.sort(queries << 32 | terms),
                query_ids[candidate_idx] << 32 | self._term[postings],
            )
            >= 0
        )
        scores = (
            scores
            + np.bincount(
                candidate_idx, self._impact[postings] * in_query, len(item_ids)
            )
            / IMPACT_SCALE
        )
        is_hit = scores * IMPACT_SCALE >= self._needed
        return list(
            zip(
                query_ids[is_hit].tolist(),
                item_ids[is_hit].tolist(),
                scores[is_hit].tolist(),
            )
        )
