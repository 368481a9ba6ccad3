"""Shingling, MinHash signatures for an LSH forest, and exact set intersection sizes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    changes,
    distinct,
    parent_indices,
    concat_ranges,
    mix64,
    slice_by_text_bytes,
)
from ledgercast.llm.words import hash_ngrams, hash_whitespace_tokens

# Each tree label takes one byte from each of this many MinHash values, so it can be read as a big-endian 64-bit integer.
TREE_DEPTH = 8

_COLUMN_BATCH_SIZE = 8192
_PAIR_BATCH_SIZE = 4096


def shingle_sets(text: pa.Array, ngram_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct word n-gram hashes of each text.

    A text with fewer than ``ngram_size`` words, including an empty one, yields a single shingle.
    """
    sets = []
    for batch_slice in slice_by_text_bytes(text):
        word_hashes, word_counts = hash_whitespace_tokens(text[batch_slice])
        shingle_counts = np.maximum(word_counts - ngram_size + 1, 1)
        starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], shingle_counts)
        lengths = np.repeat(np.minimum(word_counts, ngram_size), shingle_counts)
        sets += map(
            distinct,
            np.split(
                hash_ngrams(word_hashes, starts, lengths),
                lengths_to_offsets(shingle_counts)[1:-1],
            ),
        )
    return sets


def minhash_signatures(sets: list[np.ndarray], num_trees: int) -> np.ndarray:
    """Return one row of signature bytes per set.

    The probability that two sets match in a given byte is at least their Jaccard similarity.
    """
    values = np.concatenate(sets).astype(np.uint32)
    starts = lengths_to_offsets([len(shingles) for shingles in sets])[:-1]
    multipliers = mix64(np.arange(num_trees * TREE_DEPTH)).astype(
        np.uint32
    ) | np.uint32(1)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(values * multiplier, starts)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return mix64(min_hashes).astype(np.uint8)


def intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets, using bitmaps over the elements found in two or more sets."""
    values = np.concatenate(sets)
    set_indices = parent_indices([len(shingles) for shingles in sets])
    order = np.argsort(values, kind="stable")
    is_first = changes(values[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    column_indices = np.cumsum(is_first[is_shared]) - 1
    set_indices = set_indices[order[is_shared]]

    counts = np.zeros(len(left), np.int64)
    for offset in range(0, np.count_nonzero(is_first[is_shared]), _COLUMN_BATCH_SIZE):
        begin, end = np.searchsorted(
            column_indices, (offset, offset + _COLUMN_BATCH_SIZE)
        )
        membership = np.zeros(
            (len(sets), (column_indices[end - 1] - offset) // 64 * 64 + 64), dtype=bool
        )
        membership[set_indices[begin:end], column_indices[begin:end] - offset] = True
        bitmaps = np.packbits(membership, axis=1).view(np.uint64)
        for pair_slice in (
            slice(start, start + _PAIR_BATCH_SIZE)
            for start in range(0, len(left), _PAIR_BATCH_SIZE)
        ):
            counts[pair_slice] += np.bitwise_count(
                bitmaps[left[pair_slice]] & bitmaps[right[pair_slice]]
            ).sum(axis=1, dtype=np.int64)
    return counts
