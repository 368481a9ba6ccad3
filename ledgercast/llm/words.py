"""Vectorized tokenization and 64-bit hashing of words and word n-grams for batches of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgercast.llm.arrays import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    lengths_to_offsets,
    sliding_uint64,
    flatten_text_bytes,
    concat_ranges,
    mix64,
)

_NON_WHITESPACE_MASK = np.array([not bytes([byte]).isspace() for byte in range(256)])
_ALPHANUMERIC_MASK = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pN\pM]"


def hash_whitespace_tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased whitespace-delimited tokens and the token count per text."""
    return _hash_tokens(pc.utf8_lower(text), _NON_WHITESPACE_MASK)


def hash_alphanumeric_tokens(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased alphanumeric tokens and the token count per text."""
    return _hash_tokens(
        pc.utf8_lower(
            pc.replace_substring_regex(text, _NON_ASCII_PUNCTUATION_PATTERN, " ")
        ),
        _ALPHANUMERIC_MASK,
    )


def hash_ngrams(
    token_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return one hash for each n-gram of ``lengths`` tokens beginning at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(int(np.max(lengths, initial=0))):
        extended = hashes * GOLDEN_RATIO_64 + token_hashes.take(
            starts + offset, mode="clip"
        )
        hashes = np.where(offset < lengths, extended, hashes)
    return mix64(hashes)


def _hash_tokens(
    text: pa.Array, token_byte_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    text_bytes, text_offsets = flatten_text_bytes(text)
    in_token = token_byte_mask.take(text_bytes)
    is_continuation = np.zeros(len(text_bytes) + 1, dtype=bool)
    is_continuation[1:-1] = in_token[1:] & in_token[:-1]
    is_continuation[text_offsets] = False
    starts = np.flatnonzero(in_token & ~is_continuation[:-1])
    ends = np.flatnonzero(in_token & ~is_continuation[1:]) + 1

    # Hash tokens in 8-byte chunks. Most tokens fit in the first chunk.
    chunks = sliding_uint64(text_bytes)
    lengths = ends - starts
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_token_idx = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_token_idx] - 1) // 8
    offsets = 8 * concat_ranges(1, n_tail_chunks)
    token_idx = np.repeat(long_token_idx, n_tail_chunks)
    tail_chunks = (
        chunks[starts[token_idx] + offsets]
        & LOW_BYTE_MASKS[np.minimum(lengths[token_idx] - offsets, 8)]
    )
    hashes[long_token_idx] += np.add.reduceat(
        mix64(tail_chunks ^ mix64(offsets)), lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return mix64(hashes), np.diff(np.searchsorted(starts, text_offsets))
