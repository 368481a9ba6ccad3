"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for one segment of token ids.

Each id is split into chunks, least significant bits first, and only its significant chunks are stored. Level k holds
the k-th chunks, with a continuation bitmap marking the ids that have another chunk. The rank of a position (the number
of set bits before it) is the index of that id's chunk in the next level. A rank directory answers rank queries in
constant time, so any id can be read without decoding the others.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np

from ledgercast.llm.arrays import lengths_to_offsets

# All three byte strings are little-endian. ``chunks`` packs as many whole chunks as fit into each 64-bit word, low bits
# first; ``continues`` is the continuation bitmap; ``ranks`` holds the 32-bit count of set bits before each bitmap block.
# The last level has no bitmap or ranks.
LEVEL_SCHEMA = "struct<width: int, chunks: binary, continues: binary, ranks: binary>"
WORDS_PER_RANK = 8

_BITMAP_BITS_PER_ENTRY = 1 + 32 / (64 * WORDS_PER_RANK)


def encode(ids: np.ndarray, widths: Sequence[int] | None = None) -> list[dict]:
    """Encode unsigned 32-bit ids into levels. The chunk widths default to those that minimize the encoded size."""
    widths = widths or optimal_chunk_widths(ids)
    if int(ids.max(initial=0)).bit_length() > sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold the id {ids.max()}.")
    levels = []
    for width in widths:
        chunks = _pack_chunks(ids & np.uint32((1 << width) - 1), width)
        level = {"width": width, "chunks": chunks, "continues": b"", "ranks": b""}
        levels.append(level)
        ids = ids >> np.uint32(width)
        has_next_chunk = ids != 0
        if not has_next_chunk.any():
            break
        bitmap = np.packbits(
            _pad_to_multiple(has_next_chunk, 64 * WORDS_PER_RANK), bitorder="little"
        )
        block_popcounts = (
            np.bitwise_count(bitmap.view("<u8")).reshape(-1, WORDS_PER_RANK).sum(axis=1)
        )
        level.update(
            continues=bitmap.tobytes(),
            ranks=lengths_to_offsets(block_popcounts)[:-1].astype("<u4").tobytes(),
        )
        ids = ids.take(np.flatnonzero(has_next_chunk))
    return levels


def decode_at(levels: Sequence[Mapping], positions: np.ndarray) -> np.ndarray:
    """Decode the ids at ``positions``. Each id costs one chunk read, one bit test and one rank query per level used."""
    ids = np.zeros(len(positions), np.uint64)
    active_indices = np.arange(len(positions))
    shift = 0
    for level in levels:
        width = level["width"]
        word_index, slot = np.divmod(positions, 64 // width)
        chunks = np.frombuffer(level["chunks"], "<u8")[word_index] >> (
            slot * width
        ).astype(np.uint64)
        ids[active_indices] |= (chunks & np.uint64((1 << width) - 1)) << np.uint64(
            shift
        )
        if level["continues"]:
            has_next_chunk = (
                np.frombuffer(level["continues"], np.uint8)[positions // 8]
                >> positions % 8
                & 1
                == 1
            )
            active_indices = active_indices[has_next_chunk]
            positions = _rank(level, positions[has_next_chunk])
            shift = shift + width
    return ids.astype(np.uint32)


def scan(levels: Sequence[Mapping], count: int) -> np.ndarray:
    """Decode all ``count`` ids in order. Each level is read sequentially, so no rank queries are needed."""
    level, width = levels[0], levels[0]["width"]
    chunks = np.frombuffer(level["chunks"], "<u8")[:, None] >> _chunk_shifts(width)
    ids = chunks.ravel()[:count].astype(np.uint32) & np.uint32((1 << width) - 1)
    if level["continues"]:
        bits = np.unpackbits(
            np.frombuffer(level["continues"], np.uint8), bitorder="little"
        )
        continued_indices = np.flatnonzero(bits.view(bool))
        ids[continued_indices] |= scan(levels[1:], len(continued_indices)) << np.uint32(
            width
        )
    return ids


def optimal_chunk_widths(ids: np.ndarray) -> list[int]:
    """Return the chunk widths that minimize the encoded size, using dynamic programming from the highest bit down."""
    max_bits = max(1, int(ids.max(initial=0)).bit_length())
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(ids >= 1 << low) if low else len(ids)
        best[low] = min(
            (
                num_chunks
                * (
                    64 / (64 // (high - low))
                    + _BITMAP_BITS_PER_ENTRY * (high < max_bits)
                )
                + bits,
                [high - low, *widths],
            )
            for high, (bits, widths) in best.items()
        )
    return best[0][1]


def _rank(level: Mapping, positions: np.ndarray) -> np.ndarray:
    block, bit_offset = np.divmod(positions, 64 * WORDS_PER_RANK)
    words = np.frombuffer(level["continues"], "<u8").reshape(-1, WORDS_PER_RANK)[block]
    prefix_lengths = np.clip(
        bit_offset[:, None] - 64 * np.arange(WORDS_PER_RANK), 0, 64
    ).astype(np.uint64)
    prefix_popcounts = np.bitwise_count(words) - np.bitwise_count(
        words >> prefix_lengths
    )
    return np.frombuffer(level["ranks"], "<u4")[block] + prefix_popcounts.sum(
        axis=1, dtype=np.int64
    )


def _pack_chunks(chunks: np.ndarray, width: int) -> bytes:
    slots = _pad_to_multiple(chunks, 64 // width).reshape(-1, 64 // width).T
    return (
        sum(slot << shift for slot, shift in zip(slots, _chunk_shifts(width)))
        .astype("<u8")
        .tobytes()
    )


def _chunk_shifts(width: int) -> np.ndarray:
    return np.arange(64 // width, dtype=np.uint64) * np.uint64(width)


def _pad_to_multiple(values: np.ndarray, multiple: int) -> np.ndarray:
    return np.pad(values, (0, -len(values) % multiple))
