"""NumPy and Arrow helpers for the work that tasks do on whole batches of texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text that a task works on at once: small enough that arrays with an entry per byte stay in the processor's caches.
SLICE_BYTES = 1 << 19

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Masks that keep the lowest 0 to 8 bytes of a 64-bit value.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit values."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _HASH_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of these lengths starts when they are laid end to end, followed by their sum."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of lists with these lengths, the number of its list."""
    return np.repeat(np.arange(len(lengths)), lengths)


def changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row starts a run, by differing from the one before it."""
    differs = np.ones(len(columns[0]), dtype=bool)
    differs[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return differs


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and length of each run of equal rows."""
    starts = np.flatnonzero(changes(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    values = np.sort(values)
    return values[changes(values)]


def lookup_sorted(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The position of each value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut a sequence into slices whose sizes add up to at most ``limit``; a larger element stands alone."""
    bounds, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_text_bytes(text: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut a column of texts into slices of about ``limit`` bytes."""
    return slice_by_size(pc.binary_length(text).to_numpy(), limit)


def iter_document_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.Array, pa.Array]]:
    """The ids and texts of a task's documents, about ``limit`` bytes at a time."""
    for batch in batches:
        for portion in slice_by_text_bytes(batch["text"], limit):
            yield batch["doc_id"][portion], batch["text"][portion]


def flatten_text_bytes(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column of texts end to end, without a copy, and the bounds of each text in them."""
    text = text.cast(pa.large_binary())
    _, offsets, content = text.buffers()
    bounds = np.frombuffer(offsets, np.int64)[text.offset : text.offset + len(text) + 1]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sliding_uint64(
    content: np.ndarray, order: str = "<", beyond: int = 0
) -> np.ndarray:
    """For each position, and ``beyond`` more, the eight bytes from there as one integer. Zeros follow the end."""
    padded = np.concatenate((content, np.zeros(beyond + 8, np.uint8)))
    return np.ndarray(
        len(content) + beyond, dtype=f"{order}u8", buffer=padded, strides=(1,)
    )


def binary_array(content: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow column of byte strings with these lengths, cut from contiguous memory."""
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths)),
        pa.py_buffer(np.ascontiguousarray(content)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """An Arrow column of lists with these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists end to end, and the length of each list; a null list is empty."""
    return (
        pc.list_flatten(lists).to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )
