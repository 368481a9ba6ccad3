"""Exact substring deduplication across documents, using one suffix array per block.

A *window* is the first ``length`` bytes of a suffix. Its *minimizer* (the ``anchor`` column) is the smallest hash among
its shorter substrings, so equal windows have equal minimizers and adjacent windows usually share one. A *piece* is a
contiguous span of a document whose windows all have the same minimizer.

1. Count the minimizers. A piece with a unique minimizer has no duplicates, so its text is never shuffled or sorted.
2. Partition the remaining pieces into blocks by minimizer. Each task builds a block's suffix array, in which equal
   windows are adjacent, and flags the windows that also occur in a document with a smaller ``doc_id``.
3. Join the flagged windows back to their documents and remove them.

Hashes are only used for partitioning. Duplicates are detected by comparing bytes, so hash collisions are harmless.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    substring,
)

from ledgercast.llm.arrays import (
    GOLDEN_RATIO_64,
    binary_array,
    lengths_to_offsets,
    changes,
    iter_document_batches,
    sliding_uint64,
    flatten_text_bytes,
    flatten_lists,
    list_array,
    parent_indices,
    concat_ranges,
    runs,
    mix64,
    slice_by_text_bytes,
)
from ledgercast.llm.corpus import lookup, deduplicate_by_id, stored, select_texts
from ledgercast.llm.suffix_array import SuffixSorter, suffix_prefixes
from ledgercast.session import get_task_count

_HASH_BATCH_SIZE = 1 << 15
_ANCHOR_FIELDS = {"doc_id": "bigint", "start": "int", "windows": "int", "anchor": "int"}


@dataclass(frozen=True)
class SubstringDedupSettings:
    """``length`` is the minimum duplicate size in bytes. A task sorts about ``block_bytes`` of text at a time."""

    length: int = 50
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if self.length < 8:
            raise ValueError("Repeats must be at least 8 bytes long.")


def remove_duplicate_substrings(
    docs: DataFrame, settings: SubstringDedupSettings = SubstringDedupSettings()
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a smaller id.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Matches never cross document boundaries,
    and substrings repeated only within one document are kept. Texts shorter than a window are unchanged. Rows with a
    null id are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans (``start``, ``end``) and
    the ``kept`` bytes. Span boundaries may split a multi-byte character.
    """
    docs = deduplicate_by_id(select_texts(docs))
    length = settings.length
    minimizers = stored(_find_shared_minimizers(docs, settings), "shared-anchors")
    piece_bytes = minimizers.agg(F.sum(col("windows") + length - 1)).first()[0] or 0
    pieces = stored(_pieces(docs, minimizers, length), "pieces")
    return _remove_spans(
        docs, _find_duplicate_windows(pieces, piece_bytes, settings), length
    )


def window_minimizers(content: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum hash in each window, taken over its substrings of ``max(8, length // 2)`` bytes."""
    width = max(8, length // 2)
    count = len(content) - width + 1
    words = sliding_uint64(content).copy()
    hashes = np.zeros(count, np.uint64)
    for offset in (*range(0, width - 8, 8), width - 8):
        hashes += words[offset : offset + count]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    covered = 1
    while step := min(covered, length - width + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def min_doc_per_window(
    content: np.ndarray, positions: np.ndarray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each position, the smallest document id among all given positions with an equal window."""
    windows = suffix_prefixes(content, length)
    index_by_position = np.zeros(len(content), np.int32)
    index_by_position[positions] = np.arange(len(positions))
    order = []
    is_group_start = []
    previous = positions[:0]
    for bucket in SuffixSorter(content).buckets(positions):
        order.append(index_by_position[bucket])
        is_group_start.append(
            changes(windows[np.concatenate((previous, bucket))])[len(previous) :]
        )
        previous = bucket[-1:]
    order = np.concatenate(order)
    is_group_start = np.concatenate(is_group_start)
    min_doc_ids = np.empty_like(doc_ids)
    min_doc_ids[order] = np.minimum.reduceat(
        doc_ids[order], np.flatnonzero(is_group_start)
    )[np.cumsum(is_group_start) - 1]
    return min_doc_ids


def _split_by_minimizer(text: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Split texts into pieces and return the row index, start offset, window count and minimizer of each."""
    content, bounds = flatten_text_bytes(text)
    # A window starting at or after this offset would run past the end of its text.
    ends = np.maximum(bounds[1:] - length + 1, bounds[:-1])
    forced_splits = np.sort(np.concatenate((bounds, ends)))
    piece_batches = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(content) - length + 1, _HASH_BATCH_SIZE):
        minimizers = window_minimizers(
            content[offset : offset + _HASH_BATCH_SIZE + length - 1], length
        )
        is_start = changes(minimizers)
        is_start[
            forced_splits[
                slice(*np.searchsorted(forced_splits, (offset, offset + len(is_start))))
            ]
            - offset
        ] = True
        starts = np.flatnonzero(is_start)
        piece_batches.append(
            (
                offset + starts,
                np.diff(starts, append=len(is_start)),
                mix64(minimizers[starts]).view(np.int64),
            )
        )
    starts, window_counts, minimizers = np.concatenate(piece_batches, axis=1)
    row = np.searchsorted(bounds, starts, side="right") - 1
    in_bounds = starts < ends[row]
    return (
        row[in_bounds],
        (starts - bounds[row])[in_bounds],
        window_counts[in_bounds],
        minimizers[in_bounds],
    )


def _find_shared_minimizers(
    docs: DataFrame, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the pieces whose minimizer occurs more than once.

    Piece metadata is shuffled as one row of arrays per input batch and count partition.
    """
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_partitions = max(
        get_task_count(docs.sparkSession),
        math.ceil(text_bytes / (4 * settings.block_bytes)),
    )

    def partition_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text in iter_document_batches(batches, settings.block_bytes):
            row, start, window_counts, minimizers = _split_by_minimizer(
                text, settings.length
            )
            doc_id = doc_ids.to_numpy()[row]
            partition_ids = _assign_count_partition(
                minimizers, doc_id[:1], num_partitions
            )
            order = np.argsort(
                partition_ids.astype(np.min_scalar_type(num_partitions)), kind="stable"
            )
            run_starts, sizes = runs(partition_ids[order])
            fields = (
                doc_id,
                start.astype(np.int32),
                window_counts.astype(np.int32),
                minimizers.astype(np.int32),
            )
            list_columns = [list_array(field[order], sizes) for field in fields]
            yield pa.record_batch(
                [partition_ids[order[run_starts]], *list_columns],
                names=["group", *_ANCHOR_FIELDS],
            )

    def filter_shared_pieces(table: pa.Table) -> pa.Table:
        pieces = pa.table(
            {name: pc.list_flatten(table[name]) for name in _ANCHOR_FIELDS}
        )
        packed_keys = np.sort(
            pieces["anchor"].to_numpy().astype(np.int64) << 32
            | np.arange(pieces.num_rows)
        )
        sizes = runs(packed_keys >> 32)[1]
        return pieces.take(
            np.sort(packed_keys[np.repeat(sizes > 1, sizes)] & 0xFFFFFFFF)
        )

    packed_schema = ", ".join(
        [
            "group bigint",
            *(f"{name} array<{dtype}>" for name, dtype in _ANCHOR_FIELDS.items()),
        ]
    )
    flat_schema = ", ".join(f"{name} {dtype}" for name, dtype in _ANCHOR_FIELDS.items())
    return (
        docs.mapInArrow(partition_pieces, packed_schema)
        .groupBy("group")
        .applyInArrow(filter_shared_pieces, flat_schema)
    )


def _assign_count_partition(
    minimizers: np.ndarray, salt: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Return the partition in which each piece is counted, salting hot minimizers to limit skew.

    Two pieces are enough to show that a minimizer repeats. When a batch has at least four with the same minimizer,
    all but two go to a salted partition.
    """
    partition_ids = (minimizers >> 32) % num_partitions
    order = np.argsort(minimizers)
    sizes = runs(minimizers[order])[1]
    salted_indices = order[
        (concat_ranges(0, sizes) >= 2) & np.repeat(sizes >= 4, sizes)
    ]
    partition_ids[salted_indices] = (
        mix64(minimizers[salted_indices] ^ salt) % num_partitions
    )
    return partition_ids


def _join_rows_per_document(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Collect ``rows`` into one array per column and document, and join the arrays to ``docs``.

    The arrays are bounded in size because a document has fewer rows than bytes.
    """
    list_columns = [
        collect_list(name).alias(name) for name in rows.columns if name != "doc_id"
    ]
    return docs.join(
        rows.repartition("doc_id").groupBy("doc_id").agg(*list_columns), "doc_id", how
    )


def _pieces(docs: DataFrame, minimizers: DataFrame, length: int) -> DataFrame:
    """Extract the text of each piece that has a shared minimizer."""

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_text_bytes(batch["text"], 1 << 18)
        ):
            (content, bounds), (start, counts) = flatten_text_bytes(
                rows["text"]
            ), flatten_lists(rows["start"])
            row = parent_indices(counts)
            sizes = flatten_lists(rows["windows"])[0] + length - 1
            piece = binary_array(
                content[concat_ranges(bounds[row] + start, sizes)], sizes
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(row),
                    "start": start,
                    "anchor": rows["anchor"].flatten(),
                    "piece": piece,
                }
            )

    return _join_rows_per_document(docs, minimizers, "inner").mapInArrow(
        extract_pieces, "doc_id bigint, start int, anchor int, piece binary"
    )


def _find_duplicate_windows(
    pieces: DataFrame, piece_bytes: int, settings: SubstringDedupSettings
) -> DataFrame:
    """Return the runs of windows that also occur in an earlier document, as ``doc_id``, ``start`` and ``windows``.

    A block skewed by a very common passage is salted into several parts that are sorted separately. Windows with no
    earlier match in their own part are marked ``undecided`` and compared across parts in a second pass.
    """
    length = settings.length
    num_tasks = get_task_count(pieces.sparkSession)
    num_blocks = max(num_tasks, math.ceil(piece_bytes / settings.block_bytes))
    pieces = pieces.withColumn("block", pmod("anchor", lit(num_blocks))).drop("anchor")
    num_parts = F.round(F.sum(F.length("piece")) / settings.block_bytes).cast("int")
    block_sizes = pieces.groupBy("block").agg(num_parts.alias("parts"))
    skewed_blocks = stored(block_sizes.filter("parts > 1"), "swollen-blocks")
    salt = coalesce(pmod(F.hash("doc_id", "start"), col("parts")) + 1, lit(0))
    salted_pieces = pieces.join(skewed_blocks, "block", "left").select(
        "block", salt.alias("part"), "doc_id", "start", "piece"
    )

    def find_duplicates(block: pa.Table) -> pa.Table:
        return _find_block_duplicates(
            block, length, whole=block["part"][0].as_py() == 0
        )

    grouped = salted_pieces.repartition(num_tasks, "block", "part").groupBy(
        "block", "part"
    )
    candidates = stored(
        grouped.applyInArrow(
            find_duplicates, "doc_id bigint, start int, windows int, undecided binary"
        ),
        "repeats",
    )

    offset = col("offset")
    undecided = candidates.filter("undecided IS NOT NULL").selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS offset"
    )
    undecided = undecided.select(
        "doc_id",
        (col("start") + offset).alias("start"),
        substring("undecided", offset + 1, lit(length)).alias("window"),
    )
    min_doc_ids = undecided.groupBy("window").agg(F.min("doc_id").alias("earliest"))
    cross_part_duplicates = lookup(
        undecided, min_doc_ids, "window", spread_by="doc_id"
    ).filter("doc_id > earliest")
    local_duplicates = candidates.filter("undecided IS NULL").drop("undecided")
    return local_duplicates.unionByName(
        cross_part_duplicates.select("doc_id", "start", lit(1).alias("windows"))
    )


def _find_block_duplicates(block: pa.Table, length: int, whole: bool) -> pa.Table:
    """Sort a block's windows and return the runs of duplicates. Identical pieces are sorted only once.

    If ``whole`` is false, the input is one part of a skewed block, and the other runs are also returned with their
    text in ``undecided``.
    """
    pieces = block["piece"].combine_chunks().dictionary_encode()
    (content, bounds), piece_ids = (
        flatten_text_bytes(pieces.dictionary),
        pieces.indices.to_numpy(),
    )
    doc_id = block["doc_id"].to_numpy()
    window_counts = np.diff(bounds) - length + 1
    min_doc_by_piece = np.full(len(window_counts), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_by_piece, piece_ids, doc_id)
    positions = concat_ranges(bounds[:-1], window_counts)
    min_doc_by_window = min_doc_per_window(
        content, positions, np.repeat(min_doc_by_piece, window_counts), length
    )

    row = parent_indices(window_counts[piece_ids])
    window_ids = concat_ranges(
        lengths_to_offsets(window_counts)[piece_ids], window_counts[piece_ids]
    )
    is_duplicate = min_doc_by_window[window_ids] < doc_id[row]
    run_starts, run_lengths = runs(row, is_duplicate)
    if whole:
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
    row = row[run_starts]
    position = positions[window_ids[run_starts]]
    is_duplicate = is_duplicate[run_starts]
    sizes = np.where(is_duplicate, 0, run_lengths + length - 1)
    return pa.table(
        {
            "doc_id": doc_id[row],
            "start": (
                block["start"].to_numpy()[row] + position - bounds[piece_ids[row]]
            ).astype(np.int32),
            "windows": run_lengths.astype(np.int32),
            "undecided": pc.if_else(
                is_duplicate,
                None,
                binary_array(content[concat_ranges(position, sizes)], sizes),
            ),
        }
    )


def _remove_spans(docs: DataFrame, duplicates: DataFrame, length: int) -> DataFrame:
    def merge_and_remove_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_text_bytes(batch["text"])
        ):
            (content, bounds), (start, counts) = flatten_text_bytes(
                rows["text"]
            ), flatten_lists(rows["start"])
            row = parent_indices(counts)
            order = np.argsort(bounds[row] + start)
            begin = bounds[row] + start[order]
            end = np.maximum.accumulate(
                begin + flatten_lists(rows["windows"])[0][order] + length - 1
            )
            is_span_start = changes(row) | (begin > np.roll(end, 1))
            row = row[is_span_start]
            begin = begin[is_span_start]
            end = end[np.roll(is_span_start, -1)]

            keep_mask = np.ones(len(content), dtype=bool)
            keep_mask[concat_ranges(begin, end - begin)] = False
            n_bytes = np.diff(bounds)
            n_removed = np.bincount(row, end - begin, len(counts)).astype(np.int64)
            spans = pa.StructArray.from_arrays(
                [begin - bounds[row], end - bounds[row]], ["start", "end"]
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "n_bytes": n_bytes,
                    "removed": list_array(
                        spans, np.bincount(row, minlength=len(counts))
                    ),
                    "kept": binary_array(content[keep_mask], n_bytes - n_removed),
                }
            )

    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"
    return _join_rows_per_document(docs, duplicates, "left").mapInArrow(
        merge_and_remove_spans, schema
    )
