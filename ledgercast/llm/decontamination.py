"""Benchmark decontamination: retrieve test items for every training passage by BM25, then verify the overlap."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log1p,
    pmod,
    size,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    changes,
    distinct,
    iter_document_batches,
    lookup_sorted,
    flatten_lists,
    list_array,
    parent_indices,
    slice_by_size,
    concat_ranges,
)
from ledgercast.llm.corpus import (
    lookup,
    broadcast_with_worker_cache,
    stored,
    select_texts,
)
from ledgercast.llm.wand import TieredIndex
from ledgercast.llm.words import hash_alphanumeric_tokens, hash_ngrams

LEAK_SCHEMA = """
    doc_id bigint, item_id bigint, passage_start bigint, bm25 double, overlap double, question_overlap double,
    answer_overlap double"""
# Hits are verified in batches of about this many item words.
_WORD_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and index settings for leak detection.

    A passage retrieves every item whose BM25 score (``k1``, ``b``), normalized by the item's score against itself, is
    at least ``min_score``. The item has leaked if at least ``min_overlap`` of its question and answer words are covered
    by n-grams of ``gram`` words that also occur in the passage; a shorter question or answer must match in full. Words
    are case-insensitive alphanumeric tokens.

    A question or answer of at least ``min_part_words`` words is also retrieved and verified separately, with stricter
    thresholds, so that a long answer cannot mask a leaked question or vice versa. Items with fewer than
    ``min_item_words`` words are skipped because they match by chance; :func:`find_short_items` lists them.

    Items are bucketed by length: up to ``short_item_words`` words, up to four times that, and so on. A bucket's
    passages overlap by the length of its longest item, so every item fits entirely within one passage, and long items
    increase the passage size only for their own bucket.

    Each broadcast index holds about ``index_words`` words. A larger benchmark is sharded, with one corpus scan per
    shard.
    """

    min_score: float = 0.5
    min_overlap: float = 0.5
    min_question_overlap: float = 0.7
    min_answer_overlap: float = 0.8
    min_part_words: int = 8
    min_item_words: int = 5
    gram: int = 4
    k1: float = 1.2
    b: float = 0.75
    short_item_words: int = 128
    index_words: int = 1_000_000

    def strides(self, item_lengths: Iterable[int]) -> list[int]:
        """Return each length bucket's passage stride in words (its longest item length), in ascending order."""
        max_length_by_bucket = {
            (((n - 1) // self.short_item_words).bit_length() + 1) // 2: n
            for n in sorted(item_lengths)
        }
        return list(max_length_by_bucket.values())


def find_leaks(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and test item (``item_id``, ``question``, ``answer``) that has leaked into it.

    Each row describes the passage with the highest overlap (the first on a tie): its starting word offset, its
    normalized ``bm25`` score, and the overlap ratios for the whole item, its question and its answer (null if that part
    has no words). The corpus is scanned but never shuffled. Every row is searched, including duplicates and rows
    without an id. Items that are too short never match.
    """
    indexed_items, n_words = _compute_item_impacts(items, settings)
    # Safe to collect: items totalling n words have fewer than sqrt(2n) distinct lengths.
    strides = settings.strides(indexed_items.agg(collect_set(size("words"))).first()[0])
    num_shards = max(1, math.ceil(n_words / settings.index_words))
    shard_id = pmod(col("item"), lit(num_shards))
    leak_dfs = [
        _search(
            select_texts(docs),
            indexed_items.where(shard_id == shard).toArrow(),
            strides,
            settings,
        )
        for shard in range(num_shards)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Drop documents that contain a leaked test item, leaving the other rows unchanged.

    Rows with the same ``doc_id``, including null, are kept or dropped together.
    """
    contaminated_ids = find_leaks(docs, items, settings).select("doc_id").distinct()
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def find_short_items(
    items: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the ``item_id`` and ``n_words`` of items that are too short to search for."""
    word_counts = _hash_items(items).select("item_id", size("words").alias("n_words"))
    return word_counts.where(col("n_words") < settings.min_item_words)


class ItemIndex:
    """Worker-side inverted index over the items of one ``stride``, with the word hashes needed to verify hits."""

    def __init__(self, items: pa.Table, stride: int, settings: LeakSettings):
        self._stride, self._settings = stride, settings
        # Longer items have lower impacts, so sorting by length keeps block bounds tight and makes the posting list
        # bounds decay quickly.
        items = items.take(np.argsort(flatten_lists(items["words"])[1], kind="stable"))
        self._item_ids = items["item_id"].to_pylist()
        question_lengths = items["question_length"].to_numpy()
        words, lengths = flatten_lists(items["words"])
        self._words = words.view(np.uint64)

        # Three fields per item: the whole item, its question and its answer. Each field that meets its minimum length
        # becomes an index entry, and a higher overlap threshold raises its score threshold by the same amount.
        self._least = np.array(
            (
                settings.min_overlap,
                settings.min_question_overlap,
                settings.min_answer_overlap,
            )
        )
        self._sizes = np.column_stack(
            (lengths, question_lengths, lengths - question_lengths)
        )
        self._starts = lengths_to_offsets(lengths)[:-1, None] + np.outer(
            question_lengths, (0, 0, 1)
        )
        self._searched = self._sizes >= (
            settings.min_item_words,
            settings.min_part_words,
            settings.min_part_words,
        )
        self._searched[:, 1:] &= self._sizes[:, 1:] < self._sizes[:, :1]
        self._item_of_entry, fields = np.nonzero(self._searched)
        self._strictness = np.maximum(
            1, 1 + (self._least - self._least[0]) / settings.min_score
        )[fields]
        self._index = TieredIndex(*self._postings(items), settings.min_score)

    def leaks(
        self, doc_ids: pa.Array, words: np.ndarray, word_counts: np.ndarray
    ) -> list[tuple]:
        """Return ``LEAK_SCHEMA`` rows for a batch of documents, given their flattened word hashes and word counts."""
        doc_offsets = lengths_to_offsets(word_counts)
        stride = self._stride
        passage_counts = np.maximum(1, -(-word_counts // stride) - 1)
        doc = parent_indices(passage_counts)
        offset = concat_ranges(0, passage_counts) * stride
        starts = doc_offsets[doc] + offset
        ends = np.minimum(starts + 2 * stride, doc_offsets[doc + 1])

        term_ids = lookup_sorted(self._index.terms, words)
        in_vocab_positions = np.flatnonzero(term_ids >= 0)
        query_starts = np.searchsorted(in_vocab_positions, starts)
        query_lengths = np.searchsorted(in_vocab_positions, ends) - query_starts
        hits = self._index.search(
            parent_indices(query_lengths),
            term_ids[in_vocab_positions][concat_ranges(query_starts, query_lengths)],
        )
        if not hits:
            return []

        # Deduplicate hits by (passage, item), keeping the highest score, so that each pair is verified only once.
        passage, entry, score = map(np.array, zip(*hits))
        item, score = self._item_of_entry[entry], np.minimum(
            score * self._strictness[entry], 1.0
        )
        best_hits = _argmax_by_key(score, passage, item)
        passage, item, score = passage[best_hits], item[best_hits], score[best_hits]
        overlaps = np.concatenate(
            [
                self._overlaps(
                    item[batch], words, starts[passage[batch]], ends[passage[batch]]
                )
                for batch in slice_by_size(np.full(len(item), stride), _WORD_BATCH_SIZE)
            ]
        )
        verified_hits = np.flatnonzero(
            (self._searched[item] & (overlaps >= self._least)).any(axis=1)
        )
        return [
            (
                doc_ids[doc[passage[hit]]].as_py(),
                self._item_ids[item[hit]],
                int(offset[passage[hit]]),
                score[hit],
            )
            + tuple(
                None if math.isnan(ratio) else ratio for ratio in overlaps[hit].tolist()
            )
            for hit in verified_hits[
                _argmax_by_key(
                    overlaps[verified_hits, 0],
                    doc[passage[verified_hits]],
                    item[verified_hits],
                )
            ]
        ]

    def _postings(self, items: pa.Table) -> tuple[np.ndarray, ...]:
        """Build (term, entry, impact) postings, normalizing the item's impacts by each entry's self-score."""
        hashes, counts = flatten_lists(items["terms"])
        vocab, term = np.unique(hashes.view(np.uint64), return_inverse=True)
        keys = parent_indices(counts) << 32 | term
        sizes = self._sizes[self._searched]
        pairs = distinct(
            parent_indices(sizes) << 32
            | lookup_sorted(
                vocab, self._words[concat_ranges(self._starts[self._searched], sizes)]
            )
        )
        entry = pairs >> 32
        term = pairs & 0xFFFFFFFF
        order = np.argsort(keys)
        impact = flatten_lists(items["impacts"])[0][
            order[lookup_sorted(keys[order], self._item_of_entry[entry] << 32 | term)]
        ]
        return (
            vocab[term],
            entry,
            impact / (np.bincount(entry, impact) * self._strictness)[entry],
        )

    def _overlaps(
        self, item: np.ndarray, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the whole-item, question and answer overlap ratios per (item, passage) pair; NaN for empty fields."""
        sizes = self._sizes[item]
        ngram_sizes = np.minimum(self._settings.gram, sizes) * (0, 1, 1)
        covered = np.zeros(sizes.shape)
        for n in np.unique(ngram_sizes[ngram_sizes > 0]).tolist():
            hit, field = np.nonzero(ngram_sizes == n)
            passage_ngrams = _hash_span_ngrams(
                words, starts[hit], ends[hit] - starts[hit], n
            )[0]
            field_ngrams, span_ids, positions = _hash_span_ngrams(
                self._words, self._starts[item[hit], field], sizes[hit, field], n
            )
            is_match = lookup_sorted(np.sort(passage_ngrams), field_ngrams) >= 0
            newly_covered = np.where(
                changes(span_ids[is_match]),
                n,
                np.minimum(np.diff(positions[is_match], prepend=0), n),
            )
            covered[hit, field] = np.bincount(
                span_ids[is_match], newly_covered, len(hit)
            )
        covered[:, 0] = covered.sum(axis=1)
        return covered / np.where(sizes > 0, sizes, np.nan)


def _hash_span_ngrams(
    words: np.ndarray, starts: np.ndarray, sizes: np.ndarray, n: int
) -> tuple[np.ndarray, ...]:
    """Return the span-specific hash, span index and start position of every n-gram in the given spans."""
    counts = np.maximum(sizes - n + 1, 0)
    span_ids = parent_indices(counts)
    positions = concat_ranges(starts, counts)
    return (
        hash_ngrams(words, positions, n) + span_ids.astype(np.uint64),
        span_ids,
        positions,
    )


def _argmax_by_key(values: np.ndarray, *keys: np.ndarray) -> np.ndarray:
    """Return the index of the maximum value in each key group (the first on a tie), ordered by key."""
    order = np.lexsort((-values, *keys[::-1]))
    return order[changes(*(key[order] for key in keys))]


def _build_item_indexes(
    items: pa.Table, strides: list[int], settings: LeakSettings
) -> list[ItemIndex]:
    length_buckets = np.searchsorted(strides, flatten_lists(items["words"])[1])
    return [
        ItemIndex(items.filter(length_buckets == bucket), strides[bucket], settings)
        for bucket in np.unique(length_buckets)
    ]


def _search(
    docs: DataFrame, items: pa.Table, strides: list[int], settings: LeakSettings
) -> DataFrame:
    get_indexes = broadcast_with_worker_cache(
        docs.sparkSession,
        items,
        lambda table: _build_item_indexes(table, strides, settings),
    )
    schema = StructType.fromDDL(LEAK_SCHEMA)
    row_type = pa.struct(to_arrow_schema(schema))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text in iter_document_batches(batches):
            words, word_counts = hash_alphanumeric_tokens(text)
            leaks = [
                leak
                for index in get_indexes()
                for leak in index.leaks(doc_ids, words, word_counts)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(leaks, row_type))

    return stored(docs.mapInArrow(search_partition, schema), "leaks")


def _hash_items(items: DataFrame) -> DataFrame:
    """Return each distinct ``item`` with its hashed ``words``; the first ``question_length`` are the question's."""

    @arrow_udf("array<bigint>")
    def hash_words(text: pa.Array) -> pa.Array:
        hashes, counts = hash_alphanumeric_tokens(text.fill_null(""))
        return list_array(hashes.view(np.int64), counts)

    hashed_cols = [hash_words(col(name)).alias(name) for name in ("question", "answer")]
    items = items.select(col("item_id").cast("long"), *hashed_cols)
    return items.distinct().select(
        xxhash64("item_id", "question", size("question"), "answer").alias("item"),
        "item_id",
        size("question").alias("question_length"),
        concat("question", "answer").alias("words"),
    )


def _compute_item_impacts(
    items: DataFrame, settings: LeakSettings
) -> tuple[DataFrame, int]:
    """Return the items with their ``words``, ``terms`` and BM25 ``impacts`` (summing to 1), and the total word count."""
    items = stored(_hash_items(items), "test-items").where(size("words") > 0)
    n_items, n_words = items.agg(
        count("*"), coalesce(F.sum(size("words")), lit(0))
    ).first()

    postings = items.select(
        "item", size("words").alias("length"), explode("words").alias("term")
    )
    postings = postings.groupBy("item", "length", "term").agg(
        count("*").alias("frequency")
    )
    idf = log1p((n_items - count("*") + 0.5) / (count("*") + 0.5))
    postings = lookup(
        postings,
        postings.groupBy("term").agg(idf.alias("idf")),
        "term",
        spread_by="item",
    )
    length_norm = settings.k1 * (
        1 - settings.b + settings.b * col("length") * n_items / max(n_words, 1)
    )
    weight = (
        col("idf")
        * col("frequency")
        * (settings.k1 + 1)
        / (col("frequency") + length_norm)
    )
    item_terms = postings.groupBy("item").agg(
        collect_list(struct("term", weight.alias("weight"))).alias("postings"),
        F.sum(weight).alias("own_score"),
    )
    impacts = transform("postings.weight", lambda x: x / col("own_score"))
    item_terms = item_terms.select(
        "item", col("postings.term").alias("terms"), impacts.alias("impacts")
    )
    return stored(items.join(item_terms, "item"), "test-item-index"), n_words
