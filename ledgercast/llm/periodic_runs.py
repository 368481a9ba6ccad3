"""Detect and collapse periodic runs: consecutively repeated word sequences, typical of spam and looping model output."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgercast.llm.arrays import (
    lengths_to_offsets,
    iter_document_batches,
    list_array,
    concat_ranges,
    runs,
    slice_by_text_bytes,
)
from ledgercast.llm.corpus import WHITESPACE_CHARS, select_texts
from ledgercast.llm.lyndon import find_maximal_repetitions

RUNS_SCHEMA = """
    doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>,
    collapsed string"""

_WORD_END = re.compile(rf"(?<=[^{WHITESPACE_CHARS}])(?![^{WHITESPACE_CHARS}])")


def find_runs(docs: DataFrame, min_words: int = 6, min_exponent: int = 4) -> DataFrame:
    """Return each document's ``n_words``, its ``runs`` ordered by start and period, and its ``collapsed`` text.

    Words are whitespace-delimited, compared exactly and indexed from 0. A run is a maximal span of at least
    ``min_words`` words that repeats its smallest ``period`` at least ``min_exponent`` times. Runs may overlap and nest.
    The collapsed text drops every word that falls after the first period of any run and joins the rest with single
    spaces.

    Rows are processed independently, without a shuffle, so duplicate rows and rows with a null id each get a result.
    Null or blank text has no runs and collapses to an empty string. Time and memory are O(n log n) in the text length.
    """
    if min_exponent < 2:
        raise ValueError("A run has at least two periods.")

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text in iter_document_batches(batches):
            words, doc_index = _words(text)
            start, length, period, keep_mask = _find_runs_and_keep_mask(
                words, doc_index, min_words, min_exponent
            )

            n_words, n_kept, n_runs = (
                np.bincount(rows, minlength=len(text))
                for rows in (doc_index, doc_index[keep_mask], doc_index[start])
            )
            start_in_doc = start - lengths_to_offsets(n_words)[doc_index[start]]
            run_structs = pa.StructArray.from_arrays(
                [start_in_doc, length, period], ["start", "length", "period"]
            )
            collapsed = pc.binary_join(
                list_array(words.filter(keep_mask), n_kept), pa.scalar(" ", words.type)
            )
            columns = {
                "doc_id": doc_ids,
                "n_words": n_words,
                "runs": list_array(run_structs, n_runs),
                "collapsed": collapsed,
            }
            yield pa.record_batch(columns)

    return select_texts(docs).mapInArrow(scan_batches, RUNS_SCHEMA)


def collapse_runs(
    docs: DataFrame, min_words: int = 6, min_exponent: int = 4
) -> DataFrame:
    """Truncate each run in ``text`` to its first period, preserving all rows, columns and remaining whitespace.

    Removes the words that :func:`find_runs` omits from its collapsed text, each with its preceding whitespace. Null
    texts and texts without runs are unchanged. Rows are processed independently, without a shuffle.
    """
    if min_exponent < 2:
        raise ValueError("A run has at least two periods.")

    def collapse_texts(text: pa.Array) -> list[str | None]:
        words, doc_index = _words(text.fill_null(""))
        start, _, _, keep_mask = _find_runs_and_keep_mask(
            words, doc_index, min_words, min_exponent
        )
        result = text.to_pylist()
        offsets = lengths_to_offsets(np.bincount(doc_index, minlength=len(text)))
        for row in np.unique(doc_index[start]).tolist():
            *words_with_whitespace, trailing_whitespace = _WORD_END.split(result[row])
            result[row] = (
                "".join(
                    compress(
                        words_with_whitespace,
                        keep_mask[offsets[row] : offsets[row + 1]],
                    )
                )
                + trailing_whitespace
            )
        return result

    @arrow_udf("string")
    def collapse_udf(text: pa.Array) -> pa.Array:
        return pa.array(
            [
                value
                for chunk in slice_by_text_bytes(text.fill_null(""))
                for value in collapse_texts(text[chunk])
            ],
            text.type,
        )

    return docs.withColumn("text", collapse_udf("text"))


def find_candidate_spans(
    word_ids: np.ndarray, doc_index: np.ndarray, min_words: int, min_exponent: int
) -> np.ndarray:
    """Return the starts and lengths of the spans that could contain a run.

    In a run of e periods, every bigram occurs at least e - 1 times, so no run can cross a bigram that is less frequent
    in its document. This splits ordinary prose into fragments too short to contain a run.
    """
    base = word_ids.max(initial=0) + 1
    bigram_keys = (doc_index[1:] * base + word_ids[:-1]) * base + word_ids[1:]
    _, bigram_ids, counts = np.unique(
        bigram_keys, return_inverse=True, return_counts=True
    )
    is_candidate = (counts[bigram_ids] >= min_exponent - 1) & (
        doc_index[1:] == doc_index[:-1]
    )
    starts, n_bigrams = runs(is_candidate)
    return np.stack((starts, n_bigrams + 1))[
        :, is_candidate[starts] & (n_bigrams + 1 >= min_words)
    ]


def _find_runs_and_keep_mask(
    words: pa.Array, doc_index: np.ndarray, min_words: int, min_exponent: int
) -> tuple[np.ndarray, ...]:
    """Return run starts, lengths and periods, and a mask that is false for words after the first period of any run."""
    word_ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    start, length, period = _find_document_runs(
        word_ids, doc_index, min_words, min_exponent
    )
    keep_mask = np.ones(len(words), dtype=bool)
    keep_mask[concat_ranges(start + period, length - period)] = False
    return start, length, period, keep_mask


def _find_document_runs(
    word_ids: np.ndarray, doc_index: np.ndarray, min_words: int, min_exponent: int
) -> np.ndarray:
    """Return run starts, lengths and periods. Candidate spans are concatenated with unique sentinels and searched once."""
    starts, lengths = find_candidate_spans(word_ids, doc_index, min_words, min_exponent)
    source_indices = concat_ranges(starts, lengths + 1)
    concatenated = word_ids.take(source_indices, mode="clip")
    concatenated[np.cumsum(lengths + 1) - 1] = -1 - np.arange(len(starts))
    start, length, period = find_maximal_repetitions(
        concatenated, min_words, min_exponent
    ).T
    return np.stack((source_indices[start], length, period))


def _words(text: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return the flattened words with the row index of each."""
    tokens = pc.ascii_split_whitespace(text)
    is_word = pc.greater(pc.binary_length(tokens.flatten()), 0)
    return (
        tokens.flatten().filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )
