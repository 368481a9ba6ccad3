"""Tests for suffix sorting against a naive sort, and substring deduplication against a brute-force sliding window."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.queries import repeated_passages
from ledgercast.llm.substring_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
)
from ledgercast.llm.suffix_array import SuffixSorter
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    resolve_texts_by_id,
    perturb_text,
    generate_text,
)


def brute_force_substring_dedup(texts, length):
    seen, expected = set(), []
    for doc_id, content in sorted(
        (doc_id, text.encode()) for doc_id, text in texts.items()
    ):
        windows, duplicate_mask = [
            content[start : start + length]
            for start in range(len(content) - length + 1)
        ], bytearray(len(content))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        deduplicated = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask)
            if not is_duplicate
        )
        expected.append(
            (
                doc_id,
                len(content),
                [run.span() for run in re.finditer(b"x+", duplicate_mask)],
                deduplicated,
            )
        )
    return expected


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a\0\x80"]),
            st.integers(1, 150),
        ),
        max_size=6,
    ),
    st.sampled_from([7, 100, 10_000]),
    st.integers(1, 3),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_size, step):
    text = b"".join(unit * repeats for unit, repeats in runs)
    positions = np.arange(0, len(text), step)
    buckets = list(
        SuffixSorter(np.frombuffer(text, np.uint8)).buckets(positions, bucket_size)
    )
    assert np.concatenate(buckets).tolist() == sorted(
        positions, key=lambda start: text[start:]
    )
    assert max(map(len, buckets)) <= bucket_size


def test_handles_boundary_conditions_and_edge_case_rows(corpus):
    passage = "".join(random.Random(0).choices("abcdefgh", k=200))
    long_text = EDGE_CASE_ROWS[-1][1]
    texts = [
        passage[:120] + passage[:120],
        "<" + passage[:49] + ">",
        passage[10:60],
        "é" + passage[:50] + passage[60:110] + "é",
        passage[120:160],
        passage[160:],
        passage[120:],
        "x" * 49,
        "x" * 70_000,
        "é" * 40,
        "é" * 40 + "è",
        long_text[300_000:400_000],
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    assert sorted(
        remove_duplicate_substrings(corpus(rows)).collect()
    ) == brute_force_substring_dedup(resolve_texts_by_id(rows), 50)


@pytest.mark.parametrize("length", [8, 50])
def test_oversized_blocks_are_sorted_in_chunks(corpus, length):
    shared_passage = generate_text(12, "common")
    base_text = generate_text(80, "copied")
    texts = [
        (
            f"{generate_text(8, n)} {shared_passage} {generate_text(8, -n)}"
            if n % 3
            else perturb_text(base_text, 20, n)
        )
        for n in range(240)
    ]
    texts = dict(
        zip(
            random.Random(0).sample(range(1000), 242),
            [*texts, "ab" * 20_000, "ba" * 20_000],
        )
    )
    deduplicated_df = remove_duplicate_substrings(
        corpus(texts.items()), SubstringDedupSettings(length, block_bytes=3000)
    )
    assert sorted(deduplicated_df.collect()) == brute_force_substring_dedup(
        texts, length
    )


def test_empty_input(corpus):
    assert remove_duplicate_substrings(corpus([])).isEmpty()


def test_sample_data_matches_brute_force(spark, data_dir, sample_texts):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in brute_force_substring_dedup(
            sample_texts, 50
        )
    ]
    assert sorted(repeated_passages(spark, data_dir).collect()) == expected
