"""Tests for Lyndon arrays and periodic runs against brute-force implementations of their definitions."""

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgercast.llm.lyndon import lyndon_array, find_maximal_repetitions
from ledgercast.llm.periodic_runs import find_runs
from ledgercast.llm.queries import summarize_periodic_runs
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.samples import rows

NESTED_REPEATS_STRATEGY = st.recursive(
    st.lists(st.integers(0, 2), max_size=4),
    lambda inner: st.tuples(inner, st.integers(1, 5), inner).map(
        lambda parts: parts[0] * parts[1] + parts[2]
    ),
    max_leaves=6,
)


def brute_force_periodic_runs(words, min_words=6, min_exponent=4):
    """Find runs by checking every period at every position, keeping the smallest period for each span."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // min_exponent + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, end in boundaries.reshape(-1, 2).tolist():
            if end + period - start >= max(min_words, min_exponent * period):
                period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_run_removal(text, **limits):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = brute_force_periodic_runs(words, **limits)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return (
        len(words),
        runs,
        " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        ),
    )


def test_lyndon_array_matches_definition_for_all_short_sequences():
    for symbols in (
        list(word) for n in range(9) for word in product(range(3), repeat=n)
    ):
        positions = range(len(symbols))
        expected = [
            next(j for j in range(i + 1, len(symbols) + 1) if symbols[j:] < symbols[i:])
            - i
            for i in positions
        ]
        assert lyndon_array(symbols) == expected


@settings(deadline=None, max_examples=300)
@given(NESTED_REPEATS_STRATEGY, st.integers(2, 8), st.integers(2, 4))
def test_maximal_repetitions_match_brute_force(sequence, min_words, min_exponent):
    actual = find_maximal_repetitions(np.array(sequence, int), min_words, min_exponent)
    assert list(map(tuple, actual.tolist())) == brute_force_periodic_runs(
        sequence, min_words, min_exponent
    )


@pytest.mark.parametrize("limits", [{}, {"min_words": 2, "min_exponent": 2}])
def test_runs_match_reference_on_sample_and_adversarial_texts(
    corpus, sample_texts, limits
):
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    adversarial_texts = [
        "a " * 5,
        "a " * 5,
        "a\ta\na\x0ba\x0c a\r",
        "a A " * 3,
        "a " * 9,
        ("x " * 7 + "y z ") * 4,
        fibonacci[-1],
    ]
    docs = [
        *sample_texts.items(),
        *enumerate(adversarial_texts, 10**9),
        (-1, "a b " * 4 + "c a b " * 4),
    ]
    assert rows(find_runs(corpus(docs), **limits)) == sorted(
        (doc_id, *reference_run_removal(text, **limits)) for doc_id, text in docs
    )


def test_handles_edge_case_rows(corpus):
    actual = rows(find_runs(corpus(EDGE_CASE_ROWS)), "doc_id", "collapsed", "runs")
    expected = [
        (doc_id, re.sub(r"[ \t\n]+", " ", text or "").strip(" "), [])
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert summarize_periodic_runs(corpus([])).isEmpty()
    null_text_summary = summarize_periodic_runs(corpus([(1, None)]))
    assert rows(
        null_text_summary, "n_runs", "start", "runs_sha256 = collapsed_sha256"
    ) == [(0, None, True)]


def test_finds_long_nested_runs(corpus):
    unit = "la " * 30_000 + generate_text(5_000, seed=1).upper() + " "
    ((_, n_words, runs, collapsed),) = rows(
        find_runs(corpus([(1, "start " + unit * 4)]))
    )
    inner_runs = [(1 + 35_000 * repetition, 30_000, 1) for repetition in range(4)]
    assert (n_words, runs) == (
        140_001,
        [inner_runs[0], (1, 140_000, 35_000), *inner_runs[1:]],
    )
    assert collapsed == "start " + unit[3 * 29_999 : -1]


def test_summary_reports_earliest_longest_run(corpus):
    summary = summarize_periodic_runs(
        corpus([(1, "a " * 6 + "b c " * 4 + "b " + "d " * 9)])
    )
    assert rows(summary, "n_runs", "start", "length", "period", "exponent_milli") == [
        (3, 6, 9, 2, 4500)
    ]
