"""Tests for block-max WAND against exhaustive scoring, and for detecting leaks injected into synthetic documents."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from ledgercast.llm.decontamination import (
    LeakSettings,
    drop_contaminated,
    find_leaks,
    find_short_items,
)
from ledgercast.llm.queries import contaminated_documents
from ledgercast.llm.wand import InvertedIndex, TieredIndex
from tests.llm.samples import EDGE_CASE_ROWS, perturb_text, generate_text

ITEM_SCHEMA = "item_id bigint, question string, answer string"


@pytest.mark.parametrize("block_size", [1, 3, 16])
@pytest.mark.parametrize("threshold", [0.125, 0.5, 0.875])
def test_wand_retrieves_exactly_the_items_above_the_threshold(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 1 / np.arange(1, 61)
    impacts = (
        (rng.random((150, 60)) < term_probs + 0.05)
        * rng.integers(1, 16, (150, 60))
        / 64
    )
    queries = rng.random((200, 60)) < rng.random((200, 1))
    items, terms = np.nonzero(impacts)
    hits = InvertedIndex(terms, items, impacts[items, terms], block_size).search(
        *np.nonzero(queries), threshold
    )
    scores = queries @ impacts.T
    assert hits and sorted(hits) == [
        (*pair, scores[*pair]) for pair in np.argwhere(scores >= threshold)
    ]
    tiered_index = TieredIndex(terms, items, impacts[items, terms], threshold)
    assert sorted(tiered_index.search(*np.nonzero(queries))) == sorted(hits)


def brute_force_leaks(texts, items):
    """Score and verify every item against every passage, and return the maximum overlap per leaked (doc_id, item_id)."""
    items = {i: (question.split(), answer.split()) for i, question, answer in items}
    doc_freq = Counter(
        word for question, answer in items.values() for word in {*question, *answer}
    )
    lengths = [len(question + answer) for question, answer in items.values()]

    def bm25_score(part, item, passage):
        length_norm = 0.3 + 0.9 * len(item) * len(lengths) / sum(lengths)
        idf = {
            word: math.log1p(
                (len(items) - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5)
            )
            for word in part
        }
        weights = {
            word: idf[word] * item.count(word) / (item.count(word) + length_norm)
            for word in idf
        }
        return sum(weight for word, weight in weights.items() if word in passage) / sum(
            weights.values()
        )

    def count_covered_words(part, ngrams):
        return len(
            {
                start + k
                for start in range(len(part) - 3)
                if tuple(part[start : start + 4]) in ngrams
                for k in range(4)
            }
        )

    stride, leaks = max(lengths), {}
    for doc_id, words in ((doc_id, text.split()) for doc_id, text in texts):
        for passage in (
            words[start : start + 2 * stride]
            for start in range(0, max(1, len(words) - stride), stride)
        ):
            ngrams = set(zip(passage, passage[1:], passage[2:], passage[3:]))
            for item_id, (question, answer) in items.items():
                item_words, covered_counts = question + answer, [
                    count_covered_words(part, ngrams) for part in (question, answer)
                ]
                entries = [
                    (item_words, sum(covered_counts), 0.5),
                    *zip((question, answer), covered_counts, (0.7, 0.8)),
                ]
                entries = [entry for entry in entries if len(entry[0]) >= 8]
                is_verified = any(
                    count / len(part) >= threshold for part, count, threshold in entries
                )
                if is_verified and any(
                    bm25_score(part, item_words, passage) >= threshold
                    for part, _, threshold in entries
                ):
                    leaks[doc_id, item_id] = max(
                        leaks.get((doc_id, item_id), 0),
                        sum(covered_counts) / len(item_words),
                    )
    return leaks


def test_matches_brute_force_for_all_excerpt_lengths(corpus, rows_of):
    items = [
        (
            n,
            generate_text(12 + 3 * n, f"question {n}"),
            generate_text(30 - 3 * n, f"answer {n}"),
        )
        for n in range(9)
    ]
    tokenized_items = [f"{question} {answer}".split() for _, question, answer in items]
    excerpts = [
        " ".join(span)
        for item in tokenized_items
        for n in range(8, 42)
        for span in (item[:n], item[-n:])
    ]
    texts = [
        (
            n,
            f"{generate_text(n % 90, n)} {excerpt} {generate_text(50, -n)} {excerpts[n - 100]}",
        )
        for n, excerpt in enumerate(excerpts)
    ]
    leaks = find_leaks(corpus(texts), rows_of(ITEM_SCHEMA, items)).collect()
    expected = brute_force_leaks(texts, items)
    assert {(row.doc_id, row.item_id): row.overlap for row in leaks} == expected
    assert len(texts) < len(leaks) == len(expected) < 2 * len(texts)


def test_detects_leaks_at_any_offset(corpus, rows_of):
    items = [
        (n, generate_text(20 + n, f"question {n}"), generate_text(6, f"answer {n}"))
        for n in range(20)
    ]
    items += [
        items[0],
        (20, generate_text(15, "open"), None),
        (21, None, None),
        (22, "?!", ""),
        (23, generate_text(12, "sum"), "42"),
    ]
    item_texts = {n: f"{question} {answer or ''}" for n, question, answer in items}
    contaminated = {
        100
        + n: (
            19,
            f"{generate_text(n, n)} {item_texts[19]} {generate_text(n % 3 * 40, -n)}",
        )
        for n in range(95)
    }
    contaminated |= {
        1: (0, item_texts[0].upper().replace(" ", " —\n")),
        2: (15, f"{generate_text(70, 2)} {perturb_text(item_texts[15], 12, 0)}"),
        3: (3, f"{items[3][1]} {generate_text(50, 3)}"),
        4: (20, f"{generate_text(100_000, 4)} {item_texts[20]}"),
        None: (23, item_texts[23]),
    }
    clean_rows = [
        (5, " ".join(reversed(item_texts[5].split()))),
        (6, f"{generate_text(30, 6)} {items[6][2]}"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = corpus(
        [*((i, text) for i, (_, text) in contaminated.items()), *clean_rows]
    )

    leaks = find_leaks(
        docs_df, rows_of(ITEM_SCHEMA, items), LeakSettings(index_words=300)
    ).collect()
    assert Counter((row.doc_id, row.item_id) for row in leaks) == {
        (i, item_id): 1 for i, (item_id, _) in contaminated.items()
    }
    overlaps = {row.doc_id: (row.question_overlap, row.answer_overlap) for row in leaks}
    assert (
        overlaps.pop(3) == (1, 0)
        and overlaps.pop(4) == (1, None)
        and min(overlaps.pop(2)) < 1
    )
    assert set(overlaps.values()) == {(1, 1)}


def test_detects_question_only_and_answer_only_leaks_but_ignores_short_items(
    corpus, rows_of
):
    question = generate_text(20, "question")
    answer = generate_text(15, "answer")
    items_df = rows_of(
        ITEM_SCHEMA,
        [
            (1, question, generate_text(60, 1)),
            (2, generate_text(70, 2), answer),
            (3, "Yes", None),
            (4, None, None),
        ],
    )
    texts = [
        f"{generate_text(30, 3)} {question}",
        f"{answer} {generate_text(300, 4)}",
        "oh yes indeed",
        " ".join(answer.split()[:9]),
    ]
    leaks_df = find_leaks(corpus(enumerate(texts)), items_df).drop(
        "passage_start", "bm25", "overlap"
    )
    assert sorted(leaks_df.collect()) == [(0, 1, 1, 0), (1, 2, 0, 1)]
    assert sorted(find_short_items(items_df).collect()) == [(3, 1), (4, 0)]
    assert find_leaks(
        corpus(enumerate(texts)), items_df.filter("item_id = 3")
    ).isEmpty()


def test_detects_long_item_without_widening_passages_for_short_items(corpus, rows_of):
    short_words = generate_text(24, "short").split()
    long_text = generate_text(5_000, "long")
    # Insert one sixth of the short item every 400 words, so no passage sized for that item contains more than one fragment.
    fragmented_text = " ".join(
        f"{' '.join(short_words[start : start + 4])} {generate_text(400, start)}"
        for start in range(0, 24, 4)
    )
    docs_df = corpus(
        [
            (1, fragmented_text),
            (2, f"{generate_text(7_000, 2)} {long_text} {generate_text(9_000, -2)}"),
            (3, " ".join(short_words)),
        ]
    )
    leaks = find_leaks(
        docs_df,
        rows_of(ITEM_SCHEMA, [(1, " ".join(short_words), None), (2, long_text, None)]),
    ).collect()
    assert sorted((row.doc_id, row.item_id, row.overlap) for row in leaks) == [
        (2, 2, 1.0),
        (3, 1, 1.0),
    ]


def test_stride_equals_longest_item_in_each_length_bucket():
    assert LeakSettings().strides([5_000, 1, 128, 129, 512, 513, 60, 700]) == [
        128,
        512,
        700,
        5_000,
    ]


def test_scores_match_bm25_formula(corpus, rows_of):
    items = [text.split() for text in ("a b c d e f f g h", "a b x", "a h y z z")]

    def bm25_weight(term):
        doc_freq = sum(term in item for item in items)
        term_freq = items[0].count(term)
        return (
            math.log1p((3 - doc_freq + 0.5) / (doc_freq + 0.5))
            * term_freq
            / (term_freq + 0.3 + 0.9 * 9 / (17 / 3))
        )

    items_df = rows_of(
        ITEM_SCHEMA, [(n, " ".join(item), None) for n, item in enumerate(items)]
    )
    (leak,) = find_leaks(corpus([(1, "q b c d e f f q")]), items_df).collect()
    assert leak.bm25 == pytest.approx(
        sum(map(bm25_weight, "bcdef")) / sum(map(bm25_weight, "abcdefgh")), abs=1e-4
    )
    assert leak.overlap == 6 / 9


def test_handles_empty_items_or_documents(corpus, rows_of):
    assert drop_contaminated(
        corpus(EDGE_CASE_ROWS), rows_of(ITEM_SCHEMA, [])
    ).count() == len(EDGE_CASE_ROWS)
    assert find_leaks(corpus([]), rows_of(ITEM_SCHEMA, [(1, "a b c d", "e")])).isEmpty()


def test_sample_contamination_matches_exhaustive_ngram_search(
    spark, data_dir, sample, sample_texts
):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(words, words[1:], words[2:], words[3:]))

    item_ngrams = [extract_ngrams(row["text"]) for row in sample("benchmark")]
    doc_ngrams = {i: extract_ngrams(text) for i, text in sample_texts.items()}
    max_overlap = {
        i: max(len(item & ngrams) / len(item) for item in item_ngrams)
        for i, ngrams in doc_ngrams.items()
    }
    actual = {
        row.doc_id: row.contaminated
        for row in contaminated_documents(spark, data_dir).collect()
    }
    assert actual.keys() == max_overlap.keys() and any(actual.values())
    assert all(
        actual[i] == (max_overlap[i] > 0.5)
        for i in actual
        if not 0.25 < max_overlap[i] < 0.6
    )
