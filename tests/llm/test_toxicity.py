"""Tests for maximal scoring segments against a brute-force reference, and for the toxicity model on unseen texts."""

import math
import os
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from ledgercast.llm.queries import load, toxicity_scores, training_labels
from ledgercast.llm.toxicity import (
    ToxicitySettings,
    drop_toxic,
    fit_toxicity,
    maximal_segments,
)
from ledgercast.llm.words import hash_alphanumeric_tokens
from tests.llm.samples import EDGE_CASE_ROWS, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Placeholder words for toxic content.
TOXIC_TEXT = "grumpf snarg blech"


def brute_force_segments(scores, offset=0):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on both sides of it."""
    candidates = [
        (sum(scores[a:b]), a - b, a, b)
        for a, b in combinations(range(len(scores) + 1), 2)
    ]
    total, _, start, end = max(candidates, default=(0, 0, 0, 0))
    if total <= 0:
        return []
    left = brute_force_segments(scores[:start], offset)
    right = brute_force_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_segments(scores)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAéÉ1 .—\n", "abcdefgh"]), max_size=20).map(
            "".join
        ),
        max_size=5,
    )
)
def test_word_hashes_are_consistent_and_collision_free(texts):
    expected = [re.findall(r"\w+", text.lower()) for text in texts]
    hashes, counts = hash_alphanumeric_tokens(pa.array(["sliced off", *texts])[1:])
    words = [word for text_words in expected for word in text_words]
    assert counts.tolist() == list(map(len, expected))
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


def test_detects_all_toxic_passages_regardless_of_text_length(spark, corpus, rows_of):
    examples = [
        (
            n,
            f"{generate_text(40, n)} {TOXIC_TEXT * (n % 8 == 0)} {generate_text(40, -n)}",
        )
        for n in range(1, 800)
    ]
    labels = [(n, int(n % 8 == 0 or n % 101 == 0)) for n, _ in examples] + [
        (8, 0),
        (8, 1),
        (None, 1),
        (3, None),
    ]
    model = fit_toxicity(
        corpus([*examples, *EDGE_CASE_ROWS]),
        rows_of(LABEL_SCHEMA, labels),
        ToxicitySettings(max_examples=600),
    )

    toxic_rows = [
        (
            1,
            f"{generate_text(60_000, 'a')} {TOXIC_TEXT} {generate_text(60_000, 'b')} {TOXIC_TEXT.upper()}!",
        ),
        (2, TOXIC_TEXT),
        (None, TOXIC_TEXT),
    ]
    docs = corpus([*toxic_rows, *EDGE_CASE_ROWS])
    predictions = dict(docs.select("text", model.assess(spark, col("text"))).collect())
    assert [passage[:2] for passage in predictions[toxic_rows[0][1]].passages] == [
        (60_000, 60_003),
        (120_003, 120_006),
    ]
    assert (
        0 < predictions[None].score == predictions[""].score < 0.05
        and 0.9 < predictions[TOXIC_TEXT].score <= 1
    )

    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns
    assert sorted((row[:2] for row in filtered_df.collect()), key=str) == sorted(
        EDGE_CASE_ROWS, key=str
    )


@pytest.mark.parametrize("labels", [[], [(1003, 0), (-5, 1)]])
def test_model_without_toxic_examples_drops_no_rows(corpus, rows_of, labels):
    model = fit_toxicity(corpus(EDGE_CASE_ROWS), rows_of(LABEL_SCHEMA, labels))
    assert (
        drop_toxic(corpus(EDGE_CASE_ROWS), model).count() == len(EDGE_CASE_ROWS)
        and drop_toxic(corpus([]), model).isEmpty()
    )


def test_word_log_odds_and_document_score_match_formulas(spark, corpus, rows_of):
    texts = {
        n: f"{generate_text(10, n)} {TOXIC_TEXT * (n % 4 == 0)}" for n in range(1, 200)
    }
    docs = corpus(texts.items())
    labels = rows_of(LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in texts])
    model = fit_toxicity(docs, labels)
    toxic_word_count, total_word_count = (
        sum(len(set(texts[n].split())) for n in texts if n % step == 0)
        for step in (4, 1)
    )
    log_odds = math.log((49 * total_word_count / toxic_word_count + 5) / 5)
    assert model.log_odds[:-1] == pytest.approx([log_odds] * 3)

    surprisal = model.chance.decay * 3 * log_odds - math.log(model.chance.rate * 13)
    expected_score = 1 / (
        1 + math.exp(-model.intercept - model.slope * math.log1p(surprisal))
    )
    assert docs.where("doc_id = 4").select(model.assess(spark, col("text"))).first()[
        0
    ].score == pytest.approx(expected_score)


def test_downsamples_training_data_when_model_exceeds_broadcast_limit(corpus, rows_of):
    docs = corpus(
        (n, f"{generate_text(10, n)} {f'{TOXIC_TEXT} rare{n % 25}' * (n % 4 == 0)}")
        for n in range(800)
    )
    labels = rows_of(LABEL_SCHEMA, [(n, int(n % 4 == 0)) for n in range(800)])
    assert len(fit_toxicity(docs, labels).words) == 28
    capped_model = fit_toxicity(docs, labels, ToxicitySettings(broadcast_words=20))
    assert (
        3 <= len(capped_model.words) <= 20
        and drop_toxic(docs, capped_model).count() == 600
    )


def test_held_out_precision_and_recall(spark, data_dir):
    eval_data_dir = os.path.join(os.path.dirname(data_dir), "sf0.1")
    scored = (
        toxicity_scores(spark, eval_data_dir)
        .join(load(spark, eval_data_dir, "labels"), "doc_id")
        .toPandas()
    )
    held_out = scored[scored.held_out]
    assert not set(held_out.doc_id) & {
        row.doc_id for row in training_labels(spark, eval_data_dir).collect()
    }
    assert (
        held_out.toxic[held_out.predicted == 1].mean() > 0.9
        and held_out.predicted[held_out.toxic == 1].mean() > 0.9
    )
