"""Tests that run collapsing and language filtering work and preserve all other columns. The texts are synthetic."""

import numpy as np
import pytest

from ledgercast.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    fit_languages,
    filter_by_language,
)
from ledgercast.llm.periodic_runs import collapse_runs
from tests.llm.test_periodic_runs import reference_run_removal
from tests.samples import rows

ENGLISH_TEXT = "the quick brown foxes jumped over several lazy dogs while children watched through their windows"
GERMAN_TEXT = "zwölf schnelle braune Füchse sprangen über mehrere faule Hunde während Kinder durch Fenster schauten"


def test_collapse_runs_preserves_whitespace_and_edge_case_rows(corpus):
    cases = [
        (None, "ja " * 6, "ja "),
        (1, None, None),
        (2, "", ""),
        (3, " \n", " \n"),
        (4, "no\n\nrun  here ", "no\n\nrun  here "),
        *[
            (
                5,
                "\tTitle\n\nbuy né buy né\nbuy né buy né\n\nThe end\n",
                "\tTitle\n\nbuy né\n\nThe end\n",
            )
        ]
        * 2,
        (6, "start\n" + "a b c " * 30_000 + "stop", "start\na b c stop"),
    ]
    docs = corpus([case[:2] for case in cases])
    cleaned_df = collapse_runs(docs)
    assert rows(cleaned_df, "doc_id", "text", "runs") == [
        (doc_id, expected_text, "extra") for doc_id, _, expected_text in cases
    ]
    assert cleaned_df.columns == docs.columns and collapse_runs(corpus([])).isEmpty()
    assert rows(collapse_runs(corpus([(1, None)])), "text") == [(None,)]


def test_collapse_runs_matches_brute_force(corpus):
    rng = np.random.default_rng(8)
    texts = [
        "".join(
            np.char.add(
                rng.choice(list("aab"), 80), rng.choice([" ", "\n", "\x0b "], 80)
            )
        )
        for _ in range(60)
    ]
    actual = [
        " ".join(text.split())
        for _, text in rows(collapse_runs(corpus(enumerate(texts))), "doc_id", "text")
    ]
    assert actual == [reference_run_removal(text)[2] for text in texts]


def test_reloaded_model_filters_to_requested_languages(spark, rows_of, corpus, out):
    examples = rows_of(
        "lang string, text string",
        [("en", ENGLISH_TEXT), ("en", ENGLISH_TEXT), ("de", GERMAN_TEXT)],
    )
    fitted_model = fit_languages(examples, LanguageSettings(min_margin=0.1))
    fitted_model.save(spark, out)
    model = LanguageModel.load(spark, out)
    assert model == fitted_model and list(model.dictionaries) == ["en", "de"]

    docs = corpus(
        [
            (1, ENGLISH_TEXT),
            (1, ENGLISH_TEXT),
            (None, ENGLISH_TEXT * 5000),
            (2, GERMAN_TEXT),
            (3, None),
            (4, ""),
            (5, "漢字"),
        ]
    )
    assert rows(filter_by_language(docs, model, ["en"]), "doc_id", "language") == [
        (n, "extra") for n in (None, 1, 1)
    ]
    assert rows(filter_by_language(docs, model, ["de", "und"]), "doc_id") == [
        (2,),
        (3,),
        (4,),
        (5,),
    ]
    assert filter_by_language(corpus([]), model, ["en"]).isEmpty()
    with pytest.raises(ValueError, match="fr"):
        filter_by_language(docs, model, ["en", "fr"])
