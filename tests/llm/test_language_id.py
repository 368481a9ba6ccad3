"""Tests for compression-based language identification: held-out accuracy, rejection and edge cases."""

import pyarrow as pa
import pytest
import zstandard
from pyspark.sql.functions import when

from ledgercast.llm.language_id import (
    LanguageModel,
    LanguageSettings,
    build_compressor,
    extract_distinct_words,
    compressed_size,
    fit_languages,
    identify_languages,
)
from ledgercast.llm.queries import document_languages, held_out, load
from ledgercast.sources.tables import location
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.samples import rows

LABELLED_DOC_SCHEMA = "doc_id bigint, text string, lang string"
# Synthetic languages: the same generated text with different character substitutions.
LANGUAGE_CHAR_MAPS = {
    "plain": {},
    "turned": str.maketrans("aeiou", "eioua"),
    "greek": str.maketrans("abdklmp", "αβδκλμπ"),
}


def generate_language_text(language, n_words, seed):
    return generate_text(n_words, seed).translate(LANGUAGE_CHAR_MAPS[language])


def make_labelled_examples():
    return [
        (n, generate_language_text(language, 300, n), language)
        for language in LANGUAGE_CHAR_MAPS
        for n in range(20)
    ]


@pytest.fixture
def model(rows_of):
    return fit_languages(rows_of(LABELLED_DOC_SCHEMA, make_labelled_examples()))


def test_selects_smallest_compressed_size_and_rejects_low_margins(corpus, model):
    mixed_text = f"{generate_language_text('plain', 200, 'a')} {generate_language_text('turned', 200, 'b')}"
    texts = [
        generate_language_text(language, n_words, "unseen")
        for language in LANGUAGE_CHAR_MAPS
        for n_words in (6, 3000)
    ]
    texts += [
        (generate_language_text("turned", 8, "shout").upper() + "!! 123 ") * 500,
        mixed_text,
        "これは未知の言語です",
    ]
    predictions = rows(identify_languages(corpus(enumerate(texts)), model))
    assert [row[1] for row in predictions] == ["plain"] * 2 + ["turned"] * 2 + [
        "greek"
    ] * 2 + ["turned", "und", "und"]
    for (_, _, closest, rejected, margin, score), words in zip(
        predictions, extract_distinct_words(pa.array(texts))
    ):
        sizes = {
            name: compressed_size(words, build_compressor(content, 5))
            for name, content in model.dictionaries.items()
        }
        best, second, _ = sorted(sizes.values())
        assert (closest, margin) == (
            min(sizes, key=sizes.get),
            pytest.approx(1 - best / second),
        )
        assert rejected == (margin < 0.07) and 1 / 3 <= score <= 1


def test_long_text_prediction_is_not_biased_toward_prefix(corpus, model):
    text = f"{generate_language_text('greek', 2000, 'start')} {generate_language_text('plain', 40_000, 'rest')}"
    assert rows(identify_languages(corpus([(1, text)]), model), "closest") == [
        ("plain",)
    ]


def test_compression_round_trips_and_dictionary_reduces_size():
    content = generate_text(5000, 1).encode()
    text = generate_text(100, 2).encode()
    frame = build_compressor(content, 5).compress(text)
    dictionary = zstandard.ZstdCompressionDict(content)
    decompressor = zstandard.ZstdDecompressor(
        dictionary, format=zstandard.FORMAT_ZSTD1_MAGICLESS
    )
    assert decompressor.decompressobj().decompress(frame) == text and len(frame) < len(
        build_compressor(b"", 5).compress(text)
    )


def test_handles_edge_case_rows(corpus, model):
    non_alphabetic_rows = [(7, "1234 … ½ ́ 🙂")]
    predictions = rows(
        identify_languages(corpus([*EDGE_CASE_ROWS, *non_alphabetic_rows]), model)
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 1 and predictions[-1][:2] == (
        2**62,
        "plain",
    )
    assert [row for row in predictions if row[2] == "und"] == [
        (n, "und", "und", True, 0.0, 0.0) for n in (-5, 7, 1001, 1002)
    ]
    assert identify_languages(corpus([]), model).isEmpty()


def test_fit_ignores_duplicates_row_order_and_invalid_rows(rows_of, model):
    invalid_rows = [
        (1, None, "void"),
        (2, "12 34", "digits"),
        (3, generate_text(50, 3), None),
    ]
    assert (
        fit_languages(
            rows_of(
                LABELLED_DOC_SCHEMA,
                make_labelled_examples()[::-1]
                + make_labelled_examples()[:1] * 500
                + invalid_rows,
            )
        )
        == model
    )


def test_models_with_zero_one_and_many_languages(rows_of, corpus):
    docs_df = corpus([(1, "some words")])
    assert rows(
        identify_languages(docs_df, fit_languages(rows_of(LABELLED_DOC_SCHEMA, [])))
    ) == [(1, "und", "und", True, 0.0, 0.0)]
    assert rows(identify_languages(docs_df, LanguageModel({"only": b" a "}))) == [
        (1, "only", "only", False, 1.0, 1.0)
    ]
    tied_model = fit_languages(
        rows_of(
            LABELLED_DOC_SCHEMA,
            [(1, "zz", "rare"), (2, "zz", "usual"), (3, "zz!", "usual")],
        )
    )
    assert rows(identify_languages(docs_df, tied_model)) == [
        (1, "und", "usual", True, 0.0, 0.5)
    ]
    size_limited_model = fit_languages(
        rows_of(LABELLED_DOC_SCHEMA, make_labelled_examples()),
        LanguageSettings(dictionary_bytes=6000, full_languages=1),
    )
    assert (
        len(size_limited_model.dictionaries) == 3
        and 4000 < sum(map(len, size_limited_model.dictionaries.values())) <= 6000
    )


def test_held_out_accuracy_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = load(spark, data_dir, "documents")
    masked_df = docs_df.withColumn(
        "lang", when(held_out(), "leaked").otherwise(docs_df.lang)
    )
    masked_df.write.parquet(location(tmp_path, "documents"))
    predictions_pdf = (
        document_languages(spark, str(tmp_path)).join(docs_df, "doc_id").toPandas()
    )
    assert len(predictions_pdf) == docs_df.count() and set(
        predictions_pdf.lang_pred
    ) <= {*predictions_pdf.lang, "und"}
    held_out_pdf = predictions_pdf[predictions_pdf.held_out]
    assert (held_out_pdf.lang_pred == held_out_pdf.lang).mean() >= 0.95
