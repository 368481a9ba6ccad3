"""Tests for directly addressable codes, the token store and the count cache, with the tokenizer libraries as reference."""

import os
import zlib
from itertools import accumulate, cycle, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgercast.llm import direct_codes
from ledgercast.llm.queries import (
    COUNT_TOKENIZER,
    STORE_TOKENIZER,
    stored_token_ids,
    token_counts,
)
from ledgercast.llm.token_counts import count_tokens
from ledgercast.llm.token_store import TokenStore, write_tokens
from ledgercast.llm.tokenization import PlainWordEncoder, TokenizerFile, WordCache
from tests.llm.samples import EDGE_CASE_ROWS, resolve_texts_by_id, generate_text

FRAGMENTS = [
    *"aZÉΣİ1'.\u0301\x00\x1c \t\n\x0b\x85\u00a0\u2003🙂",
    "'s",
    "<|endoftext|>",
    "abcdefgh",
    "x" * 23,
]


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], STORE_TOKENIZER)
    )
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def piece_ids():
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], COUNT_TOKENIZER)
    ).encode


@pytest.fixture(scope="module")
def tiny_memo():
    return WordCache(
        PlainWordEncoder(TokenizerFile(STORE_TOKENIZER).content), capacity=40
    )


@pytest.mark.parametrize("count", [0, 1, 511, 512, 513, 5000])
@pytest.mark.parametrize("widths", [None, (8, 8, 8, 8), (1, 3, 5, 23), (32,)])
def test_direct_codes_round_trip(count, widths):
    rng = np.random.default_rng(count)
    ids = (rng.integers(0, 2**32, count) >> rng.integers(0, 33, count)).astype(
        np.uint32
    )
    levels = direct_codes.encode(ids, widths)
    positions = rng.permutation(count)
    assert np.array_equal(direct_codes.scan(levels, count), ids)
    assert np.array_equal(direct_codes.decode_at(levels, positions), ids[positions])


def test_direct_codes_compress_small_ids():
    ids = np.where(np.arange(64_000) % 100, 7, 50_000).astype(np.uint32)
    levels = direct_codes.encode(ids)
    assert sum(
        len(level[field])
        for level in levels
        for field in ("chunks", "continues", "ranks")
    ) * 8 < 4.4 * len(ids)
    with pytest.raises(ValueError, match="cannot hold"):
        direct_codes.encode(ids, (4, 4))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(word_ids, tiny_memo, texts):
    ids, counts = tiny_memo.encode(pa.array(texts))
    assert [
        text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])
    ] == [word_ids(text) for text in texts]


def test_latin_character_encoding_matches_reference_tokenizer(word_ids, tiny_memo):
    letters = [chr(code) for code in range(0x21, 0x370)]
    text = " ".join(
        a + b + punctuation
        for (a, b), punctuation in zip(
            product(letters, letters[::7]), cycle(["", ".", "?", "'"])
        )
    )
    assert tiny_memo.encode(pa.array([text]))[0].tolist() == word_ids(text)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        TokenizerFile("byte_bpe_50k.json").on_workers(spark, by_word=True)


@pytest.mark.parametrize("by_word", [False, True])
def test_store_supports_document_reads_and_token_lookups(
    spark, corpus, table, word_ids, out, by_word
):
    rows = [
        *EDGE_CASE_ROWS,
        *((n * 37 % 101, generate_text(900, n)) for n in range(100)),
    ]
    write_tokens(
        corpus(rows),
        out,
        TokenizerFile(STORE_TOKENIZER),
        end_id=49407,
        by_word=by_word,
        segment_bytes=20_000,
    )
    store = TokenStore(spark, out)
    expected = {
        i: [*word_ids(text), 49407] for i, text in resolve_texts_by_id(rows).items()
    }

    actual = sorted(store.documents().collect())
    assert {
        row.doc_id: np.frombuffer(row.ids, "<u4").tolist() for row in actual
    } == expected
    assert [row.start for row in actual] == [
        0,
        *accumulate(map(len, expected.values())),
    ][:-1]

    stream = [token for ids in expected.values() for token in ids]
    valid_positions = [*range(0, len(stream), 997), len(stream) - 1]
    positions_df = table(
        "position bigint", *zip([*valid_positions, 0, -1, None, len(stream)])
    )
    assert sorted(store.tokens_at(positions_df).collect()) == [
        (position, stream[position]) for position in valid_positions
    ]

    last_token_df = store.tokens_at(table("position bigint", (len(stream) - 1,)))
    assert (
        last_token_df.collect() == [(len(stream) - 1, 49407)]
        and store.tokens_at(positions_df.limit(0)).isEmpty()
    )
    assert (
        sum(out in file for file in last_token_df.inputFiles())
        == 1
        < len(store.documents().inputFiles())
    )


def test_empty_or_incomplete_store(spark, corpus, out, tmp_path):
    assert (
        write_tokens(corpus([]), out, TokenizerFile(COUNT_TOKENIZER), end_id=2)
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        TokenStore(spark, str(tmp_path))


def test_sample_data_is_stored_in_doc_id_order(spark, data_dir, sample_texts, word_ids):
    expected, start = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = np.array([*word_ids(text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(stored_token_ids(spark, data_dir).collect()) == expected


def test_only_distinct_cache_misses_are_encoded(
    spark, corpus, piece_ids, word_ids, out
):
    def count_and_get_cache_hits(rows, tokenizer_name, encode):
        actual = sorted(
            count_tokens(corpus(rows), TokenizerFile(tokenizer_name), out).collect()
        )
        assert [row[:3] for row in actual] == [
            (i, len(t.encode()), len(encode(t)))
            for i, t in resolve_texts_by_id(rows).items()
        ]
        return [row.doc_id for row in actual if row.cached]

    assert (
        count_and_get_cache_hits([], COUNT_TOKENIZER, piece_ids)
        == []
        == count_and_get_cache_hits(EDGE_CASE_ROWS, COUNT_TOKENIZER, piece_ids)
    )
    initial_cache_size = len(set(resolve_texts_by_id(EDGE_CASE_ROWS).values()))
    assert spark.read.parquet(out).count() == initial_cache_size

    new_rows = [
        (1, "one"),
        (2, "ONE"),
        (3, "ONE"),
        (4, "<|endoftext|>"),
        (5, "<|ENDOFTEXT|>"),
    ]
    assert count_and_get_cache_hits(new_rows, COUNT_TOKENIZER, piece_ids) == [1]
    assert spark.read.parquet(out).count() == initial_cache_size + 3
    # Cache entries are not shared between tokenizers. This one is case-insensitive except for its special tokens.
    assert count_and_get_cache_hits(new_rows, STORE_TOKENIZER, word_ids) == []
    assert spark.read.parquet(out).count() == initial_cache_size + 6


def test_sample_token_counts_match_reference_tokenizer(
    spark, data_dir, sample_texts, piece_ids
):
    counts = {
        i: (len(text.encode()), len(piece_ids(text)))
        for i, text in sample_texts.items()
    }
    expected = [
        (i, n_bytes, n_tokens, n_tokens > 4096)
        for i, (n_bytes, n_tokens) in sorted(counts.items())
    ]
    assert sorted(token_counts(spark, data_dir).collect()) == expected
