"""Tests for exact deduplication with the digest index."""

import hashlib
import json
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

from ledgercast.llm import digest_table
from ledgercast.llm.corpus import stored
from ledgercast.llm.exact_dedup import DigestIndex
from tests.llm.samples import generate_text


def collect_dedup_results(result_df):
    return sorted((tuple(row[:4]) for row in result_df.collect()), key=str)


def test_deduplicates_after_collapsing_whitespace(spark, corpus, out):
    long_text = generate_text(100_000, 0)
    rows = [
        (3, "a  b"),
        (2, "a\t\nb"),
        (2, "a\t\nb"),
        (4, "a b "),
        (5, "a\u00a0b"),
        (6, None),
        (7, ""),
        (None, "a b"),
    ]
    result_df = DigestIndex(spark, out, buckets=2).admit(
        corpus([*rows, (8, long_text + "x"), (9, long_text + "y")])
    )
    assert collect_dedup_results(result_df) == [
        (2, 2, 3, True),
        (3, 2, 3, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
        (8, 8, 1, True),
        (9, 9, 1, True),
        (None, 2, 3, False),
    ]
    assert (
        result_df.filter("doc_id = 3").first().digest == hashlib.sha256(b"a b").digest()
    )


def test_deduplicates_new_batches_against_persisted_index(spark, corpus, out):
    index = DigestIndex(spark, out, buckets=2)
    assert index.admit(corpus([])).isEmpty()
    index.admit(corpus([(10 + n, f"text {n}") for n in range(20)]))
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    reopened_index = DigestIndex(spark, out, buckets=7)
    batch_df = corpus([(1, "text 0"), (2, "new"), (3, "new")])
    expected = [(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False)]
    assert (
        collect_dedup_results(reopened_index.admit(batch_df))
        == expected
        == collect_dedup_results(reopened_index.admit(batch_df))
    )

    digests_per_file = [
        pq.read_table(file)["digest"].to_pylist()
        for file in Path(out).glob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 21 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_merge_join_does_not_shuffle_index(spark, table, out, capsys):
    DigestIndex(spark, out, buckets=3).merge(
        table("digest binary", (b"a",)), "left_anti"
    ).explain()
    plan = capsys.readouterr().out
    assert (
        re.search("SortMergeJoin.*LeftAnti", plan)
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )


def test_incremental_batches_match_reference_and_keep_file_count_bounded(
    spark, corpus, out, monkeypatch
):
    for name, value in {
        "MIN_BUCKETS": 1,
        "FIRST_DIGESTS_PER_BUCKET": 12,
        "MAX_FILES_PER_BUCKET": 3,
    }.items():
        monkeypatch.setattr(digest_table, name, value)
    rng, first_seen = random.Random(0), {}
    for batch_id in range(4, 0, -1):
        batch = {100 * batch_id + n: rng.randrange(90) for n in range(40)}
        group_sizes = Counter(batch.values())
        canonical_ids = {
            doc_id: first_seen.setdefault(text, doc_id)
            for doc_id, text in batch.items()
        }
        expected = [
            (doc_id, canonical_id, group_sizes[batch[doc_id]], canonical_id == doc_id)
            for doc_id, canonical_id in canonical_ids.items()
        ]
        docs_df = corpus(
            (doc_id, f"text{' ' * rng.randint(1, 3)}{text}")
            for doc_id, text in batch.items()
        )
        assert collect_dedup_results(DigestIndex(spark, out).admit(docs_df)) == sorted(
            expected, key=str
        )
    assert json.loads(Path(out, "_layout.json").read_text()) == {"buckets": 3}
    assert len(list(Path(out).glob("*.parquet"))) <= 9 and DigestIndex(
        spark, out
    ).entries().count() == len(first_seen)


def test_compacted_index_is_joined_once_without_sorting(
    spark, corpus, out, monkeypatch, capsys
):
    def explain_and_store(df, name):
        df.explain()
        return stored(df, name)

    index = DigestIndex(spark, out, buckets=2)
    for start_id in (0, 20):
        index.admit(corpus([(n, f"text {n}") for n in range(start_id, start_id + 20)]))
    index.compact()
    monkeypatch.setattr(digest_table, "stored", explain_and_store)
    assert collect_dedup_results(index.admit(corpus([(99, "text 25")]))) == [
        (99, 25, 1, False)
    ]
    plan = capsys.readouterr().out
    assert (
        plan.count("Bucketed: true")
        == plan.count("SortMergeJoin")
        == plan.count("Sort [")
        == 1
    )
