"""Tests for the external shuffle that distributes records into shards."""

import random
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from ledgercast.llm.queries import shuffled_shards
from ledgercast.llm.sharding import fisher_yates, shuffle_into_shards, write_shards
from ledgercast.sources.files import create_small_table
from tests.llm.samples import EDGE_CASE_ROWS, spark_xxhash64


def collect_in_shard_order(shuffled_df, num_shards):
    """Collect rows by shard and slot, asserting that slots are contiguous and shard sizes differ by at most one."""
    rows = sorted(shuffled_df.collect(), key=lambda row: (row.shard, row.slot))
    counts = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert [(row.shard, row.slot) for row in rows] == [
        (s, slot) for s, n in enumerate(counts) for slot in range(n)
    ]
    assert max(counts) - min(counts) <= 1
    return rows


def reference_shuffle(rows, num_buckets, seed):
    """Hash-partition the rows into buckets, Fisher-Yates shuffle each bucket and concatenate the results."""
    buckets = [[] for _ in range(num_buckets)]
    seed = np.int32(seed)
    for (doc_id, text), count in Counter(rows).items():
        hash_inputs = (
            np.int32(doc_id is None),
            None if doc_id is None else np.int64(doc_id),
            np.int32(text is None),
            text,
        )
        for copy_index in range(count):
            row_key = (
                *(spark_xxhash64(np.int32(salt), *hash_inputs) for salt in (0, 1)),
                copy_index,
            )
            buckets[spark_xxhash64(seed, *np.array(row_key)) % num_buckets].append(
                (row_key, (doc_id, text))
            )
    for bucket_id, bucket in enumerate(buckets):
        bucket.sort()
        for i in range(len(bucket)):
            j = spark_xxhash64(seed, np.int32(bucket_id), np.int64(i)) % (i + 1)
            bucket[i], bucket[j] = bucket[j], bucket[i]
    return [row for bucket in buckets for _, row in bucket]


@pytest.mark.parametrize("more", [[], [*EDGE_CASE_ROWS, *[(7, "text 7")] * 40]])
def test_shards_and_slots_match_reference_shuffle(table, more):
    rows = [(n, f"text {n}") for n in range(400)] + more
    actual = collect_in_shard_order(
        shuffle_into_shards(table("doc_id bigint, text string", *rows), 5, seed=9), 5
    )
    assert [(row.doc_id, row.text) for row in actual] == reference_shuffle(
        rows, 5, seed=9
    )


def test_records_with_copy_index_pass_through_single_exchange(spark):
    records = spark.range(300).selectExpr(
        "id % 100 AS doc_id", "string(id % 100) AS text", "id DIV 100 AS copy"
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        shuffle_into_shards(records, 4)._jdf.queryExecution(), "formatted"
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum("record#" in node or "text#" in node for node in exchanges) == 1


def test_fisher_yates_expression_matches_in_place_swaps(spark):
    rng = random.Random(0)
    cases = [
        list(swap_indices)
        for size in range(1, 6)
        for swap_indices in product(*(range(i + 1) for i in range(size)))
    ]
    cases += [
        [rng.randint(0, i) for i in range(5000)],
        [max(0, i - 1) for i in range(1025)],
        [0] * 300,
    ]
    positions_col = fisher_yates(
        F.size("picks").cast("long"), lambda i: col("picks")[i]
    )
    for swap_indices, positions in (
        create_small_table(spark, list(zip(cases)), "picks array<bigint>")
        .select("picks", positions_col)
        .collect()
    ):
        items = list(range(len(swap_indices)))
        for i, j in enumerate(swap_indices):
            items[i], items[j] = items[j], items[i]
        assert positions == np.argsort(items).tolist()


def test_order_is_random_and_depends_only_on_seed(spark):
    def shuffle_ids(num_partitions, seed):
        records = spark.range(2003, numPartitions=num_partitions).toDF("doc_id")
        return [
            row.doc_id
            for row in collect_in_shard_order(
                shuffle_into_shards(records, 4, seed, bucket_bytes=80_000), 4
            )
        ]

    baseline = shuffle_ids(1, seed=1)
    assert baseline == shuffle_ids(3, seed=1) and sorted(baseline) == list(range(2003))
    assert (
        np.abs(
            np.corrcoef([baseline, shuffle_ids(1, seed=2), range(2003)])[0, 1:]
        ).max()
        < 0.1
    )
    assert 0.45 < np.mean(np.diff(baseline) > 0) < 0.55


def test_preserves_edge_case_rows_and_spreads_duplicates_across_shards(corpus, out):
    rows = [
        *EDGE_CASE_ROWS,
        *[(7, "copy")] * 300,
        *((n, "other") for n in range(2000, 2600)),
    ]
    docs = corpus(rows).withColumns(
        {"slot": lit("old"), "tags": create_map(lit("k"), lit(1))}
    )
    written_rows = collect_in_shard_order(
        write_shards(shuffle_into_shards(docs, 3), out), 3
    )
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert {(row["bucket"], row["a.b"]) for row in written_rows} == {("extra", "extra")}
    assert (
        min(
            Counter(row.shard for row in written_rows if row.text == "copy")[shard]
            for shard in range(3)
        )
        > 60
    )

    files = sorted(Path(out).glob("shard=1/*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(slots)))


def test_fewer_rows_than_shards(corpus):
    assert (
        len(
            collect_in_shard_order(
                shuffle_into_shards(corpus([(1, "a"), (2, None)]), 5), 5
            )
        )
        == 2
    )
    assert shuffle_into_shards(corpus([]), 2).isEmpty()


def test_sharding_preserves_sample_data(spark, data_dir, sample_texts):
    actual = {
        row.doc_id: (row.size, row.text_crc32)
        for row in collect_in_shard_order(shuffled_shards(spark, data_dir), 8)
    }
    assert actual == {
        i: (len(text.encode()) + 1, zlib.crc32(text.encode()))
        for i, text in sample_texts.items()
    }
