"""Tests for source mixing: token targets, shard sampling, permutations and the resulting blocks."""

from collections import Counter

import numpy as np
import pytest

from ledgercast.llm.arrays import mix64
from ledgercast.llm.mixing import (
    LANES,
    MixSettings,
    allocate_token_targets,
    mix_sources,
    feistel_permute,
)
from ledgercast.llm.queries import source_mix, source_weights
from ledgercast.llm.shard_draws import sample_shard_allocations, sample_shard_counts
from tests.llm.samples import EDGE_CASE_ROWS, resolve_texts_by_id, spark_xxhash64

DOC_SCHEMA = "doc_id bigint, text string, source string"


def reference_mixing_targets(sizes, weights, epochs=3):
    """Compute token targets by iteratively redistributing the excess over each source's epoch cap."""
    capped = np.zeros(len(sizes), dtype=bool)
    while True:
        rate = (sizes.sum() - epochs * sizes[capped].sum()) / weights[~capped].sum()
        targets = np.where(capped, epochs * sizes, weights * rate)
        if not (targets > epochs * sizes).any():
            return targets
        capped |= targets > epochs * sizes


def test_excess_is_redistributed_until_no_target_exceeds_cap(table):
    def compute_targets(sizes, weights, settings):
        sources = table(
            "source_no long, source_size long, weight long",
            *zip(range(len(sizes)), sizes, weights),
        )
        return [
            row.target
            for row in sorted(allocate_token_targets(sources, settings).collect())
        ]

    assert compute_targets([10, 90, 500, 400, 0], [5, 2, 1, 3, 9], MixSettings()) == [
        30,
        270,
        175,
        525,
        0,
    ]
    assert compute_targets([10, 90], [1, 0], MixSettings(share=0.5)) == [30, 0]
    with pytest.raises(ValueError, match="negative"):
        compute_targets([10, 90], [1, -1], MixSettings())


def test_meets_targets_with_high_source_cardinality(spark):
    source_expr = "CASE WHEN id < 130000 THEN format_string('s%06d', id) END AS source"
    docs = spark.range(190_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(id % 11)) AS text", source_expr
    )
    usage = mix_sources(docs, source_weights).usage().toPandas()
    sources = usage.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert (
        len(usage) == 190_000
        and len(sources) == 130_001
        and (usage.taken <= 3 * usage["size"]).all()
    )
    assert np.allclose(
        sources.target,
        reference_mixing_targets(
            sources["size"].to_numpy(), np.resize([5, 2, 1], len(sources))
        ),
    )
    assert np.array_equal(sources.taken, np.rint(sources.target))


def test_hierarchical_shard_allocations_are_multinomial(table):
    quotas = {0: 60_000, 5: 0, 6: 30_000, 7: 10_050}
    allocations = sample_shard_allocations(
        table("source_no long, quota long", *quotas.items()), 100, seed=3, family_size=2
    ).toPandas()
    allocations = allocations.sort_values("shard")
    assert np.array_equal(
        allocations.before,
        allocations.groupby("source_no")["count"].cumsum() - allocations["count"],
    )
    counts = (
        allocations.pivot(index="shard", columns="source_no", values="count")
        .fillna(0)
        .to_numpy()
    )
    assert counts.sum(axis=0).tolist() == [60_000, 30_000, 10_050]
    assert counts.sum(axis=1).tolist() == [100] * 1000 + [50]
    assert counts[:500].var(axis=0) == pytest.approx([24, 21, 9], rel=0.25)


def test_blocks_match_reference_packing_and_sampling(rows_of, table):
    def permute_indices(size, key):
        return feistel_permute(
            np.arange(size), np.full(size, size), np.repeat(key, size)
        )

    def pack_blocks(source_no, doc_ids, target):
        ordered_ids = sorted(
            doc_ids, key=lambda i: (spark_xxhash64(np.int64(i), np.int32(0)) % LANES, i)
        )
        stream = [token for i in ordered_ids for token in tokens[i]]
        blocks = []
        for epoch in range(3):
            full_block_order = permute_indices(
                len(stream) // 64,
                mix64(mix64(np.array([source_no])) + np.uint64(epoch)),
            )
            for block in [*full_block_order, len(full_block_order)]:
                blocks.append(stream[64 * block : 64 * block + min(64, target)])
                target -= len(blocks[-1])
        return [block for block in blocks if block]

    texts = [
        (n, " ".join(f"{n}:{k}" for k in range(n * 7 % 300))) for n in range(120)
    ] + EDGE_CASE_ROWS
    tokens = {
        i: [word.decode() for word in text.encode().split()]
        for i, text in resolve_texts_by_id(texts).items()
    }
    ids_by_source = [
        [i for i in tokens if i % 3 == source_no] for source_no in range(3)
    ]
    targets = reference_mixing_targets(
        np.array([sum(len(tokens[i]) for i in doc_ids) for doc_ids in ids_by_source]),
        np.array([5, 8, 1]),
    )
    queues = [
        pack_blocks(source_no, ids_by_source[source_no], round(targets[source_no]))
        for source_no in range(3)
    ]
    expected = {}
    for shard, allocation in enumerate(
        sample_shard_counts(np.array([len(queue) for queue in queues]), 500, seed=0)
    ):
        shard_blocks = [
            block
            for queue, offset, count in zip(queues, *allocation)
            for block in queue[offset : offset + count]
        ]
        slots = permute_indices(len(shard_blocks), mix64(np.array([~shard])))
        expected |= {(shard, slot): block for slot, block in zip(slots, shard_blocks)}

    docs = rows_of(
        DOC_SCHEMA, [(i, text, ("a", "b", None)[(i or 0) % 3]) for i, text in texts]
    )
    weights = table(
        "source string, weight int",
        ("a", 2),
        ("a", 3),
        ("b", 8),
        (None, 1),
        ("absent", 4),
    )
    actual = (
        mix_sources(docs, weights, MixSettings(block_tokens=64, shard_blocks=500))
        .blocks()
        .collect()
    )
    assert {(block.shard, block.slot): block.tokens for block in actual} == expected


def test_shard_counts_are_multinomial_and_sum_to_quotas():
    quotas = np.array([60_000, 0, 30_000, 10_050])
    offsets, counts = map(np.array, zip(*sample_shard_counts(quotas, 100, seed=3)))
    assert counts.sum(axis=0).tolist() == quotas.tolist() and counts.sum(
        axis=1
    ).tolist() == [100] * 1000 + [50]
    assert np.array_equal(offsets, counts.cumsum(axis=0) - counts)
    assert counts[:500].mean(axis=0) == pytest.approx([60, 0, 30, 10], abs=1)
    assert counts[:500].var(axis=0) == pytest.approx([24, 0, 21, 9], rel=0.25)


@pytest.mark.parametrize("size", [1, 2, 5, 16, 17, 1000])
def test_feistel_permute_returns_permutation_for_each_key(size):
    first, second = (
        feistel_permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        )
        for key in (1, 2)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 1000
        or np.abs(np.corrcoef([first, second, range(size)])[0, 1:]).max() < 0.1
    )


def test_blocks_contain_target_token_count_per_source(rows_of):
    doc_specs = {n: (n % 9 * 10, "big") for n in range(90)} | {
        100: (25, "small"),
        101: (375, None),
        102: (4000, "big"),
    }
    rows = [
        (n, " ".join(f"{n}:{k}" for k in range(size)), source)
        for n, (size, source) in doc_specs.items()
    ]
    rows += [rows[5], (200, None, "empty"), (None, "no id", "big")]
    weights = {"big": 15, "small": 4, None: 1, "empty": 3}
    settings = MixSettings(block_tokens=16, shard_blocks=100)
    mixture = mix_sources(rows_of(DOC_SCHEMA, rows), weights, settings)

    blocks = sorted(mixture.blocks().collect())
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(n, 100) for n in range(len(blocks))
    ]
    assert Counter(block.source for block in blocks for _ in block.tokens) == {
        "big": 7430,
        "small": 75,
        None: 495,
    }
    assert sum(len(block.tokens) != 16 for block in blocks) <= 6
    token_counts = Counter(token for block in blocks for token in block.tokens)
    assert {token_counts[f"100:{k}"] for k in range(25)} == {3} and {
        token_counts[f"101:{k}"] for k in range(375)
    } == {1, 2}

    tokens_per_doc = Counter(
        int(token.partition(":")[0]) for token in token_counts.elements()
    )
    reordered_mixture = mix_sources(
        rows_of(DOC_SCHEMA, rows[::-1]).repartition(3), weights, settings
    )
    assert {row.doc_id: row.taken for row in reordered_mixture.usage().collect()} == {
        n: tokens_per_doc[n] for n in [*doc_specs, 200]
    }
    copy_counts = Counter(row.doc_id for row in mixture.resample().collect())
    assert copy_counts == Counter(
        {n: token_counts[f"{n}:{size // 2}"] for n, (size, _) in doc_specs.items()}
    )
    indexed_copies = mixture.resample("count").select("doc_id", "count").collect()
    assert sorted(indexed_copies) == sorted(
        (n, copy_index)
        for n, count in copy_counts.items()
        for copy_index in range(count)
    )


def test_empty_input(rows_of):
    assert mix_sources(rows_of(DOC_SCHEMA, []), source_weights).usage().isEmpty()
    assert (
        mix_sources(rows_of(DOC_SCHEMA, [(1, "", "a")]), source_weights)
        .usage()
        .first()
        .taken
        == 0
    )


def test_sample_data_meets_targets(spark, data_dir, sample_texts):
    usage = source_mix(spark, data_dir).toPandas()
    assert dict(zip(usage.doc_id, usage["size"])) == {
        i: len(text.encode().split()) for i, text in sample_texts.items()
    }
    assert (usage.taken <= 3 * usage["size"]).all()

    sources = usage.groupby("source", dropna=False).agg(
        {"size": "sum", "taken": "sum", "target": "first"}
    )
    assert np.abs(sources.taken - sources.target).max() <= 0.5
    assert sources.target.sum() == pytest.approx(sources["size"].sum())
    weights = np.resize([5, 2, 1], len(sources))
    assert np.allclose(
        sources.target,
        np.minimum(3 * sources["size"], weights * (sources.target / weights).max()),
    )
