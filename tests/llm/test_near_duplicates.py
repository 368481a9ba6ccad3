"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from ledgercast.llm.cliques import is_within_clique_radius
from ledgercast.llm.components import connected_components, find_local_roots
from ledgercast.llm.minhash import shingle_sets, minhash_signatures
from ledgercast.llm.near_duplicates import (
    LSHForest,
    SimilarityJoinSettings,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from ledgercast.llm.queries import near_duplicate_classes
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    resolve_texts_by_id,
    perturb_text,
    generate_text,
)


def find_component_roots(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}


def brute_force_near_duplicates(texts, threshold=0.8, width=5):
    words = {i: text.lower().encode().split() for i, text in texts.items()}
    shingles = {
        i: {
            tuple(w[start : start + width])
            for start in range(max(1, len(w) - width + 1))
        }
        for i, w in words.items()
    }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b]) for a, b in combinations(shingles, 2)
    }
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if n / (len(shingles[a]) + len(shingles[b]) - n) >= threshold
    ]
    return sorted(
        (i, root, sum(i in edge for edge in edges))
        for i, root in find_component_roots(texts, edges).items()
    )


def test_handles_chains_dense_clusters_threshold_ties_and_edge_cases(corpus):
    chain_words = generate_text(400, "chain").split()
    cluster_text = generate_text(150, "crowd")
    tie_words = generate_text(15, "tie").split()
    texts = [" ".join(chain_words[8 * n : 8 * n + 100]) for n in range(12)]
    texts += [
        perturb_text(cluster_text, random.Random(n).choice([40, 75, 150]), n)
        for n in range(60)
    ]
    texts += [cluster_text] * 40 + [
        cluster_text.upper().replace(" ", "\n"),
        " ".join(tie_words[:12]),
        " ".join(tie_words[:14]),
        " ".join(tie_words),
    ]
    texts += [
        generate_text(30, n) + " " + generate_text(30, "shared") for n in range(30)
    ] + [perturb_text(EDGE_CASE_ROWS[-1][1], 100, 0), "One"]
    random.Random(0).shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters_df = cluster_by_jaccard(
        corpus(rows), SimilarityJoinSettings(block_documents=8, block_shingles=100_000)
    )
    assert sorted(clusters_df.collect()) == brute_force_near_duplicates(
        resolve_texts_by_id(rows)
    )


def test_deduplicates_dense_cluster_without_all_pairs_comparison(corpus, monkeypatch):
    def verify_spy(forest, leaves, verify=LSHForest.verify):
        tile_row_counts.append(leaves.selectExpr("sum(size(others))").first()[0])
        return verify(forest, leaves)

    cluster_text = generate_text(200, "crowd")
    long_text = generate_text(30_000, "long")
    tile_row_counts = []
    texts = [perturb_text(cluster_text, 200, n) for n in range(200)] + [
        perturb_text(cluster_text, 20, n) for n in range(3)
    ]
    texts = dict(
        enumerate([*texts, *(perturb_text(long_text, 100, n) for n in range(3))])
    )
    monkeypatch.setattr(LSHForest, "verify", verify_spy)
    deduplicated_df = drop_near_duplicates(
        corpus(texts.items()),
        SimilarityJoinSettings(block_documents=4, block_shingles=20_000),
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {root for _, root, _ in brute_force_near_duplicates(texts)}
    )
    assert len(tile_row_counts) == 2 and sum(tile_row_counts) < 3 * 32 * len(texts)


def test_counts_dense_cluster_edges_without_all_pairs_comparison(corpus, monkeypatch):
    def verify_spy(forest, leaves, verify=LSHForest.verify):
        tile_row_counts.append(leaves.selectExpr("sum(size(others))").first()[0])
        return verify(forest, leaves)

    cluster_text = generate_text(200, "crowd")
    other_text = generate_text(120, "other")
    tile_row_counts = []
    texts = [perturb_text(cluster_text, 200, n) for n in range(300)] + [
        perturb_text(other_text, 120, n) for n in range(100)
    ]
    texts = dict(
        enumerate(
            [
                *texts,
                *texts[:30],
                *(perturb_text(cluster_text, 50, n) for n in range(3)),
            ]
        )
    )
    monkeypatch.setattr(LSHForest, "verify", verify_spy)
    clusters_df = cluster_by_jaccard(
        corpus(texts.items()), SimilarityJoinSettings(block_documents=8)
    )
    assert sorted(clusters_df.collect()) == brute_force_near_duplicates(texts)
    assert sum(tile_row_counts) < 2 * 32 * len(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_all_pairs_within_clique_radius_meet_threshold(threshold):
    sets = [
        np.array(subset)
        for size in range(6, 14)
        for subset in combinations(range(13), size)
    ]
    clique = [
        set(subset)
        for subset, in_radius in zip(
            sets, is_within_clique_radius(sets, np.arange(10), threshold)
        )
        if in_radius
    ]
    assert (
        threshold
        <= min(Fraction(len(a & b), len(a | b)) for a in clique for b in clique)
        < threshold + 0.05
    )


def test_lower_threshold_uses_shorter_prefixes(spark, corpus):
    settings = SimilarityJoinSettings(threshold=0.5, shingle_words=2)
    assert max(settings.shortest_prefixes()) < min(
        SimilarityJoinSettings().shortest_prefixes()
    )
    texts = dict(
        enumerate(perturb_text(generate_text(60, n % 10), 9, n) for n in range(80))
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert sorted(
            cluster_by_jaccard(corpus(texts.items()), settings).collect()
        ) == brute_force_near_duplicates(texts, 0.5, 2)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    with pytest.raises(ValueError, match="cannot reach"):
        SimilarityJoinSettings(threshold=0.1, trees=4)


def test_pairs_at_threshold_collide_at_configured_recall():
    settings = SimilarityJoinSettings(recall=0.9, trees=8)
    texts = [[f"{n}w{k}" for k in range(104)] for n in range(3000)]
    full, truncated = (
        shingle_sets(pa.array([" ".join(words[:n]) for words in texts]), 5)
        for n in (104, 84)
    )
    hash_matches = (
        minhash_signatures(full, 8) == minhash_signatures(truncated, 8)
    ).reshape(len(texts), 8, -1)
    is_candidate = np.any(
        [
            hash_matches[:, tree, :n].all(axis=1)
            for tree, n in enumerate(settings.shortest_prefixes())
        ],
        axis=0,
    )
    assert (
        hash_matches.mean() == pytest.approx(0.8, abs=0.01)
        and 0.885 < is_candidate.mean() < 0.93
    )


def test_empty_input(corpus):
    assert cluster_by_jaccard(corpus([])).isEmpty()


def test_connected_components_of_path_star_and_random_graphs(table):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(30)] + [(n, 99) for n in range(40, 100)]
    edges += [(rng.randrange(100, 200), rng.randrange(100, 200)) for _ in range(70)]
    expected = find_component_roots(range(200), edges)
    assert find_local_roots(200, *np.array(edges).T).tolist() == list(expected.values())
    actual = connected_components(table("a bigint, b bigint", *edges)).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]


def test_sample_data_matches_brute_force(spark, data_dir, sample_texts):
    assert sorted(
        near_duplicate_classes(spark, data_dir).collect()
    ) == brute_force_near_duplicates(sample_texts)
