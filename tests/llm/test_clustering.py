"""Tests for k-means with heap-ordered bounds, compared against an integer implementation of Lloyd's algorithm."""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.errors import PythonException

from ledgercast.llm import clustering
from ledgercast.llm.clustering import (
    cluster_vectors,
    quantize_embeddings,
    init_centroids,
)
from ledgercast.llm.corpus import stored
from ledgercast.llm.queries import embedding_clusters
from tests.samples import rows

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"
EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_kmeans(vectors, centroids, rounds):
    vectors = np.array(vectors, object)
    centroids = np.array(centroids, object)
    for iteration in range(rounds + 1):
        distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        for cluster in set(nearest) if iteration < rounds else ():
            centroids[cluster] = vectors[nearest == cluster].sum(axis=0) // int(
                (nearest == cluster).sum()
            )
    return centroids.tolist(), list(
        zip(nearest.tolist(), distances.min(axis=1).tolist())
    )


def made_up(kind):
    rng = np.random.default_rng(4)
    if kind == "ties":
        return rng.integers(-4, 5, (600, 2))
    if kind == "huge":
        return rng.integers(-(10**9), 10**9, (300, 2))
    blobs = rng.normal(0, 300, (6, 4))[rng.integers(0, 6, 6000)] + rng.normal(
        0, 90, (6000, 4)
    )
    blobs[1000:3000] = blobs[999]
    return blobs.astype(int)


@pytest.mark.parametrize(
    "kind, k, rounds",
    [("blobs", 7, 8), ("ties", 12, 6), ("huge", 3, 3), ("ties", 1, 3), ("ties", 4, 0)],
)
def test_matches_reference_kmeans(rows_of, monkeypatch, kind, k, rounds):
    monkeypatch.setattr(clustering, "BLOCKS_PER_TASK", 2)
    vectors = made_up(kind)
    result = cluster_vectors(
        rows_of(VECTOR_SCHEMA, enumerate(vectors.tolist())), vectors[:k], rounds
    )
    centroids, assignments = reference_kmeans(
        vectors.tolist(), vectors[:k].tolist(), rounds
    )
    assert result.centroids.tolist() == centroids
    assert [row[1:] for row in rows(result.assignments)] == assignments
    if kind == "blobs":
        assert (
            result.rescanned[0] == len(vectors)
            and result.rescanned[-1] < len(vectors) / 4
        )


def test_iteration_shuffles_heaps_but_not_vectors(rows_of, monkeypatch, capsys):
    def explain_and_store(df, name):
        if name == "clusters":
            df.collect()
            df.explain("formatted")
        return stored(df, name)

    monkeypatch.setattr(clustering, "stored", explain_and_store)
    vectors = made_up("ties")
    cluster_vectors(rows_of(VECTOR_SCHEMA, enumerate(vectors.tolist())), vectors[:3], 1)
    executed_shuffle_pattern = r"Exchange\nInput \[\d+\]: (.*)\nArguments: .*ENSURE_REQUIREMENTS.*\n\n.*QueryStage"
    shuffles = re.findall(executed_shuffle_pattern, capsys.readouterr().out)
    assert (
        len(shuffles) == 1
        and "heaps" in shuffles[0]
        and "components" not in shuffles[0]
    )


def test_handles_edge_case_embeddings(rows_of):
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [(1, [0.5, -0.0001]), (1, [0.5, -0.0001]), (None, [3.0, 0.0])]
    vectors_df = quantize_embeddings(
        rows_of(EMBEDDING_SCHEMA, [*enumerate(invalid_embeddings, 10), *valid_rows]), 2
    )
    initial_centroids = init_centroids(vectors_df, 8)
    assert initial_centroids.tolist() == [[512, -1], [512, -1], [3072, 0]]
    result = cluster_vectors(vectors_df, initial_centroids, 10)
    assert rows(result.assignments) == [(None, 2, 0), (1, 0, 0), (1, 0, 0)]
    assert (
        result.centroids.tolist() == initial_centroids.tolist()
        and result.rescanned == [3]
    )


def test_empty_input_returns_no_assignments(rows_of):
    vectors_df = quantize_embeddings(rows_of(EMBEDDING_SCHEMA, []), 2)
    assert cluster_vectors(
        vectors_df, init_centroids(vectors_df, 8), 10
    ).assignments.isEmpty()


def test_raises_on_distance_overflow(rows_of):
    with pytest.raises(PythonException, match="smaller scale"):
        cluster_vectors(
            quantize_embeddings(rows_of(EMBEDDING_SCHEMA, [(1, [1e30, 0.0])]), 2),
            np.zeros((1, 2), int),
            1,
        )


def test_sample_clusters_match_reference(spark, data_dir, sample):
    vectors = {
        row["vec_id"]: [math.floor(1024 * x) for x in row["embedding"]]
        for row in sample("embeddings")
    }
    initial_centroids = [
        vectors[vec_id]
        for vec_id in sorted(vectors, key=lambda vec_id: sha256(f"3:{vec_id}"))[:8]
    ]
    centroids, assignments = reference_kmeans(
        list(vectors.values()), initial_centroids, 10
    )
    inertia = [
        sum(distance for label, distance in assignments if label == cluster)
        for cluster in range(8)
    ]
    assert rows(embedding_clusters(spark, data_dir)) == sorted(
        (
            vec_id,
            cluster,
            distance,
            inertia[cluster],
            sum(inertia),
            sha256(",".join(map(str, centroids[cluster]))),
        )
        for vec_id, (cluster, distance) in zip(vectors, assignments)
    )
