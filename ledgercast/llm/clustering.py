"""Exact k-means on integer vectors, with heap-ordered bounds (Hamerly and Drake, 2015).

A vector's *gap* is the distance to its second nearest centroid minus the distance to its assigned one. One iteration
can shrink the gap by at most the movement of the assigned centroid plus the largest movement of any other, which each
cluster accumulates as its *drift*. Each cluster keeps its vectors in a min-heap keyed by the gap plus the drift when
the gap was measured, so an iteration pops and rescans only the expired vectors, whose key is at most the current
drift. The result is identical to Lloyd's algorithm.

Vectors are packed into blocks and partitioned once. Each iteration writes only the heaps (eight bytes per vector) to
shared storage and collects only the deltas of the centroid sums on the driver.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    transform,
)

from ledgercast.llm.arrays import lengths_to_offsets, flatten_lists, parent_indices
from ledgercast.llm.corpus import integer_divide, stored

# A heap entry stores the vector's index within its block in this many low bits, and the key in the high bits.
BLOCK_BITS = 11
BLOCKS_PER_TASK = 128
# Fixed-point scale for keys and drifts. Rounding is conservative, so a gap can expire early but never late.
_DISTANCE_SCALE = 16
# Below this squared norm, all distances between vectors and their centroids fit in 64 bits.
_MAX_SQUARED_NORM = 0.99 * 2.0**61
_BLOCK_INDEX_MASK = (1 << BLOCK_BITS) - 1

_BLOCK_SCHEMA = "ids array<bigint>, components binary, type string"
_HEAP_SCHEMA = "block bigint, heaps binary, sizes array<bigint>, clusters array<bigint>, changes array<bigint>"
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"


@dataclass(frozen=True)
class ClusteringResult:
    """The final ``centroids``, the cluster ``assignments``, and the number of vectors ``rescanned`` per iteration.

    Each assignment row has a ``vec_id``, its ``cluster`` and its squared ``distance`` to that cluster's centroid.
    """

    centroids: np.ndarray
    assignments: DataFrame
    rescanned: list[int]


def quantize_embeddings(
    embeddings: DataFrame, dimension: int, scale: int = 1024
) -> DataFrame:
    """Quantize each ``embedding`` to an integer ``vector`` of ``floor(scale * x)``, so that sums are exact.

    Returns ``vec_id`` and ``vector``. Embeddings that are null, have the wrong dimension, or contain a null, NaN or
    infinity are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < math.inf)
    valid_df = embeddings.filter((size("embedding") == dimension) & is_finite)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return valid_df.select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


def init_centroids(vectors: DataFrame, k: int, seed: int = 0) -> np.ndarray:
    """Sample up to k initial centroids: the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, null ids last."""
    sort_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    sample = (
        vectors.select(sort_key.alias("lot"), "vector")
        .orderBy(asc_nulls_last("lot"), "vector")
        .head(k)
    )
    return np.array([row["vector"] for row in sample], np.int64)


def cluster_vectors(
    vectors: DataFrame, centroids: np.ndarray, max_iterations: int
) -> ClusteringResult:
    """Run k-means from ``centroids`` for up to ``max_iterations``, then assign every ``vector`` to a final cluster.

    Each vector is assigned to the nearest centroid, with ties going to the lowest cluster index. Each centroid is
    updated to the floor of its vectors' mean, or left unchanged if its cluster is empty. Every row counts as a separate
    vector, including duplicates and rows without a ``vec_id``; empty input yields no assignments. A vector with a norm
    above about 1.5e9 raises an error, since its distances would overflow. Stops early once the centroids converge.
    """
    packed = vectors.select("vec_id", "vector").mapInArrow(
        _pack_vector_blocks, _BLOCK_SCHEMA
    )
    packed = stored(
        packed.withColumn("block", monotonically_increasing_id()), "vector-blocks"
    )
    # Spark does not keep hash partitioning for a single partition, and would reshuffle the vectors in every iteration.
    num_partitions = max(2, math.ceil(packed.count() / BLOCKS_PER_TASK))
    blocks = packed.repartition(num_partitions, "block").persist(StorageLevel.DISK_ONLY)
    state = _CentroidState(centroids, np.zeros(len(centroids), np.int64))
    current_df = blocks
    rescan_counts = []
    # One row per cluster: the component-wise sums of its vectors, followed by the vector count.
    totals = np.zeros((len(centroids), centroids.shape[-1] + 1), np.int64)
    try:
        for _ in range(max_iterations if len(centroids) else 0):
            heaps = stored(
                current_df.drop("ids").mapInArrow(state.run_round, _HEAP_SCHEMA),
                "cluster-heaps",
            )
            current_df = blocks.join(
                heaps.select("block", "heaps", "sizes").hint("shuffle_hash"), "block"
            )
            deltas = _sum_cluster_deltas(heaps, len(totals), totals.shape[1] + 1)
            totals += deltas[:, :-1]
            rescan_counts.append(int(deltas[:, -1].sum()))
            prev_state, state = state, state.moved_to_means(totals)
            if np.array_equal(prev_state.points, state.points):
                break
        return ClusteringResult(
            state.points,
            stored(current_df.mapInArrow(state.assign, _ASSIGNMENT_SCHEMA), "clusters"),
            rescan_counts,
        )
    finally:
        blocks.unpersist()


@dataclass(frozen=True)
class _CentroidState:
    """One iteration's centroids and cumulative per-cluster drift, with the task functions that use them."""

    points: np.ndarray
    drift: np.ndarray

    def moved_to_means(self, totals: np.ndarray) -> _CentroidState:
        sums, counts = totals[:, :-1], totals[:, -1:]
        means = np.where(counts > 0, sums // np.maximum(counts, 1), self.points)
        squared_shifts = ((means - self.points) ** 2).sum(axis=1)
        shifts = np.where(
            squared_shifts > 0, _to_scaled_distance(squared_shifts) + 2, 0
        )
        second_largest, largest = np.sort(np.append(shifts, 0))[-2:]
        return _CentroidState(
            means,
            self.drift + shifts + np.where(shifts == largest, second_largest, largest),
        )

    def run_round(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each block's updated heaps, and the sum, count and rescan ``changes`` of the affected ``clusters``."""
        for row in _rows(batches):
            vectors, heaps = self._open(row)
            indices, old_clusters, new_clusters = self._rescan_expired(vectors, heaps)
            contributions = np.pad(
                vectors[indices].astype(np.int64), ((0, 0), (0, 2)), constant_values=1
            )
            deltas = np.zeros((len(self.points), contributions.shape[1]), np.int64)
            for cluster in (
                affected_clusters := np.union1d(
                    old_clusters[old_clusters >= 0], new_clusters
                )
            ):
                deltas[cluster] = contributions[new_clusters == cluster].sum(axis=0)
                deltas[cluster, :-1] -= contributions[old_clusters == cluster, :-1].sum(
                    axis=0
                )
            yield pa.record_batch(
                {
                    "block": row["block"],
                    "heaps": [np.concatenate(heaps).tobytes()],
                    "sizes": [[len(heap) for heap in heaps]],
                    "clusters": [affected_clusters],
                    "changes": [deltas[affected_clusters].ravel()],
                }
            )

    def assign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each vector's cluster, given by the heap that holds it, and its squared distance to that centroid."""
        for row in _rows(batches):
            vectors, heaps = self._open(row)
            self._rescan_expired(vectors, heaps)
            cluster = np.empty(len(vectors), np.int32)
            cluster[np.concatenate(heaps) & _BLOCK_INDEX_MASK] = parent_indices(
                [len(heap) for heap in heaps]
            )
            distance = ((vectors - self.points[cluster]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "vec_id": row["ids"].flatten(),
                    "cluster": cluster,
                    "distance": distance,
                }
            )

    def _open(self, row: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        vectors = np.frombuffer(
            row["components"][0].as_buffer(), row["type"][0].as_py()
        )
        heaps = [np.zeros(0, np.int64)] * len(self.points)
        if "heaps" in row.column_names:
            entries = np.frombuffer(row["heaps"][0].as_buffer(), np.int64)
            heaps = np.split(
                entries, lengths_to_offsets(flatten_lists(row["sizes"])[0])[1:-1]
            )
        return vectors.reshape(-1, self.points.shape[1]), heaps

    def _rescan_expired(
        self, vectors: np.ndarray, heaps: list[np.ndarray]
    ) -> tuple[np.ndarray, ...]:
        """Move each expired vector to its nearest centroid's heap. If all heaps are empty, scan every vector.

        Returns the indices of the scanned vectors, their previous clusters (-1 if unassigned) and their new clusters.
        """
        if any(map(len, heaps)):
            expired = [
                _heap_pop_up_to(heaps, cluster, drift)
                for cluster, drift in enumerate(self.drift.tolist())
            ]
            indices = np.concatenate(expired) & _BLOCK_INDEX_MASK
            old_clusters = parent_indices([len(entries) for entries in expired])
        else:
            indices = np.arange(len(vectors))
            old_clusters = np.full(len(vectors), -1)
        scanned = vectors[indices].astype(np.int64)
        squared_distances = (
            (scanned**2).sum(axis=1)[:, None]
            - 2 * scanned @ self.points.T
            + (self.points**2).sum(axis=1)
        )
        new_clusters = squared_distances.argmin(axis=1)
        padded_distances = np.pad(
            squared_distances, ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max
        )
        upper_bound, lower_bound = _to_scaled_distance(
            np.partition(padded_distances, 1, axis=1)[:, :2]
        ).T
        entries = (
            np.maximum(lower_bound - upper_bound - 2, 0) + self.drift[new_clusters]
        ) << BLOCK_BITS | indices
        for cluster in np.unique(new_clusters):
            heap = heaps[cluster].tolist()
            for entry in entries[new_clusters == cluster].tolist():
                heapq.heappush(heap, entry)
            heaps[cluster] = np.array(heap, np.int64)
        return indices, old_clusters, new_clusters


def _heap_pop_up_to(heaps: list[np.ndarray], cluster: int, key: int) -> np.ndarray:
    """Pop all entries with a key of at most ``key`` from a cluster's heap. Only peeks at the top if there are none."""
    max_entry = key << BLOCK_BITS | _BLOCK_INDEX_MASK
    popped = []
    if len(heaps[cluster]) and heaps[cluster][0] <= max_entry:
        heap = heaps[cluster].tolist()
        while heap and heap[0] <= max_entry:
            popped.append(heapq.heappop(heap))
        heaps[cluster] = np.array(heap, np.int64)
    return np.array(popped, np.int64)


def _to_scaled_distance(squared_distances: np.ndarray) -> np.ndarray:
    return (np.sqrt(squared_distances) * _DISTANCE_SCALE).astype(np.int64)


def _pack_vector_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack vectors into blocks in input order, downcasting each block to the narrowest integer type that fits."""
    for batch in batches:
        for start in range(0, len(batch), 1 << BLOCK_BITS):
            rows = batch.slice(start, 1 << BLOCK_BITS)
            vectors = flatten_lists(rows["vector"])[0].reshape(len(rows), -1)
            if (vectors.astype(float) ** 2).sum(axis=1).max() > _MAX_SQUARED_NORM:
                raise ValueError(
                    "A vector is too long for exact 64-bit distances; use a smaller scale."
                )
            downcast = vectors.astype(np.min_scalar_type(-np.abs(vectors).max() - 1))
            ids = pa.ListArray.from_arrays([0, len(rows)], rows["vec_id"])
            yield pa.record_batch(
                {
                    "ids": ids,
                    "components": [downcast.tobytes()],
                    "type": [downcast.dtype.str],
                }
            )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _sum_cluster_deltas(heaps: DataFrame, clusters: int, width: int) -> np.ndarray:
    exploded_df = heaps.select(
        "clusters", posexplode("changes").alias("place", "change")
    )
    cluster = col("clusters")[integer_divide(col("place"), width)]
    column = col("place") % width
    rows, columns, sums = (
        exploded_df.groupBy(cluster, column).agg(F.sum("change")).toArrow().columns
    )
    deltas = np.zeros((clusters, width), np.int64)
    deltas[rows.to_numpy(), columns.to_numpy()] = sums.to_numpy()
    return deltas
