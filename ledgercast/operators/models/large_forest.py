"""Random forest training for datasets too large for MLlib, which stores a bootstrap count per row and tree.

Rows are materialized once, with each feature encoded as a bin index, and each tree's bootstrap sample is regenerated
from its seed on demand. All trees grow by one level per pass: tasks compute partial histograms, a shuffle aggregates
them, and only each node's best split is collected to the driver. Histograms are computed only for the smaller of two
siblings, since the other's can be derived by subtraction from the parent's.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length

from ledgercast.operators.models.forest import NODE_DTYPE, Forest
from ledgercast.operators.models.routing import BITMASK_LEVELS, SPLIT_DTYPE, TreeRouter
from ledgercast.operators.series import rebatch
from ledgercast.session import get_task_count
from ledgercast.sources.storage import (
    materialize,
    materialize_compactly,
    cleanup_shuffle_files,
)

NUM_BINS = 32
# MLlib is used for up to this many (row, tree) pairs, at which point its bootstrap counts take about 100 MB.
MLLIB_PAIRS = 25_000_000
# Limits on task memory: rows per chunk, rows per shard, and histogram bins per tree level.
CHUNK_ROWS = 1 << 16
SHARD_ROWS = 1 << 20
MAX_LEVEL_BINS = 1 << 23
_BIN_SAMPLE_SIZE = 20_000
_MAX_TREE_GROUPS = 12
# Up to this many nodes, the joint histograms of a feature pair fit in the CPU cache.
_MAX_PAIRED_NODES = 16
_NO_SPLIT_CUT = 255
_SUPPORTED_PARAMS = {
    "numTrees",
    "maxDepth",
    "seed",
    "featuresCol",
    "labelCol",
    "cacheNodeIds",
    "checkpointInterval",
}
_HISTOGRAM_SCHEMA = "tree int, shard long, histograms binary"
_BEST_SPLITS_SCHEMA = "tree int, splits binary, histograms binary"

# A row goes to node ``left`` if its bin index for ``feature`` is at most ``cut``, and to ``left + 1`` otherwise.
# For a leaf, ``left`` is the node's own index. ``count`` is the number of sampled rows in the node, ``total`` is the
# sum of their targets, and ``gain`` is the split's reduction in squared error.
_TRAINING_NODE_DTYPE = np.dtype(
    [
        ("feature", "i4"),
        ("cut", "u1"),
        ("left", "i4"),
        ("count", "f8"),
        ("total", "f8"),
        ("gain", "f8"),
    ]
)

_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(count) for count in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_NONZERO_DRAW = np.uint16(np.searchsorted(_POISSON_LOOKUP, 1))

# Maps (chunk ID, row count, row mask) to the indices and sample weights of the masked rows that a tree trains on.
Sampler = Callable[[int, int, np.ndarray], tuple[np.ndarray, np.ndarray | int]]


class BinnedChunk(NamedTuple):
    """A chunk of training rows: bin indices of shape (features, rows), and target values."""

    number: int
    cells: np.ndarray
    target: np.ndarray

    @classmethod
    def unpack(cls, chunk: int, cells: bytes, target: bytes) -> BinnedChunk:
        """Deserialize one output row of :func:`bin_rows`."""
        targets = np.frombuffer(target)
        return cls(
            chunk, np.frombuffer(cells, np.uint8).reshape(-1, len(targets)), targets
        )


class TreePlan(NamedTuple):
    """The tree state sent to tasks: its ``splits``, and the last-level nodes that need histograms (``counted``)."""

    splits: np.ndarray
    counted: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, start: int) -> TreePlan:
        """Build the plan for a tree whose last level begins at node index ``start``."""
        counts = nodes["count"][start:]
        is_split = nodes["cut"] != _NO_SPLIT_CUT
        splits = np.empty(len(nodes), SPLIT_DTYPE)
        splits["feature"], splits["right"] = nodes["feature"], nodes["left"] + is_split
        splits["threshold"] = np.where(is_split, nodes["cut"], np.nan)
        return cls(
            splits,
            np.arange(start, len(nodes), 2)
            + (counts[1::2] < counts[::2] if start else 0),
        )


def is_large_forest(estimator: object, n_rows: int, n_features: int) -> bool:
    """Return whether this is a standard bootstrapped forest over all features, with too many rows for MLlib."""
    if (
        type(estimator) is not RandomForestRegressor
        or n_rows * estimator.getNumTrees() <= MLLIB_PAIRS
    ):
        return False
    actual_params, expected_params = (
        {
            param.name: value
            for param, value in forest.extractParamMap().items()
            if param.name not in _SUPPORTED_PARAMS
        }
        for forest in (
            estimator,
            RandomForestRegressor(featureSubsetStrategy="all", maxBins=NUM_BINS),
        )
    )
    return (
        actual_params == expected_params
        and 0
        < (2 ** estimator.getMaxDepth() // 2) * n_features * NUM_BINS
        <= MAX_LEVEL_BINS
    )


class ForestTrainer:
    """Trains the forest configured by ``estimator`` on all ``n_rows`` of ``vectors``, one level at a time.

    As in MLlib, bin edges are estimated from a sample, and bootstrap samples depend on row partitioning and order.
    """

    def __init__(
        self, estimator: RandomForestRegressor, vectors: DataFrame, n_rows: int
    ):
        self._seed = estimator.getSeed() % 2**31
        self._shards = max(2, math.ceil(n_rows / SHARD_ROWS))
        feature_values = vector_to_array(col(estimator.getFeaturesCol())).alias(
            "values"
        )
        training_df = vectors.select(
            feature_values, col(estimator.getLabelCol()).alias("target")
        )
        sample = training_df.sample(
            min(1.0, _BIN_SAMPLE_SIZE / n_rows), self._seed
        ).toArrow()
        self._edges = [
            _compute_bin_edges(column) for column in _to_feature_matrix(sample)
        ]
        # Means within this tolerance differ only by floating-point error in their sums.
        self._noise = 1e-10 * float(np.abs(sample["target"]).mean())
        self._chunks = materialize(
            bin_rows(training_df, self._edges).repartition(self._shards)
        )
        self._trees = [leaves(0, 1) for _ in range(estimator.getNumTrees())]
        # Start index of the last level of each tree that can still grow.
        self._starts = dict.fromkeys(range(len(self._trees)), 0)
        self._parents: list[DataFrame] = []
        self.depth = 0

    def grow(self, depth: int, goes_on: bool = False) -> Forest:
        """Grow the trees to ``depth``. Set ``goes_on`` to keep the last histograms so a later call can resume."""
        while self._starts and self.depth < depth:
            self._add_level(goes_on or self.depth + 1 < depth)
            cleanup_shuffle_files(self._chunks.sparkSession)
        return _build_forest(self._trees, self._edges, self.depth)

    def _add_level(self, goes_on: bool) -> None:
        spark = self._chunks.sparkSession
        trees = self._trees
        starts = self._starts
        plans = spark.sparkContext.broadcast(
            {tree: TreePlan.of(trees[tree], start) for tree, start in starts.items()}
        )
        n_groups = min(
            _MAX_TREE_GROUPS,
            len(starts),
            math.ceil(4 * get_task_count(spark) / self._shards),
        )
        histogram_fn = partial(_compute_histograms, plans, self.depth, self._seed)
        histogram_dfs = [
            self._chunks.mapInArrow(
                partial(histogram_fn, list(starts)[n::n_groups]), _HISTOGRAM_SCHEMA
            )
            for n in range(n_groups)
        ]
        level_bins = (
            sum(len(trees[tree]) - start for tree, start in starts.items())
            * len(self._edges)
            * NUM_BINS
        )
        n_partitions = min(
            len(starts),
            max(
                get_task_count(spark), level_bins * self._shards // (4 * MAX_LEVEL_BINS)
            ),
        )
        by_tree = (
            reduce(DataFrame.union, [*histogram_dfs, *self._parents])
            .repartitionById(n_partitions, "tree")
            .groupBy("tree")
        )
        splits_df = materialize_compactly(
            by_tree.applyInArrow(
                _make_split_selector(plans, self._noise, goes_on), _BEST_SPLITS_SCHEMA
            )
        )
        best_splits, self._starts = splits_df.select("tree", "splits").collect(), {}
        self._parents = [
            splits_df.filter(length("histograms") > 0).selectExpr(
                "tree", "-1L AS shard", "histograms"
            )
        ]
        for tree, splits in best_splits:
            previous_size, trees[tree] = len(trees[tree]), apply_splits(
                trees[tree], starts[tree], np.frombuffer(splits)
            )
            if len(trees[tree]) > previous_size:
                self._starts[tree] = previous_size
        self.depth += bool(self._starts)
        plans.destroy()


def bootstrap_sample(
    seed: int, tree: int, chunk: int, rows: int, among: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and counts of a tree's Poisson bootstrap sample of a chunk.

    The sample is deterministic across task retries. The optional ``among`` mask selects a subset of the same sample.
    """
    draws = (
        np.random.SFC64([seed, tree, chunk])
        .random_raw(-(-rows // 4))
        .view(np.uint16)[:rows]
    )
    indices = np.flatnonzero(
        draws >= _FIRST_NONZERO_DRAW
        if among is None
        else (draws >= _FIRST_NONZERO_DRAW) & among
    )
    return indices, _POISSON_LOOKUP.take(draws.take(indices))


def pair_feature_bins(cells: np.ndarray, bins: int = NUM_BINS) -> np.ndarray:
    """Combine bin indices of shape (features, rows) into joint bins per feature pair, halving histogram updates."""
    pairs = cells[::2].astype(np.uint16, order="C") * bins
    pairs[: len(cells) // 2] += cells[1::2]
    return pairs


def unpair_histograms(
    histograms: np.ndarray, features: int, bins: int = NUM_BINS
) -> np.ndarray:
    """Marginalize joint histograms over :func:`pair_feature_bins` output to shape (features, nodes, bins)."""
    joint = histograms.reshape(len(histograms), -1, bins, bins)
    return np.stack((joint.sum(axis=3), joint.sum(axis=2)), axis=1).reshape(
        2 * len(joint), -1, bins
    )[:features]


def to_fitted_tree(nodes: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Convert a trained tree to ``NODE_DTYPE``, which splits on feature values instead of bin indices."""
    thresholds = np.full((len(edges), _NO_SPLIT_CUT + 1), np.nan)
    for row, feature_edges in zip(thresholds, edges):
        row[: len(feature_edges)] = feature_edges
    feature = nodes["feature"]
    cut = nodes["cut"]
    mean = nodes["total"] / np.maximum(nodes["count"], 1)
    columns = (
        feature,
        thresholds[feature, cut],
        nodes["left"] + (cut != _NO_SPLIT_CUT),
        mean,
    )
    return np.asarray(np.rec.fromarrays(columns, NODE_DTYPE)).view(NODE_DTYPE)


def _build_forest(
    trees: list[np.ndarray], edges: list[np.ndarray], depth: int
) -> Forest:
    """Build the fitted forest. As in MLlib, all trees have equal weight in the feature importances."""
    importances = sum(
        np.bincount(tree["feature"], tree["gain"], len(edges))
        / (tree["gain"].sum() or 1)
        for tree in trees
    )
    return Forest(
        [to_fitted_tree(tree, edges) for tree in trees],
        depth,
        (importances / (importances.sum() or 1)).tolist(),
    )


def _to_feature_matrix(rows: pa.Table) -> np.ndarray:
    return (
        rows["values"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(rows.num_rows, -1)
        .T
    )


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, keeping those nearest the quantiles if there are too many."""
    values, counts = np.unique(sample, return_counts=True)
    edge_indices = np.arange(len(values) - 1)
    if len(values) > NUM_BINS:
        # Cap each value's count at one full bin, so frequent values leave the remaining bins for other values.
        for _ in range(NUM_BINS):
            counts = np.minimum(counts, counts.sum() / NUM_BINS)
        cdf = np.cumsum(counts)[:-1] / counts.sum()
        quantiles = np.arange(1, NUM_BINS) / NUM_BINS
        edge_indices = np.unique(np.abs(cdf - quantiles[:, None]).argmin(axis=1))
    return values[edge_indices] / 2 + values[edge_indices + 1] / 2


def bin_rows(rows: DataFrame, edges: list[np.ndarray]) -> DataFrame:
    """Encode ``values`` as bin indices and pack them with ``target`` into binary chunks."""

    def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_id, chunk in enumerate(
            rebatch(batches, CHUNK_ROWS), TaskContext.get().partitionId() << 32
        ):
            columns, target = _to_feature_matrix(chunk), chunk["target"].to_numpy()
            if not (np.isfinite(columns).all() and np.isfinite(target).all()):
                raise ValueError("Features and labels must be finite numbers.")
            bin_indices = np.array(
                [
                    np.searchsorted(feature_edges, column)
                    for feature_edges, column in zip(edges, columns)
                ],
                np.uint8,
            )
            yield pa.record_batch(
                {
                    "chunk": [chunk_id],
                    "cells": [bin_indices.tobytes()],
                    "target": [target.tobytes()],
                }
            )

    return rows.mapInArrow(pack_chunks, "chunk long, cells binary, target binary")


def leaves(first: int, count: int) -> np.ndarray:
    """Create ``count`` leaf nodes with indices starting at ``first``."""
    nodes = np.zeros(count, _TRAINING_NODE_DTYPE)
    nodes["left"], nodes["cut"] = np.arange(first, first + count), _NO_SPLIT_CUT
    return nodes


def apply_splits(nodes: np.ndarray, start: int, splits: np.ndarray) -> np.ndarray:
    """Return the tree with two new leaves under each node from ``start`` onward whose best split has positive gain."""
    gain, feature, cut, *child_stats = splits.reshape(7, -1)
    counts = np.column_stack(child_stats[:2])
    totals = np.column_stack(child_stats[2:])
    level, is_split = nodes[start:], gain > 0
    level["count"], level["total"], level["gain"] = (
        counts.sum(axis=1),
        totals.sum(axis=1),
        gain,
    )
    children = leaves(len(nodes), 2 * np.count_nonzero(is_split))
    children["count"], children["total"] = (
        counts[is_split].ravel(),
        totals[is_split].ravel(),
    )
    level["feature"][is_split], level["cut"][is_split] = (
        feature[is_split],
        cut[is_split],
    )
    level["left"][is_split] = children["left"][::2]
    return np.concatenate((nodes, children))


def _compute_histograms(
    plans: Broadcast,
    levels: int,
    seed: int,
    trees: list[int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = sorted(
        (BinnedChunk.unpack(**row) for batch in batches for row in batch.to_pylist()),
        key=lambda chunk: chunk.number,
    )
    if chunks:
        samplers = [partial(bootstrap_sample, seed, tree) for tree in trees]
        for tree, histograms in zip(
            trees,
            compute_level_histograms(
                chunks, [plans.value[tree] for tree in trees], samplers, levels
            ),
        ):
            record = {
                "tree": np.int32([tree]),
                "shard": [chunks[0].number],
                "histograms": [histograms.tobytes()],
            }
            yield pa.record_batch(record)


def compute_level_histograms(
    chunks: Sequence[BinnedChunk],
    plans: Sequence[TreePlan],
    samplers: Iterable[Sampler],
    levels: int,
    bins: int = NUM_BINS,
) -> Iterator[np.ndarray]:
    """Yield histograms of shape (features, counted nodes, bins) for each tree of depth ``levels``.

    The real part holds the sampled row count, and the imaginary part holds the sum of their targets.
    """
    router = TreeRouter([plan.splits for plan in plans], levels)
    n_features = len(chunks[0].cells)
    split_masks = [router.answers(chunk.cells) for chunk in chunks]
    row_major_cache = {}
    for tree, ((splits, counted_nodes), sampler) in enumerate(zip(plans, samplers)):
        use_pairs = len(counted_nodes) <= _MAX_PAIRED_NODES
        if use_pairs not in row_major_cache:
            row_major_cache[use_pairs] = [
                (pair_feature_bins(cells, bins) if use_pairs else cells).T.copy()
                for _, cells, _ in chunks
            ]
        width = bins**2 if use_pairs else bins
        node_offsets = np.full(len(splits), -1)
        node_offsets[counted_nodes] = np.arange(len(counted_nodes)) * width
        histograms = np.zeros(
            (row_major_cache[use_pairs][0].shape[1], len(counted_nodes) * width),
            complex,
        )
        path_filter = (
            ((node_offsets.take(router.ends[tree]) >= 0) | (levels > BITMASK_LEVELS))
            .tobytes()
            .ljust(256, b"\0")
        )
        for (chunk_id, cells, target), chunk_masks, row_major_bins in zip(
            chunks, split_masks, row_major_cache[use_pairs]
        ):
            paths = router.paths(tree, chunk_masks, len(target))
            rows, weights = sampler(
                chunk_id,
                len(target),
                np.frombuffer(paths.tobytes().translate(path_filter), bool),
            )
            offsets = (
                router.look_up(tree, node_offsets, paths.take(rows), cells, rows)
                if levels > 1
                else None
            )
            if levels > BITMASK_LEVELS:
                selected = np.flatnonzero(offsets >= 0)
                rows, weights, offsets = (
                    rows.take(selected),
                    np.broadcast_to(weights, rows.shape)[selected],
                    offsets.take(selected),
                )
            moments = np.empty(len(rows), complex)
            moments.real, moments.imag = weights, weights * target.take(rows)
            for histogram, feature_bins in zip(
                histograms, row_major_bins.take(rows, axis=0).T
            ):
                indices = feature_bins.astype(np.intp)
                np.add.at(
                    histogram,
                    (
                        indices
                        if offsets is None
                        else np.add(indices, offsets, out=indices)
                    ),
                    moments,
                )
        yield (
            unpair_histograms(histograms, n_features, bins)
            if use_pairs
            else histograms.reshape(n_features, -1, bins)
        )


def add_sibling_histograms(
    counted_histograms: np.ndarray,
    counted_nodes: np.ndarray,
    parents: np.ndarray | None,
) -> np.ndarray:
    """Return a full level's histograms, deriving the siblings of ``counted_nodes`` from their parents', if any."""
    if parents is None:
        return counted_histograms
    # Left children have odd node indices.
    positions = 2 * np.arange(len(counted_nodes)) + 1 - counted_nodes % 2
    level = np.empty(
        (len(counted_histograms), 2 * len(counted_nodes), counted_histograms.shape[2]),
        complex,
    )
    level[:, positions], level[:, positions ^ 1] = (
        counted_histograms,
        parents - counted_histograms,
    )
    level[level.real == 0] = 0
    return level


def _make_split_selector(
    plans: Broadcast, tolerance: float, goes_on: bool
) -> Callable[[pa.Table], pa.Table]:
    def select_splits(partials: pa.Table) -> pa.Table:
        tree = partials["tree"][0].as_py()
        merged = 0
        parents = None
        counted_nodes = plans.value[tree].counted
        for index in np.argsort(partials["shard"].to_numpy()).tolist():
            histogram = np.frombuffer(
                partials["histograms"][index].as_py(), complex
            ).reshape(-1, len(counted_nodes), NUM_BINS)
            merged, parents = (
                (merged, histogram)
                if partials["shard"][index].as_py() < 0
                else (merged + histogram, parents)
            )
        level = add_sibling_histograms(merged, counted_nodes, parents)
        splits = find_best_splits(level, tolerance)
        histograms = level[:, splits[0] > 0].tobytes() if goes_on else b""
        return pa.table(
            {
                "tree": np.int32([tree]),
                "splits": [splits.tobytes()],
                "histograms": [histograms],
            }
        )

    return select_splits


def find_best_splits(histograms: np.ndarray, tolerance: float) -> np.ndarray:
    """Return each node's best split, in shape (7, nodes): gain, feature, cut, and left/right counts and target sums."""
    left = histograms.cumsum(axis=2)
    left, right = (
        side.swapaxes(0, 1).reshape(histograms.shape[1], -1)
        for side in (left, left[..., -1:] - left)
    )
    mean_diff = left.imag / np.maximum(left.real, 1) - right.imag / np.maximum(
        right.real, 1
    )
    gain = np.where(
        np.abs(mean_diff) > tolerance,
        left.real * right.real / np.maximum(left.real + right.real, 1) * mean_diff**2,
        0,
    )
    # Treat gains that differ only by summation order as ties, and break ties by lowest feature index.
    best = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(axis=1)
    gain, left, right = (
        values[np.arange(len(best)), best] for values in (gain, left, right)
    )
    return np.stack(
        [
            gain,
            *np.divmod(best, histograms.shape[2]),
            left.real,
            right.real,
            left.imag,
            right.imag,
        ]
    )
