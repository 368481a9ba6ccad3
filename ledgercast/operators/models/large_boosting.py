"""Histogram-based gradient boosting for large datasets, producing MLlib's trees at a fraction of the per-row cost.

Rows are cached as packed bin indices with their residuals. Each pass adds one level to the current tree: tasks compute
and return histograms only for the smaller node of each sibling pair. Residuals are checkpointed every few trees.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgercast.operators.models import large_forest
from ledgercast.operators.models.forest import Forest
from ledgercast.operators.models.large_forest import (
    NUM_BINS,
    BinnedChunk,
    TreePlan,
    to_fitted_tree,
)
from ledgercast.operators.models.routing import TreeRouter
from ledgercast.sources.storage import shared_folder

STORED_EVERY = 10
ROWS_PER_TASK = 1 << 22
# Every task returns a level's histograms to the driver, so trees with more bins per level fall back to MLlib.
MAX_LEVEL_BINS = 1 << 15
_BIN_SAMPLE_SIZE = 10_000
_SUPPORTED_PARAMS = {
    "maxIter",
    "maxDepth",
    "stepSize",
    "seed",
    "featuresCol",
    "labelCol",
}


def is_large_boosting(estimator: object, n_rows: int, n_features: int) -> bool:
    """Return whether this is a shallow squared-error GBT with supported params and a workload too large for MLlib."""
    if (
        type(estimator) is not GBTRegressor
        or n_rows * estimator.getMaxIter() <= large_forest.MLLIB_PAIRS
    ):
        return False
    actual_params, default_params = (
        {
            param.name: value
            for param, value in model.extractParamMap().items()
            if param.name not in _SUPPORTED_PARAMS
        }
        for model in (estimator, GBTRegressor(maxBins=NUM_BINS))
    )
    return (
        actual_params == default_params
        and 0
        < (2 ** estimator.getMaxDepth() // 2) * n_features * NUM_BINS
        <= MAX_LEVEL_BINS
    )


def fit_boosted_trees(
    estimator: GBTRegressor, vectors: DataFrame, n_rows: int
) -> Forest:
    """Fit the model configured by ``estimator`` on all ``n_rows`` of ``vectors``.

    As in MLlib, the first tree is fitted to the labels with weight 1, and later trees to twice the residuals.
    """
    columns = vector_to_array(col(estimator.getFeaturesCol())), estimator.getLabelCol()
    training_df = vectors.select(*columns).toDF("values", "target")
    sample_fraction = min(1.0, _BIN_SAMPLE_SIZE / n_rows)
    sample = (
        _sample_for_binning(vectors, sample_fraction, estimator.getSeed())
        .select(*columns)
        .collect()
    )
    bin_edges = [
        _compute_bin_edges(column, sample_fraction * n_rows)
        for column in np.array([row[0] for row in sample]).T
    ]
    # Differences between means below this tolerance are floating-point rounding error.
    tolerance = 1e-10 * float(np.abs([row[1] for row in sample]).mean())

    shared_folder(training_df.sparkSession)
    parallelism = training_df.sparkSession.sparkContext.defaultParallelism
    binned_df = large_forest.bin_rows(training_df, bin_edges).withColumn(
        "turn", expr("int(shiftright(chunk, 32) + chunk % 65536)")
    )
    binned_df = binned_df.repartitionById(
        parallelism * math.ceil(n_rows / (parallelism * ROWS_PER_TASK)), "turn"
    ).drop("turn")
    chunks = _stored(binned_df.rdd.map(lambda row: BinnedChunk.unpack(*row)))
    raw_trees = []
    recent_trees = []
    tree_weights = [1.0] + [2 * estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    # A larger-than-expected sample can give a feature one more bin than requested.
    depth, bins = 0, 1 + max(map(len, bin_edges))
    try:
        for weight in tree_weights:
            if len(recent_trees) == STORED_EVERY:
                previous_chunks, chunks, recent_trees = (
                    chunks,
                    _stored(
                        chunks.map(
                            partial(_compute_residuals, TreeRouter(recent_trees, depth))
                        )
                    ),
                    [],
                )
                previous_chunks.unpersist()
            tree, levels = _grow_tree(
                chunks,
                TreeRouter(recent_trees, depth),
                estimator.getMaxDepth(),
                bins,
                tolerance,
            )
            raw_trees.append(tree)
            recent_trees.append(
                _scale_tree(
                    to_fitted_tree(tree, [np.arange(bins)] * len(bin_edges)), weight
                )
            )
            depth = max(depth, levels)
    finally:
        chunks.unpersist()

    first_gains, *later_gains = (
        np.bincount(tree["feature"], tree["gain"], len(bin_edges)) for tree in raw_trees
    )
    gains = first_gains + 4 * sum(later_gains)
    # Forest averages its trees whereas boosting sums them, so scale each by the number of trees.
    trees = [
        _scale_tree(to_fitted_tree(tree, bin_edges), weight * len(raw_trees))
        for tree, weight in zip(raw_trees, tree_weights)
    ]
    return Forest(trees, depth, (gains / (gains.sum() or 1)).tolist())


def _grow_tree(
    chunks: RDD, recent: TreeRouter, depth: int, bins: int, tolerance: float
) -> tuple[np.ndarray, int]:
    """Fit one tree to the chunks' residuals after applying the ``recent`` trees. Return the tree and its depth."""
    tree = large_forest.leaves(0, 1)
    level_start = 0
    parent_histograms = None
    for levels in range(depth):
        plan = TreePlan.of(tree, level_start)
        smaller_child_histograms = chunks.mapPartitions(
            partial(_compute_histograms, recent, plan, levels, bins)
        ).reduce(np.add)
        level_histograms = large_forest.add_sibling_histograms(
            smaller_child_histograms, plan.counted, parent_histograms
        )
        splits = large_forest.find_best_splits(level_histograms, tolerance)
        level_start, tree, parent_histograms = (
            len(tree),
            large_forest.apply_splits(tree, level_start, splits),
            level_histograms[:, splits[0] > 0],
        )
        if len(tree) == level_start:
            return tree, levels
    return tree, depth


def _compute_histograms(
    recent: TreeRouter,
    plan: TreePlan,
    levels: int,
    bins: int,
    chunks: Iterable[BinnedChunk],
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms with shape (features, counted nodes, bins), or nothing if it is empty.

    Most rows fall in nodes outside ``plan.counted``, so they are filtered out before computing residuals and joint bins.
    """
    router = TreeRouter([plan.splits], levels)
    node_offsets = np.full(len(plan.splits), -1)
    histograms = None
    node_offsets[plan.counted] = np.arange(len(plan.counted)) * bins**2
    for _, binned_features, target in chunks:
        row_offsets = np.zeros(1, np.intp)
        if levels:
            paths = router.paths(0, router.answers(binned_features), len(target))
            row_offsets = router.look_up(
                0, node_offsets, paths, binned_features, np.arange(len(target))
            )
            row_indices = np.flatnonzero(row_offsets >= 0)
            binned_features, target, row_offsets = (
                column.take(row_indices, axis=-1, mode="wrap")
                for column in (binned_features, target, row_offsets)
            )
        joint_bins = large_forest.pair_feature_bins(binned_features, bins)
        moments = np.empty(len(target), complex)
        moments.real, moments.imag = 1, target - recent.total(binned_features)
        if histograms is None:
            histograms = np.zeros(
                (len(joint_bins), len(plan.counted) * bins**2), complex
            )
        for histogram, bin_indices in zip(histograms, joint_bins):
            np.add.at(histogram, bin_indices + row_offsets, moments)
    if histograms is not None:
        yield large_forest.unpair_histograms(histograms, len(binned_features), bins)


def _compute_residuals(recent: TreeRouter, chunk: BinnedChunk) -> BinnedChunk:
    return chunk._replace(target=chunk.target - recent.total(chunk.cells))


def _stored(chunks: RDD) -> RDD:
    """Persist the chunks on the executors and checkpoint them to shared storage to survive executor loss."""
    chunks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    try:
        chunks.count()
    except BaseException:
        chunks.unpersist()
        raise
    return chunks


def _scale_tree(tree: np.ndarray, factor: float) -> np.ndarray:
    tree["mean"] *= factor
    return tree


def _sample_for_binning(df: DataFrame, share: float, seed: int) -> DataFrame:
    """Sample the same rows that MLlib uses for binning with this seed, so both implementations fit the same model."""
    if share == 1:
        return df
    spark = df.sparkSession
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = df._jdf.javaRDD().sample(False, share, seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, df._jdf.schema()), spark
    )


def _compute_bin_edges(sample: np.ndarray, expected_size: float) -> np.ndarray:
    """Compute MLlib's approximately equal-frequency bin edges, as midpoints between distinct values.

    As in MLlib, any shortfall from ``expected_size`` is counted as zeros. Target counts often fall halfway between two
    cumulative counts, so the summation order matches MLlib's to reproduce its floating-point rounding.
    """
    value_counts = Counter(sample[sample != 0].tolist())
    if (
        expected_size - value_counts.total()
        > 100 * np.finfo(float).eps * value_counts.total()
    ):
        value_counts[0.0] = expected_size - value_counts.total()
    values = np.array(sorted(value_counts))
    split_indices = list(range(len(values) - 1))
    if len(values) > NUM_BINS:
        cumulative_counts = list(accumulate(value_counts[value] for value in values))
        target_count = expected_size / NUM_BINS
        split_indices = []
        for i in range(len(values) - 1):
            if abs(cumulative_counts[i] - target_count) < abs(
                cumulative_counts[i + 1] - target_count
            ):
                split_indices.append(i)
                target_count += expected_size / NUM_BINS
    return (values[:-1][split_indices] + values[1:][split_indices]) / 2
