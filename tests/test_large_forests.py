"""Tests for random forests trained without materializing bootstrap counts, using brute-force references."""

from functools import partial

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, dayofyear, when
from ledgercast.operators.models import large_forest
from ledgercast.operators.models.forecaster import (
    SEED,
    Forecaster,
    TrainingSet,
    random_forest,
    make_ridge_candidate,
)
from ledgercast.operators.models.routing import TreeRouter
from tests.samples import day, rows

FEATURES = ["a", "b", "c", "flat"]
SCHEMA = f"series_id bigint, value_date date, balance double, {' double, '.join(FEATURES)} double"


@pytest.fixture
def all_large(monkeypatch):
    """Force the large-forest path with multiple chunks and shards, and fail if training falls back to MLlib."""
    for name, value in {"MLLIB_PAIRS": 0, "CHUNK_ROWS": 50, "SHARD_ROWS": 300}.items():
        monkeypatch.setattr(large_forest, name, value)
    monkeypatch.setattr(
        RandomForestRegressor,
        "_fit",
        lambda *_: pytest.fail("MLlib was asked to fit the forest"),
    )


@pytest.fixture
def ledger(table):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 6, (900, 4)) * [1.0, 1.0, 1.0, 0.0]
    y = x @ [0.5, -0.4, 0, 0] + (x[:, 0] > 2) * x[:, 2] / 3 + rng.normal(size=900)
    return table(
        SCHEMA, *[(1, day(n + 1), float(y[n]), *x[n].tolist()) for n in range(900)]
    )


def test_bootstrap_samples_are_poisson_and_independent_across_trees_and_chunks():
    counts = np.zeros((4, 100_000))
    for i, (tree, chunk) in enumerate(np.ndindex(2, 2)):
        row_indices, weights = large_forest.bootstrap_sample(
            SEED, tree, chunk << 32, 100_000
        )
        counts[i, row_indices] = weights
    assert counts.mean(axis=1) == pytest.approx(1, abs=0.02) and np.cov(
        counts
    ) == pytest.approx(np.eye(4), abs=0.03)


def test_small_forests_and_unsupported_params_fall_back_to_mllib():
    forest = random_forest().estimator
    assert large_forest.is_large_forest(
        forest, 10**6, 8
    ) and not large_forest.is_large_forest(forest, 10**4, 8)
    for estimator in (
        forest.copy().setMinInstancesPerNode(5),
        forest.copy().setWeightCol("w"),
        make_ridge_candidate(1.0).estimator,
    ):
        assert not large_forest.is_large_forest(estimator, 10**6, 8)


def test_large_forest_predictions_are_unchanged_after_reload_and_refit(
    spark, ledger, all_large, out, monkeypatch
):
    monkeypatch.setattr("ledgercast.operators.models.forest.FILE_NODES", 10)
    with_nulls_df = ledger.withColumn(
        "a", when(dayofyear("value_date") % 9 > 0, col("a"))
    )
    fitted, refitted = (
        TrainingSet.prepare(df, FEATURES).fit(random_forest(3, 2))
        for df in (with_nulls_df, with_nulls_df.orderBy("b"))
    )
    fitted.save(spark, out)
    reloaded = Forecaster.load(spark, out)
    assert (
        rows(reloaded.predict(ledger))
        == rows(fitted.predict(ledger))
        == rows(refitted.predict(ledger))
    )
    assert (reloaded.medians, reloaded.importances()) == (
        fitted.medians,
        fitted.importances(),
    )
    imputed_df = with_nulls_df.fillna({"a": fitted.medians["a"]})
    assert rows(reloaded.predict(with_nulls_df), "prediction") == rows(
        fitted.predict(imputed_df), "prediction"
    )


def traverse_tree(tree, row):
    node = 0
    while tree["right"][node] != node:
        node = tree["right"][node] - (
            row[tree["feature"][node]] <= tree["threshold"][node]
        )
    return node


def make_random_tree(rng, depth):
    """Return the nodes of a random unbalanced tree and the start index of its last level."""
    nodes, level_start = large_forest.leaves(0, 1), 0
    for _ in range(depth):
        splits = rng.integers(1, 20, (7, len(nodes) - level_start)) * 1.0
        splits[0, 1:], splits[1] = splits[0, 1:] > 4, splits[1] % 5
        level_start, nodes = len(nodes), large_forest.apply_splits(
            nodes, level_start, splits
        )
    return nodes, level_start


@pytest.mark.parametrize("depth", [0, 1, 3, 7, 8, 11])
def test_bitset_routing_matches_per_row_traversal_for_predictions_and_histograms(depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(0, 22, (5, 333)).astype(np.uint8)
    target = rng.normal(size=333)
    nodes, level_start = make_random_tree(rng, depth)
    tree = large_forest.to_fitted_tree(nodes, [np.arange(31.0)] * 5)
    plan = large_forest.TreePlan.of(nodes, level_start)
    values = np.where(bins == 21, np.nan, bins)
    assert TreeRouter([tree], depth).total(values).tolist() == [
        tree["mean"][traverse_tree(tree, row)] for row in values.T
    ]

    sampler = partial(large_forest.bootstrap_sample, SEED, 0)
    expected = np.zeros((5, len(nodes), 32), complex)
    for row, weight in zip(*sampler(0, 333)):
        expected[range(5), traverse_tree(tree, bins[:, row]), bins[:, row]] += complex(
            weight, weight * target[row]
        )
    (actual,) = large_forest.compute_level_histograms(
        [large_forest.BinnedChunk(0, bins, target)], [plan], [sampler], depth
    )
    assert np.allclose(actual, expected[:, plan.counted], rtol=0, atol=1e-12)
