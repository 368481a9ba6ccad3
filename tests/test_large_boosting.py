"""Tests comparing gradient boosting on packed binned features with MLlib trained on the same data."""

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from ledgercast.operators.models import large_boosting, large_forest
from ledgercast.operators.models.forecaster import (
    Forecaster,
    TrainingSet,
    gradient_boosting,
    random_forest,
)
from ledgercast.operators.models.routing import TreeRouter
from tests.test_large_forests import make_random_tree, traverse_tree

FEATURES = ["smooth", "sparse", "flag", "flat", "noise"]


def make_ledger_df(spark, num_rows):
    features_df = spark.range(0, num_rows, 1, 2).selectExpr(
        "id AS series_id",
        "DATE '2021-01-01' AS value_date",
        "randn(1) AS smooth",
        "greatest(round(randn(20), 2), 0) AS sparse",
        "double(id % 3 = 0) AS flag",
        "2D AS flat",
        "rand(300) AS noise",
    )
    return features_df.withColumn(
        "balance", expr("smooth * (1 + flag) + sparse * sparse + randn(4000)")
    )


# The larger table is sampled to compute bin edges, and its expected sample size rounds to just below an integer.
@pytest.mark.parametrize("n", [3_000, 33_085])
def test_large_boosting_matches_mllib_after_reload(spark, n, out, monkeypatch):
    ledger = make_ledger_df(spark, n)
    training_set = TrainingSet.prepare(ledger, FEATURES, impute=False)
    mllib_model = training_set.fit(gradient_boosting(5))
    monkeypatch.setattr(large_forest, "MLLIB_PAIRS", 0)
    monkeypatch.setattr(large_boosting, "STORED_EVERY", 2)
    monkeypatch.setattr(
        GBTRegressor, "_fit", lambda *_: pytest.fail("MLlib was asked to fit the trees")
    )
    training_set.fit(gradient_boosting(5)).save(spark, out)
    reloaded = Forecaster.load(spark, out)
    actual, expected = (
        model.predict(ledger).toPandas().prediction.to_numpy()
        for model in (reloaded, mllib_model)
    )
    assert abs(actual - expected).max() < 1e-9
    assert (
        reloaded.importances() == pytest.approx(mllib_model.importances(), abs=1e-9)
        and reloaded.depth() == 3
    )


def test_small_inputs_and_unsupported_params_fall_back_to_mllib(spark):
    gbt = gradient_boosting().estimator
    assert large_boosting.is_large_boosting(
        gbt, 10**6, 8
    ) and not large_boosting.is_large_boosting(gbt, 10**4, 8)
    unsupported = (
        gbt.copy().setLossType("absolute"),
        gbt.copy().setSubsamplingRate(0.5),
        gbt.copy().setMaxDepth(20),
    )
    assert not any(
        large_boosting.is_large_boosting(estimator, 10**6, 8)
        for estimator in (*unsupported, random_forest().estimator)
    )


@pytest.mark.parametrize("depth", [0, 1, 3, 9])
def test_histogram_pass_computes_residuals_only_for_counted_rows(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    bin_edges = [np.arange(31.0)] * 5
    bins = rng.integers(0, 22, (5, 333)).astype(np.uint8)
    target = rng.normal(size=333)
    previous_tree, (nodes, level_start) = large_forest.to_fitted_tree(
        make_random_tree(rng, 2)[0], bin_edges
    ), make_random_tree(rng, depth)
    tree = large_forest.to_fitted_tree(nodes, bin_edges)
    plan = large_forest.TreePlan.of(nodes, level_start)
    expected = np.zeros((5, len(nodes), 32), complex)
    for row, label in zip(bins.T, target):
        expected[range(5), traverse_tree(tree, row), row] += complex(
            1, label - previous_tree["mean"][traverse_tree(previous_tree, row)]
        )

    router = TreeRouter([previous_tree], 2)
    batch_sizes = []
    monkeypatch.setattr(
        router,
        "total",
        lambda batch: batch_sizes.append(batch.shape[1])
        or TreeRouter.total(router, batch),
    )
    chunks = [
        large_forest.BinnedChunk(start, bins[:, start:end].copy(), target[start:end])
        for start, end in ((0, 1), (1, 2), (2, 333))
    ]
    (actual,) = large_boosting._compute_histograms(router, plan, depth, 32, chunks)
    assert np.allclose(actual, expected[:, plan.counted], rtol=0, atol=1e-9)
    assert sum(batch_sizes) == expected[0, plan.counted].real.sum()
    assert not list(large_boosting._compute_histograms(router, plan, depth, 32, []))
