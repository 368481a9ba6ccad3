"""Test training random forests at increasing depth and cancelling fits that exceed their time budget."""

import time
from dataclasses import replace

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from ledgercast.operators import splits
from ledgercast.operators.models.forecaster import TrainingSet, random_forest
from tests.samples import day, rows


def run_long_job(spark):
    return spark.range(10**15, numPartitions=1).agg(F.max(xxhash64("id"))).first()


class LongRunningEstimator(LinearRegression):
    """Stub estimator whose fit would run for days unless cancelled."""

    def _fit(self, dataset):
        return run_long_job(dataset.sparkSession)


@pytest.fixture
def staircase(table):
    """Return a step-function target with 16 levels in ``x`` and a small step in ``fine`` that only deep trees capture."""
    records = [
        (n % 4, day(n // 4), float(n * 7 % 17 % 16), float(n % 3 == 0))
        for n in range(1200)
    ]
    features_df = table(
        "series_id bigint, value_date date, x double, fine double", *records
    )
    return features_df.withColumn("balance", col("x") * 10 + col("fine"))


@pytest.fixture
def prepared(staircase):
    split_df = splits.split_labelled(staircase, splits.holdout_split()).cache()
    return (
        TrainingSet.prepare(
            splits.filter_split(split_df, "train"), ["x", "fine"], impute=False
        ),
        split_df,
    )


def test_node_id_cache_does_not_change_predictions(prepared):
    training_set, split_df = prepared
    cached = random_forest(3, 12)
    uncached = replace(cached, estimator=cached.estimator.copy().setCacheNodeIds(False))
    assert cached.estimator.getCacheNodeIds()
    assert rows(training_set.fit(cached).predict(split_df)) == rows(
        training_set.fit(uncached).predict(split_df)
    )
