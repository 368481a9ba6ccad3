"""Test that partition counts scale with input size, keeping task sizes bounded and results unchanged."""

import contextlib
import io
import re

import pytest

from ledgercast.catalog import discover_queries
from ledgercast.operators.cleaning import upsert_rows
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.models import forecaster
from ledgercast.operators.monitoring.reports import (
    category_changes,
    data_report,
    prediction_report,
)
from ledgercast.operators.series import TASK_BYTES_KEY
from ledgercast.operators.skew import Grouping
from ledgercast.plans.features.jobs import build_feature_table
from ledgercast.session import get_task_count
from ledgercast.sources.storage import materialize
from ledgercast.sources.tables import load
from tests.samples import rows
from tests.test_plans import get_executed_shuffles


@pytest.fixture
def ledger(spark, stored, tmp_path):
    df = spark.range(2000).selectExpr(
        "id % 20 AS series_id",
        "DATE '2021-05-01' + int(id / 20) AS value_date",
        "randn(1) AS balance",
        "'a' AS desk",
    )
    stored(df, "ledger_days")
    return load(spark, tmp_path, "ledger_days")


def get_max_shuffle_partitions(df):
    with contextlib.redirect_stdout(io.StringIO()) as plan_output:
        df.explain("formatted")
    return max(
        map(
            int,
            re.findall(
                r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z]",
                plan_output.getvalue(),
            ),
        ),
        default=0,
    )


def assert_shuffle_partitions_scale(spark, build_df, *columns):
    """Simulate a large input by lowering the target task size, and assert more shuffle partitions but the same rows."""
    default_df = build_df()
    spark.conf.set(TASK_BYTES_KEY, "2000")
    try:
        scaled_df = build_df()
    finally:
        spark.conf.unset(TASK_BYTES_KEY)
    assert (
        get_max_shuffle_partitions(default_df)
        <= get_task_count(spark)
        < get_max_shuffle_partitions(scaled_df)
    )
    assert rows(default_df, *columns) == rows(scaled_df, *columns)


def test_drift_report_scales_shuffle_partitions(spark, ledger, tmp_path):
    assert_shuffle_partitions_scale(
        spark, lambda: discover_queries()["drift_report"](spark, tmp_path)
    )


def test_ks_drift_scales_shuffle_partitions(spark, ledger, tmp_path):
    assert_shuffle_partitions_scale(
        spark, lambda: discover_queries()["ks_drift"](spark, tmp_path)
    )


def test_lookback_features_scale_shuffle_partitions(spark, ledger):
    assert_shuffle_partitions_scale(
        spark, lambda: Lookback((1,), (3,)).over_rows(ledger)
    )


def test_training_partition_size_is_bounded(ledger, monkeypatch):
    monkeypatch.setattr(forecaster, "PARTITION_ROWS", 100)
    training_set = forecaster.TrainingSet.prepare(ledger, ["series_id"], impute=False)
    assert (
        training_set.n_rows,
        training_set.partitions,
        training_set.vectors.rdd.getNumPartitions(),
    ) == (2000, 24, 24)


def test_data_report_scales_shuffle_partitions(spark, ledger):
    input_dfs = (ledger.filter("month(value_date) > 6"), ledger)
    series_df = ledger.select("series_id").distinct()
    assert_shuffle_partitions_scale(
        spark,
        lambda: data_report(series_df, *input_dfs, Grouping(("series_id",))).drop(
            "metrics"
        ),
    )


def test_category_changes_scales_shuffle_partitions(spark, ledger):
    input_dfs = ledger.filter("month(value_date) > 6"), ledger
    assert_shuffle_partitions_scale(
        spark, lambda: category_changes(*input_dfs, Grouping(("series_id",)))
    )


def test_upsert_scales_shuffle_partitions(spark, ledger, stored):
    column_exprs = (
        "id % 200 AS series_id",
        "DATE '2021-05-01' + int(id / 200) AS value_date",
        "randn(2) AS balance",
    )
    history_df = spark.read.parquet(
        stored(spark.range(20_000).selectExpr(*column_exprs), "history")
    )
    updates_df = ledger.selectExpr(
        "series_id", "value_date + 90 AS value_date", "-balance AS balance"
    )
    assert_shuffle_partitions_scale(spark, lambda: upsert_rows(history_df, updates_df))


def test_prediction_report_scales_partitions_and_shuffles_checkpointed_log_once(
    spark, ledger
):
    predictions_df = ledger.selectExpr(
        "series_id", "value_date", "balance AS prediction", "1D AS actual"
    )
    log_df = materialize(
        predictions_df.selectExpr(
            "*", "uuid() AS prediction_id", "timestamp(value_date) AS created_at"
        )
    )
    baseline_df = spark.createDataFrame(
        rows(predictions_df.filter("month(value_date) = 5")), predictions_df.schema
    ).coalesce(1)
    series_df = spark.range(20).toDF("series_id")
    reports = []

    def build_report():
        reports.append(
            prediction_report(
                series_df,
                log_df.drop("value_date"),
                baseline_df,
                Grouping(("series_id",)),
            )
        )
        return reports[-1].drop("metrics")

    assert_shuffle_partitions_scale(spark, build_report)
    shuffled_columns = [columns for _, columns in get_executed_shuffles(reports[-1])]
    assert sum("_row#" in columns for columns in shuffled_columns) == 2
    assert not any(
        re.search(r"\b(value|prediction)#", columns) for columns in shuffled_columns
    )
