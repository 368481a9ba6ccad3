"""Tests for physical plan properties that affect performance at scale."""

import contextlib
import io
import re

import pytest

from ledgercast.catalog import discover_queries
from ledgercast.operators.models.registry import resolve_models
from ledgercast.operators.monitoring.reports import data_report, prediction_report
from ledgercast.operators.skew import Grouping
from ledgercast.plans.monitoring.inputs import parse_with_history_schema
from ledgercast.sources.tables import load


def get_query_plan(spark, data_dir, query_name):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        discover_queries()[query_name](spark, data_dir).explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize(
    "name, shuffles",
    [
        ("reconcile_net_flow", 0),
        ("infer_numeric_columns", 0),
        ("calendar_features", 0),
        ("asof_covariates", 0),
        ("lag_rolling_features", 1),
        ("naive_forecast_report", 1),
        ("backtest_windows", 1),
        ("champion_history", 1),
        ("ks_drift", 1),
        ("variance_change_alarms", 1),
    ],
)
def test_no_redundant_shuffles_on_series_id(spark, data_dir, name, shuffles):
    plan = get_query_plan(spark, data_dir, name)
    assert len(re.findall(r"Arguments: hashpartitioning\(series_id", plan)) == shuffles
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )


def test_scans_prune_unused_columns(spark, data_dir):
    assert (
        "ReadSchema: struct<series_id:bigint,value_date:date,balance:double>"
        in get_query_plan(spark, data_dir, "temporal_split")
    )
    assert not re.search(
        r"ReadSchema.*features", get_query_plan(spark, data_dir, "mae_degradation")
    )


def test_recent_runs_apply_window_group_limit_before_shuffle(spark, data_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(spark, data_dir, "list_recent_runs"),
    )


def get_executed_shuffles(df):
    """Execute the DataFrame and return each shuffle's first key and input columns. Reused exchanges count once."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    executed_ids = set(
        re.findall(
            r"- Exchange \((\d+)\)",
            stdout.getvalue().partition("== Initial Plan ==")[0],
        )
    )
    exchanges = re.findall(
        r"\((\d+)\) Exchange\nInput.*?: \[(.*)\]\nArguments: \w+\((\w+)",
        stdout.getvalue(),
    )
    return [
        (key, columns) for node_id, columns, key in exchanges if node_id in executed_ids
    ]


def test_report_inputs_are_shuffled_once(spark, data_dir):
    history = load(spark, data_dir, "ledger_days")
    baseline = load(spark, data_dir, "baseline_predictions")
    series = history.select("series_id").distinct()
    grouping = Grouping(("series_id",))
    current = parse_with_history_schema(load(spark, data_dir, "ledger_feed"), history)
    prediction_log = load(spark, data_dir, "prediction_log")
    reports = {
        1: data_report(series, current, history, grouping),
        2: prediction_report(series, prediction_log, baseline, grouping),
    }
    for expected_shuffles, report in reports.items():
        shuffled_columns = [columns for _, columns in get_executed_shuffles(report)]
        assert (
            sum("_row#" in columns for columns in shuffled_columns) == expected_shuffles
        )
        assert not any(
            re.search(r"\b(value|prediction|balance|value_date)#", columns)
            for columns in shuffled_columns
        )


def test_request_payloads_are_shuffled_once(spark, data_dir):
    requests = load(spark, data_dir, "score_requests")
    versions = load(spark, data_dir, "model_versions")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffles = get_executed_shuffles(resolve_models(requests, versions))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Deduplication shuffles each non-key column as two aggregation buffer fields (value and flag) with generated names.
    column_counts = sorted(len(columns.split(",")) for _, columns in shuffles)
    assert (
        not any("payload" in columns for _, columns in shuffles)
        and column_counts.count(2 * len(requests.columns) - 1) == 1
    )
