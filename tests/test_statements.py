"""Test that queries return the same rows as their equivalent SQL statements."""

import pyarrow as pa
import pytest

from ledgercast.catalog import discover_queries
from ledgercast.statements import render_statement
from tests.comparison import assert_same_rows, run_statement

SKEW_AWARE_QUERIES = [
    "actuals_by_date",
    "anomaly_streak",
    "champion_history",
    "monitor_data",
    "panel_prediction_drift",
    "prediction_drift",
    "prediction_summary",
    "promote_model",
    "resolve_model_version",
]
TIMEZONE_SENSITIVE_QUERIES = [
    "actuals_by_date",
    "archive_prediction_log",
    "publish_status_reports",
]


def check(spark, data_dir, name):
    assert_same_rows(
        discover_queries()[name](spark, data_dir).toArrow(),
        run_statement(render_statement(name), data_dir),
    )


@pytest.mark.parametrize("name", SKEW_AWARE_QUERIES)
def test_skew_handling_does_not_change_results(spark, data_dir, tiny_groups, name):
    check(spark, data_dir, name)


@pytest.mark.parametrize("name", TIMEZONE_SENSITIVE_QUERIES)
def test_session_time_zone_does_not_change_results(spark, data_dir, name):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        check(spark, data_dir, name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "other",
    [{"k": [1], "v": [1.001]}, {"k": [2], "v": [1.0]}, {"k": [1, 1], "v": [1.0, 1.0]}],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"k": [1], "v": [1.0]}), pa.table(other))
