"""Tests for the side outputs that jobs write for users and downstream jobs."""

import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from ledgercast.operators.features.history import Lookback
from ledgercast.plans.ingest.jobs import assemble
from ledgercast.plans.monitoring import jobs as monitoring
from ledgercast.plans.monitoring.inputs import MonitoringInputs
from ledgercast.sources.files import read_table
from ledgercast.sources.tables import SCHEMAS, location
from tests.samples import (
    BALANCE_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    at,
    day,
    logged,
    rows,
    series,
    make_mean_reverting_ledger,
)


@pytest.fixture
def lagged(table):
    return (
        Lookback((1, 2), ())
        .over_rows(table(BALANCE_SCHEMA, *make_mean_reverting_ledger(2)))
        .dropna()
        .withColumn("flat", lit(1))
    )


def read_part_files(path):
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(path).rglob("part-*"))
    )


def test_assemble_writes_daily_tables_and_lists_unreadable_payloads(
    spark, data_dir, out
):
    input_paths = [
        location(data_dir, name)
        for name in ("ledger_days", "source_payloads", "tax_calendar", "macro_rates")
    ]
    assemble(spark, *input_paths, out)
    for name in ("quotes", "indicator", "workdays", "exchange_rates"):
        assert read_part_files(f"{out}/{name}.csv").startswith("value_date,")
    assert read_part_files(f"{out}/dataset.csv").startswith(
        "series_id,value_date,income,"
    )
    assert read_part_files(f"{out}/unreadable_indicator.csv").startswith("payload_id,")


def test_published_statuses_nest_metrics_with_nan_as_null(spark, table, stored, out):
    report = (
        1,
        7,
        "data_report",
        day(1),
        at(1.5),
        "WARNING",
        None,
        None,
        (5, float("nan"), None),
    )
    monitoring.publish_statuses(
        spark, stored(table(SCHEMAS["monitor_reports"], report), "reports"), out
    )
    published = json.loads(
        read_part_files(f"{out}/statuses.json/report_date=2021-01-01")
    )
    assert (published["status"], published["created_at_text"]) == (
        "ok",
        "2021-01-01T01:30:00+00:00",
    )
    assert published["reports"][0]["metrics"] == {
        "row_count": 5,
        "mae_ratio": None,
        "streak_days": None,
    }


def test_writes_one_anomaly_flag_per_prediction(spark, table, stored, out):
    baseline = table(
        "series_id bigint, value_date date, prediction double",
        *series(1, [*[0, 1] * 30, 50]),
    )
    log = table(
        PREDICTION_LOG_SCHEMA,
        logged("usual", 1, 0, 1.0),
        logged("wild", 1, 0, 99.0),
        logged("wild", 1, 0, 99.0),
    )
    monitoring.report_anomalous_predictions(
        spark, stored(log, "log"), stored(baseline, "baseline"), out
    )
    flags = read_table(spark, f"{out}/flags.parquet")
    assert rows(flags, "prediction_id", "flagged") == [("usual", False), ("wild", True)]
