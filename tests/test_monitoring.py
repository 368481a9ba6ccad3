"""Tests for monitoring reports, retraining decisions and the daily monitoring cycle."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import inline, rint

from ledgercast.operators.monitoring.decisions import make_retrain_decisions
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.plans.monitoring import jobs, queries
from ledgercast.plans.monitoring.inputs import MonitoringInputs
from ledgercast.sources.files import read_table
from ledgercast.sources.tables import SCHEMAS
from tests.samples import (
    BALANCE_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    at,
    day,
    logged,
    rows,
    series,
)

STATIONARY_VALUES = np.random.default_rng(6).normal(size=60).tolist()
ALERT_REASON = "alert:data_quality_critical"
BLOCKED_REASONS = [
    "blocked:data_quality_critical",
    "blocked:retrain_on_bad_data_forbidden",
]
DRIFT_REASON = "data_drift:balance:psi>critical"


def collect_report_results(report):
    return {
        series_id: result
        for series_id, *result in rows(
            report, "series_id", "report_status", "need_retrain", "reasons"
        )
    }


def test_data_report_flags_quality_and_drift_issues(spark, table, stored, out):
    history = table(
        f"{BALANCE_SCHEMA}, desk string, only_stored int",
        *[(*r, "a", None) for k in range(1, 8) for r in series(k, STATIONARY_VALUES)],
    )
    current_values = {
        1: STATIONARY_VALUES,
        2: [v + 1.5 for v in STATIONARY_VALUES],
        3: [*STATIONARY_VALUES, None],
        4: STATIONARY_VALUES[:1],
        5: [v + 9 for v in STATIONARY_VALUES],
        6: STATIONARY_VALUES,
        8: STATIONARY_VALUES,
    }
    current = table(
        "series_id bigint, `Date` date, balance double, desk string, only_fresh int",
        *[
            (*row, "b" if key == 6 else "a", None)
            for key in current_values
            for row in series(key, current_values[key], 100)
        ],
    )
    report = jobs.check_data(
        spark, stored(current, "current"), stored(history, "history"), out, day(200)
    )
    assert collect_report_results(report) == {
        1: ["ok", False, []],
        2: ["critical", True, [DRIFT_REASON]],
        3: ["warning", False, ["data_quality:missing_values"]],
        4: ["critical", False, [ALERT_REASON, "data_quality:row_count<min_rows"]],
        5: ["critical", True, [DRIFT_REASON, "data_quality:balance:mean_shift"]],
        6: ["warning", False, ["data_drift:desk:category_share_delta"]],
        7: ["critical", False, [ALERT_REASON, "data_quality:missing_current_data"]],
        8: ["warning", False, ["data_drift:missing_reference_data"]],
    }
    columns = "metrics.numeric[0].ks_statistic", "thresholds.min_rows", "report_date"
    assert rows(report.filter("series_id = 5"), *columns) == [(1.0, 30, day(200))]
    desk_shares = rows(
        report.filter("series_id = 6"), "inline(metrics.categorical[0].categories)"
    )
    assert desk_shares == [("a", 1, 0, 1), ("b", 0, 1, 1)]


def test_unreadable_input_or_missing_date_column_is_reported(spark, table, stored, out):
    history = stored(table(BALANCE_SCHEMA, *series(1, STATIONARY_VALUES)), "history")
    missing_data_result = [
        "critical",
        False,
        [ALERT_REASON, "data_quality:missing_current_data"],
    ]
    assert collect_report_results(
        jobs.check_data(spark, f"{out}/absent.csv", history, out)
    ) == {1: missing_data_result}
    assert collect_report_results(
        jobs.check_data(spark, f"{out}/absent.csv", f"{out}/absent.xlsx", out)
    ) == {None: missing_data_result}
    no_date_path = stored(
        table(BALANCE_SCHEMA, *series(1, STATIONARY_VALUES)).drop("value_date"),
        "dateless",
    )
    assert collect_report_results(jobs.check_data(spark, no_date_path, history, out))[
        1
    ][2] == [ALERT_REASON, "data_quality:missing_date_column"]


def test_missing_prediction_inputs_produce_warnings(spark, table, stored, out):
    assert collect_report_results(
        jobs.check_predictions(spark, f"{out}/no-log", out)
    ) == {None: ["warning", False, ["prediction_logs:missing"]]}
    log = stored(
        table(PREDICTION_LOG_SCHEMA, *[logged(str(n), 1, n, 1.0) for n in range(30)]),
        "log",
    )
    report = jobs.check_predictions(
        spark, log, out, f"{out}/absent.parquet", f"{out}/absent.csv"
    )
    assert collect_report_results(report) == {
        1: [
            "warning",
            False,
            [
                "prediction_drift:missing_reference_predictions",
                "quality:missing_actuals",
            ],
        ]
    }


@pytest.mark.parametrize(
    "damaged, reason",
    [
        ("current", "data_quality:missing_current_data"),
        ("history", "data_drift:missing_reference_data"),
        ("prediction_log", "prediction_logs:missing"),
        ("baseline", "prediction_drift:missing_reference_predictions"),
        ("actuals", "quality:missing_actuals"),
    ],
)
def test_truncated_part_file_makes_entire_input_unreadable(
    spark, table, stored, out, damaged, reason
):
    ledger_df = table(BALANCE_SCHEMA, *series(1, STATIONARY_VALUES))
    tables = {"current": ledger_df, "history": ledger_df}
    if damaged not in tables:
        log = table(
            PREDICTION_LOG_SCHEMA,
            *[logged(str(n), 1, n, value) for n, value in enumerate(STATIONARY_VALUES)],
        )
        tables = {
            "prediction_log": log,
            "baseline": ledger_df.withColumnRenamed("balance", "prediction"),
            "actuals": ledger_df,
        }
    paths = {name: stored(df, f"the {name}") for name, df in tables.items()}
    # Add a truncated copy of a valid part file, named so that Spark does not use it for schema inference.
    valid_bytes = max(Path(paths[damaged]).glob("part-*")).read_bytes()
    Path(paths[damaged], "part-99999.parquet").write_bytes(
        valid_bytes[: len(valid_bytes) // 2]
    )

    if "current" in paths:
        (report,) = jobs.check_data(spark, *paths.values(), out).collect()
    else:
        (report,) = jobs.check_predictions(spark, output=out, **paths).collect()
        assert (
            damaged == "baseline"
            or report.metrics.baseline_summary.n_predictions == len(STATIONARY_VALUES)
        )
    assert (
        reason in report.reasons
        and {source.name: source.location for source in report.inputs} == paths
    )
    assert [
        (source.name, "part-99999" in source.error)
        for source in report.inputs
        if source.error
    ] == [(damaged, True)]


def test_errors_unrelated_to_inputs_are_propagated(spark, out):
    with pytest.raises(Exception, match="out of luck"):
        MonitoringInputs(spark, current=out).surviving(
            spark.range(1).selectExpr(f"raise_error('{out} out of luck')").collect
        )


def test_prediction_report_with_daily_actuals_date_range_and_baseline_mae(
    spark, table, stored, out
):
    log = stored(
        table(PREDICTION_LOG_SCHEMA, *[logged(str(n), 1, n, 1.0) for n in range(96)]),
        "log",
    )
    actuals = stored(table(BALANCE_SCHEMA, *series(1, [100, 3, 5, 100])), "actuals")
    report = jobs.check_predictions(
        spark, log, out, None, actuals, day(2), day(3), baseline_mae=2.0
    )
    assert rows(
        report, "metrics.row_count", "metrics.mae_ratio", "need_retrain", "report_date"
    ) == [(48, 1.5, True, day(3))]


def test_prediction_report_matches_component_queries(spark, data_dir):
    def collect_by_series(query):
        return {row.series_id: row.asDict() for row in query(spark, data_dir).collect()}

    components = (
        queries.prediction_summary,
        queries.prediction_drift,
        queries.mae_degradation,
        queries.change_point_report,
    )
    components = [
        collect_by_series(query)
        for query in (*components, queries.prediction_anomaly_report)
    ]
    for key, row in collect_by_series(queries.monitor_predictions).items():
        metrics = {
            name: value
            for component in components
            for name, value in component.get(key, {}).items()
        }
        if not metrics:
            assert [v for v in row.values() if v is not None] == [
                key,
                0,
                "warning",
                False,
                "prediction_logs:missing",
            ]
            continue
        has_change_point = (
            metrics["change_point_detected"] or metrics["red_detected"]
            if metrics["n_baseline"]
            else None
        )
        metric_names = (
            "n_predictions",
            "outlier_share",
            "psi",
            "mae_ratio",
            "anomaly_count",
            "streak_days",
        )
        assert [row[name] for name in metric_names] == pytest.approx(
            [metrics[name] for name in metric_names]
        )
        n_predictions, outlier_share, psi, mae_ratio, anomaly_count, streak_days = (
            metrics[name] or 0 for name in metric_names
        )
        reason_flags = {
            "prediction_quality:row_count<min_rows": n_predictions < 30,
            "prediction_drift:outlier_share>threshold": outlier_share >= 0.1,
            "prediction_drift:missing_reference_predictions": not metrics["n_baseline"],
            "prediction_drift:psi>critical": psi >= 0.25,
            "prediction_drift:psi>threshold": 0.1 <= psi < 0.25,
            "anomaly:outlier_detected": anomaly_count,
            "anomaly:change_point_detected": has_change_point,
            "anomaly:consecutive_days>=threshold": streak_days >= 2,
            "quality:mae_degradation": mae_ratio >= 1.2,
        }
        is_critical = psi >= 0.25 or streak_days >= 2
        assert row["reasons"] == ",".join(
            sorted(code for code in reason_flags if reason_flags[code])
        )
        assert row["status"] == (
            "critical" if is_critical else "warning" if row["reasons"] else "ok"
        )
        assert (row["change_point"], row["need_retrain"]) == (
            has_change_point,
            is_critical or mae_ratio >= 1.2,
        )


def test_retrain_decision_rules(table):
    def make_report(
        report_id,
        series_id,
        report_type,
        status,
        need_retrain,
        reasons,
        metrics=(100, None, None),
    ):
        return (
            report_id,
            series_id,
            f"{report_type}_report",
            day(1),
            at(report_id),
            status,
            need_retrain,
            reasons,
            metrics,
        )

    reports = table(
        SCHEMAS["monitor_reports"],
        make_report(1, 1, "data", "critical", True, [DRIFT_REASON]),
        make_report(
            2,
            2,
            "data",
            "critical",
            True,
            [DRIFT_REASON, "data_quality:missing_values"],
        ),
        make_report(3, 2, "prediction", "warning", False, ["ignored when blocked"]),
        make_report(4, 3, "data", "critical", True, [DRIFT_REASON]),
        make_report(5, 3, "prediction", "ok", False, None, (29, None, None)),
        make_report(6, 4, "prediction", "critical", True, [], (100, 5.0, 9)),
        make_report(
            7,
            4,
            "prediction",
            "warning",
            None,
            ["anomaly:outlier_detected", "", None],
            (100, float("nan"), 1),
        ),
    )
    assert rows(
        make_retrain_decisions(reports),
        "series_id",
        "decision",
        "reasons",
        "reports_used.report_id",
    ) == [
        (1, "retrain", [DRIFT_REASON, "data_drift:critical"], [1]),
        (
            2,
            "blocked",
            [*BLOCKED_REASONS, DRIFT_REASON, "data_quality:missing_values"],
            [2, 3],
        ),
        (3, "skip", [DRIFT_REASON, "skip:not_enough_rows"], [4, 5]),
        (
            4,
            "skip",
            ["anomaly:outlier_detected", "skip:single_anomaly_or_change_point"],
            [7],
        ),
    ]


def test_quality_warning_allows_retraining_with_block_on_alert_only(table):
    reasons = [DRIFT_REASON, "data_quality:missing_values"]
    reports = table(
        SCHEMAS["monitor_reports"],
        (1, 1, "data_report", day(1), at(1), "critical", True, reasons, None),
    )
    assert rows(
        make_retrain_decisions(reports, Thresholds(block_on_alert_only=True)),
        "decision",
    ) == [("retrain",)]


def test_missing_reports_produce_no_decisions(spark, out):
    assert jobs.decide_retraining(
        spark, f"{out}/a.json", f"{out}/b.json", out
    ).isEmpty()


def test_daily_cycle_triggers_retraining_once_and_only_for_selected_series(
    spark, table, stored, out
):
    drifted_values = [value + 1.5 for value in STATIONARY_VALUES]
    history = stored(
        table(
            BALANCE_SCHEMA,
            *[row for key in (1, 2, 3) for row in series(key, STATIONARY_VALUES)],
        ),
        "history",
    )
    current = stored(
        table(BALANCE_SCHEMA, *series(1, drifted_values), *series(2, drifted_values)),
        "current",
    )
    log = stored(
        table(
            PREDICTION_LOG_SCHEMA,
            *[logged(f"{key}-{n}", key, n, 1.0) for key in (1, 4) for n in range(30)],
        ),
        "log",
    )
    retrained_series = []
    for _ in range(2):
        decisions_df = jobs.run_daily_cycle(
            spark,
            day(9),
            current,
            history,
            log,
            out,
            retrain=lambda path: retrained_series.extend(rows(read_table(spark, path))),
        )
        assert rows(
            decisions_df, "series_id", "decision", "data_rows", "n_predictions"
        ) == [
            (1, "retrain", 60, 30),
            (2, "skip", 60, 0),
            (3, "blocked", None, 0),
            (4, "blocked", None, 30),
        ]
    assert retrained_series == [(1,)]


def test_all_category_shares_are_written_when_report_list_is_truncated(
    spark, table, stored, out
):
    def make_ledger(desks):
        return table(
            f"{BALANCE_SCHEMA}, desk string",
            *[(1, day(n), 1.0, f"desk {desk}") for n, desk in enumerate(desks)],
        )

    current = stored(make_ledger([0] * 500 + [*range(1000)]), "current")
    history = stored(make_ledger(range(1500)), "history")
    report = jobs.check_data(spark, current, history, out, day(1))
    assert rows(
        report.select(inline("metrics.categorical")), "size(categories)", "all_listed"
    ) == [(1000, False)]
    shares = read_table(spark, report.first().category_shares).filter(
        f"report_date = '{day(1)}'"
    )
    assert rows(shares.groupBy(rint(shares.share_delta * 1500)).count()) == [
        (0, 999),
        (1, 500),
        (500, 1),
    ]
