"""Per-series retraining decisions based on stored monitoring reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    lit,
    max_by,
    size,
    struct,
    when,
)

from ledgercast.functions.columns import finite_or_null
from ledgercast.functions.status import (
    any_reason_contains,
    merge_reasons,
    build_reason_codes,
)
from ledgercast.operators.monitoring.reports import (
    DATA_REPORT,
    PREDICTION_REPORT,
    QUALITY_ALERT,
)
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.panel import LEDGER

MAE_DEGRADATION_REASON = "quality:mae_degradation"
ANOMALY_STREAK_REASON = "anomaly:consecutive_days>=threshold"


def make_retrain_decisions(
    reports_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    keys: Sequence[str] = LEDGER.keys,
) -> DataFrame:
    """Return one ``decision`` per series and report date, using the latest report of each kind.

    Either report may be missing. The first matching rule applies: *blocked* if data quality is too low for training,
    *skip* if there are too few rows to evaluate, *retrain* on MAE degradation, critical drift or an anomaly streak,
    and otherwise *skip*.
    """
    report = struct(
        "report_kind",
        "report_id",
        "created_at",
        "report_status",
        "need_retrain",
        "reasons",
        "metrics",
    )

    def get_latest_report(kind: str) -> Column:
        return max_by(report, when(F.col("report_kind") == kind, F.col("report_id")))

    latest_df = reports_df.groupBy(*keys, "report_date").agg(
        get_latest_report(DATA_REPORT).alias("data"),
        get_latest_report(PREDICTION_REPORT).alias("served"),
    )
    data_report = F.col("data")
    prediction_report = F.col("served")
    latest_df = latest_df.withColumn(
        "triggers", _retrain_triggers(data_report, prediction_report, thresholds)
    )

    blocking_reasons = (
        [QUALITY_ALERT]
        if thresholds.block_on_alert_only
        else [QUALITY_ALERT, "data_quality:"]
    )
    is_blocked = (data_report["report_status"] == "critical") & any_reason_contains(
        data_report["reasons"], *blocking_reasons
    )
    too_few_rows = _has_too_few_rows(data_report, thresholds) | _has_too_few_rows(
        prediction_report, thresholds
    )
    is_triggered = size("triggers") > 0
    has_anomaly = any_reason_contains(
        prediction_report["reasons"],
        "anomaly:outlier_detected",
        "anomaly:change_point_detected",
    )
    decision = (
        when(is_blocked, "blocked")
        .when(too_few_rows, "skip")
        .when(is_triggered, "retrain")
        .otherwise("skip")
    )
    decision_reasons = (
        when(
            is_blocked,
            lit(
                [
                    "blocked:data_quality_critical",
                    "blocked:retrain_on_bad_data_forbidden",
                ]
            ),
        )
        .when(too_few_rows, lit(["skip:not_enough_rows"]))
        .when(is_triggered, F.col("triggers"))
        .when(has_anomaly, lit(["skip:single_anomaly_or_change_point"]))
    )
    reports_used = array_compact(
        array(
            *[
                col.dropFields("reasons", "metrics")
                for col in (data_report, prediction_report)
            ]
        )
    )
    return latest_df.select(
        *keys,
        "report_date",
        decision.alias("decision"),
        (decision == "retrain").alias("need_retrain"),
        merge_reasons(
            decision_reasons,
            data_report["reasons"],
            when(is_blocked, None).otherwise(prediction_report["reasons"]),
        ).alias("reasons"),
        reports_used.alias("reports_used"),
    )


def _has_too_few_rows(report: Column, thresholds: Thresholds) -> Column:
    return (report["metrics"]["row_count"] < thresholds.min_rows) | any_reason_contains(
        report["reasons"], "row_count<min_rows"
    )


def _retrain_triggers(
    data_report: Column, prediction_report: Column, thresholds: Thresholds
) -> Column:
    mae_ratio = finite_or_null(prediction_report["metrics"]["mae_ratio"])
    reasons = prediction_report["reasons"]
    has_data_drift = (data_report["report_status"] == "critical") & any_reason_contains(
        data_report["reasons"], "data_drift:", "psi>critical"
    )
    has_prediction_drift = prediction_report["need_retrain"] & any_reason_contains(
        reasons, "prediction_drift:", "psi>critical"
    )
    return build_reason_codes(
        {
            MAE_DEGRADATION_REASON: coalesce(
                mae_ratio >= thresholds.mae_ratio,
                any_reason_contains(reasons, MAE_DEGRADATION_REASON),
            ),
            "data_drift:critical": data_report["need_retrain"] | has_data_drift,
            "prediction_drift:critical": any_reason_contains(
                reasons, "prediction_drift:psi>critical"
            )
            | has_prediction_drift,
            ANOMALY_STREAK_REASON: any_reason_contains(reasons, ANOMALY_STREAK_REASON)
            | (prediction_report["metrics"]["streak_days"] >= thresholds.streak_days),
        }
    )
