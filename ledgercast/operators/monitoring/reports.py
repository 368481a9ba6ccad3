"""Data and prediction monitoring reports, which combine individual checks into a status and reasons per series.

Both reports have ``status``, ``need_retrain``, ``reasons`` and nested ``metrics`` columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    exists,
    flatten,
    format_string,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    unix_micros,
    when,
)

from ledgercast.functions.calendar import format_iso_timestamp
from ledgercast.functions.columns import (
    categorical_columns,
    finite_or_null,
    numeric_columns,
)
from ledgercast.functions.status import (
    status_from_conditions,
    merge_reasons,
    build_reason_codes,
    worst_status,
)
from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.operators.monitoring import drift
from ledgercast.operators.monitoring.anomalies import (
    build_anomaly_report,
    flag_predictions,
)
from ledgercast.operators.monitoring.change_points import change_points_after_baseline
from ledgercast.operators.monitoring.predictions import (
    compare_error_to_baseline,
    summarise_predictions,
)
from ledgercast.operators.monitoring.quality import (
    count_quality_issues,
    assign_quality_status,
)
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.operators.profiles import stack_columns
from ledgercast.operators.series import repartition_if_large
from ledgercast.operators.skew import Grouping, hot_keys_apart
from ledgercast.panel import LEDGER, Panel

DATA_REPORT = "data_report"
PREDICTION_REPORT = "prediction_report"
QUALITY_ALERT = "alert:data_quality_critical"
# Maximum number of categories a report lists per column, keeping the largest share changes. ``all_listed`` is false
# if the list was truncated. The ``category_changes`` table, stored alongside the report, contains every category.
MAX_LISTED_CATEGORIES = 1_000


@hot_keys_apart
def drift_report(
    sides: DataFrame,
    grouping: Grouping,
    thresholds: Thresholds = Thresholds(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Return each series' overall drift ``status``, its ``reasons`` and per-column metrics.

    Numeric columns are checked by population stability index (PSI) in name order. After the first critical column,
    later ones appear in ``reasons`` only if they are also critical. Categorical columns produce a warning if the
    change in any category's share reaches the threshold.
    """
    return _build_drift_report(grouping.share(sides), grouping, thresholds, panel)


def _build_drift_report(
    sides: DataFrame, grouping: Grouping, thresholds: Thresholds, panel: Panel
) -> DataFrame:
    keys = list(panel.keys)
    by_column = grouping.by("column_name")
    long_df = stack_columns(
        sides, [*keys, "is_current"], numeric_columns(sides, panel.index)
    )
    numeric_df = _join_all(
        drift.compute_moment_shift(long_df, by_column.keys),
        by_column.keys,
        drift.population_stability(long_df, by_column).drop("n_baseline", "n_current"),
        drift.ks_test(drift.value_counts(long_df, by_column.keys), by_column).drop(
            "n_baseline", "n_current"
        ),
    )
    shares_df = drift.category_shares(
        sides, grouping, categorical_columns(sides, [*panel.index, "is_current"])
    )
    rank = row_number().over(
        Window.partitionBy(*by_column.keys).orderBy(desc("share_delta"), "category")
    )
    is_listed = col("place") <= MAX_LISTED_CATEGORIES
    listed_category = when(
        is_listed, struct("category", "baseline_share", "current_share", "share_delta")
    )
    categorical_df = shares_df.withColumn("place", rank).filter(
        col("place") <= MAX_LISTED_CATEGORIES + 1
    )
    categorical_df = categorical_df.groupBy(*by_column.keys).agg(
        F.max("share_delta").alias("max_share_delta"),
        sort_array(collect_list(listed_category)).alias("categories"),
        bool_and(is_listed).alias("all_listed"),
    )
    metrics_df = _nest_columns(numeric_df, keys, "numeric").unionByName(
        _nest_columns(categorical_df, keys, "categorical"), True
    )
    series_df = metrics_df.groupBy(*keys).agg(
        *[sort_array(collect_list(n)).alias(n) for n in ("numeric", "categorical")]
    )

    def format_reason_codes(columns: Column, reason: str) -> Column:
        return transform(
            columns["column_name"],
            lambda name: format_string(f"data_drift:%s:{reason}", name),
        )

    def should_warn(column: Column) -> Column:
        is_suppressed = exists(
            critical_columns,
            lambda other: other["column_name"] <= column["column_name"],
        )
        return (column["psi"] >= thresholds.psi_warning) & ~is_suppressed

    critical_columns = F.filter(
        "numeric", lambda column: column["psi"] >= thresholds.psi_critical
    )
    drifted_categoricals = F.filter(
        "categorical",
        lambda column: column["max_share_delta"] >= thresholds.category_share_delta,
    )
    reasons = merge_reasons(
        format_reason_codes(critical_columns, "psi>critical"),
        format_reason_codes(F.filter("numeric", should_warn), "psi>threshold"),
        format_reason_codes(drifted_categoricals, "category_share_delta"),
    )
    return series_df.withColumn("reasons", reasons).withColumn(
        "status",
        status_from_conditions(size(critical_columns) > 0, size("reasons") > 0),
    )


@hot_keys_apart
def category_changes(
    current: DataFrame, baseline: DataFrame, grouping: Grouping, panel: Panel = LEDGER
) -> DataFrame:
    """Return both shares and their change for each series, column and category that :func:`data_report` compares."""
    sides = drift.union_baseline_and_current(baseline, current).dropna(
        subset=list(panel.keys)
    )
    sides = sides if grouping.skewed else repartition_if_large(sides, panel.keys)
    return drift.category_shares(
        sides, grouping, categorical_columns(sides, [*panel.index, "is_current"])
    )


@hot_keys_apart
def data_report(
    series: DataFrame,
    current: DataFrame,
    baseline: DataFrame,
    grouping: Grouping,
    thresholds: Thresholds = Thresholds(),
    has_dates: bool = True,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Report the data quality of each series' parsed ``current`` rows and their drift from ``baseline``.

    Only columns present in both tables are checked. Critical drift sets ``need_retrain``, unless the data quality is
    too poor for training. The tables are unioned and shuffled once, and every check reuses that shuffle.
    """
    keys = list(panel.keys)
    sides = grouping.share(drift.union_baseline_and_current(baseline, current))
    current = sides.filter("is_current")
    baseline = sides.filter("NOT is_current")
    drift_df = _build_drift_report(sides, grouping, thresholds, panel)
    checks_df = _join_all(
        series,
        keys,
        count_quality_issues(
            current,
            [
                name
                for name in sides.columns
                if name not in (*panel.index, "is_current")
            ],
            panel,
        ),
        baseline.groupBy(*keys).agg(count("*").alias("baseline_rows")),
        drift_df.withColumnsRenamed(
            {"status": "drift_status", "reasons": "drift_reasons"}
        ),
    )
    first_shifted = get(
        F.filter(
            "numeric", lambda column: column["mean_shift"] >= thresholds.mean_shift
        ),
        0,
    )
    status_df = assign_quality_status(
        checks_df, first_shifted["column_name"], thresholds, has_dates
    )

    is_missing = col("row_count").isNull()
    is_quality_critical = is_missing | (col("status") == "critical")
    is_drift_critical = col("drift_status") == "critical"
    reason_conditions = {
        "data_quality:missing_current_data": is_missing,
        "data_drift:missing_reference_data": ~is_missing
        & col("baseline_rows").isNull(),
        QUALITY_ALERT: is_quality_critical,
    }
    reasons = merge_reasons(
        when(~is_missing, col("reasons")),
        col("drift_reasons"),
        build_reason_codes(reason_conditions),
    )
    metrics = struct(
        *[name for name in checks_df.columns if name not in (*keys, "drift_reasons")]
    )
    return _summarise_checks(
        status_df,
        keys,
        reasons,
        is_quality_critical | is_drift_critical,
        is_drift_critical & ~is_quality_critical,
        metrics,
    )


@hot_keys_apart
def prediction_report(
    series: DataFrame,
    served: DataFrame,
    baseline: DataFrame,
    grouping: Grouping,
    baseline_mae: float | None = None,
    actuals_unreadable: bool = False,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Report drift, anomalies, change points and live error for each series' ``served`` predictions.

    Critical drift or a streak of anomalous days makes the status critical. Either of these, or MAE degradation, sets
    ``need_retrain``. Each of the two tables is shuffled once, and every check reuses those shuffles.
    """
    keys, served, baseline = (
        list(grouping.keys),
        grouping.share(served, baseline),
        grouping.share(baseline, served),
    )
    sides = drift.union_baseline_and_current(
        baseline.select(*keys, "prediction"), served
    ).withColumnRenamed("prediction", "value")
    anomalies_df = build_anomaly_report(
        flag_predictions(served, baseline, grouping), keys
    )
    checks_df = _join_all(
        series,
        keys,
        summarise_predictions(served, grouping),
        _nest_columns(
            summarise_predictions(baseline, Grouping(grouping.keys)),
            keys,
            "baseline_summary",
        ),
        drift.population_stability(sides, grouping).drop("n_current"),
        compare_error_to_baseline(served, baseline, keys, baseline_mae),
        change_points_after_baseline(served, baseline, grouping).drop("n_values"),
        anomalies_df.select(*keys, "anomaly_count", "anomaly_share", "streak_days"),
    )
    n_predictions = col("n_predictions")
    psi = col("psi")
    has_baseline = coalesce("n_baseline", lit(0)) > 0
    has_change_point = when(
        has_baseline, col("change_point_detected") | col("red_detected")
    )
    is_drift_critical = psi >= thresholds.psi_critical
    has_streak = col("streak_days") >= thresholds.streak_days
    is_degraded = col("mae_ratio") >= thresholds.mae_ratio
    reason_codes = build_reason_codes(
        {
            "prediction_quality:row_count<min_rows": n_predictions
            < thresholds.min_rows,
            "prediction_drift:outlier_share>threshold": col("outlier_share")
            >= thresholds.outlier_share,
            "prediction_drift:missing_reference_predictions": ~has_baseline,
            "prediction_drift:psi>critical": is_drift_critical,
            "prediction_drift:psi>threshold": ~is_drift_critical
            & (psi >= thresholds.psi_warning),
            "anomaly:outlier_detected": col("anomaly_count") > 0,
            "anomaly:change_point_detected": has_change_point,
            "anomaly:consecutive_days>=threshold": has_streak,
            "quality:mae_degradation": is_degraded,
            "quality:missing_actuals": lit(actuals_unreadable),
        }
    )
    reasons = when(n_predictions.isNull(), lit(["prediction_logs:missing"])).otherwise(
        sort_array(reason_codes)
    )
    metrics = struct(
        coalesce(n_predictions, lit(0)).alias("row_count"),
        has_change_point.alias("change_point"),
        *[name for name in checks_df.columns if name not in (*keys, "n_predictions")],
    )
    return _summarise_checks(
        checks_df,
        keys,
        reasons,
        is_drift_critical | has_streak,
        is_drift_critical | has_streak | is_degraded,
        metrics,
    )


def add_report_metadata(
    report_df: DataFrame,
    kind: str,
    report_date: date,
    created_at: datetime,
    thresholds: Thresholds,
) -> DataFrame:
    """Add the metadata stored with a report. ``report_id`` increases over time, so a rerun supersedes earlier runs."""
    return report_df.withColumnRenamed("status", "report_status").withColumns(
        {
            "report_id": unix_micros(lit(created_at)),
            "report_kind": lit(kind),
            "created_at": lit(created_at),
            "thresholds": struct(
                *[lit(value).alias(name) for name, value in asdict(thresholds).items()]
            ),
            "report_date": lit(report_date),
        }
    )


def get_daily_status(
    reports_df: DataFrame, keys: Sequence[str] = LEDGER.keys
) -> DataFrame:
    """Return one status per series and report date, based on the latest stored report of each kind."""
    latest_df = deduplicate_latest(
        reports_df, [*keys, "report_date", "report_kind"], "report_id"
    )
    metrics = (
        col("metrics")
        .withField("mae_ratio", finite_or_null(col("metrics.mae_ratio")))
        .alias("metrics")
    )
    return latest_df.groupBy(*keys, "report_date").agg(
        count("*").alias("n_reports"),
        worst_status(col("report_status")).alias("status"),
        (count_if("need_retrain") > 0).alias("need_retrain"),
        merge_reasons(flatten(collect_list("reasons"))).alias("reasons"),
        format_iso_timestamp(F.max("created_at")).alias("created_at_text"),
        sort_array(collect_list(struct("report_kind", "report_id", metrics))).alias(
            "reports"
        ),
    )


def _join_all(base_df: DataFrame, keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    for df in dfs:
        base_df = base_df.join(df, list(keys), "left")
    return base_df


def _nest_columns(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.select(
        *keys,
        struct(*[column for column in df.columns if column not in keys]).alias(name),
    )


def _summarise_checks(
    checks_df: DataFrame,
    keys: Sequence[str],
    reasons: Column,
    is_critical: Column,
    need_retrain: Column,
    metrics: Column,
) -> DataFrame:
    return checks_df.withColumn("findings", reasons).select(
        *keys,
        status_from_conditions(is_critical, size("findings") > 0).alias("status"),
        coalesce(need_retrain, lit(False)).alias("need_retrain"),
        col("findings").alias("reasons"),
        metrics.alias("metrics"),
    )
