"""Monitoring queries over the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, coalesce, col, lit, struct, transform, when

from ledgercast.functions.calendar import to_utc_date
from ledgercast.functions.distributions import snap
from ledgercast.functions.status import join_with_commas, status_from_conditions
from ledgercast.operators.monitoring import (
    change_points,
    drift,
    predictions,
    quality,
    reports,
)
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.operators.profiles import stack_columns
from ledgercast.operators.quantiles import approximate_quantiles
from ledgercast.operators.skew import Grouping
from ledgercast.panel import LEDGER
from ledgercast.plans.monitoring import inputs, jobs
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import (
    CATEGORICAL_COLUMNS,
    FEED_START,
    MEASURE_COLUMNS,
    MONITORING_START,
    load,
    location,
)

DEFAULT_THRESHOLDS = Thresholds()
SERIES_GROUPING = Grouping(LEDGER.keys)
SERIES_COLUMN_GROUPING = SERIES_GROUPING.by("column_name")
REPORTED_PERCENTS = (10, 20, 25, 30, 40, 50, 60, 70, 75, 80, 90)


def data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' raw feed for low row counts, invalid or duplicate dates, missing values and mean shifts."""
    history = load(spark, data_dir, "ledger_days")
    report = quality.quality_report(
        inputs.parse_with_history_schema(load(spark, data_dir, "ledger_feed"), history),
        history,
    )
    return report.drop("missing").withColumn("reasons", join_with_commas("reasons"))


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shift in each column's mean and dispersion relative to the baseline, per series."""
    shifts = drift.compute_moment_shift(
        _stack_measures(load(spark, data_dir, "ledger_days")),
        SERIES_COLUMN_GROUPING.keys,
    )
    return shifts.withColumn(
        "shifted",
        coalesce(col("mean_shift") >= DEFAULT_THRESHOLDS.mean_shift, lit(False)),
    )


def psi_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) and drift status of every numeric column per series."""
    values = _stack_measures(
        SERIES_GROUPING.gather(load(spark, data_dir, "ledger_days"))
    )
    psi_df = drift.population_stability(values, SERIES_COLUMN_GROUPING)
    return psi_df.withColumn("status", DEFAULT_THRESHOLDS.psi_status(col("psi")))


def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on every numeric column per series."""
    values = _stack_measures(
        SERIES_GROUPING.gather(load(spark, data_dir, "ledger_days"))
    )
    return drift.ks_test(
        drift.value_counts(values, SERIES_COLUMN_GROUPING.keys), SERIES_COLUMN_GROUPING
    )


def categorical_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and current channel and desk shares per series, with a warning status for large changes."""
    samples = drift.label_baseline_and_current(
        load(spark, data_dir, "ledger_days"), MONITORING_START
    )
    shares = drift.category_shares(samples, SERIES_GROUPING, CATEGORICAL_COLUMNS)
    shares = SERIES_COLUMN_GROUPING.with_totals(
        shares, "category", max_share_delta=F.max("share_delta")
    )
    return shares.withColumn(
        "status",
        status_from_conditions(
            lit(False),
            col("max_share_delta") >= DEFAULT_THRESHOLDS.category_share_delta,
        ),
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' drift status across numeric and categorical columns, and the column with the highest PSI."""
    ledger = load(spark, data_dir, "ledger_days")
    most_drifted = array_max(
        transform(
            "numeric", lambda column: struct(snap(column["psi"]), column["column_name"])
        )
    )
    most_drifted = most_drifted.cast("struct<psi: double, name: string>")
    return reports.drift_report(
        drift.label_baseline_and_current(ledger, MONITORING_START), SERIES_GROUPING
    ).select(
        "series_id",
        "status",
        when(most_drifted["psi"].isNotNull(), most_drifted["name"]).alias(
            "most_drifted_column"
        ),
        most_drifted["psi"].alias("max_psi"),
        array_max("numeric.ks_statistic").alias("max_ks_statistic"),
        array_max("categorical.max_share_delta").alias("max_share_delta"),
        join_with_commas("reasons"),
    )


def panel_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift and cardinality of every numeric column across the whole panel in a single pass."""
    return drift.compute_approx_drift(
        _stack_measures(load(spark, data_dir, "ledger_days")), ["column_name"]
    )


def parse_logged_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the logged feature payloads into one row per prediction and feature."""
    return predictions.explode_logged_features(load(spark, data_dir, "prediction_log"))


def actuals_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each prediction's actual, from the log or the latest report for its ID, and its absolute error."""
    served = predictions.deduplicate_predictions(
        load(spark, data_dir, "prediction_log"), "actual"
    )
    matched = predictions.attach_actuals_by_id(served, load(spark, data_dir, "actuals"))
    return matched.withColumn("abs_error", F.abs(col("actual") - col("prediction")))


def actuals_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to actuals on the monitoring date, using reports that have no prediction ID."""
    log = load(spark, data_dir, "prediction_log")
    feature_date_col = predictions.feature_date(col("features")).alias("feature_date")
    served = predictions.deduplicate_predictions(
        log, "created_at", "actual", feature_date_col
    )
    daily_actuals = load(spark, data_dir, "actuals").filter(
        col("prediction_id").isNull()
    )
    matched = predictions.attach_actuals_by_date(
        served, daily_actuals, Grouping.measure(log)
    )
    return matched.select(
        "prediction_id",
        "series_id",
        "monitoring_date",
        "date_source",
        "prediction",
        "actual",
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, central tendency, dispersion and outlier share of each series' served predictions."""
    log = load(spark, data_dir, "prediction_log")
    return predictions.summarise_predictions(
        predictions.deduplicate_predictions(log), Grouping.measure(log)
    )


def prediction_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' prediction deciles and quartiles using a sketch with bounded rank error."""
    served = predictions.deduplicate_predictions(
        load(spark, data_dir, "prediction_log")
    )
    quantiles = approximate_quantiles(
        served, LEDGER.keys, "prediction", REPORTED_PERCENTS
    )
    return quantiles.select(
        "series_id", "quantile_pct", col("n").alias("n_predictions"), "quantile_value"
    )


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each series' served predictions against its training-time predictions."""
    log = load(spark, data_dir, "prediction_log")
    samples = _union_baseline_and_logged_predictions(
        load(spark, data_dir, "baseline_predictions"), log
    )
    psi_df = drift.population_stability(samples, Grouping.measure(log)).drop(
        "out_of_range_share"
    )
    psi_df = psi_df.join(log.select("series_id").distinct(), "series_id", "left_semi")
    return psi_df.withColumn("status", DEFAULT_THRESHOLDS.psi_status(col("psi")))


def panel_prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact PSI and KS statistic of predictions pooled across all series."""
    samples = _union_baseline_and_logged_predictions(
        load(spark, data_dir, "baseline_predictions"),
        load(spark, data_dir, "prediction_log"),
    )
    return drift.compute_pooled_drift(samples)


def mae_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' live MAE with its baseline MAE and flag increases of 20% or more."""
    baseline = load(spark, data_dir, "baseline_predictions")
    errors = predictions.compare_error_to_baseline(
        actuals_by_id(spark, data_dir), baseline, LEDGER.keys
    )
    return errors.withColumn(
        "degraded",
        coalesce(col("mae_ratio") >= DEFAULT_THRESHOLDS.mae_ratio, lit(False)),
    )


def anomaly_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' latest streak of logged days with at least one outlier prediction."""
    log = load(spark, data_dir, "prediction_log")
    flags = predictions.flag_outliers(
        predictions.deduplicate_predictions(log, "created_at"), Grouping.measure(log)
    )
    streaks = predictions.compute_anomaly_streaks(flags, LEDGER.keys).drop(
        "n_values", "n_flags"
    )
    return streaks.withColumn(
        "sustained", col("streak_days") >= DEFAULT_THRESHOLDS.streak_days
    )


def flag_ledger_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ledger day's isolation score within its series and flag the most anomalous 5%."""
    return jobs.remove_anomalies(
        spark, location(data_dir, "ledger_days"), new_run_dir(spark, "anomalies")
    )


def prediction_anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each series' served predictions are anomalous against its baseline, and for how many days."""
    log_path = location(data_dir, "prediction_log")
    baseline_path = location(data_dir, "baseline_predictions")
    return jobs.report_anomalous_predictions(
        spark, log_path, baseline_path, new_run_dir(spark, "prediction-anomalies")
    )


def variance_change_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect changes in each series' variance using the Shiryaev-Roberts statistic."""
    return change_points.detect_variance_changes(load(spark, data_dir, "ledger_days"))


def mean_change_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upward shifts in each series' mean using the CUSUM statistic."""
    return change_points.detect_mean_changes(load(spark, data_dir, "ledger_days"))


def change_point_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series for a change point in its served predictions, appended to its baseline predictions."""
    log = load(spark, data_dir, "prediction_log")
    baseline = load(spark, data_dir, "baseline_predictions")
    served = predictions.deduplicate_predictions(log, "created_at")
    return change_points.change_points_after_baseline(
        served, baseline, Grouping.measure(log)
    )


def monitor_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' incoming data against its history and return its status and retraining flag."""
    feed_path = location(data_dir, "ledger_feed")
    history_path = location(data_dir, "ledger_days")
    return _summarise_report(
        jobs.check_data(
            spark, feed_path, history_path, new_run_dir(spark, "monitoring")
        )
    )


def monitor_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each series' served predictions and return its status and retraining flag."""
    log, baseline, actuals = (
        location(data_dir, n)
        for n in ("prediction_log", "baseline_predictions", "actuals")
    )
    report = jobs.check_predictions(
        spark, log, new_run_dir(spark, "monitoring"), baseline, actuals
    )
    metrics = [
        "outlier_share",
        "psi",
        "mae_ratio",
        "change_point",
        "anomaly_count",
        "streak_days",
    ]
    return _summarise_report(
        report,
        "metrics.row_count AS n_predictions",
        *[f"metrics.{name}" for name in metrics],
    )


def decide_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a blocked, skip or retrain decision, with reasons, from each day's stored reports."""
    reports_path = location(data_dir, "monitor_reports")
    decisions = jobs.decide_retraining(
        spark, reports_path, reports_path, new_run_dir(spark, "decisions")
    )
    return decisions.select(
        "series_id",
        "report_date",
        "decision",
        "need_retrain",
        join_with_commas("reasons"),
    )


def publish_status_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one combined status per series and day as JSON, and return the rows read back from it."""
    statuses = jobs.publish_statuses(
        spark, location(data_dir, "monitor_reports"), new_run_dir(spark, "statuses")
    )
    return statuses.select(
        "series_id",
        "report_date",
        "n_reports",
        "status",
        "need_retrain",
        join_with_commas("reasons"),
        "created_at_text",
    )


def _stack_measures(ledger: DataFrame) -> DataFrame:
    return stack_columns(
        drift.label_baseline_and_current(ledger, MONITORING_START),
        ["series_id", "is_current"],
        MEASURE_COLUMNS,
    )


def _union_baseline_and_logged_predictions(
    baseline: DataFrame, log: DataFrame
) -> DataFrame:
    return drift.union_baseline_and_current(
        baseline, predictions.deduplicate_predictions(log)
    ).withColumnRenamed("prediction", "value")


def _summarise_report(report: DataFrame, *metrics: str) -> DataFrame:
    summary = report.selectExpr(
        "series_id", *metrics, "report_status AS status", "need_retrain", "reasons"
    )
    return summary.withColumn("reasons", join_with_commas("reasons"))
