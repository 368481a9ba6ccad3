"""Queries that replay the standard tables through each stream in time order and return the stored result."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, unix_date, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from ledgercast.functions.calendar import ceil_to_utc_date
from ledgercast.ml.releases import release_bundle
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import TimelineColumns
from ledgercast.operators.features.intraday_store import IntradayStore
from ledgercast.operators.models.registry import get_champion_changes
from ledgercast.operators.monitoring.anomalies import fit_detectors, save_detectors
from ledgercast.operators.monitoring.predictions import fit_baseline_bins
from ledgercast.panel import LEDGER
from ledgercast.session import run_concurrently
from ledgercast.sources.files import write_table
from ledgercast.sources.storage import materialize, new_run_dir
from ledgercast.sources.tables import AMOUNT_COLUMNS, MONITORING_START, load, location
from ledgercast.streaming import (
    actuals,
    bundles,
    detectors,
    intraday,
    ledger,
    monitoring,
    scoring,
)
from ledgercast.streaming.runtime import replay, compute_time_boundaries, slice_by_time

# Each bundle's effective date and its lag and rolling-window features: one week of rows at first, then two months.
BUNDLE_LOOKBACKS = {
    MONITORING_START: Lookback((1, 2, 7), (3, 7)),
    MONITORING_START + timedelta(days=45): Lookback((1, 2, 7, 28), (7, 60)),
}


def stream_ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned ledger from scratch by upserting the raw feed in micro-batches."""
    output = new_run_dir(spark, "stream-ledger")
    feed_df = load(spark, data_dir, "ledger_feed")
    replay(
        partial(ledger.start_ledger_upsert, output=output),
        output,
        _slice_by_timestamp(feed_df, "received_at"),
    )
    return ledger.get_ledger_table(spark, output).read()


def stream_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility alarms for each balance in the monitoring period, with detectors warmed up on prior history."""
    output, (history_df, monitored_df) = new_run_dir(
        spark, "stream-alarms"
    ), _split_at_monitoring_start(spark, data_dir)
    initial_state_df = detectors.warm_up_detectors(history_df)
    replay(
        partial(
            detectors.start_change_alarms, warmed_up=initial_state_df, output=output
        ),
        output,
        _slice_by_day(monitored_df),
    )
    return detectors.read_alarms(spark, output).drop("balance")


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each day in the monitoring period with an isolation forest fitted on its series' prior history."""
    output, (history_df, monitored_df) = new_run_dir(
        spark, "stream-anomalies"
    ), _split_at_monitoring_start(spark, data_dir)
    detectors_path = f"{output}/detectors.parquet"
    save_detectors(
        fit_detectors(history_df, AMOUNT_COLUMNS).drop(LEDGER.time, "anomaly_score"),
        detectors_path,
    )
    replay(
        partial(detectors.start_anomaly_tests, detectors=detectors_path, output=output),
        output,
        _slice_by_day(monitored_df),
    )
    return detectors.read_anomaly_results(spark, output)


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each request on arrival, using the model versions available at that time."""
    output = new_run_dir(spark, "stream-scoring")
    registry_path = location(data_dir, "model_versions")
    request_batches = _slice_by_timestamp(
        load(spark, data_dir, "score_requests"), "received_at"
    )
    replay(
        partial(scoring.start_request_scoring, registry=registry_path, output=output),
        output,
        request_batches,
    )
    return scoring.read_scoring_responses(spark, output)


def stream_history_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ledger day on arrival, using the preceding balances stored by the stream."""
    output = new_run_dir(spark, "stream-forecasts")
    registry_path = location(data_dir, "model_versions")
    day_batches = _slice_by_day(
        load(spark, data_dir, "ledger_days").select(*LEDGER.index, LEDGER.target)
    )
    replay(
        partial(scoring.start_day_scoring, registry=registry_path, output=output),
        output,
        day_batches,
    )
    return scoring.read_day_forecasts(spark, output)


def stream_model_swap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ledger day on arrival with that day's champion model, publishing each promotion only when it is due."""
    output = new_run_dir(spark, "stream-swap")
    registry_path = location(data_dir, "model_versions")
    days_df = load(spark, data_dir, "ledger_days")
    promotions_path = f"{output}/promotions.parquet"
    epoch_day = unix_date(LEDGER.time)
    boundaries = compute_time_boundaries(days_df, unix_date(LEDGER.time))
    champion_changes = materialize(
        get_champion_changes(load(spark, data_dir, "model_versions"))
    )
    promotion_batches = iter(
        slice_by_time(
            champion_changes, unix_date(ceil_to_utc_date(col("changed_at"))), boundaries
        )
    )

    def promote_and_resume(stream_df: DataFrame) -> StreamingQuery:
        next(promotion_batches).write.parquet(promotions_path, "append")
        return scoring.start_day_scoring(
            stream_df, registry_path, output, promotions=promotions_path
        )

    replay(
        promote_and_resume,
        output,
        slice_by_time(
            days_df.select(*LEDGER.index, LEDGER.target), epoch_day, boundaries
        ),
    )
    error = nullif(col("outcome"), lit("scored"))
    return (
        scoring.read_day_outcomes(spark, output)
        .withColumn("error", error)
        .drop(LEDGER.target, "outcome")
    )


def stream_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute features over all events as a single series, replaying the events in id order."""
    output = new_run_dir(spark, "stream-intraday")
    timeline = TimelineColumns("ts", "value", "event_id")
    event_batches = slice_by_time(
        load(spark, data_dir, "events"), col(timeline.sequence)
    )
    replay(
        partial(intraday.start_intraday_features, output=output, timeline=timeline),
        output,
        event_batches,
    )
    return IntradayStore(spark, output, timeline).read()


def stream_daily_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, moments and drift of the prediction stream per series and UTC day."""
    output = new_run_dir(spark, "stream-monitor")
    bins_path = f"{output}/bins.parquet"
    write_table(
        fit_baseline_bins(
            load(spark, data_dir, "baseline_predictions"), LEDGER.keys
        ).orderBy(*LEDGER.keys),
        bins_path,
    )
    replay(
        partial(monitoring.start_daily_monitor, bins=bins_path, output=output),
        output,
        _slice_prediction_log(spark, data_dir),
    )
    return monitoring.read_daily_statistics(spark, output)


def stream_late_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each streamed prediction with the latest actual reported within seven days of it, if any."""
    output = new_run_dir(spark, "stream-actuals")
    report_batches = _slice_by_timestamp(
        load(spark, data_dir, "actuals"), "reported_at"
    )
    replay(
        partial(monitoring.start_actuals_matching, output=output),
        output,
        _slice_prediction_log(spark, data_dir),
        report_batches,
    )
    return actuals.read_matches(spark, output, monitoring.PREDICTION_ID_SCHEMA).drop(
        "created_at", "known_at"
    )


def stream_late_actuals_delayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match predictions with actuals as in ``stream_late_actuals``, when both are delivered weeks out of order."""
    output = new_run_dir(spark, "stream-deliveries")
    table_names = ("prediction_deliveries", "actual_deliveries")
    delivery_batches = [
        _slice_by_timestamp(load(spark, data_dir, name), "delivered_at")
        for name in table_names
    ]
    replay(
        partial(actuals.start_delivery_matching, output=output),
        output,
        *delivery_batches,
    )
    return actuals.read_matches(spark, output)


def _split_at_monitoring_start(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    days_df = load(spark, data_dir, "ledger_days").select(
        *LEDGER.index, *AMOUNT_COLUMNS
    )
    is_monitored = col(LEDGER.time) >= MONITORING_START
    return days_df.filter(~is_monitored), days_df.filter(is_monitored)


def _slice_prediction_log(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _slice_by_timestamp(
        load(spark, data_dir, "prediction_log").select(*monitoring.PREDICTION_COLUMNS),
        "created_at",
    )


def _slice_by_day(df: DataFrame) -> list[DataFrame]:
    return slice_by_time(df, unix_date(LEDGER.time))


def _slice_by_timestamp(df: DataFrame, timestamp_col: str) -> list[DataFrame]:
    return slice_by_time(df, unix_seconds(timestamp_col))
