"""Streaming monitoring of the prediction log: daily statistics and matching of late-arriving actuals.

A watermark would drop late rows, and state without one would grow unbounded. Instead, these streams keep their state
in narrow tables, and each batch reads only the time ranges or ids that its rows can match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators.monitoring import predictions
from ledgercast.operators.skew import Grouping
from ledgercast.sources.change_log import ChangeLog
from ledgercast.sources.day_log import DayLog
from ledgercast.sources.ranges import TimeRanges, read_for_series
from ledgercast.sources.storage import materialize
from ledgercast.streaming import actuals
from ledgercast.streaming.runtime import start

PREDICTION_ID_SCHEMA = "prediction_id string"
PREDICTION_SCHEMA = (
    f"{PREDICTION_ID_SCHEMA}, series_id bigint, created_at timestamp, prediction double"
)
PREDICTION_COLUMNS = ("prediction_id", "series_id", "created_at", "prediction")


def get_daily_aggregates_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of counts, moments and bin counts per series and UTC day that the daily monitor updates."""
    return ChangeLog(
        spark,
        f"{output}/daily",
        predictions.DAILY_AGGREGATES_SCHEMA,
        predictions.merge_tallies,
    )


def read_daily_statistics(spark: SparkSession, output: str) -> DataFrame:
    """Read the current statistics per series and UTC day."""
    return predictions.compute_daily_statistics(
        get_daily_aggregates_table(spark, output).read()
    )


def start_daily_monitor(
    log: DataFrame, bins: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates each series' daily counts, moments and drift against the fixed bins at ``bins``.

    Each batch aggregates only previously unseen predictions, however late they arrive.
    """

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_log = DayLog(batch_df.sparkSession, f"{output}/seen", PREDICTION_SCHEMA)
        time_ranges = TimeRanges(batch_df, "created_at")
        unseen_df = materialize(seen_log.unlogged(batch_df, time_ranges))
        aggregates_df = predictions.aggregate_by_day(
            unseen_df, read_for_series(bins, unseen_df), Grouping.measure(unseen_df)
        )
        # Write order matters: a retried batch finds either its aggregates already stored or its rows still unseen.
        get_daily_aggregates_table(batch_df.sparkSession, output).append(
            aggregates_df, batch_id
        )
        seen_log.append(unseen_df, time_ranges)

    return start(
        log.sparkSession,
        log.select(*PREDICTION_COLUMNS).writeStream.foreachBatch(aggregate_batch),
        output,
        every,
    )


def matches_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of logged predictions, each with its latest matching report (null if unmatched).

    Ties are broken by the greatest ``actual``.
    """
    return actuals.get_matches_table(spark, output, PREDICTION_ID_SCHEMA)


def start_actuals_matching(
    log: DataFrame,
    reports: DataFrame,
    output: str,
    wait_hours: int = actuals.MATCH_WINDOW_HOURS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that matches logged predictions with actuals reported within ``wait_hours``, in any arrival order.

    A prediction is stored on arrival and upserted whenever a report matches it. No state is held in memory, so expired
    predictions need no eviction: a batch looks one up only if a delayed report references its id.
    """
    prediction_deliveries = log.select(
        *PREDICTION_COLUMNS, col("created_at").alias("delivered_at")
    )
    report_deliveries = reports.withColumn("delivered_at", col("reported_at"))
    return actuals.start_delivery_matching(
        prediction_deliveries,
        report_deliveries,
        output,
        wait_hours,
        PREDICTION_ID_SCHEMA,
        every,
    )
