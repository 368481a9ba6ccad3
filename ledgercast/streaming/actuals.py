"""Match predictions with their actuals, allowing either side to arrive out of order or arbitrarily late.

A stream-stream join would need a watermark, which drops late data. Instead, both sides are stored bucketed by id,
and each micro-batch looks up only the ids it contains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bitwise_not, col, greatest, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.operators.skew import Grouping
from ledgercast.session import run_concurrently
from ledgercast.sources.change_log import ChangeLog
from ledgercast.sources.files import conform_to_schema
from ledgercast.sources.storage import materialize
from ledgercast.streaming.runtime import start

MATCH_WINDOW_HOURS = 168
FORECAST_ID_SCHEMA = "forecast_id bigint"

_PREDICTION_SCHEMA = "series_id bigint, created_at timestamp, prediction double, delivered_at timestamp, delivery_id bigint"
_REPORT_SCHEMA = "actual double, reported_at timestamp, report_delivered_at timestamp"
_REPORT_COLUMNS = ("actual", "reported_at", "report_delivered_at")


def get_matches_table(
    spark: SparkSession, output: str, identity: str = FORECAST_ID_SCHEMA
) -> ChangeLog:
    """Return the table of each prediction's first delivery and its best matching report so far (null if unmatched)."""
    key = identity.split()[0]
    delivery_order = -unix_micros("delivered_at"), bitwise_not("delivery_id")
    report_order = "reported_at", "actual", -unix_micros("report_delivered_at")

    def merge(df: DataFrame) -> DataFrame:
        return deduplicate_latest(df, [key], struct(*delivery_order, *report_order))

    return ChangeLog(
        spark,
        f"{output}/matches",
        f"{identity}, {_PREDICTION_SCHEMA}, {_REPORT_SCHEMA}",
        merge,
        key,
    )


def get_reports_table(
    spark: SparkSession, output: str, identity: str = FORECAST_ID_SCHEMA
) -> ChangeLog:
    """Return the table of reports, deduplicated by id and ``reported_at``.

    Every timestamp is retained because the match window is unknown until the prediction arrives.
    """
    key = identity.split()[0]

    def merge(df: DataFrame) -> DataFrame:
        return deduplicate_latest(
            df,
            [key, "reported_at"],
            struct("actual", -unix_micros("report_delivered_at")),
        )

    return ChangeLog(
        spark, f"{output}/reports", f"{identity}, {_REPORT_SCHEMA}", merge, key
    )


def start_delivery_matching(
    predictions: DataFrame,
    reports: DataFrame,
    output: str,
    wait_hours: int = MATCH_WINDOW_HOURS,
    identity: str = FORECAST_ID_SCHEMA,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that matches each prediction with the actual reported within ``wait_hours`` of its ``created_at``.

    Both streams must have ``delivered_at`` and the join key declared by ``identity``. Predictions are deduplicated to
    their first delivery, with ties broken by the lowest ``delivery_id``. Reports are ranked by latest ``reported_at``,
    then greatest ``actual``, then earliest delivery. Unmatched reports are retained indefinitely; those with a null id,
    ``reported_at`` or ``actual`` are dropped. The result is independent of micro-batch boundaries.
    """
    key = identity.split()[0]
    window_micros = wait_hours * 3600 * 10**6
    in_window = (unix_micros("reported_at") - unix_micros("created_at")).between(
        0, window_micros
    )

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, batch_df = batch_df.sparkSession, materialize(batch_df)
        matches_table = get_matches_table(spark, output, identity)
        reports_table = get_reports_table(spark, output, identity)
        new_predictions = batch_df.filter(col("actual").isNull())
        row_count = batch_df.count()
        new_reports = reports_table.merge(
            conform_to_schema(
                batch_df.filter(col("actual").isNotNull()), reports_table.schema
            )
        )

        def update_matches() -> None:
            affected_predictions = matches_table.merge(
                matches_table.lookup(batch_df, before=batch_id).unionByName(
                    new_predictions
                )
            ).drop(*_REPORT_COLUMNS)
            candidate_reports = new_reports.unionByName(
                reports_table.lookup(new_predictions, before=batch_id)
            )
            joined_df = Grouping.measure(candidate_reports, [key]).attach(
                candidate_reports, affected_predictions, "reported_at", "inner"
            )
            matches_table.append(
                matches_table.merge(
                    new_predictions.unionByName(joined_df.filter(in_window))
                ),
                batch_id,
                row_count,
            )

        run_concurrently(
            spark,
            update_matches,
            lambda: reports_table.append(new_reports, batch_id, row_count),
        )

    valid_predictions = conform_to_schema(
        predictions, f"{identity}, {_PREDICTION_SCHEMA}"
    ).dropna(subset=key)
    conformed_reports = conform_to_schema(
        reports.withColumn("report_delivered_at", col("delivered_at")),
        f"{identity}, {_REPORT_SCHEMA}",
    )
    combined_df = valid_predictions.unionByName(
        conformed_reports.dropna(subset=[key, "actual", "reported_at"]),
        allowMissingColumns=True,
    )
    return start(
        predictions.sparkSession,
        combined_df.writeStream.foreachBatch(match_batch),
        output,
        every,
    )


def read_matches(
    spark: SparkSession, output: str, identity: str = FORECAST_ID_SCHEMA
) -> DataFrame:
    """Read each prediction with its ``actual``, ``reported_at`` and ``known_at``, the time both sides had arrived."""
    known_at = when(
        col("actual").isNotNull(), greatest("delivered_at", "report_delivered_at")
    )
    matches_df = (
        get_matches_table(spark, output, identity)
        .read()
        .withColumn("known_at", known_at)
    )
    return matches_df.drop("delivered_at", "delivery_id", "report_delivered_at")
