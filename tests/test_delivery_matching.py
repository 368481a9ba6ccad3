"""Tests for joining predictions with reported actuals that arrive out of order."""

from functools import partial
from pathlib import Path

from pyspark.sql.functions import explode, lit, sequence

from ledgercast.sources.tables import SCHEMAS
from ledgercast.streaming import actuals
from ledgercast.streaming.runtime import replay
from tests.restarts import simulate_crash_before_commit
from tests.samples import at, rows

PREDICTIONS = SCHEMAS["prediction_deliveries"]
REPORTS = SCHEMAS["actual_deliveries"]


def served(delivery_id, delivered_hour, forecast_id, created_hour, prediction):
    return delivery_id, at(delivered_hour), forecast_id, 1, at(created_hour), prediction


def reported(delivered_hour, forecast_id, actual, event_hour):
    return 0, at(delivered_hour), forecast_id, actual, at(event_hour)


def matches(spark, output):
    known_hour_expr = f"(unix_seconds(known_at) - {int(at(0).timestamp())}) div 3600"
    return rows(
        actuals.read_matches(spark, output),
        "forecast_id",
        "prediction",
        "actual",
        known_hour_expr,
    )


def test_joins_first_delivered_prediction_to_best_report_across_batches(
    spark, table, out
):
    predictions = [
        [],
        [
            served(5, 500, 1, 0, 1.0),
            served(6, 500, 2, 0, None),
            served(9, 500, 3, 0, 3.0),
            served(7, 500, 4, 0, 4.0),
        ],
        [served(8, 500, 3, 300, 3.5), served(1, 900, 2, 400, 2.0)],
    ]
    reports = [
        [
            reported(9, 1, 10.0, 5),
            reported(10, 3, 30.0, 1),
            reported(310, 3, 35.0, 301),
            reported(11, 99, 1.0, 1),
        ],
        [
            reported(600, 2, 20.0, 168),
            reported(601, 4, 40.0, 169),
            reported(602, None, 1.0, 1),
        ],
        [
            reported(700, 1, 11.0, 4),
            reported(701, 2, 20.0, 168),
            reported(702, 2, 29.0, 401),
        ],
    ]
    input_batches = [table(PREDICTIONS, *batch) for batch in predictions], [
        table(REPORTS, *batch) for batch in reports
    ]
    replay(
        simulate_crash_before_commit(actuals.start_delivery_matching, out),
        out,
        *input_batches,
    )
    assert matches(spark, out) == [
        (1, 1.0, 10.0, 500),
        (2, None, 20.0, 600),
        (3, 3.5, 35.0, 500),
        (4, 4.0, None, None),
    ]


def test_selects_best_report_for_skewed_key(spark, table, out, tiny_groups):
    reports = table(REPORTS, *[reported(n, 1, float(n), n % 200) for n in range(600)])
    start_query = partial(actuals.start_delivery_matching, output=out)
    replay(start_query, out, [table(PREDICTIONS, served(1, 0, 1, 0, 1.0))], [reports])
    assert matches(spark, out) == [(1, 1.0, 568.0, 568)]


def test_small_report_batch_reads_only_matching_prediction_buckets(
    spark, table, out, small_buckets
):
    start_query = partial(actuals.start_delivery_matching, output=out)
    reported_ids = range(0, 6000, 600)
    forecast_ids = explode(sequence(lit(0).cast("long"), lit(5999)))
    predictions = table(PREDICTIONS, served(0, 0, 0, 0, 1.0)).withColumn(
        "forecast_id", forecast_ids
    )
    replay(start_query, out, [predictions], [table(REPORTS)])

    reports = table(
        REPORTS, *[reported(2, forecast_id, 7.0, 1) for forecast_id in reported_ids]
    )
    scanned_buckets = {
        Path(file).parent.name
        for file in actuals.get_matches_table(spark, out).lookup(reports).inputFiles()
    }
    pruned_files = {
        f: f.read_bytes()
        for f in Path(out, "matches").rglob("*.parquet")
        if f.parent.name not in scanned_buckets
    }
    assert len(scanned_buckets) <= 10 and len(pruned_files) >= 54
    # Temporarily corrupt all other buckets so that matching fails if it reads any of them.
    for file in pruned_files:
        file.write_bytes(b"unreadable")
    replay(start_query, out, [table(PREDICTIONS)], [reports])
    for file, content in pruned_files.items():
        file.write_bytes(content)
    assert [row[0] for row in matches(spark, out) if row[2] == 7.0] == list(
        reported_ids
    )
