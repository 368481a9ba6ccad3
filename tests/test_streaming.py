"""Test streaming jobs for late data, duplicates, restarts, batch replay and bounded state."""

import json
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
)

from ledgercast.operators.features.history import Lookback
from ledgercast.operators.monitoring.predictions import fit_baseline_bins
from ledgercast.sources.tables import AMOUNT_COLUMNS, MONITORING_START, SCHEMAS
from ledgercast.sources.versioned import VersionedTable
from ledgercast.streaming import detectors, ledger, monitoring, queries, scoring
from ledgercast.streaming.runtime import read_parquet_stream, replay
from tests import brute_force
from tests.restarts import simulate_crash_before_commit
from tests.samples import (
    BALANCE_SCHEMA,
    FEED_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    SCORE_REQUEST_SCHEMA,
    MODEL_VERSION_SCHEMA,
    at,
    approx_row,
    day,
    make_feed_row,
    read_grouped_by_series,
    frame,
    logged,
    rows,
    series,
    version,
)

ACTUALS_SCHEMA = SCHEMAS["actuals"]


def test_ledger_upsert_keeps_latest_record_and_is_idempotent_on_replay(
    spark, table, out
):
    batches = [
        table(
            FEED_SCHEMA,
            make_feed_row(5, 1, "2021-01-01", "5"),
            make_feed_row(6, 1, "Total", "0"),
        ),
        table(
            FEED_SCHEMA,
            make_feed_row(2, 1, "2021/01/01", "2"),
            make_feed_row(7, 1, "2021-03-01", "7"),
        ),
        table(FEED_SCHEMA, make_feed_row(9, 1, "20210301", None)),
    ]
    replay(simulate_crash_before_commit(ledger.start_ledger_upsert, out), out, batches)
    ledger_df = ledger.get_ledger_table(spark, out).read()
    assert rows(ledger_df, "feed_seq", "balance", "deliveries") == [
        (5, 5.0, 2),
        (9, None, 2),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "feed_seq") == [(6,)]

    ledger.get_ledger_table(spark, out).compact()
    replay(
        partial(ledger.start_ledger_upsert, output=out),
        out,
        [table(FEED_SCHEMA, make_feed_row(10, 1, "2021-01-01", "1"))],
    )
    ledger_df = ledger.get_ledger_table(spark, out).read()
    assert rows(ledger_df, "feed_seq", "deliveries") == [(9, 2), (10, 3)]
    assert {Path(file).parents[1].name for file in ledger_df.inputFiles()} == {
        "through-2",
        "batch-3",
    }


def test_change_alarms_resume_from_initial_state_and_separate_late_rows(
    spark, table, out
):
    values = np.random.default_rng(9).normal(size=30).tolist()
    daily_rows = series(1, values)
    batches = [
        table(BALANCE_SCHEMA, *daily_rows[24:19:-1], (1, day(3), 99.0)),
        table(BALANCE_SCHEMA, *daily_rows[25:], daily_rows[22], (2, day(1), 1.0)),
    ]
    start_query = partial(
        detectors.start_change_alarms,
        warmed_up=detectors.warm_up_detectors(table(BALANCE_SCHEMA, *daily_rows[:20])),
    )
    replay(simulate_crash_before_commit(start_query, out), out, batches)
    expected = brute_force.trace_change_detector(values, brute_force.gain(values[:20]))[
        20:
    ]
    expected += brute_force.trace_change_detector([1.0], 1.0)
    assert [row[3:] for row in rows(detectors.read_alarms(spark, out))] == [
        pytest.approx(step[2:]) for step in expected
    ]
    assert rows(detectors.read_alarms(spark, out, "late"), "value_date") == [
        (day(3),),
        (day(23),),
    ]


def test_streaming_change_points_match_reference_on_sample_data(spark, data_dir):
    actual = {
        row[:2]: row[2:] for row in rows(queries.stream_change_points(spark, data_dir))
    }
    for series_id, series_pdf in read_grouped_by_series(data_dir):
        series_pdf = series_pdf.dropna(subset="balance")
        gain = brute_force.gain(
            series_pdf.balance[series_pdf.value_date < MONITORING_START].tolist()
        )
        for value_date, step in zip(
            series_pdf.value_date,
            brute_force.trace_change_detector(series_pdf.balance, gain),
        ):
            if value_date >= MONITORING_START:
                assert actual.pop((series_id, value_date)) == approx_row(step[2:])
    assert not actual


def test_streaming_anomaly_detection_on_sample_data(spark, data_dir):
    ledger_pdf = frame(data_dir, "ledger_days")
    amount_cols = list(AMOUNT_COLUMNS)
    history = (
        ledger_pdf[ledger_pdf.value_date < MONITORING_START]
        .dropna(subset=amount_cols)
        .groupby("series_id")[amount_cols]
    )
    results = (
        queries.stream_anomalies(spark, data_dir)
        .toPandas()
        .merge(ledger_pdf, validate="1:1")
    )
    assert len(results) == (ledger_pdf.value_date >= MONITORING_START).sum()
    assert (results.n_fit == results.series_id.map(history.size()).fillna(0)).all()
    assert (
        results.scored
        == (results[amount_cols].notna().all(axis=1) & (results.n_fit >= 10))
    ).all()
    assert (results.threshold.notna() == results.scored).all()

    results = results[results.scored & (results.n_fit >= 100)]
    mean, std = (
        moment.loc[results.series_id].to_numpy()
        for moment in (history.mean(), history.std(ddof=0))
    )
    distance = np.abs(results[amount_cols].to_numpy() - mean)
    outlier_flags = results.is_anomaly[(distance > 6 * std)[:, -1]]
    inlier_flags = results.is_anomaly[(distance <= std).all(axis=1)]
    assert outlier_flags.sum() >= 0.8 * len(
        outlier_flags
    ) and inlier_flags.sum() <= 0.05 * len(inlier_flags)


def test_daily_scoring_keeps_lookback_state_across_batches(spark, table, stored, out):
    registry = stored(
        table(
            MODEL_VERSION_SCHEMA,
            version(1, 0, inputs=[("target_rolling_mean_3", "double", 1.0)]),
        ),
        "versions",
    )
    daily_rows = series(1, [1, 2, 3, None, 5, 6, 7, 8])
    batches = [
        table(BALANCE_SCHEMA, *batch)
        for batch in (
            daily_rows[1::-1],
            daily_rows[2:5],
            [*daily_rows[5:], daily_rows[0], (2, day(1), 1.0)],
        )
    ]
    start_query = partial(
        scoring.start_day_scoring, registry=registry, lookback=Lookback((1,), (3,))
    )
    replay(simulate_crash_before_commit(start_query, out), out, batches)
    assert rows(scoring.read_day_forecasts(spark, out)) == [
        (1, day(4), 0, 2.0, None),
        (1, day(8), 0, 6.0, 8.0),
    ]
    assert rows(
        scoring.read_day_forecasts(spark, out, "late"), "value_date", "balance"
    ) == [(day(1), 1.0)]


def test_request_scoring_loads_new_model_versions_and_deduplicates_requests(
    spark, table, out
):
    def make_request(request_id):
        return (
            request_id,
            1,
            at(request_id),
            "/predict_from_features",
            None,
            None,
            json.dumps({"features": {"target_lag_1": 0}}),
        )

    def register_and_score(model_version, *request_ids):
        registry.commit(table(MODEL_VERSION_SCHEMA, model_version))
        table(SCORE_REQUEST_SCHEMA, *map(make_request, request_ids)).coalesce(
            1
        ).write.parquet(input_dir, "append")
        query.processAllAvailable()
        return rows(
            scoring.read_scoring_responses(spark, out),
            "request_id",
            "prediction",
            "error",
        )

    registry = VersionedTable(spark, f"{out}/registry.versioned")
    input_dir = f"{out}/inbox"
    registry.commit(table(MODEL_VERSION_SCHEMA, version(2, 1)))
    table(SCORE_REQUEST_SCHEMA, make_request(1)).write.parquet(input_dir)
    query = scoring.start_request_scoring(
        read_parquet_stream(spark, input_dir, SCORE_REQUEST_SCHEMA),
        registry.path,
        out,
        "100 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert register_and_score(version(1, 2, hours=2), 1, 2) == [
            (1, None, "no_model"),
            (2, 2.0, None),
        ]
        assert register_and_score(version(1, 3, hours=0), 1, 2, 3) == [
            (1, 3.0, None),
            (2, 2.0, None),
            (3, 3.0, None),
        ]
    finally:
        query.stop()


def test_daily_monitor_counts_very_late_rows_and_ignores_duplicates(
    spark, table, stored, out
):
    bins = stored(
        fit_baseline_bins(
            table("series_id bigint, prediction double", (1, 0.0), (1, 9.0)),
            ["series_id"],
        ),
        "bins",
    )
    first_row = logged("a", 1, 1, 1.0)
    batches = [
        table(PREDICTION_LOG_SCHEMA, first_row),
        table(PREDICTION_LOG_SCHEMA, logged("b", 1, 2400, None)),
        table(PREDICTION_LOG_SCHEMA, first_row, logged("c", 1, 2, 3.0)),
    ]
    replay(
        simulate_crash_before_commit(
            partial(monitoring.start_daily_monitor, bins=bins), out
        ),
        out,
        batches,
    )
    daily_stats_df = monitoring.read_daily_statistics(spark, out)
    select_exprs = (
        "log_date",
        "n_predictions",
        "n_missing",
        "mean_prediction",
        "psi > 0",
    )
    assert rows(daily_stats_df, *select_exprs) == [
        (day(1), 2, 0, 2.0, True),
        (day(101), 0, 1, None, None),
    ]


@pytest.mark.parametrize("ahead", ["predictions", "actuals"])
def test_actuals_matching_depends_on_event_time_not_arrival_order(
    spark, table, out, ahead
):
    def make_actual_row(prediction_id, value, hours):
        return 1, prediction_id, None, value, at(hours)

    predictions = [
        [logged(name, 1, 0, 1.0) for name in "aabcdf"],
        [logged("last", 1, 2000, 1.0)],
    ]
    actuals = [
        [
            make_actual_row("a", 1.0, 0),
            make_actual_row("b", 1.0, -1),
            make_actual_row("c", 5.0, 1),
            make_actual_row("c", float("nan"), 2),
        ],
        [
            make_actual_row("a", 3.0, 168),
            make_actual_row("a", 2.0, 168),
            make_actual_row("d", 1.0, 169),
            make_actual_row(None, 1.0, 2000),
        ],
    ]
    actuals[0].append(make_actual_row("e", 6.0, 3))
    predictions, actuals = (
        (predictions + [[]], [[]] + actuals)
        if ahead == "predictions"
        else ([[]] + predictions, actuals + [[]])
    )
    predictions.append([logged("e", 1, 0, 1.0), logged("a", 1, 0, 1.0)])
    actuals.append([make_actual_row("f", 7.0, 10)])
    batches_by_source = [
        [table(schema, *batch) for batch in batches]
        for schema, batches in (
            (PREDICTION_LOG_SCHEMA, predictions),
            (ACTUALS_SCHEMA, actuals),
        )
    ]
    start_query = partial(monitoring.start_actuals_matching, output=out)
    replay(
        (
            simulate_crash_before_commit(start_query, out)
            if ahead == "actuals"
            else start_query
        ),
        out,
        *batches_by_source,
    )
    matches = dict(
        rows(monitoring.matches_table(spark, out).read(), "prediction_id", "actual")
    )
    assert matches == {
        "a": 3.0,
        "b": None,
        "c": 5.0,
        "d": None,
        "e": 6.0,
        "f": 7.0,
        "last": None,
    }


@pytest.mark.parametrize("stream", ["ledger", "monitor", "scoring"])
def test_small_batch_does_not_scan_or_rewrite_large_table(
    spark, table, stored, out, stream
):
    def make_batch(row, schema, first_id, count):
        numbered_df = table(schema, row).withColumn(
            "n", explode(sequence(lit(first_id), lit(first_id + count - 1)))
        )
        event_time = timestamp_millis(unix_millis(lit(at(0))) + col("n"))
        id_col = numbered_df.columns[0]
        overrides = {
            id_col: col("n").cast(numbered_df.schema[id_col].dataType),
            numbered_df.columns[2]: event_time,
        }
        return numbered_df.withColumns(
            {**overrides, "series_id": col("n").cast("long")}
        ).drop("n")

    bins = stored(
        fit_baseline_bins(
            table("series_id bigint, prediction double", (1, 0.0), (1, 9.0)),
            ["series_id"],
        ),
        "bins",
    )
    start_query, row, schema = {
        "ledger": (
            ledger.start_ledger_upsert,
            make_feed_row(0, 0, "2021-01-01", "1"),
            FEED_SCHEMA,
        ),
        "monitor": (
            partial(monitoring.start_daily_monitor, bins=bins),
            logged("", 0, 0, 1.0),
            PREDICTION_LOG_SCHEMA,
        ),
        "scoring": (
            partial(
                scoring.start_request_scoring,
                registry=stored(table(MODEL_VERSION_SCHEMA, version(1, 1)), "versions"),
            ),
            (0, 0, at(0), "/predict_from_features", None, None, "{}"),
            SCORE_REQUEST_SCHEMA,
        ),
    }[stream]
    replay(partial(start_query, output=out), out, [make_batch(row, schema, 0, 30_000)])
    large_files = {
        file for file in Path(out).rglob("*.parquet") if file.stat().st_size > 50_000
    }
    # Deliberately zero out the row data but keep the Parquet footers, so that any scan of these rows fails.
    for file in large_files:
        content = file.read_bytes()
        file.write_bytes(content[-10_000:].rjust(len(content), b"\0"))
    existing_files = set(Path(out).rglob("*.parquet"))
    replay(partial(start_query, output=out), out, [make_batch(row, schema, 30_000, 10)])
    new_file_sizes = [
        file.stat().st_size
        for file in set(Path(out).rglob("*.parquet")) - existing_files
        if "inbox" not in str(file)
    ]
    assert (
        any("inbox" not in str(file) for file in large_files)
        and 0 < sum(new_file_sizes) < 30_000
    )
