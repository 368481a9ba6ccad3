"""Tests that isolation forests detect injected and natural outliers and are deterministic."""

import numpy as np
import pytest
from pyspark.sql.functions import desc

from ledgercast.operators.monitoring import anomalies, isolation
from ledgercast.operators.monitoring.isolation import (
    IsolationForest,
    IsolationForestSettings,
)
from ledgercast.operators.skew import Grouping
from ledgercast.plans.monitoring import jobs, queries
from ledgercast.sources.files import read_table
from tests.samples import (
    BALANCE_SCHEMA,
    PREDICTION_LOG_SCHEMA,
    day,
    frame,
    logged,
    rows,
    series,
)

NOISE = np.random.default_rng(8).normal(size=400)


@pytest.mark.parametrize(
    "values",
    [NOISE, NOISE[:12], NOISE.round(), np.zeros(20), np.array([1e300, -1e300, 0.0])],
)
def test_step_function_matches_tree_traversal(values):
    forest = IsolationForest.from_bytes(
        IsolationForest.grow(values[:, None], IsolationForestSettings()).to_bytes()
    )
    thresholds, scores = forest.steps()
    test_points = np.concatenate([np.linspace(-5, 5, 200), values, thresholds[:50]])
    assert scores[np.searchsorted(thresholds, test_points)] == pytest.approx(
        forest.scores(test_points[:, None]), abs=1e-9
    )


def test_two_points_are_isolated_by_one_split():
    points = np.array([[0.0, 5.0], [1.0, 5.0]])
    assert IsolationForest.grow(points, IsolationForestSettings()).scores(
        points
    ).tolist() == [0.5, 0.5]


def test_removes_spike_and_flags_new_rows_with_saved_detectors(
    spark, table, stored, out
):
    ledger = table(
        BALANCE_SCHEMA,
        *series(1, [*NOISE[:19], 50, None]),
        *series(2, [1] * 12),
        *series(3, [7]),
    )
    flags = jobs.remove_anomalies(spark, stored(ledger, "ledger"), out, ("balance",))
    assert rows(flags.where("is_anomaly"), "series_id", "value_date") == [(1, day(20))]
    assert rows(ledger.exceptAll(read_table(spark, f"{out}/ledger.parquet"))) == [
        (1, day(20), 50.0)
    ]
    reordered = anomalies.fit_detectors(
        ledger.orderBy(desc("balance")).repartition(3), ["balance"]
    )
    assert rows(anomalies.flag_training_rows(reordered)) == rows(flags)

    new_df = table(
        BALANCE_SCHEMA,
        *series(1, [60, np.median(NOISE[:19]), None], 30),
        *series(2, [None]),
        *series(3, [1]),
        *series(4, [1]),
    )
    new_flags = anomalies.flag_new_rows(
        new_df, read_table(spark, f"{out}/detectors.parquet"), ["balance"]
    )
    actual = [
        row[2:]
        for row in rows(new_flags, "series_id", "value_date", "n_fit", "is_anomaly")
    ]
    assert actual == [
        (20, True),
        (20, False),
        (20, None),
        (12, None),
        (1, None),
        (0, None),
    ]


def test_ledger_anomaly_flags_on_sample_data(spark, data_dir):
    days = frame(data_dir, "ledger_days").dropna(
        subset=["income", "outcome", "balance"]
    )
    flags = (
        queries.flag_ledger_anomalies(spark, data_dir)
        .toPandas()
        .merge(days, validate="1:1")
    )
    assert (
        len(flags) == len(days)
        and flags.anomaly_score.between(0, 1, inclusive="right").all()
    )
    by_series = flags.groupby("series_id")
    assert (
        flags.is_anomaly
        == (flags.anomaly_score > by_series.anomaly_score.transform(np.quantile, 0.95))
    ).all()
    deviation = (flags.balance - by_series.balance.transform("mean")).abs()
    spikes = flags[
        (deviation > 5 * by_series.balance.transform("std", ddof=0))
        & (by_series.balance.transform("size") >= 100)
    ]
    assert spikes.is_anomaly.sum() >= 0.9 * len(spikes)


def test_predictions_outside_baseline_range_form_anomaly_streak(table, tiny_groups):
    baseline = table(
        "series_id bigint, prediction double",
        *[(1, v) for v in NOISE.tolist()],
        *[(2, 1.0)] * 9,
    )
    values = [
        (1, 0, 9.0),
        (1, 24, 0.0),
        (1, 48, -9.0),
        (1, 96, 9.0),
        (1, 97, None),
        (2, 0, 9.0),
        (3, 0, 9.0),
    ]
    log = table(
        PREDICTION_LOG_SCHEMA, *[logged(str(n), *row) for n, row in enumerate(values)]
    )
    report = anomalies.build_anomaly_report(
        anomalies.flag_predictions(log, baseline, Grouping.measure(log)), ["series_id"]
    )
    skipped_fields = (1, True, None, None, None)
    assert rows(report) == [
        (1, 400, 4, False, 3, 0.75, 2),
        (2, 9, *skipped_fields),
        (3, 0, *skipped_fields),
    ]


def test_prediction_anomaly_report_on_sample_data(spark, data_dir):
    baseline = (
        frame(data_dir, "baseline_predictions")
        .groupby("series_id")
        .prediction.agg(["min", "max", "nunique", "count"])
    )
    log = (
        frame(data_dir, "prediction_log")
        .drop_duplicates("prediction_id")
        .join(baseline, on="series_id")
    )
    log["outside"] = (log.prediction < log["min"]) | (log.prediction > log["max"])
    stats = (
        log.groupby("series_id")
        .agg(outside=("outside", "sum"), checked=("prediction", "count"))
        .join(baseline)
    )
    report = (
        queries.prediction_anomaly_report(spark, data_dir)
        .toPandas()
        .join(stats.fillna(0), on="series_id")
    )
    assert len(report) == len(stats) and (report.checked_count == report.checked).all()
    assert (report.n_baseline == report["count"]).all()
    assert (report.skipped == ((report.n_baseline < 10) | (report.checked == 0))).all()
    assert (report.anomaly_count.isna() == report.skipped).all() and not (
        report.streak_days > report.anomaly_count
    ).any()
    high_cardinality = report[report["nunique"] >= 50]
    assert high_cardinality.anomaly_count.sum() >= high_cardinality.outside.sum() / 2
    assert (
        not high_cardinality.anomaly_share[
            high_cardinality.outside < 0.03 * high_cardinality.checked
        ].mean()
        >= 0.2
    )


@pytest.mark.parametrize(
    "values",
    [NOISE, NOISE[:1], NOISE[:90], NOISE.round(), NOISE[:256].round(1), np.zeros(300)],
)
def test_univariate_fast_path_is_used_and_matches_general_path(values, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(isolation, "_Stretches", isolation._Boxes)
        expected = IsolationForest.grow(values[:, None], IsolationForestSettings())
    monkeypatch.delattr(isolation, "_Boxes")
    assert (
        IsolationForest.grow(values[:, None], IsolationForestSettings()).to_bytes()
        == expected.to_bytes()
    )
