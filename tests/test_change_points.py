"""Tests for change point detectors against a sequential reference implementation, including chunked logs."""

import numpy as np
import pytest

from ledgercast.operators.monitoring.change_points import change_points_after_baseline
from ledgercast.operators.monitoring.recurrences import (
    DetectorConfig,
    mean_scan,
    variance_scan,
)
from ledgercast.operators.skew import Grouping
from ledgercast.plans.monitoring import queries
from tests import brute_force
from tests.samples import (
    PREDICTION_LOG_SCHEMA,
    approx_row,
    read_grouped_by_series,
    frame,
    logged,
    rows,
    series,
)


def test_statistics_match_known_values():
    values = np.array([1.0, 1.0, 3.0])
    config = DetectorConfig(alpha=0.5, beta=0.5)
    assert variance_scan(values, 1.0, config).statistic == pytest.approx(
        [0.606531, 0.358465, 32.234019], rel=1e-5
    )
    assert mean_scan(values, config).statistic == pytest.approx([0.5, 0, 1.5])


def test_statistic_is_capped_on_overflow():
    assert (
        variance_scan(np.array([0.0, 1e200]), 1.0, DetectorConfig()).statistic[-1]
        == 1e6
    )


@pytest.mark.parametrize(
    "query, gain",
    [
        (queries.variance_change_alarms, brute_force.gain),
        (queries.mean_change_alarms, None),
    ],
)
def test_alarms_match_reference_on_sample_data(spark, data_dir, query, gain):
    actual = {row[:2]: row[2:] for row in rows(query(spark, data_dir))}
    for series_id, days in read_grouped_by_series(data_dir):
        days = days.dropna(subset="balance")
        values = days.balance.tolist()
        for value_date, expected in zip(
            days.value_date,
            brute_force.trace_change_detector(values, gain and gain(values)),
        ):
            assert actual.pop((series_id, value_date)) == approx_row(expected)
    assert not actual


@pytest.mark.parametrize("chunked", [False, True])
def test_report_matches_reference_on_sample_data(spark, data_dir, request, chunked):
    if chunked:
        request.getfixturevalue("tiny_groups")
    baseline = {
        key: group.prediction.dropna().tolist()
        for key, group in read_grouped_by_series(data_dir, "baseline_predictions")
    }
    log = (
        frame(data_dir, "prediction_log")
        .drop_duplicates("prediction_id")
        .sort_values(["created_at", "prediction_id"])
    )
    assert rows(queries.change_point_report(spark, data_dir)) == [
        (
            key,
            *brute_force.build_change_report(
                baseline.get(key, []), group.prediction.dropna().tolist()
            ),
        )
        for key, group in log.groupby("series_id")
    ]


def test_state_is_exact_across_chunks_with_drift_spikes_and_nulls(table, tiny_groups):
    rng = np.random.default_rng(4)
    logs = {
        1: [*rng.normal(size=200), *rng.normal(scale=3, size=200)],
        2: [*rng.normal(size=390), 9999, *rng.normal(size=9)],
        3: [None] * 40,
        4: [1.0] * 3 + [None] * 30,
        5: [2.0] * 31,
    }
    baseline_values = {
        1: rng.normal(size=37).tolist(),
        3: rng.normal(scale=2, size=50).tolist(),
        6: [1.0] * 20,
    }
    log = table(
        PREDICTION_LOG_SCHEMA,
        *[
            logged(f"{key}-{n:03d}", key, n // 7, v and float(v))
            for key in logs
            for n, v in enumerate(logs[key])
        ],
    )
    baseline = table(
        "series_id bigint, value_date date, prediction double",
        *[r for k in baseline_values for r in series(k, baseline_values[k])],
    )
    assert rows(change_points_after_baseline(log, baseline, Grouping.measure(log))) == [
        (
            key,
            *brute_force.build_change_report(
                baseline_values.get(key, []), [v for v in values if v is not None]
            ),
        )
        for key, values in logs.items()
    ]
