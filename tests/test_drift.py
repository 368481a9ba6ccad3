"""Tests for drift metrics and summaries against known values, and for sketch error bounds."""

import numpy as np
import pytest

from ledgercast.operators.monitoring import drift, predictions
from ledgercast.operators.skew import Grouping
from ledgercast.plans.monitoring import queries
from ledgercast.sources.tables import MEASURE_COLUMNS, MONITORING_START
from tests.samples import PREDICTION_LOG_SCHEMA, frame, logged, rows

CASE_GROUPING = Grouping(("case",))
ONE_TO_HUNDRED = list(range(1, 101))


def make_baseline_and_current_df(table, value_type="double", **cases):
    raw_rows = [
        (name, bool(period), value)
        for name in cases
        for period in (0, 1)
        for value in cases[name][period]
    ]
    typed_rows = [
        (*row, float(value) if value_type == "double" and value is not None else value)
        for *row, value in raw_rows
    ]
    return table(f"case string, is_current boolean, value {value_type}", *typed_rows)


@pytest.mark.parametrize("split", [False, True])
def test_psi_matches_known_values(table, tiny_groups, split):
    df = make_baseline_and_current_df(
        table,
        partly_outside=(ONE_TO_HUNDRED, ONE_TO_HUNDRED + [1000] * 50),
        all_outside=(ONE_TO_HUNDRED, [1000, 1000]),
        constant=([3, 3], [3, 3]),
        moved_constant=([3, 3], [4, 4]),
        too_few=(ONE_TO_HUNDRED, [5, None]),
    )
    result = drift.population_stability(
        df, Grouping.measure(df, CASE_GROUPING.keys) if split else CASE_GROUPING
    )
    assert {
        case: metrics
        for case, *metrics in rows(result, "case", "psi", "out_of_range_share")
    } == {
        "partly_outside": [0, pytest.approx(1 / 3)],
        "all_outside": [pytest.approx(11.512935), 1],
        "constant": [0, 0],
        "moved_constant": [pytest.approx(2 * np.log(1e6 + 1)), 0],
        "too_few": [None, None],
    }


def test_ks_statistic_is_symmetric_and_handles_ties(table):
    df = make_baseline_and_current_df(
        table,
        a=([1, 2, 3, 4], [3, 4, 5, 6]),
        b=([3, 4, 5, 6], [1, 2, 3, 4]),
        c=([1, 1], [1, 1]),
        d=([None], []),
    )
    result = drift.ks_test(drift.value_counts(df, CASE_GROUPING.keys), CASE_GROUPING)
    assert rows(result, "case", "ks_statistic") == [
        ("a", 0.5),
        ("b", 0.5),
        ("c", 0.0),
        ("d", None),
    ]


def test_category_share_delta_is_exact_at_threshold(table):
    df = make_baseline_and_current_df(
        table,
        "string",
        exact=(["x"] * 3 + [None] * 7, ["x"] + [None] * 9),
        one_sided=(["x"], []),
    )
    assert rows(
        drift.category_shares(df, CASE_GROUPING, ["value"]), "case", "share_delta"
    ) == [("exact", 0.2)]
    assert rows(
        drift.category_shares(df, CASE_GROUPING, ["value"], null_as_category=True),
        "category",
    ) == [(None,), ("x",)]


def test_summary_and_streak_match_known_values(table):
    values = [(0, 1.0), (0, 2.0), (0, 3.0), (25, 4.0), (25, 100.0), (100, None)]
    log = table(
        PREDICTION_LOG_SCHEMA,
        *[logged(str(n), 1, hours, value) for n, (hours, value) in enumerate(values)],
        logged("x", 2, 0, None),
    )
    summary = predictions.summarise_predictions(log, Grouping.measure(log))
    assert rows(summary) == [
        pytest.approx((1, 5, 22, 3, 43.617657, 0.2)),
        (2, 0, None, None, None, None),
    ]
    flags = log.selectExpr(
        "*", "created_at > timestamp '2021-01-02 00:00:00Z' AS flagged"
    )
    assert rows(
        predictions.compute_anomaly_streaks(flags, ["series_id"]),
        "series_id",
        "streak_days",
    ) == [(1, 2), (2, 0)]


def test_logged_features_preserve_json_types(table):
    # Synthetic payloads, two of them deliberately invalid.
    payloads = [
        '{"a": 1, "a": "2", "Я": true, "n": NaN, "e": 1e2, "o": {"x": 1}}',
        "{'q': 'it\"s'}",
        '{"a": 1} x',
        "[1]",
    ]
    result = predictions.explode_logged_features(
        table(
            PREDICTION_LOG_SCHEMA,
            *[logged(str(n), 1, 0, 0.0, p) for n, p in enumerate(payloads)],
        )
    )
    assert rows(result, "feature", "number_value", "text_value") == [
        ("a", None, "2"),
        ("e", 100.0, None),
        ("n", None, None),
        ("o", None, None),
        ("q", None, 'it"s'),
        ("Я", None, None),
    ]


def test_approximate_panel_drift_is_within_error_bounds(spark, data_dir):
    days = frame(data_dir, "ledger_days")
    drift_rows = queries.panel_drift_approx(spark, data_dir).collect()
    assert sorted(row.column_name for row in drift_rows) == sorted(MEASURE_COLUMNS)
    for row in drift_rows:
        values, is_current = days[row.column_name], days.value_date >= MONITORING_START
        baseline, current = np.sort(values[~is_current].dropna()), np.sort(
            values[is_current].dropna()
        )
        assert (row.n_baseline, row.n_current) == (len(baseline), len(current))
        assert abs(row.n_distinct - values.nunique()) <= max(1, 0.05 * values.nunique())
        for sample, median in (
            (baseline, row.baseline_median),
            (current, row.current_median),
        ):
            assert (
                max((sample < median).sum(), (sample > median).sum())
                <= 0.501 * len(sample) + 1
            )
        ecdfs = [
            np.searchsorted(sample, values.dropna(), side="right") / len(sample)
            for sample in (baseline, current)
        ]
        assert row.ks_statistic == pytest.approx(
            np.abs(ecdfs[0] - ecdfs[1]).max(), abs=0.003
        )


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    log = (
        frame(data_dir, "prediction_log")
        .drop_duplicates("prediction_id")
        .dropna(subset="prediction")
    )
    values = {
        key: group.to_numpy() for key, group in log.groupby("series_id").prediction
    }
    quantiles = rows(queries.prediction_quantiles_approx(spark, data_dir))
    assert len(quantiles) == 11 * len(values)
    for key, percent, n, value in quantiles:
        assert n == len(values[key])
        assert (values[key] < value).sum() <= (percent / 100 + 0.001) * n + 1
        assert (values[key] <= value).sum() >= (percent / 100 - 0.001) * n - 1
