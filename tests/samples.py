"""Synthetic test data builders and helpers for reading and comparing results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from ledgercast.sources.tables import SCHEMAS, location

BALANCE_SCHEMA = "series_id bigint, value_date date, balance double"
FEED_SCHEMA = SCHEMAS["ledger_feed"]
PREDICTION_LOG_SCHEMA = SCHEMAS["prediction_log"]
SCORE_REQUEST_SCHEMA = SCHEMAS["score_requests"]
MODEL_VERSION_SCHEMA = SCHEMAS["model_versions"]


def day(n):
    """Return the date of day n, where day 1 is Friday, 1 January 2021."""
    return date(2020, 12, 31) + timedelta(days=n)


def at(hours):
    return datetime(2021, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def series(series_id, values, first=1):
    return [
        (series_id, day(first + n), None if value is None else float(value))
        for n, value in enumerate(values)
    ]


def make_feed_row(seq, series_id, date_text, balance, channel="card", desk="north"):
    return seq, series_id, at(seq), date_text, "2", "1", balance, channel, desk, None


def logged(prediction_id, series_id, hours, prediction, features=None, actual=None):
    return (
        prediction_id,
        series_id,
        at(hours),
        "model",
        "1",
        "champion",
        features,
        prediction,
        "api",
        actual,
    )


def version(
    series_id,
    number,
    mae=None,
    aliases=(),
    hours=0,
    promote_at=None,
    gate_metric="mae",
    inputs=None,
):
    inputs = inputs or [("target_lag_1", "double", 1.0)]
    start_ms = int(at(hours).timestamp() * 1000)
    run_metadata = (
        f"run-{series_id}-{number}",
        series_id,
        number,
        None,
        "FINISHED",
        start_ms,
        "linear",
        gate_metric,
    )
    return (
        *run_metadata,
        mae,
        None,
        None,
        list(aliases),
        promote_at,
        float(number),
        inputs,
    )


def make_mean_reverting_ledger(n_series=4, n_days=120, seed=0):
    """Generate rows of AR(1) series, each reverting to its own mean, so that lag features are predictive."""
    rng, rows = np.random.default_rng(seed), []
    for series_id in range(n_series):
        values = [2.0 * series_id]
        for _ in range(n_days - 1):
            values.append(0.7 * values[-1] + 0.6 * series_id + rng.normal(scale=0.3))
        rows += series(series_id, values)
    return rows


def rows(df, *columns):
    """Collect the rows as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def approx_row(row):
    """Wrap the row's floats in pytest.approx with a tolerance of 1e-9."""
    return tuple(
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
        for value in row
    )


def frame(data_dir, name) -> pd.DataFrame:
    """Read a standard table into pandas, replacing infinities with NaN."""
    pdf = pq.read_table(location(data_dir, name)).to_pandas()
    return pdf.assign(**pdf.select_dtypes("float").replace([np.inf, -np.inf], np.nan))


def read_records(data_dir, name):
    return pq.read_table(location(data_dir, name)).to_pylist()


def read_grouped_by_series(data_dir, name="ledger_days"):
    return frame(data_dir, name).sort_values("value_date").groupby("series_id")
