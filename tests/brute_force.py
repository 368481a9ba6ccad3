"""Brute-force reference implementations of computations that are hard to express in SQL."""

from __future__ import annotations

import csv
import io
import json
import math
import re
from datetime import date

import numpy as np


def to_finite_float(value):
    if isinstance(value, str) and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", value, re.ASCII
    ):
        value = float(value)
    return (
        float(value) if type(value) in (int, float) and math.isfinite(value) else None
    )


def iso_day(value):
    try:
        return (
            date.fromisoformat(value)
            if re.fullmatch(r"\d{4}-\d\d-\d\d", value, re.ASCII)
            else None
        )
    except (TypeError, ValueError):
        return None


def parse_ledger_file(path, text):
    """Return an input file's parse status and, if it is ok, its rows as dicts keyed by normalised column name."""
    suffix = path.lower().rpartition(".")[2]
    if suffix not in ("csv", "json"):
        return "unsupported_format", None
    if not text.strip():
        return "empty", None
    try:
        if suffix == "csv":
            header, *rows = [
                row
                for row in csv.reader(io.StringIO(text, newline=""), strict=True)
                if row
            ]
            if any(len(row) > len(header) for row in rows):
                return "unreadable", None
            rows = [
                [cell or None for cell in row] + [None] * (len(header) - len(row))
                for row in rows
            ]
        else:
            parsed = json.loads(text)
            records = parsed if isinstance(parsed, list) else [parsed]
            header = list({key: None for record in records for key in record.keys()})
            rows = [[record.get(key) for key in header] for record in records]
    except (csv.Error, ValueError, AttributeError):
        return "unreadable", None
    columns = [name.strip(" ").lower().replace(" ", "_") for name in header]
    if not rows:
        return "no_rows", None
    if len(set(columns)) < len(columns):
        return "duplicate_columns", None
    return (
        ("ok", [dict(zip(columns, row)) for row in rows])
        if "date" in columns
        else ("missing_date", None)
    )


def digamma(n):
    return sum(1 / j for j in range(1, n)) - np.euler_gamma


def entropy(points, k):
    """Compute the k-nearest-neighbour entropy estimate. ``points`` has one row per point."""
    terms = []
    for i, point in enumerate(points):
        offsets = np.abs(np.delete(points, i, axis=0) - point)
        nearest = offsets[np.argsort(offsets.max(axis=1), kind="stable")[:k]]
        half_widths = np.where(nearest.max(axis=0) == 0, 2.0**-52, nearest.max(axis=0))
        boundary_count = (
            (np.abs(nearest - half_widths) <= 1e-12 + 1e-5 * half_widths)
            .any(axis=1)
            .sum()
        )
        terms.append(
            -np.log(2 * half_widths).sum()
            + math.log(k)
            - math.log(len(points) - 1)
            + digamma(boundary_count + 1)
        )
    return float(np.mean(terms))


def transfer_entropy(target, feature, k):
    valid_mask = ~np.isnan(target) & ~np.isnan(feature)
    y, x = target[valid_mask], feature[valid_mask]
    points = np.array(
        [
            [y[t], y[t - 2], y[t - 3], y[t - 4], x[t - 2], x[t - 3], x[t - 4]]
            for t in range(4, len(y))
        ]
    )
    if len(points) <= k:
        return None
    value = (
        entropy(points[:, :4], k)
        - entropy(points[:, 1:4], k)
        - entropy(points, k)
        + entropy(points[:, 1:], k)
    )
    return value if value >= 1e-9 else 0.0


def mutual_information_bounds(x, y, k=3):
    """Return lower and upper mutual information estimates, with distance ties included and excluded respectively."""
    x, y, bounds = x / x.std(), y / y.std(), []
    dx = np.abs(x[:, None] - x)
    dy = np.abs(y[:, None] - y)
    for distances in (dx, dy):
        np.fill_diagonal(distances, np.inf)
    radius = np.sort(np.maximum(dx, dy), axis=1)[:, [k - 1]]
    digamma_lookup = np.array([digamma(count + 1) for count in range(len(x))])
    for tolerance in (1e-8, -1e-8):
        marginal_term = sum(
            digamma_lookup[(distances < radius + tolerance).sum(axis=1)].mean()
            for distances in (dx, dy)
        )
        bounds.append(max(0.0, digamma(len(x)) + digamma(k) - marginal_term))
    return bounds


def gain(values):
    return 1 / max(np.std(values), 1e-6) if len(set(values)) > 1 else 1.0


def trace_change_detector(values, detector_gain=None):
    """Return (prior mean, prior variance or z-score, statistic, alarm, regime) per value, using CUSUM if no gain is given."""
    value_sum = sq_error_sum = weight_sum = statistic = 0.0
    trace, alarms = [], []
    for x in values:
        mean, variance = (
            (value_sum / weight_sum, sq_error_sum / weight_sum)
            if weight_sum
            else (0.0, 1.0)
        )
        if detector_gain is None:
            variance_or_z = (x - mean) / math.sqrt(variance) if variance else 0.0
            sq_error = (variance_or_z - mean) ** 2
            statistic = max(0.0, statistic + variance_or_z - 0.5) if variance else 0.0
        else:
            variance_or_z = variance
            sq_error = (x - mean) ** 2
            statistic = min(
                1e6,
                (1 + statistic)
                * math.exp(
                    min(detector_gain * (sq_error - variance - detector_gain / 2), 100)
                ),
            )
        value_sum = 0.95 * value_sum + x
        sq_error_sum = 0.95 * sq_error_sum + sq_error
        weight_sum = 0.95 * weight_sum + 1
        alarms.append(statistic > 2)
        trace.append(
            (
                mean,
                variance_or_z,
                statistic,
                alarms[-1],
                "red" if sum(alarms[-15:]) > 5 else "blue",
            )
        )
    return trace


def build_change_report(baseline, logged):
    values = [*baseline, *logged]
    if len(values) < 10:
        return len(values), None, None, None, None
    recent = trace_change_detector(values, gain(values))[-len(logged) :]
    alarm_count = sum(step[3] for step in recent)
    return (
        len(values),
        len(recent),
        alarm_count,
        alarm_count > 0,
        any(step[4] == "red" for step in recent),
    )
