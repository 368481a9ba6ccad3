"""Lag and rolling features, measured in rows or calendar days. They always exclude the current row's value."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_max,
    avg,
    coalesce,
    col,
    explode,
    lag,
    last,
    lead,
    regexp_replace,
    sequence,
    transform,
    when,
)

from ledgercast.functions.columns import named, quote
from ledgercast.operators.series import repartition_if_large
from ledgercast.panel import LEDGER, Panel

_FEATURE_NAME_PATTERN = r"target_(?:lag_(\d+)|rolling_(?:mean|std)_(\d+))"


@dataclass(frozen=True)
class Lookback:
    """Lags and trailing windows of the target, measured in rows.

    The rolling mean and sample standard deviation are null if any value in the window is missing. The same features
    can be computed from panel rows (:meth:`over_rows`) or from an array of prior values (:meth:`over_array`).
    """

    lags: tuple[int, ...] = (1, 2, 7)
    windows: tuple[int, ...] = (3, 7, 30)

    def __post_init__(self) -> None:
        if any(num_rows < 1 for num_rows in (*self.lags, *self.windows)):
            raise ValueError(
                "Lags and windows must be at least 1, or a row would see its own target."
            )

    @classmethod
    def covering(cls, features: Iterable[str]) -> Lookback:
        """Parse the lags and window sizes from feature names, ignoring names that do not match."""
        matches = [re.fullmatch(_FEATURE_NAME_PATTERN, name) for name in features]
        lags, windows = (
            {int(match[group]) for match in matches if match and match[group]}
            for group in (1, 2)
        )
        return cls(tuple(sorted(lags)), tuple(sorted(windows)))

    @property
    def depth(self) -> int:
        """The number of preceding rows that the features require."""
        return max((*self.lags, *self.windows), default=0)

    @property
    def names(self) -> list[str]:
        """The feature names, in column order."""
        rolling_names = [
            f"target_rolling_{statistic}_{n}"
            for n in self.windows
            for statistic in ("mean", "std")
        ]
        return [f"target_lag_{k}" for k in self.lags] + rolling_names

    def over_rows(self, df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
        """Add the features to every row of a panel, with one shuffle and one sort."""
        window = f"PARTITION BY {', '.join(map(quote, panel.keys))} ORDER BY {quote(panel.time)}"
        df = repartition_if_large(df, panel.keys)
        return self._add(
            df, lambda k: f"lag(double({quote(panel.target)}), {k}) OVER ({window})"
        )

    def over_array(self, df: DataFrame, history_col: str) -> DataFrame:
        """Add the features for the day following the values in the array column ``history_col``, ordered oldest first."""
        return self._add(df, lambda k: f"try_element_at({quote(history_col)}, -{k})")

    def _add(self, df: DataFrame, lag_sql: Callable[[int], str]) -> DataFrame:
        """Project each lag into its own column and compute the features as arithmetic expressions over them.

        This runs as generated code, about three times as fast as sliding window frames, which Spark re-aggregates for
        every row. Values are centred on lag 1, so the variance is numerically stable and exactly 0 for constant values.
        """
        lag_cols = [f"_back_{k}" for k in range(1, self.depth + 1)]
        feature_exprs = [lag_cols[k - 1] for k in self.lags]
        for n in self.windows:
            diffs = [f"({name} - {lag_cols[0]})" for name in lag_cols[:n]]
            sum_of_squares = f"{_balanced_sum_sql([f'{diff} * {diff}' for diff in diffs])} - pow({_balanced_sum_sql(diffs)}, 2) / {n}"
            feature_exprs += [
                f"{_balanced_sum_sql(lag_cols[:n])} / {n}",
                f"sqrt(try_divide({sum_of_squares}, {n - 1}))",
            ]
        passthrough_cols = [
            quote(name) for name in df.columns if name not in self.names
        ]
        lagged_df = df.selectExpr(
            *passthrough_cols,
            *[f"{lag_sql(k)} AS {name}" for k, name in enumerate(lag_cols, start=1)],
        )
        return lagged_df.selectExpr(
            *passthrough_cols,
            *[f"{expr} AS {name}" for name, expr in zip(self.names, feature_exprs)],
        )


def required_lookback_rows(features: Column) -> Column:
    """Return the number of preceding rows an array of feature names requires; 0 if it has no lag or rolling feature."""

    def parse_lookback(name: Column) -> Column:
        anchored_pattern = rf"\A{_FEATURE_NAME_PATTERN}\z"
        return when(
            name.rlike(anchored_pattern),
            regexp_replace(name, anchored_pattern, "$1$2").cast("int"),
        ).otherwise(0)

    return array_max(array_append(transform(features, parse_lookback), 0))


def _balanced_sum_sql(terms: Sequence[str]) -> str:
    """Build a SQL sum as a balanced tree, which keeps the expression shallow for long windows."""
    mid = len(terms) // 2
    return (
        f"({_balanced_sum_sql(terms[:mid])} + {_balanced_sum_sql(terms[mid:])})"
        if mid
        else terms[0]
    )


def densify(df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Fill the date gaps within each series. Added rows have null values and ``observed`` set to false.

    Each row is exploded over the missing dates that follow it, so no join is needed and rows stay partitioned by series.
    """
    row_date = col(panel.time)
    spans_df = df.withColumn(
        "_span_end", coalesce(lead(row_date).over(panel.ordered) - 1, row_date)
    )
    exploded_df = spans_df.withColumn(
        "_span_day", explode(sequence(row_date, "_span_end"))
    )
    is_observed = col("_span_day") == row_date
    value_cols = [
        when(is_observed, named(name)).alias(name)
        for name in df.columns
        if name not in panel.index
    ]
    return exploded_df.select(
        *panel.keys,
        col("_span_day").alias(panel.time),
        is_observed.alias("observed"),
        *value_cols,
    )


def forward_fill(
    df: DataFrame, columns: Sequence[str], panel: Panel = LEDGER
) -> DataFrame:
    """Replace nulls in ``columns`` with the last non-null value in the series. Leading nulls remain null."""
    window = panel.ordered.rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns(
        {name: last(named(name), ignorenulls=True).over(window) for name in columns}
    )


def day_lags(
    columns: Sequence[str], lags: Sequence[int], panel: Panel = LEDGER
) -> dict[str, Column]:
    """Build ``<column>_lag<k>``, the value exactly k days earlier. Requires a densified table."""
    window = panel.ordered
    return {
        f"{name}_lag{k}": lag(named(name), k).over(window)
        for k in lags
        for name in columns
    }


def moving_averages(
    columns: Sequence[str], windows: Sequence[int], panel: Panel = LEDGER
) -> dict[str, Column]:
    """Build ``<column>_ma<n>``, the mean of the non-null values in the previous n days. Requires a densified table."""
    frames = {n: panel.ordered.rowsBetween(-n, -1) for n in windows}
    return {
        f"{name}_ma{n}": avg(named(name)).over(frame)
        for n, frame in frames.items()
        for name in columns
    }
