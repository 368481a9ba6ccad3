"""Data quality checks for incoming raw data: row count, invalid or duplicate dates, missing values and mean shift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    count_if,
    lit,
    map_from_arrays,
    size,
    when,
)

from ledgercast.functions.columns import named, numeric_columns
from ledgercast.functions.status import status_from_conditions, build_reason_codes
from ledgercast.operators.monitoring.drift import (
    compute_moment_shift,
    union_baseline_and_current,
)
from ledgercast.operators.monitoring.thresholds import Thresholds
from ledgercast.operators.profiles import stack_columns
from ledgercast.panel import LEDGER, Panel


def count_quality_issues(
    current_df: DataFrame, columns: Sequence[str], panel: Panel = LEDGER
) -> DataFrame:
    """Compute ``row_count``, ``invalid_dates``, ``duplicate_dates`` and null counts for ``columns`` per series.

    Every row that shares its date with another counts as a duplicate, and all invalid dates are treated as one date.
    """
    null_counts = [
        count_if(named(name).isNull()).alias(f"nulls_{i}")
        for i, name in enumerate(columns)
    ]
    daily_df = current_df.groupBy(*panel.index).agg(
        count("*").alias("rows"), *null_counts
    )
    n_rows = col("rows")
    null_totals = [F.sum(f"nulls_{i}") for i in range(len(columns))]
    return daily_df.groupBy(*panel.keys).agg(
        F.sum(n_rows).alias("row_count"),
        F.sum(when(col(panel.time).isNull(), n_rows).otherwise(0)).alias(
            "invalid_dates"
        ),
        F.sum(when(n_rows > 1, n_rows).otherwise(0)).alias("duplicate_dates"),
        sum(null_totals, lit(0).cast("bigint")).alias("missing_values"),
        map_from_arrays(lit(list(columns)), array(*null_totals))
        .cast("map<string, bigint>")
        .alias("missing"),
    )


def quality_report(
    current_df: DataFrame,
    baseline_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Return the issue counts, ``status`` and ``reasons`` for each series in the parsed ``current_df``."""
    keys = list(panel.keys)
    combined_df = union_baseline_and_current(baseline_df, current_df)
    long_df = stack_columns(
        combined_df, [*keys, "is_current"], numeric_columns(combined_df, panel.index)
    )
    shifts_df = compute_moment_shift(long_df, [*keys, "column_name"]).filter(
        col("mean_shift") >= thresholds.mean_shift
    )
    issues_df = count_quality_issues(
        current_df,
        [name for name in current_df.columns if name not in panel.index],
        panel,
    )
    checks_df = issues_df.join(
        shifts_df.groupBy(*keys).agg(F.min("column_name").alias("shifted")),
        keys,
        "left",
    )
    return assign_quality_status(checks_df, col("shifted"), thresholds).drop("shifted")


def assign_quality_status(
    issues_df: DataFrame,
    shifted_column: Column,
    thresholds: Thresholds,
    has_dates: bool = True,
) -> DataFrame:
    """Add ``status`` and ``reasons`` to issue counts; ``shifted_column`` names the first column with a mean shift.

    A low row count and date errors are critical, and all critical reasons are listed. Otherwise at most one warning
    is reported, with missing values taking precedence over a mean shift.
    """
    date_checks = {
        "data_quality:duplicate_dates": col("duplicate_dates") > 0,
        "data_quality:invalid_dates": col("invalid_dates") > 0,
    }
    critical_reasons = build_reason_codes(
        {
            **(
                date_checks
                if has_dates
                else {"data_quality:missing_date_column": lit(True)}
            ),
            "data_quality:row_count<min_rows": col("row_count") < thresholds.min_rows,
        }
    )
    warning = when(col("missing_values") > 0, "data_quality:missing_values")
    warning = warning.otherwise(
        concat(lit("data_quality:"), shifted_column, lit(":mean_shift"))
    )
    is_critical = size(critical_reasons) > 0
    reasons = when(is_critical, critical_reasons).otherwise(
        array_compact(array(warning))
    )
    return issues_df.withColumns(
        {
            "status": status_from_conditions(is_critical, warning.isNotNull()),
            "reasons": reasons,
        }
    )
