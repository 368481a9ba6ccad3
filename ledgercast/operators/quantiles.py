"""Quantiles for groups of any size, computed exactly by distributed ranking or approximately from a sketch."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile,
    percentile_approx,
    when,
)

from ledgercast.operators.skew import Grouping, running_sum


def exact_quantiles(
    df: DataFrame, grouping: Grouping, value_col: str, levels: Sequence[Fraction]
) -> DataFrame:
    """Return a ``quantiles`` array per group with non-null values, linearly interpolated at rank ``level * (n - 1)``.

    Spark's ``percentile`` holds all distinct values of a group in one task's memory, so it is only used for small
    groups. For skewed groupings, the values are counted and ranked across the cluster.
    """
    non_null_df = df.filter(col(value_col).isNotNull())
    if not grouping.skewed:
        return non_null_df.groupBy(*grouping.keys).agg(
            _percentiles(value_col, levels).alias("quantiles")
        )
    counts_df = non_null_df.groupBy(*grouping.keys, value_col).agg(
        count("*").alias("copies")
    )
    return quantiles_from_counts(counts_df, grouping, value_col, "copies", levels)


def with_exact_quantiles(
    df: DataFrame,
    grouping: Grouping,
    value_col: str,
    levels: Sequence[Fraction],
    salt_col: str,
) -> DataFrame:
    """Add a ``quantiles`` column containing the exact quantiles of each row's group."""
    if not grouping.skewed:
        return grouping.with_totals(
            df, salt_col, quantiles=_percentiles(value_col, levels)
        )
    return grouping.attach(
        df, exact_quantiles(df, grouping, value_col, levels), salt_col
    )


def quantiles_from_counts(
    counts_df: DataFrame,
    grouping: Grouping,
    value_col: str,
    count_col: str,
    levels: Sequence[Fraction],
) -> DataFrame:
    """Compute exact ``quantiles`` from distinct values and their frequencies in ``count_col``.

    A running sum ranks the values, then a regular aggregation selects the two values that bracket each target rank.
    """
    ranked_df = grouping.with_running(
        counts_df, [value_col], rank=running_sum(col(count_col))
    )
    ranked_df = grouping.with_totals(ranked_df, value_col, total=F.sum(count_col))

    def interpolate_quantile(level: Fraction) -> Column:
        position = (col("total") - 1) * level.numerator
        scale = level.denominator
        low = F.min(when(col("rank") * scale > position, col(value_col)))
        high = F.min(when((col("rank") - 1) * scale >= position, col(value_col)))
        return low + (high - low) * (F.max(position) % scale / scale)

    return ranked_df.groupBy(*grouping.keys).agg(
        array(*map(interpolate_quantile, levels)).alias("quantiles")
    )


def approximate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Sequence[int],
    rank_error: float = 2e-4,
) -> DataFrame:
    """Return one row per group and percentile, with the exact count ``n`` and a value accurate to ``rank_error`` in rank."""
    approx_values = percentile_approx(
        value_col, [percent / 100 for percent in percents], int(1 / rank_error)
    )
    aggregated_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("n"), approx_values.alias("values"))
    )
    values_by_percent = map_from_arrays(lit(list(percents)), "values")
    return aggregated_df.select(
        *keys, "n", explode(values_by_percent).alias("quantile_pct", "quantile_value")
    )


def _percentiles(value_col: str, levels: Sequence[Fraction]) -> Column:
    return percentile(value_col, [float(level) for level in levels])
