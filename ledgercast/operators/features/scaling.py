"""Standardisation and median imputation, fitted per series or over a whole table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from ledgercast.functions.columns import named, quote
from ledgercast.operators.profiles import stack_columns
from ledgercast.operators.quantiles import exact_quantiles
from ledgercast.operators.skew import Grouping

Scaling = dict[str, tuple[float, float]]


def fit_scaling(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's ``mean`` and population standard ``deviation`` per daily series, as a same-named struct.

    The struct is null for binary and constant columns (at most two distinct values), which are left unscaled.
    """
    template = """
        IF(size(collect_set({0} + 0D)) > 2, named_struct('mean', avg({0}), 'deviation', stddev_pop({0})), NULL) AS {0}
    """
    return df.groupBy(*keys).agg(
        *[expr(template.format(quote(name))) for name in columns]
    )


def apply_scaling(
    df: DataFrame, scaling_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Standardise each series using its fitted statistics. Series missing from ``scaling_df`` are left unchanged."""
    columns = [name for name in scaling_df.columns if name not in keys]
    joined_df = df.join(
        scaling_df.select(*keys, struct(*map(named, columns)).alias("_fitted")),
        list(keys),
        "left",
    )
    template = (
        "coalesce(try_divide({0} - _fitted.{0}.mean, _fitted.{0}.deviation), {0})"
    )
    return joined_df.withColumns(
        {name: expr(template.format(quote(name))) for name in columns}
    ).drop("_fitted")


def fit_shared_scaling(daily_df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Return ``{column: (mean, stddev)}`` over a whole daily table, for the columns that need standardising."""
    stats_row = fit_scaling(daily_df, [], columns).first() if columns else ()
    return {
        name: tuple(stats)
        for name, stats in zip(columns, stats_row)
        if stats and stats["deviation"]
    }


def apply_shared_scaling(
    df: DataFrame, scaling: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Standardise the columns in ``scaling`` that are present in ``df``."""
    existing_columns = set(df.columns)
    return df.withColumns(
        {
            name: (named(name) - mean) / stddev
            for name, (mean, stddev) in scaling.items()
            if name in existing_columns
        }
    )


def fit_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's exact median per daily series. The median is null if all values are null."""
    return df.groupBy(*keys).agg(
        *[F.median(named(name)).alias(name) for name in columns]
    )


def fill_medians(
    df: DataFrame, medians_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Impute nulls with each series' fitted medians, and count the imputed values per row in ``n_filled``."""
    columns = [name for name in medians_df.columns if name not in keys]
    joined_df = df.join(
        medians_df.select(*keys, struct(*map(named, columns)).alias("_fitted")),
        list(keys),
        "left",
    )
    imputed_cols = {
        name: coalesce(named(name), col("_fitted")[name]) for name in columns
    }
    imputed_count_sql = " + ".join(
        f"int({name} IS NULL AND _fitted.{name} IS NOT NULL)"
        for name in map(quote, columns)
    )
    return joined_df.withColumns(
        {**imputed_cols, "n_filled": expr(imputed_count_sql)}
    ).drop("_fitted")


def pooled_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact median over the whole table, omitting all-null columns."""
    stacked_df = stack_columns(df, [], columns)
    medians_df = exact_quantiles(
        stacked_df,
        Grouping.measure(stacked_df, ["column_name"]),
        "value",
        [Fraction(1, 2)],
    )
    return {name: median for name, (median,) in medians_df.collect()}
