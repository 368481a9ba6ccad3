"""Column profiles and correlations, per series or pooled over the whole table."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from ledgercast.functions.columns import named, numeric_columns
from ledgercast.functions.metrics import absolute_correlation
from ledgercast.operators.pooled_profiles import correlate_all_rows, profile_all_rows
from ledgercast.operators.series import feature_array

# Up to this many columns, exploding to one row per cell or pair is cheap enough and avoids starting Python workers.
MAX_NARROW_COLUMNS = 12


def stack_columns(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    dtype: str = "double",
) -> DataFrame:
    """Unpivot to long format: one row per input row and column, with ``column_name`` and a ``value`` of type ``dtype``.

    Unlike ``unpivot``, a generator preserves the input's partitioning, so rows already shuffled in wide format need
    no second shuffle.
    """
    cells = [
        struct(lit(name), named(name).cast(dtype).alias("value")) for name in columns
    ]
    return df.select(
        *id_columns,
        inline(
            array(*cells).cast(f"array<struct<column_name: string, value: {dtype}>>")
        ),
    )


def name_at(names: Sequence[str], ordinal: str | Column) -> Column:
    """Return the name at a zero-based index. Long-format tables store indices and resolve them to names at the end."""
    return get(lit(list(names)), ordinal)


def profile_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return ``ordinal``, ``n_rows``, ``n_null``, ``null_share`` and the exact ``n_distinct`` per group and column."""
    numeric_names = set(numeric_columns(df))
    if _should_process_in_blocks(keys, columns) and numeric_names.issuperset(columns):
        return profile_all_rows(df, columns).withColumn(
            "column_name", name_at(columns, "ordinal")
        )
    cells = [
        struct(
            (named(name) if name in numeric_names else lit(None))
            .cast("double")
            .alias("number"),
            (lit(None) if name in numeric_names else named(name))
            .cast("string")
            .alias("text"),
        )
        for name in columns
    ]
    long_df = df.select(*keys, posexplode(array(*cells)).alias("ordinal", "cell"))
    counts_df = long_df.groupBy(*keys, "ordinal", "cell.number", "cell.text").agg(
        count("*").alias("copies")
    )
    is_null = col("number").isNull() & col("text").isNull()
    n_rows = F.sum("copies")
    n_null = F.sum(when(is_null, col("copies")).otherwise(0))
    profile_df = counts_df.groupBy(*keys, "ordinal").agg(
        n_rows.alias("n_rows"),
        n_null.alias("n_null"),
        (n_null / n_rows).alias("null_share"),
        count_if(~is_null).alias("n_distinct"),
    )
    return profile_df.withColumn("column_name", name_at(columns, "ordinal"))


def correlate_columns(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the complete row count ``n_pairs`` and absolute correlation per group and pair of column indices ``a < b``.

    The pairs are generated and partially aggregated in one stage, so only their running moments are shuffled.
    """
    if _should_process_in_blocks(keys, columns):
        return correlate_all_rows(df, columns)
    index_pairs_sql = ", ".join(
        f"named_struct('a', {a}, 'b', {b})"
        for a, b in combinations(range(len(columns)), 2)
    )
    features_df = df.select(*keys, feature_array(columns).alias("cells"))
    pairs_df = features_df.select(
        *keys, "cells", inline(expr(f"array({index_pairs_sql})"))
    )
    x = col("cells")[col("a")]
    y = col("cells")[col("b")]
    complete_df = pairs_df.select(
        *keys,
        "a",
        "b",
        when(y.isNotNull(), x).alias("x"),
        when(x.isNotNull(), y).alias("y"),
    )
    return complete_df.groupBy(*keys, "a", "b").agg(
        count("x").alias("n_pairs"),
        absolute_correlation(col("x"), col("y")).alias("correlation"),
    )


def _should_process_in_blocks(keys: Sequence[str], columns: Sequence[str]) -> bool:
    return not keys and len(columns) > MAX_NARROW_COLUMNS
