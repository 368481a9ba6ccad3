"""Forecast accuracy and profit metrics, overall and over consecutive time blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, greatest, least, lit

from ledgercast.functions.columns import alias_columns
from ledgercast.functions.metrics import KEY_RATE, error_metrics, liquidity_profit
from ledgercast.operators.splits import add_row_numbers
from ledgercast.panel import LEDGER, Panel


def filter_evaluable_rows(forecasts_df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Keep the rows that have both a ``prediction`` and an actual value."""
    return forecasts_df.filter(
        col("prediction").isNotNull() & col(panel.target).isNotNull()
    )


def daily_profits(
    forecasts_df: DataFrame, key_rate: float = KEY_RATE, panel: Panel = LEDGER
) -> DataFrame:
    """Compute the daily amount ``placed`` based on the forecast, the ``residual`` settled overnight and the ``profit``."""
    actual = col(panel.target)
    prediction = col("prediction")
    return filter_evaluable_rows(forecasts_df, panel).select(
        *panel.index,
        greatest(prediction, lit(0.0)).alias("placed"),
        (actual - prediction).alias("residual"),
        liquidity_profit(actual, prediction, key_rate).alias("profit"),
    )


def accuracy_report(
    forecasts_df: DataFrame,
    group_cols: Sequence[str],
    key_rate: float = KEY_RATE,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Compute row count, date range, MAE, RMSE, MAPE, R2 and total profit per group in a single aggregation."""
    actual = col(panel.target)
    prediction = col("prediction")
    grouped = filter_evaluable_rows(forecasts_df, panel).groupBy(*group_cols)
    return grouped.agg(
        count("*").alias("n_rows"),
        F.min(panel.time).alias("start_date"),
        F.max(panel.time).alias("end_date"),
        *alias_columns(error_metrics(actual, prediction)),
        F.sum(liquidity_profit(actual, prediction, key_rate)).alias("profit"),
        lit(key_rate).alias("key_rate"),
    )


def backtest(
    forecasts_df: DataFrame,
    num_blocks: int = 3,
    min_rows: int = 10,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Compute the accuracy report for consecutive time blocks of each series, without refitting.

    Blocks are equal in size, except that the last takes the remainder. Blocks shorter than ``min_rows`` are dropped.
    """
    block_size = greatest(floor(col("series_rows") / num_blocks), lit(min_rows))
    block_no = least(floor((col("row_no") - 1) / block_size) + 1, lit(num_blocks)).cast(
        "int"
    )
    blocks_df = add_row_numbers(
        filter_evaluable_rows(forecasts_df, panel), panel
    ).withColumn("block_no", block_no)
    return accuracy_report(blocks_df, [*panel.keys, "block_no"], panel=panel).filter(
        col("n_rows") >= min_rows
    )
