"""Chronological splits. Each series is split independently, so no model trains on that series' future rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    lit,
    row_number,
    sequence,
    try_divide,
    when,
)

from ledgercast.panel import LEDGER, Panel

VALIDATION_FRACTION = 0.2
DEFAULT_FOLDS = 5
MIN_THREE_WAY_ROWS = 5


def filter_labelled(df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Return the rows with a non-null target."""
    return df.filter(col(panel.target).isNotNull())


def add_row_numbers(df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Add ``row_no``, the 1-based position in date order, and ``series_rows``, the row count of the series."""
    return df.withColumns(
        {
            "row_no": row_number().over(panel.ordered).cast("bigint"),
            "series_rows": F.count("*").over(panel.whole),
        }
    )


def take_rows_per_series(
    df: DataFrame, count: int, latest: bool = True, panel: Panel = LEDGER
) -> DataFrame:
    """Return the last (or first) ``count`` rows of each series. Spark applies the limit before the shuffle."""
    order = desc(panel.time) if latest else asc(panel.time)
    ranked_df = df.withColumn("_place", row_number().over(panel.whole.orderBy(order)))
    return ranked_df.filter(col("_place") <= count).drop("_place")


def is_before_holdout(validation_fraction: float = VALIDATION_FRACTION) -> Column:
    """Return whether a row precedes the holdout set; always true for the first row of a series.

    Requires the columns from :func:`add_row_numbers`.
    """
    if not 0 <= validation_fraction < 1:
        raise ValueError("The validation share must be at least 0 and below 1.")
    return col("row_no") <= _fraction_to_row_count(1 - validation_fraction)


def holdout_split(validation_fraction: float = VALIDATION_FRACTION) -> Column:
    """Assign rows to train or validation; null for a single-row series.

    Requires the columns from :func:`add_row_numbers`.
    """
    return when(
        col("series_rows") >= 2,
        when(is_before_holdout(validation_fraction), "train").otherwise("validation"),
    )


def three_way_split(
    validation_fraction: float = VALIDATION_FRACTION,
    test_fraction: float = VALIDATION_FRACTION,
) -> Column:
    """Assign rows to train, validation or test; null for a series with fewer than five rows.

    Requires the columns from :func:`add_row_numbers`.
    """
    if (
        min(validation_fraction, test_fraction) <= 0
        or validation_fraction + test_fraction >= 0.8
    ):
        raise ValueError(
            "The validation and test shares must be positive and together below 0.8."
        )
    validation_rows = _fraction_to_row_count(validation_fraction)
    test_rows = _fraction_to_row_count(test_fraction)
    rows_after = col("series_rows") - col("row_no")
    split_expr = (
        when(rows_after < test_rows, "test")
        .when(rows_after < test_rows + validation_rows, "validation")
        .otherwise("train")
    )
    return when(col("series_rows") >= MIN_THREE_WAY_ROWS, split_expr)


def horizon_split(horizon: int = 1) -> Column:
    """Assign the last ``horizon`` rows to validation and the rest to train; null if no training rows would remain.

    Requires the columns from :func:`add_row_numbers`.
    """
    rows_after = col("series_rows") - col("row_no")
    return when(
        col("series_rows") > horizon,
        when(rows_after < horizon, "validation").otherwise("train"),
    )


def split_labelled(
    df: DataFrame, split_expr: Column, panel: Panel = LEDGER
) -> DataFrame:
    """Return the labelled rows with ``split_expr`` as the ``split`` column, dropping series too short to split."""
    split_df = add_row_numbers(filter_labelled(df, panel), panel).withColumn(
        "split", split_expr
    )
    return split_df.filter(col("split").isNotNull()).drop("row_no", "series_rows")


def filter_split(split_df: DataFrame, split: str) -> DataFrame:
    """Return the rows in the given ``split``."""
    return split_df.filter(col("split") == split)


def split_train_rows(
    split_df: DataFrame, output_col: str, split_expr: Column, panel: Panel = LEDGER
) -> DataFrame:
    """Add a nested split of the train rows as ``output_col``, which is null for all other rows."""
    is_train = col("split") == "train"
    renumbered_df = add_row_numbers(split_df, panel).withColumn(
        "series_rows", count_if(is_train).over(panel.whole)
    )
    return renumbered_df.withColumn(output_col, when(is_train, split_expr)).drop(
        "row_no", "series_rows"
    )


def get_pre_holdout_rows(
    df: DataFrame,
    validation_fraction: float = VALIDATION_FRACTION,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Return the labelled rows before the holdout set, which feature selection can use without leakage."""
    return (
        add_row_numbers(filter_labelled(df, panel), panel)
        .filter(is_before_holdout(validation_fraction))
        .drop("row_no", "series_rows")
    )


def fold_train_size(
    fold: Column, series_rows: Column, num_folds: int = DEFAULT_FOLDS
) -> Column:
    """Return a series' number of training rows in the given 0-based expanding-window ``fold``."""
    return series_rows - (num_folds - fold) * floor(series_rows / (num_folds + 1))


def fold_block(
    row_no: Column, series_rows: Column, num_folds: int = DEFAULT_FOLDS
) -> Column:
    """Return a row's block index, from 0 to ``num_folds``. Fold i trains on blocks 0 to i and tests on block i + 1.

    The index is null for a series with fewer rows than blocks.
    """
    blocks_after = floor(
        try_divide(series_rows - row_no, floor(series_rows / (num_folds + 1)))
    )
    return when(
        series_rows > num_folds, greatest(num_folds - blocks_after, lit(0))
    ).cast("int")


def expand_folds(
    df: DataFrame, num_folds: int = DEFAULT_FOLDS, panel: Panel = LEDGER
) -> DataFrame:
    """Replicate each labelled row for every expanding-window ``fold`` that uses it, with ``fold_role`` train or test."""
    block = fold_block(col("row_no"), col("series_rows"), num_folds)
    blocks_df = (
        add_row_numbers(filter_labelled(df, panel), panel)
        .withColumn("block", block)
        .filter(col("series_rows") > num_folds)
    )
    fold_ids = sequence(greatest(col("block") - 1, lit(0)), lit(num_folds - 1))
    role = when(col("block") <= col("fold"), "train").otherwise("test")
    return (
        blocks_df.withColumn("fold", explode(fold_ids))
        .withColumn("fold_role", role)
        .drop("block")
    )


def _fraction_to_row_count(fraction: float) -> Column:
    return greatest(floor(col("series_rows") * fraction), lit(1))
