"""Restore dates and targets to a feature file that was stored without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, desc, row_number

from ledgercast.panel import LEDGER, Panel


def align_labels_from_end(
    features_df: DataFrame, source_df: DataFrame, order_col: str, panel: Panel = LEDGER
) -> tuple[DataFrame, DataFrame]:
    """Join each series' m feature rows, sorted by ``order_col``, to its last m source rows by position.

    Feature generation only drops leading rows, so both sides align when numbered from the end. Returns the
    labelled rows and the series rejected for having more feature rows than source rows.
    """

    def add_reverse_row_number(df: DataFrame, column: str) -> DataFrame:
        return df.withColumn(
            "_from_end", row_number().over(panel.whole.orderBy(desc(column)))
        )

    labels_df = add_reverse_row_number(
        source_df.select(*panel.index, panel.target), panel.time
    )
    joined_df = add_reverse_row_number(
        features_df.drop(panel.time, panel.target), order_col
    ).join(labels_df, [*panel.keys, "_from_end"], "left")
    is_unmatched = col(panel.time).isNull()
    flagged_df = joined_df.withColumn(
        "_refused", bool_or(is_unmatched).over(panel.whole)
    )
    rejected_df = (
        joined_df.filter(is_unmatched)
        .groupBy(*panel.keys)
        .agg(count("*").alias("surplus_rows"))
    )
    return (
        flagged_df.filter(~col("_refused")).drop("_from_end", "_refused"),
        rejected_df,
    )
