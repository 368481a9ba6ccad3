"""Read raw ledger feeds with varying column names and types."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    struct,
)

from ledgercast.functions.columns import named, require_columns
from ledgercast.operators import cleaning
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.files import infer_format, read_table
from ledgercast.sources.tables import AMOUNT_COLUMNS

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeedLayout:
    """Parsing options for a raw table, applied after its column names are normalised.

    The target and ``amounts`` are parsed as numbers, and invalid values become null. If ``amounts`` is None, every
    string column with only numeric values is converted. Deduplication keeps the row with the highest
    ``sequence_column`` per series and date or, if that column is missing, the last row in file order. ``ignored``
    columns are dropped from the ledger, and ``single_series`` adds a constant key for input that has none.
    """

    date_column: str = "date_text"
    sequence_column: str = "feed_seq"
    amounts: tuple[str, ...] | None = None
    ignored: tuple[str, ...] = ()
    single_series: bool = False


STANDARD_FEED = FeedLayout(amounts=AMOUNT_COLUMNS, ignored=("received_at", "memo"))


@dataclass(frozen=True)
class ParsedFeed:
    """All parsed rows, the raw rows rejected for a missing or invalid date, and the latest row per series and date."""

    parsed: DataFrame
    rejected: DataFrame
    cleaned: DataFrame


def read_feed(
    spark: SparkSession,
    source: str,
    layout: FeedLayout = FeedLayout(),
    panel: Panel = LEDGER,
) -> ParsedFeed:
    """Read a CSV or Parquet feed. Raise an error if column names collide or a key or date column is missing."""
    infer_format(source, ("csv", "parquet"))
    raw_df = cleaning.normalize_column_names(
        read_table(spark, source, infer_types=False)
    )
    date_column, sequence_column = map(
        cleaning.normalize_header, (layout.date_column, layout.sequence_column)
    )
    if layout.single_series:
        raw_df = raw_df.withColumns({key: lit(0).cast("bigint") for key in panel.keys})
    require_columns(raw_df, [*panel.keys, date_column])
    if panel.target not in raw_df.columns:
        log.warning(
            "%s has no target column %r among %s", source, panel.target, raw_df.columns
        )

    selected_df, amount_columns = raw_df.drop(*layout.ignored), layout.amounts
    if amount_columns is None:
        amount_columns = cleaning.find_numeric_text_columns(
            selected_df, [*panel.keys, date_column, sequence_column]
        )
    numeric_columns = [
        name
        for name in selected_df.columns
        if name in amount_columns or name == panel.target
    ]
    parsed_df = cleaning.parse_raw_records(
        selected_df.withColumn("_arrival", _arrival(selected_df, sequence_column)),
        date_column,
        numeric_columns,
        panel,
    )
    cleaned_df = cleaning.clean_ledger(parsed_df, "_arrival", panel)
    return ParsedFeed(
        parsed_df.drop("_arrival"),
        cleaning.get_rejected_records(raw_df, date_column),
        cleaned_df.drop("_arrival"),
    )


def _arrival(raw_df: DataFrame, sequence_column: str) -> Column:
    if sequence_column not in raw_df.columns:
        return struct(
            input_file_name(), input_file_block_start(), monotonically_increasing_id()
        )
    if dict(raw_df.dtypes)[sequence_column] == "string":
        return struct(named(sequence_column).try_cast("bigint"), named(sequence_column))
    return named(sequence_column)
