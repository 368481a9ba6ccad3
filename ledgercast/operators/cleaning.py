"""Parse and deduplicate raw records into a typed ledger with one row per series and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from ledgercast.functions.calendar import to_utc_date
from ledgercast.functions.columns import alias_columns, named, require_columns
from ledgercast.functions.parsing import parse_day, parse_decimal
from ledgercast.operators.series import WHOLE_ROWS_FACTOR, repartition_if_large
from ledgercast.panel import LEDGER, Panel


def normalize_header(name: str) -> str:
    """Trim and lowercase a header, and replace its spaces with underscores."""
    return name.strip().lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Normalise all column names, and raise an error if that produces duplicates."""
    renamed_df = df.toDF(*map(normalize_header, df.columns))
    require_columns(renamed_df, [])
    return renamed_df


def parse_date_column(df: DataFrame, column: str) -> Column:
    """Convert a date, timestamp, string or numeric yyyyMMdd column to a date. Invalid values become null."""
    dtype = dict(df.dtypes)[column]
    if dtype == "timestamp":
        return to_utc_date(named(column))
    return (
        named(column).cast("date")
        if dtype in ("date", "timestamp_ntz")
        else parse_day(named(column).cast("string"))
    )


def find_numeric_text_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    """Find, in a single pass, the string columns whose non-null values are all numeric. Skip all-null columns."""
    string_cols = [
        name for name, dtype in df.dtypes if dtype == "string" and name not in exclude
    ]
    if not string_cols:
        return []
    numeric_checks = [
        bool_and(when(named(c).isNotNull(), parse_decimal(named(c)).isNotNull()))
        for c in string_cols
    ]
    return [
        name
        for name, is_numeric in zip(string_cols, df.agg(*numeric_checks).first())
        if is_numeric
    ]


def parse_raw_records(
    raw_df: DataFrame,
    date_column: str,
    amount_cols: Sequence[str],
    panel: Panel = LEDGER,
) -> DataFrame:
    """Parse the date into ``panel.time`` and string ``amount_cols`` into doubles. Unparseable values become null."""
    require_columns(raw_df, [*panel.keys, date_column, *amount_cols])
    dtypes = dict(raw_df.dtypes)
    parsed_amounts = {
        name: parse_decimal(named(name))
        for name in amount_cols
        if dtypes[name] == "string"
    }
    parsed_df = raw_df.withColumns(
        {panel.time: parse_date_column(raw_df, date_column), **parsed_amounts}
    )
    return parsed_df if date_column == panel.time else parsed_df.drop(date_column)


def get_rejected_records(raw_df: DataFrame, date_column: str) -> DataFrame:
    """Return the raw rows with a missing or invalid date, unchanged except for an added ``reject_reason``."""
    reason = when(named(date_column).isNull(), "missing_date").otherwise("invalid_date")
    return raw_df.filter(parse_date_column(raw_df, date_column).isNull()).withColumn(
        "reject_reason", reason
    )


def deduplicate_latest(
    df: DataFrame, keys: Sequence[str], sequence_col: str | Column, **aggregates: Column
) -> DataFrame:
    """Keep the row with the highest ``sequence_col`` per key, with optional ``aggregates`` over all of the key's rows.

    Uses an aggregation rather than a window, so a key with millions of revisions is reduced before the shuffle.
    """
    value_cols = [
        named(name)
        for name in df.columns
        if name not in keys and name not in aggregates
    ]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), sequence_col).alias("latest"),
        *alias_columns(aggregates),
    )
    return latest_df.select(*keys, "latest.*", *aggregates)


def clean_ledger(
    parsed_df: DataFrame, sequence_col: str, panel: Panel = LEDGER, **aggregates: Column
) -> DataFrame:
    """Drop rows with a null date and keep the latest record for each series and date."""
    return deduplicate_latest(
        parsed_df.filter(col(panel.time).isNotNull()),
        panel.index,
        sequence_col,
        **aggregates,
    )


def cleaning_report(
    parsed_df: DataFrame,
    cleaned_df: DataFrame,
    columns: Sequence[str],
    panel: Panel = LEDGER,
) -> DataFrame:
    """Report rejected, duplicate and retained row counts, null counts in ``columns`` and the date range per series."""
    before_df = parsed_df.groupBy(*panel.keys).agg(
        count("*").alias("rows_before"), count(panel.time).alias("dated")
    )
    null_counts = {
        f"missing_{name}": count_if(named(name).isNull()) for name in columns
    }
    after_df = cleaned_df.groupBy(*panel.keys).agg(
        count("*").alias("rows_after"),
        *alias_columns(null_counts),
        F.min(panel.time).alias("min_date"),
        F.max(panel.time).alias("max_date"),
    )
    counts = {
        name: coalesce(named(name), lit(0)) for name in ("rows_after", *null_counts)
    }
    return before_df.join(after_df, list(panel.keys), "left").select(
        *panel.keys,
        "rows_before",
        (col("rows_before") - col("dated")).alias("invalid_dates"),
        (col("dated") - counts["rows_after"]).alias("duplicated_dates"),
        *alias_columns(counts),
        "min_date",
        "max_date",
    )


def upsert_rows(
    existing_df: DataFrame, updates_df: DataFrame, panel: Panel = LEDGER
) -> DataFrame:
    """Upsert ``updates_df`` into ``existing_df`` and set each row's ``merge_action`` to inserted, updated or kept.

    An update overwrites the columns present in both tables, even with nulls. Other existing columns keep their
    values and are null on inserted rows.
    """
    value_cols = [name for name in existing_df.columns if name not in panel.index]
    update_cols = [name for name in value_cols if name in updates_df.columns]
    existing_df = repartition_if_large(
        existing_df, panel.index, updates_df, factor=WHOLE_ROWS_FACTOR
    )
    joined_df = existing_df.withColumn("_stored", lit(True)).join(
        updates_df.select(
            *panel.index, struct(*map(named, update_cols)).alias("_fresh")
        ),
        panel.index,
        "full",
    )
    has_update = col("_fresh").isNotNull()
    merged_cols = {name: named(name) for name in value_cols}
    merged_cols.update(
        {
            name: when(has_update, col("_fresh")[name]).otherwise(named(name))
            for name in update_cols
        }
    )
    action = (
        when(~has_update, "kept").when(col("_stored"), "updated").otherwise("inserted")
    )
    return joined_df.select(
        *panel.index, *alias_columns(merged_cols), action.alias("merge_action")
    )


def reconcile(
    ledger_df: DataFrame,
    inflow_col: str = "income",
    outflow_col: str = "outcome",
    tolerance: float = 1e-6,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Compute daily ``net_flow`` and flag a ``mismatch`` with the stored target. The flag is null if either is null."""
    net_flow = named(inflow_col) - named(outflow_col)
    mismatch = F.abs(net_flow - col(panel.target)) > tolerance
    return ledger_df.select(
        *panel.index,
        net_flow.alias("net_flow"),
        panel.target,
        mismatch.alias("mismatch"),
    )
