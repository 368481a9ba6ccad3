"""Readers for covariate tables and tax calendars in common input formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgercast.operators.features.covariates import DailyTable, SideInputs
from ledgercast.sources.files import infer_format, read_table
from ledgercast.sources.payloads import tax_dates, find_unreadable_payloads
from ledgercast.sources.storage import is_file
from ledgercast.sources.tables import load


def read_side_inputs(
    spark: SparkSession, covariates: str | None, tax_calendar: str | None
) -> SideInputs:
    """Read the covariates and tax deadlines from the given paths."""
    return SideInputs(
        read_covariates(spark, covariates), read_tax_days(spark, tax_calendar)
    )


def load_standard_side_inputs(spark: SparkSession, data_dir: str) -> SideInputs:
    """Load the market rates and tax deadlines from the standard tables."""
    rates = load(spark, data_dir, "macro_rates")
    deadlines = load(spark, data_dir, "tax_calendar")
    return SideInputs(DailyTable.covariates(rates), DailyTable.events(deadlines))


def read_covariates(spark: SparkSession, path: str | None) -> DailyTable | None:
    """Read covariates keyed by ``rate_date``, ``value_date`` or ``date``, if a path is given.

    If present, ``rate_seq`` determines the latest revision for each date.
    """
    if path is None:
        return None
    df = read_table(spark, path)
    date_column = _first_existing_column(df, ("rate_date", "value_date", "date"))
    return DailyTable.covariates(
        df, date_column, "rate_seq" if "rate_seq" in df.columns else None
    )


def read_tax_days(spark: SparkSession, path: str | None) -> DailyTable | None:
    """Read tax deadlines from a JSON file or a table's ``due_date``, ``date`` or only column, if a path is given."""
    if path is None:
        return None
    if infer_format(path) == "json" and is_file(spark, path):
        payload = spark.read.text(path, wholetext=True).select(
            lit(0).alias("payload_id"),
            lit("tax_dates").alias("source_kind"),
            lit(path).alias("topic"),
            col("value").alias("payload"),
        )
        if not find_unreadable_payloads(payload, "tax_dates").isEmpty():
            raise ValueError(
                f"{path} is neither a list of dates nor an object that holds one."
            )
        return DailyTable.events(tax_dates(payload))
    df = read_table(spark, path)
    return DailyTable.events(df, _first_existing_column(df, ("due_date", "date")))


def _first_existing_column(df: DataFrame, candidates: tuple[str, ...]) -> str:
    matches = (
        df.columns
        if len(df.columns) == 1
        else [name for name in candidates if name in df.columns]
    )
    if not matches:
        raise ValueError(
            f"Expected a date column among {candidates}, found {df.columns}"
        )
    return matches[0]
