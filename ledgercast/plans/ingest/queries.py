"""Ingestion queries over the standard tables."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
)

from ledgercast.operators.cleaning import reconcile
from ledgercast.panel import LEDGER
from ledgercast.plans.ingest import jobs
from ledgercast.plans.ingest.feeds import STANDARD_FEED
from ledgercast.session import run_concurrently
from ledgercast.sources import landed
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import (
    AMOUNT_COLUMNS,
    CATEGORICAL_COLUMNS,
    SCHEMAS,
    load,
    location,
)

# Inclusive date range of the standard modelling dataset.
DATASET_SPAN = date(2017, 1, 1), date(2021, 12, 31)


def preprocess_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw feed into a typed ledger, keeping the latest record per series and date."""
    feed_path = location(data_dir, "ledger_feed")
    output = new_run_dir(spark, "preprocess")
    ledger = jobs.preprocess(spark, feed_path, output, STANDARD_FEED)
    return ledger.select(
        *LEDGER.index, *AMOUNT_COLUMNS, *CATEGORICAL_COLUMNS, "feed_seq"
    )


def preprocess_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rejected, superseded and retained row counts, missing values and the date range for each series."""
    feed_path = location(data_dir, "ledger_feed")
    output = new_run_dir(spark, "preprocess-report")
    report = jobs.report_preprocessing(spark, feed_path, output, STANDARD_FEED)
    return report.drop("missing_feed_seq", "columns", "source", "created_at")


def merge_ledger_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed's new rows and late-arriving corrections into the stored ledger and return the result."""
    feed_path = location(data_dir, "ledger_feed")
    history_path = location(data_dir, "ledger_days")
    return jobs.merge_feed(spark, feed_path, new_run_dir(spark, "merge"), history_path)


def reconcile_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each balance as income minus outcome and flag mismatches with the stored balance."""
    return reconcile(load(spark, data_dir, "ledger_days"))


def check_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed file and report the rejection reason for those that cannot be loaded."""
    return jobs.check_files(
        spark, location(data_dir, "landed_files"), new_run_dir(spark, "check-files")
    )


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid CSV and JSON files into one typed table."""
    return jobs.load_files(
        spark, location(data_dir, "landed_files"), new_run_dir(spark, "load-files")
    )


def infer_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which columns of each valid file are numeric, and each column's modelling role."""
    return landed.infer_file_columns(
        landed.parse_files(load(spark, data_dir, "landed_files"))
    )


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest usable ledger file for each series, preferring the standard file name."""
    return landed.get_latest_files(load(spark, data_dir, "landed_files"))


def ingest_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from each series' latest landed file, with each record's source file and row number."""
    ledger = jobs.ingest_snapshots(
        spark, location(data_dir, "landed_files"), new_run_dir(spark, "snapshots")
    )
    return ledger.select(
        *LEDGER.index, *AMOUNT_COLUMNS, "file_path", "modified_at", "row_no"
    )


def ledger_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger as Parquet, CSV and JSON, then read the exports back and union them."""
    source = location(data_dir, "ledger_days")
    output = new_run_dir(spark, "export")

    def round_trip(file_format: str) -> DataFrame:
        exported_df = jobs.export(
            spark, source, f"{output}/ledger.{file_format}", SCHEMAS["ledger_days"]
        )
        return exported_df.select(lit(file_format).alias("file_format"), "*")

    exports = run_concurrently(
        spark,
        *[
            partial(round_trip, file_format)
            for file_format in ("parquet", "csv", "json")
        ],
    )
    return reduce(DataFrame.unionByName, exports)


def archive_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive deduplicated predictions by UTC date and return summary statistics for each date."""
    archived_df = jobs.archive_predictions(
        spark, location(data_dir, "prediction_log"), new_run_dir(spark, "archive")
    )
    return archived_df.groupBy("log_date").agg(
        count("*").alias("n_rows"),
        count_distinct("series_id").alias("n_series"),
        count_if(col("prediction").isNull()).alias("n_missing"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
        F.sum(coalesce(octet_length("features"), lit(0))).alias("feature_bytes"),
    )


def quotes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-free daily series of index closing prices from the downloaded pages."""
    return jobs.build_quotes(
        spark,
        location(data_dir, "source_payloads"),
        new_run_dir(spark, "quotes"),
        *DATASET_SPAN,
    )


def indicators_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a wide daily table from the downloaded yearly economic indicators."""
    downloads_path = location(data_dir, "source_payloads")
    return jobs.build_indicators(
        spark, downloads_path, new_run_dir(spark, "indicators"), *DATASET_SPAN
    )


def workday_tax_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily working-day calendar with one deadline flag per tax type."""
    downloads_path = location(data_dir, "source_payloads")
    tax_path = location(data_dir, "tax_calendar")
    return jobs.build_calendar(
        spark, downloads_path, tax_path, new_run_dir(spark, "calendar")
    )


def read_tax_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tax deadlines from downloaded calendar files in any supported layout."""
    return jobs.build_tax_dates(
        spark, location(data_dir, "source_payloads"), new_run_dir(spark, "tax-dates")
    )


def assemble_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the modelling dataset by joining the ledger to the calendar, indicators, index close and exchange rate."""
    input_paths = [
        location(data_dir, name)
        for name in ("ledger_days", "source_payloads", "tax_calendar", "macro_rates")
    ]
    return jobs.assemble(
        spark, *input_paths, new_run_dir(spark, "dataset"), *DATASET_SPAN
    )
