"""Ingestion jobs that clean raw inputs and write them as tables."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from ledgercast.operators import cleaning
from ledgercast.operators.features.covariates import DailyTable
from ledgercast.panel import LEDGER, Panel
from ledgercast.plans.ingest.feeds import STANDARD_FEED, FeedLayout, read_feed
from ledgercast.session import run_concurrently
from ledgercast.sources import landed, payloads
from ledgercast.sources.day_log import DayLog
from ledgercast.sources.files import read_table, write_table
from ledgercast.sources.storage import materialize
from ledgercast.sources.tables import AMOUNT_COLUMNS, SCHEMAS
from ledgercast.sources.versioned import VersionedTable, month_partition_expr

# The models cannot use a date that is missing any of these indicators.
REQUIRED_INDICATORS = (
    "digitalization_level",
    "population_density",
    "gdp_per_capita",
    "unemployment_rate",
    "trade_balance",
    "inflation_rate",
)


def preprocess(
    spark: SparkSession,
    source: str,
    output: str,
    layout: FeedLayout = FeedLayout(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Clean a raw CSV or Parquet table into a typed ledger with one row per series and date.

    ``layout`` specifies the date column and parsing options; ``panel`` specifies the key and target columns.
    Writes ``ledger.parquet``, ``quarantine.parquet`` and ``quality_report.json`` under ``output``.
    """
    feed = read_feed(spark, source, layout, panel)
    ledger, _ = run_concurrently(
        spark,
        lambda: write_table(feed.cleaned, f"{output}/ledger.parquet"),
        lambda: write_table(feed.rejected, f"{output}/quarantine.parquet"),
    )
    _write_cleaning_report(feed.parsed, ledger, source, output, panel)
    return ledger


def report_preprocessing(
    spark: SparkSession,
    source: str,
    output: str,
    layout: FeedLayout = FeedLayout(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Report what cleaning would do to a raw table, writing ``quality_report.json`` and nothing else."""
    feed = read_feed(spark, source, layout, panel)
    return _write_cleaning_report(feed.parsed, feed.cleaned, source, output, panel)


def _write_cleaning_report(
    parsed_df: DataFrame, ledger: DataFrame, source: str, output: str, panel: Panel
) -> DataFrame:
    value_columns = [name for name in ledger.columns if name not in panel.index]
    provenance = {
        "columns": lit(ledger.columns),
        "source": lit(source),
        "created_at": lit(datetime.now(timezone.utc)),
    }
    report = cleaning.cleaning_report(
        parsed_df, ledger, value_columns, panel
    ).withColumns(provenance)
    return write_table(report, f"{output}/quality_report.json")


def merge_feed(
    spark: SparkSession,
    feed: str,
    output: str,
    history: str | None = None,
    layout: FeedLayout = STANDARD_FEED,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Upsert the cleaned feed into the stored ledger ``<output>/ledger.versioned``.

    The first run initialises the table from ``history``; later runs rewrite only the affected month partitions. An
    interrupted run leaves the ledger unchanged. ``merge_action`` records how each row was affected by the last merge
    into its partition. The cleaned feed, quarantined rows and quality report are written to ``<output>/feed``.
    """
    table = VersionedTable(
        spark, f"{output}/ledger.versioned", month_partition_expr(panel.time)
    )
    if history is None and not table.exists():
        raise ValueError(
            f"{table.path} does not exist yet, so the history to start it from is needed."
        )
    cleaned_df = preprocess(spark, feed, f"{output}/feed", layout, panel)

    def merge(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return cleaning.upsert_rows(existing_df.drop("merge_action"), updates_df, panel)

    if table.exists():
        table.upsert(cleaned_df, merge)
    else:
        table.commit(merge(read_table(spark, history), cleaned_df))
    return table.read()


def check_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Assess every dropped ledger file, and list the refused ones in ``<output>/refused.csv``.

    ``files`` is a Parquet table with one row per file, or the folder that the files were dropped in.
    """
    status_df = materialize(
        landed.summarise_file_status(
            landed.parse_files(_scan_landed_files(spark, files))
        )
    )
    _write_rejected_files(status_df, output)
    return status_df


def load_files(spark: SparkSession, files: str, output: str) -> DataFrame:
    """Load all valid ledger files into ``<output>/rows.parquet`` and list the rejected ones in ``refused.csv``."""
    parsed_df = materialize(landed.parse_files(_scan_landed_files(spark, files)))
    rows_df, _ = run_concurrently(
        spark,
        lambda: write_table(
            landed.extract_file_rows(parsed_df).drop("date_text"),
            f"{output}/rows.parquet",
        ),
        lambda: _write_rejected_files(parsed_df, output),
    )
    return rows_df


def ingest_snapshots(
    spark: SparkSession, files: str, output: str, named_files: tuple[str, ...] = ()
) -> DataFrame:
    """Clean one dropped file per series into ``<output>/ledger.parquet``, keeping the last row of each day.

    A series' file is the one among ``named_files``, if that exists, and otherwise its newest snapshot. If it cannot be
    loaded, no older one stands in; ``sources.csv`` names each series' file and status. Rows without a valid day go to
    ``quarantine.parquet``, and ``quality_report.json`` counts what was kept.
    """
    landed_files = _scan_landed_files(spark, files)
    selected_files = landed.get_latest_files(landed_files).drop("size_bytes")
    if named_files:
        override_files = landed_files.filter(
            col("file_path").isin(*named_files)
        ).select(selected_files.columns)
        override_files = cleaning.deduplicate_latest(
            override_files, LEDGER.keys, "file_path"
        )
        selected_files = selected_files.join(
            override_files, "series_id", "left_anti"
        ).unionByName(override_files)
    parsed_df = materialize(
        landed.parse_files(landed_files.join(selected_files, "file_path", "left_semi"))
    )
    rows_df = landed.extract_file_rows(parsed_df)
    cleaned_df = cleaning.clean_ledger(
        rows_df.drop("date_text", "file_path"), "row_no"
    ).join(selected_files, "series_id")

    reject_reason = when(col("date_text").isNull(), "missing_date").otherwise(
        "invalid_date"
    )
    rejected_df = rows_df.filter(col(LEDGER.time).isNull()).withColumn(
        "reject_reason", reject_reason
    )
    sources_df = selected_files.join(
        parsed_df.select("series_id", "status"), "series_id", "left"
    ).fillna({"status": "no_snapshot"})
    ledger, *_ = run_concurrently(
        spark,
        lambda: write_table(cleaned_df, f"{output}/ledger.parquet"),
        lambda: write_table(rejected_df, f"{output}/quarantine.parquet"),
        lambda: write_table(sources_df, f"{output}/sources.csv"),
    )
    _write_cleaning_report(
        rows_df, ledger.select(*LEDGER.index, *AMOUNT_COLUMNS), files, output, LEDGER
    )
    return ledger


def _scan_landed_files(spark: SparkSession, files: str) -> DataFrame:
    if files.lower().endswith(".parquet"):
        return read_table(spark, files, SCHEMAS["landed_files"])
    return landed.scan_landing_area(spark, files)


def _write_rejected_files(files: DataFrame, output: str) -> None:
    rejected_df = files.filter(col("status") != "ok").select(
        "file_path", "series_id", "status"
    )
    write_table(rejected_df, f"{output}/refused.csv")


def build_quotes(
    spark: SparkSession,
    downloads: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Parse downloaded quote pages into the daily table ``<output>/quotes.csv`` and list the unreadable pages.

    The table covers the full date range of the quotes, unless ``first_day`` or ``last_day`` is given.
    """
    source = read_table(spark, downloads, SCHEMAS["source_payloads"])
    return _publish_download(
        payloads.parse_daily_quotes(source, first_day, last_day),
        source,
        "quotes",
        output,
    )


def build_indicators(
    spark: SparkSession,
    downloads: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Parse downloaded yearly indicators into the daily table ``<output>/indicator.csv`` and list unreadable payloads.

    The table covers all years that have a value, unless ``first_day`` or ``last_day`` is given.
    """
    source = read_table(spark, downloads, SCHEMAS["source_payloads"])
    return _publish_download(
        payloads.parse_daily_indicators(source, first_day, last_day),
        source,
        "indicator",
        output,
    )


def build_calendar(
    spark: SparkSession, downloads: str, tax_calendar: str, output: str
) -> DataFrame:
    """Build the daily table ``<output>/workdays.csv`` from working-day codes and tax deadlines."""
    source = read_table(spark, downloads, SCHEMAS["source_payloads"])
    calendar = payloads.parse_daily_calendar(
        source, read_table(spark, tax_calendar, SCHEMAS["tax_calendar"])
    )
    return _publish_download(calendar, source, "workdays", output)


def build_tax_dates(spark: SparkSession, downloads: str, output: str) -> DataFrame:
    """Extract deadlines from all calendar files into ``<output>/tax_dates.csv`` and list files with unknown layouts."""
    source = read_table(spark, downloads, SCHEMAS["source_payloads"])
    return _publish_download(payloads.tax_dates(source), source, "tax_dates", output)


def _publish_download(
    df: DataFrame, source: DataFrame, kind: str, output: str
) -> DataFrame:
    published_df, _ = run_concurrently(
        df.sparkSession,
        lambda: write_table(df, f"{output}/{kind}.csv"),
        lambda: write_table(
            payloads.find_unreadable_payloads(source, kind),
            f"{output}/unreadable_{kind}.csv",
        ),
    )
    return published_df


def assemble(
    spark: SparkSession,
    ledger: str,
    downloads: str,
    tax_calendar: str,
    rates: str,
    output: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Enrich the ledger with the calendar, indicators, index close and exchange rate, joined on the exact date.

    The dataset covers the whole ledger, unless ``first_day`` or ``last_day`` is given. The inner joins drop dates
    missing from any daily table. The daily tables and ``dataset.csv`` are written under ``output``.
    """
    dataset = read_table(spark, ledger, SCHEMAS["ledger_days"]).select(
        *LEDGER.index, *AMOUNT_COLUMNS
    )
    min_date, max_date = dataset.agg(F.min(LEDGER.time), F.max(LEDGER.time)).first()
    date_range = first_day or min_date, last_day or max_date

    def build_complete_indicators() -> DataFrame:
        complete_df = build_indicators(spark, downloads, output, *date_range).dropna(
            subset=REQUIRED_INDICATORS
        )
        return complete_df.drop("migration_balance")

    def build_exchange_rates() -> DataFrame:
        rates_by_date = read_table(spark, rates, SCHEMAS["macro_rates"]).groupBy(
            col("rate_date").alias("value_date")
        )
        latest_rates = rates_by_date.agg(
            max_by("usd_rate", "rate_seq").alias("usd_rate")
        )
        return write_table(latest_rates, f"{output}/exchange_rates.csv")

    daily_tables = run_concurrently(
        spark,
        lambda: build_calendar(spark, downloads, tax_calendar, output),
        build_complete_indicators,
        lambda: build_quotes(spark, downloads, output, *date_range).drop("quoted"),
        build_exchange_rates,
    )
    for table in daily_tables:
        dataset = DailyTable.latest(table, "value_date", table.columns[1:]).join_on_day(
            dataset, "inner"
        )
    return write_table(dataset, f"{output}/dataset.csv")


def export(
    spark: SparkSession, source: str, destination: str, schema: str | None = None
) -> DataFrame:
    """Export a table in the format of the destination's extension, overwriting any earlier export, and read it back."""
    if source.rstrip("/") == destination.rstrip("/"):
        raise ValueError("A table cannot be exported onto itself.")
    write_table(read_table(spark, source, schema), destination)
    return read_table(spark, destination, schema)


def archive_predictions(spark: SparkSession, source: str, log: str) -> DataFrame:
    """Append served predictions to the log partitioned by UTC date, deduplicating by ID, and return the full log."""
    archive = DayLog(spark, log)
    archive.append(read_table(spark, source, SCHEMAS["prediction_log"]))
    return archive.read()
