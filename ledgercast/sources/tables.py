"""The standard tables of a data directory, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgercast.sources.files import read_table

AMOUNT_COLUMNS = ("income", "outcome", "balance")
PREDICTOR_COLUMNS = (
    "planned_in",
    "planned_out",
    "payment_count",
    "fx_turnover",
    "credit_limit",
    "deposit_rate",
    "loan_rate",
    "is_payroll_day",
)
MEASURE_COLUMNS = (*AMOUNT_COLUMNS, *PREDICTOR_COLUMNS)
CATEGORICAL_COLUMNS = ("channel", "desk")

# Stored history before this date is the baseline that later days are monitored against.
MONITORING_START = date(2021, 7, 1)
# Cutover date from the stored history to the raw feed.
FEED_START = date(2021, 10, 1)

SCHEMAS = {
    "ledger_days": """
        series_id bigint, value_date date, income double, outcome double, balance double, planned_in double,
        planned_out double, payment_count int, fx_turnover double, credit_limit double, deposit_rate double,
        loan_rate double, is_payroll_day int, channel string, desk string""",
    "ledger_feed": """
        feed_seq bigint, series_id bigint, received_at timestamp, date_text string, income string, outcome string,
        balance string, channel string, desk string, memo string""",
    "landed_files": "file_path string, series_id bigint, modified_at timestamp, file_text string",
    "prediction_log": """
        prediction_id string, series_id bigint, created_at timestamp, model_name string, model_version string,
        model_stage_or_alias string, features string, prediction double, request_source string, actual double""",
    "actuals": "series_id bigint, prediction_id string, value_date date, actual double, reported_at timestamp",
    "baseline_predictions": "series_id bigint, value_date date, prediction double, actual double",
    "model_versions": """
        run_id string, series_id bigint, model_version bigint, run_name string, run_status string,
        start_time bigint, model_type string, gate_metric string, mae double, rmse double, mape double,
        aliases array<string>, promote_at timestamp, intercept double,
        model_inputs array<struct<feature: string, dtype: string, weight: double>>""",
    "score_requests": """
        request_id bigint, series_id bigint, received_at timestamp, endpoint string, pinned_version bigint,
        model_alias string, payload string""",
    "monitor_reports": """
        report_id bigint, series_id bigint, report_kind string, report_date date, created_at timestamp,
        report_status string, need_retrain boolean, reasons array<string>,
        metrics struct<row_count: bigint, mae_ratio: double, streak_days: int>""",
    "prediction_deliveries": """
        delivery_id bigint, delivered_at timestamp, forecast_id bigint, series_id bigint, created_at timestamp,
        prediction double""",
    "actual_deliveries": """
        delivery_id bigint, delivered_at timestamp, forecast_id bigint, actual double, reported_at timestamp""",
    "events": "event_id bigint, ts timestamp, user_id bigint, event_type string, value double, props string",
    "macro_rates": """
        rate_seq bigint, rate_date date, usd_rate double, overnight_rate double, inflation_nowcast double,
        is_auction_day double, publisher string""",
    "tax_calendar": "due_date date, tax_types array<string>",
    "source_payloads": "payload_id bigint, source_kind string, topic string, fetched_at timestamp, payload string",
}


def location(data_dir: str, name: str) -> str:
    """Return the path of a standard table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return read_table(spark, location(data_dir, name), SCHEMAS[name])
