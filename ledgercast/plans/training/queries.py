"""Training and evaluation queries over the standard tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgercast.ml.bundle import bundle_signature
from ledgercast.operators.evaluation import accuracy_report, backtest, daily_profits
from ledgercast.operators.features.builder import FeatureState
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.splits import add_row_numbers
from ledgercast.panel import LEDGER
from ledgercast.plans.features.jobs import build_feature_table
from ledgercast.plans.ingest.jobs import merge_feed
from ledgercast.plans.ingest.queries import DATASET_SPAN
from ledgercast.plans.serving import jobs as serving
from ledgercast.plans.side_inputs import read_side_inputs, load_standard_side_inputs
from ledgercast.plans.training.downloads import train_on_downloads
from ledgercast.session import run_concurrently
from ledgercast.sources.files import create_empty_table, read_table
from ledgercast.sources.storage import read_json, new_run_dir
from ledgercast.sources.tables import PREDICTOR_COLUMNS, load, location

HOLDOUT_PANEL = replace(LEDGER, target="actual")


def train_from_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 28 research features from the downloaded sources and return the forecast and profit per day used."""
    sources = [
        location(data_dir, name)
        for name in ("ledger_days", "source_payloads", "tax_calendar", "macro_rates")
    ]
    first_day, last_day = DATASET_SPAN
    return train_on_downloads(
        spark,
        *sources,
        new_run_dir(spark, "downloads"),
        first_day=first_day,
        last_day=last_day,
    )


def daily_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the simulated profit of placing and covering liquidity based on each holdout forecast."""
    return daily_profits(
        load(spark, data_dir, "baseline_predictions"), panel=HOLDOUT_PANEL
    )


def accuracy_profit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report forecast accuracy and total profit per series over the holdout period."""
    report = accuracy_report(
        load(spark, data_dir, "baseline_predictions"),
        HOLDOUT_PANEL.keys,
        panel=HOLDOUT_PANEL,
    )
    return report.drop("start_date", "end_date")


def backtest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report holdout forecast accuracy per series over three consecutive time windows."""
    return backtest(
        load(spark, data_dir, "baseline_predictions"), panel=HOLDOUT_PANEL
    ).drop("profit", "key_rate")


def naive_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and profit for a seven-row trailing mean baseline, excluding the models' warm-up period."""
    features = Lookback(lags=(), windows=(7,)).over_rows(
        add_row_numbers(load(spark, data_dir, "ledger_days"))
    )
    forecasts = features.withColumnRenamed("target_rolling_mean_7", "prediction")
    report = accuracy_report(
        forecasts.filter(col("row_no") > Lookback().depth), LEDGER.keys
    )
    return report.select("series_id", "n_rows", "mae", "rmse", "mape", "profit")


def _get_side_input_paths(data_dir: str) -> tuple[str, str]:
    return location(data_dir, "macro_rates"), location(data_dir, "tax_calendar")


def _build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    side_inputs = load_standard_side_inputs(spark, data_dir)
    return FeatureState.fit(side_inputs).training_rows(
        load(spark, data_dir, "ledger_days"), side_inputs
    )
