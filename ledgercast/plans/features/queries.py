"""Feature engineering queries over the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgercast.functions.calendar import (
    calendar_fields,
    cyclical_fields,
    rule_flags,
    weekday_flags,
)
from ledgercast.functions.columns import alias_columns
from ledgercast.operators import splits
from ledgercast.operators.features.covariates import DailyTable
from ledgercast.operators.features.history import (
    Lookback,
    day_lags,
    densify,
    moving_averages,
)
from ledgercast.panel import LEDGER
from ledgercast.plans.features import jobs
from ledgercast.plans.ingest.feeds import STANDARD_FEED
from ledgercast.plans.ingest.jobs import preprocess
from ledgercast.session import run_concurrently
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import (
    CATEGORICAL_COLUMNS,
    FEED_START,
    PREDICTOR_COLUMNS,
    load,
    location,
)


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from ledger rows with complete lag, rolling, calendar, tax and covariate features."""
    ledger_path, rates_path, tax_path = (
        location(data_dir, name)
        for name in ("ledger_days", "macro_rates", "tax_calendar")
    )
    return jobs.build_feature_table(
        spark,
        ledger_path,
        new_run_dir(spark, "features"),
        "train",
        rates_path,
        tax_path,
    )


def build_features_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build inference features for every cleaned feed row, using saved state fitted on data from before the feed."""
    feed_path, rates_path, tax_path = (
        location(data_dir, name)
        for name in ("ledger_feed", "macro_rates", "tax_calendar")
    )
    output = new_run_dir(spark, "inference")
    run_concurrently(
        spark,
        lambda: jobs.fit_feature_state(
            spark, f"{output}/feature_state.json", rates_path, fit_before=FEED_START
        ),
        lambda: preprocess(spark, feed_path, output, STANDARD_FEED),
    )
    features = jobs.build_feature_table(
        spark, f"{output}/ledger.parquet", output, "inference", rates_path, tax_path
    )
    return features.drop(LEDGER.target)


def build_research_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 38 research features on a gap-free daily calendar, with the balance as the target."""
    input_paths = [
        location(data_dir, name)
        for name in ("ledger_days", "macro_rates", "tax_calendar")
    ]
    return jobs.build_research_table(
        spark, *input_paths, new_run_dir(spark, "research")
    )


def build_intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build lag, rolling and calendar features over all events as one series, keeping the last row per timestamp."""
    events = load(spark, data_dir, "events")
    return jobs.build_intraday_table(
        events, new_run_dir(spark, "intraday"), "ts", "value", "event_id"
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row-based lags, rolling means and rolling standard deviations of the balance for every ledger row."""
    lookback = Lookback()
    return lookback.over_rows(load(spark, data_dir, "ledger_days")).select(
        *LEDGER.index, *lookback.names
    )


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar fields, cyclical encodings, rule flags and the tax deadline flag for every ledger row."""
    date_col = col(LEDGER.time)
    tax_days = DailyTable.events(load(spark, data_dir, "tax_calendar"))
    return tax_days.flag(load(spark, data_dir, "ledger_days"), "is_tax_day").select(
        *LEDGER.index,
        *alias_columns(
            {
                **calendar_fields(date_col),
                **weekday_flags(date_col),
                **rule_flags(date_col),
            }
        ),
        "is_tax_day",
        *alias_columns(cyclical_fields(date_col)),
    )


def asof_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each ledger row to the latest market covariates available as of its date."""
    rates = DailyTable.covariates(load(spark, data_dir, "macro_rates"))
    return rates.join_as_of(
        load(spark, data_dir, "ledger_days").select(*LEDGER.index), day_as="rate_date"
    )


def standardize_own_covariates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the ledger's non-target numeric columns per series, leaving flags and constants unchanged."""
    scaled = jobs.standardize_columns(
        spark, location(data_dir, "ledger_days"), new_run_dir(spark, "scaling")
    )
    return scaled.drop(LEDGER.target, *CATEGORICAL_COLUMNS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null predictor values with each series' training medians."""
    return jobs.impute_medians(
        spark,
        location(data_dir, "ledger_days"),
        new_run_dir(spark, "imputation"),
        PREDICTOR_COLUMNS,
    )


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled row to a chronological two-way holdout split and a train/validation/test split."""
    return splits.add_row_numbers(
        splits.filter_labelled(load(spark, data_dir, "ledger_days"))
    ).select(
        *LEDGER.index,
        "row_no",
        splits.holdout_split().alias("holdout"),
        splits.three_way_split().alias("split"),
    )


def expanding_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five expanding-window cross-validation folds per series, with one row per fold and date."""
    folds = splits.expand_folds(load(spark, data_dir, "ledger_days"))
    return folds.select("series_id", "fold", "value_date", "fold_role")
