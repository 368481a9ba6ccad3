"""Resumable, staged pipeline that trains a model on downloaded quotes, indicators and calendars."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgercast.functions.columns import named, require_columns
from ledgercast.functions.metrics import KEY_RATE, liquidity_profit
from ledgercast.operators.evaluation import accuracy_report
from ledgercast.operators.features.covariates import SideInputs
from ledgercast.operators.features.research import FLOWS, research_features
from ledgercast.operators.features.scaling import apply_scaling, fit_scaling
from ledgercast.operators.models.fitting import can_train, fit_best_model
from ledgercast.operators.models.forecaster import get_training_partitions
from ledgercast.operators.models.search import SearchSettings
from ledgercast.panel import LEDGER
from ledgercast.plans.ingest.jobs import assemble
from ledgercast.plans.side_inputs import read_tax_days
from ledgercast.plans.stages import run_stage
from ledgercast.sources.files import read_table, write_table
from ledgercast.sources.storage import write_json

# Columns of the assembled dataset that are used as covariates.
COVARIATES = (
    "digitalization_level",
    "age_0_14",
    "age_15_64",
    "age_65_plus",
    "population_density",
    "consumer_confidence_index",
    "gdp_per_capita",
    "unemployment_rate",
    "trade_balance",
    "inflation_rate",
    "close",
    "usd_rate",
)
# The model's 28 research features: lags and moving averages of all flows, five seasonal features and two market prices.
SELECTED_FEATURES = (
    *(f"{flow}_lag{days}" for days in (1, 2, 3, 7) for flow in FLOWS),
    *(f"{flow}_ma{days}" for days in (3, 7, 30) for flow in FLOWS),
    *(
        "month",
        "day_of_week_cos",
        "month_sin",
        "month_cos",
        "dow_0",
        "close",
        "usd_rate",
    ),
)


def train_on_downloads(
    spark: SparkSession,
    ledger: str,
    downloads: str,
    tax_calendar: str,
    rates: str,
    workspace: str,
    features: tuple[str, ...] = SELECTED_FEATURES,
    first_day: date | None = None,
    last_day: date | None = None,
    key_rate: float = KEY_RATE,
    search: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Assemble the dataset, build research features, train on the selected ones, and compute the forecasts' profit.

    Returns every row used, with its ``features``, ``split``, target, ``prediction`` and ``profit``. The result is empty
    if no series is long enough to train on. Each stage reads the previous stage's output under ``workspace`` and is
    skipped if its inputs and settings are unchanged.
    """
    stage = partial(run_stage, spark, workspace)
    sources = (ledger, downloads, tax_calendar, rates)
    date_range = (first_day, last_day)
    dataset_dir = stage(
        "assemble",
        lambda folder: assemble(spark, *sources, folder, *date_range),
        sources,
        date_range,
    )
    features_dir = stage(
        "features",
        partial(_build_features, spark, f"{dataset_dir}/dataset.csv", tax_calendar),
        settings=[dataset_dir],
    )
    selection_dir = stage(
        "choose",
        partial(_select_features, spark, features_dir, features),
        settings=[features_dir, features],
    )
    settings = [selection_dir, key_rate, search, get_training_partitions(spark)]
    training_dir = stage(
        "train",
        partial(_train_model, spark, selection_dir, features, key_rate, search),
        settings=settings,
    )
    return read_table(spark, f"{training_dir}/forecasts.parquet")


def _build_features(
    spark: SparkSession, dataset: str, tax_calendar: str, folder: str
) -> None:
    numeric_schema = ", ".join(f"{name} double" for name in (*FLOWS, *COVARIATES))
    df = read_table(
        spark, dataset, f"series_id bigint, value_date date, {numeric_schema}"
    )
    scaling = write_table(
        fit_scaling(df, LEDGER.keys, COVARIATES), f"{folder}/scaling.parquet"
    )
    side_inputs = SideInputs(tax_days=read_tax_days(spark, tax_calendar))
    features_df = research_features(
        apply_scaling(df, scaling, LEDGER.keys), side_inputs, own_covariates=COVARIATES
    )
    write_table(features_df, f"{folder}/research_features.parquet")


def _select_features(
    spark: SparkSession, built: str, features: tuple[str, ...], folder: str
) -> None:
    df = read_table(spark, f"{built}/research_features.parquet")
    require_columns(df, features)
    write_table(
        df.select(*LEDGER.index, *map(named, features), LEDGER.target),
        f"{folder}/chosen_features.parquet",
    )


def _train_model(
    spark: SparkSession,
    chosen: str,
    features: tuple[str, ...],
    key_rate: float,
    search: SearchSettings,
    folder: str,
) -> None:
    df = read_table(spark, f"{chosen}/chosen_features.parquet")
    if can_train(df):
        best_fit = fit_best_model(df, features, search)
        best_fit.model.save(spark, f"{folder}/model")
        write_json(spark, f"{folder}/search_report.json", best_fit.search.summary())
        forecasts = best_fit.model.predict(best_fit.rows)
    else:
        forecasts = df.limit(0).withColumns(
            {"split": lit("train"), "prediction": lit(0.0)}
        )
    profit = liquidity_profit(col(LEDGER.target), col("prediction"), key_rate).alias(
        "profit"
    )
    results = forecasts.select(
        *LEDGER.index,
        *map(named, features),
        "split",
        LEDGER.target,
        "prediction",
        profit,
    )
    results = write_table(results, f"{folder}/forecasts.parquet")
    write_table(
        accuracy_report(results, [*LEDGER.keys, "split"], key_rate),
        f"{folder}/metrics.parquet",
    )
