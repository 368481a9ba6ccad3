"""Jobs that update the stored model registry, and jobs that score with registered models and log the predictions.

Jobs that build features take the lags, windows and scaling from each model. They require the ``covariates`` and
``tax_calendar`` that the models were fitted with, and report any that are missing.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, when

from ledgercast.functions.calendar import utc_midnight
from ledgercast.ml.bundle import load_bundle, with_side_inputs
from ledgercast.operators.evaluation import accuracy_report
from ledgercast.operators.models import registry as versions
from ledgercast.operators.models import scoring
from ledgercast.operators.models.external import load_model
from ledgercast.operators.models.registry import CHAMPION_ALIAS, SERIES_KEY
from ledgercast.panel import LEDGER
from ledgercast.plans.side_inputs import read_side_inputs
from ledgercast.session import run_concurrently
from ledgercast.sources.day_log import DayLog
from ledgercast.sources.files import create_empty_table, read_table, write_table
from ledgercast.sources.storage import absolute, exists, materialize
from ledgercast.sources.tables import SCHEMAS
from ledgercast.sources.versioned import VersionedTable, hash_partition_expr

# A new registry is hash-partitioned by series into this many buckets. A commit rewrites only the affected buckets.
REGISTRY_BUCKETS_KEY = "spark.ledgercast.registryBuckets"
DEFAULT_BUCKETS = 16


def open_registry(
    spark: SparkSession,
    registry: str,
    seed: str | None = None,
    series: DataFrame | None = None,
) -> tuple[VersionedTable, DataFrame]:
    """Return the registry table and its rows, pruned to the buckets containing ``series`` if given.

    Before the first commit, returns all rows of the ``seed`` table, or no rows if there is no seed.
    """
    num_buckets = int(spark.conf.get(REGISTRY_BUCKETS_KEY, str(DEFAULT_BUCKETS)))
    table = VersionedTable(
        spark, registry, hash_partition_expr(SERIES_KEY, num_buckets)
    )
    schema = SCHEMAS["model_versions"]
    if table.exists():
        return table, versions.add_metadata_columns(
            table.read(None if series is None else table.parts_of(series))
        )
    return table, versions.add_metadata_columns(
        read_table(spark, seed, schema) if seed else create_empty_table(spark, schema)
    )


def create_registry(
    spark: SparkSession, registry: str, seed: str | None = None
) -> None:
    """Create the registry if it does not exist, either empty or populated from the ``seed`` table."""
    table, registry_df = open_registry(spark, registry, seed)
    if not table.exists():
        table.commit(registry_df)


def promote_version(
    spark: SparkSession,
    registry: str,
    series: int,
    version: int,
    alias: str = CHAMPION_ALIAS,
    seed: str | None = None,
) -> DataFrame:
    """Assign an alias to a series' version immediately and return the registry. Unknown versions raise ValueError."""
    table, registry_df = open_registry(
        spark, registry, seed, spark.range(1).select(lit(series).alias(SERIES_KEY))
    )
    is_requested = (col(SERIES_KEY) == series) & (col("model_version") == version)
    if registry_df.filter(is_requested).isEmpty():
        raise ValueError(f"Series {series} has no version {version} in {registry}")
    table.commit(
        versions.apply_manual_promotions(
            registry_df, when(is_requested, lit(datetime.now(timezone.utc))), alias
        )
    )
    return table.read()


def carry_out_orders(
    spark: SparkSession, registry: str, seed: str | None = None
) -> DataFrame:
    """Apply the pending manual promotions requested through ``promote_at`` and return the registry."""
    promote_at = col("promote_at")
    pending = open_registry(spark, registry, seed)[1].filter(
        versions.is_promotion_pending(promote_at)
    )
    table, registry_df = open_registry(spark, registry, seed, pending)
    table.commit(versions.apply_manual_promotions(registry_df, promote_at))
    return table.read()


def gate_candidates(
    spark: SparkSession,
    registry: str,
    min_improvement: float = 0.0,
    seed: str | None = None,
) -> DataFrame:
    """Promote each series' latest version if it is no worse than the champion, and return the promotion decisions."""
    decisions = materialize(
        versions.decide_promotions(
            open_registry(spark, registry, seed)[1], min_improvement
        )
    )
    table, registry_df = open_registry(
        spark, registry, seed, decisions.filter("promote")
    )
    table.commit(versions.apply_promotion_decisions(registry_df, decisions))
    return decisions


def reload_serving_models(spark: SparkSession, registry: str, output: str) -> DataFrame:
    """Verify that the saved serving models load, then write each series' serving version to ``serving.parquet``.

    Models that are already serving are not reloaded, so the cost scales with the promotions since the last run.
    """
    serving_path = f"{output}/serving.parquet"
    serving = versions.get_serving_models(
        versions.add_metadata_columns(read_table(spark, registry))
    ).select(SERIES_KEY, "model.*")
    unverified_uris = serving.select("model_uri").dropna().distinct()
    if exists(spark, f"{serving_path}/_SUCCESS"):
        unverified_uris = unverified_uris.subtract(
            read_table(spark, serving_path).select("model_uri").distinct()
        )
    for (model_uri,) in unverified_uris.toLocalIterator():
        load_model(spark, model_uri)
    return write_table(serving, serving_path)


def evaluate_registered(
    spark: SparkSession,
    source: str,
    registry: str,
    output: str,
    version: int | None = None,
    covariates: str | None = None,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Score a labelled ledger with each series' champion, or the given version, and write ``evaluation.json``."""
    version_filter = (
        versions.has_alias(CHAMPION_ALIAS)
        if version is None
        else col("model_version") == version
    )
    scored = _score_ledger_days(
        spark,
        source,
        read_table(spark, registry).filter(version_filter),
        covariates,
        tax_calendar,
    )
    report = accuracy_report(
        scored, [SERIES_KEY, "model.model_version", "model.run_id"]
    )
    provenance = {"registry": lit(registry), "source": lit(source)}
    return write_table(report.withColumns(provenance), f"{output}/evaluation.json")


def replay_validation(
    spark: SparkSession,
    source: str,
    registry: str,
    run: str,
    covariates: str | None = None,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Rescore a training run's validation days from the ledger with the deployed model to detect training-serving skew.

    Returns ``replay_mae`` for each series whose champion comes from that run. It equals the run's validation error
    unless the features built at serving time differ from those used in training.
    """
    is_deployed = versions.has_alias(CHAMPION_ALIAS) & (
        col("model_uri") == absolute(spark, f"{run}/model")
    )
    validation_days = read_table(spark, f"{run}/predictions.parquet").filter(
        col("split") == "validation"
    )
    date_ranges = validation_days.groupBy(SERIES_KEY).agg(
        F.min(LEDGER.time).alias("first_day"), F.max(LEDGER.time).alias("last_day")
    )
    champions = open_registry(spark, registry)[1].filter(is_deployed)
    scored = _score_ledger_days(
        spark, source, champions, covariates, tax_calendar, date_ranges
    )
    report = accuracy_report(
        scored.join(validation_days, LEDGER.index, "left_semi"), [SERIES_KEY]
    )
    return report.select(SERIES_KEY, col("mae").alias("replay_mae"))


def _score_ledger_days(
    spark: SparkSession,
    source: str,
    registry_df: DataFrame,
    covariates: str | None,
    tax_calendar: str | None,
    date_ranges: DataFrame | None = None,
) -> DataFrame:
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    models = versions.get_serving_models(registry_df)
    lookback = versions.get_required_lookback(registry_df)
    return scoring.score_ledger(
        read_table(spark, source), models, lookback, side_inputs, spans=date_ranges
    )


def forecast(
    spark: SparkSession,
    source: str,
    registry: str,
    log: str,
    covariates: str | None = None,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Forecast the day after each series' latest date with its serving model, and append the forecasts to ``log``.

    A forecast's ID and timestamp are derived from its series, date and model version, so reruns log no duplicates.
    """
    registry_df = read_table(spark, registry)
    models = versions.get_serving_models(registry_df)
    lookback = versions.get_required_lookback(registry_df)
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    forecasts = materialize(
        scoring.forecast_following_day(
            read_table(spark, source), models, lookback, side_inputs
        )
    )
    prediction_id = concat_ws(
        "/", lit("forecast"), SERIES_KEY, "forecast_date", "model.model_version"
    )
    created_at = utc_midnight(col("forecast_date"))
    DayLog(spark, log).append(
        scoring.log_records(
            forecasts, prediction_id, created_at, col("served_as"), "batch"
        )
    )
    return forecasts


def forecast_with_bundle(
    ledger: DataFrame,
    bundle: str,
    output: str,
    first_day: date | None = None,
    covariates: str | None = None,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Forecast each ledger day from the preceding days with a saved bundle, and write ``<output>/forecasts.parquet``.

    Days before ``first_day`` are used as history only. A day that is missing model features gets no prediction and
    lists them in ``missing_features``. Side inputs default to the paths used when the bundle was fitted.
    """
    pipeline = with_side_inputs(
        load_bundle(ledger.sparkSession, bundle), covariates, tax_calendar
    )
    panel = pipeline.stages[0].panel
    forecasts = pipeline.transform(ledger).select(
        *panel.index, panel.target, "missing_features", "prediction"
    )
    filtered_forecasts = (
        forecasts.filter(col(panel.time) >= first_day) if first_day else forecasts
    )
    return write_table(filtered_forecasts, f"{output}/forecasts.parquet")


def score_requests(
    spark: SparkSession,
    requests: str,
    registry: str,
    output: str,
    endpoint: str = scoring.FEATURES_ENDPOINT,
    covariates: str | None = None,
    tax_calendar: str | None = None,
    required: tuple[str, ...] = (),
) -> DataFrame:
    """Score each request to the given endpoint once, using the requested model version.

    History records must contain the columns that their model was fitted with, plus the ``required`` columns.
    Successful predictions are appended to ``<output>/predictions`` and rejected requests to ``<output>/refused``.
    """
    if endpoint not in (scoring.FEATURES_ENDPOINT, scoring.HISTORY_ENDPOINT):
        raise ValueError(f"Unknown endpoint {endpoint!r}")
    requests_df = read_table(spark, requests, SCHEMAS["score_requests"]).filter(
        col("endpoint") == endpoint
    )
    registry_df = read_table(spark, registry)
    resolved = versions.resolve_models(requests_df, registry_df)
    if endpoint == scoring.FEATURES_ENDPOINT:
        return record_requests(scoring.score_feature_payloads(resolved), output)
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    scored = scoring.score_history_payloads(
        resolved,
        versions.get_required_lookback(registry_df),
        side_inputs,
        required,
        spent=["payload"],
    )
    return record_requests(scored, output)


def open_request_logs(spark: SparkSession, output: str) -> tuple[DayLog, DayLog]:
    """Return the prediction log and the quarantine log for rejected requests."""
    schema = f"{SCHEMAS['score_requests']}, model_version bigint, error string, problem_columns array<string>"
    quarantine_log = DayLog(
        spark, f"{output}/refused", schema, identity="request_id", time="received_at"
    )
    return DayLog(spark, f"{output}/predictions"), quarantine_log


def record_requests(scored: DataFrame, output: str) -> DataFrame:
    """Log successful predictions and quarantine failed requests. Writes are idempotent per request."""
    spark = scored.sparkSession
    has_error = col("error").isNotNull()
    scored = materialize(
        scored.withColumns(
            {
                "payload": when(has_error, col("payload")),
                "model_version": col("model.model_version"),
            }
        )
    )
    alias = when(col("resolved_by") == "alias", col("model_alias")).otherwise(
        col("resolved_by")
    )
    records = scoring.log_records(
        scored, col("request_id"), col("received_at"), alias, "api"
    )
    prediction_log, quarantine_log = open_request_logs(spark, output)
    run_concurrently(
        spark,
        lambda: prediction_log.append(records),
        lambda: quarantine_log.append(scored.filter(has_error)),
    )
    return scored
