"""Model registry and scoring queries over the standard tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, concat_ws, sort_array

from ledgercast.functions.status import join_with_commas
from ledgercast.operators.models import registry
from ledgercast.plans.serving import jobs
from ledgercast.plans.serving.external import (
    challenge_with_predictor,
    evaluate_predictor,
)
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import load, location


class CappedNetFlowPredictor:
    """Heuristic predictor: the planned net flow, soft-capped at the credit limit, minus a payroll-day adjustment."""

    signature = {
        "planned_in": "double",
        "planned_out": "double",
        "credit_limit": "long",
        "is_payroll_day": "integer",
    }

    def predict(self, inputs: pd.DataFrame) -> pd.Series:
        """Predict the balance for each row."""
        cap = inputs.credit_limit.clip(lower=1)
        return (
            cap * np.tanh((inputs.planned_in - inputs.planned_out) / cap)
            - 0.05 * inputs.is_payroll_day
        )


class MedianBalancePredictor:
    """Outlier-robust predictor: the median of the lag-7 balance and its 7-row and 30-row rolling means."""

    signature = {
        "target_lag_7": "double",
        "target_rolling_mean_7": "double",
        "target_rolling_mean_30": "double",
    }

    def predict(self, inputs: pd.DataFrame) -> pd.Series:
        """Predict the balance for each row."""
        return inputs.median(axis=1)


def list_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' ten latest training runs with their metrics, versions and aliases."""
    runs = registry.get_recent_runs(load(spark, data_dir, "model_versions"))
    run_columns = (
        "run_id",
        "run_name",
        "run_status",
        "started_at",
        "mae",
        "rmse",
        "model_type",
        "model_version",
    )
    return runs.select(
        "series_id", "recency", *run_columns, join_with_commas("aliases")
    )


def resolve_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to a registered model version: by pinned version, then by alias, then the latest."""
    requests = load(spark, data_dir, "score_requests").drop(
        "received_at", "endpoint", "payload"
    )
    resolved = registry.resolve_models(
        requests, load(spark, data_dir, "model_versions")
    )
    return resolved.select(
        "request_id", "series_id", "model.model_version", "model.run_id", "resolved_by"
    )


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each series' latest model replaces its champion, and apply the result to a registry copy."""
    registry_copy_path = f"{new_run_dir(spark, 'gate')}/registry.versioned"
    return jobs.gate_candidates(
        spark, registry_copy_path, seed=location(data_dir, "model_versions")
    )


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply pending manual promotions to a registry copy and return every version's aliases and tags."""
    registry_copy_path = f"{new_run_dir(spark, 'promotion')}/registry.versioned"
    versions = jobs.carry_out_orders(
        spark, registry_copy_path, seed=location(data_dir, "model_versions")
    )
    aliases = concat_ws(",", sort_array(array_distinct("aliases"))).alias("aliases")
    return versions.select(
        "series_id", "model_version", aliases, "env", "promoted_by", "promoted_at"
    )


def champion_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each series' champion history by replaying all its runs and manual promotions."""
    return registry.get_champion_changes(load(spark, data_dir, "model_versions"))


def evaluate_champion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the accuracy of each series' registered champion on its full labelled history."""
    ledger_path = location(data_dir, "ledger_days")
    registry_path = location(data_dir, "model_versions")
    report = jobs.evaluate_registered(
        spark, ledger_path, registry_path, new_run_dir(spark, "evaluation")
    )
    return report.select(
        "series_id", "model_version", "n_rows", "mae", "rmse", "mape", "r2"
    )


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each series' next-day balance from its stored history using its serving model."""
    ledger_path = location(data_dir, "ledger_days")
    registry_path = location(data_dir, "model_versions")
    forecasts = jobs.forecast(
        spark, ledger_path, registry_path, new_run_dir(spark, "forecasts")
    )
    return forecasts.select(
        "series_id", "forecast_date", "model.model_version", "prediction", "error"
    )


def _score_endpoint_requests(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    requests_path = location(data_dir, "score_requests")
    registry_path = location(data_dir, "model_versions")
    return jobs.score_requests(
        spark, requests_path, registry_path, new_run_dir(spark, "scoring"), endpoint
    )
