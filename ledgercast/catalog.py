"""Registry of the jobs and queries that can be run by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from ledgercast.ml import releases
from ledgercast.plans.features import jobs as features
from ledgercast.plans.ingest import jobs as ingest
from ledgercast.plans.monitoring import jobs as monitoring
from ledgercast.plans.selection import jobs as selection
from ledgercast.plans.serving import jobs as serving
from ledgercast.plans.training import downloads, workflows
from ledgercast.plans.training import jobs as training

JOBS: tuple[Callable, ...] = (
    ingest.preprocess,
    ingest.report_preprocessing,
    ingest.merge_feed,
    ingest.check_files,
    ingest.load_files,
    ingest.ingest_snapshots,
    ingest.build_quotes,
    ingest.build_indicators,
    ingest.build_calendar,
    ingest.build_tax_dates,
    ingest.assemble,
    ingest.export,
    ingest.archive_predictions,
    features.fit_feature_state,
    features.build_feature_table,
    features.build_research_table,
    features.build_intraday_table,
    features.update_intraday_table,
    features.standardize_columns,
    features.impute_medians,
    features.relabel_features,
    selection.select,
    selection.score_information,
    selection.select_by_lasso,
    selection.select_by_forest,
    selection.compare_selectors,
    training.train,
    training.train_bundle,
    training.train_on_holdout,
    training.search_forest_depth,
    training.train_each_series,
    training.search_best_model,
    training.evaluate,
    workflows.train_and_deploy,
    workflows.reproduce,
    downloads.train_on_downloads,
    workflows.monitor_and_retrain,
    serving.promote_version,
    serving.carry_out_orders,
    serving.gate_candidates,
    serving.reload_serving_models,
    serving.evaluate_registered,
    serving.replay_validation,
    serving.forecast,
    serving.forecast_with_bundle,
    releases.release_bundle,
    serving.score_requests,
    monitoring.check_data,
    monitoring.check_predictions,
    monitoring.decide_retraining,
    monitoring.publish_statuses,
    monitoring.run_daily_cycle,
    monitoring.remove_anomalies,
    monitoring.report_anomalous_predictions,
)

QUERY_PACKAGES = (
    "plans.ingest",
    "plans.features",
    "plans.selection",
    "plans.training",
    "plans.serving",
    "plans.monitoring",
    "streaming",
)


def discover_queries() -> dict[str, Callable]:
    """Return all public ``(spark, data_dir)`` query functions over the standard tables, keyed by function name."""
    modules = [
        import_module(f"ledgercast.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
