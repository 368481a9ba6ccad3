"""Model bundles: feature, selection and model stages in one ``PipelineModel`` that maps ledger rows to forecasts."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession

from ledgercast.ml import stages
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.models.search import SearchSettings
from ledgercast.operators.selection.filters import DropRules
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.storage import (
    write_json_atomic,
    exists,
    get_file_sizes,
    read_json,
    write_dir_staged,
)

MANIFEST_FILE = "bundle.json"
_EXPECTED_STAGE_TYPES = [
    stages.FeatureBuilderModel,
    stages.FeatureSelectorModel,
    stages.ForecastModel,
]


def build_bundle_pipeline(
    covariates: str | None = None,
    tax_calendar: str | None = None,
    lookback: Lookback = Lookback(),
    own_columns: tuple[str, ...] = (),
    rules: DropRules = DropRules(),
    max_features: int | None = None,
    search: SearchSettings = SearchSettings(),
    panel: Panel = LEDGER,
) -> Pipeline:
    """Build the pipeline that produces a bundle when fitted on ledger rows."""
    column_params = {
        "keyCols": panel.keys,
        "timeCol": panel.time,
        "labelCol": panel.target,
    }
    builder = stages.FeatureBuilder(
        covariates=covariates,
        taxCalendar=tax_calendar,
        lags=lookback.lags,
        windows=lookback.windows,
        ownCols=own_columns,
        **column_params,
    )
    selector = stages.FeatureSelector(
        maxMissing=rules.max_missing,
        maxCorrelation=rules.max_correlation,
        dropConstant=rules.drop_constant,
        alwaysKeep=rules.always_keep,
        minFeatures=rules.min_features,
        maxFeatures=max_features,
        **column_params,
    )
    regressor = stages.ForecastSearch(
        timeBudget=search.time_budget,
        metricName=search.metric,
        fallback=search.fallback,
        parallelism=search.parallel_fits,
        forestDepth=search.forest_depth,
        **column_params,
    )
    return Pipeline(stages=[builder, selector, regressor])


def bundle_signature(bundle: PipelineModel) -> dict[str, Any]:
    """Return a bundle's input requirements, selected features and estimator name. Raise if it is not a bundle."""
    if [type(stage) for stage in bundle.stages] != _EXPECTED_STAGE_TYPES:
        raise ValueError(
            f"A bundle has the stages {[stage.__name__ for stage in _EXPECTED_STAGE_TYPES]}, not {bundle.stages}"
        )
    state = bundle.stages[0].state
    forecaster = bundle.stages[-1].forecaster
    return {
        "input_columns": [*state.panel.index, state.panel.target, *state.own_columns],
        "history_rows": Lookback.covering(forecaster.features).depth,
        "selected_features": list(forecaster.features),
        "estimator_name": forecaster.name,
    }


def with_side_inputs(
    bundle: PipelineModel, covariates: str | None, tax_calendar: str | None
) -> PipelineModel:
    """Return a copy of the bundle in which any given side input path overrides the one used for training."""
    feature_stage, *remaining_stages = bundle.stages
    overrides = {
        feature_stage.covariates: covariates,
        feature_stage.taxCalendar: tax_calendar,
    }
    return PipelineModel(
        [
            feature_stage.copy(
                {param: path for param, path in overrides.items() if path}
            ),
            *remaining_stages,
        ]
    )


def forecast_from_history(
    bundle: PipelineModel, df: DataFrame, history_col: str
) -> DataFrame:
    """Forecast each row from the history array in ``history_col``. Results match those from the full ledger."""
    feature_stage, *remaining_stages = bundle.stages
    return PipelineModel(remaining_stages).transform(
        feature_stage.after_history(df, history_col)
    )


def save_bundle(spark: SparkSession, bundle: PipelineModel, path: str) -> None:
    """Save a bundle to a directory. The manifest, containing the signature and file sizes, is written last.

    An existing bundle at ``path`` stays in place until the new one is complete, and is then kept as a sibling backup.
    """
    signature = bundle_signature(bundle)

    def write(staging_dir: str) -> None:
        bundle.write().session(spark).save(staging_dir)
        write_json_atomic(
            spark,
            f"{staging_dir}/{MANIFEST_FILE}",
            {"signature": signature, "files": get_file_sizes(spark, staging_dir)},
        )

    write_dir_staged(spark, path, write)


def load_bundle(spark: SparkSession, path: str) -> PipelineModel:
    """Load a bundle, raising ``ValueError`` if its manifest is missing or does not match its files or stages."""
    if not exists(spark, f"{path}/{MANIFEST_FILE}"):
        raise ValueError(f"{path} is not a complete bundle: it has no {MANIFEST_FILE}")
    manifest = read_json(spark, f"{path}/{MANIFEST_FILE}")
    actual_sizes = get_file_sizes(spark, path)
    if mismatched_files := [
        name
        for name, size in manifest["files"].items()
        if actual_sizes.get(name) != size
    ]:
        raise ValueError(
            f"{path} is not a complete bundle: {', '.join(mismatched_files)} missing or changed"
        )
    bundle = PipelineModel.load(path)
    if bundle_signature(bundle) != manifest["signature"]:
        raise ValueError(
            f"{path} is not a complete bundle: its stages do not fit its signature"
        )
    return bundle
