"""Three Spark ML estimators, and their fitted models, that turn ledger rows into forecasts.

No stage drops rows in ``transform``. Instead, ``FeatureBuilder`` flags rows with no null features as ``complete``,
and downstream stages fit on those rows only. If that column is absent they fit on all rows, so each stage also
works standalone or in other pipelines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, expr, isnull, size, when

from ledgercast.functions.columns import (
    align_columns,
    nullify_non_finite,
    numeric_columns,
    quote,
    require_columns,
)
from ledgercast.ml.base import FittedStage, PanelStage, ParamWithDefault
from ledgercast.operators import splits
from ledgercast.operators.features.builder import FeatureState
from ledgercast.operators.features.covariates import SideInputs
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.scaling import fit_scaling
from ledgercast.operators.models.fitting import fit_best_model
from ledgercast.operators.models.forecaster import Forecaster
from ledgercast.operators.models.search import SearchSettings
from ledgercast.operators.selection.filters import DropRules, assess_features, keep_best
from ledgercast.plans.side_inputs import read_side_inputs
from ledgercast.sources.storage import materialize, new_run_dir

COMPLETE_COL = "complete"

_NUMBER = TypeConverters.toFloat
_COUNT = TypeConverters.toInt
_FLAG = TypeConverters.toBoolean
_TEXT = TypeConverters.toString
_NAMES = TypeConverters.toListString
_COUNTS = TypeConverters.toListInt


class _HasSideInputs(PanelStage):
    covariates = ParamWithDefault(
        "covariates", "where the dated covariates of all series lie", _TEXT
    )
    taxCalendar = ParamWithDefault("taxCalendar", "where the tax deadlines lie", _TEXT)

    def _sides(self, spark: SparkSession) -> SideInputs:
        return read_side_inputs(spark, self["covariates"], self["taxCalendar"])


class FeatureBuilder(Estimator, _HasSideInputs):
    """Defines the lag, rolling, calendar, tax and covariate features of a ledger and fits the covariate scaling."""

    lags = ParamWithDefault(
        "lags", "lags of the target, in rows", _COUNTS, Lookback.lags
    )
    windows = ParamWithDefault(
        "windows", "lengths of the trailing windows, in rows", _COUNTS, Lookback.windows
    )
    useCalendar = ParamWithDefault(
        "useCalendar", "whether to add the calendar fields", _FLAG, True
    )
    useTaxDays = ParamWithDefault(
        "useTaxDays", "whether to flag tax deadlines", _FLAG, True
    )
    ownCols = ParamWithDefault(
        "ownCols",
        "ledger columns to use as features, scaled within each series",
        _NAMES,
        (),
    )

    def _fit(self, dataset: DataFrame) -> FeatureBuilderModel:
        spark = dataset.sparkSession
        panel = self.panel
        own_cols = self["ownCols"]
        require_columns(dataset, [*panel.index, panel.target, *own_cols])
        lookback = Lookback(self["lags"], self["windows"])
        state = FeatureState.fit(
            self._sides(spark),
            lookback,
            self["useCalendar"],
            self["useTaxDays"],
            panel,
            own_cols,
        )
        if own_cols:
            scaling_df = fit_scaling(nullify_non_finite(dataset), panel.keys, own_cols)
            state = state.with_own_scaling(
                scaling_df, new_run_dir(spark, "own-scaling")
            )
        model = self._copyValues(FeatureBuilderModel())
        model.state = state
        return model


class FeatureBuilderModel(FittedStage, _HasSideInputs):
    """Builds the fitted features. Side inputs are read at transform time, and their paths can be overridden."""

    state: FeatureState

    def _transform(self, dataset: DataFrame) -> DataFrame:
        state = self.state
        side_inputs = self._sides_for(dataset)
        is_complete = expr(
            " AND ".join(f"{quote(name)} IS NOT NULL" for name in state.columns)
        )
        return state.transform(nullify_non_finite(dataset), side_inputs).withColumn(
            COMPLETE_COL, is_complete
        )

    def after_history(self, df: DataFrame, history_col: str) -> DataFrame:
        """Build the same features for rows whose prior target values are in the array ``history_col``, oldest first."""
        state = self.state
        panel = self.state.panel
        side_inputs = self._sides_for(df)
        input_df = nullify_non_finite(
            align_columns(
                df, [*panel.index, panel.target, *state.own_columns, history_col]
            )
        )
        features_df = state.describe_days(
            state.lookback.over_array(input_df, history_col), side_inputs, panel.time
        )
        return align_columns(features_df, [*panel.index, *state.columns, panel.target])

    def _sides_for(self, dataset: DataFrame) -> SideInputs:
        """Load the side inputs and validate that they and the dataset provide every input used at fit time."""
        state = self.state
        side_inputs = self._sides(dataset.sparkSession)
        require_columns(
            dataset, [*state.panel.index, state.panel.target, *state.own_columns]
        )
        if missing := state.absent_sides(side_inputs, state.columns):
            raise ValueError(
                f"The features were fitted with inputs that are not given: {', '.join(missing)}"
            )
        return side_inputs

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the feature state, with a copy of the per-series scaling table if there is one."""
        self.state.save_into(spark, path)

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        """Load the feature state. The scaling table is resolved relative to ``path``, so the directory can be moved."""
        state = FeatureState.load(spark, f"{path}/feature_state.json")
        self.state = replace(
            state, own_scaling=state.own_scaling and f"{path}/own_scaling.parquet"
        )


class FeatureSelector(Estimator, PanelStage):
    """Selects one feature set for the whole panel from all numeric columns, using labelled pre-holdout rows."""

    maxMissing = ParamWithDefault(
        "maxMissing", "the greatest share of nulls", _NUMBER, DropRules.max_missing
    )
    maxCorrelation = ParamWithDefault(
        "maxCorrelation",
        "the closest that two may correlate",
        _NUMBER,
        DropRules.max_correlation,
    )
    dropConstant = ParamWithDefault(
        "dropConstant", "whether constant features go", _FLAG, DropRules.drop_constant
    )
    alwaysKeep = ParamWithDefault(
        "alwaysKeep", "features that no rule drops", _NAMES, ()
    )
    minFeatures = ParamWithDefault(
        "minFeatures", "how many maxFeatures must leave", _COUNT, DropRules.min_features
    )
    maxFeatures = ParamWithDefault(
        "maxFeatures", "how many stay, by correlation and mutual information", _COUNT
    )
    validationShare = ParamWithDefault(
        "validationShare",
        "the later rows, not looked at",
        _NUMBER,
        splits.VALIDATION_FRACTION,
    )

    def _fit(self, dataset: DataFrame) -> FeatureSelectorModel:
        panel = self.panel
        limit = self["maxFeatures"]
        candidates = _get_feature_columns(dataset, self)
        thresholds = self["maxMissing"], self["maxCorrelation"], self["dropConstant"]
        rules = DropRules(*thresholds, self["alwaysKeep"], self["minFeatures"])
        train_df = materialize(
            splits.get_pre_holdout_rows(
                _filter_complete_rows(dataset), self["validationShare"], panel
            )
        )
        scores_df = assess_features(
            train_df, candidates, True, limit is not None, rules, panel
        )
        selection_df = (
            scores_df if limit is None else keep_best(scores_df, limit, rules)
        ).select("feature", "drop_reason")
        drop_reasons = {
            name: reason for name, reason in selection_df.collect() if reason
        }
        selected_cols = [name for name in candidates if name not in drop_reasons]
        return self._copyValues(
            FeatureSelectorModel(selectedCols=selected_cols, dropReasons=drop_reasons)
        )


class FeatureSelectorModel(Model, PanelStage):
    """Removes the dropped features. Selected features missing from the input are added as null columns."""

    selectedCols = ParamWithDefault(
        "selectedCols", "the features that stay, in column order", _NAMES, ()
    )
    dropReasons = ParamWithDefault(
        "dropReasons", "why each other feature goes", dict, {}
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        retained_cols = [
            name for name in dataset.columns if name not in self["dropReasons"]
        ]
        return align_columns(
            dataset, dict.fromkeys([*retained_cols, *self["selectedCols"]])
        )


class ForecastSearch(Estimator, PanelStage):
    """Splits each series by time and fits the best model for the panel on all numeric columns of the training set."""

    timeBudget = ParamWithDefault(
        "timeBudget",
        "the seconds that the search may take",
        _NUMBER,
        SearchSettings.time_budget,
    )
    metricName = ParamWithDefault(
        "metricName", "mae, rmse or mape", _TEXT, SearchSettings.metric
    )
    fallback = ParamWithDefault(
        "fallback",
        "the model to fit if no candidate finishes",
        _TEXT,
        SearchSettings.fallback,
    )
    parallelism = ParamWithDefault(
        "parallelism",
        "the candidates fitted at once",
        _COUNT,
        SearchSettings.parallel_fits,
    )
    forestDepth = ParamWithDefault(
        "forestDepth",
        "the depth that forests start from",
        _COUNT,
        SearchSettings.forest_depth,
    )
    validationShare = ParamWithDefault(
        "validationShare",
        "each series' validation rows",
        _NUMBER,
        splits.VALIDATION_FRACTION,
    )
    testShare = ParamWithDefault(
        "testShare", "each series' test rows", _NUMBER, splits.VALIDATION_FRACTION
    )

    def _fit(self, dataset: DataFrame) -> ForecastModel:
        param_names = (
            "timeBudget",
            "metricName",
            "fallback",
            "parallelism",
            "forestDepth",
        )
        settings = SearchSettings(*[self[name] for name in param_names])
        fractions = (self["validationShare"], self["testShare"])
        best = fit_best_model(
            _filter_complete_rows(dataset),
            _get_feature_columns(dataset, self),
            settings,
            *fractions,
            self.panel,
        )
        model = self._copyValues(ForecastModel())
        model.forecaster = best.model
        return model


class ForecastModel(FittedStage):
    """Adds ``missing_features``, the names of a row's null features, and ``prediction``, null if any are missing."""

    forecaster: Forecaster

    def _transform(self, dataset: DataFrame) -> DataFrame:
        missing = _null_column_names(self.forecaster.features)
        prediction = when(size(missing) == 0, col("prediction"))
        return self.forecaster.predict(dataset).withColumns(
            {"prediction": prediction, "missing_features": missing}
        )

    def save_fitted(self, spark: SparkSession, path: str) -> None:
        """Save the regressor and its signature."""
        self.forecaster.save(spark, f"{path}/model")

    def load_fitted(self, spark: SparkSession, path: str) -> None:
        """Load the regressor and its signature."""
        self.forecaster = Forecaster.load(spark, f"{path}/model")


def _get_feature_columns(dataset: DataFrame, stage: PanelStage) -> list[str]:
    require_columns(
        dataset, non_feature_cols := [*stage.panel.index, stage.panel.target]
    )
    if not (features := numeric_columns(dataset, non_feature_cols)):
        raise ValueError(
            f"{type(stage).__name__} finds no numeric feature among {dataset.columns}"
        )
    return features


def _filter_complete_rows(dataset: DataFrame) -> DataFrame:
    return dataset.filter(COMPLETE_COL) if COMPLETE_COL in dataset.columns else dataset


def _null_column_names(columns: tuple[str, ...]) -> Column:
    return array_compact(array(*[when(isnull(quote(name)), name) for name in columns]))
