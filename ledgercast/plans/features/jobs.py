"""Jobs that build feature tables and persist the fitted state."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgercast.functions.columns import named, numeric_columns, require_columns
from ledgercast.operators import splits
from ledgercast.operators.features import scaling
from ledgercast.operators.features.builder import FeatureState
from ledgercast.operators.features.covariates import (
    SHARED_DAY_COL,
    DailyTable,
    SideInputs,
)
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import (
    TimelineColumns,
    clean_intraday_records,
    add_intraday_features,
    get_rejected_intraday_records,
)
from ledgercast.operators.features.intraday_store import IntradayStore
from ledgercast.operators.features.labels import align_labels_from_end
from ledgercast.operators.features.research import FLOWS, research_features
from ledgercast.panel import LEDGER, Panel
from ledgercast.plans.side_inputs import read_covariates, read_side_inputs
from ledgercast.session import run_concurrently
from ledgercast.sources.files import read_table, write_table
from ledgercast.sources.storage import write_json, write_dir_staged


def fit_feature_state(
    spark: SparkSession,
    state: str,
    covariates: str | None = None,
    fit_before: date | None = None,
    lookback: Lookback = Lookback(),
    use_calendar: bool = True,
    use_tax_days: bool = True,
    panel: Panel = LEDGER,
) -> FeatureState:
    """Determine the feature columns, fit the covariate scaling, and save both as JSON at ``state``.

    Covariates on or after ``fit_before`` are excluded from the fit to prevent leakage from the holdout period.
    """
    covariate_table = read_covariates(spark, covariates)
    if covariate_table and fit_before:
        covariate_table = DailyTable(
            covariate_table.rows.filter(col(SHARED_DAY_COL) < fit_before)
        )
    fitted_state = FeatureState.fit(
        SideInputs(covariate_table), lookback, use_calendar, use_tax_days, panel
    )
    fitted_state.save(spark, state)
    return fitted_state


def build_feature_table(
    spark: SparkSession,
    source: str,
    output: str,
    mode: str = "train",
    covariates: str | None = None,
    tax_calendar: str | None = None,
    state: str | None = None,
    lookback: Lookback = Lookback(),
    use_calendar: bool = True,
    use_tax_days: bool = True,
    own_columns: tuple[str, ...] = (),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Build lag, rolling, calendar, tax and covariate features into ``<output>/features.parquet``.

    In ``train`` mode the state is fitted and saved (by default as ``<output>/feature_state.json``), incomplete
    rows are dropped, and ``feature_schema.json`` records the columns and their sources. In ``inference`` mode
    the saved state is applied as it is and every row is kept. ``own_columns`` are standardised within each series.
    """
    if mode not in ("train", "inference"):
        raise ValueError(f"Unknown mode {mode!r}: expected train or inference")
    state = state or f"{output}/feature_state.json"
    ledger_df = read_table(spark, source)
    if ledger_df.isEmpty():
        raise ValueError(f"{source} has no rows.")
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    if mode == "inference":
        return write_table(
            FeatureState.load(spark, state).transform(ledger_df, side_inputs),
            f"{output}/features.parquet",
        )

    require_columns(ledger_df, [*panel.index, panel.target, *own_columns])
    fitted_state = FeatureState.fit(
        side_inputs, lookback, use_calendar, use_tax_days, panel, own_columns
    )
    if own_columns:
        fitted_state = fitted_state.with_own_scaling(
            scaling.fit_scaling(ledger_df, panel.keys, own_columns), output
        )
    features_df = write_table(
        fitted_state.training_rows(ledger_df, side_inputs), f"{output}/features.parquet"
    )
    fitted_state.save(spark, state)
    feature_schema = {
        "feature_columns": fitted_state.columns,
        "date_column": panel.time,
        "target_column": panel.target,
        "lags": lookback.lags,
        "rolling_windows": lookback.windows,
        "source": source,
        "covariates": covariates,
        "tax_calendar": tax_calendar,
        "created_at": datetime.now(timezone.utc).isoformat(),
    }
    write_json(spark, get_feature_schema_path(state), feature_schema)
    return features_df


def get_feature_schema_path(state: str) -> str:
    """Return the path of the feature schema stored alongside the given state file."""
    return f"{state.rpartition('/')[0] or '.'}/feature_schema.json"


def build_research_table(
    spark: SparkSession,
    source: str,
    covariates: str,
    tax_calendar: str,
    output: str,
    flows: tuple[str, ...] = FLOWS,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Write the wide research feature table, including the target, to ``<output>/research_features.parquet``."""
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    features_df = research_features(
        read_table(spark, source), side_inputs, flows, panel=panel
    )
    return write_table(features_df, f"{output}/research_features.parquet")


def build_intraday_table(
    raw: DataFrame,
    output: str,
    time: str,
    target: str,
    sequence: str,
    keys: tuple[str, ...] = (),
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Clean intraday series of any length and build their lag, rolling and calendar features.

    Each series is deduplicated on ``time`` at microsecond precision, keeping the highest ``sequence``. Without ``keys``
    the whole table is one series. Writes ``series.parquet``, ``features.parquet`` and, for rows without a timestamp,
    ``quarantine.parquet``.
    """
    timeline = TimelineColumns(time, target, sequence, keys)
    valid_df = clean_intraday_records(raw, timeline)
    rejected_df = get_rejected_intraday_records(raw, timeline)
    cleaned_df, _ = run_concurrently(
        raw.sparkSession,
        lambda: write_table(valid_df, f"{output}/series.parquet"),
        lambda: write_table(rejected_df, f"{output}/quarantine.parquet"),
    )
    return write_table(
        add_intraday_features(cleaned_df, timeline, lookback),
        f"{output}/features.parquet",
    )


def update_intraday_table(
    raw: DataFrame,
    output: str,
    delivery: int,
    time: str,
    target: str,
    sequence: str,
    keys: tuple[str, ...] = (),
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Upsert a numbered delivery into the stored intraday features, rewriting only the days it can affect.

    The result matches running ``build_intraday_table`` on all deliveries so far. Delivery numbers must increase, and
    reruns are idempotent. Rows without a timestamp are written to ``quarantine/delivery=<number>``.
    """
    spark = raw.sparkSession
    timeline = TimelineColumns(time, target, sequence, keys)
    store = IntradayStore(spark, output, timeline, lookback)
    store.upsert(raw, delivery)
    write_dir_staged(
        spark,
        f"{output}/quarantine/delivery={delivery}",
        get_rejected_intraday_records(raw, timeline).write.parquet,
    )
    return store.read()


def standardize_columns(
    spark: SparkSession,
    source: str,
    state: str,
    refit: bool = True,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Standardise a ledger's numeric covariates, excluding the index and target columns, within each series.

    Means and standard deviations are saved to ``<state>/scaling.parquet``, or loaded from it if ``refit`` is false.
    Note that same-day flows cause target leakage if they are then used as forecast features.
    """
    ledger_df = read_table(spark, source)
    scaling_path = f"{state}/scaling.parquet"
    columns = numeric_columns(ledger_df, [*panel.index, panel.target])
    scaling_df = (
        write_table(scaling.fit_scaling(ledger_df, panel.keys, columns), scaling_path)
        if refit
        else read_table(spark, scaling_path)
    )
    return scaling.apply_scaling(ledger_df, scaling_df, panel.keys)


def impute_medians(
    spark: SparkSession,
    source: str,
    state: str,
    columns: tuple[str, ...],
    refit: bool = True,
    validation_share: float = splits.VALIDATION_FRACTION,
    panel: Panel = LEDGER,
) -> DataFrame:
    """Impute nulls with per-series medians fitted on the pre-holdout rows, which are flagged as ``is_train``.

    Medians are saved to ``<state>/medians.parquet``, or loaded from it for scoring if ``refit`` is false.
    """
    df = read_table(spark, source).select(*panel.index, *map(named, columns))
    medians_path = f"{state}/medians.parquet"
    if not refit:
        return scaling.fill_medians(df, read_table(spark, medians_path), panel.keys)
    is_train = splits.is_before_holdout(validation_share).alias("is_train")
    df = splits.add_row_numbers(df, panel).select(
        *panel.index, is_train, *map(named, columns)
    )
    medians_df = write_table(
        scaling.fit_medians(df.filter("is_train"), panel.keys, columns), medians_path
    )
    return scaling.fill_medians(df, medians_df, panel.keys)


def relabel_features(
    spark: SparkSession,
    features: str,
    source: str,
    output: str,
    order_column: str = "row_no",
    panel: Panel = LEDGER,
) -> DataFrame:
    """Restore dates and targets to a feature file by aligning rows by position from the end of each source series.

    Writes ``labelled.parquet`` and, for series with more feature rows than source rows, ``refused_series.csv``.
    """
    aligned_df, rejected_df = align_labels_from_end(
        read_table(spark, features), read_table(spark, source), order_column, panel
    )
    labelled_df, _ = run_concurrently(
        spark,
        lambda: write_table(aligned_df, f"{output}/labelled.parquet"),
        lambda: write_table(rejected_df, f"{output}/refused_series.csv"),
    )
    return labelled_df
