"""Jobs for externally built predictors. Once registered, they are promoted and served like any other model."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count_if,
    lit,
    md5,
    struct,
    unix_millis,
)

from ledgercast.functions.columns import named, require_columns
from ledgercast.operators import splits
from ledgercast.operators.evaluation import accuracy_report
from ledgercast.operators.models import registry as versions
from ledgercast.operators.models import scoring
from ledgercast.operators.models.challenge import (
    decide_promotions,
    compute_paired_errors,
)
from ledgercast.operators.models.external import ExternalModel
from ledgercast.operators.models.registry import CHAMPION_ALIAS, SERIES_KEY
from ledgercast.panel import LEDGER
from ledgercast.plans.serving.jobs import open_registry
from ledgercast.plans.side_inputs import read_side_inputs
from ledgercast.session import run_concurrently
from ledgercast.sources.day_log import DayLog
from ledgercast.sources.files import read_table, write_table
from ledgercast.sources.storage import absolute, exists, materialize, read_json


def register_predictor(
    model: ExternalModel, series: DataFrame, registry: str, models_dir: str
) -> DataFrame:
    """Save a predictor to ``<models_dir>/<name>`` and add it as the next version of each of ``series`` that lacks it.

    Returns the predictor's registry rows. No alias is assigned, so a series that has a champion only uses it once it is
    promoted or pinned. Names are permanent: registering a different predictor under the same name raises ValueError.
    """
    spark = series.sparkSession
    path = absolute(series.sparkSession, f"{models_dir}/{model.name}")
    if not exists(spark, f"{path}/signature.json"):
        model.save(spark, path, registered_at=datetime.now(timezone.utc).isoformat())
    elif not model.answers_like(ExternalModel.load(spark, path)):
        raise ValueError(
            f"Another predictor is already registered as {model.name}; give this one a name of its own."
        )

    inputs = [
        struct(lit(name), lit(dtype), lit(None))
        for name, dtype in model.signature.items()
    ]
    runs = (
        series.select(SERIES_KEY)
        .distinct()
        .withColumns(
            {
                "run_id": md5(concat_ws("/", lit(path), SERIES_KEY)),
                "run_name": lit(model.name),
                "run_status": lit("FINISHED"),
                "start_time": unix_millis(lit(_read_registration_time(spark, path))),
                "model_type": lit(type(model.predictor).__name__),
                "model_inputs": array(*inputs).cast(
                    "array<struct<feature: string, dtype: string, weight: double>>"
                ),
                "model_uri": lit(path),
            }
        )
    )
    table, registry_df = open_registry(spark, registry, series=runs)
    new_versions = materialize(versions.assign_new_versions(registry_df, runs))
    if not (table.exists() and new_versions.isEmpty()):
        table.commit(registry_df.unionByName(new_versions, allowMissingColumns=True))
    return table.read().filter(col("model_uri") == path)


def evaluate_predictor(
    spark: SparkSession,
    source: str,
    model: ExternalModel,
    registry: str,
    output: str,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Register a predictor, score every ledger row with the reloaded model, and report its accuracy per series.

    Nothing is fitted. If the ledger is missing an input column, the job fails before writing anything. Successful
    predictions are appended to the log ``<output>/predictions`` once per predictor, series and day, so reruns add no
    duplicates. Rejected rows with their ``error``, and ``evaluation.json``, go to ``<output>/evaluations/<name>``.
    """
    ledger = read_table(spark, source)
    state = model.feature_state
    require_columns(ledger, [*LEDGER.index, LEDGER.target, *state.own_columns])
    ledger = ledger.select(*LEDGER.index, LEDGER.target, *map(named, state.own_columns))
    models = versions.get_serving_models(
        register_predictor(model, ledger, registry, f"{output}/models")
    )
    scored = scoring.score_ledger(
        ledger, models, state.lookback, read_side_inputs(spark, None, tax_calendar)
    )

    has_error = col("error").isNotNull()
    report_dir = f"{output}/evaluations/{model.name}"
    scoring_stats = scored.groupBy(SERIES_KEY, "model.model_version").agg(
        count_if(~has_error).alias("n_scored"),
        count_if(has_error).alias("n_refused"),
        avg("prediction").alias("mean_prediction"),
    )
    report = scoring_stats.join(
        accuracy_report(scored, [SERIES_KEY]), SERIES_KEY, "left"
    ).fillna({"n_rows": 0})
    report = report.withColumns({"model": lit(model.name), "source": lit(source)})
    quarantine = ledger.join(
        scored.filter(has_error).select(*LEDGER.index, "error"), LEDGER.index
    )
    return run_concurrently(
        spark,
        lambda: write_table(report, f"{report_dir}/evaluation.json"),
        lambda: write_table(quarantine, f"{report_dir}/refused.parquet"),
        lambda: _log_new_predictions(scored, model.name, output),
    )[0]


def challenge_with_predictor(
    spark: SparkSession,
    source: str,
    model: ExternalModel,
    registry: str,
    output: str,
    validation_share: float = splits.VALIDATION_FRACTION,
    min_days: int = 5,
    min_improvement: float = 0.0,
    covariates: str | None = None,
    tax_calendar: str | None = None,
) -> DataFrame:
    """Register a predictor and promote it for each series where its holdout error is no worse than the incumbent's.

    Both models are scored on the last ``validation_share`` of the labelled days. The winner gets the champion alias
    even if it is the incumbent, because a series without a champion would be served by the newly registered loser. The
    job is idempotent. Promotion decisions are written to ``<output>/challenges/<name>.parquet``.
    """
    ledger = read_table(spark, source)
    side_inputs = read_side_inputs(spark, covariates, tax_calendar)
    require_columns(
        ledger, [*LEDGER.index, LEDGER.target, *model.feature_state.own_columns]
    )
    candidate_versions = register_predictor(model, ledger, registry, f"{output}/models")
    table, registry_df = open_registry(spark, registry, series=candidate_versions)
    is_candidate = col("model_uri").eqNullSafe(
        absolute(spark, f"{output}/models/{model.name}")
    )
    prior_versions = registry_df.filter(
        ~is_candidate | versions.has_alias(CHAMPION_ALIAS)
    )
    candidates = versions.get_serving_models(candidate_versions)
    incumbents = versions.get_serving_models(prior_versions)

    scored = run_concurrently(
        spark,
        lambda: scoring.score_ledger(
            ledger, candidates, model.feature_state.lookback, side_inputs
        ),
        lambda: scoring.score_ledger(
            ledger,
            incumbents,
            versions.get_required_lookback(prior_versions),
            side_inputs,
        ),
    )
    holdout = splits.add_row_numbers(splits.filter_labelled(ledger)).filter(
        ~splits.is_before_holdout(validation_share)
    )
    decisions = decide_promotions(
        candidates,
        incumbents,
        compute_paired_errors(holdout, *scored),
        min_days,
        min_improvement,
    )
    saved_decisions = write_table(
        decisions, f"{output}/challenges/{model.name}.parquet"
    )
    alias_updates = saved_decisions.filter("alias_moves").selectExpr(
        SERIES_KEY, "champion_version AS candidate_version", "true AS promote"
    )
    if not alias_updates.isEmpty():
        table.commit(versions.apply_promotion_decisions(registry_df, alias_updates))
    return saved_decisions


def _log_new_predictions(scored: DataFrame, model_name: str, output: str) -> None:
    """Log successful predictions with the current timestamp, skipping any already logged since model registration."""
    spark = scored.sparkSession
    now = lit(datetime.now(timezone.utc))
    prediction_id = concat_ws("/", lit(model_name), *LEDGER.index)
    records = scoring.log_records(
        scored, prediction_id, now, lit("pinned"), "evaluation", model_name
    )
    log = DayLog(spark, f"{output}/predictions")
    existing_records = log.read(
        first=_read_registration_time(spark, f"{output}/models/{model_name}").date()
    )
    log.append(records.join(existing_records, "prediction_id", "left_anti"))


def _read_registration_time(spark: SparkSession, path: str) -> datetime:
    return datetime.fromisoformat(
        read_json(spark, f"{path}/signature.json")["registered_at"]
    )
