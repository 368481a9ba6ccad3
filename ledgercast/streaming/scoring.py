"""Streaming inference for scoring requests and daily ledger balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from ledgercast.functions.columns import nullify_non_finite
from ledgercast.operators.features.covariates import SideInputs, join_series_as_of
from ledgercast.operators.features.history import Lookback, required_lookback_rows
from ledgercast.operators.models import scoring
from ledgercast.operators.models.registry import (
    SERIES_KEY,
    get_champion_periods,
    get_required_lookback,
    resolve_models,
    get_serving_models,
)
from ledgercast.panel import LEDGER
from ledgercast.plans.serving.jobs import record_requests, open_request_logs
from ledgercast.session import run_concurrently
from ledgercast.sources.files import conform_to_schema
from ledgercast.sources.ranges import read_for_series
from ledgercast.sources.storage import materialize, write_dir_staged
from ledgercast.streaming.memory import DAILY_BALANCE_SCHEMA, LookbackBatch
from ledgercast.streaming.runtime import start

DAY_OUTCOME_SCHEMA = """
    series_id bigint, value_date date, model_version bigint, lookback int, prediction double, balance double,
    outcome string"""


def start_request_scoring(
    requests: DataFrame, registry: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Score feature requests with the model versions available at request time, and log each request once.

    Each micro-batch reloads the registry entries for its series, so new versions are picked up without a restart.
    Retries are deduplicated against the logs, no matter how late they arrive.
    """

    def score_batch(batch_df: DataFrame, _: int) -> None:
        resolved_df = resolve_models(
            batch_df, read_for_series(registry, batch_df), as_of_request=True
        )
        record_requests(scoring.score_feature_payloads(resolved_df), output)

    feature_requests_df = requests.filter(col("endpoint") == scoring.FEATURES_ENDPOINT)
    return start(
        requests.sparkSession,
        feature_requests_df.writeStream.foreachBatch(score_batch),
        output,
        every,
    )


def read_scoring_responses(spark: SparkSession, output: str) -> DataFrame:
    """Return each logged request with its prediction, or with its error if no retry has succeeded."""
    prediction_log_df, error_log_df = (
        request_log.read() for request_log in open_request_logs(spark, output)
    )
    successes_df = prediction_log_df.selectExpr(
        "bigint(prediction_id) AS request_id",
        "series_id",
        "log_date",
        "bigint(model_version)",
        "prediction",
    )
    failures_df = error_log_df.select(
        "request_id", "series_id", "log_date", "model_version", "error"
    )
    return successes_df.unionByName(
        failures_df.join(successes_df, "request_id", "left_anti"),
        allowMissingColumns=True,
    )


def start_day_scoring(
    days: DataFrame,
    registry: str,
    output: str,
    lookback: Lookback = Lookback((), ()),
    sides: SideInputs = SideInputs(),
    every: str | None = None,
    promotions: str | None = None,
) -> StreamingQuery:
    """Score each incoming ledger day from a stored lookback window of balances, picking up model changes as they occur.

    Each series uses its current champion or latest model version. If ``promotions`` (a table of champion changes) is
    given, each day instead uses the champion as of its UTC midnight. Both tables are reloaded in every micro-batch.

    Each window is sized for its series' model and is backfilled from stored history when a new model needs a longer
    lookback, so promotions and restarts need no warm-up. ``lookback`` only sets a minimum window length to avoid such
    backfills, and may change between restarts.

    Rows are appended to ``<output>/forecasts``, partitioned by ``outcome``: scored, no_model, short_history,
    missing_covariate, invalid (null series or date) or late. Duplicate rows for a new day are deduplicated by keeping
    the lowest balance; the rest are also marked late.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        models_df = materialize(_get_serving_models(batch_df, registry, promotions))
        deduplicated_df = (
            batch_df.dropna(subset=LEDGER.index)
            .groupBy(*LEDGER.index)
            .agg(F.min("balance").alias("balance"))
        )
        lookbacks_df = models_df.select(
            SERIES_KEY, col("since").alias(LEDGER.time), "since", "lookback"
        )
        lookback_batch, required_lookback = run_concurrently(
            spark,
            lambda: LookbackBatch.of(
                join_series_as_of(deduplicated_df, lookbacks_df), output, batch_id
            ),
            lambda: get_required_lookback(models_df.select("model.*")),
        )
        accepted_df = lookback_batch.days()
        with_model_df = accepted_df.join(
            models_df.drop("lookback"), [SERIES_KEY, "since"], "left"
        )
        scored_df = scoring.score_after_history(
            with_model_df, LEDGER.time, required_lookback, sides
        ).withColumns(
            {
                "model_version": col("model.model_version"),
                "outcome": coalesce("error", lit("scored")),
            }
        )
        outcomes_df = conform_to_schema(scored_df, DAY_OUTCOME_SCHEMA).unionByName(
            conform_to_schema(
                get_rejected_rows(batch_df, accepted_df), DAY_OUTCOME_SCHEMA
            )
        )
        writer = outcomes_df.write.partitionBy("outcome")
        run_concurrently(
            spark,
            lambda: write_dir_staged(
                spark, f"{output}/forecasts/batch={batch_id}", writer.parquet
            ),
            lambda: lookback_batch.remember(lookback.depth),
        )

    balances_df = nullify_non_finite(
        conform_to_schema(
            days.select(*LEDGER.index, LEDGER.target), DAILY_BALANCE_SCHEMA
        )
    )
    return start(
        days.sparkSession,
        balances_df.writeStream.foreachBatch(score_batch),
        output,
        every,
    )


def read_day_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Return every processed row with its ``outcome``, model version, ``lookback`` and prediction, if any."""
    return (
        spark.read.schema(DAY_OUTCOME_SCHEMA)
        .parquet(f"{output}/forecasts")
        .drop("batch")
    )


def read_day_forecasts(
    spark: SparkSession, output: str, outcome: str = "scored"
) -> DataFrame:
    """Return the stored rows with the given ``outcome``, by default the scored forecasts."""
    return (
        read_day_outcomes(spark, output)
        .filter(col("outcome") == outcome)
        .drop("lookback", "outcome")
    )


def get_rejected_rows(batch_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return the rows of a batch that were not accepted, with ``outcome`` set to invalid or late."""
    has_null_key = col(SERIES_KEY).isNull() | col(LEDGER.time).isNull()
    rejected_df = batch_df.exceptAll(accepted_df.select(batch_df.columns))
    return rejected_df.withColumn(
        "outcome", when(has_null_key, "invalid").otherwise("late")
    )


def _get_serving_models(
    batch_df: DataFrame, registry: str, promotions: str | None
) -> DataFrame:
    """Return each ``model`` for the batch's series, with its effective date (``since``) and ``lookback`` in rows."""
    versions_df = read_for_series(registry, batch_df)
    if promotions is None:
        models_df = get_serving_models(versions_df).select(
            SERIES_KEY, expr("DATE '0001-01-01' AS since"), "model"
        )
    else:
        models_df = get_champion_periods(
            read_for_series(promotions, batch_df), versions_df
        )
    return models_df.withColumn(
        "lookback", required_lookback_rows(col("model.model_inputs.feature"))
    )
