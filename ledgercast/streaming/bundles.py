"""Forecast incoming ledger days with saved model bundles that can be hot-swapped while the stream runs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, get, lit, size, struct, when
from pyspark.sql.streaming import StreamingQuery

from ledgercast.functions.columns import named, nullify_non_finite, numeric_columns
from ledgercast.ml.bundle import forecast_from_history, load_bundle
from ledgercast.ml.releases import Release, read_schedule
from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.panel import LEDGER
from ledgercast.session import run_concurrently
from ledgercast.sources.files import conform_to_schema
from ledgercast.sources.storage import materialize, write_dir_staged
from ledgercast.streaming.memory import (
    BALANCE,
    DAY,
    DAILY_BALANCE_SCHEMA,
    LookbackBatch,
)
from ledgercast.streaming.runtime import start
from ledgercast.streaming.scoring import get_rejected_rows

BUNDLE_OUTCOME_SCHEMA = """
    series_id bigint, value_date date, served_since date, lookback int, prediction double, balance double,
    missing_features array<string>, outcome string"""
# Enough to cache both the outgoing and the incoming bundle during a swap.
MAX_CACHED_BUNDLES = 2


def start_bundle_scoring(
    days: DataFrame, schedule_path: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that forecasts each incoming ledger day with the bundle released for that date.

    The release schedule is reloaded from ``schedule_path`` on every batch. If a bundle needs a longer lookback than
    its predecessor, the window is backfilled from the stream's stored history, so forecasts match batch scoring on
    the full ledger. ``days`` must include any extra input columns that a bundle was fitted with.

    Rows are appended under ``<output>/forecasts``, partitioned by ``outcome``: scored, missing_features, no_model,
    invalid (null series or date) or late. Among duplicates of a new day, the row with the lowest balance is kept and
    the rest are marked late.
    """
    extra_cols = [
        named(name) for name in numeric_columns(days, [*LEDGER.index, BALANCE])
    ]
    load_cached_bundle = lru_cache(MAX_CACHED_BUNDLES)(
        partial(load_bundle, days.sparkSession)
    )

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_df = materialize(batch_df)
        releases = read_schedule(spark, schedule_path)
        deduped_df = deduplicate_latest(
            batch_df.dropna(subset=LEDGER.index),
            LEDGER.index,
            struct(-col(BALANCE), *extra_cols),
        )
        lookback_batch = LookbackBatch.of(
            conform_to_schema(deduped_df, DAILY_BALANCE_SCHEMA).withColumns(
                _build_release_columns(releases)
            ),
            output,
            batch_id,
        )
        accepted_df = materialize(
            lookback_batch.days().join(deduped_df.drop(BALANCE), LEDGER.index)
        )
        no_model_df = accepted_df.filter(col("since").isNull()).select(
            *LEDGER.index, BALANCE
        )
        outcome_dfs = [
            *_forecast_by_release(accepted_df, releases, load_cached_bundle),
            no_model_df.withColumn("outcome", lit("no_model")),
            get_rejected_rows(
                conform_to_schema(batch_df, DAILY_BALANCE_SCHEMA), accepted_df
            ),
        ]
        result_df = reduce(
            DataFrame.unionByName,
            [conform_to_schema(df, BUNDLE_OUTCOME_SCHEMA) for df in outcome_dfs],
        )
        writer = result_df.write.partitionBy("outcome")
        run_concurrently(
            spark,
            lambda: write_dir_staged(
                spark, f"{output}/forecasts/batch={batch_id}", writer.parquet
            ),
            lookback_batch.remember,
        )

    input_df = nullify_non_finite(days.select(*LEDGER.index, BALANCE, *extra_cols))
    return start(
        days.sparkSession, input_df.writeStream.foreachBatch(score_batch), output, every
    )


def read_bundle_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read every received row with its ``outcome``, its bundle's effective date, and its prediction, if any."""
    return (
        spark.read.schema(BUNDLE_OUTCOME_SCHEMA)
        .parquet(f"{output}/forecasts")
        .drop("batch")
    )


def _build_release_columns(releases: Sequence[Release]) -> dict[str, Column]:
    """Build ``since`` and ``lookback`` columns for the release active on each row's date; null before the first."""
    start_dates = lit([release.since for release in releases]).cast("array<date>")
    lookbacks = lit([release.lookback for release in releases]).cast("array<int>")
    release_index = (
        size(F.filter(start_dates, lambda start_date: start_date <= col(DAY))) - 1
    )
    return {
        "since": get(start_dates, release_index),
        "lookback": get(lookbacks, release_index),
    }


def _forecast_by_release(
    accepted_df: DataFrame,
    releases: Sequence[Release],
    load_model: Callable[[str], PipelineModel],
) -> Iterator[DataFrame]:
    """Yield the forecasts of each release that has rows in this batch, loading only those releases' bundles."""
    (active_release_dates,) = accepted_df.agg(collect_set("since")).first()
    outcome = when(size("missing_features") == 0, "scored").otherwise(
        "missing_features"
    )
    for release in releases:
        if release.since in active_release_dates:
            release_df = accepted_df.filter(col("since") == release.since)
            yield forecast_from_history(
                load_model(release.bundle), release_df, "earlier"
            ).withColumns(
                {
                    "served_since": lit(release.since),
                    "lookback": lit(release.lookback),
                    "outcome": outcome,
                }
            )
