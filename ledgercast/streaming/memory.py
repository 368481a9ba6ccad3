"""Per-series state for forecasting streams: a lookback window sized for the model, and the full history.

Both are tables with one version per micro-batch. A batch reads only earlier versions, so retries are idempotent.
Unlike Spark's state store, they can be backfilled externally, and their schema does not fix the window length.
The history is read only for series whose window is too short.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    concat,
    element_at,
    greatest,
    least,
    lit,
    posexplode,
    size,
    transform,
)

from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.operators.series import pack_series, unpack
from ledgercast.panel import LEDGER
from ledgercast.session import run_concurrently
from ledgercast.sources.change_log import ChangeLog
from ledgercast.sources.storage import materialize

SERIES, DAY, BALANCE = *LEDGER.index, LEDGER.target
DAILY_BALANCE_SCHEMA = "series_id bigint, value_date date, balance double"


def get_windows_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of each series' ``last_day``, ``n_days`` seen and ``window`` of recent balances, oldest first."""
    schema = "series_id bigint, last_day date, n_days bigint, window array<double>"
    return ChangeLog(
        spark,
        f"{output}/windows",
        schema,
        lambda df: deduplicate_latest(df, [SERIES], "n_days"),
        SERIES,
    )


def get_history_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the table of all days accepted by the stream. Each day is appended exactly once."""
    return ChangeLog(
        spark, f"{output}/history", DAILY_BALANCE_SCHEMA, lambda df: df, SERIES
    )


@dataclass(frozen=True)
class LookbackBatch:
    """A micro-batch's new days, packed into one row per series with the preceding balances their lookback requires."""

    series: DataFrame
    output: str
    batch_id: int

    @classmethod
    def of(cls, days: DataFrame, output: str, batch_id: int) -> LookbackBatch:
        """Load the lookback windows for ``days``, which must be deduplicated and have ``since`` and ``lookback`` columns.

        Days on or before the last day that an earlier batch accepted for the same series are dropped.
        """
        spark = days.sparkSession
        state_df = get_windows_table(spark, output).lookup(days, before=batch_id)
        joined_df = days.join(state_df.select(SERIES, "last_day"), SERIES, "left")
        new_days_df = joined_df.filter(coalesce(col(DAY) > col("last_day"), lit(True)))
        series_df = pack_series(
            new_days_df,
            [SERIES],
            DAY,
            balance=col(BALANCE),
            lookback=col("lookback"),
            since=col("since"),
        )

        n_days = coalesce("n_days", lit(0))
        required_length = array_max(
            transform("lookback", lambda lookback, i: coalesce(lookback, lit(0)) - i)
        )
        series_df = series_df.join(
            state_df.drop("last_day"), SERIES, "left"
        ).withColumns(
            {
                "n_days": n_days,
                "window": coalesce("window", array()),
                "wanted": least(required_length, n_days),
            }
        )
        return cls(
            _backfill_windows(
                materialize(series_df), get_history_table(spark, output), batch_id
            ),
            output,
            batch_id,
        )

    def days(self) -> DataFrame:
        """Return one row per accepted day, with up to ``lookback`` preceding balances in ``earlier``, oldest first."""
        exploded_days = posexplode(arrays_zip(DAY, BALANCE, "lookback", "since")).alias(
            "place", "day"
        )
        balances_df = self.series.withColumn("known", concat("window", BALANCE))
        exploded_df = balances_df.select(
            SERIES, "known", size("window").alias("before"), exploded_days
        )
        prior_balances = _slice_tail(
            col("known"), col("day.lookback"), col("before") + col("place")
        )
        return exploded_df.select(SERIES, "day.*", prior_balances.alias("earlier"))

    def remember(self, min_length: int = 0) -> None:
        """Persist the accepted days and trim each window to the larger of its last day's lookback and ``min_length``."""
        spark = self.series.sparkSession
        balances = concat("window", BALANCE)
        window_length = greatest(element_at("lookback", -1), lit(min_length))
        windows_df = self.series.select(
            SERIES,
            element_at(DAY, -1).alias("last_day"),
            (col("n_days") + size(DAY)).alias("n_days"),
            _slice_tail(balances, window_length, size(balances)).alias("window"),
        )
        accepted_df = unpack(self.series, [SERIES], [DAY, BALANCE])
        run_concurrently(
            spark,
            lambda: get_windows_table(spark, self.output).append(
                windows_df, self.batch_id
            ),
            lambda: get_history_table(spark, self.output).append(
                accepted_df, self.batch_id
            ),
        )


def _backfill_windows(
    series_df: DataFrame, history_table: ChangeLog, batch_id: int
) -> DataFrame:
    """Replace each window shorter than ``wanted`` with the tail of the series' stored history."""
    short_windows_df = series_df.filter(size("window") < col("wanted"))
    if short_windows_df.isEmpty():
        return series_df
    history_df = pack_series(
        history_table.lookup(short_windows_df, before=batch_id),
        [SERIES],
        DAY,
        past=col(BALANCE),
    ).drop(DAY)
    window = coalesce(_slice_tail(col("past"), col("wanted"), col("n_days")), "window")
    return materialize(
        series_df.join(history_df, SERIES, "left")
        .withColumn("window", window)
        .drop("past")
    )


def _slice_tail(values: Column, count: Column, end: Column) -> Column:
    """Return up to ``count`` trailing elements of ``values[:end]``, or an empty array if ``count`` is null."""
    length = least(coalesce(count, lit(0)), end)
    return F.slice(values, (end - length + 1).cast("int"), length.cast("int"))
