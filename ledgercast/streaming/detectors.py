"""Streaming change-point and anomaly detection on ledger days."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgercast.operators.monitoring.anomalies import flag_new_rows
from ledgercast.operators.monitoring.change_points import variance_gain, regime
from ledgercast.operators.monitoring.recurrences import (
    DetectorConfig,
    DetectorState,
    variance_scan,
)
from ledgercast.operators.series import map_series, pack_series, spread
from ledgercast.operators.splits import filter_labelled
from ledgercast.panel import LEDGER
from ledgercast.sources.ranges import read_for_series
from ledgercast.sources.storage import (
    get_committed_path,
    write_dir_staged,
    write_idempotent,
)
from ledgercast.sources.tables import AMOUNT_COLUMNS
from ledgercast.streaming.ordering import MIN_DAY_SENTINEL, NewDayBuffer, DailyValues
from ledgercast.streaming.runtime import start, start_append_stream

ALARM_SCHEMA = """
    series_id bigint, value_date date, balance double, statistic double, alarm boolean, regime string,
    outcome string"""
ANOMALY_RESULT_SCHEMA = """
    series_id bigint, value_date date, n_fit bigint, scored boolean, anomaly_score double, threshold double,
    is_anomaly boolean"""


def warm_up_detectors(
    history_df: DataFrame, detector: DetectorConfig = DetectorConfig()
) -> DataFrame:
    """Run the detector over each series' historical balances and return the initial state for the stream.

    The ``memory`` column holds the last processed day, the gain and the detector state: eight numbers, regardless of
    series length.
    """

    def compute_initial_state(
        days: np.ndarray, values: np.ndarray, gain: float
    ) -> tuple:
        return ([float(days[-1]), gain, *variance_scan(values, gain, detector).state],)

    labelled_df = spread(filter_labelled(history_df), LEDGER.keys).withColumn(
        "day", unix_date(LEDGER.time)
    )
    series_df = pack_series(
        labelled_df,
        LEDGER.keys,
        "day",
        variance_gain(LEDGER.target),
        values=col(LEDGER.target),
    )
    return map_series(
        series_df,
        compute_initial_state,
        ["day", "values", "gain"],
        "memory array<double>",
    )


def start_change_alarms(
    days: DataFrame,
    warmed_up: DataFrame,
    output: str,
    detector: DetectorConfig = DetectorConfig(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that raises volatility alarms on incoming balances. Rows for processed days are marked late.

    The initial state in ``warmed_up`` is read once through a second stream and then maintained in the state store.
    """

    def update_state(
        key: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        def build_output(
            rows: DailyValues,
            statistic: np.ndarray | float,
            is_red: np.ndarray | bool,
            on_time: bool,
        ) -> list:
            columns = {
                "day": rows.days,
                "value": rows.values,
                "statistic": statistic,
                "red": is_red,
                "on_time": on_time,
            }
            return (
                [pd.DataFrame({"series_id": key[0], **columns})]
                if rows.days.size
                else []
            )

        last_day, gain, *detector_state = (
            state.get[0] if state.exists else (MIN_DAY_SENTINEL, 1.0)
        )
        buffer = NewDayBuffer(int(last_day))
        for chunk in chunks:
            is_initial_state = chunk["day"].to_numpy() == MIN_DAY_SENTINEL
            if is_initial_state.any():
                last_day, gain, *detector_state = map(
                    float, chunk["memory"].iloc[is_initial_state.argmax()]
                )
                buffer.processed_until, chunk = int(last_day), chunk[~is_initial_state]
            yield from build_output(buffer.take(chunk), 0.0, False, on_time=False)
        scan_result = variance_scan(
            buffer.fresh.values, gain, detector, DetectorState(*detector_state)
        )
        state.update(([float(buffer.last_day), gain, *scan_result.state],))
        yield from build_output(
            buffer.fresh, scan_result.statistic, scan_result.red, on_time=True
        )

    spark = days.sparkSession
    initial_state_path = f"{output}/initial_state"
    write_idempotent(warmed_up, initial_state_path)
    initial_state_df = spark.readStream.schema(warmed_up.schema).parquet(
        get_committed_path(spark, initial_state_path)
    )
    initial_state_df = initial_state_df.withColumn("day", lit(MIN_DAY_SENTINEL))
    balances_df = filter_labelled(days).select(
        "series_id", unix_date(LEDGER.time).alias("day"), col("balance").alias("value")
    )
    detections = balances_df.unionByName(
        initial_state_df, allowMissingColumns=True
    ).groupBy("series_id")
    detections = detections.applyInPandasWithState(
        update_state,
        "series_id bigint, day int, value double, statistic double, red boolean, on_time boolean",
        "memory array<double>",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    on_time = col("on_time")
    statistic = when(on_time, col("statistic"))
    alarms_df = detections.select(
        "series_id",
        date_from_unix_date("day").alias(LEDGER.time),
        col("value").alias("balance"),
        statistic.alias("statistic"),
        (statistic > detector.threshold).alias("alarm"),
        when(on_time, regime(col("red"))).alias("regime"),
        when(on_time, "on_time").otherwise("late").alias("outcome"),
    )
    return start_append_stream(alarms_df, output, every)


def read_alarms(
    spark: SparkSession, output: str, outcome: str = "on_time"
) -> DataFrame:
    """Read the stored alarms, or the skipped late rows if ``outcome`` is ``late``."""
    return (
        spark.read.schema(ALARM_SCHEMA)
        .parquet(f"{output}/rows")
        .where(col("outcome") == outcome)
        .drop("outcome")
    )


def start_anomaly_tests(
    days: DataFrame,
    detectors: str,
    output: str,
    columns: Sequence[str] = AMOUNT_COLUMNS,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that scores incoming days with the isolation forests saved at ``detectors``, without refitting.

    Each batch overwrites its own directory under ``<output>/verdicts``, so retries are idempotent.
    """

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        results_df = flag_new_rows(
            batch_df, read_for_series(detectors, batch_df), columns
        )
        write_dir_staged(
            batch_df.sparkSession,
            f"{output}/verdicts/batch={batch_id}",
            results_df.write.parquet,
        )

    return start(
        days.sparkSession, days.writeStream.foreachBatch(score_batch), output, every
    )


def read_anomaly_results(spark: SparkSession, output: str) -> DataFrame:
    """Read the stored anomaly detection results."""
    return (
        spark.read.schema(ANOMALY_RESULT_SCHEMA)
        .parquet(f"{output}/verdicts")
        .drop("batch")
    )
