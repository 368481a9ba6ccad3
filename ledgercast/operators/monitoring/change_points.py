"""Change-point detection for daily series and for prediction logs of any length."""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    stddev_pop,
    unix_date,
    unix_micros,
    when,
)

from ledgercast.operators.monitoring.recurrences import (
    DetectorConfig,
    DetectorState,
    after_stretch,
    mean_scan,
    summarise_segment,
    variance_scan,
)
from ledgercast.operators.series import map_series, pack_series, spread, unpack
from ledgercast.operators.skew import Grouping, hot_keys_apart, running_sum
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.storage import materialize

# Each pass makes one more part of the state exact: the value sums, the error sums, the statistic, then the alarm flags.
STATE_PROPAGATION_PASSES = 4
TIMELINE_COLUMNS = ("logged", "time", "tie")


def variance_gain(value_col: str) -> Column:
    """Return an aggregate for the variance detector's ``gain``: 1 / population stddev, or 1 for a constant series."""
    gain = 1 / greatest(stddev_pop(value_col), lit(1e-6))
    return when(F.min(value_col) < F.max(value_col), gain).otherwise(1.0).alias("gain")


def regime(is_red: Column) -> Column:
    """Map the boolean alarm regime flag to its label, ``red`` or ``blue``."""
    return when(is_red, "red").when(~is_red, "blue")


def detect_variance_changes(
    df: DataFrame, detector: DetectorConfig = DetectorConfig(), panel: Panel = LEDGER
) -> DataFrame:
    """Return the prior mean and variance, Shiryaev-Roberts ``statistic``, ``alarm`` and ``regime`` per labelled day."""
    return _run_detector(
        df,
        lambda values, gain: variance_scan(values, gain, detector)[:-1],
        "prior_variance",
        panel,
    )


def detect_mean_changes(
    df: DataFrame, detector: DetectorConfig = DetectorConfig(), panel: Panel = LEDGER
) -> DataFrame:
    """Return the prior mean, ``z_score``, CUSUM ``statistic``, ``alarm`` and ``regime`` per labelled day."""
    return _run_detector(
        df, lambda values, _: mean_scan(values, detector)[:-1], "z_score", panel
    )


def _run_detector(
    df: DataFrame,
    scan_fn: Callable[[np.ndarray, float], tuple],
    detail_col: str,
    panel: Panel,
) -> DataFrame:
    labelled_df = spread(df.filter(col(panel.target).isNotNull()), panel.keys)
    series_df = pack_series(
        labelled_df,
        panel.keys,
        panel.time,
        variance_gain(panel.target),
        values=col(panel.target).cast("double"),
    )
    output_types = {
        "prior_mean": "double",
        detail_col: "double",
        "statistic": "double",
        "alarm": "boolean",
        "regime": "boolean",
    }
    traces_df = map_series(
        series_df,
        scan_fn,
        ["values", "gain"],
        ", ".join(f"{name} array<{dtype}>" for name, dtype in output_types.items()),
    )
    return unpack(traces_df, panel.keys, [panel.time, *output_types]).withColumn(
        "regime", regime(col("regime"))
    )


@hot_keys_apart
def change_points_after_baseline(
    served: DataFrame,
    baseline: DataFrame,
    grouping: Grouping,
    detector: DetectorConfig = DetectorConfig(),
    min_values: int = 10,
) -> DataFrame:
    """Detect variance changes in the served predictions of each logged series, after warming up on its baseline.

    If all served predictions are null, the baseline itself is evaluated. Series with fewer than ``min_values``
    values in total are not evaluated.
    """
    keys = list(grouping.keys)

    def to_timeline(
        df: DataFrame, is_logged: bool, time: Column, tiebreaker: Column
    ) -> DataFrame:
        return df.select(
            *keys, lit(is_logged), time.cast("bigint"), tiebreaker, "prediction"
        ).toDF(*keys, *TIMELINE_COLUMNS, "value")

    timeline_df = to_timeline(baseline, False, unix_date("value_date"), lit("")).union(
        to_timeline(served, True, unix_micros("created_at"), col("prediction_id"))
    )

    def count_alarms(
        values: np.ndarray, gain: float, initial_state: np.ndarray, n_logged: int
    ) -> tuple:
        trace = variance_scan(
            values, gain, detector, DetectorState(*initial_state.tolist())
        )
        starts = 0, values.size - n_logged
        return tuple(
            (
                values.size - start,
                int(trace.alarm[start:].sum()),
                int(trace.red[start:].sum()),
            )
            for start in starts
        )

    def sum_recent(field: str) -> Column:
        total = when(F.sum("of_log.size") > 0, F.sum(f"of_log.{field}")).otherwise(
            F.sum(f"of_all.{field}")
        )
        return when(F.sum("of_all.size") >= min_values, total)

    input_cols = ["values", "gain", "entry", "n_logged"]
    counts_schema = "struct<size: bigint, alarms: bigint, reds: bigint>"
    counts_df = map_series(
        _chunks(timeline_df, grouping, detector),
        count_alarms,
        input_cols,
        f"of_all {counts_schema}, of_log {counts_schema}",
    )
    report_df = counts_df.groupBy(*keys).agg(
        bool_or("logged").alias("logged"),
        F.sum("of_all.size").alias("n_values"),
        sum_recent("size").alias("recent_window"),
        sum_recent("alarms").alias("recent_alarms"),
        (sum_recent("alarms") > 0).alias("change_point_detected"),
        (sum_recent("reds") > 0).alias("red_detected"),
    )
    return report_df.filter("logged").drop("logged")


def _chunks(
    timeline_df: DataFrame, grouping: Grouping, detector: DetectorConfig
) -> DataFrame:
    """Split each series into bounded ``values`` arrays with its ``gain`` and the exact initial state (``entry``).

    A short series is a single chunk; a long one is ranked across the cluster and split by rank.
    """
    keys = list(grouping.keys)
    chunk_keys = [*grouping.keys, "chunk"]
    value = col("value")
    logged_aggs = bool_or("logged").alias("logged"), count(
        when(col("logged"), value)
    ).alias("n_logged")
    running_count = running_sum(value.isNotNull().cast("bigint"))
    default_state = lit(list(DetectorState()))
    if not grouping.skewed:
        ranked_df = grouping.with_running(
            spread(timeline_df, keys), TIMELINE_COLUMNS, seen=running_count
        )
        packed_df = pack_series(
            ranked_df, keys, "seen", variance_gain("value"), *logged_aggs, values=value
        ).drop("seen")
        return packed_df.withColumns(
            {"values": array_compact("values"), "entry": default_state}
        )

    ranked_df = grouping.with_running(timeline_df, TIMELINE_COLUMNS, seen=running_count)
    chunk_id = floor(
        greatest(col("seen") - 1, lit(0)) / max(grouping.max_rows // 2, detector.window)
    )
    chunks_df = pack_series(
        ranked_df.withColumn("chunk", chunk_id),
        chunk_keys,
        "seen",
        *logged_aggs,
        values=value,
    ).drop("seen")
    series_stats_df = ranked_df.groupBy(*keys).agg(
        variance_gain("value"), (F.max(chunk_id) > 0).alias("is_cut")
    )
    chunks_df = grouping.attach(
        chunks_df.withColumn("values", array_compact("values")),
        series_stats_df,
        "chunk",
    )
    chunks_df = materialize(spread(chunks_df, chunk_keys))
    states_df = _compute_chunk_initial_states(
        chunks_df.filter("is_cut").select(*chunk_keys, "values", "gain"), keys, detector
    )
    return chunks_df.join(states_df, chunk_keys, "left").withColumn(
        "entry", coalesce("entry", default_state)
    )


def _compute_chunk_initial_states(
    chunks_df: DataFrame, keys: list[str], detector: DetectorConfig
) -> DataFrame:
    """Compute the detector's initial state (``entry``) for each chunk.

    The recurrence is sequential, but a chunk's effect on the state can be summarised in a dozen numbers. All chunks
    are therefore scanned in parallel from an assumed state, and only their summaries are applied in order to correct it.
    """

    def summarise_chunk(
        values: np.ndarray, gain: float, initial_state: np.ndarray
    ) -> tuple:
        return (
            summarise_segment(
                values, gain, detector, DetectorState(*initial_state.tolist())
            ),
        )

    def propagate_states(summaries: np.ndarray) -> tuple:
        return (
            [
                list(state)
                for state in accumulate(
                    summaries[:-1], after_stretch, initial=DetectorState()
                )
            ],
        )

    initialised_df = chunks_df.withColumn("entry", lit(list(DetectorState())))
    for _ in range(STATE_PROPAGATION_PASSES):
        summaries_df = map_series(
            initialised_df,
            summarise_chunk,
            ["values", "gain", "entry"],
            "effect array<double>",
        )
        packed_df = pack_series(summaries_df, keys, "chunk", effects=col("effect"))
        propagated_df = map_series(
            packed_df, propagate_states, ["effects"], "entry array<array<double>>"
        )
        states_df = unpack(propagated_df, keys, ["chunk", "entry"])
        initialised_df = chunks_df.join(states_df, [*keys, "chunk"], "left")
    return states_df
