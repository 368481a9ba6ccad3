"""Anomaly detection with one isolation forest per series."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    when,
)

from ledgercast.functions.columns import quote
from ledgercast.operators.monitoring.isolation import (
    IsolationForest,
    IsolationForestSettings,
)
from ledgercast.operators.monitoring.predictions import compute_anomaly_streaks
from ledgercast.operators.series import (
    feature_array,
    map_series,
    pack_series,
    spread,
    unpack,
)
from ledgercast.operators.skew import Grouping
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.files import write_table

# A forest fitted on fewer rows is too unreliable to score unseen data.
MIN_FIT_ROWS = 10


def fit_detectors(
    df: DataFrame,
    columns: Sequence[str],
    settings: IsolationForestSettings = IsolationForestSettings(),
    panel: Panel = LEDGER,
) -> DataFrame:
    """Return one row per series, with the ``forest`` fitted on its ``n_fit`` complete rows and the score ``threshold``.

    The dates and scores of the training rows are included as arrays; see :func:`flag_training_rows`.
    """

    def fit(points: np.ndarray) -> tuple:
        forest = IsolationForest.grow(points, settings)
        scores = forest.scores(points)
        return len(points), settings.threshold(scores), scores, forest.to_bytes()

    complete_df = spread(
        df.dropna(subset=[quote(name) for name in columns]), panel.keys
    )
    series_df = pack_series(
        complete_df, panel.keys, panel.time, points=feature_array(columns)
    )
    output_schema = (
        "n_fit bigint, threshold double, anomaly_score array<double>, forest binary"
    )
    return map_series(series_df, fit, ["points"], output_schema)


def save_detectors(detectors: DataFrame, path: str) -> DataFrame:
    """Write fitted detectors to Parquet, sorted by series in small row groups so readers can skip unneeded series."""
    return write_table(
        detectors.sortWithinPartitions(detectors.columns[0]),
        path,
        {"parquet.block.size": 16 << 20},
    )


def flag_training_rows(detectors: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Return the ``anomaly_score`` and ``is_anomaly`` flag for every row the detectors were fitted on."""
    scores_df = unpack(
        detectors, [*panel.keys, "threshold"], [panel.time, "anomaly_score"]
    )
    return scores_df.select(
        *panel.index,
        "anomaly_score",
        (col("anomaly_score") > col("threshold")).alias("is_anomaly"),
    )


def drop_anomalies(df: DataFrame, flags: DataFrame, panel: Panel = LEDGER) -> DataFrame:
    """Remove rows flagged as anomalies."""
    return df.join(flags.filter("is_anomaly"), panel.index, "left_anti")


def flag_new_rows(
    df: DataFrame, detectors: DataFrame, columns: Sequence[str], panel: Panel = LEDGER
) -> DataFrame:
    """Score rows with their series' forest. Incomplete rows and series with too little training data are not ``scored``."""

    def score(points: np.ndarray, forest: bytes | None) -> tuple[list]:
        scores = np.full(len(points), None)
        if forest is not None:
            is_complete = ~np.isnan(points).any(axis=1)
            scores[is_complete] = IsolationForest.from_bytes(forest).scores(
                points[is_complete]
            )
        return (scores.tolist(),)

    keys = list(panel.keys)
    usable_forest = when(col("n_fit") >= MIN_FIT_ROWS, col("forest")).alias("forest")
    packed_df = pack_series(df, keys, panel.time, points=feature_array(columns))
    # The forests are larger than a small batch of new rows. Unlike a left join, an inner join lets Spark broadcast the rows.
    matched_df = packed_df.join(
        detectors.select(*keys, "n_fit", "threshold", usable_forest), keys
    )
    matched_df = map_series(
        matched_df, score, ["points", "forest"], "anomaly_score array<double>"
    )
    unmatched_df = packed_df.join(detectors, keys, "left_anti").select(
        *panel.index, array().alias("anomaly_score")
    )
    series_df = matched_df.unionByName(unmatched_df, allowMissingColumns=True)
    is_scored = col("anomaly_score").isNotNull()
    return unpack(
        series_df, [*panel.keys, "n_fit", "threshold"], [panel.time, "anomaly_score"]
    ).select(
        *panel.index,
        coalesce("n_fit", lit(0)).alias("n_fit"),
        is_scored.alias("scored"),
        "anomaly_score",
        when(is_scored, col("threshold")).alias("threshold"),
        (col("anomaly_score") > col("threshold")).alias("is_anomaly"),
    )


def flag_predictions(
    predictions: DataFrame,
    baseline: DataFrame,
    grouping: Grouping,
    settings: IsolationForestSettings = IsolationForestSettings(),
) -> DataFrame:
    """Add ``n_baseline`` and ``flagged``, which marks predictions that are anomalous against their series' baseline.

    In one dimension, a forest's classification changes at only a few decision boundaries. Python returns just those,
    so the prediction log is flagged in the JVM without being grouped by series. The flag is null for unchecked rows.
    """

    def find_decision_boundaries(values: np.ndarray) -> tuple:
        if values.size < MIN_FIT_ROWS:
            return values.size, None
        split_points, scores = IsolationForest.grow(values[:, None], settings).steps()
        is_anomalous = scores > settings.threshold(
            scores[np.searchsorted(split_points, values)]
        )
        return (
            values.size,
            np.concatenate(([-np.inf], split_points))[
                np.diff(is_anomalous, prepend=False)
            ],
        )

    grouped_baseline = spread(
        baseline.filter(col("prediction").isNotNull()), grouping.keys, predictions
    ).groupBy(*grouping.keys)
    series_df = grouped_baseline.agg(
        sort_array(collect_list("prediction")).alias("values")
    )
    detectors = map_series(
        series_df,
        find_decision_boundaries,
        ["values"],
        "n_baseline bigint, changes array<double>",
    )
    prediction = col("prediction")
    n_boundaries_below = array_size(
        F.filter("changes", lambda boundary: boundary < prediction)
    )
    flag_columns = {
        "n_baseline": coalesce("n_baseline", lit(0)),
        "flagged": when(prediction.isNotNull(), n_boundaries_below % 2 == 1),
    }
    return (
        grouping.attach(predictions, detectors, "prediction_id")
        .withColumns(flag_columns)
        .drop("changes")
    )


def build_anomaly_report(flags: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarize each series' checked and flagged prediction counts, and its streak of consecutive anomalous days."""
    is_skipped = (col("n_baseline") < MIN_FIT_ROWS) | (col("n_values") == 0)
    return compute_anomaly_streaks(flags, [*keys, "n_baseline"]).select(
        *keys,
        "n_baseline",
        col("n_values").alias("checked_count"),
        is_skipped.alias("skipped"),
        when(~is_skipped, col("n_flags")).alias("anomaly_count"),
        when(~is_skipped, col("n_flags") / col("n_values")).alias("anomaly_share"),
        when(~is_skipped, col("streak_days")).alias("streak_days"),
    )
