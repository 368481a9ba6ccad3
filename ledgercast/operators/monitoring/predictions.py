"""Operators for served predictions: feature payloads, late-arriving actuals, summary statistics and live error.

A log may be skewed toward one series, so these operators aggregate before shuffling and take a
:class:`~ledgercast.operators.skew.Grouping` wherever rows are joined to per-series statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    reverse,
    schema_of_variant,
    size,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    to_json,
    transform,
    try_divide,
    var_pop,
    when,
)

from ledgercast.functions.calendar import to_utc_date
from ledgercast.functions.columns import alias_columns, bind, finite_or_null
from ledgercast.functions.distributions import (
    NUM_BINS,
    bin_counts,
    bin_index,
    decile_edges,
    snap,
    population_stability_index,
)
from ledgercast.functions.metrics import error_metrics
from ledgercast.functions.parsing import parse_iso_day, parse_json
from ledgercast.operators.quantiles import with_exact_quantiles
from ledgercast.operators.skew import Grouping, hot_keys_apart

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))
IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9
# ``scatter`` is the sum of squared deviations; ``before`` and ``now`` are the baseline and daily bin counts.
DAILY_AGGREGATES_SCHEMA = """
    series_id bigint, log_date date, n_predictions bigint, n_missing bigint, mean_prediction double, scatter double,
    before array<bigint>, now array<bigint>"""


def deduplicate_predictions(log_df: DataFrame, *columns: str | Column) -> DataFrame:
    """Return one row per logged prediction, with its id, series, value and the given extra columns.

    Rows with the same id are exact duplicates, so pruning columns first is safe and keeps payloads out of the shuffle.
    """
    return log_df.select(
        "prediction_id", "series_id", "prediction", *columns
    ).distinct()


def explode_logged_features(log_df: DataFrame) -> DataFrame:
    """Explode the ``features`` JSON object into one row per prediction and key, with ``number_value`` or ``text_value``.

    Single quotes are accepted, duplicate keys keep their last value, and non-object payloads produce no rows.
    """
    payloads_df = log_df.select("prediction_id", "series_id", "features").distinct()
    parsed = parse_json(col("features"), "map<string, variant>", single_quotes=True)
    reversed_df = payloads_df.withColumn("entries", reverse(map_entries(parsed))).drop(
        "features"
    )
    feature_names = col("entries.key")
    unique_entries = when(
        size(array_distinct(feature_names)) == size(feature_names), col("entries")
    )
    unique_entries = unique_entries.otherwise(
        F.filter(
            "entries", lambda e, i: array_position(feature_names, e["key"]) == i + 1
        )
    )
    entries_df = reversed_df.select(
        "prediction_id", "series_id", inline(unique_entries)
    )
    is_text = when(
        col("written").startswith('"'), schema_of_variant("value") == "STRING"
    ).otherwise(False)
    return entries_df.withColumn("written", to_json("value")).select(
        "prediction_id",
        "series_id",
        col("key").alias("feature"),
        when(~is_text, finite_or_null(col("written").try_cast("double"))).alias(
            "number_value"
        ),
        when(is_text, col("value").cast("string")).alias("text_value"),
    )


def feature_date(features: Column) -> Column:
    """Parse the ``date`` field of a logged feature payload, or return null if there is none."""
    may_have_date = features.contains("date") | features.contains("\\u")
    parsed = when(
        may_have_date, parse_json(features, "struct<date: string>", single_quotes=True)
    )
    return bind(parsed["date"], parse_iso_day)


def attach_actuals_by_id(served: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Fill a missing ``actual`` with the latest value reported for the prediction id, and add ``actual_source``."""
    joined_df = served.join(
        get_latest_actuals(actuals_df, ["prediction_id"]), "prediction_id", "left"
    )
    source = when(col("actual").isNotNull(), "log").when(
        col("reported").isNotNull(), "reported"
    )
    return joined_df.withColumns(
        {"actual": coalesce("actual", "reported"), "actual_source": source}
    ).drop("reported")


def attach_actuals_by_date(
    served: DataFrame, actuals_df: DataFrame, grouping: Grouping
) -> DataFrame:
    """Fill a missing ``actual`` with the latest value reported for the series and ``monitoring_date``.

    ``monitoring_date`` is the ``feature_date`` if any prediction in the series has one, otherwise the UTC date of
    ``created_at``. ``date_source`` records which was used.
    """
    dated_df = grouping.with_totals(
        served, "prediction_id", self_dated=count("feature_date")
    )
    has_feature_date = col("self_dated") > 0
    dated_df = dated_df.withColumns(
        {
            "monitoring_date": when(has_feature_date, col("feature_date")).otherwise(
                to_utc_date(col("created_at"))
            ),
            "date_source": when(has_feature_date, "features").otherwise("created_at"),
        }
    )
    daily_grouping = grouping.by("monitoring_date")
    latest_df = get_latest_actuals(
        actuals_df.withColumnRenamed("value_date", "monitoring_date"),
        daily_grouping.keys,
    )
    joined_df = daily_grouping.attach(dated_df, latest_df, "prediction_id")
    return joined_df.withColumn("actual", coalesce("actual", "reported")).drop(
        "reported", "self_dated", "feature_date"
    )


def get_latest_actuals(actuals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest actual per key as ``reported``, taking the largest on ties. Null keys and values are ignored."""
    grouped = actuals_df.dropna(subset=[*keys, "actual"]).groupBy(*keys)
    return grouped.agg(
        F.max(struct("reported_at", "actual"))["actual"].alias("reported")
    )


@hot_keys_apart
def flag_outliers(served: DataFrame, grouping: Grouping) -> DataFrame:
    """Add each series' exact quartiles as ``quantiles``, and mark rows outside Tukey's fences as ``flagged``."""
    quartiles_df = with_exact_quantiles(
        served, grouping, "prediction", QUARTILES, "prediction_id"
    )
    q1 = col("quantiles")[0]
    q3 = col("quantiles")[2]
    value = col("prediction")
    margin = IQR_MULTIPLIER * (q3 - q1) + FENCE_TOLERANCE
    is_outlier = (q1 < q3) & ((value < q1 - margin) | (value > q3 + margin))
    return quartiles_df.withColumn("flagged", coalesce(is_outlier, lit(False)))


def summarise_predictions(served: DataFrame, grouping: Grouping) -> DataFrame:
    """Compute the count, mean, exact median, sample stddev and outlier share of each series' predictions."""
    grouped = flag_outliers(served, grouping).groupBy(*grouping.keys)
    return grouped.agg(
        count("prediction").alias("n_predictions"),
        avg("prediction").alias("mean_prediction"),
        F.max(col("quantiles")[1]).alias("median_prediction"),
        stddev_or_zero("prediction").alias("std_prediction"),
        try_divide(count_if("flagged"), count("prediction")).alias("outlier_share"),
    )


def fit_baseline_bins(baseline_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute decile ``edges`` and bin counts (``before``) for each series whose daily baseline has at least two bins."""
    series_df = baseline_df.groupBy(*keys).agg(
        sort_array(collect_list("prediction")).alias("sorted")
    )
    exploded_df = series_df.withColumn("edges", decile_edges(col("sorted"))).select(
        *keys, "edges", explode(transform("sorted", snap)).alias("value")
    )
    binned_df = exploded_df.filter(size("edges") >= 3).withColumn(
        "bin", bin_index(col("value"), col("edges"))
    )
    return binned_df.groupBy(*keys, "edges").agg(bin_counts("bin").alias("before"))


def aggregate_by_day(
    served: DataFrame, bins: DataFrame, grouping: Grouping
) -> DataFrame:
    """Aggregate predictions per series and day into ``DAILY_AGGREGATES_SCHEMA``, using the fixed baseline bins."""
    keys = list(grouping.keys)
    value = col("prediction")
    binned_df = grouping.attach(
        served.withColumn("snapped", snap(value)), bins.drop("before"), "prediction_id"
    )
    binned_df = binned_df.withColumn("bin", bin_index(col("snapped"), col("edges")))
    daily_df = binned_df.groupBy(
        *keys, to_utc_date(col("created_at")).alias("log_date")
    ).agg(
        count(value).alias("n_predictions"),
        count_if(value.isNull()).alias("n_missing"),
        avg(value).alias("mean_prediction"),
        (var_pop(value) * count(value)).alias("scatter"),
        bin_counts("bin").alias("now"),
    )
    return daily_df.join(bins.drop("edges"), keys, "left")


def merge_tallies(tallies: DataFrame) -> DataFrame:
    """Merge partial aggregates into one ``DAILY_AGGREGATES_SCHEMA`` row per series and day.

    Deviations are computed from the pooled mean to avoid loss of precision.
    """
    keys = ["series_id", "log_date"]
    n = col("n_predictions")
    mean = col("mean_prediction")
    day_window = Window.partitionBy(*keys)
    pooled_df = tallies.withColumn(
        "joint_mean",
        try_divide(F.sum(n * mean).over(day_window), F.sum(n).over(day_window)),
    )
    return pooled_df.groupBy(*keys).agg(
        F.sum(n).alias("n_predictions"),
        F.sum("n_missing").alias("n_missing"),
        F.max("joint_mean").alias("mean_prediction"),
        F.sum(col("scatter") + n * F.pow(mean - col("joint_mean"), 2)).alias("scatter"),
        F.max("before").alias("before"),
        array(*[F.sum(col("now")[i]) for i in range(NUM_BINS)]).alias("now"),
    )


def compute_daily_statistics(tallies: DataFrame) -> DataFrame:
    """Compute each day's prediction counts, mean, sample stddev and ``psi`` from merged daily aggregates."""
    n = col("n_predictions")
    metrics = {
        "std_prediction": sqrt(col("scatter") / greatest(n - 1, lit(1))),
        "psi": when(n >= 2, population_stability_index(col("before"), col("now"))),
    }
    return tallies.withColumns(metrics).drop("scatter", "before", "now")


def stddev_or_zero(column: str) -> Column:
    """Return an aggregate for the sample standard deviation, or 0 for a single value."""
    return when(count(column) == 1, 0.0).otherwise(stddev_samp(column))


def compute_anomaly_streaks(flags_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each series' values, ``flagged`` rows, logged days, anomalous days and current anomaly streak.

    ``streak_days`` counts the logged UTC days after the last day without a flag; unlogged days do not break the streak.
    """
    daily_df = flags_df.groupBy(*keys, to_utc_date(col("created_at")).alias("day")).agg(
        count("prediction").alias("values"), count_if("flagged").alias("flags")
    )
    last_unflagged_day = F.max(when(col("flags") == 0, col("day"))).over(
        Window.partitionBy(*keys)
    )
    daily_df = daily_df.withColumn(
        "in_streak", coalesce(col("day") > last_unflagged_day, lit(True))
    )
    return daily_df.groupBy(*keys).agg(
        F.sum("values").alias("n_values"),
        F.sum("flags").alias("n_flags"),
        count("*").cast("int").alias("observed_days"),
        count_if(col("flags") > 0).cast("int").alias("anomaly_days"),
        count_if("in_streak").cast("int").alias("streak_days"),
    )


def compare_error_to_baseline(
    matched_df: DataFrame,
    baseline_df: DataFrame,
    keys: Sequence[str],
    baseline_mae: float | None = None,
) -> DataFrame:
    """Compute each series' live MAE, RMSE and MAPE, and its ``mae_ratio`` to the baseline MAE (null if that is 0).

    If provided, ``baseline_mae`` overrides the MAE computed from the baseline's predictions and actuals.
    """
    actual = col("actual")
    prediction = col("prediction")
    metrics = error_metrics(actual, prediction)
    live_df = (
        matched_df.groupBy(*keys)
        .agg(count(actual - prediction).alias("n_pairs"), *alias_columns(metrics))
        .drop("r2")
    )
    if baseline_mae is None:
        live_df = live_df.join(
            baseline_df.groupBy(*keys).agg(metrics["mae"].alias("baseline_mae")),
            list(keys),
            "left",
        )
    else:
        live_df = live_df.withColumn("baseline_mae", lit(float(baseline_mae)))
    return live_df.withColumn("mae_ratio", try_divide("mae", "baseline_mae"))
