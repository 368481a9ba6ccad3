"""Drift between baseline and current data: moments, population stability index (PSI), KS test and category shares.

The operators take both samples in one DataFrame, ``sides``, distinguished by the boolean ``is_current``. Numeric data
is in long format in ``value``, so any number of columns can be compared in one pass with ``column_name`` as a key.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    posexplode_outer,
    size,
    sort_array,
    stddev_samp,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from ledgercast.functions.columns import named
from ledgercast.functions.distributions import (
    NUM_BINS,
    array_sum,
    bin_counts,
    bin_index,
    decile_edges,
    kolmogorov_p_value,
    snap,
    population_stability_index,
    resolve_bin_edges,
)
from ledgercast.operators.profiles import stack_columns
from ledgercast.operators.quantiles import quantiles_from_counts
from ledgercast.operators.skew import Grouping, hot_keys_apart, running_sum
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.storage import materialize

SKETCH_POINTS = 1_000
SKETCH_ACCURACY = 4_000


def union_baseline_and_current(
    baseline_df: DataFrame, current_df: DataFrame
) -> DataFrame:
    """Union baseline and current rows on their common columns and add the ``is_current`` flag."""
    common_cols = [
        named(name) for name in baseline_df.columns if name in current_df.columns
    ]
    return baseline_df.select(*common_cols, lit(False).alias("is_current")).union(
        current_df.select(*common_cols, lit(True))
    )


def label_baseline_and_current(
    df: DataFrame, start_date: date, panel: Panel = LEDGER
) -> DataFrame:
    """Add the ``is_current`` flag, treating days before ``start_date`` as the baseline."""
    return df.withColumn("is_current", col(panel.time) >= start_date)


def value_counts(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each distinct ``value`` per group, as ``in_baseline`` and ``in_current``.

    Null is kept with a count of zero so that all-null groups still appear in the results.
    """
    is_not_null = col("value").isNotNull()
    is_current = col("is_current")
    return sides.groupBy(*keys, "value").agg(
        count_if(is_not_null & ~is_current).alias("in_baseline"),
        count_if(is_not_null & is_current).alias("in_current"),
    )


def compute_moment_shift(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each sample's count, mean and sample stddev, plus the mean shift and stddev ratio in baseline stddevs."""
    baseline_value = when(~col("is_current"), col("value"))
    current_value = when(col("is_current"), col("value"))
    moments_df = sides.groupBy(*keys).agg(
        count(baseline_value).alias("n_baseline"),
        count(current_value).alias("n_current"),
        avg(baseline_value).alias("baseline_mean"),
        avg(current_value).alias("current_mean"),
        stddev_samp(baseline_value).alias("baseline_std"),
        stddev_samp(current_value).alias("current_std"),
    )
    scale = when(col("baseline_std") < 1e-6, 1e-6).otherwise(col("baseline_std"))
    shift = F.abs(col("current_mean") - col("baseline_mean"))
    return moments_df.withColumns(
        {"mean_shift": shift / scale, "std_ratio": col("current_std") / scale}
    )


@hot_keys_apart
def population_stability(sides: DataFrame, grouping: Grouping) -> DataFrame:
    """Compute each group's ``psi`` over its daily baseline's deciles; null if either sample has fewer than two values.

    Values outside the baseline's range are excluded from the PSI, and ``out_of_range_share`` reports their share.
    Small groups are collected into arrays and binned in place. For skewed groups only the baseline is collected,
    and the bin edges are joined to the current values.
    """
    keys = list(grouping.keys)
    value = col("value")
    is_current = col("is_current")
    groups_df = sides.groupBy(*keys).agg(
        sort_array(collect_list(when(~is_current, value))).alias("before"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
        *(
            []
            if grouping.skewed
            else [collect_list(when(is_current, value)).alias("now")]
        ),
    )
    groups_df = groups_df.withColumn(
        "edges",
        resolve_bin_edges(decile_edges(col("before")), col("lowest"), col("highest")),
    )
    if grouping.skewed:
        return _compute_psi(
            grouping.attach(
                value_counts(sides, keys), groups_df.select(*keys, "edges"), "value"
            ),
            keys,
        )

    groups_df = groups_df.withColumn("n_before", size("before"))
    exploded_df = groups_df.select(
        *keys,
        "edges",
        "n_before",
        posexplode_outer(concat("before", "now")).alias("i", "value"),
    )
    count_cols = {
        "in_baseline": expr("IF(i < n_before, 1, 0)"),
        "in_current": expr("IF(i >= n_before, 1, 0)"),
    }
    return _compute_psi(exploded_df.withColumns(count_cols), keys)


def _compute_psi(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the PSI from value counts that include their group's bin ``edges``."""
    snapped_df = counts_df.withColumn("snapped", snap(col("value")))
    binned = snapped_df.withColumn(
        "bin", bin_index(col("snapped"), col("edges"))
    ).groupBy(*keys)
    binned = binned.agg(
        F.sum("in_baseline").alias("n_baseline"),
        F.sum("in_current").alias("n_current"),
        bin_counts("bin", "in_baseline").alias("before"),
        bin_counts("bin", "in_current").alias("now"),
    )
    n_current = col("n_current")
    return binned.select(
        *keys,
        "n_baseline",
        "n_current",
        when(
            _has_enough_samples(), population_stability_index(col("before"), col("now"))
        ).alias("psi"),
        when(
            _has_enough_samples(), (n_current - array_sum(col("now"))) / n_current
        ).alias("out_of_range_share"),
    )


def ks_test(counts_df: DataFrame, grouping: Grouping) -> DataFrame:
    """Compute each group's exact two-sample ``ks_statistic`` and asymptotic ``p_value`` from value counts."""
    cumulative_df = grouping.with_running(
        counts_df,
        ["value"],
        before=running_sum(col("in_baseline")),
        now=running_sum(col("in_current")),
    )
    cumulative_df = grouping.with_totals(
        cumulative_df,
        "value",
        n_baseline=F.sum("in_baseline"),
        n_current=F.sum("in_current"),
    )
    cdf_gap = F.abs(try_divide("before", "n_baseline") - try_divide("now", "n_current"))
    ks_df = cumulative_df.groupBy(*grouping.keys, "n_baseline", "n_current").agg(
        F.max(cdf_gap).alias("ks_statistic")
    )
    ks_df = ks_df.withColumn(
        "ks_statistic", when(_has_enough_samples(), col("ks_statistic"))
    )
    p_value = kolmogorov_p_value(
        col("ks_statistic"), col("n_baseline"), col("n_current")
    )
    return ks_df.withColumn("p_value", p_value)


def compute_pooled_drift(sides: DataFrame) -> DataFrame:
    """Pool all values and return one row with both sample sizes and the exact ``psi`` and ``ks_statistic``."""
    counts_df = materialize(value_counts(sides, []).withColumn("pool", lit(0)))
    value = col("value")
    grouping = Grouping.measure(counts_df, ["pool"])
    probabilities = [Fraction(k, NUM_BINS) for k in range(NUM_BINS + 1)]
    deciles_df = quantiles_from_counts(
        counts_df.filter(col("in_baseline") > 0),
        grouping,
        "value",
        "in_baseline",
        probabilities,
    )
    bounds_df = deciles_df.unionByName(counts_df, allowMissingColumns=True).agg(
        F.max("quantiles").alias("deciles"),
        F.min(value).alias("lowest"),
        F.max(value).alias("highest"),
    )
    edges = resolve_bin_edges(
        array_distinct(transform("deciles", snap)), col("lowest"), col("highest")
    )
    psi_df = _compute_psi(
        counts_df.withColumn("edges", bounds_df.select(edges).scalar()), grouping.keys
    )
    return psi_df.unionByName(
        ks_test(counts_df, grouping), allowMissingColumns=True
    ).agg(
        *[
            coalesce(F.max(name), lit(0)).alias(name)
            for name in ("n_baseline", "n_current")
        ],
        *[F.max(name).alias(name) for name in ("psi", "ks_statistic")],
    )


def compute_approx_drift(sides: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute counts, cardinality, medians and the KS statistic from fixed-size sketches, in one pass without ranking.

    Each sample is reduced to 1,000 evenly spaced quantiles, which keeps the statistic within about 0.002 of the
    exact value. The medians' rank error is at most 0.00025, and the distinct count has a standard error below 1%.
    """
    value = col("value")
    baseline_value = when(~col("is_current"), value)
    current_value = when(col("is_current"), value)
    probabilities = expr(
        "array("
        + ", ".join(f"{k / SKETCH_POINTS}D" for k in range(1, SKETCH_POINTS + 1))
        + ")"
    )
    sketches_df = sides.groupBy(*keys).agg(
        count(baseline_value).alias("n_baseline"),
        count(current_value).alias("n_current"),
        hll_sketch_estimate(
            hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), 14)
        ).alias("n_distinct"),
        percentile_approx(baseline_value, probabilities, SKETCH_ACCURACY).alias(
            "before"
        ),
        percentile_approx(current_value, probabilities, SKETCH_ACCURACY).alias("now"),
    )
    return sketches_df.select(
        *keys,
        "n_baseline",
        "n_current",
        "n_distinct",
        get("before", SKETCH_POINTS // 2 - 1).alias("baseline_median"),
        get("now", SKETCH_POINTS // 2 - 1).alias("current_median"),
        when(
            _has_enough_samples(), _max_cdf_gap("before", "now") / SKETCH_POINTS
        ).alias("ks_statistic"),
    )


def _max_cdf_gap(left_col: str, right_col: str) -> Column:
    """Return the maximum absolute difference between the cumulative counts of two equal-length arrays."""

    def to_cdf_steps(array_col: str, step: int) -> Column:
        return transform(
            array_col, lambda value: struct(value.alias("at"), lit(step).alias("step"))
        )

    def update_max_gap(acc: Column, point: Column) -> Column:
        max_gap = greatest(
            acc["widest"], when(point["at"] > acc["at"], F.abs(acc["gap"]))
        )
        return struct(
            point["at"].alias("at"),
            (acc["gap"] + point["step"]).alias("gap"),
            max_gap.alias("widest"),
        )

    merged = sort_array(concat(to_cdf_steps(left_col, 1), to_cdf_steps(right_col, -1)))
    return aggregate(
        merged,
        expr("named_struct('at', double('-inf'), 'gap', 0, 'widest', 0)"),
        update_max_gap,
    )["widest"]


def category_shares(
    sides: DataFrame,
    grouping: Grouping,
    columns: Sequence[str],
    null_as_category: bool = False,
) -> DataFrame:
    """Compute baseline and current shares and their absolute difference per group, ``column_name`` and ``category``.

    Groups missing either sample are dropped. Nulls always count toward the totals, but are reported as a category
    only with ``null_as_category``.
    """
    long_df = stack_columns(sides, [*grouping.keys, "is_current"], columns, "string")
    grouping = grouping.by("column_name")
    counts_df = long_df.groupBy(*grouping.keys, col("value").alias("category")).agg(
        count_if(~col("is_current")).cast("double").alias("before"),
        count_if("is_current").cast("double").alias("now"),
    )
    counts_df = grouping.with_totals(
        counts_df, "category", n_baseline=F.sum("before"), n_current=F.sum("now")
    )
    baseline_count, current_count, n_baseline, n_current = map(
        col, ("before", "now", "n_baseline", "n_current")
    )
    # Use a single division of whole numbers so that a change of exactly 1/5 compares equal to 0.2.
    delta = try_divide(
        F.abs(baseline_count * n_current - current_count * n_baseline),
        n_baseline * n_current,
    )
    return counts_df.filter(
        (col("category").isNotNull() | null_as_category) & delta.isNotNull()
    ).select(
        *grouping.keys,
        "category",
        (baseline_count / n_baseline).alias("baseline_share"),
        (current_count / n_current).alias("current_share"),
        delta.alias("share_delta"),
    )


def _has_enough_samples() -> Column:
    return (col("n_baseline") >= 2) & (col("n_current") >= 2)
