"""Statistical helpers: decile binning, population stability index, KS p-value, digamma and deterministic noise."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    ceil,
    cos,
    exp,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    rint,
    sequence,
    shiftrightunsigned,
    size,
    sqrt,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

NUM_BINS = 10
MIN_BIN_PROPORTION = 1e-6
EULER_GAMMA = 0.5772156649015329


def snap(value: Column) -> Column:
    """Round to nine decimals, so that floating-point error in an interpolated edge cannot change a value's bin."""
    return when(F.abs(value) < 1e15, rint(value * 1e9) / 1e9).otherwise(value)


def array_sum(values: Column) -> Column:
    """Return the sum of a numeric array, or null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def decile_edges(sorted_values: Column) -> Column:
    """Return the distinct, linearly interpolated deciles 0 to 10 of a sorted array, using integer rank arithmetic."""

    def decile(k: Column) -> Column:
        scaled_rank = k * (size(sorted_values) - 1)
        low = get(sorted_values, floor(scaled_rank / NUM_BINS).cast("int"))
        high = get(sorted_values, ceil(scaled_rank / NUM_BINS).cast("int"))
        return low + (high - low) * (scaled_rank % NUM_BINS / NUM_BINS)

    return array_distinct(
        transform(transform(sequence(lit(0), lit(NUM_BINS)), decile), snap)
    )


def resolve_bin_edges(deciles: Column, min_value: Column, max_value: Column) -> Column:
    """Return the deciles, falling back to ten equal-width bins over the range if they define fewer than two bins."""
    uniform_edges = transform(
        sequence(lit(0), lit(NUM_BINS - 1)),
        lambda k: snap(min_value + (max_value - min_value) * k / NUM_BINS),
    )
    return when(size(deciles) >= 3, deciles).otherwise(
        array_append(uniform_edges, snap(max_value))
    )


def bin_index(rounded_value: Column, edges: Column) -> Column:
    """Return a value's zero-based bin, or null if out of range. Bins are left-closed; the last is also right-closed."""
    index = when(rounded_value < get(edges, 0), None)
    index = index.when(rounded_value == try_element_at(edges, lit(-1)), size(edges) - 2)
    for upper in range(1, NUM_BINS + 1):
        index = index.when(rounded_value < get(edges, upper), upper - 1)
    return index


def bin_counts(bin_column: str, weight: str = "1") -> Column:
    """Return an aggregate expression that sums ``weight`` per bin into a ten-element array."""
    return expr(
        "array("
        + ", ".join(
            f"sum(IF({bin_column} = {k}, {weight}, 0))" for k in range(NUM_BINS)
        )
        + ")"
    )


def population_stability_index(
    baseline_counts: Column, current_counts: Column
) -> Column:
    """Compute the population stability index (PSI) from two arrays of bin counts."""
    baseline_total = greatest(array_sum(baseline_counts), lit(1.0))
    current_total = greatest(array_sum(current_counts), lit(1.0))

    def psi_term(baseline_count: Column, current_count: Column) -> Column:
        expected = baseline_count / baseline_total
        actual = current_count / current_total
        return (actual - expected) * log(
            (actual + MIN_BIN_PROPORTION) / (expected + MIN_BIN_PROPORTION)
        )

    return array_sum(zip_with(baseline_counts, current_counts, psi_term))


def kolmogorov_p_value(
    statistic: Column, n_baseline: Column, n_current: Column
) -> Column:
    """Compute the two-sided p-value of a two-sample KS statistic from the asymptotic Kolmogorov distribution."""
    scaled = statistic * sqrt(
        try_divide(n_baseline.cast("double") * n_current, n_baseline + n_current)
    )
    terms = transform(
        sequence(lit(1), lit(100)),
        lambda j: (j % 2 * 4 - 2) * exp(-2.0 * F.pow(j * scaled, 2)),
    )
    return when(scaled < 0.2, 1.0).when(
        scaled >= 0.2, least(greatest(array_sum(terms), lit(0.0)), lit(1.0))
    )


def digamma(n: Column) -> Column:
    """Compute digamma of an integer (null below 1), using a lookup table up to 64 and the asymptotic series above."""
    lookup_table = [
        math.fsum(1 / j for j in range(1, k)) - EULER_GAMMA for k in range(1, 65)
    ]
    series = log(n) - 0.5 / n - F.pow(n, -2) / 12 + F.pow(n, -4) / 120
    return when(n > len(lookup_table), series).otherwise(
        get(lit(lookup_table), n.cast("int") - 1)
    )


def hashed_normal(seed: Column) -> Column:
    """Generate a deterministic standard normal sample from ``seed`` using the Box-Muller transform."""
    u1, u2 = (
        (shiftrightunsigned(xxhash64(seed, lit(salt)), 11) + 1) / 2.0**53
        for salt in range(2)
    )
    return sqrt(-2 * log(u1)) * cos(math.tau * u2)
