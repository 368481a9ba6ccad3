"""Tests for marginal neighbour counts spanning many range buckets, against a pairwise brute-force count."""

from collections import Counter

import numpy as np

from ledgercast.operators.selection.axis_counts import count_marginal_neighbours


def test_counts_neighbours_in_open_intervals_across_buckets(table, tiny_groups):
    rng = np.random.default_rng(4)
    points = rng.integers(0, 12, (2, 150)) * 1.0
    radius = rng.integers(0, 9, 150) * 1.0
    input_rows = [(0, *row) for row in np.column_stack([*points, radius]).tolist()]
    radii = table("plane int, x double, y double, value double", *input_rows)
    actual = (
        count_marginal_neighbours(radii, radii, 150).groupBy("nearer").sum("points")
    )
    n_within_radius = (
        np.abs(points[:, :, None] - points[:, None]) < radius[:, None]
    ).sum(axis=2)
    assert dict(actual.collect()) == Counter(
        (n_within_radius - 1).clip(0).ravel().tolist()
    )
