"""Test distributed k-nearest-neighbour search, pooled entropy and mutual information against brute-force references."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, kurtosis, stddev

from ledgercast.functions.distributions import digamma, hashed_normal
from ledgercast.operators.selection.cells import (
    KDTree,
    find_nearest_within_radius,
    compute_radius_bounds,
)
from ledgercast.operators.selection.pooled import PooledPoints
from ledgercast.operators.skew import MAX_GROUP_ROWS_KEY
from ledgercast.sources.storage import shared_folder
from tests import brute_force
from tests.samples import day, rows

FEATURES = ("smooth", "flag", "sparse", "constant", "empty")
POINT_SCHEMA = f"series_id bigint, value_date date, balance double, {', '.join(f'{name} double' for name in FEATURES)}"


def kraskov_estimate(points, k=3):
    """Compute the Kraskov mutual information estimate by brute force. ``points`` has one row per point."""
    digamma_table = (
        np.concatenate(([0], np.cumsum(1 / np.arange(1, len(points))))) - np.euler_gamma
    )
    total = 0.0
    for i, point in enumerate(points):
        offsets = np.abs(np.delete(points, i, axis=0) - point)
        total += digamma_table[
            (offsets < np.partition(offsets.max(axis=1), k - 1)[k - 1]).sum(axis=0)
        ].sum()
    return max(
        0.0, digamma_table[len(points) - 1] + digamma_table[k - 1] - total / len(points)
    )


def make_edge_case_rows():
    """Return rows in tie-break order: a third are duplicate points, others lie on a coarse grid or lines, one is an outlier."""
    rng, records = np.random.default_rng(11), []
    for n in range(900):
        balance = 1e6 if n == 400 else round(rng.normal(), 1)
        features = (
            round(balance + rng.normal(), 1),
            float(n % 5 == 0),
            rng.normal() if n % 7 == 0 else None,
        )
        records.append(
            (
                n % 3,
                day(n // 3),
                *((balance, *features) if n % 3 else (0.0,) * 4),
                2.0,
                None,
            )
        )
    return records


@pytest.fixture(params=[4, 60])
def small_cells(spark, request):
    spark.conf.set(MAX_GROUP_ROWS_KEY, str(request.param))
    yield
    spark.conf.unset(MAX_GROUP_ROWS_KEY)


def test_scores_match_brute_force_for_any_cell_size(table, small_cells):
    records = make_edge_case_rows()
    pooled = PooledPoints.of(table(POINT_SCHEMA, *records[::-1]), FEATURES)
    entropy = dict(rows(pooled.entropy(), "feature", "entropy"))
    mutual_info = pooled.mutual_information()
    mutual_info = dict(rows(mutual_info, "feature", "mutual_info"))
    jittered = pooled.jittered().toPandas()
    target, *columns = np.array([row[2:] for row in records], dtype=float).T
    for name, column in zip(FEATURES[:4], columns):
        points = np.column_stack(
            [np.nan_to_num(column, nan=np.nanmedian(column)), target]
        )
        assert entropy[name] == pytest.approx(brute_force.entropy(points, 5), abs=1e-9)
    for plane, points in jittered.groupby("plane"):
        assert mutual_info.pop(FEATURES[plane]) == pytest.approx(
            kraskov_estimate(points[["x", "y"]].to_numpy()), abs=1e-9
        )
    assert mutual_info == {"constant": None, "empty": None} and entropy["empty"] is None


def test_batching_features_does_not_change_scores(table, monkeypatch):
    pooled = PooledPoints.of(
        table(POINT_SCHEMA, *make_edge_case_rows()), ("smooth", "flag", "empty")
    )
    unbatched_scores = rows(pooled.entropy()), rows(pooled.mutual_information())
    monkeypatch.setattr(
        "ledgercast.operators.selection.pooled.TURN_POINTS", 2 * pooled.n_rows
    )
    assert (
        rows(pooled.entropy()),
        rows(pooled.mutual_information()),
    ) == unbatched_scores


@pytest.fixture
def folder(spark, tmp_path, monkeypatch):
    """Redirect shared storage and checkpoints to an isolated temporary directory."""
    original_dir = shared_folder(spark)
    monkeypatch.setattr(
        "ledgercast.sources.storage.shared_folder", lambda _: str(tmp_path)
    )
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    yield tmp_path
    spark.sparkContext.setCheckpointDir(original_dir)


@pytest.mark.parametrize(
    "score", [PooledPoints.entropy, PooledPoints.mutual_information]
)
def test_scoring_storage_per_point_is_bounded(spark, folder, score):
    df = spark.range(40_000).selectExpr(
        "id AS series_id",
        "DATE '2021-01-01' AS value_date",
        "randn(1) AS balance",
        "randn(2) AS smooth",
    )
    pooled = PooledPoints.of(df, ["smooth"])
    existing_files = set(folder.rglob("*part-*"))
    scores = score(pooled)
    assert (
        0
        < sum(
            path.stat().st_size
            for path in set(folder.rglob("*part-*")) - existing_files
        )
        < 50 * pooled.n_rows
    )
    assert scores.dropna().count() == 1


def test_storage_is_limited_to_compact_rows_and_one_batch(spark, folder, monkeypatch):
    feature_exprs = [
        f"round(randn({seed}00), 2) AS driver_{seed}" for seed in (1, 2, 3)
    ]
    df = spark.range(20_000).selectExpr(
        "id AS series_id",
        "DATE '2021-01-01' AS value_date",
        "round(randn(1), 2) AS balance",
        *feature_exprs,
    )
    monkeypatch.setattr("ledgercast.operators.selection.pooled.TURN_POINTS", 20_000)
    scores = PooledPoints.of(df, df.columns[3:]).mutual_information()
    assert sum(path.stat().st_size for path in folder.rglob("part-*")) < 50 * 20_000
    assert scores.dropna().count() == 3


@pytest.mark.parametrize("n", [0, 3, 5])
def test_scores_are_null_with_too_few_rows(table, n):
    pooled = PooledPoints.of(
        table(POINT_SCHEMA, *make_edge_case_rows()[:n]), FEATURES[:1]
    )
    assert rows(pooled.entropy()) == [("smooth", n, None)]
    assert rows(pooled.mutual_information(), "n_rows", "mutual_info IS NULL") == [
        (n, n < 4)
    ]


@settings(deadline=None, max_examples=40)
@given(
    st.integers(0, 10**6),
    st.integers(1, 700),
    st.integers(1, 6),
    st.sampled_from([0, 1, 9]),
)
def test_knn_search_within_cell_matches_brute_force(seed, n, k, digits):
    points = np.random.default_rng(seed).standard_cauchy((2, n)).round(digits)
    neighbours = np.full((min(k, n), n), -1)
    for query_indices, nearest in find_nearest_within_radius(
        points, points, compute_radius_bounds(points, k), k
    ):
        neighbours[:, query_indices] = nearest
    distance = np.abs(points[:, :, None] - points[:, None]).max(axis=0)
    assert np.array_equal(
        neighbours.T, np.argsort(distance, axis=1, kind="stable")[:, :k]
    )


def test_kd_tree_bounds_cell_size_and_visits_on_collinear_heavy_tailed_data():
    rng = np.random.default_rng(2)
    points = np.stack(
        [
            rng.integers(0, 3, 200_000) + rng.normal(0, 1e-10, 200_000),
            rng.standard_cauchy(200_000),
        ]
    )
    tree = KDTree.grown_on(points[:, ::64], 32)
    assert np.bincount(tree.cells_of(points)).max() < 2 * 64 * 32
    assert (
        len(tree.cells_within(points, compute_radius_bounds(points, 4))[0])
        < 1.1 * points.shape[1]
    )


def test_digamma_values_and_hashed_normal_moments(spark):
    actual = rows(spark.range(0, 200).select("id", digamma(col("id"))))
    assert actual == [(0, None)] + [
        (n, pytest.approx(brute_force.digamma(n), abs=1e-12)) for n in range(1, 200)
    ]
    noise = hashed_normal(col("id"))
    moments = (
        spark.range(50_000).agg(avg(noise), stddev(noise), kurtosis(noise)).first()
    )
    assert tuple(moments) == pytest.approx((0, 1, 0), abs=0.06)
