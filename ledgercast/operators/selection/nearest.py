"""Distributed exact k-nearest-neighbour search for datasets too large for a single task.

Each plane is partitioned into k-d tree cells, and a task searches one cell at a time. Most points are closer to their
k-th local neighbour than to any cell boundary, so the local result is final. The rest query only the cells within that
radius, and the candidates are merged. Query points are shuffled to cells, never the reverse, so an outlier next to a
dense cluster does not inflate any task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    first,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ledgercast.operators.selection.cells import (
    KDTree,
    find_nearest_within_radius,
    compute_radius_bounds,
)
from ledgercast.operators.skew import get_max_group_rows
from ledgercast.session import get_task_count
from ledgercast.sources.storage import materialize_compactly

SAMPLE_PER_CELL = 32
# Caps the sample used to build the k-d trees, and hence the broadcast size. Beyond this limit, cells get larger.
MAX_SAMPLE_SIZE = 1 << 21
POINTS_PER_CELL = 1 << 15
# Small enough to sort in memory.
POINTS_PER_TASK = 1 << 20

# Maps absolute neighbour offsets of shape (2, k, points) to one value per point.
MeasureFn = Callable[[np.ndarray], np.ndarray]
# Materializes a DataFrame to shared storage and returns it read back from there.
PersistFn = Callable[[DataFrame], DataFrame]

_CELL_KEYS = ["plane", "cell"]
_QUERY_POINT_KEYS = ["plane", "home", "number"]
_MEASURE_SCHEMA = "plane int, x double, y double, value double"


def measure_neighbours(
    points: DataFrame,
    tiebreakers: Sequence[str],
    k: int,
    measure_fn: MeasureFn,
    num_points: int,
    persist_fn: PersistFn = materialize_compactly,
) -> DataFrame:
    """Return each point's ``plane``, ``x``, ``y`` and the ``value`` of ``measure_fn`` over its k nearest neighbours.

    ``points`` has about ``num_points`` rows, with an integer ``plane`` (more than k points each), finite ``x`` and
    ``y``, and the ``tiebreakers`` columns, which identify a point within its plane and order equidistant neighbours.
    Uses Chebyshev distance. Identical points cannot be split across cells, so apply :func:`drop_excess_duplicates`
    first. ``tiebreakers`` may be empty if ``measure_fn`` depends only on distances.
    """
    trees = points.sparkSession.sparkContext.broadcast(
        _build_kd_trees(points, tiebreakers, num_points)
    )
    num_tasks = get_point_task_count(points.sparkSession, num_points)

    @arrow_udf("long")
    def assign_cell(plane: pa.Array, x: pa.Array, y: pa.Array) -> pa.Array:
        planes = plane.to_numpy()
        cells = np.zeros(len(plane), np.int64)
        coordinates = np.stack([x, y])
        for plane_id in np.unique(planes).tolist():
            cells[planes == plane_id] = KDTree(*trees.value[plane_id]).cells_of(
                coordinates[:, planes == plane_id]
            )
        return pa.array(cells)

    cell_points_df = points.select(
        "plane", "x", "y", *tiebreakers, assign_cell("plane", "x", "y").alias("cell")
    )
    cell_points_df = cell_points_df.repartition(num_tasks, *_CELL_KEYS)
    is_resolved = col("cells").isNull()
    query_cols = {
        name: when(size("cells") > 1, col(name))
        for name in ("number", "radius", "cells")
    }
    local_df = persist_fn(
        _search_local_cells(
            cell_points_df, tiebreakers, k, measure_fn, trees
        ).withColumns(query_cols)
    )
    queries_df = local_df.filter(~is_resolved).select(
        *_QUERY_POINT_KEYS, "x", "y", "radius", explode("cells").alias("cell")
    )
    queries_df = queries_df.repartition(num_tasks, *_CELL_KEYS)
    resolved_df = local_df.filter(is_resolved).select("plane", "x", "y", "value")
    return resolved_df.unionByName(
        _merge_neighbour_candidates(
            _search_remote_cells(cell_points_df, queries_df, tiebreakers, k),
            tiebreakers,
            k,
            measure_fn,
        )
    )


def drop_excess_duplicates(
    points: DataFrame, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Keep the first k + 1 duplicates of each point.

    Dropped duplicates are never selected as neighbours, and all of their own neighbours are at distance 0. Spark
    applies the limit within each partition before the shuffle, so this is safe under any amount of skew.
    """
    duplicate_rank = row_number().over(
        Window.partitionBy("plane", "x", "y").orderBy(*tiebreakers)
    )
    return (
        points.withColumn("copy", duplicate_rank)
        .filter(col("copy") <= k + 1)
        .drop("copy")
    )


def get_point_task_count(spark: SparkSession, num_points: int) -> int:
    """Return the number of tasks to use for ``num_points`` points."""
    return max(get_task_count(spark), -(-num_points // POINTS_PER_TASK))


def sample_planes(
    points: DataFrame, tiebreakers: Sequence[str], num_points: int, bucket_size: int
) -> tuple[dict[int, np.ndarray], int]:
    """Return a bounded (2, n) sample of each plane and the number of samples per bucket of ``bucket_size`` points."""
    samples_per_bucket = min(SAMPLE_PER_CELL, bucket_size)
    stride = max(bucket_size // samples_per_bucket, -(-num_points // MAX_SAMPLE_SIZE))
    is_sampled = pmod(xxhash64("x", "y", *tiebreakers), lit(stride)) == 0
    samples = (
        points.groupBy("plane")
        .agg(collect_list(when(is_sampled, struct("x", "y"))).alias("drawn"))
        .toArrow()
    )
    by_plane = zip(samples["plane"].to_pylist(), samples["drawn"])
    return {
        plane: np.stack(sample.values.flatten()) for plane, sample in by_plane
    }, samples_per_bucket


def _build_kd_trees(
    points: DataFrame, tiebreakers: Sequence[str], num_points: int
) -> dict[int, tuple[np.ndarray, ...]]:
    """Build a k-d tree for each plane. Sampling affects only the partitioning, not the result."""
    samples, samples_per_cell = sample_planes(
        points,
        tiebreakers,
        num_points,
        min(POINTS_PER_CELL, get_max_group_rows(points.sparkSession)),
    )
    return {
        plane: tuple(KDTree.grown_on(sample, samples_per_cell))
        for plane, sample in samples.items()
    }


def _search_local_cells(
    cell_points_df: DataFrame,
    tiebreakers: Sequence[str],
    k: int,
    measure_fn: MeasureFn,
    trees: Broadcast,
) -> DataFrame:
    """Search each point's own cell (``home``), returning its ``value``, ``radius`` and the ``cells`` in that radius."""

    def search_cell(key: tuple, cell: pa.Table) -> pa.Table:
        (plane, cell_id), cell = (
            scalar.as_py() for scalar in key
        ), _sort_by_tiebreakers(cell, tiebreakers)
        coords, n = _coordinates(cell), cell.num_rows
        radius = np.full(n, np.inf)
        value = np.full(n, np.nan)
        if n > k:
            offsets = np.empty((2, k + 1, n))
            for query_idx, nearest_idx in find_nearest_within_radius(
                coords, coords, compute_radius_bounds(coords, k + 1), k + 1
            ):
                offsets[:, :, query_idx] = np.abs(
                    coords[:, nearest_idx] - coords[:, None, query_idx]
                )
            radius = offsets.max(axis=(0, 1))
            value = measure_fn(_exclude_self(offsets))
        point_idx, candidate_cells = KDTree(*trees.value[plane]).cells_within(
            coords, radius
        )
        cells = pa.ListArray.from_arrays(
            np.searchsorted(point_idx, np.arange(n + 1)), candidate_cells
        )
        columns = (
            np.full(n, plane, np.int32),
            *coords,
            value,
            np.full(n, cell_id),
            np.arange(n),
            radius,
            cells,
        )
        return pa.table(list(columns), schema.names)

    schema = StructType.fromDDL(
        f"{_MEASURE_SCHEMA}, home long, number long, radius double, cells array<long>"
    )
    return cell_points_df.groupBy(*_CELL_KEYS).applyInArrow(search_cell, schema)


def _search_remote_cells(
    cell_points_df: DataFrame, queries_df: DataFrame, tiebreakers: Sequence[str], k: int
) -> DataFrame:
    """Return the offsets ``dx`` and ``dy`` and the tiebreakers of up to k + 1 nearest points per query and cell."""

    def find_candidates(cell: pa.Table, queries: pa.Table) -> pa.Table:
        cell = _sort_by_tiebreakers(cell, tiebreakers)
        coords = _coordinates(cell)
        query_coords = _coordinates(queries)
        pairs = [np.zeros((2, 0), np.int64)]
        for query_idx, nearest_idx in find_nearest_within_radius(
            coords, query_coords, queries["radius"].to_numpy(), k + 1
        ):
            pairs.append(
                np.stack([np.tile(query_idx, len(nearest_idx)), nearest_idx.ravel()])
            )
        pair_query_idx, neighbour_idx = np.concatenate(pairs, axis=1)
        query_rows = queries.select(query_cols).take(pair_query_idx)
        tiebreaker_values = [cell[name].take(neighbour_idx) for name in tiebreakers]
        return pa.table(
            [
                *query_rows.columns,
                *tiebreaker_values,
                *np.abs(coords[:, neighbour_idx] - query_coords[:, pair_query_idx]),
            ],
            schema.names,
        )

    query_cols = [*_QUERY_POINT_KEYS, "x", "y"]
    offset_schema = StructType.fromDDL("dx double, dy double")
    schema = StructType(
        [
            *queries_df.select(query_cols).schema,
            *cell_points_df.select(*tiebreakers).schema,
            *offset_schema,
        ]
    )
    return (
        cell_points_df.groupBy(*_CELL_KEYS)
        .cogroup(queries_df.groupBy(*_CELL_KEYS))
        .applyInArrow(find_candidates, schema)
    )


def _merge_neighbour_candidates(
    candidates_df: DataFrame, tiebreakers: Sequence[str], k: int, measure_fn: MeasureFn
) -> DataFrame:
    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = (
                np.stack(batch["offsets"].flatten().flatten())
                .reshape(2, -1, k + 1)
                .transpose(0, 2, 1)
            )
            value = pa.array(measure_fn(_exclude_self(offsets)))
            yield batch.select(["plane", "x", "y"]).append_column("value", value)

    rank = row_number().over(
        Window.partitionBy(*_QUERY_POINT_KEYS).orderBy(
            greatest("dx", "dy"), *tiebreakers
        )
    )
    nearest = (
        candidates_df.withColumn("rank", rank)
        .filter(col("rank") <= k + 1)
        .groupBy(*_QUERY_POINT_KEYS)
    )
    offsets = collect_list(struct("dx", "dy")).alias("offsets")
    return nearest.agg(
        first("x").alias("x"), first("y").alias("y"), offsets
    ).mapInArrow(measure_batches, _MEASURE_SCHEMA)


def _exclude_self(offsets: np.ndarray) -> np.ndarray:
    """Drop each point's closest match, which is the point itself or an exact duplicate."""
    neighbour_idx = np.argsort(offsets.max(axis=0), axis=0, kind="stable")[1:]
    return np.take_along_axis(offsets, neighbour_idx[None], axis=1)


def _sort_by_tiebreakers(cell: pa.Table, tiebreakers: Sequence[str]) -> pa.Table:
    return (
        cell.sort_by(
            [(name, "ascending") for name in tiebreakers], null_placement="at_start"
        )
        if tiebreakers
        else cell
    )


def _coordinates(table: pa.Table) -> np.ndarray:
    return np.stack([table["x"].to_numpy(), table["y"].to_numpy()])
