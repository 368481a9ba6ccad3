"""Distributed range counts around each point, along both axes of planes of any size.

Each axis is range-partitioned into segments (the ``stretch`` column). An interval is routed to the segment containing
its lower bound to count the points before it, and is forwarded only if its upper bound is in another segment. Values
are shuffled as packed arrays, one per source block and segment, because one row per value would take several times
the space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.operators.selection.nearest import get_point_task_count, sample_planes
from ledgercast.operators.series import rebatch
from ledgercast.operators.skew import get_max_group_rows

POINTS_PER_BLOCK = 1 << 20

_SEGMENT_KEYS = ["plane", "axis", "stretch"]
_ARRAY_COLUMN_TYPES = {
    "centres": "double",
    "lower": "double",
    "upper": "double",
    "passed": "long",
    "nearer": "long",
}


def count_marginal_neighbours(
    points_df: DataFrame, radii_df: DataFrame, n_points: int
) -> DataFrame:
    """Return a histogram of marginal neighbour counts per ``plane``.

    ``nearer`` is the number of other points strictly within a point's radius along one axis, and ``points`` is the
    frequency of that count. ``points_df`` has about ``n_points`` rows of ``plane``, ``x`` and ``y``. ``radii_df`` has
    the same columns plus the radius as ``value``, and is read once.
    """
    sc = points_df.sparkSession.sparkContext
    n_tasks = get_point_task_count(points_df.sparkSession, 2 * n_points)
    samples, per_segment = sample_planes(
        points_df, (), n_points, get_max_group_rows(points_df.sparkSession)
    )
    boundaries = {
        plane: np.sort(sample)[:, per_segment::per_segment]
        for plane, sample in samples.items()
    }
    boundaries = sc.broadcast(boundaries)
    segment_offsets = sc.broadcast(_compute_segment_offsets(points_df, boundaries))
    array_fields = ", ".join(
        f"{name} array<{dtype}>" for name, dtype in _ARRAY_COLUMN_TYPES.items()
    )
    schema = StructType.fromDDL(f"plane int, axis int, stretch int, {array_fields}")
    arrow_schema = to_arrow_schema(schema)

    def pack_by_segment(
        plane: int, axis: int, segments: np.ndarray, **arrays: np.ndarray
    ) -> pa.RecordBatch:
        order = np.argsort(segments, kind="stable")
        segment_ids, starts = np.unique(segments[order], return_index=True)
        list_offsets = np.append(starts, order.size)
        packed = {
            name: pa.ListArray.from_arrays(list_offsets, values[order])
            for name, values in arrays.items()
        }
        key_columns = (
            np.full(segment_ids.size, plane),
            np.full(segment_ids.size, axis),
            segment_ids,
        )
        columns = [
            *key_columns,
            *[
                packed.get(name, pa.nulls(segment_ids.size))
                for name in _ARRAY_COLUMN_TYPES
            ],
        ]
        return pa.record_batch(columns, arrow_schema.names).cast(arrow_schema)

    def route_to_segments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for plane, axis, centres, rows in _iter_axis_blocks(batches):
            # Shrink the radius by a few ULPs so that rounding cannot include the neighbour that defined it.
            axis_boundaries = boundaries.value[plane][axis]
            radius = rows["value"].to_numpy() * (1 - 2.0**-50)
            lower, upper = centres - radius, centres + radius
            yield pack_by_segment(
                plane, axis, axis_boundaries.searchsorted(centres), centres=centres
            )
            yield pack_by_segment(
                plane,
                axis,
                axis_boundaries.searchsorted(lower),
                lower=lower,
                upper=upper,
            )

    def process_lower_bounds(key: tuple, table: pa.Table) -> pa.Table:
        plane, axis, segment = (part.as_py() for part in key)
        centres = np.sort(_flatten_list_column(table, "centres"))
        upper = _flatten_list_column(table, "upper")
        lower_ranks = centres.searchsorted(
            _flatten_list_column(table, "lower"), "right"
        )
        upper_segments = boundaries.value[plane][axis].searchsorted(upper)
        is_local = upper_segments == segment
        neighbour_counts = np.sort(
            centres.searchsorted(upper[is_local]) - lower_ranks[is_local] - 1
        )
        lower_ranks = (
            lower_ranks[~is_local] + segment_offsets.value[plane][axis, segment]
        )
        local_arrays = {"centres": centres, "nearer": neighbour_counts}
        local_batches = [
            pack_by_segment(
                plane, axis, np.full(values.size, segment), **{name: values}
            )
            for name, values in local_arrays.items()
        ]
        return pa.Table.from_batches(
            [
                *local_batches,
                pack_by_segment(
                    plane,
                    axis,
                    upper_segments[~is_local],
                    upper=upper[~is_local],
                    passed=lower_ranks,
                ),
            ]
        )

    def process_upper_bounds(key: tuple, table: pa.Table) -> pa.Table:
        plane, axis, segment = (part.as_py() for part in key)
        upper_ranks = _flatten_list_column(table, "centres").searchsorted(
            _flatten_list_column(table, "upper")
        )
        forwarded_counts = (
            segment_offsets.value[plane][axis, segment]
            + upper_ranks
            - _flatten_list_column(table, "passed")
            - 1
        )
        neighbour_counts, frequencies = np.unique(
            np.append(_flatten_list_column(table, "nearer"), forwarded_counts).clip(0),
            return_counts=True,
        )
        return pa.table(
            {
                "plane": np.full(neighbour_counts.size, plane, np.int32),
                "nearer": neighbour_counts,
                "points": frequencies,
            }
        )

    routed_df = radii_df.mapInArrow(route_to_segments, schema).repartition(
        n_tasks, *_SEGMENT_KEYS
    )
    forwarded_df = (
        routed_df.groupBy(*_SEGMENT_KEYS)
        .applyInArrow(process_lower_bounds, schema)
        .repartition(n_tasks, *_SEGMENT_KEYS)
    )
    return forwarded_df.groupBy(*_SEGMENT_KEYS).applyInArrow(
        process_upper_bounds, "plane int, nearer long, points long"
    )


def _compute_segment_offsets(
    points_df: DataFrame, boundaries: Broadcast
) -> dict[int, np.ndarray]:
    """Return the number of points preceding each segment, as one array of shape (2, segments) per plane."""

    def count_per_segment(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for plane, axis, centres, _ in _iter_axis_blocks(batches):
            segment_ids, counts = np.unique(
                boundaries.value[plane][axis].searchsorted(centres), return_counts=True
            )
            columns = [
                np.full(segment_ids.size, plane),
                np.full(segment_ids.size, axis),
                segment_ids,
                counts,
            ]
            yield pa.record_batch(columns, [*_SEGMENT_KEYS, "n"])

    counts_df = points_df.select("plane", "x", "y").mapInArrow(
        count_per_segment, "plane long, axis long, stretch long, n long"
    )
    segment_sizes = {
        plane: np.zeros((2, bounds.shape[1] + 1), np.int64)
        for plane, bounds in boundaries.value.items()
    }
    for plane, axis, segment, n in (
        counts_df.groupBy(*_SEGMENT_KEYS).agg(F.sum("n")).collect()
    ):
        segment_sizes[plane][axis, segment] = n
    return {
        plane: sizes.cumsum(axis=1) - sizes for plane, sizes in segment_sizes.items()
    }


def _iter_axis_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray, pa.Table]]:
    """Yield ``(plane, axis, coordinates, rows)`` for each plane and axis in each block."""
    for block in rebatch(batches, POINTS_PER_BLOCK):
        planes = block["plane"].to_numpy()
        for plane in np.unique(planes).tolist():
            rows = block.filter(planes == plane)
            for axis, name in enumerate("xy"):
                yield plane, axis, rows[name].to_numpy(), rows


def _flatten_list_column(table: pa.Table, name: str) -> np.ndarray:
    return table[name].combine_chunks().flatten().to_numpy()
