"""Helpers that process whole daily series as arrays, for the few computations with no built-in Spark function.

Spark groups and sorts the rows, then passes one series at a time to NumPy via Arrow. This is only safe for
groups of bounded size, such as a daily series or a chunk of a log.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.columns import alias_columns, quote
from ledgercast.session import get_task_count
from ledgercast.sources.storage import get_dir_size

SERIES_PER_BATCH = 128
# On-disk input bytes per task. The data can grow up to 100x once decompressed, unpivoted and hashed.
TASK_BYTES_KEY = "spark.ledgercast.taskInputBytes"
DEFAULT_TASK_BYTES = 2 << 20
MAX_TASKS = 1 << 15
# Input size multiplier for tasks that only sort or join rows without expanding them.
WHOLE_ROWS_FACTOR = 8
# Checkpoints are uncompressed, and about this many times larger than the equivalent stored table.
CHECKPOINT_SIZE_FACTOR = 8


def feature_array(columns: Sequence[str]) -> Column:
    """Combine the given columns into one array of doubles."""
    return expr(
        "array(" + ", ".join(f"double({quote(name)})" for name in columns) + ")"
    )


def pack_series(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *aggregates: Column,
    **columns: Column,
) -> DataFrame:
    """Return one row per series: ``order_col`` and ``columns`` as arrays sorted by ``order_col``, plus ``aggregates``."""
    sorted_rows = sort_array(collect_list(struct(order_col, *alias_columns(columns))))
    packed_df = df.groupBy(*keys).agg(sorted_rows.alias("rows"), *aggregates)
    return packed_df.withColumns(
        {name: col("rows")[name] for name in (order_col, *columns)}
    ).drop("rows")


def unpack(
    df: DataFrame, passthrough_cols: Sequence[str], array_cols: Sequence[str]
) -> DataFrame:
    """Explode equal-length array columns back into rows."""
    return df.select(*passthrough_cols, inline(arrays_zip(*array_cols)))


def spread(df: DataFrame, keys: Sequence[str], *related_dfs: DataFrame) -> DataFrame:
    """Repartition by key into enough partitions to keep the cluster busy, scaling up with the input size.

    Adaptive query execution coalesces partitions by size, which underuses the cluster for small, compute-heavy inputs,
    and it never exceeds the shuffle partition count. DataFrames that list each other in ``related_dfs`` get the same
    number of partitions.
    """
    return df.repartition(estimate_task_count(df, *related_dfs), *keys)


def repartition_if_large(
    df: DataFrame, keys: Sequence[str], *related_dfs: DataFrame, factor: int = 1
) -> DataFrame:
    """Repartition by key only if the session's shuffle partition count would leave too many rows per task.

    ``related_dfs`` are the other DataFrames whose rows will be processed by the same tasks.
    """
    num_tasks = estimate_task_count(df, *related_dfs, factor=factor)
    return (
        df.repartition(num_tasks, *keys)
        if num_tasks > get_task_count(df.sparkSession)
        else df
    )


def estimate_task_count(*dfs: DataFrame, factor: int = 1) -> int:
    """Estimate the task count from file sizes, rounded up to full waves, without triggering a Spark job.

    ``factor`` multiplies the target input size per task.
    """
    spark = dfs[0].sparkSession
    input_bytes = sum(map(_estimate_size_bytes, dfs)) / factor
    tasks_per_wave = get_task_count(spark)
    target_tasks = min(
        MAX_TASKS,
        input_bytes / int(spark.conf.get(TASK_BYTES_KEY, str(DEFAULT_TASK_BYTES))),
    )
    return tasks_per_wave * max(1, math.ceil(target_tasks / tasks_per_wave))


def _estimate_size_bytes(df: DataFrame) -> float:
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sources = [leaves.apply(i) for i in range(0 if df.isStreaming else leaves.size())]
    sizes = [
        source.relation().sizeInBytes()
        for source in sources
        if source.nodeName() == "LogicalRelation"
    ]
    checkpoint_dirs = [
        source.rdd().getCheckpointFile()
        for source in sources
        if source.nodeName() == "LogicalRDD"
    ]
    sizes += [
        get_dir_size(df.sparkSession, path.get()) / CHECKPOINT_SIZE_FACTOR
        for path in checkpoint_dirs
        if path.isDefined()
    ]
    # Sources of unknown size report Long.MaxValue.
    return sum(size for size in sizes if size < 2**63 - 1)


def map_series(
    df: DataFrame,
    func: Callable[..., tuple],
    input_cols: Sequence[str],
    return_schema: str,
) -> DataFrame:
    """Apply ``func`` to each packed series, replacing ``input_cols`` with the fields it returns.

    Array columns are passed as NumPy arrays with NaN for null, and nested arrays as matrices. ``return_schema``
    declares the output fields in DDL; all other columns pass through unchanged.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    result_schema = StructType.fromDDL(return_schema)
    passthrough_cols = [field.name for field in passthrough_fields]
    arrow_schema = to_arrow_schema(result_schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_PER_BATCH):
                chunk = batch.slice(start, SERIES_PER_BATCH)
                results = [
                    func(*map(_to_python, row))
                    for row in zip(*(chunk[name] for name in input_cols))
                ]
                result_arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(zip(*results), arrow_schema)
                ]
                yield pa.record_batch(
                    [chunk[n] for n in passthrough_cols] + result_arrays,
                    passthrough_cols + arrow_schema.names,
                )

    return df.mapInArrow(map_batches, StructType([*passthrough_fields, *result_schema]))


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup a task's record batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        while buffered_rows >= batch_size:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, batch_size)
            buffer = table.slice(batch_size).to_batches()
            buffered_rows = buffered_rows - batch_size
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def _to_python(cell: pa.Scalar) -> object:
    if not (cell.is_valid and isinstance(cell, pa.ListScalar)):
        return cell.as_py()
    if isinstance(cell.values, pa.ListArray):
        return np.asarray(cell.values.flatten()).reshape(len(cell), -1)
    return np.asarray(cell.values)
