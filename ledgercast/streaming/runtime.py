"""Helpers for starting streaming queries and replaying stored tables through them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ledgercast.functions.columns import nullify_non_finite
from ledgercast.session import run_concurrently, get_task_count

REPLAY_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory with an explicit schema, converting non-finite values to null."""
    reader = spark.readStream.schema(schema)
    return nullify_non_finite(
        (
            reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader
        ).parquet(path)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    output: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query with the given ``trigger_interval``, or with an available-now trigger if it is omitted.

    A query's shuffle partition count is fixed for its lifetime and AQE cannot coalesce it, so unless the session sets
    one, it is sized to the cluster instead of Spark's default of 200. No-data micro-batches are disabled because no
    query here emits output based on elapsed time alone. Timestamps are written as microseconds to support Parquet
    predicate pushdown. The query copies these settings at startup, after which the session config is restored.
    """
    writer = writer.option("checkpointLocation", f"{output}/checkpoint")
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    default_conf = {
        "spark.sql.shuffle.partitions": str(get_task_count(spark)),
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }
    unset_keys = [key for key in default_conf if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, default_conf[key])
        return writer.start()
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_append_stream(
    df: DataFrame, output: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append a stream to ``<output>/rows`` with exactly-once semantics, partitioned by ``outcome``."""
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{output}/rows")
    )
    return start(df.sparkSession, writer, output, trigger_interval)


def compute_time_boundaries(
    df: DataFrame, time_col: Column, num_batches: int = REPLAY_BATCHES
) -> list[int]:
    """Return the quantiles of ``time_col`` (non-null integers) that split ``df`` into roughly equal batches."""
    quantiles = [k / num_batches for k in range(1, num_batches)]
    return quantiles and (
        df.agg(percentile_approx(time_col, quantiles, 100)).first()[0]
        or [0] * len(quantiles)
    )


def slice_by_time(
    df: DataFrame, time_col: Column, boundaries: Sequence[int] | None = None
) -> list[DataFrame]:
    """Split ``df`` into time slices at inclusive upper ``boundaries``, by default from :func:`compute_time_boundaries`."""
    boundaries = (
        compute_time_boundaries(df, time_col) if boundaries is None else boundaries
    )
    slice_index = sum(
        ((time_col > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    return [df.filter(slice_index == k) for k in range(len(boundaries) + 1)]


def replay(
    start_query: Callable[..., StreamingQuery],
    staging_dir: str,
    *table_slices: Sequence[DataFrame],
) -> None:
    """Backfill a stream from stored tables: write the next slice of each table, wait for it to be processed, and repeat.

    ``start_query`` receives one streaming DataFrame per table. The query restarts from its checkpoint for each batch.
    """
    spark = table_slices[0][0].sparkSession
    input_dirs = [f"{staging_dir}/inbox-{i}" for i in range(len(table_slices))]
    for batch_dfs in zip(*table_slices):
        run_concurrently(
            spark,
            *[
                partial(df.write.parquet, path, "append")
                for df, path in zip(batch_dfs, input_dirs)
            ],
        )
        start_query(
            *[
                read_parquet_stream(spark, path, df.schema)
                for df, path in zip(batch_dfs, input_dirs)
            ]
        ).awaitTermination()
