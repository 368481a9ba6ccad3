"""SparkSession configuration and cluster helpers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Unlike the legacy INT96 encoding, this has min/max statistics, which enable timestamp predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows are narrow but CPU-intensive (windows, parsing), so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Stages and micro-batches generate identical code; these two settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which only affect performance."""
    builder = SparkSession.builder.appName("ledgercast").config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for a compute-heavy stage: shuffle partitions if configured, else default parallelism."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return (
        int(shuffle_partitions)
        if shuffle_partitions
        else spark.sparkContext.defaultParallelism
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], T], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
