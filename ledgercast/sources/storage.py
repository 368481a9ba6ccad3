"""Shared storage helpers for scratch directories, checkpoints and small JSON documents on any Hadoop URI."""

from __future__ import annotations

import gc
import json
import tempfile
import uuid
from collections.abc import Callable
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ledgercast.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ledgercast-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """Return a unique directory path in shared storage for the outputs of one run."""
    return f"{shared_folder(spark)}/ledgercast/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it is computed once and survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_compactly(df: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, which uses far less space but loses ordering and partitioning."""
    return _materialize_as_parquet(df, new_run_dir(df.sparkSession, "table"))


class TempTableStore:
    """Manages temporary Parquet tables, each in a new directory. Only directories it created are ever deleted."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, []

    def store(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize_compactly`, but the result is only readable until :meth:`clear` is called."""
        self._made.append(path := new_run_dir(self._spark, "scratch"))
        return _materialize_as_parquet(df, path)

    def clear(self) -> None:
        """Delete all tables stored so far."""
        while self._made:
            fs, hadoop_path = _resolve_hadoop_path(self._spark, self._made.pop())
            fs.delete(hadoop_path, True)


def _materialize_as_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cleanup_shuffle_files(spark: SparkSession) -> None:
    """Trigger Python and JVM garbage collection so that Spark removes unreferenced shuffle files."""
    gc.collect()
    spark._jvm.System.gc()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def absolute(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, which stays valid for jobs with a different working directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def contains_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file, or a directory containing anything besides Spark part files and markers."""
    fs, pattern = _resolve_hadoop_path(spark, f"{path}/{{part-*,_*,.*}}")
    hadoop_path = pattern.getParent()
    if not fs.exists(hadoop_path):
        return False
    return fs.isFile(hadoop_path) or len(fs.listStatus(hadoop_path)) > len(
        fs.globStatus(pattern)
    )


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's immediate children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_file_sizes(spark: SparkSession, directory: str) -> dict[str, int]:
    """Return the size in bytes of each file under a small directory, keyed by relative path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    files = fs.listFiles(hadoop_path, True)
    sizes = {}
    prefix = f"{absolute(spark, directory)}/"
    while files.hasNext():
        status = files.next()
        sizes[status.getPath().toString().removeprefix(prefix)] = status.getLen()
    return sizes


def get_dir_size(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, overwriting any existing one."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, overwriting any existing one. Dates and times are serialised as strings."""
    write_bytes(
        spark,
        path,
        json.dumps(document, ensure_ascii=False, indent=2, default=str).encode(),
    )


def write_json_atomic(spark: SparkSession, path: str, document: Any) -> None:
    """Atomically create a JSON document so that it can serve as a commit marker. Fail if it already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_json(spark, temp_path, document)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, temp_path)[1], hadoop_path
    ):
        raise FileExistsError(f"Another run has already committed {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a small JSON document."""
    return json.loads(read_bytes(spark, path))


def write_dir_staged(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write the directory ``path`` using ``write_fn``. An existing one stays in place until the new one is complete."""
    if not exists(spark, path):
        write_fn(path)
        return
    staging_dir = new_staging_dir(absolute(spark, path).rpartition("/")[0])
    write_fn(staging_dir)
    publish_dir(spark, staging_dir, path)


def new_staging_dir(parent: str) -> str:
    """Return a unique staging path under ``parent`` that Spark ignores when reading ``parent``."""
    return f"{parent}/_drafts/{uuid.uuid4().hex}"


def publish_dir(spark: SparkSession, staging_dir: str, path: str) -> None:
    """Rename a completed staging directory to ``path``, archiving any existing data under a sibling ``_previous``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    moves = [(_resolve_hadoop_path(spark, staging_dir)[1], hadoop_path)]
    if fs.exists(hadoop_path):
        parent, _, name = absolute(spark, path).rpartition("/")
        version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        moves.insert(
            0,
            (
                hadoop_path,
                _resolve_hadoop_path(spark, f"{parent}/_previous/{version}/{name}")[1],
            ),
        )
    for source, target in moves:
        fs.mkdirs(fs.makeQualified(target).getParent())
        if not fs.rename(source, target):
            raise OSError(f"Could not move {source.toString()} to {target.toString()}")


def write_idempotent(
    df: DataFrame, path: str, partition_by: str | None = None, **metadata: Any
) -> None:
    """Write a Parquet table unless a previous attempt has already committed it.

    Each attempt gets its own directory. The commit marker ``<path>.done`` records the successful one and ``metadata``.
    """
    if not exists(df.sparkSession, f"{path}.done"):
        attempt_id = uuid.uuid4().hex[:8]
        df.write.parquet(f"{path}/{attempt_id}", partitionBy=partition_by)
        write_json_atomic(
            df.sparkSession, f"{path}.done", {"attempt": attempt_id, **metadata}
        )


def get_committed_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the attempt committed by :func:`write_idempotent`."""
    return f"{path}/{read_json(spark, f'{path}.done')['attempt']}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
