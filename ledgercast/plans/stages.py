"""Stage caching, so that workflow reruns skip completed stages."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from ledgercast.sources.storage import write_json_atomic, exists

log = logging.getLogger(__name__)


def run_stage(
    spark: SparkSession,
    workspace: str,
    name: str,
    work: Callable[[str], Any],
    inputs: Sequence[str | None] = (),
    settings: Sequence[Any] = (),
) -> str:
    """Call ``work(stage_dir)`` unless it already completed with the same inputs and settings; return the directory.

    The directory name is a hash of the file metadata of ``inputs`` and the repr of ``settings``, so passing one stage's
    directory as a setting of the next propagates cache invalidation downstream. A stage is complete only once its
    marker file exists, so partial output is recomputed and never read.
    """
    fingerprint = {
        "inputs": _file_digest(spark, [path for path in inputs if path]),
        "settings": repr(list(settings)),
    }
    stage_dir = f"{workspace}/{name}/{hashlib.sha256(repr(fingerprint).encode()).hexdigest()[:16]}"
    if exists(spark, f"{stage_dir}/finished.json"):
        log.info("Stage %s is up to date in %s", name, stage_dir)
    else:
        log.info("Running stage %s into %s", name, stage_dir)
        work(stage_dir)
        write_json_atomic(spark, f"{stage_dir}/finished.json", fingerprint)
    return stage_dir


def _file_digest(spark: SparkSession, paths: Sequence[str]) -> list[int]:
    """Return a digest that changes when any file under ``paths`` changes. Reads only file metadata, not contents."""
    if not paths:
        return []
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return list(
        files.agg(
            count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
        ).first()
    )
