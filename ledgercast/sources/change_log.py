"""Append-only, merge-on-read storage for streaming output, so that a batch's cost does not grow with history."""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from ledgercast.sources.files import conform_to_schema
from ledgercast.sources.storage import (
    exists,
    get_committed_path,
    list_dir,
    read_json,
    write_idempotent,
)

# Tiered compaction: this many directories of one tier are merged into one directory of the next. A read then opens
# only a few directories per tier, and each row is rewritten once per tier.
COMPACTION_FAN_IN = 8
# Target rows per bucket, which a lookup scans per key and directory. Larger buckets mean fewer files, slower lookups.
BUCKET_ROWS_KEY = "spark.ledgercast.bucketRows"
DEFAULT_BUCKET_ROWS = 50_000


@dataclass(frozen=True)
class ChangeLog:
    """A change log of ``schema`` rows at ``path``, with one directory per micro-batch, committed by a marker file.

    ``merge`` reduces rows to one per key and must return the same result on partially merged input. If ``lookup_key``
    is set, each directory is hash-bucketed on it, with the bucket count scaled to keep bucket sizes roughly constant.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    lookup_key: str | None = None

    def append(self, df: DataFrame, batch_id: int, size: int | None = None) -> None:
        """Append a micro-batch idempotently. Pass an estimated row count as ``size`` to avoid counting the rows."""
        self._store(
            conform_to_schema(df, self.schema), self._folder(batch_id, batch_id), size
        )
        self._compact(_tier_starts(batch_id)[0], batch_id)

    def read(self) -> DataFrame:
        """Return the merged result of all committed batches."""
        return self._merged(0, self._last_batch())

    def lookup(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Return the merged rows whose ``lookup_key`` is in ``keys``, optionally using only batches before ``before``.

        Only the buckets for these keys are scanned, so the cost scales with the key count rather than the table size.
        """
        keys = conform_to_schema(keys.select(self.lookup_key), self.schema).select(
            self.lookup_key
        )
        dirs = self._folders(0, self._last_batch() if before is None else before - 1)
        bucket_counts = [
            read_json(self.spark, f"{directory}.done")["buckets"] for directory in dirs
        ]
        max_count = max(bucket_counts, default=1)
        # Bucket counts are powers of two, so a key's bucket ID at the highest count determines its ID at all others.
        ids = (
            [i for (i,) in keys.select(self._bucket(max_count)).distinct().collect()]
            if max_count > 1
            else [0]
        )
        bucket_paths = []
        for directory, num_buckets in zip(dirs, bucket_counts):
            table_path = get_committed_path(self.spark, directory)
            bucket_paths += [
                f"{table_path}/bucket={bucket_id}"
                for bucket_id in {i % num_buckets for i in ids}
            ]
        candidates = self._scan(
            [path for path in bucket_paths if exists(self.spark, path)]
        )
        return self.merge(
            candidates.join(keys.distinct(), self.lookup_key, "left_semi")
        )

    def compact(self) -> None:
        """Compact all batches into one directory ahead of heavy reads. Safe to call while the stream is running."""
        self._compact(0, self._last_batch())

    def _compact(self, first_batch: int, last_batch: int) -> None:
        if first_batch < last_batch:
            self._store(
                self._merged(first_batch, last_batch),
                self._folder(first_batch, last_batch),
            )

    def _store(self, df: DataFrame, directory: str, size: int | None = None) -> None:
        if self.lookup_key is None:
            write_idempotent(df, directory)
            return
        rows_per_bucket = int(
            self.spark.conf.get(BUCKET_ROWS_KEY, str(DEFAULT_BUCKET_ROWS))
        )
        num_buckets = (
            1
            << ((df.count() if size is None else size) // rows_per_bucket).bit_length()
        )
        bucketed_df = df.withColumn("bucket", self._bucket(num_buckets)).hint(
            "rebalance", "bucket"
        )
        write_idempotent(bucketed_df, directory, "bucket", buckets=num_buckets)

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(self.lookup_key), lit(num_buckets))

    def _last_batch(self) -> int:
        markers = (
            re.fullmatch(r"batch-(\d+)\.done", name)
            for name in list_dir(self.spark, self.path)
        )
        return max((int(marker[1]) for marker in markers if marker), default=-1)

    def _folder(self, first: int, last: int) -> str:
        prefix = (
            "batch"
            if first == last
            else f"from-{first}-through" if first else "through"
        )
        return f"{self.path}/{prefix}-{last}"

    def _folders(self, first: int, last: int) -> list[str]:
        """Return the fewest committed directories that cover each batch in the range exactly once.

        Directories are probed by name to avoid a listing.
        """
        dirs = []
        while last >= first:
            starts = (start for start in (first, *_tier_starts(last)) if start >= first)
            start = next(
                (
                    start
                    for start in starts
                    if exists(self.spark, f"{self._folder(start, last)}.done")
                ),
                None,
            )
            if start is None:
                raise FileNotFoundError(f"Batch {last} is gone from {self.path}")
            dirs.append(self._folder(start, last))
            last = start - 1
        return dirs

    def _merged(self, first: int, last: int) -> DataFrame:
        return self.merge(
            self._scan(
                [
                    get_committed_path(self.spark, path)
                    for path in self._folders(first, last)
                ]
            )
        )

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _tier_starts(batch_id: int) -> list[int]:
    """Return the first batch ID of each compaction tier that ``batch_id`` completes, from largest to single-batch."""
    tier_sizes = (
        COMPACTION_FAN_IN**tier for tier in range((batch_id + 1).bit_length())
    )
    return sorted(
        batch_id + 1 - tier_size
        for tier_size in tier_sizes
        if (batch_id + 1) % tier_size == 0
    )
