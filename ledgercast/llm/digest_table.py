"""A persistent, bucketed digest-to-integer table, queried by sort-merge join without shuffling the table."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgercast.llm.corpus import setting, stored
from ledgercast.sources.storage import (
    absolute,
    write_json_atomic,
    exists,
    list_dir,
    read_json,
    write_dir_staged,
)

MIN_BUCKETS = 32
# A new table gets one bucket per this many digests in its first batch, leaving headroom for many similar batches.
FIRST_DIGESTS_PER_BUCKET = 1_000_000
# Every append adds a file to each bucket. The table is compacted once it exceeds this many files per bucket.
MAX_FILES_PER_BUCKET = 16

_LAYOUT_FILE = "_layout.json"
# Lets a scan use the sort order of buckets that consist of a single file.
_BUCKET_ORDERING_CONF = "spark.sql.legacy.bucketedTableScan.outputOrdering"
# Lets a scan that does not feed a join ignore bucketing when assigning files to tasks.
_AUTO_BUCKETED_SCAN_CONF = "spark.sql.sources.bucketing.autoBucketedScan.enabled"


class DigestTable:
    """A Parquet table at ``path`` with a ``digest`` and an integer column named by ``value``.

    The table is bucketed and sorted by digest. ``buckets`` applies only to a new table, and by default is derived from
    the size of the first lookup. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, value: str, buckets: int | None = None
    ):
        self._spark = spark
        self._location = absolute(spark, path)
        self._value = value
        self._buckets = None
        if buckets or exists(spark, f"{self._location}/{_LAYOUT_FILE}"):
            self._open(buckets)

    def entries(self) -> DataFrame:
        """Return the current contents of the table."""
        if self._buckets is None:
            return self._spark.createDataFrame(
                [], f"digest binary, {self._value} bigint"
            )
        self._spark.catalog.refreshTable(self._name)
        return self._spark.table(self._name)

    def merge(self, digests: DataFrame, how: str) -> DataFrame:
        """Sort-merge join ``digests`` (one row per digest) to the table, flagging the table's rows as ``known``."""
        if self._buckets is None:
            self._open(
                max(MIN_BUCKETS, math.ceil(digests.count() / FIRST_DIGESTS_PER_BUCKET))
            )
        existing_df = self.entries().withColumn("known", lit(True))
        return digests.repartition(self._buckets, "digest").join(
            existing_df.hint("merge"), "digest", how
        )

    def look_up(self, digests: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the inner join and the anti-join of ``digests`` with the table.

        Both come from a single materialized join, so later appends do not affect them.
        """
        with setting(self._spark, _BUCKET_ORDERING_CONF, "true"):
            joined_df = stored(self.merge(digests, "left"), "digest-lookup")
        return joined_df.filter("known").drop("known"), joined_df.filter(
            "known IS NULL"
        ).drop("known", self._value)

    def append(self, entries: DataFrame) -> None:
        """Append (digest, value) rows. The digests must not already be in the table."""
        entries.repartition(self._buckets, "digest").write.insertInto(self._name)
        if (
            len(list_dir(self._spark, self._location))
            > MAX_FILES_PER_BUCKET * self._buckets
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite each bucket as one sorted file so that joins can skip the sort. The old files are kept as a backup."""

        def write_compacted(staging_dir: str) -> None:
            staging_table = self._register(staging_dir, self._buckets)
            with setting(self._spark, _AUTO_BUCKETED_SCAN_CONF, "false"):
                self.entries().write.insertInto(staging_table)
            self._spark.sql(f"DROP TABLE {staging_table}")

        if self._buckets is not None:
            write_dir_staged(self._spark, self._location, write_compacted)

    def _open(self, buckets: int | None) -> None:
        layout_path = f"{self._location}/{_LAYOUT_FILE}"
        self._buckets = int(
            read_json(self._spark, layout_path)["buckets"]
            if exists(self._spark, layout_path)
            else buckets
        )
        self._name = self._register(self._location, self._buckets)

    def _register(self, location: str, buckets: int) -> str:
        """Register ``location`` as an external table, since Spark reads bucketing metadata only from the catalog."""
        if not exists(self._spark, f"{location}/{_LAYOUT_FILE}"):
            write_json_atomic(
                self._spark, f"{location}/{_LAYOUT_FILE}", {"buckets": buckets}
            )
        table_name = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {table_name} (digest BINARY, {self._value} BIGINT) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"""
        )
        return table_name
