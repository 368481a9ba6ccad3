"""A versioned Parquet table with atomic upserts that stays readable during writes.

A commit writes the affected partitions to a new directory and then publishes a small manifest mapping each
partition to its directory. Readers use the latest manifest, so an interrupted run has no visible effect, and an
upsert rewrites only the affected partitions. Nothing is deleted; expire old directories with a storage lifecycle policy.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ledgercast.functions.columns import quote
from ledgercast.sources.storage import write_json_atomic, list_dir, read_json

SUFFIX = "versioned"
SINGLE_PARTITION_EXPR = "'all'"


def month_partition_expr(date_col: str) -> str:
    """Return a SQL expression that partitions by month (e.g. 2021-09), for tables updated mostly in recent months."""
    return f"substr(string({quote(date_col)}), 1, 7)"


def hash_partition_expr(key_col: str, num_buckets: int) -> str:
    """Return a SQL expression that partitions by key hash, for tables where each update affects only a few keys."""
    return f"pmod(hash(string({quote(key_col)})), {int(num_buckets)})"


@dataclass(frozen=True)
class VersionedTable:
    """A single-writer table at ``path``, partitioned by the SQL expression ``part``.

    ``part`` must evaluate to a short, non-null value such as a day or a month. By default the table has a single
    partition. The expression is persisted with the first commit, and the persisted one takes precedence afterwards.
    """

    spark: SparkSession
    path: str
    part: str = SINGLE_PARTITION_EXPR

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._manifest()["version"] >= 0

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally from the given partitions only."""
        manifest = self._manifest()
        if manifest["version"] < 0:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}")
        partition_paths = [
            f"{self.path}/{commit_dir}/part={partition}"
            for partition, commit_dir in manifest["parts"].items()
            if partitions is None or partition in partitions
        ]
        return self.spark.read.schema(StructType.fromJson(manifest["schema"])).parquet(
            *partition_paths
        )

    def commit(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df`` and leave all others unchanged."""
        manifest = self._manifest()
        version = manifest["version"] + 1
        commit_dir = f"data/{version:08d}-{uuid.uuid4().hex[:8]}"
        partitioned_df = df.withColumn("part", expr(manifest["part"]).cast("string"))
        if manifest["part"] != SINGLE_PARTITION_EXPR:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        partitioned_df.write.parquet(f"{self.path}/{commit_dir}", partitionBy="part")
        names = list_dir(self.spark, f"{self.path}/{commit_dir}")
        written_partitions = {
            name.removeprefix("part="): commit_dir
            for name in names
            if name.startswith("part=")
        }
        write_json_atomic(
            self.spark,
            f"{self.path}/manifests/{version:08d}.json",
            {
                "version": version,
                "part": manifest["part"],
                "parts": {**manifest["parts"], **written_partitions},
                "schema": df.schema.jsonValue(),
            },
        )

    def upsert(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Commit ``merge_fn(existing_df, updates_df)``, where ``existing_df`` holds only the affected partitions."""
        existing_df = (
            self.read(self.parts_of(updates_df))
            if self.exists()
            else updates_df.limit(0)
        )
        self.commit(merge_fn(existing_df, updates_df))

    def parts_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        partitions_df = df.select(expr(self._manifest()["part"]).cast("string"))
        return {partition for (partition,) in partitions_df.distinct().collect()}

    def _manifest(self) -> dict:
        manifest_files = [
            n
            for n in list_dir(self.spark, f"{self.path}/manifests")
            if re.fullmatch(r"\d+\.json", n)
        ]
        if not manifest_files:
            return {"version": -1, "part": self.part, "parts": {}}
        return read_json(self.spark, f"{self.path}/manifests/{manifest_files[-1]}")
