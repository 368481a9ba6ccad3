"""Tests that change log compaction and bucket pruning limit the files scanned as batches accumulate."""

from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ledgercast.sources.change_log import ChangeLog
from tests.samples import rows


def make_counter_table(spark, path, lookup_key=None):
    def sum_amounts(changes):
        return changes.groupBy("id").agg(F.sum("amount").alias("amount"))

    return ChangeLog(spark, path, "id bigint, amount bigint", sum_amounts, lookup_key)


def make_unit_increments(spark, start, end):
    return spark.range(start, end, numPartitions=1).withColumn("amount", lit(1))


def test_tiered_compaction_counts_each_batch_once(spark, out):
    log = make_counter_table(spark, out)
    for batch_id in [*range(64), 63, *range(64, 75)]:
        log.append(make_unit_increments(spark, batch_id % 3, 3), batch_id)
        if batch_id == 10:
            log.compact()
    scanned_dirs = {Path(file).parents[1].name for file in log.read().inputFiles()}
    assert scanned_dirs == {
        "through-63",
        "from-64-through-71",
        "batch-72",
        "batch-73",
        "batch-74",
    }
    assert rows(log.read()) == [(0, 25), (1, 50), (2, 75)]


def test_lookup_prunes_buckets_by_key(spark, table, out, small_buckets):
    log = make_counter_table(spark, out, "id")
    for batch_id, size in enumerate([6000, 0, 700, 20]):
        log.append(make_unit_increments(spark, 0, size), batch_id)
    keys = table("id int", (5,), (5,), (600,), (5999,), (7000,), (None,))
    result = log.lookup(keys)
    assert rows(result) == [(5, 3), (600, 2), (5999, 1)]
    assert spark.read.parquet(*result.inputFiles()).count() < 1200
    assert rows(log.lookup(keys, before=2)) == [(5, 1), (600, 1), (5999, 1)]
    assert rows(log.lookup(keys, before=0)) == rows(log.lookup(keys.limit(0))) == []


def test_retried_batch_reads_snapshot_from_before_its_compaction(spark, out):
    log = make_counter_table(spark, out, "id")
    for batch_id in range(8):
        log.append(make_unit_increments(spark, 0, 1), batch_id, size=1)
    assert rows(log.lookup(make_unit_increments(spark, 0, 1), before=7)) == [(0, 7)]
    assert (
        len(log.lookup(make_unit_increments(spark, 0, 1), before=8).inputFiles()) == 1
    )
