"""Sharding by a two-pass external shuffle: scatter into memory-sized buckets, then Fisher-Yates within each."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    get,
    isnull,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from ledgercast.functions.columns import bind, named
from ledgercast.llm.corpus import integer_divide, stored

# Charged to every record besides its texts, which also bounds the records of a bucket.
RECORD_OVERHEAD_BYTES = 256
_COPY_BATCH_SIZE = 1 << 16
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def shuffle_into_shards(
    records: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 64 << 20
) -> DataFrame:
    """Put the records in a uniformly random order, and cut that into shards whose counts are at most one apart.

    A seeded hash of its content and its number among equal rows scatters each record over as many buckets as it takes
    to keep them near ``bucket_bytes``. Each bucket is then shuffled in its own task, so the records cross the network
    once. Only a table with wholly equal rows needs a shuffle before that, of one row of each kind, to number them; a
    column that numbers the repeats spares it. The order depends on the records and the arguments only, not on the
    cluster or on how the input is partitioned.

    Returns every record with ``shard`` and ``slot`` (gapless from 0), which replace columns of those names. Repeated
    rows, and rows that share or lack an id, each get a slot and are scattered independently of each other.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    records = records.drop("shard", "slot")
    rows = records.select(
        _hash_record(records).alias("digest"),
        struct(*map(named, records.columns)).alias("record"),
    )
    kinds = records.select(
        _hash_record(records).alias("digest"),
        _estimate_record_bytes(records).alias("bytes"),
    ).groupBy("digest")
    kinds = stored(
        kinds.agg(F.count("*").alias("count"), F.sum("bytes").alias("bytes")),
        "record-digests",
    )
    count, total_bytes, most_copies = (
        kinds.agg(F.sum("count"), F.sum("bytes"), F.max("count")).fillna(0).first()
    )
    buckets = max(shards, math.ceil(total_bytes / bucket_bytes))

    if most_copies > 1:
        rows = _explode_copies(rows.groupBy("digest", "record").count())
    else:
        rows = rows.withColumn("copy", lit(0).cast("long"))
    bucket = pmod(xxhash64(lit(seed), "digest", "copy"), lit(buckets)).cast("int")
    scattered = rows.withColumn("bucket", bucket)
    census = _explode_copies(kinds).select(bucket.alias("bucket"))
    arrival = Window.partitionBy("bucket").orderBy("digest.high", "digest.low", "copy")
    numbered = scattered.repartitionById(buckets, "bucket").withColumn(
        "index", row_number().over(arrival) - 1
    )

    position = col("first") + col("places")[col("index")]
    shard = integer_divide(position * shards, max(count, 1))
    slot = position - integer_divide(shard * count + shards - 1, shards)
    placed = numbered.join(
        _build_bucket_permutations(census, buckets, seed).hint("merge"), "bucket"
    )
    placed = placed.select(
        "record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return placed.sortWithinPartitions("shard", "slot")


def write_shards(shuffled: DataFrame, path: str) -> DataFrame:
    """Write one folder per shard, whose files hold the slots in the order of their names, and read them back."""
    shuffled.write.partitionBy("shard").parquet(path)
    return (
        shuffled.sparkSession.read.schema(shuffled.schema)
        .parquet(path)
        .select(*map(named, shuffled.columns))
    )


def fisher_yates(size: Column, pick: Callable[[Column], Column]) -> Column:
    """Where each of ``size`` items lies after ``for i in range(size): swap(i, pick(i))``, with ``0 <= pick(i) <= i``.

    SQL arrays cannot be swapped in place, so the swaps are traced instead, in O(n log n). Item i moves to place
    ``pick(i)`` at step i. From then on it moves only when a later step picks its place, and then to the place of that
    step. Sorting the picks by place puts each of them next to the one that evicts its item.
    """
    base = size + 1
    steps = sequence(lit(0).cast("long"), size - 1)

    def place(visit: Column) -> Column:
        return integer_divide(visit, base)

    def step(visit: Column) -> Column:
        return visit % base

    def resting_places(visits: Column) -> Column:
        """For each step, where the item that it evicts comes to rest."""

        def evicts_first(visit: Column, k: Column) -> Column:
            own_step = place(visit) * base + place(visit)
            return (visit > own_step) & (
                coalesce(get(visits, k - 1), lit(-1)) <= own_step
            )

        firsts = F.filter(visits, evicts_first)
        hops = transform(
            firsts,
            lambda visit: when(step(visit) < size, step(visit)).otherwise(place(visit)),
        )
        doublings = sequence(lit(0), ceil(log2(size)))
        return aggregate(
            doublings, hops, lambda ahead, _: transform(ahead, lambda at: ahead[at])
        )

    def destinations(visits: Column, resting: Column) -> Column:
        def move(visit: Column, k: Column) -> Column:
            evicted_at = step(get(visits, k + 1))
            return step(visit) * base + when(
                evicted_at < size, resting[evicted_at]
            ).otherwise(place(visit))

        by_item = F.slice(sort_array(transform(visits, move)), 1, size.cast("int"))
        return transform(by_item, lambda moved: moved % base)

    # A visit is ``place * base + step``. Every place gets a closing visit at step ``size``, which evicts nothing.
    picks = transform(steps, lambda i: pick(i) * base + i)
    closings = transform(steps, lambda i: i * base + size)
    return bind(
        sort_array(concat(picks, closings)),
        lambda visits: bind(
            resting_places(visits), lambda resting: destinations(visits, resting)
        ),
    )


def _hash_record(records: DataFrame) -> Column:
    """128 bits that follow from all columns. Hashes pass over nulls and refuse maps, so both are spelled out."""
    parts = []
    for name, kind in records.dtypes:
        is_nested = kind.startswith(("array", "map", "struct", "variant"))
        parts += [
            isnull(named(name)),
            (
                to_json(named(name), _TIMESTAMP_FORMAT_OPTIONS)
                if is_nested
                else named(name)
            ),
        ]
    return struct(
        xxhash64(lit(0), *parts).alias("high"), xxhash64(lit(1), *parts).alias("low")
    )


def _explode_copies(counted: DataFrame) -> DataFrame:
    """Each row ``count`` times, with its number as ``copy``."""
    first, last = col("first"), col("count") - 1
    batches = counted.withColumn(
        "first", explode(sequence(lit(0), last, lit(_COPY_BATCH_SIZE)))
    )
    copies = batches.withColumn(
        "copy", explode(sequence(first, least(first + _COPY_BATCH_SIZE - 1, last)))
    )
    return copies.drop("first", "count")


def _build_bucket_permutations(census: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Per bucket, the records in all buckets before it and the place of each of its own."""
    sizes = census.groupBy("bucket").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn(
        "first", F.sum("size").over(Window.orderBy("bucket")) - col("size")
    )
    places = fisher_yates(
        col("size"), lambda i: pmod(xxhash64(lit(seed), "bucket", i), i + 1)
    )
    return sizes.repartitionById(buckets, "bucket").select(
        "bucket", "first", places.alias("places")
    )


def _estimate_record_bytes(records: DataFrame) -> Column:
    lengths = [
        octet_length(named(name))
        for name, kind in records.dtypes
        if kind in ("string", "binary")
    ]
    return sum(
        (coalesce(length, lit(0)) for length in lengths),
        lit(RECORD_OVERHEAD_BYTES).cast("long"),
    )
