"""Allocate source blocks to output shards by multinomial sampling, with totals that match each source's quota exactly.

A multinomial draw over all sources is equivalent to a draw over groups of sources followed by a draw within each group.
Sources are therefore arranged as the leaves of a tree, so no task holds more than one group's quotas in memory.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, collect_list, sort_array, struct

from ledgercast.llm.corpus import integer_divide
from ledgercast.session import get_task_count

SOURCE_GROUP_SIZE = 1024
_DRAW_SCHEMA = "node bigint, shard bigint, before bigint, count bigint"


class QuotaSampler:
    """Stateful sampler that draws block counts for successive shards from fixed quotas."""

    def __init__(self, quotas: np.ndarray, seed: int | Sequence[int]):
        self._quotas = quotas
        self._random = np.random.default_rng(seed)
        self.left = quotas

    def draw(self, num_blocks: int) -> tuple[np.ndarray, np.ndarray]:
        """Sample ``num_blocks`` blocks and return, per quota, the previously consumed and newly sampled counts.

        Counts are multinomial, with probabilities proportional to the remaining quotas. Draws that exceed a quota are
        resampled, so randomness affects how blocks are distributed across shards but never the totals.
        """
        consumed = self._quotas - self.left
        while num_blocks:
            sampled = np.minimum(
                self._random.multinomial(num_blocks, self.left / self.left.sum()),
                self.left,
            )
            self.left, num_blocks = self.left - sampled, num_blocks - sampled.sum()
        return consumed, self._quotas - self.left - consumed


def sample_shard_counts(
    quotas: np.ndarray, blocks_per_shard: int, seed: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield one draw per shard until the quotas are exhausted. Only the last shard may be partial."""
    sampler = QuotaSampler(quotas, seed)
    while sampler.left.any():
        yield sampler.draw(min(blocks_per_shard, sampler.left.sum()))


def sample_shard_allocations(
    quotas: DataFrame,
    blocks_per_shard: int,
    seed: int,
    family_size: int = SOURCE_GROUP_SIZE,
) -> DataFrame:
    """Allocate a table of zero-based ``source_no`` and ``quota`` to shards. Only the last shard may be partial.

    Each output row assigns ``count`` blocks of ``source_no`` to a ``shard``. ``before`` is the number of that source's
    blocks assigned to earlier shards.
    """
    levels = [quotas.select(col("source_no").alias("node"), "quota")]
    max_source_no = quotas.agg(F.max("source_no")).first()[0] or 0
    while max_source_no >= family_size ** len(levels):
        groups = levels[-1].groupBy(
            integer_divide(col("node"), family_size).alias("node")
        )
        levels.append(groups.agg(F.sum("quota").alias("quota")))
    allocations = _sample_root_allocations(levels.pop(), blocks_per_shard, seed)
    while levels:
        allocations = _sample_group_allocations(
            allocations, levels.pop(), family_size, (seed, len(levels) + 1)
        )
    return allocations.withColumnRenamed("node", "source_no")


def _sample_root_allocations(
    root_quotas: DataFrame, blocks_per_shard: int, seed: int
) -> DataFrame:
    spark = root_quotas.sparkSession
    nodes, quotas = np.array(sorted(root_quotas.collect()), np.int64).reshape(-1, 2).T

    def sample_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Every task replays the same seeded draws up to its own shards, which arrive in ascending order.
        shard_draws = enumerate(sample_shard_counts(quotas, blocks_per_shard, seed))
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            yield _rows(
                nodes,
                shard,
                *next(draw for index, draw in shard_draws if index == shard),
            )

    num_shards = -(-int(quotas.sum()) // blocks_per_shard)
    return spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_task_count(spark)))
    ).mapInArrow(sample_partition, _DRAW_SCHEMA)


def _sample_group_allocations(
    allocations: DataFrame, members: DataFrame, family_size: int, seed: tuple[int, int]
) -> DataFrame:
    """Split each group's allocations among its ``members``. The row with their quotas sorts before its shard rows."""

    def split_allocations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            if row["members"].is_valid:
                nodes, quotas = map(np.asarray, row["members"].values.flatten())
                sampler = QuotaSampler(quotas, (*seed, row["node"].as_py()))
            else:
                yield _rows(
                    nodes, row["shard"].as_py(), *sampler.draw(row["count"].as_py())
                )

    member_quotas = sort_array(collect_list(struct("node", "quota"))).alias("members")
    groups = members.groupBy(
        integer_divide(col("node"), family_size).alias("node")
    ).agg(member_quotas)
    rows = groups.unionByName(allocations.drop("before"), allowMissingColumns=True)
    rows = rows.repartition(get_task_count(allocations.sparkSession), "node")
    return rows.sortWithinPartitions("node", asc_nulls_first("shard")).mapInArrow(
        split_allocations, _DRAW_SCHEMA
    )


def _rows(
    nodes: np.ndarray, shard: int, consumed: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    columns = {
        "node": nodes,
        "shard": np.full(len(nodes), shard),
        "before": consumed,
        "count": counts,
    }
    return pa.record_batch(columns).filter(counts > 0)
