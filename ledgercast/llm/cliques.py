"""Clique detection for large groups of near duplicates, without pairwise comparisons.

Pages generated from one template differ only slightly from the template's shingle set, the *core*. If two sets are
missing m and m' of the core's c shingles and have e and e' extra shingles, their intersection has at least c - m - m'
elements and their union at most c + e + e'. So all sets with m + t * e <= (1 - t) * c / 2 have a pairwise Jaccard
similarity of at least t, and form a *clique*.

The bound holds for any core. The choice of candidate groups (the ``crowd`` column) and cores affects only how many
comparisons are skipped, never which pairs match.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ledgercast.llm.arrays import lookup_sorted
from ledgercast.llm.corpus import lookup, stored
from ledgercast.llm.minhash import shingle_sets
from ledgercast.session import get_task_count

# Maximum members sampled per candidate group. The core is the shingles present in a majority of the sample.
CORE_SAMPLE_SIZE = 7


def find_cliques(
    leaves: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    shingle_size: int,
    get_block_count: Callable[[Column, Column], Column],
) -> DataFrame:
    """Return the ``set_id`` of each clique member, with the smallest ``set_id`` in its clique as ``clique``.

    ``leaves`` holds the ``set_id`` and ``size`` of the sets in each oversized ``subtree``, with its number of ``blocks``.
    ``get_block_count`` maps a candidate group's member and shingle counts to the number of tasks it is split across.
    """

    def filter_clique_members(members: pa.Table, samples: pa.Table) -> pa.Table:
        member_sets, sample_sets = (
            shingle_sets(table["text"].combine_chunks(), shingle_size)
            for table in (members, samples)
        )
        return members.select(["crowd", "set_id"]).filter(
            is_within_clique_radius(
                member_sets, majority_elements(sample_sets), threshold
            )
        )

    def group_by_block(df: DataFrame) -> GroupedData:
        return df.repartition(
            get_task_count(df.sparkSession), "crowd", "block"
        ).groupBy("crowd", "block")

    members = stored(_assign_candidate_groups(leaves), "crowds")
    block_counts = members.groupBy("crowd").agg(
        get_block_count(count("*"), F.sum("size")).alias("blocks")
    )
    sample_ids = members.groupBy(
        "crowd", pmod(F.hash("set_id"), lit(CORE_SAMPLE_SIZE))
    ).agg(F.min("set_id").alias("set_id"))
    all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
    samples = (
        sample_ids.join(block_counts, "crowd")
        .join(texts, "set_id")
        .select("crowd", all_blocks, "text")
    )
    assigned_block = pmod(xxhash64("set_id"), col("blocks")).alias("block")
    candidates = lookup(members, block_counts, "crowd", spread_by="set_id").select(
        "crowd", assigned_block, "set_id"
    )

    cogrouped = group_by_block(candidates.join(texts, "set_id")).cogroup(
        group_by_block(stored(samples, "crowd-voters"))
    )
    clique_members = stored(
        cogrouped.applyInArrow(filter_clique_members, "crowd bigint, set_id bigint"),
        "cliques",
    )
    clique_ids = clique_members.groupBy("crowd").agg(F.min("set_id").alias("clique"))
    return lookup(clique_members, clique_ids, "crowd", spread_by="set_id").select(
        "set_id", "clique"
    )


def majority_elements(sets: list[np.ndarray]) -> np.ndarray:
    """Return the sorted elements that occur in more than half of the sets."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def is_within_clique_radius(
    sets: list[np.ndarray], core: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the sets close enough to the sorted ``core`` to guarantee pairwise Jaccard >= ``threshold``."""
    num_shared = np.array(
        [np.count_nonzero(lookup_sorted(core, shingles) >= 0) for shingles in sets],
        np.int64,
    )
    num_missing = len(core) - num_shared
    num_extra = np.array([len(shingles) for shingles in sets], np.int64) - num_shared
    numerator, denominator = threshold.as_integer_ratio()
    return 2 * (denominator * num_missing + numerator * num_extra) <= (
        denominator - numerator
    ) * len(core)


def _assign_candidate_groups(leaves: DataFrame) -> DataFrame:
    """Assign each set to one candidate group (``crowd``).

    Each set's primary subtree is the largest one containing it. Its group is the largest primary subtree of any
    member of that subtree.
    """
    primary_subtrees = leaves.groupBy("set_id", "size").agg(
        F.max(struct("blocks", "subtree")).alias("home")
    )
    subtree_groups = (
        leaves.select("set_id", "subtree")
        .join(primary_subtrees, "set_id")
        .groupBy("subtree")
    )
    subtree_groups = subtree_groups.agg(F.max("home")["subtree"].alias("crowd"))
    return lookup(
        primary_subtrees.select("set_id", "size", "home.subtree"),
        subtree_groups,
        "subtree",
        "set_id",
    ).drop("subtree")
