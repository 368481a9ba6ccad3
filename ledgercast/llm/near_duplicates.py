"""N-gram Jaccard similarity self-join using a MinHash LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree is a trie over the documents' MinHash labels, stored as a sorted list of labels. A search starts at a
document's own leaf and shortens the matched prefix, round-robin across trees, until a pair at the threshold would
collide with the target recall. Candidate pairs are then verified against their shingle sets.

The subtrees where the search stops are independent and are the unit of work distributed by Spark. Oversized subtrees
are split into blocks, and each pair of blocks forms a *tile* processed by one task. Document pairs are only
materialized within a tile, which outputs each member's link count and connected component. Near-duplicates of a single
template are proven to form a clique in one pass and are never compared pairwise.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    getbit,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    posexplode,
    sequence,
    signum,
    struct,
    substring,
    when,
    xxhash64,
)

from ledgercast.llm.arrays import (
    binary_array,
    iter_document_batches,
    flatten_text_bytes,
    parent_indices,
    slice_by_size,
    concat_ranges,
    runs,
)
from ledgercast.llm.cliques import find_cliques
from ledgercast.llm.components import connected_components, find_local_roots
from ledgercast.llm.corpus import lookup, deduplicate_by_id, stored, select_texts
from ledgercast.llm.minhash import (
    TREE_DEPTH,
    intersection_sizes,
    shingle_sets,
    minhash_signatures,
)
from ledgercast.session import get_task_count

_PAIR_BATCH_SIZE = 1 << 14
_NUM_SALTS = 64


@dataclass(frozen=True)
class SimilarityJoinSettings:
    """Settings for linking documents whose ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    A pair at the threshold is found with probability ``recall``, and more similar pairs with much higher probability.
    There are no false positives. Blocks hold about ``block_documents`` documents or ``block_shingles`` shingles,
    whichever limit is reached first.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.9999
    trees: int = 32
    block_documents: int = 1024
    block_shingles: int = 500_000

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.chance_to_miss(
            [1] * self.trees
        ) > self._allowed_misses(0.99):
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at {self.threshold}."
            )

    @property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, so that float rounding cannot exclude a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def chance_to_miss(self, depths: list[int]) -> float:
        """Return the probability that a pair at the threshold collides in no tree at the given prefix depths."""
        return math.prod(1 - self.threshold**depth for depth in depths)

    def shortest_prefixes(self) -> list[int]:
        """Return each tree's minimum prefix length, shortening them round-robin until the target recall is reached."""
        depths = [TREE_DEPTH] * self.trees
        tree_cycle = cycle(range(self.trees))
        while self.chance_to_miss(depths) > self._allowed_misses(0.99):
            depths[next(tree_cycle)] -= 1
        return depths

    def least_agreement(self) -> int:
        """Return the minimum matching signature bytes for a pair to be verified. Uses 1% of the false negative budget."""
        signature_size = self.trees * TREE_DEPTH
        p = self.exact_threshold
        cdf = accumulate(
            math.comb(signature_size, k) * p**k * (1 - p) ** (signature_size - k)
            for k in range(signature_size + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > self._allowed_misses(0.01)
        )

    def _allowed_misses(self, budget_fraction: float) -> float:
        return budget_fraction * (1 - self.recall)


def cluster_by_jaccard(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Return each document's ``doc_id``, link count ``n_links`` and ``class_id``, the smallest id in its cluster.

    Clusters are the connected components of the links. Words are whitespace-delimited and case-insensitive. Texts
    shorter than one shingle are linked if their words are equal, so all empty texts form one cluster. Documents with
    identical shingle sets are indexed once, and their links are counted without pairwise comparison. Links within a
    clique are counted the same way, which keeps the cost linear for very large groups of near-duplicates. Only outliers
    too far from a group's core are compared with the whole group, in tiles, as required for exact link counts.
    Duplicate ids resolve to the row with the maximum text, and rows with a null id are dropped.
    """
    forest = LSHForest(deduplicate_by_id(select_texts(docs)), settings)
    multi_block_leaves = forest.leaves.filter("blocks > 1")
    leaves = forest.leaves.filter("blocks = 1")
    leaves = leaves.withColumn("others", array("block"))
    if not multi_block_leaves.isEmpty():
        forest.form_cliques(multi_block_leaves)
        unverified_leaves = _assign_cross_cluster_blocks(
            multi_block_leaves, forest.sets.select("set_id", "clique"), settings
        )
        leaves = leaves.unionByName(
            stored(unverified_leaves.select(leaves.columns), "unproved-leaves")
        )
    matches = forest.verify(leaves).unionByName(_count_clique_links(forest.sets))
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    clustered_sets = forest.classes(connected_components(matches.drop("links"))).join(
        link_counts, "set_id", "left"
    )
    n_links = coalesce("links", lit(0)) + col("copies") - 1
    return forest.per_document(
        clustered_sets.select("digest", "class_id", n_links.alias("n_links"))
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimilarityJoinSettings = SimilarityJoinSettings()
) -> DataFrame:
    """Keep the document with the smallest id in each ``cluster_by_jaccard`` cluster, preserving all columns.

    Documents that are already connected need no further comparison, which keeps the cost linear for very large groups
    of near-duplicates. The first pass compares only within blocks. Each tree splits a group into different blocks, so
    this pass connects nearly all of it, and the second pass compares only the remaining documents with the rest.
    """
    docs = deduplicate_by_id(docs)
    forest = LSHForest(select_texts(docs), settings)
    roots = connected_components(
        forest.verify(forest.leaves.withColumn("others", array("block"))).drop("links")
    )
    unverified_leaves = stored(
        _assign_cross_cluster_blocks(
            forest.leaves.filter("blocks > 1"), roots, settings
        ),
        "unmet-leaves",
    )
    if not unverified_leaves.isEmpty():
        roots = connected_components(
            roots.union(forest.verify(unverified_leaves).drop("links"))
        )
    clusters = forest.per_document(forest.classes(roots).select("digest", "class_id"))
    duplicate_ids = stored(
        clusters.filter("doc_id != class_id").select("doc_id"), "near-duplicates"
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


class LSHForest:
    """LSH forest over a corpus with unique ids. Each distinct shingle set is indexed once, under its smallest id.

    ``sets`` maps each set to its ``clique``, within which comparisons are skipped. Each set starts in its own clique.
    ``leaves`` lists the sets that collide in a ``subtree``, with their ``block`` and the subtree's count of ``blocks``.
    """

    def __init__(self, docs: DataFrame, settings: SimilarityJoinSettings):
        self._texts = docs.toDF("set_id", "text")
        self._search = TileSearch(settings)
        self._sketches = stored(_sketches(docs, settings), "minhash-sketches")
        grouped_sketches = self._sketches.groupBy("digest", "size", "signature")
        sets = stored(
            grouped_sketches.agg(
                F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
            ),
            "shingle-sets",
        )
        self._settings = settings
        self.sets = sets.withColumn("clique", col("set_id"))
        self.leaves = stored(_find_colliding_leaves(sets, settings), "forest-leaves")

    def form_cliques(self, multi_block_leaves: DataFrame) -> None:
        """Group the sets in ``multi_block_leaves`` into cliques whose members are provably all pairwise linked."""
        settings = self._settings
        num_blocks_fn = partial(_num_blocks, settings=self._settings)
        cliques = find_cliques(
            multi_block_leaves,
            self._texts,
            settings.exact_threshold,
            settings.shingle_words,
            num_blocks_fn,
        )
        sets_with_cliques = self.sets.drop("clique").join(
            stored(cliques, "clique-members"), "set_id", "left"
        )
        self.sets = sets_with_cliques.withColumn("clique", coalesce("clique", "set_id"))

    def verify(self, leaves: DataFrame) -> DataFrame:
        """Compare each leaf's block with its ``others``. Return ``set_id``, ``links``, ``root`` per tile and linked set.

        Tiles are prefiltered on signatures, so texts are only joined for members that are part of a candidate pair.
        """
        own_block = col("block")
        other_block = col("other")
        members = (
            leaves.drop("size")
            .join(self.sets, "set_id")
            .withColumn("other", explode("others"))
        )
        members = members.select(
            xxhash64(
                "subtree",
                "tree",
                least(own_block, other_block),
                greatest(own_block, other_block),
            ).alias("tile"),
            # Distinguishes the two blocks of a tile; 0 when a block is compared with itself.
            signum(own_block - other_block).cast("int").alias("side"),
            *("tree", "set_id", "clique", "size", "copies", "signature"),
        )
        candidates = stored(
            _partition_by_tile(members).mapInArrow(self._search.screen, members.schema),
            "tile-members",
        )
        with_texts = _partition_by_tile(candidates.join(self._texts, "set_id"))
        return stored(
            with_texts.mapInArrow(
                self._search.verify, "set_id bigint, links bigint, root bigint"
            ),
            "links",
        )

    def classes(self, roots: DataFrame) -> DataFrame:
        """Return the sets with a ``class_id`` taken from the connected components in ``roots``."""
        sets_with_roots = self.sets.join(roots.toDF("set_id", "root"), "set_id", "left")
        return sets_with_roots.withColumn("class_id", coalesce("root", "set_id"))

    def per_document(self, set_results: DataFrame) -> DataFrame:
        """Join per-set results back to all documents on ``digest``."""
        return lookup(
            self._sketches.select("doc_id", "digest"),
            set_results,
            "digest",
            spread_by="doc_id",
        ).drop("digest")


def _sketches(docs: DataFrame, settings: SimilarityJoinSettings) -> DataFrame:
    """Compute the ``digest``, ``size`` and MinHash ``signature`` of each document's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, text in iter_document_batches(batches):
            sets = shingle_sets(text, settings.shingle_words)
            signatures = minhash_signatures(sets, settings.trees)
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "digest": [
                        hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()
                        for shingle_set in sets
                    ],
                    "size": [len(shingle_set) for shingle_set in sets],
                    "signature": binary_array(
                        signatures, np.full(len(sets), signatures.shape[1])
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches, "doc_id bigint, digest binary, size bigint, signature binary"
    )


def _find_colliding_leaves(
    sets: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Return the leaves that share a subtree with another leaf, each assigned to a block.

    The aggregation that counts each subtree also collects its salts, so salting the join back needs no extra pass.
    """
    depths = settings.shortest_prefixes()
    prefixes = [
        substring("signature", tree * TREE_DEPTH + 1, depth)
        for tree, depth in enumerate(depths)
    ]
    subtrees = array(
        *[xxhash64(lit(tree), prefix) for tree, prefix in enumerate(prefixes)]
    )
    salt = pmod(F.hash("set_id"), lit(_NUM_SALTS)).alias("salt")
    leaves = sets.select(
        "set_id", "size", salt, posexplode(subtrees).alias("tree", "subtree")
    )

    subtree_stats = leaves.groupBy("subtree").agg(
        F.count("*").alias("members"),
        _num_blocks(F.count("*"), F.sum("size"), settings).alias("blocks"),
        expr("bit_or(shiftleft(1L, salt))").alias("salts"),
    )
    salts = F.filter(
        lit(list(range(_NUM_SALTS))), lambda bit: getbit("salts", bit) == 1
    )
    subtree_stats = subtree_stats.filter("members > 1").select(
        "subtree", "blocks", explode(salts).alias("salt")
    )
    return (
        leaves.join(subtree_stats, ["subtree", "salt"])
        .drop("salt")
        .withColumn("block", _assign_block(col("blocks")))
    )


def _count_clique_links(sets: DataFrame) -> DataFrame:
    """Return ``set_id``, ``links`` and ``root`` for each set in a multi-set clique, matching the tile output schema."""
    sets = sets.select("set_id", "clique", "copies")
    totals = sets.groupBy("clique").agg(
        F.count("*").alias("sets"), F.sum("copies").alias("documents")
    )
    members = lookup(sets, totals.filter("sets > 1"), "clique", spread_by="set_id")
    return stored(
        members.selectExpr("set_id", "documents - copies AS links", "clique AS root"),
        "clique-links",
    )


def _assign_cross_cluster_blocks(
    leaves: DataFrame, roots: DataFrame, settings: SimilarityJoinSettings
) -> DataFrame:
    """Reassign blocks so each subtree's largest cluster has its own, compared only with blocks outside that cluster."""
    leaves = leaves.join(roots.toDF("set_id", "root"), "set_id", "left").withColumn(
        "root", nvl("root", "set_id")
    )
    cluster_sizes = leaves.groupBy("subtree", "root").agg(
        F.count("*").alias("members"), F.sum("size").alias("size")
    )
    largest = F.max(struct("members", "size", "root"))
    outer_totals = [F.sum(name) - largest[name] for name in ("members", "size")]
    block_counts = cluster_sizes.groupBy("subtree").agg(
        largest["root"].alias("largest"),
        _num_blocks(largest["members"], largest["size"], settings).alias("inner"),
        _num_blocks(*outer_totals, settings).alias("outer"),
    )
    inner_blocks = col("inner")
    outer_blocks = col("outer")
    in_largest_cluster = col("root") == col("largest")
    return lookup(
        leaves, block_counts.filter(outer_blocks > 0), "subtree", spread_by="set_id"
    ).withColumns(
        {
            "block": when(
                in_largest_cluster, outer_blocks + _assign_block(inner_blocks)
            ).otherwise(_assign_block(outer_blocks)),
            "others": sequence(
                lit(0),
                when(in_largest_cluster, outer_blocks).otherwise(
                    outer_blocks + inner_blocks
                )
                - 1,
            ),
        }
    )


def _num_blocks(
    members: Column, shingles: Column, settings: SimilarityJoinSettings
) -> Column:
    return least(
        members,
        ceil(
            greatest(
                members / settings.block_documents, shingles / settings.block_shingles
            )
        ),
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("subtree", "set_id"), num_blocks)


def _partition_by_tile(members: DataFrame) -> DataFrame:
    """Repartition by tile and sort each tile's members by their label in its tree, which gives trie order."""
    label = substring("signature", col("tree") * TREE_DEPTH + 1, lit(TREE_DEPTH))
    return members.repartition(
        get_task_count(members.sparkSession), "tile"
    ).sortWithinPartitions("tile", label)


class TileSearch:
    """Per-partition candidate search and verification. Input must be partitioned and sorted by ``_partition_by_tile``."""

    def __init__(self, settings: SimilarityJoinSettings):
        self._settings = settings
        self._least_agreement = settings.least_agreement()
        self._shortest = np.array(settings.shortest_prefixes())
        self._threshold = settings.exact_threshold

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the members that are part of a candidate pair in their tile."""
        for tiles in _rebatch_by_tile(batches):
            has_candidate = np.zeros(tiles.num_rows, dtype=bool)
            has_candidate[self._candidates(tiles)] = True
            yield tiles.filter(has_candidate)

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each linked member's link count, including copies, and the smallest id connected to it in its tile."""
        for tiles in _rebatch_by_tile(batches):
            ids = tiles["set_id"].to_numpy()
            copies = tiles["copies"].to_numpy()
            left, right = self._links(tiles)
            link_counts = np.bincount(left, copies[right], len(ids)) + np.bincount(
                right, copies[left], len(ids)
            )
            components = find_local_roots(len(ids), left, right)
            min_ids = ids.copy()
            np.minimum.at(min_ids, components, ids)
            result = pa.record_batch(
                {
                    "set_id": ids,
                    "links": link_counts.astype(np.int64),
                    "root": min_ids[components],
                }
            )
            yield result.filter(link_counts > 0)

    def _links(self, tiles: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        pairs = self._candidates(tiles)
        size = tiles["size"].to_numpy()
        left, right = pairs[:, np.argsort(pairs[0], kind="stable")]
        intersections = np.zeros(len(left), np.int64)
        for start, count in zip(*runs(tiles["tile"].to_numpy())):
            tile_slice = slice(
                *np.searchsorted(left, np.array((start, start + count), left.dtype))
            )
            sets = shingle_sets(
                tiles["text"].slice(start, count), self._settings.shingle_words
            )
            intersections[tile_slice] = intersection_sizes(
                sets, left[tile_slice] - start, right[tile_slice] - start
            )
        is_linked = self._reaches(
            intersections, size[left] + size[right] - intersections
        )
        return left[is_linked], right[is_linked]

    def _candidates(self, tiles: pa.RecordBatch) -> np.ndarray:
        """Return the row pairs to verify. A pair colliding in several trees is kept in the one with the longest match."""
        tree, side, size, clique = (
            tiles[name].to_numpy() for name in ("tree", "side", "size", "clique")
        )
        signatures = flatten_text_bytes(tiles["signature"])[0].reshape(
            tiles.num_rows, -1
        )
        labels = signatures.view(">u8").astype(np.uint64)
        candidates = [np.zeros((2, 0), np.int32)]
        for pairs in _iter_prefix_pairs(
            tiles["tile"].to_numpy(),
            labels[np.arange(len(tree)), tree],
            self._shortest[tree],
        ):
            pairs = pairs[:, clique[pairs[0]] != clique[pairs[1]]]
            sizes = size[pairs]
            pairs = pairs[
                :,
                (side[pairs].sum(axis=0) == 0)
                & self._reaches(sizes.min(axis=0), sizes.max(axis=0)),
            ]
            pairs = pairs[
                :,
                np.argmin(labels[pairs[0]] ^ labels[pairs[1]], axis=1)
                == tree[pairs[0]],
            ]
            matching_bytes = np.count_nonzero(
                signatures[pairs[0]] == signatures[pairs[1]], axis=1
            )
            candidates.append(
                pairs[:, matching_bytes >= self._least_agreement].astype(np.int32)
            )
        return np.concatenate(candidates, axis=1)

    def _reaches(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return (
            numerator * self._threshold.denominator
            >= denominator * self._threshold.numerator
        )


def _iter_prefix_pairs(
    tile: np.ndarray, label: np.ndarray, min_depth: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs of sorted leaves that share a tile and a label prefix of at least ``min_depth``."""
    next_unpaired = np.arange(len(label)) + 1
    for depth in range(TREE_DEPTH, min_depth.min() - 1, -1):
        starts, sizes = runs(tile, label >> np.uint64(8 * (TREE_DEPTH - depth)))
        pair_counts = np.where(
            depth >= min_depth, np.repeat(starts + sizes, sizes) - next_unpaired, 0
        )
        for chunk in slice_by_size(pair_counts, _PAIR_BATCH_SIZE):
            yield np.stack(
                (
                    chunk.start + parent_indices(pair_counts[chunk]),
                    concat_ranges(next_unpaired[chunk], pair_counts[chunk]),
                )
            )
        next_unpaired += pair_counts


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_tile_start = int(runs(batch["tile"].to_numpy())[0][-1])
        if last_tile_start:
            yield pa.concat_batches([*pending, batch.slice(0, last_tile_start)])
            pending = []
        pending.append(batch.slice(last_tile_start))
    if pending:
        yield pa.concat_batches(pending)
