"""Mix sources to target weights in fixed-length token blocks.

Each source's documents are concatenated and split into blocks. Every output shard samples how many of its slots go to
each source, each source supplies its blocks in pseudorandom order, and slots are joined to blocks by index.
Blocks are planned as document spans; text is only shuffled into place by ``Mixture.blocks`` or ``Mixture.resample``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ledgercast.functions.columns import named
from ledgercast.llm.arrays import parent_indices, slice_by_size, concat_ranges, mix64
from ledgercast.llm.corpus import (
    WHITESPACE_CHARS,
    lookup,
    deduplicate_by_id,
    integer_divide,
    stored,
)
from ledgercast.llm.shard_draws import sample_shard_allocations
from ledgercast.operators.skew import Grouping, running_sum
from ledgercast.session import get_task_count
from ledgercast.sources.files import create_small_table

# Broadcast the sources table up to this size; above it, use a salted join.
MAX_BROADCAST_BYTES = 8 << 20
# Each source is split into this many hash buckets, packed in parallel, so that no task processes a whole large source.
LANES = 1024
_SOURCE_OVERHEAD_BYTES = 64
_SLOT_BATCH_SIZE = 1 << 18
# Fixed-point sums do not depend on how the rows are partitioned.
_WEIGHT_TYPE = "decimal(27, 12)"

Weights = Mapping[str | None, float] | DataFrame | Callable[[Column], Column]


def words() -> Column:
    """Split ``text`` on whitespace. This is the default tokenization."""
    return regexp_extract_all(
        coalesce("text", lit("")), lit(f"[^{WHITESPACE_CHARS}]+"), 0
    )


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``share`` times the corpus token count, using each document at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 512
    shard_blocks: int = 16_384
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """The plan for a data mixture.

    ``sizes`` has one row per document, with ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. Each row
    of ``spans`` maps ``length`` tokens of ``doc_id``, beginning at ``start``, to offset ``at`` in the block identified
    by ``shard`` and ``slot``.
    """

    docs: DataFrame
    tokens: Column
    sizes: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``sizes`` with a ``taken`` column counting the tokens used from each document, including repeats."""
        usage_df = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return self.sizes.join(usage_df, "doc_id", "left").fillna({"taken": 0})

    def blocks(self) -> DataFrame:
        """Return the training blocks, with columns ``shard``, ``slot``, ``source`` and ``tokens``."""
        joined_df = self.spans.join(
            self.docs.select("doc_id", "source", self.tokens.alias("tokens")), "doc_id"
        )
        span_tokens = F.slice(
            "tokens", col("start").cast("int") + 1, col("length").cast("int")
        )
        sorted_spans = sort_array(
            collect_list(struct("at", span_tokens.alias("tokens")))
        )
        return joined_df.groupBy("shard", "slot", "source").agg(
            flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def resample(self, copy_column: str | None = None) -> DataFrame:
        """Return the mix as whole documents with all columns, one copy for each time the middle token was sampled.

        If given, ``copy_column`` numbers each document's copies from 0, replacing any existing column of that name.
        """
        midpoint_offset = integer_divide(col("size"), 2) - col("start")
        sampled_df = self.spans.join(self.sizes, "doc_id").filter(
            midpoint_offset.between(0, col("length") - 1)
        )
        rows_df = self.docs.select(
            "doc_id", struct(*map(named, self.docs.columns)).alias("row")
        )
        copies_df = rows_df.join(sampled_df.groupBy("doc_id").count(), "doc_id")
        copies_df = copies_df.select(
            "row", explode(sequence(lit(0), col("count") - 1)).alias("copy")
        )
        if copy_column is None:
            return copies_df.select("row.*")
        other_columns = [
            col("row")[name].alias(name)
            for name in self.docs.columns
            if name != copy_column
        ]
        return copies_df.select(*other_columns, col("copy").alias(copy_column))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    tokens: Column | None = None,
) -> Mixture:
    """Plan a mix of any number of sources, in which each ``source`` meets its token target to the nearest token.

    ``weights`` is a mapping, a DataFrame of ``source`` and ``weight`` (summed for duplicate sources), or a function of
    the source's zero-based index in code point order. Weights have twelve decimal places of precision. A null source is
    treated as a regular source and sorts last. Sources without a weight are excluded. ``tokens`` is an array column and
    defaults to ``words()``. Blocks are full except at the end of each epoch over a source and at the end of its target.

    The plan depends only on the documents and arguments. Empty texts contribute no tokens.
    Rows are deduplicated by id, keeping the greatest text, and rows with a null id are dropped.
    """
    docs = deduplicate_by_id(docs)
    tokens = words() if tokens is None else tokens
    token_count = coalesce(array_size(tokens), lit(0)).cast("long")
    sizes_df = stored(
        docs.select("doc_id", col("source").cast("string"), token_count.alias("size")),
        "document-sizes",
    )
    sources_df = stored(
        allocate_token_targets(_resolve_source_weights(sizes_df, weights), settings),
        "source-targets",
    )
    sizes_df = _join_sources(sizes_df, sources_df)

    spans_df = _slots(sources_df, settings).join(
        _pack_into_blocks(sizes_df, settings), ["source_no", "block"]
    )
    length = least("length", col("wanted") - col("at")).alias("length")
    spans_df = spans_df.filter(col("at") < col("wanted")).select(
        "shard", "slot", "at", "doc_id", "start", length
    )
    return Mixture(docs, tokens, sizes_df.drop("source_no"), spans_df)


def allocate_token_targets(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Replace ``weight`` with a token ``target`` in a DataFrame of ``source_no``, ``source_size`` and ``weight``.

    Tokens are allocated in proportion to weight, and any excess over a source's epoch cap is redistributed to the rest.
    Sources reach their cap in ascending order of size per weight. Each row computes the tokens per unit of weight,
    assuming that only the sources before it in that order are capped. This rate rises while those sources really are
    capped and falls afterwards, so the maximum is the correct rate.
    """
    size = col("source_size")
    weight = col("weight")
    total_tokens, usable_tokens, min_weight = sources_df.agg(
        F.sum(size), F.sum(when(weight > 0, size)), F.min(weight)
    ).first()
    if (min_weight or 0) < 0:
        raise ValueError("Weights must not be negative.")
    if not usable_tokens:
        return sources_df.withColumn("target", lit(0.0)).drop("weight")

    weighted_df = sources_df.filter(weight > 0).withColumn(
        "scarcity", -size / weight.cast("double")
    )
    cumulative_df = _add_cumulative_sums(
        weighted_df, ["scarcity", "source_no"], size_left=size, weight_left=weight
    )
    remaining_budget = float(settings.share * total_tokens) - settings.max_epochs * (
        usable_tokens - col("size_left")
    )
    rates_df = cumulative_df.select(
        remaining_budget.alias("tokens_left"), col("weight_left").cast("double")
    )
    tokens_left, weight_left = rates_df.orderBy(
        -col("tokens_left") / col("weight_left"), "weight_left"
    ).first()
    target = least(
        tokens_left * weight.cast("double") / weight_left, settings.max_epochs * size
    )
    return sources_df.withColumn("target", target).drop("weight")


def feistel_permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(size)`` selected by its key.

    A Feistel network permutes the range up to the next power of four, and is reapplied to any out-of-range result
    (cycle walking). Input indices that are out of range are returned unchanged.
    """
    half_bits = ((np.frexp(size)[1] + 1) // 2).astype(np.uint64)
    permuted = index.astype(np.uint64)
    pending = np.flatnonzero(index < size)
    while len(pending):
        shift = half_bits[pending]
        round_key = key[pending]
        mask = (np.uint64(1) << shift) - np.uint64(1)
        left = permuted[pending] >> shift
        right = permuted[pending] & mask
        for _ in range(6):
            round_key = mix64(round_key)
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        permuted[pending] = left << shift | right
        pending = pending[permuted[pending] >= size[pending]]
    return permuted.astype(np.int64)


def _add_cumulative_sums(
    df: DataFrame, order_by: list[str], **values: Column
) -> DataFrame:
    """Add cumulative sums over the whole DataFrame, range-partitioning it if it is too large for one task."""
    df = df.withColumn("whole", lit(0))
    sums = {name: running_sum(value) for name, value in values.items()}
    return (
        Grouping.measure(df, ["whole"]).with_running(df, order_by, **sums).drop("whole")
    )


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return array(col("source").cast("string"))


def _resolve_source_weights(sizes_df: DataFrame, weights: Weights) -> DataFrame:
    """Return one row per ``source``, with its ``source_no``, ``source_size`` and ``weight``."""
    totals_df = stored(
        sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")),
        "source-sizes",
    )
    ranked_df = _add_cumulative_sums(
        totals_df.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        rank=lit(1),
    )
    sources_df = ranked_df.select(
        "source", (col("rank") - 1).alias("source_no"), "source_size"
    )
    if isinstance(weights, Mapping):
        rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = create_small_table(
            sizes_df.sparkSession, rows, "source string, weight double"
        )
    if isinstance(weights, DataFrame):
        weight_sum = F.sum(col("weight").cast(_WEIGHT_TYPE)).alias("weight")
        weights_df = weights.groupBy(_source_join_key().alias("key")).agg(weight_sum)
        sources_df = (
            sources_df.withColumn("key", _source_join_key())
            .join(weights_df, "key", "left")
            .drop("key")
        )
    else:
        sources_df = sources_df.withColumn("weight", weights(col("source_no")))
    return sources_df.withColumn(
        "weight", coalesce("weight", lit(0)).cast(_WEIGHT_TYPE)
    )


def _join_sources(sizes_df: DataFrame, sources_df: DataFrame) -> DataFrame:
    """Join each document to its source row, using a broadcast or salted join depending on the sources table size."""
    table_bytes = sources_df.agg(
        F.sum(coalesce(octet_length("source"), lit(0)) + _SOURCE_OVERHEAD_BYTES)
    ).first()[0]
    sizes_df = sizes_df.withColumn("key", _source_join_key())
    sources_df = sources_df.withColumn("key", _source_join_key()).drop("source")
    if (table_bytes or 0) <= MAX_BROADCAST_BYTES:
        return sizes_df.join(broadcast(sources_df), "key").drop("key")
    return stored(
        lookup(sizes_df, sources_df, "key", spread_by="doc_id").drop("key"),
        "document-sources",
    )


def _pack_into_blocks(sizes_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Pack each source's documents into blocks and return the document spans in each ``block``."""
    docs_df = sizes_df.filter("size > 0").select("source_no", "doc_id", "size")
    docs_df = docs_df.withColumn(
        "lane", pmod(xxhash64("doc_id", lit(settings.seed)), lit(LANES))
    )
    bucket_sizes_df = docs_df.groupBy("source_no", "lane").agg(
        F.sum("size").alias("size")
    )
    bucket_start = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("lane")
    ) - col("size")
    offset_in_bucket = F.sum("size").over(
        Window.partitionBy("source_no", "lane").orderBy("doc_id")
    ) - col("size")
    docs_df = docs_df.join(
        bucket_sizes_df.select("source_no", "lane", bucket_start.alias("first")),
        ["source_no", "lane"],
    )
    docs_df = docs_df.withColumn("first", col("first") + offset_in_bucket)

    doc_start = col("first")
    doc_end = col("first") + col("size")
    block_size = settings.block_tokens
    spans_df = docs_df.withColumn(
        "block",
        explode(
            sequence(
                integer_divide(doc_start, block_size),
                integer_divide(doc_end - 1, block_size),
            )
        ),
    )
    span_start = greatest(doc_start, col("block") * block_size)
    length = least(doc_end, (col("block") + 1) * block_size) - span_start
    return spans_df.select(
        "source_no",
        "block",
        (span_start % block_size).alias("at"),
        "doc_id",
        (span_start - doc_start).alias("start"),
        length.alias("length"),
    )


def _slots(sources_df: DataFrame, settings: MixSettings) -> DataFrame:
    """Assign each ``slot`` of each ``shard`` a source, a ``block``, and the number of tokens to use (``wanted``)."""
    block_size = settings.block_tokens
    seed = settings.seed

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for allocations in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in slice_by_size(
                batch["count"].to_numpy(), _SLOT_BATCH_SIZE
            )
        ):
            counts = allocations["count"].to_numpy()
            (
                shard,
                source_no,
                source_size,
                target,
                prior_blocks,
                first_slot,
                shard_size,
            ) = map(np.asarray, allocations.take(parent_indices(counts)).columns[1:])
            offset = concat_ranges(0, counts)
            epoch, index_in_epoch = np.divmod(
                prior_blocks + offset, -(-source_size // block_size)
            )
            epoch_key = mix64(mix64(source_no + (seed << 32)) + epoch.astype(np.uint64))
            yield pa.record_batch(
                {
                    "shard": shard,
                    "slot": feistel_permute(
                        first_slot + offset, shard_size, mix64(~(shard + (seed << 32)))
                    ),
                    "source_no": source_no,
                    "block": feistel_permute(
                        index_in_epoch, source_size // block_size, epoch_key
                    ),
                    "wanted": np.minimum(
                        block_size,
                        target - epoch * source_size - index_in_epoch * block_size,
                    ),
                }
            )

    def count_blocks(token_count: Column) -> Column:
        return integer_divide(token_count + block_size - 1, block_size)

    active_sources_df = sources_df.select(
        "source_no", "source_size", rint("target").cast("long").alias("target")
    ).filter("target > 0")
    full_epochs = integer_divide(col("target"), col("source_size"))
    remainder = col("target") % col("source_size")
    quotas_df = active_sources_df.select(
        "source_no",
        (
            full_epochs * count_blocks(col("source_size")) + count_blocks(remainder)
        ).alias("quota"),
    )
    allocations_df = stored(
        sample_shard_allocations(quotas_df, settings.shard_blocks, seed), "shard-draws"
    )
    allocations_df = lookup(
        allocations_df, active_sources_df, "source_no", spread_by="shard"
    ).repartition(get_task_count(sources_df.sparkSession), "shard")

    shard_window = Window.partitionBy("shard")
    slot_ranges_df = allocations_df.select(
        *("count", "shard", "source_no", "source_size", "target", "before"),
        (F.sum("count").over(shard_window.orderBy("source_no")) - col("count")).alias(
            "first"
        ),
        F.sum("count").over(shard_window).alias("filled"),
    )
    slots_df = slot_ranges_df.mapInArrow(
        assign_slots,
        "shard bigint, slot bigint, source_no bigint, block bigint, wanted bigint",
    )
    # Force a sort-merge join: Spark would estimate this table's size from its tiny input and broadcast it.
    return slots_df.hint("merge")
