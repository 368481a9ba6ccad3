"""Storage for a tokenized corpus as a single stream of token ids, encoded with directly addressable codes.

A store is a directory of uncompressed Parquet files in ascending ``doc_id`` order. Each row is a segment of the stream
holding complete documents, their lengths and the ``direct_codes`` levels. The manifest is written last and records the
stream offset at which each partition starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    sequence,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.llm import direct_codes
from ledgercast.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    lengths_to_offsets,
    iter_document_batches,
)
from ledgercast.llm.corpus import (
    deduplicate_by_id,
    integer_divide,
    stored,
    select_texts,
)
from ledgercast.llm.tokenization import TokenizerFile
from ledgercast.sources.files import create_small_table
from ledgercast.sources.storage import write_json_atomic, list_dir, read_json

SEGMENT_SCHEMA = f"""
    part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>,
    levels array<{direct_codes.LEVEL_SCHEMA}>"""

_MANIFEST_FILE = "_manifest.json"
# Tuned for large rows that are already compactly encoded.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 4,
}
# Binning positions and segments into fixed-size pages turns a range join into an equi-join.
_PAGE_TOKENS = 1 << 16


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    by_word: bool = False,
    segment_bytes: int = SLICE_BYTES,
) -> TokenStore:
    """Tokenize each document, append ``end_id`` to it, and write a new store at ``path``.

    Each segment covers about ``segment_bytes`` of text. See ``TokenizerFile.on_workers`` for ``by_word``. An empty text
    is stored as just ``end_id``.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the lexicographically greatest text.
    """
    spark = docs.sparkSession
    schema = StructType.fromDDL(SEGMENT_SCHEMA)
    get_encoder = tokenizer.on_workers(spark, by_word)
    arrow_schema = to_arrow_schema(schema)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, text in iter_document_batches(batches, segment_bytes):
            ids, counts = get_encoder().encode(text)
            ids = np.insert(ids, np.cumsum(counts), end_id)
            row = (
                partition_id,
                offset,
                len(ids),
                doc_ids.to_numpy(),
                counts + 1,
                direct_codes.encode(ids),
            )
            yield pa.record_batch([[value] for value in row], schema=arrow_schema)
            offset += len(ids)

    sorted_docs = (
        deduplicate_by_id(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    sorted_docs.mapInArrow(encode_segments, schema).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)

    partition_sizes = sorted(
        spark.read.schema(schema)
        .parquet(path)
        .groupBy("part")
        .agg(F.sum("n_tokens"))
        .collect()
    )
    starts = list(accumulate((size for _, size in partition_sizes), initial=0))
    partition_offsets = [
        [partition_id, start]
        for (partition_id, _), start in zip(partition_sizes, starts)
    ]
    manifest = {
        "tokenizer": tokenizer.digest(),
        "end_id": end_id,
        "n_tokens": starts[-1],
        "parts": partition_offsets,
    }
    write_json_atomic(spark, f"{path}/{_MANIFEST_FILE}", manifest)
    return TokenStore(spark, path)


class TokenStore:
    """Reader for a token store. An incomplete store has no manifest, so opening it fails."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self.manifest = read_json(spark, f"{path}/{_MANIFEST_FILE}")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, stream offset ``start``, ``n_tokens`` and little-endian uint32 ``ids``."""

        def decode_documents(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                lengths = np.array(segment["lengths"])
                ids = direct_codes.scan(segment["levels"], segment["n_tokens"]).astype(
                    "<u4", copy=False
                )
                starts = segment["start"] + lengths_to_offsets(lengths)[:-1]
                yield pa.record_batch(
                    [
                        segment["doc_ids"],
                        starts,
                        lengths,
                        binary_array(ids, 4 * lengths),
                    ],
                    names=["doc_id", "start", "n_tokens", "ids"],
                )

        return self._segments(self._path).mapInArrow(
            decode_documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return the ``token_id`` at each distinct stream ``position``, dropping null and out-of-range positions.

        Only files containing the requested positions are opened, and reads are pruned to the requested segment range.
        """

        def decode_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for segment in _rows(batches):
                segment_positions = np.array(segment["positions"])
                ids = direct_codes.decode_at(
                    segment["levels"], segment_positions - segment["start"]
                )
                yield pa.record_batch(
                    [segment_positions, ids.astype(np.int64)],
                    names=["position", "token_id"],
                )

        position = col("position")
        start = col("start")
        last = col("start") + col("n_tokens") - 1
        pages = explode(
            sequence(
                integer_divide(start, _PAGE_TOKENS), integer_divide(last, _PAGE_TOKENS)
            )
        )
        distinct_positions = stored(
            positions.select(position.cast("long").alias("position"))
            .dropna()
            .distinct(),
            "token-positions",
        )
        segments = self._segments(*self._files_with(distinct_positions))
        page_index = segments.select("start", "offset", "n_tokens", pages.alias("page"))
        candidates = distinct_positions.withColumn(
            "page", integer_divide(position, _PAGE_TOKENS)
        ).join(page_index, "page")
        by_segment = candidates.where(position.between(start, last)).groupBy(
            "start", "offset"
        )
        positions_by_segment = stored(
            by_segment.agg(collect_list(position).alias("positions")), "token-segments"
        )
        pruned_segments = segments.where(
            col("offset").between(
                *positions_by_segment.agg(F.min("offset"), F.max("offset")).first()
            )
        )
        requests = pruned_segments.select("start", "levels").join(
            positions_by_segment, "start"
        )
        return requests.mapInArrow(decode_positions, "position bigint, token_id bigint")

    def _segments(self, *files: str) -> DataFrame:
        # Small enough to broadcast: one row per write task.
        partition_offsets = broadcast(
            create_small_table(
                self._spark, self.manifest["parts"], "part int, part_start bigint"
            )
        )
        segments = (
            self._spark.read.schema(SEGMENT_SCHEMA)
            .parquet(*files)
            .join(partition_offsets, "part")
        )
        return segments.withColumn("start", col("part_start") + col("offset"))

    def _files_with(self, positions: DataFrame) -> list[str]:
        """Return the files containing the given positions. Relies on Spark naming output files by partition id."""
        partition_ids, starts = (
            np.array(self.manifest["parts"], np.int64).reshape(-1, 2).T
        )

        @arrow_udf("long")
        def partition_ordinal(position: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(starts, position.to_numpy(), side="right"))

        ordinals = [
            ordinal
            for (ordinal,) in positions.select(partition_ordinal("position"))
            .distinct()
            .collect()
            if ordinal
        ]
        prefixes = tuple(
            f"part-{partition_ids[ordinal - 1]:05d}-" for ordinal in ordinals
        )
        return [
            f"{self._path}/{name}"
            for name in list_dir(self._spark, self._path)
            if name.startswith(prefixes)
        ]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(batch.num_rows)
    )
