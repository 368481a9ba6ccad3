"""Exact deduplication against a persistent index of text digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, sha2, unhex

from ledgercast.llm.corpus import WHITESPACE_CHARS, lookup, stored, select_texts
from ledgercast.llm.digest_table import DigestTable


def text_digest(text: Column) -> Column:
    """Return the SHA-256 digest of ``text`` after collapsing each run of whitespace to a single space."""
    return unhex(sha2(regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " "), 256))


class DigestIndex(DigestTable):
    """Maps the digest of every text ingested so far to the ``keep_id`` of its canonical document.

    The index is bucketed and sorted by digest, so each batch is sort-merge joined to it bucket by bucket.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        super().__init__(spark, path, "keep_id", buckets)

    def admit(self, docs: DataFrame) -> DataFrame:
        """Deduplicate a batch against itself and all earlier batches, and append its new digests to the index.

        Returns one row per document with ``doc_id``, ``keep_id``, ``group_size`` (the number of documents in this batch
        with the same text), ``kept`` and ``digest``. The canonical document for a text is the one with the smallest id
        (nulls last) in the first batch that contained it. Rows with the same id and text count as one document.

        The operation is idempotent: rerunning a batch, even after a partial failure, appends only the missing digests
        and returns the same rows.
        """
        digests = stored(
            select_texts(docs)
            .select("doc_id", text_digest(col("text")).alias("digest"))
            .distinct(),
            "digests",
        )
        groups = digests.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("group_size")
        )
        existing_df, new_df = self.look_up(groups)
        new_df = new_df.withColumnRenamed("first_id", "keep_id")
        self.append(new_df.select("digest", "keep_id"))
        result_df = lookup(
            digests,
            new_df.unionByName(existing_df.drop("first_id")),
            "digest",
            spread_by="doc_id",
        )
        is_canonical = col("doc_id").eqNullSafe(col("keep_id"))
        return result_df.select(
            "doc_id", "keep_id", "group_size", is_canonical.alias("kept"), "digest"
        )
