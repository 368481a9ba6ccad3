"""Token counting with a persistent cache that avoids re-encoding a text with the same tokenizer."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, octet_length

from ledgercast.llm.arrays import slice_by_text_bytes
from ledgercast.llm.corpus import lookup, deduplicate_by_id, stored, select_texts
from ledgercast.llm.digest_table import DigestTable
from ledgercast.llm.tokenization import TokenizerFile


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, cache_dir: str
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_bytes``, ``n_tokens`` and whether its count was already ``cached``.

    ``cache_dir`` holds one table per tokenizer digest, keyed by the digest of the text after the tokenizer's own
    normalization. The table is read in a single merge pass and never shuffled. For cache misses, one document per
    digest is encoded and its count is appended. Failed or concurrent runs leave the cache valid.

    An empty text has zero tokens. Rows with a null id are dropped, and duplicate ids are resolved by keeping the
    lexicographically greatest text.
    """
    spark = docs.sparkSession
    docs = deduplicate_by_id(select_texts(docs))
    get_encoder = tokenizer.on_workers(spark)
    tokenizer_digest = tokenizer.digest()

    @arrow_udf("binary")
    def content_digest(text: pa.Array) -> pa.Array:
        normalize = get_encoder().normalize
        return pa.array(
            [
                hashlib.sha256(normalize(value.as_py()).encode()).digest()
                for value in text
            ],
            pa.binary(),
        )

    @arrow_udf("long")
    def token_count(text: pa.Array) -> pa.Array:
        counts = np.zeros(len(text), np.int64)
        for row_slice in slice_by_text_bytes(text):
            counts[row_slice] = get_encoder().encode(text[row_slice])[1]
        return pa.array(counts)

    n_bytes = octet_length("text").cast("long")
    doc_digests = docs.select(
        "doc_id", n_bytes.alias("n_bytes"), content_digest("text").alias("digest")
    )
    doc_digests = stored(doc_digests, "content-digests")
    unique_digests = doc_digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_table = DigestTable(
        spark, f"{cache_dir}/tokenizer={tokenizer_digest}", "n_tokens"
    )
    hits, misses = cache_table.look_up(unique_digests)
    new_counts = stored(
        docs.join(misses, "doc_id").select(
            "digest", token_count("text").alias("n_tokens")
        ),
        "new-counts",
    )
    cache_table.append(new_counts)

    cached_counts = hits.select(
        "digest", "n_tokens", lit(True).alias("cached")
    ).distinct()
    doc_counts = lookup(
        doc_digests,
        cached_counts.unionByName(new_counts.withColumn("cached", lit(False))),
        "digest",
        spread_by="doc_id",
    )
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", "cached")
