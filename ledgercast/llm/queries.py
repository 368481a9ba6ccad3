"""Queries that run the corpus operators with production settings on the standard tables in a data directory."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    crc32,
    format_string,
    get,
    inline,
    lit,
    lower,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from ledgercast.llm.clustering import (
    cluster_vectors,
    quantize_embeddings,
    init_centroids,
)
from ledgercast.llm.corpus import integer_divide, select_texts
from ledgercast.llm.decontamination import find_leaks
from ledgercast.llm.exact_dedup import DigestIndex
from ledgercast.llm.language_id import fit_languages, identify_languages
from ledgercast.llm.mixing import mix_sources, words
from ledgercast.llm.near_duplicates import cluster_by_jaccard
from ledgercast.llm.periodic_runs import find_runs
from ledgercast.llm.sharding import shuffle_into_shards, write_shards
from ledgercast.llm.substring_dedup import remove_duplicate_substrings
from ledgercast.llm.token_counts import count_tokens
from ledgercast.llm.token_store import write_tokens
from ledgercast.llm.tokenization import TokenizerFile
from ledgercast.llm.toxicity import fit_toxicity
from ledgercast.llm.url_filter import RULE_SCHEMA, apply_url_rules
from ledgercast.sources.files import create_small_table
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import location

NUM_SHARDS = 8
CONTEXT_TOKENS = 4096
EOS_TOKEN_ID = 2
STORE_TOKENIZER = "word_bpe_49k.json"
COUNT_TOKENIZER = "piece_bpe_32k.model"
EMBEDDING_DIMENSION = 64
NUM_CLUSTERS = 8
CLUSTER_ITERATIONS = 10
CLUSTER_SEED = 3
# Weights are assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Crawl policy rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(location(data_dir, table_name))


def held_out() -> Column:
    """Return a predicate that is true for documents in the 20% holdout split used for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return load(spark, data_dir, "labels").filter(~held_out())


def benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each benchmark item into a completion task: the first 75% of its words as question, the rest as answer."""
    items = load(spark, data_dir, "benchmark").select("item_id", words().alias("words"))
    question_length = ceil(size("words") * 0.75).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice("words", lit(1), question_length), " ").alias("question"),
        array_join(F.slice("words", question_length + 1, size("words")), " ").alias(
            "answer"
        ),
    )


def source_weights(number: Column) -> Column:
    """Return the weight of the source at index ``number`` when sources are sorted by name."""
    return lit(list(SOURCE_WEIGHTS))[number % len(SOURCE_WEIGHTS)]


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and token id checksum."""
    docs = load(spark, data_dir, "documents")
    tokenizer = TokenizerFile(STORE_TOKENIZER)
    store = write_tokens(
        docs, new_run_dir(spark, "tokens"), tokenizer, EOS_TOKEN_ID, by_word=True
    )
    return store.documents().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add all documents to a new digest index and map each to the canonical document for its text."""
    dedup_results = DigestIndex(spark, new_run_dir(spark, "digest-index")).admit(
        load(spark, data_dir, "documents")
    )
    return dedup_results.withColumn("text_sha256", lower(F.hex("digest"))).drop(
        "digest"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards with equal row counts, write them, and summarize the written rows."""
    shuffled = shuffle_into_shards(load(spark, data_dir, "documents"), NUM_SHARDS)
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(shuffled, new_run_dir(spark, "shards")).select(
        "doc_id",
        (octet_length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, linking at Jaccard similarity >= 0.8 on five-word shingles."""
    return cluster_by_jaccard(load(spark, data_dir, "documents"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of leaked benchmark items and highest-overlap item."""
    docs = load(spark, data_dir, "documents")
    best_match = F.max(
        struct("overlap", "item_id", "question_overlap", "answer_overlap")
    )
    leaks = find_leaks(docs, benchmark_items(spark, data_dir))
    leaks = leaks.groupBy("doc_id").agg(
        count("*").alias("n_items"), best_match.alias("closest")
    )
    result = docs.select("doc_id").join(leaks, "doc_id", "left")
    result = result.select(
        "doc_id",
        col("n_items").isNotNull().alias("contaminated"),
        "n_items",
        "closest.*",
    )
    return result.fillna(0, ["n_items", "overlap"])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, and return per-document statistics."""
    return remove_duplicate_substrings(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample sources by weight, keeping the total corpus size, and count the words sampled from each document."""
    usage = mix_sources(load(spark, data_dir, "documents"), source_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the training labels, and score every document."""
    docs = select_texts(load(spark, data_dir, "documents"))
    model = fit_toxicity(docs, training_labels(spark, data_dir))
    scored = docs.select("doc_id", inline(array(model.assess(spark, col("text")))))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a new cache, and flag documents that exceed the context window."""
    docs = load(spark, data_dir, "documents")
    tokenizer = TokenizerFile(COUNT_TOKENIZER)
    counts = count_tokens(docs, tokenizer, new_run_dir(spark, "token-count-cache"))
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the crawl policy to each page's URL. URLs that match no rule are allowed."""
    return apply_url_rules(
        load(spark, data_dir, "pages"),
        create_small_table(spark, URL_RULES, RULE_SCHEMA),
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings into eight clusters, and return each one's distance to its centroid and its cluster's inertia."""
    vectors = quantize_embeddings(
        load(spark, data_dir, "embeddings"), EMBEDDING_DIMENSION
    )
    clustering = cluster_vectors(
        vectors, init_centroids(vectors, NUM_CLUSTERS, CLUSTER_SEED), CLUSTER_ITERATIONS
    )
    inertia = dict(
        clustering.assignments.groupBy("cluster").agg(F.sum("distance")).collect()
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    rows = [
        (cluster, cluster_inertia, sum(inertia.values()), digests[cluster])
        for cluster, cluster_inertia in inertia.items()
    ]
    cluster_stats = create_small_table(
        spark,
        rows,
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string",
    )
    enriched = clustering.assignments.join(broadcast(cluster_stats), "cluster")
    return enriched.select(*clustering.assignments.columns, *cluster_stats.columns[1:])


def summarize_periodic_runs(docs: DataFrame) -> DataFrame:
    """Return each document's run count, longest run (first on ties), and digests of its runs and collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    longest_run = get(
        "runs", array_position("runs.length", array_max("runs.length")).cast("int") - 1
    )
    return find_runs(docs).select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        *[longest_run[name].alias(name) for name in ("start", "length", "period")],
        integer_divide(1000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the language dictionaries on the training split, and predict the language of every document.

    ``rejected`` flags predictions whose margin is too small to be reliable.
    """
    docs = load(spark, data_dir, "documents")
    return identify_languages(docs, fit_languages(docs.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        col("closest").alias("lang_pred"),
        "score",
        "rejected",
        "margin",
    )
