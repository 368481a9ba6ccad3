"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import TypeVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    max_by,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from ledgercast.functions.columns import named
from ledgercast.session import get_task_count
from ledgercast.sources.storage import new_run_dir

T = TypeVar("T")

# Whitespace characters that separate words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        coalesce("text", lit("")).alias("text"),
    )


def has_unique_ids(docs: DataFrame) -> bool:
    """Return whether ``doc_id`` is unique. The check shuffles only the ids, and usually avoids a shuffle of the text."""
    return docs.select("doc_id").groupBy("doc_id").count().filter("count > 1").isEmpty()


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row whose text sorts last.

    Ties are broken by a hash of the whole row, which works for columns of any type.
    """
    non_null_df = docs.filter(col("doc_id").isNotNull())
    if has_unique_ids(non_null_df):
        return non_null_df
    row = struct(*map(named, docs.columns))
    sort_key = struct(*{"text"}.intersection(docs.columns), xxhash64(to_json(row)))
    return (
        non_null_df.groupBy("doc_id")
        .agg(max_by(row, sort_key).alias("row"))
        .select("row.*")
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, restoring the previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage and read it back, so that it survives executor loss.

    The upstream shuffle files are never read again, so they are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_run_dir(df.sparkSession, name)
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per ``join_key``, using salting to handle skewed keys.

    The salt is a hash of the ``spread_by`` column. Each lookup row is replicated only for the salts that occur with
    its key.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(spread_by), lit(get_task_count(df.sparkSession)))
    )
    replicated_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact over the whole range of longs."""
    return call_function("div", dividend, lit(divisor))


def broadcast_with_worker_cache(
    spark: SparkSession, data: object, build: Callable[..., T]
) -> Callable[[], T]:
    """Broadcast ``data`` of bounded size and return a getter that tasks call for ``build(data)``, cached per worker."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = build(cache["data"])
        return cache["built"]

    return get_or_build
