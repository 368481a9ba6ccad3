"""Pipeline that turns raw documents into shuffled training shards: ``python corpus_pipeline.py DATA_DIR OUTPUT``.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the auxiliary tables, and
returns the retained documents with all their columns. Null text is treated as empty, and empty input gives empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from ledgercast.llm.corpus import stored
from ledgercast.llm.decontamination import drop_contaminated
from ledgercast.llm.mixing import mix_sources
from ledgercast.llm.near_duplicates import drop_near_duplicates
from ledgercast.llm.queries import (
    NUM_SHARDS,
    benchmark_items,
    load,
    source_weights,
    training_labels,
)
from ledgercast.llm.sharding import shuffle_into_shards, write_shards
from ledgercast.llm.toxicity import drop_toxic, fit_toxicity
from ledgercast.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop rows that score 0.5 or higher.

    Duplicate rows and rows with a null id are each scored on their own text.
    """
    return drop_toxic(docs, fit_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per cluster of exact and near duplicates. Rows with a null id are dropped."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated by a benchmark item, along with all rows that share their id."""
    return drop_contaminated(docs, benchmark_items(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the source weights, with up to three copies of each.

    Empty documents and rows with a null id are dropped. For duplicate ids, the maximum text value is used.
    """
    return mix_sources(docs, source_weights).resample()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot``, shuffling copies of the same document independently."""
    return shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to shared storage and read back by the next stage."""
    return stored(_build_final_stage(spark, sf_dir), STAGES[-1][0])


def _build_final_stage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Materialize all upstream stages and return the final stage's DataFrame without writing it."""
    *upstream_stages, (_, final_stage) = STAGES
    docs = load(spark, sf_dir, "documents")
    for name, stage in upstream_stages:
        docs = stored(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into shuffled training shards."
    )
    parser.add_argument(
        "data_dir",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(_build_final_stage(build_session(), options.data_dir), options.output)
