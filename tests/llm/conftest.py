"""Fixtures for small test corpora. All text is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledgercast.sources.files import create_small_table
from ledgercast.sources.tables import location

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "anchor block bucket class_id count digest first identity index lane name part record root row salt score size "
    "source_no start target tile tokens toxic windows a.b cluster collapsed language lot piece place runs vector"
).split()


@pytest.fixture
def rows_of(spark):
    """Return a factory for two-partition DataFrames with extra columns that collide with internal column names."""

    def create_df(schema, rows):
        df = create_small_table(spark, list(rows), schema).repartition(2)
        return df.withColumns(
            {
                name: lit("extra")
                for name in CONFLICTING_COLUMN_NAMES
                if name not in df.columns
            }
        )

    return create_df


@pytest.fixture
def corpus(rows_of):
    return lambda rows: rows_of("doc_id bigint, text string", rows)


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(location(data_dir, name)).to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample):
    return {row["doc_id"]: row["text"] or "" for row in sample("documents")}
