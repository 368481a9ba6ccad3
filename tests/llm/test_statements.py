"""Tests that corpus queries expressible in SQL match their reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pytest

from ledgercast.llm import queries, statements
from ledgercast.sources.tables import location
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, statements.EXACT_DUPLICATES_SQL),
        (queries.url_verdicts, statements.URL_VERDICTS_SQL),
        (queries.embedding_clusters, statements.EMBEDDING_CLUSTERS_SQL),
    ],
    ids=["exact_duplicates", "url_verdicts", "embedding_clusters"],
)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "embeddings"):
            connection.read_parquet(location(data_dir, table_name)).create_view(
                table_name
            )
        assert_same_rows(
            query(spark, data_dir).toArrow(), pa.table(connection.sql(sql))
        )
