"""Test that overwriting a table always preserves the previous version."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from ledgercast.sources.files import read_table, write_partitioned_by_date, write_table
from tests.samples import day, rows


def test_overwriting_source_table_keeps_backup(spark, table, out):
    original_df = write_table(table("n int", (1,)), f"{out}/numbers.parquet")
    assert rows(
        write_table(original_df.selectExpr("n + 1 AS n"), f"{out}/numbers.parquet")
    ) == [(2,)]
    (backup_path,) = Path(out).glob("_previous/*/numbers.parquet")
    assert rows(read_table(spark, str(backup_path))) == [(1,)]


def test_failed_overwrite_preserves_existing_table(spark, table, out):
    write_table(table("n int", (1,)), f"{out}/numbers.parquet")
    with pytest.raises((PySparkException, Py4JJavaError), match="made-up failure"):
        write_table(
            spark.range(1).select(raise_error("made-up failure").cast("int")),
            f"{out}/numbers.parquet",
        )
    assert rows(read_table(spark, f"{out}/numbers.parquet")) == [(1,)]


def test_partition_overwrite_replaces_rows_and_keeps_backup(table, out):
    schema = "status string, report_date date"
    write_partitioned_by_date(table(schema, ("ok", day(1)), ("ok", day(2))), out)
    published_df = write_partitioned_by_date(
        table(schema, ("warning", day(2)), ("ok", day(3))), out
    )
    assert rows(published_df, "report_date", "status") == [
        (day(1), "ok"),
        (day(2), "warning"),
        (day(3), "ok"),
    ]
    assert [path.name for path in Path(out).glob("_previous/*/*")] == [
        f"report_date={day(2)}"
    ]
