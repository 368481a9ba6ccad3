"""Test file I/O, versioned tables, date-partitioned logs and shared storage."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error, spark_partition_id

from ledgercast.plans.side_inputs import read_tax_days
from ledgercast.plans.stages import run_stage
from ledgercast.sources import storage
from ledgercast.sources.files import (
    CSV_LINE_BREAKS_KEY,
    read_table,
    write_partitioned_by_date,
    write_table,
)
from ledgercast.sources.versioned import VersionedTable, month_partition_expr
from tests.samples import BALANCE_SCHEMA, day, rows

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    " padded ",
    'a, "b"',
    '""',
    "two\nlines",
    "a\r\nb",
    "a\rb",
    "\\N",
    "\\",
    "#",
    "южный",
]


@pytest.mark.parametrize("suffix", ["parquet", "CSV", "json"])
def test_write_read_round_trip_preserves_values(spark, table, out, suffix):
    schema = "desk string, place int, value_date date, amount double"
    source_df = table(
        schema,
        *[
            (text, n, day(n), 0.1 * n if n else None)
            for n, text in enumerate(EDGE_CASE_STRINGS)
        ],
    )
    write_table(source_df.limit(2), f"{out}.{suffix}")
    assert rows(write_table(source_df, f"{out}.{suffix}")) == rows(source_df)
    assert rows(read_table(spark, f"{out}.{suffix}", schema)) == rows(source_df)


def test_rejects_unsupported_file_extension(spark):
    with pytest.raises(ValueError, match="Unsupported format"):
        read_table(spark, "ledger.xlsx")


def test_write_does_not_overwrite_unmanaged_files(table, tmp_path):
    (tmp_path / "folder.csv").mkdir()
    for file, target in (
        ("single.csv", "single.csv"),
        ("folder.csv/notes.txt", "folder.csv"),
    ):
        (tmp_path / file).write_text("precious")
        with pytest.raises(FileExistsError):
            write_table(table("x int", (1,)), str(tmp_path / target))
        assert (tmp_path / file).read_text() == "precious"


@pytest.mark.parametrize(
    "text", ['[\n{"x": 1.5},\n{"x": NaN}\n]', '{"x": 1.5}\n{"x": -Infinity}\n']
)
def test_reads_multiline_json_and_json_lines_with_non_finite_as_null(
    spark, tmp_path, text
):
    (tmp_path / "a.json").write_text(text)
    assert rows(read_table(spark, str(tmp_path / "a.json"))) == [(None,), (1.5,)]


def test_rejects_csv_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "t.csv").mkdir()
    (tmp_path / "t.csv" / "a").write_text("income,outcome\n1,2\n")
    (tmp_path / "t.csv" / "b").write_text("outcome,income\n2,1\n")
    with pytest.raises(Exception, match="header does not conform|FAILED_READ_FILE"):
        read_table(spark, str(tmp_path / "t.csv")).collect()


@pytest.mark.parametrize(
    "name, text",
    [("t.json", '{"dates": ["2021-01-02", "x"]}'), ("t.csv", "day\n2021-01-02\n")],
)
def test_reads_tax_calendar_from_json_and_csv(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert rows(read_tax_days(spark, str(tmp_path / name)).rows) == [(day(2),)]


def test_partition_overwrite_replaces_only_matching_date_and_writes_nulls(table, out):
    schema = "status string, report_date date"
    write_partitioned_by_date(table(schema, ("old", day(1)), ("old", day(2))), out)
    assert rows(write_partitioned_by_date(table(schema, (None, day(2))), out)) == [
        (None, day(2)),
        ("old", day(1)),
    ]
    assert [file.read_text() for file in Path(out).glob(f"*{day(2)}/*.json")] == [
        '{"status":null}\n'
    ]


def test_upsert_is_atomic_and_rewrites_only_affected_partitions(spark, table, out):
    ledger = VersionedTable(
        spark, f"{out}.versioned", month_partition_expr("value_date")
    )
    ledger.commit(table(BALANCE_SCHEMA, (1, day(1), 1.0), (1, day(40), 2.0)))
    january_files = ledger.read(["2021-01"]).inputFiles()
    updates_df = table(BALANCE_SCHEMA, (1, day(41), 3.0))
    with pytest.raises(Exception, match="stopped"):
        ledger.upsert(
            updates_df,
            lambda old, new: old.union(new).filter(raise_error("stopped").isNull()),
        )
    assert rows(ledger.read(), "balance") == [(1.0,), (2.0,)]
    ledger.upsert(updates_df, lambda old, new: old.union(new))
    assert rows(read_table(spark, ledger.path), "balance") == [(1.0,), (2.0,), (3.0,)]
    assert ledger.read(["2021-01"]).inputFiles() == january_files


def test_run_dir_is_under_configured_checkpoint_dir(spark, out):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(storage.CHECKPOINT_DIR_KEY, out)
    assert storage.new_run_dir(session, "job").startswith(out)


def test_atomic_json_write_does_not_overwrite_existing_file(spark, out):
    storage.write_json_atomic(spark, f"{out}/done.json", {"by": "первый"})
    with pytest.raises(FileExistsError):
        storage.write_json_atomic(spark, f"{out}/done.json", {"by": "second"})
    assert storage.read_json(spark, f"{out}/done.json") == {"by": "первый"}


def test_stage_reruns_only_after_failure_or_input_or_config_change(
    spark, tmp_path, out
):
    source, calls = tmp_path / "input.csv", []
    source.write_text("a")

    def run_clean_stage(stage_fn=calls.append, setting=1):
        return run_stage(spark, out, "clean", stage_fn, [str(source)], [setting])

    with pytest.raises(ZeroDivisionError):
        run_clean_stage(lambda _: 1 / 0)
    assert run_clean_stage() == run_clean_stage() and len(calls) == 1
    run_clean_stage(setting=2)
    source.write_text("ab")
    run_clean_stage()
    assert len(set(calls)) == 3


def test_csv_without_multiline_fields_is_splittable(spark, tmp_path):
    path = tmp_path / "feed.csv"
    session = spark.newSession()
    path.write_text("n,desk\n" + "".join(f'{n},"a, b"\n' for n in range(1000)))
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    session.conf.set(CSV_LINE_BREAKS_KEY, "false")
    df = read_table(session, str(path)).withColumn("task", spark_partition_id())
    assert (
        rows(df, "n", "desk") == [(n, "a, b") for n in range(1000)]
        and df.agg(F.max("task")).first()[0] > 3
    )
