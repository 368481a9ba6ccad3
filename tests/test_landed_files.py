"""Tests for ingesting ledger files from the landing area. The malformed files are synthetic."""

import json

import pytest

from ledgercast.plans.ingest import jobs, queries
from ledgercast.sources import landed
from ledgercast.sources.files import read_table
from ledgercast.sources.tables import AMOUNT_COLUMNS, SCHEMAS
from tests import brute_force
from tests.samples import at, day, read_records, rows

EDGE_CASE_FILES = {
    "quoted.CSV": ' Date ,BALANCE,Note\r\n2021-01-01,"1.5","two\r\nlines, ""quoted"""\r\n\r\n 2021-01-02 ,1d\r\n',
    "no_newline.csv": "date\n2021-02-30",
    "header_only.csv": "date,balance\n",
    "long_row.csv": "date,balance\n2021-01-01,1,\n",
    "unclosed.csv": 'date,balance\n2021-01-01,"1\n',
    "collision.csv": "date,Касса Один,касса_один\n2021-01-01,1,2\n",
    "unnamed.csv": ",date\n1,2021-01-01\n",
    "dateless.csv": "balance\n1\n",
    "blank.csv": " \r\n\t",
    "one.json": '{"DATE": "2021-01-01", "balance": " 2 ", "balance": 3e0, "note": ""}',
    "ragged.json": '[{"date": 20210101, "income": true}, {"outcome": 1, "income": null}, {}]',
    "none.json": "[]",
    "bare.json": "{}",
    "mixed.json": '[{"date": "2021-01-01"}, 1]',
    "holes.json": '[{"date": "2021-01-01"}, null]',
    "scalar.json": "7",
    "tail.json": '{"date": "2021-01-01"} {"date": "2021-01-02"}',
    "second_value.json": '{"date": "2021-01-01"},"x":1',
    "cased.json": '[{"date": "2021-01-01"}, {"Date": "2021-01-02"}]',
    "ledger.csv.tmp": "date\n2021-01-01\n",
    "long.csv": "date,balance\n" + '2021-01-01,"1.25"\n' * 20_000,
    "long.json": json.dumps([{"date": "2021-01-01", "balance": 1.25}] * 20_000),
}


@pytest.fixture(params=["sample", "odd"])
def folder(request, data_dir, table, stored):
    if request.param == "sample":
        return data_dir
    files = table(
        SCHEMAS["landed_files"],
        *[(f"raw/1/{name}", 1, at(0), text) for name, text in EDGE_CASE_FILES.items()],
    )
    return stored(files, "landed_files").rpartition("/")[0]


def reference_parse_landed_files(folder):
    return [
        (f, *brute_force.parse_ledger_file(f["file_path"], f["file_text"]))
        for f in read_records(folder, "landed_files")
    ]


def test_file_validation_matches_reference(spark, folder):
    expected = [
        (
            file["file_path"],
            status,
            *(
                (len(records), ",".join(sorted(records[0])), "balance" in records[0])
                if records
                else [None] * 3
            ),
        )
        for file, status, records in reference_parse_landed_files(folder)
    ]
    validation_df = queries.check_landed_files(spark, folder)
    assert rows(
        validation_df, "file_path", "status", "n_rows", "column_names", "has_target"
    ) == sorted(expected)


def test_parsed_rows_match_reference(spark, folder):
    expected = [
        (
            file["file_path"],
            row_no,
            file["series_id"],
            brute_force.iso_day(str(row["date"]).strip(" ")),
        )
        + tuple(brute_force.to_finite_float(row.get(name)) for name in AMOUNT_COLUMNS)
        for file, _, records in reference_parse_landed_files(folder)
        for row_no, row in enumerate(records or (), start=1)
    ]
    assert rows(queries.read_landed_files(spark, folder)) == sorted(expected)


def test_inferred_column_types_match_reference(spark, folder):
    expected = []
    for file, _, records in reference_parse_landed_files(folder):
        for name in set(records[0] if records else ()) - {"date"}:
            values = [row[name] for row in records if row[name] is not None]
            numeric_count = sum(
                brute_force.to_finite_float(value) is not None for value in values
            )
            is_numeric = 0 < numeric_count == len(values)
            role = (
                "target"
                if name == "balance"
                else "covariate" if is_numeric else "category"
            )
            expected.append(
                (file["file_path"], name, len(values), numeric_count, is_numeric, role)
            )
    assert rows(queries.infer_numeric_columns(spark, folder)) == sorted(expected)


def test_sample_snapshots_keep_last_row_per_day(spark, data_dir):
    snapshot_paths = {
        row.file_path for row in queries.latest_snapshot(spark, data_dir).collect()
    }
    expected = {
        (file["series_id"], value_date): (
            file["file_path"],
            row_no,
            brute_force.to_finite_float(row.get("balance")),
        )
        for file, _, records in reference_parse_landed_files(data_dir)
        for row_no, row in enumerate(records or (), start=1)
        if file["file_path"] in snapshot_paths
        and (value_date := brute_force.iso_day(str(row["date"]).strip(" ")))
    }
    ledger = queries.ingest_latest_snapshot(spark, data_dir)
    actual = rows(ledger, "series_id", "value_date", "file_path", "row_no", "balance")
    assert actual == sorted(key + value for key, value in expected.items()) != []


def test_explicit_file_overrides_latest_with_no_fallback_to_older_files(
    spark, table, stored, out
):
    files = table(
        SCHEMAS["landed_files"],
        ("1/named.csv", 1, at(1), "date,balance\n2021-01-01,1\nTotal,9\n2021-01-01,\n"),
        ("1/newest.csv", 1, at(2), "date,balance\n2021-01-02,2\n"),
        ("2/older.csv", 2, at(1), "date,balance\n2021-01-03,3\n"),
        ("2/newest.json", 2, at(2), '[{"date": '),
        ("3/notes.txt", 3, at(1), "x"),
    )
    ledger = jobs.ingest_snapshots(
        spark, stored(files, "files"), out, ("1/named.csv", "2/absent.csv")
    )
    assert rows(ledger, "series_id", "value_date", "balance", "row_no") == [
        (1, day(1), None, 3)
    ]
    statuses = rows(read_table(spark, f"{out}/sources.csv"), "series_id", "status")
    assert statuses == [(1, "ok"), (2, "unreadable"), (3, "no_snapshot")]
    quarantine = read_table(spark, f"{out}/quarantine.parquet")
    assert rows(quarantine, "date_text", "reject_reason") == [("Total", "invalid_date")]
    assert rows(
        read_table(spark, f"{out}/quality_report.json"),
        "invalid_dates",
        "duplicated_dates",
    ) == [(1, 1)]


def test_empty_file_with_preferred_name_shadows_other_files(table):
    files = table(
        SCHEMAS["landed_files"],
        ("a/ledger.csv", 1, at(1), ""),
        ("a/other.csv", 1, at(2), "x"),
        ("b/z.json", 2, at(2), "я"),
        ("b/y.json", 2, at(2), "яя"),
        ("b/x.CSV", 2, at(3), "x"),
    )
    assert rows(
        landed.get_latest_files(files), "series_id", "file_path", "size_bytes"
    ) == [
        (1, None, None),
        (2, "b/y.json", 4),
    ]


def test_loads_files_directly_from_landing_area(spark, tmp_path, out):
    series_dir = tmp_path / "raw" / "17"
    series_dir.mkdir(parents=True)
    (series_dir / "ledger.csv").write_text("Date,Balance\n2021-01-01,2\n")
    (series_dir / "notes.txt").write_text("hello")
    assert rows(
        jobs.load_files(spark, str(tmp_path / "raw"), out), "series_id", "balance"
    ) == [(17, 2.0)]
    assert rows(read_table(spark, f"{out}/refused.csv"), "status") == [
        ("unsupported_format",)
    ]
    latest_file = landed.get_latest_files(
        landed.scan_landing_area(spark, str(tmp_path / "raw"))
    ).first()
    assert read_table(spark, latest_file.file_path).columns == ["Date", "Balance"]
