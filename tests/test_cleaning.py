"""Tests for cleaning and merging raw feeds. The malformed values are synthetic."""

import pytest

from ledgercast.operators import cleaning
from ledgercast.plans.ingest import jobs
from ledgercast.plans.ingest.feeds import FeedLayout
from ledgercast.sources.files import read_table
from tests.samples import FEED_SCHEMA, day, make_feed_row, rows


def test_cleans_single_series_csv_in_file_order(spark, tmp_path, out):
    source = tmp_path / "raw.csv"
    source.write_text(
        " Date ,Balance,Fee p.a.,Note\n2021-01-01,1,0.5,7\n2021/01/01,n/a,0.6,x\n20210102,3,,9\nTotal,4,1.1,\n"
    )
    ledger = jobs.preprocess(
        spark, str(source), out, FeedLayout(date_column="Date", single_series=True)
    )
    assert rows(ledger) == [(0, day(1), None, 0.6, "x"), (0, day(2), 3.0, None, "9")]
    assert ledger.columns == ["series_id", "value_date", "balance", "fee_p.a.", "note"]
    assert rows(
        read_table(spark, f"{out}/quarantine.parquet"), "date", "reject_reason"
    ) == [("Total", "invalid_date")]
    report = read_table(spark, f"{out}/quality_report.json").first()
    assert (
        report.rows_before,
        report.invalid_dates,
        report.duplicated_dates,
        report.rows_after,
    ) == (4, 1, 1, 2)
    assert report.source == str(source) and report.columns == ledger.columns


@pytest.mark.parametrize(
    "name, text, message",
    [
        ("a.csv", "series_id,date_text,Net Flow,net_flow\n", "Repeated"),
        ("a.csv", "series_id,date_text,Balance,balance\n", "Repeated"),
        ("a.csv", "series_id,balance\n", "absent"),
        ("a.json", "[]", "Unsupported"),
    ],
)
def test_rejects_invalid_input(spark, tmp_path, out, name, text, message):
    (tmp_path / name).write_text(text)
    with pytest.raises(ValueError, match=message):
        jobs.preprocess(spark, str(tmp_path / name), out)


def test_column_with_non_numeric_value_stays_string(table):
    df = table(
        "clean string, spoilt string, empty string",
        ("1", "1", None),
        (None, "1d", None),
    )
    assert cleaning.find_numeric_text_columns(df) == ["clean"]


def test_merge_overwrites_feed_columns_and_is_idempotent(spark, table, stored, out):
    schema = "series_id bigint, value_date date, balance double, credit_limit double"
    history = stored(
        table(schema, (1, day(1), 1.0, 5.0), (1, day(40), 2.0, 6.0)), "history"
    )
    feed_rows = (
        make_feed_row(1, 1, "2021-02-09", "7"),
        make_feed_row(2, 1, "20210209", "n/a"),
        make_feed_row(3, 2, "2021-02-10", "3"),
    )
    feed = stored(
        table(FEED_SCHEMA, *feed_rows, make_feed_row(4, 1, None, "9")), "feed"
    )
    merged = rows(jobs.merge_feed(spark, feed, out, history))
    assert merged == [
        (1, day(1), 1.0, 5.0, "kept"),
        (1, day(40), None, 6.0, "updated"),
        (2, day(41), 3.0, None, "inserted"),
    ]
    assert [row[:-1] for row in rows(jobs.merge_feed(spark, feed, out))] == [
        row[:-1] for row in merged
    ]
    assert rows(read_table(spark, f"{out}/feed/quarantine.parquet"), "feed_seq") == [
        (4,)
    ]
