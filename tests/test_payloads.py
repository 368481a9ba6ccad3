"""Tests for parsing payloads from external sources. The payloads, including malformed ones, are synthetic."""

import json
from collections import Counter
from csv import DictReader

from ledgercast.plans.ingest import jobs, queries
from ledgercast.sources import payloads
from ledgercast.sources.tables import SCHEMAS
from tests import brute_force
from tests.samples import BALANCE_SCHEMA, at, day, read_records, rows


def downloads(table, source_kind, *topic_payload_pairs):
    return table(
        SCHEMAS["source_payloads"],
        *[(n, source_kind, t, at(n), p) for n, (t, p) in enumerate(topic_payload_pairs)]
    )


def test_latest_quote_page_takes_precedence_even_with_null_close(table):
    def make_page(columns, *data):
        return "page", json.dumps({"history": {"columns": columns, "data": data}})

    payloads_df = downloads(
        table,
        "quotes",
        make_page(
            ["TRADEDATE", "CLOSE"],
            ["2021-01-01", 1],
            ["2021-01-02", 2],
            ["2021-01-02", "2.5"],
            ["soon", 9],
        ),
        make_page(["CLOSE", "TRADEDATE"], [None, "2021-01-01"]),
        ("cut", make_page(["TRADEDATE", "CLOSE"], ["2021-01-03", 3])[1][:-1]),
    )
    expected = [(day(1), 0.0, False), (day(2), 2.5, True), (day(3), 0.0, False)]
    assert rows(payloads.parse_daily_quotes(payloads_df, day(1), day(3))) == expected
    assert rows(payloads.parse_daily_quotes(payloads_df)) == expected[:2]
    assert rows(payloads.find_unreadable_payloads(payloads_df, "quotes"), "topic") == [
        ("cut",)
    ]


def test_non_numeric_indicator_does_not_overwrite_older_value(table):
    def make_response(*values):
        return json.dumps(
            [{"page": 1}, [{"date": "2021", "value": value} for value in values]]
        )

    exports = (
        make_response(10, 99),
        make_response(None),
        make_response("99"),
        make_response(50) + ',"x":1',
    )
    payloads_df = downloads(
        table,
        "indicator",
        *[("exports", text) for text in exports],
        ("imports", make_response(4))
    )
    assert rows(
        payloads.parse_daily_indicators(payloads_df),
        "min(value_date)",
        "count(trade_balance)",
    ) == [(day(1), 365)]
    daily_df = payloads.parse_daily_indicators(payloads_df, day(0), day(1))
    assert rows(daily_df, "value_date", "trade_balance") == [
        (day(0), None),
        (day(1), 6.0),
    ]


def test_assemble_keeps_dates_from_any_year(spark, table, stored, out):
    quotes_json = json.dumps(
        {"history": {"columns": ["TRADEDATE", "CLOSE"], "data": [["2022-01-02", 7]]}}
    )
    indicator_json = json.dumps([{}, [{"date": "2022", "value": 1}]])
    payloads_df = downloads(
        table,
        "indicator",
        *[
            (name, indicator_json)
            for name in (*payloads.INDICATORS, "exports", "imports")
        ]
    )
    payloads_df = payloads_df.union(downloads(table, "quotes", ("page", quotes_json)))
    inputs = {
        "ledger": table(BALANCE_SCHEMA, (1, day(366), 1.0), (1, day(367), 2.0)),
        "downloads": payloads_df.union(
            downloads(table, "workdays", ("2022", "0" * 365))
        ),
        "tax_calendar": table(SCHEMAS["tax_calendar"]),
        "rates": table(
            "rate_seq bigint, rate_date date, usd_rate double",
            (1, day(366), 70.0),
            (2, day(367), 71.0),
        ),
    }
    dataset = jobs.assemble(
        spark, output=out, **{name: stored(df, name) for name, df in inputs.items()}
    )
    assert rows(dataset, "value_date", "close") == [(day(366), 0.0), (day(367), 7.0)]


def test_workday_codes_must_cover_full_year(table):
    payloads_df = downloads(
        table,
        "workdays",
        ("2020", "1" + "0" * 365),
        ("2020", "0" * 365),
        ("20x1", "0" * 365),
    )
    tax_calendar_df = table(
        SCHEMAS["tax_calendar"],
        (day(0), ["vat", None]),
        (day(0), ["EXCISE"]),
        (day(0), None),
        (None, ["vat"]),
    )
    calendar_df = payloads.parse_daily_calendar(payloads_df, tax_calendar_df)
    assert rows(
        calendar_df, "count(*)", "sum(is_working_day)", "sum(vat)", "sum(excise)"
    ) == [(366, 365, 1, 0)]


def test_tax_date_payload_formats(table):
    payloads_df = downloads(
        table,
        "tax_dates",
        ("list.JSON", '["2021-01-01", "2021-01-01", null, 20210105, ["2021-01-06"]]'),
        ("single.json", '{"date": "2021-01-01"}'),
        ("shadowed.json", '{"date": ["2021-01-07"], "tax_dates": []}'),
        ("named.csv", "tax,date\nvat,2021-01-02\n"),
        ("only.csv", "deadline\r\n2021-01-02"),
        ("unknown.csv", "tax,deadline\nvat,2021-01-08\n"),
        ("unknown.json", '{"days": ["2021-01-09"]}'),
    )
    assert rows(payloads.tax_dates(payloads_df)) == [(day(1), 2), (day(2), 2)]
    assert rows(
        payloads.find_unreadable_payloads(payloads_df, "tax_dates"), "topic"
    ) == [("unknown.csv",), ("unknown.json",)]


def test_sample_tax_dates_match_reference(spark, data_dir):
    def extract_raw_dates(topic, text):
        if topic.endswith(".csv"):
            records = list(DictReader(text.splitlines()))
            return [
                record.get("date") if len(record) > 1 else next(iter(record.values()))
                for record in records
            ]
        try:
            parsed = json.loads(text)
        except ValueError:
            return []
        if isinstance(parsed, dict):
            parsed = next(
                (parsed[key] for key in payloads.TAX_DATE_KEYS if key in parsed), []
            )
        return parsed if isinstance(parsed, list) else [parsed]

    files = [
        p
        for p in read_records(data_dir, "source_payloads")
        if p["source_kind"] == "tax_dates" and p["payload"]
    ]
    dates_per_file = [
        set(
            map(
                brute_force.iso_day, extract_raw_dates(p["topic"].lower(), p["payload"])
            )
        )
        - {None}
        for p in files
    ]
    assert rows(queries.read_tax_dates(spark, data_dir)) == sorted(
        Counter(d for dates in dates_per_file for d in dates).items()
    )
