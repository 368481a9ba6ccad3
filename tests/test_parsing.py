"""Tests for parsing raw text. All malformed inputs are synthetic."""

import csv
import io
import random
from datetime import date

from pyspark.sql.functions import col, lit

from ledgercast.functions import parsing
from ledgercast.operators.monitoring.predictions import (
    feature_date,
    explode_logged_features,
)
from tests.samples import PREDICTION_LOG_SCHEMA, logged, rows


def parsed(table, parser, texts):
    df = table("place int, text string", *enumerate(texts))
    return [row[1] for row in sorted(df.select("place", parser(col("text"))).collect())]


def assert_parses(table, parser, cases):
    assert dict(zip(cases, parsed(table, parser, cases))) == cases


def test_parse_decimal(table):
    valid = {"1": 1.0, " -2.5 ": -2.5, "+.5": 0.5, "3.": 3.0, "1.5E+2": 150.0}
    invalid = [
        "",
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "1f",
        "2,75",
        "1 000",
        "−1",
        "١",
        "0x10",
        "1e999",
        "1\n",
        "\t1",
        None,
    ]
    assert_parses(table, parsing.parse_decimal, {**valid, **dict.fromkeys(invalid)})


def test_parse_dates(table):
    valid = dict.fromkeys(
        ["2020-02-29", " 2020/02/29  ", "20200229"], date(2020, 2, 29)
    )
    invalid = [
        "2021-02-29",
        "2020-02/29",
        "2020-2-9",
        "0000-01-01",
        "44521",
        "2020-02-29 00:00",
        "2020-02-29\n",
        None,
    ]
    assert_parses(table, parsing.parse_day, {**valid, **dict.fromkeys(invalid)})
    assert_parses(
        table,
        parsing.parse_iso_day,
        {"2020-02-29": date(2020, 2, 29), "2020/02/29": None, "2020": None},
    )


def test_parse_json_requires_single_well_formed_value_matching_schema(table):
    invalid = [
        '{"a": 1} tail',
        '{"a": 1}{"b": 2}',
        '{"a": 1}}',
        '{"a":1},"b":2',
        '{"a":1},"body":{"a":2}',
        '{"a":1},"closed":true}',
        '{"a":1}},"sealed":{"b":{"a":2}',
        '{"a": 1',
        '{"a": 1,}',
        "{'a': 1}",
        "[]",
        "null",
        "",
        None,
    ]
    cases = {' {"a": 1} ': {"a": "1"}, "{}": {}, **dict.fromkeys(invalid)}
    assert_parses(
        table, lambda text: parsing.parse_json(text, "map<string, string>"), cases
    )


def test_logged_features_with_trailing_json_value_are_ignored(table):
    valid_json = '{"date": "2021-01-01"}'
    malformed_json = '{"date": "2021-01-01"},"x":1'
    assert_parses(
        table, feature_date, {valid_json: date(2021, 1, 1), malformed_json: None}
    )
    log = table(
        PREDICTION_LOG_SCHEMA,
        logged("whole", 1, 0, 1.0, valid_json),
        logged("two values", 1, 0, 1.0, malformed_json),
    )
    assert rows(explode_logged_features(log), "prediction_id") == [("whole",)]


def test_duplicate_json_key_resolves_to_last_value(table):
    def lookup(text):
        return parsing.get_last_json_value(
            parsing.parse_json(text, "map<string, string>"), lit("a")
        )

    assert_parses(table, lookup, {'{"a": 1, "b": 2, "a": 3}': "3", '{"b": 2}': None})


def test_csv_parser_round_trips_csv_writer_output(table):
    rng, expected, texts = random.Random(1), [], []
    for _ in range(200):
        records = [
            ["".join(rng.choices('ab ,"\n\rя', k=rng.randrange(4))) for _ in range(3)]
            for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerows(records)
        expected.append([[field or None for field in record] for record in records])
        texts.append(buffer.getvalue())
    assert parsed(table, parsing.csv_rows, texts) == expected
    assert all(parsed(table, parsing.csv_is_closed, texts))


def test_detects_unclosed_csv_quotes(table):
    assert_parses(
        table,
        parsing.csv_is_closed,
        {'a,"b': False, 'a,"b""': False, 'a,5" disk': True, 'a,"b"""': True},
    )
