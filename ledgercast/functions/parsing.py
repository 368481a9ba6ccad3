"""Strict parsers for raw text. Malformed values become null instead of raising an error."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    concat,
    from_json,
    get,
    lit,
    lower,
    map_keys,
    map_values,
    nullif,
    nvl,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    translate,
    trim,
    when,
)

from ledgercast.functions.columns import bind, finite_or_null

# Spark's casts are lenient ("1d" is a number, "2021" a date), so text must match one of these patterns first.
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
LENIENT_DATE_PATTERN = r"\A *+(?!0000)([0-9]{4})([-/]?)([0-9]{2})\2([0-9]{2}) *+\z"
TIMESTAMP_PATTERN = (
    r"\A *+((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2}(?:\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(?::?[0-9]{2})?)? *+\z"
)

# A quoted or unquoted CSV field. Possessive quantifiers keep matching linear and avoid stack overflows on long files.
_QUOTED_BODY = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf'(?:"{_QUOTED_BODY}"|(?!"))[^,\r\n]*+'

# Random sentinel key, so that input JSON cannot collide with it or spoof it.
_JSON_SENTINEL = uuid.uuid4().hex[:16]


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, decimal point, exponent and surrounding spaces."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_iso_day(text: Column) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return when(text.rlike(ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd, yyyy/MM/dd or yyyyMMdd format, with optional surrounding spaces."""
    return when(
        text.rlike(LENIENT_DATE_PATTERN),
        regexp_replace(text, LENIENT_DATE_PATTERN, "$1-$3-$4").try_cast("date"),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse a valid yyyy-MM-dd HH:mm timestamp with optional seconds, fraction and offset (UTC by default)."""
    seconds, offset = (
        nullif(regexp_extract(text, TIMESTAMP_PATTERN, group), lit(""))
        for group in (3, 4)
    )
    parts = (
        regexp_replace(text, TIMESTAMP_PATTERN, "$1T$2"),
        nvl(seconds, lit(":00")),
        nvl(offset, lit("Z")),
    )
    return when(text.rlike(TIMESTAMP_PATTERN), concat(*parts).try_cast("timestamp"))


def normalize_name(name: Column) -> Column:
    """Normalize a header to a column name: trim, lowercase and replace spaces with underscores."""
    return translate(lower(trim(name)), " ", "_")


def file_suffix(path: Column) -> Column:
    """Return the lowercase file extension of a path, or an empty string if it has none."""
    return lower(regexp_extract(path, r"\.([^./]*)\z", 1))


def parse_json(text: Column, schema: str, single_quotes: bool = False) -> Column:
    """Parse text as JSON, returning null unless the entire input is valid and matches ``schema``.

    ``from_json`` ignores content after the first value and returns partial results for malformed input. To detect
    both, the text is wrapped in an object with two sentinel keys, and is accepted only if the parsed object has
    exactly those keys and the corrupt-record column is null.
    """
    envelope = from_json(
        concat(
            lit(f'{{"sealed":{{"{_JSON_SENTINEL}<":'),
            text,
            lit(f',"{_JSON_SENTINEL}>":null}}}}'),
        ),
        f"sealed map<string, {schema}>, fault string",
        {
            "columnNameOfCorruptRecord": "fault",
            "allowSingleQuotes": str(single_quotes).lower(),
        },
    )

    def extract_payload(parsed: Column) -> Column:
        keys_match = map_keys(parsed["sealed"]) == lit(
            [f"{_JSON_SENTINEL}<", f"{_JSON_SENTINEL}>"]
        )
        return when(
            keys_match & parsed["fault"].isNull(),
            parsed["sealed"][f"{_JSON_SENTINEL}<"],
        )

    return bind(envelope, extract_payload)


def get_last_json_value(entries: Column, key: Column) -> Column:
    """Look up ``key`` in a parsed JSON object, returning the last value if the key is duplicated."""
    position = array_position(reverse(map_keys(entries)), key)
    return get(reverse(map_values(entries)), (position - 1).cast("int"))


def get_cell_by_name(cells: Column, header: Column, name: str | Column) -> Column:
    """Return the cell at the position of ``name`` in ``header``, or null if it is missing."""
    return get(cells, (array_position(header, name) - 1).cast("int"))


def csv_is_closed(text: Column) -> Column:
    """Check that every quoted field in a CSV string has a closing quote."""
    return ~text.contains('"') | text.rlike(
        rf"\A{_CSV_FIELD}(?:[,\r\n]{_CSV_FIELD})*+\z"
    )


def csv_rows(text: Column) -> Column:
    """Parse a CSV string into an array of rows of fields. Blank lines are skipped and empty fields become null."""
    records = regexp_extract_all(
        text, lit(rf"(?=[^\r\n]){_CSV_FIELD}(?:,{_CSV_FIELD})*+"), 0
    )
    return transform(
        F.filter(records, lambda record: record.rlike(r"[^ \t]")), _split_csv_record
    )


def _split_csv_record(record: Column) -> Column:
    matched_fields = regexp_extract_all(
        concat(lit(","), record), lit(f",({_CSV_FIELD})"), 1
    )
    return transform(
        when(record.contains('"'), matched_fields).otherwise(split(record, ",")),
        _unquote,
    )


def _unquote(field: Column) -> Column:
    unescaped = replace(
        regexp_replace(field, rf'\A"({_QUOTED_BODY})"', "$1"), lit('""'), lit('"')
    )
    return (
        when(field.isin("", '""'), None)
        .when(field.startswith('"'), unescaped)
        .otherwise(field)
    )
