"""Parse raw payloads from external sources: index quotes, yearly indicators, working days and tax deadlines.

The input has one row per download: ``payload_id`` (higher is newer), ``source_kind``, ``topic`` and ``payload``.
Each parser returns one row per calendar day, so its output stays small regardless of the number of downloads.
Where accepted, ``start_date`` and ``end_date`` default to the date range covered by the payloads.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    get,
    length,
    lit,
    map_keys,
    max_by,
    posexplode,
    sequence,
    size,
    struct,
    substring,
    to_json,
    transform,
    when,
    year,
)

from ledgercast.functions.calendar import dates_in_year
from ledgercast.functions.columns import bind
from ledgercast.functions.parsing import (
    get_cell_by_name,
    file_suffix,
    get_last_json_value,
    parse_decimal,
    parse_iso_day,
    parse_json,
)
from ledgercast.sources.landed import parse_csv_text

# Columns of the daily indicator table. Each matches a payload topic, except trade_balance, which is derived.
INDICATORS = (
    "digitalization_level",
    "age_0_14",
    "age_15_64",
    "age_65_plus",
    "population_density",
    "consumer_confidence_index",
    "gdp_per_capita",
    "unemployment_rate",
    "trade_balance",
    "inflation_rate",
    "migration_balance",
)
# Tax types that get a flag column in the daily calendar.
TAX_TYPES = (
    "vat",
    "income_tax",
    "social_contributions",
    "excise",
    "property_tax",
    "transport_tax",
    "land_tax",
    "profit_tax",
)
# JSON keys that may hold tax deadlines, in order of precedence.
TAX_DATE_KEYS = ("tax_dates", "dates", "date")


def build_date_spine(
    df: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    """Return one row per ``value_date`` in the inclusive range. The bounds default to the min and max in ``df``."""
    start = lit(start_date) if start_date else F.min("value_date")
    end = lit(end_date) if end_date else F.max("value_date")
    date_range = df.agg(when(start <= end, sequence(start, end)).alias("days"))
    return date_range.select(explode("days").alias("value_date"))


def parse_daily_quotes(
    payloads: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Return the daily index ``close``, or 0 if not ``quoted``. Deduplicate by latest payload, then by last row."""
    rows = _decode_payloads(payloads, "quotes").select(
        "payload_id",
        col("content.columns").alias("header"),
        posexplode("content.data").alias("position", "cells"),
    )
    cells, header = col("cells"), col("header")
    quotes = rows.groupBy(
        parse_iso_day(get_cell_by_name(cells, header, "TRADEDATE")).alias("value_date")
    ).agg(
        max_by(
            parse_decimal(get_cell_by_name(cells, header, "CLOSE")),
            struct("payload_id", "position"),
        ).alias("close")
    )
    days = build_date_spine(quotes, start_date, end_date).join(
        quotes, "value_date", "left"
    )
    return days.select(
        "value_date",
        coalesce("close", lit(0.0)).alias("close"),
        col("close").isNotNull().alias("quoted"),
    )


def parse_daily_indicators(
    payloads: DataFrame, start_date: date | None = None, end_date: date | None = None
) -> DataFrame:
    """Expand yearly indicators to daily rows, taking each from the latest payload that has a numeric value."""
    records = _decode_payloads(payloads, "indicator").select(
        "payload_id", "topic", posexplode("content").alias("position", "record")
    )
    records = records.select(
        "topic",
        col("record.date").try_cast("int").alias("year"),
        parse_decimal(to_json("record.value")).alias("value"),
        struct("payload_id", -col("position")).alias("precedence"),
    ).filter(
        col("year").between(date.min.year, date.max.year) & col("value").isNotNull()
    )

    def get_yearly_value(topic: str) -> Column:
        if topic == "trade_balance":
            return get_yearly_value("exports") - get_yearly_value("imports")
        return max_by("value", when(col("topic") == topic, col("precedence")))

    years = records.groupBy("year").agg(
        *[get_yearly_value(name).alias(name) for name in INDICATORS]
    )
    covered_dates = years.select(
        explode(dates_in_year(col("year"))).alias("value_date")
    )
    days = build_date_spine(covered_dates, start_date, end_date).withColumn(
        "year", year("value_date")
    )
    return days.join(years, "year", "left").select("value_date", *INDICATORS)


def parse_daily_calendar(payloads: DataFrame, tax_calendar: DataFrame) -> DataFrame:
    """Build a daily calendar with the day type and a 0/1 due flag per tax type, for years with valid workday codes."""
    years = (
        _decode_payloads(payloads, "workdays").dropna(subset="content").groupBy("topic")
    )
    years = years.agg(max_by("content", "payload_id").alias("codes"))
    days = years.select(
        "codes",
        posexplode(dates_in_year(_parse_topic_year())).alias("position", "value_date"),
    )
    tax_flags = tax_calendar.groupBy(col("due_date").alias("value_date")).agg(
        *[bool_or(array_contains("tax_types", name)).alias(name) for name in TAX_TYPES]
    )
    is_working_day = substring("codes", col("position") + 1, 1) == "0"
    return days.join(tax_flags, "value_date", "left").select(
        "value_date",
        when(is_working_day, "working").otherwise("day_off").alias("day_type"),
        is_working_day.cast("int").alias("is_working_day"),
        *[when(col(name), 1).otherwise(0).alias(name) for name in TAX_TYPES],
    )


def tax_dates(payloads: DataFrame) -> DataFrame:
    """Return each ``due_date`` in the tax calendar files, with the number of files that list it."""
    distinct_dates = array_distinct(array_compact(transform("content", parse_iso_day)))
    due_dates = _decode_payloads(payloads, "tax_dates").select(
        explode(distinct_dates).alias("due_date")
    )
    return due_dates.groupBy("due_date").agg(count("*").alias("n_files"))


def find_unreadable_payloads(payloads: DataFrame, source_kind: str) -> DataFrame:
    """Return the ``source_kind`` payloads that fail to parse: error responses, truncated text and unknown schemas."""
    return (
        _decode_payloads(payloads, source_kind)
        .filter(col("content").isNull())
        .select("payload_id", "source_kind", "topic")
    )


def _decode_payloads(payloads: DataFrame, source_kind: str) -> DataFrame:
    decode = {
        "quotes": _parse_quote_page,
        "indicator": _parse_indicator_records,
        "workdays": _parse_workday_codes,
        "tax_dates": _parse_tax_date_entries,
    }[source_kind]
    return payloads.filter(col("source_kind") == source_kind).withColumn(
        "content", decode(col("payload"))
    )


def _parse_quote_page(text: Column) -> Column:
    return parse_json(
        text,
        "struct<history: struct<columns: array<string>, data: array<array<string>>>>",
    )["history"]


def _parse_indicator_records(text: Column) -> Column:
    return parse_json(
        get(parse_json(text, "array<string>"), 1),
        "array<struct<date: string, value: variant>>",
    )


def _parse_topic_year() -> Column:
    return when(
        col("topic").rlike(r"\A(?!0000)[0-9]{4}\z"), col("topic").try_cast("int")
    )


def _parse_workday_codes(text: Column) -> Column:
    return when(length(text) == array_size(dates_in_year(_parse_topic_year())), text)


def _parse_tax_date_entries(text: Column) -> Column:
    def extract_from_object(entries: Column) -> Column:
        key = get(array_intersect(lit(list(TAX_DATE_KEYS)), map_keys(entries)), 0)
        value = get_last_json_value(entries, key)
        return when(
            key.isNotNull(), coalesce(parse_json(value, "array<string>"), array(value))
        )

    def extract_from_table(table: Column) -> Column:
        header = table["header"]
        date_position = (
            when(size(header) == 1, 1)
            .otherwise(array_position(header, "date"))
            .cast("int")
        )
        return when(
            date_position > 0,
            transform(table["rows"], lambda cells: get(cells, date_position - 1)),
        )

    json_dates = coalesce(
        parse_json(text, "array<string>"),
        bind(parse_json(text, "map<string, string>"), extract_from_object),
    )
    suffix = file_suffix(col("topic"))
    return when(suffix == "json", json_dates).when(
        suffix == "csv", bind(parse_csv_text(text), extract_from_table)
    )
