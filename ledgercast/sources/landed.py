"""Parse ledger files from an object store landing area, where each file has its own format and header.

The input has one row per file: ``file_path``, ``series_id``, ``modified_at`` and ``file_text``. Each file is validated
and parsed within its own row, so one scan handles any number of schemas and a malformed file cannot affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    exists,
    flatten,
    forall,
    get,
    inline,
    inline_outer,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    substring_index,
    transform,
    trim,
    unix_micros,
    when,
)

from ledgercast.functions.columns import bind
from ledgercast.functions.parsing import (
    get_cell_by_name,
    csv_is_closed,
    csv_rows,
    file_suffix,
    get_last_json_value,
    normalize_name,
    parse_decimal,
    parse_iso_day,
    parse_json,
)
from ledgercast.sources.tables import AMOUNT_COLUMNS

DATE_HEADER = "date"
TARGET_HEADER = "balance"


def scan_landing_area(
    spark: SparkSession, landing_dir: str, series_pattern: str = r"/raw/([0-9]+)/"
) -> DataFrame:
    """Return one row per file under ``landing_dir``. Group 1 of ``series_pattern`` captures the path's series ID."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(landing_dir)
    )
    return files.select(
        col("path").alias("file_path"),
        regexp_extract("path", series_pattern, 1).try_cast("bigint").alias("series_id"),
        col("modificationTime").alias("modified_at"),
        col("length").alias("size_bytes"),
        col("content").cast("string").alias("file_text"),
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each file into its ``file_format``, ``status``, normalised ``header`` and ``rows`` of string cells.

    The status is the first match among unsupported_format, empty, unreadable, no_rows, duplicate_columns,
    missing_date and ok.
    """
    text = col("file_text")
    suffix = file_suffix(col("file_path"))
    table = when(suffix == "csv", parse_csv_text(text)).when(
        suffix == "json", _parse_json_text(text)
    )
    # A generator is evaluated once per row, which prevents downstream filters from re-parsing the text.
    parsed_df = files.select(
        "file_path",
        "series_id",
        when(suffix.isin("csv", "json"), suffix).alias("file_format"),
        (~text.rlike(r"\S")).alias("blank"),
        inline_outer(array(table)),
    )
    header = transform("header", normalize_name)
    status = (
        when(col("file_format").isNull(), "unsupported_format")
        .when(col("blank"), "empty")
        .when(col("rows").isNull(), "unreadable")
        .when(F.size("rows") == 0, "no_rows")
        .when(F.size(array_distinct(header)) < F.size(header), "duplicate_columns")
        .when(~array_contains(header, DATE_HEADER), "missing_date")
        .otherwise("ok")
    )
    return parsed_df.select(
        "file_path",
        "series_id",
        "file_format",
        status.alias("status"),
        header.alias("header"),
        "rows",
    )


def parse_csv_text(text: Column) -> Column:
    """Parse CSV text into ``header`` and ``rows``; null if a quote is unclosed or a row is longer than the header."""

    def split_header(lines: Column) -> Column:
        header = transform(get(lines, 0), lambda name: coalesce(name, lit("")))
        is_valid = forall(lines, lambda line: F.size(line) <= F.size(get(lines, 0)))
        return when(
            is_valid,
            struct(
                header.alias("header"), F.slice(lines, 2, F.size(lines)).alias("rows")
            ),
        )

    return when(csv_is_closed(text), bind(csv_rows(text), split_header))


def _parse_json_text(text: Column) -> Column:
    def records_to_table(records: Column) -> Column:
        def align_rows(header: Column) -> Column:
            rows = transform(
                records, lambda record: _align_values_to_header(header, record)
            )
            return struct(header.alias("header"), rows.alias("rows"))

        keys = array_distinct(
            flatten(transform(records, lambda record: map_keys(record)))
        )
        return when(
            forall(records, lambda record: record.isNotNull()), bind(keys, align_rows)
        )

    wrapped_object = when(
        text.rlike(r"\A\s*+\{"), array(parse_json(text, "map<string, string>"))
    )
    return bind(
        wrapped_object.otherwise(parse_json(text, "array<map<string, string>>")),
        records_to_table,
    )


def _align_values_to_header(header: Column, record: Column) -> Column:
    aligned_values = transform(header, lambda key: get_last_json_value(record, key))
    return when(map_keys(record) == header, map_values(record)).otherwise(
        aligned_values
    )


def summarise_file_status(parsed_df: DataFrame) -> DataFrame:
    """Return each file's status and, for valid files, the row count, column names and whether it has a target."""
    is_valid = col("status") == "ok"
    return parsed_df.select(
        "file_path",
        "series_id",
        "file_format",
        "status",
        when(is_valid, F.size("rows").cast("bigint")).alias("n_rows"),
        when(is_valid, array_join(sort_array("header"), ",")).alias("column_names"),
        when(is_valid, array_contains("header", TARGET_HEADER)).alias("has_target"),
    )


def extract_file_rows(
    parsed_df: DataFrame, amount_columns: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    """Explode the rows of all valid files into one typed table. Unparseable cells become null and the row is kept.

    ``date_text`` holds the raw date string.
    """
    rows = parsed_df.filter(col("status") == "ok").select(
        "file_path",
        "series_id",
        "header",
        posexplode("rows").alias("position", "cells"),
    )
    cells, header = col("cells"), col("header")
    return rows.select(
        "file_path",
        (col("position") + 1).alias("row_no"),
        "series_id",
        get_cell_by_name(cells, header, DATE_HEADER).alias("date_text"),
        parse_iso_day(trim(get_cell_by_name(cells, header, DATE_HEADER))).alias(
            "value_date"
        ),
        *[
            parse_decimal(get_cell_by_name(cells, header, name)).alias(name)
            for name in amount_columns
        ],
    )


def infer_file_columns(parsed_df: DataFrame) -> DataFrame:
    """Infer the type and role of each column per valid file. A column is numeric only if all non-null values parse."""

    def count_values(name: Column, position: Column) -> Column:
        values = array_compact(transform("rows", lambda cells: get(cells, position)))
        numeric_values = F.filter(
            values, lambda value: parse_decimal(value).isNotNull()
        )
        return struct(
            name.alias("column_name"),
            F.size(values).cast("bigint").alias("n_values"),
            F.size(numeric_values).cast("bigint").alias("n_numeric"),
        )

    stats = parsed_df.filter(col("status") == "ok").select(
        "file_path", inline(transform("header", count_values))
    )
    is_numeric = (col("n_values") > 0) & (col("n_values") == col("n_numeric"))
    role = (
        when(col("column_name") == TARGET_HEADER, "target")
        .when(is_numeric, "covariate")
        .otherwise("category")
    )
    return stats.filter(col("column_name") != DATE_HEADER).withColumns(
        {"is_numeric": is_numeric, "column_role": role}
    )


def get_latest_files(
    files: DataFrame,
    suffixes: Sequence[str] = (".csv", ".json"),
    preferred_name: str = "ledger.csv",
) -> DataFrame:
    """Return the latest non-empty file with a matching suffix for each series, or nulls if there is none.

    If a series has any files named ``preferred_name``, only those are considered, even if they are all empty. On the
    output of :func:`scan_landing_area`, this uses only file metadata and does not read file contents.
    """
    path = col("file_path")
    size = (
        col("size_bytes")
        if "size_bytes" in files.columns
        else octet_length("file_text").cast("bigint")
    )
    is_candidate = exists(lit(list(suffixes)), lambda suffix: path.endswith(suffix))
    sort_key = struct(
        (substring_index(path, "/", -1) != preferred_name).alias("other_name"),
        (size == 0).alias("empty"),
        (-unix_micros("modified_at")).alias("age"),
        struct(path, "modified_at", size.alias("size_bytes")).alias("file"),
    )
    latest_df = files.groupBy("series_id").agg(
        F.min(when(is_candidate, sort_key)).alias("best")
    )
    return latest_df.select(
        "series_id", when(~col("best.empty"), col("best.file")).alias("file")
    ).select("series_id", "file.*")
