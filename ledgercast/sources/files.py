"""Read and write Parquet, CSV and JSON tables, inferring the format from the path suffix."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgercast.functions.columns import named, nullify_non_finite
from ledgercast.sources import versioned
from ledgercast.sources.storage import (
    new_staging_dir,
    exists,
    contains_non_spark_files,
    is_file,
    list_dir,
    publish_dir,
    write_dir_staged,
)

FORMATS = ("parquet", "csv", "json", versioned.SUFFIX)
# Multiline CSV files are not splittable, so each is read by a single task. Set this to false to split large files.
CSV_LINE_BREAKS_KEY = "spark.ledgercast.csvLineBreaks"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "timestampFormat": _TIMESTAMP_FORMAT, "timeZone": "UTC"},
    "json": {
        "ignoreNullFields": False,
        "timestampFormat": _TIMESTAMP_FORMAT,
        "timeZone": "UTC",
    },
}
_READ_OPTIONS = {
    "parquet": {},
    # An unquoted empty field is always null. A sentinel nullValue that never occurs preserves "" as an empty string.
    "csv": {
        **_CSV_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "nullValue": "\uffff",
        "timeZone": "UTC",
    },
    "json": {"timeZone": "UTC"},
}


def infer_format(path: str, allowed_formats: Sequence[str] = FORMATS) -> str:
    """Infer the format from the path suffix, ignoring case. Raise ``ValueError`` if it is unsupported."""
    suffix = path.rstrip("/").rpartition(".")[2].lower()
    if suffix not in allowed_formats:
        raise ValueError(
            f"Unsupported format of {path}: expected a suffix among {', '.join(allowed_formats)}"
        )
    return suffix


def read_table(
    spark: SparkSession, path: str, schema: str | None = None, infer_types: bool = True
) -> DataFrame:
    """Read a table, replacing NaN and infinite values with null.

    If ``schema`` is given, columns are matched by name: missing columns are null and extra columns are dropped.
    Otherwise, Spark infers CSV column types, or reads them as strings if ``infer_types`` is false.
    JSON input can be JSON Lines, or a single file containing an array of records or one object.
    """
    file_format = infer_format(path)
    if file_format == versioned.SUFFIX:
        snapshot_df = versioned.VersionedTable(spark, path).read()
        return conform_to_schema(snapshot_df, schema) if schema else snapshot_df
    reader = spark.read.format(file_format).options(**_READ_OPTIONS[file_format])
    if file_format == "csv":
        reader = reader.option("multiLine", spark.conf.get(CSV_LINE_BREAKS_KEY, "true"))
        df = reader.option("inferSchema", infer_types and schema is None).load(path)
        _validate_unique_headers(
            reader.options(header=False, inferSchema=False).load(path)
        )
        return nullify_non_finite(conform_to_schema(df, schema) if schema else df)
    if file_format == "json":
        reader = reader.option("multiLine", _is_json_document(spark, path))
    return nullify_non_finite((reader.schema(schema) if schema else reader).load(path))


def _validate_unique_headers(raw_df: DataFrame) -> None:
    """Reject duplicate column names, ignoring case. Spark would silently add numeric suffixes, hiding the collision."""
    header = [name.lower() for name in raw_df.first() or () if name]
    if len(set(header)) < len(header):
        raise ValueError(f"Repeated column names in the header {header}")


def _is_json_document(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file whose first line is not a complete JSON object."""
    is_complete_object = col("value").rlike(r"\A\s*\{.*\}\s*\z")
    return (
        is_file(spark, path)
        and spark.read.text(path).limit(1).where(is_complete_object).isEmpty()
    )


def write_table(
    df: DataFrame, path: str, options: Mapping[str, object] | None = None
) -> DataFrame:
    """Write a table and read it back, so that downstream steps do not recompute it.

    An existing table at ``path`` is archived and replaced. Any other content there raises ``FileExistsError``.
    """
    spark = df.sparkSession
    file_format = infer_format(path, tuple(_WRITE_OPTIONS))
    if contains_non_spark_files(spark, path):
        raise FileExistsError(
            f"{path} holds something other than a table written by Spark."
        )
    if file_format == "csv":
        nested_columns = [
            name
            for name, dtype in df.dtypes
            if dtype.startswith(("array", "map", "struct"))
        ]
        df = df.withColumns({name: to_json(named(name)) for name in nested_columns})
    writer = df.write.format(file_format).options(
        **_WRITE_OPTIONS[file_format], **(options or {})
    )
    write_dir_staged(spark, path, writer.save)
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(df.schema)
        .load(path)
    )


def write_partitioned_by_date(
    reports: DataFrame, path: str, report_date: date | None = None
) -> DataFrame:
    """Write JSON reports partitioned by ``report_date``, overwriting only the partitions present in ``reports``.

    Return the published reports read back from storage, filtered to ``report_date`` if it is given.
    """
    spark = reports.sparkSession
    writer = (
        reports.hint("rebalance", "report_date")
        .write.options(**_WRITE_OPTIONS["json"])
        .partitionBy("report_date")
    )
    if exists(spark, path):
        writer.json(staging_dir := new_staging_dir(path))
        for name in list_dir(spark, staging_dir):
            if name.startswith("report_date="):
                publish_dir(spark, f"{staging_dir}/{name}", f"{path}/{name}")
    else:
        writer.json(path)
    published_df = (
        spark.read.options(**_READ_OPTIONS["json"]).schema(reports.schema).json(path)
    )
    return (
        published_df
        if report_date is None
        else published_df.where(col("report_date") == report_date)
    )


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame with the given schema, as a placeholder for an optional input."""
    return (
        spark.range(1)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def create_small_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as fitted values per feature, using Arrow to avoid Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    ).coalesce(1)


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``. Missing columns and failed casts become null."""
    input_cols = set(df.columns)
    return df.select(
        *[
            (named(field.name) if field.name in input_cols else lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        ]
    )
