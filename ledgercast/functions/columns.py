"""Helpers for naming, casting and validating columns."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode_outer, expr, transform, when
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
)


def quote(name: str) -> str:
    """Backtick-quote a column name, which may contain dots, brackets or spaces."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with this exact name, escaping any special characters."""
    return col(quote(name))


def as_double(name: str) -> Column:
    """Cast a column to double, preserving its name."""
    return expr(f"CAST({quote(name)} AS DOUBLE) AS {quote(name)}")


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Convert ``{name: expression}`` into aliased columns for ``select`` or ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to an expensive ``value``, evaluating it once per row however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through a generator, so that predicate pushdown cannot evaluate it again."""
    return df.withColumn(name, explode_outer(array(value)))


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite (Spark orders NaN above infinity)."""
    return when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, the only missing-value marker that operators expect."""
    columns = []
    for field in df.schema:
        name = quote(field.name)
        is_float = isinstance(field.dataType, (DoubleType, FloatType))
        columns.append(
            f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if is_float
            else name
        )
    return df.selectExpr(*columns)


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    return _columns_of_type(df, (NumericType,), exclude)


def categorical_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the string and boolean columns, in schema order."""
    return _columns_of_type(df, (StringType, BooleanType), exclude)


def _columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Iterable[str]
) -> list[str]:
    excluded = set(exclude)
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name not in excluded
    ]


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is missing or the DataFrame has duplicate column names."""
    counts = Counter(df.columns)
    if duplicates := sorted(name for name, count in counts.items() if count > 1):
        raise ValueError(f"Repeated column names: {duplicates}")
    if missing := [name for name in names if name not in counts]:
        raise ValueError(f"Required columns are absent: {missing}")


def align_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select ``names`` in order, adding missing columns as null doubles and dropping extra ones."""
    existing = set(df.columns)
    return df.selectExpr(
        *[
            quote(n) if n in existing else f"CAST(NULL AS DOUBLE) AS {quote(n)}"
            for n in names
        ]
    )
