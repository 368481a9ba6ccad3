"""Calendar features and UTC conversions that are independent of the session time zone."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    cos,
    date_from_unix_date,
    dayofmonth,
    floor,
    format_string,
    last_day,
    lit,
    make_date,
    month,
    pmod,
    quarter,
    sequence,
    sin,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
)

CALENDAR_FIELDS = (
    "day_of_week",
    "day_of_month",
    "month",
    "quarter",
    "is_month_start",
    "is_month_end",
)


def calendar_fields(day: Column) -> dict[str, Column]:
    """Return weekday (Monday is 0), day of month, month, quarter and 0/1 flags for month start and month end."""
    values = (
        F.weekday(day),
        dayofmonth(day),
        month(day),
        quarter(day),
        (dayofmonth(day) == 1).cast("int"),
        (day.cast("date") == last_day(day)).cast("int"),
    )
    return dict(zip(CALENDAR_FIELDS, values))


def cyclical_fields(day: Column) -> dict[str, Column]:
    """Encode weekday and month as sine and cosine, so that Sunday is adjacent to Monday and December to January."""
    angles = {
        "day_of_week": F.weekday(day) * math.tau / 7,
        "month": month(day) * math.tau / 12,
    }
    return {
        f"{name}_{func.__name__}": func(angle)
        for name, angle in angles.items()
        for func in (sin, cos)
    }


def weekday_flags(day: Column) -> dict[str, Column]:
    """One-hot encode the weekday, always returning all seven columns."""
    weekday = F.weekday(day)
    return {f"dow_{index}": (weekday == index).cast("int") for index in range(7)}


def rule_flags(day: Column, due_days: Sequence[int] = (15, 28)) -> dict[str, Column]:
    """Return 0/1 flags for business days (Monday to Friday) and fixed monthly payment due dates."""
    return {
        "is_business_day": (F.weekday(day) < 5).cast("int"),
        "is_fixed_due_day": dayofmonth(day).isin(*due_days).cast("int"),
    }


def dates_in_year(year: Column) -> Column:
    """Return an array of all 365 or 366 dates in a year."""
    return sequence(make_date(year, lit(1), lit(1)), make_date(year, lit(12), lit(31)))


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def ceil_to_utc_date(timestamp: Column) -> Column:
    """Return the first UTC date that starts at or after a timestamp."""
    return to_utc_date(timestamp_micros(unix_micros(timestamp) - 1)) + 1


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * 86_400)


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as ISO 8601 in UTC, truncated to seconds, e.g. 2021-09-01T00:07:30+00:00."""
    seconds = pmod(unix_seconds(timestamp), lit(86_400))
    time_part = format_string(
        "T%02d:%02d:%02d+00:00",
        floor(seconds / 3600),
        floor(seconds / 60) % 60,
        seconds % 60,
    )
    return concat(to_utc_date(timestamp).cast("string"), time_part)
