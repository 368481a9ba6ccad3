"""Status and reason-code expressions for monitoring reports."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    concat_ws,
    flatten,
    sort_array,
    when,
)


def status_from_conditions(critical: Column, warning: Column) -> Column:
    """Return ``critical``, ``warning`` or ``ok``, in that order of precedence. Null conditions are treated as false."""
    return when(critical, "critical").when(warning, "warning").otherwise("ok")


def worst_status(status: Column) -> Column:
    """Return an aggregate for the most severe status in a group. Null and unknown values are treated as ``ok``."""
    return status_from_conditions(
        bool_or(status == "critical"), bool_or(status == "warning")
    )


def build_reason_codes(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the reason codes whose condition is true."""
    return array_compact(
        array(*[when(condition, code) for code, condition in conditions.items()])
    )


def merge_reasons(*reason_lists: Column) -> Column:
    """Merge nullable arrays of reason codes into one sorted, deduplicated array without empty codes."""
    codes = flatten(array_compact(array(*reason_lists)))
    return sort_array(array_distinct(F.filter(codes, lambda code: code != "")))


def any_reason_contains(reasons: Column, *substrings: str) -> Column:
    """Check whether any reason contains one of the substrings. The result is never null."""
    text = concat_ws("\n", reasons)
    has_match = text.contains(substrings[0])
    for substring in substrings[1:]:
        has_match |= text.contains(substring)
    return has_match


def join_with_commas(name: str) -> Column:
    """Convert an array column to a comma-separated string, preserving its name."""
    return concat_ws(",", name).alias(name)
