"""Cleaning and features for intraday series. Their size is unbounded, so no step needs a whole series in one task."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    greatest,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    timestamp_diff,
    timestamp_micros,
    when,
    xxhash64,
)

from ledgercast.functions.calendar import calendar_fields, to_utc_date, utc_midnight
from ledgercast.functions.columns import finite_or_null, named, require_columns
from ledgercast.functions.parsing import parse_day, parse_decimal, parse_timestamp
from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.operators.features.history import Lookback
from ledgercast.panel import Panel
from ledgercast.session import get_task_count

PIECE, OVERLAP = "_piece", "_overlap"
# A range boundary is placed at every Nth sampled row, which keeps partition sizes within about 25% of each other.
SAMPLES_PER_PARTITION = 64


@dataclass(frozen=True)
class TimelineColumns:
    """Column roles for a table of timestamped records. Without ``keys``, the whole table is a single series."""

    time: str
    target: str
    sequence: str
    keys: tuple[str, ...] = ()

    @property
    def index(self) -> list[str]:
        """The columns that uniquely identify a cleaned row."""
        return [*self.keys, self.time]


def parse_timestamp_column(df: DataFrame, column: str) -> Column:
    """Convert a timestamp, date or string column to a timestamp, or null if invalid. The default time zone is UTC."""
    dtype = dict(df.dtypes)[column]
    value = named(column)
    if dtype == "timestamp":
        return value
    if dtype == "timestamp_ntz":
        return timestamp_micros(
            timestamp_diff("MICROSECOND", expr("TIMESTAMP_NTZ '1970-01-01'"), value)
        )
    text = value.cast("string")
    return coalesce(parse_timestamp(text), utc_midnight(parse_day(text)))


def get_rejected_intraday_records(
    raw_df: DataFrame, timeline: TimelineColumns
) -> DataFrame:
    """Return the raw rows with a missing or invalid timestamp, unchanged except for an added ``reject_reason``."""
    reason = when(named(timeline.time).isNull(), "missing_time").otherwise(
        "invalid_time"
    )
    return raw_df.filter(
        parse_timestamp_column(raw_df, timeline.time).isNull()
    ).withColumn("reject_reason", reason)


def clean_intraday_records(raw_df: DataFrame, timeline: TimelineColumns) -> DataFrame:
    """Deduplicate to one row per series and microsecond, with its sequence number, target and ``deliveries`` count.

    Keeps the highest sequence number, breaking ties by the greatest target. Invalid or non-finite targets become null.
    """
    require_columns(raw_df, [*timeline.index, timeline.sequence, timeline.target])
    value = named(timeline.target)
    target = (
        parse_decimal(value)
        if dict(raw_df.dtypes)[timeline.target] == "string"
        else finite_or_null(value.cast("double"))
    )
    parsed_df = raw_df.select(
        *timeline.keys,
        parse_timestamp_column(raw_df, timeline.time).alias(timeline.time),
        timeline.sequence,
        target.alias(timeline.target),
    )
    sort_key = struct(timeline.sequence, timeline.target)
    return deduplicate_latest(
        parsed_df.dropna(subset=timeline.time),
        timeline.index,
        sort_key,
        deliveries=count("*"),
    )


def add_intraday_features(
    cleaned_df: DataFrame, timeline: TimelineColumns, lookback: Lookback = Lookback()
) -> DataFrame:
    """Add row-based lags and rolling statistics that span days and gaps, plus calendar fields for each row's UTC date.

    Equivalent to one window over each whole series, but rows are shuffled once into overlapping range partitions.
    ``cleaned_df`` is scanned several times, so it should be materialised.
    """
    partitioned_df = partition_with_overlap(cleaned_df, timeline.index, lookback.depth)
    features_df = lookback.over_rows(
        partitioned_df, Panel((PIECE, *timeline.keys), timeline.time, timeline.target)
    )
    non_overlap_df = features_df.filter(~col(OVERLAP)).drop(PIECE, OVERLAP)
    return non_overlap_df.withColumns(
        calendar_fields(to_utc_date(named(timeline.time)))
    )


def partition_with_overlap(
    df: DataFrame, order_cols: Sequence[str], overlap: int
) -> DataFrame:
    """Range-partition on the unique key ``order_cols`` into one ``_piece`` per task, with ``overlap`` preceding rows.

    The preceding rows are copies, flagged ``_overlap``. Boundaries are based on row counts rather than time intervals,
    so bursts do not cause skew. They come from a hash-based sample, whose size depends only on the number of tasks and
    which is deterministic across task retries. Every partition but the last holds at least ``overlap`` sampled rows,
    so a partition only ever needs rows from its immediate predecessor.
    """
    num_tasks = get_task_count(df.sparkSession)
    samples_per_partition = max(SAMPLES_PER_PARTITION, overlap)
    stride = max(1, df.count() // (num_tasks * samples_per_partition))
    sort_key = struct(*map(named, order_cols))
    sampled_df = df.filter(pmod(xxhash64(sort_key), lit(stride)) == 0)
    sorted_keys_df = sampled_df.agg(sort_array(collect_list(sort_key)).alias("all"))
    boundary_step = greatest(ceil(size("all") / num_tasks), lit(samples_per_partition))
    boundaries = sorted_keys_df.select(
        F.filter("all", lambda _, i: (i > 0) & (i % boundary_step == 0))
    ).scalar()

    # Binary search for the number of boundaries at or before each row, using one projection per step.
    assigned_df = df.withColumn(PIECE, lit(0))
    for bit in reversed(range((num_tasks - 1).bit_length())):
        candidate_id = col(PIECE) + (1 << bit)
        reaches_boundary = get(boundaries, candidate_id - 1) <= sort_key
        assigned_df = assigned_df.withColumn(
            PIECE, when(reaches_boundary, candidate_id).otherwise(col(PIECE))
        )

    row_number_desc = row_number().over(
        Window.partitionBy(PIECE).orderBy(*[named(name).desc() for name in order_cols])
    )
    tail_df = assigned_df.withColumn(OVERLAP, row_number_desc).filter(
        col(OVERLAP) <= overlap
    )
    overlap_df = tail_df.withColumns({PIECE: col(PIECE) + 1, OVERLAP: lit(True)})
    return (
        assigned_df.withColumn(OVERLAP, lit(False))
        .unionByName(overlap_df)
        .repartitionById(num_tasks, PIECE)
    )
