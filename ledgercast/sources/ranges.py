"""Partition pruning and predicate pushdown for reading only the rows of a large table that a small batch can match."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, unix_micros, unix_seconds

from ledgercast.sources import versioned
from ledgercast.sources.files import infer_format, read_table

# Limits on the ranges or keys in a predicate. Beyond them it becomes less selective, but never drops a matching row.
MAX_RANGES = 32
MAX_KEYS = 1_000
MAX_MINUTES = 10_000

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


class TimeRanges:
    """The time ranges covered by the rows of a DataFrame.

    Collects the min and max timestamp per non-empty minute, or per day above ``MAX_MINUTES`` (e.g. in a backfill).
    """

    def __init__(self, df: DataFrame, time: str):
        def compute_bounds(interval: timedelta) -> DataFrame:
            micros = unix_micros(time)
            grouped = df.filter(micros.isNotNull()).groupBy(
                floor(unix_seconds(time) / interval.total_seconds())
            )
            return grouped.agg(F.min(micros), F.max(micros))

        bounds = compute_bounds(timedelta(minutes=1)).limit(MAX_MINUTES + 1).toArrow()
        if bounds.num_rows > MAX_MINUTES:
            bounds = compute_bounds(timedelta(days=1)).toArrow()
        self._spans = [
            (
                _EPOCH + timedelta(microseconds=start),
                _EPOCH + timedelta(microseconds=end),
            )
            for _, start, end in sorted(zip(*bounds.to_pydict().values()))
        ]

    def days(self) -> set[str]:
        """Return the UTC dates that the ranges overlap, formatted as yyyy-MM-dd."""
        date_ranges = {(start.date(), end.date()) for start, end in self._spans}
        return {
            str(start + timedelta(days=n))
            for start, end in date_ranges
            for n in range((end - start).days + 1)
        }

    def cover(self, time: str) -> Column:
        """Build a predicate for Parquet row group skipping that matches all ranges and excludes the largest gaps."""
        ranges = self._spans
        if not ranges:
            return lit(False)
        largest_gaps = sorted(
            range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
        )[: MAX_RANGES - 1]
        splits = [0, *sorted(largest_gaps), len(ranges)]
        return reduce(
            or_,
            (
                col(time).between(ranges[a][0], ranges[b - 1][1])
                for a, b in zip(splits, splits[1:])
            ),
        )


def read_for_series(
    path: str, batch_df: DataFrame, key: str = "series_id"
) -> DataFrame:
    """Read the rows of a table whose integer ``key`` appears in the batch. The result may include other rows.

    A versioned table partitioned by that key is pruned to the matching partitions. For small batches, the keys are
    also pushed down as a filter, so that a table sorted by key can skip non-matching row groups.
    """
    spark = batch_df.sparkSession
    keys = batch_df.select(key).dropna().distinct()
    if infer_format(path) == versioned.SUFFIX:
        table = versioned.VersionedTable(spark, path)
        df = table.read(table.parts_of(keys))
    else:
        df = read_table(spark, path)
    key_literals = [str(int(value)) for (value,) in keys.head(MAX_KEYS + 1)]
    return (
        df
        if len(key_literals) > MAX_KEYS
        else df.filter(f"{key} IN ({', '.join(key_literals) or 'NULL'})")
    )
