"""Incrementally maintain intraday features as new rows and corrections arrive, without a full recompute.

A row affects its own features and those of the next few rows in its series, regardless of the time gap between them.
Features are therefore partitioned by UTC day, alongside a small table of row counts per series and day. The counts
identify the partitions a batch can change and those needed as lookback context, so only those partitions are read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    collect_set,
    count,
    desc,
    lit,
    struct,
    when,
)

from ledgercast.functions.calendar import calendar_fields, to_utc_date
from ledgercast.functions.columns import named
from ledgercast.operators.cleaning import deduplicate_latest
from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import (
    OVERLAP,
    PIECE,
    TimelineColumns,
    clean_intraday_records,
    partition_with_overlap,
)
from ledgercast.panel import Panel
from ledgercast.sources.storage import materialize
from ledgercast.sources.versioned import VersionedTable, month_partition_expr

_DAY = "_day"
_ROWS = "_rows"
_DELIVERY = "_delivery"
_ARRIVED = "_arrived"
_STORED = "_stored"


@dataclass(frozen=True)
class AffectedDays:
    """The UTC day partitions (yyyy-MM-dd) that a batch overwrote (``rewritten``) and read (``opened``)."""

    rewritten: frozenset[str]
    opened: frozenset[str]


@dataclass(frozen=True)
class IntradayStore:
    """Store of cleaned intraday rows and their features under ``path``. Supports one writer at a time."""

    spark: SparkSession
    path: str
    timeline: TimelineColumns
    lookback: Lookback = Lookback()

    def read(self) -> DataFrame:
        """Return the cleaned rows and features, equivalent to a full recompute over all batches so far."""
        return (
            self._features.read()
            .withColumns(calendar_fields(col(_DAY)))
            .drop(_DAY, _DELIVERY)
        )

    def upsert(self, raw_df: DataFrame, batch_id: int) -> AffectedDays:
        """Upsert raw rows, however late they arrive. Rows without a valid timestamp are skipped.

        ``batch_id`` must increase with each batch. An interrupted batch must be retried before the next one, and the
        retry does not double-count rows. If the stored features use a different lookback, all days are rebuilt.
        """
        incoming_df = clean_intraday_records(raw_df, self.timeline).withColumns(
            {
                _DAY: to_utc_date(named(self.timeline.time)),
                _DELIVERY: lit(batch_id).cast("long"),
            }
        )
        incoming_df = materialize(incoming_df)
        feature_table = self._features
        schema_matches = feature_table.exists() and set(
            feature_table.read(()).columns
        ) == {*incoming_df.columns, *self.lookback.names}
        affected_days = self._reach(incoming_df, everything=not schema_matches)
        if schema_matches and not affected_days.rewritten:
            return affected_days

        existing_df = (
            feature_table.read(affected_days.opened)
            if feature_table.exists()
            else incoming_df.limit(0)
        )
        if not schema_matches:
            existing_df = existing_df.select(*map(named, incoming_df.columns))
            existing_df = existing_df.withColumns(
                {name: lit(None).cast("double") for name in self.lookback.names}
            )
        merged_df = self._merged(existing_df, incoming_df, batch_id)
        merged_df = materialize(
            merged_df if schema_matches else merged_df.withColumn(_ARRIVED, lit(True))
        )
        is_rewritten = col(_DAY).cast("string").isin(*affected_days.rewritten)
        feature_table.commit(self._refreshed(merged_df).filter(is_rewritten))
        self._counts.upsert(
            self._rows_per_day(merged_df.filter(is_rewritten)), self._greater_counts
        )
        return affected_days

    @property
    def _features(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/features.versioned", _DAY)

    @property
    def _counts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.path}/day_counts.versioned", month_partition_expr(_DAY)
        )

    def _rows_per_day(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.timeline.keys, _DAY).agg(count("*").alias(_ROWS))

    def _greater_counts(
        self, existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return deduplicate_latest(
            existing_df.unionByName(updates_df), [*self.timeline.keys, _DAY], _ROWS
        )

    def _reach(self, incoming_df: DataFrame, everything: bool) -> AffectedDays:
        """Find the days separated from an updated day of the same series by fewer rows than the lookback depth.

        Rows are never deleted, so an undercount only causes extra days to be read. The window sizes and both
        collected sets are bounded by the number of calendar days.
        """
        keys = self.timeline.keys
        counts_df = self._rows_per_day(incoming_df).withColumn(_ARRIVED, lit(True))
        if self._counts.exists():
            counts_df = counts_df.unionByName(
                self._counts.read().withColumn(_ARRIVED, lit(everything))
            )
        days_df = counts_df.groupBy(*keys, _DAY).agg(
            F.max(_ROWS).alias(_ROWS), F.max(_ARRIVED).alias(_ARRIVED)
        )

        is_updated = col(_ARRIVED)
        affected_day_cols = {}
        for direction, order in {"follows": asc(_DAY), "precedes": desc(_DAY)}.items():
            running_window = (
                Window.partitionBy(*keys)
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, 0)
            )
            cumulative_rows = F.sum(_ROWS).over(running_window)
            rows_between = (
                cumulative_rows
                - col(_ROWS)
                - F.max(when(is_updated, cumulative_rows)).over(running_window)
            )
            affected_day_cols[direction] = when(
                is_updated | (rows_between < self.lookback.depth),
                col(_DAY).cast("string"),
            ).alias(direction)
        following_days, preceding_days = (
            days_df.select(*affected_day_cols.values())
            .agg(*map(collect_set, affected_day_cols))
            .first()
        )
        return AffectedDays(
            frozenset(following_days), frozenset(following_days + preceding_days)
        )

    def _merged(
        self, existing_df: DataFrame, incoming_df: DataFrame, batch_id: int
    ) -> DataFrame:
        """Merge and deduplicate to one row per series and timestamp, flagging the keys present in this batch."""
        is_new = col(_ARRIVED)
        combined_df = existing_df.withColumn(_ARRIVED, lit(False)).unionByName(
            incoming_df.withColumn(_ARRIVED, lit(True)), allowMissingColumns=True
        )
        already_counted = F.max(when(~is_new, col(_DELIVERY))) >= batch_id
        delivery_count = when(
            already_counted, F.sum(when(~is_new, col("deliveries")))
        ).otherwise(F.sum("deliveries"))
        aggregations = {
            "deliveries": delivery_count,
            _DELIVERY: F.max(_DELIVERY),
            _ARRIVED: F.max(is_new),
        }
        return deduplicate_latest(
            combined_df,
            self.timeline.index,
            struct(self.timeline.sequence, self.timeline.target),
            **aggregations,
        )

    def _refreshed(self, merged_df: DataFrame) -> DataFrame:
        """Recompute features for rows that are flagged or have a flagged row in their lookback window.

        Other rows keep their stored features. The days read may have gaps between them, but never within the
        lookback on either side of a flagged row.
        """
        timeline = self.timeline
        feature_names = self.lookback.names
        depth = self.lookback.depth
        panel = Panel((PIECE, *timeline.keys), timeline.time, timeline.target)
        partitioned_df = partition_with_overlap(merged_df, timeline.index, depth)
        is_stale = F.max(_ARRIVED).over(panel.ordered.rowsBetween(-depth, 0))
        recomputed_df = self.lookback.over_rows(
            partitioned_df.withColumn(_STORED, when(~is_stale, array(*feature_names))),
            panel,
        )
        stored_features = col(_STORED)
        feature_exprs = {
            name: when(stored_features.isNull(), col(name)).otherwise(
                stored_features[i]
            )
            for i, name in enumerate(feature_names)
        }
        return (
            recomputed_df.filter(~col(OVERLAP))
            .withColumns(feature_exprs)
            .drop(PIECE, OVERLAP, _ARRIVED, _STORED)
        )
