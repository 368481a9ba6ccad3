"""Skew-safe joins, group totals and running aggregates.

Plain aggregations tolerate skew because Spark partially aggregates before the shuffle. Windows and joins do not:
they send an entire group to one task. :class:`Grouping` detects hot keys with a single count and distributes their
rows across many tasks. If there are no hot keys, its methods fall back to a plain window or join.
"""

from __future__ import annotations

import inspect
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline_outer,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
)

from ledgercast.functions.columns import alias_columns, named, quote
from ledgercast.operators.series import spread
from ledgercast.session import get_task_count
from ledgercast.sources.storage import materialize

MAX_GROUP_ROWS_KEY = "spark.ledgercast.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000
# Hot keys are tracked by hash slot, which keeps the list bounded however many there are. A small key that
# collides with a hot one is also treated as hot, which does not affect results.
HOT_SLOTS = 1 << 16


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows in a group that a single task should process."""
    return int(spark.conf.get(MAX_GROUP_ROWS_KEY, str(DEFAULT_MAX_GROUP_ROWS)))


@dataclass(frozen=True)
class Running:
    """A running aggregate of ``value`` whose partial results over consecutive row ranges can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    include_own_row: bool = True


def running_sum(value: Column) -> Running:
    """Define a running sum that includes the current row."""
    return Running(
        value,
        F.sum,
        lambda previous, current: coalesce(previous + current, current, previous),
    )


def running_min(value: Column) -> Running:
    """Define a running minimum that includes the current row."""
    return Running(value, F.min, least)


def running_max(value: Column, include_own_row: bool = True) -> Running:
    """Define a running maximum that includes the current row by default."""
    return Running(value, F.max, greatest, include_own_row)


@dataclass(frozen=True, eq=False)
class Grouping:
    """Grouping keys and their skew statistics.

    ``Grouping(keys)`` assumes that every group is small, as a daily series is. Otherwise use :meth:`measure`.
    The statistics remain valid for any DataFrame derived from the measured one by filtering rows.
    """

    keys: tuple[str, ...]
    is_hot: Column | None = None
    ways: int = 1
    max_rows: int = DEFAULT_MAX_GROUP_ROWS
    others_are_small: bool = True

    @classmethod
    def measure(cls, df: DataFrame, keys: Sequence[str] = ("series_id",)) -> Grouping:
        """Detect keys with more rows than ``spark.ledgercast.maxGroupRows``, reading only the key columns."""
        spark = df.sparkSession
        max_rows = get_max_group_rows(spark)
        slot_expr = f"pmod(hash({', '.join(f'string({quote(key)})' for key in keys)}), {HOT_SLOTS})"
        hot_keys_df = (
            df.groupBy(*keys)
            .agg(count("*").alias("size"))
            .filter(col("size") > max_rows)
        )
        hot_slots, largest_group_size = hot_keys_df.agg(
            collect_set(expr(slot_expr)), F.max("size")
        ).first()
        if not hot_slots:
            return cls(tuple(keys), max_rows=max_rows)
        num_salts = min(
            4 * math.ceil(largest_group_size / max_rows), 2 * get_task_count(spark)
        )
        return cls(
            tuple(keys),
            expr(f"{slot_expr} IN ({', '.join(map(str, sorted(hot_slots)))})"),
            num_salts,
            max_rows,
        )

    @property
    def skewed(self) -> bool:
        """Whether any group is too large for one task."""
        return self.is_hot is not None

    def by(self, *extra_keys: str) -> Grouping:
        """Return a copy of this grouping with additional key columns."""
        return replace(self, keys=(*self.keys, *extra_keys))

    def gather(self, df: DataFrame, *related_dfs: DataFrame) -> DataFrame:
        """Repartition by key so that later steps share one shuffle. Returns ``df`` unchanged if skewed.

        Rows with a null key belong to no group and are dropped. Joins add this filter implicitly; applying it up front
        keeps the exchange identical in every branch of the plan, which lets Spark reuse it.
        """
        keys_not_null = " AND ".join(f"{quote(key)} IS NOT NULL" for key in self.keys)
        return (
            df
            if self.skewed
            else spread(df.filter(keys_not_null), self.keys, *related_dfs)
        )

    def share(self, df: DataFrame, *related_dfs: DataFrame) -> DataFrame:
        """Apply :meth:`gather` to a DataFrame used by several plan branches, so it is scanned and shuffled only once.

        Non-key columns are packed for the shuffle; otherwise each branch would push its own projections and filters
        below it. DataFrames that list each other in ``related_dfs`` are co-partitioned and join without another shuffle.
        """
        if self.skewed:
            return df
        packed_row = array(
            struct(*[named(name) for name in df.columns if name not in self.keys])
        ).alias("_row")
        return self.gather(df.select(*self.keys, packed_row), *related_dfs).select(
            *self.keys, inline_outer("_row")
        )

    def attach(
        self, df: DataFrame, table: DataFrame, spread_by: str, how: str = "left"
    ) -> DataFrame:
        """Left- or inner-join ``df`` to ``table``, which must have at most one row per key.

        Rows with a hot key are salted on the ``spread_by`` column, and only hot keys are replicated in ``table``.
        """
        if not self.skewed:
            return df.join(table, list(self.keys), how)
        num_salts = when(self.is_hot, self.ways).otherwise(1)
        salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
        replicated_df = table.withColumn(
            "_salt", explode(sequence(lit(0), num_salts - 1))
        )
        return salted_df.join(replicated_df, [*self.keys, "_salt"], how).drop("_salt")

    def with_totals(
        self, df: DataFrame, spread_by: str, **aggregates: Column
    ) -> DataFrame:
        """Add group-level aggregates to every row."""
        if not self.skewed:
            return df.withColumns(
                {
                    name: agg.over(Window.partitionBy(*self.keys))
                    for name, agg in aggregates.items()
                }
            )
        return self.attach(
            df, df.groupBy(*self.keys).agg(*alias_columns(aggregates)), spread_by
        )

    def with_running(
        self, df: DataFrame, order: Sequence[str], **aggregates: Running
    ) -> DataFrame:
        """Add running aggregates within each group, ordered by ``order``.

        Under skew the rows are range-partitioned, each partition is aggregated independently, and the totals of
        preceding partitions are then merged in. The partitions are checkpointed because their bounds come from
        a sample and must not change when a task is retried.
        """
        if not self.skewed:
            return _add_running_aggregates(df, self.keys, order, aggregates)
        partitioned_df = df.repartitionByRange(
            2 * get_task_count(df.sparkSession), *self.keys, *order
        )
        checkpointed_df = materialize(
            partitioned_df.withColumn("_piece", spark_partition_id())
        )
        partition_keys = [*self.keys, "_piece"]

        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy("_piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        totals_df = checkpointed_df.groupBy(*partition_keys).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
        )
        preceding_totals = struct(
            *[
                agg.aggregate(col(name)).over(preceding_window).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        carry_df = totals_df.select(
            *partition_keys,
            when(count("*").over(preceding_window) > 0, preceding_totals).alias(
                "_carried"
            ),
        )
        # Safe to broadcast: only a group continuing from the previous partition has a carry, so at most one row each.
        carry_df = broadcast(carry_df.filter(col("_carried").isNotNull()))

        joined_df = _add_running_aggregates(
            checkpointed_df, partition_keys, order, aggregates
        ).join(carry_df, partition_keys, "left")
        combined_cols = {
            name: agg.combine(col("_carried")[name], col(name))
            for name, agg in aggregates.items()
        }
        return joined_df.withColumns(combined_cols).drop("_piece", "_carried")


def hot_keys_apart(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a per-group operator to process hot keys separately, so all other keys use the cheaper plain plan.

    The operator must have a ``grouping`` parameter, and every DataFrame argument must contain the key columns.
    """

    @wraps(operator)
    def wrapper(*args, **kwargs) -> DataFrame:
        bound_args = inspect.signature(operator).bind(*args, **kwargs).arguments
        grouping = bound_args["grouping"]
        if not (grouping.skewed and grouping.others_are_small):
            return operator(**bound_args)

        def run_on_subset(condition: Column, subset_grouping: Grouping) -> DataFrame:
            filtered_dfs = {
                name: arg.filter(condition)
                for name, arg in bound_args.items()
                if isinstance(arg, DataFrame)
            }
            return operator(
                **{**bound_args, **filtered_dfs, "grouping": subset_grouping}
            )

        hot_df = run_on_subset(
            grouping.is_hot, replace(grouping, others_are_small=False)
        )
        return run_on_subset(
            ~grouping.is_hot, replace(grouping, is_hot=None)
        ).unionByName(hot_df)

    return wrapper


def _add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, Running],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    frames = {
        inclusive: window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
        for inclusive in (True, False)
    }
    return df.withColumns(
        {
            name: agg.aggregate(agg.value).over(frames[agg.include_own_row])
            for name, agg in aggregates.items()
        }
    )
