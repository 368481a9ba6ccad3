"""Exact-date and as-of joins of covariates and event calendars to a panel."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    last,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from ledgercast.functions.columns import as_double, named, numeric_columns
from ledgercast.operators.cleaning import parse_date_column, deduplicate_latest
from ledgercast.panel import LEDGER, Panel

SHARED_DAY_COL = "shared_day"
TAX_FLAG_COL = "is_tax_day"


@dataclass(frozen=True)
class DailyTable:
    """A lookup table shared by all series, with at most one row per date, keyed by ``shared_day``.

    The factory methods enforce this uniqueness, which keeps the table small enough to broadcast. None of its joins
    shuffles the panel or duplicates its rows.
    """

    rows: DataFrame

    @classmethod
    def latest(
        cls,
        df: DataFrame,
        date_col: str,
        columns: Sequence[str],
        sequence_col: str | None = None,
    ) -> DailyTable:
        """Keep ``columns`` from the row with the highest ``sequence_col`` per date, or the greatest row if it is None."""
        value_cols = [named(name) for name in columns]
        sort_key = struct(*value_cols) if sequence_col is None else named(sequence_col)
        dated_df = df.select(
            parse_date_column(df, date_col).alias(SHARED_DAY_COL),
            *value_cols,
            sort_key.alias("_revision"),
        )
        return cls(
            deduplicate_latest(
                dated_df.filter(col(SHARED_DAY_COL).isNotNull()),
                [SHARED_DAY_COL],
                "_revision",
            ).drop("_revision")
        )

    @classmethod
    def covariates(
        cls,
        df: DataFrame,
        date_col: str = "rate_date",
        sequence_col: str | None = "rate_seq",
    ) -> DailyTable:
        """Build a table from the latest revision per date of all numeric and boolean columns, cast to double."""
        castable_cols = set(numeric_columns(df)) | {
            name for name, dtype in df.dtypes if dtype == "boolean"
        }
        columns = [
            name
            for name in df.columns
            if name in castable_cols and name not in (date_col, sequence_col)
        ]
        return cls.latest(
            df.withColumns({name: as_double(name) for name in columns}),
            date_col,
            columns,
            sequence_col,
        )

    @classmethod
    def events(cls, df: DataFrame, date_col: str = "due_date") -> DailyTable:
        """Build a table of the distinct dates in an event calendar, ignoring null and unparseable dates."""
        return cls(
            df.select(parse_date_column(df, date_col).alias(SHARED_DAY_COL))
            .dropna()
            .distinct()
        )

    @property
    def columns(self) -> list[str]:
        """The value column names, excluding the date key."""
        return [name for name in self.rows.columns if name != SHARED_DAY_COL]

    def join_on_day(
        self, df: DataFrame, how: str = "left", panel: Panel = LEDGER
    ) -> DataFrame:
        """Broadcast-join this table to ``df`` on an exact date match."""
        return df.join(
            broadcast(self.rows),
            parse_date_column(df, panel.time) == col(SHARED_DAY_COL),
            how,
        ).drop(SHARED_DAY_COL)

    def flag(self, df: DataFrame, flag_col: str, panel: Panel = LEDGER) -> DataFrame:
        """Add the indicator column ``flag_col``: 1 if the row's date is in this table, otherwise 0."""
        flagged_df = DailyTable(
            self.rows.select(SHARED_DAY_COL, lit(1).alias(flag_col))
        ).join_on_day(df, panel=panel)
        return flagged_df.withColumn(flag_col, coalesce(named(flag_col), lit(0)))

    def join_as_of(
        self, df: DataFrame, day_as: str | None = None, panel: Panel = LEDGER
    ) -> DataFrame:
        """Join the latest row on or before each date, nulls included. If set, ``day_as`` is the matched date's alias.

        Each lookup row is exploded over the dates until the next one, which turns the as-of join into an equi-join.
        Dates after the last lookup row are clamped to that row's date.
        """
        history_df = self.rows.agg(
            sort_array(collect_list(struct("*"))).alias("history")
        )
        intervals_df = history_df.select(
            "history", posexplode("history").alias("place", "_known")
        )
        valid_from = col("_known")[SHARED_DAY_COL]
        next_date = get("history", col("place") + 1)[SHARED_DAY_COL]
        lookup_df = intervals_df.select(
            "_known",
            explode(sequence(valid_from, coalesce(next_date - 1, valid_from))).alias(
                "_on"
            ),
        )
        row_date = parse_date_column(df, panel.time)
        max_date = self.rows.agg(F.max(SHARED_DAY_COL)).scalar()
        keyed_df = df.withColumn(
            "_on", when(row_date.isNotNull(), least(row_date, max_date))
        )
        lookup_cols = [valid_from.alias(day_as)] if day_as else []
        lookup_cols += [col("_known")[name].alias(name) for name in self.columns]
        return keyed_df.join(broadcast(lookup_df), "_on", "left").select(
            *map(named, df.columns), *lookup_cols
        )


@dataclass(frozen=True)
class SideInputs:
    """Exogenous model inputs: shared covariates and a tax calendar. Both are optional."""

    covariates: DailyTable | None = None
    tax_days: DailyTable | None = None

    @property
    def names(self) -> list[str]:
        """The columns that :meth:`attach` adds."""
        return [TAX_FLAG_COL, *(self.covariates.columns if self.covariates else ())]

    def attach(self, df: DataFrame, panel: Panel = LEDGER) -> DataFrame:
        """Add the tax flag (0 if there is no calendar) and the unscaled covariates as of each row's date."""
        df = df.drop(*self.names)
        df = (
            self.tax_days.flag(df, TAX_FLAG_COL, panel)
            if self.tax_days
            else df.withColumn(TAX_FLAG_COL, lit(0))
        )
        return self.covariates.join_as_of(df, panel=panel) if self.covariates else df


def join_series_as_of(
    df: DataFrame, covariates_df: DataFrame, panel: Panel = LEDGER
) -> DataFrame:
    """Join the latest ``covariates_df`` row of the same series on or before each row's date."""
    columns = [name for name in covariates_df.columns if name not in panel.index]
    lookup_df = covariates_df.select(
        *panel.index,
        struct(*map(named, columns)).alias("_known"),
        lit(0).alias("_turn"),
    )
    union_df = (
        df.drop(*columns)
        .withColumn("_turn", lit(1))
        .unionByName(lookup_df, allowMissingColumns=True)
    )
    window = panel.whole.orderBy(panel.time, "_turn").rowsBetween(
        Window.unboundedPreceding, 0
    )
    filled_df = union_df.withColumn(
        "_known", last("_known", ignorenulls=True).over(window)
    ).filter(col("_turn") == 1)
    return filled_df.withColumns({name: col("_known")[name] for name in columns}).drop(
        "_known", "_turn"
    )
