"""Column roles for panel data: the series keys, the date column and the forecast target."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Window, WindowSpec


@dataclass(frozen=True)
class Panel:
    """Column roles of a table with at most one row per series and day.

    Dates are unique within a series, so its length is bounded by the date range. A panel grows by adding series,
    and a per-series window or array stays small regardless of table size. For tables without this bound, such
    as raw feeds and logs, use :mod:`ledgercast.operators.skew` instead.
    """

    keys: tuple[str, ...] = ("series_id",)
    time: str = "value_date"
    target: str = "balance"

    def __post_init__(self) -> None:
        if not self.keys:
            raise ValueError(
                "A panel needs a key column; give a single series a constant one."
            )

    @property
    def index(self) -> list[str]:
        """The columns that uniquely identify a row."""
        return [*self.keys, self.time]

    @property
    def whole(self) -> WindowSpec:
        """A window over all rows of a series."""
        return Window.partitionBy(*self.keys)

    @property
    def ordered(self) -> WindowSpec:
        """A window over a series in date order."""
        return self.whole.orderBy(self.time)


LEDGER = Panel()
