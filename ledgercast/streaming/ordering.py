"""Sort and deduplicate one series' micro-batch by date, for use in stateful functions."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

MIN_DAY_SENTINEL = np.iinfo(np.int32).min


class DailyValues(NamedTuple):
    """Parallel arrays of epoch days and their values."""

    days: np.ndarray
    values: np.ndarray


class NewDayBuffer:
    """Buffers a series' new rows in ``fresh`` chunk by chunk, deduplicated to one row per day.

    A row is late if its day is on or before the last processed day. Among duplicates of a new day, the row with the
    lowest ``value`` is kept regardless of arrival order, and the rest are treated as late.
    """

    def __init__(self, processed_until: int):
        self.processed_until = processed_until
        self.fresh = DailyValues(np.zeros(0, np.int32), np.zeros(0))

    @property
    def last_day(self) -> int:
        """The latest buffered day, or ``processed_until`` if the buffer is empty."""
        return int(self.fresh.days.max(initial=self.processed_until))

    def take(self, chunk: pd.DataFrame) -> DailyValues:
        """Buffer a chunk with ``day`` and ``value`` columns, and return the rows rejected as late or duplicate."""
        days, values = (
            np.concatenate((buffered, chunk[name]))
            for buffered, name in zip(self.fresh, ("day", "value"))
        )
        order = np.lexsort((values, days))
        days, values = days[order], values[order]
        is_new = (
            np.diff(
                np.maximum(days, self.processed_until).astype(np.int64),
                prepend=self.processed_until,
            )
            > 0
        )
        self.fresh = DailyValues(days[is_new], values[is_new])
        return DailyValues(days[~is_new], values[~is_new])
