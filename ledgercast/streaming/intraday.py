"""Incrementally update the features of intraday series as rows arrive."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import TimelineColumns
from ledgercast.plans.features.jobs import update_intraday_table
from ledgercast.streaming.runtime import start


def start_intraday_features(
    ticks: DataFrame,
    output: str,
    timeline: TimelineColumns,
    lookback: Lookback = Lookback(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts each micro-batch into the ``IntradayStore`` at ``output``.

    Rows may arrive out of order or arbitrarily late; the features of subsequent rows are recomputed. After a restart
    with a different ``lookback``, the first batch rebuilds the stored features.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        update_intraday_table(
            batch_df, output, batch_id, **asdict(timeline), lookback=lookback
        )

    return start(
        ticks.sparkSession, ticks.writeStream.foreachBatch(upsert_batch), output, every
    )
