"""Incrementally maintain a cleaned ledger from the raw feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from ledgercast.operators import cleaning
from ledgercast.panel import LEDGER
from ledgercast.session import run_concurrently
from ledgercast.sources.change_log import ChangeLog
from ledgercast.sources.storage import write_dir_staged
from ledgercast.sources.tables import AMOUNT_COLUMNS, CATEGORICAL_COLUMNS
from ledgercast.streaming.runtime import start

LEDGER_ROW_SCHEMA = """
    series_id bigint, value_date date, income double, outcome double, balance double, channel string, desk string,
    feed_seq bigint, deliveries bigint"""


def get_ledger_table(spark: SparkSession, output: str) -> ChangeLog:
    """Return the ledger table maintained by the stream."""

    def merge(df: DataFrame) -> DataFrame:
        return cleaning.deduplicate_latest(
            df, LEDGER.index, "feed_seq", deliveries=F.sum("deliveries")
        )

    return ChangeLog(spark, f"{output}/ledger", LEDGER_ROW_SCHEMA, merge)


def start_ledger_upsert(
    feed: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts the feed, keeping each day's highest ``feed_seq`` and counting its ``deliveries``.

    The stored table is the only state, so corrections can arrive arbitrarily late, and each batch writes only the
    days it contains. Rows without a valid date are written to ``<output>/quarantine``.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = cleaning.parse_raw_records(batch_df, "date_text", AMOUNT_COLUMNS)
        parsed_df = parsed_df.select(
            *LEDGER.index, *AMOUNT_COLUMNS, *CATEGORICAL_COLUMNS, "feed_seq"
        )
        rejected_df = cleaning.get_rejected_records(batch_df, "date_text")
        cleaned_df = cleaning.clean_ledger(parsed_df, "feed_seq", deliveries=count("*"))
        run_concurrently(
            batch_df.sparkSession,
            lambda: get_ledger_table(batch_df.sparkSession, output).append(
                cleaned_df, batch_id
            ),
            lambda: write_dir_staged(
                batch_df.sparkSession,
                f"{output}/quarantine/batch={batch_id}",
                rejected_df.write.parquet,
            ),
        )

    return start(
        feed.sparkSession, feed.writeStream.foreachBatch(upsert_batch), output, every
    )
