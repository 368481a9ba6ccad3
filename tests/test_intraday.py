"""Tests for intraday series: timestamp parsing, deduplication and windows over overlapping partitions."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    spark_partition_id,
    timestamp_micros,
    when,
)

from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import (
    OVERLAP,
    TimelineColumns,
    clean_intraday_records,
    add_intraday_features,
    partition_with_overlap,
)
from ledgercast.plans.features.jobs import build_intraday_table
from tests.samples import at, rows

TICK_SCHEMA = "account string, ts timestamp, seq bigint, value double"
TIMELINE = TimelineColumns("ts", "value", "seq")


@pytest.fixture
def distant_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.fixture
def many_tasks(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    yield 23
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def test_parses_strings_as_utc_and_keeps_latest_record_per_microsecond(
    spark, table, out, distant_zone
):
    raw = table(
        "ts string, seq int, value string",
        ("2021-01-31 23:30", 1, "1"),
        ("2021-02-01T02:30:00+03:00", 2, "NaN"),
        (" 2021-01-31T23:30:00Z ", 2, "-2"),
        ("2021-01-31 23:30:00.000001", 0, "3"),
        ("2021/02/01", 4, "n/a"),
        ("2021-02-30 10:00", 5, "5"),
        ("2021", 6, "6"),
        (None, 7, "7"),
    )
    features = build_intraday_table(
        raw, out, "ts", "value", "seq", lookback=Lookback((1,), ())
    )
    columns = (
        "unix_micros(ts) - 1612135800000000",
        "value",
        "deliveries",
        "target_lag_1",
        "is_month_end",
    )
    assert rows(features, *columns) == [
        (0, -2.0, 3, None, 1),
        (1, 3.0, 1, -2.0, 1),
        (1_800_000_000, None, 1, 3.0, 0),
    ]
    quarantine = spark.read.parquet(f"{out}/quarantine.parquet")
    assert rows(quarantine, "seq", "reject_reason") == [
        (5, "invalid_time"),
        (6, "invalid_time"),
        (7, "missing_time"),
    ]
    assert build_intraday_table(raw.limit(0), out, "ts", "value", "seq").isEmpty()


def test_timestamp_ntz_is_interpreted_as_utc(table, distant_zone):
    raw = table(
        "ts timestamp_ntz, seq int, value int", (datetime(2021, 1, 1, 1, 0, 0, 7), 1, 1)
    )
    assert rows(clean_intraday_records(raw, TIMELINE), "unix_micros(ts)") == [
        (int(at(1).timestamp()) * 10**6 + 7,)
    ]


@pytest.mark.parametrize("keys", [(), ("account",)])
def test_overlapping_partitions_match_single_window(
    table, stored, spark, many_tasks, keys
):
    rng = np.random.default_rng(5)
    # Rows are mostly microseconds apart with day-long gaps, so fixed time intervals would give skewed partitions.
    micros = np.cumsum(rng.choice([1, 3, 10**11], 3000, p=[0.6, 0.39, 0.01])).tolist()
    accounts = rng.choice(
        np.array(["busy", "quiet", "rare", None]), 3000, p=[0.8, 0.15, 0.002, 0.048]
    )
    values = [None if rng.random() < 0.002 else rng.normal() for _ in micros]
    ticks = [
        (accounts[n], at(0) + timedelta(microseconds=micros[n]), n, values[n])
        for n in range(3000)
    ]
    cleaned = spark.read.parquet(stored(table(TICK_SCHEMA, *ticks), "ticks"))
    actual = add_intraday_features(
        cleaned, TimelineColumns("ts", "value", "seq", keys), Lookback((1, 200), (5,))
    )
    actual = actual.toPandas().sort_values("seq", ignore_index=True)

    by_series = pd.Series(values, dtype=float).groupby(
        [str(name) if keys else "" for name in accounts]
    )
    expected = {
        "target_lag_1": by_series.shift(1),
        "target_lag_200": by_series.shift(200),
        "target_rolling_std_5": by_series.transform(
            lambda group: group.shift(1).rolling(5).std()
        ),
    }
    pd.testing.assert_frame_equal(
        actual[list(expected)], pd.DataFrame(expected), rtol=0, atol=1e-9
    )


def test_large_single_series_is_partitioned_evenly(spark, many_tasks):
    n = 2_000_000
    # The first third of the rows falls within one second.
    micros = when(col("id") < n // 3, col("id")).otherwise(col("id") * 10**6)
    ticks = spark.range(n).select(
        timestamp_micros(micros).alias("ts"), col("id").cast("double").alias("value")
    )
    partition_stats = (
        partition_with_overlap(ticks, ["ts"], 30)
        .groupBy(spark_partition_id())
        .agg(count("*"), count_if(OVERLAP))
    )
    _, sizes, overlap_counts = zip(*partition_stats.collect())
    assert (
        len(sizes) >= many_tasks - 2
        and max(sizes) < 1.6 * n / many_tasks
        and max(overlap_counts) == 30
    )

    features = add_intraday_features(ticks, TIMELINE, Lookback((7,), (3,)))
    n_correct = count_if(
        (col("target_lag_7") == col("value") - 7) & (col("target_rolling_std_3") == 1)
    )
    assert rows(features.agg(count("*"), n_correct)) == [(n, n - 7)]
