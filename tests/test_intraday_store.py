"""Tests for incrementally updated intraday features against a full recomputation in pandas."""

from datetime import timedelta
from functools import partial

import numpy as np
import pandas as pd
import pytest

from ledgercast.operators.features.history import Lookback
from ledgercast.operators.features.intraday import TimelineColumns
from ledgercast.operators.features.intraday_store import IntradayStore
from ledgercast.sources.versioned import VersionedTable
from ledgercast.streaming.intraday import start_intraday_features
from ledgercast.streaming.runtime import replay
from tests.restarts import simulate_crash_before_commit
from tests.samples import at, day, rows

TICK_SCHEMA = "account string, ts timestamp, seq bigint, value double"
ONE_SERIES = TimelineColumns("ts", "value", "seq")
BY_ACCOUNT = TimelineColumns("ts", "value", "seq", ("account",))


def assert_matches_single_window(store, ticks):
    (lag,), (window,) = store.lookback.lags, store.lookback.windows
    all_rows = (
        pd.DataFrame(ticks, columns=["account", "ts", "seq", "value"])
        .fillna({"account": ""})
        .sort_values("seq")
    )
    all_rows["deliveries"] = all_rows.groupby(["account", "ts"]).seq.transform("size")
    deduplicated = all_rows.drop_duplicates(["account", "ts"], keep="last").sort_values(
        "ts"
    )
    values = deduplicated.groupby("account").value
    deduplicated[f"target_lag_{lag}"] = values.shift(lag)
    deduplicated[f"target_rolling_mean_{window}"] = values.transform(
        lambda group: group.shift(1).rolling(window).mean()
    )
    expected = deduplicated.drop(columns=["account", "ts"]).sort_values(
        "seq", ignore_index=True
    )
    actual = store.read().toPandas().sort_values("seq", ignore_index=True)
    pd.testing.assert_frame_equal(actual[expected.columns], expected, rtol=0, atol=1e-9)


def test_upserts_late_rows_and_corrections_for_dense_and_sparse_series(
    spark, table, out
):
    rng = np.random.default_rng(3)
    accounts = rng.choice(np.array(["busy", "rare", None]), 600, p=[0.85, 0.03, 0.12])
    first_batch = [
        (name, at(int(rng.integers(20 * 24))), n, rng.normal())
        for n, name in enumerate(accounts)
    ]
    second_batch = [
        ("busy", at(47.9), 600, 9.0),
        ("busy", at(400.5), 601, None),
        (*first_batch[0][:2], -1, 5.0),
    ]
    third_batch = [
        ("rare", at(200.5), 602, 7.0),
        (None, at(-30), 603, 1.0),
        (*first_batch[1][:2], 604, 3.0),
    ]
    store = IntradayStore(spark, out, BY_ACCOUNT, Lookback((4,), (3,)))
    all_ticks = []
    for batch_id, ticks in enumerate((first_batch, second_batch, third_batch)):
        store.upsert(table(TICK_SCHEMA, *ticks), batch_id)
        all_ticks += ticks
        assert_matches_single_window(store, all_ticks)

    long_lookback_store = IntradayStore(spark, out, BY_ACCOUNT, Lookback((9,), (5,)))
    long_lookback_store.upsert(table(TICK_SCHEMA), 3)
    assert_matches_single_window(long_lookback_store, all_ticks)
    assert "target_lag_4" not in long_lookback_store.read().columns


def test_correction_reads_only_nearby_partitions_and_recovers_from_failure(
    spark, table, out, monkeypatch
):
    ticks = [("a", at(0) + timedelta(hours=12 * n), n, float(n)) for n in range(40)]
    store = IntradayStore(spark, out, ONE_SERIES, Lookback((3,), (2,)))
    correction = ("a", ticks[19][1], 99, -1.0)
    assert not store.upsert(table(TICK_SCHEMA), 0).opened and store.read().isEmpty()
    store.upsert(table(TICK_SCHEMA, *ticks), 1)

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedTable, "upsert", raise_interrupted)
        store.upsert(table(TICK_SCHEMA, correction), 2)
    affected_partitions = store.upsert(table(TICK_SCHEMA, correction), 2)
    assert affected_partitions.rewritten == {str(day(n)) for n in range(10, 13)}
    assert affected_partitions.opened == {str(day(n)) for n in range(8, 13)}
    assert_matches_single_window(store, [*ticks, correction])


def test_replayed_batches_count_and_quarantine_each_row_exactly_once(spark, table, out):
    first_batch = table(
        TICK_SCHEMA, ("a", at(1), 1, 1.0), ("a", at(30), 2, 2.0), ("a", None, 3, 3.0)
    )
    second_batch = table(TICK_SCHEMA, ("a", at(1), 4, 4.0))
    start_query = partial(
        start_intraday_features, timeline=ONE_SERIES, lookback=Lookback((1,), ())
    )
    replay(
        simulate_crash_before_commit(start_query, out), out, [first_batch, second_batch]
    )
    result = IntradayStore(spark, out, ONE_SERIES).read()
    assert rows(result, "seq", "deliveries", "target_lag_1") == [
        (2, 1, 4.0),
        (4, 2, None),
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine"), "seq", "reject_reason") == [
        (3, "missing_time")
    ]
