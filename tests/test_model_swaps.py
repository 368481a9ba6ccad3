"""Tests that streaming forecasts match forecasts from the full ledger across champion model changes."""

import shutil
from functools import partial

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from ledgercast.operators.features.history import Lookback
from ledgercast.operators.models.registry import get_champion_periods
from ledgercast.sources.versioned import VersionedTable
from ledgercast.streaming import memory, scoring
from ledgercast.streaming.runtime import read_parquet_stream, replay
from tests.restarts import simulate_crash_before_commit
from tests.samples import (
    BALANCE_SCHEMA,
    MODEL_VERSION_SCHEMA,
    at,
    approx_row,
    day,
    rows,
    series,
    version,
)

MODEL_CHANGE_SCHEMA = (
    "series_id bigint, change_no int, changed_at timestamp, model_version bigint"
)


def make_version_with_feature(model_version, feature, series_id=1):
    return version(series_id, model_version, inputs=[(feature, "double", 1.0)])


def windows(spark, output):
    return rows(memory.get_windows_table(spark, output).read(), "series_id", "window")


def test_running_stream_backfills_and_trims_windows_on_champion_change(
    spark, table, out
):
    def promote_and_score(champion, start, end):
        registry.commit(table(MODEL_VERSION_SCHEMA, champion))
        table(BALANCE_SCHEMA, *ledger_rows[start:end][::-1]).coalesce(1).write.parquet(
            input_dir, "append"
        )
        stream.processAllAvailable()
        return rows(scoring.read_day_outcomes(spark, out), "value_date", "prediction")[
            start:
        ]

    values = np.random.default_rng(3).normal(size=70).tolist()
    ledger_rows = series(1, values)
    registry = VersionedTable(spark, f"{out}/registry.versioned")
    input_dir = f"{out}/inbox"
    registry.commit(
        table(MODEL_VERSION_SCHEMA, make_version_with_feature(1, "month", series_id=2))
    )
    table(BALANCE_SCHEMA, *ledger_rows[:50]).write.parquet(input_dir)
    stream = scoring.start_day_scoring(
        read_parquet_stream(spark, input_dir, BALANCE_SCHEMA),
        registry.path,
        out,
        every="100 milliseconds",
    )
    try:
        stream.processAllAvailable()
        assert windows(spark, out) == [(1, [])]
        expected = [
            approx_row((day(n + 1), 2 + np.mean(values[n - 45 : n])))
            for n in range(50, 60)
        ]
        assert (
            promote_and_score(
                make_version_with_feature(2, "target_rolling_mean_45"), 50, 60
            )
            == expected
        )
        assert windows(spark, out) == [(1, values[15:60])]

        # Deliberately corrupt the history files: a micro-batch that needs no backfill must not read them.
        for file in memory.get_history_table(spark, out).read().inputFiles():
            shutil.copy(__file__, file.removeprefix("file://"))
        expected = [approx_row((day(n + 1), 3 + values[n - 2])) for n in range(60, 70)]
        assert (
            promote_and_score(make_version_with_feature(3, "target_lag_2"), 60, 70)
            == expected
        )
        assert windows(spark, out) == [(1, values[-2:])]
    finally:
        stream.stop()


def test_restart_with_different_lookback_does_not_change_forecasts(
    spark, table, stored, out
):
    registry = stored(
        table(MODEL_VERSION_SCHEMA, make_version_with_feature(0, "target_lag_1")),
        "versions",
    )
    ledger_rows = series(1, range(1, 13))
    for window_size, batch_rows in (
        (3, ledger_rows[:6]),
        (5, ledger_rows[6:9]),
        (1, ledger_rows[9:]),
    ):
        start_query = partial(
            scoring.start_day_scoring,
            registry=registry,
            output=out,
            lookback=Lookback((), (window_size,)),
        )
        replay(start_query, out, [table(BALANCE_SCHEMA, *batch_rows)])
    assert rows(scoring.read_day_forecasts(spark, out)) == [
        (1, day(n), 0, n - 1, n) for n in range(2, 13)
    ]


def test_each_day_uses_champion_as_of_midnight_even_when_batch_is_retried(
    spark, table, stored, out
):
    registry = table(
        MODEL_VERSION_SCHEMA,
        make_version_with_feature(1, "day_of_month"),
        make_version_with_feature(2, "target_lag_5"),
        make_version_with_feature(3, "target_rolling_mean_2"),
    )
    changes = table(
        MODEL_CHANGE_SCHEMA,
        (1, 1, at(24), 1),
        (1, 2, at(73), 2),
        (1, 3, at(150), 1),
        (1, 4, at(160), 3),
    )
    ledger_rows = series(1, [10, 20, 30, 40, 50, None, 70, 80, 90])
    batches = [
        table(BALANCE_SCHEMA, *ledger_rows[:3], (1, None, 1.0)),
        table(BALANCE_SCHEMA, *ledger_rows[3:], (1, day(4), 41.0), ledger_rows[0]),
    ]
    sources = {
        "registry": stored(registry, "versions"),
        "promotions": stored(changes, "changes"),
    }
    replay(
        simulate_crash_before_commit(
            partial(scoring.start_day_scoring, **sources), out
        ),
        out,
        batches,
    )
    assert rows(
        scoring.read_day_outcomes(spark, out),
        "day(value_date)",
        "outcome",
        "lookback",
        "prediction",
    ) == [
        (None, "invalid", None, None),
        (1, "late", None, None),
        (1, "no_model", None, None),
        (2, "scored", 0, 3.0),
        (3, "scored", 0, 4.0),
        (4, "late", None, None),
        (4, "scored", 0, 5.0),
        (5, "short_history", 5, None),
        (6, "scored", 5, 12.0),
        (7, "scored", 5, 22.0),
        (8, "short_history", 2, None),
        (9, "scored", 2, 78.0),
    ]


def test_only_last_promotion_before_midnight_starts_champion_period(table):
    changes = table(
        MODEL_CHANGE_SCHEMA,
        (1, 1, at(1), 1),
        (1, 2, at(24), 3),
        (1, 3, at(24), 2),
        (1, 4, at(24.001), 9),
    )
    periods = get_champion_periods(
        changes,
        table(
            MODEL_VERSION_SCHEMA,
            *[version(1, model_version) for model_version in (1, 2, 2, 3)],
        ),
    )
    assert rows(periods, "since", "model.model_version") == [
        (day(2), 2),
        (day(3), None),
    ]


def test_restart_from_checkpoint_fails_without_window_state(
    spark, table, stored, out, tmp_path
):
    start_query = partial(
        scoring.start_day_scoring,
        registry=stored(
            table(MODEL_VERSION_SCHEMA, make_version_with_feature(0, "target_lag_1")),
            "versions",
        ),
    )
    replay(
        partial(start_query, output=out), out, [table(BALANCE_SCHEMA, *series(1, [1]))]
    )
    shutil.copytree(f"{out}/checkpoint", tmp_path / "moved" / "checkpoint")
    with pytest.raises(StreamingQueryException, match="Batch 0 is gone from .*windows"):
        replay(
            partial(start_query, output=str(tmp_path / "moved")),
            out,
            [table(BALANCE_SCHEMA, *series(1, [2], first=2))],
        )
