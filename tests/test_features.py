"""Tests for feature engineering, data splits and evaluation on small series."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgercast import Panel
from ledgercast.operators import evaluation, splits
from ledgercast.operators.features.builder import FeatureState
from ledgercast.operators.features.covariates import (
    DailyTable,
    SideInputs,
    join_series_as_of,
)
from ledgercast.operators.features.history import Lookback
from ledgercast.plans.features import jobs
from ledgercast.sources.files import read_table
from ledgercast.sources.storage import read_json
from tests.samples import BALANCE_SCHEMA, day, rows, series

RATE_SCHEMA = "rate_seq bigint, rate_date date, rate double"
FORECAST_SCHEMA = f"{BALANCE_SCHEMA}, prediction double"


def test_features_match_known_values_after_warm_up(table):
    ledger = table(
        BALANCE_SCHEMA, *series(1, [100 + 2.7 * i + 1.3 * (i % 5) for i in range(40)])
    )
    features = FeatureState.fit().training_rows(ledger)
    columns = (
        "target_lag_1",
        "target_lag_2",
        "target_lag_7",
        "target_rolling_mean_3",
        "target_rolling_std_3",
    )
    assert features.count() == 10
    assert rows(features.filter(col("value_date") == day(40)), *columns) == [
        pytest.approx((206.5, 202.5, 189, 202.5, 4))
    ]


def test_no_leakage_from_future_rows_or_other_series(table):
    def build_features(tail_values, other_series_values, future_rate):
        ledger = table(
            BALANCE_SCHEMA,
            *series(1, [*range(34), *tail_values]),
            *series(2, other_series_values),
        )
        side_inputs = SideInputs(
            DailyTable.covariates(
                table(RATE_SCHEMA, (1, day(1), 1.0), (2, day(36), future_rate))
            )
        )
        features = (
            FeatureState.fit(side_inputs)
            .training_rows(ledger, side_inputs)
            .drop("balance")
        )
        return rows(
            features.filter((col("series_id") == 1) & (col("value_date") <= day(35)))
        )

    assert (
        build_features([0, 0], range(50), 2.0)
        == build_features([99, None, 7], [], -5.0)
        != []
    )


def test_row_and_array_features_match(table):
    values = [
        None if n == 4 else value
        for n, value in enumerate(np.random.default_rng(0).normal(size=45).tolist())
    ]
    lookback = Lookback()
    from_rows = lookback.over_rows(table(BALANCE_SCHEMA, *series(1, values))).drop(
        "series_id", "balance"
    )
    histories = table(
        "value_date date, earlier array<double>",
        *[(day(n + 1), values[:n]) for n in range(45)],
    )
    from_arrays = lookback.over_array(histories, "earlier").drop("earlier")
    assert rows(from_arrays) == [pytest.approx(row) for row in rows(from_rows)]


def test_year_long_rolling_std_is_numerically_stable_with_large_mean(table):
    values = 1e9 + np.random.default_rng(0).normal(size=366)
    last_day = (
        Lookback((), (1, 365))
        .over_rows(table(BALANCE_SCHEMA, *series(1, values)))
        .filter(col("value_date") == day(366))
    )
    assert rows(last_day, "target_rolling_std_1", "target_rolling_std_365") == [
        (None, pytest.approx(values[:-1].std(ddof=1)))
    ]


def test_panel_supports_custom_column_names_and_composite_key(table):
    ledger = table(
        "bank string, unit int, on date, net int",
        *[("b", u, day(n), n * u) for u in (1, 2) for n in (1, 2)],
    )
    covariates = DailyTable.covariates(
        table("date date, `день (1/0)` boolean", (day(1), True)), "date", None
    )
    state = FeatureState.fit(
        SideInputs(covariates),
        Lookback((1,), ()),
        False,
        False,
        Panel(("bank", "unit"), "on", "net"),
    )
    assert rows(state.training_rows(ledger, SideInputs(covariates))) == [
        ("b", 1, day(2), 1.0, 1.0, 2),
        ("b", 2, day(2), 2.0, 1.0, 4),
    ]


def test_as_of_join_per_series(table):
    limits = table(
        "series_id bigint, value_date date, limit double",
        (1, day(2), 5.0),
        (1, day(3), None),
        (2, day(0), 7.0),
    )
    joined = join_series_as_of(
        table(BALANCE_SCHEMA, *series(1, [0, 0, 0]), *series(2, [0])), limits
    )
    assert [row[-1] for row in rows(joined)] == [None, 5.0, None, 7.0]


def test_inference_reuses_fitted_scaling_and_columns(spark, table, stored, out):
    ledger = stored(table(BALANCE_SCHEMA, *series(1, range(4))), "ledger")
    rates = stored(
        table(RATE_SCHEMA, (1, day(1), 1.0), (2, day(2), 2.0), (3, day(3), 3.0)),
        "rates",
    )
    train_df = jobs.build_feature_table(
        spark, ledger, out, "train", rates, lookback=Lookback((1,), ())
    )
    assert (
        read_json(spark, f"{out}/feature_schema.json")["feature_columns"]
        == train_df.columns[2:-1]
    )

    unlabelled = stored(
        table("series_id bigint, value_date date, extra int", (1, day(9), 1)),
        "unlabelled",
    )
    new_rates = stored(
        table(f"{RATE_SCHEMA}, other double", (1, day(8), 2.0, 5.0)), "later"
    )
    inference_df = jobs.build_feature_table(
        spark, unlabelled, out, "inference", new_rates
    )
    assert inference_df.columns == train_df.columns
    assert rows(inference_df, "target_lag_1", "rate", "is_tax_day") == [(None, 0.0, 0)]
    assert rows(
        jobs.build_feature_table(spark, unlabelled, out, "inference"), "rate"
    ) == [(None,)]


def test_training_rejects_empty_or_unlabelled_input(spark, table, stored, out):
    with pytest.raises(ValueError, match="no rows"):
        jobs.build_feature_table(spark, stored(table(BALANCE_SCHEMA), "empty"), out)
    with pytest.raises(ValueError, match="balance"):
        jobs.build_feature_table(
            spark,
            stored(table(BALANCE_SCHEMA, *series(1, [1])).drop("balance"), "bare"),
            out,
        )


def test_standardises_new_data_with_saved_statistics(spark, table, stored, out):
    schema = f"{BALANCE_SCHEMA}, `fee p.a.` int"
    train_path = stored(
        table(
            schema, *[(1, day(n), 0.0, fee) for n, fee in enumerate([1, 1, 3, 5, 5])]
        ),
        "first",
    )
    jobs.standardize_columns(spark, train_path, out)
    new_path = stored(table(schema, (1, day(9), 0.0, 3), (2, day(9), 0.0, 8)), "later")
    assert rows(jobs.standardize_columns(spark, new_path, out, refit=False)) == [
        (1, day(9), 0, 0),
        (2, day(9), 0, 8),
    ]


def test_imputes_with_saved_medians_and_supports_passthrough_features(
    spark, table, stored, out
):
    schema = f"{BALANCE_SCHEMA}, planned int"
    train_df = table(
        schema,
        *[
            (1, day(n), 0.0, planned)
            for n, planned in enumerate([1, 2, None, None, 99])
        ],
    )
    jobs.impute_medians(spark, stored(train_df, "first"), out, ("planned",))
    new_path = stored(table(schema, (1, day(9), 0.0, None)), "later")
    assert rows(
        jobs.impute_medians(spark, new_path, out, ("planned",), refit=False)
    ) == [(1, day(9), 1.5, 1)]
    state = FeatureState.fit(lookback=Lookback((1,), ()), own_columns=["planned"])
    assert rows(state.training_rows(train_df), "planned") == [(2,), (99,)]


def test_relabelling_rejects_series_with_too_many_rows(spark, table, stored, out):
    features = stored(
        table("series_id bigint, row_no int", (1, 1), (1, 2), (2, 1), (2, 2)),
        "features",
    )
    source = stored(
        table(BALANCE_SCHEMA, *series(1, [5, None, 7]), *series(2, [1])), "source"
    )
    assert rows(jobs.relabel_features(spark, features, source, out)) == [
        (1, 1, day(2), None),
        (1, 2, day(3), 7.0),
    ]
    assert rows(read_table(spark, f"{out}/refused_series.csv")) == [(2, 1)]


def test_split_sizes(table):
    ledger = table(
        BALANCE_SCHEMA, *[row for n in (4, 7, 10, 90) for row in series(n, range(n))]
    )

    def count_by_split(split_rule, series_id):
        return dict(
            rows(
                splits.split_labelled(ledger, split_rule)
                .filter(f"series_id = {series_id}")
                .groupBy("split")
                .count()
            )
        )

    assert count_by_split(splits.three_way_split(), 10) == {
        "train": 6,
        "validation": 2,
        "test": 2,
    }
    assert count_by_split(splits.three_way_split(), 7) == {
        "train": 5,
        "validation": 1,
        "test": 1,
    }
    assert count_by_split(splits.three_way_split(), 4) == {}
    assert count_by_split(splits.holdout_split(0.3), 90) == {
        "train": 62,
        "validation": 28,
    }
    assert count_by_split(splits.horizon_split(2), 4) == {"train": 2, "validation": 2}


def test_accuracy_and_profit_match_known_values(table):
    pairs = [
        (10.0, 8.0),
        (5.0, 8.0),
        (-5.0, -8.0),
        (-10.0, -8.0),
        (0.0, 0.0),
        (None, 1.0),
    ]
    forecasts = table(
        FORECAST_SCHEMA, *[(1, day(n), *pair) for n, pair in enumerate(pairs)]
    )
    report = evaluation.accuracy_report(forecasts, ["series_id"])
    assert rows(report, "mae", "rmse", "mape", "r2", "profit") == [
        pytest.approx((2, 2.280351, 0.4, 0.896, 3.345))
    ]


def test_r2_for_constant_target_and_single_row(table):
    errors = {1: [0, 0, 0], 2: [0, 1, 0], 3: [0]}
    forecasts = table(
        FORECAST_SCHEMA,
        *[(s, day(n), 0.1, 0.1 + e) for s in errors for n, e in enumerate(errors[s])],
    )
    assert rows(
        evaluation.accuracy_report(forecasts, ["series_id"]), "series_id", "r2"
    ) == [(1, 1), (2, 0), (3, None)]


def test_backtest_block_sizes(table):
    forecasts = table(
        FORECAST_SCHEMA,
        *[(*row, 0.0) for n in (9, 25, 35) for row in series(n, range(n))],
    )
    assert rows(evaluation.backtest(forecasts), "series_id", "n_rows") == [
        (25, 10)
    ] * 2 + [(35, 11)] * 2 + [(35, 13)]
