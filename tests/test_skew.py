"""Test that skew handling distributes hot keys across tasks and keeps results exact."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, count, lit

from ledgercast.operators import skew
from ledgercast.operators.features.scaling import pooled_medians
from ledgercast.operators.quantiles import exact_quantiles
from ledgercast.operators.skew import Grouping, running_max, running_min, running_sum
from tests.samples import rows


@pytest.fixture
def events(table):
    rng = np.random.default_rng(3)
    keys = [1] * 300 + [2] * 40 + [3, 3, 4]
    values = [
        None if rng.random() < 0.1 else float(rng.integers(-50, 50)) for _ in keys[:-1]
    ] + [None]
    return table(
        "series_id bigint, place int, value double",
        *zip(keys, range(len(keys)), values),
    )


def test_detects_skew_only_for_oversized_groups(events, request):
    assert not Grouping.measure(events).skewed
    request.getfixturevalue("tiny_groups")
    assert rows(
        events.where(Grouping.measure(events).is_hot).select("series_id").distinct()
    ) == [(1,), (2,)]


def test_detects_all_hot_keys_at_high_cardinality(spark, tiny_groups):
    events = spark.range(30_000).select((col("id") % 5000).alias("series_id"))
    assert events.where(~Grouping.measure(events).is_hot).isEmpty()


def test_running_aggregates_and_totals_match_plain_windows(events, tiny_groups):
    def compute_aggregates(grouping):
        value = col("value")
        running_df = grouping.with_running(
            events,
            ["place"],
            total=running_sum(value),
            low=running_min(value),
            high=running_max(value, False),
        )
        return rows(grouping.with_totals(running_df, "place", n=count(value)))

    assert compute_aggregates(Grouping.measure(events)) == compute_aggregates(
        Grouping(("series_id",))
    )


@pytest.mark.parametrize(
    "slots, spread_keys", [(skew.HOT_SLOTS, {1, 2}), (1, {1, 2, 3, 4})]
)
def test_small_groups_skip_skew_handling_unless_they_collide_with_hot_key(
    events, tiny_groups, monkeypatch, slots, spread_keys
):
    @skew.hot_keys_apart
    def add_skew_flag(df, grouping):
        return df.withColumn("spread", lit(grouping.skewed))

    monkeypatch.setattr(skew, "HOT_SLOTS", slots)
    result = add_skew_flag(events, Grouping.measure(events))
    assert rows(result.drop("spread")) == rows(events)
    assert {key for (key,) in rows(result.where("spread"), "series_id")} == spread_keys


def test_salted_join_distributes_hot_key_and_preserves_rows(
    spark, table, events, tiny_groups
):
    lookup_df = table(
        "series_id int, name string", (1, "hot"), (3, "cold"), (9, "unused")
    ).hint("merge")
    joined_df = Grouping.measure(events).attach(events, lookup_df, "place")
    assert rows(joined_df) == rows(events.join(lookup_df, "series_id", "left"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        partition_assignments = rows(
            joined_df, "series_id", "name", "spark_partition_id()"
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert (
        len(
            {partition_id for key, _, partition_id in partition_assignments if key == 1}
        )
        > 1
    )


@pytest.mark.parametrize("split", [False, True])
def test_exact_quantiles_match_numpy(events, request, split):
    if split:
        request.getfixturevalue("tiny_groups")
    levels = [Fraction(k, 10) for k in range(11)]
    actual = dict(
        rows(exact_quantiles(events, Grouping.measure(events), "value", levels))
    )
    groups = events.dropna().toPandas().groupby("series_id")["value"]
    assert actual == {
        key: pytest.approx(np.quantile(values, np.array(levels, float)))
        for key, values in groups
    }


def test_pooled_medians_are_exact(table, tiny_groups):
    df = table(
        "a int, b double", *[(value, None) for value in (1, 2, 2, 3, 10, 11, None)]
    )
    assert pooled_medians(df, ["a", "b"]) == {"a": 2.5}
