"""Test that block-wise pooled statistics on wide tables match the grouped implementation run on a single group."""

import contextlib
import io

import pytest

from ledgercast.operators.profiles import correlate_columns, profile_columns
from tests.samples import rows

COLUMN_EXPRS = {
    "smooth": "randn(1)",
    "far": "1e6 + id / 100 + randn(20)",
    "gappy": "IF(id % 3 = 0, NULL, id % 17)",
    "spiky": "IF(id % 3 = 0, 1e12, id % 5)",
    "late": "IF(id > 450, rand(300), NULL)",
    "early": "IF(id < 90, rand(4000), NULL)",
    "step": "int(id >= 200)",
    "zero": "IF(id < 200, double('-0.0'), 0D)",
    "flat": "0.1D",
    "empty": "double(NULL)",
    **{f"cycle_{n}": f"id % {n}" for n in (2, 7, 250)},
}


@pytest.fixture
def wide(spark):
    return spark.range(0, 600, 1, 3).selectExpr(
        "0 AS pool", *[f"{expr} AS {name}" for name, expr in COLUMN_EXPRS.items()]
    )


def plan_has_generate(df):
    with contextlib.redirect_stdout(io.StringIO()) as plan_output:
        df.explain()
    return "Generate" in plan_output.getvalue()


def test_pooled_correlations_match_grouped_without_explode(wide):
    pooled, grouped = (
        correlate_columns(wide, keys, list(COLUMN_EXPRS)).drop("pool")
        for keys in ([], ["pool"])
    )
    assert rows(pooled) == [pytest.approx(row, abs=1e-9) for row in rows(grouped)]
    assert pooled.dtypes == grouped.dtypes and not plan_has_generate(pooled)
    assert correlate_columns(wide.limit(0), [], list(COLUMN_EXPRS)).isEmpty()


def test_pooled_profiles_match_grouped_without_explode(wide):
    pooled, grouped = (
        profile_columns(wide, keys, list(COLUMN_EXPRS)).drop("pool")
        for keys in ([], ["pool"])
    )
    assert rows(pooled) == rows(grouped)
    assert pooled.dtypes == grouped.dtypes and not plan_has_generate(pooled)
    assert profile_columns(wide.limit(0), [], list(COLUMN_EXPRS)).isEmpty()
