"""Profiling and feature selection queries over the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgercast.functions.columns import numeric_columns
from ledgercast.operators.profiles import correlate_columns, name_at, profile_columns
from ledgercast.operators.series import spread
from ledgercast.operators.splits import get_pre_holdout_rows
from ledgercast.panel import LEDGER
from ledgercast.plans.features.jobs import build_research_table
from ledgercast.plans.side_inputs import load_standard_side_inputs
from ledgercast.sources.files import create_small_table
from ledgercast.sources.storage import new_run_dir
from ledgercast.sources.tables import (
    CATEGORICAL_COLUMNS,
    MEASURE_COLUMNS,
    PREDICTOR_COLUMNS,
    load,
    location,
)

TOP_FEATURES = 3


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute pairwise correlations between all numeric columns per series."""
    ledger = spread(load(spark, data_dir, "ledger_days"), LEDGER.keys)
    return correlate_columns(ledger, LEDGER.keys, MEASURE_COLUMNS).select(
        "series_id",
        name_at(MEASURE_COLUMNS, "a").alias("column_a"),
        name_at(MEASURE_COLUMNS, "b").alias("column_b"),
        "n_pairs",
        "correlation",
    )
