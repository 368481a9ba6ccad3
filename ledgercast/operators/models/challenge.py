"""Champion/challenger evaluation: compare a candidate model with the serving model on the same days.

Registry metrics come from each version's own training run and date range, and externally trained models have none.
Rescoring both models on the days that both can forecast makes their errors comparable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from ledgercast.operators.models.registry import CHAMPION_ALIAS, SERIES_KEY
from ledgercast.panel import LEDGER


def compute_paired_errors(
    actuals_df: DataFrame, candidate_df: DataFrame, incumbent_df: DataFrame
) -> DataFrame:
    """Compute ``candidate_mae`` and ``incumbent_mae`` per series over the ``n_days`` labelled days both predict."""
    predictions = {"candidate": candidate_df, "incumbent": incumbent_df}
    paired_df = actuals_df.select(*LEDGER.index, LEDGER.target).dropna()
    for name, scored_df in predictions.items():
        paired_df = paired_df.join(
            scored_df.select(*LEDGER.index, col("prediction").alias(name)).dropna(),
            LEDGER.index,
        )
    mae_exprs = [
        avg(F.abs(col(LEDGER.target) - col(name))).alias(f"{name}_mae")
        for name in predictions
    ]
    return paired_df.groupBy(SERIES_KEY).agg(count("*").alias("n_days"), *mae_exprs)


def decide_promotions(
    candidates_df: DataFrame,
    incumbents_df: DataFrame,
    errors_df: DataFrame,
    min_days: int,
    min_improvement: float,
) -> DataFrame:
    """Return the ``promote`` flag, ``reason`` and ``champion_version`` for each series with a candidate.

    ``candidates_df`` and ``incumbents_df`` are serving-model tables. A candidate is promoted if there is no incumbent,
    or if its MAE over at least ``min_days`` is lower by ``min_improvement`` or more. ``alias_moves`` is true where the
    selected version does not yet have the champion alias.
    """
    candidate_version = col("candidate_version")
    incumbent_version = col("incumbent_version")
    reason = (
        when(candidate_version == incumbent_version, "already_champion")
        .when(incumbent_version.isNull(), "no_incumbent")
        .when(col("n_days") < max(min_days, 1), "too_few_days")
        .when(
            col("candidate_mae") <= col("incumbent_mae") - min_improvement,
            "new_model_better",
        )
        .otherwise("new_model_not_better")
    )
    should_promote = reason.isin("no_incumbent", "new_model_better")
    incumbent_versions_df = incumbents_df.select(
        SERIES_KEY, col("model.model_version").alias("incumbent_version"), "served_as"
    )
    comparison_df = candidates_df.select(
        SERIES_KEY, col("model.model_version").alias("candidate_version")
    )
    comparison_df = (
        comparison_df.join(incumbent_versions_df, SERIES_KEY, "left")
        .join(errors_df, SERIES_KEY, "left")
        .fillna({"n_days": 0})
    )
    decision_cols = {
        "promote": should_promote,
        "reason": reason,
        "champion_version": when(should_promote, candidate_version).otherwise(
            incumbent_version
        ),
        "alias_moves": should_promote | (col("served_as") != CHAMPION_ALIAS),
    }
    return comparison_df.withColumns(decision_cols).drop("served_as")
