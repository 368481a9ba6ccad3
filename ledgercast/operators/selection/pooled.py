"""Nearest-neighbour entropy and mutual information estimates per feature, pooled across all series of a panel."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    rint,
    stddev_pop,
    try_divide,
    xxhash64,
)

from ledgercast.functions.columns import named
from ledgercast.functions.distributions import digamma, hashed_normal
from ledgercast.operators.features.scaling import pooled_medians
from ledgercast.operators.selection.axis_counts import count_marginal_neighbours
from ledgercast.operators.selection.nearest import (
    PersistFn,
    measure_neighbours,
    drop_excess_duplicates,
)
from ledgercast.operators.selection.neighbours import entropy_terms
from ledgercast.operators.splits import filter_labelled
from ledgercast.panel import LEDGER, Panel
from ledgercast.sources.files import create_small_table
from ledgercast.sources.storage import (
    TempTableStore,
    materialize_compactly,
    cleanup_shuffle_files,
)

# Standard deviation of the noise added after scaling to break ties between equal values.
JITTER = 1e-10
# Planes are scored in batches of about this many points (at least one plane), so only one batch's files are on disk.
TURN_POINTS = 1 << 24


@dataclass(frozen=True)
class PooledPoints:
    """The ``n_rows`` labelled rows of a panel as (feature, target) points, with one ``plane`` per feature.

    Null feature values are imputed with the exact median, and an all-null feature has no points. Results are
    independent of row order and partitioning.
    """

    points: DataFrame
    ties: tuple[str, ...]
    features: tuple[str, ...]
    n_rows: int

    @classmethod
    def of(
        cls, df: DataFrame, features: Sequence[str], panel: Panel = LEDGER
    ) -> PooledPoints:
        """Build pooled points from a panel. Distance ties are broken by earliest time, then lowest series key."""
        tiebreakers = {
            f"tie_{i}": name for i, name in enumerate((panel.time, *panel.keys))
        }
        labelled_df = materialize_compactly(
            filter_labelled(df, panel).select(
                *panel.index, panel.target, *map(named, features)
            )
        )
        medians = pooled_medians(labelled_df, features)
        imputed_cols = [
            coalesce(named(name).cast("double"), lit(medians.get(name)))
            for name in features
        ]
        points = labelled_df.select(
            *[named(name).alias(alias) for alias, name in tiebreakers.items()],
            named(panel.target).cast("double").alias("y"),
            posexplode(array(*imputed_cols)).alias("plane", "x"),
        )
        return cls(
            points.dropna(subset="x"),
            tuple(tiebreakers),
            tuple(features),
            labelled_df.count(),
        )

    def entropy(self, k: int = 5) -> DataFrame:
        """Estimate ``entropy`` per ``feature`` on unscaled points, as ``information.joint_entropy`` does per series."""
        n = self.n_rows
        if n <= k:
            return self._by_feature(
                self.points.limit(0).select("plane", col("x").alias("entropy"))
            )

        def score_batch(
            points: DataFrame, num_points: int, persist_fn: PersistFn
        ) -> DataFrame:
            deduplicated_df = persist_fn(drop_excess_duplicates(points, self.ties, k))
            terms_df = measure_neighbours(
                deduplicated_df,
                self.ties,
                k,
                lambda offsets: entropy_terms(offsets, n),
                num_points,
                persist_fn,
            )
            duplicate_contribution = (n - count("*")) * float(
                entropy_terms(np.zeros((2, k, 1)), n)[0]
            )
            return terms_df.groupBy("plane").agg(
                (_fixed_point_sum(col("value")) + duplicate_contribution) / n
            )

        return self._in_turns(self.points, score_batch, "entropy")

    def mutual_information(self, k: int = 3) -> DataFrame:
        """Estimate ``mutual_info`` with the target per ``feature``; null for at most k rows or a constant variable.

        Applies the first estimator of Kraskov, Stoegbauer and Grassberger (2004) to the :meth:`jittered` points.
        """

        def score_batch(
            points: DataFrame, num_points: int, persist_fn: PersistFn
        ) -> DataFrame:
            radii_df = measure_neighbours(
                points,
                (),
                k,
                lambda offsets: offsets.max(axis=(0, 1)),
                num_points,
                persist_fn,
            )
            marginal_term = _fixed_point_sum(
                digamma(col("nearer") + 1), col("points")
            ) / max(self.n_rows, 1)
            estimate = greatest(
                digamma(lit(self.n_rows)) + digamma(lit(k)) - marginal_term, lit(0.0)
            )
            return (
                count_marginal_neighbours(points, radii_df, num_points)
                .groupBy("plane")
                .agg(estimate)
            )

        return self._in_turns(
            self.jittered().filter(lit(self.n_rows > k)), score_batch, "mutual_info"
        )

    def jittered(self) -> DataFrame:
        """Scale points to unit variance and add jitter to break ties, dropping planes with a constant variable.

        The jitter is derived from a hash of each row. Standard deviations are rounded because their least significant
        bits depend on summation order.
        """
        both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
        scales = [[None] * len(self.features) for _ in "xy"]
        for plane, is_usable, *stddevs in (
            self.points.groupBy("plane")
            .agg(both_vary, *map(stddev_pop, "xy"))
            .collect()
        ):
            for axis, stddev in enumerate(stddevs):
                scales[axis][plane] = float(f"{stddev:.8g}") if is_usable else None
        scaled_cols = {
            axis: try_divide(axis, get(lit(axis_scales).cast("array<double>"), "plane"))
            + JITTER * hashed_normal(xxhash64(lit(axis), "plane", *self.ties))
            for axis, axis_scales in zip("xy", scales)
        }
        return self.points.filter(
            get(lit([bool(scale) for scale in scales[0]]), "plane")
        ).withColumns(scaled_cols)

    def _in_turns(
        self,
        points: DataFrame,
        score_fn: Callable[[DataFrame, int, PersistFn], DataFrame],
        score_col: str,
    ) -> DataFrame:
        """Apply ``score_fn`` to batches of planes and return one score per feature in ``score_col``."""
        spark = points.sparkSession
        num_planes = len(self.features)
        scores = []
        planes_per_batch = max(1, min(num_planes, TURN_POINTS // max(self.n_rows, 1)))
        temp_store = TempTableStore(spark)
        for start in range(0, num_planes, planes_per_batch):
            if start:
                temp_store.clear()
                cleanup_shuffle_files(spark)
            batch_df = points.filter(
                col("plane").between(start, start + planes_per_batch - 1)
            )
            scores += score_fn(
                batch_df, self.n_rows * planes_per_batch, temp_store.store
            ).collect()
        return self._by_feature(
            create_small_table(spark, scores, f"plane int, {score_col} double")
        )

    def _by_feature(self, scores_df: DataFrame) -> DataFrame:
        rows = [(plane, name, self.n_rows) for plane, name in enumerate(self.features)]
        features_df = create_small_table(
            scores_df.sparkSession, rows, "plane int, feature string, n_rows bigint"
        )
        return features_df.join(scores_df, "plane", "left").drop("plane")


def _fixed_point_sum(term: Column, weight: Column | int = 1) -> Column:
    """Sum in fixed point, so the result does not depend on the order of terms or how they are grouped into weights."""
    return (
        F.sum(rint(term * 1e12).cast("decimal(28, 0)") * weight).cast("double") / 1e12
    )
