"""Exact whole-table profiles and correlations of numeric columns, computed in blocks of rows.

Exploding a wide table to one row per cell or pair of cells would multiply its row count by hundreds. Instead, tasks
pre-aggregate each block to its distinct values or moments, and Spark merges the partial results.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt, try_divide, when

from ledgercast.functions.columns import named
from ledgercast.operators.series import rebatch, estimate_task_count

BLOCK_ROWS = 1 << 16

_VALUE_BATCH_SCHEMA = (
    "ordinal long, bucket long, n_rows long, n_null long, values array<double>"
)
_MOMENT_COLUMNS = [
    f"{name}_{side}" for side in "xy" for name in ("low", "high", "mean", "scatter")
] + ["joint"]


def profile_all_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows``, ``n_null``, ``null_share`` and the exact ``n_distinct`` for each column ``ordinal``."""
    n_buckets = estimate_task_count(df)

    def bucket_distinct_values(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bucket_ids = np.arange(n_buckets)
        for block in rebatch(batches, BLOCK_ROWS):
            for ordinal, column in enumerate(block.columns):
                # Normalise signed zeros and NaNs so that equal values have the same bits and hash to the same bucket.
                values = np.unique(column.drop_null().to_numpy()) + 0.0
                values[np.isnan(values)] = np.nan
                bits = values.view(np.uint64)
                bucket = (
                    (bits ^ bits >> 32) * np.uint64(0x9E3779B97F4A7C15) >> 32
                ) % n_buckets
                order = np.argsort(
                    bucket.astype(np.min_scalar_type(n_buckets)), kind="stable"
                )
                offsets = np.searchsorted(
                    bucket[order], np.arange(n_buckets + 1, dtype=np.uint64)
                )
                is_first = bucket_ids == 0
                counts = {
                    "n_rows": is_first * len(column),
                    "n_null": is_first * column.null_count,
                }
                key_columns = {
                    "ordinal": np.full(n_buckets, ordinal),
                    "bucket": bucket_ids,
                }
                batch_columns = {
                    **key_columns,
                    **counts,
                    "values": pa.ListArray.from_arrays(offsets, values[order]),
                }
                yield pa.record_batch(batch_columns).filter(
                    is_first | (np.diff(offsets) > 0)
                )

    def aggregate_bucket(key: tuple, table: pa.Table) -> pa.Table:
        n_distinct = np.unique(
            table["values"].combine_chunks().flatten().to_numpy()
        ).size
        counts = {name: [table[name].to_numpy().sum()] for name in ("n_rows", "n_null")}
        return pa.table(
            {
                "ordinal": np.int32([key[0].as_py()]),
                **counts,
                "n_distinct": [n_distinct],
            }
        )

    bucketed_df = (
        _select_as_doubles(df, columns)
        .mapInArrow(bucket_distinct_values, _VALUE_BATCH_SCHEMA)
        .repartition(n_buckets, "ordinal", "bucket")
    )
    schema = "ordinal int, n_rows long, n_null long, n_distinct long"
    return (
        bucketed_df.groupBy("ordinal", "bucket")
        .applyInArrow(aggregate_bucket, schema)
        .groupBy("ordinal")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_null").alias("n_null"),
            (F.sum("n_null") / F.sum("n_rows")).alias("null_share"),
            F.sum("n_distinct").alias("n_distinct"),
        )
    )


def correlate_all_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the complete row count ``n_pairs`` and absolute ``correlation`` for each pair of column indices ``a < b``."""

    def compute_block_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, BLOCK_ROWS):
            if pair_moments := list(_compute_pair_moments(block)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*pair_moments))),
                    ["a", "b", "n", *_MOMENT_COLUMNS],
                )

    moments_df = _select_as_doubles(df, columns).mapInArrow(
        compute_block_moments,
        f"a long, b long, n long, {' double, '.join(_MOMENT_COLUMNS)} double",
    )
    pair_window = Window.partitionBy("a", "b")
    n = col("n")
    means = {
        side: try_divide(
            F.sum(n * col(f"mean_{side}")).over(pair_window), F.sum(n).over(pair_window)
        )
        for side in "xy"
    }
    moments_df = moments_df.withColumns(
        {side: col(f"mean_{side}") - mean for side, mean in means.items()}
    )
    x_norm, y_norm = (
        sqrt(F.sum(col(f"scatter_{side}") + n * col(side) * col(side))) for side in "xy"
    )
    correlation = F.abs(
        try_divide(F.sum(col("joint") + n * col("x") * col("y")), x_norm * y_norm)
    )
    both_vary = (F.min("low_x") < F.max("high_x")) & (F.min("low_y") < F.max("high_y"))
    correlation = when(both_vary, when(correlation > 1, 1.0).otherwise(correlation))
    pairs_df = moments_df.groupBy("a", "b").agg(
        F.sum(n).alias("n_pairs"), correlation.alias("correlation")
    )
    return pairs_df.withColumns({name: col(name).cast("int") for name in "ab"})


def _compute_pair_moments(block: pa.Table) -> Iterator[tuple]:
    values, valid_masks = zip(
        *[(column.to_numpy(), column.is_valid().to_numpy()) for column in block.columns]
    )
    centred = [
        _centre_values(column_values[mask])
        for column_values, mask in zip(values, valid_masks)
    ]
    for a, b in combinations(range(len(values)), 2):
        n = np.count_nonzero(both_valid := valid_masks[a] & valid_masks[b])
        (x, *x_stats), (y, *y_stats) = (
            (
                centred[c]
                if centred[c][0].size == n
                else _centre_values(values[c][both_valid])
            )
            for c in (a, b)
        )
        yield a, b, n, *x_stats, *y_stats, np.sum(x * y)


def _centre_values(values: np.ndarray) -> tuple[np.ndarray, float, float, float, float]:
    """Return the mean-centred values, plus the input's minimum, maximum, mean and sum of squared deviations."""
    mean = values.sum() / max(values.size, 1)
    centred = values - mean
    return (
        centred,
        values.min(initial=np.inf),
        values.max(initial=-np.inf),
        mean,
        np.sum(centred * centred),
    )


def _select_as_doubles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        *[
            named(name).cast("double").alias(f"column_{ordinal}")
            for ordinal, name in enumerate(columns)
        ]
    )
