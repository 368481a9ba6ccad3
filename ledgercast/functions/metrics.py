"""Metrics for forecast accuracy and simulated profit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

KEY_RATE = 0.21

# Margins over the key rate: for funds placed in advance, an unplanned surplus, and a shortfall borrowed overnight.
PLACEMENT_MARGIN = 0.005
SURPLUS_MARGIN = -0.009
SHORTFALL_MARGIN = 0.01


def error_metrics(actual: Column, prediction: Column) -> dict[str, Column]:
    """Return aggregate expressions for MAE, RMSE, MAPE and R2 over rows where both values are non-null.

    MAPE is a fraction and skips zero actuals. R2 requires at least two rows; for constant actuals it is 1 if the
    fit is perfect and 0 otherwise.
    """
    error = actual - prediction
    mse = avg(error * error)
    return {
        "mae": avg(F.abs(error)),
        "rmse": sqrt(mse),
        "mape": avg(F.abs(try_divide(error, actual))),
        "r2": when(
            F.min(actual) < F.max(actual), 1 - try_divide(mse, var_pop(actual))
        ).when(count(error) > 1, (F.max(F.abs(error)) == 0).cast("double")),
    }


def liquidity_profit(
    actual: Column, prediction: Column, key_rate: float = KEY_RATE
) -> Column:
    """Compute the daily profit from placing the forecast surplus and settling the forecast error overnight.

    Covering a forecast deficit is free in this model, so lower forecasts can look more profitable than they
    are. Use this metric for reporting only, not as a tuning objective.
    """
    residual = actual - prediction
    overnight_rate = when(residual > 0, key_rate + SURPLUS_MARGIN).otherwise(
        key_rate + SHORTFALL_MARGIN
    )
    return (key_rate + PLACEMENT_MARGIN) * greatest(
        prediction, lit(0.0)
    ) + overnight_rate * residual


def absolute_correlation(x: Column, y: Column) -> Column:
    """Return an aggregate for the absolute Pearson correlation; ``x`` and ``y`` must be null on the same rows.

    The result is null if either column is constant, where Spark's ``corr`` raises or correlates rounding noise.
    """
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    correlation = F.abs(try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))
    return when(both_vary, when(correlation > 1, 1.0).otherwise(correlation))
