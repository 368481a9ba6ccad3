"""A separate linear model for every series, all fitted in one job."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, zip_with

from ledgercast.operators.models.scoring import linear_prediction
from ledgercast.operators.series import feature_array, map_series, pack_series, spread
from ledgercast.panel import LEDGER, Panel

IRLS_ITERATIONS = 8
# Residuals beyond this many median absolute residuals are down-weighted, as in Huber's loss.
HUBER_CUTOFF = 2.0


def fit_series_models(
    df: DataFrame, features: Sequence[str], penalty: float = 10.0, panel: Panel = LEDGER
) -> DataFrame:
    """Fit a robust ridge regression on each series' labelled rows.

    Models come in the registry's form: ``intercept`` and ``model_inputs``. A series whose fit fails gets the
    reason in ``fit_error`` and a model that predicts its median, so that it cannot stop the others.
    """

    def fit(cells: np.ndarray) -> tuple[float, np.ndarray, str | None]:
        x, y = cells[:, :-1], cells[:, -1]
        try:
            with np.errstate(over="raise", invalid="raise", divide="raise"):
                return *_fit_robust_ridge(x, y, penalty), None
        except (ArithmeticError, ValueError) as failure:
            return (
                float(np.median(y)),
                np.zeros(x.shape[1]),
                f"{type(failure).__name__}: {failure}",
            )

    series = pack_series(
        spread(df, panel.keys),
        panel.keys,
        panel.time,
        cells=feature_array([*features, panel.target]),
    )
    returns = "intercept double, weights array<double>, fit_error string"
    fitted = map_series(series.drop(panel.time), fit, ["cells"], returns)
    inputs = zip_with(
        lit(list(features)),
        "weights",
        lambda name, weight: struct(
            name.alias("feature"), lit("double").alias("dtype"), weight.alias("weight")
        ),
    )
    return fitted.select(
        *panel.keys, "intercept", inputs.alias("model_inputs"), "fit_error"
    )


def predict_with_series_models(
    df: DataFrame, models: DataFrame, features: Sequence[str], panel: Panel = LEDGER
) -> DataFrame:
    """Add the ``prediction`` of its own series' model to each row; ``features`` are those the models were fitted on."""
    own = models.select(*panel.keys, struct("intercept", "model_inputs").alias("model"))
    prediction = linear_prediction(col("model"), feature_array(features))
    return (
        df.join(own, list(panel.keys))
        .withColumn("prediction", prediction)
        .drop("model")
    )


def _fit_robust_ridge(
    x: np.ndarray, y: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    if np.isnan(x).any():
        raise ValueError("a feature is missing")
    scale = np.where(
        np.ptp(x, axis=0) > 1e-12 * np.abs(x).max(axis=0), x.std(axis=0), np.inf
    )
    weight = np.ones(len(y))
    for _ in range(IRLS_ITERATIONS):
        x_centre = weight @ x / weight.sum()
        y_centre = weight @ y / weight.sum()
        z = (x - x_centre) / scale
        weighted = z.T * weight
        coefficients = np.linalg.solve(
            weighted @ z + penalty * np.eye(z.shape[1]), weighted @ (y - y_centre)
        )
        residual = np.abs(y - y_centre - z @ coefficients)
        cutoff = HUBER_CUTOFF * np.median(residual)
        if cutoff == 0:
            break
        weight = cutoff / np.maximum(residual, cutoff)
    return float(y_centre - x_centre @ (coefficients / scale)), coefficients / scale
