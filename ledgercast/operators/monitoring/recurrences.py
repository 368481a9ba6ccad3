"""Change detection recurrences that run inside tasks, mapping a state and values to per-value results and a new state.

Batch jobs, chunked scans of long logs and streaming jobs share these functions, which keeps their results consistent.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class DetectorConfig:
    """Smoothing factors for the mean (``alpha``) and variance (``beta``), and the alarm settings.

    A value triggers an alarm if the statistic exceeds ``threshold``; an alarm does not reset the statistic. The regime
    is red while more than ``max_alarms`` of the last ``window`` values triggered an alarm.
    """

    alpha: float = 0.05
    beta: float = 0.05
    threshold: float = 2.0
    ceiling: float = 1e6
    mean_shift: float = 1.0
    window: int = 15
    max_alarms: int = 5

    def __post_init__(self) -> None:
        if not (
            0 <= self.alpha <= 1 and 0 <= self.beta <= 1 and 1 <= self.window <= 52
        ):
            raise ValueError(
                "alpha and beta must lie in [0, 1], and the window must hold 1 to 52 values."
            )


class DetectorState(NamedTuple):
    """State carried between scans. ``alarms`` is a bitmask of recent alarm flags, with the newest in the lowest bit."""

    value_sum: float = 0.0
    value_weight: float = 0.0
    error_sum: float = 0.0
    error_weight: float = 0.0
    statistic: float = 0.0
    alarms: float = 0.0


class ScanResult(NamedTuple):
    """The prior mean, method-specific ``detail``, statistic and flags for each value, plus the final state."""

    prior_mean: np.ndarray
    detail: np.ndarray
    statistic: np.ndarray
    alarm: np.ndarray
    red: np.ndarray
    state: DetectorState


def variance_scan(
    values: np.ndarray,
    gain: float,
    config: DetectorConfig,
    state: DetectorState = DetectorState(),
) -> ScanResult:
    """Compute the Shiryaev-Roberts statistic for an increase in variance. ``detail`` holds the prior variance."""
    means, *value_state = _exponential_moving_means(
        values, config.alpha, state.value_sum, state.value_weight, 0.0
    )
    with np.errstate(over="ignore"):
        squared_errors = np.square(values - means)
    variances, *error_state = _exponential_moving_means(
        squared_errors, config.beta, state.error_sum, state.error_weight, 1.0
    )
    statistics = _shiryaev_roberts(
        _log_likelihood_ratios(squared_errors, variances, gain),
        state.statistic,
        config.ceiling,
    )
    return _build_scan_result(
        means,
        variances,
        statistics,
        config,
        DetectorState(*value_state, *error_state, *state[4:]),
    )


def mean_scan(
    values: np.ndarray, config: DetectorConfig, state: DetectorState = DetectorState()
) -> ScanResult:
    """Compute the one-sided CUSUM statistic for an increase in mean. ``detail`` holds each value's z-score.

    The variance estimate tracks the squared difference between the z-score and the raw mean. This intentionally mixes
    two scales, so the alarms depend on the unit of the values.
    """
    value_sum, value_weight, error_sum, error_weight, statistic, alarms = state
    mean_decay = 1 - config.alpha
    error_decay = 1 - config.beta
    shift = config.mean_shift
    rows = []
    for value in values.tolist():
        mean, variance = (
            (value_sum / value_weight, error_sum / error_weight)
            if value_weight
            else (0.0, 1.0)
        )
        z = (value - mean) / math.sqrt(variance) if variance else 0.0
        statistic = (
            max(0.0, statistic + shift * z - shift * shift / 2) if variance else 0.0
        )
        value_sum = mean_decay * value_sum + value
        value_weight = mean_decay * value_weight + 1
        error_sum = error_decay * error_sum + (z - mean) * (z - mean)
        error_weight = error_decay * error_weight + 1
        rows.append((mean, z, statistic))
    state = DetectorState(
        value_sum, value_weight, error_sum, error_weight, statistic, alarms
    )
    return _build_scan_result(*np.reshape(rows, (-1, 3)).T, config, state)


def summarise_segment(
    values: np.ndarray,
    gain: float,
    config: DetectorConfig,
    assumed_state: DetectorState,
) -> list[float]:
    """Summarise a segment's effect on the variance detector as a state transition for :func:`after_stretch`.

    The sums are linear in their initial values. The final statistic is ``min(upper, lower + growth * initial)``,
    because capped linear maps compose to a capped linear map. Each component is exact once its dependencies in
    ``assumed_state`` are correct: the error sums depend on the value sums, the statistic on both, and the flags on
    all three.
    """
    result = variance_scan(values, gain, config, assumed_state)
    with np.errstate(over="ignore"):
        log_ratios = _log_likelihood_ratios(
            np.square(values - result.prior_mean), result.detail, gain
        )
    lower, upper = (
        _shiryaev_roberts(log_ratios, initial, config.ceiling)[-1]
        for initial in (0.0, config.ceiling)
    )
    decay = np.repeat([1 - config.alpha, 1 - config.beta], 2) ** len(values)
    increments = np.array(result.state[:4]) - decay * assumed_state[:4]
    return [
        *decay,
        *increments,
        lower,
        upper,
        math.exp(min(log_ratios.sum(), 700.0)),
        result.state.alarms,
    ]


def after_stretch(state: DetectorState, effect: np.ndarray) -> DetectorState:
    """Apply a segment's ``effect`` from :func:`summarise_segment` to ``state`` and return the new state."""
    lower, upper, growth, alarms = effect[8:].tolist()
    sums = effect[:4] * state[:4] + effect[4:8]
    return DetectorState(
        *sums.tolist(), min(upper, lower + growth * state.statistic), alarms
    )


def _exponential_moving_means(
    values: np.ndarray, alpha: float, total: float, weight: float, initial_mean: float
) -> tuple[np.ndarray, float, float]:
    """Return the exponentially weighted mean before each value, plus the final sum and weight."""
    decay, means = 1 - alpha, []
    for value in values.tolist():
        means.append(total / weight if weight else initial_mean)
        total = decay * total + value
        weight = decay * weight + 1
    return np.array(means), total, weight


def _log_likelihood_ratios(
    squared_errors: np.ndarray, variances: np.ndarray, gain: float
) -> np.ndarray:
    """Return log-likelihood ratios, clipped where the ratio is effectively zero or infinite. Overflow counts as infinite."""
    with np.errstate(over="ignore", invalid="ignore"):
        return np.maximum(
            np.fmin(gain * (squared_errors - variances - gain / 2), 700.0), -800.0
        )


def _shiryaev_roberts(
    log_ratios: np.ndarray, initial: float, ceiling: float
) -> np.ndarray:
    statistics = accumulate(
        np.exp(log_ratios).tolist(),
        lambda acc, ratio: min(ceiling, (1 + acc) * ratio),
        initial=initial,
    )
    return np.fromiter(statistics, float)[1:]


def _build_scan_result(
    means: np.ndarray,
    details: np.ndarray,
    statistics: np.ndarray,
    config: DetectorConfig,
    state: DetectorState,
) -> ScanResult:
    alarms = statistics > config.threshold
    bit_positions = np.arange(config.window)[::-1]
    flags = np.concatenate((int(state.alarms) >> bit_positions & 1, alarms))
    cumulative_alarms = np.cumsum(flags)
    is_red = (
        cumulative_alarms[config.window :] - cumulative_alarms[: -config.window]
        > config.max_alarms
    )
    if statistics.size:
        state = state._replace(
            statistic=float(statistics[-1]),
            alarms=float((flags[-config.window :] << bit_positions).sum()),
        )
    return ScanResult(means, details, statistics, alarms, is_red, state)
