"""Initial level, trend and seasonal states for exponential smoothing, estimated heuristically or by least squares.

For fixed smoothing parameters, each weekly residual is linear in the initial state (Hyndman et al., 2008), so the
optimal state has a closed form. Running the recursion on an all-zero series, once per unit state vector, gives the
columns of the design matrix. Solving a small linear system then gives the correction to the heuristic estimate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tillsight.functions.damped_trend import (
    LEVEL,
    SEASON,
    TREND,
    PaddedSeries,
    repeat_per_candidate,
    compute_residuals,
)
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

INITIALISATION_WEEKS = 10
# L2 penalty weights, relative to the squared error, on corrections to the trend, each weekly seasonal term, and the
# annual and semi-annual harmonics. With only two or three cycles of data, unregularised seasonality overfits the noise.
TREND_PRICE = 10.0
WEEK_PRICE = 60.0
WAVE_PRICE = 120.0
CANDIDATES_PER_BATCH = 24


def heuristic_initial_state(
    series: PaddedSeries, period: int, denoise: bool
) -> np.ndarray:
    """Estimate the initial state from the start of each series.

    Non-seasonal series use the mean of the first weeks and a zero trend. Seasonal series use the first two cycles:
    the seasonality is the pattern common to both or, without ``denoise``, the mean-centred first cycle.
    """
    values, lengths = series
    if not period:
        level = values[:, :INITIALISATION_WEEKS].sum(axis=1) / np.minimum(
            lengths, INITIALISATION_WEEKS
        )
        return np.stack([level, np.zeros(len(values))])
    cycles = np.stack([values[:, :period], values[:, period : 2 * period]])
    means = cycles.mean(axis=2)
    centred = cycles - means[:, :, None]
    season = centred[0]
    if denoise:
        smoothed = np.mean(
            [
                np.roll(centred, lag, axis=2)
                for lag in range(-(period // 12), period // 12 + 1)
            ],
            axis=0,
        )
        season = _denoise_seasonality(*smoothed) + _denoise_seasonality(
            *(centred - smoothed)
        )
    return np.vstack([means[0], (means[1] - means[0]) / period, season.T])


def _denoise_seasonality(
    first_cycle: np.ndarray, second_cycle: np.ndarray
) -> np.ndarray:
    """Average two cycles and shrink the result by the ratio of their covariance to its variance.

    This stops a one-off bulk order from being treated as seasonality, while preserving a pattern that repeats exactly.
    """
    mean = (first_cycle + second_cycle) / 2
    covariance = (first_cycle * second_cycle).sum(axis=1)
    variance = (mean * mean).sum(axis=1)
    return (
        mean
        * np.divide(
            covariance, variance, out=np.zeros(len(mean)), where=covariance > 0
        )[:, None]
    )


def build_penalty_matrix(period: int) -> np.ndarray:
    """Build the matrix P of the penalty c'Pc on a correction c to the initial state. The level is not penalised."""
    penalty = np.zeros((2 + period, 2 + period))
    penalty[TREND, TREND] = TREND_PRICE
    if period:
        phase_diff = (
            2 * np.pi * np.subtract.outer(np.arange(period), np.arange(period)) / period
        )
        harmonics = np.cos(phase_diff) + np.cos(2 * phase_diff)
        penalty[SEASON, SEASON] = np.linalg.inv(
            np.eye(period) / WEEK_PRICE + harmonics / WAVE_PRICE
        )
    return penalty


def _build_design_matrices(
    num_weeks: int, state_size: int, params: np.ndarray
) -> np.ndarray:
    """Return the decrease in residual per unit of initial state, indexed by parameter set, week and state component."""
    num_candidates = params.shape[1]
    zero_series = PaddedSeries(
        np.zeros((num_candidates, num_weeks)), np.full(num_candidates, num_weeks)
    )
    unit_states = np.repeat(np.eye(state_size)[:, None, :], num_candidates, axis=1)
    return np.ascontiguousarray(
        -compute_residuals(zero_series, unit_states, params[:, :, None]).transpose(
            1, 0, 2
        )
    )


def _solve_normal_equations(
    design: np.ndarray, residuals: np.ndarray, penalty: np.ndarray | float
) -> np.ndarray:
    """Solve a batch of normal equations. A tiny ridge term selects the smallest of equally good solutions."""
    gram = design.mT @ design
    ridge = np.eye(gram.shape[-1]) * (1e-10 + 1e-13 * gram)
    return np.linalg.solve(gram + ridge + penalty, design.mT @ residuals)


def _group_by_length(series: PaddedSeries) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (length, np.flatnonzero(series.lengths == length))
        for length in np.unique(series.lengths)
    )


def fit_initial_state(
    series: PaddedSeries,
    state: np.ndarray,
    params: np.ndarray,
    penalty: np.ndarray | float = 0.0,
) -> np.ndarray:
    """Fit each series' initial state by penalised least squares, given its own smoothing parameters.

    Only deviations from ``state`` are penalised, so the squared error never increases. The seasonal terms are centred
    on zero, which does not affect forecasts.
    """
    design = _build_design_matrices(series.lengths[0], len(state), params)
    residuals = compute_residuals(
        series, state[..., None], params[..., None]
    ).transpose(1, 0, 2)
    fitted = state.copy()
    for length, rows in _group_by_length(series):
        group_residuals = np.ascontiguousarray(residuals[rows, :length])
        fitted[:, rows] += _solve_normal_equations(
            design[rows, :length], group_residuals, penalty
        )[..., 0].T
    seasonal_mean = sum(fitted[SEASON]) / max(len(fitted[SEASON]), 1)
    fitted[LEVEL] += seasonal_mean
    fitted[SEASON] -= seasonal_mean
    return fitted


def compute_min_sse(
    series: PaddedSeries, state: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Return the minimum sum of squared errors over all initial states, for each series and grid point.

    Series of equal length share the same linear system at a grid point, so it is solved once per length.
    """
    min_sse = np.empty((len(series.table), grid.shape[1]))
    for offset in range(0, grid.shape[1], CANDIDATES_PER_BATCH):
        batch = slice(offset, offset + CANDIDATES_PER_BATCH)
        candidates = np.repeat(grid[:, None, batch], len(series.table), axis=1)
        design = _build_design_matrices(series.lengths[0], len(state), grid[:, batch])
        residuals = compute_residuals(
            series, repeat_per_candidate(state, candidates), candidates
        ).transpose(2, 0, 1)
        for length, rows in _group_by_length(series):
            x = design[:, :length]
            y = np.ascontiguousarray(residuals[:, :length, rows])
            min_sse[rows, batch] = (
                np.square(y - x @ _solve_normal_equations(x, y, 0.0)).sum(axis=1).T
            )
    return min_sse
