"""Fit additive damped-trend exponential smoothing to an array column and forecast from the fitted model.

The parameter search runs the recursion once per candidate, which is too slow with Spark's interpreted array
lambdas. It therefore runs in an Arrow UDF, vectorised across all series and candidates in a batch.
Forecasting from the fitted state is a plain column expression.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.functions.damped_trend import SEASON, PaddedSeries, compute_sse
from tillsight.functions.starting_states import (
    build_penalty_matrix,
    compute_min_sse,
    fit_initial_state,
    heuristic_initial_state,
)
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

# State initialisation methods.
# Heuristic based on the mean of the first weeks, or on the first seasonal cycle.
START_TEXTBOOK = "textbook"
# The same heuristic, with seasonality shrunk according to how well the first two cycles agree.
START_DENOISED = "agreed"
# Least squares, regularised towards the denoised state where the data is uninformative. Gives the best forecasts.
START_FITTED = "fitted"
# Unpenalised least squares, optimised jointly with the parameters. Gives the best in-sample fit.
START_UNPENALISED = "free"

# Coarse grid for the initial search, and parameter bounds for refining the best candidates.
ALPHAS = (0.01, 0.05, 0.1, 0.2, 0.4, 0.7)
BETAS = (0.01, 0.1, 0.3, 1)
GAMMAS = (0.01, 0.1, 0.3)
PHIS = (0.8, 0.9, 0.98)
LOWEST = (0.01, 0.0, 0.0, 0.8)
HIGHEST = (1.0, 1.0, 1.0, 0.98)
# Refinement searches over the square roots of the parameters, starting with these step sizes. It stops when even
# the smallest fraction of a step fails to reduce the error by the minimum relative gain.
FIRST_STEPS = (0.05, 0.16, 0.1, 0.02)
SMALLEST_FRACTION = 1 / 16
LEAST_GAIN = 1e-5
# Smaller differences in squared error are floating-point noise, e.g. when a short series is fitted exactly.
ERROR_TOLERANCE = 1e-9

SERIES_PER_CHUNK = 256
SCALAR_FIELDS = (
    "alpha",
    "beta",
    "gamma",
    "phi",
    "sse",
    "level",
    "trend",
    "start_level",
    "start_trend",
)
SEASONAL_FIELDS = ("season", "start_season")


def fit_smoothing(
    units: Column | str, period: int | None, init_method: str = START_FITTED
) -> Column:
    """Fit a non-empty series by minimising one-step squared error, using one of the four ``START_*`` methods.

    Series with at least two full cycles of ``period`` weeks get a seasonal model. Shorter series, or all series
    if there is no period, get a trend-only model whose season is ``[0]``. The result contains the parameters,
    ``sse``, and the final and initial ``level``, ``trend`` and ``season``. The final ``season`` begins with the
    week after the series ends.
    """
    if init_method not in (
        START_TEXTBOOK,
        START_DENOISED,
        START_FITTED,
        START_UNPENALISED,
    ):
        raise ValueError(f"Unknown start {init_method!r}")
    fields = [
        *(f"{name}: double" for name in SCALAR_FIELDS),
        *(f"{name}: array<double>" for name in SEASONAL_FIELDS),
    ]

    def fit(column: pa.Array) -> pa.Array:
        return fit_batch(column, period, init_method)

    return F.arrow_udf(fit, f"struct<{', '.join(fields)}>")(units)


def predict(model: Column, weeks_ahead: Column) -> Column:
    """Forecast the value ``weeks_ahead`` (1 or more) weeks after the end of the fitted series."""
    phi, season = model["phi"], model["season"]
    damped_weeks = phi * (1 - F.pow(phi, weeks_ahead)) / (1 - phi)
    return (
        model["level"]
        + damped_weeks * model["trend"]
        + season[(weeks_ahead - 1) % F.size(season)]
    )


def fit_batch(
    column: pa.Array, period: int | None, init_method: str = START_FITTED
) -> pa.StructArray:
    """Fit each series in an Arrow list array. Each result is independent of the other series in the batch."""
    lengths = column.value_lengths().to_numpy()
    values = column.flatten().to_numpy().astype(float)
    value_offsets = np.cumsum(lengths) - lengths
    season_lengths = (
        np.where(lengths >= 2 * period, period, 0) if period else np.zeros_like(lengths)
    )
    scalars = np.empty((len(SCALAR_FIELDS), len(lengths)))
    seasons = np.zeros((len(SEASONAL_FIELDS), len(lengths), period or 1))
    longest_first = np.argsort(-lengths)
    for season_length in np.unique(season_lengths):
        group_rows = longest_first[season_lengths[longest_first] == season_length]
        for rows in np.array_split(group_rows, -(-len(group_rows) // SERIES_PER_CHUNK)):
            weeks = np.arange(lengths[rows[0]])
            padded = np.where(
                weeks < lengths[rows, None],
                values.take(value_offsets[rows, None] + weeks, mode="clip"),
                0,
            )
            scalars[:, rows], seasons[:, rows, :season_length] = _fit(
                PaddedSeries(padded, lengths[rows]), season_length, init_method
            )
    sizes = np.maximum(season_lengths, 1)
    offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
    valid_mask = np.arange(period or 1) < sizes[:, None]
    season_arrays = (
        pa.ListArray.from_arrays(offsets, season[valid_mask]) for season in seasons
    )
    return pa.StructArray.from_arrays(
        [*scalars, *season_arrays], [*SCALAR_FIELDS, *SEASONAL_FIELDS]
    )


def _fit(
    series: PaddedSeries, season_length: int, init_method: str
) -> tuple[np.ndarray, np.ndarray]:
    """Fit series with the same season length and return their ``SCALAR_FIELDS`` and ``SEASONAL_FIELDS`` values."""
    initial_state = heuristic_initial_state(
        series, season_length, denoise=init_method != START_TEXTBOOK
    )
    grid = np.array(
        list(product(ALPHAS, BETAS, GAMMAS if season_length else (0.0,), PHIS))
    ).T
    if init_method == START_UNPENALISED:
        params, initial_state = _optimise_parameters_and_state(
            series, initial_state, grid
        )
    else:
        params = _optimise_parameters(series, initial_state, grid)
    if init_method == START_FITTED:
        initial_state = fit_initial_state(
            series, initial_state, params, build_penalty_matrix(season_length)
        )

    sse, final_state = (
        result[..., 0]
        for result in compute_sse(series, initial_state, params[..., None])
    )
    next_season = np.take_along_axis(
        final_state[SEASON].T,
        (series.lengths[:, None] + np.arange(season_length)) % max(season_length, 1),
        axis=1,
    )
    return np.vstack(
        [params, sse, final_state[: SEASON.start], initial_state[: SEASON.start]]
    ), np.stack([next_season, initial_state[SEASON].T])


def _optimise_parameters(
    series: PaddedSeries, initial_state: np.ndarray, grid: np.ndarray
) -> np.ndarray:
    """Refine the best grid points for a fixed initial state and return the parameters with the lowest error.

    Low and high beta values often lead to different local minima, so the best point in each group is refined.
    """
    indices = np.arange(len(series.table))
    sse = compute_sse(
        series, initial_state, np.repeat(grid[:, None, :], len(indices), axis=1)
    )[0]
    is_low_beta = grid[1] == BETAS[0]
    repeated_indices = np.repeat(indices, 2)
    initial_params = np.stack(
        [
            grid[:, mask][:, sse[:, mask].argmin(axis=1)]
            for mask in (is_low_beta, ~is_low_beta)
        ],
        axis=2,
    )
    refined = _pattern_search(
        series.only(repeated_indices),
        initial_state[:, repeated_indices],
        initial_params.reshape(4, -1),
    ).reshape(initial_params.shape)
    return refined[
        :, indices, compute_sse(series, initial_state, refined)[0].argmin(axis=1)
    ]


def _optimise_parameters_and_state(
    series: PaddedSeries, state_guess: np.ndarray, grid: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Optimise the initial state and parameters by alternating minimisation.

    The search starts from the grid point with the lowest error under its own optimal initial state. Neither step
    can increase the error. A series has converged when its parameters stop changing.
    """
    sse = compute_min_sse(series, state_guess, grid)
    params = grid[
        :,
        (
            sse
            <= sse.min(axis=1, keepdims=True) * (1 + ERROR_TOLERANCE) + ERROR_TOLERANCE
        ).argmax(axis=1),
    ]
    initial_state = state_guess.copy()
    active = np.arange(len(series.table))
    while len(active):
        initial_state[:, active] = fit_initial_state(
            series.only(active), state_guess[:, active], params[:, active]
        )
        previous_params = params[:, active]
        params[:, active] = _pattern_search(
            series.only(active), initial_state[:, active], previous_params
        )
        active = active[(params[:, active] != previous_params).any(axis=0)]
    return params, initial_state


def _pattern_search(
    series: PaddedSeries, initial_state: np.ndarray, params: np.ndarray
) -> np.ndarray:
    """Refine each series' parameters by taking the best improving move, halving the step size when there is none.

    Moves change one parameter, or trade beta against alpha or phi to follow the valleys of the error surface.
    """
    axes = np.eye(4)[:, [0, 1, 2, 3] if len(initial_state[SEASON]) else [0, 1, 3]]
    directions = np.column_stack([axes, (-1, 1, 0, 0), (0, 1, 0, -1)]) * np.reshape(
        FIRST_STEPS, (4, 1)
    )
    moves = np.hstack([np.zeros((4, 1)), directions, -directions])[:, None, :]
    lower_bounds, upper_bounds = (
        np.reshape(bound, (4, 1, 1)) for bound in (LOWEST, HIGHEST)
    )
    params, step_scales = params.copy(), np.ones(params.shape[1])
    while len(active := np.flatnonzero(step_scales >= SMALLEST_FRACTION)):
        sqrt_params = np.maximum(
            np.sqrt(params[:, active, None]) + moves * step_scales[active, None], 0
        )
        candidates = np.clip(sqrt_params**2, lower_bounds, upper_bounds)
        sse = compute_sse(series.only(active), initial_state[:, active], candidates)[0]
        improved = sse.min(axis=1) < sse[:, 0] * (1 - LEAST_GAIN) - ERROR_TOLERANCE
        params[:, active[improved]] = candidates[
            :, improved, sse[improved].argmin(axis=1)
        ]
        step_scales[active[~improved]] /= 2
    return params
