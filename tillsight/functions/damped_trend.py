"""Additive damped-trend exponential smoothing recursion (Gardner and McKenzie, 1985), vectorised across series.

With the one-step error ``e = value - (level + phi * trend + season)``, each week updates::

    level += phi * trend + alpha * e
    trend  = phi * trend + alpha * beta * e
    season += gamma * e

Candidate arrays have shape (parameter, series, candidate), with parameters ordered alpha, beta, gamma, phi.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The first axis of a state array holds the level, the trend and then one seasonal component per week of the period.
# Non-seasonal models have no seasonal components.
LEVEL, TREND, SEASON = 0, 1, slice(2, None)


class PaddedSeries(NamedTuple):
    """A zero-padded matrix with one series per row, sorted by descending length."""

    table: np.ndarray
    lengths: np.ndarray

    def only(self, indices: np.ndarray) -> PaddedSeries:
        """Select the series at the given indices, which must be in ascending order."""
        return PaddedSeries(self.table[indices], self.lengths[indices])


def _iter_step_errors(
    series: PaddedSeries, state: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Update the state in place, yielding each week's errors for the leading rows whose series have not ended."""
    alpha, beta, gamma, phi = candidates
    level = state[LEVEL]
    trend = state[TREND]
    season = state[SEASON]
    for week in range(series.lengths[0]):
        active = slice(np.count_nonzero(series.lengths > week))
        trend[active] *= phi[active]
        level[active] += trend[active]
        error = series.table[active, week, None] - level[active]
        if len(season):
            error -= season[week % len(season), active]
            season[week % len(season), active] += gamma[active] * error
        yield error
        error *= alpha[active]
        level[active] += error
        trend[active] += beta[active] * error


def repeat_per_candidate(
    initial_state: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return a copy of each series' state for every candidate."""
    return np.repeat(initial_state[..., None], candidates.shape[2], axis=2)


def compute_sse(
    series: PaddedSeries, initial_state: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sum of squared errors and final state by series and candidate, given one initial state per series."""
    sse = np.zeros(candidates.shape[1:])
    state = repeat_per_candidate(initial_state, candidates)
    for error in _iter_step_errors(series, state, candidates):
        sse[: len(error)] += error * error
    return sse, state


def compute_residuals(
    series: PaddedSeries, initial_states: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Return residuals with shape (week, series, candidate), given one initial state per series and candidate."""
    residuals = np.zeros((series.lengths[0], *initial_states.shape[1:]))
    for week, error in enumerate(
        _iter_step_errors(series, initial_states.copy(), candidates)
    ):
        residuals[week, : len(error)] = error
    return residuals
