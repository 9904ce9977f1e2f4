"""Compare fitted initial states with a reference smoothing recursion and a general least-squares solver."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.support import collect_sorted
from tests.test_forecasting import read_weekly_series, make_weekly_sales_star
from tillsight.functions import smoothing
from tillsight.functions.smoothing import (
    START_DENOISED,
    START_FITTED,
    START_UNPENALISED,
    START_TEXTBOOK,
)
from tillsight.plans import demand


def run(values, alpha, beta, gamma, phi, level, trend, season):
    """Return the one-step-ahead errors and the sum of the next eight weekly forecasts, each clipped at zero."""
    season, errors = list(season), []
    for week, value in enumerate(values):
        error = value - (level + phi * trend + season[week % len(season)])
        level, trend = (
            level + phi * trend + alpha * error,
            phi * trend + alpha * beta * error,
        )
        season[week % len(season)] = season[week % len(season)] + gamma * error
        errors.append(error)
    trend_weights = np.cumsum([phi**horizon for horizon in range(1, 9)])
    forecasts = (
        level + weight * trend + season[(len(values) + i) % len(season)]
        for i, weight in enumerate(trend_weights)
    )
    return np.array(errors), sum(np.maximum(forecast, 0) for forecast in forecasts)


def reference_min_sse(values, *params):
    """Return the minimum SSE over all initial states, solved from the errors of the zero and unit-vector states."""
    num_states = 54 if len(values) >= 104 else 2
    level, trend, *season = np.eye(num_states, num_states + 1)
    errors = run(values, *params, level, trend, season or [0])[0]
    base_errors = errors[:, -1]
    design_matrix = errors[:, :-1] - errors[:, -1:]
    return np.sum(
        (
            base_errors
            - design_matrix @ np.linalg.lstsq(design_matrix, base_errors, rcond=1e-9)[0]
        )
        ** 2
    )


def fit_series(series, init_method):
    return smoothing.fit_batch(pa.array(series), 52, init_method).to_pylist()


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_calibrated_models_match_reference_and_minimize_sse_over_grid(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    series = read_weekly_series(source)
    models = demand.demand_model_calibration(spark, source).collect()
    assert {model.product_key: model.history_weeks for model in models} == {
        key: len(v) for key, v in series.items()
    }
    for model in models:
        values = series[model.product_key]
        is_seasonal = len(values) >= 104
        assert (model.model_used == "Holt-Winters", model.gamma is not None) == (
            is_seasonal,
            is_seasonal,
        )
        assert model.start_season is None or (
            is_seasonal and len(model.start_season) == 52
        )
        params = model.alpha, model.beta, model.gamma or 0, model.phi
        errors, forecast_total = run(
            values,
            *params,
            model.start_level,
            model.start_trend,
            model.start_season or [0]
        )
        assert (model.sse, model.forecast_8w) == pytest.approx(
            (errors @ errors, forecast_total), abs=1e-6
        )
        gammas = smoothing.GAMMAS if is_seasonal else [0]
        grid = list(product(smoothing.ALPHAS, smoothing.BETAS, gammas, smoothing.PHIS))
        sampled_points = grid[:9] + random.Random(model.product_key).sample(grid, 12)
        assert (
            model.sse
            <= min(reference_min_sse(values, *point) for point in sampled_points)
            * (1 + 1e-6)
            + 1e-6
        )


def test_calibration_handles_constant_series_and_empty_input(spark, blank):
    star = make_weekly_sales_star(
        spark, [7], [7] * 2, [4] * 103, [4] * 104, [-3] * 20, [0] * 120
    )
    totals = [
        total
        for _, total in collect_sorted(
            demand.demand_model_calibration(spark, star), "product_key", "forecast_8w"
        )
    ]
    assert totals == pytest.approx([56, 56, 32, 32, 0, 0], abs=1e-6)
    assert demand.demand_model_calibration(spark, blank).collect() == []


def test_recovers_known_initial_state_from_synthetic_series():
    season = np.random.default_rng(0).normal(0, 20, 52)
    season -= season.mean()
    values = 300 + 4 * np.cumsum(0.9 ** np.arange(1, 131)) + np.resize(season, 130)
    (fit,) = fit_series([values], START_UNPENALISED)
    assert [
        fit["phi"],
        fit["start_level"],
        fit["start_trend"],
        *fit["start_season"],
    ] == pytest.approx([0.9, 300, 4, *season], abs=1e-4)


def test_unpenalised_fit_is_independent_of_other_series_in_batch():
    rng = random.Random(5)
    series = [
        rng.choices([0, 0, 3, 900], k=num_weeks)
        for num_weeks in (1, 2, 2, 3, 3, 30, 104, 104, 140)
    ]
    assert fit_series(series, START_UNPENALISED) == [
        fit_series([values], START_UNPENALISED)[0] for values in series
    ]


def test_fitted_initial_state_does_not_increase_sse_or_holdout_error(medium):
    folds = [
        values[:-offset]
        for values in read_weekly_series(medium).values()
        for offset in (2, 10, 18)
    ]
    folds = [(values[:-2], values[-2:]) for values in folds if len(values) >= 4]
    sse, holdout_error = {}, {}
    for init_method in (START_TEXTBOOK, START_DENOISED, START_FITTED):
        fits = fit_series([training for training, _ in folds], init_method)
        sse[init_method] = np.array([fit["sse"] for fit in fits])
        holdout_error[init_method] = sum(
            abs(
                max(
                    fit["level"]
                    + trend_weight * fit["trend"]
                    + (fit["season"] * 2)[step],
                    0,
                )
                - actuals[step]
            )
            for fit, (_, actuals) in zip(fits, folds)
            for step, trend_weight in enumerate(
                [fit["phi"], fit["phi"] + fit["phi"] ** 2]
            )
        )
    assert (sse[START_FITTED] <= sse[START_DENOISED] * (1 + 1e-12) + 1e-9).all()
    assert sse[START_FITTED].sum() < 0.99 * sse[START_DENOISED].sum()
    assert holdout_error[START_FITTED] <= min(
        holdout_error[START_DENOISED], holdout_error[START_TEXTBOOK]
    )
