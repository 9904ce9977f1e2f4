"""Check forecasts against a per-series reference implementation, expected invariants and holdout weeks."""

import math
import random
from decimal import Decimal
from itertools import product
from statistics import fmean, median, pstdev

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.support import run_sql, sale, make_star, collect_sorted, week_start
from tillsight.functions import smoothing
from tillsight.operators import forecasting
from tillsight.plans import demand, demand_sql
from tillsight.plans.common_sql import WEEKLY_PRODUCT_STORE_SALES


def make_weekly_sales_star(spark, *series):
    """Build a star schema where ``series[i]`` gives the units sold of product ``i`` in consecutive weeks."""
    entries = (
        (key, week, units)
        for key, values in enumerate(series)
        for week, units in enumerate(values)
    )
    sales = [
        sale(week_start(week), product=key, quantity=units)
        for key, week, units in entries
    ]
    return make_star(spark, sales)


def read_weekly_series(folder):
    query = f"""SELECT product_key, list(net_units ORDER BY week_start) AS units
        FROM ({demand_sql.WEEKLY_SERIES}) GROUP BY 1"""
    return {
        row["product_key"]: row["units"] for row in run_sql(folder, query).to_pylist()
    }


def reference_smoothing(values, alpha, beta, phi, gamma=None):
    """Return the SSE and eight forecasts from component-form exponential smoothing, seasonal if ``gamma`` is set."""
    if gamma is None:
        level, trend, season = fmean(values[:10]), 0, [0] * 52
    else:
        level = fmean(values[:52])
        trend, season = (fmean(values[52:104]) - level) / 52, [
            value - level for value in values[:52]
        ]
    sse = 0
    for value in values:
        predicted_level = level + phi * trend
        sse += (value - predicted_level - season[-52]) ** 2
        previous_level, level = (
            level,
            alpha * (value - season[-52]) + (1 - alpha) * predicted_level,
        )
        trend = beta * (level - previous_level) + (1 - beta) * phi * trend
        season.append(
            0
            if gamma is None
            else gamma * (value - predicted_level) + (1 - gamma) * season[-52]
        )
    damping_sums = (
        sum(phi**step for step in range(1, horizon + 2)) for horizon in range(8)
    )
    return sse, [
        np.maximum(level + damping * trend + season[horizon - 52], 0)
        for horizon, damping in enumerate(damping_sums)
    ]


def test_gaps_are_filled_within_each_series_only(spark):
    star = make_star(
        spark,
        [
            sale(week_start(0), quantity=5),
            sale(week_start(2), quantity=-2),
            sale(week_start(9), product=2),
        ],
    )
    assert collect_sorted(demand.weekly_demand_series(spark, star)) == [
        (1, week_start(0), 5, False),
        (1, week_start(1), 0, True),
        (1, week_start(2), -2, False),
        (2, week_start(9), 1, False),
    ]


def test_forecasts_continue_constant_and_periodic_series(spark):
    cycle = random.Random(1).choices(range(1, 90), k=52)
    star = make_weekly_sales_star(
        spark, [7], [4] * 103, [4] * 104, [-3] * 20, cycle * 2, (cycle * 3)[:130]
    )
    rows = collect_sorted(demand.catalogue_forecast(spark, star))
    forecasts = [[row[4] for row in rows if row[0] == key] for key in range(6)]
    assert forecasts == [[7] * 8, [4] * 8, [4] * 8, [0] * 8, cycle[:8], cycle[26:34]]
    assert [row[1] for row in rows if row[0] == 0] == [
        week_start(horizon) for horizon in range(1, 9)
    ]
    assert {row[2:4] for row in rows if row[0] in (1, 2)} == {
        (103, "Double Exp (Trend-only)"),
        (104, "Holt-Winters"),
    }


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-50, 5000), min_size=1, max_size=14),
        min_size=2,
        max_size=6,
    )
)
def test_fit_is_independent_of_other_series_in_batch(series):
    batch_fits = smoothing.fit_batch(pa.array(series), period=4).to_pylist()
    assert batch_fits == [
        smoothing.fit_batch(pa.array([values]), period=4)[0].as_py()
        for values in series
    ]


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_seasonal_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    series = read_weekly_series(source)
    fits = demand.seasonal_model_fit(spark, source).collect()
    assert {(f.product_key, f.history_weeks) for f in fits} == {
        (k, len(v)) for k, v in series.items() if len(v) >= 104
    }
    for fit in fits:
        values = series[fit.product_key]
        sse, forecasts = reference_smoothing(
            values, fit.alpha, fit.beta, fit.phi, fit.gamma
        )
        assert (fit.sse, fit.next_week_units) == pytest.approx(
            (sse, forecasts[0]), abs=1e-8
        )
        grid = product(
            smoothing.ALPHAS, smoothing.BETAS, smoothing.PHIS, smoothing.GAMMAS
        )
        assert fit.sse <= min(
            reference_smoothing(values, *candidate)[0] for candidate in grid
        ) * (1 + 1e-12)


@pytest.mark.parametrize("folder", ["small", "awkward"])
def test_store_fits_match_reference_and_are_no_worse_than_grid_search(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    weekly_pdf = run_sql(source, WEEKLY_PRODUCT_STORE_SALES).to_pandas()
    weekly_pdf["back"] = [
        (weekly_pdf.week_start.max() - start).days // 7
        for start in weekly_pdf.week_start
    ]
    groups = weekly_pdf.groupby(["product_key", "store_key"])
    units_by_key = {
        key: dict(zip(rows.back, rows.net_units))
        for key, rows in groups
        if rows.net_units.sum() > 0
    }
    fits = demand.store_trend_forecast(spark, source).collect()
    assert sorted(fit[:2] for fit in fits) == sorted(units_by_key)
    for fit in fits:
        values = [
            units_by_key[fit[:2]].get(weeks_ago, 0)
            for weeks_ago in range(max(units_by_key[fit[:2]]), -1, -1)
        ]
        sse, forecasts = reference_smoothing(values, fit.alpha, fit.beta, fit.phi)
        assert fit.history_weeks == len(values)
        assert (fit.sse, fit.forecast_8w) == pytest.approx(
            (sse, sum(forecasts)), abs=1e-8
        )
        grid = product(smoothing.ALPHAS, smoothing.BETAS, smoothing.PHIS)
        assert fit.sse <= min(
            reference_smoothing(values, *candidate)[0] for candidate in grid
        ) * (1 + 1e-12)


def test_fit_sse_is_within_half_a_percent_of_dense_grid_search(medium):
    series = list(read_weekly_series(medium).values())[::4]
    for values, fit in zip(
        series,
        smoothing.fit_batch(pa.array(series), 52, smoothing.START_TEXTBOOK).to_pylist(),
    ):
        axes = [
            np.geomspace(0.01, 1, 22),
            np.linspace(0, 1, 9) ** 2,
            np.linspace(0.8, 0.98, 5),
        ]
        axes += [np.linspace(0, 1, 6) ** 2] if len(values) >= 104 else []
        assert (
            fit["sse"]
            <= 1.005 * np.min(reference_smoothing(values, *np.meshgrid(*axes))[0])
            + 1e-9
        )


def test_prediction_intervals_use_full_training_history(spark):
    star = make_weekly_sales_star(spark, [50] * 60 + [0] * 30 + [0] * 8)
    assert set(
        collect_sorted(
            demand.forecast_intervals(spark, star), "lower_units", "upper_units"
        )
    ) == {(0, 50)}


def test_stored_models_forecast_without_refitting(spark, small, warehouse):
    fits = demand.seasonal_model_fit(spark, small, warehouse.root).collect()
    series = read_weekly_series(small)
    forecast_df = forecasting.forecast_future_weeks(
        warehouse.table("seasonal_models").read()
    )
    actual = [
        float(units)
        for _, _, units in collect_sorted(
            forecast_df, "product_key", "week_start", "forecast_units"
        )
    ]
    forecasts = (
        reference_smoothing(
            series[fit.product_key], fit.alpha, fit.beta, fit.phi, fit.gamma
        )[1]
        for fit in sorted(fits)
    )
    expected = [units for forecast in forecasts for units in forecast]
    assert actual == pytest.approx(expected, abs=0.00501)


def test_export_contains_best_seller_history_and_forecast(spark, awkward, warehouse):
    export_df = demand.demand_forecast_export(spark, awkward, warehouse.root)
    best_seller_keys = run_sql(awkward, demand_sql.BEST_SELLERS)[
        "product_key"
    ].to_pylist()
    series = read_weekly_series(awkward)
    rows = collect_sorted(export_df)
    forecasts = collect_sorted(demand.catalogue_forecast(spark, awkward))
    assert {row[0] for row in rows} == set(best_seller_keys)
    for key in best_seller_keys:
        expected = [("actual", units) for units in series[key]] + [
            ("forecast", f[4]) for f in forecasts if f[0] == key
        ]
        assert [row[2:4] for row in rows if row[0] == key] == expected

    (export_path,) = warehouse.export("forecast_handoff").locations()
    for _ in range(2):
        assert collect_sorted(
            demand.forecast_csv_load(spark, export_path, warehouse.root)
        ) == [tuple(None if value == "" else value for value in row) for row in rows]


@pytest.mark.parametrize(
    "job", [demand.demand_forecast_export, demand.forecast_backtest]
)
def test_preserves_empty_description(spark, job):
    star = make_star(
        spark, [sale(week_start(0)), sale(week_start(9))], dim_product=[(1, " 007", "")]
    )
    assert set(collect_sorted(job(spark, star), "stock_code", "description")) == {
        (" 007", "")
    }


def test_backtest_reports_fold_count_and_model_used(spark, warehouse):
    star = make_weekly_sales_star(
        spark,
        *([1] * length for length in (5, 6, 14, 107, 108, 124)),
        [10, 10, 12, 6, 1, 1],
    )
    scores_df = demand.forecast_backtest(spark, star, warehouse.root)
    trend_model = "Double Exp (Trend-only)"
    assert collect_sorted(
        scores_df,
        "product_key",
        "model_used",
        "avg_naive_mae",
        "beat_wins",
        "beat_total",
    ) == [
        (1, trend_model, 0, 0, 1),
        (2, trend_model, 0, 0, 2),
        (3, trend_model, 0, 0, 3),
        (4, "Mixed", 0, 0, 3),
        (5, "Holt-Winters", 0, 0, 3),
        (6, trend_model, Decimal(3), 0, 1),
    ]
    assert warehouse.export("backtest_scores").last_load.notes == {
        "products": 6,
        "products_beating_naive": 0,
    }


def test_holdout_weeks_do_not_leak_into_forecasts(spark):
    history = random.Random(2).choices(range(40), k=110)
    star = make_weekly_sales_star(spark, history + [1] * 20, history + [900] * 20)
    oldest_fold_df = demand.catalogue_backtest(spark, star).where("fold_offset = 18")
    first, second = collect_sorted(oldest_fold_df, "forecast_1", "forecast_2")
    assert first == second
    star = make_weekly_sales_star(spark, history + [1] * 8, history + [900] * 8)
    intervals = collect_sorted(
        demand.forecast_intervals(spark, star).drop("product_key", "actual_units")
    )
    assert intervals[::2] == intervals[1::2]


def test_backtest_scores_are_averaged_over_folds(spark, awkward, warehouse):
    folds_by_product = (
        demand.catalogue_backtest(spark, awkward).toPandas().groupby("product_key")
    )
    scores = demand.forecast_backtest(spark, awkward, warehouse.root).collect()
    for score in scores:
        folds_pdf = folds_by_product.get_group(score.product_key)
        errors = (float(score.avg_model_mae), float(score.avg_naive_mae))
        assert errors == pytest.approx(
            (folds_pdf.model_mae.mean(), folds_pdf.naive_mae.mean()), abs=0.00501
        )
        assert (score.beat_wins, score.beat_total) == (
            (folds_pdf.model_mae < folds_pdf.naive_mae).sum(),
            len(folds_pdf),
        )
    num_beating_naive = sum(
        score.avg_model_mae < score.avg_naive_mae for score in scores
    )
    assert warehouse.export("backtest_scores").last_load.notes == {
        "products": 20,
        "products_beating_naive": num_beating_naive,
    }


def test_model_outperforms_naive_baseline_across_catalogue(spark, medium):
    total_model_mae, total_naive_mae = (
        demand.catalogue_backtest(spark, medium)
        .groupBy()
        .sum("model_mae", "naive_mae")
        .first()
    )
    assert total_model_mae < 0.9 * total_naive_mae


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_fold_error_metrics_match_reference(spark, request, folder):
    source = request.getfixturevalue(folder)
    series = read_weekly_series(source)
    folds = demand.catalogue_backtest(spark, source).collect()
    assert len(folds) == sum(
        len(values) - offset >= 4
        for values in series.values()
        for offset in (2, 10, 18)
    )
    for fold in folds:
        *training, actual_1, actual_2 = series[fold.product_key][: -fold.fold_offset]
        abs_errors = abs(fold.forecast_1 - actual_1), abs(fold.forecast_2 - actual_2)
        pct_errors = [
            100 * error / abs(actual)
            for error, actual in zip(abs_errors, (actual_1, actual_2))
            if actual
        ]
        assert (fold.train_weeks, fold.actual_1, fold.actual_2) == (
            len(training),
            actual_1,
            actual_2,
        )
        assert (fold.model_mae, fold.model_rmse) == pytest.approx(
            (fmean(abs_errors), math.hypot(*abs_errors) / math.sqrt(2))
        )
        assert fold.model_mape == (
            pytest.approx(fmean(pct_errors)) if pct_errors else None
        )
        assert fold.naive_mae == fmean(
            [abs(actual_1 - training[-1]), abs(actual_2 - training[-1])]
        )


def test_catalogue_forecasts_are_on_the_scale_of_recent_demand(spark, medium):
    forecasts = dict(
        collect_sorted(
            demand.catalogue_forecast(spark, medium)
            .groupBy("product_key")
            .avg("forecast_units")
        )
    )
    recent_means = {
        key: fmean(values[-8:]) for key, values in read_weekly_series(medium).items()
    }
    assert (
        0.7
        < median(
            float(forecasts[key]) / mean
            for key, mean in recent_means.items()
            if mean > 0
        )
        < 1.3
    )


def test_prediction_intervals_have_expected_coverage_and_width(spark, medium):
    series = {
        key: values
        for key, values in read_weekly_series(medium).items()
        if len(values) >= 34
    }
    intervals_pdf = (
        demand.forecast_intervals(spark, medium)
        .orderBy("product_key", "week_start")
        .toPandas()
    )
    assert list(intervals_pdf.actual_units) == [
        max(units, 0) for key in sorted(series) for units in series[key][-8:]
    ]
    assert (
        intervals_pdf.lower_units >= 0
    ).all() and intervals_pdf.forecast_units.between(
        intervals_pdf.lower_units, intervals_pdf.upper_units
    ).all()
    assert (
        0.72
        <= intervals_pdf.actual_units.between(
            intervals_pdf.lower_units, intervals_pdf.upper_units
        ).mean()
        <= 0.94
    )
    assert (intervals_pdf.upper_units - intervals_pdf.lower_units).mean() < 2.6 * fmean(
        pstdev(v[:-8]) for v in series.values()
    )


def test_intermittent_forecast_divides_demand_size_by_interval(spark):
    star = make_weekly_sales_star(spark, [6, 0, 0] * 5, [6] * 9, [6])
    assert collect_sorted(demand.intermittent_demand_forecast(spark, star)) == [
        (0, 1, 5, 3, 6, 3, 2)
    ]


@pytest.mark.parametrize(
    "job",
    [
        demand.demand_forecast_export,
        demand.forecast_backtest,
        demand.catalogue_forecast,
        demand.catalogue_backtest,
        demand.seasonal_model_fit,
        demand.store_trend_forecast,
        demand.forecast_intervals,
    ],
)
def test_empty_input_returns_no_rows(spark, blank, job):
    assert job(spark, blank).collect() == []
