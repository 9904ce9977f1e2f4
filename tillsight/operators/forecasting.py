"""Demand forecasts for any number of regular weekly series, each fitted on its own history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import add_weeks, week_index
from tillsight.functions.numbers import floor_at_zero, round_half_even, total
from tillsight.functions.smoothing import (
    START_FITTED,
    START_UNPENALISED,
    START_TEXTBOOK,
    fit_smoothing,
    predict,
)
from tillsight.operators.joins import inner_join_dimensions
from tillsight.operators.ranking import ordered_sample
from tillsight.operators.series import PRODUCT_STORE_KEYS
from tillsight.sources.scratch import materialize, repartition_across_cores

HORIZON = 8
SEASON_WEEKS = 52
SEASONAL_MODEL = "Holt-Winters"
TREND_MODEL = "Double Exp (Trend-only)"


def top_products_by_units(
    sales: DataFrame, products: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` products in the dimension by net units, including sales with no date."""
    product_units = sales.groupBy("product_key").agg(
        total("quantity").alias("net_units")
    )
    return ordered_sample(
        inner_join_dimensions(product_units, products),
        [F.desc("net_units"), "product_key"],
        n,
    )


def fit_models(
    series: DataFrame,
    period: int | None = SEASON_WEEKS,
    init_method: str = START_FITTED,
) -> DataFrame:
    """Fit a model to each row's ``units``, adding ``model``, ``model_used`` and ``history_weeks``.

    Series with at least two full cycles use the seasonal model. The trend-only model is used for shorter series or
    when ``period`` is None. The input is materialised first: it is small but compute-intensive, so a shuffle would
    leave it in too few partitions.
    """
    fitted = repartition_across_cores(materialize(series)).withColumn(
        "model", fit_smoothing("units", period, init_method)
    )
    return fitted.withColumns(
        {
            "history_weeks": F.size("units"),
            "model_used": F.when(F.size("model.season") > 1, SEASONAL_MODEL).otherwise(
                TREND_MODEL
            ),
        }
    )


def forecast_units_at(weeks_ahead: Column) -> Column:
    """Return the forecast of a fitted row's ``model`` at ``weeks_ahead``, floored at zero."""
    return floor_at_zero(predict(F.col("model"), weeks_ahead))


def forecast_total_units(horizon: int = HORIZON) -> Column:
    """Return the sum of ``forecast_units_at`` over the next ``horizon`` weeks."""
    weeks = F.sequence(F.lit(1), F.lit(horizon))
    return F.aggregate(
        weeks, F.lit(0.0), lambda acc, weeks_ahead: acc + forecast_units_at(weeks_ahead)
    )


def forecast_future_weeks(fitted: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row per fitted series and future week, with ``week_start`` and ``forecast_units`` to two decimals."""
    weeks_ahead = F.col("weeks_ahead")
    future_weeks = fitted.withColumn(
        "weeks_ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    )
    return future_weeks.withColumns(
        {
            "week_start": add_weeks(
                "first_week", F.col("history_weeks") - 1 + weeks_ahead
            ),
            "forecast_units": round_half_even(forecast_units_at(weeks_ahead), 2).cast(
                "decimal(18,2)"
            ),
        }
    ).drop("units", "model", "first_week", "weeks_ahead")


def forecast_demand(
    series: DataFrame, horizon: int = HORIZON, period: int | None = SEASON_WEEKS
) -> DataFrame:
    """Forecast every series, selecting the model by history length."""
    return forecast_future_weeks(fit_models(series, period), horizon)


def seasonal_models(series: DataFrame, period: int = SEASON_WEEKS) -> DataFrame:
    """Fit the textbook seasonal model to series with at least two full cycles, for use by ``forecast_future_weeks``."""
    return fit_models(
        series.filter(F.size("units") >= 2 * period), period, START_TEXTBOOK
    ).drop("units")


def fit_trend_models(series: DataFrame) -> DataFrame:
    """Fit the textbook trend-only model to every series, regardless of length."""
    return fit_models(series, None, START_TEXTBOOK).drop("units")


def fit_calibrated_models(series: DataFrame, period: int = SEASON_WEEKS) -> DataFrame:
    """Fit each series' initial level, trend and seasonality without a penalty, jointly with its smoothing parameters."""
    return fit_models(series, period, START_UNPENALISED).drop("units")


def actuals_and_forecast(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """Union each product's actuals and forecast into one table, labelled by ``type``."""
    actuals = series.select(
        "*", F.posexplode("units").alias("place", "quantity")
    ).select(
        "product_key",
        add_weeks("first_week", F.col("place")).alias("week_start"),
        F.lit("actual").alias("type"),
        F.col("quantity").cast("decimal(18,2)"),
    )
    return actuals.union(
        forecast.select(
            "product_key", "week_start", F.lit("forecast"), "forecast_units"
        )
    )


def filter_positive_demand_weeks(history: DataFrame) -> DataFrame:
    """Filter each ``weeks`` array to the weeks with positive net demand."""
    return history.withColumn(
        "weeks", F.filter("weeks", lambda week: week["net_units"] > 0)
    )


def croston_rates(
    history: DataFrame, alpha: float = 0.1, min_mean_gap: float = 1.32
) -> DataFrame:
    """Estimate weekly rates for intermittent demand using Croston's method (1972).

    Demand sizes and intervals are smoothed separately. A series is intermittent when its mean interval between
    weeks with positive demand exceeds ``min_mean_gap``, by default the cut-off of Syntetos, Boylan and Croston (2005).
    """
    week_starts = F.col("weeks.week_start")
    num_weeks = F.size("weeks")
    gaps = F.transform(
        F.slice(week_starts, 2, num_weeks),
        lambda week, prev_index: week_index(week, week_starts[prev_index]),
    )
    mean_gap = F.try_divide(
        week_index(F.array_max(week_starts), F.array_min(week_starts)), num_weeks - 1
    )

    def smooth_exponentially(values: Column) -> Column:
        return F.aggregate(
            values, values[0].cast("double"), lambda acc, x: acc + alpha * (x - acc)
        )

    rates = (
        filter_positive_demand_weeks(history)
        .filter(mean_gap > min_mean_gap)
        .select(
            *PRODUCT_STORE_KEYS,
            num_weeks.alias("selling_weeks"),
            mean_gap.alias("mean_gap_weeks"),
            smooth_exponentially(F.col("weeks.net_units")).alias("smoothed_size"),
            smooth_exponentially(gaps).alias("smoothed_gap"),
        )
    )
    return rates.withColumn(
        "weekly_rate", F.col("smoothed_size") / F.col("smoothed_gap")
    )
