"""Forecast backtesting on held-out weeks against a naive baseline that repeats the last training week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.dates import add_weeks
from tillsight.functions.numbers import (
    array_sum,
    divide_half_even,
    floor_at_zero,
    round_half_even,
)
from tillsight.operators.forecasting import (
    HORIZON,
    SEASON_WEEKS,
    forecast_units_at,
    fit_models,
)

# Each fold ends this many weeks before the end of its series and uses its last two weeks as the test set.
FOLD_OFFSETS = (2, 10, 18)
TEST_WEEKS = 2


def validate_fold_offsets(offsets: Sequence[int]) -> None:
    """Raise ``ValueError`` unless the offsets are one or more distinct, non-negative integers."""
    if (
        not offsets
        or len(set(offsets)) < len(offsets)
        or not all(isinstance(n, int) and n >= 0 for n in offsets)
    ):
        raise ValueError(
            f"Fold offsets must be different whole numbers from 0, not {offsets!r}"
        )


def rolling_origin_folds(
    series: DataFrame,
    offsets: Sequence[int] = FOLD_OFFSETS,
    test_weeks: int = TEST_WEEKS,
    min_train_weeks: int = 2,
) -> DataFrame:
    """Return one row per series and ``fold_offset``, split into training ``units`` and test ``actuals``.

    The model is fitted only on ``units``, which prevents data leakage from the test weeks or later.
    """
    train_weeks = F.size("units") - F.col("fold_offset") - test_weeks
    return (
        series.withColumn("fold_offset", F.explode(F.lit(list(offsets))))
        .filter(train_weeks >= min_train_weeks)
        .withColumn("actuals", F.slice("units", train_weeks + 1, test_weeks))
        .withColumn("units", F.slice("units", 1, train_weeks))
    )


def backtest_predictions(
    folds: DataFrame, period: int | None = SEASON_WEEKS
) -> DataFrame:
    """Refit on each fold's training weeks and add its ``forecasts`` for the test weeks."""
    forecasts = F.transform("actuals", lambda _, i: forecast_units_at(i + 1))
    return fit_models(folds, period).withColumn("forecasts", forecasts).drop("model")


def naive_forecast(folds: DataFrame) -> DataFrame:
    """Add ``naive_units``, the last training value. Unlike the model's forecast it may be negative."""
    return folds.withColumn("naive_units", F.element_at("units", -1))


def _array_mean(values: Column) -> Column:
    return F.try_divide(
        F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
    )


def fold_errors(predictions: DataFrame) -> DataFrame:
    """Add each fold's MAE, RMSE and MAPE, and the naive baseline's total and mean absolute error."""
    abs_errors = F.zip_with(
        "forecasts", "actuals", lambda forecast, actual: F.abs(forecast - actual)
    )
    pct_errors = F.zip_with(
        abs_errors,
        "actuals",
        lambda error, actual: F.try_divide(100 * error, F.abs(actual)),
    )
    naive_total_error = array_sum(
        F.transform("actuals", lambda actual: F.abs(actual - F.col("naive_units")))
    )
    return naive_forecast(predictions).withColumns(
        {
            "model_mae": _array_mean(abs_errors),
            "model_rmse": F.sqrt(
                _array_mean(F.transform(abs_errors, lambda error: error * error))
            ),
            "model_mape": _array_mean(F.array_compact(pct_errors)),
            "naive_miss": naive_total_error,
            "naive_mae": naive_total_error / F.size("actuals"),
        }
    )


def backtest_scores(errors: DataFrame) -> DataFrame:
    """Return each product's MAEs to two decimals and the number of folds where the model strictly beats the baseline.

    ``model_used`` is ``Mixed`` if the folds used different models.
    """
    is_single_model = F.min("model_used") == F.max("model_used")
    naive_mae = divide_half_even(F.sum("naive_miss"), F.sum(F.size("actuals")), 2)
    return errors.groupBy("product_key").agg(
        F.when(is_single_model, F.min("model_used"))
        .otherwise("Mixed")
        .alias("model_used"),
        round_half_even(F.avg("model_mae"), 2)
        .cast("decimal(18,2)")
        .alias("avg_model_mae"),
        naive_mae.cast("decimal(18,2)").alias("avg_naive_mae"),
        F.count_if(F.col("model_mae") < F.col("naive_mae")).alias("beat_wins"),
        F.count("*").alias("beat_total"),
    )


def backtest_summary(scores: DataFrame) -> DataFrame:
    """Return one row counting the products tested and those whose rounded model MAE is below the baseline's."""
    return scores.agg(
        F.count("*").alias("products"),
        F.count_if(F.col("avg_model_mae") < F.col("avg_naive_mae")).alias(
            "products_beating_naive"
        ),
    )


def _weighted_quantile(sorted_entries: Column, quantile: float) -> Column:
    """Return the ``value`` of the first entry at which the cumulative ``weight`` reaches ``quantile``."""

    def accumulate(acc: Column, entry: Column) -> Column:
        updated = F.struct(
            entry["value"].alias("value"),
            (acc["weight"] + entry["weight"]).alias("weight"),
        )
        return F.when(acc["weight"] < quantile, updated).otherwise(acc)

    initial = F.struct(
        F.lit(None).cast("long").alias("value"), F.lit(0.0).alias("weight")
    )
    return F.aggregate(sorted_entries, initial, accumulate)["value"]


def holdout_intervals(
    series: DataFrame,
    coverage: float = 0.8,
    holdout_weeks: int = HORIZON,
    min_train_weeks: int = 26,
    half_life_weeks: float = 13,
) -> DataFrame:
    """Forecast each series' holdout weeks from its earlier weeks, with prediction intervals targeting ``coverage``.

    Weekly demand is mostly zeros with rare bulk orders, so a symmetric normal interval fits it poorly. The bounds
    are quantiles of all training weeks, exponentially weighted by recency and widened to include the trend forecast.
    """
    predictions = backtest_predictions(
        rolling_origin_folds(series, [0], holdout_weeks, min_train_weeks), period=None
    )
    decay = F.lit(0.5 ** (1 / half_life_weeks))
    num_weeks = F.size("units")

    def attach_weight(value: Column, index: Column) -> Column:
        weight = decay ** (num_weeks - 1 - index) * (1 - decay) / (1 - decay**num_weeks)
        return F.struct(value.alias("value"), weight.alias("weight"))

    sorted_entries = F.sort_array(F.transform("units", attach_weight))
    tail_prob = (1 - coverage) / 2
    bounds = {
        "low": _weighted_quantile(sorted_entries, tail_prob),
        "high": _weighted_quantile(F.reverse(sorted_entries), tail_prob),
    }
    intervals = predictions.withColumns(bounds)
    forecast = F.col("forecasts")[F.col("place")]
    return intervals.select(
        "*", F.posexplode("actuals").alias("place", "actual")
    ).select(
        "product_key",
        add_weeks("first_week", F.col("history_weeks") + F.col("place")).alias(
            "week_start"
        ),
        floor_at_zero("actual").alias("actual_units"),
        forecast.alias("forecast_units"),
        F.least(floor_at_zero("low"), forecast).alias("lower_units"),
        F.greatest("high", forecast).alias("upper_units"),
    )
