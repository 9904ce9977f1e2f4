"""Jobs that forecast weekly net demand and backtest the forecasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import backtest, forecasting
from tillsight.operators.inventory import (
    filter_active_pairs,
    build_product_store_histories,
)
from tillsight.operators.joins import attach_product_labels, with_summary
from tillsight.operators.series import (
    PRODUCT_KEYS,
    PRODUCT_STORE_KEYS,
    fill_weekly_gaps,
    product_series,
    weekly_product_demand,
    to_dense_series,
)
from tillsight.schemas import ANALYTICAL_TABLES, conform_to_schema
from tillsight.sources.csv_files import read_csv
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import CsvExport, Warehouse

BEST_SELLER_COUNT = 20
FORECAST_EXPORT_SCHEMA = ANALYTICAL_TABLES["fact_forecast"]


def _catalogue_series(star: Star) -> DataFrame:
    return product_series(star.sales, star.dates, star.products)


def _best_seller_series(star: Star, top_n: int) -> DataFrame:
    best_sellers_df = materialize(
        forecasting.top_products_by_units(star.sales, star.products, top_n)
    )
    return product_series(star.sales, star.dates, best_sellers_df)


def fact_forecast(
    star: Star, top_n: int = BEST_SELLER_COUNT, horizon: int = forecasting.HORIZON
) -> DataFrame:
    """Return weekly actuals and forecasts for the best sellers, with product codes and descriptions."""
    models_df = forecasting.fit_models(_best_seller_series(star, top_n))
    forecast_df = forecasting.actuals_and_forecast(
        models_df, forecasting.forecast_future_weeks(models_df, horizon)
    )
    return attach_product_labels(forecast_df, star.products)


def write_forecast_export(warehouse: Warehouse, rows: DataFrame) -> CsvExport:
    """Overwrite the forecast CSV export. The output is a single sorted file unless it is too large for one."""
    rebalanced_df = conform_to_schema(rows, FORECAST_EXPORT_SCHEMA).hint(
        "rebalance", "product_key"
    )
    return warehouse.export("forecast_handoff").replace(
        rebalanced_df.sortWithinPartitions("product_key", "week_start")
    )


def read_forecast_export(spark: SparkSession, handoff: str) -> DataFrame:
    """Read forecasts with the declared schema from a CSV file, a CSV folder or a warehouse's current export."""
    export = CsvExport(spark, handoff)
    return read_csv(
        spark,
        export.locations() if export.last_load else handoff,
        FORECAST_EXPORT_SCHEMA,
    )


def forecast_csv_load(
    spark: SparkSession, handoff: str, warehouse: str | None = None
) -> DataFrame:
    """Load a forecast CSV export into ``fact_forecast``. A missing or malformed file leaves the table unchanged."""
    return load_table(
        Warehouse(spark, warehouse),
        "fact_forecast",
        read_forecast_export(spark, handoff),
    )


def top_products_by_units(
    spark: SparkSession, source: Source, n: int = BEST_SELLER_COUNT
) -> DataFrame:
    """Return the top ``n`` products by net units. These are the products covered by the forecast export."""
    star = open_star(spark, source)
    return forecasting.top_products_by_units(star.sales, star.products, n).join(
        star.products, "product_key"
    )


def weekly_demand_series(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate invoice lines into a gap-filled weekly net demand series for each product."""
    star = open_star(spark, source)
    return fill_weekly_gaps(
        weekly_product_demand(star.sales, star.dates, star.products), PRODUCT_KEYS
    )


def demand_forecast_export(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    top_n: int = BEST_SELLER_COUNT,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast demand for the best sellers and export their actuals and forecasts as CSV."""
    forecast_df = materialize(fact_forecast(open_star(spark, source), top_n, horizon))
    write_forecast_export(Warehouse(spark, warehouse), forecast_df)
    return forecast_df


def _backtest_fold_errors(
    series_df: DataFrame, fold_offsets: Sequence[int]
) -> DataFrame:
    return backtest.fold_errors(
        backtest.backtest_predictions(
            backtest.rolling_origin_folds(series_df, fold_offsets)
        )
    )


def forecast_backtest(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    top_n: int = BEST_SELLER_COUNT,
    fold_offsets: Sequence[int] = backtest.FOLD_OFFSETS,
) -> DataFrame:
    """Backtest the best sellers' forecasts on rolling-origin holdouts, and export the scores as CSV.

    ``fold_offsets`` gives the number of weeks between the end of each holdout and the end of the series. The export
    metadata records how many products beat the naive baseline.
    """
    backtest.validate_fold_offsets(fold_offsets)
    star = open_star(spark, source)
    scores_df = backtest.backtest_scores(
        _backtest_fold_errors(_best_seller_series(star, top_n), fold_offsets)
    )
    output_cols = [*star.products.columns, *scores_df.drop("product_key").columns]
    labelled_df = materialize(
        attach_product_labels(scores_df, star.products).select(output_cols)
    )
    summary = backtest.backtest_summary(labelled_df).first().asDict()
    Warehouse(spark, warehouse).export("backtest_scores").replace(
        labelled_df, notes=summary
    )
    return labelled_df


def catalogue_forecast(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    horizon: int = forecasting.HORIZON,
) -> DataFrame:
    """Forecast every product, selecting the model by available history, and store the forecasts."""
    forecast_df = forecasting.forecast_demand(
        _catalogue_series(open_star(spark, source)), horizon
    )
    output_df = forecast_df.select(
        "product_key", "week_start", "history_weeks", "model_used", "forecast_units"
    )
    return (
        Warehouse(spark, warehouse)
        .table("catalogue_forecast")
        .replace(output_df)
        .read()
    )


def catalogue_backtest(
    spark: SparkSession,
    source: Source,
    fold_offsets: Sequence[int] = backtest.FOLD_OFFSETS,
) -> DataFrame:
    """Backtest every product and return the MAE, RMSE and MAPE of each fold."""
    backtest.validate_fold_offsets(fold_offsets)
    test_week_cols = (
        F.col(f"{prefix}s")[week_index].alias(f"{prefix}_{week_index + 1}")
        for prefix in ("actual", "forecast")
        for week_index in range(backtest.TEST_WEEKS)
    )
    return _backtest_fold_errors(
        _catalogue_series(open_star(spark, source)), fold_offsets
    ).select(
        "product_key",
        "fold_offset",
        F.col("history_weeks").alias("train_weeks"),
        *test_week_cols,
        "model_mae",
        "model_rmse",
        "model_mape",
        "naive_mae",
    )


def seasonal_model_fit(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Fit and store a seasonal model for each product with at least two years of history, and return the parameters."""
    models_df = forecasting.seasonal_models(_catalogue_series(open_star(spark, source)))
    stored_df = (
        Warehouse(spark, warehouse).table("seasonal_models").replace(models_df).read()
    )
    model_cols = (f"model.{name}" for name in ("alpha", "beta", "gamma", "phi", "sse"))
    next_week_units = forecasting.forecast_units_at(F.lit(1)).alias("next_week_units")
    return stored_df.select(
        "product_key", "history_weeks", *model_cols, next_week_units
    )


def demand_model_calibration(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Fit and store each product's model, including initial states, and return it with its eight-week forecast total.

    This gives the best in-sample fit, but it overfits with only two or three years of history. The forecasting jobs
    therefore regularise the initial states towards their heuristic values.
    """
    models_df = forecasting.fit_calibrated_models(
        _catalogue_series(open_star(spark, source))
    )
    stored_df = (
        Warehouse(spark, warehouse).table("calibrated_models").replace(models_df).read()
    )
    is_seasonal = F.col("model_used") == forecasting.SEASONAL_MODEL
    gamma, start_season = (
        F.when(is_seasonal, F.col("model")[name]).alias(name)
        for name in ("gamma", "start_season")
    )
    return stored_df.select(
        *(
            "product_key",
            "history_weeks",
            "model_used",
            "model.alpha",
            "model.beta",
            gamma,
            "model.phi",
        ),
        *("model.start_level", "model.start_trend", start_season, "model.sse"),
        forecasting.forecast_total_units().alias("forecast_8w"),
    )


def store_trend_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a trend model for each active product-store pair and return it with its eight-week forecast total."""
    star = open_star(spark, source)
    history_df = materialize(build_product_store_histories(star.sales, star.dates))
    latest_week_df = history_df.agg(
        F.max(F.array_max("weeks.week_start")).alias("latest_week")
    )
    series_df = to_dense_series(
        with_summary(filter_active_pairs(history_df), latest_week_df),
        PRODUCT_STORE_KEYS,
        F.col("latest_week"),
    )
    model_cols = (f"model.{name}" for name in ("alpha", "beta", "phi", "sse"))
    return forecasting.fit_trend_models(series_df).select(
        *PRODUCT_STORE_KEYS,
        "history_weeks",
        *model_cols,
        forecasting.forecast_total_units().alias("forecast_8w"),
    )


def forecast_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Compute 80% prediction intervals for each product and compare them with its last eight weeks of actuals."""
    return backtest.holdout_intervals(_catalogue_series(open_star(spark, source)))


def intermittent_demand_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast the weekly demand rate of product-store pairs with intermittent demand, using Croston's method."""
    star = open_star(spark, source)
    return forecasting.croston_rates(
        build_product_store_histories(star.sales, star.dates)
    )
