"""A one-week-ahead demand model pooled across all products, so that short series benefit from longer ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import floor_at_zero, ratio
from tillsight.models.regression import fit_and_predict
from tillsight.operators.joins import with_summary
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import StoredModel

TEST_WEEKS = 8
MIN_HISTORY_WEEKS = 8
TRAILING_WINDOW_WEEKS = (4, 13, 52)


def _with_trailing_means(series: DataFrame) -> tuple[DataFrame, list[str]]:
    """Add trailing means over the preceding weeks and return the DataFrame and the feature column names.

    The ``typical_*`` features square the mean of square roots to dampen bulk orders. Each mean is computed from
    the difference of two running sums, because a sliding window frame would be re-aggregated for every week.
    """
    product_window = Window.partitionBy("product_key").orderBy("week_start")
    preceding_window = product_window.rowsBetween(Window.unboundedPreceding, -1)
    demand = floor_at_zero("net_units")
    cumulative = series.withColumns(
        {
            "naive_units": F.lag("net_units").over(product_window),
            "weeks_before": F.count("*").over(preceding_window),
            "units_before": F.sum(demand).over(preceding_window),
            "roots_before": F.sum(F.sqrt(demand)).over(preceding_window),
        }
    )

    def trailing_mean(running_sum_col: str, num_weeks: int) -> Column:
        lagged_sum = F.coalesce(
            F.lag(running_sum_col, num_weeks).over(product_window), F.lit(0)
        )
        return ratio(
            F.col(running_sum_col) - lagged_sum,
            F.least("weeks_before", F.lit(num_weeks)),
        )

    features = {
        f"mean_{weeks}w": trailing_mean("units_before", weeks)
        for weeks in TRAILING_WINDOW_WEEKS
    }
    features |= {
        f"typical_{weeks}w": trailing_mean("roots_before", weeks) ** 2
        for weeks in TRAILING_WINDOW_WEEKS
    }
    return cumulative.withColumns(features).drop("units_before", "roots_before"), list(
        features
    )


def predict_next_week(series: DataFrame, model_store: StoredModel) -> DataFrame:
    """Train on the gap-filled weekly series before the test period, then predict each test week one week ahead."""
    features_df, feature_cols = _with_trailing_means(series)
    weekly_df = materialize(features_df)
    last_training_week = weekly_df.agg(
        F.date_sub(F.max("week_start"), 7 * TEST_WEEKS).alias("last_training_week")
    )
    eligible_df = with_summary(weekly_df, last_training_week).filter(
        F.col("weeks_before") >= MIN_HISTORY_WEEKS
    )
    is_test = F.col("week_start") > F.col("last_training_week")
    train_df = eligible_df.filter(~is_test).withColumn(
        "label", F.col("net_units").cast("double")
    )
    return fit_and_predict(
        train_df, eligible_df.filter(is_test), feature_cols, "gaussian", model_store
    ).select(
        "product_key",
        "week_start",
        F.col("net_units").alias("actual_units"),
        "naive_units",
        floor_at_zero(F.coalesce("prediction", feature_cols[0])).alias(
            "predicted_units"
        ),
    )
