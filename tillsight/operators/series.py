"""Weekly demand time series.

Sales lines are aggregated by week before being collected into arrays, so a series has at most one entry per
calendar week regardless of its line count. Demand is net of returns, so a weekly value can be negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import add_weeks, period_start, week_index
from tillsight.functions.numbers import total
from tillsight.operators.joins import filter_known_dates, inner_join_dimensions

PRODUCT_KEYS = ["product_key"]
PRODUCT_STORE_KEYS = ["product_key", "store_key"]


def weekly_demand(
    sales: DataFrame, dates: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``net_units`` and ``extra_aggs`` by key and Monday-start week, skipping null keys and unknown dates."""
    valid_sales = filter_known_dates(sales.dropna(subset=list(keys)), dates)
    week_start = period_start("date_key", "week").alias("week_start")
    return valid_sales.groupBy(*keys, week_start).agg(
        total("quantity").alias("net_units"), *extra_aggs
    )


def weekly_product_demand(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute weekly demand for products in the product dimension."""
    return inner_join_dimensions(weekly_demand(sales, dates, PRODUCT_KEYS), products)


def fill_weekly_gaps(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Zero-fill the missing weeks between each series' first and last week, flagging them with ``is_gap``."""
    next_week = F.lead("week_start").over(
        Window.partitionBy(*keys).orderBy("week_start")
    )
    spans = weekly.withColumn(
        "span", F.coalesce(week_index(next_week, "week_start"), F.lit(1))
    )
    is_gap = F.col("step") > 0
    return spans.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("span") - 1))
    ).select(
        *keys,
        add_weeks("week_start", F.col("step")).alias("week_start"),
        F.when(is_gap, 0).otherwise(F.col("net_units")).alias("net_units"),
        is_gap.alias("is_gap"),
    )


def histories(weekly: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per series with ``weeks``, a sorted ``(week_start, net_units)`` array, and ``total_units``."""
    return weekly.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("week_start", "net_units"))).alias(
            "weeks"
        ),
        F.sum("net_units").alias("total_units"),
    )


def to_dense_series(
    history: DataFrame, keys: Sequence[str], end_week: Column | None = None
) -> DataFrame:
    """Return one row per series with ``first_week`` and ``units``, an array of weekly values with gaps zero-filled.

    A series ends at its own last week, or is zero-padded through ``end_week`` if given.
    """
    weeks = F.col("weeks")

    def pad_to_next_entry(week: Column, index: Column) -> Column:
        end_exclusive = F.date_add(
            week["week_start"] if end_week is None else end_week, 7
        )
        gap_weeks = (
            week_index(
                F.coalesce(F.get(weeks, index + 1)["week_start"], end_exclusive),
                week["week_start"],
            )
            - 1
        )
        return F.concat(
            F.array(week["net_units"]), F.array_repeat(F.lit(0).cast("long"), gap_weeks)
        )

    units = F.flatten(F.transform(weeks, pad_to_next_entry))
    return history.select(
        *keys, weeks[0]["week_start"].alias("first_week"), units.alias("units")
    )


def product_series(
    sales: DataFrame, dates: DataFrame, products: DataFrame
) -> DataFrame:
    """Build dense weekly demand series for products in the product dimension."""
    return to_dense_series(
        histories(weekly_product_demand(sales, dates, products), PRODUCT_KEYS),
        PRODUCT_KEYS,
    )
