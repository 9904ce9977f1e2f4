"""Jobs that use approximate algorithms, trading a small, bounded error for much lower compute cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import sketches
from tillsight.operators.joins import (
    filter_known_dates,
    exclude_anonymous_sales,
    exclude_returns,
    filter_purchases,
    inner_join_dimensions,
)
from tillsight.operators.similarity import find_similar_customers
from tillsight.sources.star import Source, open_star
from tillsight.sources.warehouse import Warehouse


def active_customers_approx(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Persist a sketch per store and day, and estimate distinct buyers over rolling 7-, 28- and 365-day windows."""
    star = open_star(spark, source)
    daily_sketches_df = inner_join_dimensions(
        sketches.daily_buyer_sketches(filter_purchases(star.sales, star.dates)),
        star.stores,
    )
    return sketches.rolling_distinct_buyers(
        Warehouse(spark, warehouse)
        .table("daily_buyer_sketches")
        .replace(daily_sketches_df)
        .read()
    )


def monthly_overlap_approx(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Persist a sketch per month, and estimate the buyer overlap between each pair of months."""
    star = open_star(spark, source)
    monthly_sketches_df = sketches.monthly_buyer_sketches(
        filter_purchases(star.sales, star.dates)
    )
    return sketches.monthly_overlap(
        Warehouse(spark, warehouse)
        .table("monthly_buyer_sketches")
        .replace(monthly_sketches_df)
        .read()
    )


def invoice_value_quantiles_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the monthly median and upper percentiles of order value, which show skew that a mean would hide."""
    star = open_star(spark, source)
    return sketches.order_value_quantiles(
        filter_known_dates(exclude_returns(star.sales), star.dates)
    )


def similar_customers_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers who buy nearly the same products, such as branches of one chain or duplicate accounts."""
    star = open_star(spark, source)
    customer_products_df = (
        exclude_anonymous_sales(exclude_returns(star.sales))
        .select("customer_key", "product_key")
        .distinct()
    )
    return find_similar_customers(
        inner_join_dimensions(customer_products_df, star.customers, star.products)
    )
