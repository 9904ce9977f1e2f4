"""Sales reporting jobs by period, product and country. All of them exclude returns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import trends
from tillsight.operators.joins import filter_known_dates, exclude_returns
from tillsight.session import run_concurrently
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse


def _daily_sales(star: Star) -> DataFrame:
    return trends.daily_sales(exclude_returns(star.sales), star.dates)


def fact_sales_trends(star: Star) -> dict[str, DataFrame]:
    """Build the monthly and seasonality tables from a single scan of sales, rounded to two decimal places."""
    daily_df = materialize(_daily_sales(star))
    return {
        "fact_sales_monthly": trends.monthly_growth(
            trends.monthly_sales(daily_df), digits=2
        ),
        "fact_sales_seasonality": trends.seasonality(daily_df, digits=2),
    }


def load_sales_trends(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> dict[str, DataFrame]:
    """Load ``fact_sales_monthly`` and ``fact_sales_seasonality`` together and return both by name."""
    target = Warehouse(spark, warehouse)
    tables = fact_sales_trends(open_star(spark, source))
    return dict(
        zip(
            tables,
            run_concurrently(
                spark, *(partial(load_table, target, *item) for item in tables.items())
            ),
        )
    )


def sales_monthly_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load both trend tables and return each month's revenue, units and growth."""
    return load_sales_trends(spark, source, warehouse)["fact_sales_monthly"]


def sales_seasonality_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load both trend tables and return each calendar month's revenue, with the peaks and troughs flagged."""
    return load_sales_trends(spark, source, warehouse)["fact_sales_seasonality"]


def daily_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate line count, revenue and units per trading day."""
    return _daily_sales(open_star(spark, source)).filter(F.col("date_key").isNotNull())


def quarterly_sales_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate revenue and units per quarter, with quarter-over-quarter and year-over-year growth."""
    return trends.quarterly_growth(
        trends.quarterly_sales(_daily_sales(open_star(spark, source)))
    )


def top_products_by_revenue(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top ``n`` product labels by revenue, with their share of total revenue."""
    star = open_star(spark, source)
    return trends.top_n_by_revenue(
        trends.product_revenue(exclude_returns(star.sales), star.products),
        "product_label",
        n,
    )


def top_countries_by_revenue(
    spark: SparkSession, source: Source, n: int = 10
) -> DataFrame:
    """Return the top ``n`` countries by revenue, with their share of total revenue."""
    star = open_star(spark, source)
    return trends.top_n_by_revenue(
        trends.country_revenue(exclude_returns(star.sales), star.stores), "country", n
    )


def sales_report_publish(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the five sales report tables as a group and return the executive KPIs."""
    star = open_star(spark, source)
    daily_df, product_revenue_df, country_revenue_df = trends.sales_breakdowns(
        exclude_returns(star.sales), star.dates, star.products, star.stores
    )
    tables = {
        "monthly_trend": trends.monthly_growth(trends.monthly_sales(daily_df)),
        "quarterly_trend": trends.quarterly_growth(trends.quarterly_sales(daily_df)),
        "seasonality": trends.seasonality(daily_df),
        "top_products": trends.top_n_by_revenue(product_revenue_df, "product_label"),
        "top_countries": trends.top_n_by_revenue(country_revenue_df, "country"),
    }
    published_tables = (
        Warehouse(spark, warehouse).group("sales_report").publish(tables).read()
    )
    return trends.executive_kpis(trends.sales_totals(daily_df), published_tables)


def sales_detail_export(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Write all sales line items to a denormalized table for dashboards, partitioned by month."""
    star = open_star(spark, source)
    detail_df = trends.sales_detail(
        exclude_returns(star.sales), star.dates, star.products, star.stores
    )
    # Rebalance to avoid small files while still letting Spark split a skewed month across tasks.
    table = Warehouse(spark, warehouse).table(
        "sales_detail", partition_by=["year_month"]
    )
    return table.replace(detail_df.hint("rebalance", "year_month")).read()


def sales_cube_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Load ``sales_cube``: totals and distinct counts for every time grain, per country and overall."""
    star = open_star(spark, source)
    cube_df = trends.sales_cube(
        filter_known_dates(exclude_returns(star.sales), star.dates), star.stores
    )
    return Warehouse(spark, warehouse).table("sales_cube").replace(cube_df).read()
