"""Product-level analytics jobs for the full catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import products, variants
from tillsight.operators.joins import filter_known_dates, exclude_returns
from tillsight.sources.star import Source, open_star


def product_variant_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Clean each product's code and description, and derive the stem and base words used to match variants."""
    variant_keys_df = variants.with_variant_keys(
        variants.clean_products(open_star(spark, source).products)
    )
    return variant_keys_df.select(
        "product_key", "item_code", "item_description", "stem", "base_words"
    )


def variant_families(spark: SparkSession, source: Source) -> DataFrame:
    """Group products into families of colour and size variants (connected components of the variant links)."""
    return variants.product_families(open_star(spark, source).products)


def product_monthly_growth(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's monthly revenue, growth rates and revenue rank within the month."""
    star = open_star(spark, source)
    return products.monthly_product_growth(
        filter_known_dates(exclude_returns(star.sales), star.dates), star.products
    )


def product_seasonality(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each product's seasonal profile by calendar month, indexed against overall revenue."""
    star = open_star(spark, source)
    return products.seasonal_profiles(
        filter_known_dates(exclude_returns(star.sales), star.dates), star.products
    )


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by revenue and classify them as A, B or C by cumulative revenue share."""
    star = open_star(spark, source)
    return products.abc_classes(exclude_returns(star.sales), star.products)


def product_return_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute gross sales, returns, net sales and the return rate for each product."""
    star = open_star(spark, source)
    return products.return_rates(star.sales, star.products)


def return_purchase_match(spark: SparkSession, source: Source) -> DataFrame:
    """Match each return to the latest prior purchase, and flag returns that exceed cumulative purchases."""
    return products.match_returns(open_star(spark, source).sales)


def price_elasticity(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the price elasticity of demand for each product with enough invoice lines and distinct prices."""
    star = open_star(spark, source)
    return products.elasticities(exclude_returns(star.sales), star.products)


def price_volume_bridge(spark: SparkSession, source: Source) -> DataFrame:
    """Decompose each month's year-over-year revenue change into volume, price, and gained and lost product effects."""
    star = open_star(spark, source)
    return products.revenue_bridge(
        products.monthly_product_sales(
            filter_known_dates(exclude_returns(star.sales), star.dates)
        )
    )
