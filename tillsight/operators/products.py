"""Product performance metrics: growth, seasonality, revenue concentration, returns and price effects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import days_since, month_range, period_start
from tillsight.functions.numbers import (
    divide_half_even,
    line_revenue,
    money_total,
    percent_change,
    percent_of,
    ratio,
    total,
)
from tillsight.operators.joins import inner_join_dimensions, with_summary
from tillsight.operators.ranking import with_rank, with_running_totals
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.scratch import materialize

MONTH_PRODUCT_KEYS = ["year_month", "product_key"]


def _revenue_by(
    sales: DataFrame, products: DataFrame, *group_cols: Column
) -> DataFrame:
    revenue = sales.groupBy("product_key", *group_cols).agg(
        money_total(line_revenue()).alias("revenue")
    )
    return inner_join_dimensions(revenue, products)


def _revenue_map(period_col: str) -> Column:
    return F.map_from_entries(F.collect_list(F.struct(period_col, "revenue")))


def _lookup_revenue(map_col: str, period_col: str) -> Column:
    return F.coalesce(F.try_element_at(map_col, F.col(period_col)), F.lit(0)).cast(
        MONEY_TYPE
    )


def monthly_product_growth(dated_sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each product's revenue, growth and rank for every month from its first sale to its last."""
    monthly_revenue = _revenue_by(
        dated_sales, products, period_start("date_key", "month").alias("month")
    )
    product_window = Window.partitionBy("product_key").orderBy("year_month")
    growth = (
        monthly_revenue.groupBy("product_key")
        .agg(
            _revenue_map("month").alias("revenues"),
            F.min("month").alias("first"),
            F.max("month").alias("last"),
        )
        .withColumn("year_month", F.explode(month_range("first", "last")))
        .select(
            "product_key",
            "year_month",
            _lookup_revenue("revenues", "year_month").alias("revenue"),
        )
        .withColumns(
            {
                "mom_change_pct": percent_change(
                    "revenue", F.lag("revenue", 1).over(product_window)
                ),
                "yoy_change_pct": percent_change(
                    "revenue", F.lag("revenue", 12).over(product_window)
                ),
            }
        )
    )
    ranked = with_rank(materialize(growth), ["year_month"], "revenue", "revenue_rank")
    return ranked.select(*growth.columns, "revenue_rank")


def seasonal_profiles(
    dated_sales: DataFrame, products: DataFrame, num_peaks: int = 3
) -> DataFrame:
    """Return 12 rows per product with positive revenue: each month's share, indexed against the overall share."""
    monthly_revenue = materialize(
        _revenue_by(dated_sales, products, F.month("date_key").alias("month"))
    )
    overall_revenue = (
        monthly_revenue.groupBy("month")
        .agg(money_total("revenue").alias("revenue"))
        .agg(
            _revenue_map("month").alias("all_revenues"),
            F.sum("revenue").alias("all_revenue"),
        )
    )
    profiles = (
        monthly_revenue.groupBy("product_key")
        .agg(
            _revenue_map("month").alias("revenues"),
            F.sum("revenue").alias("product_revenue"),
        )
        .filter(F.col("product_revenue") > 0)
    )
    revenue = _lookup_revenue("revenues", "month_number")
    share = percent_of(revenue, "product_revenue")
    overall_share = percent_of(
        _lookup_revenue("all_revenues", "month_number"), "all_revenue"
    )
    month_rank = F.row_number().over(
        Window.partitionBy("product_key").orderBy(F.desc("revenue"), "month_number")
    )
    return (
        with_summary(profiles, overall_revenue)
        .withColumn("month_number", F.explode(F.sequence(F.lit(1), F.lit(12))))
        .select(
            "product_key",
            "month_number",
            revenue.alias("revenue"),
            share.alias("revenue_share_pct"),
            ratio(share, overall_share).alias("seasonal_index"),
        )
        .withColumn("is_peak", (month_rank <= num_peaks) & (F.col("revenue") > 0))
    )


def abc_classes(
    sales: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive revenue and classify each by the cumulative share of higher-ranked products."""
    product_revenue = materialize(
        _revenue_by(sales, products).filter(F.col("revenue") > 0)
    )
    totals = {"revenue_rank": F.lit(1), "through": F.col("revenue")}
    ranked = with_running_totals(
        product_revenue, [], [F.desc("revenue"), "product_key"], totals
    )
    preceding_revenue_x100 = (F.col("through") - F.col("revenue")).cast(
        MONEY_TYPE
    ) * 100
    abc_class = (
        F.when(preceding_revenue_x100 < F.col("all_revenue") * a_percent, "A")
        .when(preceding_revenue_x100 < F.col("all_revenue") * b_percent, "B")
        .otherwise("C")
    )
    return with_summary(
        ranked, product_revenue.agg(money_total("revenue").alias("all_revenue"))
    ).select(
        "product_key",
        "revenue",
        "revenue_rank",
        percent_of("through", "all_revenue").alias("cumulative_share_pct"),
        abc_class.alias("abc_class"),
    )


def return_rates(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales and returns per product. Returns are identified by ``is_return``, not the quantity's sign."""
    is_return = F.col("is_return")
    quantity = F.col("quantity").cast("long")
    product_totals = (
        sales.filter(is_return.isNotNull())
        .groupBy("product_key")
        .agg(
            total(F.when(~is_return, quantity)).alias("units_sold"),
            total(F.when(is_return, -quantity)).alias("units_returned"),
            money_total(F.when(~is_return, line_revenue())).alias("gross_revenue"),
            money_total(F.when(is_return, -line_revenue())).alias("returned_value"),
        )
    )
    return inner_join_dimensions(product_totals, products).withColumns(
        {
            "net_revenue": (F.col("gross_revenue") - F.col("returned_value")).cast(
                MONEY_TYPE
            ),
            "return_rate_pct": F.when(
                F.col("units_sold") > 0, percent_of("units_returned", "units_sold")
            ),
        }
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match daily returns per customer and product to the latest purchase on or before that day.

    This as-of lookup is a running window over one row per customer, product and day, not a range join.
    """
    keys = ["customer_key", "product_key"]
    quantity = F.col("quantity").cast("long")
    is_purchase = ~F.col("is_return") & (quantity > 0)
    is_return = F.col("is_return") & (quantity < 0)
    daily_totals = (
        sales.dropna(subset=[*keys, "date_key"])
        .filter(is_purchase | is_return)
        .groupBy(*keys, "date_key")
        .agg(
            total(F.when(is_purchase, quantity)).alias("bought"),
            total(F.when(is_return, -quantity)).alias("back"),
        )
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date_key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = daily_totals.withColumns(
        {
            "purchase_date": F.max(F.when(F.col("bought") > 0, F.col("date_key"))).over(
                running_window
            ),
            "exceeds_purchases": F.sum(F.col("back") - F.col("bought")).over(
                running_window
            )
            > 0,
        }
    )
    return matched.filter(F.col("back") > 0).select(
        *keys,
        F.col("date_key").alias("return_date"),
        F.col("back").alias("units_returned"),
        "purchase_date",
        days_since("purchase_date", "date_key").alias("days_to_return"),
        "exceeds_purchases",
    )


def elasticities(
    sales: DataFrame, products: DataFrame, min_lines: int = 30, min_prices: int = 3
) -> DataFrame:
    """Fit a least-squares regression of ln(quantity) on ln(price) over each product's invoice lines."""
    log_quantity = F.log("quantity")
    log_price = F.log("unit_price")
    is_constant_quantity = F.min("quantity") == F.max("quantity")
    fits = (
        sales.filter((F.col("quantity") > 0) & (F.col("unit_price") > 0))
        .groupBy("product_key")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("unit_price").alias("price_points"),
            F.when(is_constant_quantity, 0.0)
            .otherwise(F.regr_slope(log_quantity, log_price))
            .alias("elasticity"),
            F.regr_intercept(log_quantity, log_price).alias("intercept"),
            F.when(~is_constant_quantity, F.regr_r2(log_quantity, log_price)).alias(
                "r_squared"
            ),
        )
        .filter(
            (F.col("line_count") >= min_lines) & (F.col("price_points") >= min_prices)
        )
    )
    return inner_join_dimensions(fits, products)


def monthly_product_sales(dated_sales: DataFrame) -> DataFrame:
    """Aggregate line count, units and revenue by month and product key."""
    return (
        dated_sales.filter(F.col("product_key").isNotNull())
        .groupBy(period_start("date_key", "month").alias("year_month"), "product_key")
        .agg(
            F.count("*").alias("line_count"),
            total("quantity").alias("units"),
            money_total(line_revenue()).alias("revenue"),
        )
    )


def revenue_bridge(monthly_sales: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year revenue change, given the output of ``monthly_product_sales``.

    A product with positive units in both months contributes a volume effect (its change in units at the prior year's
    mean price) and a price effect (the rest of its change). Any other product counts as gained or lost. The four
    effects sum exactly to the total change. The first year is excluded because it has no baseline.
    """
    monthly_sales = materialize(monthly_sales)
    prior_year = monthly_sales.select(
        F.add_months("year_month", 12), "product_key", "units", "revenue"
    )
    joined = monthly_sales.join(
        prior_year.toDF(*MONTH_PRODUCT_KEYS, "old_units", "old_revenue"),
        MONTH_PRODUCT_KEYS,
        "full",
    ).fillna(0)
    month_bounds = monthly_sales.agg(
        F.add_months(F.min("year_month"), 12).alias("first"),
        F.max("year_month").alias("last"),
    )
    comparable = with_summary(joined, month_bounds).filter(
        F.col("year_month").between(F.col("first"), F.col("last"))
    )

    has_sales = F.col("units") > 0
    has_prior_sales = F.col("old_units") > 0
    change = F.col("revenue") - F.col("old_revenue")
    units_change = (F.col("units") - F.col("old_units")).cast("decimal(13,0)")
    volume_effect = divide_half_even(
        units_change * F.col("old_revenue").cast("decimal(19,3)"), "old_units", 3
    )
    return comparable.groupBy("year_month").agg(
        money_total(change).alias("revenue_change"),
        money_total(F.when(has_sales & has_prior_sales, volume_effect)).alias(
            "volume_effect"
        ),
        money_total(F.when(has_sales & has_prior_sales, change - volume_effect)).alias(
            "price_effect"
        ),
        money_total(F.when(~has_prior_sales, change)).alias("gained_products_effect"),
        money_total(F.when(has_prior_sales & ~has_sales, change)).alias(
            "lost_products_effect"
        ),
    )
