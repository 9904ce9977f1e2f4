"""Sales aggregates over time, by product and by country.

All time series are derived from ``daily_sales``. That aggregate has at most one row per day, so the windows that
compare or rank periods need no partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import calendar_parts, month_name, period_start
from tillsight.functions.numbers import (
    divide_half_even,
    line_revenue,
    money_total,
    percent_change,
    percent_of,
    ratio,
    round_half_even,
    total,
)
from tillsight.functions.text import fill_unknown, product_label
from tillsight.operators.joins import (
    attach_country,
    attach_product_labels,
    nullify_unknown_dates,
    left_join_dimensions,
)
from tillsight.operators.ranking import top_n_rows
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.scratch import materialize

PEAK = "Top 3 Peak"
TROUGH = "Bottom 3 Trough"
REGULAR = "Regular"


def _line_aggregates() -> list[Column]:
    return [
        money_total(line_revenue()).alias("revenue"),
        total("quantity").alias("units"),
    ]


def _rollup_aggregates() -> list[Column]:
    return [money_total("revenue").alias("revenue"), total("units").alias("units")]


def daily_sales(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Aggregate line count, revenue and units per day. Days not in ``dates`` are kept for totals, with a null date."""
    daily = sales.groupBy("date_key").agg(
        F.count("*").alias("line_count"), *_line_aggregates()
    )
    return nullify_unknown_dates(daily, dates)


def sales_totals(daily: DataFrame) -> DataFrame:
    """Return a single row with the total line count, revenue and units, including undated sales."""
    return daily.agg(
        total("line_count").alias("line_count"),
        money_total("revenue").alias("total_revenue"),
        total("units").alias("total_units"),
    )


def _aggregate_by_period(daily: DataFrame, grain: str, period_column: str) -> DataFrame:
    dated = daily.filter(F.col("date_key").isNotNull())
    return dated.groupBy(period_start("date_key", grain).alias(period_column)).agg(
        *_rollup_aggregates()
    )


def monthly_sales(daily: DataFrame) -> DataFrame:
    """Aggregate revenue and units for each ``year_month`` that has sales."""
    return _aggregate_by_period(daily, "month", "year_month")


def quarterly_sales(daily: DataFrame) -> DataFrame:
    """Aggregate revenue and units for each ``quarter_start`` that has sales."""
    return _aggregate_by_period(daily, "quarter", "quarter_start")


def _with_growth_rates(
    periods: DataFrame, period_column: str, lags: Mapping[str, int], digits: int | None
) -> DataFrame:
    window = Window.orderBy(period_column)
    return periods.withColumns(
        {
            name: percent_change(
                "revenue", F.lag("revenue", offset).over(window), digits
            )
            for name, offset in lags.items()
        }
    )


def monthly_growth(monthly: DataFrame, digits: int | None = None) -> DataFrame:
    """Add month-over-month and year-over-year revenue growth.

    The lags are 1 and 12 rows, so a month without sales shifts the comparison. With ``digits``, growth is computed
    from the unrounded revenue and then both are rounded half to even.
    """
    with_growth = _with_growth_rates(
        monthly, "year_month", {"mom_change_pct": 1, "yoy_change_pct": 12}, digits
    )
    return (
        with_growth
        if digits is None
        else with_growth.withColumn("revenue", round_half_even("revenue", digits))
    )


def quarterly_growth(quarterly: DataFrame) -> DataFrame:
    """Add quarter-over-quarter and year-over-year revenue growth, using lags of 1 and 4 rows."""
    return _with_growth_rates(
        quarterly, "quarter_start", {"qoq_change_pct": 1, "yoy_change_pct": 4}, None
    )


def seasonality(daily: DataFrame, digits: int | None = None) -> DataFrame:
    """Aggregate each calendar month across years: totals, average revenue, revenue share and a seasonality flag.

    Undated sales belong to no month but are included in the denominator of the shares. With ``digits``, the amounts
    are rounded half to even after the months have been ranked.
    """
    months = (
        daily.withColumns(calendar_parts("date_key"))
        .groupBy("month_name", "month_number")
        .agg(*_rollup_aggregates(), F.size(F.collect_set("year")).alias("years"))
        .withColumn(
            "all_revenue", F.sum("revenue").over(Window.partitionBy()).cast(MONEY_TYPE)
        )
        .filter(F.col("month_number").isNotNull())
    )
    revenue = F.col("revenue")
    if digits is None:
        total_revenue = revenue
        avg_revenue = ratio(revenue, "years")
        share = percent_of(revenue, "all_revenue")
    else:
        total_revenue = round_half_even(revenue, digits)
        avg_revenue = divide_half_even(revenue, "years", digits)
        share = divide_half_even(revenue * 100, "all_revenue", digits)
    return with_seasonality_flags(months).select(
        "month_name",
        "month_number",
        total_revenue.alias("total_revenue"),
        F.col("units").alias("total_units"),
        avg_revenue.alias("avg_monthly_revenue"),
        share.alias("revenue_share_pct"),
        "seasonality_flag",
    )


def with_seasonality_flags(months: DataFrame) -> DataFrame:
    """Flag the top three calendar months by revenue as peaks and the bottom three as troughs. Peaks take precedence."""
    rank = F.row_number().over(Window.orderBy(F.desc("revenue"), "month_number"))
    months_below = F.count("*").over(Window.partitionBy()) - rank
    return months.withColumn(
        "seasonality_flag",
        F.when(rank <= 3, PEAK).when(months_below < 3, TROUGH).otherwise(REGULAR),
    )


def _revenue_per_label(by_product: DataFrame, products: DataFrame) -> DataFrame:
    label = product_label("stock_code", "description").alias("product_label")
    by_label = (
        attach_product_labels(by_product, products)
        .groupBy(label)
        .agg(*_rollup_aggregates())
    )
    total_revenue = by_product.agg(F.sum("revenue")).scalar()
    return by_label.withColumn(
        "revenue_share_pct", percent_of("revenue", total_revenue)
    )


def _revenue_per_country(by_store: DataFrame, stores: DataFrame) -> DataFrame:
    by_country = materialize(
        attach_country(by_store, stores).groupBy("country").agg(*_rollup_aggregates())
    )
    total_revenue = by_country.agg(F.sum("revenue")).scalar()
    known_countries = by_country.filter(F.col("country").isNotNull())
    return known_countries.withColumn(
        "revenue_share_pct", percent_of("revenue", total_revenue)
    )


def product_revenue(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, units and revenue share per product label, pre-aggregating by key before the dimension join."""
    return _revenue_per_label(
        materialize(sales.groupBy("product_key").agg(*_line_aggregates())), products
    )


def country_revenue(sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute revenue, units and revenue share per country. Sales without a country only count towards the total."""
    return _revenue_per_country(
        sales.groupBy("store_key").agg(*_line_aggregates()), stores
    )


def sales_breakdowns(
    sales: DataFrame, dates: DataFrame, products: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compute ``daily_sales``, ``product_revenue`` and ``country_revenue`` in a single scan of the sales lines."""
    keys = ("date_key", "product_key", "store_key")
    grain = F.coalesce(*(F.when(F.grouping(key) == 0, key) for key in keys)).alias(
        "grain"
    )
    grouped = sales.groupingSets([[key] for key in keys], *keys)
    aggregates = materialize(
        grouped.agg(grain, F.count("*").alias("line_count"), *_line_aggregates())
    )
    by_day, by_product, by_store = (
        aggregates.filter(F.col("grain") == key).select(
            key, "line_count", "revenue", "units"
        )
        for key in keys
    )
    return (
        nullify_unknown_dates(by_day, dates),
        _revenue_per_label(by_product, products),
        _revenue_per_country(by_store, stores),
    )


def top_n_by_revenue(
    revenue: DataFrame, tiebreak_column: str, n: int = 10
) -> DataFrame:
    """Return the top ``n`` products or countries by revenue, breaking ties on ``tiebreak_column``."""
    return top_n_rows(
        revenue, [F.desc("revenue"), tiebreak_column], n, "revenue_rank"
    ).select("revenue_rank", *revenue.columns)


def executive_kpis(totals: DataFrame, report: Mapping[str, DataFrame]) -> DataFrame:
    """Build a single row of headline KPIs from ``sales_totals`` and the sales report tables."""

    def top_ranked_value(table: str, column: str) -> Column:
        return (
            report[table].filter(F.col("revenue_rank") == 1).agg(F.max(column)).scalar()
        )

    def best_quarter_value(column: str) -> Column:
        sort_key = F.struct("revenue", -F.unix_date("quarter_start"))
        return report["quarterly_trend"].agg(F.max_by(column, sort_key)).scalar()

    def flagged_month_names(flag: str) -> Column:
        flagged = report["seasonality"].filter(F.col("seasonality_flag") == flag)
        names = F.sort_array(F.collect_list(F.struct("month_number", "month_name")))[
            "month_name"
        ]
        return flagged.agg(F.when(F.count("*") > 0, F.array_join(names, ", "))).scalar()

    return totals.withColumns(
        {
            "best_quarter": best_quarter_value("quarter_start"),
            "best_quarter_revenue": best_quarter_value("revenue"),
            "top_product": top_ranked_value("top_products", "product_label"),
            "top_product_share_pct": top_ranked_value(
                "top_products", "revenue_share_pct"
            ),
            "top_country": top_ranked_value("top_countries", "country"),
            "top_country_share_pct": top_ranked_value(
                "top_countries", "revenue_share_pct"
            ),
            "peak_months": flagged_month_names(PEAK),
            "trough_months": flagged_month_names(TROUGH),
        }
    )


def sales_detail(
    sales: DataFrame, dates: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Denormalize each sales line with its calendar fields, product label, country and revenue."""
    return left_join_dimensions(sales, dates, products, stores).select(
        "invoice",
        "date_key",
        period_start("date_key", "month").alias("year_month"),
        period_start("date_key", "quarter").alias("quarter_start"),
        month_name("date_key").alias("month_name"),
        product_label("stock_code", "description").alias("product_label"),
        "country",
        "quantity",
        "unit_price",
        line_revenue().cast(MONEY_TYPE).alias("revenue"),
    )


def _cube_cells(month: Column, country: Column) -> Column:
    """Return an array of the eight cube cells that a month and country roll up to."""
    periods = [
        *(
            F.date_format(month, pattern)
            for pattern in ("yyyy-MM", "yyyy-'Q'Q", "yyyy")
        ),
        F.lit("ALL"),
    ]
    cells = (
        F.struct(
            period.alias("period_label"),
            F.lit(all_countries).alias("all_countries"),
            country_label.alias("country"),
        )
        for period in periods
        for all_countries, country_label in [(False, country), (True, F.lit("ALL"))]
    )
    return F.array(*cells)


def _count_distinct_per_cell(
    orders: DataFrame, column: str, output_column: str
) -> DataFrame:
    """Return partial counts that sum to the exact distinct count of ``column`` in each cube cell.

    Each value is reduced to its ``footprint``, the set of (month, country) pairs it occurs in, whose size is bounded
    by the date and store dimensions. Nearly all invoices share a few footprints, and only distinct ones are exploded.
    """
    footprint = F.sort_array(F.collect_set(F.struct("month_start", "country"))).alias(
        "footprint"
    )
    footprint_counts = (
        orders.dropna(subset=column)
        .groupBy(column)
        .agg(footprint)
        .groupBy("footprint")
        .count()
    )
    cells = F.transform(
        "footprint", lambda entry: _cube_cells(entry["month_start"], entry["country"])
    )
    sorted_cells = footprint_counts.select(
        "count", F.sort_array(F.flatten(cells)).alias("cells")
    )
    distinct_cells = F.filter(
        "cells", lambda cell, index: ~cell.eqNullSafe(F.get("cells", index - 1))
    )
    return sorted_cells.select(
        F.inline(distinct_cells), F.col("count").alias(output_column)
    )


def sales_cube(dated_sales: DataFrame, stores: DataFrame) -> DataFrame:
    """Compute totals and exact distinct counts per month, quarter, year and all time, by country and overall.

    Rows are pre-aggregated by month and country, or by footprint, before they are exploded across the cube levels.
    """
    month = period_start("date_key", "month").alias("month_start")
    by_order = dated_sales.groupBy(month, "store_key", "invoice", "customer_key").agg(
        *_line_aggregates()
    )
    orders = materialize(
        attach_country(by_order, stores).withColumn("country", fill_unknown("country"))
    )
    by_month_country = orders.groupBy("month_start", "country").agg(
        *_rollup_aggregates()
    )
    partials = by_month_country.select(
        F.inline(_cube_cells(F.col("month_start"), F.col("country"))),
        "revenue",
        "units",
    )
    for column, name in [("invoice", "invoices"), ("customer_key", "customers")]:
        partials = partials.unionByName(
            _count_distinct_per_cell(orders, column, name), allowMissingColumns=True
        )
    distinct_counts = (total(name).alias(name) for name in ("invoices", "customers"))
    return partials.groupBy("period_label", "all_countries", "country").agg(
        *_rollup_aggregates(), *distinct_counts
    )
