"""Example-based tests for sales trends and the sales report."""

import os
from decimal import Decimal

from tests.support import sale, make_star, collect_sorted
from tillsight.plans import catalogue, sales


def test_growth_uses_previous_row_and_is_null_after_zero_revenue(spark):
    revenue_by_month = {1: 100, 2: 150, 4: 75, 5: 0, 6: 10}
    star = make_star(
        spark,
        [
            sale(f"2021-0{month}-09", quantity=units)
            for month, units in revenue_by_month.items()
        ],
    )
    growth = collect_sorted(
        sales.sales_monthly_load(spark, star), "year_month", "mom_change_pct"
    )
    assert [change for _, change in growth] == [None, 50, -50, -100, None]


def test_growth_is_computed_before_revenue_is_rounded_half_to_even(spark):
    star = make_star(
        spark, [sale("2021-01-09", price="0.005"), sale("2021-02-09", price="0.015")]
    )
    monthly_rows = collect_sorted(
        sales.sales_monthly_load(spark, star), "revenue", "mom_change_pct"
    )
    assert monthly_rows == [(0, None), (Decimal("0.02"), 200)]


def test_revenue_share_denominator_includes_sales_without_country(spark):
    sales_rows = [
        sale(store=1, quantity=60),
        sale(store=2, quantity=30),
        sale(store=9, quantity=10),
    ]
    countries_df = sales.top_countries_by_revenue(
        spark, make_star(spark, sales_rows, dim_store=[(1, "X"), (2, "Y")])
    )
    assert collect_sorted(countries_df, "country", "revenue_share_pct") == [
        ("X", 60),
        ("Y", 30),
    ]


def test_republishing_report_overwrites_all_five_tables(spark, small, warehouse):
    sales.sales_report_publish(spark, small, warehouse.root)
    flat_revenue_star = make_star(
        spark, [sale(f"2021-0{month}-09") for month in (2, 3, 4, 5)]
    )
    summary = sales.sales_report_publish(
        spark, flat_revenue_star, warehouse.root
    ).first()
    assert (summary.peak_months, summary.trough_months) == (
        "February, March, April",
        "May",
    )
    assert summary.best_quarter.month == 1
    row_counts = {
        name: df.count() for name, df in warehouse.group("sales_report").read().items()
    }
    assert row_counts == {
        "monthly_trend": 4,
        "quarterly_trend": 2,
        "seasonality": 4,
        "top_products": 1,
        "top_countries": 1,
    }


def test_sales_detail_has_one_partition_per_month_and_one_for_null_dates(
    spark, warehouse
):
    star = make_star(spark, [sale("2021-01-09"), sale("2021-02-09"), sale(day=None)])
    for _ in range(2):
        assert sales.sales_detail_export(spark, star, warehouse.root).count() == 3
    (location,) = warehouse.table("sales_detail").locations()
    assert (
        len([name for name in os.listdir(location) if name.startswith("year_month=")])
        == 3
    )
    assert spark.read.parquet(f"{location}/year_month=2021-02-01").count() == 1


def test_price_volume_bridge_separates_volume_price_and_assortment_effects(spark):
    prior_year = [
        sale("2021-01-09", quantity=10, price="2"),
        sale("2021-01-09", product=2, quantity=7),
    ]
    current_year = [
        sale("2022-01-09", quantity=15, price="3"),
        sale("2022-01-09", product=3, quantity=4),
    ]
    (row,) = catalogue.price_volume_bridge(
        spark, make_star(spark, prior_year + current_year)
    ).collect()
    assert row[1:] == (22, 10, 15, 4, -7)
