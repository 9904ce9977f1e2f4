"""Example-based tests for the inventory reorder policy."""

import numpy as np
import pytest

from tests.support import (
    assert_tables_equal,
    run_sql,
    sale,
    make_star,
    collect_sorted,
    week_start,
)
from tillsight.plans import demand, stock, stock_sql


def make_weekly_sales(units, product=1):
    return [
        sale(week_start(week), product=product, quantity=quantity)
        for week, quantity in enumerate(units)
    ]


@pytest.mark.parametrize(
    ("units", "levels", "on_hand"),
    [
        ([10, 0, 20, 0, -2, 12], (40, 13, 27), [40, 40, 20, 20, 22, 37]),
        ([0, 0, 0, 0, 0, 0, 0, 10], (8, 2, 5), [8, 8, 8, 8, 8, 8, 8, 5]),
        ([0, 1, 0, 0, 0], (1, 0, 1), [1, 0, 0, 0, 0]),
        ([3], (18, 6, 12), [18]),
    ],
)
def test_stock_ledger_follows_reorder_policy(spark, units, levels, on_hand):
    star = make_star(spark, make_weekly_sales(units))
    assert collect_sorted(
        stock.reorder_policy(spark, star),
        "opening_stock",
        "reorder_point",
        "restock_qty",
    ) == [levels]
    assert [
        row[3] for row in collect_sorted(stock.stock_ledger_load(spark, star))
    ] == on_hand


def test_calendar_omits_weeks_of_excluded_product_store_pairs(spark, warehouse):
    star = make_star(
        spark,
        [
            sale(week_start(0)),
            sale(week_start(5)),
            *make_weekly_sales([0, 3, -3], product=2),
        ],
    )
    assert collect_sorted(
        stock.stock_ledger_load(spark, star, warehouse.root), "date_key"
    ) == [(week_start(0),), (week_start(5),)]
    last_load = warehouse.table("fact_inventory_v2").last_load
    assert (last_load.rows, last_load.notes) == (2, {"pairs_excluded": 1})


def test_timeline_lookup_covers_full_calendar(spark):
    star = make_star(
        spark,
        [
            *make_weekly_sales([9, 9, 9]),
            sale(week_start(1), product=2, quantity=3),
            sale(product=3, quantity=-1),
        ],
    )
    timeline_df = stock.stock_timeline_lookup(spark, star, product_key=2, store_key=1)
    assert collect_sorted(timeline_df, "week_no", "net_units", "stock_on_hand") == [
        (1, 0, 6),
        (2, 3, 3),
        (3, 0, 3),
    ]
    assert (
        stock.stock_timeline_lookup(spark, star, product_key=3, store_key=1).collect()
        == []
    )


def test_constant_demand_needs_no_safety_stock(spark):
    assert collect_sorted(
        stock.safety_stock_levels(spark, make_star(spark, make_weekly_sales([7] * 9)))
    ) == [(1, 1, 7, 0, 0, 14, 0)]
    assert (
        stock.safety_stock_levels(spark, make_star(spark, make_weekly_sales([7])))
        .first()
        .stockout_risk
        is None
    )


def test_rejects_restock_quantity_below_reorder_point(spark):
    star = make_star(spark, make_weekly_sales([1]))
    with pytest.raises(ValueError, match="reorder point"):
        stock.stock_ledger_load(spark, star, restock_weeks=1)


@pytest.mark.parametrize("folder", ["small", "awkward", "blank"])
def test_replenishment_plan_allocates_product_forecast_across_stores(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    plan, expected_positions = stock.replenishment_plan(
        spark, source
    ).toArrow(), run_sql(source, stock_sql.RECENT_POSITIONS)
    assert_tables_equal(
        plan.select(expected_positions.column_names), expected_positions
    )

    forecasts = dict(
        collect_sorted(
            demand.catalogue_forecast(spark, source)
            .groupBy("product_key")
            .sum("forecast_units")
        )
    )
    plan = plan.to_pandas()
    assert list(plan.product_forecast) == [
        float(forecasts[key]) for key in plan.product_key
    ]
    assert list(plan.store_forecast) == list(plan.product_forecast * plan.store_share)
    assert list(plan.order_units) == list(
        np.ceil(plan.store_forecast - plan.stock_on_hand).clip(lower=0)
    )


def test_idle_stock_transfers_are_capped_by_demand_at_other_stores(spark):
    star = make_star(spark, [*make_weekly_sales([2] * 14), sale(store=2, quantity=70)])
    assert collect_sorted(stock.idle_stock_transfers(spark, star)) == [
        (1, 1, 30, 16, 16)
    ]
