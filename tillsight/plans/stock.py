"""Inventory and replenishment jobs at the product-store grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import inventory
from tillsight.operators.forecasting import forecast_demand
from tillsight.operators.inventory import WeeksOfCover
from tillsight.operators.joins import filter_by_keys
from tillsight.operators.ranking import ordered_sample
from tillsight.operators.series import PRODUCT_STORE_KEYS, product_series
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse


def stock_policy(
    star: Star, weeks_of_cover: WeeksOfCover = WeeksOfCover()
) -> DataFrame:
    """Return each product-store pair with its weekly demand history, the calendar and its reorder policy."""
    return inventory.with_reorder_policy(
        materialize(inventory.build_product_store_histories(star.sales, star.dates)),
        weeks_of_cover,
    )


def fact_inventory(star: Star) -> DataFrame:
    """Compute stock on hand for each active product-store pair and calendar week."""
    return inventory.build_stock_ledger(stock_policy(star))


def reorder_policy(spark: SparkSession, source: Source) -> DataFrame:
    """Set opening stock, reorder point and restock size for every pair, showing those that aren't stocked."""
    return stock_policy(open_star(spark, source)).drop("weeks", "calendar")


def stock_ledger_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    opening_weeks: int = WeeksOfCover.opening_weeks,
    reorder_weeks: int = WeeksOfCover.reorder_weeks,
    restock_weeks: int = WeeksOfCover.restock_weeks,
) -> DataFrame:
    """Load weekly stock on hand into ``fact_inventory_v2``, recording the excluded pair count in the load metadata."""
    policy_df = stock_policy(
        open_star(spark, source),
        WeeksOfCover(opening_weeks, reorder_weeks, restock_weeks),
    )
    excluded_count = policy_df.filter(~F.col("is_active")).count()
    ledger_df = inventory.build_stock_ledger(policy_df)
    return load_table(
        Warehouse(spark, warehouse),
        "fact_inventory_v2",
        ledger_df,
        notes={"pairs_excluded": excluded_count},
    )


def stock_timeline_lookup(
    spark: SparkSession,
    source: Source,
    product_key: int | None = None,
    store_key: int | None = None,
) -> DataFrame:
    """Return weekly demand and stock for the highest-volume product-store pair that matches the given keys."""
    policy_df = stock_policy(open_star(spark, source))
    for column, value in zip(PRODUCT_STORE_KEYS, (product_key, store_key)):
        if value is not None:
            policy_df = policy_df.filter(F.col(column) == value)
    top_pair_df = ordered_sample(
        policy_df, [F.desc("total_units"), *PRODUCT_STORE_KEYS], 1
    )
    timeline_df = inventory.build_stock_ledger(top_pair_df).join(
        inventory.dense_week_grid(top_pair_df), [*PRODUCT_STORE_KEYS, "date_key"]
    )
    return timeline_df.select(
        *PRODUCT_STORE_KEYS,
        "week_no",
        "date_key",
        "net_units",
        "stock_on_hand",
        "reorder_point",
    )


def stockout_report(
    spark: SparkSession,
    source: Source,
    opening_weeks: int = WeeksOfCover.opening_weeks,
    reorder_weeks: int = WeeksOfCover.reorder_weeks,
    restock_weeks: int = WeeksOfCover.restock_weeks,
) -> DataFrame:
    """Evaluate the reorder policy for each active pair: restocks, stockout weeks, lost units and average stock."""
    policy_df = stock_policy(
        open_star(spark, source),
        WeeksOfCover(opening_weeks, reorder_weeks, restock_weeks),
    )
    return inventory.summarize_stockouts(policy_df)


def safety_stock_levels(spark: SparkSession, source: Source) -> DataFrame:
    """Compute safety stock from the standard deviation of weekly demand, with the residual stockout risk."""
    return inventory.safety_stock(stock_policy(open_star(spark, source)))


def bulk_order_weeks(spark: SparkSession, source: Source) -> DataFrame:
    """Find the one-off bulk-order weeks that distort a product's mean demand at a store."""
    star = open_star(spark, source)
    return inventory.find_bulk_order_weeks(
        inventory.build_product_store_histories(star.sales, star.dates)
    )


def replenishment_plan(spark: SparkSession, source: Source) -> DataFrame:
    """Allocate each product's eight-week forecast across its stores and compute their order quantities."""
    star = open_star(spark, source)
    positions_df = materialize(
        inventory.closing_positions(stock_policy(star)).filter(
            F.col("recent_units") > 0
        )
    )
    series_df = filter_by_keys(
        product_series(star.sales, star.dates, star.products),
        positions_df,
        "product_key",
    )
    return inventory.order_quantities(positions_df, forecast_demand(series_df))


def idle_stock_transfers(spark: SparkSession, source: Source) -> DataFrame:
    """Find stock with no net sales in the last 13 weeks and the quantity transferable to stores with demand."""
    return inventory.find_idle_stock(
        inventory.closing_positions(stock_policy(open_star(spark, source)))
    )
