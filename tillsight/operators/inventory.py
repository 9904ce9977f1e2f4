"""Stock per product and store, simulated from recorded sales under a reorder-point policy.

Each week's demand is subtracted from stock and unmet demand is lost. When the remaining stock falls below the
reorder point, one restock arrives with zero lead time. A restock is never smaller than the reorder point, so stock
ends every week at or above that point and a week without sales changes nothing. All operators here therefore work
on the sparse weeks in which a pair had sales; only the ledger's last step expands to the full calendar.
"""

from __future__ import annotations

import math
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import (
    array_sum,
    divide_half_even,
    floor_at_zero,
    ratio,
    sorted_median,
)
from tillsight.operators.forecasting import filter_positive_demand_weeks
from tillsight.operators.joins import with_summary
from tillsight.operators.series import PRODUCT_STORE_KEYS, histories, weekly_demand
from tillsight.sources.scratch import materialize, repartition_across_cores

RECENT_WEEKS = 13
# A pair's short history explodes into one ledger row per calendar week, so tasks read far less than a normal split.
HISTORY_TASK_BYTES = 4 * 2**20


@dataclass(frozen=True)
class WeeksOfCover:
    """How many weeks of mean demand make the opening stock, the reorder point and a restock."""

    opening_weeks: int = 6
    reorder_weeks: int = 2
    restock_weeks: int = 4

    def __post_init__(self) -> None:
        if not all(isinstance(weeks, int) and weeks >= 0 for weeks in astuple(self)):
            raise ValueError(
                f"Weeks of cover must be whole numbers from 0, not {astuple(self)}"
            )
        if min(self.opening_weeks, self.restock_weeks) < self.reorder_weeks:
            raise ValueError(
                "The opening stock and a restock must each cover the reorder point"
            )


def build_product_store_histories(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Build the weekly demand history of every product-store pair with a dated invoice line."""
    return histories(
        weekly_demand(sales, dates, PRODUCT_STORE_KEYS), PRODUCT_STORE_KEYS
    )


def filter_active_pairs(history: DataFrame) -> DataFrame:
    """Keep the active (stocked) product-store pairs, meaning those with positive net units."""
    return history.filter(F.col("total_units") > 0)


def observed_weeks(history: DataFrame) -> DataFrame:
    """Return one row with ``calendar``, the sorted weeks in which any active pair has an invoice line."""
    weeks = filter_active_pairs(history).select(
        F.explode("weeks.week_start").alias("week_start")
    )
    return weeks.agg(F.sort_array(F.collect_set("week_start")).alias("calendar"))


def with_reorder_policy(
    history: DataFrame, weeks_of_cover: WeeksOfCover = WeeksOfCover()
) -> DataFrame:
    """Add the calendar and, for active pairs, the opening stock, reorder point and restock quantity.

    Each level is its weeks of cover times the mean weekly demand over the calendar.
    ``history`` is read twice and should be materialized.
    """
    is_active = F.col("total_units") > 0
    num_weeks = F.size("calendar")

    def units_to_cover(cover_weeks: int) -> Column:
        return F.when(
            is_active, divide_half_even(F.col("total_units") * cover_weeks, num_weeks)
        )

    return with_summary(
        repartition_across_cores(history, HISTORY_TASK_BYTES), observed_weeks(history)
    ).withColumns(
        {
            "is_active": is_active,
            "avg_weekly_units": F.when(is_active, ratio("total_units", num_weeks)),
            "opening_stock": units_to_cover(weeks_of_cover.opening_weeks),
            "reorder_point": units_to_cover(weeks_of_cover.reorder_weeks),
            "restock_qty": units_to_cover(weeks_of_cover.restock_weeks),
        }
    )


def stock_left(stock: Column, demand: Column) -> Column:
    """Return the stock remaining after a week's demand, floored at zero. Net returns increase it."""
    return floor_at_zero(stock - demand)


def _closing_stock(stock: Column, demand: Column) -> Column:
    remaining = stock_left(stock, demand)
    return F.when(
        remaining < F.col("reorder_point"), remaining + F.col("restock_qty")
    ).otherwise(remaining)


def stock_levels(opening_col: str, demands: Column) -> Column:
    """Return an array of the opening stock followed by the closing stock after each demand."""
    return F.aggregate(
        demands,
        F.array(opening_col).cast("array<bigint>"),
        lambda levels, demand: F.array_append(
            levels, _closing_stock(F.element_at(levels, -1), demand)
        ),
    )


def _weeks_after_first() -> Column:
    """Return a pair's weeks, excluding the first calendar week, whose demand the opening stock already reflects."""
    return F.filter("weeks", lambda week: week["week_start"] > F.col("calendar")[0])


def _stock_paths(policy: DataFrame) -> DataFrame:
    with_movements = filter_active_pairs(policy).withColumn(
        "moves", _weeks_after_first()
    )
    return with_movements.withColumn(
        "levels", stock_levels("opening_stock", F.col("moves.net_units"))
    )


def _week_numbers(weeks: str) -> Column:
    return F.transform(
        weeks, lambda week: F.array_position("calendar", week["week_start"]).cast("int")
    )


def build_stock_ledger(policy: DataFrame) -> DataFrame:
    """Return the stock on hand of every active pair in every calendar week, without an additional shuffle."""
    change_weeks = F.col("changes")
    starts = F.array_prepend(change_weeks, 1)
    ends = F.array_append(change_weeks, F.size("calendar") + 1)
    intervals = F.arrays_zip(
        starts.alias("start"), ends.alias("end"), F.col("levels").alias("stock_on_hand")
    )
    interval_weeks = F.slice("calendar", F.col("start"), F.col("end") - F.col("start"))
    return (
        _stock_paths(policy)
        .withColumn("changes", _week_numbers("moves"))
        .select(*PRODUCT_STORE_KEYS, "reorder_point", "calendar", F.inline(intervals))
        .select("*", F.posexplode(interval_weeks).alias("step", "date_key"))
        .select(
            *PRODUCT_STORE_KEYS,
            (F.col("start") + F.col("step")).alias("week_no"),
            "date_key",
            "stock_on_hand",
            "reorder_point",
        )
    )


def dense_week_grid(policy: DataFrame) -> DataFrame:
    """Return the net units of every active pair in every calendar week, filling missing weeks with 0."""
    with_units_map = filter_active_pairs(policy).withColumn(
        "sold", F.map_from_entries("weeks")
    )
    units = F.coalesce(F.try_element_at("sold", F.col("date_key")), F.lit(0))
    grid = with_units_map.withColumn("date_key", F.explode("calendar"))
    return grid.select(*PRODUCT_STORE_KEYS, "date_key", units.alias("net_units"))


def summarize_stockouts(policy: DataFrame) -> DataFrame:
    """Summarize stockouts, lost units, restocks, fill rate and mean stock for each active pair."""
    demands = F.col("moves.net_units")
    change_weeks = F.col("changes")
    balances = F.transform(demands, lambda demand, idx: F.col("levels")[idx] - demand)
    shortfalls = F.filter("balances", lambda balance: balance < 0)
    restocks = F.filter(
        "balances", lambda balance: floor_at_zero(balance) < F.col("reorder_point")
    )
    total_demand = array_sum(F.filter(demands, lambda demand: demand > 0))
    durations = F.zip_with(
        F.array_append(change_weeks, F.size("calendar") + 1),
        F.array_prepend(change_weeks, 1),
        lambda end, start: end - start,
    )
    stock_weeks = array_sum(
        F.zip_with("levels", durations, lambda level, weeks: level * weeks)
    )
    return (
        _stock_paths(policy)
        .withColumns({"balances": balances, "changes": _week_numbers("moves")})
        .select(
            *PRODUCT_STORE_KEYS,
            F.size(shortfalls).alias("stockout_weeks"),
            (-array_sum(shortfalls)).alias("lost_units"),
            F.size(restocks).alias("restock_weeks"),
            (1 + ratio(array_sum(shortfalls), total_demand)).alias("fill_rate"),
            ratio(stock_weeks, F.size("calendar")).alias("avg_stock_on_hand"),
        )
    )


def safety_stock(policy: DataFrame, service_z: float = 1.645) -> DataFrame:
    """Compute two-week safety stock at the service level of ``service_z``, and its historical stockout rate."""
    num_weeks = F.size("calendar")
    units = F.col("units")
    week_numbers = F.col("numbers")
    decimal_type = "decimal(38,0)"
    sum_of_squares = F.aggregate(
        units,
        F.lit(0).cast(decimal_type),
        lambda acc, x: acc + x.cast(decimal_type) * x,
    )
    stddev = (
        F.sqrt(
            sum_of_squares * num_weeks
            - F.col("total_units").cast(decimal_type) * F.col("total_units")
        )
        / num_weeks
    )

    def count_stockout_windows(demand: Column, idx: Column) -> Column:
        """Count stockouts in the two-week windows that start at this week or end at it after a week without sales."""
        week_no = week_numbers[idx]
        next_demand = F.when(
            F.get(week_numbers, idx + 1) == week_no + 1, F.get(units, idx + 1)
        ).otherwise(0)
        after_empty_week = (
            F.coalesce(F.get(week_numbers, idx - 1), F.lit(0)) < week_no - 1
        )
        forward_stockout = (week_no < num_weeks) & (
            demand + next_demand > F.col("reorder_level")
        )
        backward_stockout = after_empty_week & (demand > F.col("reorder_level"))
        return forward_stockout.cast("int") + backward_stockout.cast("int")

    stockout_risk = ratio(
        array_sum(F.transform(units, count_stockout_windows)), num_weeks - 1
    )
    return (
        filter_active_pairs(policy)
        .withColumns(
            {"units": F.col("weeks.net_units"), "numbers": _week_numbers("weeks")}
        )
        .withColumn("sd_weekly_units", stddev)
        .withColumn("safety_stock", service_z * math.sqrt(2) * F.col("sd_weekly_units"))
        .withColumn(
            "reorder_level", 2 * F.col("avg_weekly_units") + F.col("safety_stock")
        )
        .select(
            *PRODUCT_STORE_KEYS,
            "avg_weekly_units",
            "sd_weekly_units",
            "safety_stock",
            "reorder_level",
            stockout_risk.alias("stockout_risk"),
        )
    )


def find_bulk_order_weeks(
    history: DataFrame, min_units: int = 100, median_factor: int = 10
) -> DataFrame:
    """Find high-volume weeks that are a pair's only selling week or at least ``median_factor`` times its median."""
    units = F.col("weeks.net_units")
    with_stats = filter_positive_demand_weeks(
        history.filter(F.array_max(units) >= min_units)
    ).withColumns(
        {
            "selling_weeks": F.size("weeks"),
            "median_units": sorted_median(F.sort_array(units)),
            "units_sold": array_sum(units),
        }
    )
    is_outlier = (F.col("selling_weeks") == 1) | (
        F.col("net_units") >= median_factor * F.col("median_units")
    )
    return (
        with_stats.select(
            *PRODUCT_STORE_KEYS,
            F.inline("weeks"),
            "selling_weeks",
            "median_units",
            "units_sold",
        )
        .filter((F.col("net_units") >= min_units) & is_outlier)
        .withColumn("share_of_demand", ratio("net_units", "units_sold"))
        .drop("units_sold")
    )


def closing_positions(policy: DataFrame, recent_weeks: int = RECENT_WEEKS) -> DataFrame:
    """Return each active pair's net demand over the last ``recent_weeks`` calendar weeks, and its closing stock."""
    cutoff_week = F.get("calendar", floor_at_zero(F.size("calendar") - recent_weeks))
    recent_history = F.filter("weeks", lambda week: week["week_start"] >= cutoff_week)
    closing_stock = F.aggregate(
        _weeks_after_first()["net_units"], "opening_stock", _closing_stock
    )
    return filter_active_pairs(policy).select(
        *PRODUCT_STORE_KEYS,
        array_sum(recent_history["net_units"]).alias("recent_units"),
        closing_stock.alias("stock_on_hand"),
    )


def find_idle_stock(positions: DataFrame) -> DataFrame:
    """Return, per product, the stock in stores with no recent demand and how much of it could be transferred.

    A store with recent demand can take as many units as would bring its stock up to that demand.
    """
    stock = F.col("stock_on_hand")
    demand = F.col("recent_units")
    is_idle = (stock > 0) & (demand <= 0)
    product_totals = positions.groupBy("product_key").agg(
        F.count_if(is_idle).alias("idle_stores"),
        F.sum(F.when(is_idle, stock)).alias("idle_units"),
        F.sum(floor_at_zero(demand - stock)).alias("units_wanted_elsewhere"),
    )
    transferable_units = F.least("idle_units", "units_wanted_elsewhere")
    return product_totals.filter(F.col("idle_stores") > 0).withColumn(
        "units_to_move", transferable_units
    )


def order_quantities(positions: DataFrame, forecast: DataFrame) -> DataFrame:
    """Allocate each product's total forecast to stores by recent demand, and order the shortfall against stock."""
    demand = positions.groupBy("product_key").agg(
        F.sum("recent_units").alias("product_units")
    )
    forecast_totals = forecast.groupBy("product_key").agg(
        F.sum("forecast_units").cast("double").alias("product_forecast")
    )
    store_share = ratio("recent_units", "product_units")
    store_forecast = F.col("product_forecast") * store_share
    return positions.join(
        materialize(demand.join(forecast_totals, "product_key")), "product_key"
    ).select(
        *positions.columns,
        store_share.alias("store_share"),
        "product_forecast",
        store_forecast.alias("store_forecast"),
        floor_at_zero(F.ceil(store_forecast - F.col("stock_on_hand"))).alias(
            "order_units"
        ),
    )
