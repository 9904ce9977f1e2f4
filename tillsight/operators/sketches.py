"""Approximate aggregates from mergeable sketches, for metrics that would otherwise rescan all sales lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_range, period_start
from tillsight.functions.numbers import line_revenue, total
from tillsight.operators.joins import with_summary

# A sketch retains its 2^14 smallest hashes: it is exact up to that many buyers, with an error under 1% beyond.
SKETCH_BITS = 14


def buyer_sketches(purchases: DataFrame, *group_by: Column | str) -> DataFrame:
    """Build a ``buyers`` theta sketch of at most 256 KiB for each group.

    Unlike HyperLogLog sketches, theta sketches can be intersected, and their estimates don't depend on row order.
    """
    return purchases.groupBy(*group_by).agg(
        F.theta_sketch_agg("customer_key", SKETCH_BITS).alias("buyers")
    )


def daily_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a buyer sketch for each store and day."""
    return buyer_sketches(purchases, "store_key", "date_key")


def monthly_buyer_sketches(purchases: DataFrame) -> DataFrame:
    """Build a buyer sketch for each ``year_month``."""
    return buyer_sketches(
        purchases, period_start("date_key", "month").alias("year_month")
    )


def rolling_distinct_buyers(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28, 365)
) -> DataFrame:
    """Estimate distinct buyers over trailing windows ending on each store's trading days, from its daily sketches.

    Dates are split into blocks of the window length, so every window is a prefix of one block plus a suffix of the
    previous block, whose rows are copied forward. Both are running unions, so a 365-day window needs no more merges
    than a 7-day one.
    """
    epoch_day = F.unix_date("date_key")
    window_length = F.col("span")
    is_carried_over = F.col("carried")
    blocks = (
        sketches.withColumn("span", F.explode(F.lit(sorted(set(window_days)))))
        .withColumn("carried", F.explode(F.lit([False, True])))
        .withColumns(
            {
                "block": F.floor(epoch_day / window_length)
                + is_carried_over.cast("int"),
                "offset": F.pmod(epoch_day, window_length),
            }
        )
    )
    running_window = Window.partitionBy("store_key", "span", "block").rowsBetween(
        Window.unboundedPreceding, 0
    )

    def running_union(condition: Column, *order_by: Column | str) -> Column:
        return F.theta_union_agg(F.when(condition, F.col("buyers")), SKETCH_BITS).over(
            running_window.orderBy(*order_by)
        )

    prefix = running_union(~is_carried_over, "offset")
    suffix = running_union(is_carried_over, F.desc("offset"), "carried")
    partial_unions = blocks.withColumns({"head": prefix, "tail": suffix}).filter(
        ~is_carried_over
    )
    estimates = partial_unions.withColumn(
        "estimate", F.theta_sketch_estimate(F.theta_union("head", "tail", SKETCH_BITS))
    )
    return estimates.groupBy("store_key", "date_key").agg(
        *(
            F.max(F.when(window_length == days, F.col("estimate"))).alias(
                f"buyers_{days}d"
            )
            for days in window_days
        )
    )


def monthly_overlap(sketches: DataFrame) -> DataFrame:
    """Estimate the buyer counts and their overlap for every pair of months, pairing months with an equi-join."""
    with_last_month = with_summary(
        sketches, sketches.agg(F.max("year_month").alias("last_month"))
    )
    month_pairs = with_last_month.select(
        F.col("year_month").alias("first_month"),
        F.col("buyers").alias("first"),
        F.explode(month_range("year_month", "last_month")).alias("later_month"),
    ).filter(F.col("later_month") > F.col("first_month"))
    return month_pairs.join(
        sketches.select("year_month", "buyers").toDF("later_month", "later"),
        "later_month",
    ).select(
        "first_month",
        "later_month",
        F.theta_sketch_estimate("first").alias("first_buyers"),
        F.theta_sketch_estimate("later").alias("later_buyers"),
        F.theta_sketch_estimate(F.theta_intersection("first", "later")).alias(
            "shared_buyers"
        ),
    )


def order_value_quantiles(
    dated_sales: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute approximate order value percentiles per month, with a rank error of at most ``1 / accuracy``."""
    orders = (
        dated_sales.filter(F.col("invoice").isNotNull())
        .groupBy(period_start("date_key", "month").alias("year_month"), "invoice")
        .agg(total(line_revenue()).cast("double").alias("value"))
    )
    monthly_stats = orders.groupBy("year_month").agg(
        F.count("*").alias("order_count"),
        F.percentile_approx(
            "value", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("values"),
    )
    percentile_columns = (
        F.col("values")[index].alias(f"p{percentile}_value")
        for index, percentile in enumerate(percentiles)
    )
    return monthly_stats.select("year_month", "order_count", *percentile_columns)
