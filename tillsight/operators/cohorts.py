"""Monthly cohorts: customers grouped by the month of their first purchase.

Line items are aggregated to one row per customer and month before any window function runs, so window partition
size is bounded by the number of months, regardless of how many line items a customer has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_index, period_start
from tillsight.functions.numbers import (
    divide_half_even,
    line_revenue,
    money_total,
    percent_of,
    ratio,
)
from tillsight.operators.joins import with_summary
from tillsight.operators.ranking import with_row_number
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.scratch import materialize

COHORT_PERIOD_KEYS = ["cohort_month", "period_number"]


def customer_months(purchases: DataFrame) -> DataFrame:
    """Aggregate revenue to one row per customer and ``order_month`` with a purchase."""
    month = period_start("date_key", "month").alias("order_month")
    return purchases.groupBy("customer_key", month).agg(
        money_total(line_revenue()).alias("revenue")
    )


def assign_cohorts(monthly_purchases: DataFrame) -> DataFrame:
    """Add the customer's ``cohort_month`` and ``period_number``, the number of months since then."""
    cohorts = monthly_purchases.withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_key"))
    )
    return cohorts.withColumn(
        "period_number", month_index("order_month", "cohort_month")
    )


def cohort_activity(monthly_purchases: DataFrame) -> DataFrame:
    """Return active customers and revenue for each cohort and period with at least one purchase."""
    return (
        assign_cohorts(monthly_purchases)
        .groupBy(*COHORT_PERIOD_KEYS)
        .agg(
            F.count("*").alias("customers_active"),
            money_total("revenue").alias("revenue"),
        )
    )


def cohort_sizes(activity: DataFrame) -> DataFrame:
    """Return each cohort's size, taken from period 0, when all of its customers are active."""
    first_period = activity.filter(F.col("period_number") == 0)
    return first_period.select(
        "cohort_month", F.col("customers_active").alias("customers_initial")
    )


def cohort_retention(activity: DataFrame, digits: int = 2) -> DataFrame:
    """Return each period's active customers as a percentage of the cohort. Retention can rise as customers return."""
    cohort_size = F.max(F.when(F.col("period_number") == 0, F.col("customers_active")))
    activity_with_size = activity.select(
        *COHORT_PERIOD_KEYS,
        "customers_active",
        cohort_size.over(Window.partitionBy("cohort_month")).alias("customers_initial"),
    )
    retention_pct = divide_half_even(
        F.col("customers_active") * 100, "customers_initial", digits
    )
    return activity_with_size.withColumn(
        "retention_pct", retention_pct.cast(f"decimal({digits + 3},{digits})")
    )


def retention_cells(activity: DataFrame) -> DataFrame:
    """Return the retention matrix in long format: one row for each cohort and each period observed in any cohort."""
    periods = activity.agg(F.collect_set("period_number").alias("periods"))
    grid = with_summary(cohort_sizes(activity), periods).withColumn(
        "period_number", F.explode("periods")
    )
    joined = grid.join(
        cohort_retention(activity, digits=1).select(
            *COHORT_PERIOD_KEYS, "retention_pct"
        ),
        COHORT_PERIOD_KEYS,
        "left",
    )
    return joined.select(*COHORT_PERIOD_KEYS, "customers_initial", "retention_pct")


def retention_matrix(
    activity: DataFrame,
    value_col: str = "retention_pct",
    periods: Sequence[int] | None = None,
) -> DataFrame:
    """Pivot ``retention_pct`` or ``customers_active`` to one row per cohort and one column per period.

    If ``periods`` is omitted, the periods found in the data are used, in ascending order.
    """
    by_cohort = cohort_retention(activity, digits=1).groupBy(
        "cohort_month", "customers_initial"
    )
    pivoted = by_cohort.pivot(
        "period_number", None if periods is None else list(periods)
    ).agg(F.max(value_col))
    return pivoted.toDF(
        *pivoted.columns[:2], *(f"period_{period}" for period in pivoted.columns[2:])
    )


def lifetime_revenue(activity: DataFrame) -> DataFrame:
    """Return each cohort's monthly and cumulative revenue, up to the latest purchase month in the data."""
    latest_month = activity.agg(
        F.max(F.add_months("cohort_month", "period_number")).alias("latest_month")
    )
    periods = F.sequence(F.lit(0), month_index("latest_month", "cohort_month"))
    grid = with_summary(cohort_sizes(activity), latest_month).withColumn(
        "period_number", F.explode(periods)
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("period_number")
    )
    return (
        grid.join(activity, COHORT_PERIOD_KEYS, "left")
        .select(
            *COHORT_PERIOD_KEYS,
            "customers_initial",
            F.coalesce("revenue", F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        )
        .withColumn("cumulative_revenue", cumulative_revenue.cast(MONEY_TYPE))
        .withColumn(
            "revenue_per_customer", ratio("cumulative_revenue", "customers_initial")
        )
    )


def wholesale_concentration(purchases: DataFrame, num_quantiles: int = 10) -> DataFrame:
    """Return the share of each cohort's invoices and revenue from its top ``1 / num_quantiles`` of buyers by frequency."""
    accounts = purchases.groupBy("customer_key").agg(
        period_start(F.min("date_key"), "month").alias("cohort_month"),
        F.count_distinct("invoice").alias("invoices"),
        money_total(line_revenue()).alias("spend"),
    )
    accounts = materialize(accounts)
    ranked = with_row_number(
        accounts,
        ["cohort_month"],
        [F.desc("invoices"), F.desc("spend"), "customer_key"],
        "place",
    )
    sizes = accounts.groupBy("cohort_month").agg(F.count("*").alias("customers"))
    is_top = (F.col("place") - 1) * num_quantiles < F.col("customers")

    def top_share(metric_col: str) -> Column:
        return percent_of(F.sum(F.when(is_top, F.col(metric_col))), F.sum(metric_col))

    # Safe to broadcast: there is at most one row per calendar month.
    return (
        ranked.join(F.broadcast(sizes), "cohort_month")
        .groupBy("cohort_month", "customers")
        .agg(
            F.count_if(is_top).alias("top_accounts"),
            money_total("spend").alias("revenue"),
            top_share("invoices").alias("top_invoice_share_pct"),
            top_share("spend").alias("top_revenue_share_pct"),
        )
    )
