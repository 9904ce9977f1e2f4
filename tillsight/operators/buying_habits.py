"""Purchase cadence, repeat purchase rates and customer growth accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import month_index, month_range
from tillsight.functions.numbers import ratio, sorted_median, total
from tillsight.operators.joins import inner_join_dimensions, with_summary
from tillsight.operators.rfm import rfm_metrics
from tillsight.sources.scratch import materialize


def compute_purchase_cadence(
    purchases: DataFrame, customers: DataFrame, overdue_factor: float = 2
) -> DataFrame:
    """Return invoice and purchase day counts, the median gap and an overdue flag per customer in the dimension.

    Each customer's distinct purchase dates are collected into one array, whose size is bounded by the date range.
    """
    visits = purchases.select("customer_key", "invoice", "date_key").distinct()
    cadence = visits.groupBy("customer_key").agg(
        F.count_distinct("invoice").alias("invoice_count"),
        F.sort_array(F.collect_set("date_key")).alias("days"),
    )
    repeat_dates = F.slice("days", 2, F.size("days"))
    gaps = F.transform(
        repeat_dates, lambda day, prev_index: F.datediff(day, F.col("days")[prev_index])
    )
    cadence = cadence.withColumn("gaps", F.sort_array(gaps)).select(
        "customer_key",
        "invoice_count",
        F.size("days").cast("long").alias("purchase_days"),
        ratio("invoice_count", F.size("days")).alias("invoices_per_day"),
        sorted_median("gaps").alias("median_gap_days"),
        F.array_max("days").alias("last_purchase_date"),
    )
    recency_df = rfm_metrics(
        materialize(inner_join_dimensions(cadence, customers))
    ).drop("last_purchase_date", "anchor_date")
    return recency_df.withColumn(
        "is_overdue", F.col("recency") > F.col("median_gap_days") * overdue_factor
    )


def growth_accounting(monthly_purchases: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers for every calendar month, from ``customer_months``."""
    previous_month = F.lag("order_month").over(
        Window.partitionBy("customer_key").orderBy("order_month")
    )
    gap_months = F.col("absence")
    counts = (
        monthly_purchases.select(
            "order_month", month_index("order_month", previous_month).alias("absence")
        )
        .groupBy("order_month")
        .agg(
            F.count_if(gap_months.isNull()).alias("new_customers"),
            F.count_if(gap_months == 1).alias("retained_customers"),
            F.count_if(gap_months > 1).alias("reactivated_customers"),
            F.count("*").alias("buyers"),
        )
    )

    # The unpartitioned windows below see one row per month. Each row is exploded to fill any empty months after it.
    fill_end = F.coalesce(
        F.add_months(F.lead("order_month").over(Window.orderBy("order_month")), -1),
        "order_month",
    )
    is_order_month = F.col("year_month") == F.col("order_month")
    filled_counts = (
        counts.withColumn("until", fill_end)
        .withColumn("year_month", F.explode(month_range("order_month", "until")))
        .groupBy("year_month")
        .agg(
            *(
                total(F.when(is_order_month, F.col(name))).alias(name)
                for name in counts.columns[1:]
            )
        )
    )
    last_month_buyers = F.lag("buyers", default=0).over(Window.orderBy("year_month"))
    return filled_counts.withColumn(
        "lapsed_customers", last_month_buyers - F.col("retained_customers")
    ).drop("buyers")


def second_purchase_curve(purchases: DataFrame) -> DataFrame:
    """Estimate the share of customers who buy on a second date within ``days`` of their first (Kaplan and Meier, 1958).

    Customers who haven't returned yet are right-censored at the latest date in the data, not treated as churned.
    """
    visits = purchases.select("customer_key", "date_key").distinct()
    purchase_dates = F.sort_array(F.collect_list("date_key"))
    customers = materialize(
        visits.groupBy("customer_key").agg(
            F.min("date_key").alias("first"),
            F.get(purchase_dates, 1).alias("second"),
            F.max("date_key").alias("last"),
        )
    )
    duration = F.datediff(F.coalesce("second", "latest"), "first").alias("days")
    outcomes = (
        with_summary(customers, customers.agg(F.max("last").alias("latest")))
        .groupBy(duration)
        .agg(
            F.count("*").alias("ended"), F.count("second").alias("customers_returning")
        )
    )

    # The unpartitioned windows below see one row per distinct duration.
    at_risk = (
        F.sum("ended").over(Window.orderBy(F.desc("days"))).alias("customers_waiting")
    )
    survival = F.product(1 - ratio("customers_returning", "customers_waiting")).over(
        Window.orderBy("days")
    )
    event_table = outcomes.select("days", at_risk, "customers_returning").filter(
        F.col("customers_returning") > 0
    )
    return event_table.withColumn("returned_share", 1 - survival)
