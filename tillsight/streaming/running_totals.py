"""Streaming sales and customer aggregates. Late rows are never dropped; they update the aggregates they affect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import month_index, period_start
from tillsight.functions.numbers import line_revenue, money_total, total
from tillsight.functions.text import fill_unknown
from tillsight.operators.cohorts import COHORT_PERIOD_KEYS, cohort_retention
from tillsight.operators.joins import (
    attach_country,
    filter_known_dates,
    exclude_returns,
    filter_purchases,
    inner_join_dimensions,
)
from tillsight.operators.rfm import METRICS, rfm_metrics
from tillsight.sources.star import Source
from tillsight.streaming.job import StreamJob


class DailySales(StreamJob):
    """Upserts the totals that each micro-batch changes into ``daily_country_sales``, keyed by date and country."""

    name, output = "daily_sales", "daily_country_sales"

    def updates(self, sales: DataFrame) -> DataFrame:
        lines = attach_country(
            filter_known_dates(exclude_returns(sales), self.star.dates),
            self.star.stores,
        )
        return lines.groupBy("date_key", fill_unknown("country").alias("country")).agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("load_date") > F.col("date_key")).alias("late_lines"),
            total("quantity").alias("units"),
            money_total(line_revenue()).alias("revenue"),
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table.merge(rows, ["date_key", "country"], batch)


class CustomerMetrics(StreamJob):
    """Upserts the customers that each micro-batch changes into ``customer_metrics``.

    Invoices are deduplicated in separate state, keyed by customer and invoice, so per-customer state has a fixed size.
    Recency changes daily for every customer, so it is computed at read time, over the customers in the dimension.
    """

    name = output = "customer_metrics"

    def updates(self, sales: DataFrame) -> DataFrame:
        lines = filter_purchases(sales, self.star.dates)
        new_invoices = lines.select("customer_key", "invoice").dropna().dropDuplicates()
        spend = lines.select(
            "customer_key", "date_key", line_revenue().alias("revenue")
        )
        return (
            spend.unionByName(new_invoices, allowMissingColumns=True)
            .groupBy("customer_key")
            .agg(
                F.max("date_key").alias("last_purchase_date"),
                F.count("invoice").alias("frequency"),
                money_total("revenue").alias("monetary"),
            )
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table.merge(rows, ["customer_key"], batch)

    def result(self) -> DataFrame:
        known_customers = inner_join_dimensions(self.table.read(), self.star.customers)
        return rfm_metrics(known_customers).select(
            "customer_key", "last_purchase_date", *METRICS
        )


class CohortActivity(StreamJob):
    """Maintains ``cohort_activity``, reassigning a customer to an earlier cohort when a late purchase requires it.

    The state store tracks each customer's active months. When a customer gains a month, their previous counts are
    retracted and counts for all their months are added, so a batch's cost scales with the customers in that batch.
    """

    name = output = "cohort_activity"

    def updates(self, sales: DataFrame) -> DataFrame:
        month = period_start("date_key", "month").alias("new_month")
        new_months = (
            filter_purchases(sales, self.star.dates)
            .select("customer_key", month)
            .dropDuplicates()
        )
        all_months = (
            filter_purchases(sales, self.star.dates)
            .groupBy("customer_key")
            .agg(F.collect_set(month).alias("months"))
        )
        return all_months.unionByName(new_months, allowMissingColumns=True)

    def store(self, rows: DataFrame, batch: int) -> None:
        def build_deltas(months: Column, delta: int) -> Column:
            cohort = F.array_min(months)
            return F.transform(
                months,
                lambda month: F.struct(
                    cohort, month_index(month, cohort), F.lit(delta)
                ),
            )

        customers = rows.groupBy("customer_key").agg(
            F.first("months", ignorenulls=True).alias("months"),
            F.collect_set("new_month").alias("new_months"),
        )
        deltas = F.concat(
            build_deltas(F.col("months"), 1),
            build_deltas(F.array_except("months", "new_months"), -1),
        )
        changes = customers.select(F.inline(deltas)).toDF(
            *COHORT_PERIOD_KEYS, "customers_active"
        )
        counts = (
            self.table.read_or_empty(changes.schema)
            .select(changes.columns)
            .union(changes)
            .groupBy(*COHORT_PERIOD_KEYS)
        )
        activity = counts.agg(
            F.sum("customers_active").alias("customers_active")
        ).filter("customers_active > 0")
        self.table.replace(cohort_retention(activity).drop("retention_pct"), batch)


def stream_daily_sales(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay sales as a stream and return revenue and units by day and country."""
    return DailySales(spark, source, warehouse).replay().result()


def stream_customer_metrics(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay sales as a stream and return each customer's recency, frequency and monetary value."""
    return CustomerMetrics(spark, source, warehouse).replay().result()


def stream_cohort_activity(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay sales as a stream and return cohort retention counts."""
    return CohortActivity(spark, source, warehouse).replay().result()
