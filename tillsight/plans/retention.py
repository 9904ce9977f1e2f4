"""Cohort retention and repeat-purchase jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import buying_habits, cohorts
from tillsight.operators.joins import filter_purchases, inner_join_dimensions
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse


def _customer_months(star: Star) -> DataFrame:
    return cohorts.customer_months(filter_purchases(star.sales, star.dates))


def _known_customer_activity(star: Star) -> DataFrame:
    """Return cohort activity for customers in ``dim_customer``. The retention fact table also counts unmatched keys."""
    return materialize(
        cohorts.cohort_activity(
            inner_join_dimensions(_customer_months(star), star.customers)
        ).drop("revenue")
    )


def fact_cohort_retention(star: Star) -> DataFrame:
    """Compute active customers and retention rate by cohort month and months since first purchase."""
    return cohorts.cohort_retention(cohorts.cohort_activity(_customer_months(star)))


def cohort_retention_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Compute monthly retention for each cohort and load ``fact_cohort_retention``."""
    retention_df = fact_cohort_retention(open_star(spark, source))
    return load_table(
        Warehouse(spark, warehouse), "fact_cohort_retention", retention_df
    )


def cohort_retention_matrix(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the cohort-by-period retention matrix and cohort sizes, and return one row per matrix cell."""
    activity_df = _known_customer_activity(open_star(spark, source))
    tables = {
        "matrix": cohorts.retention_matrix(activity_df).orderBy("cohort_month"),
        "cohort_sizes": cohorts.cohort_sizes(activity_df),
        "cells": cohorts.retention_cells(activity_df),
    }
    return (
        Warehouse(spark, warehouse)
        .group("cohort_report")
        .publish(tables)
        .read()["cells"]
    )


def cohort_buyer_matrix(spark: SparkSession, source: Source) -> DataFrame:
    """Pivot active customer counts into one row per cohort and one column per period."""
    return cohorts.retention_matrix(
        _known_customer_activity(open_star(spark, source)), "customers_active"
    )


def cohort_lifetime_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each cohort's monthly revenue and cumulative revenue per acquired customer."""
    return cohorts.lifetime_revenue(
        materialize(cohorts.cohort_activity(_customer_months(open_star(spark, source))))
    )


def cohort_wholesale_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the share of each cohort's orders and revenue from its top 10% of customers by order count."""
    star = open_star(spark, source)
    return cohorts.wholesale_concentration(filter_purchases(star.sales, star.dates))


def customer_order_rhythm(spark: SparkSession, source: Source) -> DataFrame:
    """Compute invoices per purchase day for each customer and flag those overdue for their purchase cadence."""
    star = open_star(spark, source)
    return buying_habits.compute_purchase_cadence(
        filter_purchases(star.sales, star.dates), star.customers
    )


def customer_growth_accounting(spark: SparkSession, source: Source) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return buying_habits.growth_accounting(_customer_months(open_star(spark, source)))


def second_purchase_curve(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate time to second purchase (Kaplan-Meier), treating customers without one as right-censored."""
    star = open_star(spark, source)
    return buying_habits.second_purchase_curve(filter_purchases(star.sales, star.dates))
