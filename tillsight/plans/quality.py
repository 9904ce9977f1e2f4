"""Jobs that backfill the fact table's invoices and reconcile the warehouse with its source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import line_revenue, money_total
from tillsight.operators import audits, invoices
from tillsight.plans.loading import get_standalone_table
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse


def repair_invoices(star: Star) -> DataFrame:
    """Return the fact rows with invoices backfilled from staging and a ``matched`` flag."""
    return invoices.backfill_invoices(
        star.sales, star.staging, star.customers, star.products
    )


def invoice_backfill(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Backfill the invoice column from staging and store the result as the warehouse's ``fact_sales``.

    Unchanged month partitions keep their files, so a rerun writes no rows. The load metadata records the number of
    matched rows and which months were rewritten.
    """
    table = get_standalone_table(Warehouse(spark, warehouse), "fact_sales")
    rewritten_months = table.replace_changed(repair_invoices(open_star(spark, source)))
    stored = table.read()
    table.annotate(
        matched_rows=stored.filter("matched").count(), rewritten_months=rewritten_months
    )
    return stored


def invoice_trace(
    spark: SparkSession, source: Source, numbers: list[str] | None = None, n: int = 10
) -> DataFrame:
    """Compare staged lines with fact rows by stock code, for the given invoices or the top ``n`` by revenue."""
    star = open_star(spark, source)
    if numbers is None:
        revenues = (
            star.sales.dropna(subset="invoice")
            .groupBy("invoice")
            .agg(money_total(line_revenue()).alias("net"))
        )
        numbers = [
            row.invoice for row in revenues.orderBy(F.desc("net"), "invoice").take(n)
        ]
    return invoices.trace_invoices(star.sales, star.staging, star.products, numbers)


def invoice_reconciliation(
    spark: SparkSession, source: Source, customer_ids: list[str] | None = None
) -> DataFrame:
    """Compare each customer's distinct invoice count between the fact table and staging."""
    star = open_star(spark, source)
    return invoices.reconcile_invoices(
        star.sales, star.customers, star.staging, customer_ids
    )


def backfill_collision_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report where the backfill collapses several invoices into one, lowering customers' order counts."""
    star = open_star(spark, source)
    return invoices.find_backfill_collisions(
        star.sales, star.staging, star.customers, star.products
    )


def star_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that the analyses would drop or distort: null and orphan keys, invalid values and duplicates."""
    star = open_star(spark, source)
    return audits.run_integrity_checks(star.sales, star.dimensions)


def staging_fact_daily_diff(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile daily line counts, units and amounts between staging and the fact table."""
    star = open_star(spark, source)
    return audits.reconcile_daily_totals(star.sales, star.staging)
