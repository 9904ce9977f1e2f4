"""Tests that the keyed invoice map matches the plain backfill while shuffling the fact table less often."""

import random

from pyspark.sql import functions as F

from tests.support import (
    configured,
    measured,
    sale,
    staging_row,
    make_star,
    collect_sorted,
)
from tillsight.operators import invoices
from tillsight.plans import catch_up, quality, stored_facts
from tillsight.sources.monthly import monthly_table

NUM_COPIES = 5000
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def store_duplicate_facts(warehouse):
    """Write many fact rows that match a single staged sale and return the source star schema."""
    star = make_star(
        warehouse.spark, [sale(invoice=None)], staging_transactions=[staging_row("7")]
    )
    duplicates_df = star.sales.withColumn(
        "quantity", F.explode(F.sequence(F.lit(1), F.lit(NUM_COPIES)))
    )
    monthly_table(warehouse, "fact_sales").replace(duplicates_df)
    return star


def test_matches_plain_backfill_with_duplicate_ids_nulls_and_skewed_dates(
    spark, monkeypatch
):
    monkeypatch.setattr(invoices, "LINES_PER_LANE", 6)
    choice = random.Random(1).choice
    days = ["2021-01-04", "2021-01-05", "2021-02-01", None]
    keys = [*range(1, 8), None]
    ids = ["1.0", "2.0", "2", "9.0", None]
    codes = ["A", "B", "C", "D", "?", None]
    sales = [
        sale(
            choice(days),
            choice(keys),
            choice(keys),
            choice([1, -1]),
            invoice=choice(["old", None]),
        )
        for _ in range(600)
    ]
    staging_rows = [
        staging_row(
            choice(["999", "1000", None]),
            choice(codes),
            choice(ids),
            choice(days),
            quantity=choice([1, -1, None]),
        )
        for _ in range(300)
    ]
    customers = [(1, "1"), (2, "2"), (3, "1"), (4, None), (5, None), (6, "6")]
    products = [
        (key, code, None)
        for key, code in enumerate(["A", "B", "A", None, "C", "D"], start=1)
    ]
    star = make_star(
        spark,
        sales,
        staging_transactions=staging_rows,
        dim_customer=customers,
        dim_product=products,
    )
    invoice_map = invoices.KeyedInvoiceMap.of(
        star.staging, star.customers, star.products
    )
    backfilled_rows = collect_sorted(invoice_map.apply(star.sales))
    assert backfilled_rows == collect_sorted(quality.repair_invoices(star))
    assert {row[0] for row in backfilled_rows if row[-1]} == {
        "999",
        "1000",
        None,
    } and not invoice_map.crowded.isEmpty()


def test_backfill_shuffles_facts_once_to_compare_and_twice_to_rewrite(
    spark, warehouse, tmp_path
):
    star = store_duplicate_facts(warehouse)
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        report = stored_facts.stored_invoice_backfill(spark, star, warehouse.root)
    assert collect_sorted(report) == [("2021-01", NUM_COPIES, NUM_COPIES, True)]
    assert metrics["shuffle records written"] < 3.1 * NUM_COPIES


def test_catch_up_shuffles_facts_at_most_three_times(spark, warehouse, tmp_path):
    star = store_duplicate_facts(warehouse)
    monthly_table(warehouse, catch_up.STAGING_TABLE).append(star.staging)
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        report = catch_up.invoice_backfill_catch_up(spark, star, warehouse.root)
    assert collect_sorted(report) == [("2021-01", NUM_COPIES, NUM_COPIES, True)]
    assert metrics["shuffle records written"] < 3.1 * NUM_COPIES


def test_facts_with_unchanged_invoice_are_not_joined_twice(spark, warehouse, tmp_path):
    sales = [
        sale(invoice="7"),
        sale(invoice=None),
        sale(invoice="8"),
        sale(invoice=None, product=2),
    ]
    star = make_star(spark, sales, staging_transactions=[staging_row("7")])
    quantities = F.sequence(
        F.lit(1), F.when(F.col("invoice") == "7", NUM_COPIES).otherwise(1)
    )
    fact_table = monthly_table(warehouse, "fact_sales").replace(
        star.sales.withColumn("quantity", F.explode(quantities))
    )
    monthly_table(warehouse, catch_up.STAGING_TABLE).append(star.staging)
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        report = catch_up.invoice_backfill_catch_up(spark, star, warehouse.root)
    assert collect_sorted(report) == [("2021-01", NUM_COPIES + 2, 2, True)]
    assert collect_sorted(fact_table.read().groupBy("invoice").count()) == [
        (None, 1),
        ("7", NUM_COPIES + 2),
    ]
    assert metrics["shuffle records written"] < 2.1 * NUM_COPIES
