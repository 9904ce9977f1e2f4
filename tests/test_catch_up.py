"""Check that the incremental backfill matches a full backfill and reads only the months that changed."""

import pytest

from tests.support import (
    Stopped,
    make_dataframe,
    measured,
    sale,
    staging_row,
    make_star,
    fail_before_commit,
    collect_sorted,
)
from tillsight import Warehouse
from tillsight.plans.catch_up import STAGING_TABLE, invoice_backfill_catch_up
from tillsight.sources.monthly import MONTH, monthly_table


def unnumbered(month, **others):
    return sale(f"{month}-04", invoice=None, **others)


def staging_row_in_month(month, invoice, **others):
    return staging_row(invoice, sold=f"{month}-04 10:00", **others)


def deliver(warehouse, table_name, rows):
    return monthly_table(warehouse, table_name).append(
        make_dataframe(warehouse.spark, table_name, rows)
    )


def test_reprocesses_only_months_with_staging_fact_or_dimension_changes(
    spark, warehouse
):
    def backfill_and_get_months(customers):
        report_df = invoice_backfill_catch_up(
            spark, make_star(spark, sales, dim_customer=customers), warehouse.root
        )
        return [month for (month,) in collect_sorted(report_df, MONTH)]

    sales = [
        unnumbered("2021-01"),
        unnumbered("2021-02"),
        unnumbered("2021-03", customer=2),
    ]
    sales += [unnumbered("2021-04", customer=3), sale(None, invoice="kept")]
    staging_rows = [
        staging_row_in_month("2021-01", "a"),
        staging_row_in_month("2021-02", "b"),
        staging_row_in_month("2021-03", "c", customer="20.0"),
    ]
    staging_rows += [
        staging_row_in_month("2021-04", "d", customer="3.0"),
        staging_row_in_month("2021-05", "e"),
        staging_row(sold=None),
    ]
    fact_table = deliver(warehouse, "fact_sales", sales)
    initial_customers = [(1, "1"), (2, None)]
    deliver(warehouse, STAGING_TABLE, staging_rows)
    assert backfill_and_get_months(initial_customers) == [
        "2021-01",
        "2021-02",
        "2021-03",
        "2021-04",
    ]
    assert backfill_and_get_months(initial_customers) == []

    deliver(warehouse, STAGING_TABLE, [staging_row_in_month("2021-02", "z")])
    deliver(warehouse, "fact_sales", [unnumbered("2021-05")])
    assert backfill_and_get_months([(1, "1"), (2, "20"), (3, "3")]) == [
        "2021-02",
        "2021-03",
        "2021-04",
        "2021-05",
    ]
    assert [
        invoice
        for _, invoice in collect_sorted(fact_table.read(), "date_key", "invoice")
    ] == ["kept", "a", "z", "c", "d", "e"]


def test_recovers_from_interrupted_run_on_unpartitioned_tables(spark, warehouse):
    sales = [unnumbered("2021-01"), unnumbered("2021-02")]
    fact_table = warehouse.table("fact_sales").replace(
        make_dataframe(spark, "fact_sales", sales)
    )
    star = make_star(spark, sales)
    warehouse.table(STAGING_TABLE).replace(
        make_dataframe(spark, STAGING_TABLE, [staging_row_in_month("2021-02", "b")])
    )
    with fail_before_commit("warehouse/fact_sales"), pytest.raises(Stopped):
        invoice_backfill_catch_up(spark, star, warehouse.root)
    invoice_backfill_catch_up(spark, star, warehouse.root)
    assert collect_sorted(fact_table.read(), "invoice") == [(None,), ("b",)]


def test_late_arriving_row_cost_is_independent_of_history_size(spark, tmp_path):
    costs = []
    for years in (3, 30):
        warehouse, months = Warehouse(spark), [
            f"{2021 - years_ago}-01" for years_ago in range(years)
        ]
        sales = list(map(unnumbered, months))
        deliver(warehouse, "fact_sales", sales)
        deliver(
            warehouse,
            STAGING_TABLE,
            [staging_row_in_month(month, "1") for month in months],
        )
        invoice_backfill_catch_up(spark, make_star(spark, sales), warehouse.root)
        deliver(warehouse, STAGING_TABLE, [staging_row_in_month("2020-01", "2")])
        with measured(spark, tmp_path) as metrics:
            report_df = invoice_backfill_catch_up(
                spark, make_star(spark, sales), warehouse.root
            )
        assert collect_sorted(report_df) == [("2020-01", 1, 1, True)]
        costs.append(
            (metrics["number of files read"], metrics["shuffle records written"])
        )
    assert costs[0] == costs[1] and min(costs[0]) > 0
