"""Tests for month-partitioned tables: partition pruning, incremental rewrites and schema evolution."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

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
from tillsight import cli, open_star
from tillsight.plans import quality, stored_facts
from tillsight.sources import monthly
from tillsight.sources.monthly import monthly_table
from tillsight.sources.warehouse import LoadError

BOUNDARY_DATES = ("2021-01-31", "2021-02-01", "2021-02-28", "2021-03-01")
SALES = [*(sale(day) for day in BOUNDARY_DATES), sale(None)]
STAGING_ROWS = [staging_row("7", sold=f"{day} 23:59") for day in BOUNDARY_DATES]


def get_file_mtimes(table):
    return {
        path: path.stat().st_mtime_ns for path in Path(table.path).rglob("*.parquet")
    }


def get_partition_months(paths):
    return sorted({str(path).split("sale_month=")[1].split("/")[0] for path in paths})


def test_date_range_prunes_month_partitions(spark, warehouse, capsys):
    star = make_star(spark, SALES, staging_transactions=STAGING_ROWS)
    stored_facts.monthly_layout_build(spark, star, warehouse.root)
    for source in (warehouse.root, star):
        february_star = open_star(spark, source, (date(2021, 2, 2), date(2021, 2, 28)))
        assert collect_sorted(february_star.sales, "date_key") == [(date(2021, 2, 28),)]
        assert collect_sorted(february_star.staging, "invoice_date") == [
            (datetime(2021, 2, 28, 23, 59),)
        ]
    dec_to_feb_star = open_star(
        spark, warehouse.root, (date(2020, 12, 1), date(2021, 2, 1))
    )
    assert get_partition_months(
        dec_to_feb_star.sales.inputFiles() + dec_to_feb_star.staging.inputFiles()
    ) == ["2021-01", "2021-02"]
    assert (
        open_star(
            spark, warehouse.root, (date(2030, 1, 1), date(2030, 1, 1))
        ).sales.collect()
        == []
    )

    cli.main(
        [
            "staging_fact_daily_diff",
            "--source",
            warehouse.root,
            "--days",
            BOUNDARY_DATES[1],
            BOUNDARY_DATES[2],
        ]
    )
    stdout = capsys.readouterr().out
    assert [day for day in BOUNDARY_DATES if day in stdout] == list(BOUNDARY_DATES[1:3])


def test_bloom_filters_skip_partitions_without_matching_invoice(
    spark, warehouse, tmp_path
):
    sale_date = F.add_months(F.lit(date(2021, 1, 1)), (F.col("id") % 12).cast("int"))
    sales_df = spark.range(60_000).select(
        F.md5(F.col("id").cast("string")), "id", sale_date
    )
    fact_table = monthly_table(warehouse, "fact_sales").replace(
        sales_df.toDF("invoice", "customer_key", "date_key")
    )
    with measured(spark, tmp_path) as metrics:
        matched_df = fact_table.read().filter(
            F.col("invoice") == hashlib.md5(b"77").hexdigest()
        )
        assert collect_sorted(matched_df, "customer_key") == [(77,)]
    assert 0 < metrics["internal.metrics.input.recordsRead"] <= 2 * 60_000 / 12


def test_appends_compact_only_partition_over_folder_limit(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(monthly, "MAX_FOLDERS", 2)
    fact_table = monthly_table(warehouse, "fact_sales").replace(
        make_dataframe(spark, "fact_sales", SALES)
    )
    initial_locations = fact_table.locations()
    for _ in range(2):
        fact_table.append(make_dataframe(spark, "fact_sales", SALES[3:4]))
    assert (
        get_partition_months(set(initial_locations) - set(fact_table.locations()))
        == ["2021-03"]
        and len(fact_table.locations()) == 4
    )
    assert collect_sorted(warehouse.table("fact_sales").read()) == collect_sorted(
        make_dataframe(spark, "fact_sales", SALES + SALES[3:4] * 2)
    )
    superseded = warehouse.table("fact_sales").superseded_folders()
    assert len(superseded) == 3 and not any(
        current.startswith(old)
        for old in superseded
        for current in fact_table.locations()
    )


def test_backfill_is_idempotent_and_rewrites_only_changed_partitions(spark, warehouse):
    fact_table = warehouse.table("fact_sales")
    star = make_star(spark, SALES, staging_transactions=STAGING_ROWS)
    first_result = collect_sorted(quality.invoice_backfill(spark, star, warehouse.root))
    mtimes = get_file_mtimes(fact_table)
    assert (
        collect_sorted(quality.invoice_backfill(spark, star, warehouse.root))
        == first_result
        and get_file_mtimes(fact_table) == mtimes
    )

    changed_star = make_star(
        spark,
        SALES[1:],
        staging_transactions=[*STAGING_ROWS, staging_row("8", sold=BOUNDARY_DATES[1])],
    )
    repaired_df = quality.invoice_backfill(spark, changed_star, warehouse.root)
    assert collect_sorted(repaired_df) == collect_sorted(
        quality.repair_invoices(changed_star)
    )
    assert get_partition_months(get_file_mtimes(fact_table).keys() - mtimes.keys()) == [
        "2021-02"
    ]
    assert fact_table.last_load.notes == {
        "matched_rows": 3,
        "rewritten_months": ["2021-01", "2021-02"],
    }


def test_replace_changed_detects_value_moved_between_columns(spark, warehouse):
    fact_table = monthly_table(warehouse, "fact_sales").replace(
        make_dataframe(spark, "fact_sales", [sale(customer=None, product=5)])
    )
    assert fact_table.replace_changed(
        make_dataframe(spark, "fact_sales", [sale(customer=5, product=None)])
    ) == ["2021-01"]


def test_stored_backfill_is_atomic_and_preserves_other_columns_and_partitions(
    spark, warehouse
):
    star = make_star(
        spark, SALES, staging_transactions=[STAGING_ROWS[0], STAGING_ROWS[3]]
    )
    fact_table = monthly_table(warehouse, "old_sales", like="fact_sales")
    mtimes = get_file_mtimes(
        fact_table.replace(star.sales.drop("invoice").withColumn("till", F.lit(9)))
    )
    with fail_before_commit("old_sales", load=2), pytest.raises(Stopped):
        stored_facts.stored_invoice_backfill(spark, star, warehouse.root, "old_sales")
    assert collect_sorted(fact_table.read(), "invoice", "till") == [(None, 9)] * 5

    report_df = stored_facts.stored_invoice_backfill(
        spark, star, warehouse.root, "old_sales"
    )
    assert collect_sorted(report_df) == [
        ("2021-01", 1, 1, True),
        ("2021-03", 1, 1, True),
    ]
    assert (
        collect_sorted(fact_table.read(), "invoice", "till")
        == [(None, 9)] * 3 + [("7", 9)] * 2
    )
    assert get_partition_months(
        path for path in mtimes if str(path.parent) in fact_table.locations()
    ) == ["2021-02", "undated"]
    assert fact_table.last_load.notes == {
        "matched_rows": 2,
        "rewritten_months": ["2021-01", "2021-03"],
    }


def test_unpartitioned_table_is_partitioned_by_month_on_first_change(spark, warehouse):
    star = make_star(spark, SALES, staging_transactions=STAGING_ROWS[:1])
    fact_table = warehouse.table("fact_sales").replace(star.sales)
    stored_facts.stored_invoice_backfill(spark, star, warehouse.root)
    assert collect_sorted(fact_table.read()) == collect_sorted(
        quality.repair_invoices(star).drop("matched")
    )
    assert fact_table.last_load.notes["rewritten_months"] == [
        "2021-01",
        "2021-02",
        "2021-03",
        "undated",
    ]


def test_add_column_is_metadata_only_idempotent_and_defaults_to_null(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(1))
    mtimes = get_file_mtimes(table)
    assert collect_sorted(
        table.add_column("note", "string").add_column("NOTE", "string").read()
    ) == [(0, None)]
    assert get_file_mtimes(table) == mtimes and table.last_load.number == 2
    with pytest.raises(LoadError, match="note:string"):
        table.add_column("note", "int")


def test_append_and_merge_support_schema_evolution(spark, warehouse):
    narrow_df = spark.range(2)
    wide_df = spark.range(1, 2).selectExpr("'new' AS note", "id")
    appended_table = (
        warehouse.table("appended")
        .append(narrow_df)
        .append(wide_df)
        .append(narrow_df.limit(1))
    )
    assert (
        collect_sorted(appended_table.read())
        == collect_sorted(appended_table.compact().read())
        == [(0, None), (0, None), (1, None), (1, "new")]
    )
    assert collect_sorted(
        warehouse.table("merged").merge(narrow_df, ["id"]).merge(wide_df, ["id"]).read()
    ) == [(0, None), (1, "new")]
    for table, incompatible_df in [
        (appended_table, narrow_df.selectExpr("string(id)")),
        (warehouse.export("csv").append(narrow_df), wide_df),
    ]:
        with pytest.raises(LoadError, match="another schema"):
            table.append(incompatible_df)


def test_invoice_trace_includes_unmatched_staging_and_fact_rows(spark):
    sales_rows = [sale(quantity=2), sale(product=None), sale(invoice="2")]
    star = make_star(
        spark,
        sales_rows,
        staging_transactions=[staging_row(), staging_row(), staging_row(code="LOST")],
    )
    assert collect_sorted(quality.invoice_trace(spark, star, ["1", "unknown"])) == [
        ("1", None, 0, 0, 0, 1, 1, 1),
        ("1", "10001", 2, 2, 2, 1, 2, 2),
        ("1", "LOST", 1, 1, 1, 0, 0, 0),
    ]
