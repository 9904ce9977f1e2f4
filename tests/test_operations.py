"""Tests for warehouse operations: recurring loads, duplicate key merges, parameter tuning and publishing."""

import csv
import subprocess
import sys
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    Stopped,
    run_sql,
    sale,
    staging_row,
    make_star,
    fail_before_commit,
    collect_sorted,
)
from tillsight import Warehouse, cli, open_star
from tillsight.plans import (
    affinity_sql,
    dashboards,
    incremental,
    loading,
    migrations,
    quality,
    recurring,
    refresh,
    segments,
    segments_sql,
    stock_sql,
    tuning,
)
from tillsight.sources.outlets import publish_csv, publish_table
from tillsight.sources.warehouse import LoadError


def test_exports_are_scored_exactly_once_across_reruns_and_failure(
    spark, warehouse, tmp_path
):
    # All records, valid and corrupt, are synthetic.
    new_customer_line = "4,NEW,TRAY,2,2021-01-06 10:00:00,5, 7 ,Far"
    files = {
        "a.csv": [
            new_customer_line,
            new_customer_line,
            "2,10001,ARTICLE 1,1,2021-01-04 10:00:00,1,1.0,Land 1",
            "broken",
        ],
        "b.csv": [
            new_customer_line,
            "R5,10001,,-1,2021-01-06 10:00:00,1,1,",
            "6,,,1,2021-01-06 10:00:00,1,1.0,",
        ],
    }
    staging_rows = [
        staging_row(),
        staging_row("2", loaded="2021-01-05"),
        staging_row(loaded="2021-01-05"),
    ]
    star = make_star(
        spark,
        [sale(), sale(customer=9)],
        staging_transactions=staging_rows,
        dim_customer=[(1, "1")],
    )
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "a.csv").write_text("\n".join(files["a.csv"]))
    with fail_before_commit("fact_sales", load=2), pytest.raises(Stopped):
        recurring.exports_to_analytics_load(spark, star, warehouse.root, str(inbox))
    (inbox / "b.csv").write_text("\n".join(files["b.csv"]))
    for _ in range(2):
        scores_df = recurring.exports_to_analytics_load(
            spark, star, warehouse.root, str(inbox)
        )
        assert collect_sorted(scores_df.drop("rfm_score", "segment")) == [
            (None, "7", 2, 0, 1, 20),
            (1, "1", 2, 2, 2, 2),
        ]
    assert collect_sorted(open_star(spark, warehouse.root).customers) == [
        (1, "1"),
        (10, "7"),
    ]
    assert collect_sorted(
        warehouse.table("set_aside_lines").read(), "file_name", "reason"
    ) == [
        (None, "redelivered"),
        ("a.csv", "redelivered"),
        ("b.csv", "incomplete"),
        ("b.csv", "redelivered"),
    ]
    assert collect_sorted(warehouse.table("export_quarantine").read(), "raw_text") == [
        ("broken",)
    ]


@pytest.fixture
def awaiting_load(spark):
    """Return a star with one loaded row, one staged row and a synthetic export with a new row and a duplicate of the staged one."""
    export_rows = [
        (n, "a.csv", f"{n},10001,ARTICLE 1,1,2021-01-04 10:00:00,1,1.0,Land 1")
        for n in (2, 3)
    ]
    staging_rows = [staging_row(), staging_row("2", loaded="2999-01-01")]
    return make_star(
        spark, [sale()], staging_transactions=staging_rows, export_lines=export_rows
    )


def test_loading_previously_ingested_files_matches_fresh_run(
    spark, warehouse, awaiting_load
):
    loading.export_files_ingest(spark, awaiting_load, warehouse.root)
    recurring.exports_to_star_load(spark, awaiting_load, warehouse.root)
    stored_star = open_star(spark, warehouse.root)
    assert (
        collect_sorted(stored_star.sales, "invoice") == [("1",), ("2",), ("3",)]
        and stored_star.staging.count() == 4
    )
    assert collect_sorted(
        warehouse.table("set_aside_lines").read(), "invoice", "file_name"
    ) == [("2", "a.csv")]
    for job in (
        incremental.fact_sales_append,
        quality.invoice_backfill,
        refresh.warehouse_refresh,
    ):
        with pytest.raises(LoadError, match="kept up from export files"):
            job(spark, awaiting_load, warehouse.root)


@pytest.mark.parametrize(
    "job",
    [
        incremental.fact_sales_append,
        refresh.warehouse_refresh,
        loading.dim_customer_upsert,
    ],
)
def test_warehouse_owned_by_another_job_is_rejected_before_writing(
    spark, warehouse, awaiting_load, job
):
    job(spark, awaiting_load, warehouse.root)
    files_before = set(Path(warehouse.root).rglob("*"))
    with pytest.raises(LoadError, match="Other jobs keep"):
        recurring.exports_to_analytics_load(spark, awaiting_load, warehouse.root)
    assert set(Path(warehouse.root).rglob("*")) == files_before


def test_duplicate_keys_merge_remaps_sales_to_min_key_and_is_idempotent(
    spark, warehouse
):
    products = [
        (1, "07a"),
        (2, "\u00a007A\t"),
        (3, "7A"),
        (4, " "),
        (5, ""),
        (6, None),
        (7, "07A"),
    ]
    star = make_star(
        spark,
        [sale(product=key) for key in (1, 2, 2, 3, 5, 99, None)],
        dim_product=products,
    )
    merged_df = migrations.duplicate_keys_merge(spark, star, warehouse.root)
    expected = [
        (None, False),
        (1, False),
        (1, True),
        (1, True),
        (3, False),
        (5, False),
        (99, False),
    ]
    assert collect_sorted(merged_df, "product_key", "product_moved") == expected
    stored_tables = warehouse.group("merged_star").read()
    assert collect_sorted(stored_tables["retired_product_keys"]) == [
        (2, 1, 2),
        (7, 1, 0),
    ]
    assert collect_sorted(stored_tables["dim_product"], "product_key") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (6,),
    ]
    assert (
        migrations.duplicate_keys_merge(spark, warehouse.path("merged_star"))
        .filter("product_moved")
        .isEmpty()
    )


def query_aggregates(source_dir, query, *expressions):
    return tuple(
        run_sql(source_dir, f"SELECT {', '.join(expressions)} FROM ({query})")
        .to_pylist()[0]
        .values()
    )


def test_tuned_settings_are_compared_with_defaults_and_match_standalone_job(
    spark, small, warehouse
):
    report = {
        row[0]: row[1:]
        for row in tuning.settings_impact_report(spark, small, warehouse.root).collect()
    }
    baseline, tuned = (
        {metric: values[run] for metric, values in report.items()} for run in (0, 1)
    )
    expected_totals = query_aggregates(
        small,
        stock_sql.STOCK_LEDGER,
        "sum(stock_on_hand)::BIGINT",
        "sum(reorder_point)::BIGINT",
    )
    assert (
        len(report) == 7
        and (baseline["stock_on_hand"], baseline["reorder_point"]) == expected_totals
    )
    assert (
        tuned["reorder_point"] > baseline["reorder_point"]
        and tuned["beat_total"] > baseline["beat_total"]
    )
    assert (
        len(
            {
                run["variant_pairs"] + run["cross_category_pairs"]
                for run in (baseline, tuned)
            }
        )
        == 1
    )

    ledger = Warehouse(spark, warehouse.path("tuned")).table("fact_inventory_v2")
    assert ledger.last_load.notes["settings"] == {
        "opening_weeks": 8,
        "reorder_weeks": 3,
        "restock_weeks": 5,
    }
    options = ["--opening-weeks", "8", "--reorder-weeks", "3", "--restock-weeks", "5"]
    cli.main(
        [
            "stock_ledger_load",
            "--source",
            small,
            "--warehouse",
            warehouse.root,
            *options,
        ]
    )
    assert (
        warehouse.table("fact_inventory_v2").read().exceptAll(ledger.read()).isEmpty()
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"reorder_weeks": -1},
        {"fold_offsets": []},
        {"fold_offsets": [2, 2]},
        {"extra_modifiers": ["SEA BLUE"]},
    ],
)
def test_invalid_setting_fails_before_writing(
    spark, small, warehouse, tmp_path, setting
):
    with pytest.raises(ValueError):
        tuning.settings_impact_report(spark, small, warehouse.root, **setting)
    assert list(tmp_path.iterdir()) == []


def read_csv_records(directory):
    return [
        row
        for file in sorted(directory.glob("*.csv"))
        for row in csv.DictReader(file.open(newline=""))
    ]


def test_republishing_serves_latest_version_under_same_names(
    spark, awkward, warehouse, tmp_path
):
    result_df = dashboards.dashboard_results_publish(
        spark, awkward, warehouse.root, str(tmp_path / "csv"), "boards"
    )
    totals = {row[:2]: row[2:] for row in result_df.collect()}
    expected_rfm_totals = query_aggregates(
        awkward, segments_sql.CUSTOMER_SCORES, "count(*)", "sum(monetary)"
    )
    assert (
        len(totals) == 20
        and totals[1, "fact_rfm"] != totals[2, "fact_rfm"] == expected_rfm_totals
    )
    assert (
        spark.newSession()
        .sql("SELECT count(*), sum(monetary) FROM boards.fact_rfm")
        .first()
        == expected_rfm_totals
    )
    assert totals[2, "forecast_results"] == totals[2, "fact_forecast"]

    cross_category_query = (
        f"FROM ({affinity_sql.BASKET_PAIRS}) WHERE pair_type <> 'Variant'"
    )
    counts = [
        int(row["co_occurrence_count"])
        for row in read_csv_records(tmp_path / "csv" / "market_basket_cross_category")
    ]
    assert (len(counts), sum(counts)) == query_aggregates(
        awkward, cross_category_query, "count(*)", "sum(co_occurrence_count)::BIGINT"
    )


def test_external_process_reads_latest_load_as_plain_parquet(
    spark, warehouse, tmp_path, caplog
):
    for quantity in (1, 5):
        segments.rfm_load(
            spark, make_star(spark, [sale(quantity=quantity)]), warehouse.root
        )
        result_df = dashboards.publish_loaded_tables(
            spark, warehouse.root, str(tmp_path / "tables"), "shop_boards"
        )
        assert collect_sorted(result_df) == [("fact_rfm", 1, quantity)]
    assert spark.catalog.getTable("shop_boards.fact_rfm").tableType == "EXTERNAL"
    assert (
        f"in-memory catalog; other processes find it at {tmp_path}/tables/fact_rfm"
        in caplog.text
    )
    reader_script = "import pyarrow.parquet as pq; print(*pq.read_table('tables/fact_rfm')['monetary'])"
    assert (
        subprocess.check_output(
            [sys.executable, "-c", reader_script], cwd=tmp_path, text=True
        ).strip()
        == "5.00"
    )


def test_publish_table_replaces_view_preserves_properties_and_evolves_schema(
    spark, tmp_path
):
    table = Warehouse(spark, str(tmp_path / "it's here")).table("numbers")
    output_dir = str(tmp_path / "out")
    spark.sql("CREATE NAMESPACE counted")
    spark.sql("CREATE VIEW counted.numbers AS SELECT 9 AS id")
    publish_table(table.replace(spark.range(1)), output_dir, "counted", "numbers")
    spark.sql("ALTER TABLE counted.numbers SET TBLPROPERTIES (team = 'sales')")
    assert collect_sorted(
        publish_table(table.append(spark.range(1, 2)), output_dir, "counted", "numbers")
    ) == [(0,), (1,)]
    assert ("team", "sales") in collect_sorted(
        spark.sql("SHOW TBLPROPERTIES counted.numbers")
    )
    assert publish_table(
        table.add_column("note", "string"), output_dir, "counted", "numbers"
    ).columns == ["id", "note"]


def test_publish_table_does_not_overwrite_managed_or_warehouse_tables(
    spark, warehouse, tmp_path
):
    table = warehouse.table("theirs").replace(spark.range(1))
    spark.range(3).write.saveAsTable("default.theirs")
    with pytest.raises(LoadError, match="managed table"):
        publish_table(table, str(tmp_path), "default", "theirs")
    with pytest.raises(ValueError, match="warehouse table"):
        publish_table(table, warehouse.root, "elsewhere", "theirs")
    assert (spark.table("default.theirs").count(), table.read().count()) == (3, 1)


def test_empty_results_are_published(spark, empty, warehouse, tmp_path):
    result_df = dashboards.publish_results(
        spark, empty, warehouse.root, str(tmp_path / "csv"), "blank_boards"
    )
    assert collect_sorted(result_df) == sorted(
        (name, 0, Decimal(0)) for name in dashboards.CONTROL_TOTAL_COLUMNS
    )


def test_failed_csv_export_preserves_previous_version(spark, tmp_path):
    publish_csv(spark.range(2), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="lost"):
        publish_csv(
            spark.range(8).selectExpr("if(id < 7, id, raise_error('lost')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert read_csv_records(tmp_path / "numbers") == [{"id": "0"}, {"id": "1"}]
