"""Tests for ingestion, dimension upserts, incremental loads and full refresh, including reruns and failure recovery."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import (
    Stopped,
    sale,
    staging_row,
    make_star,
    fail_before_commit,
    collect_sorted,
    week_start,
)
from tillsight import Star, Warehouse, open_star
from tillsight.operators.staging import parse_export_lines
from tillsight.plans import incremental, loading, quality, refresh, segments
from tillsight.schemas import ANALYTICAL_TABLES
from tillsight.sources.star import MissingInputError
from tillsight.sources.warehouse import LoadError

CSV_HEADER = (
    "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"
)


def make_csv_line(text="A", quantity="3", time="2025-05-02 10:37:00", price="1.5"):
    return f"1,007,{text},{quantity},{time},{price},4.0,Home"


def test_export_lines_are_validated_strictly(spark):
    # All records, valid and corrupt, are synthetic.
    cases = {
        "ok": [
            make_csv_line(text='"a,""b"""'),
            make_csv_line(quantity="-2147483648"),
            make_csv_line(quantity="0" * 30),
            make_csv_line(price='""'),
        ],
        "malformed": [
            make_csv_line(text=text)
            for text in ('"a', 'a"b', '"a"b', ' "a"', '"a""', "a,b")
        ]
        + [" ", "1,2"],
        "bad_quantity": [
            make_csv_line(quantity=text)
            for text in ("2147483648", "+3", " 3", "3.0", "-", "٣", "3\n")
        ],
        "bad_date": [
            make_csv_line(time=text)
            for text in (
                "2025-02-29 10:00:00",
                "2025-05-02 24:00:00",
                "2025-05-02 10:00:60",
                "2025-05-02T10:00:00",
            )
        ],
        "bad_price": [
            make_csv_line(price=text)
            for text in ("1.", ".5", "1.2345", "1234567890", "1e3")
        ],
    }
    rows = [(text, status) for status in cases for text in cases[status]]
    lines_df = spark.createDataFrame(rows, ["raw_text", "wanted"])
    assert (
        parse_export_lines(lines_df).filter("status IS DISTINCT FROM wanted").collect()
        == []
    )


def test_long_quoted_description_is_not_truncated(spark):
    text = 'a "b", \\' * 20_000
    lines_df = spark.createDataFrame(
        [(make_csv_line(text='"' + text.replace('"', '""') + '"'),)], ["raw_text"]
    )
    assert parse_export_lines(lines_df).first().description == text


def test_export_folder_ingest_is_idempotent(spark, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    (inbox / "week 1+.csv").write_bytes(
        f"{CSV_HEADER}\r\n{make_csv_line()}\r\n\r\n{make_csv_line(price='x')}\r\n{make_csv_line()}".encode()
    )
    statuses = collect_sorted(
        loading.export_folder_ingest(spark, str(inbox), warehouse.root),
        "line_id",
        "status",
    )
    assert statuses == list(
        enumerate(["header", "ok", "blank", "bad_price", "ok"], start=1)
    )

    (inbox / "week 2.csv").write_text(f"{CSV_HEADER}\n{make_csv_line(text='B')}\n")
    for _ in range(2):
        loading.export_folder_ingest(spark, str(inbox), warehouse.root)
    staging_df = open_star(spark, warehouse.root).staging.drop("loaded_at")
    sold_at = datetime(2025, 5, 2, 10, 37)
    assert collect_sorted(staging_df) == [
        ("1", "007", text, 3, sold_at, Decimal("1.5"), "4.0", "Home") for text in "AAB"
    ]
    quarantined_row = (
        4,
        "week 1+.csv",
        make_csv_line(price="x"),
        "bad_price",
        f"file:{inbox}/week 1+.csv",
        1,
    )
    assert collect_sorted(warehouse.table("export_quarantine").read()) == [
        quarantined_row
    ]


def test_ingest_tracks_files_by_path_and_rejects_modified_files(
    spark, warehouse, tmp_path, caplog
):
    for name, text in [
        ("a/week.csv", "A"),
        ("b/week.csv", "B"),
        ("b/UP.CSV", "C"),
        ("b/notes.txt", "D"),
    ]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(make_csv_line(text=text))
    for inbox in "ab":
        loading.export_folder_ingest(spark, str(tmp_path / inbox), warehouse.root)
    assert "notes.txt" in caplog.text
    (tmp_path / "a/week.csv").write_text(make_csv_line(text="E"))
    with pytest.raises(LoadError, match="a/week.csv has changed"):
        loading.export_folder_ingest(spark, str(tmp_path / "a"), warehouse.root)
    assert collect_sorted(open_star(spark, warehouse.root).staging, "description") == [
        ("A",),
        ("B",),
        ("C",),
    ]


def test_star_schema_build_overwrites_previous_build_and_feeds_downstream_jobs(
    spark, small, warehouse
):
    loading.star_schema_build(spark, small, warehouse.root)
    staging_rows = [
        staging_row(),
        staging_row(),
        staging_row(loaded="2021-02-01 00:00"),
        staging_row(customer=" 1"),
        staging_row(code=None),
    ]
    loading.star_schema_build(
        spark, make_star(spark, staging_transactions=staging_rows), warehouse.root
    )
    row_counts = {
        name: df.count() for name, df in warehouse.group("star").read().items()
    }
    assert row_counts.pop("fact_sales") == 3
    assert row_counts == {
        "dim_customer": 1,
        "dim_product": 1,
        "dim_store": 1,
        "dim_date": 1,
        "quarantine": 1,
    }
    assert collect_sorted(
        segments.rfm_load(spark, warehouse.path("star")), "frequency", "monetary"
    ) == [(1, 3)]


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (loading.dim_product_upsert, "dim_product"),
        (loading.dim_customer_upsert, "dim_customer"),
    ],
)
def test_dimension_upsert_is_idempotent(spark, awkward, warehouse, job, name):
    assert job(spark, awkward, warehouse.root).filter("action = 'inserted'").count() > 0
    initial_rows = collect_sorted(warehouse.table(name).read())
    assert set(collect_sorted(job(spark, awkward, warehouse.root), "action")) == {
        ("unchanged",)
    }
    assert collect_sorted(warehouse.table(name).read()) == initial_rows


def test_backfill_uses_lexicographic_max_invoice(spark, warehouse):
    sales = [
        sale(invoice="999"),
        sale(invoice="1000"),
        sale(customer=None, invoice="5"),
        sale(customer=2, invoice="6"),
    ]
    star = make_star(
        spark, sales, staging_transactions=[staging_row("999"), staging_row("1000")]
    )
    repaired_df = quality.invoice_backfill(spark, star, warehouse.root)
    assert collect_sorted(repaired_df, "invoice", "matched") == [
        ("5", False),
        ("6", False),
        ("999", True),
        ("999", True),
    ]
    assert warehouse.table("fact_sales").last_load.notes == {
        "matched_rows": 2,
        "rewritten_months": ["2021-01"],
    }
    assert collect_sorted(
        quality.invoice_reconciliation(spark, star.with_sales(repaired_df), ["1"])
    ) == [("1", 1, 2)]
    assert collect_sorted(
        quality.invoice_backfill(spark, star.with_sales(repaired_df), warehouse.root)
    ) == collect_sorted(repaired_df)

    migrated_df = quality.invoice_backfill(
        spark, star.with_sales(star.sales.drop("invoice"))
    )
    assert collect_sorted(migrated_df, "invoice") == [
        (None,),
        (None,),
        ("999",),
        ("999",),
    ]


def test_append_is_idempotent_and_loads_held_rows_when_product_arrives(
    spark, warehouse
):
    loaded_at = "2021-01-05 09:00"
    staging_rows = [
        staging_row(),
        staging_row("2", loaded=loaded_at),
        staging_row("2", loaded=loaded_at),
    ]
    staging_rows += [
        staging_row("3", code="NEW", loaded=loaded_at),
        staging_row("4", country="Far", loaded=loaded_at),
    ]
    for _ in range(2):
        incremental.fact_sales_append(
            spark,
            make_star(spark, [sale()], staging_transactions=staging_rows),
            warehouse.root,
        )
        assert collect_sorted(warehouse.table("fact_sales").read(), "invoice") == [
            ("1",),
            ("2",),
            ("2",),
            ("4",),
        ]
        assert [
            row.asDict()
            for row in warehouse.table("held_transactions").read().collect()
        ] == [staging_rows[3]]

    updated_dims = {
        "dim_product": [(1, "10001"), (2, "NEW")],
        "dim_store": [(1, "Land 1"), (2, "Far")],
    }
    staging_rows.append(staging_row("5", loaded="2021-01-05 18:00"))
    star = make_star(spark, [sale()], staging_transactions=staging_rows, **updated_dims)
    incremental.fact_sales_append(spark, star, warehouse.root)
    assert [
        invoice
        for (invoice,) in collect_sorted(
            warehouse.table("fact_sales").read(), "invoice"
        )
    ] == list("122345")
    assert warehouse.table("held_transactions").read().collect() == []


def test_similar_rows_are_not_deduplicated_against_row_with_null_store(
    spark, warehouse
):
    unknown_store_row, known_store_row = (
        staging_row("2", country=country, loaded="2021-01-05 09:00")
        for country in ("Far", "Land 1")
    )
    later_row = staging_row("2", sold="2021-01-04 11:00", loaded="2021-01-05 10:00")
    for staging_rows, expected_store_keys in [
        ([unknown_store_row], [None]),
        ([unknown_store_row, known_store_row], [None, 1]),
        ([later_row], [None, 1, 1]),
    ]:
        incremental.fact_sales_append(
            spark,
            make_star(spark, [sale()], staging_transactions=staging_rows),
            warehouse.root,
        )
        assert collect_sorted(
            warehouse.table("fact_sales").read().filter("invoice = '2'"), "store_key"
        ) == list(zip(expected_store_keys))


def test_held_rows_are_retried_after_watermark_advances(spark, warehouse):
    staging_rows = [
        staging_row("2", code="NEW", loaded="2021-01-05"),
        staging_row("3", loaded="2021-01-06"),
    ]
    fact_table = warehouse.table("fact_sales").replace(make_star(spark, [sale()]).sales)
    for codes, expected_invoices in [
        (["10001"], "13"),
        (["10001"], "13"),
        (["10001", "NEW"], "123"),
        (["10001", "NEW"], "123"),
    ]:
        star = make_star(
            spark,
            [sale()],
            staging_transactions=staging_rows,
            dim_product=list(enumerate(codes, start=1)),
        )
        incremental.fact_sales_append(
            spark, star.with_sales(fact_table.read()), warehouse.root
        )
        assert [
            invoice for (invoice,) in collect_sorted(fact_table.read(), "invoice")
        ] == list(expected_invoices)


def test_late_arriving_rows_recompute_affected_months(spark, warehouse):
    sales = [sale(week_start(0), quantity=5), sale(week_start(20), quantity=7)]
    incremental.monthly_product_sales_merge(
        spark, make_star(spark, sales), warehouse.root
    )
    sales.append(sale(week_start(1), quantity=2, load_date=week_start(21)))
    for _ in range(2):
        merged_df = incremental.monthly_product_sales_merge(
            spark, make_star(spark, sales), warehouse.root
        )
        assert collect_sorted(merged_df) == [
            (date(2021, 1, 1), 1, 2, 7, 7, "updated"),
            (date(2021, 5, 1), 1, 1, 7, 7, "inserted"),
        ]


def test_late_arriving_rows_on_watermark_date_are_merged(spark, warehouse):
    sales = [
        sale(week_start(0), quantity=5),
        sale(week_start(20), quantity=3, invoice="2"),
        sale(week_start(20), customer=2, product=2),
    ]
    same_day_batch = [
        sale(week_start(20), quantity=100, invoice="3"),
        sale(week_start(20), quantity=1, invoice="2"),
    ]
    two_day_batch = [
        sale(week_start(20), quantity=1000, invoice="4"),
        sale(week_start(21), customer=3, quantity=20, invoice="5"),
    ]
    for batch, expected_units in [
        ([], 3),
        (same_day_batch, 104),
        (two_day_batch, 1124),
    ]:
        sales += batch
        merged_df = incremental.monthly_product_sales_merge(
            spark, make_star(spark, sales), warehouse.root
        )
        assert collect_sorted(merged_df, "product_key", "units") == sorted(
            [(1, 5), (1, expected_units), (2, 1)]
        )
        incremental.rfm_upsert(spark, make_star(spark, sales), warehouse.root)
    assert collect_sorted(warehouse.table("fact_rfm").read()) == collect_sorted(
        segments.rfm_load(spark, make_star(spark, sales))
    )


@pytest.mark.parametrize("table", ["rfm_base", "fact_rfm"])
def test_resumed_rfm_upsert_matches_full_load(spark, awkward, warehouse, table):
    with fail_before_commit(table, load=2), pytest.raises(Stopped):
        incremental.rfm_upsert(spark, awkward, warehouse.root)
    changes = collect_sorted(incremental.rfm_upsert(spark, awkward, warehouse.root))
    assert (
        changes
        and collect_sorted(incremental.rfm_upsert(spark, awkward, warehouse.root))
        == changes
    )
    assert collect_sorted(warehouse.table("fact_rfm").read()) == collect_sorted(
        segments.rfm_load(spark, awkward)
    )


def snapshot_tables(warehouse):
    return {
        name: collect_sorted(warehouse.table(name).read()) for name in ANALYTICAL_TABLES
    }


def test_resumed_refresh_matches_uninterrupted_refresh(spark, awkward, warehouse):
    audit = {
        row.table_name: row
        for row in refresh.warehouse_refresh(spark, awkward, warehouse.root).collect()
    }
    baseline_warehouse = Warehouse(spark)
    refresh.refresh(spark, awkward, baseline_warehouse.root)
    tables = snapshot_tables(warehouse)
    assert tables == snapshot_tables(baseline_warehouse)
    assert [audit[name].attempt for name in tables] == [1, 1, 2, 2, 2, 2]
    assert all(
        audit[name].rows_produced == audit[name].rows_stored == len(rows) > 0
        for name, rows in tables.items()
    )
    assert all(
        warehouse.table(name).last_load.number == 1 for name in refresh.REFRESH_STEPS
    )

    star = open_star(spark, awkward)
    assert tables["fact_rfm"] == collect_sorted(
        segments.rfm_load(spark, star.with_sales(quality.repair_invoices(star)))
    )


def test_failed_refresh_preserves_existing_rows_and_resumes_on_next_run(
    spark, small, blank, warehouse
):
    refresh.refresh(spark, small, warehouse.root)
    with fail_before_commit("fact_sales_monthly"), pytest.raises(Stopped):
        refresh.refresh(spark, blank, warehouse.root)
    assert [bool(rows) for rows in snapshot_tables(warehouse).values()] == [
        False,
        False,
        True,
        True,
        True,
        True,
    ]
    audit = refresh.refresh(spark, blank, warehouse.root)
    assert (
        collect_sorted(audit, "rows_stored", "attempt") == [(0, 1)] * 2 + [(0, 2)] * 4
    )


def test_refresh_validates_input_before_writing(spark, small, warehouse, tmp_path):
    tables = {
        name: open_star(spark, small).table(name)
        for name in refresh.INPUT_TABLE_NAMES[:-1]
    }
    tables["dim_product"] = tables["dim_product"].drop("description")
    with pytest.raises(MissingInputError, match="dim_product.description, dim_date"):
        refresh.refresh(spark, Star.of(tables), warehouse.root)
    assert list(tmp_path.iterdir()) == []
