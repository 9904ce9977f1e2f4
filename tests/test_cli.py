"""End-to-end CLI tests, from argument parsing to persisted tables."""

import csv

import pyarrow.parquet as pq
import pytest

from tests.support import make_arrow_table, staging_row, collect_sorted
from tillsight import cli
from tillsight.schemas import EXPORT_HEADER_MAPPING


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_job_that_writes_tables_requires_warehouse(capsys):
    with pytest.raises(SystemExit):
        cli.main(["rfm_load", "--source", "anywhere"])
    assert "--warehouse" in capsys.readouterr().err


def test_loaded_table_persists_after_run(spark, small, warehouse, capsys):
    cli.main(
        ["rfm_load", "--source", small, "--warehouse", warehouse.root, "--show", "2"]
    )
    assert "rfm_score" in capsys.readouterr().out
    assert warehouse.table("fact_rfm").read().count() > 2


def test_passes_options_to_job_and_writes_csv(spark, small, tmp_path):
    cli.main(
        [
            "top_products_by_revenue",
            "--source",
            small,
            "--n",
            "3",
            "--csv",
            str(tmp_path),
        ]
    )
    (csv_path,) = (tmp_path / "top_products_by_revenue").glob("*.csv")
    with csv_path.open(newline="") as csv_file:
        assert [row["revenue_rank"] for row in csv.DictReader(csv_file)] == [
            "1",
            "2",
            "3",
        ]


def test_stream_processes_available_feed_files(spark, small, warehouse, tmp_path):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    pq.write_table(
        make_arrow_table(
            "staging_transactions", [staging_row(), staging_row(loaded="2022-01-01")]
        ),
        feed_dir / "1.parquet",
    )
    path_args = [
        "--source",
        small,
        "--warehouse",
        warehouse.root,
        "--feeds",
        str(feed_dir),
    ]
    cli.main(["follow_feeds", "--stream", "staging_dedup", *path_args])
    assert warehouse.table("staging_deduplicated").read().count() == 1


def test_loads_csv_exports_into_analytical_tables_end_to_end(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    ingest_root = str(tmp_path / "shop")
    export_dir.mkdir()
    records = [
        f"{n},1000{n % 2},TRAY,{n},2025-0{n}-02 10:37:00,1.5,4{n % 3}.0,Home"
        for n in range(1, 7)
    ]
    (export_dir / "spring.csv").write_text(
        "\n".join([",".join(EXPORT_HEADER_MAPPING), *records])
    )
    cli.main(
        [
            "export_folder_ingest",
            "--folder",
            str(export_dir),
            "--warehouse",
            ingest_root,
        ]
    )
    cli.main(["star_schema_build", "--source", ingest_root, "--warehouse", ingest_root])
    cli.main(
        [
            "refresh",
            "--source",
            f"{ingest_root}/star",
            ingest_root,
            "--warehouse",
            warehouse.root,
        ]
    )
    assert collect_sorted(
        warehouse.table("fact_rfm").read(), "frequency", "monetary"
    ) == [(2, 7.5), (2, 10.5), (2, 13.5)]
    assert collect_sorted(warehouse.table("fact_sales_monthly").read(), "units") == [
        (n,) for n in range(1, 7)
    ]
