"""Check that every load is visible to downstream readers once a warehouse has auto-publishing enabled."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.support import Stopped, sale, make_star, collect_sorted
from tillsight import cli
from tillsight.plans import dashboards, sales
from tillsight.sources import outlets


def test_loads_are_published_until_publishing_is_stopped(spark, warehouse, tmp_path):
    def load_and_read_published(quantity):
        sales.sales_monthly_load(
            spark, make_star(spark, [sale(quantity=quantity)]), warehouse.root
        )
        catalog_revenue = (
            spark.newSession().table("standing.fact_sales_monthly").first().revenue
        )
        return (
            catalog_revenue,
            *pq.read_table(publish_dir / "fact_sales_seasonality")[
                "total_units"
            ].to_pylist(),
        )

    publish_dir = tmp_path / "open tables"
    cli.main(
        [
            "keep_published",
            "--warehouse",
            warehouse.root,
            f"--table-folder={publish_dir}",
            "--namespace",
            "standing",
        ]
    )
    assert [load_and_read_published(1), load_and_read_published(5)] == [(1, 1), (5, 5)]
    cli.main(["stop_publishing", "--warehouse", warehouse.root])
    assert load_and_read_published(9) == (5, 5)


def test_interrupted_publish_is_recovered_exactly_once(spark, warehouse):
    dashboards.keep_published(spark, warehouse.root, namespace="resumed")
    warehouse.table("numbers").replace(spark.range(2), batch=4, notes={"attempt": 1})
    with patch.object(outlets, "publish_table", side_effect=Stopped), pytest.raises(
        Stopped
    ):
        outlets.publish_if_pending(warehouse, "numbers")
    outlets.publish_if_pending(warehouse, "numbers")
    files_before = set(Path(warehouse.root).rglob("*"))
    outlets.publish_if_pending(warehouse, "numbers")
    assert set(Path(warehouse.root).rglob("*")) == files_before and collect_sorted(
        spark.table("resumed.numbers")
    ) == [(0,), (1,)]
    last_load = warehouse.table("numbers").last_load
    assert (last_load.batch, last_load.notes["attempt"]) == (4, 1)


def test_updating_publish_namespace_preserves_table_folder(spark, warehouse, tmp_path):
    dashboards.keep_published(spark, warehouse.root, str(tmp_path / "tables"), "first")
    dashboards.keep_published(spark, warehouse.root, namespace="second")
    assert outlets.get_publish_target(warehouse) == (
        f"file:{tmp_path}/tables",
        "second",
    )


def test_rejects_warehouse_root_as_publish_target(spark, warehouse):
    with pytest.raises(ValueError, match="folder of its own"):
        dashboards.keep_published(spark, warehouse.root, f"{warehouse.root}/")
    assert outlets.get_publish_target(warehouse) is None
