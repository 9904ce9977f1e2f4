"""Storage tests: atomic replace, append and merge, CSV and JDBC round trips, and input sources."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException, PySparkException

from tests.support import (
    configured,
    make_dataframe,
    sale,
    staging_row,
    make_star,
    collect_sorted,
)
from tillsight import Database, Star, open_star
from tillsight.operators.audits import build_load_audit
from tillsight.plans import demand
from tillsight.schemas import EXPORT_HEADER_MAPPING
from tillsight.session import SCALE_SETTINGS, SETTINGS, run_concurrently
from tillsight.sources import scratch
from tillsight.sources import warehouse as storage
from tillsight.sources.outlets import publish_table
from tillsight.sources.star import MissingInputError
from tillsight.sources.warehouse import LoadError


def make_failing_dataframe(spark):
    return spark.range(0, 8, 1, 8).selectExpr(
        "if(id < 7, id, raise_error('lost')) AS id"
    )


def test_failed_load_preserves_existing_rows(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(make_failing_dataframe(spark))
    assert collect_sorted(table.read()) == [(0,), (1,)]
    assert collect_sorted(table.replace(spark.range(5, 6)).read()) == [(5,)]
    assert len(table.superseded_folders()) == 2


def test_load_is_not_committed_on_row_count_mismatch(spark, warehouse, monkeypatch):
    table = warehouse.table("numbers")
    monkeypatch.setattr(
        table, "_write", lambda df, path: df.filter("id > 0").write.parquet(path)
    )
    with pytest.raises(LoadError, match="produced 3 rows but stored 2"):
        table.replace(spark.range(3))
    assert table.last_load is None


def test_load_audit_detects_missing_files(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(0, 4, 1, 2))
    assert collect_sorted(build_load_audit({"numbers": table})) == [("numbers", 4, 4)]
    os.remove(table.read().inputFiles()[0].removeprefix("file://"))
    with pytest.raises(PySparkException, match="produced 4 rows but found 2"):
        build_load_audit({"numbers": table}).collect()


def test_replace_can_read_from_target_table(spark, warehouse):
    table = warehouse.table("numbers").replace(spark.range(3))
    assert collect_sorted(table.replace(table.read().filter("id > 0")).read()) == [
        (1,),
        (2,),
    ]


def test_append_is_idempotent_per_batch_id(spark, warehouse):
    table = warehouse.table("numbers")
    for batch_id in (0, 0, 1, 0, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert collect_sorted(table.read()) == [(0,), (1,)]
    with pytest.raises(LoadError, match="another schema"):
        table.append(spark.range(1).toDF("other"))


def test_merge_results_are_unchanged_by_compaction(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    upsert_table = warehouse.table("latest")
    additive_table = warehouse.table("sums")
    for batch_id, updates in enumerate(
        [[("a", 1), ("b", 2)], [("a", 3)], [("c", 4)], [("b", None), ("c", 5)]]
    ):
        updates_df = spark.createDataFrame(updates, "key string, value long")
        for table in (upsert_table, additive_table, upsert_table, additive_table):
            table.merge(updates_df, ["key"], batch_id, additive=table is additive_table)
    assert collect_sorted(upsert_table.read()) == [("a", 3), ("b", None), ("c", 5)]
    assert collect_sorted(additive_table.read()) == [("a", 4), ("b", 2), ("c", 9)]
    assert len(upsert_table.locations()) == 2


def test_append_compaction_limits_folder_count_and_skips_large_old_folder(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 3)
    (oldest_folder,) = warehouse.table("numbers").append(spark.range(100)).locations()
    for i in range(100, 112):
        folders = (
            warehouse.table("numbers")
            .append(spark.range(i, i + 1, 1, 1), i)
            .locations()
        )
        assert len(folders) <= 3 and folders[0] == oldest_folder
    assert warehouse.table("numbers").last_load.number == 13
    assert collect_sorted(warehouse.table("numbers").read()) == [
        (i,) for i in range(112)
    ]


def test_table_group_publish_is_atomic(spark, warehouse):
    group = warehouse.group("report").publish(
        {"a": spark.range(1), "b": spark.range(1)}
    )
    with pytest.raises(PySparkException):
        group.publish({"a": spark.range(9), "b": make_failing_dataframe(spark)})
    assert [df.count() for df in group.read().values()] == [1, 1]


def test_csv_round_trip_preserves_values_except_empty_strings(spark, warehouse):
    # Synthetic edge cases for CSV writers and parsers.
    texts = [
        "007",
        " a ",
        "\tb\u00a0",
        "a,b",
        '7"',
        '"',
        '""',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#c",
        "null",
    ]
    texts.append("é手" * 40_000)
    df = spark.createDataFrame(
        [(text, n) for n, text in enumerate([*texts, None, ""])], "text string, n int"
    )
    stored_df = warehouse.export("texts").replace(df).read()
    assert [text for _, text in collect_sorted(stored_df, "n", "text")] == [
        *texts,
        None,
        None,
    ]


def test_missing_or_malformed_csv_leaves_forecast_table_unchanged(
    spark, warehouse, tmp_path
):
    csv_path = tmp_path / "handoff.csv"
    header = "product_key,week_start,type,quantity,stock_code,description\n"
    csv_path.write_text(header + "1,2021-01-04,actual,2,007,\n")
    expected = [(1, date(2021, 1, 4), "actual", 2, "007", None)]
    assert (
        collect_sorted(demand.forecast_csv_load(spark, str(csv_path), warehouse.root))
        == expected
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        demand.forecast_csv_load(spark, str(tmp_path / "absent.csv"), warehouse.root)
    csv_path.write_text(header + "1,2021-01-04,actual,many,007,\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        demand.forecast_csv_load(spark, str(csv_path), warehouse.root)
    assert collect_sorted(warehouse.table("fact_forecast").read()) == expected


@pytest.fixture
def database(spark):
    with Database.embedded(spark) as embedded_db:
        yield embedded_db


@pytest.fixture
def extremes(spark):
    rows = [
        (
            2**63 - 1,
            date(1999, 12, 31),
            datetime(2024, 3, 31, 2, 30),
            Decimal("9" * 25 + ".999"),
        ),
        (-5, date(2024, 2, 29), datetime(2024, 3, 10, 2, 30, 1), None),
        (0, None, None, None),
    ]
    return spark.createDataFrame(
        [*rows, rows[0]], "key long, day date, time timestamp_ntz, amount decimal(28,3)"
    )


def test_jdbc_replace_overwrites_rows_and_preserves_values(spark, database, extremes):
    database.replace("sample", extremes.limit(1))
    assert database.replace("sample", extremes) == 4
    for partition_col in ("key", "day", "time"):
        stored_df = database.read(spark, "sample", split_by=["absent", partition_col])
        assert (collect_sorted(stored_df), stored_df.rdd.getNumPartitions()) == (
            collect_sorted(extremes),
            3,
        )
    assert collect_sorted(
        database.query(spark, 'SELECT MIN("key") AS least FROM sample')
    ) == [(-5,)]


def test_repeated_task_commits_do_not_duplicate_jdbc_rows(
    spark, database, extremes, monkeypatch
):
    original_insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda *args: [original_insert(*args), original_insert(*args)],
    )
    database.replace("sample", extremes)
    assert collect_sorted(database.read(spark, "sample")) == collect_sorted(extremes)


def test_jdbc_load_rolls_back_on_row_count_mismatch(
    spark, database, extremes, monkeypatch
):
    database.replace("sample", extremes.limit(1))
    original_insert = Database._insert
    monkeypatch.setattr(
        Database,
        "_insert",
        lambda self, name, df, types: original_insert(self, name, df.limit(2), types),
    )
    with pytest.raises(LoadError):
        database.replace("sample", extremes)
    assert database.read(spark, "sample").count() == 1


def test_publish_writes_each_table_version_to_catalog_plugin(
    spark, database, warehouse, tmp_path, caplog
):
    catalog_conf = {
        "spark.sql.catalog.reports": "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog",
        "spark.sql.catalog.reports.url": database.url,
    }
    with configured(spark, catalog_conf):
        for df in (spark.range(3), spark.range(5, 7)):
            publish_table(
                warehouse.table("numbers").replace(df),
                str(tmp_path),
                "reports.BOARDS",
                "NUMBERS",
            )
    assert collect_sorted(database.query(spark, "SELECT * FROM boards.numbers")) == [
        (5,),
        (6,),
    ]
    assert "in-memory" not in caplog.text


def test_open_star_resolves_catalog_and_warehouse_tables(spark, warehouse):
    sales_df = make_star(spark, [sale()]).sales
    spark.sql("CREATE DATABASE shop")
    sales_df.write.saveAsTable("shop.fact_sales")
    warehouse.table("fact_sales").replace(sales_df)
    for source in ("catalog:shop", warehouse.root):
        assert collect_sorted(open_star(spark, source).sales) == collect_sorted(
            sales_df
        )
    with pytest.raises(MissingInputError, match="dim_date"):
        open_star(spark, warehouse.root).table("dim_date")


def test_staging_accepts_raw_export_headers(spark):
    staging_df = make_dataframe(spark, "staging_transactions", [staging_row()])
    star = Star.of(
        {"staging_transactions": staging_df.toDF(*EXPORT_HEADER_MAPPING, "loaded_at")}
    )
    assert star.staging.collect()[0].asDict() == staging_row()


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(2))
    with scratch.scratch_scope(spark):
        (scoped_file,) = scratch.materialize(spark.range(0, 2, 1, 1)).inputFiles()
        assert os.path.exists(scoped_file.removeprefix("file://"))
    assert not os.path.exists(scoped_file.removeprefix("file://"))
    assert outer_df.count() == 2


def test_concurrent_scratch_scopes_are_isolated(spark):
    barrier = Barrier(2, timeout=120)

    def exit_scope_first():
        with scratch.scratch_scope(spark):
            barrier.wait()
            barrier.wait()
        barrier.wait()

    with ThreadPoolExecutor(1) as pool, scratch.scratch_scope(spark):
        pool.submit(exit_scope_first)
        barrier.wait()
        (df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(0, 2, 1, 1))
        )
        barrier.wait()
        barrier.wait()
        assert df.count() == 2
    assert not os.path.exists(df.inputFiles()[0].removeprefix("file://"))


def test_open_star_applies_scale_settings_and_preserves_user_overrides(
    spark, small, caplog
):
    user_session, (overridden_key, *unset_keys) = spark.newSession(), SCALE_SETTINGS
    user_session.conf.set(overridden_key, "false")
    for key in unset_keys:
        user_session.conf.unset(key)
    open_star(user_session, small)
    assert [user_session.conf.get(key) for key in unset_keys] == [
        SETTINGS[key] for key in unset_keys
    ]
    assert (
        user_session.conf.get(overridden_key) == "false"
        and f"{overridden_key} is false" in caplog.text
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    conf = {"spark.master": "yarn", "spark.app.id": "app"}
    cluster_session = SimpleNamespace(
        conf=conf, sparkContext=SimpleNamespace(getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(cluster_session, "rows")
    conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert scratch.scratch_path(cluster_session, "rows").startswith(
        "hdfs:///shared/tillsight-app/rows-"
    )
