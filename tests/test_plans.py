"""Physical plan checks for the properties that jobs need in order to scale on a cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.support import FIRST_MONDAY, configured, sale, staging_row, make_star
from tillsight.operators import inventory
from tillsight.plans import (
    affinity,
    catalogue,
    demand,
    estimates,
    loading,
    quality,
    retention,
    sales,
    segments,
    stock,
)

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
}


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def plans_of(spark, small, monkeypatch):
    """Return a function that runs a job and captures the physical plans of its Parquet writes and its result."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, *args):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args)

    def run_job(job):
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            plans.append(get_executed_plan(job(spark, small)))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return run_job


@pytest.mark.parametrize(
    "job",
    [
        segments.rfm_load,
        retention.cohort_retention_matrix,
        sales.sales_monthly_load,
        sales.sales_report_publish,
        catalogue.product_seasonality,
        stock.stock_ledger_load,
        estimates.monthly_overlap_approx,
    ],
)
def test_job_scans_fact_table_once_without_python_udfs_or_cross_joins(plans_of, job):
    plans = plans_of(job)
    assert len(re.findall(r"FileScan.*fact_sales\.parquet", plans)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plans)


def test_star_schema_build_scans_staging_twice(plans_of):
    assert (
        len(
            re.findall(
                r"FileScan.*staging_transactions\.parquet",
                plans_of(loading.star_schema_build),
            )
        )
        == 2
    )


def test_sales_cube_scans_fact_table_once_without_expand(plans_of):
    plans = plans_of(sales.sales_cube_load)
    assert (
        len(re.findall(r"FileScan.*fact_sales\.parquet", plans)) == 1
        and "Expand" not in plans
    )


def test_integrity_audit_uses_one_full_scan_and_two_single_column_scans(plans_of):
    scans = re.findall(
        r"FileScan parquet \[(.*?)\].*fact_sales\.parquet",
        plans_of(quality.star_integrity_audit),
    )
    assert sorted(len(columns.split(",")) for columns in scans) == [1, 1, 9]


def test_stock_ledger_partition_count_scales_with_history_size(plans_of, monkeypatch):
    monkeypatch.setattr(inventory, "HISTORY_TASK_BYTES", 100)
    assert (
        max(
            map(
                int,
                re.findall(
                    r"RoundRobinPartitioning\((\d+)\)",
                    plans_of(stock.stock_ledger_load),
                ),
            )
        )
        > 64
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plans_of):
    scans = re.findall(
        r"FileScan.*fact_sales\.parquet.*", plans_of(affinity.association_rules)
    )
    assert scans
    for scan in scans:
        assert "Not(EqualTo(is_return,true))" in scan
        assert "unit_price" not in scan and "customer_key" not in scan


def test_backtest_evaluates_arrow_fit_udf_once(plans_of):
    plans = plans_of(demand.catalogue_backtest)
    assert plans.count("ArrowEvalPython") == plans.count("fit(") == 1


def test_top_n_per_group_is_limited_before_shuffle(plans_of):
    assert re.search(r"WindowGroupLimit.*Partial", plans_of(affinity.top_pairs_by_lift))


def test_invoice_repair_splits_skewed_partitions_in_every_join(spark):
    skewed_key = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    sales_df = spark.range(0, 60_000, 1, 8).select(
        F.sha1(F.col("id").cast("string")).alias("invoice"),
        skewed_key.alias("customer_key"),
        skewed_key.alias("product_key"),
        F.date_add(F.lit(FIRST_MONDAY), (skewed_key % 7 - 1).cast("int")).alias(
            "date_key"
        ),
        (skewed_key < 0).alias("is_return"),
    )
    star = make_star(spark, [sale()], staging_transactions=[staging_row()]).with_sales(
        sales_df
    )
    with configured(spark, LARGE_TABLE_CONF):
        match_counts_df = (
            quality.repair_invoices(star)
            .groupBy("matched")
            .agg(F.count("*"), F.max("invoice"))
        )
        assert {row[0]: row[1] for row in match_counts_df.collect()} == {
            True: 20_001,
            False: 39_999,
        }
        assert get_executed_plan(match_counts_df).count("skew=true") == 3
