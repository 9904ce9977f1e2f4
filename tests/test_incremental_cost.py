"""Tests that the cost of an incremental load scales with the batch size, not with the stored history."""

from datetime import date

from pyspark.sql import functions as F

from tests.support import (
    FIRST_MONDAY,
    configured,
    measured,
    sale,
    staging_row,
    make_star,
    collect_sorted,
    week_start,
)
from tillsight import Star, Warehouse
from tillsight.operators import staging
from tillsight.plans import incremental, recurring, segments
from tillsight.sources import warehouse as storage
from tillsight.sources.bucketed import BucketedTable

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_files_read_per_batch_do_not_grow_with_history(spark, tmp_path):
    # Synthetic export lines. The second duplicates a row that is already staged.
    records = [
        f"{invoice},10001,ARTICLE 1,1,2020-01-04 10:00:00,1,1.0,Land 1"
        for invoice in (9, 1)
    ]
    all_days = [date(2020 + n // 12, n % 12 + 1, 4) for n in range(20)]
    files_read = []
    for num_months in (2, 20):
        days, warehouse = all_days[:num_months], Warehouse(spark)
        history = {
            "staging_transactions": [
                staging_row(sold=f"{day} 10:00", loaded=str(day)) for day in days
            ]
        }
        history["dim_date"] = list(zip(all_days))
        initial_star, updated_star = (
            make_star(
                spark,
                list(map(sale, days)),
                export_lines=[(n, "a.csv", text) for n, text in lines],
                **history,
            )
            for lines in ([], enumerate(records))
        )
        recurring.exports_to_star_load(spark, initial_star, warehouse.root)
        with measured(spark, tmp_path) as metrics:
            added_df = recurring.exports_to_star_load(
                spark, updated_star, warehouse.root
            )
        assert collect_sorted(added_df, "invoice") == [("9",)]
        files_read.append(metrics["number of files read"])
    assert 0 < files_read[1] <= files_read[0]


def test_redelivery_check_shuffles_only_staged_rows_for_batch_dates(spark, tmp_path):
    batch = [
        staging_row(loaded="2031-01-01"),
        staging_row("new", sold=None, loaded="2031-01-01"),
    ]
    shuffle_counts = []
    for num_weeks in (100, 1000):
        history = [
            staging_row(sold=f"{week_start(week)} 10:00") for week in range(num_weeks)
        ] + [staging_row("new", sold=None)]
        staging_df = make_star(spark, staging_transactions=history + batch).staging
        with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
            flagged_df = staging.mark_recent_redeliveries(
                staging_df, F.year("loaded_at") == 2031
            )
            assert collect_sorted(flagged_df, "is_redelivery") == [(True,), (True,)]
        shuffle_counts.append(metrics["shuffle records written"])
    assert shuffle_counts[1] <= shuffle_counts[0] + 4 < 40


def test_join_does_not_shuffle_bucketed_side(spark, warehouse, monkeypatch):
    monkeypatch.setattr(storage, "MAX_FOLDERS", 2)
    table = BucketedTable(warehouse, "numbers", ["id"], buckets=3)
    for start, stop in [(0, 100), (100, 110), (110, 120)]:
        table.append(table.aligned(spark.range(start, stop)))
    reopened = BucketedTable(warehouse, "numbers", ["id"])
    assert reopened.buckets == 3 and len(reopened.read().inputFiles()) == 6
    with configured(spark, NO_BROADCAST_CONF):
        unmatched_df = reopened.aligned(spark.range(118, 122)).join(
            reopened.read(), "id", "left_anti"
        )
        assert (
            unmatched_df._jdf.queryExecution()
            .executedPlan()
            .toString()
            .count("Exchange")
            == 1
        )
        assert collect_sorted(unmatched_df) == [(120,), (121,)]
    assert warehouse.table("numbers").read().count() == 120
    assert spark.catalog.listTables("default", "tillsight_*") == []


def test_bucketed_table_reads_existing_unbucketed_rows(spark, warehouse):
    warehouse.table("numbers").replace(spark.range(5))
    table = BucketedTable(warehouse, "numbers", ["id"])
    table.append(table.aligned(spark.range(5, 9)))
    assert collect_sorted(
        table.aligned(spark.range(10)).join(table.read(), "id", "left_anti")
    ) == [(9,)]


def test_small_rfm_merge_does_not_shuffle_stored_orders_aggregates_or_scores(
    spark, warehouse, tmp_path
):
    late_sale = sale(week_start(1), customer=7, quantity=50, invoice="late")
    num_customers = 3000
    seed_star = make_star(spark, [sale(), late_sale])
    values = {
        **sale(),
        "invoice": F.col("id"),
        "customer_key": F.col("id") % num_customers,
    }
    history_df = spark.range(10 * num_customers).select(
        *(F.lit(values[name]).cast(dtype) for name, dtype in seed_star.sales.dtypes)
    )
    sales_df = seed_star.sales.filter("invoice = 'late'").union(history_df)
    customers_df = spark.range(num_customers).toDF("customer_key")
    star = Star.of(
        {
            "fact_sales": sales_df,
            "dim_customer": customers_df,
            "dim_date": seed_star.dates,
        }
    )
    incremental.merge_rfm(warehouse, star, FIRST_MONDAY)
    incremental.merge_rfm(warehouse, star, date(2021, 1, 5))
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        incremental.merge_rfm(warehouse, star, week_start(1))
    # The source customer dimension is the only table that must be shuffled to match the bucketing.
    assert metrics["shuffle records written"] < 1.3 * num_customers
    assert collect_sorted(warehouse.table("fact_rfm").read()) == collect_sorted(
        segments.rfm_load(spark, star)
    )
