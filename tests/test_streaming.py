"""Streaming results must match batch results for any micro-batch boundaries and after a failure between writes."""

from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stopped,
    assert_tables_equal,
    run_sql,
    sale,
    staging_row,
    make_star,
    fail_before_commit,
    collect_sorted,
    week_start,
)
from tillsight.streaming import live, results_sql, weekly
from tillsight.streaming.intake import FactLoader, MissingInvoices, StagingDeduplicator
from tillsight.streaming.job import ARRIVAL_COLUMNS, SALES, STAGING
from tillsight.streaming.pairs import BasketPairs
from tillsight.streaming.running_totals import (
    CohortActivity,
    CustomerMetrics,
    DailySales,
)
from tillsight.streaming.weekly import ReorderAlerts, WeekClosingJob, WeeklyDemand


class SmallArrayPairs(BasketPairs):
    max_items = 5


def split_into_batches(folder, table, split_fractions):
    """Split a table in arrival order by row count, so batch boundaries can fall inside days and invoices."""
    rows = pq.read_table(f"{folder}/{table}.parquet").sort_by(ARRIVAL_COLUMNS[table])
    return [
        rows[start:end]
        for start, end in pairwise(
            round(fraction * len(rows)) for fraction in (0, *split_fractions, 1)
        )
    ]


@pytest.mark.parametrize(
    ("job_class", "interrupted_table", "statement"),
    [
        (FactLoader, "streamed_sales", results_sql.LOADED_FACTS),
        (StagingDeduplicator, "staging_deduplicated", results_sql.FIRST_DELIVERIES),
        (MissingInvoices, "awaited_invoices", results_sql.MISSING_INVOICES),
        (DailySales, "daily_country_sales", results_sql.DAILY_COUNTRY_SALES),
        (CustomerMetrics, "customer_metrics", results_sql.CUSTOMER_METRICS),
        (CohortActivity, "cohort_activity", results_sql.COHORT_ACTIVITY),
        (WeeklyDemand, "weekly_demand_open_weeks", results_sql.CLOSED_WEEKS),
        (ReorderAlerts, "stock_levels", results_sql.REORDER_ALERTS),
        (ReorderAlerts, "reorder_alerts_open_weeks", results_sql.REORDER_ALERTS),
        (SmallArrayPairs, "pair_counts", results_sql.PAIR_COUNTS),
    ],
    ids=lambda value: "" if " " in str(value) else value,
)
def test_stream_recovers_from_failure_in_second_batch(
    spark, awkward, warehouse, inbox, job_class, interrupted_table, statement
):
    batches_by_table = {
        SALES: split_into_batches(awkward, SALES, [0.2, 0.85]),
        STAGING: split_into_batches(awkward, STAGING, [0.45, 0.6]),
    }
    for batch_index in range(3):
        for table, batches in batches_by_table.items():
            inbox.deliver(table, batches[batch_index])
        job = job_class(spark, awkward, warehouse.root)
        if batch_index == 1:
            with fail_before_commit(interrupted_table), pytest.raises(
                StreamingQueryException
            ):
                inbox.run(job)
        else:
            inbox.run(job)
    if isinstance(job, WeekClosingJob):
        job.close_open_weeks().close_open_weeks()
    assert_tables_equal(job.result().toArrow(), run_sql(awkward, statement))


@pytest.mark.parametrize("job_class", live.STREAMS.values())
def test_replay_of_stored_but_uncheckpointed_batch_is_idempotent(
    spark, warehouse, inbox, job_class
):
    class FailAfterStoreJob(job_class):
        def store(self, rows, batch):
            super().store(rows, batch)
            raise Stopped

    sales = [
        sale(week_start(week), product=key, invoice=str(week))
        for week in range(12)
        for key in (1, 2)
    ]
    star = make_star(spark, sales)
    inbox.deliver(SALES, sales).deliver(STAGING, [staging_row("lost")])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        inbox.run(FailAfterStoreJob(spark, star, warehouse.root))
    job = job_class(spark, star, warehouse.root)
    stored_rows = collect_sorted(job.result())
    assert stored_rows and collect_sorted(inbox.run(job).result()) == stored_rows


def test_keeps_duplicates_with_same_load_time_across_restart(spark, warehouse, inbox):
    for rows in (
        [staging_row()],
        [staging_row(), staging_row(loaded="2021-01-04 13:00")],
        [staging_row(loaded="2031-01-01 00:00")],
    ):
        job = inbox.deliver(STAGING, rows).run(
            StagingDeduplicator(spark, make_star(spark), warehouse.root)
        )
    assert [row.asDict() for row in job.result().collect()] == [
        staging_row(),
        staging_row(),
    ]


def test_rows_with_nulls_in_different_columns_are_not_duplicates(
    spark, warehouse, inbox
):
    lines = [
        staging_row("7", code=None),
        staging_row(None, code="7", loaded="2021-02-01"),
    ]
    assert (
        inbox.deliver(STAGING, lines)
        .run(StagingDeduplicator(spark, make_star(spark), warehouse.root))
        .result()
        .count()
        == 2
    )


def test_quarantined_rows_include_reason(spark, warehouse, inbox):
    overrides = [
        {},
        {"code": "NEW"},
        {"quantity": None},
        {"price": None},
        {"sold": None},
    ]
    lines = [
        staging_row(str(invoice), **override)
        for invoice, override in enumerate(overrides, start=1)
    ]
    inbox.deliver(STAGING, lines).run(
        FactLoader(spark, make_star(spark, [sale()]), warehouse.root)
    )
    reasons = collect_sorted(
        warehouse.table("streamed_quarantine").read(), "invoice", "reason"
    )
    assert reasons == [
        ("2", "unknown_product"),
        ("3", "no_quantity"),
        ("4", "no_price"),
        ("5", "no_date"),
    ]


def test_late_purchase_reassigns_customer_and_removes_empty_cohort(
    spark, warehouse, inbox
):
    march = sale("2021-03-01")
    january = sale("2021-01-01", load_date=week_start(20))
    job = CohortActivity(spark, make_star(spark, [march, january]), warehouse.root)
    assert collect_sorted(inbox.deliver(SALES, [march]).run(job).result()) == [
        (march["date_key"], 0, 1, 1)
    ]
    assert collect_sorted(inbox.deliver(SALES, [january]).run(job).result()) == [
        (january["date_key"], n, 1, 1) for n in (0, 2)
    ]


def test_closed_weeks_are_immutable_and_future_dates_do_not_close_weeks(
    spark, warehouse, inbox
):
    first_batch = [
        sale(week_start(0), quantity=5),
        sale(week_start(50), load_date=week_start(0)),
    ]
    second_batch = [
        sale(week_start(0), quantity=2, load_date=week_start(2)),
        sale(week_start(0), quantity=9, load_date=week_start(3)),
    ]
    job = WeeklyDemand(spark, make_star(spark, first_batch), warehouse.root)
    assert collect_sorted(inbox.deliver(SALES, first_batch).run(job).result()) == []
    assert collect_sorted(inbox.deliver(SALES, second_batch).run(job).result()) == [
        (1, week_start(0), 7, 2)
    ]
    assert collect_sorted(
        inbox.deliver(SALES, [sale(week_start(0), quantity=4)]).run(job).result()
    ) == [(1, week_start(0), 7, 2)]
    assert collect_sorted(
        warehouse.table("weekly_demand_late_rows").read(), "quantity"
    ) == [(4,), (9,)]


@pytest.mark.parametrize(
    "job", [weekly.stream_weekly_demand, weekly.stream_reorder_alerts]
)
def test_second_run_updates_open_and_future_weeks(spark, warehouse, job):
    initial_sales = [
        sale(week_start(0), quantity=1),
        sale(week_start(50), load_date=week_start(0)),
    ]
    sales = [
        *initial_sales,
        sale(week_start(0), quantity=2),
        sale(week_start(1), quantity=90),
        sale(week_start(2), quantity=7),
    ]
    sales += [
        sale(week_start(week), product=2, load_date=week_start(2))
        for week in range(3, 12)
    ]
    expected = collect_sorted(job(spark, make_star(spark, sales)))
    assert (
        ReorderAlerts(spark, make_star(spark, sales), warehouse.root).policy.count()
        == 2
    )
    job(spark, make_star(spark, initial_sales), warehouse.root)
    assert (
        expected
        and collect_sorted(job(spark, make_star(spark, sales), warehouse.root))
        == expected
    )


def test_counts_each_pair_once_when_invoice_exceeds_max_items(spark, warehouse, inbox):
    lines = [sale(product=key) for key in range(8)]
    job = SmallArrayPairs(spark, make_star(spark, lines), warehouse.root)
    job.min_count = 1
    for size in (2, 4, 7, 8):
        counts_df = inbox.deliver(SALES, lines[:size]).run(job).result()
        assert collect_sorted(counts_df, "co_occurrence_count") == [(1,)] * (
            size * (size - 1) // 2
        )


def test_pair_counts_are_exact_after_each_batch_and_only_affected_state_is_fetched(
    spark, warehouse, inbox
):
    class BasketPairsSpy(SmallArrayPairs):
        def store(self, rows, batch):
            rows.persist()
            fetched_counts.append(rows.count())
            super().store(rows, batch)

    base_sales = [
        sale(invoice=str(invoice), product=key)
        for invoice in range(10)
        for key in (1, 2)
    ]
    batches = [
        base_sales,
        [sale(invoice="0", product=key) for key in range(3, 9)],
        base_sales[:4],
    ]
    fetched_counts = []
    job = BasketPairsSpy(spark, make_star(spark, sum(batches, [])), warehouse.root)
    for lines in batches:
        inbox.deliver(SALES, lines).run(job)
        assert collect_sorted(warehouse.table("pair_counts").read()) == [
            ("10001 - ARTICLE 1", "10002 - ARTICLE 2", 10)
        ]
    assert fetched_counts == [1, 1 + 8, 0]


def test_running_query_processes_new_files(spark, warehouse, inbox):
    job = DailySales(spark, make_star(spark, [sale()]), warehouse.root)
    query = job.start(str(inbox.folders[SALES]), processingTime="0 seconds")
    try:
        for line_count, late_count in enumerate([0, 1], start=1):
            inbox.deliver(SALES, [sale(load_date=week_start(late_count))])
            query.processAllAvailable()
            assert collect_sorted(job.result(), "line_count", "late_lines") == [
                (line_count, late_count)
            ]
    finally:
        query.stop()


def test_subsequent_replay_delivers_only_new_rows(spark, warehouse):
    sales = [sale(), sale(load_date=week_start(1))]
    for history in (sales[:1], sales, sales):
        job = DailySales(spark, make_star(spark, history), warehouse.root).replay(
            deliveries=1
        )
        assert collect_sorted(job.result(), "line_count") == [(len(history),)]
