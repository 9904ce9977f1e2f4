"""Tests that the co-purchase stream matches a full recount and updates only the state affected by each micro-batch."""

import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameReader

from tests.support import Inbox, Stopped, measured, sale, make_star, collect_sorted
from tillsight import Warehouse
from tillsight.sources.files import Folder
from tillsight.streaming.job import SALES
from tillsight.streaming.pairs import BasketChanges, BasketPairs


class SmallBaskets(BasketPairs):
    max_items, min_count = 4, 3


def make_basket_sales(products_by_invoice):
    return [
        sale(invoice=str(invoice), product=key)
        for invoice, keys in products_by_invoice.items()
        for key in keys
    ]


def reference_pair_counts(sales, min_count):
    items_by_invoice = defaultdict(set)
    for row in sales:
        items_by_invoice[row["invoice"]].add(
            f"{10000 + row['product_key']} - ARTICLE {row['product_key']}"
        )
    counts = Counter(
        pair
        for basket in items_by_invoice.values()
        for pair in combinations(sorted(basket), 2)
    )
    return sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_count
    )


def test_counts_are_exact_across_restarts_when_baskets_exceed_max_items(
    spark, warehouse, inbox
):
    rng = random.Random(3)
    sales = make_basket_sales(
        {
            invoice: rng.choices(range(14), k=rng.choice([2, 3, 4, 12]))
            for invoice in range(30)
        }
    )
    rng.shuffle(sales)
    large_basket_sales = make_basket_sales(
        {f"large {n}": [*range(20, 25), 30] for n in range(3)}
    )
    star = make_star(spark, sales + large_basket_sales)
    delivered_sales = []
    for batch in (
        sales[:70] + large_basket_sales[:-1],
        sales[50:],
        large_basket_sales[-1:],
    ):
        delivered_sales += batch
        job = inbox.deliver(SALES, batch).run(SmallBaskets(spark, star, warehouse.root))
        assert collect_sorted(job.result()) == reference_pair_counts(delivered_sales, 3)
    assert job.table.last_load.rows == 5


def test_small_batch_cost_does_not_grow_with_history(spark, tmp_path):
    rng = random.Random(4)
    late_sales = make_basket_sales({0: [70], "new": [1, 2, 3]})
    history = [
        make_basket_sales({n: rng.sample(range(60), 3) for n in invoice_ids})
        for invoice_ids in (range(200), range(200, 2000))
    ]
    star = make_star(spark, sum(history, late_sales))
    run_metrics = []
    for name, sales in [("short", history[0]), ("long", history[0] + history[1])]:
        inbox = Inbox(tmp_path / name)
        job = SmallBaskets(spark, star, Warehouse(spark).root)
        inbox.deliver(SALES, sales).run(job)
        with measured(spark, tmp_path) as metrics:
            inbox.deliver(SALES, late_sales + sales[:30]).run(job)
        run_metrics.append(metrics)
        assert (
            collect_sorted(job.result()) == reference_pair_counts(sales + late_sales, 3)
            and job.table.last_load.rows <= 6
        )
    assert (
        run_metrics[0]["number of updated state rows"]
        == run_metrics[1]["number of updated state rows"]
        < 30
    )
    assert (
        run_metrics[1]["shuffle records written"]
        <= run_metrics[0]["shuffle records written"] + 12
        < 300
    )


def test_late_rows_in_large_baskets_look_up_pairs_by_key(spark, warehouse, inbox):
    history = make_basket_sales(
        {
            1: [1, 9],
            2: [1, 9],
            3: [8, 9],
            4: [8, 9, 2],
            "large": range(1, 7),
            "full": [2, 3, 4, 5],
        }
    )
    late_sales = make_basket_sales({"large": [8, 9], "full": [8]})
    job = SmallBaskets(spark, make_star(spark, history + late_sales), warehouse.root)
    assert collect_sorted(inbox.deliver(SALES, history).run(job).result()) == []
    with patch.object(
        DataFrameReader,
        "load",
        side_effect=AssertionError("the stored tallies were searched"),
    ):
        inbox.deliver(SALES, late_sales).run(job)
    assert (
        collect_sorted(job.result()) == reference_pair_counts(history + late_sales, 3)
        and job.table.last_load.rows == 3
    )


def test_failure_between_chained_queries_preserves_exactly_once_counts(
    spark, warehouse, inbox
):
    def store_then_fail(job, df, batch_id):
        original_store(job, df, batch_id)
        raise Stopped

    sales = make_basket_sales({invoice: [1, 2] for invoice in range(3)})
    original_store = BasketChanges.store
    job = SmallBaskets(spark, make_star(spark, sales), warehouse.root)
    inbox.deliver(SALES, sales)
    fail_before_handoff = patch.object(Folder, "rename", side_effect=Stopped)
    for failure_patch in (
        fail_before_handoff,
        patch.object(BasketChanges, "store", store_then_fail),
    ):
        with failure_patch, pytest.raises(StreamingQueryException, match="Stopped"):
            inbox.run(job)
    assert collect_sorted(inbox.run(job).result()) == reference_pair_counts(sales, 3)


def test_chained_queries_process_files_as_they_arrive(spark, warehouse, inbox):
    sales = make_basket_sales({invoice: [1, 2] for invoice in range(3)})
    job = SmallBaskets(spark, make_star(spark, sales), warehouse.root)
    query_chain = job.start(str(inbox.folders[SALES]), processingTime="0 seconds")
    try:
        inbox.deliver(SALES, sales)
        query_chain.processAllAvailable()
        assert collect_sorted(job.result()) == reference_pair_counts(sales, 3)
    finally:
        query_chain.stop()
    assert not any(query.isActive for query in query_chain.queries)
