"""Check approximate aggregations against exact results."""

import math
import random
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import run_sql, collect_sorted
from tillsight.operators import sketches
from tillsight.operators.similarity import find_similar_customers
from tillsight.plans import estimates
from tillsight.plans.common_sql import (
    DATED_SALES,
    HAS_KNOWN_CUSTOMER,
    HAS_KNOWN_PRODUCT,
    MONTH,
    PURCHASES,
    REVENUE,
)


@pytest.fixture(params=["medium", "awkward", "blank"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_rows(folder, query):
    return [tuple(row.values()) for row in run_sql(folder, query).to_pylist()]


def test_rolling_distinct_buyers_are_close_to_exact(spark, folder):
    visits_sql = f"""(
        SELECT DISTINCT store_key, date_key, customer_key FROM {PURCHASES} SEMI JOIN dim_store USING (store_key))"""
    window_counts_sql = ", ".join(
        f"count(DISTINCT v.customer_key) FILTER (d.date_key - v.date_key < {n})"
        for n in (7, 28, 365)
    )
    exact = query_rows(
        folder,
        f"""SELECT store_key, d.date_key, {window_counts_sql} FROM {visits_sql} d JOIN {visits_sql} v USING (store_key)
        WHERE v.date_key <= d.date_key GROUP BY ALL ORDER BY ALL""",
    )
    for actual, expected in zip(
        collect_sorted(estimates.active_customers_approx(spark, folder)),
        exact,
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def test_rolling_window_bounds_are_exact_despite_date_gaps(spark):
    rng = random.Random(2)
    window_sizes = (1, 2, 7, 30)
    days = [
        date(1969, 11, 1) + timedelta(offset)
        for offset in range(150)
        if rng.random() < 0.6 and offset // 40 != 2
    ]
    visits = [(1, day, rng.randrange(200)) for day in days for _ in range(3)]
    purchases_df = spark.createDataFrame(
        visits, "store_key long, date_key date, customer_key long"
    )
    assert collect_sorted(
        sketches.rolling_distinct_buyers(
            sketches.daily_buyer_sketches(purchases_df), window_sizes
        )
    ) == [
        (
            1,
            end,
            *(
                len({buyer for _, day, buyer in visits if 0 <= (end - day).days < size})
                for size in window_sizes
            ),
        )
        for end in days
    ]


def test_monthly_overlap_is_exact_within_sketch_capacity(spark, folder):
    buyers = dict(
        query_rows(
            folder,
            f"SELECT {MONTH}, list(DISTINCT customer_key) FROM {PURCHASES} GROUP BY 1",
        )
    )
    assert collect_sorted(estimates.monthly_overlap_approx(spark, folder)) == [
        (
            earlier,
            later,
            len(buyers[earlier]),
            len(buyers[later]),
            len(set(buyers[earlier]) & set(buyers[later])),
        )
        for earlier, later in combinations(sorted(buyers), 2)
    ]


def test_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    buyer_key_ranges = [
        (date(2021, 1, 31), 0, 300_000),
        (date(2021, 2, 7), 200_000, 600_000),
    ]
    january_df, february_df = (
        spark.range(low, high)
        .toDF("customer_key")
        .withColumns({"date_key": F.lit(day), "store_key": F.lit(1)})
        for day, low, high in buyer_key_ranges
    )
    purchases_df = january_df.union(february_df)
    daily_df = sketches.daily_buyer_sketches(purchases_df)
    monthly_df = sketches.monthly_buyer_sketches(purchases_df)
    assert collect_sorted(sketches.rolling_distinct_buyers(daily_df))[1][
        2:
    ] == pytest.approx((400_000, 600_000, 600_000), rel=0.03)
    assert collect_sorted(sketches.monthly_overlap(monthly_df))[0][2:] == pytest.approx(
        (300_000, 400_000, 100_000), rel=0.05
    )
    assert all(
        len(row.buyers) < 263_000 for row in daily_df.collect() + monthly_df.collect()
    )
    reordered_df = sketches.daily_buyer_sketches(
        purchases_df.union(january_df).repartition(3)
    )
    assert collect_sorted(
        sketches.rolling_distinct_buyers(reordered_df)
    ) == collect_sorted(sketches.rolling_distinct_buyers(daily_df))


def test_order_value_percentiles_are_within_rank_error(spark, folder):
    orders_sql = f"""SELECT {MONTH} AS m, {REVENUE}::DOUBLE AS v FROM {DATED_SALES}
        WHERE invoice NOT NULL GROUP BY m, invoice"""
    exact = query_rows(
        folder,
        f"SELECT m, list(v ORDER BY v) FROM ({orders_sql}) GROUP BY m ORDER BY m",
    )
    approx = collect_sorted(estimates.invoice_value_quantiles_approx(spark, folder))
    assert [row[:2] for row in approx] == [
        (month, len(values)) for month, values in exact
    ]
    for row, (_, values) in zip(approx, exact):
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            neighbours = values[
                max(math.floor(quantile * len(values)) - 1, 0) : math.ceil(
                    quantile * len(values)
                )
                + 1
            ]
            assert neighbours[0] - 1e-9 <= estimate <= neighbours[-1] + 1e-9


def assert_similarity_recall(actual, customer_products):
    eligible = sorted(
        (key, set(products))
        for key, products in customer_products
        if len(products) >= 10
    )
    pairs = (
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(eligible, 2)
    )
    expected = {pair for pair in pairs if pair[3] >= 0.5}
    assert {pair for pair in expected if pair[3] == 1} <= set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected)


def test_similar_customers_have_no_false_positives_and_high_recall(spark, folder):
    customer_products_sql = f"""SELECT customer_key, list(DISTINCT product_key) FROM fact_sales
        WHERE NOT is_return AND {HAS_KNOWN_CUSTOMER} AND {HAS_KNOWN_PRODUCT} GROUP BY 1"""
    assert_similarity_recall(
        collect_sorted(estimates.similar_customers_approx(spark, folder)),
        query_rows(folder, customer_products_sql),
    )


def test_skewed_buckets_and_duplicate_product_sets_do_not_drop_pairs(spark):
    rng = random.Random(4)
    customer_products = [
        (key, [*range(7), *rng.sample(range(7, 30), rng.randint(2, 9))])
        for key in range(60)
    ]
    customer_products += [(key, list(range(12))) for key in range(100, 400)]
    rows = [
        (key, product) for key, products in customer_products for product in products
    ]
    purchases_df = spark.createDataFrame(rows, "customer_key long, product_key long")
    actual = collect_sorted(find_similar_customers(purchases_df, crowded=3))
    assert_similarity_recall(actual, customer_products)
    assert actual == collect_sorted(find_similar_customers(purchases_df, crowded=1000))
