"""Tests for ML models: accuracy on a time-based holdout, no data leakage, and behavior on small inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_tables_equal, run_sql, collect_sorted
from tillsight.models import recommendations


def assert_leading_columns_match(df, source_dir, query):
    """Assert that all but the last column match the query and the last holds finite, non-negative predictions."""
    actual = df.toArrow()
    assert_tables_equal(actual.drop_columns(df.columns[-1]), run_sql(source_dir, query))
    predictions = actual[df.columns[-1]].to_numpy()
    assert np.isfinite(predictions).all() and (predictions >= 0).all()


def test_popular_recommendations_extend_past_products_a_heavy_buyer_purchased(spark):
    rows = [
        (customer, product)
        for customer, count in enumerate([30, 25, 1])
        for product in range(count)
    ]
    purchases_df = spark.createDataFrame(rows, "customer_key long, product_key long")
    result_df = recommendations.recommend_popular_products(purchases_df, n=2, head=4)
    assert collect_sorted(result_df) == [(1, 25, 1), (1, 26, 2), (2, 1, 1), (2, 2, 2)]


def test_recommendations_match_brute_force_including_low_ranked_neighbors(spark):
    rng = random.Random(8)
    affinities = {
        (a, b): rng.randint(1, 30) / 30 for a in range(40) for b in range(40) if a != b
    }
    nearest_neighbors = sorted(
        range(1, 40), key=lambda neighbor: (-affinities[0, neighbor], neighbor)
    )
    affinities |= {
        (a, b): 0.01 for a in nearest_neighbors[:10] for b in range(40) if a != b
    }
    products_by_customer = {
        0: {0, *nearest_neighbors[:10]},
        **{size: set(rng.sample(range(40), size)) for size in (1, 5, 20, 38, 40)},
    }
    purchases_df = spark.createDataFrame(
        [
            (customer, product, False)
            for customer, products in products_by_customer.items()
            for product in products
        ],
        "customer_key long, product_key long, lately boolean",
    )
    rows = [(*pair, affinity) for pair, affinity in affinities.items()]
    neighbors_df = spark.createDataFrame(rows, ["product_key", "companion", "affinity"])
    empty_best_sellers_df = purchases_df.limit(0).select(
        "customer_key", "product_key", F.lit(1).alias("list_rank")
    )
    result_df = recommendations.recommend(
        purchases_df, neighbors_df, empty_best_sellers_df, n=3
    )
    actual = collect_sorted(result_df, "customer_key", "list_rank", "product_key")

    def get_top_candidates(products):
        return sorted(
            set(range(40)) - products,
            key=lambda candidate: (
                -max(affinities[product, candidate] for product in products),
                candidate,
            ),
        )[:3]

    assert actual == [
        (customer, *entry)
        for customer, purchased in products_by_customer.items()
        for entry in enumerate(get_top_candidates(purchased), start=1)
    ]
    assert actual[0] == (0, 1, nearest_neighbors[10])
