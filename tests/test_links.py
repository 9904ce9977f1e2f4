"""Tests that candidates that cannot reach a customer's top-N recommendations are not shuffled."""

from pyspark.sql import functions as F

from tests.support import configured, measured, collect_sorted
from tillsight.models import recommendations

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_candidates_below_top_n_cutoff_are_not_shuffled(spark, tmp_path):
    num_customers, n = 300, 30
    purchases_df = spark.range(num_customers).selectExpr(
        "id AS customer_key", "0L AS product_key", "false AS lately"
    )
    purchases_df = purchases_df.union(
        spark.range(4 * n + 1).selectExpr("-1L", "id", "false")
    )
    neighbors_df = spark.range(1, 4 * n + 1).selectExpr(
        "0L AS product_key", "id AS companion", "1 / id AS affinity"
    )
    empty_best_sellers_df = purchases_df.limit(0).select(
        "customer_key", "product_key", F.lit(1).alias("list_rank")
    )
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        result_df = recommendations.recommend(
            purchases_df, neighbors_df, empty_best_sellers_df, n
        )
    assert collect_sorted(result_df) == [
        (customer, rank, rank)
        for customer in range(num_customers)
        for rank in range(1, n + 1)
    ]
    assert 0 < metrics["shuffle records written"] < 4 * num_customers * n
