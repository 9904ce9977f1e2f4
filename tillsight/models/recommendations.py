"""Product recommendations using item-to-item collaborative filtering (Linden, Smith and York, 2003).

Matrix factorisation would have to score every customer against every product, whereas this approach scales with
the number of purchases. A candidate is scored by its strongest link to a product the customer already owns.
Links are weighted by the candidate's number of recent first-time buyers, and best sellers backfill the list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.models.customer_outlook import with_cutoff
from tillsight.operators.baskets import build_baskets, directed_rules, pair_metrics
from tillsight.operators.joins import inner_join_dimensions
from tillsight.operators.links import OWNERSHIP_KEYS, top_linked_products
from tillsight.operators.pairing import COUNT_COLUMN
from tillsight.operators.ranking import with_row_number, top_n_per_group
from tillsight.sources.scratch import materialize

NUM_RECOMMENDATIONS = 10
NUM_BEST_SELLERS = 100
MOMENTUM_DAYS = 120


def purchase_history(
    purchases: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return ``first_bought``, the latest ``date_key`` and ``cutoff`` per customer and product in the dimensions."""
    date_ranges = purchases.groupBy(*OWNERSHIP_KEYS).agg(
        F.min("date_key").alias("first_bought"), F.max("date_key").alias("date_key")
    )
    return with_cutoff(
        materialize(inner_join_dimensions(date_ranges, customers, products))
    )


def owned_at_cutoff(history: DataFrame) -> DataFrame:
    """Return the products each customer had bought by the cutoff, with ``lately`` flagging recent first purchases."""
    is_recent = F.datediff("cutoff", "first_bought") < MOMENTUM_DAYS
    return history.filter(F.col("first_bought") <= F.col("cutoff")).select(
        *OWNERSHIP_KEYS, is_recent.alias("lately")
    )


def recommend_popular_products(
    owned: DataFrame, n: int = NUM_RECOMMENDATIONS, head: int = NUM_BEST_SELLERS
) -> DataFrame:
    """Return the top ``n`` products by buyer count that each customer doesn't own, with ``list_rank``.

    For a customer who owns k products, only the top n + k need to be searched. The top ``head`` products suffice
    for nearly all customers; for the rest, further candidates are generated in blocks of that size.
    """
    buyer_counts = owned.groupBy("product_key").agg(F.count("*").alias("buyers"))
    ranking = materialize(
        with_row_number(
            buyer_counts, [], [F.desc("buyers"), "product_key"], "place"
        ).drop("buyers")
    )
    head_depth = F.count_if(F.col("place") <= head) + n
    search_depths = (
        owned.join(ranking, "product_key")
        .groupBy("customer_key")
        .agg(
            F.when(head_depth <= head, head_depth)
            .otherwise(F.count("*") + n)
            .alias("depth")
        )
    )
    candidate_ranks = search_depths.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "depth", F.lit(head)))
    ).select(
        "customer_key",
        F.explode(
            F.sequence("start", F.least("depth", F.col("start") + head - 1))
        ).alias("place"),
    )
    unowned = candidate_ranks.join(ranking, "place").join(
        owned, OWNERSHIP_KEYS, "left_anti"
    )
    return top_n_per_group(unowned, ["customer_key"], ["place"], n, "list_rank").select(
        *OWNERSHIP_KEYS, "list_rank"
    )


def compute_product_affinities(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return the ``affinity`` between each product and each co-purchased ``companion`` product.

    Affinity is the cosine similarity of their basket vectors, discounting one co-occurrence as chance.
    """
    baskets = build_baskets(sales, products, identity=["product_key"])
    return directed_rules(pair_metrics(baskets, min_count=2)).select(
        F.col("item_id_a").alias("product_key"),
        F.col("item_id_b").alias("companion"),
        (
            F.sqrt(F.col("support") * F.col("lift")) * (1 - 1 / F.col(COUNT_COLUMN))
        ).alias("affinity"),
    )


def recommend(
    owned: DataFrame,
    affinities: DataFrame,
    popular: DataFrame,
    n: int = NUM_RECOMMENDATIONS,
) -> DataFrame:
    """Return the top ``n`` products that each customer doesn't own, with ``list_rank``."""
    new_buyer_counts = owned.groupBy(F.col("product_key").alias("companion")).agg(
        F.count_if("lately").alias("new_buyers")
    )
    score = (F.col("affinity") * (F.col("new_buyers") + 0.5)).alias("score")
    links = affinities.join(materialize(new_buyer_counts), "companion").select(
        "product_key", "companion", score
    )
    candidates = (
        top_linked_products(owned, links, n)
        .unionByName(popular, allowMissingColumns=True)
        .groupBy(*OWNERSHIP_KEYS)
        .agg(F.max("score").alias("score"), F.min("list_rank").alias("popular_rank"))
    )
    sort_order = [
        F.desc_nulls_last("score"),
        F.asc_nulls_last("popular_rank"),
        "product_key",
    ]
    return top_n_per_group(
        candidates, ["customer_key"], sort_order, n, "list_rank"
    ).select(*OWNERSHIP_KEYS, "list_rank")


def with_outcomes(recommendations: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``bought_later``, which is true if the customer bought the recommended product after the cutoff."""
    holdout_purchases = history.filter(F.col("date_key") > F.col("cutoff")).select(
        *OWNERSHIP_KEYS, F.lit(True).alias("bought")
    )
    return recommendations.join(holdout_purchases, OWNERSHIP_KEYS, "left").select(
        "customer_key",
        "list_rank",
        "product_key",
        F.col("bought").isNotNull().alias("bought_later"),
    )


def hit_counts(outcomes: DataFrame, method: str) -> DataFrame:
    """Return one row with a method's number of recommendations, hits and distinct recommended products."""
    return outcomes.agg(
        F.lit(method).alias("method"),
        F.count("*").alias("recommendations"),
        F.count_if("bought_later").alias("hits"),
        F.count_distinct("product_key").alias("products"),
    )
