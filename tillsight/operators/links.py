"""Top-N product recommendations per customer from item-to-item links, without evaluating every link."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.operators.ranking import top_n_per_group
from tillsight.sources.scratch import materialize

DEPTH_GROWTH_FACTOR = 4

OWNERSHIP_KEYS = ["customer_key", "product_key"]


def _top_unowned_products(candidates: DataFrame, owned: DataFrame, n: int) -> DataFrame:
    """Return each customer's ``n`` highest-scoring candidates, excluding owned products, in a single shuffle."""
    combined = candidates.unionByName(
        owned.select(*OWNERSHIP_KEYS, F.lit(True).alias("is_owned")),
        allowMissingColumns=True,
    )
    scored = (
        combined.repartition("customer_key")
        .groupBy(*OWNERSHIP_KEYS)
        .agg(F.max("score").alias("score"), F.max("is_owned").alias("is_owned"))
    )
    unowned = scored.filter(F.col("is_owned").isNull()).drop("is_owned")
    return top_n_per_group(
        unowned, ["customer_key"], [F.desc("score"), "product_key"], n, "place"
    ).drop("place")


def top_linked_products(owned: DataFrame, links: DataFrame, n: int) -> DataFrame:
    """Return each customer's top ``n`` unowned products, ranked by the highest link ``score`` from an owned product.

    A link points from a ``product_key`` to a ``companion``, and ties go to the smaller key. The result equals that of
    evaluating every link, which would approach a cross join of customers and products. Instead, each owned product's
    links are scanned by descending score in growing batches, and those below the customer's current n-th best score
    are pruned (the threshold algorithm of Fagin, Lotem and Naor, 2003). ``owned`` is read in every iteration and
    should be materialized.
    """
    rank = F.row_number().over(
        Window.partitionBy("product_key").orderBy(F.desc("score"), "companion")
    )
    ranked_links = materialize(links.withColumn("place", rank))
    meets_threshold = F.col("bar").isNull() | (F.col("score") >= F.col("bar"))
    frontier = owned.select(*OWNERSHIP_KEYS, F.lit(None).cast("double").alias("bar"))
    top_products = None
    start_rank = 1
    end_rank = n
    while top_products is None or not frontier.isEmpty():
        link_batch = frontier.join(
            ranked_links.filter(F.col("place").between(start_rank, end_rank)),
            "product_key",
        ).filter(meets_threshold)
        candidates = link_batch.select(
            "customer_key", F.col("companion").alias("product_key"), "score"
        )
        top_products = materialize(
            _top_unowned_products(
                candidates if top_products is None else candidates.union(top_products),
                owned,
                n,
            )
        )
        thresholds = top_products.groupBy("customer_key").agg(
            F.when(F.count("*") == n, F.min("score")).alias("bar")
        )
        boundary_links = frontier.drop("bar").join(
            ranked_links.filter(F.col("place") == end_rank), "product_key"
        )
        frontier = materialize(
            boundary_links.join(thresholds, "customer_key", "left")
            .filter(meets_threshold)
            .select(*OWNERSHIP_KEYS, "bar")
        )
        start_rank = end_rank + 1
        end_rank = end_rank * DEPTH_GROWTH_FACTOR
    return top_products
