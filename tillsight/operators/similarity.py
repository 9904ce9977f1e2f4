"""Find customers with similar product sets, using MinHash LSH and exact verification of each candidate pair.

Product sets are kept as one row per product rather than as arrays, since a wholesaler may buy the whole catalogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.joins import filter_by_keys
from tillsight.operators.pairing import TILE_SIZE, explode_pairs, tiled_pairs
from tillsight.operators.ranking import with_row_number
from tillsight.sources.scratch import (
    cluster_by_key,
    materialize,
    repartition_across_cores,
)

# Two sets with a Jaccard similarity of 0.5 collide in at least one band 98.6% of the time.
BANDS, HASHES_PER_BAND = 32, 3
MAX_BUCKET_SIZE = 100

_PAIR_COLUMNS = ["range_id_a", "range_id_b"]


def find_similar_customers(
    customer_products: DataFrame,
    min_products: int = 10,
    min_similarity: float = 0.5,
    crowded: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return customer pairs whose product sets have a Jaccard similarity of at least ``min_similarity``.

    Expects distinct customer-product rows. LSH buckets with more than ``crowded`` sets are split by prefix filtering.

    ``shared_products`` and ``similarity`` are exact. Pairs near the threshold are occasionally missed, but customers
    with identical product sets never are: identical sets are deduplicated before the search.
    """
    customer_products = materialize(
        customer_products.select("customer_key", "product_key")
    )
    customer_sets = _group_identical_product_sets(customer_products, min_products)
    product_sets = customer_sets.filter(
        F.col("customer_key") == F.col("range_id")
    ).select("range_id", "size", "copies")
    set_members = materialize(
        customer_products.withColumnRenamed("customer_key", "range_id").join(
            product_sets.drop("copies"), "range_id"
        )
    )
    matches = _verify_candidates(
        _candidates(set_members, min_similarity, crowded),
        set_members,
        product_sets,
        min_similarity,
    )
    identical_matches = product_sets.filter(F.col("copies") > 1).select(
        "range_id", "range_id", "size", F.lit(1.0)
    )
    return _expand_to_customer_pairs(
        matches.union(identical_matches), customer_sets, product_sets
    )


def _group_identical_product_sets(
    customer_products: DataFrame, min_products: int
) -> DataFrame:
    """Assign each customer a ``range_id``, the minimum key among the ``copies`` customers with the same product set."""
    digests = (F.bit_xor(F.xxhash64(F.lit(seed), "product_key")) for seed in (-1, -2))
    fingerprints = customer_products.groupBy("customer_key").agg(
        F.count("*").alias("size"), F.array(*digests).alias("digest")
    )
    fingerprints = materialize(fingerprints.filter(F.col("size") >= min_products))
    product_sets = fingerprints.groupBy("size", "digest").agg(
        F.min("customer_key").alias("range_id"), F.count("*").alias("copies")
    )
    return materialize(
        fingerprints.join(materialize(product_sets), ["size", "digest"]).drop("digest")
    )


def _candidates(
    set_members: DataFrame, min_similarity: float, crowded: int
) -> DataFrame:
    """Return distinct candidate pairs of product sets whose MinHash signatures match in at least one band."""
    per_band = cluster_by_key(set_members, "range_id").withColumn(
        "band", F.explode(F.sequence(F.lit(1), F.lit(BANDS)))
    )
    min_hashes = (
        F.min(F.xxhash64(F.lit(seed), "band", "product_key"))
        for seed in range(HASHES_PER_BAND)
    )
    buckets = materialize(
        per_band.groupBy("range_id", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )
    skewed_buckets = materialize(
        buckets.groupBy("bucket").count().filter(F.col("count") > crowded)
    )

    small_buckets = buckets.join(skewed_buckets, "bucket", "left_anti").groupBy(
        "bucket"
    )
    pairs = explode_pairs(
        small_buckets.agg(F.sort_array(F.collect_set("range_id")).alias("items"))
    ).toDF(*_PAIR_COLUMNS)
    if not skewed_buckets.isEmpty():
        pairs = pairs.union(
            _prefix_filter_pairs(
                filter_by_keys(buckets, skewed_buckets, "bucket"),
                set_members,
                min_similarity,
            )
        )
    return pairs.distinct()


def _prefix_filter_pairs(
    buckets: DataFrame, set_members: DataFrame, min_similarity: float
) -> DataFrame:
    """Generate candidate pairs from buckets skewed by best sellers, without losing any similar pair.

    With products sorted by ascending frequency, two similar sets must share a product in their prefixes
    (Bayardo, Ma and Srikant, 2007), so each skewed bucket is split by prefix product.
    """
    buyer_counts = materialize(
        set_members.groupBy("product_key").agg(F.count("*").alias("buyers"))
    )
    bucket_members = filter_by_keys(set_members, buckets, "range_id").join(
        buyer_counts, "product_key"
    )
    ranked = with_row_number(
        bucket_members, ["range_id"], ["buyers", "product_key"], "place"
    )
    prefixes = ranked.filter(
        F.col("place") <= F.col("size") - F.floor(F.col("size") * min_similarity) + 1
    )
    sub_buckets = materialize(
        buckets.join(prefixes, "range_id").select("bucket", "product_key", "range_id")
    )
    return tiled_pairs(sub_buckets, ["bucket", "product_key"], "range_id")


def _verify_candidates(
    candidates: DataFrame,
    set_members: DataFrame,
    product_sets: DataFrame,
    min_similarity: float,
) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, looking up the smaller set's products in the larger set."""
    for side in "ab":
        sizes = product_sets.select(
            F.col("range_id").alias(f"range_id_{side}"),
            F.struct("size", "range_id").alias(side),
        )
        candidates = candidates.join(sizes, f"range_id_{side}")
    smaller = F.least("a", "b")
    larger = F.greatest("a", "b")
    size_filtered = candidates.filter(
        smaller["size"] / larger["size"] >= min_similarity
    ).select(
        smaller["range_id"].alias("range_id_a"),
        larger["range_id"].alias("range_id_b"),
        (smaller["size"] + larger["size"]).alias("sizes"),
    )
    products = set_members.select("range_id", "product_key")
    overlap_counts = (
        repartition_across_cores(materialize(size_filtered))
        .join(products.toDF("range_id_a", "product_key"), "range_id_a")
        .join(
            products.toDF("range_id_b", "product_key"),
            ["range_id_b", "product_key"],
            "left_semi",
        )
        .groupBy(*_PAIR_COLUMNS, "sizes")
        .agg(F.count("*").alias("shared_products"))
    )
    similarity = F.col("shared_products") / (F.col("sizes") - F.col("shared_products"))
    return overlap_counts.filter(similarity >= min_similarity).select(
        *_PAIR_COLUMNS, "shared_products", similarity.alias("similarity")
    )


def _expand_to_customer_pairs(
    matches: DataFrame, customer_sets: DataFrame, product_sets: DataFrame
) -> DataFrame:
    """Expand product set pairs into customer pairs, salting sets shared by many customers to avoid skew."""
    num_salts = F.ceil(F.col("copies") / TILE_SIZE)
    salts = product_sets.select(
        "range_id", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).toDF("range_id_b", "salt")
    left_customers = customer_sets.select(
        F.col("range_id").alias("range_id_a"), F.col("customer_key").alias("one")
    )
    right_customers = customer_sets.select(
        F.col("range_id").alias("range_id_b"),
        F.pmod(F.xxhash64("customer_key"), num_salts).alias("salt"),
        F.col("customer_key").alias("other"),
    )
    return (
        matches.join(salts, "range_id_b")
        .join(left_customers, "range_id_a")
        .join(right_customers, ["range_id_b", "salt"])
        .filter(
            (F.col("range_id_a") != F.col("range_id_b"))
            | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("customer_a"),
            F.greatest("one", "other").alias("customer_b"),
            "shared_products",
            "similarity",
        )
    )
