"""Market basket analysis jobs: item pairs, association rules, itemsets, cross-sell offers and the co-purchase graph."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import extend_modifier_words
from tillsight.operators import graphs, itemsets
from tillsight.operators.baskets import (
    BY_CODE_AND_TEXT,
    MIN_SHARED_BASKETS,
    Baskets,
    best_offers,
    build_baskets,
    describe_pairs,
    directed_rules,
    item_counts,
    join_both_items,
    label_pairs,
    pair_counts,
    pair_metrics,
    rank_pairs,
)
from tillsight.operators.joins import (
    exclude_anonymous_sales,
    exclude_returns,
    inner_join_dimensions,
    with_summary,
)
from tillsight.operators.pairing import COUNT_COLUMN, PAIR_COLUMNS
from tillsight.operators.variants import CROSS_CATEGORY, VARIANT
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse

PAIR_EXPORTS = {VARIANT: "variant_pairs", CROSS_CATEGORY: "cross_category_pairs"}


def _load_baskets(spark: SparkSession, source: Source) -> Baskets:
    star = open_star(spark, source)
    return build_baskets(star.sales, star.products)


def basket_pairs(
    star: Star, min_count: int = MIN_SHARED_BASKETS, extra_modifiers: Sequence[str] = ()
) -> DataFrame:
    """Return the labelled and classified item pairs that co-occur in at least ``min_count`` baskets."""
    modifiers = extend_modifier_words(extra_modifiers)
    baskets = build_baskets(star.sales, star.products, BY_CODE_AND_TEXT)
    return describe_pairs(pair_metrics(baskets, min_count), baskets.items, modifiers)


def rank_pairs_by_lift(pairs: DataFrame, pair_type: str) -> DataFrame:
    """Return the pairs of one type in export order, by descending lift."""
    return pairs.filter(F.col("pair_type") == pair_type).orderBy(
        F.desc("lift"), "product_a", "product_b"
    )


def basket_pairs_export(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    min_count: int = MIN_SHARED_BASKETS,
    extra_modifiers: Sequence[str] = (),
) -> DataFrame:
    """Export variant and cross-category item pairs as separate CSVs, sorted by descending lift.

    ``extra_modifiers`` extends the default colour and size words that are ignored when matching variants.
    """
    star = open_star(spark, source)
    output_warehouse = Warehouse(spark, warehouse)
    pairs = materialize(
        basket_pairs(star, min_count, extra_modifiers).drop("baskets_a", "baskets_b")
    )

    def export_pairs(pair_type: str) -> DataFrame:
        return (
            output_warehouse.export(PAIR_EXPORTS[pair_type])
            .replace(rank_pairs_by_lift(pairs, pair_type))
            .read()
        )

    variant_pairs, cross_category_pairs = run_concurrently(
        spark, *(partial(export_pairs, pair_type) for pair_type in PAIR_EXPORTS)
    )
    return variant_pairs.union(cross_category_pairs)


def top_pairs_by_lift(spark: SparkSession, source: Source, n: int = 15) -> DataFrame:
    """List the top variant pairs and the top cross-category pairs by lift."""
    ranked = rank_pairs(basket_pairs(open_star(spark, source)), n)
    return ranked.select(
        "pair_type",
        "lift_rank",
        "product_a",
        "product_b",
        COUNT_COLUMN,
        "support_ab",
        "lift",
    )


def basket_item_support(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each item's basket count and support across multi-item baskets."""
    baskets = _load_baskets(spark, source)
    counts = with_summary(
        item_counts(baskets).join(baskets.items, "item_id"), baskets.total()
    )
    return counts.select(
        "item", "baskets", (F.col("baskets") / F.col("all_baskets")).alias("support")
    )


def association_rules(
    spark: SparkSession, source: Source, min_count: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Derive pairwise association rules in both directions, with support, confidence and lift."""
    baskets = _load_baskets(spark, source)
    rules = join_both_items(
        directed_rules(pair_metrics(baskets, min_count)), baskets.items
    )
    renamed = rules.withColumnsRenamed({"item_a": "antecedent", "item_b": "consequent"})
    return renamed.select(
        "antecedent", "consequent", COUNT_COLUMN, "support", "confidence", "lift"
    )


def cross_sell_offers(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend up to five new items per customer, using the highest-confidence rules for their past purchases."""
    star = open_star(spark, source)
    baskets = _load_baskets(spark, star)
    purchases = exclude_anonymous_sales(exclude_returns(star.sales)).join(
        baskets.catalogue, "product_key"
    )
    customer_items, pairs = run_concurrently(
        spark,
        lambda: materialize(
            inner_join_dimensions(
                purchases.select("customer_key", "item_id").distinct(), star.customers
            )
        ),
        lambda: pair_metrics(baskets),
    )
    return best_offers(customer_items, directed_rules(pairs), baskets.items)


def frequent_itemsets(spark: SparkSession, source: Source) -> DataFrame:
    """Find itemsets of any size that occur in at least ten baskets and have at least 0.1% support."""
    return itemsets.find_frequent_itemsets(_load_baskets(spark, source))


def heavy_pairs_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs with at least ten baskets and 0.1% support, without keeping a count for every pair."""
    baskets = _load_baskets(spark, source)
    return label_pairs(
        itemsets.approximate_frequent_pairs(baskets), baskets.catalogue
    ).withColumnRenamed(COUNT_COLUMN, "estimated_count")


def product_centrality(spark: SparkSession, source: Source) -> DataFrame:
    """Score items by PageRank on the co-purchase graph, weighting edges by co-occurrence count."""
    baskets = _load_baskets(spark, source)
    scores = graphs.page_rank(
        materialize(pair_counts(baskets).toDF("a", "b", "weight"))
    )
    item_scores = scores.join(baskets.items, F.col("node") == F.col("item_id"))
    return item_scores.select("item", F.col("degree").alias("neighbours"), "score")


def product_communities(
    spark: SparkSession, source: Source, min_lift: float = 2
) -> DataFrame:
    """Detect communities of items that sell together, each named after its alphabetically first item."""
    baskets = _load_baskets(spark, source)
    edges = (
        pair_metrics(baskets)
        .filter(F.col("lift") >= min_lift)
        .select(*PAIR_COLUMNS, "lift")
        .toDF("a", "b", "weight")
    )
    members = graphs.detect_communities(materialize(edges)).join(
        baskets.items, F.col("node") == F.col("item_id")
    )
    communities = members.groupBy("community").agg(
        F.min("item").alias("name"), F.count("*").alias("community_size")
    )
    return members.join(materialize(communities), "community").select(
        "item",
        F.col("degree").alias("links"),
        F.col("name").alias("community"),
        "community_size",
    )
