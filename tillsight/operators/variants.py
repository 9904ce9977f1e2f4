"""Detect colour and size variants of a product from stock codes and descriptions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.text import MODIFIER_WORDS, base_words, clean_item, code_stem
from tillsight.operators.graphs import connected_components
from tillsight.sources.scratch import materialize

VARIANT = "Variant"
CROSS_CATEGORY = "Cross-Category"
MIN_STEM_LENGTH = 4


def clean_products(products: DataFrame) -> DataFrame:
    """Add ``item_code`` and ``item_description``, the normalized code and description used in basket analysis."""
    return products.withColumns(
        {
            "item_code": clean_item("stock_code"),
            "item_description": clean_item("description"),
        }
    )


def with_variant_keys(
    items: DataFrame, modifier_words: Sequence[str] = MODIFIER_WORDS
) -> DataFrame:
    """Add the ``stem`` and ``base_words`` keys used to match variants of the same product."""
    words = F.array_join(base_words("item_description", modifier_words), " ")
    return items.withColumns({"stem": code_stem("item_code"), "base_words": words})


def valid_stem_or_null(stem_column: str) -> Column:
    """Return the stem, or null if it is too short to be a meaningful match key."""
    return F.when(F.length(stem_column) >= MIN_STEM_LENGTH, F.col(stem_column))


def valid_words_or_null(words_column: str) -> Column:
    """Return the base words, or null if the description contained only modifiers."""
    return F.nullif(F.col(words_column), F.lit(""))


def classify_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``pair_type`` to item pairs. Expects both items' variant keys, suffixed ``_a`` and ``_b``."""
    is_variant = (valid_stem_or_null("stem_a") == F.col("stem_b")) | (
        valid_words_or_null("base_words_a") == F.col("base_words_b")
    )
    return pairs.withColumn(
        "pair_type", F.when(is_variant, VARIANT).otherwise(CROSS_CATEGORY)
    )


def product_families(products: DataFrame) -> DataFrame:
    """Group products into families, the connected components formed by shared stems or base words.

    Products that share a key are linked to the one with the minimum ``product_key`` rather than pairwise, so the
    edge count stays linear instead of quadratic, even for a key shared by a third of the catalogue.
    """
    variant_keys = with_variant_keys(clean_products(products)).select(
        "product_key",
        F.when(F.col("stock_code").isNotNull(), valid_stem_or_null("stem")).alias(
            "stem"
        ),
        F.when(
            F.col("description").isNotNull(), valid_words_or_null("base_words")
        ).alias("words"),
    )
    unpivoted_keys = materialize(
        variant_keys.unpivot("product_key", ["stem", "words"], "kind", "key").dropna(
            subset="key"
        )
    )
    representatives = unpivoted_keys.groupBy("kind", "key").agg(
        F.min("product_key").alias("b"), F.count("*").alias("holders")
    )
    edges = unpivoted_keys.join(
        materialize(representatives.filter(F.col("holders") > 1)), ["kind", "key"]
    )
    components = connected_components(
        edges.select(F.col("product_key").alias("a"), "b")
    )

    families = components.groupBy("component").agg(
        F.min("node").alias("first"), F.count("*").alias("size")
    )
    members = components.join(materialize(families), "component").withColumnRenamed(
        "node", "product_key"
    )
    return products.join(members, "product_key", "left").select(
        "product_key",
        F.coalesce("first", "product_key").alias("family_key"),
        F.coalesce("size", F.lit(1)).alias("family_size"),
    )
