"""Streaming market basket analysis: the support, lift and type of every frequent pair.

Each new basket changes the support and lift of every pair, so storing those metrics would rewrite them all in every
micro-batch. The stream stores only the underlying counts, and each micro-batch upserts the few that changed:

    item_id_a   item_id_b   co_occurrence_count
    3           8           baskets containing both items
    3           3           baskets containing item 3 and at least one other item
    null        null        all baskets with two or more items

All three kinds of count share one state store and one table, so they update atomically and a reader never mixes counts
from different batches. Ratios and labels are computed at read time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import total
from tillsight.functions.text import extend_modifier_words
from tillsight.operators.baskets import (
    BY_CODE_AND_TEXT,
    describe_pairs,
    distinct_items,
    with_lift,
)
from tillsight.operators.pairing import COUNT_COLUMN, PAIR_COLUMNS
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source
from tillsight.streaming.pairs import BasketChanges, BasketPairs


class SupportChanges(BasketChanges):
    """Extends ``BasketChanges`` to also emit increments to the per-item and total basket counts."""

    name, output = "support_changes", "_support_changes"
    identity = BY_CODE_AND_TEXT

    def changes_of(self, members: DataFrame) -> DataFrame:
        """Return pair and support changes. An invoice and its first item are counted only once it has a second item."""
        size = F.count("*").alias("size")
        previous_size = F.count_if(~F.col("is_new")).alias("earlier")
        first_item = F.min_by("item_id", "is_new").alias("first")
        invoices = materialize(
            members.groupBy("invoice")
            .agg(size, previous_size, first_item)
            .filter(F.col("earlier") < 2)
        )
        new_baskets = invoices.filter(F.col("size") > 1)
        # Count every new item, then adjust for each invoice's first item. This avoids a line-level join.
        deltas = (
            members.filter("is_new")
            .select("item_id", F.lit(1).alias("step"))
            .union(
                invoices.filter((F.col("size") == 1) & (F.col("earlier") == 0)).select(
                    "first", F.lit(-1)
                )
            )
            .union(new_baskets.filter(F.col("earlier") == 1).select("first", F.lit(1)))
            .union(new_baskets.select(F.lit(None), F.lit(1)))
        )
        item_array = F.array("item_id")
        net_deltas = deltas.groupBy("item_id").agg(F.sum("step").alias("gain"))
        support_changes = net_deltas.filter(F.col("gain") > 0).select(
            item_array, item_array, "gain", F.lit(None)
        )
        return super().changes_of(members).union(support_changes)


class BasketLift(BasketPairs):
    """Maintains in ``basket_tallies`` the counts needed to compute the support and lift of frequent pairs.

    Counts are keyed by item ID, so a product relabelled between runs keeps its history under the new label.
    """

    name, output = "basket_lift", "basket_tallies"
    first_query, oversized_list = SupportChanges, "_oversized_lift_baskets"

    def keep(
        self, frequent_counts: DataFrame, updated_counts: DataFrame, batch: int
    ) -> None:
        support_counts = updated_counts.filter(
            F.col("invoice").isNull() & F.equal_null(*PAIR_COLUMNS)
        ).drop("invoice")
        self.table.merge(
            frequent_counts.unionByName(support_counts), PAIR_COLUMNS, batch
        )

    def metrics(self) -> DataFrame:
        """Return ``pair_metrics`` for all sales so far. Rules and offers derive from it as in the batch jobs."""
        counts, (item_a, item_b) = materialize(self.table.read()), map(
            F.col, PAIR_COLUMNS
        )
        item_counts = counts.filter(item_a == item_b).select(
            item_a.alias("item_id"), F.col(COUNT_COLUMN).alias("baskets")
        )
        total_baskets = counts.filter(item_a.isNull()).agg(
            total(COUNT_COLUMN).alias("all_baskets")
        )
        return with_lift(counts.filter(item_a < item_b), item_counts, total_baskets)

    def result(self, extra_modifiers: Sequence[str] = ()) -> DataFrame:
        """Return the rows that ``basket_pairs_export`` would compute from all sales so far."""
        pairs = describe_pairs(
            self.metrics(),
            distinct_items(self.changes.catalogue),
            extend_modifier_words(extra_modifiers),
        )
        return pairs.drop("baskets_a", "baskets_b")


def stream_basket_lift(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    extra_modifiers: Sequence[str] = (),
) -> DataFrame:
    """Replay sales as a stream and return the co-purchased pairs with their support, lift and type."""
    return BasketLift(spark, source, warehouse).replay().result(extra_modifiers)
