"""Frequent itemset and frequent pair mining with a minimum support threshold.

With a minimum support of 0.1%, the number of frequent items is at most 1,000 times the mean basket size,
regardless of data volume. Both algorithms first prune the baskets to those items, which bounds the size of
every downstream array and counter table.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import ratio
from tillsight.operators.baskets import (
    MIN_SHARED_BASKETS,
    Baskets,
    item_counts,
    pair_counts,
)
from tillsight.operators.pairing import COUNT_COLUMN, PAIR_COLUMNS, frequent_pairs
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize, repartition_across_cores

register_pickle_by_value(__name__)

MIN_SUPPORT = Fraction(1, 1000)
PAIRS_PER_WINDOW = 2_000_000


def _prune_infrequent_items(baskets: Baskets, threshold: Fraction | int) -> Baskets:
    return baskets.only(
        item_counts(baskets).filter(F.col("baskets") >= ceil(threshold))
    )


def _frequent_extensions(level: DataFrame) -> DataFrame:
    """Collect the frequent extension items of each ``prefix``. At least two are needed to form a longer itemset."""
    extensions = level.groupBy("prefix").agg(
        F.collect_list("item_id").alias("followers")
    )
    return materialize(extensions.filter(F.size("followers") > 1))


def _extend_prefixes(projected_baskets: DataFrame) -> DataFrame:
    """Append each of a row's ``items`` to its ``prefix`` in turn, keeping the remaining suffix as ``items``."""
    exploded = projected_baskets.select(
        "*", F.posexplode("items").alias("place", "item_id")
    )
    return exploded.filter(F.col("place") + 1 < F.size("items")).select(
        F.array_append("prefix", F.col("item_id")).alias("prefix"),
        F.slice("items", F.col("place") + 2, F.size("items")).alias("items"),
    )


def find_frequent_itemsets(
    baskets: Baskets,
    min_count: int = MIN_SHARED_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find all itemsets of two or more items that meet both ``min_count`` and ``min_support``.

    Itemsets grow by one item per iteration. For each frequent prefix it contains, a basket is projected onto the
    later items that are frequent with that prefix, so already pruned candidates are never counted. Unlike per-item
    FP-trees, the projections are ordinary rows that can spill to disk and be distributed when one item is skewed.
    """
    total_baskets = baskets.total().first()[0]
    threshold = ceil(max(min_count, total_baskets * min_support))
    pruned_baskets = _prune_infrequent_items(baskets, threshold)
    pairs = pair_counts(pruned_baskets, threshold).select(
        F.array("item_id_a"), "item_id_b", COUNT_COLUMN
    )
    levels = [materialize(pairs.toDF("prefix", "item_id", "count"))]
    projected_baskets = repartition_across_cores(pruned_baskets.all_as_arrays()).select(
        F.array().cast("array<bigint>").alias("prefix"), "items"
    )
    while not (extensions := _frequent_extensions(levels[-1])).isEmpty():
        next_projection = (
            _extend_prefixes(projected_baskets)
            .join(extensions, "prefix")
            .select("prefix", F.array_intersect("items", "followers").alias("items"))
        )
        projected_baskets = materialize(next_projection.filter(F.size("items") > 1))
        candidates = _extend_prefixes(projected_baskets).select(
            "prefix", F.explode("items").alias("item_id")
        )
        levels.append(
            materialize(
                candidates.groupBy("prefix", "item_id")
                .count()
                .filter(F.col("count") >= threshold)
            )
        )

    itemsets = reduce(DataFrame.union, levels).select(
        F.array_append("prefix", F.col("item_id")).alias("ids"), "count"
    )
    labeled_items = itemsets.withColumn("item_id", F.explode("ids")).join(
        baskets.items, "item_id"
    )
    return (
        labeled_items.groupBy("ids", "count")
        .agg(F.array_join(F.sort_array(F.collect_list("item")), " | ").alias("itemset"))
        .select(
            "itemset",
            F.size("ids").alias("item_count"),
            F.col("count").alias("basket_count"),
            ratio("count", F.lit(total_baskets)).alias("support"),
        )
    )


def approximate_frequent_pairs(
    baskets: Baskets,
    min_count: int = MIN_SHARED_BASKETS,
    min_support: Fraction = MIN_SUPPORT,
) -> DataFrame:
    """Find every pair that meets the threshold, undercounting each by at most a quarter of the threshold.

    Each task runs lossy counting (Manku and Motwani, 2002): it decrements all its counters at a fixed rate per
    basket and evicts those that reach zero, so rare pairs are neither retained nor shuffled. False positives are
    possible, but every reported pair has a count of at least three quarters of the threshold.
    """
    threshold = Fraction(max(min_count, baskets.total().first()[0] * min_support))
    pruned_baskets = _prune_infrequent_items(baskets, threshold)
    max_error = threshold / 4
    error_per_basket = max_error / max(pruned_baskets.compact.count(), 1)
    partial_counts = (
        repartition_across_cores(pruned_baskets.compact)
        .select("items")
        .mapInArrow(
            lambda batches: lossy_pair_counts(batches, error_per_basket),
            f"item_id_a long, item_id_b long, {COUNT_COLUMN} long",
        )
    )
    return frequent_pairs(
        partial_counts, ceil(threshold - max_error), pruned_baskets.oversized
    )


def lossy_pair_counts(
    batches: Iterator[pa.RecordBatch],
    error_per_basket: Fraction,
    pairs_per_window: int = PAIRS_PER_WINDOW,
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's lossy pair counts. ``credit`` controls eviction; the count itself is never decremented."""
    column_names = [*PAIR_COLUMNS, COUNT_COLUMN, "credit"]
    counters = pa.table([pa.array([], pa.int64())] * len(column_names), column_names)
    remainder = Fraction(0)
    for items_a, items_b, basket_count in _iter_pair_windows(batches, pairs_per_window):
        ones = np.ones(len(items_a), np.int64)
        merged = pa.concat_tables(
            [counters, pa.table([items_a, items_b, ones, ones], column_names)]
        )
        sums = merged.group_by(PAIR_COLUMNS, use_threads=False).aggregate(
            [(COUNT_COLUMN, "sum"), ("credit", "sum")]
        )
        decrement, remainder = divmod(remainder + basket_count * error_per_basket, 1)
        credit = sums["credit_sum"].to_numpy() - decrement
        counters = pa.table(
            [*sums.select([*PAIR_COLUMNS, f"{COUNT_COLUMN}_sum"]).columns, credit],
            column_names,
        ).filter(credit > 0)
    yield from counters.drop_columns("credit").to_batches()


def _iter_pair_windows(
    batches: Iterator[pa.RecordBatch], pairs_per_window: int
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield ``(items_a, items_b, basket_count)`` for each window of baskets with about ``pairs_per_window`` pairs."""
    for batch in batches:
        item_lists = batch.column("items")
        basket_sizes = item_lists.value_lengths().to_numpy().astype(np.int64)
        window_ids = (
            np.cumsum(basket_sizes * (basket_sizes - 1) // 2) // pairs_per_window
        )
        for basket_indices in np.split(
            np.arange(len(basket_sizes)), np.flatnonzero(np.diff(window_ids)) + 1
        ):
            items = item_lists.take(basket_indices).flatten().to_numpy()
            positions = np.arange(len(items))
            pairs_per_item = (
                np.repeat(
                    np.cumsum(basket_sizes[basket_indices]),
                    basket_sizes[basket_indices],
                )
                - positions
                - 1
            )
            left_indices = np.repeat(positions, pairs_per_item)
            offsets = (
                np.arange(len(left_indices))
                - np.repeat(np.cumsum(pairs_per_item) - pairs_per_item, pairs_per_item)
                + 1
            )
            yield items[left_indices], items[left_indices + offsets], len(
                basket_indices
            )
