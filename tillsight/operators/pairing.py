"""Exact item co-occurrence counts that avoid exploding very large baskets into pairs.

Baskets of bounded size are arrays, whose pairs are counted in compressed blocks. Oversized baskets stay one row per
item. Each item's largest baskets dominate the cost, so they are deferred: they are never exploded, only looked up for
candidate pairs generated from other baskets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.operators.pair_blocks import count_pairs_in_blocks
from tillsight.operators.ranking import top_n_per_group
from tillsight.sources.scratch import materialize, repartition_across_cores

PAIR_COLUMNS = ["item_id_a", "item_id_b"]
COUNT_COLUMN = "co_occurrence_count"
TILE_SIZE = 256
MAX_DEFERRED_BASKETS = 32
# A task holds three integers in memory for each pair it counts.
PAIRS_COUNTED_PER_TASK = 2_000_000


def _build_partner_lists(baskets: DataFrame) -> DataFrame:
    """Explode the sorted ``items`` arrays into ``item_id_a`` and ``partners``, the items that follow it."""
    exploded = baskets.select(
        "items", F.posexplode("items").alias("place", "item_id_a")
    )
    partners = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded.filter(F.col("place") + 1 < F.size("items")).select(
        "item_id_a", partners.alias("partners")
    )


def explode_pairs(baskets: DataFrame) -> DataFrame:
    """Return one row per item pair in each sorted, bounded ``items`` array, with the smaller id first."""
    return _build_partner_lists(baskets).select(
        "item_id_a", F.explode("partners").alias("item_id_b")
    )


def tiled_pairs(
    members: DataFrame,
    group_cols: Sequence[str],
    member_col: str,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Generate each group's ``<member_col>_a < <member_col>_b`` pairs in tiles of about ``side`` squared pairs.

    This is the fallback for candidates that no filter could prune. Tiles are shuffled independently, so even
    a single group is spread across all tasks. ``members`` is read twice and should be materialized.
    """
    group_sizes = members.groupBy(*group_cols).count().filter(F.col("count") > 1)
    block_counts = materialize(
        group_sizes.select(*group_cols, F.ceil(F.col("count") / side).alias("blocks"))
    )
    replicated = members.join(block_counts, list(group_cols)).select(
        *group_cols,
        member_col,
        F.pmod(F.xxhash64(member_col), F.col("blocks")).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"),
    )
    tile_keys = {"low": F.least("own", "other"), "high": F.greatest("own", "other")}
    tiles = (
        replicated.withColumns(tile_keys)
        .repartition(
            members.sparkSession.sparkContext.defaultParallelism,
            *group_cols,
            *tile_keys,
        )
        .groupBy(*group_cols, *tile_keys)
        .agg(
            *(
                F.collect_list(
                    F.when(F.col("own") == F.col(key), F.col(member_col))
                ).alias(f"{key}s")
                for key in tile_keys
            )
        )
    )
    return (
        tiles.withColumn("one", F.explode("lows"))
        .withColumn("another", F.explode("highs"))
        .filter((F.col("low") < F.col("high")) | (F.col("one") < F.col("another")))
        .select(
            F.least("one", "another").alias(f"{member_col}_a"),
            F.greatest("one", "another").alias(f"{member_col}_b"),
        )
    )


def with_unit_count(pairs: DataFrame) -> DataFrame:
    """Select the pair columns with a co-occurrence count of 1 per row."""
    return pairs.select(*PAIR_COLUMNS, F.lit(1).alias(COUNT_COLUMN))


def _sum_pair_counts(pair_counts: DataFrame) -> DataFrame:
    return pair_counts.groupBy(*PAIR_COLUMNS).agg(
        F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)
    )


def frequent_pairs(
    pair_counts: DataFrame, min_count: int, oversized: DataFrame | None = None
) -> DataFrame:
    """Return the pairs in at least ``min_count`` baskets, given partial ``pair_counts`` for all but the oversized ones.

    ``oversized`` holds materialized, distinct ``(invoice, item_id)`` rows. Each item defers its largest baskets there,
    fewer than ``min_count`` and few enough to shuffle as a small array. A frequent pair must also share a basket that
    neither item deferred, so candidates are found without the deferred baskets, whose counts are added afterwards by
    lookup (prefix filtering: Chaudhuri, Ganti and Kaushik, 2006).
    """
    if oversized is not None:
        deferred, remaining = _defer_largest_baskets(oversized, min_count)
        if not remaining.isEmpty():
            pair_counts = pair_counts.unionByName(
                with_unit_count(tiled_pairs(remaining, ["invoice"], "item_id"))
            )
        pair_counts = _add_deferred_counts(
            _sum_pair_counts(pair_counts), deferred, remaining, min_count
        )
    return _sum_pair_counts(pair_counts).filter(F.col(COUNT_COLUMN) >= min_count)


def frequent_basket_pairs(
    baskets: DataFrame, min_count: int, oversized: DataFrame | None = None
) -> DataFrame:
    """Compute ``frequent_pairs`` from materialized, sorted ``items`` arrays without shuffling their pairs as rows."""
    if oversized is None:
        return _count_pairs_by_item(baskets, min_count)
    deferred, remaining = _defer_largest_baskets(oversized, min_count)
    extra_counts = (
        deferred.groupBy("item_id")
        .count()
        .select("item_id", "item_id", "count")
        .toDF(*PAIR_COLUMNS, COUNT_COLUMN)
    )
    if not remaining.isEmpty():
        extra_counts = extra_counts.union(
            _sum_pair_counts(
                with_unit_count(tiled_pairs(remaining, ["invoice"], "item_id"))
            )
        )
    candidates = _count_pairs_by_item(baskets, min_count, materialize(extra_counts))
    return _sum_pair_counts(
        _add_deferred_counts(candidates, deferred, remaining, min_count)
    ).filter(F.col(COUNT_COLUMN) >= min_count)


def _count_pairs_by_item(
    baskets: DataFrame, min_count: int, extra_counts: DataFrame | None = None
) -> DataFrame:
    """Run ``count_pairs_in_blocks`` with enough shards for the pairs in ``baskets`` and any ``extra_counts``."""
    basket_size = F.size("items").cast("long")
    num_pairs = (
        baskets.agg(F.sum(basket_size * (basket_size - 1))).first()[0] or 0
    ) // 2 + (0 if extra_counts is None else extra_counts.count())
    num_shards = num_pairs // PAIRS_COUNTED_PER_TASK + 1
    if num_shards > 1:
        baskets, num_shards = repartition_across_cores(baskets), max(
            num_shards, baskets.sparkSession.sparkContext.defaultParallelism
        )
    return count_pairs_in_blocks(baskets, min_count, num_shards, extra_counts).toDF(
        *PAIR_COLUMNS, COUNT_COLUMN
    )


def _defer_largest_baskets(
    oversized: DataFrame, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``oversized`` into the deferred rows (each item's largest baskets) and the remaining rows."""
    basket_sizes = materialize(
        oversized.groupBy("invoice").agg(F.count("*").alias("size"))
    )
    largest_first = [F.desc("size"), "invoice"]
    max_deferred = min(min_count - 1, MAX_DEFERRED_BASKETS)
    deferred = top_n_per_group(
        oversized.join(basket_sizes, "invoice"),
        ["item_id"],
        largest_first,
        max_deferred,
        "place",
    )
    deferred = materialize(deferred.select("invoice", "item_id"))
    return deferred, materialize(
        oversized.join(deferred, ["invoice", "item_id"], "left_anti")
    )


def _add_deferred_counts(
    pair_counts: DataFrame, deferred: DataFrame, remaining: DataFrame, min_count: int
) -> DataFrame:
    """Add the counts from deferred baskets for the pairs that could still reach ``min_count``.

    All items rank baskets in the same order, so a pair can't gain more baskets than either of its items deferred.
    """
    deferred_by_item = materialize(
        deferred.groupBy("item_id").agg(F.collect_list("invoice").alias("aside"))
    )
    for side in "ab":
        item_col = f"item_id_{side}"
        deferred_col = f"aside_{side}"
        pair_counts = (
            pair_counts.join(
                deferred_by_item.toDF(item_col, deferred_col), item_col, "left"
            )
            .withColumn(deferred_col, F.coalesce(deferred_col, F.array()))
            .filter(F.col(COUNT_COLUMN) + F.size(deferred_col) >= min_count)
        )
    candidates = materialize(pair_counts)

    # A basket deferred by both items contains both. One deferred by only one item needs a lookup for the other.
    confirmed_counts = candidates.select(
        *PAIR_COLUMNS,
        (F.col(COUNT_COLUMN) + F.size(F.array_intersect("aside_a", "aside_b"))).alias(
            COUNT_COLUMN
        ),
    )
    lookups_a, lookups_b = (
        candidates.select(
            *PAIR_COLUMNS,
            F.explode(
                F.array_except(f"aside_{this_side}", f"aside_{other_side}")
            ).alias("invoice"),
            F.col(f"item_id_{other_side}").alias("item_id"),
        )
        for this_side, other_side in ("ab", "ba")
    )
    return confirmed_counts.union(
        with_unit_count(
            lookups_a.union(lookups_b).join(
                remaining, ["invoice", "item_id"], "left_semi"
            )
        )
    )
