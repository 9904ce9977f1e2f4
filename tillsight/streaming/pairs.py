"""Streaming co-purchase counts that stay correct when an invoice's lines arrive in different loads.

The job runs as two chained queries because Spark can't chain running aggregations in one. The first tracks the distinct
items of each invoice and emits the baskets that gained an item. The second maintains the counts of all pairs and updates
those formed by the new items. Both shard their state, so a micro-batch reads only the shards it affects and never
regenerates the pairs of earlier baskets.
"""

from __future__ import annotations

from functools import cached_property, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.baskets import (
    BY_LABEL,
    MAX_ARRAY_LINES,
    MIN_SHARED_BASKETS,
    basket_lines,
    item_catalogue,
    label_pairs,
)
from tillsight.operators.joins import filter_by_keys
from tillsight.operators.pairing import COUNT_COLUMN, PAIR_COLUMNS, frequent_pairs
from tillsight.sources.files import Folder
from tillsight.sources.scratch import materialize, scratch_scope, temporary_table
from tillsight.sources.star import Source
from tillsight.streaming.basket_items import track_basket_updates
from tillsight.streaming.job import QueryChain, StreamJob
from tillsight.streaming.tallies import (
    NUM_SHARDS,
    PAIR_COUNT_COLUMNS,
    running_pair_counts,
    pair_counts_from_state,
    explode_pair_counts,
)

# A basket adds ``change`` to each pair containing one of its ``changing`` items; a change of 0 is a count lookup. An
# oversized basket emits one row per item, encoded as a self-pair. Only those rows have a non-null invoice, and their
# ``change`` is 1 if the item's pairs are looked up.
BASKET_CHANGE_SCHEMA = (
    "changing array<bigint>, steady array<bigint>, change bigint, invoice string"
)


class BasketChanges(StreamJob):
    """Writes each micro-batch's basket changes to its own folder. Duplicate lines are ignored."""

    name, output = "basket_changes", "_basket_changes"
    identity = BY_LABEL

    def __init__(
        self, spark: SparkSession, source: Source, warehouse: str, max_items: int
    ) -> None:
        super().__init__(spark, source, warehouse)
        self.max_items = max_items
        self.folder = Folder(spark, self.table.path)

    @cached_property
    def catalogue(self) -> DataFrame:
        return item_catalogue(self.star.products, self.identity)

    def updates(self, sales: DataFrame) -> DataFrame:
        """Emit one row per item of each invoice that gained an item, with an ``is_new`` flag."""
        return track_basket_updates(
            basket_lines(sales).join(self.catalogue, "product_key")
        )

    def changes_of(self, members: DataFrame) -> DataFrame:
        """Convert one micro-batch of ``updates`` to ``BASKET_CHANGE_SCHEMA`` rows for the downstream query."""
        return _basket_changes(members, self.max_items)

    def has_stored(self, batch: int) -> bool:
        return self.folder.has(f"{batch:010d}")

    def store(self, rows: DataFrame, batch: int) -> None:
        temp_dir = f"_draft-{uuid4().hex}"
        with temporary_table(self.spark, rows) as members, scratch_scope(self.spark):
            self.changes_of(members).write.parquet(f"{self.folder.path}/{temp_dir}")
        self.folder.rename(temp_dir, f"{batch:010d}")


def _basket_changes(members: DataFrame, max_items: int) -> DataFrame:
    """Build ``BASKET_CHANGE_SCHEMA`` rows. A basket growing past ``max_items`` retracts its pairs and emits all its items.

    An oversized basket also looks up the pairs of its new items, if there are at most ``max_items`` squared such pairs.
    """
    is_new, item = F.col("is_new"), F.col("item_id")
    sizes = members.groupBy("invoice").agg(
        F.count("*").alias("size"), F.count_if(~is_new).alias("earlier_size")
    )
    sized_members = members.join(
        materialize(sizes.filter(F.col("size") > max_items)), "invoice", "left"
    )
    is_within_limit = F.col("size").isNull()
    was_within_limit = F.col("earlier_size") <= max_items
    basket_arrays = (
        sized_members.filter(is_within_limit | (was_within_limit & ~is_new))
        .groupBy("invoice")
        .agg(
            F.collect_list(F.when(is_new | ~is_within_limit, item)).alias("changing"),
            F.collect_list(F.when(~is_new & is_within_limit, item)).alias("steady"),
            F.max(F.when(is_within_limit, 1).otherwise(-1)).alias("change"),
        )
    )
    should_look_up = (F.col("size") - F.col("earlier_size")) * F.col(
        "size"
    ) <= max_items**2
    new_oversized_items = sized_members.filter(
        ~is_within_limit & (was_within_limit | is_new)
    )
    oversized_rows = new_oversized_items.select(
        F.array(item), F.array(item), should_look_up.cast("int"), "invoice"
    )
    changes = basket_arrays.drop("invoice").union(
        _build_lookup_changes(sized_members.filter(should_look_up), max_items)
    )
    return changes.withColumn("invoice", F.lit(None).cast("string")).union(
        oversized_rows
    )


def _build_lookup_changes(members: DataFrame, max_items: int) -> DataFrame:
    """Build zero-change rows pairing a basket's few new items with its existing ones, in buckets of about ``max_items``."""
    bucket = F.pmod(F.xxhash64("item_id"), F.ceil(F.col("size") / max_items))
    new_items = (
        members.filter("is_new")
        .groupBy("invoice")
        .agg(F.collect_list("item_id").alias("changing"))
    )
    existing_items = (
        members.filter("NOT is_new")
        .groupBy("invoice", bucket)
        .agg(F.collect_list("item_id").alias("steady"))
    )
    return existing_items.join(new_items, "invoice").select(
        "changing", "steady", F.lit(0)
    )


class BasketPairs(StreamJob):
    """Maintains ``pair_counts`` so that after each batch it has exactly the pairs in at least ``min_count`` baskets.

    A pair's state is its count over baskets of up to ``max_items`` items. Larger baskets are stored in
    ``_oversized_baskets`` and counted in full with a join, as in the batch jobs. Late lines of an oversized basket look
    up their pairs' counts by key. If one basket changes more than ``max_items`` squared pairs at once, those pairs are
    not generated; the stored counts are scanned instead for pairs that the basket could raise to ``min_count``.
    """

    name, output = "basket_pairs", "pair_counts"
    max_items, min_count, shards = MAX_ARRAY_LINES, MIN_SHARED_BASKETS, NUM_SHARDS
    first_query, oversized_list = BasketChanges, "_oversized_baskets"

    def __init__(
        self, spark: SparkSession, source: Source, warehouse: str | None = None
    ) -> None:
        super().__init__(spark, source, warehouse)
        self.changes = self.first_query(
            spark, self.star, self.warehouse.root, self.max_items
        )
        self.oversized = self.warehouse.table(self.oversized_list)

    def start(self, *folders: str, **trigger) -> QueryChain:
        upstream_query = self.changes.start(*folders, **trigger)
        if trigger.get("availableNow"):
            upstream_query.awaitTermination()
        self.changes.folder.create()
        return QueryChain(
            upstream_query,
            self.follow(
                [self.open_feed(self.changes.folder.path, BASKET_CHANGE_SCHEMA)],
                trigger,
            ),
        )

    def updates(self, basket_changes: DataFrame) -> DataFrame:
        """Emit the updated counts of affected pairs that could be frequent, plus the new items of oversized baskets."""
        bounded = basket_changes.filter(F.col("invoice").isNull()).withColumn(
            "changing", F.sort_array("changing")
        )
        exploded = bounded.select(
            "*",
            F.posexplode(F.concat("changing", "steady")).alias(
                "place", PAIR_COLUMNS[0]
            ),
        )
        item_a = F.col(PAIR_COLUMNS[0])
        position = F.col("place")
        num_changing = F.size("changing")
        steady_partners = F.filter(
            "steady", lambda item_b: (item_b > item_a) | item_b.eqNullSafe(item_a)
        )
        all_partners = F.concat(
            F.slice("changing", position + 2, num_changing), steady_partners
        )
        partners = F.when(position < num_changing, all_partners).otherwise(
            F.filter("changing", lambda item_b: item_b > item_a)
        )
        partner_lists = exploded.select(item_a, partners.alias("partners"), "change")
        oversized_rows = basket_changes.dropna(subset="invoice").select(
            "changing", "steady", F.array("change"), "invoice"
        )
        oversized_items = oversized_rows.select(
            F.explode("changing").alias(PAIR_COLUMNS[0])
        )
        counts = running_pair_counts(
            partner_lists, self.min_count, oversized_items, self.shards
        )
        return counts.unionByName(
            oversized_rows.toDF(*PAIR_COUNT_COLUMNS, "invoice"),
            allowMissingColumns=True,
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        with temporary_table(self.spark, rows) as count_arrays, scratch_scope(
            self.spark
        ):
            updated_counts = explode_pair_counts(count_arrays)
            oversized_rows = updated_counts.dropna(subset="invoice")
            new_oversized_items = oversized_rows.select(
                "invoice", PAIR_COLUMNS[0], F.lit(batch).cast("long")
            )
            oversized = self.oversized.append(
                new_oversized_items.toDF("invoice", "item_id", "batch"), batch
            ).read()
            counts = _filter_distinct_item_pairs(updated_counts)
            if not oversized.isEmpty():
                candidates = self._candidates(
                    counts,
                    oversized,
                    oversized_rows.filter(F.col(COUNT_COLUMN) == 0),
                    batch,
                )
                counts = _add_oversized_basket_counts(candidates, oversized, batch)
            self.keep(
                counts.filter(F.col(COUNT_COLUMN) >= self.min_count),
                updated_counts,
                batch,
            )

    def keep(
        self, frequent_counts: DataFrame, updated_counts: DataFrame, batch: int
    ) -> None:
        """Upsert the frequent pairs that a batch changed. ``updated_counts`` has all the counts the batch emitted."""
        self.table.merge(
            label_pairs(frequent_counts, self.changes.catalogue),
            ["product_a", "product_b"],
            batch,
        )

    def _candidates(
        self,
        changed: DataFrame,
        oversized: DataFrame,
        skipped_lookups: DataFrame,
        batch: int,
    ) -> DataFrame:
        """Return the counts of pairs that may be frequent and may have increased; ``is_changed`` flags known changes.

        ``skipped_lookups`` identifies the invoices that gained items without looking up their new pairs.
        """
        is_frequent = F.col(COUNT_COLUMN) >= self.min_count
        oversized_items = materialize(oversized.select("item_id").distinct())
        sources = [
            changed.filter(is_frequent).unionByName(
                _filter_pairs_by_items(changed.filter(~is_frequent), oversized_items)
            )
        ]
        if not skipped_lookups.isEmpty():
            items = materialize(
                filter_by_keys(oversized, skipped_lookups, "invoice")
                .select("item_id")
                .distinct()
            )
            if batch:
                state = self.spark.read.load(
                    self.checkpoint, "statestore", batchId=batch - 1
                )
                sources.append(
                    _filter_pairs_by_items(
                        _filter_distinct_item_pairs(pair_counts_from_state(state)),
                        items,
                    )
                )
            members = materialize(
                filter_by_keys(oversized, items, "item_id").drop("batch")
            )
            sources.append(
                frequent_pairs(changed.limit(0), self.min_count, members).withColumn(
                    COUNT_COLUMN, F.lit(0)
                )
            )
        ranked = (
            pairs.withColumn("source", F.lit(priority))
            for priority, pairs in enumerate(sources)
        )
        aggregations = (
            F.min_by(COUNT_COLUMN, "source").alias(COUNT_COLUMN),
            (F.min("source") == 0).alias("is_changed"),
        )
        return materialize(
            reduce(DataFrame.unionByName, ranked)
            .groupBy(*PAIR_COLUMNS)
            .agg(*aggregations)
        )


def _filter_distinct_item_pairs(counts: DataFrame) -> DataFrame:
    """Keep only the counts for pairs of two different items."""
    return counts.filter(F.col(PAIR_COLUMNS[0]) < F.col(PAIR_COLUMNS[1])).drop(
        "invoice"
    )


def _filter_pairs_by_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Keep only the pairs whose items are both in ``items``."""
    return reduce(
        lambda df, column: filter_by_keys(df, items.toDF(column), column),
        PAIR_COLUMNS,
        pairs,
    )


def _add_oversized_basket_counts(
    candidates: DataFrame, oversized: DataFrame, batch: int
) -> DataFrame:
    """Return total counts for the candidates that this batch changed, either in state or through an oversized basket."""
    items = candidates.select(F.explode(F.array(*PAIR_COLUMNS)).alias("item_id"))
    members = materialize(
        filter_by_keys(oversized, items, "item_id").select(
            "invoice", "item_id", "batch"
        )
    )
    left, right = (
        members.toDF("invoice", column, f"{column}_batch") for column in PAIR_COLUMNS
    )
    shared = (
        candidates.join(left, PAIR_COLUMNS[0])
        .join(right, ["invoice", PAIR_COLUMNS[1]])
        .groupBy(*PAIR_COLUMNS)
        .agg(
            F.count("*").alias("shared"),
            F.max(F.greatest(*(f"{column}_batch" for column in PAIR_COLUMNS))).alias(
                "last_shared"
            ),
        )
    )
    changed = candidates.join(shared, PAIR_COLUMNS, "left").filter(
        F.col("is_changed") | (F.col("last_shared") == batch)
    )
    return changed.select(
        *PAIR_COLUMNS,
        (F.col(COUNT_COLUMN) + F.coalesce("shared", F.lit(0))).alias(COUNT_COLUMN),
    )


def stream_basket_pairs(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay sales as a stream and return the item pairs that co-occur in at least ten baskets."""
    return BasketPairs(spark, source, warehouse).replay().result()
