"""Running counts of item pairs, with many pairs sharded into one state row.

Most pairs occur only once, and pairs outnumber lines several times over. With one state row per pair, state store reads
and writes dominate the runtime. Pairs are therefore sharded by their smaller item ID, and a micro-batch makes one round
trip to the state store for each shard it updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillsight.functions.pair_arrays import (
    sum_by_pair_incrementally,
    compress_pair_counts,
    decompress_pair_counts,
)
from tillsight.operators.pairing import COUNT_COLUMN, PAIR_COLUMNS
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAIR_COUNT_COLUMNS = [*PAIR_COLUMNS, COUNT_COLUMN]
NUM_SHARDS = 2048
# NumPy integers aren't nullable, so the count with null item IDs is identified by this sentinel shard.
NO_ITEM = -1
PAIRS_PER_ROW = 128
PAIRS_PER_FOLD = 1_000_000


def _update_shard(
    shard: int, batches: Iterator[pd.DataFrame], state: GroupState, floor: int
) -> Iterator[pd.DataFrame]:
    """Apply a micro-batch's changes to a shard's state. A fourth array row flags the pairs that were updated."""
    stored = (
        decompress_pair_counts(*state.get[:2])
        if state.exists
        else np.empty((len(PAIR_COUNT_COLUMNS), 0), np.int64)
    )
    watched = [np.frombuffer(state.get[2] if state.exists else b"", np.int64)]

    def expand_pairs(rows: pd.DataFrame) -> np.ndarray:
        items, changes, lengths = (
            rows[name].to_numpy() for name in (PAIR_COLUMNS[0], "change", "length")
        )
        watched.append(items[lengths == 0])
        partners = np.concatenate(rows["partners"].to_numpy())
        return np.stack(
            [
                items.repeat(lengths),
                partners,
                changes.repeat(lengths),
                np.ones_like(partners),
            ]
        )

    merged = sum_by_pair_incrementally(
        np.vstack([stored, np.zeros_like(stored[0])]),
        map(expand_pairs, batches),
        PAIRS_PER_FOLD,
    )
    (items_a, items_b, counts, num_updates), watched = merged, np.unique(
        np.concatenate(watched)
    )
    state.update((*compress_pair_counts(merged[:-1]), watched.tobytes()))
    output = merged[:-1].compress(
        (num_updates > 0)
        & ((counts >= floor) | (items_a == items_b) | np.isin(items_a, watched)),
        1,
    )
    if offsets := range(0, output.shape[1], PAIRS_PER_ROW):
        yield pd.DataFrame(
            [(shard, *output[:, i : i + PAIRS_PER_ROW]) for i in offsets],
            columns=["shard", *PAIR_COUNT_COLUMNS],
        )


def running_pair_counts(
    partner_lists: DataFrame,
    floor: int,
    watched_items: DataFrame,
    num_shards: int = NUM_SHARDS,
) -> DataFrame:
    """Add each streamed ``change`` to the pairs of ``item_id_a`` and its ``partners``, which must be >= ``item_id_a``.

    Every pair is counted, but a micro-batch emits an updated count only if it is at least ``floor``, is for a self-pair,
    or has an ``item_id_a`` seen so far in the ``watched_items`` stream. Counts are emitted as arrays for
    ``explode_pair_counts``. ``num_shards`` must not change for the lifetime of a checkpoint.
    """
    item = F.col(PAIR_COLUMNS[0])
    watch_markers = watched_items.select(
        item, F.array().alias("partners"), F.lit(0).alias("change")
    )
    sharded = (
        partner_lists.where(F.size("partners") > 0)
        .unionByName(watch_markers)
        .select(
            F.when(item.isNull(), NO_ITEM)
            .otherwise(F.pmod(F.xxhash64(item), F.lit(num_shards)))
            .alias("shard"),
            F.coalesce(item, F.lit(0)).alias(PAIR_COLUMNS[0]),
            F.when(item.isNull(), F.array(F.lit(0)))
            .otherwise(F.col("partners"))
            .alias("partners"),
            F.size("partners").alias("length"),
            "change",
        )
    )
    return sharded.groupBy("shard").applyInPandasWithState(
        lambda key, batches, state: _update_shard(*key, batches, state, floor),
        ", ".join(
            ["shard bigint", *(f"{name} array<bigint>" for name in PAIR_COUNT_COLUMNS)]
        ),
        "size bigint, packed binary, watched binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )


def explode_pair_counts(count_arrays: DataFrame) -> DataFrame:
    """Explode the output of ``running_pair_counts`` to one row per pair, preserving any extra columns."""
    rows = count_arrays.select(
        F.inline(F.arrays_zip(*PAIR_COUNT_COLUMNS)),
        *count_arrays.drop(*PAIR_COUNT_COLUMNS).columns,
    )
    has_items = ~F.col("shard").eqNullSafe(NO_ITEM)
    return rows.withColumns(
        {column: F.when(has_items, F.col(column)) for column in PAIR_COLUMNS}
    ).drop("shard")


def pair_counts_from_state(state: DataFrame) -> DataFrame:
    """Decode the state of ``running_pair_counts``, as read by the ``statestore`` source, to one row per item pair."""

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, data in zip(*batch.columns):
                yield pa.record_batch(
                    list(decompress_pair_counts(size.as_py(), data.as_py())),
                    names=PAIR_COUNT_COLUMNS,
                )

    shards = (
        state.where(F.col("key.shard") != NO_ITEM)
        .select("value.groupState.*")
        .drop("watched")
    )
    return shards.mapInArrow(
        decompress_shards, ", ".join(f"{name} bigint" for name in PAIR_COUNT_COLUMNS)
    )
