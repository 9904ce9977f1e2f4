"""Pair counting that shuffles compressed blocks instead of individual rows.

In a large catalogue most pairs occur once, so map-side aggregation does not help, and pairs outnumber the input lines.
Each task therefore sorts the pairs it generates and compresses them into blocks, sharded by the smaller item id. The
task that receives a shard merges its blocks and emits only the frequent pairs as rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.pair_arrays import (
    sum_by_pair,
    sum_by_pair_incrementally,
    compress_pair_counts,
    decompress_pair_counts,
)
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

PAIRS_PER_CHUNK = 1_000_000

_BLOCK_SCHEMA = "shard int, size bigint, packed binary"
_PAIR_COUNT_COLUMNS = ["one", "other", "count"]


def _generate_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Pair each item of a sorted basket with every later item, yielding the pairs in chunks."""
    for batch in batches:
        items = batch["items"].flatten().to_numpy()
        basket_sizes = batch["items"].value_lengths().to_numpy()
        positions = np.arange(len(items))
        pairs_per_item = basket_sizes.cumsum().repeat(basket_sizes) - positions - 1
        for left_idx in np.split(
            positions,
            np.flatnonzero(np.diff(pairs_per_item.cumsum() // PAIRS_PER_CHUNK)) + 1,
        ):
            lengths = pairs_per_item[left_idx]
            right_idx = np.arange(lengths.sum()) + (
                left_idx + 1 + lengths - lengths.cumsum()
            ).repeat(lengths)
            yield np.stack(
                [
                    items[left_idx].repeat(lengths),
                    items[right_idx],
                    np.ones_like(right_idx),
                ]
            )


def _aggregate_in_chunks(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += chunk.shape[1]
        if num_buffered >= PAIRS_PER_CHUNK:
            yield sum_by_pair(buffer)
            buffer, num_buffered = [], 0
    if num_buffered:
        yield sum_by_pair(buffer)


def _pack_blocks(
    chunks: Iterable[np.ndarray], num_shards: int
) -> Iterator[pa.RecordBatch]:
    for pair_counts in _aggregate_in_chunks(chunks):
        shard_ids = (pd.util.hash_array(pair_counts[0]) % num_shards).astype(
            np.min_scalar_type(num_shards)
        )
        order = shard_ids.argsort(kind="stable")
        shard_sizes = np.bincount(shard_ids)
        nonempty_shards = np.flatnonzero(shard_sizes)
        indices_by_shard = np.split(order, shard_sizes[nonempty_shards].cumsum()[:-1])
        sizes, data = zip(
            *(
                compress_pair_counts(pair_counts.take(indices, axis=1))
                for indices in indices_by_shard
            )
        )
        yield pa.record_batch(
            {"shard": nonempty_shards.astype(np.int32), "size": sizes, "packed": data}
        )


def _merge_frequent_pairs(
    batches: Iterable[pa.RecordBatch], min_count: int
) -> Iterator[pa.RecordBatch]:
    blocks = (
        decompress_pair_counts(row["size"], row["packed"])
        for batch in batches
        for row in batch.to_pylist()
    )
    left_ids, right_ids, counts = pair_counts = sum_by_pair_incrementally(
        np.empty((3, 0), np.int64), blocks, 2 * PAIRS_PER_CHUNK
    )
    is_self_pair = left_ids == right_ids
    slack = (
        pd.Series(counts[is_self_pair], left_ids[is_self_pair])
        .reindex(left_ids, fill_value=0)
        .to_numpy()
    )
    frequent = pair_counts.compress(
        ~is_self_pair & (counts + slack >= min_count), axis=1
    )
    yield from pa.table(list(frequent), names=_PAIR_COUNT_COLUMNS).to_batches(
        PAIRS_PER_CHUNK
    )


def count_pairs_in_blocks(
    baskets: DataFrame,
    min_count: int,
    num_shards: int,
    extra_counts: DataFrame | None = None,
) -> DataFrame:
    """Return ``(one, other, count)`` for pairs reaching ``min_count`` across sorted ``items`` arrays and ``extra_counts``.

    A self-pair in ``extra_counts`` encodes slack: its count lowers the threshold for pairs in which that item is the smaller.
    """
    items = baskets.select(F.col("items").cast("array<bigint>"))
    blocks = items.mapInArrow(
        lambda batches: _pack_blocks(_generate_pairs(batches), num_shards),
        _BLOCK_SCHEMA,
    )
    if extra_counts is not None:
        extra_blocks = extra_counts.mapInArrow(
            lambda batches: _pack_blocks(
                (np.stack(b.columns) for b in batches), num_shards
            ),
            _BLOCK_SCHEMA,
        )
        blocks = blocks.union(extra_blocks)
    output_schema = ", ".join(f"{name} bigint" for name in _PAIR_COUNT_COLUMNS)
    return blocks.repartitionById(num_shards, "shard").mapInArrow(
        lambda batches: _merge_frequent_pairs(batches, min_count), output_schema
    )
