"""Balance shard sizes with longest-processing-time (LPT) scheduling (Graham, 1969).

Groups of rows that must be co-located are processed in descending order of size, and each is assigned to the
currently least loaded shard. The algorithm is sequential, but groups of equal size are interchangeable, so the heap
runs over a histogram of group sizes and computes how many groups of each size a shard receives. The groups then look
up their shard in parallel, giving exactly the same loads as sequential LPT. A total size of n has at most sqrt(2n)
distinct group sizes, which are streamed through the single task that holds the heap.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.numbering import with_shuffled_positions
from tillsight.operators.ranking import with_row_number
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

Heap = list[tuple[int, int]]


def _bulk_assign(heap: Heap, group_size: int, num_groups: int) -> Counter[int]:
    """Fill all shards in one step to the highest load level the groups can reach; return the count per shard."""

    def groups_needed(load: int, level: int) -> int:
        return max(0, -((load - level) // group_size))

    levels = range(heap[0][0], heap[0][0] + group_size * num_groups + 1)
    level = levels[
        bisect_right(
            levels,
            num_groups,
            key=lambda level: sum(groups_needed(load, level) for load, _ in heap),
        )
        - 1
    ]
    assigned = Counter({shard: groups_needed(load, level) for load, shard in heap})
    heap[:] = sorted(
        (load + group_size * assigned[shard], shard) for load, shard in heap
    )
    return +assigned


def assign_to_least_loaded(
    heap: Heap, group_size: int, num_groups: int
) -> Counter[int]:
    """Greedily assign equal-sized groups, updating the ``(load, shard)`` min-heap; return the count per shard."""
    assigned = (
        _bulk_assign(heap, group_size, num_groups)
        if num_groups > 16 * len(heap)
        else Counter()
    )
    for _ in range(num_groups - assigned.total()):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + group_size, shard))
        assigned[shard] += 1
    return assigned


def _plan_shard_assignments(
    shards: int, histogram: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each group size, yield the target shards and the rank of the last group assigned to each."""
    heap = [(0, shard) for shard in range(shards)]
    for batch in histogram:
        assignments = [
            assign_to_least_loaded(heap, *entry)
            for entry in zip(batch["size"].to_pylist(), batch["count"].to_pylist())
        ]
        shard_ids = pa.array(
            [list(counts) for counts in assignments], pa.list_(pa.int32())
        )
        last_ranks = pa.array(
            [list(accumulate(counts.values())) for counts in assignments],
            pa.list_(pa.int64()),
        )
        yield pa.record_batch(
            {"size": batch["size"], "takers": shard_ids, "last_ranks": last_ranks}
        )


def assign_shards(
    df: DataFrame, group_key: Column, row_size: Column, shards: int
) -> DataFrame:
    """Add a ``shard`` column and a ``slot`` column: the row's shuffled position in its shard, contiguous from 0.

    Rows with the same ``group_key`` share a shard, and null is treated as a regular key. Groups are never split, so
    one larger than the average shard size gets its own shard. A ``row_size`` that is null or below 1 counts as 1. Ties
    between equally loaded shards go to the lowest shard id, and groups of equal size are ordered by hash. Duplicate
    rows each get a slot, empty input returns no rows, and existing ``shard`` or ``slot`` columns are replaced. The
    input is scanned twice.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    weight = F.greatest(row_size.cast("long"), F.lit(1))
    keyed = df.select(
        F.xxhash64(group_key).alias("key"),
        weight.alias("size"),
        F.struct("*").alias("row"),
    )
    group_sizes = materialize(keyed.groupBy("key").agg(F.sum("size").alias("size")))
    histogram = (
        group_sizes.groupBy("size")
        .count()
        .repartition(1)
        .sortWithinPartitions(F.desc("size"))
    )
    quotas = histogram.mapInArrow(
        partial(_plan_shard_assignments, shards),
        "size long, takers array<int>, last_ranks array<long>",
    )

    shard_id = F.col("takers")[
        F.size(F.filter("last_ranks", lambda last_rank: last_rank < F.col("rank")))
    ]
    shard_lookup = (
        with_row_number(group_sizes, ["size"], ["key"], "rank")
        .join(quotas, "size")
        .select("key", shard_id.alias("group"))
    )
    assigned = keyed.join(shard_lookup, "key").select("group", "row")
    positioned = with_shuffled_positions(assigned, shards, restart=True)
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return positioned.select(
        *passthrough_cols,
        F.col("group").alias("shard"),
        F.col("position").alias("slot"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Reading a shard's files in name order gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
