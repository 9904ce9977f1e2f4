"""Distributed shard assignment must produce the same loads as sequential longest-processing-time (LPT) scheduling."""

import heapq
import random
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_ROWS, make_corpus, sort_rows, table
from tests.support import configured, collect_sorted
from tillsight.llm import jobs
from tillsight.llm.sharding import assign_shards, assign_to_least_loaded, write_shards


def reference_shard_loads(sizes, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    for size in sorted(sizes, reverse=True):
        heapq.heapreplace(heap, (heap[0][0] + size, heap[0][1]))
    return {shard: load for load, shard in heap if load}


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 5000), st.integers(1, 400), max_size=8),
    st.integers(1, 9),
)
def test_batch_assignment_by_size_matches_sequential_assignment(histogram, num_shards):
    heap = [(0, shard) for shard in range(num_shards)]
    loads = Counter()
    for size, num_groups in sorted(histogram.items(), reverse=True):
        loads.update(
            {
                shard: size * num_assigned
                for shard, num_assigned in assign_to_least_loaded(
                    heap, size, num_groups
                ).items()
            }
        )
    assert loads == reference_shard_loads(Counter(histogram).elements(), num_shards)


def test_shard_loads_match_reference_and_duplicate_texts_are_colocated(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (n, rng.choice("abcdefgh") * rng.randint(1, 90)) for n in range(900)
    ] + EDGE_CASE_ROWS
    rows += (
        [(n, f"{n}") for n in range(1000, 1400)]
        + [(n, "hot") for n in range(2000, 2600)]
        + [(7000, "é" * 200_000)]
    )
    make_corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = jobs.balanced_shards(spark, str(tmp_path)).collect()

    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert sort_rows(row[:3] for row in actual) == sort_rows(
        (n, len(text) + 1, zlib.crc32(text)) for n, text in encoded
    )
    assert {(row.law, row.grown_shard) for row in actual} == {("bytes", None)}
    sizes = Counter()
    loads = Counter()
    shards_by_checksum = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in actual:
        sizes[row.text_crc32] += row.size
        loads[row.shard] += row.size
        shards_by_checksum[row.text_crc32].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert loads == reference_shard_loads(sizes.values(), 8)
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_assignment_preserves_columns_and_is_independent_of_partitioning(spark):
    df = make_corpus(spark, EDGE_CASE_ROWS).withColumn("shard", F.lit("old"))
    sharded_df = assign_shards(df, F.col("text"), F.length("text"), 3)
    assert sharded_df.columns == [*df.drop("shard").columns, "shard", "slot"]
    baseline = collect_sorted(sharded_df)
    assert [row[:-2] for row in baseline] == collect_sorted(df.drop("shard"))
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted(
                assign_shards(df.coalesce(1), F.col("text"), F.length("text"), 3)
            )
            == baseline
        )


def test_supports_unhashable_column_types(spark):
    df = table(spark, [(1, {"a": 1}), (2, None)], "doc_id long, tags map<string, int>")
    sharded_df = assign_shards(df, F.col("doc_id"), F.col("doc_id"), 2)
    assert collect_sorted(sharded_df) == [(1, {"a": 1}, 1, 0), (2, None, 0, 0)]


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    sharded_df = table(
        spark, [(n % 2, n // 2) for n in reversed(range(40))], "shard int, slot long"
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    for shard in (0, 1):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(20))


def test_empty_input_returns_no_rows_and_zero_shards_raises(spark):
    empty_df = make_corpus(spark, [])
    assert assign_shards(empty_df, F.col("text"), F.lit(1), 8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(empty_df, F.col("text"), F.lit(1), 0)
