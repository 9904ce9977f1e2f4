"""Stateful tracking of the distinct items in each invoice, with many invoices sharded into one state row.

With one state row per line, state store reads and writes dominate the runtime. Sharding reduces that to one round trip
for each shard of invoices that a micro-batch updates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The shard count must not change for the lifetime of a checkpoint.
INVOICE_SHARDS = 512
LINES_PER_DEDUP = 500_000

_MEMBER_SCHEMA = pa.schema([("invoice", pa.binary()), ("item_id", pa.int64())])


def _serialize_members(members: pd.DataFrame) -> tuple[int, bytes]:
    data = pa.record_batch(
        [members[name].to_numpy() for name in _MEMBER_SCHEMA.names],
        schema=_MEMBER_SCHEMA,
    ).serialize()
    return data.size, pa.compress(data, "zstd", asbytes=True)


def _deserialize_members(size: int, data: bytes) -> pd.DataFrame:
    members = pa.ipc.read_record_batch(
        pa.decompress(data, size, "zstd"), _MEMBER_SCHEMA
    )
    return pd.DataFrame(
        {
            name: members[name].to_numpy(zero_copy_only=False)
            for name in _MEMBER_SCHEMA.names
        }
    )


def _concat_distinct(chunks: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(chunks).drop_duplicates(ignore_index=True)


def _update_shard(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge a micro-batch's lines into a shard's state. Stored items come first, so any later distinct row is new."""
    chunks = [_deserialize_members(*state.get)] if state.exists else []
    stored_count = sum(map(len, chunks))
    pending_count = 0
    for lines in batches:
        chunks.append(lines[_MEMBER_SCHEMA.names])
        pending_count += len(lines)
        if pending_count > max(LINES_PER_DEDUP, len(chunks[0])):
            chunks = [_concat_distinct(chunks)]
            pending_count = 0
    members = _concat_distinct(chunks)
    if len(members) > stored_count:
        state.update(_serialize_members(members))
        members["is_new"] = members.index >= stored_count
        yield members[members["invoice"].isin(members["invoice"].iloc[stored_count:])]


def track_basket_updates(lines: DataFrame) -> DataFrame:
    """Emit all items of each invoice that gained an item, with an ``is_new`` flag, from an ``(invoice, item_id)`` stream.

    Lines are deduplicated, so an invoice's state is bounded by the size of the catalogue.
    """
    shard = F.pmod(F.xxhash64("invoice"), F.lit(INVOICE_SHARDS)).alias("shard")
    lines_by_shard = lines.select(
        shard, F.col("invoice").cast("binary"), "item_id"
    ).groupBy("shard")
    output_schema = "invoice binary, item_id bigint, is_new boolean"
    members = lines_by_shard.applyInPandasWithState(
        _update_shard,
        output_schema,
        "size bigint, packed binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    return members.withColumn("invoice", F.col("invoice").cast("string"))
