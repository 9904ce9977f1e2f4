"""Gapless row numbering in a deterministic pseudorandom order, using one shuffle and splitting groups across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import row_hash
from tillsight.sources.scratch import materialize

BUCKETS_PER_PARTITION = 16


def with_shuffled_positions(df: DataFrame, num_groups: int, restart: bool) -> DataFrame:
    """Add a zero-based ``position`` to ``(group, row)``, ordered by group and then by row hash.

    ``num_groups`` may be approximate. With ``restart``, numbering restarts at 0 in each group; otherwise it continues
    across groups. Groups are bucketed by the leading bits of the hash, which avoids a sampling pass. Rows are ranked
    within each bucket and offset by the total size of the preceding buckets. The bucket count is determined by the
    number of shuffle partitions, which bounds the size of the broadcast offsets, and does not affect the result.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = max(
        1, (BUCKETS_PER_PARTITION * num_partitions // num_groups).bit_length()
    )
    bucket_keys = ["group", "cell"]
    hashed = df.withColumn("draw", row_hash(df)).withColumn(
        "cell", F.shiftright("draw", 64 - bucket_bits)
    )
    ranked = materialize(
        hashed.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("draw")),
        )
    )

    window = (
        Window.partitionBy("group").orderBy("cell")
        if restart
        else Window.orderBy(*bucket_keys)
    )
    offsets = (
        ranked.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys, (F.sum("count").over(window) - F.col("count")).alias("start")
        )
    )
    position = F.col("start") + F.col("rank") - 1
    return ranked.join(F.broadcast(offsets), bucket_keys).select(
        "group", "row", position.alias("position")
    )
