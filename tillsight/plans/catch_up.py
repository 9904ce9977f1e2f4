"""Incremental invoice backfill for stored fact tables. Cost scales with the changed data, not the full history.

A fact row only matches staging rows from the same day, so a backfilled month needs reprocessing in just three cases:
its staging rows changed, its fact rows changed, or one of its customers or products has a new natural key (id or code).
The first two are detected from load metadata. For the third, each run checkpoints the dimension keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.joins import filter_by_keys
from tillsight.plans.loading import DIMENSION_KEYS
from tillsight.plans.stored_facts import BUCKETED_DIMENSIONS, stored_invoice_backfill
from tillsight.sources.monthly import (
    MonthlyTable,
    collect_distinct_months,
    monthly_table,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse

STAGING_TABLE = "staging_transactions"


def _dimension_members(star: Star) -> DataFrame:
    """Return the ``dimension``, ``natural_key`` and surrogate ``key`` of every customer and product."""
    member_dfs = (
        star.table(name).select(F.lit(name), *DIMENSION_KEYS[name])
        for name in BUCKETED_DIMENSIONS
    )
    return reduce(DataFrame.union, member_dfs).toDF("dimension", "natural_key", "key")


def _months_with_sales(fact_table: MonthlyTable, members: DataFrame) -> Iterator[str]:
    """Yield the months with sales for these members. New keys are highest, so a min-key filter skips most old files."""
    for dimension, min_key in (
        members.groupBy("dimension").agg(F.min("key")).take(len(BUCKETED_DIMENSIONS))
    ):
        _, key_col = DIMENSION_KEYS[dimension]
        keys_df = members.filter(F.col("dimension") == dimension).withColumnRenamed(
            "key", key_col
        )
        yield from collect_distinct_months(
            filter_by_keys(
                fact_table.read().filter(F.col(key_col) >= min_key), keys_df, key_col
            ),
            fact_table.month,
        )


def invoice_backfill_catch_up(
    spark: SparkSession, source: Source, warehouse: str, table: str = "fact_sales"
) -> DataFrame:
    """Incrementally backfill a stored fact table's invoices, reading only the months changed since the last run.

    The warehouse must hold the fact and staging tables partitioned by month, as written by ``monthly_layout_build``.
    Dimensions come from the source. The resulting table is the same as after a full ``stored_invoice_backfill``, whose
    report is returned for the months processed. The checkpoint is written last, so the next run recovers a failed one.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    fact_table = monthly_table(store, table, like="fact_sales")
    staging_table = monthly_table(store, STAGING_TABLE)
    checkpoint = store.table(f"_backfilled/{table}")
    members = _dimension_members(star)
    last_run = checkpoint.last_load
    staging_load = staging_table.last_load

    pending_months = set(
        staging_table.months_written_since(
            last_run.notes["staging_load"] if last_run else 0
        )
    )
    members_unchanged = False
    if last_run:
        previous_members = checkpoint.read()
        changed_members = materialize(members.subtract(previous_members))
        pending_months.update(
            fact_table.months_written_since(last_run.notes["fact_load"]),
            _months_with_sales(fact_table, changed_members),
        )
        members_unchanged = (
            changed_members.isEmpty() and members.count() == previous_members.count()
        )

    report = stored_invoice_backfill(
        spark,
        [Star.of({STAGING_TABLE: staging_table.read_months(pending_months)}), star],
        store.root,
        table,
    )
    watermarks = {
        "staging_load": staging_load.number,
        "fact_load": fact_table.last_load.number,
    }
    if members_unchanged:
        checkpoint.annotate(**watermarks)
    else:
        checkpoint.replace(members, notes=watermarks)
    return report
