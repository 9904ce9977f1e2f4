"""In-place jobs on the stored star schema: partition by month, bucket by key, and rewrite only changed partitions."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.numbers import line_revenue, money_total, total
from tillsight.operators import invoices
from tillsight.operators.sieves import KeyBloomFilter
from tillsight.plans.loading import DIMENSION_KEYS, get_standalone_table
from tillsight.session import run_concurrently
from tillsight.sources.bucketed import BucketedTable
from tillsight.sources.monthly import (
    LAYOUTS,
    MONTH,
    collect_distinct_months,
    monthly_table,
    sale_month,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import LoadError, Warehouse

BUCKETED_DIMENSIONS = ("dim_customer", "dim_product")


def monthly_layout_build(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Partition facts and staging by sale month, and report each partition's row count, invoice count and date range.

    Jobs that use this warehouse as a source prune partitions by ``--days`` and skip files that don't contain the
    requested invoice or customer. Subsequent runs rewrite only the partitions whose rows have changed.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    tables = {name: get_standalone_table(store, name) for name in LAYOUTS}

    def write_partitioned_table(name: str) -> DataFrame:
        table = tables[name]
        sale_date = F.to_date(LAYOUTS[name].day)
        rewritten_months = table.replace_changed(star.table(name))
        monthly_stats_df = (
            table.read()
            .groupBy(F.lit(name).alias("table_name"), table.month)
            .agg(
                F.count("*").alias("stored_rows"),
                F.count_distinct("invoice").alias("invoices"),
                F.min(sale_date).alias("first_day"),
                F.max(sale_date).alias("last_day"),
            )
        )
        return monthly_stats_df.withColumn(
            "rewritten", F.col(MONTH).isin(rewritten_months)
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_partitioned_table, name) for name in tables)
        ),
    )


def _sync_dimension(table: BucketedTable, members: DataFrame) -> DataFrame:
    """Sync a bucketed dimension with its source, appending if possible, and count added, changed and removed rows."""
    old_df, new_df = (
        df.select(*table.keys, F.struct(*members.columns).alias(side))
        for side, df in [
            ("old", table.read_or_empty(members.schema)),
            ("new", table.aligned(members)),
        ]
    )
    joined_df = new_df.join(old_df, table.keys, "full")
    diff_conditions = {
        "added_rows": F.col("old").isNull(),
        "changed_rows": F.col("old") != F.col("new"),
        "removed_rows": F.col("new").isNull(),
    }
    counts_df = materialize(
        joined_df.agg(
            *(F.count_if(cond).alias(name) for name, cond in diff_conditions.items())
        )
    )
    added, changed, removed = counts_df.first()
    if changed or removed or not table.is_laid_out:
        table.replace(table.aligned(members))
    elif added:
        table.append(new_df.join(old_df, table.keys, "left_anti").select("new.*"))
    return counts_df


def dimension_layout_build(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Bucket the customer and product dimensions by key, and report their stored, added, changed and removed rows.

    Jobs that use this warehouse as a source can join these dimensions without shuffling them once they are too large
    to broadcast. ``buckets`` should match those jobs' shuffle partition count, and initially defaults to this
    session's. Subsequent runs append new members and rewrite a dimension only if a member was changed or removed.
    Dimensions maintained from export files are rejected before anything is written.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    tables = {
        name: BucketedTable(store, name, [DIMENSION_KEYS[name][1]], buckets)
        for name in BUCKETED_DIMENSIONS
    }
    if any(table.has_batch(0) for table in tables.values()):
        raise LoadError(
            f"{store.root} is kept up from export files; give this job another warehouse"
        )

    def write_bucketed_table(name: str) -> DataFrame:
        counts_df = _sync_dimension(tables[name], star.table(name))
        stored_count = tables[name].read().agg(F.count("*")).scalar()
        return counts_df.select(
            F.lit(name).alias("table_name"), stored_count.alias("stored_rows"), "*"
        )

    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(write_bucketed_table, name) for name in tables)
        ),
    )


def stored_invoice_backfill(
    spark: SparkSession, source: Source, warehouse: str, table: str = "fact_sales"
) -> DataFrame:
    """Backfill a stored fact table's invoices from the source's staging table, rewriting only changed partitions.

    A missing invoice column is added first, without rewriting any data. Only months present in staging are read, and
    all other columns are preserved. The rewritten partitions are committed atomically. Returns ``matched_rows``,
    ``changed_rows`` and a ``rewritten`` flag for each month read; the matched row count and rewritten months are also
    recorded in the load metadata.

    The comparison pass adds the keys of changed rows to a Bloom filter, so the write pass can skip matching the rest.
    """
    star = open_star(spark, source)
    fact_table = monthly_table(Warehouse(spark, warehouse), table, like="fact_sales")
    invoice_map = invoices.KeyedInvoiceMap.of(
        star.staging, star.customers, star.products
    )
    fact_table.add_column("invoice", "string")

    facts_df = fact_table.read_months(
        collect_distinct_months(invoice_map.days, fact_table.month)
    )
    backfilled_df = invoice_map.apply(
        facts_df.withColumn("old_invoice", F.col("invoice"))
    )
    is_changed = ~F.col("invoice").eqNullSafe(F.col("old_invoice"))
    bloom_filter = KeyBloomFilter("customer_key", "date_key", "old_invoice")
    count_exprs = {
        "matched_rows": F.count_if("matched"),
        "changed_rows": F.count_if(is_changed),
    }
    word_stats = backfilled_df.groupBy(
        fact_table.month, bloom_filter.word_where(is_changed)
    )
    word_stats = materialize(
        word_stats.agg(
            *(expr.alias(name) for name, expr in count_exprs.items()), bloom_filter.bits
        )
    )
    report_df = materialize(
        word_stats.groupBy(MONTH).agg(
            *(total(name).alias(name) for name in count_exprs)
        )
    )
    changed_months = collect_distinct_months(
        report_df.filter(F.col("changed_rows") > 0)
    )
    candidate_df, unchanged_df = bloom_filter.split(
        fact_table.read_months(changed_months).withColumn(
            "old_invoice", F.col("invoice")
        ),
        word_stats,
    )
    output_df = (
        invoice_map.apply(candidate_df)
        .select(fact_table.columns)
        .union(unchanged_df.select(fact_table.columns))
    )
    rewritten_months = fact_table.replace_months(output_df, changed_months)
    fact_table.annotate(
        matched_rows=report_df.agg(total("matched_rows")).first()[0],
        rewritten_months=rewritten_months,
    )
    return report_df.withColumn("rewritten", F.col(MONTH).isin(rewritten_months))


def stored_facts_migration(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    days_back: int = 28,
) -> DataFrame:
    """Test the invoice migration on ``migrated_fact_sales``, a stored copy of the facts without the invoice column.

    Runs the backfill three times: from staging as of ``days_back`` days before its latest load, from all of staging,
    and once more to verify idempotency. Returns per-month table statistics and changes after each run.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    table_name = "migrated_fact_sales"
    fact_table = monthly_table(store, table_name, like="fact_sales").replace(
        star.sales.drop("invoice")
    )
    load_date = F.to_date("loaded_at")
    snapshot_df = star.staging.filter(
        load_date <= star.staging.agg(F.date_sub(F.max(load_date), days_back)).scalar()
    )

    def run_backfill(run_no: int, staging_df: DataFrame) -> DataFrame:
        report_df = stored_invoice_backfill(
            spark,
            [Star.of({"staging_transactions": staging_df}), star],
            store.root,
            table_name,
        )
        monthly_stats_df = (
            fact_table.read()
            .groupBy(sale_month("date_key"))
            .agg(
                F.count("*").alias("fact_rows"),
                F.count("invoice").alias("invoiced_rows"),
                F.count_distinct("invoice").alias("invoices"),
                money_total(line_revenue()).alias("net_revenue"),
            )
        )
        return (
            monthly_stats_df.join(report_df, MONTH, "left")
            .fillna({"changed_rows": 0, "rewritten": False})
            .select(
                *(
                    F.lit(run_no).alias("run_no"),
                    MONTH,
                    "fact_rows",
                    "invoiced_rows",
                    "invoices",
                ),
                *("changed_rows", "net_revenue", "rewritten"),
            )
        )

    return (
        run_backfill(1, snapshot_df)
        .union(run_backfill(2, star.staging))
        .union(run_backfill(3, star.staging))
    )
