"""Jobs that incrementally update a stored table from newly loaded rows, without a full rebuild.

A merged table stores its high-water mark in the batch ID of its latest write, which encodes the last load date it
contains and that date's row count. Reprocessing the same rows is a no-op. The last load date may have been incomplete,
so its subtotal for each measure is stored separately and replaced when that date is reprocessed with more rows. A
source must therefore contain either all of a load date's rows so far or none of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import period_start
from tillsight.functions.numbers import line_revenue, money_total, total
from tillsight.operators import rfm, staging
from tillsight.operators.joins import (
    filter_known_dates,
    exclude_returns,
    filter_purchases,
)
from tillsight.operators.products import MONTH_PRODUCT_KEYS
from tillsight.plans.loading import get_standalone_table
from tillsight.schemas import ANALYTICAL_TABLES, FACT_SALES, STAGING, conform_to_schema
from tillsight.session import run_concurrently
from tillsight.sources.bucketed import BucketedTable
from tillsight.sources.monthly import collect_distinct_months
from tillsight.sources.outlets import publish_if_pending
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Table, Warehouse

BATCH_DAYS = 28
BATCH_IDS_PER_DAY = 10**15
CUSTOMER_KEYS = ["customer_key"]
ORDER_KEYS = ["customer_key", "invoice"]

# Maps each additive measure of a merged table to its aggregate function.
SumAggregators = Mapping[str, Callable[[Column | str], Column]]
MONTHLY_SUMS: SumAggregators = {
    "line_count": total,
    "units": total,
    "revenue": money_total,
}
RFM_SUMS: SumAggregators = {"frequency": total, "monetary": money_total}


def _latest_load_date(sales: DataFrame) -> date | None:
    return sales.agg(F.max("load_date")).first()[0]


def _batch_end_dates(sales: DataFrame, batches: int) -> list[date]:
    """Return the last load date before the latest ``batches`` batches, followed by each batch's end date."""
    latest = _latest_load_date(sales) or date(1970, 1, 1)
    return [
        latest - timedelta(days=BATCH_DAYS * offset)
        for offset in range(batches, -1, -1)
    ]


def _compute_batch_id(sales: DataFrame, through: date) -> int:
    """Return a batch ID that increases with the load date and with that date's row count."""
    return (
        through.toordinal() * BATCH_IDS_PER_DAY
        + sales.filter(F.col("load_date") == through).count()
    )


def _high_water_mark(table: Table) -> Column:
    """Return the table's last load date, or null before its first load."""
    load = table.last_load
    return F.lit(load and date.fromordinal(load.batch // BATCH_IDS_PER_DAY)).cast(
        "date"
    )


def _is_in_load_window(table: Table, through: date) -> Column:
    """Return whether a row's load date is between the table's high-water mark and ``through``, inclusive."""
    return F.col("load_date").between(
        F.coalesce(_high_water_mark(table), F.col("load_date")), through
    )


def _incremental_sums(
    table: Table, through: date, sums: SumAggregators
) -> Iterator[Column]:
    """Yield load window aggregates: each sum, its ``open_`` subtotal for ``through``, and a restatement flag."""
    yield F.lit(through).alias("open_day")
    for name, agg_func in sums.items():
        yield agg_func(name).alias(name)
        yield agg_func(F.when(F.col("load_date") == through, F.col(name))).alias(
            f"open_{name}"
        )
        yield F.bool_or(
            F.col(name).isNotNull() & (F.col("load_date") == _high_water_mark(table))
        ).alias(f"restates_{name}")


def _merged_sums(
    table: Table, delta: DataFrame, sums: SumAggregators
) -> Iterator[Column]:
    """Add ``_incremental_sums`` to the stored row ``old``, subtracting that row's subtotal for a restated day."""
    yield F.coalesce("open_day", "old.open_day").alias("open_day")
    for name in sums:
        is_restated = F.col(f"restates_{name}") & (
            F.col("old.open_day") == _high_water_mark(table)
        )
        terms = (
            F.col(name),
            F.col(f"old.{name}"),
            F.when(is_restated, -F.col(f"old.open_{name}")),
        )
        yield sum(F.coalesce(term, F.lit(0)) for term in terms).cast(
            delta.schema[name].dataType
        ).alias(name)
        yield F.coalesce(f"open_{name}", f"old.open_{name}").alias(f"open_{name}")


def _nest_as_old(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stored.select(*keys, F.struct("*").alias("old"))


def merge_monthly_sales(
    table: Table, sales: DataFrame, dates: DataFrame, through: date
) -> None:
    """Merge the sales loaded up to ``through`` into the monthly product table, writing only changed rows."""
    batch = _compute_batch_id(sales, through)
    if table.has_batch(batch):
        return
    measures = {
        "line_count": F.lit(1),
        "units": F.col("quantity"),
        "revenue": line_revenue(),
    }
    batch_sales = sales.filter(_is_in_load_window(table, through)).dropna(
        subset="product_key"
    )
    lines = filter_known_dates(exclude_returns(batch_sales), dates).withColumns(
        measures
    )
    grouped = lines.withColumn("year_month", period_start("date_key", "month")).groupBy(
        *MONTH_PRODUCT_KEYS
    )
    delta = materialize(
        grouped.agg(
            *_incremental_sums(table, through, MONTHLY_SUMS),
            F.lit("unchanged").alias("action"),
        )
    )

    affected_months = F.broadcast(delta.select("year_month").distinct())
    stored = table.read_or_empty(delta.schema).join(
        affected_months, "year_month", "left_semi"
    )
    action = F.when(F.col("old.action") != "inserted", "updated").otherwise("inserted")
    merged = delta.join(
        _nest_as_old(stored, MONTH_PRODUCT_KEYS), MONTH_PRODUCT_KEYS, "left"
    ).select(
        *MONTH_PRODUCT_KEYS,
        *_merged_sums(table, delta, MONTHLY_SUMS),
        action.alias("action") if table.last_load else "action",
        F.col("old.line_count").alias("lines_before"),
    )
    changes = merged.filter(
        ~F.col("line_count").eqNullSafe(F.col("lines_before"))
    ).drop("lines_before")
    table.merge(changes, MONTH_PRODUCT_KEYS, batch)


def monthly_product_sales_merge(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Incrementally update ``monthly_product_sales``, restating past months affected by late-arriving rows.

    An empty table gets an initial load followed by the latest two batches of 28 load days. ``action`` records how the
    batches changed each row relative to that initial load. The last batch is replayed, which must be a no-op.
    """
    star = open_star(spark, source)
    table = Warehouse(spark, warehouse).table("monthly_product_sales")
    end_dates = _batch_end_dates(star.sales, batches=2)
    for through in [*end_dates, end_dates[-1]]:
        merge_monthly_sales(table, star.sales, star.dates, through)
    return table.read().select(*MONTH_PRODUCT_KEYS, *MONTHLY_SUMS, "action")


def _merge_rfm_base(
    warehouse: Warehouse, star: Star, through: date, batch: int
) -> DataFrame:
    """Merge new purchases into the stored customer aggregates and return those of customers in the dimension.

    An invoice is counted on the date it was first loaded.
    """
    lines = filter_purchases(star.sales, star.dates)
    orders = BucketedTable(warehouse, "rfm_orders", ORDER_KEYS)
    base = BucketedTable(warehouse, "rfm_base", CUSTOMER_KEYS)

    new_orders = lines.filter(_is_in_load_window(orders, through)).dropna(
        subset="invoice"
    )
    new_orders = orders.aligned(
        new_orders.groupBy(*ORDER_KEYS).agg(F.min("load_date").alias("load_date"))
    )
    orders.append(
        new_orders.join(
            orders.read_or_empty(new_orders.schema), ORDER_KEYS, "left_anti"
        ),
        batch,
    )

    order_counts = orders.read().withColumn("frequency", F.lit(1))
    batch_rows = (
        lines.withColumn("monetary", line_revenue())
        .unionByName(order_counts, True)
        .filter(_is_in_load_window(base, through))
    )
    last_purchase_col = "last_purchase_date"
    aggregates = (
        F.max("date_key").alias(last_purchase_col),
        *_incremental_sums(base, through, RFM_SUMS),
    )
    delta = base.aligned(batch_rows.groupBy(*CUSTOMER_KEYS).agg(*aggregates))
    known_customers = base.aligned(
        star.customers.select(*CUSTOMER_KEYS, F.lit(True).alias("is_listed"))
    )
    stored = (
        base.read_or_empty(delta.schema)
        .drop("is_listed")
        .join(known_customers, CUSTOMER_KEYS, "left")
    )
    # A full outer join has no output partitioning that Spark can reuse, so join both sides to the dimension first.
    merged = (
        delta.join(known_customers, CUSTOMER_KEYS, "left")
        .join(_nest_as_old(stored, CUSTOMER_KEYS), CUSTOMER_KEYS, "full")
        .select(
            *CUSTOMER_KEYS,
            F.greatest(last_purchase_col, f"old.{last_purchase_col}").alias(
                last_purchase_col
            ),
            *_merged_sums(base, delta, RFM_SUMS),
            F.coalesce("is_listed", "old.is_listed", F.lit(False)).alias("is_listed"),
        )
    )
    return (
        base.replace(merged, batch)
        .read()
        .filter("is_listed")
        .select(*CUSTOMER_KEYS, last_purchase_col, *RFM_SUMS)
    )


def merge_rfm(warehouse: Warehouse, star: Star, through: date) -> None:
    """Update ``fact_rfm`` with the rows loaded up to ``through`` and write ``fact_rfm_changes``.

    Only new lines are read. All customers are rescored from their stored aggregates, since new lines shift the
    anchor date and the quintile boundaries for everyone. The stored orders, aggregates and scores are bucketed, so
    they are never shuffled, and neither is a customer dimension with the same bucket count. Orders are bucketed by
    customer and invoice to avoid skew from wholesale accounts.
    """
    table = BucketedTable(warehouse, "fact_rfm", CUSTOMER_KEYS)
    batch = _compute_batch_id(star.sales, through)
    if table.has_batch(batch):
        return
    schema = ANALYTICAL_TABLES["fact_rfm"]
    base = _merge_rfm_base(warehouse, star, through, batch)
    scored = conform_to_schema(
        rfm.rfm_segments(rfm.rfm_scores(rfm.rfm_metrics(base))), schema
    )
    warehouse.table("fact_rfm_changes").replace(
        rfm.score_changes(table.read_or_empty(schema), scored)
    )
    table.replace(table.aligned(scored), batch)


def rfm_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Merge the new loads into ``fact_rfm`` and return the customers who are new or rescored.

    If the table does not exist yet, it is first initialized as of 28 load days ago.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    initial_date, latest_date = _batch_end_dates(star.sales, batches=1)
    if store.table("fact_rfm").last_load is None:
        merge_rfm(store, star, initial_date)
    merge_rfm(store, star, latest_date)
    publish_if_pending(store, "fact_rfm")
    return store.table("fact_rfm_changes").read()


def _resolve_pending_lines(
    star: Star, previously_held: DataFrame, is_pending: Column
) -> tuple[DataFrame, staging.KeyLookups]:
    """Return the pending and previously held lines with their fact columns and ``status``, plus the key lookups."""
    pending, lookups = run_concurrently(
        star.staging.sparkSession,
        lambda: staging.mark_recent_redeliveries(star.staging, is_pending),
        lambda: staging.KeyLookups.of(star.customers, star.products, star.stores),
    )
    retried = previously_held.filter(~is_pending).withColumn(
        "is_redelivery", F.lit(False)
    )
    return (
        materialize(
            staging.with_load_status(lookups.resolve(pending.unionByName(retried)))
        ),
        lookups,
    )


def fact_sales_append(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Append the staged lines that arrived after the source's last load to the warehouse's ``fact_sales``.

    Returns each such line with its status. Lines with an unknown product, date or customer are stored in
    ``held_transactions``; a later run appends them once the dimensions have caught up. ``accepted_transactions``
    keeps the others in their staged form, so that lines with identical fact rows can be distinguished even after they
    have left staging. Each run appends only the occurrences still missing from the stored table.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    facts = get_standalone_table(store, "fact_sales")
    held = store.table("held_transactions")
    latest_date = _latest_load_date(star.sales)
    is_pending = (
        F.lit(True)
        if latest_date is None
        else F.col("loaded_at").cast("date") > latest_date
    )
    if facts.last_load is None:
        facts.replace(star.sales)
    lines, lookups = _resolve_pending_lines(
        star, held.read_or_empty(STAGING), is_pending
    )
    accepted_lines = conform_to_schema(
        lines.filter(F.col("status") == "appended"), STAGING
    )
    accepted = store.table("accepted_transactions")
    accepted.replace(
        accepted_lines.union(
            accepted.read_or_empty(STAGING).filter(is_pending).exceptAll(accepted_lines)
        )
    )
    expected = materialize(
        conform_to_schema(lookups.resolve(accepted.read()), FACT_SALES)
    )
    stored = facts.read_months(collect_distinct_months(expected, facts.month))
    missing = staging.find_missing_fact_rows(
        expected, conform_to_schema(stored, FACT_SALES)
    )
    facts.append(stored.limit(0).unionByName(missing, allowMissingColumns=True))
    held.replace(conform_to_schema(lines.filter(F.col("status") == "held"), STAGING))
    return conform_to_schema(lines.filter(is_pending), f"{FACT_SALES}, status string")
