"""The recurring pipeline that loads new export files through staging, dimensions and facts to the analytical tables.

Every staged line is tagged with its ``delivery`` number, and a table's batch ID is the last delivery it contains.
Each step processes only later deliveries, so a run is idempotent and can be interrupted at any point. Up to the fact
table, a run reads only the new lines and the staging partitions for their sale months, not the full history.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import normalise_customer_id
from tillsight.operators import dimensions, staging
from tillsight.operators.audits import orphan_counts
from tillsight.plans.loading import DIMENSION_KEYS, ingest_lines
from tillsight.plans.refresh import table_producers
from tillsight.schemas import FACT_SALES, conform_to_schema
from tillsight.session import run_concurrently
from tillsight.sources.export_files import read_export_folder
from tillsight.sources.monthly import LAYOUTS, collect_distinct_months, monthly_table
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import LoadError, Table, Warehouse, check_row_count

# Delivery numbers assigned to the rows that bootstrap a warehouse.
ALREADY_LOADED, STAGED_ONLY = 0, 1
STAGING = "staging_transactions"
FACTS = "fact_sales"
USED_KEYS = "_greatest_fact_keys"
DIMENSIONS = (*DIMENSION_KEYS, "dim_date")


def _get_table(store: Warehouse, name: str) -> Table:
    return monthly_table(store, name) if name in LAYOUTS else store.table(name)


def _is_externally_managed(source_star: Star, store: Warehouse, name: str) -> bool:
    """Return whether another job manages this table, making it impossible to tell which lines it contains.

    Previously ingested files are allowed in staging, unless it is also the source's staging table, in which case they
    would be counted twice.
    """
    table = store.table(name)
    if table.last_load is None:
        return False
    if name in LAYOUTS and "delivery" not in table.columns:
        return True
    if table.has_batch(ALREADY_LOADED):
        return False
    return name != STAGING or not set(source_star.staging.inputFiles()).isdisjoint(
        table.read().inputFiles()
    )


def _initial_rows(source_star: Star, name: str) -> DataFrame:
    if name == STAGING:
        loaded_through = source_star.sales.agg(F.max("load_date")).scalar()
        delivery = F.when(
            F.to_date("loaded_at") <= loaded_through, ALREADY_LOADED
        ).otherwise(STAGED_ONLY)
        null_file_columns = dict.fromkeys(
            ["file_name", "file_path"], F.lit(None).cast("string")
        )
        return source_star.staging.withColumns(
            null_file_columns | {"delivery": delivery}
        )
    if name == FACTS:
        return source_star.sales.withColumn("delivery", F.lit(ALREADY_LOADED))
    if name == USED_KEYS:
        return source_star.sales.agg(
            *(F.max(key).alias(key) for _, key in DIMENSION_KEYS.values())
        )
    return source_star.table(name)


def _bootstrap_tables(source_star: Star, store: Warehouse) -> None:
    """Copy the source tables into the warehouse, skipping those that already have the ``ALREADY_LOADED`` batch."""
    names = (*DIMENSIONS, STAGING, FACTS, USED_KEYS)
    if external_tables := [
        name for name in names if _is_externally_managed(source_star, store, name)
    ]:
        raise LoadError(
            f"Other jobs keep {', '.join(external_tables)} in {store.root}; make it a new warehouse's source"
        )

    def copy_table(name: str) -> None:
        table = _get_table(store, name)
        if not table.has_batch(ALREADY_LOADED):
            rows = _initial_rows(source_star, name)
            existing_count = table.read().count() if table.last_load else 0
            check_row_count(
                name,
                existing_count + rows.count(),
                table.append(rows, ALREADY_LOADED).read().count(),
            )

    run_concurrently(store.spark, *(partial(copy_table, name) for name in names))


def _last_loaded_delivery(table: Table) -> int:
    load = table.last_load
    return load.batch if load else ALREADY_LOADED


def _is_new_delivery(table: Table) -> Column:
    return F.col("delivery") > _last_loaded_delivery(table)


def _append_new_members(store: Warehouse, name: str, members: DataFrame) -> None:
    """Append new members to a dimension, with surrogate keys not used by the dimension or by any fact row."""
    table = store.table(name)
    natural_key = members.columns[0]
    existing = table.read()
    new_members = members.join(
        existing.select(natural_key).distinct(), natural_key, "left_anti"
    )
    if name in DIMENSION_KEYS:
        key = DIMENSION_KEYS[name][1]
        used_keys = existing.select(key).union(
            store.table(USED_KEYS).read().select(key)
        )
        new_members = dimensions.assign_surrogate_keys(
            new_members, natural_key, key, used_keys
        )
    table.append(new_members)


def _load_facts(store: Warehouse) -> DataFrame:
    """Load new deliveries into the star and return the new fact rows. Rejected lines go to ``set_aside_lines``."""
    staged, facts, rejects_table = (
        _get_table(store, name) for name in (STAGING, FACTS, "set_aside_lines")
    )
    delivery = staged.last_load.number
    is_new = _is_new_delivery(facts)
    new_lines = staged.read_since(_last_loaded_delivery(facts)).filter(is_new)
    arrival_order = F.struct(
        F.col("file_name").isNotNull().alias("from_file"),
        "delivery",
        "loaded_at",
        "file_name",
    )
    lines = staged.read_months(
        collect_distinct_months(new_lines, staged.month)
    ).withColumn("arrival", arrival_order)
    marked = staging.mark_recent_redeliveries(lines, is_new, "arrival")
    marked = materialize(
        marked.withColumn("reason", staging.rejection_reason()).drop(
            "arrival", "is_redelivery"
        )
    )
    valid = marked.filter(F.col("reason").isNull())
    rejected = marked.filter(F.col("reason").isNotNull())
    members = dimensions.dimension_members(valid)
    run_concurrently(
        store.spark,
        *(
            partial(_append_new_members, store, *dimension)
            for dimension in members.items()
        ),
    )
    rejects_table.append(rejected.filter(_is_new_delivery(rejects_table)), delivery)

    star = open_star(store.spark, store.root)
    min_keys = (
        star.table(name).groupBy(natural_key).agg(F.min(key).alias(key))
        for name, (natural_key, key) in DIMENSION_KEYS.items()
    )
    resolved = staging.KeyLookups(*min_keys).resolve(
        valid.withColumn("customer_id", normalise_customer_id("customer_id"))
    )
    new_facts = materialize(conform_to_schema(resolved, f"{FACT_SALES}, delivery int"))
    check_row_count(
        FACTS,
        new_lines.count() - rejects_table.read().filter(is_new).count(),
        new_facts.count(),
    )
    if (
        orphan_count := orphan_counts(new_facts, star.dimensions)
        .agg(F.sum("failed_rows"))
        .first()[0]
    ):
        raise LoadError(
            f"{FACTS}: {orphan_count} new keys are missing from their dimensions"
        )
    facts.append(new_facts, delivery)
    return new_facts


def exports_to_star_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load new export files through staging into the star schema, and return the fact rows added by this run.

    Files are read from ``folder`` if given, otherwise from the source's ``export_lines``. The first run copies the
    source's star and staging into the warehouse, and later runs are incremental. Invalid lines go to
    ``export_quarantine``, and incomplete and redelivered ones to ``set_aside_lines``. Files previously ingested into
    the warehouse but not yet loaded are included. If another job manages the warehouse's facts or dimensions, the run
    fails before writing anything.
    """
    source_star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    _bootstrap_tables(source_star, store)
    ingest_lines(
        (
            read_export_folder(spark, folder)
            if folder
            else source_star.table("export_lines")
        ),
        store,
    )
    return _load_facts(store)


def exports_to_analytics_load(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Load new export files into the star schema, rebuild the analytical tables and return the customers' RFM scores.

    Runs ``exports_to_star_load`` followed by the six analytical loads. Each row includes the customer's key in the
    source and the number of fact rows added for that customer since the warehouse was bootstrapped.
    """
    source_star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    exports_to_star_load(spark, source_star, store.root, folder)

    star = open_star(spark, store.root)
    producers = table_producers(star, store)
    run_concurrently(
        spark,
        *(
            lambda name=name: load_table(store, name, producers[name]())
            for name in producers
        ),
    )

    added_counts = (
        store.table(FACTS)
        .read()
        .filter(F.col("delivery") > ALREADY_LOADED)
        .groupBy("customer_key")
        .count()
    )
    source_keys = source_star.customers.select(
        "customer_key", F.col("customer_key").alias("previous_key")
    )
    scores = store.table("fact_rfm").read().join(star.customers, "customer_key")
    return (
        scores.join(source_keys, "customer_key", "left")
        .join(added_counts, "customer_key", "left")
        .select(
            *(
                "previous_key",
                "customer_id",
                F.coalesce("count", F.lit(0)).alias("lines_added"),
            ),
            *("recency", "frequency", "monetary", "rfm_score", "segment"),
        )
    )
