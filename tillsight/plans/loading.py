"""Jobs that load raw sales exports through staging into the star schema."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import normalise_customer_id
from tillsight.operators import dimensions, staging
from tillsight.operators.audits import orphan_counts
from tillsight.operators.joins import attach_country, attach_product_labels
from tillsight.schemas import FACT_SALES, conform_to_schema
from tillsight.session import run_concurrently
from tillsight.sources.export_files import read_export_folder
from tillsight.sources.monthly import MonthlyTable, monthly_table
from tillsight.sources.scratch import materialize, repartition_across_cores
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import LoadError, Table, Warehouse, check_row_count

# The (natural key, surrogate key) columns of each dimension that has both.
DIMENSION_KEYS = {
    "dim_customer": ("customer_id", "customer_key"),
    "dim_product": ("stock_code", "product_key"),
    "dim_store": ("country", "store_key"),
}


def _register_files(table: Table, lines: DataFrame) -> None:
    """Record a checksum of each new file's lines, and raise if a previously ingested file has changed."""
    digest = F.sum(F.xxhash64("raw_text").cast("decimal(20,0)")).alias("digest")
    files = materialize(lines.groupBy("file_path").agg(digest))
    if table.last_load:
        files = materialize(files.subtract(table.read()))
        if changed := files.join(table.read(), "file_path", "left_semi").first():
            raise LoadError(
                f"{changed.file_path} has changed since it was ingested; deliver new lines in a new file"
            )
    table.append(files)


def _ingested_file_paths(table: Table) -> DataFrame:
    """Update the table's file manifest from its latest loads and return every ``file_path`` with rows in the table."""
    manifest = Table(table.spark, f"{table.path}/_files")
    load_number = table.last_load.number
    if not manifest.has_batch(load_number):
        recent_paths = (
            table.read_since(manifest.last_load.batch if manifest.last_load else 0)
            .select("file_path")
            .dropna()
        )
        manifest.append(
            recent_paths.distinct().subtract(
                manifest.read_or_empty(recent_paths.schema)
            ),
            load_number,
        )
    return manifest.read()


def _append_new_files(table: Table, rows: DataFrame) -> None:
    """Append the rows of files not yet in the table, tagged with an increasing ``delivery`` number.

    Appends are atomic, so a file is never partially loaded.
    """
    if load := table.last_load:
        rows = rows.join(_ingested_file_paths(table), "file_path", "left_anti").select(
            rows.columns
        )
    _ingested_file_paths(
        table.append(rows.withColumn("delivery", F.lit(load.number + 1 if load else 1)))
    )


def get_standalone_table(warehouse: Warehouse, name: str) -> MonthlyTable:
    """Return the fact or staging table to load from a source, raising if that would overwrite export file data."""
    table = monthly_table(warehouse, name)
    if "delivery" in table.columns:
        raise LoadError(
            f"{table.path} is kept up from export files; give this job another warehouse"
        )
    return table


def ingest_lines(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage valid export lines, quarantine invalid ones with a reason, and return every line's status.

    Files are identified by ``file_path``, or by name if the lines have no path, and must be immutable.
    """
    staged = monthly_table(warehouse, "staging_transactions")
    quarantine = warehouse.table("export_quarantine")
    if staged.last_load and "delivery" not in staged.columns:
        raise LoadError(
            f"{staged.path} is a copy of a source; give export files another warehouse"
        )
    lines_with_path = (
        lines
        if "file_path" in lines.columns
        else lines.withColumn("file_path", F.col("file_name"))
    )
    parsed = materialize(
        staging.parse_export_lines(repartition_across_cores(lines_with_path))
    )
    _register_files(warehouse.table("export_files"), parsed)
    valid = parsed.filter(F.col("status") == "ok").withColumn(
        "loaded_at", F.localtimestamp()
    )
    invalid = parsed.filter(
        ~F.col("status").isin("ok", "header", "blank")
    ).withColumnRenamed("status", "reason")
    rows_by_table = {
        staged: valid.select(
            *staging.LINE_COLUMNS, "loaded_at", "file_name", "file_path"
        ),
        quarantine: invalid.select(
            "line_id", "file_name", "raw_text", "reason", "file_path"
        ),
    }
    run_concurrently(
        warehouse.spark,
        *(partial(_append_new_files, *item) for item in rows_by_table.items()),
    )
    return parsed.drop("file_name", "file_path", "raw_text")


def export_files_ingest(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Stage the raw lines of the ``export_lines`` table, skipping previously ingested files."""
    return ingest_lines(
        open_star(spark, source).table("export_lines"), Warehouse(spark, warehouse)
    )


def export_folder_ingest(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Stage the raw lines of a folder of CSV exports, skipping previously ingested files."""
    return ingest_lines(read_export_folder(spark, folder), Warehouse(spark, warehouse))


def _build_dimension(name: str, members: DataFrame) -> DataFrame:
    return materialize(
        dimensions.assign_surrogate_keys(members, *DIMENSION_KEYS[name])
        if name in DIMENSION_KEYS
        else members
    )


def _validate_star(
    stored: dict[str, DataFrame], staged: DataFrame, redelivered: DataFrame
) -> None:
    """Raise unless row counts reconcile with staging and every foreign key exists in its dimension."""
    star = Star.of(stored)
    orphans = orphan_counts(star.sales, star.dimensions).agg(F.sum("failed_rows"))
    count_tasks = (
        df.count for df in (staged, redelivered, stored["quarantine"], star.sales)
    )
    (orphan_count,), staged_count, redelivered_count, quarantined_count, fact_count = (
        run_concurrently(staged.sparkSession, orphans.first, *count_tasks)
    )
    check_row_count(
        "fact_sales", staged_count - redelivered_count - quarantined_count, fact_count
    )
    if orphan_count:
        raise LoadError(
            f"fact_sales: {orphan_count} keys are missing from their dimensions"
        )


def star_schema_build(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Build four dimensions and the fact table from staging, and return the facts joined to their dimensions.

    Incomplete lines are quarantined and redeliveries dropped. The new surrogate keys are only valid for the new facts,
    so all tables are validated and then atomically replace the warehouse's ``star``. That folder can be used as any
    job's source.
    """
    staged = open_star(spark, source).staging
    marked = staging.materialize_marked_redeliveries(staged).withColumn(
        "reason", staging.rejection_reason()
    )
    valid = marked.filter(F.col("reason").isNull())

    members = dimensions.dimension_members(valid)
    tables = dict(
        zip(
            members,
            run_concurrently(
                spark, *(partial(_build_dimension, *item) for item in members.items())
            ),
        )
    )
    lookups = staging.KeyLookups(
        *(tables[name].select(*keys) for name, keys in DIMENSION_KEYS.items())
    )
    facts = lookups.resolve(
        valid.withColumn("customer_id", normalise_customer_id("customer_id"))
    )
    incomplete = marked.filter(F.col("reason") == "incomplete").select(staged.columns)
    tables |= {
        "fact_sales": conform_to_schema(facts, FACT_SALES),
        "quarantine": incomplete,
    }

    validate = partial(
        _validate_star,
        staged=staged,
        redelivered=marked.filter(F.col("reason") == "redelivered"),
    )
    star = Star.of(
        Warehouse(spark, warehouse).group("star").publish(tables, validate).read()
    )
    enriched = attach_country(star.sales, star.stores).join(
        star.customers, "customer_key", "left"
    )
    identifying_columns = (
        "invoice",
        "customer_id",
        "stock_code",
        "description",
        "country",
        "date_key",
    )
    return attach_product_labels(enriched, star.products).select(
        *identifying_columns, "quantity", "unit_price", "is_return"
    )


def _upsert_dimension(
    spark: SparkSession,
    source: Source,
    warehouse: str | None,
    name: str,
    merge: Callable[..., DataFrame],
) -> DataFrame:
    """Merge staging into the stored dimension, or on the first run into the source's, and store the result."""
    star = open_star(spark, source)
    table = Warehouse(spark, warehouse).table(name)
    merged = materialize(
        merge(table.read() if table.last_load else star.table(name), star.staging)
    )
    key = DIMENSION_KEYS[name][1]
    if not merged.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        raise LoadError(f"{name}: {key} is not unique")
    table.replace(merged.drop("previous_key", "action"))
    return merged


def dim_product_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Update the product dimension's descriptions and insert new stock codes, preserving existing keys."""
    return _upsert_dimension(
        spark, source, warehouse, "dim_product", dimensions.merge_products
    )


def dim_customer_upsert(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Insert new customers into the customer dimension, preserving existing keys."""
    return _upsert_dimension(
        spark, source, warehouse, "dim_customer", dimensions.merge_customers
    )


def product_description_history(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Store each stock code's description history (SCD Type 2) for point-in-time reporting."""
    versions = dimensions.description_versions(open_star(spark, source).staging)
    return (
        Warehouse(spark, warehouse)
        .table("product_description_history")
        .replace(versions)
        .read()
    )
