"""Build and maintain the dimension tables from staged line items."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.text import normalise_customer_id, strip_whitespace
from tillsight.operators.ranking import with_row_number
from tillsight.sources.scratch import materialize


def assign_surrogate_keys(
    members: DataFrame,
    natural_key: str,
    surrogate_key: str,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Prepend a surrogate key column, starting from 1 or after the maximum key of the ``existing`` dimension.

    Keys are assigned in natural key order, so they are deterministic across task retries and reruns.
    """
    key_value = F.col(surrogate_key)
    if existing is not None:
        key_value = key_value + F.coalesce(
            existing.agg(F.max(surrogate_key)).scalar(), F.lit(0)
        )
    return with_row_number(members, [], [natural_key], surrogate_key).select(
        key_value.alias(surrogate_key), *members.columns
    )


def _most_common_description(lines: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Return the most frequent non-null description per group, breaking ties lexicographically."""
    counts = lines.groupBy(*group_cols, "description").count()
    sort_key = F.struct(F.col("description").isNull(), -F.col("count"), "description")
    return counts.groupBy(*counts.columns[: len(group_cols)]).agg(
        F.min(sort_key)["description"].alias("description")
    )


def dimension_members(lines: DataFrame) -> dict[str, DataFrame]:
    """Return the distinct customers, products, stores and dates in complete staged lines, keyed by dimension name."""
    return {
        "dim_customer": staged_customers(lines),
        "dim_product": _most_common_description(lines, "stock_code"),
        "dim_store": lines.select("country").dropna().distinct(),
        "dim_date": lines.select(
            F.to_date("invoice_date").alias("date_key")
        ).distinct(),
    }


def staged_customers(staging: DataFrame) -> DataFrame:
    """Return the distinct customer IDs in staging, normalised to the dimension's format."""
    raw_ids = staging.select("customer_id").distinct()
    return (
        raw_ids.select(normalise_customer_id("customer_id").alias("customer_id"))
        .dropna()
        .distinct()
    )


def _filter_described_sales(staging: DataFrame) -> DataFrame:
    """Keep sale lines with a product description. On returns and write-offs the description is often just a note."""
    return staging.filter(F.col("quantity") > 0).dropna(
        subset=["stock_code", "description", "invoice_date"]
    )


def _merge_dimension_rows(
    existing: DataFrame, inserts: DataFrame, surrogate_key: str
) -> DataFrame:
    existing_rows = existing.withColumn("previous_key", F.col(surrogate_key))
    merged = existing_rows.unionByName(
        inserts.withColumn("action", F.lit("inserted")), allowMissingColumns=True
    )
    return merged.select(
        surrogate_key, "previous_key", *inserts.drop(surrogate_key).columns, "action"
    )


def merge_customers(customers: DataFrame, staging: DataFrame) -> DataFrame:
    """Return the dimension with new staged customer IDs inserted, and each row's ``previous_key`` and ``action``."""
    new_customers = staged_customers(staging).join(
        customers.select("customer_id").distinct(), "customer_id", "left_anti"
    )
    inserts = assign_surrogate_keys(
        new_customers, "customer_id", "customer_key", customers
    )
    return _merge_dimension_rows(
        customers.withColumn("action", F.lit("unchanged")), inserts, "customer_key"
    )


def merge_products(products: DataFrame, staging: DataFrame) -> DataFrame:
    """Upsert new stock codes and the latest descriptions (SCD Type 1), adding ``previous_key`` and ``action``."""
    sold_at = F.when(
        (F.col("quantity") > 0) & F.col("description").isNotNull(),
        F.col("invoice_date"),
    )
    product_lines = staging.dropna(subset="stock_code")
    descriptions = product_lines.groupBy("stock_code", "description").agg(
        F.max(sold_at).alias("sold_at")
    )
    latest_sale = F.max(
        F.when(F.col("sold_at").isNotNull(), F.struct("sold_at", "description"))
    )
    latest_descriptions = materialize(
        descriptions.groupBy("stock_code").agg(
            latest_sale["description"].alias("newest")
        )
    )

    description = F.coalesce("newest", "description")
    action = F.when(
        description.eqNullSafe(F.col("description")), "unchanged"
    ).otherwise("updated")
    existing = products.join(latest_descriptions, "stock_code", "left").select(
        "product_key",
        "stock_code",
        description.alias("description"),
        action.alias("action"),
    )
    new_products = latest_descriptions.join(
        products.select("stock_code").distinct(), "stock_code", "left_anti"
    )
    inserts = assign_surrogate_keys(
        new_products.withColumnRenamed("newest", "description"),
        "stock_code",
        "product_key",
        products,
    )
    return _merge_dimension_rows(existing, inserts, "product_key")


def description_versions(staging: DataFrame) -> DataFrame:
    """Build each stock code's description history (SCD Type 2) from the most frequent description on each day."""
    daily_descriptions = _most_common_description(
        _filter_described_sales(staging),
        "stock_code",
        F.to_date("invoice_date").alias("valid_from"),
    )
    product_window = Window.partitionBy("stock_code").orderBy("valid_from")
    is_new = ~F.col("description").eqNullSafe(F.lag("description").over(product_window))
    return (
        daily_descriptions.withColumn("is_new", is_new)
        .filter("is_new")
        .select(
            "stock_code",
            F.row_number().over(product_window).alias("version_no"),
            "description",
            "valid_from",
            F.lead("valid_from").over(product_window).alias("valid_to"),
        )
    )


def find_duplicate_keys(
    dimension: DataFrame, natural_key: str, surrogate_key: str
) -> DataFrame:
    """Map each duplicate member's surrogate key to its ``survivor``, the lowest key with the same natural key.

    Natural keys are compared after trimming whitespace and upper-casing ASCII letters. Empty keys never match.
    """
    normalised_key = F.translate(
        strip_whitespace(natural_key), ascii_lowercase, ascii_uppercase
    )
    members = dimension.select(surrogate_key, normalised_key.alias("member")).filter(
        F.col("member") != ""
    )
    groups = members.groupBy("member").agg(
        F.min(surrogate_key).alias("survivor"), F.count("*").alias("keys")
    )
    duplicates = members.join(materialize(groups.filter(F.col("keys") > 1)), "member")
    return duplicates.filter(F.col(surrogate_key) != F.col("survivor")).select(
        surrogate_key, "survivor"
    )
