"""Backfill the fact table's invoice numbers from staging, and audit the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import line_revenue, money_total, total
from tillsight.functions.text import to_staging_customer_id
from tillsight.operators.joins import broadcast_if_small, exclude_anonymous_sales
from tillsight.schemas import ensure_column
from tillsight.session import run_concurrently
from tillsight.sources.scratch import materialize

STAGING_JOIN_KEYS = ["customer_id", "stock_code", "date_key", "is_return"]
FACT_JOIN_KEYS = ["customer_key", "product_key", "date_key", "is_return"]
LINES_PER_LANE = 500

_VISIT_JOIN_KEYS = ["leading_customer", "date_key", "is_return", "visit_lane"]


def _customer_id_lookup(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_key", to_staging_customer_id("customer_id").alias("customer_id")
    )


def _staged_sales(staging: DataFrame) -> DataFrame:
    sales = staging.withColumns(
        {"date_key": F.to_date("invoice_date"), "is_return": F.col("quantity") < 0}
    )
    return sales.select(*STAGING_JOIN_KEYS, "invoice").dropna(subset=STAGING_JOIN_KEYS)


def _max_invoice_per_sale(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*sales.drop("invoice").columns).agg(
        F.max("invoice").alias("staged_invoice")
    )


def build_invoice_map(staging: DataFrame) -> DataFrame:
    """Return the lexicographically greatest invoice per staged customer id, stock code, day and return flag."""
    return _max_invoice_per_sale(_staged_sales(staging))


def backfill_invoices(
    sales: DataFrame, staging: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Return every fact row, with the staged invoice where ``matched`` and the existing invoice otherwise."""
    return apply_invoice_map(
        sales, materialize(build_invoice_map(staging)), customers, products
    )


def apply_invoice_map(
    sales: DataFrame, invoice_map: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Backfill invoices as ``backfill_invoices`` does, using a materialized result of ``build_invoice_map``.

    Fact rows look up their natural keys by unique surrogate key. Joining in the other direction would fan out staged
    lines across all surrogate keys that share a natural key. Anonymous rows can't match, so they bypass the joins.
    """
    sales = ensure_column(sales, "invoice").drop("matched")
    is_matched = F.col("found").isNotNull()
    anonymous_sales = sales.filter(F.col("customer_key").isNull()).withColumn(
        "matched", F.lit(False)
    )
    return (
        exclude_anonymous_sales(sales)
        .join(_customer_id_lookup(customers), "customer_key", "left")
        .join(products.select("product_key", "stock_code"), "product_key", "left")
        .join(invoice_map.withColumn("found", F.lit(True)), STAGING_JOIN_KEYS, "left")
        .withColumn(
            "invoice",
            F.when(is_matched, F.col("staged_invoice")).otherwise(F.col("invoice")),
        )
        .select("invoice", *sales.drop("invoice").columns, is_matched.alias("matched"))
        .unionByName(anonymous_sales)
    )


def _resolve_canonical_keys(
    dimension: DataFrame, natural_key: str, key: str, canonical_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the canonical (smallest) surrogate key per natural key, and a mapping from the other keys to it."""
    canonical_keys = materialize(
        dimension.groupBy(natural_key).agg(F.min(key).alias(canonical_col))
    )
    duplicate_keys = dimension.join(canonical_keys, natural_key).filter(
        F.col(key) != F.col(canonical_col)
    )
    return canonical_keys, materialize(duplicate_keys.select(key, canonical_col))


def _salt_skewed_visits(rows: DataFrame, crowded: DataFrame) -> DataFrame:
    """Add the ``visit_lane`` salt, which splits the skewed customer-days in ``crowded`` by product and is otherwise 0."""
    salt = F.pmod(F.xxhash64("leading_product"), F.coalesce("visit_lanes", F.lit(1)))
    with_salt_counts = rows.join(
        broadcast_if_small(crowded), ["leading_customer", "date_key"], "left"
    )
    return with_salt_counts.withColumn("visit_lane", salt)


@dataclass(frozen=True)
class KeyedInvoiceMap:
    """The ``build_invoice_map`` lookup, materialized by surrogate key for matching facts repeatedly.

    Fact rows then need one shuffle instead of three, and each customer-day stays co-located, which compresses well.
    ``visits`` has one row per customer, day, return flag and salt, with its products and their invoices, or a single
    invoice if they all share it. Surrogate keys with the same natural key map to the smallest one, to avoid fan-out.
    ``days`` has the ``date_key`` of every staged sale, whether or not the sale matches the dimensions.
    """

    days: DataFrame
    visits: DataFrame
    crowded: DataFrame
    following_customers: DataFrame
    following_products: DataFrame

    @classmethod
    def of(
        cls, staging: DataFrame, customers: DataFrame, products: DataFrame
    ) -> KeyedInvoiceMap:
        """Build and materialize the map."""
        sales = _staged_sales(staging)
        (
            (canonical_customers, duplicate_customers),
            (canonical_products, duplicate_products),
            daily_counts,
        ) = run_concurrently(
            staging.sparkSession,
            lambda: _resolve_canonical_keys(
                _customer_id_lookup(customers),
                "customer_id",
                "customer_key",
                "leading_customer",
            ),
            lambda: _resolve_canonical_keys(
                products, "stock_code", "product_key", "leading_product"
            ),
            lambda: materialize(sales.groupBy("customer_id", "date_key").count()),
        )
        num_salts = F.ceil(F.col("count") / LINES_PER_LANE).alias("visit_lanes")
        skewed_days = daily_counts.filter(F.col("count") > LINES_PER_LANE).join(
            canonical_customers, "customer_id"
        )
        skewed_days = materialize(
            skewed_days.select("leading_customer", "date_key", num_salts)
        )
        keyed_sales = (
            sales.join(canonical_products, "stock_code")
            .drop("stock_code")
            .join(canonical_customers, "customer_id")
        )
        entries = _salt_skewed_visits(_max_invoice_per_sale(keyed_sales), skewed_days)
        # The join already partitioned the rows by customer_id, so including it in the grouping avoids a shuffle.
        visits = entries.groupBy("customer_id", *_VISIT_JOIN_KEYS).agg(
            F.collect_list(F.struct("leading_product", "staged_invoice")).alias(
                "entries"
            )
        )
        all_invoices = F.col("entries.staged_invoice")
        distinct_invoices = F.array_distinct("entries.staged_invoice")
        invoices = F.when(F.size(distinct_invoices) == 1, distinct_invoices).otherwise(
            all_invoices
        )
        visits = visits.select(*_VISIT_JOIN_KEYS, "entries.leading_product", invoices)
        visits = materialize(
            visits.toDF(*_VISIT_JOIN_KEYS, "staged_products", "staged_invoices")
        )
        return cls(
            daily_counts, visits, skewed_days, duplicate_customers, duplicate_products
        )

    def apply(self, sales: DataFrame) -> DataFrame:
        """Backfill invoices on these fact rows, with the same result as ``backfill_invoices``."""
        sales = ensure_column(sales, "invoice").drop("matched")
        anonymous_sales = sales.filter(F.col("customer_key").isNull()).withColumn(
            "matched", F.lit(False)
        )
        keyed_sales = exclude_anonymous_sales(sales)
        for key_map in (self.following_customers, self.following_products):
            key, canonical_col = key_map.columns
            keyed_sales = keyed_sales.join(
                broadcast_if_small(key_map), key, "left"
            ).withColumn(canonical_col, F.coalesce(canonical_col, key))
        position = F.array_position("staged_products", F.col("leading_product")).cast(
            "int"
        )
        is_matched = F.coalesce(position > 0, F.lit(False))
        staged_invoice = F.get(
            "staged_invoices", F.least(position, F.size("staged_invoices")) - 1
        )
        return (
            _salt_skewed_visits(keyed_sales, self.crowded)
            .join(self.visits, _VISIT_JOIN_KEYS, "left")
            .withColumn(
                "invoice",
                F.when(is_matched, staged_invoice).otherwise(F.col("invoice")),
            )
            .select(
                "invoice", *sales.drop("invoice").columns, is_matched.alias("matched")
            )
            .unionByName(anonymous_sales)
        )


def find_backfill_collisions(
    sales: DataFrame, staging: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Find join keys with multiple staged invoices, and count the fact rows that the backfill would overwrite."""
    collisions = (
        _staged_sales(staging)
        .groupBy(*STAGING_JOIN_KEYS)
        .agg(
            F.count_distinct("invoice").alias("invoice_count"),
            F.max("invoice").alias("kept_invoice"),
        )
        .filter(F.col("invoice_count") > 1)
        .join(_customer_id_lookup(customers), "customer_id")
        .join(products.select("product_key", "stock_code"), "stock_code")
    )
    collisions = materialize(
        collisions.select(*FACT_JOIN_KEYS, "invoice_count", "kept_invoice")
    )
    affected_rows = sales.join(collisions, FACT_JOIN_KEYS).select(
        *collisions.columns,
        F.lit(1).alias("rows"),
        (F.col("invoice") != F.col("kept_invoice")).alias("differs"),
    )
    return (
        affected_rows.unionByName(collisions, allowMissingColumns=True)
        .groupBy(*collisions.columns)
        .agg(
            total("rows").alias("fact_rows"),
            F.count_if("differs").alias("overwritten_rows"),
        )
    )


def reconcile_invoices(
    sales: DataFrame,
    customers: DataFrame,
    staging: DataFrame,
    customer_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Compare distinct invoice counts per customer id between the fact table and staging, including return invoices."""
    customer_filter = (
        F.col("customer_id").isNotNull()
        if customer_ids is None
        else F.col("customer_id").isin(*customer_ids)
    )
    fact_counts = (
        sales.select("customer_key", "invoice")
        .distinct()
        .join(customers.filter(customer_filter), "customer_key")
        .groupBy("customer_id")
        .agg(F.count_distinct("invoice").alias("fact_invoice_count"))
    )
    staging_counts = staging.groupBy(F.col("customer_id").alias("staged_id")).agg(
        F.count_distinct("invoice").alias("staged")
    )
    return fact_counts.join(
        staging_counts,
        to_staging_customer_id("customer_id") == F.col("staged_id"),
        "left",
    ).select(
        *fact_counts.columns,
        F.coalesce("staged", F.lit(0)).alias("staging_invoice_count"),
    )


def trace_invoices(
    sales: DataFrame, staging: DataFrame, products: DataFrame, numbers: Sequence[str]
) -> DataFrame:
    """Compare staging and fact line counts, units and amounts per stock code for the given invoice numbers.

    The numbers are pushed down to both scans as literals, so Bloom filters on month-partitioned tables skip other files.
    """
    invoice_filter = F.col("invoice").isin(*numbers)
    sources = {
        "staged": staging.filter(invoice_filter).withColumnRenamed(
            "price", "unit_price"
        ),
        "fact": sales.filter(invoice_filter).join(products, "product_key", "left"),
    }
    staged_lines, fact_lines = (
        lines.select(
            "invoice",
            "stock_code",
            "quantity",
            line_revenue().alias("amount"),
            F.lit(source).alias("side"),
        )
        for source, lines in sources.items()
    )
    agg_exprs = []
    for source in sources:
        is_from_source = F.col("side") == source
        agg_exprs += [
            F.count_if(is_from_source).alias(f"{source}_lines"),
            total(F.when(is_from_source, F.col("quantity"))).alias(f"{source}_units"),
            money_total(F.when(is_from_source, F.col("amount"))).alias(
                f"{source}_amount"
            ),
        ]
    return (
        staged_lines.union(fact_lines).groupBy("invoice", "stock_code").agg(*agg_exprs)
    )
