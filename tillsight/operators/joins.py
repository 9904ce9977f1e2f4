"""Filters and star-schema joins for invoice lines.

The date dimension is always broadcast, since it has only one row per day. Stores are broadcast after a size
check. Customers and products grow with the business, so Spark broadcasts them only while they are small enough
and otherwise shuffles, splitting skewed partitions. Callers aggregate before joining wherever that gives the
same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.sources.scratch import materialize, estimate_size_bytes

SMALL_TABLE_BYTES = 4 * 2**20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized table's files are small; otherwise leave the choice to the planner.

    Sales are heavily skewed towards the home store, and stateful streams have no adaptive execution to handle skew.
    """
    return F.broadcast(df) if estimate_size_bytes(df) <= SMALL_TABLE_BYTES else df


def exclude_returns(sales: DataFrame) -> DataFrame:
    """Keep lines where ``is_return`` is false. A line with a null flag is neither a sale nor a return."""
    return sales.filter(~F.col("is_return"))


def exclude_anonymous_sales(sales: DataFrame) -> DataFrame:
    """Keep lines with a non-null ``customer_key``."""
    return sales.filter(F.col("customer_key").isNotNull())


def filter_by_keys(rows: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Keep rows whose ``on`` columns have a match in ``keys``, using a left semi join."""
    return rows.join(keys.select(on), on, "left_semi")


def inner_join_dimensions(rows: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Keep rows that have a match in every given dimension. A dimension's first column is its unique join key."""
    for dimension in dimensions:
        rows = filter_by_keys(rows, dimension, dimension.columns[0])
    return rows


def filter_known_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep rows whose ``date_key`` is in the date dimension."""
    return rows.join(F.broadcast(dates.select("date_key")), "date_key", "left_semi")


def filter_purchases(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Keep non-return lines with an identified customer and a known date."""
    return filter_known_dates(exclude_anonymous_sales(exclude_returns(sales)), dates)


def nullify_unknown_dates(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Set ``date_key`` to null where it is missing from the date dimension, keeping all rows."""
    known_dates = F.broadcast(dates.select(F.col("date_key").alias("listed_date")))
    joined = rows.join(known_dates, F.col("date_key") == F.col("listed_date"), "left")
    return joined.withColumn("date_key", F.col("listed_date")).drop("listed_date")


def left_join_dimensions(
    sales: DataFrame, dates: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Left join each line to its date, product and country. Orphan rows are kept, with nulls."""
    return attach_product_labels(
        attach_country(nullify_unknown_dates(sales, dates), stores), products
    )


def attach_country(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """Add the ``country`` of each row's store."""
    return rows.join(
        broadcast_if_small(stores.select("store_key", "country")), "store_key", "left"
    )


def attach_product_labels(rows: DataFrame, products: DataFrame) -> DataFrame:
    """Add each row's ``stock_code`` and ``description``."""
    return rows.join(
        products.select("product_key", "stock_code", "description"),
        "product_key",
        "left",
    )


def with_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary`` to each row in the matching group.

    Without ``by``, the summary must be a single row and is attached as a scalar subquery, which avoids a join.
    Otherwise it is materialized first, so the planner knows its size and picks it as the broadcast side.
    """
    if by:
        return rows.join(materialize(summary), list(by))
    with_struct = rows.withColumn("summary", summary.select(F.struct("*")).scalar())
    return with_struct.select(*rows.columns, "summary.*")
