"""Data quality checks for the fact table: referential integrity, row-level rules and source reconciliation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.functions.numbers import line_revenue, money_total, total
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.scratch import materialize
from tillsight.sources.warehouse import Table

# Dimensions that stay small regardless of sales volume.
FIXED_DIMENSIONS = ("store", "date")


def _count_orphans(
    name: str, dimension: DataFrame, facts: DataFrame, line_count: Column
) -> DataFrame:
    key = dimension.columns[0]
    orphans = (
        facts.dropna(subset=key)
        .groupBy(key)
        .agg(F.sum(line_count).alias("lines"))
        .join(dimension, key, "left_anti")
    )
    return orphans.agg(
        F.lit(f"orphan_{name}").alias("check_name"), total("lines").alias("failed_rows")
    )


def orphan_counts(sales: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return an ``orphan_<name>`` row per dimension, counting fact rows whose non-null foreign key has no match."""
    return reduce(
        DataFrame.union,
        (_count_orphans(*entry, sales, F.lit(1)) for entry in dimensions.items()),
    )


def run_integrity_checks(
    sales: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per check with the number of failing fact rows. A fact row may fail several checks.

    A single full scan, aggregated by store and date, covers everything except the customer and product orphan
    checks, which each scan only their key column.
    """
    quantity = F.col("quantity")
    price = F.col("unit_price")
    is_return = F.col("is_return")
    rules = {
        **{
            f"null_{name}": F.col(dimension.columns[0]).isNull()
            for name, dimension in dimensions.items()
        },
        "missing_invoice": F.col("invoice").isNull()
        & F.col("customer_key").isNotNull(),
        "bad_quantity": quantity.isNull() | (quantity == 0),
        "bad_price": price.isNull() | (price <= 0),
        "null_return_flag": is_return.isNull(),
        "return_flag_mismatch": is_return != (quantity < 0),
    }
    row_count = F.col("count")
    failures = {
        name: F.when(condition, row_count) for name, condition in rules.items()
    } | {"repeated_row": row_count - 1}
    fixed_dims = {
        name: dimension
        for name, dimension in dimensions.items()
        if name in FIXED_DIMENSIONS
    }
    growing_dims = {
        name: dimension
        for name, dimension in dimensions.items()
        if name not in fixed_dims
    }
    grouped = (
        sales.groupBy(*sales.columns)
        .count()
        .groupBy(*(dimension.columns[0] for dimension in fixed_dims.values()))
    )
    failure_aggs = (
        total(failed_rows).alias(name) for name, failed_rows in failures.items()
    )
    summary = materialize(grouped.agg(total(row_count).alias("lines"), *failure_aggs))

    failure_totals = summary.agg(*(total(name).alias(name) for name in failures))
    checks = [
        failure_totals.unpivot([], list(failures), "check_name", "failed_rows"),
        *(
            _count_orphans(*entry, summary, F.col("lines"))
            for entry in fixed_dims.items()
        ),
        orphan_counts(sales, growing_dims),
    ]
    return reduce(DataFrame.union, checks).withColumn(
        "total_rows", summary.agg(total("lines")).scalar()
    )


def reconcile_daily_totals(sales: DataFrame, staging: DataFrame) -> DataFrame:
    """Compare daily line counts, units and amounts between staging and the fact table."""
    metric_types = {"lines": "long", "units": "long", "amount": MONEY_TYPE}

    def aggregate_daily(
        df: DataFrame, side: str, date_col: str, price_col: str
    ) -> DataFrame:
        aggs = (F.count("*"), total("quantity"), money_total(line_revenue(price_col)))
        by_date = df.dropna(subset=date_col).groupBy(
            F.to_date(date_col).alias("sale_date")
        )
        return by_date.agg(
            *(
                value.alias(f"{side}_{metric}")
                for metric, value in zip(metric_types, aggs)
            )
        )

    joined = aggregate_daily(staging, "staging", "invoice_date", "price").join(
        aggregate_daily(sales, "fact", "date_key", "unit_price"), "sale_date", "full"
    )
    metric_cols = (
        F.coalesce(f"{side}_{metric}", F.lit(0))
        .cast(data_type)
        .alias(f"{side}_{metric}")
        for metric, data_type in metric_types.items()
        for side in ("staging", "fact")
    )
    lines_match, units_match, amount_matches = (
        F.col(f"staging_{metric}") == F.col(f"fact_{metric}") for metric in metric_types
    )
    status = (
        F.when(F.col("fact_lines").isNull(), "staging_only")
        .when(F.col("staging_lines").isNull(), "fact_only")
        .when(lines_match & units_match & amount_matches, "equal")
        .otherwise("different")
    )
    return joined.select("sale_date", *metric_cols, status.alias("status"))


def build_load_audit(
    tables: Mapping[str, Table], notes: Sequence[str] = ()
) -> DataFrame:
    """Return one row per overwritten table with its produced and stored row counts and the requested load ``notes``.

    Evaluating the result raises an error if the counts differ, for example because data files were lost.
    """

    def audit_table(name: str, table: Table) -> DataFrame:
        load, stored_count = table.last_load, F.count("*")
        error_message = F.format_string(
            f"{name}: produced {load.rows} rows but found %d", stored_count
        )
        return table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(load.rows).cast("long").alias("rows_produced"),
            F.when(stored_count == load.rows, stored_count)
            .otherwise(F.raise_error(error_message))
            .alias("rows_stored"),
            *(F.lit(load.notes.get(note)).alias(note) for note in notes),
        )

    return reduce(DataFrame.union, (audit_table(*entry) for entry in tables.items()))
