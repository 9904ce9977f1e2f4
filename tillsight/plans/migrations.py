"""One-off star schema migrations that leave the source tables unchanged."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.dimensions import find_duplicate_keys
from tillsight.plans.loading import DIMENSION_KEYS
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, open_star
from tillsight.sources.warehouse import LoadError, Warehouse, check_row_count

MERGED_DIMENSIONS = ("product", "customer")


def _validate_key_merge(stored: dict[str, DataFrame], sales: DataFrame) -> None:
    check_row_count("fact_sales", sales.count(), stored["fact_sales"].count())
    for name in MERGED_DIMENSIONS:
        key = f"{name}_key"
        if (
            stale_row := stored["fact_sales"]
            .select(key)
            .distinct()
            .join(stored[f"retired_{name}_keys"], key)
            .first()
        ):
            raise LoadError(
                f"fact_sales still holds the retired {key} {stale_row[key]}"
            )


def duplicate_keys_merge(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Deduplicate products and customers that have several surrogate keys, remapping their sales to the lowest key.

    The facts, both dimensions and the lists of retired keys are validated and then atomically replace the warehouse's
    ``merged_star``, so no fact row ever references a removed member. Returns the stored facts, flagging whether each
    key was remapped. To use the result, list that folder before the original in a job's source.
    """
    star = open_star(spark, source)
    facts, tables = star.sales, {}
    for name in MERGED_DIMENSIONS:
        dimension, (natural_key, key) = (
            star.table(f"dim_{name}"),
            DIMENSION_KEYS[f"dim_{name}"],
        )
        retired = materialize(find_duplicate_keys(dimension, natural_key, key))
        row_counts = star.sales.groupBy(key).agg(F.count("*").alias("rows_moved"))
        tables[f"dim_{name}"] = dimension.join(retired, key, "left_anti")
        tables[f"retired_{name}_keys"] = retired.join(row_counts, key, "left").fillna(
            {"rows_moved": 0}
        )
        remapped_columns = {
            key: F.coalesce("survivor", key),
            f"{name}_moved": F.col("survivor").isNotNull(),
        }
        facts = (
            facts.join(retired, key, "left")
            .withColumns(remapped_columns)
            .drop("survivor")
        )
    tables["fact_sales"] = facts.select(
        *star.sales.columns, *(f"{name}_moved" for name in MERGED_DIMENSIONS)
    )
    group = Warehouse(spark, warehouse).group("merged_star")
    return group.publish(tables, partial(_validate_key_merge, sales=star.sales)).read()[
        "fact_sales"
    ]
