"""Top-N queries, ranks and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.sources.scratch import materialize

SortOrder = Sequence[Column | str]


def ordered_sample(
    df: DataFrame,
    order_by: SortOrder,
    n: int | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Return sorted rows, optionally filtered by ``where`` and limited to the first ``n``."""
    ordered = (df if where is None else df.filter(where)).orderBy(*order_by)
    return ordered if n is None else ordered.limit(n)


def top_n_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1. Only each partition's local top ``n`` rows are shuffled."""
    return ordered_sample(df, order_by, n).withColumn(
        rank_col, F.row_number().over(Window.orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit in every task before the shuffle, so large groups are never shuffled in full.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, totals: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum of each expression in ``totals``, from the group's first row through the current row.

    Rows are range-partitioned by the sort order. Each range computes a local running sum, offset by the totals
    of the preceding ranges; a group has at most one range per shuffle partition. ``order_by`` must be unique
    within a group, and the ``by`` columns must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    range_keys = [*by, "range_no"]
    range_totals = partitioned.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in totals.items())
    )
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("range_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = F.struct(
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(name)
            for name in totals
        )
    )
    running_window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.join(
        range_totals.select(*range_keys, offsets.alias("carried")), range_keys
    ).select(
        *df.columns,
        *(
            (F.col("carried")[name] + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Number the rows of each group from 1. ``order_by`` must be unique within a group."""
    return with_running_totals(df, by, order_by, {output_col: F.lit(1)})


def with_rank(
    df: DataFrame, by: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Rank each group's rows by ``value_col`` descending. Ties share a rank and are counted rather than sorted."""
    tie_counts = df.groupBy(*by, value_col).agg(F.count("*").alias("ties"))
    cumulative_counts = with_running_totals(
        tie_counts, by, [F.desc(value_col)], {"through": F.col("ties")}
    )
    ranks = cumulative_counts.select(
        *by, value_col, (F.col("through") - F.col("ties") + 1).alias(rank_col)
    )
    return df.join(ranks, [*by, value_col])
