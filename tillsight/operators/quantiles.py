"""Quantile edges and bins for tables too large to sort or to hold in one aggregation buffer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.numbers import integer_divide
from tillsight.schemas import MONEY_TYPE
from tillsight.sources.scratch import materialize

# Each histogram bucket spans about 0.1% of its values' magnitude.
_BUCKETS_PER_LOG_UNIT = 1024


def quantile_edges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), num_bins: int = 5
) -> DataFrame:
    """Compute ``<column>_edges`` per group: the distinct exact, linearly interpolated quantiles from 0 to 1.

    An edge depends only on the two values around its position in sort order. The first pass builds a log-scale
    histogram, whose size is independent of the row count, and finds the bucket that holds each such value.
    The second pass counts the occurrences of each value in those few buckets. Values must not be null, and
    are rounded to three decimal places.
    """
    values = df.unpivot(
        list(by),
        [F.col(name).cast(MONEY_TYPE).alias(name) for name in columns],
        "metric",
        "value",
    )
    log_magnitude = F.log1p(F.abs("value").cast("double")) * _BUCKETS_PER_LOG_UNIT
    values = values.withColumn(
        "cell", (F.signum("value") * F.ceil(log_magnitude)).cast("int")
    )
    group_cols = [*by, "metric"]

    position_cols = [*group_cols, "cell", "edge_no", "weight", "place"]
    positions = _locate_edge_positions(values, group_cols, num_bins)
    # Each group has at most two positions per edge, so this table is small enough to broadcast when ungrouped.
    positions = materialize(positions) if by else F.broadcast(positions)
    value_counts = (
        values.join(positions, [*group_cols, "cell"])
        .groupBy(*position_cols, "value")
        .count()
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*position_cols).orderBy("value")
    )
    edge_values = value_counts.withColumn("through", cumulative_count).filter(
        F.col("place").between(F.col("through") - F.col("count"), F.col("through") - 1)
    )

    def interpolate_edges(name: str) -> Column:
        weighted = F.when(
            F.col("metric") == name,
            F.col("value") * F.col("weight").cast("decimal(4,0)"),
        )
        edges = [
            F.sum(F.when(F.col("edge_no") == i, weighted)) / num_bins
            for i in range(num_bins + 1)
        ]
        return F.array_distinct(F.array(*edges)).alias(f"{name}_edges")

    return edge_values.groupBy(*by).agg(*map(interpolate_edges, columns))


def _locate_edge_positions(
    values: DataFrame, group_cols: list[str], num_bins: int
) -> DataFrame:
    """Find the bucket and zero-based offset within it of the values that each edge is interpolated from."""
    group_window = Window.partitionBy(*group_cols)
    histogram = (
        values.groupBy(*group_cols, "cell")
        .count()
        .withColumns(
            {
                "last_place": F.sum("count").over(group_window) - 1,
                "before": F.sum("count").over(group_window.orderBy("cell"))
                - F.col("count"),
            }
        )
    )
    scaled_position = F.col("last_place") * F.col("edge_no")
    lower_offset = integer_divide(scaled_position, num_bins) - F.col("before")
    remainder = scaled_position % num_bins
    neighbours = F.array(
        F.struct(lower_offset.alias("place"), (num_bins - remainder).alias("weight")),
        F.struct((lower_offset + 1).alias("place"), remainder.alias("weight")),
    )
    return (
        histogram.withColumn(
            "edge_no", F.explode(F.sequence(F.lit(0), F.lit(num_bins)))
        )
        .select("*", F.inline(neighbours))
        .filter((F.col("weight") > 0) & F.col("place").between(0, F.col("count") - 1))
        .select(*group_cols, "cell", "edge_no", "weight", "place")
    )


def approximate_edges(column: str, num_bins: int = 5, accuracy: int = 10_000) -> Column:
    """Aggregate distinct edges in one pass: exact min and max, with inner edges within ``1 / accuracy`` in rank."""
    inner_edges = F.percentile_approx(
        column, [i / num_bins for i in range(1, num_bins)], accuracy
    )
    return F.array_distinct(
        F.concat(F.array(F.min(column)), inner_edges, F.array(F.max(column)))
    )


def quantile_bin(value: Column, edges: Column, num_bins: int = 5) -> Column:
    """Return a value's zero-based bin index. Bins are right-closed, and the first also includes the minimum."""
    return sum(
        (F.when(F.get(edges, i) < value, 1).otherwise(0) for i in range(1, num_bins)),
        F.lit(0),
    )


def last_bin(edges: Column) -> Column:
    """Return the bin index of the maximum value, which is the last edge."""
    return F.greatest(F.size(edges) - 2, F.lit(0))
