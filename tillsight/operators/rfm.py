"""Recency, frequency and monetary (RFM) scores and the customer segments derived from them.

The scoring steps take ``by`` columns that split customers into independently scored groups, such as
countries or quarter-end snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.dates import days_since, month_range, period_start
from tillsight.functions.numbers import line_revenue, money_total, percent_of
from tillsight.functions.text import rfm_code
from tillsight.operators.joins import inner_join_dimensions, with_summary
from tillsight.operators.quantiles import (
    approximate_edges,
    last_bin,
    quantile_bin,
    quantile_edges,
)
from tillsight.operators.ranking import top_n_per_group, top_n_rows
from tillsight.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
SCORES = ("r_score", "f_score", "m_score")

# Inclusive recency, frequency and monetary score ranges for each segment. The first match wins, so a
# high-value customer with a low recency score is classified as at risk rather than loyal.
SEGMENTS = {
    "Champions": ((4, 5), (4, 5), (4, 5)),
    "At Risk": ((1, 2), (4, 5), (4, 5)),
    "Loyal Customers": ((2, 4), (3, 5), (3, 5)),
    "Can't Lose Them": ((1, 1), (1, 3), (4, 5)),
    "New Customers": ((4, 5), (1, 2), (1, 5)),
    "Lost": ((1, 2), (1, 2), (1, 2)),
    "Need Attention / Potential Loyalist": ((1, 5), (1, 5), (1, 5)),
}


def rfm_base(purchases: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate each customer's last purchase date, distinct invoice count and revenue.

    The distinct count shuffles by customer and invoice first, which reduces skew from wholesale accounts.
    """
    return purchases.groupBy(*by, "customer_key").agg(
        F.max("date_key").alias("last_purchase_date"),
        F.count_distinct("invoice").alias("frequency"),
        money_total(line_revenue()).alias("monetary"),
    )


def rfm_metrics(base: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``anchor_date`` (the group's latest purchase) and ``recency`` (days from the customer's latest to it)."""
    anchor_dates = base.groupBy(*by).agg(
        F.max("last_purchase_date").alias("anchor_date")
    )
    return with_summary(base, anchor_dates, by).withColumn(
        "recency", days_since("last_purchase_date", "anchor_date")
    )


def _quintile_score(metric: str) -> Column:
    """Rescale the metric's bin index to a score from 1 to 5. Tied edges leave fewer bins; a single bin scores 3."""
    edges = F.col(f"{metric}_edges")
    bin_index = quantile_bin(F.col(metric), edges)
    max_bin = last_bin(edges)
    score_index = max_bin - bin_index if metric == "recency" else bin_index
    return F.when(max_bin == 0, 3).otherwise(
        F.rint(1 + 4 * score_index / max_bin).cast("int")
    )


def rfm_scores(
    metrics: DataFrame, by: Sequence[str] = (), approximate_spend: bool = False
) -> DataFrame:
    """Add the three quintile scores and the RFM code. ``approximate_spend`` uses approximate monetary quantiles."""
    exact_metrics = METRICS[:2] if approximate_spend else METRICS
    with_edges = with_summary(metrics, quantile_edges(metrics, exact_metrics, by), by)
    if approximate_spend:
        monetary_edges = metrics.groupBy(*by).agg(
            approximate_edges("monetary").alias("monetary_edges")
        )
        with_edges = with_summary(with_edges, monetary_edges, by)
    scored = with_edges.select(
        *metrics.columns,
        *(_quintile_score(m).alias(name) for m, name in zip(METRICS, SCORES)),
    )
    return scored.withColumn("rfm_score", rfm_code(*SCORES))


def rfm_segments(scored: DataFrame) -> DataFrame:
    """Add each customer's ``segment``."""
    r, f, m = map(F.col, SCORES)
    matches = (
        F.when(r.between(*r_range) & f.between(*f_range) & m.between(*m_range), name)
        for name, (r_range, f_range, m_range) in SEGMENTS.items()
    )
    return scored.withColumn("segment", F.coalesce(*matches))


def customer_metrics(
    purchases: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the RFM metrics for customers in the customer dimension, in one pass over the purchases."""
    return rfm_metrics(
        materialize(inner_join_dimensions(rfm_base(purchases, by), customers)), by
    )


def segment_customers(
    purchases: DataFrame, customers: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the metrics, scores and segment for customers in the customer dimension."""
    return rfm_segments(rfm_scores(customer_metrics(purchases, customers, by), by))


def rfm_summary(metrics: DataFrame) -> DataFrame:
    """Compute the min, max and mean of each metric over all customers."""
    decimal_metrics = [
        F.col(name).cast("decimal(28,9)").alias(name) for name in METRICS
    ]
    return (
        metrics.unpivot("anchor_date", decimal_metrics, "metric", "value")
        .groupBy("metric")
        .agg(
            F.min("value").cast("double").alias("min_value"),
            F.max("value").cast("double").alias("max_value"),
            (F.sum("value").cast("double") / F.count("*")).alias("mean_value"),
            F.count("*").alias("customers"),
            F.max("anchor_date").alias("anchor_date"),
        )
    )


def segment_counts(rfm: DataFrame) -> DataFrame:
    """Count customers per segment, largest first."""
    counts = rfm.groupBy("segment").agg(F.count("*").alias("customers"))
    return counts.orderBy(F.desc("customers"), "segment")


def top_customers(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by spend, with their ``list_rank``."""
    return top_n_rows(rfm, [F.desc("monetary"), "customer_key"], n, "list_rank")


def most_lapsed_customers(rfm: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` customers by days since their last purchase, with their ``list_rank``."""
    return top_n_rows(rfm, [F.desc("recency"), "customer_key"], n, "list_rank")


def quarterly_rfm_bases(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Build quarter-end snapshots of ``rfm_base``, from each customer's first quarter to the last in the data.

    Purchases are scanned once. Each invoice is counted in the first quarter in which it has a line, which turns
    the distinct count into a running sum.
    """
    orders = purchases.groupBy(
        "customer_key", "invoice", period_start("date_key", "quarter").alias("quarter")
    ).agg(F.max("date_key").alias("latest"), money_total(line_revenue()).alias("spend"))
    is_first_quarter = F.col("quarter") == F.min("quarter").over(
        Window.partitionBy("customer_key", "invoice")
    )
    quarterly_totals = (
        orders.withColumn("new_invoice", F.when(is_first_quarter, F.col("invoice")))
        .groupBy("customer_key", "quarter")
        .agg(
            F.max("latest").alias("latest"),
            F.count("new_invoice").alias("new"),
            F.sum("spend").alias("spend"),
        )
    )
    quarterly_totals = materialize(inner_join_dimensions(quarterly_totals, customers))

    customer_window = Window.partitionBy("customer_key").orderBy("quarter")
    running_totals = with_summary(
        quarterly_totals, quarterly_totals.agg(F.max("quarter").alias("final_quarter"))
    ).select(
        "customer_key",
        "quarter",
        F.coalesce(
            F.add_months(F.lead("quarter").over(customer_window), -3), "final_quarter"
        ).alias("holds_until"),
        F.col("latest").alias("last_purchase_date"),
        F.sum("new").over(customer_window).alias("frequency"),
        F.sum("spend").over(customer_window).alias("monetary"),
    )
    snapshots = running_totals.withColumn(
        "quarter_start", F.explode(month_range("quarter", "holds_until", step=3))
    )
    return snapshots.drop("quarter", "holds_until")


def count_segment_transitions(snapshots: DataFrame) -> DataFrame:
    """Count customers by quarter, previous segment and current segment, from segmented quarter-end snapshots."""
    previous_segment = F.lag("segment", default="Unscored").over(
        Window.partitionBy("customer_key").orderBy("quarter_start")
    )
    transitions = snapshots.select(
        "quarter_start",
        previous_segment.alias("from_segment"),
        F.col("segment").alias("to_segment"),
    )
    return transitions.groupBy(*transitions.columns).agg(
        F.count("*").alias("customers")
    )


def score_changes(old_rfm: DataFrame, new_rfm: DataFrame) -> DataFrame:
    """Return customers who are new or whose score changed, with their old and new score and segment."""
    old_scores = old_rfm.select("customer_key", "rfm_score", "segment").toDF(
        "customer_key", "old_rfm_score", "old_segment"
    )
    action = F.when(F.col("old_rfm_score").isNull(), "inserted").otherwise("rescored")
    return (
        new_rfm.join(old_scores, "customer_key", "left")
        .filter(~F.col("rfm_score").eqNullSafe(F.col("old_rfm_score")))
        .select(
            "customer_key",
            action.alias("action"),
            "old_rfm_score",
            "old_segment",
            "rfm_score",
            "segment",
        )
    )


def top_products_by_segment(
    rfm: DataFrame, purchases: DataFrame, products: DataFrame, n: int = 10
) -> DataFrame:
    """Return each segment's top ``n`` products by revenue, with the share of its customers who bought them."""
    segments = materialize(rfm.select("customer_key", "segment"))
    customer_spend = purchases.groupBy("customer_key", "product_key").agg(
        money_total(line_revenue()).alias("revenue")
    )
    segment_sales = (
        customer_spend.join(segments, "customer_key")
        .groupBy("segment", "product_key")
        .agg(money_total("revenue").alias("revenue"), F.count("*").alias("buyers"))
    )
    top_products = top_n_per_group(
        inner_join_dimensions(segment_sales, products),
        ["segment"],
        [F.desc("revenue"), "product_key"],
        n,
        "revenue_rank",
    )
    reach_pct = percent_of("buyers", "customers").alias("reach_pct")
    return top_products.join(segment_counts(segments), "segment").select(
        "segment", "revenue_rank", "product_key", "revenue", "buyers", reach_pct
    )
