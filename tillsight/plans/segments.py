"""Jobs that score customers on recency, frequency and monetary value (RFM) and report on their segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators import rfm
from tillsight.operators.joins import attach_country, filter_purchases
from tillsight.sources.outlets import load_table
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse


def fact_rfm(star: Star) -> DataFrame:
    """Score and segment every customer in ``dim_customer`` with a dated purchase, leaving ``monetary`` unrounded."""
    return rfm.segment_customers(
        filter_purchases(star.sales, star.dates), star.customers
    )


def _select_profiles(rfm_df: DataFrame, *leading_cols: str) -> DataFrame:
    monetary = F.col("monetary").cast("decimal(18,2)")
    return rfm_df.select(
        *leading_cols,
        "customer_key",
        "recency",
        "frequency",
        monetary,
        "rfm_score",
        "segment",
    )


def _build_watchlists(rfm_df: DataFrame) -> DataFrame:
    top_spenders_df = rfm.top_customers(rfm_df).withColumn(
        "list_name", F.lit("top_monetary")
    )
    lapsed_df = rfm.most_lapsed_customers(rfm_df).withColumn(
        "list_name", F.lit("most_lapsed")
    )
    return _select_profiles(top_spenders_df.union(lapsed_df), "list_name", "list_rank")


def rfm_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Score every customer by exact quintiles, assign one of seven segments and load ``fact_rfm``."""
    return load_table(
        Warehouse(spark, warehouse), "fact_rfm", fact_rfm(open_star(spark, source))
    )


def rfm_segment_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count the customers in each segment."""
    return rfm.segment_counts(fact_rfm(open_star(spark, source)))


def rfm_customer_watchlists(spark: SparkSession, source: Source) -> DataFrame:
    """Return the top ten customers by spend and the top ten by days since last purchase."""
    return _build_watchlists(materialize(fact_rfm(open_star(spark, source))))


def rfm_report(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Publish the metric summary (min, max, mean), segment counts and watchlists, and return the summary."""
    rfm_df = materialize(fact_rfm(open_star(spark, source)))
    tables = {
        "metrics": rfm.rfm_summary(rfm_df),
        "segment_counts": rfm.segment_counts(rfm_df),
        "watchlists": _build_watchlists(rfm_df),
    }
    return (
        Warehouse(spark, warehouse)
        .group("rfm_report")
        .publish(tables)
        .read()["metrics"]
    )


def rfm_scores_approx(spark: SparkSession, source: Source) -> DataFrame:
    """Segment customers using approximate quintiles for spend and exact quintiles for recency and frequency."""
    star = open_star(spark, source)
    metrics_df = rfm.customer_metrics(
        filter_purchases(star.sales, star.dates), star.customers
    )
    segmented_df = rfm.rfm_segments(rfm.rfm_scores(metrics_df, approximate_spend=True))
    return segmented_df.select("customer_key", *rfm.METRICS, *rfm.SCORES, "segment")


def rfm_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Score customers within each country, so the domestic market doesn't set the quintiles for smaller ones."""
    star = open_star(spark, source)
    purchases_df = attach_country(
        filter_purchases(star.sales, star.dates), star.stores
    ).dropna(subset="country")
    return _select_profiles(
        rfm.segment_customers(purchases_df, star.customers, by=["country"]), "country"
    )


def rfm_segment_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Rescore customers at every quarter end in a single query plan and count the transitions between segments."""
    star = open_star(spark, source)
    group_cols = ["quarter_start"]
    snapshots_df = materialize(
        rfm.quarterly_rfm_bases(
            filter_purchases(star.sales, star.dates), star.customers
        )
    )
    return rfm.count_segment_transitions(
        rfm.rfm_segments(
            rfm.rfm_scores(rfm.rfm_metrics(snapshots_df, group_cols), group_cols)
        )
    )


def segment_top_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return each segment's top ten products by revenue, with the share of its customers who bought each one."""
    star = open_star(spark, source)
    return rfm.top_products_by_segment(
        fact_rfm(star), filter_purchases(star.sales, star.dates), star.products
    )
