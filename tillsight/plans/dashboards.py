"""Jobs that publish the analytical tables and CSV results under stable names."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.variants import CROSS_CATEGORY, VARIANT
from tillsight.plans import affinity, demand, incremental
from tillsight.plans.refresh import table_producers
from tillsight.schemas import ANALYTICAL_TABLES
from tillsight.session import run_concurrently
from tillsight.sources.files import Folder
from tillsight.sources.outlets import (
    PublishTarget,
    load_table,
    publish_csv,
    publish_table,
    set_publish_target,
    get_publish_target,
)
from tillsight.sources.scratch import materialize
from tillsight.sources.star import Source, open_star
from tillsight.sources.warehouse import Warehouse

DEFAULT_NAMESPACE = "tillsight_dashboards"
PUBLISHED_FOLDER = "published"

# Column or expression summed for each result's control total, which consumers can use to reconcile their copy.
CONTROL_TOTAL_COLUMNS = {
    "fact_rfm": "monetary",
    "fact_cohort_retention": "customers_active",
    "fact_sales_monthly": "revenue",
    "fact_sales_seasonality": "total_units",
    "fact_forecast": "if(type = 'actual', quantity, 0)",
    "fact_inventory_v2": "stock_on_hand",
    "forecast_results": "if(type = 'actual', quantity, 0)",
    "backtest_results": "avg_naive_mae",
    "market_basket_variants": "co_occurrence_count",
    "market_basket_cross_category": "co_occurrence_count",
}


def _compute_control_totals(name: str, rows: DataFrame) -> DataFrame:
    control_total = F.coalesce(
        F.sum(F.expr(CONTROL_TOTAL_COLUMNS[name])), F.lit(0)
    ).cast("decimal(28,2)")
    return rows.agg(
        F.lit(name).alias("result_name"),
        F.count("*").alias("row_count"),
        control_total.alias("control_total"),
    )


def _publish_stored_table(
    store: Warehouse, table_folder: str | None, namespace: str, name: str
) -> DataFrame:
    return publish_table(
        store.table(name), table_folder or store.path(PUBLISHED_FOLDER), namespace, name
    )


def _loaded_table_names(store: Warehouse) -> list[str]:
    return [name for name in ANALYTICAL_TABLES if store.table(name).last_load]


def _enable_auto_publish(
    store: Warehouse, table_folder: str | None, namespace: str | None
) -> PublishTarget:
    """Persist the publish target. An omitted folder or namespace keeps its current value, or the default if unset."""
    current_target = get_publish_target(store) or PublishTarget(
        store.path(PUBLISHED_FOLDER), DEFAULT_NAMESPACE
    )
    target = PublishTarget(
        Folder(store.spark, table_folder or current_target.folder).address,
        namespace or current_target.namespace,
    )
    if target.folder == Folder(store.spark, store.root).address:
        raise ValueError(
            f"{store.root} holds the warehouse tables; publish to a folder of its own"
        )
    set_publish_target(store, target)
    return target


def publish_loaded_tables(
    spark: SparkSession,
    warehouse: str,
    table_folder: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
) -> DataFrame:
    """Publish the warehouse's loaded analytical tables as is, and return their row counts and control totals.

    Each table is registered in the catalog namespace and published as plain Parquet under its name in ``table_folder``
    (default: the warehouse's ``published`` folder). Any process can read it by path. Other processes can only read it
    by table name if the session has a metastore.
    """
    store = Warehouse(spark, warehouse)
    table_names = _loaded_table_names(store)
    if not table_names:
        raise FileNotFoundError(f"{store.root} has no analytical table yet")
    published_dfs = run_concurrently(
        spark,
        *(
            partial(_publish_stored_table, store, table_folder, namespace, name)
            for name in table_names
        ),
    )
    return materialize(
        reduce(
            DataFrame.union, map(_compute_control_totals, table_names, published_dfs)
        )
    )


def keep_published(
    spark: SparkSession,
    warehouse: str,
    table_folder: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Publish a warehouse's analytical tables now, and republish each one whenever a job loads or merges it.

    The publish target is stored in the warehouse, so load jobs need no extra option and dashboards stay in sync. Those
    jobs still need the catalog configuration. Returns the row counts and control totals of the tables loaded so far,
    or an empty DataFrame if there are none.
    """
    store = Warehouse(spark, warehouse)
    target = _enable_auto_publish(store, table_folder, namespace)
    if _loaded_table_names(store):
        return publish_loaded_tables(spark, warehouse, *target)
    return spark.createDataFrame(
        [], "result_name string, row_count long, control_total decimal(28,2)"
    )


def stop_publishing(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """Disable the auto-publishing enabled by ``keep_published``. Already published versions remain readable."""
    set_publish_target(Warehouse(spark, warehouse), None)
    return {}


def published_scores_merge(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    table_folder: str | None = None,
    namespace: str | None = None,
) -> DataFrame:
    """Enable auto-publishing, upsert new loads into ``fact_rfm``, and return the published scores.

    As with ``keep_published``, subsequent warehouse loads are published to the same folder and namespace.
    """
    store = Warehouse(spark, warehouse)
    target = _enable_auto_publish(store, table_folder, namespace)
    incremental.rfm_upsert(spark, source, store.root)
    return spark.read.parquet(f"{target.folder}/fact_rfm")


def publish_results(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    csv_folder: str,
    namespace: str = DEFAULT_NAMESPACE,
    table_folder: str | None = None,
) -> DataFrame:
    """Load the six analytical tables and publish them, along with four CSV datasets, under stable names.

    Tables are published to the same locations as in ``publish_loaded_tables``. Returns the row count and control total
    of each published result. A result replaces its previous version only once it is fully written, so a failure leaves
    the previous version readable.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    producers = table_producers(star, store)

    def load_and_publish_tables(*table_names: str) -> dict[str, DataFrame]:
        published = {}
        for name in table_names:
            load_table(store, name, producers[name]())
            published[name] = _publish_stored_table(
                store, table_folder, namespace, name
            )
        return published

    def publish_csv_exports(**results: DataFrame) -> dict[str, DataFrame]:
        return {name: publish_csv(df, csv_folder, name) for name, df in results.items()}

    def publish_forecasts() -> dict[str, DataFrame]:
        published = load_and_publish_tables("fact_forecast")
        return published | publish_csv_exports(
            forecast_results=published["fact_forecast"]
        )

    def publish_basket_pairs() -> dict[str, DataFrame]:
        pairs_df = materialize(
            affinity.basket_pairs(star).drop("baskets_a", "baskets_b")
        )
        variant_df, cross_category_df = (
            affinity.rank_pairs_by_lift(pairs_df, pair_type)
            for pair_type in (VARIANT, CROSS_CATEGORY)
        )
        return publish_csv_exports(
            market_basket_variants=variant_df,
            market_basket_cross_category=cross_category_df,
        )

    published = run_concurrently(
        spark,
        partial(load_and_publish_tables, "fact_rfm", "fact_cohort_retention"),
        partial(
            load_and_publish_tables, "fact_sales_monthly", "fact_sales_seasonality"
        ),
        partial(load_and_publish_tables, "fact_inventory_v2"),
        publish_forecasts,
        lambda: publish_csv_exports(
            backtest_results=demand.forecast_backtest(spark, star, store.root)
        ),
        publish_basket_pairs,
    )
    control_totals = (
        _compute_control_totals(*result)
        for results in published
        for result in results.items()
    )
    return materialize(reduce(DataFrame.union, control_totals))


def dashboard_results_publish(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    csv_folder: str | None = None,
    namespace: str = DEFAULT_NAMESPACE,
    days_back: int = 28,
) -> DataFrame:
    """Publish all results as of ``days_back`` days before the latest load date, then again with the current data.

    Returns the row counts and control totals of both versions. Tables are published to the warehouse's ``published``
    folder, as are the CSV datasets unless ``csv_folder`` is given.
    """
    star = open_star(spark, source)
    store = Warehouse(spark, warehouse)
    latest_load_date = F.lit(star.sales.agg(F.max("load_date")).first()[0]).cast("date")
    earlier_snapshot = star.with_sales(
        star.sales.filter(F.col("load_date") <= F.date_sub(latest_load_date, days_back))
    )
    publish = partial(
        publish_results,
        warehouse=store.root,
        csv_folder=csv_folder or store.path(PUBLISHED_FOLDER),
    )
    earlier_totals_df, current_totals_df = (
        publish(spark, snapshot, namespace=namespace).select(
            F.lit(version).alias("edition"), "*"
        )
        for version, snapshot in enumerate([earlier_snapshot, star], start=1)
    )
    return earlier_totals_df.union(current_totals_df)
