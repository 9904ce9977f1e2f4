"""Resumable full refresh: repair invoices, then rebuild the six analytical tables.

Each table load records its refresh and attempt numbers in its metadata. The data and metadata are committed
atomically, so the tables themselves serve as the checkpoint of completed steps.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators.audits import build_load_audit
from tillsight.plans import demand, quality, retention, sales, segments, stock
from tillsight.plans.loading import get_standalone_table
from tillsight.schemas import ANALYTICAL_TABLES
from tillsight.sources.outlets import publish_if_pending
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse

INPUT_TABLE_NAMES = (
    "fact_sales",
    "staging_transactions",
    "dim_customer",
    "dim_product",
    "dim_date",
)
REFRESH_STEPS = ("fact_sales", *ANALYTICAL_TABLES)


def table_producers(
    star: Star, warehouse: Warehouse
) -> dict[str, Callable[[], DataFrame]]:
    """Map each analytical table name to a function that builds its DataFrame."""
    get_trend_tables = cache(lambda: sales.fact_sales_trends(star))

    def build_forecast() -> DataFrame:
        export = demand.write_forecast_export(warehouse, demand.fact_forecast(star))
        return demand.read_forecast_export(warehouse.spark, export.path)

    return {
        "fact_rfm": lambda: segments.fact_rfm(star),
        "fact_cohort_retention": lambda: retention.fact_cohort_retention(star),
        "fact_sales_monthly": lambda: get_trend_tables()["fact_sales_monthly"],
        "fact_sales_seasonality": lambda: get_trend_tables()["fact_sales_seasonality"],
        "fact_forecast": build_forecast,
        "fact_inventory_v2": lambda: stock.fact_inventory(star),
    }


def _get_refresh_progress(warehouse: Warehouse) -> tuple[dict[str, int], list[str]]:
    """Return this attempt's load metadata and pending steps, resuming an incomplete refresh or starting a new one."""
    last_loads = {name: warehouse.table(name).last_load for name in REFRESH_STEPS}
    metadata_by_table = {
        name: load.notes
        for name, load in last_loads.items()
        if load and "refresh" in load.notes
    }
    latest_refresh = max(
        (meta["refresh"] for meta in metadata_by_table.values()), default=0
    )
    completed = {
        name: meta["attempt"]
        for name, meta in metadata_by_table.items()
        if meta["refresh"] == latest_refresh
    }
    if "fact_sales" not in completed or REFRESH_STEPS[-1] in completed:
        return {"refresh": latest_refresh + 1, "attempt": 1}, list(REFRESH_STEPS)
    return {"refresh": latest_refresh, "attempt": max(completed.values()) + 1}, [
        s for s in REFRESH_STEPS if s not in completed
    ]


def refresh(
    spark: SparkSession, source: Source, warehouse: str, stop_after: str | None = None
) -> DataFrame:
    """Run a new refresh or resume an incomplete one, and return an audit of the loaded tables.

    Nothing is written unless all required input tables and columns exist. ``stop_after`` names the last table
    to load, for example when a maintenance window is too short for a full refresh.
    """
    if stop_after is not None and stop_after not in ANALYTICAL_TABLES:
        raise ValueError(f"Not an analytical table: {stop_after}")
    star = open_star(spark, source)
    target = Warehouse(spark, warehouse)
    star.require(*INPUT_TABLE_NAMES, optional=("fact_sales.invoice",))
    load_metadata, pending_steps = _get_refresh_progress(target)
    sales_table = get_standalone_table(target, "fact_sales")
    if "fact_sales" in pending_steps:
        sales_table.replace_changed(quality.repair_invoices(star), load_metadata)

    loaded_tables = {}
    for name, producer in table_producers(
        star.with_sales(sales_table.read()), target
    ).items():
        if name in pending_steps:
            target.load(name, producer(), load_metadata)
        publish_if_pending(target, name)
        loaded_tables[name] = target.table(name)
        if name == stop_after:
            break
    return build_load_audit(loaded_tables, notes=["attempt"])


def warehouse_refresh(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Refresh the warehouse in two runs, customer tables first, and return an audit of what each run loaded."""
    star = open_star(spark, source)
    root = Warehouse(spark, warehouse).root
    refresh(spark, star, root, stop_after="fact_cohort_retention")
    return refresh(spark, star, root)
