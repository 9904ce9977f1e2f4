"""Evaluate alternative settings for the stock, backtest and basket jobs before adopting them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.text import extend_modifier_words
from tillsight.operators.backtest import FOLD_OFFSETS, validate_fold_offsets
from tillsight.operators.inventory import WeeksOfCover
from tillsight.operators.variants import CROSS_CATEGORY, VARIANT
from tillsight.plans.affinity import PAIR_EXPORTS, basket_pairs_export
from tillsight.plans.demand import forecast_backtest
from tillsight.plans.stock import stock_ledger_load
from tillsight.session import run_concurrently
from tillsight.sources.star import Source, Star, open_star
from tillsight.sources.warehouse import Warehouse

# Each job's output tables, and the SQL expression summed over its result for each metric.
JOB_OUTPUTS = {
    stock_ledger_load: ["fact_inventory_v2"],
    forecast_backtest: ["backtest_scores"],
    basket_pairs_export: list(PAIR_EXPORTS.values()),
}
JOB_METRICS = {
    stock_ledger_load: {
        "stock_on_hand": "stock_on_hand",
        "reorder_point": "reorder_point",
        "zero_stock_rows": "int(stock_on_hand = 0)",
    },
    forecast_backtest: {"beat_total": "beat_total", "avg_naive_mae": "avg_naive_mae"},
    basket_pairs_export: {
        "variant_pairs": f"int(pair_type = '{VARIANT}')",
        "cross_category_pairs": f"int(pair_type = '{CROSS_CATEGORY}')",
    },
}


def _build_job_settings(
    cover: WeeksOfCover, offsets: Sequence[int], modifiers: Sequence[str]
) -> dict[Callable, dict]:
    validate_fold_offsets(offsets)
    extend_modifier_words(modifiers)
    return {
        stock_ledger_load: asdict(cover),
        forecast_backtest: {"fold_offsets": list(offsets)},
        basket_pairs_export: {"extra_modifiers": list(modifiers)},
    }


def _run_and_measure(
    star: Star, store: Warehouse, job: Callable[..., DataFrame], settings: Mapping
) -> DataFrame:
    """Run a job, record the settings in its output tables' load metadata, and return ``(metric, value)`` rows."""
    result_df = job(store.spark, star, store.root, **settings)
    for name in JOB_OUTPUTS[job]:
        store.table(name).annotate(settings=settings)
    metric_aggs = (
        F.coalesce(F.sum(F.expr(expr)), F.lit(0)).cast("decimal(28,2)").alias(metric)
        for metric, expr in JOB_METRICS[job].items()
    )
    return result_df.agg(*metric_aggs).unpivot([], None, "metric", "value")


def settings_impact_report(
    spark: SparkSession,
    source: Source,
    warehouse: str | None = None,
    opening_weeks: int = 8,
    reorder_weeks: int = 3,
    restock_weeks: int = 5,
    fold_offsets: Sequence[int] = (0, 4, 8, 12),
    extra_modifiers: Sequence[str] = ("TEAL", "OCHRE", "STRIPED", "DOTTED"),
) -> DataFrame:
    """Run the stock, backtest and basket jobs with default and tuned settings, and compare seven metrics.

    Unless overridden, the tuned run uses more weeks of cover, more recent folds and four extra variant modifiers. All
    settings are validated before anything is written. Full results are written to the warehouse's ``default`` and
    ``tuned`` folders, with their settings recorded in the load metadata.
    """
    cover = WeeksOfCover(opening_weeks, reorder_weeks, restock_weeks)
    scenarios = {
        "default": _build_job_settings(WeeksOfCover(), FOLD_OFFSETS, ()),
        "tuned": _build_job_settings(cover, fold_offsets, extra_modifiers),
    }
    star = open_star(spark, source)
    root_store = Warehouse(spark, warehouse)

    def run_scenario(name: str) -> DataFrame:
        actions = (
            partial(
                _run_and_measure,
                star,
                Warehouse(spark, root_store.path(name)),
                *job_spec,
            )
            for job_spec in scenarios[name].items()
        )
        return reduce(
            DataFrame.union, run_concurrently(spark, *actions)
        ).withColumnRenamed("value", f"{name}_value")

    return run_scenario("default").join(run_scenario("tuned"), "metric")
