"""Streaming jobs that close each weekly window after the allowed lateness and process its demand once.

An event-time watermark on the sale date would close weeks early after a single mistyped future date, and would
silently drop late rows. These jobs track progress by load date, store open weeks in a state table, and keep late rows.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import period_start
from tillsight.functions.numbers import total
from tillsight.operators import inventory
from tillsight.operators.joins import filter_known_dates
from tillsight.operators.series import PRODUCT_KEYS, PRODUCT_STORE_KEYS, histories
from tillsight.plans.stock import stock_policy
from tillsight.session import run_concurrently
from tillsight.sources.scratch import temporary_table
from tillsight.sources.star import Source
from tillsight.sources.warehouse import Table
from tillsight.streaming.job import (
    StreamJob,
    get_latest_load_date,
    get_recorded_load_date,
)

ALLOWED_LATENESS_DAYS = 20


def _batch_write_version(batch: int) -> int:
    """Map a micro-batch ID to an even write version. Odd versions are reserved for ``close_open_weeks``."""
    return 2 * batch


class WeekClosingJob(StreamJob):
    """Aggregates demand by ``keys`` and week, finalizing a week once the load date is over 20 days past its Monday."""

    keys: list[str]

    @cached_property
    def open_weeks(self) -> Table:
        return self.warehouse.table(f"{self.name}_open_weeks")

    @abstractmethod
    def settle(self, weeks: DataFrame, step: int) -> None:
        """Process closed weeks and write the output, using ``step`` as the write version."""

    @abstractmethod
    def preview(self, weeks: DataFrame) -> DataFrame:
        """Return the rows that finalizing these weeks would add to the result."""

    def provisional_result(self) -> DataFrame:
        """Return the result as if the stream ended now. Nothing is written, so open weeks still accept new rows."""
        return self.result().unionByName(self.preview(self.open_weeks.read()))

    def updates(self, sales: DataFrame) -> DataFrame:
        valid_sales = filter_known_dates(
            sales.dropna(subset=self.keys), self.star.dates
        ).select(sales.columns)
        return valid_sales.withColumn("week_start", period_start("date_key", "week"))

    def has_stored(self, batch: int) -> bool:
        return self.open_weeks.has_batch(_batch_write_version(batch))

    def store(self, rows: DataFrame, batch: int) -> None:
        write_version = _batch_write_version(batch)
        is_late = (
            F.datediff(
                F.greatest("load_date", get_recorded_load_date(self.open_weeks)),
                "week_start",
            )
            > ALLOWED_LATENESS_DAYS
        )
        on_time_rows = rows.filter(~is_late).select(
            *self.keys,
            "week_start",
            F.col("quantity").alias("net_units"),
            F.lit(1).alias("line_count"),
        )
        agg_exprs = (
            total(col_name).alias(col_name) for col_name in ("net_units", "line_count")
        )
        previous_state = self.open_weeks.read_or_empty(on_time_rows.schema)
        weeks = (
            previous_state.union(on_time_rows)
            .groupBy(*self.keys, "week_start")
            .agg(*agg_exprs)
        )
        latest_load_date, _ = run_concurrently(
            self.spark,
            lambda: get_latest_load_date(rows, self.open_weeks),
            lambda: self.warehouse.table(f"{self.name}_late_rows").append(
                rows.filter(is_late), write_version
            ),
        )
        self._advance(weeks, latest_load_date, write_version)

    def close_open_weeks(self) -> Self:
        """Finalize all open weeks once the stream has permanently ended. Subsequent rows are treated as late."""
        weeks = self.open_weeks.read()
        closing_dates = weeks.select(
            F.date_add("week_start", ALLOWED_LATENESS_DAYS + 1).alias("load_date")
        )
        self._advance(
            weeks,
            get_latest_load_date(closing_dates, self.open_weeks),
            self.open_weeks.last_load.batch | 1,
        )
        return self

    def _advance(self, weeks: DataFrame, today: str | None, step: int) -> None:
        is_closed = (
            F.datediff(F.lit(today).cast("date"), "week_start") > ALLOWED_LATENESS_DAYS
        )
        with temporary_table(self.spark, weeks) as staged_weeks:
            self.settle(staged_weeks.filter(is_closed), step)
            self.open_weeks.replace(
                staged_weeks.filter(~is_closed), step, notes={"today": today}
            )


class WeeklyDemand(WeekClosingJob):
    """Writes each product's closed weeks to the append-only ``weekly_demand`` table."""

    name = output = "weekly_demand"
    keys = PRODUCT_KEYS

    def settle(self, weeks: DataFrame, step: int) -> None:
        self.table.append(weeks, step)

    def preview(self, weeks: DataFrame) -> DataFrame:
        return weeks


class ReorderAlerts(WeekClosingJob):
    """Deducts closed weeks' demand from ``stock_levels`` and appends to ``reorder_alerts`` when a restock is due."""

    name = output = "reorder_alerts"
    keys = PRODUCT_STORE_KEYS

    @cached_property
    def policy(self) -> DataFrame:
        """Reorder policy per active product-store pair, computed once from the source and persisted across restarts."""
        policy_table = self.warehouse.table("reorder_levels")
        if policy_table.last_load is None:
            active_pairs = inventory.filter_active_pairs(
                stock_policy(self.star)
            ).withColumn("opening_week", F.col("calendar")[0])
            policy_table.replace(
                active_pairs.select(
                    *self.keys,
                    "opening_week",
                    "opening_stock",
                    "reorder_point",
                    "restock_qty",
                )
            )
        return policy_table.read()

    @cached_property
    def levels(self) -> Table:
        return self.warehouse.table("stock_levels")

    def settle(self, weeks: DataFrame, step: int) -> None:
        if self.table.last_load and weeks.isEmpty():
            return
        with temporary_table(self.spark, self._stock_paths(weeks)) as stock_history:
            self.table.append(self._alerts(stock_history), step)
            self.levels.merge(
                stock_history.select(
                    *self.keys, F.element_at("levels", -1).alias("stock")
                ),
                self.keys,
                step,
            )

    def preview(self, weeks: DataFrame) -> DataFrame:
        return self._alerts(self._stock_paths(weeks))

    def _stock_paths(self, weeks: DataFrame) -> DataFrame:
        """Return each product-store pair's weekly stock movements (``moves``) and running stock ``levels``."""
        movements = F.filter(
            "weeks", lambda week: week["week_start"] > F.col("opening_week")
        )
        return (
            histories(weeks, self.keys)
            .join(self.policy, self.keys)
            .join(
                self.levels.read_or_empty(
                    "product_key bigint, store_key bigint, stock bigint"
                ),
                self.keys,
                "left",
            )
            .withColumns(
                {"stock": F.coalesce("stock", "opening_stock"), "moves": movements}
            )
            .withColumn(
                "levels", inventory.stock_levels("stock", F.col("moves.net_units"))
            )
            .select(*self.keys, "moves", "levels", "reorder_point", "restock_qty")
        )

    def _alerts(self, stock_history: DataFrame) -> DataFrame:
        remaining_stock = inventory.stock_left(
            F.col("levels")[F.col("place")], F.col("move.net_units")
        )
        weekly_stock = stock_history.select(
            "*", F.posexplode("moves").alias("place", "move")
        ).select(
            *self.keys,
            "move.week_start",
            remaining_stock.alias("stock_left"),
            "reorder_point",
            "restock_qty",
        )
        return weekly_stock.filter(F.col("stock_left") < F.col("reorder_point"))


def stream_weekly_demand(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay sales as a stream and aggregate weekly net demand, routing late rows to a separate table.

    Open weeks are returned but not written to the output table, so a later run can update them.
    """
    return WeeklyDemand(spark, source, warehouse).replay().provisional_result()


def stream_reorder_alerts(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay the sales as a stream, raising a restock order whenever stock falls below the reorder point.

    Alerts of weeks that are still open are returned but not stored, so a later run can revise them.
    """
    return ReorderAlerts(spark, source, warehouse).replay().provisional_result()
