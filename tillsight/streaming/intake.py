"""Streaming ingestion jobs: deduplicate redelivered lines, load fact rows and detect missing invoices."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.operators.staging import LINE_COLUMNS, KeyLookups
from tillsight.schemas import FACT_SALES, conform_to_schema
from tillsight.sources.scratch import temporary_table
from tillsight.sources.star import Source
from tillsight.sources.warehouse import Table
from tillsight.streaming.job import SALES, STAGING, StreamJob, get_latest_load_date

GRACE_DAYS = 2

# Required fact columns, mapped to the quarantine reason used when the column is null.
MISSING_FIELD_REASONS = {
    "product_key": "unknown_product",
    "quantity": "no_quantity",
    "price": "no_price",
    "date_key": "no_date",
}


class FactLoader(StreamJob):
    """Appends staged lines to ``streamed_sales`` with dimension keys, or to ``streamed_quarantine`` with a reason."""

    name, output, feeds = "fact_load", "streamed_sales", (STAGING,)

    @cached_property
    def lookups(self) -> KeyLookups:
        return KeyLookups.of(self.star.customers, self.star.products, self.star.stores)

    def updates(self, lines: DataFrame) -> DataFrame:
        reason = F.coalesce(
            *(
                F.when(F.col(column).isNull(), reason)
                for column, reason in MISSING_FIELD_REASONS.items()
            )
        )
        return self.lookups.resolve(lines).withColumn("reason", reason)

    def store(self, rows: DataFrame, batch: int) -> None:
        rejected_line = F.when(
            F.col("reason").isNotNull(), F.struct(*LINE_COLUMNS, "loaded_at", "reason")
        )
        projected = rows.select(
            *StructType.fromDDL(FACT_SALES).names,
            "reason",
            rejected_line.alias("refused"),
        )
        with temporary_table(self.spark, projected) as resolved:
            quarantined = resolved.filter(F.col("reason").isNotNull()).select(
                "refused.*"
            )
            self.warehouse.table("streamed_quarantine").append(quarantined, batch)
            self.table.append(
                conform_to_schema(
                    resolved.filter(F.col("reason").isNull()), FACT_SALES
                ),
                batch,
            )


class StagingDeduplicator(StreamJob):
    """Appends staged lines to ``staging_deduplicated``, keeping only the copies from each line's first delivery.

    ``dropDuplicates`` would also drop a line that was legitimately entered twice, so the state store tracks each
    line's first arrival time, keyed by its hash. A micro-batch contains the incoming lines and, as separate rows,
    the first arrival times of the lines that were redelivered.
    """

    name, output, feeds = "staging_dedup", "staging_deduplicated", (STAGING,)

    def updates(self, lines: DataFrame) -> DataFrame:
        arrivals = lines.groupBy(_line_hash().alias("digest")).agg(
            F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")
        )
        redelivered = arrivals.filter(F.col("first") < F.col("last")).drop("last")
        return lines.unionByName(redelivered, allowMissingColumns=True)

    def store(self, rows: DataFrame, batch: int) -> None:
        is_redelivery = (_line_hash() == F.col("digest")) & (
            F.col("loaded_at") > F.col("first")
        )
        with (
            temporary_table(self.spark, rows) as batch_df,
            temporary_table(
                self.spark, batch_df.select("digest", "first").dropna()
            ) as redelivered,
        ):
            lines = batch_df.filter(F.col("digest").isNull()).drop("digest", "first")
            self.table.append(
                lines.join(redelivered, is_redelivery, "left_anti"), batch
            )


def _line_hash() -> Column:
    """Return a 128-bit hash of a line, which keeps the state key small regardless of description length.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    values = [*LINE_COLUMNS, *map(F.isnull, LINE_COLUMNS)]
    return F.struct(
        *(F.xxhash64(F.lit(half), *values).alias(half) for half in ("high", "low"))
    )


class MissingInvoices(StreamJob):
    """Appends to ``missing_invoices`` each staged invoice that does not reach the fact feed within two days.

    The state store tracks the first date each invoice appears in each feed. Deadlines expire only against the
    fact feed's latest load date, so the result does not depend on which feed is ahead.
    """

    name, output, feeds = "missing_invoices", "missing_invoices", (STAGING, SALES)

    @cached_property
    def awaited(self) -> Table:
        return self.warehouse.table("awaited_invoices")

    def has_stored(self, batch: int) -> bool:
        return self.awaited.has_batch(batch)

    def updates(self, staged: DataFrame, sales: DataFrame) -> DataFrame:
        expected = staged.filter(
            F.col("invoice").isNotNull() & (F.col("customer_id") != "")
        )
        invoice_events = expected.select(
            "invoice", F.to_date("loaded_at").alias("staged_on")
        ).unionByName(sales.select("invoice", "load_date"), allowMissingColumns=True)
        return invoice_events.groupBy("invoice").agg(
            F.min("staged_on").alias("staged_on"),
            F.min("load_date").alias("first_loaded"),
            F.max("load_date").alias("load_date"),
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        deadline = F.date_add("staged_on", GRACE_DAYS)
        with temporary_table(self.spark, rows) as changed:
            latest_load_date = get_latest_load_date(changed, self.awaited)
            is_unmatched = F.col("first_loaded").isNull() | (
                F.col("first_loaded") > deadline
            )
            unmatched = changed.filter(is_unmatched).select("invoice", "staged_on")
            pending = (
                self.awaited.read_or_empty(unmatched.schema)
                .join(changed, "invoice", "left_anti")
                .union(unmatched)
            )
            is_overdue = F.coalesce(
                deadline < F.lit(latest_load_date).cast("date"), F.lit(False)
            )
            # Safe to filter by date: only this batch's invoices can already be reported, and staged_on never increases.
            min_staged_on = unmatched.agg(F.min("staged_on")).scalar()
            reported = self.table.read_or_empty(unmatched.schema).filter(
                F.col("staged_on") >= min_staged_on
            )
            self.table.append(
                pending.filter(is_overdue).join(reported, "invoice", "left_anti"), batch
            )
            self.awaited.replace(
                pending.filter(~is_overdue), batch, notes={"today": latest_load_date}
            )


def stream_fact_load(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay staging as a stream into fact rows with dimension keys, quarantining lines that lack a required field."""
    return FactLoader(spark, source, warehouse).replay().result()


def stream_staging_dedup(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay staging as a stream, dropping redelivered lines but keeping duplicates within the first delivery."""
    return StagingDeduplicator(spark, source, warehouse).replay().result()


def stream_missing_invoices(
    spark: SparkSession, source: Source, warehouse: str | None = None
) -> DataFrame:
    """Replay staging and the facts as two streams, flagging invoices that aren't loaded within two days."""
    return MissingInvoices(spark, source, warehouse).replay().result()
