"""Shared infrastructure for streaming jobs: file sources, checkpointing and replay of historical data."""

from __future__ import annotations

from abc import ABC, abstractmethod
from contextvars import copy_context
from datetime import date
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillsight.schemas import INPUT_TABLES
from tillsight.sources.files import Folder
from tillsight.sources.star import Source, open_star
from tillsight.sources.warehouse import LoadError, Table, Warehouse

SALES = "fact_sales"
STAGING = "staging_transactions"
ARRIVAL_COLUMNS = {SALES: "load_date", STAGING: "loaded_at"}

_MIN_DATE = date(1900, 1, 1)


class QueryChain:
    """A chain of running queries, each feeding the next, managed like a single ``StreamingQuery``."""

    def __init__(self, *queries: StreamingQuery) -> None:
        self.queries = queries

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            # Call twice: the first call may be satisfied by a source poll that started before the latest data arrived.
            query.processAllAvailable()
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Wait for the last query to terminate. If any query fails, stop the others and raise its exception."""
        try:
            while not self.queries[-1].awaitTermination(1):
                for error in filter(
                    None, (query.exception() for query in self.queries)
                ):
                    raise error
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop every query."""
        for query in self.queries:
            query.stop()


class StreamJob(ABC):
    """Base class for a streaming query that maintains the warehouse's ``output`` table.

    Each of its ``feeds`` is a folder that receives Parquet files, ordered by the feed's arrival column. After a
    restart, Spark replays any unfinished micro-batch from the checkpoint, and each table skips batch IDs it has
    already committed, so rows are written exactly once. ``source`` supplies the static dimensions.
    """

    name: str
    output: str
    feeds: tuple[str, ...] = (SALES,)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, source: Source, warehouse: str | None = None
    ) -> None:
        self.spark = spark
        self.star = open_star(spark, source)
        self.warehouse = Warehouse(spark, warehouse)
        self.table = self.warehouse.table(self.output)
        self.checkpoint = self.warehouse.path(f"_checkpoints/{self.name}")

    @abstractmethod
    def updates(self, *feeds: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the input feeds."""

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of ``updates``. Must be idempotent, so that a retry completes a partial write."""

    def has_stored(self, batch: int) -> bool:
        """Return whether ``store`` completed this batch, by checking the last table it writes."""
        return self.table.has_batch(batch)

    def result(self) -> DataFrame:
        """Return the output written so far."""
        return self.table.read()

    def start(self, *folders: str, **trigger) -> StreamingQuery | QueryChain:
        """Start or resume the query with one folder per feed. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        feed_folders = zip(self.feeds, folders, strict=True)
        return self.follow(
            [
                self.open_feed(folder, INPUT_TABLES[table])
                for table, folder in feed_folders
            ],
            trigger,
        )

    def open_feed(self, folder: str, schema: str) -> DataFrame:
        """Read the Parquet files in a folder and its subfolders as a stream."""
        return self.spark.readStream.schema(schema).parquet(
            folder, recursiveFileLookup=True
        )

    def follow(self, feeds: list[DataFrame], trigger: dict) -> StreamingQuery:
        """Start or resume the query on the given streaming DataFrames."""
        return (
            self.updates(*feeds)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(partial(copy_context().run, self._process))
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": "1 minute"}))
            .start()
        )

    def _process(self, rows: DataFrame, batch: int) -> None:
        if self.has_stored(batch):
            # Spark only checkpoints a batch once its state is computed, so force evaluation and discard the output.
            rows.write.format("noop").mode("append").save()
        else:
            self.store(rows, batch)

    def catch_up(self, *folders: str) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start(*folders, availableNow=True).awaitTermination()

    def replay(self, deliveries: int = 3) -> Self:
        """Replay the source's history in arrival order, restarting the query between deliveries.

        Each delivery is a folder named after its end date. A later replay resumes from the latest delivery,
        starting with any rows added for that date since it was written.
        """
        folders = [
            Folder(self.spark, self.warehouse.path(f"feeds/{self.name}/{table}"))
            for table in self.feeds
        ]
        arrival_dates = reduce(
            DataFrame.union,
            (
                self.star.table(table).select(_arrival_date(table))
                for table in self.feeds
            ),
        )
        quantiles = [(i + 1) / deliveries for i in range(deliveries)]
        end_dates = arrival_dates.toDF("day").agg(
            F.percentile_approx("day", quantiles)
        ).first()[0] or [_MIN_DATE]
        for end_date in sorted(set(end_dates)):
            for table, folder in zip(self.feeds, folders):
                self._deliver(table, folder, end_date)
            self.catch_up(*(folder.path for folder in folders))
        return self

    def _deliver(self, table: str, folder: Folder, end_date: date) -> None:
        arrival_date = _arrival_date(table)
        prior_deliveries = folder.names("????-??-??*")
        rows = self.star.table(table).filter(arrival_date <= end_date)
        if prior_deliveries:
            if not folder.has(f"{prior_deliveries[-1]}/_SUCCESS"):
                raise LoadError(
                    f"{folder.path}/{prior_deliveries[-1]} was only partly delivered; remove it to go on"
                )
            last_date = date.fromisoformat(prior_deliveries[-1].partition("_")[0])
            if end_date < last_date:
                return
            last_date_paths = [
                f"{folder.path}/{name}"
                for name in prior_deliveries
                if name.startswith(str(last_date))
            ]
            delivered = self.spark.read.schema(rows.schema).parquet(*last_date_paths)
            late_rows = rows.filter(arrival_date == last_date).exceptAll(
                delivered.filter(arrival_date == last_date)
            )
            rows = rows.filter(arrival_date > last_date).union(late_rows)
            if end_date == last_date and late_rows.isEmpty():
                return
        rows.write.parquet(f"{folder.path}/{end_date}_{len(prior_deliveries):06d}")


def _arrival_date(table: str) -> Column:
    return F.col(ARRIVAL_COLUMNS[table]).cast("date")


def get_recorded_load_date(table: Table) -> Column:
    """Return the load date recorded under ``today`` by the table's last write, or null if it has none yet."""
    load = table.last_load
    return F.lit(load.notes["today"] if load else None).cast("date")


def get_latest_load_date(rows: DataFrame, table: Table) -> str | None:
    """Return the latest load date in these rows or any earlier batch. Jobs evaluate their deadlines against it."""
    return rows.agg(
        F.greatest(F.max("load_date"), get_recorded_load_date(table)).cast("string")
    ).first()[0]
