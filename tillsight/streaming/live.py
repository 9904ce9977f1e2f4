"""Run a streaming job on live input folders instead of replayed history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.star import Source
from tillsight.streaming.intake import FactLoader, MissingInvoices, StagingDeduplicator
from tillsight.streaming.lift import BasketLift
from tillsight.streaming.pairs import BasketPairs
from tillsight.streaming.running_totals import (
    CohortActivity,
    CustomerMetrics,
    DailySales,
)
from tillsight.streaming.weekly import ReorderAlerts, WeeklyDemand

_STAGING_JOBS = (FactLoader, StagingDeduplicator, MissingInvoices)
_SALES_JOBS = (
    DailySales,
    CustomerMetrics,
    CohortActivity,
    WeeklyDemand,
    ReorderAlerts,
    BasketPairs,
    BasketLift,
)
STREAMS = {job.name: job for job in (*_STAGING_JOBS, *_SALES_JOBS)}


def follow_feeds(
    spark: SparkSession,
    source: Source,
    warehouse: str,
    stream: str,
    feeds: list[str],
    every: str | None = None,
) -> DataFrame:
    """Process new files in a stream's feed folders and return its output.

    If ``every`` is set to a trigger interval such as ``5 minutes``, the query runs until it is stopped.
    """
    if stream not in STREAMS:
        raise ValueError(f"Unknown stream {stream!r}; choose from {', '.join(STREAMS)}")
    job = STREAMS[stream](spark, source, warehouse)
    if every:
        job.start(*feeds, processingTime=every).awaitTermination()
    else:
        job.catch_up(*feeds)
    return job.result()
