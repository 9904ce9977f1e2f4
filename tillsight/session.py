"""Spark session configuration and execution helpers."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar
from weakref import WeakSet

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Result = TypeVar("Result")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # One wholesale account or best seller can make up a third of a join's rows; that skew justifies an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join instead of a sort-merge join when all partitions are small enough.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Streaming state covers every invoice and ingested line, far more than fits on an executor's heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Listing ten years of monthly partitions on the driver is faster than launching a parallel listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs repeat the same stages across passes and micro-batches; the default cache size of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Settings required for large or skewed inputs. They can be applied to a running session.
SCALE_SETTINGS = [
    name
    for name in SETTINGS
    if name.startswith(("spark.sql.adaptive.", "spark.sql.streaming."))
]

_configured_sessions: WeakSet[SparkSession] = WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillsight").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_existing_session(spark: SparkSession) -> None:
    """Apply the skew join and off-heap streaming state settings to a caller-provided session, once per session.

    Values already set by the caller are preserved, with a warning if they differ.
    """
    if spark in _configured_sessions:
        return
    for name in SCALE_SETTINGS:
        current_value = spark.conf.get(name, None)
        if current_value is None:
            spark.conf.set(name, SETTINGS[name])
        elif current_value != SETTINGS[name]:
            log.warning(
                "%s is %s, but large or skewed inputs need %s",
                name,
                current_value,
                SETTINGS[name],
            )
    _configured_sessions.add(spark)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that a small one doesn't leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so that executors don't need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
