"""Intermediate tables stored in the cluster's shared checkpoint directory, where they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillsight.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
VECTORED_READS_SETTING = "parquet.hadoop.vectored.io.enabled"
TASK_BYTES = 16 * 2**20

_scratch_scope: ContextVar[list[str]] = ContextVar("scratch_scope")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with tasks running in the driver JVM."""
    return re.fullmatch(r"local(\[.*\])?", spark.conf.get("spark.master")) is not None


@cache
def _local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="tillsight-")


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path for this application under ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        root = _local_temp_dir()
    return f"{root.rstrip('/')}/tillsight-{spark.conf.get('spark.app.id')}/{prefix}-{uuid4().hex}"


def _write_to_scratch(rows: DataFrame, spark: SparkSession) -> tuple[str, DataFrame]:
    """Write rows to a new scratch folder and return its path and a DataFrame that reads it in ``spark``."""
    path = scratch_path(spark, "rows")
    rows.write.parquet(path)
    # On a local or mounted file system, each vectored read thread retains an off-heap copy of a row group.
    options = (
        {VECTORED_READS_SETTING: False} if urlparse(path).scheme in ("", "file") else {}
    )
    return path, spark.read.schema(rows.schema).options(**options).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and read it back from Parquet.

    This truncates the lineage and lets several branches reuse the result. It also gives the planner accurate size
    statistics, so a later join broadcasts the data only if it is small, and can split skewed keys otherwise.
    """
    path, materialized_df = _write_to_scratch(rows, rows.sparkSession)
    _scratch_scope.get([]).append(path)
    return materialized_df


@contextmanager
def temporary_table(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit so they don't accumulate across micro-batches.

    The rows are read back in ``spark`` because a stateful stream's own session has adaptive query execution
    disabled and can't split skewed keys.
    """
    path, materialized_df = _write_to_scratch(rows, spark)
    try:
        yield materialized_df
    finally:
        Folder(rows.sparkSession, path).remove()


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table it is derived from the file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_across_cores(
    rows: DataFrame, task_bytes: int | None = None
) -> DataFrame:
    """Spread stored data that is small but expensive to process, such as the input to an explode, across all cores.

    With ``task_bytes``, the partition count also scales with the table to keep partitions near that size.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        num_cores
        if task_bytes is None
        else max(num_cores, estimate_size_bytes(rows) // task_bytes)
    )
    return (
        rows.repartition(num_partitions)
        if len(rows.inputFiles()) < num_partitions
        else rows
    )


def cluster_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Co-locate stored rows by key, so rows exploded from them are partially aggregated before the shuffle.

    Rebalancing splits keys that are too large for one task. Input small enough for a single task is repartitioned
    across all cores instead.
    """
    if estimate_size_bytes(rows) > TASK_BYTES:
        return rows.hint("rebalance", key)
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, key)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that ``materialize`` wrote within the block.

    Wrap a whole job in it: results that weren't written or collected inside can't be computed afterwards. Jobs
    in other threads are unaffected.
    """
    scratch_paths: list[str] = []
    token = _scratch_scope.set(scratch_paths)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for path in scratch_paths:
            Folder(spark, path).remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for reuse across actions until exit. Lineage is preserved, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
