"""Publish tables under stable names and paths, so external tools can read them without parsing load records."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame

from tillsight.sources.catalog import (
    build_registration_script,
    is_plugin_catalog,
    register_external_table,
    replace_table,
)
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.files import Folder
from tillsight.sources.warehouse import (
    Table,
    Warehouse,
    check_row_count,
    write_and_count,
)

log = logging.getLogger(__name__)

VERSIONS_FOLDER = "_editions"
PUBLISH_CONFIG_FOLDER = "_publishing"
SCRIPTS_FOLDER = "_catalog"


def _publish_version(
    rows: DataFrame,
    folder: str,
    name: str,
    write: Callable[[DataFrame, str], None],
    read: Callable[[str], DataFrame],
) -> DataFrame:
    """Replace the dataset at ``folder/name`` and return the published rows.

    The new version is written to a staging path, validated, and swapped in with two renames. The previous version
    is kept in ``_editions`` for rollback.
    """
    target_folder = Folder(rows.sparkSession, folder)
    staging_path = f"{VERSIONS_FOLDER}/{name}-{uuid4().hex}"
    expected_count = write_and_count(
        rows, lambda df: write(df, f"{target_folder.path}/{staging_path}")
    )
    check_row_count(
        name, expected_count, read(f"{target_folder.path}/{staging_path}").count()
    )
    backup_path = f"{staging_path}-replaced"
    if target_folder.has(name):
        target_folder.rename(name, backup_path)
    try:
        target_folder.rename(staging_path, name)
    finally:
        if target_folder.has(backup_path) and not target_folder.has(name):
            target_folder.rename(backup_path, name)
    published_df = read(f"{target_folder.path}/{name}")
    check_row_count(name, expected_count, published_df.count())
    return published_df


def publish_csv(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the CSV dataset (with headers) at ``folder/name``. A failed write leaves the previous version intact."""
    return _publish_version(
        rows,
        folder,
        name,
        write_csv,
        lambda path: read_csv(rows.sparkSession, path, rows.schema),
    )


def publish_parquet(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Replace the plain Parquet dataset at ``folder/name``. A failed write leaves the previous version intact."""
    spark = rows.sparkSession
    if Table(spark, f"{folder}/{name}").last_load:
        raise ValueError(
            f"{folder}/{name} is a warehouse table; publish to a folder of its own"
        )
    return _publish_version(
        rows, folder, name, lambda df, path: df.write.parquet(path), spark.read.parquet
    )


def _write_registration_script(target_folder: Folder, namespace: str, name: str) -> str:
    script_path = f"{SCRIPTS_FOLDER}/{namespace}.{name}.sql"
    if not target_folder.has(script_path):
        target_folder.create_text(
            script_path,
            build_registration_script(
                namespace, name, f"{target_folder.address}/{name}"
            ),
        )
    return f"{target_folder.path}/{script_path}"


def publish_table(table: Table, folder: str, namespace: str, name: str) -> DataFrame:
    """Publish a table as Parquet at ``folder/name`` and as the catalog table ``namespace.name``, and return its rows.

    A catalog plugin stores its own copy of the data. Spark's built-in catalog gets an external table, which points at
    the warehouse data folder if there is just one and it is unpartitioned, since that folder is never renamed during a
    read. Sessions that don't share this catalog can register the table by running its script in ``folder/_catalog``.
    """
    spark = table.spark
    rows = table.read()
    locations = table.locations()
    expected_count = publish_parquet(rows, folder, name).count()
    if is_plugin_catalog(spark, namespace):
        catalog_df = replace_table(rows, namespace, name)
    else:
        location = (
            locations[0]
            if len(locations) == 1 and not table.partition_by
            else f"{folder}/{name}"
        )
        catalog_df = register_external_table(
            spark, namespace, name, location, rows.schema
        )
        script_path = _write_registration_script(Folder(spark, folder), namespace, name)
        if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
            access_hint = f"at {folder}/{name}, or by name after running {script_path}"
            log.warning(
                "%s is in an in-memory catalog; other processes find it %s",
                name,
                access_hint,
            )
    check_row_count(f"{namespace}.{name}", expected_count, catalog_df.count())
    return catalog_df


class PublishTarget(NamedTuple):
    """The folder and catalog namespace to which a warehouse's analytical tables are published."""

    folder: str
    namespace: str


def get_publish_target(warehouse: Warehouse) -> PublishTarget | None:
    """Return the warehouse's configured publish target, or None if there isn't one."""
    config_folder = Folder(warehouse.spark, warehouse.path(PUBLISH_CONFIG_FOLDER))
    latest_file = max(config_folder.names("*.json"), default=None)
    config = latest_file and json.loads(config_folder.read_text(latest_file))
    return config and PublishTarget(**config)


def set_publish_target(warehouse: Warehouse, target: PublishTarget | None) -> None:
    """Persist the publish target for all future loads, from any process. ``None`` disables publishing."""
    if target != get_publish_target(warehouse):
        config_folder = Folder(warehouse.spark, warehouse.path(PUBLISH_CONFIG_FOLDER))
        config_folder.create_text(
            f"{len(config_folder.names('*.json')):010d}.json",
            json.dumps(target and target._asdict()),
        )


def publish_if_pending(warehouse: Warehouse, name: str) -> None:
    """Publish a table to the configured target, unless its current load is already marked as published there.

    The marker is written last, so the next call recovers from a failure between loading and publishing.
    """
    target = get_publish_target(warehouse)
    table = warehouse.table(name)
    if target and table.last_load.notes.get("published_to") != list(target):
        publish_table(table, *target, name)
        table.annotate(published_to=target)


def load_table(
    warehouse: Warehouse, name: str, rows: DataFrame, notes: Mapping | None = None
) -> DataFrame:
    """Load an analytical table, publish it if a target is configured, and return the stored rows."""
    stored_df = warehouse.load(name, rows, notes)
    publish_if_pending(warehouse, name)
    return stored_df
