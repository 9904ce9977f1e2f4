"""Output tables with atomic commits.

Overwriting a folder in place loses data if the job fails midway. Instead, every load writes a new data folder,
validates it, and only then commits a small numbered load record listing the folders that make up the table::

    fact_rfm/data-3f2a.../part-*.parquet
    fact_rfm/_loads/0000000001.json

Readers use the latest record, so they always see a consistent snapshot. Each table supports one writer at a
time. Nothing is deleted here; ``superseded_folders`` lists the cleanup candidates for a retention job.
"""

from __future__ import annotations

import dataclasses
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from typing import Self
from uuid import uuid4

from pyspark.ml import Model
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillsight.schemas import ANALYTICAL_TABLES, conform_to_schema
from tillsight.session import run_concurrently
from tillsight.sources.csv_files import read_csv, write_csv
from tillsight.sources.files import Folder
from tillsight.sources.scratch import scratch_path

log = logging.getLogger(__name__)

MAX_FOLDERS = 16
ADDED_COLUMN_FLAG = "added_later"


class LoadError(RuntimeError):
    """A load failed validation."""


def check_row_count(table: str, expected_count: int, actual_count: int) -> None:
    """Raise ``LoadError`` if the stored row count differs from the number of rows produced."""
    if expected_count != actual_count:
        raise LoadError(
            f"{table}: produced {expected_count} rows but stored {actual_count}"
        )


def _evolve_schema(
    table: str, existing_schema: StructType, incoming_schema: StructType
) -> StructType:
    """Append new incoming columns to the schema. Types must match, and only columns added later may be omitted."""
    existing_fields, incoming_fields = (
        {column.name.lower(): column for column in schema}
        for schema in (existing_schema, incoming_schema)
    )
    for name, column in existing_fields.items():
        same_type = (
            name in incoming_fields
            and incoming_fields[name].dataType.simpleString()
            == column.dataType.simpleString()
        )
        if not same_type and (
            name in incoming_fields or not column.metadata.get(ADDED_COLUMN_FLAG)
        ):
            raise LoadError(
                f"{table}: can't add rows of another schema, without {column.simpleString()}"
            )
    added_fields = [
        StructField(field.name, field.dataType, metadata={ADDED_COLUMN_FLAG: True})
        for n, field in incoming_fields.items()
        if n not in existing_fields
    ]
    return StructType([*existing_schema, *added_fields])


def _load_record_path(number: int) -> str:
    return f"_loads/{number:010d}.json"


def write_and_count(rows: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run a write and return the number of rows written, without computing the DataFrame twice."""
    observation = Observation()
    write(rows.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


@dataclasses.dataclass(frozen=True)
class LoadRecord:
    """Metadata for one committed write: ``rows`` is the number of rows written, and ``folders`` make up the table.

    With ``keys``, the folders are deltas that are merged on read: values are summed per key if ``additive``, and
    otherwise the latest row wins. ``sizes`` maps each folder to its row count.
    """

    folders: list[str]
    schema: dict = dataclasses.field(default_factory=dict)
    rows: int = 0
    batch: int | None = None
    notes: dict = dataclasses.field(default_factory=dict)
    keys: Sequence[str] = ()
    additive: bool = False
    number: int = 1
    sizes: dict[str, int] = dataclasses.field(default_factory=dict)


class _VersionedFolder:
    """A folder whose current contents are defined by its latest load record."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._folder = Folder(spark, path)
        self._newest_seen = 0

    @property
    def last_load(self) -> LoadRecord | None:
        """The latest committed load, if any. Load numbers are contiguous, so exponential search avoids a listing."""
        number, stride = self._newest_seen, 1
        while stride:
            if self._folder.has(_load_record_path(number + stride)):
                number, stride = number + stride, 2 * stride
            else:
                stride //= 2
        self._newest_seen = number
        return self._load_numbered(number) if number else None

    def locations(self) -> list[str]:
        """Return the paths of the current data folders, for tools that read the files directly."""
        return [f"{self.path}/{folder}" for folder in self._require_load().folders]

    def superseded_folders(self) -> list[str]:
        """Return unreferenced folders: those of replaced, failed or in-progress loads, and replaced partitions."""
        current_folders = set(self._require_load().folders) if self.last_load else set()
        partitioned_folders = {
            folder.partition("/")[0] for folder in current_folders
        } - current_folders
        partitions = {
            f"{folder}/{name}"
            for folder in partitioned_folders
            for name in self._folder.names(f"{folder}/[^._]*")
        }
        return sorted(
            f"{self.path}/{name}"
            for name in {*self._folder.names("data-*"), *partitions}
            - partitioned_folders
            - current_folders
        )

    def annotate(self, **notes) -> None:
        """Add metadata that is only available after the write to the current load's notes."""
        load = self._require_load()
        self._record(dataclasses.replace(load, notes=load.notes | notes), after=load)

    def _new_folder(self) -> str:
        return f"data-{uuid4().hex}"

    def _load_numbered(self, number: int) -> LoadRecord:
        return LoadRecord(
            **json.loads(self._folder.read_text(_load_record_path(number)))
        )

    def _require_load(self) -> LoadRecord:
        load = self.last_load
        if load is None:
            raise FileNotFoundError(f"{self.path} has not been loaded yet")
        return load

    def _record(self, load: LoadRecord, after: LoadRecord | None) -> None:
        """Commit a load as the successor of ``after``. Fails if a concurrent writer committed first."""
        if after:
            batch = after.batch if load.batch is None else load.batch
            load = dataclasses.replace(load, number=after.number + 1, batch=batch)
        self._folder.create_text(
            _load_record_path(load.number), json.dumps(dataclasses.asdict(load))
        )
        log.info("%s: stored %d rows %s", self.path, load.rows, load.notes or "")


class Table(_VersionedFolder):
    """A Parquet table that supports overwrite, append and merge.

    Writes accept an increasing ``batch`` ID and are skipped if that ID was already reached, which makes retried
    jobs and micro-batches idempotent. Automatic compaction keeps the number of data folders bounded.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        super().__init__(spark, path)
        self.partition_by = list(partition_by)

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._rows_of(self._require_load())

    def read_since(self, number: int) -> DataFrame:
        """Read the rows appended after load ``number``, plus any older rows that were compacted with them."""
        load = self._require_load()
        seen_folders = set(self._load_numbered(number).folders if number else ())
        return self._rows_of(
            dataclasses.replace(
                load,
                folders=[name for name in load.folders if name not in seen_folders],
            )
        )

    @property
    def columns(self) -> list[str]:
        """The column names, or an empty list before the first load. No data files are read."""
        load = self.last_load
        return StructType.fromJson(load.schema).names if load else []

    def add_column(self, name: str, data_type: str) -> Self:
        """Add a column if it doesn't exist. No files are rewritten, since Parquet reads missing columns as null."""
        load = self._require_load()
        column = StructField(name, StructType.fromDDL(data_type))
        other_fields = [
            field
            for field in StructType.fromJson(load.schema)
            if field.name.lower() != name.lower()
        ]
        schema = self._schema_with(
            load, StructType([*other_fields, column])
        ).jsonValue()
        if schema != load.schema:
            self._record(dataclasses.replace(load, schema=schema), after=load)
        return self

    def _rows_of(self, load: LoadRecord) -> DataFrame:
        schema = StructType.fromJson(load.schema)
        if not load.keys or len(load.folders) <= 1:
            return self._scan(load.folders, schema)

        def build_merge_expr(name: str) -> Column:
            return (F.sum(name) if load.additive else F.max_by(name, "merge_no")).alias(
                name
            )

        delta_dfs = (
            self._scan([name], schema).withColumn("merge_no", F.lit(n))
            for n, name in enumerate(load.folders)
        )
        agg_exprs = (
            build_merge_expr(name) for name in schema.names if name not in load.keys
        )
        merged_df = (
            reduce(DataFrame.union, delta_dfs).groupBy(*load.keys).agg(*agg_exprs)
        )
        return merged_df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current snapshot, or return an empty DataFrame with ``schema`` before the first load."""
        return (
            self.read()
            if self.last_load
            else self.spark.createDataFrame([], schema).limit(0)
        )

    def has_batch(self, batch: int | None) -> bool:
        """Return whether this batch, or a later one, has been committed."""
        load = None if batch is None else self.last_load
        return load is not None and load.batch is not None and batch <= load.batch

    def replace(
        self, rows: DataFrame, batch: int | None = None, notes: Mapping | None = None
    ) -> Self:
        """Create or overwrite the table, committing only if the row count read back matches the count written."""
        if not self.has_batch(batch):
            previous = self.last_load
            load = self._write_folder(rows, batch=batch, notes=dict(notes or {}))
            check_row_count(
                self.path, load.rows, self._scan(load.folders, rows.schema).count()
            )
            self._record(load, after=previous)
        return self

    def append(self, rows: DataFrame, batch: int | None = None) -> Self:
        """Append rows, creating the table if needed. New columns are added to the schema as in ``add_column``."""
        return self._extend(rows, batch)

    def merge(
        self,
        changes: DataFrame,
        keys: Sequence[str],
        batch: int | None = None,
        additive: bool = False,
    ) -> Self:
        """Upsert ``changes``, which must have one row per key. If ``additive``, add them to the stored values instead.

        Only the changes are written; they are merged on read.
        """
        return self._extend(changes, batch, keys=list(keys), additive=additive)

    def compact(self) -> Self:
        """Compact all data folders into a single folder of evenly sized files."""
        return self.replace(self._evenly(self.read()), notes=self._require_load().notes)

    def _evenly(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", *self.partition_by)

    def _schema_with(self, load: LoadRecord, incoming_schema: StructType) -> StructType:
        return _evolve_schema(
            self.path, StructType.fromJson(load.schema), incoming_schema
        )

    def _extend(self, rows: DataFrame, batch: int | None, **record_fields) -> Self:
        if self.has_batch(batch):
            return self
        previous = self.last_load
        schema = self._schema_with(previous, rows.schema) if previous else rows.schema
        load = dataclasses.replace(
            self._write_folder(rows, batch=batch, **record_fields),
            schema=schema.jsonValue(),
        )
        if previous:
            folders = previous.folders + (load.folders if load.rows else [])
            load = dataclasses.replace(
                load,
                folders=folders,
                sizes=previous.sizes | (load.sizes if load.rows else {}),
            )
        self._record(self._folded(load), after=previous)
        return self

    def _folded(self, load: LoadRecord) -> LoadRecord:
        """Compact the newest folders past ``MAX_FOLDERS``. An older one is included once newer ones total its size."""
        if len(load.folders) <= MAX_FOLDERS:
            return load
        sizes = [load.sizes.get(folder, 0) for folder in load.folders]
        start_index = next(
            (i for i in range(len(sizes) - 1) if sizes[i] <= sum(sizes[i + 1 :])),
            len(sizes) - 2,
        )
        recent_df = self._rows_of(
            dataclasses.replace(load, folders=load.folders[start_index:])
        )
        compacted_load = self._write_folder(self._evenly(recent_df))
        folder_sizes = (
            dict(zip(load.folders[:start_index], sizes)) | compacted_load.sizes
        )
        return dataclasses.replace(load, folders=list(folder_sizes), sizes=folder_sizes)

    def _write_folder(self, rows: DataFrame, **record_fields) -> LoadRecord:
        folder = self._new_folder()
        row_count = write_and_count(
            rows, lambda df: self._write(df, f"{self.path}/{folder}")
        )
        return LoadRecord(
            [folder],
            rows.schema.jsonValue(),
            row_count,
            sizes={folder: row_count},
            **record_fields,
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.partitionBy(self.partition_by).parquet(path)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        paths = [f"{self.path}/{folder}" for folder in folders]
        read_parquet = self.spark.read.schema(schema).parquet
        df = (
            reduce(DataFrame.union, map(read_parquet, paths))
            if self.partition_by
            else read_parquet(*paths)
        )
        return df.select(*schema.names)


class CsvExport(Table):
    """A table stored as CSV with headers for external tools. CSV is read by position, so the schema can't evolve."""

    def _schema_with(self, load: LoadRecord, incoming_schema: StructType) -> StructType:
        if (
            StructType.fromJson(load.schema).simpleString()
            != incoming_schema.simpleString()
        ):
            raise LoadError(
                f"{self.path}: can't add rows of another schema, {incoming_schema.simpleString()}"
            )
        return incoming_schema

    def _write(self, rows: DataFrame, path: str) -> None:
        write_csv(rows, path)

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        return read_csv(
            self.spark, [f"{self.path}/{folder}" for folder in folders], schema
        )


class TableGroup(_VersionedFolder):
    """Related Parquet tables under one folder that are committed together, such as the tables of a report."""

    def publish(
        self,
        tables: Mapping[str, DataFrame],
        validate: Callable[[dict[str, DataFrame]], None] | None = None,
    ) -> Self:
        """Write all tables and commit them atomically, unless ``validate`` raises on the written data."""
        previous = self.last_load
        folder = self._new_folder()

        def write_table(name: str) -> int:
            return write_and_count(
                tables[name],
                lambda df: df.write.parquet(f"{self.path}/{folder}/{name}"),
            )

        row_counts = run_concurrently(
            self.spark, *(partial(write_table, name) for name in tables)
        )
        schemas = {name: df.schema.jsonValue() for name, df in tables.items()}
        if validate:
            validate(self._scan(folder, schemas))
        self._record(LoadRecord([folder], schemas, sum(row_counts)), after=previous)
        return self

    def read(self) -> dict[str, DataFrame]:
        """Read the current tables, keyed by name."""
        load = self._require_load()
        return self._scan(load.folders[0], load.schema)

    def _scan(self, folder: str, schemas: dict) -> dict[str, DataFrame]:
        return {
            name: self.spark.read.schema(StructType.fromJson(schema)).parquet(
                f"{self.path}/{folder}/{name}"
            )
            for name, schema in schemas.items()
        }


class StoredModel(_VersionedFolder):
    """A trained Spark ML model that is versioned and replaced atomically, like a table."""

    def save(self, model: MLWritable) -> Self:
        """Save the model and commit it as the current version."""
        previous = self.last_load
        folder = self._new_folder()
        model.save(f"{self.path}/{folder}")
        self._record(LoadRecord([folder]), after=previous)
        return self

    def load(self, model_class: type[MLReadable]) -> Model:
        """Load the current version of the model."""
        return model_class.load(self.locations()[0])


class Warehouse:
    """The root folder for the jobs' tables. Without ``root``, a new folder in the shared scratch space is used."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root.rstrip("/") if root else scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of the named table or other artefact."""
        return f"{self.root}/{name}"

    def table(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return the named Parquet table."""
        return Table(self.spark, self.path(name), partition_by)

    def export(self, name: str) -> CsvExport:
        """Return the named CSV export."""
        return CsvExport(self.spark, self.path(name))

    def group(self, name: str) -> TableGroup:
        """Return the named table group."""
        return TableGroup(self.spark, self.path(name))

    def model(self, name: str) -> StoredModel:
        """Return the named stored model."""
        return StoredModel(self.spark, self.path(name))

    def load(
        self, name: str, rows: DataFrame, notes: Mapping | None = None
    ) -> DataFrame:
        """Overwrite an analytical table with ``rows`` cast to its declared schema, and return the stored rows."""
        return (
            self.table(name)
            .replace(conform_to_schema(rows, ANALYTICAL_TABLES[name]), notes=notes)
            .read()
        )
