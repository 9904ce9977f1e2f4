"""Bucketed tables, which can be joined to new rows by shuffling only the new rows.

Spark reads bucketing metadata only from the catalog. The bucket spec is therefore encoded in each folder's name, and a
temporary external table is created from it just to write or open the folder. No metastore is needed.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.catalog import SESSION_CATALOG, quoted, sql_literal
from tillsight.sources.files import Folder
from tillsight.sources.warehouse import Table, Warehouse


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, which leaves its files intact."""
    table_name = f"{SESSION_CATALOG}.default.tillsight_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketedTable(Table):
    """A table hash-bucketed and sorted by ``keys``. It can also be read as a plain ``Table``.

    The bucket count is set by the first write and defaults to the session's shuffle partition count. To change it,
    call ``replace`` on an instance with a different ``buckets`` value. Each task writes one file per bucket in its
    input, so write rows that were repartitioned with ``aligned`` or that come from a join with such rows.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ) -> None:
        super().__init__(warehouse.spark, warehouse.path(name))
        self.keys = list(keys)
        self._mark = f"/by-{'-'.join(keys)}-into-"
        load = self.last_load
        stored_buckets = (
            max(map(self._buckets_of, load.folders), default=0) if load else 0
        )
        self.buckets = (
            buckets
            or stored_buckets
            or int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

    @property
    def is_laid_out(self) -> bool:
        """Whether the table has been loaded and all of its folders match this bucket spec."""
        load = self.last_load
        return load is not None and all(
            self._buckets_of(folder) == self.buckets for folder in load.folders
        )

    def aligned(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match this table's buckets. Otherwise Spark might shuffle the table side of a join."""
        return df.repartition(self.buckets, *self.keys)

    def _evenly(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(
            self.buckets, F.pmod(F.hash(*self.keys), F.lit(self.buckets))
        )

    def _buckets_of(self, folder: str) -> int:
        """Return the folder's bucket count, or 0 if it isn't bucketed by these keys."""
        return int(folder.partition(self._mark)[2] or 0)

    def _new_folder(self) -> str:
        return f"{super()._new_folder()}{self._mark}{self.buckets}"

    def _write(self, df: DataFrame, path: str) -> None:
        with _temporary_table_name(self.spark) as table_name:
            writer = df.write.bucketBy(self.buckets, *self.keys).sortBy(*self.keys)
            writer.saveAsTable(
                table_name, "parquet", path=Folder(self.spark, path).address
            )

    def _scan(self, folders: list[str], schema: StructType) -> DataFrame:
        if not any(map(self._buckets_of, folders)):
            return super()._scan(folders, schema)
        if len(folders) > 1:
            return reduce(
                DataFrame.union, (self._scan([folder], schema) for folder in folders)
            )
        keys = ", ".join(map(quoted, self.keys))
        location = Folder(self.spark, f"{self.path}/{folders[0]}").address
        with _temporary_table_name(self.spark) as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schema.toNullable().toDDL()}) USING parquet LOCATION {sql_literal(location)}"
                f" CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {self._buckets_of(folders[0])} BUCKETS"
            )
            return self.spark.table(table_name).toDF(*schema.names)


def open_stored_table(warehouse: Warehouse, name: str) -> Table:
    """A warehouse table, with the buckets that it was written in if it has any, so that joins can use them."""
    table = warehouse.table(name)
    load = table.last_load
    bucket_match = (
        load and load.folders and re.search(r"/by-(.+)-into-\d+$", load.folders[0])
    )
    return (
        BucketedTable(warehouse, name, bucket_match[1].split("-"))
        if bucket_match
        else table
    )
