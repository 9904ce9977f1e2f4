"""Invoice line tables partitioned by sale month, so reads and writes touch only the relevant months.

    fact_sales/data-3f2a.../sale_month=2024-03/part-*.parquet

Load records reference partition folders directly. Readers can therefore prune partitions without listing them, and a
single commit can replace several months while leaving the rest untouched. Rows within each file are sorted by date so
Parquet statistics can skip other dates, and Bloom filters skip files that don't contain a given invoice.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.dates import period_start
from tillsight.sources.warehouse import (
    MAX_FOLDERS,
    LoadRecord,
    Table,
    Warehouse,
    check_row_count,
)

MONTH, UNDATED = "sale_month", "undated"


class PartitionLayout(NamedTuple):
    """The date column to partition on, and the point-lookup columns that get Bloom filters."""

    day: str
    looked_up: tuple[str, ...]


LAYOUTS = {
    "fact_sales": PartitionLayout("date_key", ("invoice", "customer_key")),
    "staging_transactions": PartitionLayout("invoice_date", ("invoice", "customer_id")),
}


def sale_month(day: Column | str) -> Column:
    """Return the month of a date or timestamp, such as ``2024-03``, or ``undated`` if it is null."""
    day = F.to_date(day)
    # date_format does a time zone conversion per row, so use it only for years that need padding or a sign.
    year_month = F.concat(
        F.year(day).cast("string"),
        F.lit("-"),
        F.lpad(F.month(day).cast("string"), 2, "0"),
    )
    month = F.when(F.year(day).between(1000, 9999), year_month).otherwise(
        F.date_format(day, "yyyy-MM")
    )
    return F.coalesce(month, F.lit(UNDATED)).alias(MONTH)


def collect_distinct_months(rows: DataFrame, month: Column | str = MONTH) -> list[str]:
    """Return the sorted distinct months. Their cardinality is low, so collecting them to the driver is safe."""
    return rows.agg(F.sort_array(F.collect_set(month))).first()[0]


def _parse_partition_month(folder: str) -> str | None:
    """Return a folder's partition value, or None for an unpartitioned folder, which may contain any month."""
    return folder.partition(f"/{MONTH}=")[2] or None


class MonthlyTable(Table):
    """A table partitioned by month on write. A plain ``Table`` on the same path reads the same rows."""

    def __init__(self, spark: SparkSession, path: str, layout: PartitionLayout) -> None:
        super().__init__(spark, path)
        self.layout = layout
        self.month = sale_month(layout.day)

    def months(self) -> list[str]:
        """Return the months that have a partition folder."""
        return sorted(
            set(map(_parse_partition_month, self._require_load().folders)) - {None}
        )

    def months_written_since(self, number: int) -> list[str]:
        """Return the months with folders added or removed since load ``number``, or all months if it is 0.

        Only load records are read, unless an unpartitioned folder changed. In that case any month may be affected,
        so the table is scanned and all its months are returned.
        """
        changed_folders = {*self._require_load().folders} ^ {
            *(self._load_numbered(number).folders if number else ())
        }
        months = set(map(_parse_partition_month, changed_folders))
        return (
            collect_distinct_months(self.read(), self.month)
            if None in months
            else sorted(months)
        )

    def read_months(self, months: Collection[str]) -> DataFrame:
        """Read the given months, pruning all other partitions."""
        load = self._require_load()
        partition_values = {*months, None}
        folders = [
            folder
            for folder in load.folders
            if _parse_partition_month(folder) in partition_values
        ]
        rows = self._rows_of(dataclasses.replace(load, folders=folders))
        return (
            rows
            if all(map(_parse_partition_month, folders))
            else rows.filter(self.month.isin(*months))
        )

    def read_around(self, start_date: date, end_date: date) -> DataFrame:
        """Read every month that overlaps the inclusive date range, in full."""
        month_indexes = range(
            12 * start_date.year + start_date.month - 1,
            12 * end_date.year + end_date.month,
        )
        return self.read_months(
            [f"{index // 12:04d}-{index % 12 + 1:02d}" for index in month_indexes]
        )

    def replace_months(
        self, rows: DataFrame, months: Collection[str], notes: Mapping | None = None
    ) -> list[str]:
        """Atomically overwrite the ``months`` partitions with the matching rows and return the months written.

        Additional months are written only if the table has unpartitioned data, which is migrated to this layout.
        """
        previous = self._require_load()
        load = dataclasses.replace(
            previous, folders=[], rows=0, notes=dict(notes or {})
        )
        retained_folders = previous.folders
        if months:
            retained_folders = [
                folder
                for folder in previous.folders
                if _parse_partition_month(folder) not in (*months, None)
            ]
            unpartitioned_df = self._rows_of(
                dataclasses.replace(
                    load,
                    folders=[
                        f for f in previous.folders if not _parse_partition_month(f)
                    ],
                )
            )
            is_replaced = self.month.isin(*months)
            load = self._write_folder(
                unpartitioned_df.filter(~is_replaced).unionByName(
                    rows.filter(is_replaced)
                ),
                notes=load.notes,
            )
            check_row_count(self.path, load.rows, self._rows_of(load).count())
        self._record(
            dataclasses.replace(
                load, folders=retained_folders + load.folders, schema=previous.schema
            ),
            after=previous,
        )
        return sorted({*months, *map(_parse_partition_month, load.folders)})

    def replace_changed(
        self, rows: DataFrame, notes: Mapping | None = None
    ) -> list[str]:
        """Like ``replace``, but rewrite only the partitions that changed. Returns the months written.

        Partitions are compared by row count and the sum of 64-bit row hashes, which avoids shuffling the rows.
        Rows in changed partitions are then recomputed for the write.
        """
        existing_df = self.read() if self.last_load else None
        if existing_df is None or existing_df.dtypes != rows.dtypes:
            return self.replace(rows, notes=notes).months()
        row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
            "decimal(20,0)"
        )
        new_hashes_df, old_hashes_df = (
            df.select(
                self.month, F.lit(sign).alias("rows"), (sign * row_hash).alias("digest")
            )
            for df, sign in [(rows, 1), (existing_df, -1)]
        )
        diff_df = (
            new_hashes_df.union(old_hashes_df)
            .groupBy(MONTH)
            .agg(((F.sum("rows") != 0) | (F.sum("digest") != 0)).alias("differs"))
        )
        return self.replace_months(
            rows, collect_distinct_months(diff_df.filter("differs")), notes
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        options = {"parquet.bloom.filter.adaptive.enabled": True}
        for column in self.layout.looked_up:
            # Each Bloom filter uses the smallest of eight candidate sizes (8 KiB to 1 MiB) that fits its values.
            options[f"parquet.bloom.filter.enabled#{column}"] = True
            options[f"parquet.bloom.filter.candidates.number#{column}"] = 8
        sorted_df = rows.select("*", self.month).sortWithinPartitions(
            MONTH, self.layout.day
        )
        sorted_df.write.options(**options).partitionBy(MONTH).parquet(path)

    def _write_folder(self, rows: DataFrame, **record_fields) -> LoadRecord:
        # Rebalancing keeps the file count per month low while still splitting months too large for one task.
        month_start = period_start(self.layout.day, "month").alias(MONTH)
        load = super()._write_folder(
            rows.select("*", month_start).hint("rebalance", MONTH).drop(MONTH),
            **record_fields,
        )
        (folder,) = load.folders
        partition_folders = [
            f"{folder}/{name}" for name in self._folder.names(f"{folder}/{MONTH}=*")
        ]
        return dataclasses.replace(load, folders=partition_folders, sizes={})

    def _folded(self, load: LoadRecord) -> LoadRecord:
        """Compact the months that have accumulated more than ``MAX_FOLDERS`` folders from appends."""
        fragmented_months = [
            month
            for month, count in Counter(
                map(_parse_partition_month, load.folders)
            ).items()
            if count > MAX_FOLDERS
        ]
        if not fragmented_months:
            return load
        retained_folders = [
            folder
            for folder in load.folders
            if _parse_partition_month(folder) not in fragmented_months
        ]
        fragmented_df = self._rows_of(
            dataclasses.replace(
                load, folders=sorted({*load.folders} - {*retained_folders})
            )
        )
        return dataclasses.replace(
            load, folders=retained_folders + self._write_folder(fragmented_df).folders
        )


def monthly_table(
    warehouse: Warehouse, name: str, like: str | None = None
) -> MonthlyTable:
    """Return the fact or staging table, or another table that uses the layout of the one named by ``like``."""
    return MonthlyTable(warehouse.spark, warehouse.path(name), LAYOUTS[like or name])
