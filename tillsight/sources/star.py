"""The input star schema: a sales fact table, its four dimensions and the raw staging transactions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from contextlib import suppress
from datetime import date
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.schemas import EXPORT_HEADER_MAPPING, INPUT_TABLES
from tillsight.session import configure_existing_session
from tillsight.sources.bucketed import open_stored_table
from tillsight.sources.database import Database
from tillsight.sources.files import Folder
from tillsight.sources.monthly import LAYOUTS, MonthlyTable
from tillsight.sources.warehouse import TableGroup, Warehouse

CATALOG_PREFIX = "catalog:"

_NOT_FOUND_ERRORS = (AnalysisException, LookupError)

# Parallel database reads are range-partitioned on the first of these columns that the table has.
_SPLIT_COLUMNS = (
    "date_key",
    "customer_key",
    "product_key",
    "line_id",
    "invoice_date",
    "InvoiceDate",
)


class MissingInputError(LookupError):
    """A required input table or column is missing."""


class Star:
    """The input star schema. Each table is opened lazily and cast to its declared types."""

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = read
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, tables: Mapping[str, DataFrame]) -> Star:
        """Build a star schema from existing DataFrames, keyed by table name."""
        return cls(tables.__getitem__)

    def table(self, name: str) -> DataFrame:
        """Return an input table. Declared columns missing from the source are omitted, not filled with nulls."""
        if name not in self._tables:
            df = self._read(name).withColumnsRenamed(EXPORT_HEADER_MAPPING)
            available_fields = [
                f
                for f in StructType.fromDDL(INPUT_TABLES[name])
                if f.name in map(str.lower, df.columns)
            ]
            self._tables[name] = df.select(
                *(F.col(f.name).cast(f.dataType) for f in available_fields)
            )
        return self._tables[name]

    def with_sales(self, sales: DataFrame) -> Star:
        """Return a star schema with the same dimensions and ``sales`` as its fact table."""
        return Star(lambda name: sales if name == "fact_sales" else self.table(name))

    def require(self, *names: str, optional: tuple[str, ...] = ()) -> None:
        """Validate that the tables have all declared columns, raising one error that lists everything missing.

        ``optional`` lists ``table.column`` names that may be absent.
        """
        missing = []
        for name in names:
            try:
                actual_columns = self.table(name).columns
            except _NOT_FOUND_ERRORS:
                missing.append(name)
                continue
            expected_columns = StructType.fromDDL(INPUT_TABLES[name]).names
            missing += [
                f"{name}.{column}"
                for column in expected_columns
                if column not in actual_columns
            ]
        if missing := [entry for entry in missing if entry not in optional]:
            raise MissingInputError(f"Missing input: {', '.join(missing)}")

    @property
    def sales(self) -> DataFrame:
        return self.table("fact_sales")

    @property
    def customers(self) -> DataFrame:
        return self.table("dim_customer")

    @property
    def products(self) -> DataFrame:
        return self.table("dim_product")

    @property
    def stores(self) -> DataFrame:
        return self.table("dim_store")

    @property
    def dates(self) -> DataFrame:
        return self.table("dim_date")

    @property
    def staging(self) -> DataFrame:
        return self.table("staging_transactions")

    @property
    def dimensions(self) -> dict[str, DataFrame]:
        return {
            "customer": self.customers,
            "product": self.products,
            "store": self.stores,
            "date": self.dates,
        }


SourceLocation = str | Database | Star
Source = SourceLocation | list[SourceLocation]
# Start and end sale dates, both inclusive.
DateRange = tuple[date, date]


def _filter_date_range(df: DataFrame, name: str, days: DateRange | None) -> DataFrame:
    """Filter fact or staging rows to a date range using pushdown-friendly predicates. Other tables are unchanged."""
    if days is None or name not in LAYOUTS:
        return df
    (start_date, end_date), date_col = map(F.lit, days), F.col(LAYOUTS[name].day)
    return df.withColumnsRenamed(EXPORT_HEADER_MAPPING).filter(
        (date_col >= start_date) & (date_col < F.date_add(end_date, 1))
    )


def read_table(
    spark: SparkSession, place: str | Database, name: str, days: DateRange | None = None
) -> DataFrame:
    """Read one table from a database, from ``catalog:<schema>`` or from a folder.

    In a folder the table is ``<name>.parquet``, or ``<name>`` containing Parquet files or a warehouse table. The folder
    may also be a ``TableGroup``. With ``days``, fact and staging tables are filtered to that date range, and warehouse
    tables are pruned to the matching month partitions. Bucketed tables preserve their bucketing.
    """
    return _filter_date_range(_open_table(spark, place, name, days), name, days)


def _open_table(
    spark: SparkSession, place: str | Database, name: str, days: DateRange | None
) -> DataFrame:
    if isinstance(place, Database):
        return place.read(spark, name, _SPLIT_COLUMNS)
    if place.startswith(CATALOG_PREFIX):
        return spark.table(f"{place.removeprefix(CATALOG_PREFIX)}.{name}")
    folder = Folder(spark, place)
    if folder.has(f"{name}.parquet"):
        return spark.read.parquet(f"{folder.path}/{name}.parquet")
    if folder.has(name):
        table = open_stored_table(Warehouse(spark, place), name)
        if table.last_load is None:
            return spark.read.parquet(table.path)
        if days and name in LAYOUTS:
            return MonthlyTable(spark, table.path, LAYOUTS[name]).read_around(*days)
        return table.read()
    group = TableGroup(spark, folder.path)
    if group.last_load and name in group.last_load.schema:
        return group.read()[name]
    raise MissingInputError(f"Missing input: {name} in {place}")


def _first_available_table(stars: list[Star], name: str) -> DataFrame:
    for star in stars[:-1]:
        with suppress(*_NOT_FOUND_ERRORS):
            return star.table(name)
    return stars[-1].table(name)


def open_star(
    spark: SparkSession, source: Source, days: DateRange | None = None
) -> Star:
    """Open the input tables in ``source``. Given several locations, each table comes from the first that has it.

    The result is itself a valid source, so opening it with ``days`` restricts any job to that date range.
    """
    configure_existing_session(spark)
    if isinstance(source, list):
        return Star(
            partial(
                _first_available_table,
                [open_star(spark, location, days) for location in source],
            )
        )
    if isinstance(source, Star):
        return (
            Star(lambda name: _filter_date_range(source.table(name), name, days))
            if days
            else source
        )
    return Star(partial(read_table, spark, source, days=days))
