"""Register tables in Spark catalogs so that SQL tools can query them by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillsight.sources.files import Folder
from tillsight.sources.warehouse import LoadError

SESSION_CATALOG = "spark_catalog"


def quoted(*parts: str) -> str:
    """Quote a single- or multi-part name as an SQL identifier."""
    return ".".join("`{}`".format(part.replace("`", "``")) for part in parts)


def sql_literal(value: str) -> str:
    """Escape and quote a string as an SQL literal."""
    return "'{}'".format(value.replace("\\", "\\\\").replace("'", "\\'"))


def is_plugin_catalog(spark: SparkSession, namespace: str) -> bool:
    """Return whether a namespace is in a catalog plugin that manages its own storage (a table format or database)."""
    prefix, dot, _ = namespace.partition(".")
    is_catalog = dot and spark.conf.get(f"spark.sql.catalog.{prefix}", None)
    return (
        prefix
        if is_catalog or prefix == SESSION_CATALOG
        else spark.catalog.currentCatalog()
    ) != SESSION_CATALOG


def replace_table(df: DataFrame, namespace: str, name: str) -> DataFrame:
    """Create or overwrite a table in a catalog plugin, atomically if the plugin supports it."""
    spark = df.sparkSession
    table = _qualified_name(df.sparkSession, namespace, name)
    if spark.catalog.tableExists(table) and spark.table(table).columns == df.columns:
        df.writeTo(table).overwrite(F.lit(True))
    else:
        df.writeTo(table).createOrReplace()
    return spark.table(table)


def _qualified_name(spark: SparkSession, namespace: str, name: str) -> str:
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quoted(*namespace.split('.'))}")
    return quoted(*namespace.split("."), name)


def build_registration_script(namespace: str, name: str, location: str) -> str:
    """Build an SQL script, one statement per line, that registers a Parquet folder as a table in any Spark session.

    The script declares no columns, so it stays valid for later versions of the data. In a session that already has
    the table, it only refreshes the cached file listing.
    """
    schema = quoted(*namespace.split("."))
    table = quoted(*namespace.split("."), name)
    return (
        f"CREATE NAMESPACE IF NOT EXISTS {schema};\n"
        f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION {sql_literal(location)};\n"
        f"REFRESH TABLE {table};\n"
    )


def register_external_table(
    spark: SparkSession, namespace: str, name: str, folder: str, schema: StructType
) -> DataFrame:
    """Register a folder as the external Parquet table ``namespace.name`` and return it as a DataFrame.

    An existing table's location is updated atomically, which preserves its grants and comments and lets running
    queries finish on the previous folder. The table is recreated only if its schema differs. Managed tables are
    rejected, since the catalog would delete their files.
    """
    table = _qualified_name(spark, namespace, name)
    location = sql_literal(Folder(spark, folder).address)
    table_type = (
        spark.catalog.getTable(table).tableType
        if spark.catalog.tableExists(table)
        else None
    )
    if table_type == "MANAGED":
        raise LoadError(
            f"{table} is a managed table with files of its own; publish under another name"
        )
    if (
        table_type == "EXTERNAL"
        and spark.table(table).schema.simpleString() == schema.simpleString()
    ):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {location}")
    else:
        spark.sql(
            f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} IF EXISTS {table}"
        )
        spark.sql(
            f"CREATE TABLE {table} ({schema.toNullable().toDDL()}) USING parquet LOCATION {location}"
        )
    return spark.table(table)
