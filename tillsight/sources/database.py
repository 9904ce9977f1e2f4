"""Parallel reads from, and bulk loads into, a relational database over JDBC."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.sources.scratch import materialize, is_local_mode
from tillsight.sources.warehouse import check_row_count

URL_ENV_VAR = "TILLSIGHT_JDBC_URL"
PROPERTY_ENV_VARS = {
    "user": "TILLSIGHT_JDBC_USER",
    "password": "TILLSIGHT_JDBC_PASSWORD",
    "driver": "TILLSIGHT_JDBC_CLASS",
}

_TRANSACTIONAL_TRUNCATE_PREFIXES = (
    "jdbc:postgresql:",
    "jdbc:sqlserver:",
    "jdbc:derby:",
)

# Embedded Derby: disable the log file, and use table locks to serialize writers and avoid page contention.
_EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.Writer.nullWriter",
    "derby.storage.pageSize": "32768",
    "derby.storage.rowLocking": "false",
    "derby.locks.waitTimeout": "3600",
}


def _validate_table_name(table: str) -> str:
    if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", table):
        raise ValueError(f"Not a table name: {table!r}")
    return table


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``connections`` limits how many tasks access the database concurrently."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def from_environment(cls) -> Database:
        """Read settings from ``TILLSIGHT_JDBC_URL`` and the optional user, password and driver class variables."""
        if not os.environ.get(URL_ENV_VAR):
            raise ValueError(f"No database was given and {URL_ENV_VAR} is not set")
        properties = {
            key: os.environ[env_var]
            for key, env_var in PROPERTY_ENV_VARS.items()
            if env_var in os.environ
        }
        return cls(os.environ[URL_ENV_VAR], properties)

    @classmethod
    @contextmanager
    def embedded(cls, spark: SparkSession) -> Iterator[Database]:
        """Yield a temporary in-memory Derby database. Requires local mode, as only the driver JVM can access it."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Executors can't share an embedded database; set {URL_ENV_VAR}"
            )
        for name, value in _EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        url = f"jdbc:derby:memory:{uuid4().hex}"
        try:
            yield cls(f"{url};create=true", connections=3)
        finally:
            # Derby signals a successful drop by raising an exception.
            with suppress(Py4JJavaError):
                spark._jvm.java.sql.DriverManager.getConnection(f"{url};drop=true")

    def _options(self) -> dict[str, str]:
        return {"url": self.url, "preferTimestampNTZ": "true", **self.properties}

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return (
            spark.read.format("jdbc")
            .options(**self._options(), query=sql, fetchsize=self.batch_size)
            .load()
        )

    def read(
        self, spark: SparkSession, table: str, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Read a table in parallel, range-partitioned on the first ``split_by`` column it has (integer, date or time)."""
        options = {**self._options(), "fetchsize": str(self.batch_size)}
        unpartitioned_df = spark.read.jdbc(
            self.url, _validate_table_name(table), properties=options
        )
        partition_col = next(
            (
                self._quoted(spark, name)
                for name in split_by
                if name in unpartitioned_df.columns
            ),
            None,
        )
        if partition_col is None or self.connections == 1:
            return unpartitioned_df
        low, high = self.query(
            spark,
            f"SELECT MIN({partition_col}) AS low, MAX({partition_col}) AS high FROM {table}",
        ).first()
        if low == high:
            return unpartitioned_df
        split_points = (
            low + (high - low) * i // self.connections
            for i in range(1, self.connections)
        )
        bounds = [
            value if isinstance(value, int) else f"'{value}'" for value in split_points
        ]
        predicates = [
            f"{partition_col} IS NULL OR {partition_col} < {bounds[0]}",
            *(
                f"{partition_col} >= {start} AND {partition_col} < {end}"
                for start, end in pairwise(bounds)
            ),
            f"{partition_col} >= {bounds[-1]}",
        ]
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def replace(
        self, table: str, rows: DataFrame, column_types: str | None = None
    ) -> int:
        """Create the table if absent, replace its rows in one transaction and return the row count.

        Tasks insert in parallel into a landing table. A task retried after its commit inserts duplicates, so each
        row gets a unique ID and the copy into the target table deduplicates them. The transaction is rolled back
        unless the final row count matches the input. ``column_types`` overrides the database types of specific
        columns, e.g. ``segment VARCHAR(50)``.
        """
        spark = rows.sparkSession
        numbered_df = materialize(
            rows.withColumn("row_no", F.monotonically_increasing_id())
        )
        expected_count = numbered_df.count()
        landing_table = f"{_validate_table_name(table)}_{uuid4().hex[:8]}"
        columns = ", ".join(self._quoted(spark, name) for name in rows.columns)
        clear_command = (
            "TRUNCATE TABLE"
            if self.url.startswith(_TRANSACTIONAL_TRUNCATE_PREFIXES)
            else "DELETE FROM"
        )
        self._insert(table, rows.limit(0), column_types)
        self._insert(landing_table, numbered_df.limit(0), column_types)
        try:
            self._insert(
                landing_table, numbered_df.coalesce(self.connections), column_types
            )
            with self._transaction(spark) as statement:
                has_duplicates = _count_rows(statement, landing_table) > expected_count
                source = (
                    f"(SELECT DISTINCT * FROM {landing_table}) landed"
                    if has_duplicates
                    else landing_table
                )
                statement.executeUpdate(f"{clear_command} {table}")
                statement.executeUpdate(
                    f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {source}"
                )
                check_row_count(table, expected_count, _count_rows(statement, table))
        finally:
            with self._transaction(spark) as statement:
                statement.executeUpdate(f"DROP TABLE {landing_table}")
        return expected_count

    def _insert(self, table: str, rows: DataFrame, column_types: str | None) -> None:
        options = {**self._options(), "dbtable": table, "batchsize": self.batch_size}
        if column_types:
            options["createTableColumnTypes"] = column_types
        rows.write.format("jdbc").options(**options).mode("append").save()

    def _quoted(self, spark: SparkSession, column: str) -> str:
        return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier(column)

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator:
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def _count_rows(statement, table: str) -> int:
    result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {table}")
    result_set.next()
    return result_set.getLong(1)
