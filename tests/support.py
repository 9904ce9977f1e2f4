"""Test helpers for building small tables and comparing Spark results with DuckDB."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from tempfile import mkdtemp
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsight import Star
from tillsight.schemas import INPUT_TABLES
from tillsight.sources.files import Folder
from tillsight.streaming.job import SALES, STAGING

FIRST_MONDAY = date(2021, 1, 4)


def week_start(week_offset):
    return FIRST_MONDAY + timedelta(weeks=week_offset)


def sale(
    day=FIRST_MONDAY,
    customer=1,
    product=1,
    quantity=1,
    price="1",
    invoice="1",
    store=1,
    **others,
):
    """Build a fact row whose load date defaults to its sale date. A negative quantity marks a return."""
    day = date.fromisoformat(day) if isinstance(day, str) else day
    return {
        "invoice": invoice,
        "customer_key": customer,
        "product_key": product,
        "store_key": store,
        "date_key": day,
        "quantity": quantity,
        "unit_price": None if price is None else Decimal(price),
        "is_return": quantity is not None and quantity < 0,
        "load_date": day or FIRST_MONDAY,
        **others,
    }


def staging_row(
    invoice="1",
    code="10001",
    customer="1.0",
    sold="2021-01-04 10:00",
    loaded="2021-01-04 12:00",
    **others,
):
    """Build a staging row with the same default customer, product and country as ``sale``."""
    return {
        "invoice": invoice,
        "stock_code": code,
        "description": "ARTICLE 1",
        "quantity": 1,
        "invoice_date": sold and datetime.fromisoformat(sold),
        "price": Decimal(1),
        "customer_id": customer,
        "country": "Land 1",
        "loaded_at": datetime.fromisoformat(loaded),
        **others,
    }


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts or tuples, using the named input table's schema."""
    schema = to_arrow_schema(StructType.fromDDL(INPUT_TABLES[table_name]))
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), StructType.fromDDL(INPUT_TABLES[table_name])
    )


def make_star(spark, sales=(), **tables):
    """Build a star schema with dimensions derived from the keys in ``sales``. Keyword arguments override tables by name."""

    def get_distinct_keys(column):
        return sorted({row[column] for row in sales} - {None})

    tables = {
        "fact_sales": sales,
        "dim_customer": [(key, str(key)) for key in get_distinct_keys("customer_key")],
        "dim_product": [
            (key, str(10000 + key), f"ARTICLE {key}")
            for key in get_distinct_keys("product_key")
        ],
        "dim_store": [(key, f"Land {key}") for key in get_distinct_keys("store_key")],
        "dim_date": [(day,) for day in get_distinct_keys("date_key")],
        **tables,
    }
    return Star(lambda name: make_dataframe(spark, name, tables[name]))


def write_tables(directory, tables):
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), directory / f"{name}.parquet"
        )
    return str(directory)


def collect_sorted(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def run_sql(directory, statement):
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{directory}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending")
        for name in sorted(actual.column_names, key=float_columns.__contains__)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert (
        actual.drop_columns(float_columns).to_pylist()
        == expected.drop_columns(float_columns).to_pylist()
    )
    for name in float_columns:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), rtol=1e-8, atol=1e-9
        )


@contextmanager
def configured(spark, settings):
    """Temporarily apply Spark session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


class Stopped(Exception):
    """Raised to simulate an application crash."""


def fail_before_commit(table, load=1):
    """Return a patch that fails the table's nth upcoming load (``load``) after it writes its files but before it commits."""
    create_text = Folder.create_text
    load_counter = count(1)

    def create_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table}") and next(load_counter) == load:
            raise Stopped(table)
        create_text(folder, name, text)

    return patch.object(Folder, "create_text", create_or_fail)


class Inbox:
    """Landing directories where tests write input files for a streaming job."""

    def __init__(self, root):
        self.folders = {table: root / table for table in (SALES, STAGING)}
        for directory in self.folders.values():
            directory.mkdir(parents=True)

    def deliver(self, table, rows):
        directory = self.folders[table]
        rows = make_arrow_table(table, rows) if isinstance(rows, list) else rows
        pq.write_table(rows, directory / "_arriving")
        (directory / "_arriving").rename(
            directory / f"{len(list(directory.iterdir()))}.parquet"
        )
        return self

    def run(self, job):
        job.catch_up(*(str(self.folders[table]) for table in job.feeds))
        return job


def _metric_names(plan):
    yield from ((metric["accumulatorId"], metric["name"]) for metric in plan["metrics"])
    for child in plan["children"]:
        yield from _metric_names(child)


@contextmanager
def measured(spark, parent_folder):
    """Yield a Counter that is populated on exit with the total of each Spark metric, read from a dedicated event log."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(mkdtemp(dir=parent_folder))
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener_args = (
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        *listener_args, conf, sc.hadoopConfiguration()
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    metric_totals, metric_names = Counter(), {}
    try:
        yield metric_totals
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (log_dir / "events").read_text().splitlines()):
        if "sparkPlanInfo" in event:
            metric_names.update(_metric_names(event["sparkPlanInfo"]))
        for accumulator_id, value in event.get("accumUpdates", []):
            metric_totals[metric_names.get(accumulator_id)] += value
        if event["Event"] == "SparkListenerTaskEnd":
            updates = (
                metric
                for metric in event["Task Info"]["Accumulables"]
                if str(metric.get("Update")).isdigit()
            )
            for metric in updates:
                metric_totals[metric["Name"]] += int(metric["Update"])
