"""Published tables must be queryable by name from a Spark application that has neither a metastore nor this package."""

import os
import subprocess
import sys

from tests.support import sale, make_star
from tillsight.plans import dashboards, segments

# For each line on stdin, run the published catalog scripts and print the table's row count and monetary total.
READER_SCRIPT = """
import sys
from pathlib import Path
from pyspark.sql import SparkSession

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
for _ in sys.stdin:
    for script in Path(sys.argv[1], "_catalog").glob("*.sql"):
        for statement in script.read_text().splitlines():
            spark.sql(statement)
    print("found", *spark.sql("SELECT count(*), sum(monetary) FROM attached.fact_rfm").first(), flush=True)
"""


def test_external_application_reads_each_load_under_same_table_name(
    spark, warehouse, tmp_path
):
    def load_and_query(*quantities):
        sales = [
            sale(customer=customer, quantity=quantity)
            for customer, quantity in enumerate(quantities)
        ]
        segments.rfm_load(spark, make_star(spark, sales), warehouse.root)
        print(file=reader.stdin, flush=True)
        return next(line for line in reader.stdout if line.startswith("found")).split()[
            1:
        ]

    publish_dir = str(tmp_path / "the shop's tables")
    dashboards.keep_published(spark, warehouse.root, publish_dir, "attached")
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    popen_kwargs = {"stdin": subprocess.PIPE, "stdout": subprocess.PIPE, "text": True}
    with subprocess.Popen(
        [sys.executable, "-c", READER_SCRIPT, publish_dir],
        cwd=tmp_path,
        env=env,
        **popen_kwargs
    ) as reader:
        assert [load_and_query(1), load_and_query(5, 2)] == [
            ["1", "1.00"],
            ["2", "7.00"],
        ]
