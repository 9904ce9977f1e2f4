"""Tests that month partition labels follow the calendar format and are computed after the shuffle."""

from unittest.mock import patch

from pyspark.sql import functions as F

from tests.support import make_dataframe, sale, collect_sorted
from tests.test_plans import get_executed_plan
from tillsight.sources.monthly import UNDATED, monthly_table, sale_month


def test_sale_month_formats_extreme_years_and_null_dates(spark):
    months = [
        "2024-03",
        "2024-12",
        "1000-01",
        "9999-12",
        "0999-12",
        "0001-01",
        "+10000-01",
        "-0001-05",
    ]
    dates_df = spark.createDataFrame(
        [(None,), *((f"{month}-01",) for month in months)], "day string"
    )
    assert collect_sorted(dates_df.select(sale_month("day"))) == sorted(
        (month,) for month in [*months, UNDATED]
    )


def test_month_label_is_not_computed_before_shuffle(spark, warehouse):
    fact_table = monthly_table(warehouse, "fact_sales")
    with patch.object(fact_table, "_write", wraps=fact_table._write) as write_spy:
        fact_table.append(make_dataframe(spark, "fact_sales", [sale(), sale(None)]))
    plan = get_executed_plan(write_spy.call_args.args[0])
    assert fact_table.months() == ["2021-01", UNDATED]
    assert "REBALANCE" in plan and UNDATED not in plan
