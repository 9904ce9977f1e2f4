"""Compare distributed ranks, running totals and quantiles with single-node reference implementations."""

import random
from decimal import Decimal
from fractions import Fraction

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import configured, collect_sorted
from tillsight.operators.joins import with_summary
from tillsight.operators.quantiles import quantile_bin, quantile_edges
from tillsight.operators.ranking import ordered_sample, with_rank, with_running_totals


@pytest.fixture
def lopsided(spark):
    """Skewed data with many ties, where one group holds most rows and spans many range partitions."""
    rng = random.Random(1)
    rows = [
        (key, rng.choice("aaaaaaabbc"), rng.choice([0, 0, rng.randint(-50, 50)]))
        for key in range(900)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.createDataFrame(rows, "key int, team string, value int")


@pytest.mark.parametrize("by", [[], ["team"]])
def test_running_totals_match_window_functions(lopsided, by):
    order_by = [F.desc("value"), "key"]
    window = Window.partitionBy(*by).orderBy(*order_by)
    expected = lopsided.select(
        "*", F.row_number().over(window), F.sum("value").over(window)
    )
    assert collect_sorted(
        with_running_totals(
            lopsided, by, order_by, {"place": F.lit(1), "sum": F.col("value")}
        )
    ) == collect_sorted(expected)


def test_ties_share_a_rank(lopsided):
    expected = lopsided.withColumn(
        "rank", F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    )
    assert collect_sorted(
        with_rank(lopsided, ["team"], "value", "rank"), *expected.columns
    ) == collect_sorted(expected)


def test_ordered_sample_filters_sorts_and_limits(spark):
    sample_df = ordered_sample(
        spark.range(10), [F.desc("id")], n=2, where=F.col("id") < 5
    )
    assert [row.id for row in sample_df.collect()] == [4, 3]


def reference_bin_edges(values, bins):
    sorted_values = sorted(map(Fraction, values))
    positions = (
        divmod(Fraction((len(values) - 1) * i, bins), 1) for i in range(bins + 1)
    )
    return sorted(
        {
            sorted_values[low]
            + (frac and frac * (sorted_values[low + 1] - sorted_values[low]))
            for low, frac in positions
        }
    )


@pytest.mark.parametrize("bins", [4, 5])
def test_quantile_edges_are_exact_across_distributions(spark, bins):
    rng = random.Random(bins)
    samplers = [
        lambda: Decimal(rng.choice([1, 1, 1, 2, 7])),
        lambda: Decimal(rng.randint(-3, 3)) / 1000,
        lambda: 10**20 + Decimal(rng.randint(0, 99)) / 1000,
        lambda: Decimal(int(rng.lognormvariate(10, 4))) * rng.choice([1, 1, -1]) / 1000,
    ]
    groups = [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 3, 6, 11, 12, 250)
    ]
    df = spark.createDataFrame(
        [(n, v) for n, values in enumerate(groups) for v in values],
        "n int, x decimal(28,3)",
    )
    actual = dict(collect_sorted(quantile_edges(df, ["x"], ["n"], bins)))
    assert actual == {
        n: reference_bin_edges(values, bins) for n, values in enumerate(groups)
    }


def test_quantile_bins_match_pandas_qcut(spark):
    rng = random.Random(3)
    values = sorted(int(rng.paretovariate(0.8)) for _ in range(503))
    df = spark.createDataFrame([(value,) for value in values], "x long")
    binned_df = with_summary(df, quantile_edges(df, ["x"])).select(
        "x", quantile_bin(F.col("x"), F.col("x_edges"))
    )
    assert collect_sorted(binned_df) == list(
        zip(values, pd.qcut(values, 5, duplicates="drop", labels=False))
    )
