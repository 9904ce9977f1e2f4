"""Check pair and itemset counts against brute force, especially for baskets too large to expand into pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import run_sql, sale, make_star, collect_sorted
from tillsight.operators import itemsets, pairing
from tillsight.plans import affinity
from tillsight.sources.scratch import materialize
from tillsight.streaming import results_sql


def sales_from_baskets(baskets):
    return [
        sale(invoice=str(basket_id), product=item)
        for basket_id, items in enumerate(baskets)
        for item in items
    ]


def count_itemsets(baskets, size=2):
    return Counter(
        subset for items in baskets for subset in combinations(sorted(set(items)), size)
    )


@pytest.fixture(scope="module")
def contents():
    rng = random.Random(5)
    sizes = [rng.choice([1, 2, 3, 4, 6, 9, 15, 30]) for _ in range(130)]
    return [
        rng.choices(range(1, 25), [1 / item for item in range(1, 25)], k=size)
        for size in sizes
    ] + [[3] * 40]


def test_counts_only_multi_item_baskets_with_an_invoice(spark):
    sales = sales_from_baskets(
        [[1, 2]] * 10 + [[1, 3]] * 9 + [[2, 3]] + [[1]] * 5 + [[1, 1]]
    )
    sales += [sale(invoice=None, product=1), sale(invoice=None, product=2)]
    (pair,) = affinity.basket_pairs_export(spark, make_star(spark, sales)).collect()
    assert pair[:6] == ("10001 - ARTICLE 1", "10002 - ARTICLE 2", 10, 0.95, 0.55, 0.5)
    assert pair.lift == pytest.approx(0.956938)


def test_classifies_variants_by_long_code_stem_or_base_words(spark):
    cases = [
        (("10001a", "OAK TRAY"), ("10001BL", "PINE BOX"), "Variant"),
        (("10002", "RED TEA POT"), ("10003", "POT TEA LARGE"), "Variant"),
        (("10004", "RED"), ("10005", "BLUE"), "Cross-Category"),
        (("10006", "S/4 MUGS"), ("10007", "S/6 MUGS"), "Cross-Category"),
        (("10008", None), ("10009", None), "Variant"),
        (("123A", "CUP"), ("123B", "PLATE"), "Cross-Category"),
    ]
    products = [
        (2 * i + side, *case[side]) for i, case in enumerate(cases) for side in (0, 1)
    ]
    sales = sales_from_baskets([[2 * i, 2 * i + 1] for i in range(len(cases))] * 10)
    actual = collect_sorted(
        affinity.basket_pairs(make_star(spark, sales, dim_product=products)),
        "product_a",
        "pair_type",
    )
    assert [pair_type for _, pair_type in actual] == [case[2] for case in cases]


def test_each_export_has_one_pair_type_sorted_by_descending_lift(
    spark, awkward, warehouse
):
    affinity.basket_pairs_export(spark, awkward, warehouse.root)
    for pair_type, name in affinity.PAIR_EXPORTS.items():
        rows = warehouse.export(name).read().collect()
        assert {row.pair_type for row in rows} == {pair_type}
        assert [row.lift for row in rows] == sorted(
            (row.lift for row in rows), reverse=True
        )


def test_tiled_pairs_emits_each_pair_once(spark):
    members_df = materialize(
        spark.range(60).select(
            (F.col("id") >= 57).alias("team"), F.col("id").alias("member")
        )
    )
    expected = [*combinations(range(57), 2), *combinations(range(57, 60), 2)]
    assert (
        collect_sorted(pairing.tiled_pairs(members_df, ["team"], "member", side=7))
        == expected
    )


def test_heavy_pairs_approximate_exact_counts_on_edge_case_data(spark, awkward):
    exact = run_sql(awkward, results_sql.PAIR_COUNTS).to_pylist()
    approx = {
        (a, b): count
        for a, b, count in affinity.heavy_pairs_approx(spark, awkward).collect()
    }
    assert exact and all(
        0 <= n - approx[a, b] <= 2 for a, b, n in map(dict.values, exact)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.integers(0, 7), min_size=2).map(sorted), min_size=1, max_size=60
    ),
    st.fractions(0, 1, max_denominator=20),
    st.integers(1, 100),
)
def test_lossy_counting_undercount_is_within_error_bound(contents, error_rate, window):
    batches = pa.table({"items": contents}).to_batches(max_chunksize=25)
    rows = (
        row.values()
        for batch in itemsets.lossy_pair_counts(batches, error_rate, window)
        for row in batch.to_pylist()
    )
    approx = Counter({(a, b): count for a, b, count in rows})
    exact = count_itemsets(contents)
    assert all(
        0 <= exact[pair] - approx[pair] <= error_rate * len(contents)
        for pair in exact | approx
    )


def test_lossy_counting_prunes_infrequent_pairs():
    baskets = [[0, 1]] * 100 + [[item, item + 1] for item in range(2, 200)]
    (batch,) = itemsets.lossy_pair_counts(
        pa.table({"items": baskets}).to_batches(), Fraction(1, 100)
    )
    assert batch.to_pylist() == [
        {"item_id_a": 0, "item_id_b": 1, "co_occurrence_count": 100}
    ]
