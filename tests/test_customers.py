"""Example-based tests for RFM scores, customer segments and cohort retention."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import product

import pytest

from tests.support import FIRST_MONDAY, sale, make_star, collect_sorted
from tillsight.operators import rfm
from tillsight.plans import retention, segments


@pytest.mark.parametrize(
    ("values", "scores", "reversed_scores"),
    [
        ([1, 1, 1, 2, 2, 3, 4, 5, 8, 20], "1111124455", "5555542211"),
        ([1, 1, 1, 1, 1, 2, 3, 4, 5, 9], "1111113355", "5555553311"),
        ([1, 1, 1, 1, 1, 1, 1, 2, 3, 4], "1111111155", "5555555511"),
        ([10, 20, 30], "135", "531"),
        ([1] * 9 + [7], "3" * 10, "3" * 10),
    ],
)
def test_duplicate_quantile_edges_rescale_remaining_bins(
    spark, values, scores, reversed_scores
):
    sales = [
        sale(FIRST_MONDAY - timedelta(days=value), customer, quantity=value)
        for customer, value in enumerate(values)
    ]
    actual = collect_sorted(
        segments.fact_rfm(make_star(spark, sales)), "customer_key", "rfm_score"
    )
    assert [code for _, code in actual] == [
        f"{r}3{m}" for r, m in zip(reversed_scores, scores)
    ]


def test_assigns_first_matching_segment(spark):
    scores_df = spark.createDataFrame(
        list(product(range(1, 6), repeat=3)), list(rfm.SCORES)
    )
    segment_by_code = {
        f"{r}{f}{m}": segment
        for r, f, m, segment in rfm.rfm_segments(scores_df).collect()
    }
    assert [
        segment_by_code[code]
        for code in ("444", "244", "333", "134", "425", "222", "535")
    ] == list(rfm.SEGMENTS)
    assert [Counter(segment_by_code.values())[name] for name in rfm.SEGMENTS] == [
        8,
        8,
        19,
        6,
        20,
        8,
        56,
    ]


def test_monetary_is_scored_unrounded_and_stored_rounded_half_away_from_zero(spark):
    sales = [
        sale(customer=1, price="-0.005"),
        sale(customer=2, price="1.005"),
        sale(customer=3, price="1.006"),
    ]
    stored = collect_sorted(
        segments.rfm_load(spark, make_star(spark, sales)), "monetary", "m_score"
    )
    assert stored == [(Decimal("-0.01"), 1), (Decimal("1.01"), 3), (Decimal("1.01"), 5)]


def test_rfm_report_includes_segment_counts_and_watchlists(spark, small, warehouse):
    segments.rfm_report(spark, small, warehouse.root)
    report = warehouse.group("rfm_report").read()
    assert collect_sorted(report["segment_counts"]) == collect_sorted(
        segments.rfm_segment_counts(spark, small)
    )
    assert collect_sorted(report["watchlists"]) == collect_sorted(
        segments.rfm_customer_watchlists(spark, small)
    )


@pytest.mark.parametrize("folder", ["medium", "awkward"])
def test_approx_monetary_quantiles_misclassify_at_most_one_customer_per_edge(
    spark, request, folder
):
    source = request.getfixturevalue(folder)
    exact_df = segments.rfm_load(spark, source)
    approx_df = segments.rfm_scores_approx(spark, source)
    exact_columns = ("customer_key", "recency", "frequency", "r_score", "f_score")
    assert collect_sorted(approx_df, *exact_columns) == collect_sorted(
        exact_df, *exact_columns
    )
    assert (
        len(
            set(collect_sorted(approx_df, "customer_key", "m_score"))
            - set(collect_sorted(exact_df, "customer_key", "m_score"))
        )
        <= 4
    )
    scores_by_monetary = [
        score for _, score in collect_sorted(approx_df, "monetary", "m_score")
    ]
    assert scores_by_monetary == sorted(scores_by_monetary)


@pytest.fixture
def three_customers(spark):
    sales = [
        *(sale(day, customer=1) for day in ("2020-12-31", "2021-01-01", "2021-03-15")),
        *[sale("2020-12-05", customer=2)] * 2,
        sale("2021-02-01", customer=2, quantity=-1),
        sale("2020-11-20", customer=3, quantity=-1),
        sale("2021-01-10", customer=3),
        sale("2020-12-06", customer=None),
    ]
    return make_star(spark, sales)


def test_retention_excludes_returns_and_anonymous_sales(spark, three_customers):
    december = date(2020, 12, 1)
    january = date(2021, 1, 1)
    assert collect_sorted(retention.cohort_retention_load(spark, three_customers)) == [
        (december, 0, 2, 2, 100),
        (december, 1, 1, 2, 50),
        (december, 3, 1, 2, 50),
        (january, 0, 1, 1, 100),
    ]


def test_cohort_matrix_has_one_column_per_observed_period(
    spark, three_customers, warehouse
):
    retention.cohort_retention_matrix(spark, three_customers, warehouse.root)
    report = warehouse.group("cohort_report").read()
    assert report["matrix"].columns == [
        "cohort_month",
        "customers_initial",
        "period_0",
        "period_1",
        "period_3",
    ]
    assert [row[1:] for row in collect_sorted(report["matrix"])] == [
        (2, 100, 50, 50),
        (1, 100, None, None),
    ]
    assert collect_sorted(report["cohort_sizes"]) == [
        (date(2020, 12, 1), 2),
        (date(2021, 1, 1), 1),
    ]
    buyer_matrix = collect_sorted(retention.cohort_buyer_matrix(spark, three_customers))
    assert [row[2:] for row in buyer_matrix] == [(2, 1, 1), (1, None, None)]


def test_censored_customer_is_not_counted_as_churned(spark):
    purchase_days = {1: [0, 10, 12], 2: [0, 30], 3: [0], 4: [15]}
    sales = [
        sale(FIRST_MONDAY + timedelta(days=day), customer)
        for customer, days in purchase_days.items()
        for day in days
    ]
    curve_df = retention.second_purchase_curve(spark, make_star(spark, sales))
    assert collect_sorted(curve_df) == [(10, 4, 1, 0.25), (30, 2, 1, 0.625)]
