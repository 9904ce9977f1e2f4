"""Tests that shuffle volume in basket jobs scales with the number of sales rows, not the number of item pairs."""

from contextlib import contextmanager

import pytest

from tests.support import measured, make_star, collect_sorted
from tests.test_baskets import sales_from_baskets
from tillsight.plans import affinity, tuning

SALES_ROWS = sales_from_baskets(
    [range(400), *[[0, 1]] * 9, *[[2, 3]] * 9, *[[4, 5]] * 9]
)


@contextmanager
def few_rows_shuffled(spark, folder):
    with measured(spark, folder) as metrics:
        yield
    assert 0 < metrics["shuffle records written"] < 50 * len(SALES_ROWS)


def test_basket_pairs_are_counted_without_shuffling_every_pair(spark, tmp_path):
    with few_rows_shuffled(spark, tmp_path):
        assert (
            collect_sorted(
                affinity.basket_pairs(make_star(spark, SALES_ROWS)),
                "co_occurrence_count",
            )
            == [(10,)] * 3
        )


def test_settings_impact_report_shuffles_few_rows(spark, tmp_path):
    with few_rows_shuffled(spark, tmp_path):
        report = tuning.settings_impact_report(
            spark, make_star(spark, SALES_ROWS)
        ).filter("metric LIKE '%pairs'")
        assert collect_sorted(report.groupBy().sum("default_value", "tuned_value")) == [
            (3, 3)
        ]


def test_centrality_shuffles_few_rows(spark, tmp_path):
    with few_rows_shuffled(spark, tmp_path):
        scores = [
            row.score
            for row in affinity.product_centrality(
                spark, make_star(spark, SALES_ROWS)
            ).collect()
        ]
    assert scores == pytest.approx([1 / 6] * 6)


def test_communities_shuffle_few_rows(spark, tmp_path):
    with few_rows_shuffled(spark, tmp_path):
        item_degrees = collect_sorted(
            affinity.product_communities(spark, make_star(spark, SALES_ROWS)),
            "item",
            "links",
        )
    assert item_degrees == [(f"1000{key} - ARTICLE {key}", 1) for key in range(6)]
