"""Check that bucketed dimensions match their source and are joined without being shuffled."""

from datetime import date

import pytest

from tests.support import (
    FIRST_MONDAY,
    configured,
    measured,
    sale,
    make_star,
    collect_sorted,
    week_start,
)
from tillsight import Star, open_star
from tillsight.plans import incremental, segments
from tillsight.plans.stored_facts import dimension_layout_build
from tillsight.sources.warehouse import LoadError


def test_appends_new_members_and_rewrites_dimension_only_on_other_changes(
    spark, warehouse
):
    def build_and_verify_layout(customers, products, **options):
        star = make_star(spark, dim_customer=customers, dim_product=products)
        counts = collect_sorted(
            dimension_layout_build(spark, star, warehouse.root, **options)
        )
        stored = open_star(spark, warehouse.root)
        assert (collect_sorted(stored.customers), collect_sorted(stored.products)) == (
            customers,
            products,
        )
        return (
            [row[1:] for row in counts],
            set(stored.customers.inputFiles()),
            set(stored.products.inputFiles()),
        )

    customers = [(1, "1"), (2, None)]
    products = [(1, "A", None), (2, "B", "BOWL")]
    _, customer_files, product_files = build_and_verify_layout(
        customers, products, buckets=2
    )
    counts, files_after_append, files_after_rewrite = build_and_verify_layout(
        [*customers, (3, "3")], [(1, "A", "APRON")]
    )
    assert (
        counts == [(3, 1, 0, 0), (1, 0, 1, 1)]
        and files_after_append > customer_files
        and not files_after_rewrite & product_files
    )
    counts, rebucketed_files, _ = build_and_verify_layout(
        [*customers, (3, "3")], [(1, "A", "APRON")], buckets=1
    )
    assert counts == [(3, 0, 0, 0), (1, 0, 0, 0)] and len(rebucketed_files) == 1


def test_rejects_dimensions_maintained_from_export_files(spark, warehouse):
    star = make_star(spark, [sale()])
    warehouse.table("dim_product").append(star.products, batch=0)
    with pytest.raises(LoadError, match="kept up from export files"):
        dimension_layout_build(spark, star, warehouse.root)
    assert warehouse.table("dim_customer").last_load is None


def test_merge_and_full_load_do_not_shuffle_customer_dimension(
    spark, warehouse, tmp_path
):
    customers_df = spark.range(5000).selectExpr(
        "id AS customer_key", "string(id) AS customer_id"
    )
    sales = [
        sale(),
        sale(customer=-1),
        sale(date(2021, 1, 5), customer=2),
        sale(week_start(1), customer=7, quantity=50),
    ]
    sources = [Star.of({"dim_customer": customers_df}), make_star(spark, sales)]
    dimension_layout_build(spark, sources, warehouse.root)
    star = open_star(spark, [warehouse.root, *sources])
    incremental.merge_rfm(warehouse, star, FIRST_MONDAY)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark, tmp_path
    ) as metrics:
        incremental.merge_rfm(warehouse, star, week_start(1))
        scores = collect_sorted(segments.rfm_load(spark, star))
    assert metrics["shuffle records written"] < 500
    assert collect_sorted(warehouse.table("fact_rfm").read()) == scores and [
        row[0] for row in scores
    ] == [1, 2, 7]
