"""Check that the basket streams store one state row per shard of product pairs rather than one per pair."""

from tests.support import measured, sale, make_star, collect_sorted
from tests.test_pair_stream import make_basket_sales, reference_pair_counts
from tillsight.streaming import tallies
from tillsight.streaming.job import SALES
from tillsight.streaming.lift import BasketLift
from tillsight.streaming.pairs import BasketPairs

SALES_ROWS = make_basket_sales(
    {"wide": range(120), **{invoice: [0, 1] for invoice in range(9)}}
)


def test_lift_stream_state_updates_scale_linearly_with_input_rows(
    spark, warehouse, inbox, tmp_path
):
    job = BasketLift(spark, make_star(spark, SALES_ROWS), warehouse.root)
    with measured(spark, tmp_path) as metrics:
        inbox.deliver(SALES, SALES_ROWS).run(job)
    assert collect_sorted(
        job.result(), "co_occurrence_count", "support_a", "support_ab", "lift"
    ) == [(10, 1, 1, 1)]
    assert 0 < metrics["number of updated state rows"] < 3 * len(SALES_ROWS)


def test_pair_stream_counts_int64_boundary_keys_exactly_in_single_shard(
    spark, warehouse, inbox, tmp_path, monkeypatch
):
    monkeypatch.setattr(tallies, "PAIRS_PER_FOLD", 10)
    initial_rows = make_basket_sales(
        {"wide": [*range(40), -(2**63), 2**63 - 1], "narrow": [2**63 - 2, 2**63 - 1]}
    )
    late_rows = [
        sale(invoice="wide", product=2**63 - 2),
        sale(invoice="narrow", product=0),
        initial_rows[0],
    ]
    job = BasketPairs(spark, make_star(spark, initial_rows), warehouse.root)
    job.min_count, job.shards = 2, 1
    with measured(spark, tmp_path) as metrics:
        inbox.deliver(SALES, initial_rows).run(job)
    assert 0 < metrics["number of updated state rows"] < 2 * len(initial_rows)
    assert (
        collect_sorted(inbox.deliver(SALES, late_rows).run(job).result())
        == reference_pair_counts(initial_rows + late_rows, 2)
        != []
    )


def test_pair_stream_bounds_state_by_invoices_and_shards_and_emits_only_frequent_pairs(
    spark, warehouse, inbox, tmp_path
):
    class RecordingBasketPairs(BasketPairs):
        shards = 4

        def keep(self, frequent_df, updated_df, batch_id):
            emitted_counts.append(updated_df.count())
            super().keep(frequent_df, updated_df, batch_id)

    job = RecordingBasketPairs(spark, make_star(spark, SALES_ROWS), warehouse.root)
    emitted_counts = []
    with measured(spark, tmp_path) as metrics:
        inbox.deliver(SALES, SALES_ROWS).run(job)
    assert collect_sorted(job.result()) == reference_pair_counts(
        SALES_ROWS, 10
    ) and emitted_counts == [1]
    max_state_rows = 14  # 10 invoices + 4 shards
    assert 0 < metrics["number of updated state rows"] <= max_state_rows
