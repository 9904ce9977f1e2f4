"""Check that graph algorithms shuffle edges a fixed number of times, regardless of iteration count."""

from itertools import combinations

import pytest

from tests.support import configured, measured, collect_sorted
from tests.test_graphs import EDGE_SCHEMA
from tillsight.operators import graphs

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_page_rank_does_not_reshuffle_edges_each_iteration(spark, tmp_path):
    edges = [(a, b, 1.0) for a, b in combinations(range(200), 2)]
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        scores = [
            row.score
            for row in graphs.page_rank(
                spark.createDataFrame(edges, EDGE_SCHEMA)
            ).collect()
        ]
    assert scores == pytest.approx([1 / 200] * 200)
    assert 0 < metrics["shuffle records written"] < 7 * len(edges)


def test_community_detection_pass_shuffles_only_candidate_moves(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 40)
    monkeypatch.setattr(graphs, "PATIENCE", 1)
    edges = [
        (a, b, 1.0)
        for start in (0, 100)
        for a, b in combinations(range(start, start + 100), 2)
    ]
    with configured(spark, NO_BROADCAST_CONF), measured(spark, tmp_path) as metrics:
        assignments = collect_sorted(
            graphs.detect_communities(
                spark.createDataFrame(edges, EDGE_SCHEMA), tolerance=1
            )
        )
    assert [row[:2] for row in assignments] == [(node, 99) for node in range(200)]
    assert all(node // 100 == community // 100 for node, _, community in assignments)
    assert len({community for *_, community in assignments}) < 100
    assert 0 < metrics["shuffle records written"] < 10 * len(edges)
