"""Tests for graph operators on challenging topologies and on the co-purchase graph."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.support import run_sql, make_star, collect_sorted
from tillsight.operators import graphs
from tillsight.plans import affinity, affinity_sql, catalogue

EDGE_SCHEMA = "a long, b long, weight double"


def group_nodes_by_label(labels):
    return {
        frozenset(node for node, node_label in labels if node_label == label)
        for _, label in labels
    }


def test_connected_components_handles_long_chains(spark):
    shuffled = random.Random(2).sample(range(1000, 1200), 200)
    chains = [list(range(300)), shuffled, [-7, 5000]]
    edges = spark.createDataFrame(
        [edge for chain in chains for edge in pairwise(chain)] + [(9, 9)],
        "a long, b long",
    )
    assert group_nodes_by_label(
        collect_sorted(graphs.connected_components(edges))
    ) == set(map(frozenset, chains))


def test_variant_families_link_transitively_by_code_stem_and_description(spark):
    products = [
        (5, "1000A", "JUG"),
        (4, "1000B", "RED CUP"),
        (3, "2000", "cup"),
        (2, None, None),
        (1, None, None),
    ]
    families = catalogue.variant_families(spark, make_star(spark, dim_product=products))
    assert collect_sorted(families) == [
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
    ]


def test_page_rank_matches_exact_solution_with_salted_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "EDGES_PER_SALT", 7)
    hub = [(0, leaf, float(leaf)) for leaf in range(1, 40)]
    chain = [(a, b, 1.0) for a, b in pairwise(range(40, 70))]
    weights = np.zeros((70, 70))
    for a, b, weight in hub + chain:
        weights[a, b] = weights[b, a] = weight
    expected = np.linalg.solve(
        np.eye(70) - 0.85 * weights / weights.sum(axis=0), np.full(70, 0.15 / 70)
    )
    scores = collect_sorted(
        graphs.page_rank(spark.createDataFrame(hub + chain, EDGE_SCHEMA)),
        "node",
        "score",
    )
    assert [score for _, score in scores] == pytest.approx(expected, rel=1e-8)


def test_communities_separate_weakly_linked_cliques(spark):
    cliques = [range(start, start + 6) for start in range(0, 30, 6)]
    edges = [(a, b, 5.0) for clique in cliques for a, b in combinations(clique, 2)] + [
        (5, 6, 1.0),
        (11, 12, 1.0),
    ]
    labels = collect_sorted(
        graphs.detect_communities(spark.createDataFrame(edges, EDGE_SCHEMA)),
        "node",
        "community",
    )
    assert group_nodes_by_label(labels) == set(map(frozenset, cliques))


def test_communities_merge_across_levels_while_modularity_improves(spark):
    ring = [(node, (node + 1) % 900, 1.0) for node in range(900)]
    groups = group_nodes_by_label(
        collect_sorted(
            graphs.detect_communities(spark.createDataFrame(ring, EDGE_SCHEMA), 0.01),
            "node",
            "community",
        )
    )
    internal_edge_fraction = (
        sum(any(a in group and b in group for group in groups) for a, b, _ in ring)
        / 900
    )
    max_modularity = 1 - 2 / 30
    assert (
        internal_edge_fraction - sum((len(group) / 900) ** 2 for group in groups)
        > max_modularity - 0.02
    )


def test_product_communities_have_high_modularity(spark, medium):
    rows = affinity.product_communities(spark, medium).collect()
    edges = run_sql(
        medium, f"FROM ({affinity_sql.ASSOCIATION_RULES}) WHERE lift >= 2"
    ).to_pandas()
    assert {row.item: row.links for row in rows} == Counter(edges.antecedent)

    community_by_item = {row.item: row.community for row in rows}
    for group in group_nodes_by_label(community_by_item.items()):
        assert {
            (row.community, row.community_size) for row in rows if row.item in group
        } == {(min(group), len(group))}
    weights = edges.lift / edges.lift.sum()
    src_community = edges.antecedent.map(community_by_item)
    assert (
        weights[src_community == edges.consequent.map(community_by_item)].sum()
        - (weights.groupby(src_community).sum() ** 2).sum()
        > 0.5
    )


def test_each_linked_item_gets_one_community_on_edge_case_data(spark, awkward):
    rows = affinity.product_communities(spark, awkward, min_lift=1.2).collect()
    edges = run_sql(
        awkward, f"FROM ({affinity_sql.ASSOCIATION_RULES}) WHERE lift >= 1.2"
    ).to_pandas()
    assert rows and sorted(row[:2] for row in rows) == sorted(
        Counter(edges.antecedent).items()
    )
    assert {row.community: row.community_size for row in rows} == Counter(
        row.community for row in rows
    )


@pytest.mark.parametrize(
    "job", [affinity.product_communities, affinity.heavy_pairs_approx]
)
def test_returns_no_rows_without_baskets(spark, blank, job):
    assert job(spark, blank).collect() == []
