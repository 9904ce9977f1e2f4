"""Test k-means and tournament-based centroid assignment against a brute-force nearest-centroid search."""

import hashlib
import random
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_corpus, sort_rows, run_corpus_sql
from tests.support import assert_tables_equal, collect_sorted
from tillsight.llm import jobs, jobs_sql
from tillsight.llm.centroids import (
    Bisectors,
    CentroidAssigner,
    assign_to_centroids,
    cluster_summary,
    fit_centroids,
    refine_centroids,
)

VECTOR_SCHEMA = "vec_id long, vector array<long>"
POINTS_STRATEGY = st.lists(
    st.lists(st.integers(-2, 2), min_size=3, max_size=3), min_size=1, max_size=12
)


def find_nearest_centroid(vector, centroids):
    distances = [
        sum((x - c) ** 2 for x, c in zip(vector, centroid)) for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(rows, k, passes):
    def init_sort_key(row):
        return (
            row[0] is None,
            hashlib.sha256(f"0:{row[0]}".encode()).hexdigest(),
            row[1],
        )

    centroids = [vector for _, vector in sorted(rows, key=init_sort_key)[:k]]
    for _ in range(passes):
        assignments = [
            find_nearest_centroid(vector, centroids)[0] for _, vector in rows
        ]
        for cluster_id in set(assignments):
            members = [
                vector
                for (_, vector), assigned_id in zip(rows, assignments)
                if assigned_id == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    return centroids


def assert_matches_reference(spark, rows, k, unusable=()):
    vectors = make_corpus(spark, [*rows, *unusable], VECTOR_SCHEMA)
    expected_centroids = reference_kmeans(rows, k, passes=3)
    centroids = fit_centroids(vectors, len(rows[0][1]), k, passes=3)
    assert centroids.tolist() == expected_centroids
    expected_assignments = sort_rows(
        (vec_id, *find_nearest_centroid(vector, expected_centroids))
        for vec_id, vector in rows
    )
    assert (
        collect_sorted(assign_to_centroids(vectors, centroids)) == expected_assignments
    )


@settings(max_examples=300, deadline=None, database=None)
@given(POINTS_STRATEGY, POINTS_STRATEGY)
def test_bisectors_find_nearest_centroid_and_break_ties_by_lowest_index(
    points, centroids
):
    assignments = Bisectors.of(np.array(centroids)).winners(np.array(points))
    assert assignments.tolist() == [
        find_nearest_centroid(point, centroids)[0] for point in points
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    POINTS_STRATEGY, POINTS_STRATEGY, st.integers(0, 100), st.sampled_from([1, 2**40])
)
def test_assigner_respects_component_limit_and_finds_nearest_centroid(
    points, centroids, max_components, scale
):
    with patch("tillsight.llm.centroids.MAX_NORMAL_COMPONENTS", max_components):
        assigner = CentroidAssigner(scale * np.array(centroids))
    assert (
        sum(normals.size for _, group in assigner.heats for normals in group.normals)
        <= max_components
    )
    assignments = assigner.winners(scale * np.array(points, object))
    assert assignments.tolist() == [
        find_nearest_centroid(point, centroids)[0] for point in points
    ]


def test_assigns_vectors_across_multiple_centroid_groups(spark):
    rng = np.random.default_rng(5)
    centroids = rng.integers(-3, 3, (6000, 4))
    points = rng.integers(-4, 4, (40, 4)).tolist()
    assert len(CentroidAssigner(centroids).heats) > 1
    assigned_df = assign_to_centroids(
        make_corpus(spark, list(enumerate(points)), VECTOR_SCHEMA).coalesce(2),
        centroids,
    )
    assert collect_sorted(assigned_df) == [
        (vec_id, *find_nearest_centroid(point, centroids.tolist()))
        for vec_id, point in enumerate(points)
    ]


def test_kmeans_matches_reference_on_skewed_data(spark):
    rng = random.Random(12)
    rows = [
        (n, [-3] * 5 if n % 3 == 0 else [rng.randint(-20, 9) for _ in range(5)])
        for n in range(1800)
    ]
    assert_matches_reference(spark, rows, k=12)


def test_handles_edge_case_rows_and_fewer_vectors_than_centroids(spark):
    rows = [(1, [0, 1]), (1, [0, 1]), (2, [5, 5]), (2, [-4, 5]), (None, [9, 9])]
    assert_matches_reference(
        spark,
        rows,
        k=8,
        unusable=[(3, None), (4, [1, None]), (5, []), (6, [1] * 50_000)],
    )


def test_sums_and_projections_do_not_overflow_int64(spark):
    assert_matches_reference(
        spark, [(n, [2**62 + n * n, -(2**62) - 7 * n]) for n in range(40)], k=4
    )


def test_empty_cluster_keeps_its_centroid_and_appears_in_summary(spark):
    vectors = make_corpus(spark, [(n, [4, -4]) for n in range(3)], VECTOR_SCHEMA)
    centroids = fit_centroids(vectors, 2, k=2, passes=2)
    summary_df = cluster_summary(assign_to_centroids(vectors, centroids), centroids)
    assert collect_sorted(summary_df) == [(0, [4, -4], 3, 0), (1, [4, -4], 0, 0)]


def test_empty_input_returns_no_rows_and_too_many_centroids_raises(spark, tmp_path):
    make_corpus(spark, [], "vec_id long, embedding array<float>").write.parquet(
        str(tmp_path / "embeddings")
    )
    assert jobs.vector_clusters(spark, str(tmp_path)).collect() == []
    with pytest.raises(ValueError, match="centroids may have"):
        jobs.vector_clusters(spark, str(tmp_path), k=100_000)


def test_job_matches_reference_sql(spark, medium):
    assert_tables_equal(
        jobs.vector_clusters(spark, medium).toArrow(),
        run_corpus_sql(medium, jobs_sql.VECTOR_CLUSTERS),
    )


def test_refine_starts_from_initial_centroids_and_stops_at_convergence(spark):
    vectors = spark.createDataFrame(
        [(n, [n]) for n in (0, 2, 4, 10, 13)], "vec_id long, vector array<long>"
    )
    initial_centroids = np.array([[2], [0], [99]])
    assert refine_centroids(vectors, initial_centroids, 1).tolist() == [[7], [0], [99]]
    assert refine_centroids(vectors, initial_centroids, 10**6).tolist() == [
        [11],
        [2],
        [99],
    ]
    assert (
        refine_centroids(vectors.limit(0), initial_centroids, 10**6).tolist()
        == initial_centroids.tolist()
        == [[2], [0], [99]]
    )
