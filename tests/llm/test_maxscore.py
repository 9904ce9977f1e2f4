"""Test MaxScore top-k search against brute-force scoring of every query-vector pair."""

import math
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import make_corpus, generate_text, run_corpus_sql
from tests.support import assert_tables_equal, measured, collect_sorted
from tillsight.llm import jobs, jobs_sql, maxscore
from tillsight.llm.maxscore import PostingList, search_shard, top_k_search
from tillsight.llm.vectors import quantise
from tillsight.sources.scratch import materialize

DENSE = "vec_id long, vector array<long>"
SPARSE = "vec_id long, vector map<string, int>"


def reference_top_k(rows, queries, k, skip_own=True):
    def to_sparse(vector):
        return vector if isinstance(vector, dict) else dict(enumerate(vector))

    def dot_product(left, right):
        return sum(
            (weight or 0) * (right.get(term) or 0) for term, weight in left.items()
        )

    for query_id, query in sorted(queries):
        candidates = [row for row in rows if not (skip_own and row[0] == query_id)]
        ranked = sorted(
            (-dot_product(to_sparse(query), to_sparse(vector)), vec_id)
            for vec_id, vector in candidates
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


def make_shard(rows):
    ids, vectors = zip(*rows)
    return pa.table({"vec_id": ids, "vector": pa.array(vectors, pa.list_(pa.int64()))})


def assert_shard_matches_reference(rows, queries, k):
    actual = zip(
        *search_shard(make_shard(rows), make_shard(queries), k, skip_own=True)
        .to_pydict()
        .values()
    )
    assert list(actual) == [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in reference_top_k(rows, queries, k)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-3, 3) | st.just(40), max_size=6), min_size=1, max_size=40
    ),
    st.integers(1, 4),
)
def test_shard_search_is_exact_with_ties_negative_weights_and_ragged_vectors(
    vectors, k
):
    rows = list(enumerate(vectors))[::-1]
    for share in (maxscore.NON_ESSENTIAL_SHARE, 1):
        with patch.multiple(
            maxscore, FIRST_SEGMENT_ROWS=2, SEGMENT_GROWTH=2, NON_ESSENTIAL_SHARE=share
        ):
            assert_shard_matches_reference(rows, rows[::3], k)


def test_non_essential_lists_are_only_probed_for_competitive_rows(monkeypatch):
    read_counts = Counter()
    original_traverse = PostingList.traverse
    original_probe = PostingList.probe

    def counting_traverse(postings, scores, factor):
        read_counts["traversed"] += len(postings.rows)
        original_traverse(postings, scores, factor)

    def counting_probe(postings, rows):
        read_counts["probed"] += len(rows)
        return original_probe(postings, rows)

    monkeypatch.setattr(PostingList, "traverse", counting_traverse)
    monkeypatch.setattr(PostingList, "probe", counting_probe)
    decaying_vectors = (
        np.random.default_rng(0).normal(size=(3000, 32)) * 10_000 * 0.8 ** np.arange(32)
    )
    rows = list(enumerate(decaying_vectors.astype(int).tolist()))
    assert_shard_matches_reference(rows, rows[:10], 10)
    assert (
        0
        < read_counts["probed"]
        < read_counts["traversed"]
        < 10 * decaying_vectors.size / 3
    )


def test_search_matches_reference_across_many_shards_and_blocks_on_skewed_data(spark):
    rng = random.Random(11)
    rows = [
        (n, [9] * 8 if n % 3 == 0 else [rng.randint(-9, 9) for _ in range(8)])
        for n in range(-50, 550)
    ]
    result_df = top_k_search(
        make_corpus(spark, rows, DENSE),
        make_corpus(spark, rows[::2], DENSE),
        postings_per_task=1200,
    )
    assert collect_sorted(result_df) == list(reference_top_k(rows, rows[::2], 10))
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert (
        "WindowGroupLimit" in plan
        and "Broadcast" not in plan
        and "Cartesian" not in plan
    )
    assert "hashpartitioning(tile" not in plan


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.lists(st.integers(-2, 2), max_size=3), min_size=1),
    st.integers(-4, 4),
    st.integers(0, 20),
)
def test_shard_search_returns_only_rows_beating_threshold_by_score_then_id(
    vectors, threshold_score, threshold_id
):
    rows = list(enumerate(vectors))
    queries = [(0, [1, -1, 2])]
    queries_with_threshold = make_shard(queries).append_column(
        "bar", [[{"score": threshold_score, "vec_id": threshold_id}]]
    )
    with patch.multiple(maxscore, FIRST_SEGMENT_ROWS=2, SEGMENT_GROWTH=2):
        actual = search_shard(
            make_shard(rows), queries_with_threshold, 3, skip_own=True
        )
    expected = [
        row[2]
        for row in reference_top_k(rows, queries, 3)
        if (-row[3], row[2]) < (-threshold_score, threshold_id)
    ]
    assert actual["vec_id"].to_pylist() == expected


def test_later_rounds_shuffle_only_a_fraction_of_per_shard_top_k(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    rows = list(
        enumerate(np.random.default_rng(1).integers(-99, 99, (2000, 4)).tolist())
    )
    vectors = materialize(make_corpus(spark, rows, DENSE))
    queries = make_corpus(spark, rows[:40], DENSE)
    num_shards = 48
    with measured(spark, tmp_path) as metrics:
        actual = collect_sorted(
            top_k_search(
                vectors, queries, postings_per_task=5 * len(rows) // num_shards + 1
            )
        )
    assert actual == list(reference_top_k(rows, rows[:40], 10))
    num_merged_records = (
        metrics["shuffle records written"] - len(rows) - num_shards * 40
    )
    assert num_merged_records < num_shards * len(actual) / 3


def test_search_supports_sparse_word_count_vectors(spark):
    rows = [(n, dict(Counter(generate_text(n, n % 60).split()))) for n in range(300)]
    queries = [
        (1, dict(Counter(generate_text(77, 9).split()))),
        (2, {"unheard": 5}),
        (3, {"the": -1, "of": 2}),
    ]
    result_df = top_k_search(
        make_corpus(spark, rows, SPARSE),
        make_corpus(spark, queries, SPARSE),
        k=5,
        skip_own=False,
    )
    assert collect_sorted(result_df) == list(
        reference_top_k(rows, queries, 5, skip_own=False)
    )


def test_search_handles_edge_case_rows_and_empty_inputs(spark):
    valid_rows = [(1, [2, None, 1]), (2, []), (3, [1] * 50_000), (4, [-7]), (4, [-7])]
    vectors = make_corpus(spark, [*valid_rows, (5, None), (None, [99])], DENSE)
    assert collect_sorted(top_k_search(vectors, vectors)) == list(
        reference_top_k(valid_rows, valid_rows[:4], 10)
    )
    assert (
        top_k_search(vectors.limit(0), vectors).collect()
        == top_k_search(vectors, vectors.limit(0)).collect()
        == []
    )


def test_dot_products_do_not_overflow_int64():
    rows = [(n, [2**40 + n, -(2**40)]) for n in range(1, 60)]
    assert_shard_matches_reference(
        [*rows, (60, [-(2**40), 0])], [(0, [2**30, 2**30])], 3
    )


def test_quantise_rounds_down_and_drops_invalid_embeddings(spark):
    invalid_embeddings = [
        None,
        [0.5, None],
        [math.nan, 0.0],
        [math.inf, 0.0],
        [0.0, -math.inf],
    ]
    rows = [(0, [0.26, -0.26]), (1, []), *enumerate(invalid_embeddings, start=2)]
    embeddings = make_corpus(spark, rows, "vec_id long, embedding array<float>")
    assert collect_sorted(quantise(embeddings, 4)) == [(0, [1, -2]), (1, [])]
    assert collect_sorted(quantise(embeddings, 4, dimensions=2)) == [(0, [1, -2])]


def test_job_matches_reference_sql(spark, medium):
    assert_tables_equal(
        jobs.nearest_vectors(spark, medium).toArrow(),
        run_corpus_sql(medium, jobs_sql.NEAREST_VECTORS),
    )
