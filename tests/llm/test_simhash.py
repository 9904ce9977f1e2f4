"""Check SimHash fingerprints and near-duplicate groups against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sort_rows,
    generate_text,
    read_parquet_rows,
    table,
    split_on_whitespace,
)
from tests.support import collect_sorted
from tillsight.llm import jobs
from tillsight.llm.pigeonring import (
    MAX_BUCKET_SIZE,
    find_connecting_edges,
    build_ring_probes,
    filter_by_prefix_thresholds,
)
from tillsight.llm.simhash import drop_near_duplicates, find_near_duplicate_groups


def reference_simhash(text):
    words = split_on_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(nodes, edges):
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            smaller, larger = sorted(
                (component_by_node[a], component_by_node[b]), key=len
            )
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in component_by_node.items()}


def reference_hamming_groups(fingerprints, max_distance):
    return reference_components(
        fingerprints,
        (
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if (a ^ b).bit_count() <= max_distance
        ),
    )


def reference_near_duplicates(rows):
    hashed_rows = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    group_by_fingerprint = reference_hamming_groups(
        {fingerprint for _, fingerprint in hashed_rows}, 2
    )
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        min_id_by_group.setdefault(group_by_fingerprint[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, min_id_by_group.get(group_by_fingerprint[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    )


def passes_probe(diff_mask, probe):
    return (
        not diff_mask & probe.equal
        and len(filter_by_prefix_thresholds(np.array([diff_mask], np.uint64), probe))
        == 1
    )


def test_every_two_bit_difference_passes_at_least_one_probe():
    probes = build_ring_probes(2)
    assert len(probes) == 18 and min(probe.equal.bit_count() for probe in probes) >= 42
    assert all(
        any(passes_probe(1 << a | 1 << b, probe) for probe in probes)
        for a, b in combinations(range(64), 2)
    )


@settings(deadline=None)
@given(st.sets(st.integers(0, 63), max_size=7), st.integers(0, 2**64 - 1))
def test_probes_have_no_false_negatives_for_any_distance_or_equal_bit_mask(
    bits, equal_mask
):
    diff_mask = sum(1 << bit for bit in bits)
    assert any(
        passes_probe(diff_mask, probe)
        for probe in build_ring_probes(len(bits), equal_mask & ~diff_mask)
    )


def test_prefix_filter_prunes_most_random_collisions():
    noise = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    assert all(
        len(filter_by_prefix_thresholds(noise & ~np.uint64(probe.equal), probe)) < 200
        for probe in build_ring_probes(2)
    )


@pytest.mark.parametrize("distance", [0, 2, 3])
def test_edges_preserve_connected_components_with_oversized_buckets(spark, distance):
    rng = random.Random(4)
    centre = rng.getrandbits(64) | 1 << 63
    fingerprints = {centre ^ rng.getrandbits(20) for _ in range(6 * MAX_BUCKET_SIZE)}
    fingerprints |= {
        centre ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(500)
    }
    fingerprints |= {2**length - 1 for length in range(0, 65, 2)}
    signed_fingerprints = (
        np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    )
    edges = find_connecting_edges(
        table(spark, zip(signed_fingerprints), "fingerprint long"), distance
    ).collect()
    assert reference_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == reference_hamming_groups(fingerprints, distance)
    assert len(edges) < len(build_ring_probes(distance)) * len(fingerprints)


@pytest.fixture(scope="module")
def rows():
    edited_rows = [
        (n, generate_text(n % 4, 1500).replace("the", "a", n // 4)) for n in range(40)
    ]
    return [
        *edited_rows,
        (50, generate_text(0, 1500).upper()),
        (51, generate_text(9, 30_000)),
        (52, "a b c d"),
        *EDGE_CASE_ROWS,
    ]


def test_groups_match_brute_force_on_edge_cases(spark, rows):
    actual = [
        (n, fingerprint % 2**64, min_id)
        for n, fingerprint, min_id in find_near_duplicate_groups(
            make_corpus(spark, rows)
        ).collect()
    ]
    assert sort_rows(actual) == reference_near_duplicates(rows)
    assert len({fingerprint for _, fingerprint, min_id in actual if min_id == 0}) > 1


def test_deduplication_keeps_exactly_one_unmodified_row_per_group(spark, rows):
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = collect_sorted(deduplicated_df)
    assert deduplicated_df.columns == docs_df.columns and set(actual) <= set(
        collect_sorted(docs_df)
    )
    expected = reference_near_duplicates(rows)
    group_by_fingerprint = reference_hamming_groups(
        {fingerprint for _, fingerprint, _ in expected}, 2
    )
    representatives = {
        (min_id, group_by_fingerprint[fingerprint])
        for _, fingerprint, min_id in expected
    }
    assert sort_rows(
        (row[0], group_by_fingerprint[reference_simhash(row[1])]) for row in actual
    ) == sort_rows(representatives)


def test_report_matches_brute_force(spark, small):
    expected = reference_near_duplicates(
        read_parquet_rows(small, "documents", "doc_id", "text")
    )
    assert collect_sorted(jobs.near_duplicates(spark, small)) == [
        (n, f"{fingerprint:016x}", min_id) for n, fingerprint, min_id in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_corpus(spark, [])).collect() == []
