"""Test trie deduplication against a dict, and the filter audit against running every filter permutation."""

from collections import Counter
from itertools import permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    generate_text,
    run_corpus_sql,
    split_on_whitespace,
)
from tests.support import assert_tables_equal, collect_sorted
from tillsight.llm import jobs, jobs_sql, text_tries
from tillsight.llm.filter_audit import audit_filters
from tillsight.llm.text_tries import (
    PrefixRanges,
    RadixTrie,
    deduplicate_texts,
    deduplicate_to_digests,
    plan_ranges,
)

DOCUMENTS = "doc_id long, text string, lang string"
LABELS = "doc_id long, quality int, toxic int"


def min_id_by_text(rows):
    return {
        text or "": doc_id
        for doc_id, text in sorted(
            (r for r in rows if r[0] is not None), key=lambda r: -r[0]
        )
    }


def failures(doc_id, text, min_ids):
    text, words = text or "", split_on_whitespace(text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * sum("A" <= char <= "Z" for char in text) > 3 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": doc_id is not None and doc_id > min_ids[text],
    }
    return {filter_id for filter_id, fails in conditions.items() if fails}


def reference_filter_audit(rows, labels):
    min_ids = min_id_by_text(row[:2] for row in rows)
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[column] == 1} - {None} for column in (1, 2)
    )
    for part in sorted({lang or "" for _, _, lang in rows}):
        docs = [
            (doc_id, failures(doc_id, text, min_ids))
            for doc_id, text, lang in rows
            if (lang or "") == part
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failed in remaining if filter_id in failed
                ]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if filter_id not in failed
                ]
                failure_sets = [failed for _, failed in docs if filter_id in failed]
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({filter_id}),
                )
                removed_by_label = (
                    sum(doc_id in label_ids for doc_id in removed)
                    for label_ids in (quality_ids, toxic_ids)
                )
                steps.append(
                    (filter_id, (part, order, step, *counts, *removed_by_label))
                )
                shapley[filter_id] += len(removed)
        yield from ((*stats, shapley[filter_id]) for filter_id, stats in steps)


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(-5, 20), st.text("ab\0é", max_size=6))))
def test_trie_keeps_min_id_per_text(rows):
    trie = RadixTrie()
    for doc_id, text in rows:
        trie.insert(text.encode(), doc_id)
    assert sorted(
        (text.decode(), doc_id) for text, doc_id in trie.terminals()
    ) == sorted(min_id_by_text(rows).items())


def test_trie_handles_deep_nesting_and_stores_common_prefix_once():
    trie, prefix = RadixTrie(), b"x" * 100_000
    for length in range(1500):
        trie.insert(prefix + b"a" * length, length)
    assert [len(text) - len(prefix) for text, _ in trie.terminals()] == list(
        range(1500)
    )
    assert trie.size < 10 * len(prefix)


def test_range_bounds_are_shortest_separating_prefixes():
    ranges = PrefixRanges.of(
        [
            (b"apple", 5),
            (b"the same start a", 5),
            (b"the same start b", 5),
            (b"zebra", 20),
        ],
        5,
    )
    assert ranges == ([b"", b"t", b"the same start b", b"z"], [0, 1, 2, 3, 7])
    assert [ranges.task_of(text) for text in (b"", b"the", b"the same start b!")] == [
        0,
        1,
        2,
    ]


@pytest.mark.parametrize(
    ("opening", "max_ranges"),
    [("", 99), ("Dear reader, " * 5, 99), ("=" * 400, 99), ("", 2)],
)
def test_tasks_are_balanced_regardless_of_common_prefix(
    spark, monkeypatch, opening, max_ranges
):
    monkeypatch.setattr(text_tries, "MAX_RANGES", max_ranges)
    texts = [f"{opening}{generate_text(n, 8)}".encode() for n in range(4000)]
    ranges = plan_ranges(
        make_corpus(spark, enumerate(texts), "doc_id long, text binary"),
        trie_bytes=100_000,
    )
    assert max(Counter(map(ranges.task_of, texts)).values()) < len(texts) / 8
    assert len(ranges.bounds) <= 2 * max_ranges


def test_deduplication_keeps_min_id_with_small_tries_and_many_ranges(spark):
    long_text = generate_text(1, 30_000)
    rows = [
        (
            n,
            (
                "much copied"
                if n % 3 == 0
                else "=" * 300 * (n % 2) + generate_text(n % 200, 5)
            ),
        )
        for n in range(900, 0, -1)
    ]
    rows += [
        (1000, long_text),
        (1001, long_text + "!"),
        (1002, long_text[:-1]),
        (999, long_text),
        *EDGE_CASE_ROWS,
    ]
    deduplicated_df = deduplicate_texts(make_corpus(spark, rows), trie_bytes=60_000)
    assert collect_sorted(deduplicated_df, "text", "doc_id") == sorted(
        min_id_by_text(rows).items()
    )
    digests_df = deduplicate_to_digests(make_corpus(spark, rows), trie_bytes=60_000)
    assert collect_sorted(digests_df) == collect_sorted(
        deduplicated_df, "doc_id", F.xxhash64("text")
    )


def test_audit_matches_reference_at_thresholds_and_on_edge_case_rows(spark):
    unique_words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(words)
        for words in (
            unique_words,
            unique_words[1:],
            unique_words[:100] * 2,
            unique_words[:100] * 2 + ["w1"],
        )
    ]
    texts += [
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        "ÄÖÜ",
        "a A a A",
        "a|b",
        "<b>",
        "A # " * 300,
        generate_text(1, 30_000),
    ]
    rows = [
        (n, text, ["en", "de", None, ""][n % 5 % 4]) for n, text in enumerate(texts * 3)
    ]
    rows += [(*row, "odd") for row in EDGE_CASE_ROWS]
    labels = [(n, n % 2, n % 3) for n in range(30)]
    labels += [(2, 1, None), (9007, 1, 1), (9007, 1, 1), (None, 1, 1), (77, 1, 1)]
    audit_df = audit_filters(
        make_corpus(spark, rows, DOCUMENTS),
        make_corpus(spark, labels, LABELS),
        F.col("lang"),
    )
    assert collect_sorted(audit_df) == list(reference_filter_audit(rows, labels))


def test_audit_supports_custom_filters_on_any_column_and_empty_inputs(spark):
    docs = make_corpus(
        spark, [(1, "a", "en"), (2, "a", "de"), (3, "b", None)], DOCUMENTS
    )
    labels = make_corpus(spark, [], LABELS)
    audit_df = audit_filters(docs, labels, F.col("mask"), {"L": F.col("lang") != "en"})
    assert collect_sorted(
        audit_df,
        "part",
        "filter_order",
        "step",
        "kept",
        "removed",
        "redundant",
        "shapley",
    ) == [
        ("theirs", order, *stats)
        for order in ("EL", "LE")
        for stats in [(1, 2, 1, 0, 1), (2, 2, 0, 1, 1)]
    ]
    assert audit_filters(docs.limit(0), labels, F.col("lang")).collect() == []
    with pytest.raises(ValueError, match="one letter"):
        audit_filters(docs, labels, F.col("lang"), {"E": F.lit(True)})


def test_job_matches_reference_sql(spark, medium):
    expected = run_corpus_sql(medium, jobs_sql.FILTER_INTERACTIONS)
    assert_tables_equal(jobs.filter_interactions(spark, medium).toArrow(), expected)
