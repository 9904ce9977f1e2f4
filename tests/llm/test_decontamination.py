"""Test positional index searches against a brute-force sliding-window scan."""

import hashlib
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sort_rows,
    generate_text,
    read_parquet_rows,
)
from tests.support import configured, measured, collect_sorted
from tillsight.llm import decontamination, jobs
from tillsight.llm.decontamination import (
    PositionalIndex,
    benchmark_phrases,
    contamination_report,
    drop_contaminated,
    find_phrases,
)
from tillsight.operators import joins

BENCHMARK_SCHEMA = "item_id long, text string"
# Synthetic benchmark question.
QUESTION = "which of the three copper kettles boils a litre first"


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination_report(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = extract_terms(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = extract_terms(text)
        hit_positions = set()
        matched_items = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if (
                    window := tuple(words[start : start + length])
                ) in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_items |= item_ids_by_ngram[window]
        yield doc_id, len(words), len(hit_positions), sorted(
            map(str, matched_items - {None})
        )


@pytest.mark.parametrize("broadcasts", [True, False])
def test_hits_match_reference_with_frequent_terms_and_edge_case_rows(
    spark, monkeypatch, broadcasts
):
    rng = random.Random(10)

    def random_text(num_words):
        return "".join(
            rng.choice("aAabéÉ") + rng.choice([" ", "_", ",\n"])
            for _ in range(num_words)
        )

    items = [
        (n, random_text(length))
        for n, length in zip(range(5, 15), [6, 7, 9, 10, 10, 11, 14, 25, 25, 40])
    ]
    items += [
        (20, "one"),
        (21, None),
        (22, "?!"),
        (None, "no id"),
        items[0],
        (5, "WORD for word"),
        (23, "echo " * 12),
    ]
    rows = [
        (
            n,
            random_text(n)
            + rng.choice(items[:10])[1][rng.randrange(8) :]
            + random_text(70),
        )
        for n in range(80)
    ] + EDGE_CASE_ROWS
    rows += [
        (100, "echo " * 20_000),
        (101, "echo " * 9),
        (102, generate_text(1, 30_000) + " " + items[9][1]),
    ]
    monkeypatch.setattr(
        joins, "SMALL_TABLE_BYTES", joins.SMALL_TABLE_BYTES if broadcasts else -1
    )
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "10m" if broadcasts else "-1"}
    ):
        report_df = contamination_report(
            make_corpus(spark, rows), make_corpus(spark, items, BENCHMARK_SCHEMA)
        )
        assert collect_sorted(report_df.drop("near_items")) == sort_rows(
            reference_contamination_report(rows, items)
        )


def test_persisted_index_finds_exact_and_proximity_matches(spark, tmp_path):
    texts = {
        1: "filler " * 60 + QUESTION.upper(),
        2: "filler " * 60 + QUESTION.replace("copper", "shiny old copper"),
        3: QUESTION.replace("three copper", "copper three"),
        4: QUESTION.replace("copper", "very very shiny copper"),
        5: QUESTION.replace("copper", "tin"),
        6: " ".join(reversed(QUESTION.split())),
    }
    PositionalIndex.build(make_corpus(spark, texts.items()), str(tmp_path / "index"))
    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    assert index.rows.dropna(subset="term").count() == sum(
        len(text.split()) for text in texts.values()
    )
    phrases = benchmark_phrases(make_corpus(spark, [(7, QUESTION)], BENCHMARK_SCHEMA))
    matches_df = find_phrases(index, phrases).join(index.documents(), "doc")
    assert collect_sorted(matches_df, "key.doc_id", "exact") == [
        (1, True),
        (2, False),
        (3, False),
    ]
    assert collect_sorted(matches_df.filter("exact"), "start", "length") == [(60, 10)]


def test_drops_only_contaminated_rows_with_duplicate_or_null_ids(spark):
    near_match = QUESTION.replace("copper", "old copper")
    clean_rows = [*EDGE_CASE_ROWS, (1, near_match)]
    contaminated_rows = [
        (9008, QUESTION),
        (None, f"Quiz: {QUESTION}?"),
        (2, QUESTION),
        (2, QUESTION),
    ]
    docs = make_corpus(spark, clean_rows + contaminated_rows)
    benchmark = make_corpus(spark, [(7, QUESTION)], BENCHMARK_SCHEMA)
    assert collect_sorted(drop_contaminated(docs, benchmark)) == collect_sorted(
        make_corpus(spark, clean_rows)
    )
    report_df = contamination_report(docs, benchmark).filter("doc_id IN (1, 2)")
    assert collect_sorted(report_df, "n_hit", "items", "near_items") == [
        (0, [], ["7"]),
        (10, ["7"], []),
        (10, ["7"], []),
    ]


def test_report_matches_reference(spark, medium):
    rows = read_parquet_rows(medium, "documents", "doc_id", "text")
    items = read_parquet_rows(medium, "benchmark", "item_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_contamination_report(
            rows, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_sorted(
        jobs.benchmark_contamination(spark, medium).drop("n_near_items")
    ) == sorted(expected)


def test_empty_benchmark_has_no_hits_and_empty_corpus_returns_no_rows(spark):
    docs = make_corpus(spark, [(1, QUESTION)])
    benchmark = make_corpus(spark, [(7, QUESTION)], BENCHMARK_SCHEMA)
    assert collect_sorted(contamination_report(docs, benchmark.limit(0))) == [
        (1, 10, 0, [], [])
    ]
    assert contamination_report(docs.limit(0), benchmark).collect() == []


def test_prefilters_postings_before_shuffle_when_benchmark_is_too_large_to_broadcast(
    spark, monkeypatch, tmp_path
):
    rows = [(n, generate_text(n, 1000)) for n in range(100)] + [
        (100, f"{generate_text(100, 50)} {QUESTION}")
    ]
    items = [(7, QUESTION), (8, "the of and to in is never a whole sentence")]
    monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", -1)
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_TERMS", 0)
    monkeypatch.setattr(decontamination, "SIEVE_BITS", 10)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), measured(
        spark, tmp_path
    ) as metrics:
        report_df = contamination_report(
            make_corpus(spark, rows), make_corpus(spark, items, BENCHMARK_SCHEMA)
        )
        assert collect_sorted(report_df.drop("near_items")) == list(
            reference_contamination_report(rows, items)
        )
    assert metrics["shuffle records written"] < 100 * 1000 / 5
