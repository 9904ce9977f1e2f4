"""Check quality metrics against brute force, and the label model against known accuracies and held-out labels."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    read_parquet_rows,
    table,
    split_on_whitespace,
)
from tests.support import collect_sorted
from tillsight.llm import jobs
from tillsight.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    score_quality,
    vote,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)}
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_metrics_match_brute_force_on_edge_cases_and_long_texts(spark):
    rng = random.Random(2)
    fragments = ["a", "a", "a", "a", "b", "#<é😀>", "a\n", "\n \n", "a\r\n"]
    rows = [
        (n, " ".join(rng.choices(fragments, k=n))) for n in range(120)
    ] + EDGE_CASE_ROWS
    rows += [
        (500, "same " * 60_000),
        (501, generate_text(1, 40_000) + " " + generate_text(1, 50)),
    ]
    scored_df = score_quality(make_corpus(spark, rows))
    assert collect_sorted(scored_df, *BASE_COLUMNS) == sort_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert scored_df.filter(
        "(base_failed AND kept) OR kept IS NULL OR NOT quality BETWEEN 0 AND 1"
    ).isEmpty()


def test_label_model_recovers_known_accuracies_without_labels(spark):
    rng = random.Random(3)
    good_accuracies = (0.97, 0.9, 0.95, 0.6, 0.85)
    bad_accuracies = (0.9, 0.7, 0.8, 0.45, 0.6)

    def sample_votes(label, accuracies):
        return [
            (
                ABSTAIN
                if rng.random() < 0.2
                else label if rng.random() < accuracy else -label
            )
            for accuracy in accuracies
        ]

    rows = [
        (
            (
                sample_votes(GOOD, good_accuracies)
                if n % 10 < 7
                else sample_votes(BAD, bad_accuracies)
            ),
        )
        for n in range(20_000)
    ]
    model = fit_label_model(
        table(spark, rows, "votes array<int>"), rules=5, tolerance=1e-3
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert (*model.on_good, *model.on_bad) == pytest.approx(
        (*good_accuracies, *bad_accuracies), abs=0.03
    )


def test_single_noisy_rule_does_not_reject_clean_documents(spark):
    # Documents with doc_id >= 200 are deliberately corrupted.
    rows = [
        (
            n,
            (
                generate_text(n, 60)
                if n < 200
                else generate_text(n, 60).upper().replace(" ", "### ")
            ),
        )
        for n in range(240)
    ]
    has_symbols = F.col("n_symbols") > 0
    has_many_capitals = F.col("n_capitals") > 50
    has_even_id = F.col("doc_id") % 2 == 0
    lacks_stop_words = F.col("n_stop_words") == 0
    conditions = {
        "symbols": has_symbols,
        "shouts": has_many_capitals,
        "stop_words": lacks_stop_words,
        "coin": has_even_id,
    }
    scored_df = score_quality(
        make_corpus(spark, rows),
        {name: vote(~is_bad, is_bad) for name, is_bad in conditions.items()},
    )
    assert collect_sorted(scored_df.filter("kept"), "doc_id") == [
        (n,) for n in range(200)
    ]
    assert scored_df.filter(F.col("kept") & (F.col("votes.coin") == BAD)).count() == 100


def test_clean_corpus_retains_all_documents(spark):
    assert (
        score_quality(
            make_corpus(spark, [(n, generate_text(n, 20 + n)) for n in range(150)])
        )
        .filter("NOT kept")
        .isEmpty()
    )


def test_predictions_match_held_out_labels(spark, medium):
    results = {
        row.doc_id: row for row in jobs.quality_verdicts(spark, medium).collect()
    }
    assert all(
        results[n][:7] == reference_quality_metrics(n, text)
        for n, text in read_parquet_rows(medium, "documents", "doc_id", "text")
    )
    labels = read_parquet_rows(medium, "labels", "doc_id", "quality")
    matches = [
        results[n].kept == is_good
        for n, is_good in labels
        if not results[n].base_failed
    ]
    assert sum(matches) > 0.99 * len(matches)


def test_empty_input_returns_no_rows(spark):
    assert score_quality(make_corpus(spark, [])).collect() == []


def test_quality_threshold_is_inclusive(spark):
    docs_df = make_corpus(spark, [(1, generate_text(1, 60))])
    abstaining_rules = {"silent": F.lit(ABSTAIN)}
    quality = score_quality(docs_df, abstaining_rules).first().quality
    assert [
        score_quality(docs_df, abstaining_rules, threshold).first().kept
        for threshold in (quality, quality + 1e-9)
    ] == [True, False]
