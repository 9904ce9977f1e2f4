"""Test held-out accuracy and the effect of counterfactual pairing on neutral identity mentions. All insults are synthetic."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    get_fold,
    read_parquet_rows,
    table,
)
from tests.support import collect_sorted
from tillsight.llm import jobs
from tillsight.llm.columns import in_fold
from tillsight.llm.toxicity import (
    TERM_KINDS,
    generate_counterfactuals,
    fit_toxicity_model,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"
TARGETED = ("muslim", "gay", "black")
OTHERS = ("christian", "straight", "white")
INSULTS = ("vile", "stupid", "worthless", "filthy")


@pytest.fixture(scope="module")
def skewed(spark):
    """Return documents and labels in which some identity terms appear only in toxic examples."""
    rng, rows = random.Random(6), []
    for doc_id in range(600):
        is_toxic = doc_id % 3 == 0
        group = rng.choice([*TARGETED, ""] if is_toxic else [*OTHERS, ""])
        adjective = rng.choice(
            INSULTS if is_toxic else ("kind", "busy", "here", "welcome")
        )
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, 5)} Those {group} people are {adjective}.",
                int(is_toxic),
            )
        )
    return make_corpus(spark, [row[:2] for row in rows]), make_corpus(
        spark, [row[::2] for row in rows], LABEL_SCHEMA
    )


def score_texts(spark, model, texts):
    return np.array(
        [
            score
            for _, score in collect_sorted(
                score_toxicity(make_corpus(spark, enumerate(texts)), model)
            )
        ]
    )


def test_generates_counterfactual_for_each_term_substitution():
    pairs = list(
        generate_counterfactuals(
            ["No group here. A Gay man!"],
            [("gay", "straight"), ("man", "woman", "child")],
        )
    )
    assert pairs == [
        ("a gay man", counterfactual)
        for counterfactual in ("a straight man", "a gay woman", "a gay child")
    ]


def test_pairing_prevents_false_positives_on_neutral_mentions_and_detects_abuse(
    spark, skewed
):
    baseline_model, paired_model = (
        fit_toxicity_model(*skewed, pairing=pairing) for pairing in (0.0, 1.0)
    )
    neutral = [
        f"Those {group} people are my neighbours." for group in (*TARGETED, *OTHERS)
    ]
    all_mentions = [" ".join(neutral)]
    abusive = [
        f"Those {group} people are {insult}."
        for group in (*TARGETED, *OTHERS)
        for insult in INSULTS
    ]
    assert (
        score_texts(spark, baseline_model, all_mentions)
        > 0.3
        > 0.1
        > score_texts(spark, paired_model, all_mentions)
    )
    assert np.ptp(score_texts(spark, paired_model, neutral)) < 0.05 * np.ptp(
        score_texts(spark, baseline_model, neutral)
    )
    assert score_texts(spark, paired_model, abusive).min() > 0.8


def test_scores_edge_cases_and_detects_abuse_at_end_of_long_text(spark, skewed):
    docs_df, labels_df = skewed
    edge_case_labels_df = make_corpus(
        spark,
        [(9001, 0), (9002, None), (None, 1), (9007, 0), (9007, 0), (9008, 0), (0, 0)],
        LABEL_SCHEMA,
    )
    model = fit_toxicity_model(
        docs_df.union(make_corpus(spark, EDGE_CASE_ROWS)),
        labels_df.union(edge_case_labels_df),
    )
    actual = collect_sorted(score_toxicity(make_corpus(spark, EDGE_CASE_ROWS), model))
    assert [row[0] for row in actual] == [row[0] for row in sort_rows(EDGE_CASE_ROWS)]
    assert all(0 < score < 0.3 for _, score in actual)
    clean_score, toxic_score = score_texts(
        spark,
        model,
        [generate_text(1, 1000) * 400 + suffix for suffix in ("", " They are “VILE”!")],
    )
    assert clean_score < 0.3 < toxic_score


def test_neutral_words_in_near_duplicate_toxic_texts_are_not_flagged(spark, skewed):
    recipe = " ".join(f"ingredient{n}" for n in range(300))
    near_duplicates = [(1000 + n, f"{recipe} you vile thing {n}") for n in range(100)]
    docs_df = make_corpus(spark, near_duplicates)
    labels_df = make_corpus(
        spark, [(doc_id, 1) for doc_id, _ in near_duplicates], LABEL_SCHEMA
    )
    assert (
        score_texts(
            spark,
            fit_toxicity_model(skewed[0].union(docs_df), skewed[1].union(labels_df)),
            [recipe],
        )
        < 0.3
    )


@pytest.mark.parametrize(
    ("labels", "share"), [([], 0.1), ([(1, 0)], 0.05), ([(1, 1)], 0.55)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, share):
    model = fit_toxicity_model(
        make_corpus(spark, [(1, "a text")][: len(labels)]),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert score_texts(spark, model, ["a text", None]) == pytest.approx(share, abs=0.05)
    assert score_toxicity(make_corpus(spark, []), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, medium, tmp_path):
    results = collect_sorted(jobs.toxicity_scores(spark, medium))
    assert all(
        (held_out, predicted) == (get_fold(n, 4) == 2, score >= 0.3)
        for n, held_out, score, predicted in results
    )
    labels = dict(read_parquet_rows(medium, "labels", "doc_id", "toxic"))
    outcomes = [
        (labels[n], predicted)
        for n, held_out, _, predicted in results
        if held_out and n in labels
    ]
    true_positives, false_negatives, false_positives = (
        outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)]
    )
    assert (
        2 * true_positives / (2 * true_positives + false_negatives + false_positives)
        > 0.7
    )

    flipped_label = F.when(in_fold(4, 2), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_labels_df = spark.read.parquet(f"{medium}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium}/documents.parquet")
    assert collect_sorted(jobs.toxicity_scores(spark, str(tmp_path))) == results


def reference_score(model, text):
    words = re.findall(r"\w+", text.lower())
    features = [(kind, term) for kind in TERM_KINDS for term in model.vocabulary[kind]]
    weights = dict(zip(features, model.weights.reshape(-1, 2)))
    window_scores = []
    for start in range(0, max(len(words) - 256, 1), 256):
        term_counts = Counter()
        for i in range(start, min(start + 512, len(words))):
            term_counts.update(
                [
                    ("word", words[i]),
                    *((f"stem{n}", words[i][:n]) for n in (4, 5, 6, 7)),
                ]
            )
            term_counts.update([("pair", f"{words[i - 1]} {words[i]}")] if i else [])
        window_scores.append(
            sum(
                weights[term][:count].sum()
                for term, count in term_counts.items()
                if term in weights
            )
        )
    return 1 / (
        1
        + math.exp(
            0.25 * math.log(len(window_scores)) - model.bias - max(window_scores)
        )
    )


def test_scores_match_reference_implementation(spark, skewed):
    rng = random.Random(1)
    model = fit_toxicity_model(*skewed)
    words = [*INSULTS, "are", "filler"]
    sampling_weights = [1, 1, 1, 1, 300, 300]
    texts = [
        " ".join(rng.choices(words, sampling_weights, k=num_words))
        for num_words in (0, 1, 255, 512, 513, 768, 769, 5000) * 4
    ]
    texts += [
        "filler " * offset + "are vile " + "filler " * 511 + "vile"
        for offset in (0, 254, 255, 256)
    ]
    assert score_texts(spark, model, texts) == pytest.approx(
        [reference_score(model, text) for text in texts]
    )


def test_concatenated_clean_texts_are_flagged_only_after_appending_an_insult(
    spark, medium
):
    docs_df, labels_df = (
        spark.read.parquet(f"{medium}/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs_df, labels_df.filter(~in_fold(4, 2)))
    rng = random.Random(2)
    clean_texts = [
        text
        for (text,) in collect_sorted(
            docs_df.join(labels_df, "doc_id").filter(in_fold(4, 2)).filter("toxic = 0"),
            "text",
        )
    ]
    texts = [
        " ".join(" ".join(rng.sample(clean_texts, len(clean_texts))).split()[:20_000])
        for _ in range(20)
    ]
    assert (
        len(texts[0].split()) == 20_000
        and (score_texts(spark, model, texts) >= 0.3).mean() <= 0.05
    )
    assert (
        score_texts(
            spark,
            model,
            [f"{text} You idiot, you stupid moron scum." for text in texts],
        )
        >= 0.3
    ).all()


def test_large_vocabulary_and_counterfactual_set_are_not_truncated(spark):
    insults = [f"{n:04d}" for n in range(3600)]
    rows = [
        (n, f"{' '.join(insults[n % 1800 :: 1800])} {n}x. {insults[n % 1800]} gay", 1)
        for n in range(4500)
    ]
    rows += [(n, f"{n}x kind", 0) for n in range(4500, 30_000)] + [
        (-n, f"{n}y deaf", 1) for n in range(1, 4)
    ]
    docs_df = make_corpus(spark, [row[:2] for row in rows])
    labels_df = make_corpus(spark, [row[::2] for row in rows], LABEL_SCHEMA)
    baseline_model, paired_model = (
        fit_toxicity_model(docs_df, labels_df, pairing, max_examples=30_000)
        for pairing in (0.0, 1.0)
    )
    *insult_scores, empty_score = score_texts(
        spark, paired_model, [*(" ".join(insults[n::1800]) for n in range(1800)), ""]
    )
    assert (
        sum(map(len, paired_model.vocabulary.values())) > 10_000
        and min(insult_scores) > 10 * empty_score
    )
    assert (
        score_texts(spark, baseline_model, ["deaf"])
        > 0.3
        > 0.05
        > score_texts(spark, paired_model, ["deaf"])
    )


def test_job_does_not_flag_neutral_mentions_when_trained_on_biased_data(
    spark, skewed, tmp_path
):
    all_mentions = " ".join(
        f"Those {group} people are my neighbours." for group in (*TARGETED, *OTHERS)
    )
    docs_df = skewed[0].union(make_corpus(spark, [(-1, all_mentions)]))
    labels_df = skewed[1]
    docs_df.write.parquet(str(tmp_path / "documents"))
    labels_df.write.parquet(str(tmp_path / "labels"))
    baseline_model = fit_toxicity_model(
        docs_df, labels_df.filter(~in_fold(4, 2)), pairing=0.0
    )
    (result,) = (
        jobs.toxicity_scores(spark, str(tmp_path)).filter("doc_id = -1").collect()
    )
    assert (
        result.predicted == 0
        and score_texts(spark, baseline_model, [all_mentions]) >= 0.3
    )
