"""Test the sharded n-gram automaton against a recursive reference implementation of the language model."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_corpus,
    sort_rows,
    generate_text,
    get_fold,
    read_parquet_rows,
    split_on_whitespace,
)
from tests.support import collect_sorted
from tillsight.llm import jobs
from tillsight.llm.lm_scoring import Smoothing, score_documents
from tillsight.llm.ngram_counts import (
    ShardLayout,
    compute_corpus_counts,
    compress_ints,
    build_token_blocks,
    decompress_ints,
)

BOUNDARY_TOKEN = ""
SCORE_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ngrams(text, order):
    tokens = [BOUNDARY_TOKEN, *split_on_whitespace(ascii_lower(text)), BOUNDARY_TOKEN]
    return [
        tuple(tokens[max(0, end - order) : end]) for end in range(2, len(tokens) + 1)
    ]


class ReferenceNgramModel:
    def __init__(self, texts, order):
        grams = [gram for text in texts for gram in ngrams(text, order)]
        self.counts = Counter(
            gram[start:] for gram in grams for start in range(len(gram))
        )
        self.words = {gram[-1] for gram in grams}
        self.total = len(grams)

    def chance(self, gram):
        if len(gram) == 1:
            return (self.counts[gram] + 0.5) / (
                self.total + 0.5 * (len(self.words) + 1)
            )
        context_count = self.counts[gram[:-1]]
        smoothing = Smoothing()
        prior_weight = smoothing.strength * max(context_count, 1) ** smoothing.growth
        return (self.counts[gram] + prior_weight * self.chance(gram[1:])) / (
            context_count + prior_weight
        )


def reference_scores(rows, is_training, order):
    model = ReferenceNgramModel(
        [text for doc_id, text in rows if is_training(doc_id)], order
    )
    for doc_id, text in rows:
        unigrams = ngrams(text, 1)
        base_score, score = (
            sum(math.log10(model.chance(gram)) for gram in grams)
            for grams in (unigrams, ngrams(text, order))
        )
        yield doc_id, len(unigrams), sum(
            unigram in model.counts for unigram in unigrams
        ), model.total, base_score, score


def assert_scores_close(scored_df, expected):
    actual, expected = collect_sorted(scored_df, *SCORE_COLUMNS), sort_rows(expected)
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    np.testing.assert_allclose(
        [row[4:] for row in actual], [row[4:] for row in expected], rtol=1e-9
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**63 - 1), min_size=1))
def test_int_compression_round_trips(values):
    assert decompress_ints(compress_ints(np.array(values))).tolist() == values


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_across_many_blocks_and_shards(spark, order):
    rng = random.Random(9)
    rows = [
        (n, " ".join(rng.choices("aaaabbCcd", k=n % 9))) for n in range(200)
    ] + EDGE_CASE_ROWS
    rows += [(n, generate_text(n % 25, 150)) for n in range(200, 240)] + [
        (301, generate_text(301, 20_000))
    ]
    is_training = F.col("doc_id") % 3 > 0
    scored_df = score_documents(
        make_corpus(spark, rows),
        is_training,
        order,
        block_bytes=2000,
        entries_per_shard=3000,
    )
    assert_scores_close(
        scored_df,
        reference_scores(rows, lambda doc_id: (doc_id or 0) > 0 and doc_id % 3, order),
    )


@pytest.mark.parametrize(
    "history",
    [
        (),
        (BOUNDARY_TOKEN,),
        ("a",),
        (BOUNDARY_TOKEN, "a"),
        ("a", "b"),
        ("new", "b"),
        ("b", "new"),
    ],
)
def test_probabilities_sum_to_one_for_every_history(history):
    model = ReferenceNgramModel(["a b a b c", "a", "", "b b"], 3)
    assert sum(
        model.chance((*history, word)) for word in [*model.words, "unknown"]
    ) == pytest.approx(1)


def test_held_out_likelihood_exceeds_unigram_baseline(spark, small):
    scored_df = jobs.language_model_scores(spark, small).cache()
    rows = read_parquet_rows(small, "documents", "doc_id", "text")
    assert_scores_close(
        scored_df, reference_scores(rows, lambda doc_id: get_fold(doc_id, 5) != 1, 3)
    )
    assert all(
        held_out == (get_fold(doc_id, 5) == 1)
        for doc_id, held_out in collect_sorted(scored_df, "doc_id", "held_out")
    )
    assert (
        scored_df.where("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )


def test_scores_every_document_despite_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(ShardLayout, "width", 50)
    scored_df = score_documents(
        make_corpus(spark, [(n, generate_text(n, 100)) for n in range(20)]),
        F.col("doc_id") > 15,
    )
    assert all(
        n_tokens == 101 and -1000 < score < 0
        for n_tokens, score in collect_sorted(scored_df, "n_tokens", "score")
    )


def test_word_order_affects_score(spark):
    rows = [(n, "the kettle is on the stove") for n in range(1, 30)] + [
        (0, "stove the on is kettle the")
    ]
    shuffled, natural, *_ = collect_sorted(
        score_documents(make_corpus(spark, rows), F.col("doc_id") > 1), *SCORE_COLUMNS
    )
    assert (
        natural[4] == pytest.approx(shuffled[4])
        and natural[5] > natural[4] > shuffled[5]
    )


def test_empty_training_set_scores_zero_and_empty_input_returns_no_rows(spark):
    untrained_df = score_documents(
        make_corpus(spark, EDGE_CASE_ROWS), F.lit(None).cast("boolean")
    )
    assert collect_sorted(untrained_df, *SCORE_COLUMNS[2:]) == [(0, 0, 0, 0)] * len(
        EDGE_CASE_ROWS
    )
    assert score_documents(make_corpus(spark, []), F.lit(True)).collect() == []


def test_scores_match_reference_with_multi_stage_shuffle(spark):
    rows = [(n, generate_text(n % 25, 150)) for n in range(40)] + EDGE_CASE_ROWS
    limits = {"block_bytes": 2000, "entries_per_shard": 300, "max_fan_out": 3}
    scored_df = score_documents(
        make_corpus(spark, rows), F.col("doc_id") > 9, fingerprint_bits=None, **limits
    )
    assert_scores_close(
        scored_df, reference_scores(rows, lambda doc_id: (doc_id or 0) > 9, 3)
    )


def test_block_fan_out_does_not_grow_with_shard_count(spark):
    blocks = build_token_blocks(
        make_corpus(spark, [(n, generate_text(n, 100)) for n in range(3)]),
        F.lit(True),
        block_bytes=100,
    )
    few_shards_pdf, many_shards_pdf = (
        compute_corpus_counts(
            blocks, [ShardLayout(2, num_shards)], 3, max_fan_out=16
        ).toPandas()
        for num_shards in (16, 16_000)
    )
    assert (
        many_shards_pdf.block.value_counts().max()
        <= few_shards_pdf.block.value_counts().max()
        == 16
    )
    assert (many_shards_pdf.total.sum(), many_shards_pdf.distinct.sum()) == (
        303,
        few_shards_pdf.distinct.sum(),
    )


def test_short_fingerprints_collide_where_full_hashes_do_not(spark):
    docs = make_corpus(spark, [(n, generate_text(n, 300)) for n in range(6)])
    is_training = F.col("doc_id") > 0
    short_hash_rows, full_hash_rows = (
        collect_sorted(
            score_documents(docs, is_training, fingerprint_bits=bits), *SCORE_COLUMNS
        )
        for bits in (8, None)
    )
    assert [row[:5] for row in short_hash_rows] == [
        row[:5] for row in full_hash_rows
    ] and short_hash_rows[0][5] != pytest.approx(full_hash_rows[0][5])
