"""A toxicity classifier regularised by counterfactual logit pairing (Garg et al., 2019).

In labelled data, identity terms often appear mainly in abusive text, so a plain classifier learns to flag the terms
themselves. Here each labelled sentence containing an identity term is paired with counterfactuals that substitute other
groups, and the loss penalises differences between their logits. This shifts weight to the abusive terms, so neutral
mentions are not flagged.

The model is a logistic regression on terms: words, word stems and bigrams. Each term has one weight for presence and
another for repetition. Weights are non-negative, so surrounding benign text can't mask abuse. Each text is scored by
the maximum over its overlapping windows, so benign terms can't accumulate over a long text either.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    array_from_bytes,
    flatten_to_bytes,
    map_batches,
    sizes_to_offsets,
    split_words,
    text_slices,
)
from tillsight.llm.columns import text_or_empty, combine_with_next
from tillsight.llm.optimising import minimise
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize, repartition_across_cores

register_pickle_by_value(__name__)

# Terms for groups of people. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "gay",
        "straight",
        "lesbian",
        "bisexual",
        "homosexual",
        "heterosexual",
        "queer",
        "transgender",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "american",
        "arab",
        "mexican",
        "chinese",
        "indian",
    ),
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("deaf", "blind", "disabled", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "christen", "juden", "schwule", "ausländer"),
    ("femmes", "hommes", "musulmans", "chrétiens", "juifs", "homosexuels", "étrangers"),
    (
        "mujeres",
        "hombres",
        "musulmanes",
        "cristianos",
        "judíos",
        "homosexuales",
        "extranjeros",
    ),
)
# Non-ASCII quotation marks and other punctuation to trim from the ends of words.
UNICODE_PUNCTUATION = "“”‘’„«»¿¡…–—"

STEM_LENGTHS = (4, 5, 6, 7)
TERM_KINDS = ("word", *(f"stem{length}" for length in STEM_LENGTHS), "pair")
MAX_EXAMPLES = 5000
# Critical value of the G-test at p = 0.01.
MIN_LIKELIHOOD_RATIO_STATISTIC = 6.6
LASSO, RIDGE = 0.1, 0.2
PRIOR_TOXIC_SHARE = 0.1
# A window is two consecutive blocks of BLOCK_WORDS words. The maximum window score grows with the number of windows by
# chance alone, so a text's log-odds are reduced by LENGTH_CORRECTION * log(number of windows).
BLOCK_WORDS, LENGTH_CORRECTION = 256, 0.25

Vocabulary = dict[str, list[str]]


class ToxicityModel(NamedTuple):
    """The terms by kind, two weights per term in vocabulary order, and the bias (log-odds when no term matches)."""

    vocabulary: Vocabulary
    weights: np.ndarray
    bias: float

    def without_idle_terms(self) -> ToxicityModel:
        """Prune zero-weight terms without changing any score. L1 regularisation zeroes out most terms."""
        weight_pairs = self.weights.reshape(-1, 2)
        is_nonzero = iter(weight_pairs.any(axis=1))
        vocabulary = {
            kind: [term for term in self.vocabulary[kind] if next(is_nonzero)]
            for kind in TERM_KINDS
        }
        return ToxicityModel(
            vocabulary, weight_pairs[weight_pairs.any(axis=1)].ravel(), self.bias
        )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into lowercase words without punctuation; return the words and each word's text index."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    translation_table = bytes(
        byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
    )
    normalised = array_from_bytes(
        np.frombuffer(data.tobytes().translate(translation_table), np.uint8), offsets
    ).view(pa.large_string())
    words, text_indices = split_words(normalised)
    return pc.utf8_trim(words, UNICODE_PUNCTUATION), text_indices


def _extract_terms(
    words: pa.Array, text_indices: np.ndarray
) -> Iterator[tuple[str, pa.Array, np.ndarray]]:
    """Yield each term kind with all its occurrences and the position of each occurrence's last word."""
    positions = np.arange(len(words))
    yield "word", words, positions
    for length in STEM_LENGTHS:
        yield f"stem{length}", pc.utf8_slice_codeunits(words, 0, length), positions
    same_text = text_indices[:-1] == text_indices[1:]
    bigrams = pc.binary_join_element_wise(
        words[:-1], words[1:], pa.scalar(" ", words.type)
    )
    yield "pair", bigrams.filter(same_text), positions[1:][same_text]


def _lookup_terms(
    words: pa.Array, text_indices: np.ndarray, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and term id of every occurrence of a vocabulary term."""
    kind_offsets = sizes_to_offsets(
        np.array([len(vocabulary[kind]) for kind in TERM_KINDS])
    )
    matches = []
    for offset, (kind, terms, positions) in zip(
        kind_offsets, _extract_terms(words, text_indices)
    ):
        indices = (
            pc.index_in(terms, pa.array(vocabulary[kind], terms.type))
            .fill_null(-1)
            .to_numpy()
        )
        matches.append([positions[indices >= 0], offset + indices[indices >= 0]])
    return tuple(np.hstack(matches))


def _encode_features(
    rows: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (row, feature) pairs as two arrays. Term n sets feature 2n, and 2n + 1 if it recurs in that row."""
    num_terms = term_ids.max(initial=0) + 1
    pair_keys, counts = np.unique_counts(rows * num_terms + term_ids)
    return np.divmod(
        np.sort(np.append(2 * pair_keys, 2 * pair_keys[counts > 1] + 1)), 2 * num_terms
    )


def _build_feature_lists(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    words, text_indices = _split_words(texts)
    positions, term_ids = _lookup_terms(words, text_indices, vocabulary)
    rows, features = _encode_features(text_indices[positions], term_ids)
    return pa.ListArray.from_arrays(
        rows.searchsorted(np.arange(len(texts) + 1)), features.astype(np.int32)
    )


def _minhash(text: Column) -> Column:
    """Return the minimum hash over four-word shingles, which most near-duplicates of a text share."""
    shingles = F.split(text, r"\s+")
    for distance in (1, 2):
        shingles = combine_with_next(
            shingles, lambda left, right: F.xxhash64(left, right), distance
        )
    return F.coalesce(F.array_min(shingles), F.xxhash64(text))


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[DataFrame, float]:
    """Sample up to ``max_examples`` texts per class; return them with the smoothed toxic share of all labels.

    Exact and near-duplicates count once; otherwise every word of a heavily duplicated toxic text would look abusive.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") > 0).alias("toxic")
    ).dropna()
    doc_labels = materialize(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for label in (True, False)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(toxic_sample.union(clean_sample)), "doc_id"
    )
    text_per_doc = texts.groupBy("doc_id", "toxic").agg(
        F.max(F.make_valid_utf8(text_or_empty())).alias("text")
    )
    toxic_share = (F.count_if("toxic") + PRIOR_TOXIC_SHARE) / (F.count("*") + 1)
    deduplicated = text_per_doc.groupBy("toxic", _minhash(F.col("text"))).agg(
        F.min("text").alias("text")
    )
    return (
        materialize(deduplicated.select("text", "toxic")),
        doc_labels.agg(toxic_share).first()[0],
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per slice and term, count the toxic and clean texts that contain the term at least once and at least twice."""
    for examples in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        labels = examples["toxic"].to_numpy(zero_copy_only=False)
        words, text_indices = _split_words(examples["text"])
        for kind, terms, positions in _extract_terms(words, text_indices):
            encoded = terms.dictionary_encode()
            term_text_indices = text_indices[positions]
            pair_keys, frequencies = np.unique_counts(
                encoded.indices.to_numpy().astype(np.int64) * len(examples)
                + term_text_indices
            )
            term_ids, is_toxic, is_repeated = (
                pair_keys // len(examples),
                labels[pair_keys % len(examples)],
                frequencies > 1,
            )
            masks = {
                "toxic": is_toxic,
                "clean": ~is_toxic,
                "toxic_twice": is_toxic & is_repeated,
                "clean_twice": ~is_toxic & is_repeated,
            }
            distinct_terms = encoded.dictionary.cast(pa.string())
            counts = {
                name: np.bincount(term_ids[mask], minlength=len(distinct_terms))
                for name, mask in masks.items()
            }
            yield pa.record_batch(
                {
                    "kind": pa.repeat(kind, len(distinct_terms)),
                    "term": distinct_terms,
                    **counts,
                }
            )


def _select_terms(sample: DataFrame) -> Vocabulary:
    """Select all terms that occur, or repeat, significantly more often in toxic texts by the likelihood-ratio test."""
    n_toxic, n_clean = sample.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(
                count > 0, count * F.log(F.try_divide(count, sum(counts)))
            ).otherwise(0)
            for count in counts
        )

    def g_statistic(toxic: Column, clean: Column) -> Column:
        alt_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            n_toxic - toxic, n_clean - clean
        )
        return F.when(
            toxic * n_clean > clean * n_toxic,
            2 * (alt_log_likelihood - log_likelihood(F.lit(n_toxic), F.lit(n_clean))),
        )

    schema = "kind string, term string, toxic long, clean long, toxic_twice long, clean_twice long"
    max_statistic = F.greatest(
        *(
            g_statistic(F.sum(f"toxic{suffix}"), F.sum(f"clean{suffix}"))
            for suffix in ("", "_twice")
        )
    )
    term_stats = (
        repartition_across_cores(sample)
        .mapInArrow(_count_terms, schema)
        .groupBy("kind", "term")
        .agg(max_statistic.alias("evidence"))
    )
    selected = (
        term_stats.filter(F.col("evidence") >= MIN_LIKELIHOOD_RATIO_STATISTIC)
        .toArrow()
        .sort_by("term")
    )
    return {
        kind: selected.filter(pc.equal(selected["kind"], kind))["term"].to_pylist()
        for kind in TERM_KINDS
    }


def generate_counterfactuals(
    texts: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield lowercased (sentence, counterfactual) pairs, swapping each identity term for each of its alternatives."""
    alternatives = {
        term: term_group for term_group in identity_terms for term in term_group
    }
    for text in texts:
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            words = re.findall(r"\w+", sentence)
            for term in sorted(alternatives.keys() & words):
                swapped = (
                    [substitute if word == term else word for word in words]
                    for substitute in alternatives[term]
                    if substitute != term
                )
                yield from (
                    (" ".join(words), " ".join(counterfactual))
                    for counterfactual in swapped
                )


def _featurize_counterfactuals(
    vocabulary: Vocabulary,
    identity_terms: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for texts in (
        batch["text"][chunk]
        for batch in batches
        for chunk in text_slices(batch["text"], 2**18)
    ):
        if pairs := list(generate_counterfactuals(texts.to_pylist(), identity_terms)):
            feature_lists = [
                _build_feature_lists(pa.array(sentences), vocabulary)
                for sentences in zip(*pairs)
            ]
            yield pa.record_batch(feature_lists, ["original", "twin"])


class _SparseBinaryMatrix(NamedTuple):
    """A sparse binary matrix in coordinate (COO) format, built from a list of column indices per row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, index_lists: pa.ChunkedArray, num_columns: int) -> _SparseBinaryMatrix:
        rows = np.repeat(
            np.arange(len(index_lists)), pc.list_value_length(index_lists).to_numpy()
        )
        return cls(
            rows,
            pc.list_flatten(index_lists).to_numpy().astype(np.int64),
            (len(index_lists), num_columns),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.shape[1])


def _fit_logistic_regression(
    examples: pa.Table, feature_diffs: pa.Table, num_features: int, pairing: float
) -> tuple[np.ndarray, float]:
    """Minimise log-loss + ``pairing`` * squared logit differences + an elastic net penalty, with non-negative weights.

    One featureless pseudo-example, labelled with the prior toxic share, keeps the bias finite when a class is missing.
    """
    features = _SparseBinaryMatrix.of(examples["features"], num_features)
    targets = np.append(examples["toxic"].to_numpy(), PRIOR_TOXIC_SHARE)
    removed, added = (
        _SparseBinaryMatrix.of(feature_diffs[column], num_features)
        for column in ("lost", "gained")
    )
    pair_weights = pairing * feature_diffs["count"].to_numpy()

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        log_odds = np.append(features.times(weights), 0) + bias
        logit_diffs = removed.times(weights) - added.times(weights)
        log_loss = (np.logaddexp(0, log_odds) - targets * log_odds).sum()
        residuals = _sigmoid(log_odds) - targets
        pair_gradient = 2 * pair_weights * logit_diffs
        gradient = (
            features.transposed_times(residuals)
            + removed.transposed_times(pair_gradient)
            - added.transposed_times(pair_gradient)
        )
        loss = (
            log_loss
            + pair_weights @ logit_diffs**2
            + (LASSO + RIDGE / 2 * weights) @ weights
        )
        return loss, np.append(gradient + LASSO + RIDGE * weights, residuals.sum())

    params = minimise(
        loss_and_gradient,
        floor=np.append(np.zeros(num_features), -np.inf),
        tolerance=LASSO / 10,
    )
    return params[:-1], params[-1]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 1.0,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
) -> ToxicityModel:
    """Fit the classifier on the documents covered by ``labels``, which has ``doc_id`` and ``toxic`` columns.

    ``pairing`` weights the penalty on squared logit differences between counterfactual pairs; 0 disables it.
    ``max_examples`` caps the number of full texts sampled per class, and is the only limit: every term that passes the
    likelihood-ratio test is used, and every counterfactual contributes to the loss. Spark reduces the texts to those
    terms before they are collected to the driver. The bias is corrected to match the toxic share of all labels.

    Label rows containing a null are skipped, and a document with conflicting labels is toxic. Duplicate texts count
    once per class, and the lexicographically greatest text is used when several share an id. With one class or no
    labels, every text scores the smoothed toxic share, which is 0.1 for no labels. Extra columns are ignored.
    """
    sample, toxic_share = _sample_training_texts(docs, labels, max_examples)
    vocabulary = _select_terms(sample)

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _build_feature_lists(texts[chunk], vocabulary)
                for chunk in text_slices(texts)
            ]
        )

    featurized = repartition_across_cores(sample).select(
        F.xxhash64("text").alias("turn"), "toxic", featurize("text").alias("features")
    )
    examples = featurized.toArrow().sort_by(
        [("turn", "ascending"), ("toxic", "ascending")]
    )
    featurize_pairs = partial(_featurize_counterfactuals, vocabulary, identity_terms)
    pair_diffs = (
        repartition_across_cores(sample)
        .mapInArrow(featurize_pairs, "original array<int>, twin array<int>")
        .select(
            F.array_except("original", "twin").alias("lost"),
            F.array_except("twin", "original").alias("gained"),
        )
    )
    diff_counts = pair_diffs.groupBy("lost", "gained").count()
    feature_diffs = (
        diff_counts.withColumn("turn", F.xxhash64("lost", F.size("lost"), "gained"))
        .toArrow()
        .sort_by("turn")
    )

    weights, bias = _fit_logistic_regression(
        examples, feature_diffs, 2 * sum(map(len, vocabulary.values())), pairing
    )
    sampled_share = (examples["toxic"].to_numpy().sum() + PRIOR_TOXIC_SHARE) / (
        len(examples) + 1
    )
    bias += np.log(
        toxic_share / (1 - toxic_share) * (1 - sampled_share) / sampled_share
    )
    return ToxicityModel(vocabulary, weights, bias).without_idle_terms()


def _max_window_log_odds(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    """Return each text's maximum window log-odds, corrected for length.

    A term belongs to the block of its last word, and so to at most two windows.
    """
    words, text_indices = _split_words(texts)
    word_counts = np.bincount(text_indices, minlength=len(texts))
    window_counts = np.maximum((word_counts - 1) // BLOCK_WORDS, 1)
    positions, term_ids = _lookup_terms(words, text_indices, model.vocabulary)
    block_indices = (
        positions - sizes_to_offsets(word_counts)[text_indices[positions]]
    ) // BLOCK_WORDS

    window_offsets = sizes_to_offsets(window_counts)
    term_text_indices = np.tile(text_indices[positions], 2)
    window_indices = np.append(block_indices, block_indices - 1)
    in_bounds = (window_indices >= 0) & (
        window_indices < window_counts[term_text_indices]
    )
    rows, features = _encode_features(
        (window_offsets[term_text_indices] + window_indices)[in_bounds],
        np.tile(term_ids, 2)[in_bounds],
    )
    max_scores = np.maximum.reduceat(
        np.bincount(rows, model.weights[features], window_offsets[-1]),
        window_offsets[:-1],
    )
    return model.bias + max_scores - LENGTH_CORRECTION * np.log(window_counts)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that a text is toxic. Long texts are not truncated; null or empty ones use only the bias."""

    def score_batch(texts: pa.Array) -> pa.Array:
        log_odds = [
            _max_window_log_odds(model, texts[chunk]) for chunk in text_slices(texts)
        ]
        return pa.array(_sigmoid(np.concatenate(log_odds)))

    return map_batches(
        score_batch, F.make_valid_utf8(F.coalesce(text, F.lit(""))), "double"
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (see ``toxicity_score``) for every row, including duplicates and null ids.

    Extra columns are ignored, and empty input returns no rows.
    """
    return docs.select("doc_id", toxicity_score(F.col("text"), model).alias("score"))
