"""Language identification with a byte-level CNN, trained on a bounded sample and applied to full texts.

A softmax assigns all probability to the known languages, even for an unseen script. To compensate, the score is
reduced for texts whose letter trigrams were rare or absent in training. The predicted language is unaffected.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    flatten_to_bytes,
    map_batches,
    sizes_to_offsets,
    text_slices,
)
from tillsight.llm.byte_network import (
    FILTERS_PER_WIDTH,
    MAX_FILTER_WIDTH,
    Network,
    predict_probabilities,
    init_network,
    train,
)
from tillsight.llm.columns import let
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
WINDOW_BYTES = 64
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
CHUNK_CHARS = 512
MAX_EXAMPLES = 12_000
WINDOWS_PER_STEP = 64
MIN_SCORE = 0.5
TRIGRAM_BITS = 18
# The rarest trigrams, up to this fraction of the training text, are assumed to be typos or noise and count as unknown.
RARE_SHARE = 0.02
# Thresholds on actual / expected trigram coverage. The score falls linearly to 0 from FAMILIAR down to FOREIGN.
FOREIGN, FAMILIAR = 0.3, 0.7


class LanguageModel(NamedTuple):
    """A trained language classifier: the sorted language labels and the network that predicts them.

    ``familiar`` flags the known byte trigrams by hash, and ``usual_share`` is their expected coverage of unseen text.
    """

    languages: tuple[str, ...]
    network: Network
    familiar: np.ndarray
    usual_share: float


def _lowercase_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased texts as a byte buffer, zero-padded by one window, and their offsets."""
    data, offsets = flatten_to_bytes(pc.utf8_lower(texts))
    return np.pad(data, (0, WINDOW_BYTES)), offsets


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Extract a fixed-size byte window at each start offset, zeroing the bytes from its end offset onwards."""
    return sliding_window_view(data, WINDOW_BYTES)[starts] * (
        np.arange(WINDOW_BYTES) < (ends - starts)[:, None]
    )


def _is_letter(data: np.ndarray) -> np.ndarray:
    return (data >= ord("a")) & (data <= ord("z")) | (data >= 0x80)


def sample_training_chunks(labelled: DataFrame, max_examples: int) -> pa.Table:
    """Split the texts into chunks and sample up to ``max_examples``, balancing the languages as evenly as possible.

    A chunk's sort key is a hash of its text and index, scaled by its language's chunk count. Only about
    ``max_examples`` chunks per language have a key low enough to be sampled, so the rest are dropped during the scan.
    """
    num_chunks = F.ceil(F.length("text") / CHUNK_CHARS).cast("int").alias("pieces")
    valid = labelled.select(F.col("lang").cast("string"), "text", num_chunks).filter(
        "lang IS NOT NULL AND text != ''"
    )
    lang_sizes = (
        valid.groupBy("lang")
        .agg(F.sum("pieces").alias("size"))
        .orderBy(F.desc("size"), "lang")
    )

    def sort_key(chunk_index: Column) -> Column:
        return F.abs(F.xxhash64("digest", chunk_index) / 2.0**63) * F.col("size")

    joined = valid.join(F.broadcast(lang_sizes.limit(max_examples)), "lang").withColumn(
        "digest", F.xxhash64("text")
    )
    indices = F.filter(
        F.sequence(F.lit(0), F.col("pieces") - 1), lambda i: sort_key(i) <= max_examples
    )
    chunks = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(f"(?s).{{1,{CHUNK_CHARS}}}"), 0
    )
    selected = let(
        chunks,
        lambda arr: F.transform(
            indices, lambda i: F.struct(sort_key(i), "lang", F.get(arr, i))
        ),
    )
    candidates = joined.select(F.inline(F.when(F.size(indices) > 0, selected)))
    with_letters = candidates.toDF("turn", "lang", "piece").filter(
        F.col("piece").rlike(r"\p{L}")
    )
    return (
        with_letters.distinct()
        .orderBy(*with_letters.columns)
        .limit(max_examples)
        .toArrow()
    )


def _hash_trigrams(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a letter mask and the hash of the trigram centred on each byte. Non-letter bytes are hashed as zero."""
    is_letter = _is_letter(data)
    padded = np.pad(data * is_letter, 1).astype(np.uint32)
    return is_letter, (padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]) * np.uint32(
        0x9E3779B1
    ) >> (32 - TRIGRAM_BITS)


def _fit_known_trigrams(chunks: pa.Array) -> tuple[np.ndarray, float]:
    """Return the known-trigram flags and their expected coverage of unseen text.

    Coverage is estimated from the known trigrams that occur at least twice (Good, 1953).
    """
    is_letter, trigrams = _hash_trigrams(_lowercase_bytes(chunks)[0])
    counts = np.bincount(trigrams[is_letter], minlength=2**TRIGRAM_BITS)
    sorted_counts = np.sort(counts)
    is_known = counts >= max(
        sorted_counts[np.cumsum(sorted_counts).searchsorted(RARE_SHARE * counts.sum())],
        1,
    )
    return is_known, counts[is_known & (counts > 1)].sum() / max(counts.sum(), 1)


def _training_batches(
    chunks: pa.Array, class_ids: np.ndarray, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of random windows and their labels. A third are truncated to mimic short texts and text endings."""
    data, offsets = _lowercase_bytes(chunks)
    while True:
        indices = rng.integers(len(class_ids), size=WINDOWS_PER_STEP)
        lengths = np.minimum(
            rng.integers(4, 3 * WINDOW_BYTES, WINDOWS_PER_STEP), WINDOW_BYTES
        )
        chunk_starts = offsets[indices]
        chunk_ends = offsets[indices + 1]
        starts = rng.integers(
            chunk_starts, np.maximum(chunk_ends - lengths, chunk_starts) + 1
        )
        yield _extract_windows(
            data, starts, np.minimum(starts + lengths, chunk_ends)
        ), class_ids[indices]


def fit_language_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    steps: int = 1000,
    filters_per_width: int = FILTERS_PER_WIDTH,
) -> LanguageModel:
    """Train a language classifier on ``text`` and ``lang``. Use more steps and filters for dozens of languages.

    An example is a labelled 512-character chunk from any position in any text. ``max_examples`` caps how many are
    collected to the driver and is the only limit on the training data. Rows with a null language or no letters are
    skipped, and duplicate texts count once. With no usable rows the model has no languages. Training is deterministic
    regardless of partitioning. Extra columns are ignored.
    """
    sample = sample_training_chunks(labelled, max_examples)
    languages, class_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(0)
    chunks = sample["piece"].combine_chunks()
    network = init_network(len(languages), rng, filters_per_width)
    if len(languages) > 1:
        train(network, _training_batches(chunks, class_ids, rng), steps)
    return LanguageModel(tuple(languages), network, *_fit_known_trigrams(chunks))


def _mean_language_probabilities(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Average each text's language probabilities over sliding windows that cover it, weighted by letter count."""
    window_counts = np.maximum(-(-np.diff(offsets) // STRIDE), 1)
    first_window = sizes_to_offsets(window_counts)[:-1]
    text_idx = np.repeat(np.arange(len(window_counts)), window_counts)
    windows = _extract_windows(
        data,
        offsets[text_idx]
        + STRIDE * (np.arange(len(text_idx)) - first_window[text_idx]),
        offsets[text_idx + 1],
    )
    letter_counts = _is_letter(windows).sum(axis=1) + 1e-9
    totals = np.add.reduceat(
        predict_probabilities(network, windows) * letter_counts[:, None], first_window
    )
    return totals / totals.sum(axis=1, keepdims=True)


def _trigram_coverage_score(
    model: LanguageModel, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Score each text's known-trigram coverage from 0 (out of distribution) to 1.

    The counts are smoothed because a single unusual word is too little evidence.
    """
    is_letter, trigrams = _hash_trigrams(data)
    is_known = is_letter & model.familiar[trigrams]
    num_known, num_letters = (
        np.diff(sizes_to_offsets(flags)[offsets]) + 2 for flags in (is_known, is_letter)
    )
    return np.interp(
        num_known / num_letters / max(model.usual_share, 1e-9),
        [FOREIGN, FAMILIAR],
        [0, 1],
    )


def _predict_top_languages(
    model: LanguageModel, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = _lowercase_bytes(texts)
    probs = _mean_language_probabilities(model.network, data, offsets)
    return probs.argmax(axis=1), probs.max(axis=1) * _trigram_coverage_score(
        model, data, offsets
    )


def predicted_language(text: Column, model: LanguageModel) -> Column:
    """Return a struct of ``lang_pred`` and its confidence ``score`` from 0 to 1.

    Mixed, ambiguous and out-of-distribution texts score low. The result is ``und`` with a score of 0 if the text is
    null or has no letters, or if the model has no languages. Long texts are not truncated. Ties go to the language
    that sorts first.
    """
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
    )
    if not model.languages:
        return undetermined

    def predict(texts: pa.Array) -> pa.Array:
        results = (
            _predict_top_languages(model, texts[text_slice])
            for text_slice in text_slices(texts)
        )
        class_ids, scores = map(np.concatenate, zip(*results))
        has_letters = pc.match_substring_regex(texts, r"\pL")
        languages = pc.if_else(
            has_letters, pa.array(model.languages).take(class_ids), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [languages, pc.if_else(has_letters, scores, 0.0)], ["lang_pred", "score"]
        )

    return map_batches(
        predict,
        F.make_valid_utf8(F.coalesce(text, F.lit(""))),
        "lang_pred string, score double",
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id`` and the ``predicted_language`` fields for every row, including duplicates and null ids.

    Extra columns are ignored, and empty input returns no rows.
    """
    predictions = docs.select(
        "doc_id", predicted_language(F.col("text"), model).alias("predicted")
    )
    return predictions.select("doc_id", "predicted.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` in one of ``languages`` (by default, all the model's languages).

    Texts with no letters are always dropped, as are noise and scripts not seen in training. A model with no languages
    only drops texts with no letters. All columns are preserved unchanged, and empty input returns no rows.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = predicted_language(F.col("text"), model)
    allowed_languages = list(model.languages if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )
