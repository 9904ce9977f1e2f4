"""N-gram language model scoring with a weighted backoff automaton (Allauzen, Mohri and Roark, 2003).

Every history seen in training is a state. Its arcs carry the smoothed probabilities of the words seen after it,
and its failure arc leads to the history without its oldest word, weighted by the remaining probability mass.
Scoring makes a single left-to-right pass over a text, tracking the state and summing the weights.

The full automaton is as large as the corpus, so it is never built on one machine. Each block of documents receives
the corpus-wide counts of its own n-grams and builds only the states and arcs reachable from its texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import sizes_to_offsets
from tillsight.llm.ngram_counts import (
    BLOCK_BYTES,
    END_TOKEN,
    ENTRIES_PER_SHARD,
    FINGERPRINT_BITS,
    MAX_FAN_OUT,
    TokenBlock,
    ShardLayout,
    compute_corpus_counts,
    plan_shards,
    read_counts,
    build_token_blocks,
)
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

ORDER = 3
ROOT_STATE = 0
LANE_TOKENS = 64


class Smoothing(NamedTuple):
    """A Dirichlet prior on each history (MacKay and Peto, 1995): P(w | h) = (c(hw) + m P(w | h')) / (c(h) + m).

    h' is h without its oldest word, and m = ``strength`` * c(h) ^ ``growth``, because the variety of words that follow
    a history grows with its count. Unigrams use additive smoothing, with a pseudocount of ``added`` for each word and
    for a single unknown word.
    """

    strength: float = 20.0
    growth: float = 0.7
    added: float = 0.5

    def left_over(self, history_counts: np.ndarray) -> np.ndarray:
        """Return each history's backoff weight, m / (c(h) + m): the probability mass given to the shorter history."""
        prior = self.strength * np.maximum(history_counts, 1) ** self.growth
        return prior / (history_counts + prior)

    def interpolated(
        self, counts: np.ndarray, history_counts: np.ndarray, backoff_probs: np.ndarray
    ) -> np.ndarray:
        """Return P(w | h), given c(hw), c(h) and P(w | h')."""
        backoff_weight = self.left_over(history_counts)
        return (1 - backoff_weight) * counts / np.maximum(
            history_counts, 1
        ) + backoff_weight * backoff_probs

    def unigram(
        self, counts: np.ndarray, total_tokens: int, vocab_size: int
    ) -> np.ndarray:
        """Return the smoothed unigram probabilities for the given word counts."""
        return (counts + self.added) / (total_tokens + self.added * (vocab_size + 1))


class Automaton(NamedTuple):
    """Arcs sorted by ``state * words + word`` with their targets and weights, and each state's failure arc."""

    words: int
    arcs: np.ndarray
    targets: np.ndarray
    weights: np.ndarray
    failures: np.ndarray
    failure_weights: np.ndarray

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Advance each state by its word in place and return the weights. The root has an arc for every word."""
        weights = np.zeros(len(states))
        pending = np.argsort(states)
        while len(pending):
            arc_keys = states[pending] * self.words + words[pending]
            arc_idx = np.minimum(self.arcs.searchsorted(arc_keys), len(self.arcs) - 1)
            found = self.arcs[arc_idx] == arc_keys
            matched = pending[found]
            arc_idx = arc_idx[found]
            pending = pending[~found]
            weights[matched] += self.weights[arc_idx]
            states[matched] = self.targets[arc_idx]
            weights[pending] += self.failure_weights[states[pending]]
            states[pending] = self.failures[states[pending]]
        return weights

    def traverse(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of every token, scanning from left to right.

        Tokens are split into lanes that advance in lockstep. A state depends on at most the last ``context_size``
        tokens, so warming up each lane on the tokens before its start gives the same state as a sequential scan.
        """
        starts = np.arange(0, len(tokens), LANE_TOKENS)
        states = np.full(len(starts), ROOT_STATE)
        weights = [
            self.step(states, tokens.take(starts + i, mode="wrap"))
            for i in range(-context_size, LANE_TOKENS)
        ]
        return np.stack(weights[context_size:], axis=1).ravel()[: len(tokens)]


class _Model(NamedTuple):
    plan: Sequence[ShardLayout]
    smoothing: Smoothing
    total: int
    distinct: int


class _NgramLevel(NamedTuple):
    """A block's distinct n-grams of one order, sorted by address.

    ``numbers`` is their id range. Ids are consecutive across orders, starting after the root's 0. For each n-gram,
    ``words`` holds its last word, ``histories`` the id of its prefix (without the last word) and ``suffixes`` the id
    of its suffix (without the first word).
    """

    numbers: slice
    words: np.ndarray
    histories: np.ndarray
    suffixes: np.ndarray


def _iter_ngram_levels(
    block: TokenBlock, plan: Sequence[ShardLayout]
) -> Iterator[_NgramLevel]:
    id_ending_at = np.full(len(block.tokens), ROOT_STATE, np.int32)
    next_id = ROOT_STATE + 1
    for layout in plan:
        positions, addresses = block.ngrams(layout)
        ranks = np.unique(addresses, return_inverse=True)[1]
        end_pos = np.empty(ranks.max(initial=-1) + 1, np.int32)
        end_pos[ranks] = positions
        ids = slice(next_id, next_id + len(end_pos))
        yield _NgramLevel(
            ids,
            block.tokens[end_pos].astype(np.int32),
            id_ending_at[end_pos - 1],
            id_ending_at[end_pos],
        )
        id_ending_at[positions], next_id = next_id + ranks, ids.stop


def _build_automaton(
    block: TokenBlock, corpus_counts: pa.Table, model: _Model
) -> tuple[Automaton, np.ndarray]:
    """Build the sub-automaton reachable from a block, and return it with the training count of each token.

    An n-gram's id identifies both the arc that consumes its last word and the resulting state. An n-gram that is
    unseen, is of the highest order or ends a text has no state, so its arc has the same target as its suffix's arc.
    """
    unigrams, *higher_orders = levels = list(_iter_ngram_levels(block, model.plan))
    counts = np.concatenate(
        [
            [model.total],
            *(read_counts(corpus_counts, layout.order) for layout in model.plan),
        ]
    )
    probs = np.ones(len(counts))
    targets = np.full(len(counts), ROOT_STATE, np.int32)
    probs[unigrams.numbers] = model.smoothing.unigram(
        counts[unigrams.numbers], model.total, model.distinct
    )
    for ids, _, histories, suffixes in higher_orders:
        # An n-gram cannot be more frequent than its prefix or suffix, so capping corrects most fingerprint collisions.
        counts[ids] = np.minimum(
            counts[ids], np.minimum(counts[histories], counts[suffixes])
        )
        probs[ids] = model.smoothing.interpolated(
            counts[ids], counts[histories], probs[suffixes]
        )
    for ids, words, histories, suffixes in levels:
        is_state = (
            (counts[ids] > 0)
            & (ids != levels[-1].numbers)
            & ((words != END_TOKEN) | (histories == ROOT_STATE))
        )
        targets[ids] = np.where(
            is_state, np.arange(ids.start, ids.stop), targets[suffixes]
        )

    vocab_size = len(block.hashes)
    arcs = np.concatenate(
        [
            [-1],
            *(
                level.histories.astype(np.int64) * vocab_size + level.words
                for level in levels
            ),
        ]
    )
    arc_ids = np.flatnonzero((counts > 0) | (arcs < vocab_size))[1:]
    arc_ids = arc_ids[np.argsort(arcs[arc_ids])]
    failures = np.concatenate(
        [[ROOT_STATE], *(level.suffixes for level in levels[:-1])]
    )
    failure_weights = np.log10(model.smoothing.left_over(counts[: len(failures)]))
    automaton = Automaton(
        vocab_size,
        arcs[arc_ids],
        targets[arc_ids],
        np.log10(probs[arc_ids]),
        failures,
        failure_weights,
    )
    word_counts = np.zeros(vocab_size, np.int64)
    word_counts[unigrams.words] = counts[unigrams.numbers]
    return automaton, word_counts[block.tokens]


def _score_block(
    block_table: pa.Table, corpus_counts: pa.Table, model: _Model
) -> pa.Table:
    block = TokenBlock.read(block_table).as_addressed(model.plan[0])
    automaton, counts = _build_automaton(block, corpus_counts, model)
    starts = sizes_to_offsets(block.lengths)[:-1]
    unigram_probs = model.smoothing.unigram(counts, model.total, model.distinct)
    return pa.table(
        {
            "doc_id": block_table["doc_ids"][0].values,
            "training": block_table["training"][0].values,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "train_tokens": np.full(len(starts), model.total),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(
                automaton.traverse(block.tokens, len(model.plan) - 1), starts
            ),
        }
    )


def score_documents(
    docs: DataFrame,
    training: Column,
    order: int = ORDER,
    smoothing: Smoothing = Smoothing(),
    fingerprint_bits: int | None = FINGERPRINT_BITS,
    block_bytes: int = BLOCK_BYTES,
    entries_per_shard: int = ENTRIES_PER_SHARD,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Score every row with an unpruned n-gram model trained on the rows where ``training`` is true.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, the log10
    probabilities ``base_score`` (unigrams only) and ``score``, and ``perplexity``. Texts are split on ASCII whitespace,
    A to Z are lowercased, and an end token is appended. To score one corpus with a model of another, pass their union.
    Set ``fingerprint_bits`` to None to disable hash truncation. The last three parameters limit the work per task and
    do not affect the results.

    A null or empty text consists of just the end token, and long texts are not truncated. Duplicate rows are each
    counted and scored, null ids are kept, and a null ``training`` is treated as false. With no training rows, every
    token maps to the unknown word and all scores are 0. Extra columns are ignored, and empty input returns no rows.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    blocks = build_token_blocks(docs, training, block_bytes)
    plan, senders = plan_shards(blocks, order, entries_per_shard, fingerprint_bits)
    unigrams = materialize(
        compute_corpus_counts(blocks, plan[:1], senders, max_fan_out)
    )
    total_tokens, vocab_size = unigrams.agg(F.sum("total"), F.sum("distinct")).first()
    model = _Model(plan, smoothing, total_tokens or 0, vocab_size or 0)

    corpus_counts = unigrams.unionByName(
        compute_corpus_counts(blocks, plan[1:], senders, max_fan_out)
    ).drop("total", "distinct")
    schema = (
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, training boolean, n_tokens long, n_known long,"
        " train_tokens long, base_score double, score double"
    )
    cogrouped = blocks.groupBy("block").cogroup(corpus_counts.groupBy("block"))
    scored = cogrouped.applyInArrow(
        lambda block_table, counts: _score_block(block_table, counts, model), schema
    )
    return scored.withColumn(
        "perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))
    )
