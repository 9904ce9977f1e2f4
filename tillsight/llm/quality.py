"""Quality filtering with weak supervision, using only DataFrame functions.

Each rule votes a text good or bad, or abstains. No labels are needed: expectation-maximisation estimates each rule's
accuracy on good and bad texts from the agreement between rules (Dawid and Skene, 1979). Each text is then scored by
its posterior probability of being good, so that a single unreliable rule cannot reject it.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import let, sigmoid, text_or_empty, combine_with_next
from tillsight.sources.scratch import cached, materialize

log = logging.getLogger(__name__)

GOOD, ABSTAIN, BAD = 1, 0, -1
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_WORDS_TO_VOTE = 8

# Priors on rule accuracy and class balance, and their strength as a pseudo-count of votes. Each rule checks for
# one defect, so it is expected to pass nearly all good texts but to catch only some of the bad ones.
PRIOR_ON_GOOD = 0.95
PRIOR_ON_BAD = 0.5
PRIOR_GOOD_SHARE = 0.8
PRIOR_VOTES = 10

# The most common function words in English, German, French and Spanish.
STOP_WORDS = (
    *(
        "the",
        "of",
        "and",
        "to",
        "a",
        "in",
        "is",
        "that",
        "it",
        "for",
        "with",
        "as",
        "was",
        "on",
        "be",
    ),
    *(
        "der",
        "die",
        "das",
        "und",
        "den",
        "von",
        "zu",
        "mit",
        "ist",
        "nicht",
        "sich",
        "ein",
        "eine",
    ),
    *(
        "le",
        "la",
        "les",
        "de",
        "des",
        "du",
        "et",
        "un",
        "une",
        "est",
        "que",
        "en",
        "dans",
        "pour",
    ),
    *("el", "los", "las", "del", "y", "se", "por", "con", "una", "para", "no"),
)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once. N-grams are compared by 64-bit hash."""
    ngram_hashes = words
    for offset in (2**power for power in range(WINDOW_WORDS.bit_length() - 1)):
        ngram_hashes = combine_with_next(
            ngram_hashes, lambda left, right: F.xxhash64(left, right), offset
        )

    def count_covered_words(hashes: Column) -> Column:
        sorted_hashes = F.sort_array(
            F.transform(
                hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("at"))
            )
        )
        duplicate_pairs = combine_with_next(
            sorted_hashes,
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
        )
        starts = F.sort_array(F.flatten(F.array_compact(duplicate_pairs)))
        increments = combine_with_next(
            starts,
            lambda start, next_start: F.least(next_start - start, F.lit(WINDOW_WORDS)),
        )
        total = F.aggregate(increments, F.lit(WINDOW_WORDS), lambda acc, x: acc + x)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), total
        ).otherwise(0)

    return let(ngram_hashes, count_covered_words)


def compute_quality_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the counts used by the rules, computed over the full text without a shuffle.

    Words are delimited by ASCII whitespace, and blank lines are not counted.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_chars_excluding(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    tokenized_df = docs.select("doc_id", text_or_empty().alias("text")).select(
        "*",
        F.transform(
            F.regexp_extract_all(text, F.lit(r"\S+"), 0), lambda word: F.xxhash64(word)
        ).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias("lines"),
    )
    stop_word_hashes = [F.xxhash64(F.lit(word)) for word in STOP_WORDS]
    counts = {
        "n_words": F.size(words),
        "word_chars": count_chars_excluding(r"\s+"),
        "n_symbols": count_chars_excluding(r"[^#*$%&|<>]+"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_ended_lines": F.size(
            F.filter(
                lines,
                lambda line: F.right(line, F.lit(4)).rlike(r"[.!?。][\"'”»)]?\s*$"),
            )
        ),
        "n_letters": count_chars_excluding(r"[^\p{L}\p{M}]+"),
        "n_capitals": count_chars_excluding(r"\P{Lu}+"),
        "n_plain_words": F.regexp_count(
            text, F.lit(r"(?<!\S)[\"“«(¿¡]?+[\p{L}\p{M}'’-]++[\"”»)]?+[.,;:!?]?+(?!\S)")
        ),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(stop_word_hashes))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_doubled_words": F.size(
            F.array_remove(combine_with_next(words, lambda a, b: a == b), False)
        ),
    }
    return tokenized_df.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def vote(is_good: Column, is_bad: Column) -> Column:
    """Return a rule's vote, abstaining if neither condition holds or the text is too short to assess."""
    abstain_if_short = F.when(F.col("n_words") < MIN_WORDS_TO_VOTE, ABSTAIN)
    return abstain_if_short.when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default vote expressions over the columns of ``compute_quality_signals``, keyed by rule name."""

    def low_ratio_rule(
        numerator: str, denominator: str, good_max: float, bad_min: float
    ) -> Column:
        return vote(
            F.try_divide(numerator, denominator) <= good_max,
            F.try_divide(numerator, denominator) >= bad_min,
        )

    def high_ratio_rule(
        numerator: Column | str,
        denominator: Column | str,
        good_min: float,
        bad_max: float,
    ) -> Column:
        return vote(
            F.try_divide(numerator, denominator) >= good_min,
            F.try_divide(numerator, denominator) <= bad_max,
        )

    mean_word_length = F.try_divide("word_chars", "n_words")
    return {
        "few_symbols": low_ratio_rule("n_symbols", "n_words", 0.05, 0.15),
        "few_capitals": low_ratio_rule("n_capitals", "n_letters", 0.15, 0.4),
        "few_repeated_lines": low_ratio_rule("n_dup_lines", "n_lines", 0.1, 0.3),
        "few_repeated_passages": low_ratio_rule("n_repeat_words", "n_words", 0.1, 0.3),
        "few_doubled_words": low_ratio_rule("n_doubled_words", "n_words", 0.08, 0.25),
        "mostly_letters": high_ratio_rule("n_letters", "word_chars", 0.9, 0.8),
        "mostly_plain_words": high_ratio_rule("n_plain_words", "n_words", 0.85, 0.7),
        "has_stop_words": high_ratio_rule("n_stop_words", "n_words", 0.12, 0.04),
        "ends_its_lines": high_ratio_rule("n_ended_lines", "n_lines", 0.6, 0.2),
        "varied_vocabulary": high_ratio_rule(
            F.log1p("n_distinct_words"), F.log1p("n_words"), 0.85, 0.78
        ),
        "usual_word_length": vote(
            mean_word_length.between(3, 7.5), ~mean_word_length.between(2.5, 10)
        ),
    }


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good texts, and each rule's accuracy on good and on bad texts, excluding abstentions."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Return the probability that a text is good given its array of votes. Abstentions are ignored."""
        accuracies = list(zip(self.on_good, self.on_bad))
        good_vote_weights = F.lit(
            [math.log(on_good / (1 - on_bad)) for on_good, on_bad in accuracies]
        )
        bad_vote_weights = F.lit(
            [math.log((1 - on_good) / on_bad) for on_good, on_bad in accuracies]
        )

        def log_likelihood_ratio(rule_vote: Column, i: Column) -> Column:
            return (
                F.when(rule_vote == GOOD, good_vote_weights[i])
                .when(rule_vote == BAD, bad_vote_weights[i])
                .otherwise(0.0)
            )

        prior_log_odds = F.lit(math.log(self.good_share / (1 - self.good_share)))
        return sigmoid(
            F.aggregate(
                F.transform(votes, log_likelihood_ratio),
                prior_log_odds,
                lambda acc, x: acc + x,
            )
        )

    def distance(self, other: LabelModel) -> float:
        """Return the maximum absolute difference between the two models' parameters."""
        params, other_params = (
            (model.good_share, *model.on_good, *model.on_bad) for model in (self, other)
        )
        return max(abs(a - b) for a, b in zip(params, other_params))


def fit_label_model(
    votes_df: DataFrame, rules: int, tolerance: float = 1e-4, max_steps: int = 500
) -> LabelModel:
    """Run expectation-maximisation on the ``votes`` arrays until every parameter changes by less than ``tolerance``.

    Rows are pre-aggregated by vote pattern, so each iteration is one aggregation over at most 3^rules patterns.
    """

    def smoothed_accuracy(
        weight: Column, is_correct: Column, has_voted: Column, prior: float
    ) -> Column:
        correct, total = (
            F.coalesce(F.sum(F.when(condition, weight)), F.lit(0.0))
            for condition in (is_correct, has_voted)
        )
        return (correct + prior * PRIOR_VOTES) / (total + PRIOR_VOTES)

    good_count = F.col("good")
    bad_count = F.col("count") - F.col("good")
    votes = [F.col("votes")[i] for i in range(rules)]
    good_share = (F.sum(good_count) + PRIOR_GOOD_SHARE * PRIOR_VOTES) / (
        F.sum("count") + PRIOR_VOTES
    )
    estimates = [
        F.coalesce(good_share, F.lit(PRIOR_GOOD_SHARE)).alias("good_share"),
        F.array(
            *(
                smoothed_accuracy(good_count, v == GOOD, v != ABSTAIN, PRIOR_ON_GOOD)
                for v in votes
            )
        ).alias("on_good"),
        F.array(
            *(
                smoothed_accuracy(bad_count, v == BAD, v != ABSTAIN, PRIOR_ON_BAD)
                for v in votes
            )
        ).alias("on_bad"),
    ]
    model = LabelModel(
        PRIOR_GOOD_SHARE, (PRIOR_ON_GOOD,) * rules, (PRIOR_ON_BAD,) * rules
    )
    with cached(materialize(votes_df.groupBy("votes").count())) as patterns_df:
        for _ in range(max_steps):
            expected_df = patterns_df.withColumn(
                "good", F.col("count") * model.posterior(F.col("votes"))
            )
            params = expected_df.agg(*estimates).first()
            model, previous_model = (
                LabelModel(
                    params.good_share, tuple(params.on_good), tuple(params.on_bad)
                ),
                model,
            )
            if model.distance(previous_model) < tolerance:
                return model
    log.warning("The rules' accuracies were still moving after %d steps", max_steps)
    return model


def score_quality(
    docs: DataFrame, rules: Mapping[str, Column] | None = None, threshold: float = 0.5
) -> DataFrame:
    """Return each row's signals, ``votes`` by rule name, posterior ``quality``, ``base_failed`` and ``kept``.

    A text fails the base filter if it has fewer than 20 words or over 30% of its words are in repeated 8-grams. Any
    other text is kept if its quality is at least ``threshold``. Null text is treated as empty: all counts are 0, all
    rules abstain and it fails the base filter. Long text is processed in full, in O(n log n) time. Duplicate rows and
    null ids are scored and counted like any others, extra columns are ignored, and empty input returns no rows.
    """
    rules = rules or default_rules()
    votes_df = materialize(compute_quality_signals(docs)).withColumn(
        "votes", F.array(*rules.values())
    )
    model = fit_label_model(votes_df, len(rules))
    log.info(
        "Accuracy on good and bad texts: %s",
        dict(zip(rules, zip(model.on_good, model.on_bad))),
    )

    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {"quality": model.posterior(F.col("votes")), "base_failed": base_failed}
    )
    is_kept = ~F.col("base_failed") & (F.col("quality") >= threshold)
    return scored_df.withColumns(
        {"votes": F.map_from_arrays(F.lit(list(rules)), "votes"), "kept": is_kept}
    )
