"""Benchmark decontamination using a positional inverted index, implemented entirely with DataFrame functions.

The index stores a posting for every word in the corpus. It is partitioned by document and sorted by term within
each file, so building it needs no shuffle and frequent words cause no data skew. A phrase is found by taking the
postings of its rarest term, shifted back by that term's offset, and intersecting them with the shifted postings of
the second-rarest term and then of all the others. One index can be reused for any number of benchmarks.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import document_key, to_keyed_rows, text_or_empty
from tillsight.operators.joins import broadcast_if_small
from tillsight.sources.scratch import materialize, temporary_table

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
SLOP = 2
POSITION_BUCKET_SIZE = 64
# When there are too many terms to broadcast, postings are prefiltered on the low SIEVE_BITS bits of the term hash.
MAX_BROADCAST_TERMS, SIEVE_BITS = 2**19, 22


def _tokenize() -> Column:
    return F.regexp_extract_all(
        F.translate(text_or_empty(), ascii_uppercase, ascii_lowercase), F.lit(WORD), 0
    )


def _build_postings(docs: DataFrame) -> DataFrame:
    """Build one posting per word, plus a null-term sentinel row per document that holds its key and word count."""
    numbered = docs.select(
        F.monotonically_increasing_id().alias("doc"),
        document_key().alias("key"),
        "text",
    )
    words = numbered.select(
        "doc",
        "key",
        F.posexplode(F.array_append(_tokenize(), None)).alias("position", "word"),
    )
    is_sentinel = F.col("word").isNull()
    term = F.when(~is_sentinel, F.xxhash64("word"))
    postings = words.select(
        term.alias("term"),
        "doc",
        "position",
        F.when(is_sentinel, F.col("key")).alias("key"),
    )
    return postings.sortWithinPartitions("term")


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted inverted index. ``doc`` is a surrogate key for an input row; ``term`` is a word's 64-bit hash."""

    rows: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> PositionalIndex:
        """Index every word in the documents and write the index to a new directory."""
        _build_postings(docs).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index."""
        return cls(spark.read.parquet(path))

    @classmethod
    @contextmanager
    def temporary(cls, docs: DataFrame) -> Iterator[PositionalIndex]:
        """Build an index in the shared scratch directory for the duration of a ``with`` block."""
        with temporary_table(docs.sparkSession, _build_postings(docs)) as rows:
            yield cls(rows)

    def documents(self) -> DataFrame:
        """Return ``doc``, ``key`` and ``n_words`` for every indexed document."""
        sentinels = self.rows.filter(F.col("term").isNull())
        return sentinels.select(
            "doc", "key", F.col("position").cast("long").alias("n_words")
        )

    def postings(self, terms: DataFrame) -> DataFrame:
        """Return ``(term, doc, position)`` for a superset of the values in ``terms.term``, without shuffling the index.

        Very large term sets are matched on their low bits to bound the broadcast size. The few false positives are
        removed by the caller's join on the full term.
        """
        unique = materialize(terms.select("term").distinct())
        key = (
            F.col("term")
            if unique.count() <= MAX_BROADCAST_TERMS
            else F.col("term").bitwiseAND(2**SIEVE_BITS - 1)
        )
        filter_keys = F.broadcast(unique.select(key.alias("wanted")).distinct())
        return self.rows.select("term", "doc", "position").join(
            filter_keys, key == F.col("wanted"), "left_semi"
        )


def _materialize_distinct(rows: DataFrame, column: str) -> DataFrame:
    return broadcast_if_small(materialize(rows.select(column).distinct()))


def benchmark_phrases(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``(item_id, phrase, terms)`` for each item's distinct word windows. Equal windows share a ``phrase`` hash.

    An item shorter than ``window_words`` produces a single window, and an item with no words produces none.
    """
    if not 0 < window_words < 64:
        raise ValueError("A window has 1 to 63 words")
    items = benchmark.select(
        "item_id",
        F.transform(_tokenize(), lambda word: F.xxhash64(word)).alias("words"),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    )
    terms = F.slice("words", F.col("start"), window_words)
    windows = items.filter(F.size("words") > 0).withColumn("start", F.explode(starts))
    return materialize(
        windows.select(
            "item_id", F.xxhash64(terms).alias("phrase"), terms.alias("terms")
        ).distinct()
    )


def _order_terms_by_frequency(index: PositionalIndex, phrases: DataFrame) -> DataFrame:
    """Collect each phrase's terms and offsets into ``steps``, rarest first.

    Phrases containing an unindexed term cannot match and are dropped.
    """
    terms = phrases.select("phrase", F.posexplode("terms").alias("offset", "term"))
    frequencies = index.postings(terms).groupBy("term").count()
    terms_with_counts = terms.join(
        broadcast_if_small(materialize(frequencies)), "term", "left"
    )
    steps = F.sort_array(F.collect_set(F.struct("count", "term", "offset")))
    plans = terms_with_counts.groupBy("phrase").agg(steps.alias("steps"))
    return broadcast_if_small(
        materialize(plans.filter(F.col("steps")[0]["count"].isNotNull()))
    )


def _join_postings(
    candidates: DataFrame, postings: DataFrame, slop: int, how: str
) -> DataFrame:
    """Join ``(doc, start, step)`` rows to postings of the step's term within ``slop`` of its expected position.

    The join key includes a position bucket to avoid a quadratic join when a word repeats throughout a long document.
    """
    bucket_size = max(POSITION_BUCKET_SIZE, 2 * slop)
    first_bucket, last_bucket = (
        F.floor((F.col("position") + delta) / bucket_size) for delta in (-slop, slop)
    )
    bucketed = postings.withColumn(
        "cell", F.explode(F.sequence(first_bucket, last_bucket))
    ).alias("found")
    expected_position = F.col("start") + F.col("step.offset")
    join_conditions = [
        F.col("wanted.doc") == F.col("found.doc"),
        F.col("step.term") == F.col("term"),
        F.floor(expected_position / bucket_size) == F.col("cell"),
        F.abs(F.col("position") - expected_position) <= slop,
    ]
    return candidates.alias("wanted").join(bucketed, join_conditions, how)


def find_phrases(
    index: PositionalIndex, phrases: DataFrame, slop: int = SLOP
) -> DataFrame:
    """Find every occurrence of the phrases, returning ``doc``, ``phrase``, ``start``, ``length`` and ``exact``.

    In a proximity match, each word is within ``slop`` positions of its expected position relative to the phrase's
    rarest word. This detects phrases with a few words inserted or swapped.
    """
    plans = _order_terms_by_frequency(index, phrases)
    steps = F.col("steps")
    rarest = steps[0]
    second = F.coalesce(F.get(steps, 1), steps[0])
    anchors = plans.select(
        "phrase",
        rarest["term"].alias("term"),
        rarest["offset"].alias("at"),
        second.alias("step"),
    )
    anchors = broadcast_if_small(materialize(anchors))
    start = F.col("position") - F.col("at")
    candidates = (
        index.postings(anchors)
        .join(anchors, "term")
        .select("doc", "phrase", start.alias("start"), "step")
    )
    pair_matches = _join_postings(
        candidates, index.postings(anchors.select("step.term")), slop, "left_semi"
    )
    filtered = materialize(pair_matches.drop("step"))

    # Restrict the long posting lists of frequent terms to the remaining candidate documents before intersecting them.
    postings = index.postings(plans.select(F.inline(steps))).join(
        _materialize_distinct(filtered, "doc"), "doc", "left_semi"
    )
    probes = filtered.join(plans, "phrase").select(
        "doc",
        "phrase",
        "start",
        F.size(steps).alias("length"),
        F.explode(steps).alias("step"),
    )
    offset_bit = F.expr("shiftleft(1L, step.offset)")
    is_exact_position = F.col("position") == F.col("start") + F.col("step.offset")
    matches = (
        _join_postings(probes, postings, slop, "inner")
        .groupBy("wanted.doc", "phrase", "start", "length")
        .agg(
            (F.bit_count(F.bit_or(offset_bit)) == F.col("length")).alias("near"),
            (
                F.bit_count(F.bit_or(F.when(is_exact_position, offset_bit)))
                == F.col("length")
            ).alias("exact"),
        )
    )
    return matches.filter("near").drop("near")


def _count_matched_words(matches: DataFrame) -> DataFrame:
    """Count the words covered by exact matches in each document. A document has at most one span per start position."""
    end = F.max(F.col("start") + F.col("length"))
    spans = matches.filter("exact").groupBy("doc", "start").agg(end.alias("end"))
    preceding = (
        Window.partitionBy("doc")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        F.col("end") - F.greatest("start", F.max("end").over(preceding)), F.lit(0)
    )
    return (
        spans.withColumn("gain", newly_covered)
        .groupBy("doc")
        .agg(F.sum("gain").alias("n_hit"))
    )


def _collect_matched_items(matches: DataFrame, phrases: DataFrame) -> DataFrame:
    phrase_items = broadcast_if_small(phrases).select(
        "phrase", F.col("item_id").cast("string").alias("item")
    )
    item_matches = (
        matches.select("doc", "phrase", "exact").distinct().join(phrase_items, "phrase")
    )
    exact_items = F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item"))))
    near_items = F.sort_array(F.array_except(F.collect_set("item"), exact_items))
    return item_matches.groupBy("doc").agg(
        exact_items.alias("items"), near_items.alias("near_items")
    )


def contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = SLOP,
) -> DataFrame:
    """Report each document's overlap with a benchmark of ``(item_id, text)`` rows.

    Returns ``doc_id``, ``n_words``, ``n_hit``, ``items`` and ``near_items``. Tokenisation lower-cases A to Z and splits
    on non-alphanumeric ASCII characters. ``n_hit`` counts the words covered by any exact window match, counting
    overlaps once. ``items`` lists the ids of the exactly matched items as sorted strings, and ``near_items`` lists
    those with only proximity matches.

    Null texts have no words, and long texts are not truncated. Duplicate rows and null ids each get an output row.
    Benchmark rows with the same id form one item; those with a null id count towards ``n_hit`` but are not listed.
    Extra columns are ignored. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    phrases = benchmark_phrases(benchmark, window_words)
    with PositionalIndex.temporary(docs) as index:
        matches = materialize(find_phrases(index, phrases, slop))
        documents = materialize(index.documents())
    report = documents.join(_count_matched_words(matches), "doc", "left").join(
        _collect_matched_items(matches, phrases), "doc", "left"
    )
    item_columns = [
        F.coalesce(name, F.array().cast("array<string>")).alias(name)
        for name in ("items", "near_items")
    ]
    return report.select(
        "key.doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        *item_columns,
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Drop rows that contain a benchmark window, including proximity matches when ``slop`` is positive.

    The remaining rows are returned unchanged. Tokenisation and edge cases are handled as in ``contamination_report``.
    Rows with the same id are evaluated independently, each on its own text.
    """
    phrases = benchmark_phrases(benchmark, window_words)
    with PositionalIndex.temporary(docs) as index:
        matched_docs = index.documents().join(
            find_phrases(index, phrases, slop), "doc", "left_semi"
        )
        contaminated_keys = _materialize_distinct(matched_docs, "key")
    return (
        to_keyed_rows(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )
