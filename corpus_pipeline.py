"""Build training sequences from raw documents: language ID, near-deduplication, decontamination, PII redaction, packing.

Each stage takes the SparkSession, the previous stage's output, and the source directory for the other tables. Every
stage except the last preserves its input columns, regardless of their names. Long texts are not truncated, and every
stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.batches import use_small_batches
from tillsight.llm.decontamination import drop_contaminated
from tillsight.llm.jobs import read_documents
from tillsight.llm.language_id import fit_language_model, filter_by_language
from tillsight.llm.packing import bucket_sequences, decompose_documents
from tillsight.llm.pii import fit_default_span_model, redact
from tillsight.llm.simhash import drop_near_duplicates
from tillsight.sources.scratch import materialize
from tillsight.sources.star import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mostly in one of the languages learned from the corpus's own ``lang`` labels.

    Drops null and empty texts, texts without letters, noise, and languages with no ``lang`` label. Documents with a
    null or incorrect ``lang`` are classified by their text like any other, and duplicate rows are kept or dropped
    together. If no row has a ``lang``, every text containing a letter is kept.
    """
    use_small_batches(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document (nulls last) per group of exact or near duplicates. Identical rows collapse to one."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing ten consecutive words from a benchmark item, or the whole item if it is shorter.

    Each row is checked on its own text, regardless of its ID. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present. All rows are kept and null texts stay null."""
    redacted_df = redact(docs, fit_default_span_model(spark, docs))
    return (
        redacted_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into token ID sequences of power-of-two lengths. A null text yields only the end token ID."""
    return bucket_sequences(
        decompose_documents(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
