"""Jobs that run the corpus operators on a source's ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables.

Each job returns a compact report, with checksums in place of texts, token ids and centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillsight.llm.centroids import assign_to_centroids, cluster_summary, fit_centroids
from tillsight.llm.columns import in_fold, text_or_empty
from tillsight.llm.decontamination import contamination_report
from tillsight.llm.filter_audit import audit_filters
from tillsight.llm.language_id import fit_language_model, identify_languages
from tillsight.llm.lm_scoring import score_documents
from tillsight.llm.maxscore import top_k_search
from tillsight.llm.ngram_counts import FINGERPRINT_BITS
from tillsight.llm.packing import bucket_sequences, decompose_documents
from tillsight.llm.pii import fit_default_span_model, detect_pii
from tillsight.llm.pii_candidates import CERTAIN_KINDS, KINDS
from tillsight.llm.quality import BAD, GOOD, score_quality
from tillsight.llm.quotations import format_chats, link_quotations
from tillsight.llm.sharding import assign_shards
from tillsight.llm.simhash import find_near_duplicate_groups
from tillsight.llm.toxicity import fit_toxicity_model, score_toxicity
from tillsight.llm.vectors import quantise
from tillsight.sources.scratch import materialize, estimate_size_bytes
from tillsight.sources.star import read_table

SMALL_BYTES_PER_CORE = 4 * 2**20


def read_documents(spark: SparkSession, source: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning it if it is too small for the scan to use every core."""
    docs = read_table(spark, source, "documents")
    cores = spark.sparkContext.defaultParallelism
    return (
        docs.repartition(cores)
        if estimate_size_bytes(docs) < cores * SMALL_BYTES_PER_CORE
        else docs
    )


def balanced_shards(spark: SparkSession, source: str, shards: int = 8) -> DataFrame:
    """Assign documents to shards of similar byte size, colocating identical texts. Null text is treated as empty."""
    text = text_or_empty()
    manifest = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("digest"),
    )
    return assign_shards(
        materialize(manifest), F.col("digest"), F.col("size"), shards
    ).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law")),
        *("shard", "slot", F.lit(None).cast("int").alias("grown_shard")),
    )


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts, and whether the weighted rule votes keep it."""

    def count_votes(vote_value: int) -> Column:
        return F.size(F.filter(F.map_values("votes"), lambda vote: vote == vote_value))

    return score_quality(read_documents(spark, source)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ),
        *(
            "quality",
            count_votes(GOOD).alias("votes_for"),
            count_votes(BAD).alias("votes_against"),
        ),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_documents(spark, source))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quoted_conversations(
    spark: SparkSession, source: str, table: str = "messages", scope: str | None = None
) -> DataFrame:
    """Reconstruct conversations from the quotations in a table of ``message_id``, ``sent``, ``role`` and ``text``.

    ``scope`` names a grouping column, such as the mailing list. Quotations are only linked within a group.
    """
    return format_chats(
        link_quotations(
            read_table(spark, source, table), F.col(scope) if scope else None
        )
    )


def toxicity_scores(
    spark: SparkSession, source: str, threshold: float = 0.3
) -> DataFrame:
    """Score every document for toxicity, with the labels of a quarter of the ids held out of training."""
    held_out = in_fold(4, 2)
    labels = read_table(spark, source, "labels").filter(~held_out)
    model = fit_toxicity_model(read_table(spark, source, "documents"), labels)
    return score_toxicity(read_documents(spark, source), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def packed_pieces(
    spark: SparkSession, source: str, tokenizer: str | None = None
) -> DataFrame:
    """Split documents into sequences of power-of-two lengths and report the CRC-32 of each one's token ids."""
    chunks = decompose_documents(read_documents(spark, source), tokenizer)
    return bucket_sequences(
        chunks.select(
            "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a digest of those flagged ``certain``."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            label = F.concat_ws(":", span["kind"], span["start"], span["end"])
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span["kind"]),
                span["start"],
                label.alias("label"),
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["label"], ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    certain_spans = F.filter("spans", lambda span: span["certain"])
    docs = read_documents(spark, source)
    return detect_pii(docs, fit_default_span_model(spark, docs)).select(
        "doc_id",
        *map(count_certain_spans, CERTAIN_KINDS),
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def language_model_scores(
    spark: SparkSession, source: str, fingerprint_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Score every document under a trigram model of the corpus, with a fifth of the ids held out of training.

    Set ``fingerprint_bits`` to 0 to identify n-grams by their full hashes.
    """
    scored = score_documents(
        read_documents(spark, source),
        ~in_fold(5, 1),
        fingerprint_bits=fingerprint_bits or None,
    )
    return scored.withColumn("training", ~F.col("training")).withColumnRenamed(
        "training", "held_out"
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, with a fifth of the ids held out of training."""
    held_out = in_fold(5, 0)
    model = fit_language_model(read_table(spark, source, "documents").filter(~held_out))
    predictions = identify_languages(read_documents(spark, source), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and its exact and near-match benchmark items."""
    return contamination_report(
        read_documents(spark, source), read_table(spark, source, "benchmark")
    ).select(
        *("doc_id", "n_words", "n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def nearest_vectors(
    spark: SparkSession, source: str, k: int = 10, query_every: int = 100
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product of each embedding whose id is a multiple of ``query_every``."""
    vectors = materialize(quantise(read_table(spark, source, "embeddings"), scale=1024))
    return top_k_search(vectors, vectors.filter(F.col("vec_id") % query_every == 0), k)


def vector_clusters(
    spark: SparkSession,
    source: str,
    k: int = 40,
    passes: int = 5,
    dimensions: int = 64,
    seed: int = 2,
) -> DataFrame:
    """Cluster the embeddings and report each one's distance, cluster inertia, total inertia and centroid digest."""
    vectors = materialize(
        quantise(
            read_table(spark, source, "embeddings"), scale=256, dimensions=dimensions
        )
    )
    centroids = fit_centroids(vectors, dimensions, k, passes, seed)
    assigned = materialize(assign_to_centroids(vectors, centroids))
    cluster_stats = cluster_summary(assigned, centroids).select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.sum("inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias(
            "centroid_sha256"
        ),
    )
    return assigned.join(F.broadcast(cluster_stats), "cluster").select(
        *assigned.columns, *cluster_stats.columns[1:]
    )


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """Count, per language, the rows that four text filters and exact deduplication remove in all 120 orderings."""
    return audit_filters(
        read_documents(spark, source),
        read_table(spark, source, "labels"),
        part=F.col("lang"),
    )
