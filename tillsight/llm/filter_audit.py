"""Audit the overlap between data cleaning filters by counting what each removes under every possible ordering.

All filters are evaluated once per document, producing a bitmask with one bit per failed filter. Documents are counted
by mask and the metrics for every ordering are derived from that small aggregate, so the corpus is never refiltered.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.columns import text_or_empty
from tillsight.llm.text_tries import MAX_TRIE_BYTES, deduplicate_to_digests

DEDUP_FILTER_CODE = "E"
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return the failure condition of each default filter, keyed by filter code.

    A: fewer than 200 words. B: fewer than half the words are distinct. C: over 3% uppercase. D: has a markup symbol.
    Words are split on ASCII whitespace and are case-sensitive. Null text is treated as empty.
    """
    text = text_or_empty()
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    uppercase_count = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": F.size(words) < 200,
        "B": 2 * F.size(F.array_distinct(words)).cast("long") < F.size(words),
        "C": 100 * uppercase_count > 3 * F.length(text).cast("long"),
        "D": text.rlike("[#$%&*|]"),
    }


def compute_failure_masks(
    docs: DataFrame,
    filters: Sequence[Column],
    part: Column,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, ``part`` and failure ``mask``, with its row count in ``rows``.

    Bit n of the mask is set if the n-th filter's condition is true. The bit after the last filter is set if a smaller
    id has the same text anywhere in the table. The text hash is only used to distinguish rows that share an id.
    """
    failure_bits = (
        F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters)
    )
    key_cols = [
        F.col("doc_id").cast("long"),
        F.xxhash64(text_or_empty()).alias("digest"),
    ]
    flagged = docs.select(
        *key_cols, part.alias("part"), sum(failure_bits, F.lit(0)).alias("mask")
    )
    counts = flagged.groupBy(*flagged.columns).agg(F.count("*").alias("rows"))
    deduplicated = deduplicate_to_digests(docs, trie_bytes).withColumn(
        "is_first", F.lit(True)
    )
    is_duplicate = F.col("doc_id").isNotNull() & F.col("is_first").isNull()
    mask = F.col("mask") + F.when(is_duplicate, 1 << len(filters)).otherwise(0)
    return counts.join(deduplicated, ["doc_id", "digest"], "left").select(
        "doc_id", "part", mask.alias("mask"), "rows"
    )


def _sum_where(condition: Column, count_col: str = "rows") -> Column:
    return F.sum(F.when(condition, F.col(count_col)).otherwise(0))


def count_by_mask(masks: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the total ``rows`` and those labelled ``good`` and ``toxic`` for each ``part`` and ``mask``."""
    doc_labels = labels.groupBy("doc_id").agg(
        *(
            F.bool_or(F.col(name).cast("int") == 1).alias(name)
            for name in ("quality", "toxic")
        )
    )
    return (
        masks.join(doc_labels, "doc_id", "left")
        .groupBy("part", "mask")
        .agg(
            F.sum("rows").alias("rows"),
            _sum_where(F.col("quality")).alias("good"),
            _sum_where(F.col("toxic")).alias("toxic"),
        )
    )


def compute_filter_order_stats(counts: DataFrame, filter_codes: str) -> DataFrame:
    """Compute the audit metrics from ``count_by_mask`` output, where mask bit n corresponds to ``filter_codes[n]``."""
    orders = F.lit(["".join(order) for order in permutations(filter_codes)])
    steps = counts.withColumn("filter_order", F.explode(orders))
    steps = steps.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(len(filter_codes))))
    )

    def prefix_mask(length: Column) -> Column:
        applied = F.left("filter_order", length)
        return sum(
            F.when(applied.contains(code), 1 << bit).otherwise(0)
            for bit, code in enumerate(filter_codes)
        )

    mask = F.col("mask")
    step_bit = F.col("own_bit")
    prior_mask = prefix_mask(F.col("step") - 1)
    fails = mask.bitwiseAND(step_bit) != 0
    already_removed = mask.bitwiseAND(prior_mask) != 0
    with_step_bit = steps.withColumn("own_bit", prefix_mask(F.col("step")) - prior_mask)
    stats = with_step_bit.groupBy("part", "filter_order", "step", "own_bit").agg(
        _sum_where(~fails & ~already_removed).alias("kept"),
        _sum_where(fails & ~already_removed).alias("removed"),
        _sum_where(fails & already_removed).alias("redundant"),
        _sum_where(mask == step_bit).alias("unique_fails"),
        _sum_where(fails & ~already_removed, "good").alias("good_lost"),
        _sum_where(fails & ~already_removed, "toxic").alias("toxic_lost"),
    )
    return stats.withColumn(
        "shapley", F.sum("removed").over(Window.partitionBy("part", step_bit))
    ).drop("own_bit")


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    part: Column,
    filters: Mapping[str, Column] | None = None,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and ``step`` for all orderings of the filters and deduplication.

    ``filters`` maps a one-letter code to the condition under which a row of ``docs`` fails. Exact deduplication has
    code ``E`` and fails a row if a smaller id has the same text, in any part, even if that row is itself removed.
    The metrics are:

    - ``kept``: rows remaining after the step;
    - ``removed``: rows removed by the step;
    - ``redundant``: rows that fail the step's filter but were already removed;
    - ``unique_fails``: rows that fail only the step's filter;
    - ``good_lost`` and ``toxic_lost``: rows removed by the step whose ``quality`` or ``toxic`` is 1 in ``labels``;
    - ``shapley``: rows the filter removes over all orderings, i.e. its Shapley value times the number of orderings.

    A null text or part is treated as empty, a null condition passes, and long texts are not truncated. Repeated rows
    are each counted and are not duplicates of each other. Rows with a null id have no label and are excluded from
    duplicate detection. A label applies if any of the document's rows in ``labels`` has it. Extra columns are ignored,
    and empty input returns no rows.
    """
    filters = standard_filters() if filters is None else filters
    filter_codes = "".join([*filters, DEDUP_FILTER_CODE])
    if (
        any(len(code) != 1 or code == DEDUP_FILTER_CODE for code in filters)
        or len(filter_codes) > MAX_FILTERS
    ):
        raise ValueError(
            f"Name up to {MAX_FILTERS - 1} filters, each by one letter other than {DEDUP_FILTER_CODE}"
        )
    masks = compute_failure_masks(
        docs,
        list(filters.values()),
        F.coalesce(part.cast("string"), F.lit("")),
        trie_bytes,
    )
    return compute_filter_order_stats(count_by_mask(masks, labels), filter_codes)
