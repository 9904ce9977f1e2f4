"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched by pigeonring filtering."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import map_batches
from tillsight.llm.columns import document_key, to_keyed_rows, row_hash, text_or_empty
from tillsight.llm.pigeonring import find_connecting_edges
from tillsight.operators.graphs import connected_components
from tillsight.operators.joins import broadcast_if_small
from tillsight.operators.ranking import top_n_per_group
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the SimHash of a non-null text as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and words are split on ASCII whitespace. Every occurrence of a shingle counts,
    and a tied bit is 0. A text shorter than ``shingle_words`` forms a single shingle, and a text with no words has
    fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return map_batches(fingerprint_batch, text.cast("binary"), "long")


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    fingerprint = simhash(text_or_empty(), shingle_words)
    return materialize(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )


def _cluster_fingerprints(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its ``first`` document and its ``group`` label.

    Fingerprints are deduplicated before the similarity search, so exact duplicates add nothing to its cost.
    """
    first_doc = F.min(F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key"))
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(first_doc.alias("first"))
    )
    components = connected_components(
        find_connecting_edges(distinct, max_distance)
    ).toDF("fingerprint", "component")
    labelled = distinct.join(components, "fingerprint", "left")
    return labelled.select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("group")
    )


def _select_representatives(groups: DataFrame) -> DataFrame:
    return groups.groupBy("group").agg(F.min("first")["key"].alias("leader"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are matched normally; long texts are not truncated. Duplicate rows are all returned, and rows that
    share only an id are separate documents. ``component_id`` is null only if every id in the group is null. Extra
    columns are ignored, and empty input returns no rows.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    groups = materialize(_cluster_fingerprints(fingerprinted, max_distance))
    # Both joins read materialized inputs, so Spark can split partitions skewed by a huge group or a hot fingerprint.
    representative_lookup = groups.join(
        materialize(_select_representatives(groups)), "group"
    )
    labelled = fingerprinted.join(representative_lookup, "fingerprint")
    return labelled.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``find_near_duplicate_groups``.

    The row with the minimum id is kept. Null ids sort last, and ties are broken by row hash. The texts are shuffled
    once, or not at all if the keys to drop are few enough to broadcast.
    """
    fingerprinted = _fingerprint_documents(docs, shingle_words)
    representatives = _select_representatives(
        _cluster_fingerprints(fingerprinted, max_distance)
    )
    key_counts = (
        fingerprinted.groupBy("key")
        .count()
        .join(representatives, F.col("key") == F.col("leader"), "left")
    )
    is_representative = F.col("leader").isNotNull()
    duplicate_keys = materialize(
        key_counts.filter(~is_representative | (F.col("count") > 1)).select(
            "key", is_representative.alias("keep_one")
        )
    )

    keyed_rows = to_keyed_rows(docs)
    tied_keys = duplicate_keys.filter("keep_one")
    deduplicated = keyed_rows.join(
        broadcast_if_small(duplicate_keys), "key", "left_anti"
    )
    if not tied_keys.isEmpty():
        tied_rows = keyed_rows.join(broadcast_if_small(tied_keys), "key", "left_semi")
        deduplicated = deduplicated.union(
            top_n_per_group(tied_rows, ["key"], [row_hash(keyed_rows)], 1, "copy").drop(
                "copy"
            )
        )
    return deduplicated.select("row.*")
