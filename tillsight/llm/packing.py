"""Build training sequences by power-of-two decomposition (Pouransari et al., 2024).

Each document is split into chunks according to the binary representation of its length, and chunks of equal length
form a bucket. Every chunk is its own sequence, so no sequence crosses a document boundary or needs padding. A trainer
samples each batch from a single bucket.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import (
    array_from_bytes,
    sizes_to_offsets,
    release_memory,
    text_slices,
)
from tillsight.llm.columns import text_or_empty
from tillsight.llm.numbering import with_shuffled_positions
from tillsight.llm.tokenizing import ID_TYPE, BatchEncoder
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_LENGTH = 1024
EOS_TOKEN_ID = 0
DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def compute_chunk_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's document index and length: full-length chunks first, then the remainder in powers of two."""
    lengths = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // lengths
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(lengths, len(doc_lengths)), counts.ravel())


def _chunk_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer parallelism, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = BatchEncoder(definition)
    for docs in (
        batch[doc_slice]
        for batch in batches
        for doc_slice in text_slices(batch["text"])
    ):
        ids, offsets = encoder.encode(docs["text"])
        doc_lengths = np.diff(offsets) + 1
        doc_indices, lengths = compute_chunk_lengths(doc_lengths, max_length)
        chunk_offsets = sizes_to_offsets(lengths)
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "start": chunk_offsets[:-1]
                - sizes_to_offsets(doc_lengths)[doc_indices],
                "length": lengths,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": array_from_bytes(
                    np.insert(ids, offsets[1:], end_id),
                    chunk_offsets * ID_TYPE.itemsize,
                ).cast(pa.binary()),
            }
        )
    del encoder
    release_memory()


def decompose_documents(
    docs: DataFrame,
    tokenizer: str | None = None,
    max_length: int = MAX_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into chunks: ``doc_id, start, length, doc_tokens, ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. ``tokenizer`` is the path to a ``tokenizers`` file, by
    default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``; its contents are shipped with the tasks. Null or empty text
    yields one chunk containing only ``end_id``, and long text yields as many full-length chunks as needed. Duplicate
    rows and null ids are processed normally, extra columns are ignored, and empty input returns no rows.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must be a power of two")
    definition = Path(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    ).read_text("utf-8")
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(
        partial(_chunk_batches, definition, max_length, end_id), schema
    )


def bucket_sequences(chunks: DataFrame) -> DataFrame:
    """Add ``sequence_id``, ``offset`` (always 0) and ``bucket``, the base-2 logarithm of the length.

    Sequence ids are gapless, ordered by bucket and deterministically shuffled within each, so a contiguous id range
    in a bucket is a well-mixed batch. Duplicate chunks remain separate sequences. Existing columns with these three
    names are replaced, and all others are preserved.
    """
    chunks = chunks.drop("sequence_id", "offset", "bucket")
    bucketed = chunks.select(
        F.bit_count(F.col("length") - 1).alias("group"), F.struct("*").alias("row")
    )
    numbered = with_shuffled_positions(bucketed, MAX_LENGTH.bit_length(), restart=False)
    position_cols = [
        F.col("position").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    ]
    return numbered.select("row.*", *position_cols, F.col("group").alias("bucket"))


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new directory as Parquet, partitioned by ``bucket``."""
    sequences.write.partitionBy("bucket").parquet(path)
