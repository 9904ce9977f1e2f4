"""Packed sequences must reconstruct the reference tokenizer's token IDs exactly."""

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_corpus,
    sort_rows,
    generate_text,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted
from tillsight.llm import jobs, tokenizing
from tillsight.llm.packing import bucket_sequences, decompose_documents, write_buckets
from tillsight.llm.tokenizing import BatchEncoder

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r\n",
    "\u00a0",
    "\u0085",
    "\u3000",
    "'s",
    "'",
    "é",
    "a",
    "7",
    ".",
    "<|endoftext|>",
]
EDGE_CASE_STRINGS += [",", "?!", "Z", "'ll", "[", "`"]


def read_tokenizer_file(name="byte_bpe_50k.json"):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer_file())


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    return BatchEncoder(read_tokenizer_file(request.param)), Tokenizer.from_str(
        read_tokenizer_file(request.param)
    )


def assert_same_token_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    assert_same_token_ids(*encoders, texts)


def test_token_ids_are_correct_when_word_cache_is_full(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 1000)
    for seed in range(3):
        assert_same_token_ids(*encoders, [generate_text(seed, 2000)])


def reference_packing(rows, tokenizer):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        start = 0
        while start < len(ids):
            length = min(1024, 2 ** ((len(ids) - start).bit_length() - 1))
            yield doc_id, start, length, len(ids), np.array(
                ids[start : start + length], "<u4"
            ).tobytes()
            start += length


def test_each_token_belongs_to_one_single_document_sequence(spark, tokenizer, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 50_000)),
        *((n, " a" * n) for n in (1022, 1023, 1024, 2047)),
    ]
    sequences_df = bucket_sequences(
        with_conflicting_columns(decompose_documents(make_corpus(spark, rows)))
    )
    write_buckets(sequences_df, str(tmp_path / "out"))
    written_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted(
        written_df, "doc_id", "start", "length", "doc_tokens", "ids"
    ) == sort_rows(reference_packing(rows, tokenizer))

    sequence_ids, buckets, lengths, offsets = zip(
        *collect_sorted(written_df, "sequence_id", "bucket", "length", "offset")
    )
    assert sequence_ids == tuple(range(len(sequence_ids))) and set(offsets) == {0}
    assert list(lengths) == sorted(lengths) == [2**bucket for bucket in buckets]


def test_report_includes_checksum_for_each_chunk(spark, small, tokenizer):
    chunks = reference_packing(
        read_parquet_rows(small, "documents", "doc_id", "text"), tokenizer
    )
    actual = collect_sorted(
        jobs.packed_pieces(spark, small),
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        "ids_crc32",
    )
    assert actual == sorted((*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks)


def test_empty_input_returns_no_rows_and_non_power_of_two_length_raises(spark):
    assert bucket_sequences(decompose_documents(make_corpus(spark, []))).collect() == []
    with pytest.raises(ValueError):
        decompose_documents(make_corpus(spark, []), max_length=1000)
