"""Each pipeline stage must consume the previous stage's output. All texts and the email address are synthetic."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import make_corpus, sort_rows, generate_text
from tests.support import collect_sorted

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(100, 25)
TEXTS = [
    (1, generate_text(1, 3000)),
    (2, generate_text(1, 3000)),
    (3, generate_text(1, 3000) + " Postscript"),
    (4, f"{generate_text(4, 80)} {QUESTION}"),
    (5, f"{generate_text(5, 40)} Write to robin@example.org today."),
    (6, None),
    (7, "12345 !!!"),
    (8, generate_text(8, 20_000)),
    (9, generate_text(9, 30)),
    (9, generate_text(9, 30)),
    (None, generate_text(10, 30)),
    (11, ""),
]


def write_source_tables(spark, directory, texts):
    rows = [
        (doc_id, text, None if doc_id == 9 else "en", None, text and len(text) or None)
        for doc_id, text in texts
    ]
    make_corpus(spark, rows, DOCUMENT_SCHEMA).write.parquet(
        str(directory / "documents.parquet")
    )
    make_corpus(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        str(directory / "benchmark.parquet")
    )
    return str(directory)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    data_dir = write_source_tables(spark, tmp_path, TEXTS)
    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = stage_outputs[name] = spark.read.parquet(f"{data_dir}/{name}")
    sequences_df = stage_outputs.pop("packing")
    assert all(df.dtypes == source_df.dtypes for df in stage_outputs.values())
    assert {
        name: [n for (n,) in collect_sorted(df, "doc_id")]
        for name, df in stage_outputs.items()
    } == {
        "language_id": [None, 1, 2, 3, 4, 5, 8, 9, 9],
        "near_dedup": [None, 1, 4, 5, 8, 9],
        "decontamination": [None, 1, 5, 8, 9],
        "pii": [None, 1, 5, 8, 9],
    }

    expected_texts = {
        n: text.replace("robin@example.org", "[EMAIL]")
        for n, text in TEXTS
        if n in (None, 1, 5, 8, 9)
    }
    assert collect_sorted(
        stage_outputs["pii"], "doc_id", "text", "n_chars"
    ) == sort_rows((n, t, len(t)) for n, t in expected_texts.items())
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    chunks = collect_sorted(sequences_df, "doc_id", "start", "ids")
    for doc_id, text in expected_texts.items():
        *ids, eos_id = np.frombuffer(
            b"".join(ids for n, _, ids in chunks if n == doc_id), "<u4"
        ).tolist()
        assert (tokenizer.decode(ids), eos_id) == (text, 0)


def test_pipeline_retains_most_sample_documents(spark, small):
    packed_doc_count = (
        corpus_pipeline.run(spark, small).select("doc_id").distinct().count()
    )
    assert packed_doc_count / spark.read.parquet(
        f"{small}/documents.parquet"
    ).count() == pytest.approx(0.9, abs=0.08)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_source_tables(spark, tmp_path, [])).collect()
        == []
    )
