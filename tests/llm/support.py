"""Helpers for building small test corpora with edge-case rows. All texts are synthetic."""

import random
import re
import zlib
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "One"),
    (9005, "TWO words"),
    (9006, "Ärger İstanbul ΣΊΣΥΦΟΣ\u00a0no break\x1cfile 😀 漢字\u0085end"),
    (9007, "a row that is there twice, word for word"),
    (9007, "a row that is there twice, word for word"),
    (9008, "one id with a first text"),
    (9008, "and under the same number something else entirely"),
    (None, "a text that has no id"),
    (None, None),
    (-5, "\ufeffa negative id\x00and a nul"),
]

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "key",
        "row",
        "group",
        "size",
        "count",
        "rank",
        "cell",
        "position",
        "words",
        "lines",
        "votes",
        "score",
    ),
    *(
        "fingerprint",
        "term",
        "doc",
        "start",
        "length",
        "ids",
        "spans",
        "hints",
        "certain",
        "candidates",
        "block",
    ),
    *("training", "toxic", "turn", "message", "level", "copy", "with.dot"),
    *(
        "shard",
        "query_id",
        "cluster",
        "distance",
        "part",
        "mask",
        "rows",
        "digest",
        "task",
        "step",
        "is_first",
    ),
)


def table(spark, rows, schema):
    """Create a DataFrame with three partitions from tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    ).repartition(3)


def with_conflicting_columns(df):
    return df.withColumns(
        {
            name: F.lit("theirs")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_corpus(spark, rows, schema="doc_id long, text string"):
    """Create a documents DataFrame that also has every column in ``CONFLICTING_COLUMN_NAMES``."""
    return with_conflicting_columns(table(spark, rows, schema))


def generate_text(seed, num_words):
    """Generate sentences of random pseudo-words mixed with English stop words."""
    rng = random.Random(seed)

    def random_word():
        pseudo_word = "".join(
            rng.choices(
                ["ta", "ren", "lo", "mis", "ka", "dor", "ve", "sun", "pi", "gal"], k=3
            )
        )
        return (
            rng.choice(["the", "of", "and", "to", "in", "is"])
            if rng.random() < 0.3
            else pseudo_word
        )

    sentence_lengths = [min(9, num_words - offset) for offset in range(0, num_words, 9)]
    sentences = (
        " ".join(random_word() for _ in range(length)).capitalize() + "."
        for length in sentence_lengths
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def ascii_lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_fold(doc_id, num_folds):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def read_parquet_rows(data_dir, table_name, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def sort_rows(rows):
    """Tuples sorted as ``tests.support.tuples`` sorts them."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_corpus_sql(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "labels", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()
