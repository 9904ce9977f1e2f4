"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BinaryColumnOp = Callable[[Column, Column], Column]


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a join key that distinguishes documents with null or duplicate ids. Struct equality is null-safe."""
    return F.struct("doc_id", F.xxhash64("text").alias("digest"))


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return ``(key, row)``, nesting the input columns in the ``row`` struct to avoid column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def row_hash(df: DataFrame) -> Column:
    """Compute a 64-bit hash of the ``row`` struct, skipping fields that Spark cannot hash (maps and variants)."""
    row_schema = df.schema["row"].dataType
    hashable = [
        field.name
        for field in row_schema
        if not re.search("map<|variant", field.dataType.simpleString())
    ]
    return F.xxhash64(*(F.col("row")[name] for name in hashable))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often the body or its lambdas reference it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def combine_with_next(
    values: Column, combine: BinaryColumnOp, distance: int = 1
) -> Column:
    """Combine each array element with the one ``distance`` positions later, omitting elements that have none."""

    def combine_pairs(array: Column) -> Column:
        num_pairs = F.greatest(F.size(array) - distance, F.lit(0))
        return F.zip_with(
            F.slice(array, 1, num_pairs),
            F.slice(array, distance + 1, num_pairs),
            combine,
        )

    return let(values, combine_pairs)


def prefix_scan(values: Column, combine: BinaryColumnOp) -> Column:
    """Compute the running sum or maximum of an array of non-negative integers.

    The stride doubles in each of log n steps. Appending to an accumulator array would copy it for every element.
    """

    def step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.zip_with(acc, shifted(acc, stride), combine)

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(array) + 1)).cast("int")),
            array,
            step,
        )

    return let(values.cast("array<int>"), scan)


def shifted(numbers: Column, places: Column | int = 1) -> Column:
    """Shift an integer array right by ``places``, padding with zeros and preserving its length."""
    return F.slice(
        F.concat(F.array_repeat(F.lit(0), places), numbers), 1, F.size(numbers)
    )
