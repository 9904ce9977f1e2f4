"""A Bloom filter that splits rows into possible key matches and definite non-matches without shuffling them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BITMAP_WORDS = 2**19


class KeyBloomFilter:
    """A single-hash Bloom filter on the ``keys`` columns, stored in at most ``MAX_BITMAP_WORDS`` rows of 64 bits.

    To build it as part of an existing aggregation, also group by ``word_where`` and aggregate ``bits``.
    """

    def __init__(self, *keys: str) -> None:
        key_hash = F.xxhash64(*keys)
        self._word = F.shiftrightunsigned(key_hash, 6) % MAX_BITMAP_WORDS
        self._bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        self.bits = F.bit_or(self._bit).alias("sieve_bits")

    def word_where(self, condition: Column) -> Column:
        """Return the bitmap word index for rows that match ``condition``, or null to leave a row out of the filter."""
        return F.when(condition, self._word).alias("sieve_word")

    def split(
        self, df: DataFrame, partial_bitmaps: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches, including false positives, and definite non-matches."""
        bitmap = partial_bitmaps.groupBy("sieve_word").agg(
            F.bit_or("sieve_bits").alias("sieve_bits")
        )
        joined = df.join(F.broadcast(bitmap), self._word == F.col("sieve_word"), "left")
        is_bit_set = F.coalesce("sieve_bits", F.lit(0)).bitwiseAND(self._bit) != 0
        return joined.filter(is_bit_set).drop(*bitmap.columns), joined.filter(
            ~is_bit_set
        ).drop(*bitmap.columns)
