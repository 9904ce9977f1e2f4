"""Corpus-wide n-gram counts, shuffled back to the document blocks that need them.

The counts grow with the corpus, so they are never broadcast or collected to the driver. Instead the corpus is stored
in blocks of about a million tokens. Each block pre-aggregates its distinct n-grams, counting occurrences in its
training documents, and partitions these partial counts by shard. Each shard sums its partial counts and returns the
totals to each block. A shard therefore sees even the most frequent n-gram only once per block, and the number of shards
scales with the corpus to keep each one small. Counts are compressed for the shuffle, to about four bytes per entry.

Fan-out is capped at a few hundred parts per block. With more shards than that, the parts go through relays. Each relay
merges about one block's worth of parts, forwards the merged counts in the same way and routes the responses back.

Words are identified by a 63-bit hash. By default, longer n-grams are identified by their shard and a 40-bit
fingerprint, as in randomised language models (Talbot and Brants, 2008), for a collision rate of about one in a million
at any corpus size. Without ``fingerprint_bits`` they keep the full hash like words, at up to three more bytes each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import sizes_to_offsets, split_words, text_slices
from tillsight.llm.columns import text_or_empty
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

END_TOKEN = 0
BLOCK_BYTES = 7 * 2**20
ENTRIES_PER_SHARD = 1_500_000
FINGERPRINT_BITS = 40
MAX_FAN_OUT = 256
# The odd integer nearest to 2^64 over the golden ratio, a common multiplier for mixing hashes.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PARTIAL_COUNTS_SCHEMA = (
    "sender long, order long, sector long, gaps binary, counts binary"
)
_RESPONSE_SCHEMA = (
    "sender long, order long, sector long, counts binary, total long, distinct long"
)
_RELAY_KEYS = ("order", "sector", "relay")


def compress_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers one byte plane at a time, so that small values take less than a byte."""
    width = max(1, -(-int(values.max(initial=0)).bit_length() // 8))
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def decompress_ints(compressed: bytes) -> np.ndarray:
    """Decompress integers encoded by ``compress_ints``."""
    planes = np.frombuffer(zstandard.decompress(compressed[1:]), np.uint8).reshape(
        compressed[0], -1
    )
    value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        value_bytes[:, byte_index] = plane
    return value_bytes.view("<i8").ravel()


class ShardLayout(NamedTuple):
    """Range partitioning for one n-gram order: each of ``count`` shards owns ``width`` consecutive addresses."""

    order: int
    count: int
    fingerprint_bits: int | None = None

    @property
    def width(self) -> int:
        return min((2**63 - 1) // self.count, 2 ** (self.fingerprint_bits or 63))

    def address(self, hashes: np.ndarray) -> np.ndarray:
        """Map 64-bit n-gram hashes to addresses."""
        return (hashes % np.uint64(self.count * self.width)).view(np.int64)


class TokenBlock(NamedTuple):
    """Concatenated documents, each terminated by ``END_TOKEN``. A token is an index into the word ``hashes``."""

    tokens: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def read(cls, blocks: pa.Table | pa.RecordBatch, row: int = 0) -> TokenBlock:
        """Deserialize a block from one row of the ``build_token_blocks`` output."""
        tokens = decompress_ints(blocks["tokens"][row].as_py())
        lengths = np.diff(np.flatnonzero(tokens == END_TOKEN), prepend=-1)
        return cls(tokens, np.frombuffer(blocks["hashes"][row].as_py(), "<u8"), lengths)

    def as_addressed(self, unigram_layout: ShardLayout) -> TokenBlock:
        """Return the block with words whose addresses collide mapped to one token, as their shard counts them."""
        _, first_indices, inverse = np.unique(
            unigram_layout.address(self.hashes), return_index=True, return_inverse=True
        )
        return self._replace(tokens=first_indices[inverse][self.tokens])

    def ngrams(self, layout: ShardLayout) -> tuple[np.ndarray, np.ndarray]:
        """Return the end position and address of each n-gram.

        An n-gram may begin with the ``END_TOKEN`` preceding its document, which acts as a start-of-text marker.
        """
        word_hashes = hashes = self.hashes[self.tokens]
        for _ in range(layout.order - 1):
            hashes = (
                np.roll(hashes, 1) * HASH_MULTIPLIER + word_hashes
            ) * HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        offset_in_doc = np.arange(len(word_hashes)) - np.repeat(
            sizes_to_offsets(self.lengths)[:-1], self.lengths
        )
        positions = np.flatnonzero(offset_in_doc >= layout.order - 2)
        return positions, layout.address(hashes[positions])


def _encode_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[doc_slice]
        for batch in batches
        for doc_slice in text_slices(batch["text"], block_bytes)
    ):
        words, doc_indices = split_words(pc.ascii_lower(docs["text"]))
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Frequent words get small ids, which compress best. No word is empty, so b"" represents END_TOKEN.
        by_frequency = np.argsort(-np.bincount(codes), kind="stable")
        vocabulary = [
            b"",
            *encoded.dictionary.take(by_frequency).to_numpy(zero_copy_only=False),
        ]
        doc_ends = np.cumsum(np.bincount(doc_indices, minlength=len(docs)))
        tokens = np.insert(np.argsort(by_frequency)[codes] + 1, doc_ends, END_TOKEN)
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(docs)], docs["doc_id"]),
                "training": pa.ListArray.from_arrays([0, len(docs)], docs["training"]),
                "tokens": [compress_ints(tokens)],
                "hashes": [
                    np.fromiter(
                        map(xxhash.xxh3_64_intdigest, vocabulary), "<u8"
                    ).tobytes()
                ],
                "n_tokens": [len(tokens)],
                "n_words": [len(vocabulary)],
            }
        )


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Tokenize documents into one row per ``block``. The result is materialized so blocks are stable across reads."""
    texts = docs.select(
        "doc_id",
        text_or_empty().alias("text"),
        is_training.eqNullSafe(True).alias("training"),
    )
    schema = (
        f"doc_ids array<{texts.dtypes[0][1]}>, training array<boolean>, tokens binary, hashes binary,"
        " n_tokens long, n_words long"
    )
    blocks = texts.mapInArrow(partial(_encode_blocks, block_bytes), schema)
    return materialize(blocks.withColumn("block", F.monotonically_increasing_id()))


def plan_shards(
    blocks: DataFrame, order: int, entries_per_shard: int, fingerprint_bits: int | None
) -> tuple[list[ShardLayout], int]:
    """Return a layout per order from 1, with at most about ``entries_per_shard`` per shard, and the block count."""
    num_words, num_tokens, num_blocks = (
        blocks.agg(F.sum("n_words"), F.sum("n_tokens"), F.count("*")).fillna(0).first()
    )
    higher_orders = (
        ShardLayout(n, num_tokens // entries_per_shard + 1, fingerprint_bits)
        for n in range(2, order + 1)
    )
    return [
        ShardLayout(1, num_words // entries_per_shard + 1),
        *higher_orders,
    ], num_blocks


class _ShuffleStage(NamedTuple):
    """One shuffle hop, which partitions counts into at most ``fan_out`` sectors of ``span`` shards each."""

    widths: dict[int, int]
    fan_out: int
    span: int

    @classmethod
    def first(cls, plan: Sequence[ShardLayout], max_fan_out: int) -> _ShuffleStage:
        """Return the first stage of a shuffle that reaches every shard in the fewest hops."""
        num_shards = max((layout.count for layout in plan), default=1)
        num_hops = next(n for n in count(1) if max_fan_out**n >= num_shards)
        fan_out = next(n for n in count(1) if n**num_hops >= num_shards)
        return cls(
            {layout.order: layout.width for layout in plan},
            fan_out,
            fan_out ** (num_hops - 1),
        )

    def parts(
        self, sender: int, order: int, addresses: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Partition sorted addresses and their counts into one row per sector, delta-encoding the addresses."""
        sectors, offsets = np.divmod(addresses, self.widths[order] * self.span)
        sector_ids, starts = np.unique(sectors, return_index=True)
        parts = [
            slice(*bounds) for bounds in zip(starts, [*starts[1:], len(addresses)])
        ]
        return pa.record_batch(
            {
                "sender": np.full(len(parts), sender),
                "order": np.full(len(parts), order),
                "sector": sector_ids,
                "gaps": pa.array(
                    [
                        compress_ints(np.diff(offsets[part], prepend=0))
                        for part in parts
                    ],
                    pa.binary(),
                ),
                "counts": pa.array(
                    [compress_ints(counts[part]) for part in parts], pa.binary()
                ),
            }
        )


def _emit_partial_counts(
    plan: Sequence[ShardLayout], hop: _ShuffleStage, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block_row in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        block = TokenBlock.read(block_row)
        is_training = np.repeat(block_row["training"][0].as_py(), block.lengths)
        for layout in plan:
            positions, addresses = block.ngrams(layout)
            unique_addresses, inverse = np.unique(addresses, return_inverse=True)
            counts = np.bincount(
                inverse[is_training[positions]], minlength=len(unique_addresses)
            )
            yield hop.parts(
                block_row["block"][0].as_py(), layout.order, unique_addresses, counts
            )


class _MergedCounts(NamedTuple):
    """One sector's partial counts, their distinct sector-relative addresses, and each part's indices into those."""

    parts: pa.Table
    addresses: np.ndarray
    entries: list[np.ndarray]

    @classmethod
    def of(cls, parts: pa.Table) -> _MergedCounts:
        part_addresses = [
            np.cumsum(decompress_ints(gaps.as_py())) for gaps in parts["gaps"]
        ]
        addresses, inverse = np.unique(
            np.concatenate(part_addresses), return_inverse=True
        )
        return cls(
            parts,
            addresses,
            np.split(inverse, np.cumsum(list(map(len, part_addresses)))[:-1]),
        )

    def sums(self) -> np.ndarray:
        counts = np.concatenate(
            [decompress_ints(compressed.as_py()) for compressed in self.parts["counts"]]
        )
        return np.bincount(np.concatenate(self.entries), counts)

    def answers(self, counts: np.ndarray, total: int, distinct: int) -> pa.Table:
        """Build a response row with each part's counts. Only the first row carries ``total`` and ``distinct``."""
        is_first = np.arange(len(self.parts)) == 0
        return pa.table(
            {
                **{name: self.parts[name] for name in ("sender", "order", "sector")},
                "counts": [compress_ints(counts[indices]) for indices in self.entries],
                "total": is_first * total,
                "distinct": is_first * distinct,
            }
        )


def _aggregate_shard_counts(parts: pa.Table) -> pa.Table:
    merged = _MergedCounts.of(parts)
    counts = merged.sums()
    return merged.answers(counts, int(counts.sum()), np.count_nonzero(counts))


def _relay_partial_counts(
    parts: pa.Table, hop: _ShuffleStage, next_hop: _ShuffleStage
) -> pa.Table:
    merged, (order, sector, relay) = _MergedCounts.of(parts), (
        parts[name][0].as_py() for name in _RELAY_KEYS
    )
    addresses = merged.addresses + sector * hop.span * hop.widths[order]
    return pa.Table.from_batches(
        [next_hop.parts(relay, order, addresses, merged.sums())]
    )


def _relay_responses(parts: pa.Table, answers: pa.Table) -> pa.Table:
    counts = read_counts(
        answers.rename_columns({"part": "sector"}), parts["order"][0].as_py()
    )
    return _MergedCounts.of(parts).answers(
        counts, *(pc.sum(answers[name]).as_py() for name in ("total", "distinct"))
    )


def _exchange_counts(
    parts: DataFrame, hop: _ShuffleStage, num_senders: int
) -> DataFrame:
    """Return the aggregated counts for each part, either directly from its shard or through a relay."""
    if hop.span == 1:
        return parts.groupBy("order", "sector").applyInArrow(
            _aggregate_shard_counts, _RESPONSE_SCHEMA
        )
    next_hop = hop._replace(span=hop.span // hop.fan_out)
    num_relays = max(math.ceil(num_senders / hop.fan_out), 1)
    parts_by_relay = materialize(
        parts.withColumn("relay", F.pmod(F.xxhash64("sender"), F.lit(num_relays)))
    ).groupBy(*_RELAY_KEYS)
    forwarded = parts_by_relay.applyInArrow(
        lambda group: _relay_partial_counts(group, hop, next_hop),
        _PARTIAL_COUNTS_SCHEMA,
    )
    responses = _exchange_counts(forwarded, next_hop, num_relays).withColumnRenamed(
        "sector", "part"
    )
    responses_by_relay = responses.withColumn(
        "whole", F.expr(f"part div {hop.fan_out}")
    ).groupBy("order", "whole", "sender")
    return parts_by_relay.cogroup(responses_by_relay).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def compute_corpus_counts(
    blocks: DataFrame,
    plan: Sequence[ShardLayout],
    num_blocks: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return the compressed training ``counts`` of each block's n-grams, per ``block``, ``order`` and ``sector``.

    Counts are sorted by address. Each block has at most ``max_fan_out`` rows per order, regardless of the shard count.
    Summed over an order's rows, ``total`` and ``distinct`` give its occurrences and distinct n-grams in training.
    """
    if max_fan_out < 2:
        raise ValueError("The fan-out must be at least 2")
    hop = _ShuffleStage.first(plan, max_fan_out)
    parts = blocks.mapInArrow(
        partial(_emit_partial_counts, plan, hop), _PARTIAL_COUNTS_SCHEMA
    )
    return _exchange_counts(parts, hop, num_blocks).withColumnRenamed("sender", "block")


def read_counts(answers: pa.Table, order: int) -> np.ndarray:
    """Decode one block's counts for ``order`` from its ``compute_corpus_counts`` rows, sorted by address."""
    compressed = answers.filter(pc.equal(answers["order"], order)).sort_by("sector")[
        "counts"
    ]
    return np.concatenate(
        [
            np.zeros(0, np.int64),
            *(decompress_ints(counts.as_py()) for counts in compressed),
        ]
    )
