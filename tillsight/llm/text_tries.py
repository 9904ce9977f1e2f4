"""Exact text deduplication with radix tries (Morrison, 1968), range-partitioned by text prefix.

Range boundaries are chosen from a sample of the texts, using the shortest prefix that separates two adjacent
samples. Each range goes to one task, whose trie has a terminal node for every distinct text, holding its minimum
id. Texts are compared byte for byte, so hash collisions cannot cause false matches.

Map tasks first deduplicate their own rows with a local trie, so a text is shuffled about once per task regardless of
how many duplicates it has. A range that is still skewed, because its texts share a long prefix, is split across tasks
by a checksum of the full text.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import SLICE_BYTES, release_memory, text_slices
from tillsight.llm.columns import text_or_empty
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_TRIE_BYTES = 48 * 2**20
# Memory overhead per text in a trie, in addition to the text's own bytes.
NODE_BYTES = 300
# These cap the sample collected to the driver at 32 MiB, and the range boundaries sent to tasks at 256 KiB.
SAMPLES_PER_RANGE = 128
MAX_RANGES = 1024
MAX_PREFIX_BYTES = 256
# Matches the seed of Spark's ``xxhash64``.
HASH_SEED = 42


class _Node:
    """A trie node: its incoming edge label, its children keyed by first byte, and the minimum id if it is terminal."""

    __slots__ = ("children", "edge", "least_id")

    def __init__(
        self, edge: bytes, children: dict[int, _Node], least_id: int | None = None
    ) -> None:
        self.edge = edge
        self.children = children
        self.least_id = least_id


def _common_prefix_length(edge: bytes, text: bytes, start: int = 0) -> int:
    """Return the length of the longest common prefix of ``edge`` and ``text[start:]``."""
    length = min(len(edge), len(text) - start)
    mismatches = np.frombuffer(edge, np.uint8, length) != np.frombuffer(
        text, np.uint8, length, start
    )
    return int(mismatches.argmax()) if mismatches.any() else length


class RadixTrie:
    """Maps each distinct text to its minimum id. Operations are iterative, so the recursion limit doesn't cap depth."""

    def __init__(self) -> None:
        self.root = _Node(b"", {})
        self.size = 0

    def insert(self, text: bytes, doc_id: int) -> None:
        """Insert a text, splitting the edge where it diverges, and keep the minimum id at its terminal node."""
        node, pos = self.root, 0
        while pos < len(text):
            if text[pos] not in node.children:
                node.children[text[pos]] = _Node(text[pos:], {})
                self.size += len(text) - pos + NODE_BYTES
            node = node.children[text[pos]]
            if not text.startswith(node.edge, pos):
                prefix_length = _common_prefix_length(node.edge, text, pos)
                suffix_node = _Node(
                    node.edge[prefix_length:], node.children, node.least_id
                )
                node.edge, node.children, node.least_id = (
                    node.edge[:prefix_length],
                    {suffix_node.edge[0]: suffix_node},
                    None,
                )
                self.size += NODE_BYTES
            pos += len(node.edge)
        if node.least_id is None or doc_id < node.least_id:
            node.least_id = doc_id

    def terminals(self) -> Iterator[tuple[bytes, int]]:
        """Traverse the trie and yield every distinct text with its minimum id."""
        stack = [(b"", self.root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node.edge
            if node.least_id is not None:
                yield text, node.least_id
            stack.extend((text, child) for child in node.children.values())


class PrefixRanges(NamedTuple):
    """A range partitioner. Range n starts at prefix ``bounds[n]`` and owns tasks ``[first_tasks[n], first_tasks[n + 1])``."""

    bounds: list[bytes]
    first_tasks: list[int]

    @classmethod
    def of(cls, sample: Iterable[tuple[bytes, int]], task_weight: int) -> PrefixRanges:
        """Split distinct, weighted prefixes into ranges that each fit one task, unless a single prefix is too heavy."""
        bounds, weights, previous = [b""], [0], b""
        for prefix, weight in sorted(sample):
            if weights[-1] and weights[-1] + weight > task_weight:
                bounds.append(prefix[: _common_prefix_length(previous, prefix) + 1])
                weights.append(0)
            weights[-1] += weight
            previous = prefix
        return cls(
            bounds,
            list(
                accumulate(
                    (max(-(-weight // task_weight), 1) for weight in weights), initial=0
                )
            ),
        )

    @property
    def tasks(self) -> int:
        return self.first_tasks[-1]

    def task_of(self, text: bytes) -> int:
        """Return the task id for a text. Identical texts always map to the same task."""
        range_index = bisect_right(self.bounds, text) - 1
        start_task, end_task = self.first_tasks[range_index : range_index + 2]
        return (
            start_task
            if end_task == start_task + 1
            else start_task + zlib.crc32(text) % (end_task - start_task)
        )


def plan_ranges(texts: DataFrame, trie_bytes: int = MAX_TRIE_BYTES) -> PrefixRanges:
    """Plan prefix ranges for rows of ``doc_id`` and binary ``text``. Sampling affects load balance, never results.

    Rows are sampled with probability proportional to size, so a few long texts weigh as much as many short ones.
    """
    row_bytes = F.octet_length("text").cast("long") + NODE_BYTES
    total_bytes = texts.agg(F.sum(row_bytes)).first()[0] or 0
    num_tasks = max(
        total_bytes // trie_bytes + 1,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    bytes_per_sample = (
        total_bytes // (SAMPLES_PER_RANGE * min(num_tasks, MAX_RANGES)) + 1
    )
    sampled_by_prefix = texts.filter(F.rand(0) * bytes_per_sample < row_bytes).groupBy(
        F.substring("text", 1, MAX_PREFIX_BYTES)
    )
    sample = (
        sampled_by_prefix.agg(F.sum(F.greatest(row_bytes, F.lit(bytes_per_sample))))
        .toArrow()
        .to_pydict()
        .values()
    )
    tasks_per_range = -(-num_tasks // MAX_RANGES)
    ranges = PrefixRanges.of(
        zip(*sample), tasks_per_range * (total_bytes // num_tasks + 1)
    )
    return ranges._replace(
        first_tasks=[first_task * tasks_per_range for first_task in ranges.first_tasks]
    )


def _deduplicate_with_tries(
    batches: Iterator[pa.RecordBatch], trie_bytes: float
) -> Iterator[tuple[bytes, int]]:
    """Yield each trie's distinct texts and minimum ids, flushing and resetting it when it exceeds ``trie_bytes``."""
    trie = RadixTrie()
    for rows in (
        batch[chunk] for batch in batches for chunk in text_slices(batch["text"])
    ):
        for text, doc_id in zip(rows["text"].to_pylist(), rows["doc_id"].to_pylist()):
            trie.insert(text, doc_id)
            if trie.size > trie_bytes:
                yield from trie.terminals()
                trie = RadixTrie()
    yield from trie.terminals()


def _to_record_batches(
    rows: Iterator[tuple], names: list[str]
) -> Iterator[pa.RecordBatch]:
    """Buffer rows into record batches of a few megabytes. The first field of each row must be its text."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row[0]) + NODE_BYTES
        if buffer_bytes > SLICE_BYTES:
            yield pa.record_batch(list(zip(*buffer)), names)
            buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), names)
    release_memory()


def _deduplicate_and_route(
    ranges: PrefixRanges, trie_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    routed = (
        (text, doc_id, ranges.task_of(text))
        for text, doc_id in _deduplicate_with_tries(batches, trie_bytes)
    )
    return _to_record_batches(routed, ["text", "doc_id", "task"])


def _deduplicate_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _to_record_batches(
        _deduplicate_with_tries(batches, np.inf), ["text", "doc_id"]
    )


def _digest_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hashed = (
        (doc_id, xxhash.xxh64_intdigest(text, HASH_SEED))
        for text, doc_id in _deduplicate_with_tries(batches, np.inf)
    )
    records = np.fromiter(hashed, [("doc_id", np.int64), ("digest", np.uint64)])
    release_memory()
    yield pa.record_batch(
        {name: records[name].astype(np.int64) for name in records.dtype.names}
    )


def _partition_by_prefix(docs: DataFrame, trie_bytes: int) -> DataFrame:
    """Deduplicate binary texts map-side, then repartition so that any remaining duplicates share a partition."""
    texts = docs.select(
        text_or_empty().cast("binary").alias("text"), F.col("doc_id").cast("long")
    ).dropna()
    ranges = plan_ranges(texts, trie_bytes)
    routed = texts.mapInArrow(
        partial(_deduplicate_and_route, ranges, trie_bytes),
        "text binary, doc_id long, task long",
    )
    return routed.repartitionById(ranges.tasks, F.col("task").cast("int"))


def deduplicate_texts(docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES) -> DataFrame:
    """Return every distinct ``text`` with its minimum ``doc_id``. All other ids with that text are duplicates.

    ``trie_bytes`` is the approximate memory budget per task. Null text is treated as empty, and long texts are compared
    in full. Rows with a null id are skipped, and duplicate rows count once. Extra columns are ignored, and empty input
    returns no rows.
    """
    deduplicated = _partition_by_prefix(docs, trie_bytes).mapInArrow(
        _deduplicate_range, "text binary, doc_id long"
    )
    return deduplicated.select("doc_id", F.col("text").cast("string"))


def deduplicate_to_digests(
    docs: DataFrame, trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Like ``deduplicate_texts``, but return each text's ``xxhash64`` as ``digest`` to avoid emitting the full text."""
    return _partition_by_prefix(docs, trie_bytes).mapInArrow(
        _digest_range, "doc_id long, digest long"
    )
