"""Hamming-distance similarity join on 64-bit fingerprints, using the pigeonring principle (Qin and Xiao, 2018).

Split the bits into m segments arranged in a ring. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments differs in at most l * d / m bits. With so few differences,
most segments of the chain match exactly, and those form the blocking key on which Spark groups candidates. The chain's
prefix thresholds then prune the candidates, and only the rest get the full Hamming check. There are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.batches import balanced_slices
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENTS = 6
MAX_BUCKET_SIZE = 256
FINGERPRINTS_PER_BATCH = 2**16


class Probe(NamedTuple):
    """A candidate filter for one chain: a mask of the bits that must match, and each prefix's mask and threshold."""

    equal: int
    chain: tuple[tuple[int, int], ...]


def build_ring_probes(max_distance: int, equal_mask: int = 0) -> list[Probe]:
    """Build probes such that any pair within ``max_distance`` that matches on ``equal_mask`` passes at least one.

    The ring consists of the remaining bits, and each chain spans all but one of its segments.
    """
    num_segments = max(SEGMENTS, max_distance + 1)
    bits = [1 << bit for bit in range(64) if not equal_mask >> bit & 1]
    segments = [
        sum(bits[len(bits) * i // num_segments : len(bits) * (i + 1) // num_segments])
        for i in range(num_segments)
    ]
    thresholds = [
        length * max_distance // num_segments for length in range(1, num_segments)
    ]
    probes = []
    for start in range(num_segments):
        chain = (segments[start:] + segments[:start])[:-1]
        for differing in combinations(range(len(chain)), thresholds[-1]):
            if all(
                num_differing <= thresholds[i]
                for num_differing, i in enumerate(differing, 1)
            ):
                match_mask = sum(
                    segment for i, segment in enumerate(chain) if i not in differing
                )
                probes.append(
                    Probe(
                        equal_mask | match_mask,
                        tuple(zip(accumulate(chain), thresholds)),
                    )
                )
    return probes


def filter_by_prefix_thresholds(differences: np.ndarray, probe: Probe) -> np.ndarray:
    """Return the indices of the XOR differences that are within every prefix threshold of the probe's chain."""
    candidates = np.arange(len(differences))
    for prefix_mask, threshold in probe.chain:
        candidates = candidates[
            np.bitwise_count(differences[candidates] & np.uint64(prefix_mask))
            <= threshold
        ]
    return candidates


def _find_near_pairs(
    values: np.ndarray, probe: Probe, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs within ``max_distance`` that the probe finds among distinct fingerprints.

    Oversized buckets skip pairwise comparison and are searched recursively, with a ring of the bits outside their key.
    """
    values = values[np.argsort(values & np.uint64(probe.equal))]
    keys = values & np.uint64(probe.equal)
    bucket_sizes = np.unique_counts(keys).counts
    oversized = np.repeat(bucket_sizes > MAX_BUCKET_SIZE, bucket_sizes)
    if oversized.any():
        for sub_probe in build_ring_probes(max_distance, probe.equal):
            yield from _find_near_pairs(values[oversized], sub_probe, max_distance)

    remaining_in_bucket = (
        np.repeat(np.cumsum(bucket_sizes), bucket_sizes) - np.arange(len(values)) - 1
    )
    left_indices = np.flatnonzero(~oversized)
    for offset in range(1, remaining_in_bucket[left_indices].max(initial=0) + 1):
        left_indices = left_indices[remaining_in_bucket[left_indices] >= offset]
        candidates = left_indices[
            filter_by_prefix_thresholds(
                values[left_indices] ^ values[left_indices + offset], probe
            )
        ]
        matches = candidates[
            np.bitwise_count(values[candidates] ^ values[candidates + offset])
            <= max_distance
        ]
        yield values[matches], values[matches + offset]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place, so every entry of ``roots`` points to the smallest member of its set."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents


def _build_spanning_forest(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    probes = build_ring_probes(max_distance)
    for batch in batches:
        for bucket_slice in balanced_slices(
            pc.list_value_length(batch["members"]).to_numpy(), FINGERPRINTS_PER_BATCH
        ):
            members = batch["members"][bucket_slice]
            values = members.flatten().to_numpy().view(np.uint64)
            probe_ids = np.repeat(
                batch["probe"][bucket_slice].to_numpy(),
                pc.list_value_length(members).to_numpy(),
            )
            nodes = np.unique(values)
            roots = np.arange(len(nodes))
            for probe_id in np.unique(probe_ids):
                for left, right in _find_near_pairs(
                    values[probe_ids == probe_id], probes[probe_id], max_distance
                ):
                    _union_sets(
                        roots, nodes.searchsorted(left), nodes.searchsorted(right)
                    )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {
                    "a": nodes[roots[non_roots]].view(np.int64),
                    "b": nodes[non_roots].view(np.int64),
                }
            )


def find_connecting_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges ``(a, b)`` between distinct ``fingerprint`` values, preserving the connected components of all matches.

    Each task returns a spanning forest of its matches, so the edge count scales with fingerprints rather than pairs.
    At a distance of 2 there are 18 keys of at least 42 bits: random collisions are rare among a trillion fingerprints,
    and no bucket can hold more than 2^22 of them, however much of the corpus consists of near-duplicates.
    """
    if not 0 <= max_distance < 8:
        raise ValueError("The distance must be from 0 to 7 bits")
    masks = np.array(
        [probe.equal for probe in build_ring_probes(max_distance)], np.uint64
    ).view(np.int64)
    exploded = fingerprints.select(
        "fingerprint", F.posexplode(F.lit(masks.tolist())).alias("probe", "mask")
    )
    blocking_key = [F.col("probe"), F.col("fingerprint").bitwiseAND(F.col("mask"))]
    buckets = exploded.groupBy(*blocking_key).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select("probe", "members")
    return candidate_buckets.mapInArrow(
        partial(_build_spanning_forest, max_distance), "a long, b long"
    )
