"""Item pair counts within a task, stored as an integer array with three rows: smaller item, larger item and count."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _argsort_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices that sort the pairs. This is several times faster when both items fit in one int64 key."""
    left_span, right_span = (
        int(items.max()) - int(items.min()) + 1 for items in (left, right)
    )
    if left_span * right_span >= 2**63:
        return np.lexsort((right, left))
    return np.argsort((left - left.min()) * right_span + (right - right.min()))


def sum_by_pair(chunks: list[np.ndarray]) -> np.ndarray:
    """Group by the pair key in the first two rows and sum the other rows, returning one column per pair, sorted."""
    columns = np.hstack(chunks)
    if not columns.size:
        return columns
    columns = columns.take(_argsort_pairs(columns[0], columns[1]), axis=1)
    group_starts = np.flatnonzero(
        np.append(True, (columns[:2, 1:] != columns[:2, :-1]).any(axis=0))
    )
    return np.vstack(
        [
            columns[:2].take(group_starts, axis=1),
            np.add.reduceat(columns[2:], group_starts, axis=1),
        ]
    )


def sum_by_pair_incrementally(
    pair_counts: np.ndarray, chunks: Iterable[np.ndarray], pairs_per_fold: int
) -> np.ndarray:
    """Apply ``sum_by_pair`` as chunks arrive, so that memory use scales with the number of distinct pairs."""
    buffer, pending_count = [pair_counts], 0
    for chunk in chunks:
        if pending_count > max(pairs_per_fold, buffer[0].shape[1]):
            buffer, pending_count = [sum_by_pair(buffer)], 0
        buffer.append(chunk)
        pending_count += chunk.shape[1]
    return sum_by_pair(buffer)


def compress_pair_counts(pair_counts: np.ndarray) -> tuple[int, bytes]:
    """Delta-encode, byte-shuffle and compress ``sum_by_pair`` output, returning the uncompressed size and the data."""
    left, right, counts = pair_counts
    left_deltas = np.diff(left, prepend=0)
    right_deltas = np.where(left_deltas == 0, np.diff(right, prepend=0), right - left)
    byte_planes = (
        np.stack([left_deltas, right_deltas, counts])
        .view(np.uint8)
        .reshape(3, -1, 8)
        .transpose(0, 2, 1)
    )
    return pair_counts.nbytes, pa.compress(
        byte_planes.copy().tobytes(), "zstd", asbytes=True
    )


def decompress_pair_counts(uncompressed_size: int, data: bytes) -> np.ndarray:
    """Restore the pair counts encoded by ``compress_pair_counts``."""
    byte_planes = np.frombuffer(
        pa.decompress(data, uncompressed_size, "zstd"), np.uint8
    ).reshape(3, 8, -1)
    left_deltas, right_deltas, counts = (
        byte_planes.transpose(0, 2, 1).copy().view(np.int64).reshape(3, -1)
    )
    left = left_deltas.cumsum()
    right_cumsum = right_deltas.cumsum()
    group_starts = np.maximum.accumulate(
        np.where(left_deltas == 0, 0, np.arange(len(left_deltas)))
    )
    return np.stack(
        [
            left,
            left + right_cumsum - (right_cumsum - right_deltas)[group_starts],
            counts,
        ]
    )
