"""k-means on integer vectors, using bisecting hyperplane tests to find each vector's nearest centroid.

A vector x is closer to b than to a if and only if it lies on b's side of the hyperplane that bisects them::

    x . 2 (b - a)  >  |b|^2 - |a|^2

The normal on the left and the threshold on the right are integers, precomputed for every pair of centroids. Starting
from centroid 0, each later centroid is compared with the nearest so far, which takes k - 1 sign tests. Ties go to the
lower index. The distance is computed only for the nearest centroid.

If the pairwise normals would exceed a task's memory limit, the centroids are split into contiguous blocks. Hyperplanes
are precomputed within each block, and the block's nearest centroid is compared with the nearest so far in one more
test. This still takes k - 1 tests and is exact.

Each iteration shuffles k partial sums per task, regardless of cluster skew. Only per-cluster aggregates are collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.vectors import select_integer_dtype, largest_magnitude
from tillsight.session import register_pickle_by_value

register_pickle_by_value(__name__)

VECTORS_PER_BATCH = 512
# Per-task memory limits, in 8-byte components, for the centroids and for the pairwise normals within blocks.
MAX_CENTROID_COMPONENTS = 2**22
MAX_NORMAL_COMPONENTS = 2**24


class Bisectors(NamedTuple):
    """The ``normals`` and ``thresholds`` of the hyperplanes between each centroid and all lower-indexed centroids."""

    normals: list[np.ndarray]
    thresholds: list[np.ndarray]

    @classmethod
    def of(cls, centroids: np.ndarray) -> Bisectors:
        """Compute the bisecting hyperplanes between all pairs of rows in a centroid matrix."""
        matrix = centroids.astype(_select_dtype(centroids))
        sq_norms = (matrix * matrix).sum(axis=1)
        indices = range(len(matrix))
        return cls(
            [2 * (matrix[i] - matrix[:i]) for i in indices],
            [sq_norms[i] - sq_norms[:i] for i in indices],
        )

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid within this block."""
        nearest = np.zeros(len(points), np.int32)
        for candidate in range(1, len(self.normals)):
            projections = np.einsum(
                "nd,nd->n", points, self.normals[candidate][nearest]
            )
            nearest[projections > self.thresholds[candidate][nearest]] = candidate
        return nearest


class CentroidAssigner:
    """All centroids, in as few heats as ``MAX_NORMAL_COMPONENTS`` allows."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids.astype(_select_dtype(centroids))
        self.squares = (self.centroids * self.centroids).sum(axis=1)
        block_size = 2 * MAX_NORMAL_COMPONENTS // max(centroids.size, 1) + 1
        block_starts = range(0, len(centroids), block_size)
        self.heats = [
            (start, Bisectors.of(centroids[start : start + block_size]))
            for start in block_starts
        ]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Return the index of each point's nearest centroid."""
        nearest = self.heats[0][1].winners(points)
        for start, block in self.heats[1:]:
            candidates = start + block.winners(points)
            projections = np.einsum(
                "nd,nd->n",
                points,
                2 * (self.centroids[candidates] - self.centroids[nearest]),
            )
            is_closer = projections > self.squares[candidates] - self.squares[nearest]
            nearest = np.where(is_closer, candidates, nearest)
        return nearest


def _select_dtype(*matrices: np.ndarray) -> type:
    """Select a dtype that holds any projection or squared distance between rows of these matrices without overflow."""
    return select_integer_dtype(
        4 * matrices[0].shape[1] * max(map(largest_magnitude, matrices)) ** 2
    )


def _assign_batches(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each non-empty batch with its vectors as a matrix and their cluster assignments."""
    assigner = CentroidAssigner(centroids)
    for batch in filter(len, batches):
        points = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), centroids.shape[1])
        )
        points = points.astype(_select_dtype(centroids, points), copy=False)
        chunks = (
            points[start : start + VECTORS_PER_BATCH]
            for start in range(0, len(points), VECTORS_PER_BATCH)
        )
        yield batch, points, np.concatenate(list(map(assigner.winners, chunks)))


def _partial_cluster_sums(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute one partition's count and sum for each cluster and dimension."""
    counts = np.zeros(len(centroids), np.int64)
    sums = np.zeros(centroids.shape, object)
    for _, points, clusters in _assign_batches(centroids, batches):
        counts += np.bincount(clusters, minlength=len(centroids))
        for cluster in np.unique(clusters):
            sums[cluster] += points[clusters == cluster].sum(axis=0).astype(object)
    clusters, dimensions = np.nonzero(np.broadcast_to(counts[:, None], sums.shape))
    totals = pa.array(sums[clusters, dimensions].tolist(), pa.decimal128(38, 0))
    yield pa.record_batch(
        {
            "cluster": clusters,
            "dimension": dimensions,
            "members": counts[clusters],
            "total": totals,
        }
    )


def _assign_with_distances(
    centroids: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, points, clusters in _assign_batches(centroids, batches):
        diffs = points - centroids[clusters]
        distances = (diffs * diffs).sum(axis=1).astype(np.int64)
        yield pa.record_batch(
            {"vec_id": batch["vec_id"], "cluster": clusters, "distance": distances}
        )


def _filter_valid_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    is_valid = (F.size(vector) == dimensions) & (
        F.size(F.array_compact(vector)) == dimensions
    )
    return vectors.filter(is_valid).select("vec_id", vector.alias("vector"))


def fit_centroids(
    vectors: DataFrame, dimensions: int, k: int, passes: int, seed: int = 0
) -> np.ndarray:
    """Run ``passes`` iterations of Lloyd's algorithm on ``(vec_id, vector)`` rows and return one centroid per row.

    The initial centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, in that order, or all
    vectors if there are fewer. Each iteration moves a centroid to the floor of its cluster's exact mean, and leaves it
    unchanged if the cluster is empty. ``vectors`` is scanned in every iteration, so it should be materialised.

    Vectors that are null, contain a null or do not have ``dimensions`` elements are skipped. Duplicate rows each
    count. During initialisation, null ids sort last and duplicate ids are ordered by vector. Extra columns are
    ignored, and empty input returns no centroids.
    """
    if k < 1 or k * dimensions > MAX_CENTROID_COMPONENTS:
        raise ValueError(
            f"k must be at least 1, and the centroids may have {MAX_CENTROID_COMPONENTS} components"
        )
    points = _filter_valid_vectors(vectors, dimensions)
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    initial = [
        row.vector
        for row in points.orderBy(sort_key.asc_nulls_last(), "vector").take(k)
    ]
    return refine_centroids(
        points, np.array(initial, np.int64).reshape(len(initial), dimensions), passes
    )


def refine_centroids(
    vectors: DataFrame, centroids: np.ndarray, passes: int
) -> np.ndarray:
    """Run up to ``passes`` more iterations from existing centroids, keeping cluster ids stable as a corpus grows.

    Stops early once no centroid moves. Invalid rows and other edge cases are handled as in ``fit_centroids``; if there
    are no valid vectors, the centroids are returned unchanged.
    """
    points = _filter_valid_vectors(vectors, centroids.shape[1]).select("vector")
    schema = "cluster long, dimension long, members long, total decimal(38,0)"
    for _ in range(passes if len(centroids) else 0):
        partial_sums = points.mapInArrow(
            partial(_partial_cluster_sums, centroids), schema
        )
        totals = (
            partial_sums.groupBy("cluster", "dimension")
            .agg(F.sum("members"), F.sum("total"))
            .toArrow()
        )
        updated = centroids.copy()
        for cluster, dimension, members, total in zip(*totals.to_pydict().values()):
            updated[cluster, dimension] = int(total) // members
        if np.array_equal(updated, centroids):
            break
        centroids = updated
    return centroids


def assign_to_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest centroid, returning ``vec_id``, ``cluster`` and exact squared ``distance``.

    Ties go to the lower cluster id. Components may have any magnitude, but distances must fit in 64 bits. Vectors that
    are null, contain a null or differ from the centroids in length are dropped. Duplicate rows and null ids are
    preserved, and extra columns are ignored. The result is empty if there are no vectors or no centroids.
    """
    points = _filter_valid_vectors(vectors, centroids.shape[1]).filter(
        F.lit(len(centroids) > 0)
    )
    schema = f"vec_id {points.dtypes[0][1]}, cluster int, distance long"
    return points.mapInArrow(partial(_assign_with_distances, centroids), schema)


def cluster_summary(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Summarise every ``cluster``, even if empty: ``centroid``, ``members`` and ``inertia`` (total squared distance)."""
    ids = np.arange(len(centroids), dtype=np.int32)
    vectors = pa.array(centroids.tolist(), pa.list_(pa.int64()))
    centroids_df = assignments.sparkSession.createDataFrame(
        pa.table({"cluster": ids, "centroid": vectors})
    )
    stats_df = assignments.groupBy("cluster").agg(
        F.count("*").alias("members"), F.sum("distance").alias("inertia")
    )
    return centroids_df.join(stats_df, "cluster", "left").fillna(
        0, ["members", "inertia"]
    )
