"""Exact top-k search by inner product, with MaxScore pruning (Turtle and Flood, 1995).

A term is an index of a dense vector or a key of a sparse one, and its posting list holds the rows that contain it. The
list's min and max weights bound the term's contribution to a score. Terms whose upper bounds sum to less than the
current k-th best score are non-essential: they can't put a row in the top k on their own. So only the essential lists
are traversed, and the others are probed for the resulting candidates until those can no longer beat the threshold.

Rows are partitioned into shards and queries into blocks, both of bounded size. Each task searches one shard for one
block, and Spark merges the per-shard top-k results. Nothing is broadcast or collected to the driver.

When there are more shards than the cluster can search at once, they run in waves of increasing size. Each query's
current k-th best row is its threshold in the next wave. Later shards therefore prune from their first row and mostly
return nothing, so the number of rows to merge is logarithmic in the number of shards.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, PandasCogroupedOps
from pyspark.sql import functions as F

from tillsight.llm.vectors import select_integer_dtype, largest_magnitude
from tillsight.operators.ranking import top_n_per_group
from tillsight.session import register_pickle_by_value
from tillsight.sources.scratch import materialize

register_pickle_by_value(__name__)

POSTINGS_PER_TASK = 2**22
# Scan each shard in segments of increasing size, to establish a threshold early and keep the scores in CPU cache.
FIRST_SEGMENT_ROWS = 32
SEGMENT_GROWTH = 16
MAX_SEGMENT_ROWS = 2**14
MIN_SHARD_ROWS = 4096
WAVE_GROWTH = 8
# Cap on the sum of non-essential upper bounds, as a fraction of the threshold. Any value up to 1 is exact, but near 1
# every row with a positive partial score has to be probed, and a probe costs several times more than a traversal step.
NON_ESSENTIAL_SHARE = 0.5


class _Vectors(NamedTuple):
    """Vectors in CSR layout, sorted by id. Row n's terms and weights span ``offsets[n]`` to ``offsets[n + 1]``."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> _Vectors:
        rows = rows.sort_by("vec_id")
        vectors = rows["vector"].combine_chunks()
        offsets = vectors.offsets.to_numpy()
        if pa.types.is_map(vectors.type):
            terms = vectors.keys.to_numpy(zero_copy_only=False)
            weights = vectors.items
        else:
            terms = np.arange(offsets[-1]) - np.repeat(offsets[:-1], np.diff(offsets))
            weights = vectors.values
        return cls(
            rows["vec_id"].to_numpy(),
            offsets,
            terms,
            weights.cast(pa.int64()).fill_null(0).to_numpy(),
        )

    def between(self, start: int, stop: int) -> _Vectors:
        offsets = self.offsets[start : stop + 1]
        entries = slice(offsets[0], offsets[-1])
        return _Vectors(
            self.ids[start:stop],
            offsets - offsets[0],
            self.terms[entries],
            self.weights[entries],
        )

    def weights_by_term(self, row: int) -> dict:
        entries = slice(self.offsets[row], self.offsets[row + 1])
        return dict(zip(self.terms[entries].tolist(), self.weights[entries].tolist()))


class PostingList(NamedTuple):
    """The sorted indices of the rows that contain a term, their weights, and the min and max weight."""

    rows: np.ndarray
    weights: np.ndarray
    least: int
    greatest: int
    holds_every_row: bool

    def bound(self, query_weight: int) -> int:
        """Return an upper bound on the term's score contribution. It is at least 0, as a row may lack the term."""
        return max(query_weight * self.least, query_weight * self.greatest, 0)

    def traverse(self, scores: np.ndarray, query_weight: int) -> None:
        """Add each posting's contribution to its row's score, in place."""
        scores[slice(None) if self.holds_every_row else self.rows] += (
            query_weight * self.weights
        )

    def probe(self, rows: np.ndarray) -> np.ndarray:
        """Look up the weights of the given rows, returning 0 for rows without the term."""
        if self.holds_every_row:
            return self.weights[rows]
        indices = np.minimum(self.rows.searchsorted(rows), len(self.rows) - 1)
        return np.where(self.rows[indices] == rows, self.weights[indices], 0)


class _Segment:
    """An inverted index over a contiguous range of rows."""

    def __init__(self, vectors: _Vectors, score_type: type) -> None:
        self.ids = vectors.ids
        self.score_type = score_type
        self.lists = {}
        by_term = np.argsort(vectors.terms, kind="stable")
        rows = np.repeat(np.arange(len(self.ids)), np.diff(vectors.offsets))[by_term]
        weights = vectors.weights[by_term].astype(score_type)
        terms, starts = np.unique(vectors.terms[by_term], return_index=True)
        for term, (start, stop) in zip(terms.tolist(), pairwise([*starts, len(rows)])):
            term_weights = weights[start:stop]
            min_max = int(term_weights.min()), int(term_weights.max())
            self.lists[term] = PostingList(
                rows[start:stop],
                term_weights,
                *min_max,
                len(term_weights) == len(self.ids),
            )

    def above(self, query: dict, threshold: float) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the rows that score above ``threshold``."""
        matched = (
            (self.lists[term], weight)
            for term, weight in query.items()
            if weight and term in self.lists
        )
        terms = sorted(
            (
                (postings.bound(weight), postings, weight)
                for postings, weight in matched
            ),
            key=lambda t: t[0],
        )
        cumulative_bounds = list(
            accumulate((bound for bound, _, _ in terms), initial=0)
        )
        num_non_essential = max(
            bisect_right(cumulative_bounds, NON_ESSENTIAL_SHARE * threshold) - 1, 0
        )

        scores = np.zeros(len(self.ids), self.score_type)
        for _, postings, weight in terms[num_non_essential:]:
            postings.traverse(scores, weight)
        candidates = np.flatnonzero(
            scores > threshold - cumulative_bounds[num_non_essential]
        )
        while num_non_essential and len(candidates):
            num_non_essential -= 1
            _, postings, weight = terms[num_non_essential]
            scores[candidates] += weight * postings.probe(candidates)
            candidates = candidates[
                scores[candidates] > threshold - cumulative_bounds[num_non_essential]
            ]
        return self.ids[candidates], scores[candidates]


def _build_segments(shard: _Vectors, score_type: type) -> Iterator[_Segment]:
    start, segment_size = 0, FIRST_SEGMENT_ROWS
    while start < len(shard.ids):
        yield _Segment(shard.between(start, start + segment_size), score_type)
        start = start + segment_size
        segment_size = min(segment_size * SEGMENT_GROWTH, MAX_SEGMENT_ROWS)


class _TopKThreshold(NamedTuple):
    """A query's k-th best row from previously searched shards. The default accepts every row."""

    score: float = -math.inf
    vec_id: int = 0


def _search_segments(
    segments: list[_Segment],
    query: dict,
    exclude_id: int | None,
    k: int,
    threshold: _TopKThreshold,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one query's top-k ids and scores. Ids increase across segments, so later rows lose ties."""
    ids = scores = np.zeros(0, np.int64)
    for segment in segments:
        hit_ids, hit_scores = segment.above(
            query, int(scores[-1]) if len(ids) == k else threshold.score - 1
        )
        eligible = (hit_ids != exclude_id) & (
            (hit_scores > threshold.score) | (hit_ids < threshold.vec_id)
        )
        ids = np.append(ids, hit_ids[eligible])
        scores = np.append(scores, hit_scores[eligible])
        top_k = np.argsort(-scores, kind="stable")[:k]
        ids, scores = ids[top_k], scores[top_k]
    return ids, scores.astype(np.int64)


def search_shard(rows: pa.Table, block: pa.Table, k: int, skip_own: bool) -> pa.Table:
    """Return a shard's top ``k`` rows per query in ``block``. Rows must beat the query's ``bar`` threshold, if set."""
    results = [np.zeros((3, 0), np.int64)]
    if len(rows) and len(block):
        shard = _Vectors.of(rows)
        queries = _Vectors.of(block)
        max_product = largest_magnitude(shard.weights) * largest_magnitude(
            queries.weights
        )
        segments = list(
            _build_segments(
                shard,
                select_integer_dtype(max_product * int(np.diff(queries.offsets).max())),
            )
        )
        thresholds = (
            dict(zip(block["vec_id"].to_pylist(), block["bar"].to_pylist()))
            if "bar" in block.column_names
            else {}
        )
        for i, query_id in enumerate(queries.ids):
            exclude_id = query_id if skip_own else None
            threshold = _TopKThreshold(**thresholds.get(query_id) or {})
            ids, scores = _search_segments(
                segments, queries.weights_by_term(i), exclude_id, k, threshold
            )
            results.append(np.stack([np.full(len(ids), query_id), ids, scores]))
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(F.col("vec_id").cast("long"), "vector").where(
        "vec_id IS NOT NULL AND vector IS NOT NULL"
    )


def _count_rows_and_postings(vectors: DataFrame) -> tuple[int, int]:
    """Return the row count and the posting count, which includes one extra posting per row."""
    return vectors.agg(
        F.count("*"), F.coalesce(F.sum(F.size("vector") + 1), F.lit(0))
    ).first()


def _iter_shard_waves(num_shards: int, first_wave_size: int) -> Iterator[range]:
    start, stop = 0, first_wave_size
    while start < num_shards:
        yield range(start, min(stop, num_shards))
        start, stop = stop, stop * WAVE_GROWTH


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _cogroup_tiles(
    rows: DataFrame, queries: DataFrame, wave: range, num_shards: int, num_blocks: int
) -> PandasCogroupedOps:
    """Cogroup each shard in a wave with each query block. Partitioning by tile id gives each pair its own task."""
    num_tiles = len(wave) * num_blocks
    first_tile = (_hash_partition_id(num_shards) - wave.start) * num_blocks

    def group_by_tile(df: DataFrame, tile_ids: Column) -> GroupedData:
        return (
            df.withColumn("tile", F.explode(tile_ids))
            .repartitionById(num_tiles, F.col("tile"))
            .groupBy("tile")
        )

    wave_rows = rows.where(
        _hash_partition_id(num_shards).between(wave.start, wave.stop - 1)
    )
    by_shard = group_by_tile(
        wave_rows, F.sequence(first_tile, first_tile + num_blocks - 1)
    )
    return by_shard.cogroup(
        group_by_tile(
            queries,
            F.sequence(
                _hash_partition_id(num_blocks), F.lit(num_tiles - 1), F.lit(num_blocks)
            ),
        )
    )


def _with_thresholds(queries: DataFrame, top_k: DataFrame, k: int) -> DataFrame:
    thresholds = top_k.where(F.col("rank") == k).select(
        "query_id", F.struct(*_TopKThreshold._fields)
    )
    return queries.join(
        thresholds.toDF("vec_id", "bar").hint("merge"), "vec_id", "left"
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    skip_own: bool = True,
    postings_per_task: int = POSTINGS_PER_TASK,
) -> DataFrame:
    """Return up to ``k`` rows per query by highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and ``vector``, which is either an integer array in both or a term-to-integer map in
    both. ``vectors`` is scanned once per wave, so it should be materialized. With ``skip_own``, rows with the query's
    own id are excluded. Ties are broken by the smaller id. Weights may be negative and of any magnitude, but returned
    scores must fit in 64 bits.

    Rows with a null id or vector are dropped. Null weights and positions past the end of an array count as 0, so an
    empty vector scores 0 against every other. Duplicate rows are separate candidates, while queries are deduplicated
    deterministically by id. Extra columns are ignored, and empty input returns no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    rows = _filter_valid_vectors(vectors)
    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max_by("vector", F.to_json("vector")).alias("vector"))
    )
    (num_rows, num_postings), (_, num_query_postings) = _count_rows_and_postings(
        rows
    ), _count_rows_and_postings(unique_queries)
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        num_postings // postings_per_task + 1,
        min(parallelism, num_rows // MIN_SHARD_ROWS),
    )
    num_blocks = num_query_postings // postings_per_task + 1

    def search_wave(wave: range, wave_queries: DataFrame) -> DataFrame:
        return _cogroup_tiles(
            rows, wave_queries, wave, num_shards, num_blocks
        ).applyInArrow(
            lambda shard, block: search_shard(shard, block, k, skip_own),
            "query_id long, vec_id long, score long",
        )

    def select_top_k(candidates: DataFrame) -> DataFrame:
        return top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    first_wave, *remaining_waves = _iter_shard_waves(
        num_shards, math.ceil(parallelism / num_blocks)
    )
    top_k = select_top_k(search_wave(first_wave, unique_queries))
    for wave in remaining_waves:
        top_k = materialize(top_k)
        top_k = select_top_k(
            top_k.drop("rank").union(
                search_wave(wave, _with_thresholds(unique_queries, top_k, k))
            )
        )
    return top_k.select("query_id", "rank", "vec_id", "score")
