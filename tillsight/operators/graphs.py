"""Connected components, centrality and communities of undirected graphs given as edge tables ``(a, b[, weight])``.

Each iteration is a join followed by an aggregation with a map-side combine, so a high-degree node's edges never have
to fit in one task. Intermediate results are materialized in the shared scratch directory, which truncates lineage and
survives executor loss. Edges that are reused across iterations are partitioned once and cached.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillsight.sources.scratch import cached, materialize

EDGES_PER_SALT = 200_000
MIN_ARCS_PER_TASK = 50_000
MAX_ARCS_PER_TASK = 2_000_000
STEPS_PER_CHECKPOINT = 6
PATIENCE = 3


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    return edges.select(
        F.inline(both_directions),
        *(name for name in edges.columns if name not in ("a", "b")),
    )


def _compute_node_degrees(edges: DataFrame) -> DataFrame:
    """Return each node, as ``a``, with its ``degree`` (edge count) and ``strength`` (total edge weight)."""
    agg_exprs = [
        F.count("*").alias("degree"),
        F.sum("weight").cast("double").alias("strength"),
    ]
    return materialize(_symmetrize_edges(edges).groupBy("a").agg(*agg_exprs))


def _build_arcs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return edges in both directions, plus a zero-weight self-loop per node that carries its own state forward."""
    self_loops = nodes.select(
        "a", F.col("a").alias("b"), F.lit(0).alias("weight"), "degree", "strength"
    )
    return (
        _symmetrize_edges(edges.select("a", "b", "weight"))
        .join(nodes, "a")
        .unionByName(self_loops)
    )


@contextmanager
def _cache_partitioned_arcs(arcs: DataFrame, end: str) -> Iterator[DataFrame]:
    """Cache the arcs, partitioned and sorted for repeated joins on the ``end`` column and ``salt``.

    The partition count is kept as low as the arc count allows, because each partition shuffles its own partial
    aggregate for every node that it reaches.
    """
    arcs = materialize(arcs)
    num_arcs = arcs.count()
    num_cores = arcs.sparkSession.sparkContext.defaultParallelism
    # Use at least two partitions, because a join would reshuffle a single one.
    num_partitions = max(
        2, min(num_cores, num_arcs // MIN_ARCS_PER_TASK), num_arcs // MAX_ARCS_PER_TASK
    )
    with cached(
        arcs.repartition(num_partitions, end, "salt").sortWithinPartitions(end, "salt")
    ) as cached_arcs:
        # Populate the cache, because the planner only knows its partitioning once it is materialized.
        cached_arcs.count()
        yield cached_arcs


def _num_salts() -> Column:
    """Return the number of salt buckets that a node's edges are split into."""
    return F.ceil(F.col("degree") / EDGES_PER_SALT).alias("salts")


def _relabel_edges(edges: DataFrame, names: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their labels from ``(node, name)``, putting the smaller first."""
    labeled = edges.join(names.toDF("a", "name_a"), "a").join(
        names.toDF("b", "name_b"), "b"
    )
    endpoints = {"a": F.least("name_a", "name_b"), "b": F.greatest("name_a", "name_b")}
    return labeled.withColumns(endpoints).select(edges.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node with a neighbour, using randomised contraction.

    In each iteration every node selects a parent: the first of itself and its neighbours in a new pseudo-random order.
    It is then relabeled to its parent's parent. This removes a constant fraction of the nodes, so even a long chain
    takes a logarithmic number of iterations over a shrinking edge set (Bögeholz, Brand and Todor, 2020).
    """
    label_maps: list[DataFrame] = []
    edges = materialize(edges.filter(F.col("a") != F.col("b")))
    while not label_maps or not edges.isEmpty():
        parent = F.min(
            F.least(*(_node_priority(end, len(label_maps)) for end in "ab"))
        )["node"]
        parents = materialize(
            _symmetrize_edges(edges).groupBy("a").agg(parent.alias("pick"))
        )
        labels = (
            parents.toDF("node", "via")
            .join(parents.toDF("via", "component"), "via")
            .drop("via")
        )
        label_maps.append(labels)
        edges = materialize(
            _relabel_edges(edges, labels).filter(F.col("a") != F.col("b")).distinct()
        )

    components = label_maps.pop()
    for labels in reversed(label_maps):
        joined = labels.join(components.toDF("component", "final"), "component", "left")
        components = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return materialize(components)


def _node_priority(node_col: str, passes: int) -> Column:
    """Return a node's sort key for an iteration.

    The first iteration orders by node key, which immediately collapses stars centred on their smallest key.
    """
    priority = F.xxhash64(node_col, F.lit(passes)) if passes else F.col(node_col)
    return F.struct(priority.alias("turn"), F.col(node_col).alias("node"))


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return weighted PageRank as ``(node, degree, score)``, reducing the initial error by a factor of ``tolerance``.

    A random walk on an undirected graph has real eigenvalues, so Chebyshev acceleration applies (Golub and
    Varga, 1961). It needs under a third of the steps of power iteration, and the step count is known in advance.
    """
    nodes = _compute_node_degrees(edges)
    num_salts = _num_salts()
    transition_prob = (F.col("weight") / F.col("strength")).alias("share")
    arcs = _build_arcs(edges, nodes).select(
        "a", F.pmod(F.xxhash64("b"), num_salts).alias("salt"), "b", transition_prob
    )

    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    num_steps = math.ceil(math.log(tolerance / 2) / math.log(convergence_rate))
    self_loop_mask = F.when(F.col("a") == F.col("b"), F.lit(1))
    message_aggs = [
        F.sum(F.col("score") * F.col("share")).alias("inflow"),
        *(
            F.max(F.col(name) * self_loop_mask).alias(name)
            for name in ("salts", "score", "previous", "boost")
        ),
    ]
    power_step = damping * F.col("inflow") + (1 - damping)
    next_state_cols = [
        F.col("b").alias("a"),
        "salts",
        (
            F.coalesce("boost", F.lit(1.0)) * (power_step - F.col("previous"))
            + F.col("previous")
        ).alias("score"),
        F.col("score").alias("previous"),
        (1 / (1 - damping**2 * F.coalesce("boost", F.lit(2.0)) / 4)).alias("boost"),
    ]
    exploded_salt = F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt")

    # Scores average 1 until the final normalization. The Chebyshev weight (``boost``) is a column rather than a
    # literal so that all steps reuse the same generated code.
    initial_values = {
        "score": F.lit(1.0),
        "previous": F.lit(1.0),
        "boost": F.lit(None).cast("double"),
    }
    state = nodes.select("a", num_salts).withColumns(initial_values)
    with _cache_partitioned_arcs(arcs, "a") as cached_arcs:
        for step in range(1, num_steps + 1):
            state = (
                state.select("*", exploded_salt)
                .join(cached_arcs, ["a", "salt"])
                .groupBy("b")
                .agg(*message_aggs)
                .select(*next_state_cols)
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == num_steps:
                state = materialize(state)
    score = F.col("score") / nodes.agg(F.count("*")).scalar()
    return state.join(nodes, "a").select(
        F.col("a").alias("node"), "degree", score.alias("score")
    )


def detect_communities(edges: DataFrame, tolerance: float = 0.002) -> DataFrame:
    """Return ``(node, degree, community)``, grouping nodes to maximize weighted modularity.

    Uses the Louvain method (Blondel et al., 2008). The first level moves nodes between communities; each later
    level moves whole communities. Iterations and levels continue until the modularity gain is below ``tolerance``.
    """
    assignments, gain = _run_local_moves(edges, tolerance)
    level_assignments = assignments
    while gain >= tolerance:
        community_edges = _relabel_edges(
            edges, level_assignments.select("node", "community")
        )
        edges = materialize(
            community_edges.groupBy("a", "b").agg(F.sum("weight").alias("weight"))
        )
        level_assignments, gain = _run_local_moves(edges, tolerance)
        joined = assignments.join(
            level_assignments.select("node", "community").toDF("community", "merged"),
            "community",
        )
        assignments = materialize(
            joined.withColumn("community", F.col("merged")).select(assignments.columns)
        )
    return assignments


def _run_local_moves(edges: DataFrame, tolerance: float) -> tuple[DataFrame, float]:
    """Move nodes to the neighbouring community with the best modularity gain; return the assignments and total gain.

    Each iteration skips a pseudo-random third of the nodes to stop neighbours from oscillating. A single iteration may
    therefore not improve, so convergence is checked over the last ``PATIENCE`` iterations and the best one is returned.
    """
    nodes = _compute_node_degrees(edges)
    arcs = _build_arcs(edges.filter(F.col("a") != F.col("b")), nodes).join(
        nodes.select("a", _num_salts()).toDF("b", "salts"), "b"
    )
    total_strength = F.lit(nodes.agg(F.sum("strength")).first()[0])
    states = [
        nodes.select(
            F.col("a").alias("b"), F.col("a").alias("community"), "degree", "strength"
        )
    ]
    modularities: list[float] = []

    with _cache_partitioned_arcs(
        arcs.withColumn("salt", F.pmod(F.xxhash64("a"), "salts")).drop("salts"), "b"
    ) as cached_arcs:
        while (
            len(modularities) <= PATIENCE
            or max(modularities) - max(modularities[:-PATIENCE]) >= tolerance
        ):
            observation, next_state = Observation(), _moved(
                states[-1], cached_arcs, total_strength, len(states)
            )
            metrics = [
                F.bool_or("restless").alias("restless"),
                F.sum("modularity_before").alias("modularity"),
            ]
            states.append(
                materialize(
                    next_state.observe(observation, *metrics).select(states[0].columns)
                )
            )
            modularities.append(round(observation.get["modularity"] or 0.0, 9))
            if not observation.get["restless"]:
                break
    best_state = states[modularities.index(max(modularities))]
    return best_state.select(F.col("b").alias("node"), "degree", "community"), max(
        modularities
    )


def _moved(
    state: DataFrame, arcs: DataFrame, total_strength: Column, turn: int
) -> DataFrame:
    """Run one local-move iteration and return the updated node state.

    ``restless`` flags nodes that had a better community available, and ``modularity_before`` is each node's
    contribution to modularity before the move. Community volumes are joined to the nodes, which are far fewer than
    the candidate moves.
    """
    volumes = state.groupBy("community").agg(F.sum("strength").alias("volume"))
    exploded_salt = F.explode(F.sequence(F.lit(0), _num_salts() - 1)).alias("salt")
    neighbours = state.join(volumes, "community").select(
        "b", exploded_salt, "community", "volume"
    )
    candidates = (
        arcs.join(neighbours, ["b", "salt"])
        .groupBy("a", "degree", "strength", "community")
        .agg(
            F.sum("weight").alias("pull"),
            F.max(F.col("a") == F.col("b")).alias("is_own"),
            F.max("volume").alias("volume"),
        )
    )
    volume_without_node = F.col("volume") - F.when(
        F.col("is_own"), F.col("strength")
    ).otherwise(0)
    gain = F.round(
        F.col("pull") / F.col("strength") - volume_without_node / total_strength, 12
    )
    best_moves = candidates.groupBy("a", "degree", "strength").agg(
        F.max(F.struct(gain, "is_own", "community"))["community"].alias("best"),
        F.max(F.when(F.col("is_own"), F.struct("community", gain.alias("gain")))).alias(
            "current"
        ),
    )
    is_skipped = F.pmod(F.xxhash64("a", F.lit(turn)), F.lit(3)) == 0
    return best_moves.select(
        F.col("a").alias("b"),
        F.when(is_skipped, F.col("current.community"))
        .otherwise(F.col("best"))
        .alias("community"),
        "degree",
        "strength",
        (F.col("best") != F.col("current.community")).alias("restless"),
        (F.col("current.gain") * F.col("strength") / total_strength).alias(
            "modularity_before"
        ),
    )
