"""PageRank: a room is influential if influential rooms list it.

All variants iterate the same update rule. With reset probability `a`,

    score(v) = a * weight(v) + (1 - a) * sum of score(u) / out_degree(u) over edges u -> v

Parallel edges and self-loops are included. Scores of dangling vertices (no outgoing edges) are
not redistributed, so the total shrinks; `rank` is the final score normalized to a mean of 1.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.graph.adjacency import STEPS_PER_CHECKPOINT, Adjacency
from roompulse.graph.build import Graph
from roompulse.operators.skew import with_group_aggregates
from roompulse.scratch import LoopState, materialize

ITERATIONS = 3
RESET_PROBABILITY = 0.001
CUSTOMARY_RESET_PROBABILITY = 0.15


def _validate_reset_probability(probability: float) -> None:
    if not 0 <= probability <= 1:
        raise ValueError(
            f"the reset probability must lie between 0 and 1, not {probability}"
        )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


class _RandomWalk:
    """Applies the PageRank update rule to a state of `(id, weight, out_degree, score)` rows."""

    def __init__(
        self,
        graph: Graph,
        adjacency: Adjacency,
        reset_probability: float,
        weights: DataFrame | None,
    ):
        _validate_reset_probability(reset_probability)
        vertices = (
            adjacency.edges.selectExpr(
                "stack(2, src, copies, dst, 0L) AS (id, out_degree)"
            )
            .union(graph.rooms.selectExpr("id", "0L"))
            .groupBy("id")
            .agg(F.sum("out_degree").alias("out_degree"))
        )
        if weights is None:
            vertices = vertices.withColumn("weight", F.lit(1.0))
        else:
            vertices = vertices.join(weights, "id", "left").fillna({"weight": 0.0})
        self.vertices = materialize(vertices.select("id", "weight", "out_degree"))
        self._adjacency = adjacency
        self._restarts = self.vertices.withColumn(
            "score", F.col("weight") * reset_probability
        )
        self._share = f"{1 - reset_probability!r}D * score * copies / out_degree"
        self._totals = [_sum_column(name) for name in ("weight", "out_degree", "score")]

    def start(self, score: float) -> DataFrame:
        """Return the initial state, with each vertex scored at `score` times its weight."""
        return self.vertices.withColumn("score", F.col("weight") * score)

    def advance(self, state: DataFrame, steps: int) -> DataFrame:
        # Union the vertex rows with the contributions before aggregating to avoid a join.
        for _ in range(steps):
            contributions = self._adjacency.send(state).selectExpr(
                "id", "0D", "0L", self._share
            )
            state = self._restarts.union(contributions).groupBy("id").agg(*self._totals)
        return state


def _normalise_scores(state: DataFrame, mean: float | None) -> DataFrame:
    return state.select("id", "weight", (F.col("score") / (mean or 1.0)).alias("rank"))


def personalized_pagerank(
    graph: Graph, weights: DataFrame | None, iterations: int, reset_probability: float
) -> DataFrame:
    """Return `(id, weight, rank)` after `iterations` steps, starting from `weights(id, weight)`.

    Vertices missing from `weights` get weight 0. If `weights` is None, all get weight 1.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    with Adjacency(graph.counted_edges()) as adjacency:
        walk = _RandomWalk(graph, adjacency, reset_probability, weights)
        loop = LoopState()
        state = walk.start(1.0)
        for completed_steps in range(0, iterations, STEPS_PER_CHECKPOINT):
            steps = min(STEPS_PER_CHECKPOINT, iterations - completed_steps)
            state, metrics = loop.save(walk.advance(state, steps), mean="avg(score)")
    return _normalise_scores(state, metrics["mean"])


def pagerank(
    graph: Graph,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
) -> DataFrame:
    """Return `(id, rank)` per vertex after `iterations` steps, starting from a score of 1."""
    return personalized_pagerank(graph, None, iterations, reset_probability).drop(
        "weight"
    )


def converged_pagerank(
    graph: Graph,
    reset_probability: float = CUSTOMARY_RESET_PROBABILITY,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Iterate to convergence and return `(id, rank)`, each within the relative `tolerance`.

    Scores increase monotonically from zero, and the gain over any block of steps is a linear
    transformation of the gain over the first. Once no vertex gains more than a fraction `e` of
    its first-block gain, its remaining error is provably less than `e` times its final score.
    """
    if reset_probability <= 0 or tolerance <= 0:
        raise ValueError("convergence needs a positive reset probability and tolerance")
    _validate_reset_probability(reset_probability)
    edges = with_group_aggregates(
        materialize(graph.counted_edges()), "src", out_degree="sum(copies)"
    )
    share_expr = f"{1 - reset_probability!r}D * copies / out_degree AS share"
    with Adjacency(edges.selectExpr("src", "dst", share_expr)) as adjacency:

        def propagate_gains(gains: DataFrame, *extra_gains: DataFrame) -> DataFrame:
            contributions = adjacency.send(gains).selectExpr(
                "id", "gain * share AS gain"
            )
            return (
                reduce(DataFrame.union, extra_gains, contributions)
                .groupBy("id")
                .agg(_sum_column("gain"))
            )

        vertices = materialize(Graph(graph.rooms, adjacency.edges).vertices())
        gains = restarts = vertices.withColumn("gain", F.lit(float(reset_probability)))
        for _ in range(STEPS_PER_CHECKPOINT - 1):
            gains = propagate_gains(gains, restarts)
        loop = LoopState()
        state, _ = loop.save(
            gains.selectExpr("*", "gain AS first_gain", "gain AS score")
        )
        while True:
            # Propagate only score deltas. Vertices unreachable from a cycle soon become inactive.
            gains = state.filter("gain > 0").select("id", "gain")
            for _ in range(STEPS_PER_CHECKPOINT):
                gains = propagate_gains(gains)
            joined = state.drop("gain").join(gains.hint("shuffle_hash"), "id", "left")
            state, metrics = loop.save(
                joined.fillna({"gain": 0.0}).withColumn(
                    "score", F.expr("score + gain")
                ),
                gain="coalesce(max(gain / first_gain), 0)",
                mean="coalesce(avg(score), 1)",
            )
            if metrics["gain"] <= tolerance / (1 + tolerance):
                return state.select(
                    "id", (F.col("score") / metrics["mean"]).alias("rank")
                )
