"""K-core decomposition of the undirected simple graph.

The k-core is what remains after repeatedly removing vertices with fewer than k neighbours left.
This can take many iterations, so all k are peeled in parallel, starting from tight upper bounds.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.graph.adjacency import STEPS_PER_CHECKPOINT, Adjacency
from roompulse.graph.build import Graph, with_reverse_edges, neighbour_counts
from roompulse.scratch import LoopState, materialize

# Below this fraction of removed candidates, a peeling step is much cheaper than a checkpoint.
_LOW_REMOVAL_FRACTION = 0.01


def _support_counts(adjacency: Adjacency, bounds: DataFrame) -> DataFrame:
    """For each vertex and neighbour `bound`, count the neighbours at or above it as `support`.

    Bounds are aggregated before the window, so even a hub vertex has one row per distinct value.
    """
    bound_counts = adjacency.send(bounds).groupBy("id", "bound").count()
    descending_window = Window.partitionBy("id").orderBy(F.desc("bound"))
    return bound_counts.select(
        "id",
        "bound",
        F.sum("count").over(descending_window).alias("support"),
        F.lead("bound", default=1).over(descending_window).alias("next_bound"),
    )


def _core_upper_bounds(adjacency: Adjacency, degrees: DataFrame) -> DataFrame:
    """Return `(id, bound)`, a tight upper bound on the core number of each non-isolated vertex.

    A core number is at most the h-index of the neighbours' bounds (Lü et al., 2016). Each step
    sends one message per edge, and is repeated while peeling the same levels would send more.
    """
    bounds = degrees.toDF("id", "bound")
    loop = LoopState()
    h_index = F.expr("max(least(bound, support)) AS bound")
    prev_message_count = degrees.selectExpr(
        "coalesce(sum(double(neighbours) * neighbours), 0)"
    ).first()[0]
    while True:
        support_by_vertex = _support_counts(adjacency, bounds).groupBy("id")
        checkpointed, metrics = loop.save(
            support_by_vertex.agg(h_index, F.max("support").alias("neighbours")),
            messages="coalesce(sum(double(bound) * neighbours), 0)",
        )
        bounds = checkpointed.drop("neighbours")
        if prev_message_count - metrics["messages"] <= adjacency.size / 2:
            return bounds
        prev_message_count = metrics["messages"]


def _candidates(adjacency: Adjacency, degrees: DataFrame) -> DataFrame:
    """Return `(id, k, support)` for every k-core with k >= 2 that a vertex may belong to.

    `support` counts the neighbours that are also candidates.
    """
    bounds = _core_upper_bounds(adjacency, degrees)
    # A vertex is a candidate up to its own bound, with zero support above its neighbours' bounds.
    zero_support = bounds.selectExpr("id", "bound", "0L AS support", "1L AS next_bound")
    ranges = (
        _support_counts(adjacency, bounds)
        .union(zero_support)
        .join(bounds.toDF("id", "own"), "id")
    )
    return (
        ranges.filter("next_bound < least(bound, own)")
        .selectExpr(
            "id", "explode(sequence(next_bound + 1, least(bound, own))) AS k", "support"
        )
        .groupBy("id", "k")
        .agg(F.sum("support").alias("support"))
    )


def _peel(adjacency: Adjacency, candidates: DataFrame, steps: int) -> DataFrame:
    """Remove candidates with `support < k` and decrement their neighbours' support, `steps` times.

    Only removed candidates are passed between steps; the rest are looked up with a join.
    """
    unsupported = candidates.filter("support < k").select("id", "k")
    # The null check lets the outer join reuse the shuffle from the inner joins.
    supported = candidates.filter("id IS NOT NULL AND support >= k")

    def decrement_support(removed: DataFrame, how: str) -> DataFrame:
        lost_support = (
            adjacency.send(removed).groupBy("id", "k").count().hint("shuffle_hash")
        )
        support_expr = "support - coalesce(count, 0) AS support"
        return supported.join(lost_support, ["id", "k"], how).selectExpr(
            "id", "k", support_expr
        )

    removed = unsupported
    for _ in range(steps - 1):
        removed = unsupported.union(
            decrement_support(removed, "inner").filter("support < k").select("id", "k")
        )
    updated_candidates = decrement_support(removed, "left")
    return updated_candidates.join(
        removed.hint("shuffle_hash"), ["id", "k"], "left_anti"
    )


def core_numbers(graph: Graph) -> DataFrame:
    """Return `(id, neighbours, core)`, with the exact largest k whose k-core contains the vertex.

    Converged values of k are set aside, so a slow-converging k shuffles only its own candidates.
    """
    pairs = materialize(graph.pairs())
    degrees = neighbour_counts(graph, pairs)
    core_members = [degrees.selectExpr("id", "least(neighbours, 1) AS k")]
    with Adjacency(with_reverse_edges(pairs)) as adjacency:
        candidates, loop = _candidates(adjacency, degrees), LoopState()
        while True:
            # The collected sets are small: a graph has at most sqrt(2 * pairs) values of k.
            candidates, metrics = loop.save(
                candidates,
                levels="size(collect_set(k))",
                leaving="avg(int(support < k))",
                moving="to_json(collect_set(IF(support < k, k, NULL)))",
            )
            active_levels = json.loads(metrics["moving"])
            if len(active_levels) < metrics["levels"]:
                converged = candidates.filter(~F.col("k").isin(active_levels))
                core_members.append(materialize(converged.select("id", "k")))
                candidates = candidates.filter(F.col("k").isin(active_levels))
            if not active_levels:
                break
            steps = (
                STEPS_PER_CHECKPOINT
                if metrics["leaving"] < _LOW_REMOVAL_FRACTION
                else 1
            )
            candidates = _peel(adjacency, candidates, steps)
    cores = (
        reduce(DataFrame.union, core_members)
        .groupBy("id")
        .agg(F.expr("int(max(k)) AS core"))
    )
    return degrees.join(cores, "id")
