"""Connected and strongly connected components.

Both propagate the minimum label along edges. Labels are 64-bit hashes of ids: the hash is
one-to-one, and its pseudorandom order avoids the worst case on chains of ascending ids.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.graph.adjacency import STEPS_PER_CHECKPOINT, Adjacency
from roompulse.graph.build import (
    Graph,
    with_reverse_edges,
    edge_endpoints,
    to_undirected,
    with_endpoint_columns,
)
from roompulse.operators.skew import (
    KeySalter,
    salted_lookup_join,
    with_group_aggregates,
)
from roompulse.scratch import LoopState, materialize

# Friend graphs have short paths. Labels still changing after this many steps are on long chains.
_STEPS_BEFORE_POINTER_JUMPING = 16


def _local_min_labels(pairs: DataFrame) -> DataFrame:
    """Return `(id, label)` for each endpoint of `pairs`, with the minimum id within a few hops."""
    vertices = edge_endpoints(pairs).distinct()
    with Adjacency(
        with_reverse_edges(pairs).union(vertices.select("id", "id"))
    ) as adjacency:
        min_label = F.min("label").alias("label")
        labels = adjacency.edges.toDF("label", "id").groupBy("id").agg(min_label)
        for _ in range(STEPS_PER_CHECKPOINT):
            labels = adjacency.send(labels).groupBy("id").agg(min_label)
        return materialize(labels)


def _assign_component_ids(labels: DataFrame, **extra_aggregates: str) -> DataFrame:
    aggregates = {"component": "min(id)", "members": "count(*)", **extra_aggregates}
    return with_group_aggregates(labels, "label", **aggregates).select(
        "id", *aggregates
    )


def connected_components(graph: Graph) -> DataFrame:
    """Return `(id, component, members)`, ignoring direction; `component` is the minimum member id.

    Each phase contracts the vertices that share a local minimum label. The graph shrinks
    severalfold per phase, so the number of phases is logarithmic in its size.
    """
    labels = graph.vertices().selectExpr("id", "id AS label")
    label_loop, pair_loop = LoopState(), LoopState()
    edges = graph.edges
    while True:
        hashed_edges = edges.selectExpr("xxhash64(src) AS src", "xxhash64(dst) AS dst")
        pairs, metrics = pair_loop.save(to_undirected(hashed_edges), size="count(*)")
        if not metrics["size"]:
            return _assign_component_ids(labels)
        min_labels = _local_min_labels(pairs)
        rehashed_labels = labels.withColumn("label", F.xxhash64("label"))
        merged_labels = salted_lookup_join(
            rehashed_labels, min_labels.toDF("label", "merged"), "label", "left"
        )
        labels, _ = label_loop.save(
            merged_labels.selectExpr("id", "coalesce(merged, label) AS label")
        )
        edges = with_endpoint_columns(pairs, min_labels).selectExpr(
            "src_label AS src", "dst_label AS dst"
        )


def _jump_pointers(state: DataFrame) -> DataFrame:
    """Replace each label with that of the vertex it points to, to converge faster on chains."""
    updated_state = state
    for direction in ("upstream", "downstream"):
        label_lookup = state.selectExpr(
            f"xxhash64(id) AS {direction}", f"{direction} AS further"
        )
        joined = KeySalter.of(state, direction).join(updated_state, label_lookup)
        updates = {
            direction: F.col("further"),
            "moved": F.expr(f"moved OR further < {direction}"),
        }
        updated_state = joined.withColumns(updates).drop("further")
    return updated_state


def _reachability_labels(arcs: DataFrame) -> DataFrame:
    """Return the minimum upstream and downstream reachable labels for each endpoint of `arcs`."""
    vertices = edge_endpoints(arcs).distinct()
    # `way` is 1 for forward edges, -1 for reverse edges and 0 for self-loops, which retain labels.
    bidirectional_edges = arcs.selectExpr(
        "stack(2, src, dst, 1, dst, src, -1) AS (src, dst, way)"
    )
    upstream = "min(IF(way < 0, NULL, upstream))"
    downstream = "min(IF(way > 0, NULL, downstream))"
    self_filter = "FILTER (WHERE way = 0)"
    aggregates = [
        F.expr(f"{upstream} AS upstream"),
        F.expr(f"{downstream} AS downstream"),
        F.expr(
            f"{upstream} < min(upstream) {self_filter} OR {downstream} < min(downstream) {self_filter} moved"
        ),
    ]
    with Adjacency(
        bidirectional_edges.union(vertices.selectExpr("id", "id", "0"))
    ) as adjacency:
        state = adjacency.edges.filter("way = 0").selectExpr(
            "src AS id",
            "xxhash64(src) AS upstream",
            "xxhash64(src) AS downstream",
            "true AS moved",
        )
        loop = LoopState()
        for steps in count(step=STEPS_PER_CHECKPOINT):
            if steps >= _STEPS_BEFORE_POINTER_JUMPING:
                state = _jump_pointers(state)
            for _ in range(STEPS_PER_CHECKPOINT):
                state = (
                    adjacency.send(state)
                    .filter("moved OR way = 0")
                    .groupBy("id")
                    .agg(*aggregates)
                )
            state, metrics = loop.save(state, moved="count_if(moved)")
            if not metrics["moved"]:
                return state.drop("moved")


def _trim_sources_and_sinks(arcs: DataFrame) -> DataFrame:
    """Drop the edges of vertices with zero in-degree or zero out-degree."""
    sources, targets = (
        arcs.selectExpr(f"{endpoint} AS id").distinct() for endpoint in ("src", "dst")
    )
    internal_vertices = sources.join(targets, "id")
    return with_endpoint_columns(arcs, internal_vertices).select("src", "dst")


def strong_components(graph: Graph) -> DataFrame:
    """Return strongly connected components as `(id, component, members, closed_ring)`.

    A vertex whose minimum upstream and downstream labels match belongs to that label's component.
    An edge whose endpoints differ in either label is not on a cycle. Each phase assigns those
    vertices and drops those edges, splitting the rest into subgraphs processed in parallel.
    `closed_ring` flags components with multiple members and no outgoing edges.
    """
    all_arcs = materialize(graph.arcs())
    arcs = all_arcs
    resolved_labels = []
    loop = LoopState()
    while True:
        arcs, metrics = loop.save(_trim_sources_and_sinks(arcs), size="count(*)")
        if not metrics["size"]:
            break
        reachability = _reachability_labels(arcs)
        resolved_labels.append(
            reachability.filter("upstream = downstream").select("id", "upstream")
        )
        unresolved_arcs = with_endpoint_columns(
            arcs, reachability.filter("upstream <> downstream")
        )
        same_label_arcs = unresolved_arcs.filter(
            "src_upstream = dst_upstream AND src_downstream = dst_downstream"
        )
        arcs, _ = loop.save(same_label_arcs.select("src", "dst"))

    # A component's label is the minimum over its members, so `min` picks it over the default.
    default_labels = graph.vertices().selectExpr("id", "xxhash64(id) AS label")
    candidate_labels = reduce(DataFrame.union, resolved_labels, default_labels)
    labels = materialize(
        candidate_labels.groupBy("id").agg(F.min("label").alias("label"))
    )
    cross_component_arcs = with_endpoint_columns(all_arcs, labels).filter(
        "src_label <> dst_label"
    )
    exit_vertices = cross_component_arcs.selectExpr(
        "src AS id", "true AS is_exit"
    ).distinct()
    return _assign_component_ids(
        materialize(labels.join(exit_vertices, "id", "left")),
        closed_ring="count(*) > 1 AND count(is_exit) = 0",
    )
