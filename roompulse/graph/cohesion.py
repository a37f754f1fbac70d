"""Graph cohesion metrics and communities, ignoring direction, parallel edges and self-loops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.graph.adjacency import STEPS_PER_CHECKPOINT, Adjacency
from roompulse.graph.build import (
    Graph,
    with_reverse_edges,
    neighbour_counts,
    with_endpoint_columns,
)
from roompulse.operators.skew import with_group_aggregates
from roompulse.scratch import LoopState, materialize

COMMUNITY_ITERATIONS = 10


def _find_triangles(pairs: DataFrame, degrees: DataFrame) -> DataFrame:
    """Return each triangle once as `(src, dst, third)`.

    Edges are oriented toward the higher-degree endpoint. This limits each adjacency list to
    sqrt(2 * pairs) entries and leaves hub vertices with almost no outgoing edges.
    """
    edges_with_degrees = with_endpoint_columns(pairs, degrees).withColumn(
        "keep", F.expr("src_neighbours <= dst_neighbours")
    )
    oriented_edges = materialize(
        edges_with_degrees.selectExpr(
            "IF(keep, src, dst) AS src", "IF(keep, dst, src) AS dst"
        )
    )
    targets = oriented_edges.union(degrees.selectExpr("id", "NULL"))
    adjacency_lists = targets.groupBy(F.col("src").alias("id")).agg(
        F.collect_list("dst").alias("above")
    )
    third_vertex = F.explode(F.array_intersect("src_above", "dst_above")).alias("third")
    return with_endpoint_columns(oriented_edges, materialize(adjacency_lists)).select(
        "src", "dst", third_vertex
    )


def triangle_counts(graph: Graph) -> DataFrame:
    """Return `(id, neighbours, triangles, clustering)` for every vertex."""
    pairs = materialize(graph.pairs())
    degrees = neighbour_counts(graph, pairs)
    triangle_vertices = _find_triangles(pairs, degrees).selectExpr(
        "explode(array(src, dst, third)) AS id"
    )
    triangles_per_vertex = triangle_vertices.groupBy("id").agg(
        F.count("*").alias("triangles")
    )
    clustering_expr = (
        "IF(neighbours < 2, 0, 2 * triangles / neighbours / (neighbours - 1))"
    )
    vertex_stats = degrees.join(triangles_per_vertex, "id", "left").fillna(
        {"triangles": 0}
    )
    return vertex_stats.withColumn("clustering", F.expr(clustering_expr))


def neighbourhood_overlaps(graph: Graph) -> DataFrame:
    """Return `(src, dst, weight)` per edge, weighted by neighbourhood Jaccard similarity.

    The weight is a percentage truncated to an integer. A neighbourhood includes the vertex itself,
    so the intersection always contains both endpoints.
    """
    pairs = materialize(graph.pairs())
    degrees = neighbour_counts(graph, pairs)
    triangles = _find_triangles(pairs, degrees)
    triangle_edges = triangles.selectExpr(
        "stack(3, src, dst, src, third, dst, third) AS (a, b)"
    )
    intersection_sizes = materialize(
        triangle_edges.selectExpr(
            "least(a, b) AS src", "greatest(a, b) AS dst", "1 AS shared"
        )
        .union(pairs.selectExpr("src", "dst", "2"))
        .groupBy("src", "dst")
        .agg(F.sum("shared").alias("shared"))
    )
    return with_endpoint_columns(intersection_sizes, degrees).selectExpr(
        "src",
        "dst",
        "100 * shared DIV (src_neighbours + dst_neighbours + 2 - shared) AS weight",
    )


def communities(graph: Graph, iterations: int = COMMUNITY_ITERATIONS) -> DataFrame:
    """Return `(id, community, members)` using synchronous label propagation.

    Votes are weighted by `neighbourhood_overlaps`, which limits the influence of hub vertices.
    Each vertex votes for its own label with weight 1, and ties go to the smallest label.
    """
    self_loops = graph.vertices().selectExpr("id", "id", "1")
    weighted_edges = with_reverse_edges(
        neighbourhood_overlaps(graph).filter("weight > 0")
    ).union(self_loops)
    with Adjacency(weighted_edges) as adjacency:
        labels = adjacency.edges.filter("src = dst").selectExpr(
            "src AS id", "src AS community"
        )
        vote_sum = F.sum("weight").alias("votes")
        top_label = F.expr("min(struct(-votes, community)).community AS community")
        loop = LoopState()
        for step in range(1, iterations + 1):
            label_votes = (
                adjacency.send(labels).groupBy("id", "community").agg(vote_sum)
            )
            labels = label_votes.groupBy("id").agg(top_label)
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                labels, _ = loop.save(labels)
    labels_with_sizes = with_group_aggregates(labels, "community", members="count(*)")
    return labels_with_sizes.select("id", "community", "members")
