"""Room embeddings in which rooms with overlapping neighbourhoods have similar vectors.

Uses iterated random projection (FastRP; Chen et al., 2019). Each room starts with a random
vector and repeatedly aggregates its neighbours' vectors, which implicitly factorizes the graph's
multi-hop proximity matrix. There is no centralized model, and the cost is linear in the number
of edges. Only one hop's shuffle data is on disk at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.graph.adjacency import Adjacency
from roompulse.graph.build import Graph, with_reverse_edges
from roompulse.scratch import LoopState, freeing_shuffles


def compute_room_embeddings(
    graph: Graph, dimensions: int = 64, hops: int = 6, seed: int = 0
) -> DataFrame:
    """Return `(id, embedding)` per vertex, L2-normalized so dot product is cosine similarity."""
    dim_cols = [f"x{index}" for index in range(dimensions)]
    init_exprs = [
        f"IF(xxhash64({seed}, '{x}', id) < 0, -1D, 1D) AS {x}" for x in dim_cols
    ]
    weighted_sums = [F.expr(f"sum({x} * strength) AS {x}") for x in dim_cols]
    norm_expr = f"greatest(sqrt({' + '.join(f'{x} * {x}' for x in dim_cols)}), 1e-300D)"
    # Down-weight high-degree vertices, otherwise hubs would make all embeddings similar.
    strength_expr = f"pow(count, -0.25) / {norm_expr} AS strength"
    self_loops = graph.vertices().select("id", "id")

    edges = with_reverse_edges(graph.pairs()).union(self_loops)
    with Adjacency(edges) as adjacency, freeing_shuffles(edges.sparkSession):
        degrees = adjacency.edges.groupBy(F.col("src").alias("id")).count()
        vectors, loop = degrees.selectExpr("id", "count", *init_exprs), LoopState()
        for _ in range(hops):
            senders = vectors.selectExpr("id", strength_expr, *dim_cols)
            vectors, _ = loop.save(
                adjacency.send(senders)
                .groupBy("id")
                .agg(F.count("*").alias("count"), *weighted_sums)
            )
    normalized = ", ".join(f"float({x} / length)" for x in dim_cols)
    return vectors.withColumn("length", F.expr(norm_expr)).selectExpr(
        "id", f"array({normalized}) embedding"
    )
