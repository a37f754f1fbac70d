"""Room category inference by label propagation over the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.graph.adjacency import Adjacency
from roompulse.graph.build import Graph, with_reverse_edges
from roompulse.graph.cohesion import neighbourhood_overlaps
from roompulse.models.classifier import is_held_out
from roompulse.operators.ordering import number_rows, top_k
from roompulse.operators.room_heat import primary_categories
from roompulse.operators.rooms import friend_links
from roompulse.operators.skew import salted_lookup_join
from roompulse.scratch import materialize
from roompulse.session import shuffle_partitions

PROPAGATION_STEPS = 3

# Beliefs are fixed-point integers at this scale, which keeps sums and ties deterministic. They are
# rounded up so that even the smallest belief propagates.
_BELIEF_SCALE = 1_000_000
# Each vector entry is packed into one integer: category code * _CODE_UNIT + belief.
_CODE_UNIT = 2**20
# Target number of edges whose messages are aggregated by one task.
_EDGES_PER_TASK = 200_000


def _sum_votes(adjacency: Adjacency, vectors: DataFrame) -> DataFrame:
    """Return `(id, code, votes)`, the weighted sum of `vectors(id, weight, beliefs)` per room.

    Vectors are exploded only after the shuffle. Skew is limited because an edge requires at least
    1% neighbourhood overlap, which excludes the followers of a hub room.
    """
    spark = vectors.sparkSession
    min_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return (
        vectors.repartition(
            max(min_partitions, adjacency.size // _EDGES_PER_TASK), "id"
        )
        .selectExpr("id", "weight", "explode(beliefs) AS entry")
        .groupBy("id", F.expr(f"entry DIV {_CODE_UNIT}").alias("code"))
        .agg(F.expr(f"sum(entry % {_CODE_UNIT} * weight) AS votes"))
    )


def _update_beliefs(adjacency: Adjacency, vectors: DataFrame) -> DataFrame:
    """Return each room's `beliefs` after one propagation step, at most one entry per category."""
    votes_df = _sum_votes(
        adjacency, adjacency.send(vectors).select("id", "weight", "beliefs")
    )
    totals_df = votes_df.groupBy("id").agg(
        F.collect_list(F.struct("code", "votes")).alias("tally"),
        F.sum("votes").alias("total"),
    )
    entry_expr = f"t.code * {_CODE_UNIT} + ceil(t.votes / total * {_BELIEF_SCALE})"
    return totals_df.selectExpr("id", f"transform(tally, t -> {entry_expr}) AS beliefs")


def _propagate_labels(adjacency: Adjacency, seeds: DataFrame) -> DataFrame:
    """Propagate the seed labels and return each room's `belief` per category."""
    numbered_df = number_rows(seeds.select("cate").distinct(), ["cate"])
    codes_df = materialize(numbered_df.toDF("code", "cate"))
    encoded_df = materialize(
        salted_lookup_join(seeds, codes_df, "cate").select("id", "code")
    )
    prior_expr = f"array(code * {_CODE_UNIT} + {_BELIEF_SCALE // 2})"
    priors_df = encoded_df.selectExpr("id", f"{prior_expr} AS beliefs")
    updates_df = _update_beliefs(adjacency, priors_df)
    for _ in range(PROPAGATION_STEPS - 1):
        updates_df = _update_beliefs(adjacency, priors_df.union(updates_df))
    beliefs_df = _sum_votes(
        adjacency, priors_df.union(updates_df).withColumn("weight", F.lit(1))
    )
    return beliefs_df.join(codes_df, "code").selectExpr("id", "cate", "votes AS belief")


def infer_categories(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Return `(rid, known_cate, held_out, predicted_cate)` for every room with a friend link.

    Known categories propagate a few hops in both directions, weighted by neighbourhood overlap, so
    a hub room does not influence its followers. Unreached rooms fall back to the most frequent
    category. The categories of `held_out` rooms are not used for inference.
    """
    links = materialize(friend_links(docs).toDF("src", "dst"))
    graph = Graph(links.selectExpr("src AS id"), links)
    known_df = materialize(primary_categories(history).withColumnRenamed("rid", "id"))
    seeds = known_df.filter(~is_held_out("id"))

    with Adjacency(
        with_reverse_edges(neighbourhood_overlaps(graph).filter("weight > 0"))
    ) as adjacency:
        top_labels = top_k(
            _propagate_labels(adjacency, seeds), ["id"], [F.desc("belief"), "cate"], 1
        )
        inferred_df = materialize(top_labels.selectExpr("id", "cate AS inferred"))
    fallback_category = seeds.agg(F.mode("cate", deterministic=True)).first()[0]

    rooms = (
        graph.vertices().join(known_df, "id", "left").join(inferred_df, "id", "left")
    )
    return rooms.select(
        F.col("id").alias("rid"),
        F.col("cate").alias("known_cate"),
        is_held_out("id").alias("held_out"),
        F.coalesce("inferred", F.lit(fallback_category)).alias("predicted_cate"),
    )
