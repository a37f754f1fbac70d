"""Friend-of-friend recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.functions.ids import set_fingerprint
from roompulse.graph.build import Graph
from roompulse.operators.ordering import assign_range_slices, running_totals, top_k
from roompulse.operators.skew import (
    KeySalter,
    grid_join,
    salted_lookup_join,
    get_shard_rows,
)
from roompulse.scratch import materialize, materialize_with_metrics


def two_hop_paths(first: DataFrame, second: DataFrame) -> DataFrame:
    """Join edges from `first` and `second` into `(src, via, dst)` paths where `src <> dst`."""
    paths = grid_join(
        first.withColumnRenamed("dst", "via"),
        second.withColumnRenamed("src", "via"),
        "via",
    )
    return paths.filter("src <> dst")


def _find_hubs(edges: DataFrame, k: int) -> DataFrame:
    """Return rooms with out-degree above `k` that lie on more two-hop paths than fit in a shard."""
    endpoints = edges.selectExpr("stack(2, src, 0, 1, dst, 1, 0) AS (id, ins, outs)")
    path_counts = endpoints.groupBy("id").agg(
        F.sum("outs").alias("outs"), F.expr("double(sum(ins)) * sum(outs) AS paths")
    )
    hubs = path_counts.filter(
        f"outs > {k} AND paths > {get_shard_rows(edges.sparkSession)}"
    )
    return hubs.selectExpr("id AS hub")


def _hub_sets(links: DataFrame, group_key: str, name: str) -> DataFrame:
    """Collect the hubs per `group_key` into a sorted array `name`, with fingerprint `circle`."""
    hubs = F.sort_array(F.collect_list("hub")).alias(name)
    return materialize(
        links.groupBy(group_key).agg(hubs, set_fingerprint("hub").alias("circle"))
    )


def _rank_hub_candidates(hub_sets: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return the top `needed` rooms per hub set (`circle`), by how many of its hubs list them."""
    followed_hubs = hub_sets.select(
        "circle", "needed", F.explode("follows").alias("hub")
    )
    reachable = grid_join(followed_hubs, hub_edges, "hub")
    scored = materialize(reachable.groupBy("circle", "needed", "dst").count())
    sliced = assign_range_slices(scored, ["circle", F.desc("count"), "dst"]).withColumn(
        "rooms", F.lit(1)
    )
    ranked = running_totals(sliced, ["circle"], ["slice_pos"], "rooms")
    return ranked.filter("rooms_upto <= needed").selectExpr(
        "circle", "rooms_upto AS place", "dst"
    )


def _top_hub_candidates(
    edges: DataFrame, src_hubs: DataFrame, hub_edges: DataFrame, k: int
) -> DataFrame:
    """Return enough top candidates per room for `k` suggestions, using only paths through hubs.

    Rooms that follow the same hubs share one ranking. Each takes the top `k + out_degree + 1`,
    since the room itself and its existing friends may be among them and cannot be suggested.
    """
    friend_counts = src_hubs.join(edges.groupBy("src").count(), "src")
    limits = materialize(friend_counts.withColumn("needed", F.col("count") + k + 1))
    hub_sets = limits.groupBy("circle", "follows").agg(F.max("needed").alias("needed"))
    ranking = _rank_hub_candidates(hub_sets, hub_edges)

    # Join on rank blocks of doubling size, so each room matches fewer than `2 * needed` rows.
    block_key = F.concat_ws("/", "circle", "digits").alias("block")
    room_blocks = limits.withColumn(
        "digits", F.expr("explode(sequence(1, length(bin(needed))))")
    )
    rank_blocks = materialize(ranking).withColumn(
        "digits", F.expr("length(bin(place))")
    )
    joined = grid_join(
        room_blocks.select(block_key, "src", "needed"),
        rank_blocks.select(block_key, "place", "dst"),
        "block",
    )
    return joined.filter("place <= needed").select("src", "dst")


def _count_paths(edges: DataFrame, k: int) -> DataFrame:
    """Return exact `(src, dst, paths)` counts for a superset of each room's top `k` candidates."""
    hubs, metrics = materialize_with_metrics(_find_hubs(edges, k), hubs="count(*)")
    if not metrics["hubs"]:
        return (
            two_hop_paths(edges, edges)
            .groupBy("src", "dst")
            .agg(F.count("*").alias("paths"))
        )

    tagged_edges = materialize(
        salted_lookup_join(edges, hubs.selectExpr("hub AS dst", "hub"), "dst", "left")
    )
    hub_edges = materialize(salted_lookup_join(edges.toDF("hub", "dst"), hubs, "hub"))
    src_hubs = _hub_sets(tagged_edges.filter("hub IS NOT NULL"), "src", "follows")
    dst_hubs = _hub_sets(hub_edges, "dst", "listed_by").drop("circle")

    non_hub_paths = two_hop_paths(
        tagged_edges.filter("hub IS NULL").select("src", "dst"), edges
    )
    hub_candidates = _top_hub_candidates(edges, src_hubs, hub_edges, k).withColumn(
        "paths", F.lit(0)
    )
    candidates = hub_candidates.filter("src <> dst").union(
        non_hub_paths.selectExpr("src", "dst", "1")
    )
    pairs = materialize(
        candidates.groupBy("src", "dst").agg(F.sum("paths").alias("paths"))
    )
    with_src_hubs = salted_lookup_join(pairs, src_hubs.drop("circle"), "src", "left")
    enriched_pairs = KeySalter.of(pairs, "dst").join(with_src_hubs, dst_hubs, "left")
    hub_paths_expr = "coalesce(array_size(array_intersect(follows, listed_by)), 0)"
    return enriched_pairs.selectExpr("src", "dst", f"paths + {hub_paths_expr} AS paths")


def suggest_friends(graph: Graph, k: int = 10) -> DataFrame:
    """Suggest `k` new friends per room, ranked by how many of its current friends list them.

    A hub produces in-degree times out-degree paths. To avoid that join explosion, paths through
    hubs are counted by intersecting hub sets, which gives the same result as enumerating them.
    """
    edges = materialize(graph.arcs())
    candidates = _count_paths(edges, k).join(edges, ["src", "dst"], "left_anti")
    suggestions = top_k(candidates, ["src"], [F.desc("paths"), "dst"], k)
    return suggestions.selectExpr(
        "src AS id", "pos", "dst AS candidate_id", "paths AS via_friends"
    )
