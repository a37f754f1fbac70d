"""Reports built on PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.ids import to_unsigned_id
from roompulse.graph.build import (
    Graph,
    build_friend_graph,
    labelled_edges,
    build_name_lookup,
    with_endpoint_columns,
    with_names,
)
from roompulse.graph.pagerank import (
    CUSTOMARY_RESET_PROBABILITY,
    ITERATIONS,
    RESET_PROBABILITY,
    pagerank,
    personalized_pagerank,
)
from roompulse.operators.ordering import medians, number_rows, percent_ranks, top_k
from roompulse.operators.recrawls import current_documents
from roompulse.operators.room_heat import primary_categories
from roompulse.operators.rooms import explode_friend_entries, prune_friend_fields
from roompulse.operators.skew import with_group_aggregates
from roompulse.scratch import materialize

RANK_DECIMALS = 6


def _rounded_rank() -> Column:
    """Round `rank` to drop the digits that depend on floating-point summation order."""
    return F.round("rank", RANK_DECIMALS)


def named_ranks(
    docs: DataFrame,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    unsigned_friends: bool = False,
) -> DataFrame:
    """Return `(id, rank, name)` for every vertex in the friend graph of `docs`."""
    ranks = pagerank(
        build_friend_graph(docs, unsigned_friends), iterations, reset_probability
    )
    return with_names(ranks, build_name_lookup(labelled_edges(docs, unsigned_friends)))


def order_ranks(ranks: DataFrame) -> DataFrame:
    """Add a row number `pos` in ascending rank order, breaking ties by id."""
    return number_rows(ranks, [_rounded_rank(), "id"])


def influence_by_name(docs: DataFrame) -> DataFrame:
    """Return the vertex count and maximum rank for each `host` name."""
    ranks = named_ranks(docs).filter("name <> ''")
    return ranks.groupBy(F.col("name").alias("host")).agg(
        F.count("*").alias("matches"), F.max("rank").alias("influence")
    )


def _median_heat(history: DataFrame) -> DataFrame:
    readings = history.dropna(subset=["rid", "hot"]).select(
        to_unsigned_id("rid").alias("id"), "hot"
    )
    return medians(readings, "id", "hot")


def heat_weighted_ranks(
    docs: DataFrame, history: DataFrame, iterations: int = 20
) -> DataFrame:
    """Run personalized PageRank, weighting restarts by each room's median positive heat."""
    weights = _median_heat(history.filter("hot > 0")).selectExpr(
        "id", "median AS weight"
    )
    return personalized_pagerank(
        build_friend_graph(docs), weights, iterations, CUSTOMARY_RESET_PROBABILITY
    )


def top_ranks_per_category(
    docs: DataFrame, history: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top `k` rooms by PageRank per category, using only intra-category edges.

    The category subgraphs are disjoint, so a single PageRank run covers all of them.
    """
    categories = materialize(primary_categories(history).withColumnRenamed("rid", "id"))
    raw_edges = explode_friend_entries(docs).selectExpr(
        "rid AS src", "friend_rid AS dst"
    )
    edges = materialize(Graph(categories, raw_edges).counted_edges())
    intra_category_edges = with_endpoint_columns(edges, categories).filter(
        "src_cate = dst_cate"
    )
    scores = materialize(
        pagerank(Graph(categories, intra_category_edges)).join(categories, "id")
    )
    ranks = with_group_aggregates(scores, "cate", mean="avg(rank)").selectExpr(
        "cate", "id AS rid", "rank / mean AS rank"
    )
    top_rooms = top_k(ranks, ["cate"], [_rounded_rank().desc(), "rid"], k)
    return top_rooms.select("cate", "pos", "rid", "rank")


def compare_rank_to_heat(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Return each observed vertex's PageRank and median heat, with the percent rank of each."""
    heat = _median_heat(history).selectExpr("id", "median AS median_hot")
    rooms = pagerank(build_friend_graph(docs)).join(heat, "id")
    # Scale both to integers: rounded ranks are multiples of 1e-6 and medians of 0.5.
    return percent_ranks(
        rooms,
        influence_pct=F.rint(_rounded_rank() * 10**RANK_DECIMALS),
        heat_pct=F.col("median_hot") * 2,
    )


def compare_ranks_after_recrawl(docs: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return `old_rank` from the stored documents and `new_rank` after applying the recrawls."""
    old_ranks = pagerank(build_friend_graph(docs)).withColumnRenamed("rank", "old_rank")
    current_docs = materialize(
        current_documents(prune_friend_fields(docs), prune_friend_fields(recrawls))
    )
    new_ranks = pagerank(build_friend_graph(current_docs)).withColumnRenamed(
        "rank", "new_rank"
    )
    return old_ranks.join(new_ranks, "id", "full")
