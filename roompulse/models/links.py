"""Link prediction for friend-of-friend candidates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.graph.build import with_endpoint_columns
from roompulse.graph.suggestions import two_hop_paths
from roompulse.models.classifier import fit_probability, is_held_out
from roompulse.operators.rooms import (
    valid_documents,
    explode_friend_entries,
    friend_links,
)
from roompulse.scratch import materialize

FEATURES = (
    "ln(paths)",
    "paths > 1",
    "lists_back",
    "ln(dst_followers)",
    "ln(src_friends)",
)


def _candidates(links: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return two-hop pairs with no direct link, along with their features and recrawl labels."""
    # Union the sources and aggregate once to avoid three joins on the same key.
    facts_df = (
        two_hop_paths(links, links)
        .selectExpr("src", "dst", "'path' AS fact")
        .union(links.selectExpr("src", "dst", "'link'"))
        .union(links.selectExpr("dst", "src", "'back'"))
        .union(
            explode_friend_entries(recrawls).selectExpr("rid", "friend_rid", "'added'")
        )
    )
    pairs_df = facts_df.groupBy("src", "dst").agg(
        F.expr("count_if(fact = 'path') AS paths"),
        F.expr("bool_or(fact = 'link') AS linked"),
        F.expr("bool_or(fact = 'back') AS lists_back"),
        F.expr("bool_or(fact = 'added') AS added"),
    )
    return pairs_df.filter("paths > 0 AND NOT linked").drop("linked")


def _room_features(links: DataFrame, recrawls: DataFrame) -> DataFrame:
    endpoints_df = links.selectExpr(
        "stack(2, src, 'friend', dst, 'follower') AS (id, fact)"
    )
    return (
        endpoints_df.union(valid_documents(recrawls).selectExpr("rid", "'fetch'"))
        .groupBy("id")
        .agg(
            F.expr("count_if(fact = 'friend') AS friends"),
            F.expr("count_if(fact = 'follower') AS followers"),
            F.expr("bool_or(fact = 'fetch') AS recrawled"),
        )
    )


def score_new_links(docs: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return `(rid, candidate_rid, added, held_out, score)` for every friend-of-friend candidate.

    `added` indicates whether a recrawl lists the candidate, and is null for rooms never recrawled.
    Features come only from the stored documents, and `held_out` rooms are excluded from training.
    """
    links = materialize(friend_links(docs).toDF("src", "dst"))
    candidates = materialize(_candidates(links, recrawls))
    features_df = with_endpoint_columns(
        candidates, materialize(_room_features(links, recrawls))
    ).withColumns(
        {
            "added": F.expr("IF(src_recrawled, added, NULL)"),
            "held_out": is_held_out("src"),
        }
    )
    score = fit_probability(
        features_df.filter("src_recrawled AND NOT held_out"), FEATURES, "added"
    )
    return features_df.withColumn("score", score).selectExpr(
        "src AS rid", "dst AS candidate_rid", "added", "held_out", "score"
    )
