"""Resolve the current version of each room document.

Fetched versions take precedence over stored documents, and later fetches over earlier ones. Ties
are broken by the highest `fetch_id` or `doc_seq`. The result is independent of delivery order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.operators.ordering import top_k
from roompulse.operators.rooms import (
    valid_documents,
    links_with_mutual_flag,
    prune_friend_fields,
)


def stored_versions(docs: DataFrame) -> DataFrame:
    """Return valid stored documents as `(rid, name, anchor_friends, closed, crawled_at, source_id)`."""
    return valid_documents(docs).selectExpr(
        "rid",
        "name",
        "anchor_friends",
        "false AS closed",
        "CAST(NULL AS timestamp_ntz) AS crawled_at",
        "doc_seq AS source_id",
    )


def fetched_versions(recrawls: DataFrame) -> DataFrame:
    """Return valid recrawled documents with the same schema as `stored_versions`."""
    return valid_documents(recrawls).selectExpr(
        "rid",
        "name",
        "anchor_friends",
        "closed IS TRUE AS closed",
        "crawled_at",
        "fetch_id AS source_id",
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each room, including closed rooms."""
    newest_first = [F.desc_nulls_last("crawled_at"), F.desc("source_id")]
    return top_k(versions, ["rid"], newest_first, 1).drop("pos")


def current_documents(docs: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return the latest version of each room, excluding closed rooms."""
    versions = stored_versions(docs).unionByName(fetched_versions(recrawls))
    return latest_versions(versions).filter("NOT closed")


def link_changes(docs: DataFrame, recrawls: DataFrame) -> DataFrame:
    """Return the friends each recrawled room `added` or `removed` relative to its stored document."""
    stored = latest_versions(stored_versions(prune_friend_fields(docs)))
    fetched = latest_versions(fetched_versions(prune_friend_fields(recrawls)))
    friend_ids = "IF(closed, array(), array_compact(anchor_friends.rid))"
    friend_lists = fetched.selectExpr("rid", f"{friend_ids} AS after").join(
        stored.selectExpr("rid", f"{friend_ids} AS before"), "rid", "left"
    )
    differences = friend_lists.selectExpr(
        "rid",
        """stack(2,
            'added', array_except(after, coalesce(before, array())),
            'removed', array_except(before, coalesce(after, array()))) AS (change_type, friends)""",
    )
    return differences.selectExpr(
        "rid", "explode(friends) AS friend_rid", "change_type"
    )


def follower_counts(versions: DataFrame) -> DataFrame:
    """Count the other rooms that list each `rid` as a friend, and those that flag the link as mutual.

    `versions` must have one row per room. Links from closed rooms are excluded.
    """
    links = links_with_mutual_flag(versions.filter("NOT closed"))
    return links.groupBy(F.col("friend_rid").alias("rid")).agg(
        F.count("*").alias("followers"), F.count_if("flagged").alias("mutual_followers")
    )
