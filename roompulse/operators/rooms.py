"""Validate room documents and flatten their friend lists.

A document or friend entry with a null `rid` cannot be identified. Such records are rejected, and
all other functions in this module skip them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.ids import to_unsigned_id

_VALID_FRIENDS_SQL = (
    "filter(coalesce(anchor_friends, array()), friend -> friend.rid IS NOT NULL)"
)


def valid_documents(docs: DataFrame) -> DataFrame:
    """Return the documents with a non-null `rid`."""
    return docs.filter("rid IS NOT NULL")


def friend_count() -> Column:
    """Count a document's friend entries with a non-null `rid`."""
    return F.expr("bigint(coalesce(array_size(array_compact(anchor_friends.rid)), 0))")


def normalize_rooms(docs: DataFrame) -> DataFrame:
    """Return valid documents as `(doc_seq, id, name, friends)`.

    `id` is unsigned and `friends` is never null.
    """
    return valid_documents(docs).select(
        "doc_seq",
        to_unsigned_id("rid").alias("id"),
        "name",
        F.expr(_VALID_FRIENDS_SQL).alias("friends"),
    )


def rejected_records(docs: DataFrame) -> DataFrame:
    """Return the records to quarantine as `(doc_seq, reason, name, positions, entries)`.

    A document with a null `rid` is rejected with its entire friend list. Any other document appears
    only if it has entries with a null `rid`, with those entries and their 1-based `positions`.
    """
    positions_sql = """filter(
        transform(anchor_friends, (friend, i) -> IF(rid IS NULL OR friend.rid IS NULL, i + 1, 0)),
        position -> position > 0)"""
    return (
        docs.filter(
            "rid IS NULL OR exists(anchor_friends, friend -> friend.rid IS NULL)"
        )
        .withColumn("positions", F.expr(f"coalesce({positions_sql}, array())"))
        .selectExpr(
            "doc_seq",
            "IF(rid IS NULL, 'room_without_rid', 'friend_without_rid') AS reason",
            "name",
            "positions",
            "transform(positions, position -> anchor_friends[position - 1]) AS entries",
        )
    )


def load_summary(rooms: DataFrame, rejects: DataFrame) -> DataFrame:
    """Summarize the output of `normalize_rooms` and `rejected_records` per document."""
    accepted = rooms.selectExpr(
        "doc_seq",
        "id",
        "bigint(size(friends)) AS friends",
        "bigint(size(filter(friends.is_mutual, flag -> flag))) AS mutual_friends",
    )
    rejected = rejects.selectExpr(
        "doc_seq", "bigint(size(positions)) AS rejected_friends"
    )
    count_columns = ["friends", "mutual_friends", "rejected_friends"]
    summary = accepted.join(rejected, "doc_seq", "full").fillna(0, count_columns)
    return summary.selectExpr(
        "doc_seq", "id IS NOT NULL AS accepted", "id", *count_columns
    )


def prune_friend_fields(docs: DataFrame, *fields: str) -> DataFrame:
    """Prune each friend entry to `rid` and `fields`.

    This avoids reading the other nested fields, including the long avatar paths, from storage.
    """
    field_arrays = (
        F.col(f"anchor_friends.{field}").alias(field) for field in ("rid", *fields)
    )
    return docs.withColumn("anchor_friends", F.arrays_zip(*field_arrays))


def explode_friend_entries(
    docs: DataFrame, *fields: str, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Return one row per friend entry: `rid`, 1-based `pos`, `friend_rid` and the entry's `fields`.

    IDs are returned as stored. `carry` lists additional document columns to pass through.
    """
    entries = prune_friend_fields(valid_documents(docs), *fields).selectExpr(
        *carry, "rid", "posexplode_outer(anchor_friends) AS (index, entry)"
    )
    columns = ["rid", "index + 1 AS pos", "entry.rid AS friend_rid"]
    return entries.filter("entry.rid IS NOT NULL").selectExpr(
        *carry, *columns, *(f"entry.{field}" for field in fields)
    )


def friend_links(docs: DataFrame) -> DataFrame:
    """Return the distinct `(rid, friend_rid)` pairs across all documents, excluding self-loops."""
    return (
        explode_friend_entries(docs)
        .filter("rid <> friend_rid")
        .select("rid", "friend_rid")
        .distinct()
    )


def links_with_mutual_flag(docs: DataFrame) -> DataFrame:
    """Return `friend_links`, with `flagged` true if the site marked any of a link's entries mutual."""
    entries = explode_friend_entries(docs, "is_mutual").filter("rid <> friend_rid")
    return entries.groupBy("rid", "friend_rid").agg(
        F.expr("bool_or(is_mutual IS TRUE) AS flagged")
    )
