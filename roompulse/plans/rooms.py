"""Queries on room documents and their friend links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.functions.ids import to_unsigned_id
from roompulse.graph import build, friendships
from roompulse.jobs.rooms import RoomCollection, load_rooms
from roompulse.operators import recrawls, rooms
from roompulse.plans.clauses import (
    CURRENT_DOCUMENTS,
    ENTRIES,
    GRAPH,
    PRIMARY_CATEGORIES,
    UNSIGNED_RID,
)
from roompulse.plans.workspace import create_workspace
from roompulse.sinks.tables import export
from roompulse.sources.archive import (
    heat_history,
    room_docs,
    room_recrawls,
    table_location,
)
from roompulse.sources.documents import read_room_documents

_KEPT = (
    "list_filter(coalesce(anchor_friends, []), lambda friend: friend.rid IS NOT NULL)"
)


def _as_json(rows: DataFrame, column: str) -> DataFrame:
    return rows.withColumn(column, F.to_json(column, {"ignoreNullFields": "false"}))


def room_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read all stored documents with their schema and serialize the friend list as JSON."""
    docs = read_room_documents(spark, table_location(folder, "room_docs"))
    return _as_json(docs, "anchor_friends")


ROOM_DOCUMENTS_SQL = """
SELECT doc_seq, rid, name, to_json(anchor_friends)::VARCHAR AS anchor_friends FROM room_docs"""


def normalize_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid rooms with unsigned ids and their valid friend entries serialized as JSON."""
    return _as_json(rooms.normalize_rooms(room_docs(spark, folder)), "friends")


NORMALIZE_ROOMS_SQL = f"""
SELECT doc_seq, {UNSIGNED_RID} AS id, name, to_json({_KEPT})::VARCHAR AS friends
FROM room_docs WHERE rid IS NOT NULL"""


def widen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document's stored id to its vertex id as a room (unsigned) and as a friend (signed)."""
    return rooms.valid_documents(room_docs(spark, folder)).select(
        "doc_seq",
        to_unsigned_id("rid").alias("as_room"),
        F.col("rid").alias("as_friend"),
    )


WIDEN_IDS_SQL = f"""
SELECT doc_seq, {UNSIGNED_RID} AS as_room, rid AS as_friend FROM room_docs WHERE rid IS NOT NULL"""


def load_room_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and store the room documents, then summarize accepted and rejected documents and entries."""
    return rooms.load_summary(
        *load_rooms(room_docs(spark, folder), create_workspace(spark))
    )


LOAD_ROOM_DOCUMENTS_SQL = f"""
WITH screened AS (SELECT *, IF(rid IS NULL, [], {_KEPT}) AS kept FROM room_docs)
SELECT doc_seq, rid IS NOT NULL AS accepted, {UNSIGNED_RID} AS id, len(kept) AS friends,
       len(list_filter(kept, lambda friend: friend.is_mutual)) AS mutual_friends,
       coalesce(len(anchor_friends), 0) - len(kept) AS rejected_friends
FROM screened"""


def explode_friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Return one labelled edge per friend entry."""
    return build.labelled_edges(room_docs(spark, folder))


EXPLODE_FRIEND_EDGES_SQL = f"WITH {GRAPH} SELECT * FROM edges"


def friend_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Export the friend graph's edge table."""
    return export(
        explode_friend_edges(spark, folder), create_workspace(spark) / "edges"
    )


FRIEND_EDGES_SQL = EXPLODE_FRIEND_EDGES_SQL


def first_seen_names(spark: SparkSession, folder: str) -> DataFrame:
    """Build the lookup from room id to host name, with distinct name counts to expose conflicts."""
    return build.build_name_lookup(explode_friend_edges(spark, folder))


FIRST_SEEN_NAMES_SQL = f"""
WITH {GRAPH}
SELECT id, names.name, names.doc_seq AS first_doc_seq, count(*) AS mentions,
       count(DISTINCT edges.name) AS distinct_names
FROM names JOIN edges ON dst = id GROUP BY ALL"""


def label_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Label each crawled room with its name from other rooms' friend lists."""
    return build.labelled_rooms(room_docs(spark, folder))


LABEL_ROOMS_SQL = f"""
WITH {GRAPH}
SELECT id, name, count(*) AS documents FROM rooms LEFT JOIN names USING (id) GROUP BY ALL"""


def graph_vertices(spark: SparkSession, folder: str) -> DataFrame:
    """Export the friend graph's vertex table, including rooms that appear only in friend lists."""
    return export(
        build.build_vertex_table(room_docs(spark, folder)),
        create_workspace(spark) / "vertices",
    )


GRAPH_VERTICES_SQL = f"""
{LABEL_ROOMS_SQL} UNION ALL SELECT id, '', 0 FROM vertices ANTI JOIN rooms USING (id)"""


def graph_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the friend graph's vertices and edges before and after deduplication."""
    return build.graph_size(build.build_friend_graph(room_docs(spark, folder)))


GRAPH_COUNTS_SQL = f"""
WITH {GRAPH}
SELECT count(*) AS edge_num, (SELECT count(*) FROM rooms) AS vertex_num,
       count(DISTINCT (src, dst)) AS distinct_edges,
       (SELECT count(*) FROM vertices) AS distinct_vertices,
       count(*) FILTER (src = dst) AS self_loops
FROM edges"""


def room_documents_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the recrawls into the stored collection and return the resulting rooms."""
    collection = RoomCollection(spark, create_workspace(spark))
    collection.create(room_docs(spark, folder))
    collection.merge(room_recrawls(spark, folder))
    return collection.store.documents().select(
        "rid", "name", rooms.friend_count().alias("friends"), "source_id", "outcome"
    )


ROOM_DOCUMENTS_UPSERT_SQL = f"""
WITH {CURRENT_DOCUMENTS}
SELECT rid, name, len({_KEPT}) AS friends, doc_seq AS source_id,
       CASE WHEN NOT fetched THEN 'kept'
            WHEN rid IN (SELECT rid FROM last_stored) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM current_docs"""


def friend_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the friend links added or removed for each recrawled room."""
    return recrawls.link_changes(room_docs(spark, folder), room_recrawls(spark, folder))


FRIEND_LINK_CHANGES_SQL = f"""
WITH {CURRENT_DOCUMENTS},
before AS (
    SELECT rid, unnest({_KEPT}).rid AS friend_rid
    FROM last_stored SEMI JOIN last_fetched USING (rid)),
after AS (
    SELECT rid, unnest({_KEPT}).rid AS friend_rid FROM last_fetched WHERE closed IS NOT TRUE)
SELECT *, 'added' AS change_type FROM (FROM after EXCEPT FROM before)
UNION ALL
SELECT *, 'removed' FROM (FROM before EXCEPT FROM after)"""


def uncrawled_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the crawl frontier: rooms that appear in friend lists but have no document."""
    return friendships.crawl_frontier(room_docs(spark, folder))


UNCRAWLED_ROOMS_SQL = f"""
WITH {ENTRIES}
SELECT friend_rid AS rid, first(name ORDER BY doc_seq, pos) AS name,
       count(DISTINCT entries.rid) AS listed_by,
       count(DISTINCT entries.rid) FILTER (is_mutual) AS mutual_with
FROM entries ANTI JOIN room_docs ON room_docs.rid = friend_rid GROUP BY friend_rid"""


def mutual_flag_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check the site's mutual flag against whether the reverse link exists."""
    return friendships.audit_mutual_flags(room_docs(spark, folder))


MUTUAL_FLAG_AUDIT_SQL = f"""
WITH {ENTRIES},
flags AS (
    SELECT rid, friend_rid, bool_or(is_mutual IS TRUE) AS flagged
    FROM entries WHERE rid <> friend_rid GROUP BY ALL)
SELECT flags.*,
       CASE WHEN NOT EXISTS (FROM room_docs WHERE rid = flags.friend_rid) THEN 'unknown'
            WHEN flagged THEN IF(back.rid IS NULL, 'not_returned', 'confirmed')
            ELSE IF(back.rid IS NULL, 'one_way', 'not_flagged') END AS verdict
FROM flags LEFT JOIN links AS back ON back.rid = flags.friend_rid AND back.friend_rid = flags.rid"""


def category_friend_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Count friend links within and between categories, with their share and lift over chance."""
    return friendships.category_flows(
        room_docs(spark, folder), heat_history(spark, folder)
    )


CATEGORY_FRIEND_FLOWS_SQL = f"""
WITH {ENTRIES}, {PRIMARY_CATEGORIES},
flows AS (
    SELECT own.cate AS from_cate, theirs.cate AS to_cate, count(*) AS links
    FROM links JOIN categories AS own USING (rid)
    JOIN categories AS theirs ON theirs.rid = friend_rid
    GROUP BY ALL)
SELECT *, links / sum(links) OVER (PARTITION BY from_cate) AS share,
       share / (sum(links) OVER (PARTITION BY to_cate) / sum(links) OVER ()) AS lift
FROM flows"""


def friends_live_together(spark: SparkSession, folder: str) -> DataFrame:
    """Count the time slots in which two friends were both live, overall and in the same category."""
    return friendships.count_shared_live_slots(
        room_docs(spark, folder), heat_history(spark, folder)
    )


FRIENDS_LIVE_TOGETHER_SQL = f"""
WITH {ENTRIES},
live AS (
    SELECT rid, time_bucket(INTERVAL 10 MINUTE, crawled_at) AS slot, list(DISTINCT cate) AS cates,
           count(*) OVER (PARTITION BY rid) AS slots
    FROM heat_history WHERE crawled_at IS NOT NULL GROUP BY rid, slot)
SELECT links.rid, friend_rid, count(*) AS shared_slots,
       count(*) FILTER (list_has_any(own.cates, theirs.cates)) AS same_cate_slots,
       count(*) / (max(own.slots + theirs.slots) - count(*)) AS overlap
FROM links JOIN live AS own USING (rid)
JOIN live AS theirs ON theirs.rid = friend_rid AND theirs.slot = own.slot
GROUP BY ALL"""
