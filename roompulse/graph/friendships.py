"""Link-level analyses of the friend graph. Ids are compared as stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import CRAWL_SLOT_SECONDS, epoch_seconds, window_start
from roompulse.graph.build import with_endpoint_columns
from roompulse.operators.room_heat import primary_categories
from roompulse.operators.room_timelines import room_observations
from roompulse.operators.rooms import (
    valid_documents,
    explode_friend_entries,
    friend_links,
)
from roompulse.operators.skew import KeySalter, salted_lookup_join
from roompulse.scratch import materialize, materialize_with_metrics


def crawl_frontier(docs: DataFrame) -> DataFrame:
    """Return rooms that appear in friend lists but have no document, with their in-degree."""
    entries = explode_friend_entries(docs, "name", "is_mutual", carry=("doc_seq",))
    links = entries.groupBy("rid", "friend_rid").agg(
        F.expr("min(struct(doc_seq, pos, name)) AS first"),
        F.expr("bool_or(is_mutual) AS flagged"),
    )
    listed_rooms = links.groupBy(F.col("friend_rid").alias("rid")).agg(
        F.expr("min(first).name AS name"),
        F.count("*").alias("listed_by"),
        F.count_if("flagged").alias("mutual_with"),
    )
    return listed_rooms.join(
        valid_documents(docs).select("rid").distinct(), "rid", "left_anti"
    )


def audit_mutual_flags(docs: DataFrame) -> DataFrame:
    """Check the site's mutual flag against the friend's own list, with a `verdict` per link."""
    # Group both directions of a pair under one key. A direction without entries is null.
    pairs = (
        explode_friend_entries(docs, "is_mutual")
        .filter("rid <> friend_rid")
        .selectExpr(
            "*", "least(rid, friend_rid) AS low", "greatest(rid, friend_rid) AS high"
        )
        .groupBy("low", "high")
        .agg(
            F.expr(
                "bool_or(is_mutual IS TRUE) FILTER (WHERE rid < friend_rid) AS upward"
            ),
            F.expr(
                "bool_or(is_mutual IS TRUE) FILTER (WHERE rid > friend_rid) AS downward"
            ),
        )
    )
    directed_pairs = pairs.selectExpr(
        """stack(2,
            low, high, upward, downward IS NOT NULL,
            high, low, downward, upward IS NOT NULL) AS (rid, friend_rid, flagged, returned)"""
    )
    links = materialize(directed_pairs.filter("flagged IS NOT NULL"))
    crawled = (
        valid_documents(docs)
        .selectExpr("rid AS friend_rid", "true AS crawled")
        .distinct()
    )
    return salted_lookup_join(links, crawled, "friend_rid", "left").selectExpr(
        "rid",
        "friend_rid",
        "flagged",
        """CASE WHEN crawled IS NULL THEN 'unknown'
                WHEN flagged AND returned THEN 'confirmed'
                WHEN flagged THEN 'not_returned'
                WHEN returned THEN 'not_flagged'
                ELSE 'one_way' END AS verdict""",
    )


def category_flows(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Count links between primary categories; `lift` is 1 if friends are chosen at random."""
    links = materialize(friend_links(docs).toDF("src", "dst"))
    categories = materialize(primary_categories(history).withColumnRenamed("rid", "id"))
    # One row per pair of categories, so the window partitions below stay small.
    flows, metrics = materialize_with_metrics(
        with_endpoint_columns(links, categories)
        .groupBy(
            F.col("src_cate").alias("from_cate"), F.col("dst_cate").alias("to_cate")
        )
        .agg(F.count("*").alias("links")),
        links="sum(links)",
    )
    share = F.col("links") / F.sum("links").over(Window.partitionBy("from_cate"))
    expected_share = F.sum("links").over(Window.partitionBy("to_cate")) / F.lit(
        metrics["links"]
    )
    return flows.withColumn("share", share).withColumn(
        "lift", F.col("share") / expected_share
    )


def _live_bitmaps(history: DataFrame) -> DataFrame:
    """Build a bitmap (`bits`) of live crawl slots per room, 64-slot `block` and category."""
    slot = (
        epoch_seconds(window_start("crawled_at", CRAWL_SLOT_SECONDS))
        / CRAWL_SLOT_SECONDS
    )
    return (
        room_observations(history)
        .withColumn("slot", slot.cast("bigint"))
        .groupBy("rid", F.expr("shiftright(slot, 6) AS block"), "cate")
        .agg(F.expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits"))
    )


def count_shared_live_slots(docs: DataFrame, history: DataFrame) -> DataFrame:
    """Count the crawl slots in which both linked rooms were live, overall and in the same category.

    Schedules are encoded as bitmaps, so each link needs one row per 64 slots instead of per slot.
    """
    links = materialize(friend_links(docs))
    bitmaps = materialize(_live_bitmaps(history))
    slot_counts = (
        bitmaps.groupBy("rid", "block")
        .agg(F.expr("bit_count(bit_or(bits)) AS slots"))
        .groupBy("rid")
        .agg(F.sum("slots").alias("slots"))
    )
    schedules = bitmaps.join(slot_counts, "rid")
    friend_schedules = schedules.withColumnsRenamed(
        {c: f"friend_{c}" for c in ("rid", "cate", "bits", "slots")}
    )
    outgoing = salted_lookup_join(links, schedules, "rid")
    joined = KeySalter.of(links, "friend_rid").join(
        outgoing, friend_schedules, also_on=["block"]
    )
    block_overlaps = (
        joined.filter("(bits & friend_bits) <> 0")
        .groupBy("rid", "friend_rid", "block")
        .agg(
            F.expr("bit_count(bit_or(bits & friend_bits)) AS shared"),
            F.expr(
                "bit_count(bit_or(IF(cate = friend_cate, bits & friend_bits, 0))) AS same_cate"
            ),
            F.expr("max(slots + friend_slots) AS summed"),
        )
    )
    return block_overlaps.groupBy("rid", "friend_rid").agg(
        F.sum("shared").alias("shared_slots"),
        F.sum("same_cate").alias("same_cate_slots"),
        F.expr("sum(shared) / (max(summed) - sum(shared)) AS overlap"),
    )
