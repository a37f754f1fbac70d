"""Detect crawl issues that distort leaderboards: outages, delays and category spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import CRAWL_SLOT_SECONDS, MINUTE, duration, window_start
from roompulse.functions.heat import sum_heat, reported
from roompulse.operators.ordering import number_rows

DELAY_THRESHOLDS_MINUTES = (1, 5, 10, 30, 60, 6 * 60, 24 * 60, 48 * 60)


def find_outages(history: DataFrame) -> DataFrame:
    """Find gaps of consecutive empty crawl slots between slots that have observations."""
    slots = history.select(
        window_start("crawled_at", CRAWL_SLOT_SECONDS).alias("slot")
    ).distinct()
    numbered = number_rows(slots, ["slot"])
    expected_slots = numbered.select(
        F.col("pos") + 1, F.col("slot") + duration(CRAWL_SLOT_SECONDS)
    )
    gaps = expected_slots.toDF("pos", "started_at").join(
        numbered.toDF("pos", "resumed_at"), "pos"
    )
    missed_slots = F.expr(f"bigint(resumed_at - started_at) DIV {CRAWL_SLOT_SECONDS}")
    return (
        gaps.drop("pos")
        .withColumn("missed_slots", missed_slots)
        .filter("missed_slots > 0")
    )


def delay_profile(history: DataFrame) -> DataFrame:
    """Count the observations that arrived within each delay threshold, per crawl date.

    This shows how long an event-time job must wait for late data to reach a given completeness.
    """
    delay = F.expr("arrived_at - crawled_at")
    arrival_counts = (
        F.struct(
            F.lit(minutes).alias("wait_minutes"),
            F.count_if(delay <= duration(minutes * MINUTE)).alias("arrived"),
        )
        for minutes in DELAY_THRESHOLDS_MINUTES
    )
    daily_counts = (
        history.filter("crawled_at IS NOT NULL")
        .groupBy(F.expr("date(crawled_at) AS crawl_date"))
        .agg(
            F.array(*arrival_counts).alias("waits"), F.count("*").alias("observations")
        )
    )
    profile = daily_counts.selectExpr("crawl_date", "inline(waits)", "observations")
    return profile.withColumn("share", F.expr("arrived / observations"))


def find_spelling_variants(history: DataFrame) -> DataFrame:
    """Find categories that differ from a more frequent one only in case or surrounding spaces.

    Leaderboards match category names exactly, so a variant's heat is missing from its `usual_cate`.
    """
    spellings = (
        history.dropna(subset=["cate", "hot"])
        .groupBy("cate")
        .agg(F.count("*").alias("observations"), sum_heat("hot").alias("hot"))
    )
    variant_window = Window.partitionBy(F.lower(F.trim("cate"))).orderBy(
        F.desc("observations"), "cate"
    )
    with_canonical = spellings.withColumn(
        "usual_cate", F.first("cate").over(variant_window)
    )
    variants = with_canonical.filter("cate <> usual_cate")
    return variants.select("cate", "usual_cate", "observations", reported("hot"))
