"""Per-room heat statistics over the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import HOUR, duration, window_start
from roompulse.operators.ordering import histogram_medians, top_k
from roompulse.operators.skew import KeySalter, transform_by_group_size
from roompulse.scratch import materialize


def primary_categories(history: DataFrame) -> DataFrame:
    """Return each room's most frequent category as `(rid, cate)`, breaking ties by ascending `cate`."""
    category_counts = (
        history.dropna(subset=["rid", "cate"]).groupBy("rid", "cate").count()
    )
    return top_k(category_counts, ["rid"], [F.desc("count"), "cate"], 1).select(
        "rid", "cate"
    )


def daily_peaks(history: DataFrame, k: int = 10) -> DataFrame:
    """Return each day's top `k` rooms by peak heat, with the time, category and name at the peak."""
    rows = history.dropna(subset=["rid", "hot", "crawled_at"]).selectExpr(
        "date(crawled_at) AS crawl_date",
        "rid",
        "name",
        "cate",
        "hot AS peak_hot",
        "crawled_at AS peak_at",
    )
    peak_order = [
        F.desc("peak_hot"),
        "peak_at",
        F.asc_nulls_last("cate"),
        F.asc_nulls_last("name"),
    ]
    peaks = top_k(rows, ["crawl_date", "rid"], peak_order, 1)
    top = top_k(peaks, ["crawl_date"], [F.desc("peak_hot"), "rid"], k)
    return top.select("crawl_date", "pos", "rid", "name", "cate", "peak_hot", "peak_at")


def hourly_risers(history: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` rooms per category and hour by hour-over-hour increase in peak heat."""
    peaks = (
        history.dropna(subset=["cate", "rid", "hot", "crawled_at"])
        .groupBy("cate", "rid", window_start("crawled_at", HOUR).alias("hour_start"))
        .agg(F.max("hot").alias("hot"))
    )
    # Each window partition has one row per hour, regardless of how often the room was observed.
    room_window = Window.partitionBy("cate", "rid").orderBy("hour_start")
    is_consecutive = F.col("hour_start") - F.lag("hour_start").over(
        room_window
    ) == duration(HOUR)
    gains = (
        peaks.withColumn(
            "prev_hot", F.when(is_consecutive, F.lag("hot").over(room_window))
        )
        .filter("hot > prev_hot")
        .withColumn("gain", F.expr("hot - prev_hot"))
    )
    top = top_k(gains, ["hour_start", "cate"], [F.desc("gain"), "rid"], k)
    return top.select("hour_start", "cate", "pos", "rid", "hot", "prev_hot", "gain")


def _deduplicate_readings(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rid", "crawled_at").agg(F.max("hot").alias("hot"))


def _with_median_and_mad(rows: DataFrame) -> DataFrame:
    """Deduplicate readings and add each room's count, median and median absolute deviation (MAD)."""
    room_window = Window.partitionBy("rid")
    return (
        _deduplicate_readings(rows)
        .withColumns(
            {
                "size": F.count("*").over(room_window),
                "median_hot": F.median("hot").over(room_window),
            }
        )
        .withColumn("mad", F.expr("median(abs(hot - median_hot))").over(room_window))
    )


def _with_median_and_mad_salted(rows: DataFrame) -> DataFrame:
    readings = materialize(_deduplicate_readings(rows))
    room_medians = materialize(histogram_medians(readings, "rid", "hot"))
    salter = KeySalter.of(readings, "rid")
    # No reading lies between the two middle values, so its absolute deviation from the median is
    # its integer distance from the nearer one plus half the difference between the two.
    gaps = salter.join(readings, room_medians).selectExpr(
        "rid", "greatest(hot - high, low - hot) AS gap"
    )
    median_gaps = histogram_medians(gaps, "rid", "gap").selectExpr(
        "rid", "median AS median_gap"
    )
    room_stats = room_medians.join(median_gaps, "rid").selectExpr(
        "rid", "size", "median AS median_hot", "median_gap + (high - low) / 2 AS mad"
    )
    return salter.join(readings, materialize(room_stats))


def find_outliers(
    history: DataFrame, min_readings: int = 10, threshold: float = 10.0
) -> DataFrame:
    """Find readings more than `threshold` median absolute deviations above their room's median.

    A reading is a room's maximum heat at a given crawl timestamp. Both medians are exact.
    """
    rows = history.select("rid", "crawled_at", "hot").dropna()
    with_stats = transform_by_group_size(
        rows, "rid", _with_median_and_mad, _with_median_and_mad_salted
    )
    upper_bound = F.col("median_hot") + threshold * F.col("mad")
    is_outlier = (
        (F.col("size") >= min_readings)
        & (F.col("mad") > 0)
        & (F.col("hot") > upper_bound)
    )
    return with_stats.filter(is_outlier).drop("size")
