"""Category statistics over the observation history.

Each function first aggregates by category and period. Downstream windows and joins process at most
one row per category and period, regardless of the number of rooms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import (
    CRAWL_SLOT_SECONDS,
    HOUR,
    duration,
    minute_label,
    window_start,
    timestamp_ntz_literal,
)
from roompulse.functions.heat import sum_heat, reported
from roompulse.operators.ordering import running_totals, value_bucket
from roompulse.scratch import materialize_with_metrics

HOURS_PER_DAY = 24


def heat_rollup(history: DataFrame) -> DataFrame:
    """Aggregate observations, distinct rooms, total and peak heat at five grains, hourly to overall."""
    observations = history.dropna(subset=["cate", "hot", "crawled_at"])
    room_hours = observations.groupBy(
        "cate", window_start("crawled_at", HOUR).alias("hour"), "rid"
    ).agg(
        F.count("*").alias("observations"),
        sum_heat("hot").alias("total_hot"),
        F.max("hot").alias("peak_hot"),
    )
    rollup_aggs = [
        F.sum("observations").alias("observations"),
        F.sum("total_hot").alias("total_hot"),
        F.max("peak_hot").alias("peak_hot"),
    ]
    hourly = room_hours.groupBy("cate", F.col("hour").alias("period_start")).agg(
        F.lit("cate_hour").alias("grain"), F.count("rid").alias("rooms"), *rollup_aggs
    )
    # The cube expands its input fourfold, so pre-aggregate room hours to room days first.
    day = F.expr("CAST(date(hour) AS timestamp_ntz) AS period_start")
    grain = F.expr(
        "elt(int(grouping_id()) + 1, 'cate_day', 'cate', 'day', 'total') AS grain"
    )
    coarser_grains = (
        room_hours.groupBy("cate", day, "rid")
        .agg(*rollup_aggs)
        .cube("cate", "period_start")
        .agg(grain, F.count_distinct("rid").alias("rooms"), *rollup_aggs)
    )
    return hourly.unionByName(coarser_grains).select(
        "grain",
        "cate",
        "period_start",
        "observations",
        "rooms",
        reported("total_hot"),
        "peak_hot",
    )


def hourly_heat(history: DataFrame) -> DataFrame:
    """Return the exact sum of `hot` per `cate` and `hour_start`, omitting hours with no rows."""
    observations = history.dropna(subset=["cate", "hot", "crawled_at"])
    hour = window_start("crawled_at", HOUR).alias("hour_start")
    return observations.groupBy("cate", hour).agg(sum_heat("hot").alias("hot"))


def fill_missing_hours(
    hourly: DataFrame, first: str | None, last: str | None
) -> DataFrame:
    """Return a row per category and hour from `first` to `last`, filling missing heat with 0."""
    hours = F.sequence(
        timestamp_ntz_literal(first), timestamp_ntz_literal(last), duration(HOUR)
    )
    grid = hourly.select("cate").distinct().withColumn("hour_start", F.explode(hours))
    return grid.join(hourly, ["cate", "hour_start"], "left").fillna({"hot": 0})


def heat_curve(history: DataFrame) -> DataFrame:
    """Return gap-filled hourly heat with site share, 24-hour moving average and day-over-day change."""
    hourly, time_range = materialize_with_metrics(
        hourly_heat(history),
        first="string(min(hour_start))",
        last="string(max(hour_start))",
    )
    category_window = Window.partitionBy("cate").orderBy("hour_start")
    site_total = F.sum("hot").over(Window.partitionBy("hour_start")).cast("double")
    window_24h = category_window.rowsBetween(1 - HOURS_PER_DAY, 0)
    curve = fill_missing_hours(hourly, **time_range).withColumns(
        {
            "share": F.try_divide("hot", site_total),
            "moving_avg": F.sum("hot").over(window_24h).cast("double")
            / F.count("*").over(window_24h),
            "change_24h": F.col("hot")
            - F.lag("hot", HOURS_PER_DAY).over(category_window),
        }
    )
    return curve.withColumns({name: reported(name) for name in ("hot", "change_24h")})


def time_of_day_profile(history: DataFrame) -> DataFrame:
    """Summarize live room counts and heat across dates, per category and time-of-day crawl slot."""
    slot_totals = (
        history.dropna(subset=["cate", "rid", "hot", "crawled_at"])
        .groupBy(
            "cate", window_start("crawled_at", CRAWL_SLOT_SECONDS).alias("slot"), "rid"
        )
        .agg(F.max("hot").alias("hot"))
        .groupBy("cate", "slot")
        .agg(F.count("*").alias("rooms"), sum_heat("hot").alias("hot"))
    )
    return slot_totals.groupBy("cate", minute_label("slot").alias("time_label")).agg(
        F.count("*").alias("dates"),
        F.avg("rooms").alias("avg_rooms"),
        F.max("rooms").alias("peak_rooms"),
        F.expr("double(sum(hot)) / count(*) AS avg_hot"),
    )


def concentration(history: DataFrame) -> DataFrame:
    """Measure the concentration of peak heat across rooms, per category and day.

    All metrics are computed from a histogram of room peaks in descending order. For the Gini index,
    each value is weighted by the number of rooms below it minus the number of rooms above it.
    """
    keys = ["cate", "crawl_date"]
    histogram = (
        history.dropna(subset=["cate", "rid", "crawled_at"])
        .filter("hot > 0")
        .groupBy("cate", F.col("crawled_at").cast("date").alias("crawl_date"), "rid")
        .agg(F.max("hot").alias("peak"))
        .groupBy(*keys, "peak")
        .agg(F.count("*").alias("rooms"))
        .withColumn(
            "heat", F.expr("CAST(CAST(peak AS decimal(19)) * rooms AS decimal(28))")
        )
        .withColumn("slice", -value_bucket("peak"))
    )
    cumulative = running_totals(
        histogram, keys, [F.desc("peak")], "rooms", "heat"
    ).selectExpr(
        "*",
        "rooms_upto - rooms AS above",
        "rooms_total - rooms_upto AS below",
        "heat_total - 2 * (heat_upto - heat) AS lacking",
    )
    # `lacking` is 2 * (half the total heat - the heat of higher-ranked rooms).
    rooms_needed = (
        "IF(lacking BETWEEN 1 AND 2 * heat, (lacking - 1) DIV (2BD * peak) + 1, NULL)"
    )
    top10_heat = (
        "CAST(peak AS decimal(19)) * int(least(rooms, greatest(10 - above, 0)))"
    )
    return cumulative.groupBy(*keys).agg(
        F.expr("sum(rooms) AS rooms"),
        F.expr("try_cast(sum(heat) AS bigint) AS total_hot"),
        F.expr(f"sum({top10_heat}) / double(sum(heat)) AS top10_share"),
        F.expr(f"min(above + {rooms_needed}) AS rooms_for_half"),
        F.expr(
            "double(sum(heat * (below - above))) / double(sum(heat)) / sum(rooms) AS gini"
        ),
    )
