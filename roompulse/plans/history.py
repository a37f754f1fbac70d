"""Queries on the observation history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.jobs.host_counts import HostSketches
from roompulse.operators import category_heat, room_heat, room_timelines, sketches
from roompulse.plans.workspace import create_workspace
from roompulse.sources.archive import heat_history


def category_heat_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate heat and live room counts by category and hour, with subtotals and a grand total."""
    return category_heat.heat_rollup(heat_history(spark, folder))


CATEGORY_HEAT_ROLLUP_SQL = """
WITH usable AS (
    SELECT *, date_trunc('hour', crawled_at) AS hour, crawled_at::DATE::TIMESTAMP AS day
    FROM heat_history WHERE cate IS NOT NULL AND hot IS NOT NULL AND crawled_at IS NOT NULL)
SELECT CASE WHEN hour IS NOT NULL THEN 'cate_hour'
            WHEN cate IS NOT NULL THEN IF(day IS NULL, 'cate', 'cate_day')
            ELSE IF(day IS NULL, 'total', 'day') END AS grain,
       cate, coalesce(hour, day) AS period_start, count(*) AS observations,
       count(DISTINCT rid) AS rooms, sum(hot)::BIGINT AS total_hot, max(hot) AS peak_hot
FROM usable GROUP BY GROUPING SETS ((cate, hour), (cate, day), (cate), (day), ())
HAVING count(*) > 0"""


def category_heat_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return gap-filled hourly heat per category, with share, moving average and 24-hour change."""
    return category_heat.heat_curve(heat_history(spark, folder))


CATEGORY_HEAT_CURVE_SQL = """
WITH hourly AS (
    SELECT cate, date_trunc('hour', crawled_at) AS hour_start, sum(hot)::BIGINT AS heat
    FROM heat_history WHERE cate IS NOT NULL AND hot IS NOT NULL AND crawled_at IS NOT NULL
    GROUP BY ALL),
grid AS (
    SELECT cate, unnest((SELECT generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)
                         FROM hourly)) AS hour_start
    FROM (SELECT DISTINCT cate FROM hourly)),
series AS (
    SELECT cate, hour_start, coalesce(heat, 0) AS hot
    FROM grid LEFT JOIN hourly USING (cate, hour_start))
SELECT *, hot / nullif(sum(hot) OVER (PARTITION BY hour_start), 0) AS share,
       avg(hot) OVER (timeline ROWS 23 PRECEDING) AS moving_avg,
       hot - lag(hot, 24) OVER timeline AS change_24h
FROM series WINDOW timeline AS (PARTITION BY cate ORDER BY hour_start)"""


def category_time_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each category's average live room count and heat by time of day."""
    return category_heat.time_of_day_profile(heat_history(spark, folder))


CATEGORY_TIME_OF_DAY_PROFILE_SQL = """
WITH peaks AS (
    SELECT cate, time_bucket(INTERVAL 10 MINUTE, crawled_at) AS slot, rid, max(hot) AS hot
    FROM heat_history WHERE COLUMNS(['cate', 'rid', 'hot', 'crawled_at']) IS NOT NULL
    GROUP BY ALL),
slots AS (SELECT cate, slot, count(*) AS rooms, sum(hot) AS hot FROM peaks GROUP BY ALL)
SELECT cate, strftime(slot, '%H:%M') AS time_label, count(*) AS dates, avg(rooms) AS avg_rooms,
       max(rooms) AS peak_rooms, avg(hot) AS avg_hot
FROM slots GROUP BY ALL"""


def heat_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure heat concentration across rooms per category and day, including the Gini coefficient."""
    return category_heat.concentration(heat_history(spark, folder))


HEAT_CONCENTRATION_SQL = """
WITH peaks AS (
    SELECT cate, crawled_at::DATE AS crawl_date, rid, max(hot)::HUGEINT AS peak
    FROM heat_history WHERE COLUMNS(['cate', 'rid', 'crawled_at']) IS NOT NULL AND hot > 0
    GROUP BY ALL),
ranked AS (
    SELECT *, count(*) OVER day AS n, sum(peak) OVER day AS total,
           row_number() OVER (day ORDER BY peak DESC, rid) AS place,
           sum(peak) OVER (day ORDER BY peak DESC, rid) AS so_far
    FROM peaks WINDOW day AS (PARTITION BY cate, crawl_date))
SELECT cate, crawl_date, n AS rooms, total::BIGINT AS total_hot,
       sum(peak) FILTER (place <= 10) / total AS top10_share,
       min(place) FILTER (2 * so_far >= total) AS rooms_for_half,
       sum(peak * (n + 1 - 2 * place)) / (n * total) AS gini
FROM ranked GROUP BY cate, crawl_date, n, total"""


def daily_top_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Return each day's top ten rooms by peak heat, with the time and category of the peak."""
    return room_heat.daily_peaks(heat_history(spark, folder))


DAILY_TOP_ROOMS_SQL = """
WITH peaks AS (
    SELECT crawled_at::DATE AS crawl_date, *
    FROM heat_history WHERE COLUMNS(['rid', 'hot', 'crawled_at']) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_date, rid
                               ORDER BY hot DESC, crawled_at, cate NULLS LAST, name NULLS LAST) = 1)
SELECT crawl_date, row_number() OVER (PARTITION BY crawl_date ORDER BY hot DESC, rid)::INT AS pos,
       rid, name, cate, hot AS peak_hot, crawled_at AS peak_at
FROM peaks QUALIFY pos <= 10"""


def trending_rooms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten rooms by hour-over-hour heat gain, per category and hour."""
    return room_heat.hourly_risers(heat_history(spark, folder))


TRENDING_ROOMS_SQL = """
WITH peaks AS (
    SELECT date_trunc('hour', crawled_at) AS hour_start, cate, rid, max(hot) AS hot
    FROM heat_history GROUP BY ALL),
earlier AS (
    SELECT hour_start + INTERVAL 1 HOUR AS hour_start, cate, rid, hot AS prev_hot FROM peaks)
SELECT hour_start, cate,
       row_number() OVER (PARTITION BY hour_start, cate ORDER BY hot - prev_hot DESC, rid)::INT pos,
       rid, hot, prev_hot, hot - prev_hot AS gain
FROM peaks JOIN earlier USING (hour_start, cate, rid) WHERE hot > prev_hot QUALIFY pos <= 10"""


def heat_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find readings far above a room's median heat, which suggest paid traffic or counter errors."""
    return room_heat.find_outliers(heat_history(spark, folder))


HEAT_OUTLIERS_SQL = """
WITH readings AS (
    SELECT rid, crawled_at, max(hot) AS hot
    FROM heat_history WHERE COLUMNS(['rid', 'hot', 'crawled_at']) IS NOT NULL GROUP BY ALL),
centred AS (
    SELECT *, median(hot) OVER (PARTITION BY rid) AS median_hot
    FROM readings QUALIFY count(*) OVER (PARTITION BY rid) >= 10)
SELECT *, median(abs(hot - median_hot)) OVER (PARTITION BY rid) AS mad
FROM centred QUALIFY mad > 0 AND hot > median_hot + 10 * mad"""


def room_live_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each room's observations into broadcasts."""
    return room_timelines.live_sessions(heat_history(spark, folder))


ROOM_LIVE_SESSIONS_SQL = """
WITH times AS (
    SELECT rid, crawled_at, lag(crawled_at) OVER (PARTITION BY rid ORDER BY crawled_at) AS before
    FROM heat_history WHERE rid IS NOT NULL AND crawled_at IS NOT NULL GROUP BY rid, crawled_at),
numbered AS (
    SELECT *, count(*) FILTER (crawled_at > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY rid ORDER BY crawled_at) AS session
    FROM times)
SELECT rid, min(crawled_at) AS started_at, max(crawled_at) AS ended_at,
       count(DISTINCT crawled_at) AS sightings, max(hot) AS peak_hot,
       count(DISTINCT cate) AS categories
FROM heat_history JOIN numbered USING (rid, crawled_at) GROUP BY rid, session"""


def room_name_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's host name history with validity intervals (SCD Type 2)."""
    return room_timelines.name_history(heat_history(spark, folder))


ROOM_NAME_HISTORY_SQL = """
WITH shown AS (
    SELECT rid, crawled_at, min(name) AS name
    FROM heat_history WHERE COLUMNS(['rid', 'name', 'crawled_at']) IS NOT NULL GROUP BY ALL),
renames AS (
    SELECT * FROM shown
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY rid ORDER BY crawled_at))
SELECT rid, row_number() OVER timeline::INT AS name_no, name, crawled_at AS valid_from,
       lead(crawled_at) OVER timeline AS valid_to
FROM renames WINDOW timeline AS (PARTITION BY rid ORDER BY crawled_at)"""


def category_switches(spark: SparkSession, folder: str) -> DataFrame:
    """Count how often hosts switch from one category to another."""
    return room_timelines.category_moves(heat_history(spark, folder))


CATEGORY_SWITCHES_SQL = """
WITH steps AS (
    SELECT rid, lag(min(cate)) OVER (PARTITION BY rid ORDER BY crawled_at) AS from_cate,
           min(cate) AS to_cate
    FROM heat_history WHERE COLUMNS(['rid', 'cate', 'crawled_at']) IS NOT NULL
    GROUP BY rid, crawled_at)
SELECT from_cate, to_cate, count(*) AS switches, count(DISTINCT rid) AS rooms,
       count(*) / sum(count(*)) OVER (PARTITION BY from_cate) AS share
FROM steps WHERE from_cate <> to_cate GROUP BY from_cate, to_cate"""


def room_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily room retention, with cohorts defined by first-seen date."""
    return room_timelines.retention(heat_history(spark, folder))


ROOM_RETENTION_SQL = """
WITH live AS (
    SELECT DISTINCT rid, crawled_at::DATE AS day
    FROM heat_history WHERE rid IS NOT NULL AND crawled_at IS NOT NULL),
followed AS (
    SELECT rid, cohort_date,
           unnest(generate_series(0, (SELECT max(day) FROM live) - cohort_date))::INT AS days_later
    FROM (SELECT rid, min(day) AS cohort_date FROM live GROUP BY rid))
SELECT cohort_date, days_later, count(*) AS cohort_rooms, count(day) AS live_rooms,
       count(day) / count(*) AS retention
FROM followed LEFT JOIN live ON live.rid = followed.rid AND day = cohort_date + days_later
GROUP BY ALL"""


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and cumulative distinct hosts per category from stored daily sketches."""
    table = HostSketches(spark, create_workspace(spark))
    table.add_days(heat_history(spark, folder))
    return table.estimates()


def approx_heat_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of heat per category and day."""
    return sketches.heat_quantiles(heat_history(spark, folder))


def approx_heavy_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hosts that account for at least one percent of a category's heat."""
    return sketches.heavy_hitter_hosts(heat_history(spark, folder))


APPROX_HEAVY_HOSTS_SQL = """
SELECT cate, name AS host, sum(hot)::BIGINT AS host_hot,
       sum(sum(hot)) OVER (PARTITION BY cate)::BIGINT AS cate_hot
FROM heat_history WHERE cate IS NOT NULL AND name IS NOT NULL AND hot > 0
GROUP BY cate, name QUALIFY host_hot::HUGEINT * 100 >= cate_hot"""
