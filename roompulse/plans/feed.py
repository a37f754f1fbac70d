"""Queries for the raw crawl feed and crawl health metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.functions import clock
from roompulse.jobs.ingest import LineIngest
from roompulse.operators import crawl_health, feed_quality, observations
from roompulse.plans.clauses import OBSERVATIONS
from roompulse.plans.workspace import create_workspace
from roompulse.sources.archive import heat_history, heat_lines


def split_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Split the feed text on newlines and drop blank lines."""
    return observations.split_lines(heat_lines(spark, folder)).select(
        "file_id", "line_no", "line"
    )


SPLIT_LINES_SQL = r"""
SELECT * FROM (
    SELECT file_id, line_no, unnest(regexp_split_to_array(line, '\r?\n')) AS line FROM heat_lines)
WHERE NOT regexp_full_match(line, '[ \t]*')"""


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid lines into typed observations with their batch timestamps."""
    parsed = observations.parse_observations(heat_lines(spark, folder))
    return parsed.select("file_id", "line_no", "batch_ts", "cate", "name", "hot")


PARSE_OBSERVATIONS_SQL = f"""
WITH {OBSERVATIONS} SELECT file_id, line_no, batch_ts, cate, name, hot FROM observations"""


def minute_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's batch timestamp and the time label used in that batch's snapshots."""
    batched = observations.assign_batches(heat_lines(spark, folder))
    files = batched.select("file_id", "batch_ts").distinct()
    return files.withColumn("time_label", clock.minute_label("batch_ts"))


MINUTE_LABEL_SQL = f"""
WITH {OBSERVATIONS}
SELECT DISTINCT file_id, batch_ts, strftime(batch_ts, '%H:%M') AS time_label FROM lines"""


def ingest_heat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the feed into the observations and quarantine tables and return each line's status."""
    ingest = LineIngest(spark, create_workspace(spark))
    ingest.run(heat_lines(spark, folder))
    valid = ingest.observations.read().selectExpr("*", "'valid' AS status")
    rejected = ingest.quarantine.read().withColumnRenamed("reason", "status")
    stored = valid.unionByName(rejected, allowMissingColumns=True)
    return stored.select("file_id", "line_no", "status", "cate", "name", "hot")


INGEST_HEAT_LINES_SQL = f"""
WITH {OBSERVATIONS}
SELECT file_id, line_no, status, cate, name, hot FROM observations
UNION ALL
SELECT file_id, line_no, status, NULL, NULL, NULL FROM lines
WHERE status NOT IN ('valid', 'blank')"""


def feed_quality_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Count files, valid lines and rejected lines by reason for each one-minute batch."""
    return feed_quality.batch_quality(heat_lines(spark, folder))


FEED_QUALITY_PER_BATCH_SQL = f"""
WITH {OBSERVATIONS}
SELECT batch_ts, count(DISTINCT file_id) AS files, count(*) AS total_lines,
       count(*) FILTER (status = 'blank') AS blank,
       count(*) FILTER (status = 'malformed') AS malformed,
       count(*) FILTER (status = 'no_cate') AS no_cate,
       count(*) FILTER (status = 'bad_hot') AS bad_hot,
       count(*) FILTER (status = 'valid') AS valid,
       count(*) FILTER (status = 'valid' AND name IS NULL) AS nameless,
       valid - count(DISTINCT line) FILTER (status = 'valid') AS repeats
FROM lines GROUP BY batch_ts"""


def duplicate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate deliveries of crawl files, which inflate the leaderboards."""
    return feed_quality.find_duplicate_files(heat_lines(spark, folder))


DUPLICATE_FEED_FILES_SQL = """
WITH files AS (
    SELECT file_id, list(line ORDER BY line_no) AS content, min(arrived_at) AS arrived_at
    FROM heat_lines GROUP BY file_id)
SELECT file_id, first(file_id) OVER copies AS original_id, len(content) AS total_lines,
       arrived_at, first(arrived_at) OVER copies AS original_arrived_at
FROM files WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_id"""


def crawl_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find periods with no observations and count the ten-minute slots missed in each."""
    return crawl_health.find_outages(heat_history(spark, folder))


CRAWL_OUTAGES_SQL = """
WITH slots AS (SELECT DISTINCT time_bucket(INTERVAL 10 MINUTE, crawled_at) slot FROM heat_history)
SELECT lag(slot) OVER (ORDER BY slot) + INTERVAL 10 MINUTE AS started_at, slot AS resumed_at,
       date_diff('minute', started_at, resumed_at) // 10 AS missed_slots
FROM slots QUALIFY missed_slots > 0"""


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each day's observations that arrived within each delay threshold."""
    return crawl_health.delay_profile(heat_history(spark, folder))


ARRIVAL_DELAY_PROFILE_SQL = f"""
SELECT crawled_at::DATE AS crawl_date, wait_minutes,
       count(*) FILTER (arrived_at <= crawled_at + to_minutes(wait_minutes)) AS arrived,
       count(*) AS observations, arrived / observations AS share
FROM (SELECT *, unnest({list(crawl_health.DELAY_THRESHOLDS_MINUTES)}) AS wait_minutes FROM heat_history)
WHERE crawled_at IS NOT NULL GROUP BY crawl_date, wait_minutes"""


def category_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find variants of each category's most common spelling and the heat attributed to them."""
    return crawl_health.find_spelling_variants(heat_history(spark, folder))


CATEGORY_SPELLING_VARIANTS_SQL = """
SELECT cate,
       first(cate) OVER (PARTITION BY lower(trim(cate, ' ')) ORDER BY count(*) DESC, cate)
           AS usual_cate,
       count(*) AS observations, sum(hot)::BIGINT AS hot
FROM heat_history WHERE cate IS NOT NULL AND hot IS NOT NULL
GROUP BY cate QUALIFY cate <> usual_cate"""
