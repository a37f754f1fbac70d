"""Queries that replay the archive through a streaming job, with a stop and a restart midway."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse.graph.influence import influence_by_name
from roompulse.operators.observations import assign_batches
from roompulse.plans import clauses
from roompulse.plans.clauses import CATEGORY_BOARD, HOST_BOARD, OBSERVATIONS
from roompulse.plans.leaderboards import CATEGORY_ENTRIES, HOST_ENTRIES
from roompulse.plans.workspace import (
    create_feed_and_options,
    stream_lines,
    stream_records,
    create_workspace,
)
from roompulse.scratch import materialize
from roompulse.sinks.boards import (
    CATEGORY_TABLE,
    HOST_TABLE,
    CategoryBoards,
    HostBoards,
)
from roompulse.sinks.tables import EpochLog, by_day
from roompulse.sources.archive import heat_history, heat_lines, room_docs, room_recrawls
from roompulse.streaming import leaderboards
from roompulse.streaming.followers import FollowerCounts
from roompulse.streaming.observations import (
    CrawlTimeHeat,
    DistinctObservations,
    RoomStatus,
)
from roompulse.streaming.replay import RATE_LIMIT_OPTIONS, deliver_lines, replay
from roompulse.streaming.runner import MicroBatch, StreamOptions, start_stream
from roompulse.streaming.surges import SurgeAlerts


def _stream_to_output(
    spark: SparkSession, folder: str, output: leaderboards.Output
) -> None:
    quarantine_dir = create_workspace(spark)
    stream_lines(
        heat_lines(spark, folder),
        lambda lines, options: leaderboards.start_outputs(
            lines, [output], quarantine_dir, options
        ),
    )


def streamed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return every line streamed from the feed directory, with its batch timestamp."""
    output_path = create_workspace(spark).path

    def start_parquet_sink(lines: DataFrame, options: StreamOptions) -> StreamingQuery:
        writer = (
            assign_batches(lines)
            .select("batch_ts", "line")
            .writeStream.format("parquet")
        )
        return writer.trigger(availableNow=True).start(
            output_path, checkpointLocation=options.progress
        )

    stream_lines(heat_lines(spark, folder), start_parquet_sink)
    return spark.read.schema("batch_ts timestamp_ntz, line string").parquet(output_path)


STREAMED_LINES_SQL = f"WITH {OBSERVATIONS} SELECT batch_ts, line FROM lines"


def streamed_batch_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the streamed lines in each 60-second batch."""
    schema = "batch_ts timestamp_ntz, count bigint"
    epoch_log = EpochLog(spark, create_workspace(spark), schema, by_day("batch_ts"))

    def append_counts(batch: MicroBatch) -> None:
        epoch_log.append(batch.rows.groupBy("batch_ts").count(), batch.epoch)

    def start_count_query(lines: DataFrame, options: StreamOptions) -> StreamingQuery:
        return start_stream(
            assign_batches(lines).select("batch_ts"), append_counts, options
        )

    stream_lines(heat_lines(spark, folder), start_count_query)
    return epoch_log.read().groupBy("batch_ts").agg(F.sum("count").alias("total_lines"))


STREAMED_BATCH_SIZES_SQL = f"""
WITH {OBSERVATIONS} SELECT batch_ts, count(*) AS total_lines FROM lines GROUP BY batch_ts"""


def category_leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and store each minute's top ten categories by heat."""
    table = CategoryBoards(spark, create_workspace(spark) / CATEGORY_TABLE)
    _stream_to_output(spark, folder, leaderboards.category_output(table))
    return table.entries()


CATEGORY_LEADERBOARD_STREAM_SQL = (
    f"WITH {OBSERVATIONS}, {CATEGORY_BOARD} {CATEGORY_ENTRIES}"
)


def host_leaderboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed and store each category's top ten host entries, partitioned by category."""
    table = HostBoards(spark, create_workspace(spark) / HOST_TABLE)
    _stream_to_output(spark, folder, leaderboards.host_output(table))
    return table.entries()


HOST_LEADERBOARD_STREAM_SQL = f"WITH {OBSERVATIONS}, {HOST_BOARD} {HOST_ENTRIES}"


def live_leaderboards_service(spark: SparkSession, folder: str) -> DataFrame:
    """Run the live service end to end, producing the preview and both leaderboards from one feed."""
    output_dir = create_workspace(spark)
    category_dir, host_dir, quarantine_dir = (
        output_dir / name for name in (CATEGORY_TABLE, HOST_TABLE, "quarantine")
    )
    feed_dir, options = create_feed_and_options(spark)
    locations = feed_dir, category_dir, host_dir, quarantine_dir
    replay(
        heat_lines(spark, folder),
        partial(deliver_lines, folder=feed_dir),
        partial(
            leaderboards.start_service,
            spark,
            *locations,
            options,
            source_options=RATE_LIMIT_OPTIONS,
        ),
    )
    category_rows = (
        CategoryBoards(spark, category_dir).entries().withColumnRenamed("name", "cate")
    )
    host_rows = HostBoards(spark, host_dir).entries().withColumn("board", F.lit("host"))
    return (
        category_rows.withColumn("board", F.lit("category"))
        .unionByName(host_rows, allowMissingColumns=True)
        .select("batch_ts", "board", "cate", "pos", "host", "hot")
    )


LIVE_LEADERBOARDS_SERVICE_SQL = f"""
WITH {OBSERVATIONS}, {CATEGORY_BOARD}, {HOST_BOARD}
SELECT batch_ts, 'host' AS board, cate, pos, host, hot FROM host_board
UNION ALL
SELECT batch_ts, 'category', cate, pos, NULL, hot FROM category_board"""


def stream_sliding_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by heat over a five-minute window that slides every minute."""
    table = leaderboards.SlidingBoards(spark, create_workspace(spark))
    _stream_to_output(spark, folder, table)
    return table.read()


STREAM_SLIDING_LEADERBOARD_SQL = f"""
WITH {OBSERVATIONS},
windowed AS (
    SELECT cate, hot,
           unnest(range(batch_ts, batch_ts + INTERVAL 5 MINUTE, INTERVAL 1 MINUTE)) AS window_end
    FROM observations)
SELECT window_end,
       row_number() OVER (PARTITION BY window_end ORDER BY sum(hot) DESC, cate)::INT AS pos,
       cate, sum(hot)::BIGINT AS hot
FROM windowed GROUP BY window_end, cate QUALIFY pos <= 10"""


def stream_day_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by day-to-date heat after each batch."""
    table = leaderboards.DayToDateBoards(spark, create_workspace(spark))
    _stream_to_output(spark, folder, table)
    return table.read()


STREAM_DAY_LEADERBOARD_SQL = f"""
WITH {OBSERVATIONS}, {CATEGORY_BOARD},
standings AS (
    SELECT now.batch_ts, cate, sum(hot)::BIGINT AS day_hot,
           sum(IF(past.batch_ts = now.batch_ts, hot, 0))::BIGINT AS batch_hot
    FROM (SELECT DISTINCT batch_ts FROM totals) AS now
    JOIN totals AS past ON past.batch_ts BETWEEN now.batch_ts::DATE AND now.batch_ts
    GROUP BY ALL)
SELECT batch_ts, row_number() OVER (PARTITION BY batch_ts ORDER BY day_hot DESC, cate)::INT AS pos,
       cate, day_hot, batch_hot
FROM standings QUALIFY pos <= 10"""


def stream_leaderboard_with_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each streamed leaderboard entry with the host's influence in the friend graph."""
    influence = materialize(influence_by_name(room_docs(spark, folder)))
    table = leaderboards.InfluenceBoards(spark, create_workspace(spark), influence)
    _stream_to_output(spark, folder, table)
    return table.read()


STREAM_LEADERBOARD_WITH_INFLUENCE_SQL = f"""
WITH {OBSERVATIONS}, {HOST_BOARD}, {clauses.GRAPH}, {clauses.RANKS}
SELECT host_board.*, count(rank) AS matches, max(rank) AS influence
FROM host_board LEFT JOIN (names JOIN ranks USING (id)) ON name = host AND name <> ''
GROUP BY ALL"""


def stream_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect hosts whose heat is at least triple their average over the previous five minutes."""
    table = SurgeAlerts(spark, create_workspace(spark))
    stream_lines(heat_lines(spark, folder), table.follow)
    return table.read()


STREAM_SURGE_ALERTS_SQL = f"""
WITH {OBSERVATIONS},
peaks AS (SELECT batch_ts, name AS host, max(hot) AS hot FROM observations GROUP BY ALL)
SELECT now.batch_ts, now.host, now.hot, avg(past.hot) AS baseline
FROM peaks AS now JOIN peaks AS past ON past.host = now.host
 AND past.batch_ts < now.batch_ts AND past.batch_ts >= now.batch_ts - INTERVAL 5 MINUTE
GROUP BY ALL
HAVING count(*) >= 3 AND sum(past.hot) > 0 AND now.hot::HUGEINT * count(*) >= 3 * sum(past.hot)"""


def stream_crawl_time_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate category heat in ten-minute crawl-time windows, counting late arrivals separately."""
    job = CrawlTimeHeat(spark, create_workspace(spark))
    stream_records(heat_history(spark, folder), job.follow)
    return job.report()


STREAM_CRAWL_TIME_HEAT_SQL = """
WITH windowed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, crawled_at) AS window_start, cate, hot,
           arrived_at > window_start + INTERVAL 40 MINUTE AS late
    FROM heat_history WHERE cate IS NOT NULL AND hot IS NOT NULL AND crawled_at IS NOT NULL)
SELECT window_start, cate,
       count(*) FILTER (NOT late) AS observations, sum(IF(late, 0, hot))::BIGINT AS hot,
       count(*) FILTER (late) AS late_observations, sum(IF(late, hot, 0))::BIGINT AS late_hot
FROM windowed GROUP BY window_start, cate"""


def stream_deduplicate_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate observations, regardless of how often or how late they are redelivered."""
    table = DistinctObservations(spark, create_workspace(spark))
    stream_records(heat_history(spark, folder), table.follow)
    return table.observations()


STREAM_DEDUPLICATE_OBSERVATIONS_SQL = """
SELECT cate, name, hot, rid, crawled_at, min(arrived_at) AS arrived_at
FROM heat_history GROUP BY ALL"""


def stream_room_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's latest category, name and heat, and its peak heat."""
    table = RoomStatus(spark, create_workspace(spark))
    stream_records(heat_history(spark, folder), table.follow)
    return table.read()


STREAM_ROOM_STATUS_SQL = """
SELECT rid, cate, name, hot, min(crawled_at) OVER (PARTITION BY rid) AS first_seen,
       crawled_at AS last_seen, max(hot) OVER (PARTITION BY rid) AS peak_hot
FROM heat_history WHERE rid IS NOT NULL AND hot IS NOT NULL AND crawled_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY rid ORDER BY crawled_at DESC, hot DESC, cate NULLS LAST, name NULLS LAST) = 1"""


def stream_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Update each room's follower counts as recrawls add and remove links."""
    table = FollowerCounts(spark, create_workspace(spark))
    stream_records(
        room_recrawls(spark, folder), partial(table.follow, room_docs(spark, folder))
    )
    return table.read()


STREAM_FOLLOWER_COUNTS_SQL = f"""
WITH {clauses.CURRENT_DOCUMENTS}, {clauses.entries("current_docs")}
SELECT friend_rid AS rid, count(DISTINCT entries.rid) AS followers,
       count(DISTINCT entries.rid) FILTER (is_mutual) AS mutual_followers
FROM entries WHERE entries.rid <> friend_rid GROUP BY friend_rid"""
