"""Leaderboard queries that run as batch jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.functions.heat import reported
from roompulse.jobs.backfill import Backfill
from roompulse.operators import board_history, leaderboards, snapshots
from roompulse.operators.observations import parse_observations
from roompulse.plans.clauses import (
    ARCHIVED_OBSERVATIONS,
    CATEGORY_BOARD,
    HOST_BOARD,
    OBSERVATIONS,
)
from roompulse.plans.workspace import create_workspace
from roompulse.scratch import materialize
from roompulse.sinks.boards import (
    CATEGORY_TABLE,
    HOST_TABLE,
    CategoryBoards,
    HostBoards,
)
from roompulse.sinks.reports import print_preview
from roompulse.sources.archive import heat_history, heat_lines

CATEGORY_ENTRIES = """
SELECT batch_ts, strftime(batch_ts, '%H:%M') AS time_label, pos, cate AS name, hot
FROM category_board"""

HOST_ENTRIES = """
SELECT batch_ts, cate, strftime(batch_ts, '%H:%M') AS time_label, pos, host, hot FROM host_board"""


def _read_observations(spark: SparkSession, folder: str) -> DataFrame:
    return parse_observations(heat_lines(spark, folder))


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    return leaderboards.category_heat(_read_observations(spark, folder))


def _list_as_json(documents: DataFrame) -> DataFrame:
    return documents.withColumn("list", F.to_json("list"))


def category_heat_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the observation count and total heat per category and minute."""
    return _totals(spark, folder).withColumn("hot", reported("hot"))


CATEGORY_HEAT_PER_BATCH_SQL = (
    f"WITH {OBSERVATIONS}, {CATEGORY_BOARD} SELECT * FROM totals"
)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by heat for each minute."""
    return leaderboards.top_categories(_totals(spark, folder))


TOP_CATEGORIES_SQL = (
    f"WITH {OBSERVATIONS}, {CATEGORY_BOARD} SELECT * FROM category_board"
)


def batch_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Print and return the live service's preview: one category total per minute."""
    return print_preview(materialize(_totals(spark, folder)))


BATCH_PREVIEW_SQL = f"""
WITH {OBSERVATIONS}, {CATEGORY_BOARD}
SELECT batch_ts, min(cate) AS cate, arg_min(hot, cate) AS hot FROM totals GROUP BY batch_ts"""


def category_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return each minute's category snapshot, with its list serialized as JSON."""
    return _list_as_json(snapshots.category_snapshots(top_categories(spark, folder)))


CATEGORY_SNAPSHOT_SQL = f"""
WITH {OBSERVATIONS}, {CATEGORY_BOARD}
SELECT batch_ts, strftime(batch_ts, '%H:%M') AS "timeStamp",
       to_json(list({{name: cate, hot: hot}} ORDER BY pos))::VARCHAR AS list
FROM category_board GROUP BY batch_ts"""


def published_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Count the entries in each category snapshot; batches with no valid lines have no snapshot."""
    documents = snapshots.category_snapshots(top_categories(spark, folder))
    return documents.selectExpr("batch_ts", "size(list) AS entries")


PUBLISHED_BATCHES_SQL = f"""
WITH {OBSERVATIONS}
SELECT batch_ts, least(count(DISTINCT cate), 10)::INT AS entries FROM observations GROUP BY ALL"""


def stored_category_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed's category snapshots to their table in one run, and read the entries back."""
    table = CategoryBoards(spark, create_workspace(spark) / CATEGORY_TABLE)
    leaderboard = materialize(top_categories(spark, folder))
    table.store(leaderboard.select("batch_ts"), leaderboard)
    return table.entries()


STORED_CATEGORY_BOARDS_SQL = f"WITH {OBSERVATIONS}, {CATEGORY_BOARD} {CATEGORY_ENTRIES}"


def top_hosts_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten host entries by heat per category and minute, without consecutive duplicates."""
    return leaderboards.top_hosts(_read_observations(spark, folder))


TOP_HOSTS_PER_CATEGORY_SQL = (
    f"WITH {OBSERVATIONS}, {HOST_BOARD} SELECT * FROM host_board"
)


def host_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the host snapshot per category and minute, with its list serialized as JSON."""
    return _list_as_json(
        snapshots.host_snapshots(top_hosts_per_category(spark, folder))
    )


HOST_SNAPSHOT_SQL = f"""
WITH {OBSERVATIONS}, {HOST_BOARD}
SELECT batch_ts, cate, strftime(batch_ts, '%H:%M') AS "time",
       to_json(list({{host: host, hot: hot}} ORDER BY pos))::VARCHAR AS list
FROM host_board GROUP BY batch_ts, cate"""


def stored_host_boards(spark: SparkSession, folder: str) -> DataFrame:
    """Write the feed's host snapshots partitioned by category, and read the entries back."""
    table = HostBoards(spark, create_workspace(spark) / HOST_TABLE)
    leaderboard = materialize(top_hosts_per_category(spark, folder))
    table.store(leaderboard.select("batch_ts"), leaderboard)
    return table.entries()


STORED_HOST_BOARDS_SQL = f"WITH {OBSERVATIONS}, {HOST_BOARD} {HOST_ENTRIES}"


def category_host_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Rank observations that have a host name in their category's list and full leaderboard."""
    return leaderboards.rank_host_observations(
        _read_observations(spark, folder), ["file_id", "line_no"]
    )


CATEGORY_HOST_LISTS_SQL = f"""
WITH {OBSERVATIONS}, {HOST_BOARD}
SELECT batch_ts, cate, pos, name, hot,
       IF(is_new, count(*) FILTER (is_new) OVER (PARTITION BY batch_ts, cate ORDER BY pos), NULL)
           AS board_pos
FROM host_lists"""


def category_host_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Paginate the full host list per category and minute, serializing each page as JSON."""
    return _list_as_json(snapshots.host_pages(category_host_lists(spark, folder)))


CATEGORY_HOST_PAGES_SQL = f"""
WITH {OBSERVATIONS}, {HOST_BOARD}
SELECT batch_ts, cate, (pos - 1) // {snapshots.PAGE_SIZE} + 1 AS page,
       to_json(list({{name: name, hot: hot}} ORDER BY pos))::VARCHAR AS list
FROM host_lists GROUP BY ALL"""


def collapse_adjacent_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full host leaderboards with consecutive duplicate hosts removed."""
    return leaderboards.collapse_adjacent_hosts(_read_observations(spark, folder))


COLLAPSE_ADJACENT_HOSTS_SQL = (
    f"WITH {OBSERVATIONS}, {HOST_BOARD} SELECT * FROM collapsed"
)


def distinct_host_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten distinct hosts by heat per category and minute."""
    return leaderboards.top_distinct_hosts(_read_observations(spark, folder))


DISTINCT_HOST_LEADERBOARD_SQL = f"""
WITH {OBSERVATIONS}
SELECT batch_ts, cate,
       row_number() OVER (PARTITION BY batch_ts, cate ORDER BY max(hot) DESC, name)::INT AS pos,
       name AS host, max(hot) AS hot, count(*) AS observations
FROM observations WHERE name IS NOT NULL GROUP BY batch_ts, cate, name QUALIFY pos <= 10"""


def deduplicated_category_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category leaderboard with hosts deduplicated, alongside the raw positions and heat."""
    return leaderboards.top_deduplicated_categories(_read_observations(spark, folder))


DEDUPLICATED_CATEGORY_LEADERBOARD_SQL = f"""
WITH {OBSERVATIONS},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY batch_ts, cate, name ORDER BY hot DESC) AS repeat
    FROM observations),
totals AS (
    SELECT batch_ts, cate, sum(hot) FILTER (name IS NULL OR repeat = 1)::BIGINT AS once,
           sum(hot)::BIGINT AS raw_hot
    FROM marked GROUP BY ALL)
SELECT batch_ts, row_number() OVER (PARTITION BY batch_ts ORDER BY once DESC, cate)::INT AS pos,
       cate, once AS hot,
       row_number() OVER (PARTITION BY batch_ts ORDER BY raw_hot DESC, cate)::INT AS raw_pos,
       raw_hot
FROM totals QUALIFY pos <= 10"""


def category_rank_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Return category rank changes between consecutive leaderboards, including entries and exits."""
    return board_history.rank_changes(top_categories(spark, folder))


CATEGORY_RANK_MOVES_SQL = f"""
WITH {OBSERVATIONS}, {CATEGORY_BOARD},
steps AS (
    SELECT batch_ts, lag(batch_ts) OVER (ORDER BY batch_ts) AS earlier_ts
    FROM category_board GROUP BY batch_ts QUALIFY earlier_ts IS NOT NULL),
later AS (SELECT batch_ts, cate, pos FROM steps JOIN category_board USING (batch_ts)),
earlier AS (
    SELECT steps.batch_ts, cate, pos AS prev_pos
    FROM steps JOIN category_board AS board ON board.batch_ts = earlier_ts)
SELECT batch_ts, cate, pos, prev_pos,
       CASE WHEN prev_pos IS NULL THEN 'entered' WHEN pos IS NULL THEN 'left'
            WHEN pos < prev_pos THEN 'up' WHEN pos > prev_pos THEN 'down'
            ELSE 'same' END AS movement
FROM later FULL JOIN earlier USING (batch_ts, cate)"""


def host_board_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each host's streaks of consecutive minutes on a category's leaderboard."""
    return board_history.host_streaks(top_hosts_per_category(spark, folder))


HOST_BOARD_STREAKS_SQL = f"""
WITH {OBSERVATIONS}, {HOST_BOARD},
islands AS (
    SELECT *, epoch(batch_ts) / 60 - dense_rank() OVER (PARTITION BY cate, host ORDER BY batch_ts)
              AS island
    FROM host_board)
SELECT cate, host, min(batch_ts) AS first_ts, max(batch_ts) AS last_ts,
       count(DISTINCT batch_ts) AS batches, min(pos) AS best_pos, max(hot) AS peak_hot
FROM islands GROUP BY cate, host, island"""


def category_leaderboard_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the category snapshots from the full history."""
    backfill = Backfill(spark, create_workspace(spark))
    backfill.run(heat_history(spark, folder), hosts=False)
    return backfill.category_boards.entries()


CATEGORY_LEADERBOARD_BACKFILL_SQL = f"""
WITH {ARCHIVED_OBSERVATIONS}, {CATEGORY_BOARD} {CATEGORY_ENTRIES}"""


def host_leaderboard_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every category's host snapshots from the full history."""
    backfill = Backfill(spark, create_workspace(spark))
    backfill.run(heat_history(spark, folder), categories=False)
    return backfill.host_boards.entries()


HOST_LEADERBOARD_BACKFILL_SQL = (
    f"WITH {ARCHIVED_OBSERVATIONS}, {HOST_BOARD} {HOST_ENTRIES}"
)
