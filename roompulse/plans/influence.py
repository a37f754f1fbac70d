"""Queries that rank rooms by their influence in the friend graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.graph import influence
from roompulse.graph.build import build_friend_graph
from roompulse.graph.pagerank import converged_pagerank, pagerank
from roompulse.jobs.influence import report_influence
from roompulse.plans import clauses
from roompulse.plans.clauses import GRAPH, RANKS, UNSIGNED_RID
from roompulse.plans.workspace import create_workspace
from roompulse.sinks.reports import read_rank_report, write_rank_report
from roompulse.sources.archive import (
    heat_history,
    room_docs,
    room_recrawls,
    table_location,
)


def room_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vertex's PageRank after three iterations with reset probability 0.001."""
    return pagerank(build_friend_graph(room_docs(spark, folder)))


ROOM_RANKS_SQL = f"WITH {GRAPH}, {RANKS} SELECT * FROM ranks"


def label_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Join ranks to vertex names; the name is null for rooms with no incoming edges."""
    return influence.named_ranks(room_docs(spark, folder))


LABEL_RANKS_SQL = f"""
WITH {GRAPH}, {RANKS} SELECT id, rank, name FROM ranks LEFT JOIN names USING (id)"""


def sort_ranks(spark: SparkSession, folder: str) -> DataFrame:
    """Number the vertices in ascending order of PageRank."""
    return influence.order_ranks(room_ranks(spark, folder))


SORT_RANKS_SQL = f"""
WITH {GRAPH}, {RANKS} SELECT row_number() OVER (ORDER BY round(rank, 6), id) AS pos, * FROM ranks"""


def rank_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the text report and parse its lines back."""
    report_path = create_workspace(spark).path
    write_rank_report(influence.order_ranks(label_ranks(spark, folder)), report_path)
    return read_rank_report(spark, report_path)


RANK_REPORT_LINES_SQL = f"""
WITH {GRAPH}, {RANKS}
SELECT id, rank, translate(coalesce(name, ''), chr(13) || chr(10), '  ') AS name
FROM ranks LEFT JOIN names USING (id)"""


def room_influence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the influence job end to end: validate, count, rank, join names and write the report."""
    return report_influence(
        spark, table_location(folder, "room_docs"), create_workspace(spark)
    )


ROOM_INFLUENCE_REPORT_SQL = f"""
WITH {GRAPH}, {RANKS}
SELECT row_number() OVER (ORDER BY round(rank, 6), id) AS pos, id, rank, name
FROM ranks LEFT JOIN names USING (id)"""


def influence_converged(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank with reset probability 0.15 to within 0.1% of its fixed point."""
    return converged_pagerank(build_friend_graph(room_docs(spark, folder)))


def heat_personalized_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Run PageRank personalized by room heat, so that links from popular hosts count most."""
    return influence.heat_weighted_ranks(
        room_docs(spark, folder), heat_history(spark, folder)
    )


_HEAT_WEIGHTS = f"""
SELECT id, coalesce(median(hot), 0) FROM vertices
LEFT JOIN heat_history ON id = {UNSIGNED_RID} AND hot > 0 GROUP BY id"""

HEAT_PERSONALIZED_INFLUENCE_SQL = f"""
WITH {GRAPH}, {clauses.pagerank_sql(20, 0.15, _HEAT_WEIGHTS)}
SELECT id, weight, rank FROM weights JOIN ranks USING (id)"""


def category_top_influencers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten rooms by PageRank within each category's subgraph."""
    return influence.top_ranks_per_category(
        room_docs(spark, folder), heat_history(spark, folder)
    )


CATEGORY_TOP_INFLUENCERS_SQL = f"""
WITH {clauses.ENTRIES}, {clauses.PRIMARY_CATEGORIES},
vertices AS (SELECT rid AS id FROM categories),
edges AS (
    SELECT entries.rid AS src, friend_rid AS dst
    FROM entries JOIN categories AS own USING (rid)
    JOIN categories AS theirs ON theirs.rid = friend_rid AND theirs.cate = own.cate),
{RANKS},
scaled AS (
    SELECT cate, rid, score / avg(score) OVER (PARTITION BY cate) AS rank
    FROM scores JOIN categories ON id = rid)
SELECT cate, row_number() OVER (PARTITION BY cate ORDER BY round(rank, 6) DESC, rid)::INT AS pos,
       rid, rank
FROM scaled QUALIFY pos <= 10"""


def influence_versus_heat(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's PageRank and median heat, with the percentile rank of each."""
    return influence.compare_rank_to_heat(
        room_docs(spark, folder), heat_history(spark, folder)
    )


INFLUENCE_VERSUS_HEAT_SQL = f"""
WITH {GRAPH}, {RANKS},
heat AS (
    SELECT {UNSIGNED_RID} AS id, median(hot) AS median_hot
    FROM heat_history WHERE hot IS NOT NULL GROUP BY ALL)
SELECT id, rank, median_hot,
       (rank() OVER (ORDER BY round(rank, 6)) - 1) / count(*) OVER () AS influence_pct,
       (rank() OVER (ORDER BY median_hot) - 1) / count(*) OVER () AS heat_pct
FROM ranks JOIN heat USING (id)"""


def influence_after_recrawl(spark: SparkSession, folder: str) -> DataFrame:
    """Return each room's PageRank before and after applying the recrawls."""
    return influence.compare_ranks_after_recrawl(
        room_docs(spark, folder), room_recrawls(spark, folder)
    )


INFLUENCE_AFTER_RECRAWL_SQL = f"""
WITH {clauses.CURRENT_DOCUMENTS},
before AS (WITH {GRAPH}, {RANKS} SELECT id, rank AS old_rank FROM ranks),
after AS (WITH {clauses.graph("current_docs")}, {RANKS} SELECT id, rank AS new_rank FROM ranks)
SELECT * FROM before FULL JOIN after USING (id)"""
