"""Tests for the query plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roompulse import scratch
from roompulse.graph.components import connected_components, strong_components
from roompulse.graph.cores import core_numbers
from roompulse.graph.pagerank import pagerank
from roompulse.jobs.backfill import Backfill
from roompulse.plans.catalog import QUERIES
from roompulse.sources.archive import heat_history
from roompulse.storage import Location
from roompulse.streaming.replay import deliver_records, split_at_median_arrival
from tests.builders import at, graph
from tests.compare import assert_distributed, physical_plan, count_scanned_rows


@pytest.fixture(scope="module")
def archive(data):
    return str(data / "sf0.001")


def get_scan_details(df, capsys, label):
    df.explain("formatted")
    return re.findall(rf"{label}: (.*)", capsys.readouterr().out)


def test_assert_distributed_rejects_cross_joins_and_global_windows(spark):
    df = spark.range(5)
    numbered_df = df.select(F.row_number().over(Window.orderBy("id")))
    for query_df in (df.crossJoin(df), numbered_df, df.selectExpr("sum(id) OVER ()")):
        with pytest.raises(AssertionError):
            assert_distributed(query_df)


@pytest.mark.parametrize(
    "name",
    ["first_seen_names", "graph_counts", "uncrawled_rooms", "friend_link_changes"],
)
def test_avatar_columns_are_pruned(spark, archive, capsys, name):
    schemas = get_scan_details(QUERIES[name](spark, archive), capsys, "ReadSchema")
    assert schemas and not any("avatar" in schema for schema in schemas)


def test_backfill_range_prunes_date_partitions(spark, archive, tmp_path):
    dated_df = heat_history(spark, archive).withColumn(
        "arrival_date", F.expr("date(arrived_at)")
    )
    dated_df.write.partitionBy("arrival_date").parquet(
        f"{tmp_path}/heat_history.parquet"
    )
    job = Backfill(spark, Location(str(tmp_path)))
    range_df = job.between(heat_history(spark, str(tmp_path)), at(0), at(60))

    assert (
        range_df.count()
        == job.between(heat_history(spark, archive), at(0), at(60)).count()
        > 0
    )
    partition_df = dated_df.filter("arrival_date = '2024-03-10'")
    assert count_scanned_rows(range_df) == partition_df.count() < dated_df.count() / 4


def test_replay_scans_archive_without_statistics_three_times(spark, archive, tmp_path):
    history_df = heat_history(spark, archive)
    rows_read = spark.sparkContext.accumulator(0)
    instrumented_df = history_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(
        history_df.schema
    )
    for split_df in split_at_median_arrival(instrumented_df):
        deliver_records(split_df, str(tmp_path))
    assert (
        rows_read.value
        == 3 * history_df.count()
        == 3 * spark.read.parquet(str(tmp_path)).count()
    )


def test_json_is_parsed_once_across_filter_and_projection(spark, archive):
    assert (
        physical_plan(QUERIES["top_categories"](spark, archive)).count(
            "allowSingleQuotes"
        )
        == 1
    )


def test_unskewed_rooms_need_one_shuffle(spark, archive):
    for name in ("heat_outliers", "room_live_sessions"):
        assert physical_plan(QUERIES[name](spark, archive)).count("Exchange") == 1


def test_host_leaderboards_scan_once_and_reduce_rows_before_each_shuffle(
    salting_spark, archive
):
    plan = physical_plan(QUERIES["top_hosts_per_category"](salting_spark, archive))
    assert plan.count("FileScan") == plan.count("allowSingleQuotes") == 1
    assert "Broadcast" not in plan and "partial_collect_set" in plan
    assert re.search(r"WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "loop",
    [core_numbers, pagerank, connected_components, strong_components],
)
def test_iterative_algorithms_do_not_shuffle_or_sort_cached_edges(
    spark, monkeypatch, loop
):
    session = spark.newSession()
    original_write = scratch._write
    plans = []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    # Partition the small test graph the same way as a large graph.
    monkeypatch.setattr(
        "roompulse.graph.adjacency._partitions_for", lambda _, configured: configured
    )

    def record_plan_and_write(df, *args):
        plans.append(physical_plan(df))
        return original_write(df, *args)

    monkeypatch.setattr(scratch, "_write", record_plan_and_write)
    loop(graph(session, [(v, v + 1) for v in range(9)] + [(2, 0)]))
    assert any("InMemoryTableScan" in plan for plan in plans)
    shuffle_or_sort_pattern = (
        r"(Exchange|Sort) .*\n(.*(Project|Filter) .*\n)*.*InMemoryTableScan"
    )
    assert not [plan for plan in plans if re.search(shuffle_or_sort_pattern, plan)]
