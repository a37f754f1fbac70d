from __future__ import annotations

import pytest

from roompulse.jobs.host_counts import HostSketches
from roompulse.operators.sketches import heat_quantiles
from roompulse.storage import Location
from tests.builders import at, history
from tests.compare import assert_same_rows

MINUTES_PER_DAY = 24 * 60


def test_add_days_updates_stored_sketches_incrementally(spark, tmp_path):
    table = HostSketches(spark, Location(str(tmp_path)))
    day1_rows = [("a", name, 1, 1, 0, 0) for name in ("", "x", "x", "X", "x ", None)]
    day2_rows = [
        ("a", name, None, None, MINUTES_PER_DAY, MINUTES_PER_DAY) for name in "xy"
    ] + [("a", "z", 1, 1, None, 0)]
    for rows in (day1_rows, day2_rows, day2_rows):
        table.add_days(history(spark, rows))

    expected = [
        ("a", at(0).date(), 5, 4, 4),
        ("a", at(MINUTES_PER_DAY).date(), 2, 2, 5),
    ]
    assert_same_rows(table.estimates(), expected)


def test_compact_sketch_estimates_high_cardinality_within_tolerance(spark, tmp_path):
    df = spark.range(400_000).selectExpr(
        "'a' AS cate",
        "string(id % 200000 + id DIV 200000 * 100000) AS name",
        "TIMESTAMP_NTZ '2024-03-04' + make_dt_interval(int(id DIV 200000)) AS crawled_at",
    )
    table = HostSketches(spark, Location(str(tmp_path)))
    table.add_days(df)

    latest = table.estimates().orderBy("crawl_date").collect()[-1]
    assert (latest.day_hosts, latest.hosts_to_date) == pytest.approx(
        (200_000, 300_000), rel=0.03
    )
    assert all(len(row.hosts) < 17_000 for row in table.read().collect())


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    size = 200_000
    skewed_df = spark.range(size, numPartitions=16).selectExpr(
        "'big' AS cate", f"-1 + (id * 7919 % {size}) * (id * 7919 % {size}) AS hot"
    )
    edge_case_df = history(
        spark, [("one", None, -1, None, 0, 0), ("one", None, None, 1, 0, 0)]
    )
    df = skewed_df.selectExpr("*", "TIMESTAMP_NTZ '2024-03-10' AS crawled_at")
    large_group, small_group = (
        heat_quantiles(edge_case_df.unionByName(df, True)).orderBy("cate").collect()
    )

    assert small_group[2:] == (1, -1, -1, -1, -1, -1)
    assert (large_group.observations, large_group.min_hot, large_group.max_hot) == (
        size,
        -1,
        (size - 1) ** 2 - 1,
    )
    for value, quantile in [
        (large_group.p50, 0.5),
        (large_group.p90, 0.9),
        (large_group.p99, 0.99),
    ]:
        rank = (value + 1) ** 0.5
        assert rank.is_integer() and rank / size == pytest.approx(quantile, abs=0.001)
