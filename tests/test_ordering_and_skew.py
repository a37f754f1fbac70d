"""Compare sliced and salted operators with the equivalent plain windows and joins."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from roompulse.operators import ordering, skew
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def rows(salting_spark):
    """Return 600 rows, half sharing one key, in a session with partition coalescing disabled."""
    session = salting_spark.newSession()
    session.conf.set(skew.SHARD_ROWS_SETTING, "40")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(600).selectExpr(
        "id",
        "IF(id % 2 = 0, 0, id % 31) AS key",
        "(pmod(hash(id DIV 7), 3) - 1) * 50000L AS value",
    )


def test_rows_are_numbered_across_partitions(rows):
    order_by = [F.desc("value"), "id"]
    assert (
        ordering.assign_range_slices(rows, order_by).select("slice").distinct().count()
        == 8
    )
    expected = sorted(rows.collect(), key=lambda row: (-row.value, row.id))
    assert_same_rows(
        ordering.number_rows(rows, order_by),
        [(n, *r) for n, r in enumerate(expected, 1)],
    )


def test_running_totals_carry_across_slices(rows):
    sliced_df = rows.withColumn("slice", F.expr("id DIV 50"))
    window = Window.partitionBy("key")
    expected_df = sliced_df.select(
        "*", F.sum("value").over(window.orderBy("id")), F.sum("value").over(window)
    )
    assert_same_rows(
        ordering.running_totals(sliced_df, ["key"], ["id"], "value"), expected_df
    )


@pytest.mark.parametrize("slice_size", [1, 10, 1000])
def test_runs_continue_across_slices(rows, slice_size):
    sliced_df = rows.withColumn("slice", F.expr(f"id DIV {slice_size}"))
    window = Window.partitionBy("key").orderBy("id")
    expected_df = (
        sliced_df.withColumn("pos", F.row_number().over(window))
        .withColumn("previous", F.lag("value").over(window))
        .withColumn("starts_run", F.expr("NOT previous <=> value"))
        .withColumn("run", F.count_if("starts_run").over(window))
    )
    actual_df = ordering.number_runs(sliced_df, ["key"], ["id"], "value")
    assert_same_rows(actual_df, expected_df.select(actual_df.columns))


def test_medians_are_exact_for_odd_and_even_counts(rows):
    jittered_df = rows.withColumn("value", F.expr("value + id % 5"))
    actual_df = ordering.histogram_medians(jittered_df, "key", "value").select(
        "key", "size", "median"
    )
    assert_same_rows(
        actual_df, jittered_df.groupBy("key").agg(F.count("*"), F.median("value"))
    )


def test_tied_rows_share_a_percent_rank(rows):
    values = [row.value for row in rows.collect()]
    expected = [
        (i, sum(other < value for other in values) / 600)
        for i, value in enumerate(values)
    ]
    actual_df = ordering.percent_ranks(rows, below=F.col("value"))
    assert_same_rows(actual_df.select("id", "below"), expected)


def test_only_skewed_groups_use_large_group_transform(rows):
    def tag_route(route):
        return lambda df: df.withColumn("route", F.lit(route))

    routed_df = skew.transform_by_group_size(
        rows, "key", tag_route("small"), tag_route("large")
    )
    assert_same_rows(
        routed_df,
        rows.selectExpr("key", "id", "value", "IF(key = 0, 'large', 'small')"),
    )


def test_only_skewed_keys_are_salted(rows):
    shards = (
        skew.KeySalter.of(rows, "key")
        .scatter(rows)
        .groupBy("key", "salt")
        .count()
        .collect()
    )
    assert len([shard for shard in shards if shard.key == 0]) == 8
    assert all(shard.salt == 0 for shard in shards if shard.key != 0)
    assert max(shard["count"] for shard in shards) < 60


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_join_matches_plain_join(rows, how):
    lookup_df = rows.sparkSession.range(0, 40, 3).selectExpr(
        "id AS key", "id * id AS square"
    )
    assert_same_rows(
        skew.salted_lookup_join(rows, lookup_df, "key", how),
        rows.join(lookup_df, "key", how),
    )


def test_grid_join_matches_plain_join_and_distributes_skewed_key(rows):
    left_df = rows.select("key", "id")
    right_df = rows.filter("id < 90").selectExpr("key", "id AS other")
    joined_df = skew.grid_join(left_df, right_df, "key")
    assert_same_rows(joined_df, left_df.join(right_df, "key"))
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 4


@pytest.mark.parametrize("size", [2000, 6000])
def test_rows_per_task_stay_bounded_as_input_grows(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set(skew.SHARD_ROWS_SETTING, "40")
    session.conf.set("spark.roompulse.taskRows", "400")

    def tag_partition(group_df):
        return group_df.withColumn("task", F.spark_partition_id())

    df = session.range(size).selectExpr("id DIV 5 AS key")
    task_sizes = (
        skew.transform_by_group_size(df, "key", tag_partition, tag_partition)
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(row_count for _, row_count in task_sizes) == size
    assert max(row_count for _, row_count in task_sizes) < 800
