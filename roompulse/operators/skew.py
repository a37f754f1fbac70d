"""Data skew handling for joins and grouped transformations.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and
it considers input bytes rather than output rows per key. These helpers count rows per key first and
handle skewed keys separately; without skew they use the regular plan. They read their input twice,
so pass DataFrames that are materialized or cheap to recompute.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.session import estimated_bytes, shuffle_partitions

SHARD_ROWS_SETTING = "spark.roompulse.shardRows"
DEFAULT_SHARD_ROWS = 250_000
TASK_ROWS_SETTING = "spark.roompulse.taskRows"
DEFAULT_TASK_ROWS = 1_000_000

# Limits the keys collected and broadcast. Any remaining key accounts for under 0.01% of the work.
MAX_SKEWED_KEYS = 10_000

_MIN_ROW_BYTES = 4

Transformation = Callable[[DataFrame], DataFrame]


def get_shard_rows(spark: SparkSession) -> int:
    """Return the shard size: the number of rows of one key assigned to a single task."""
    return int(spark.conf.get(SHARD_ROWS_SETTING, str(DEFAULT_SHARD_ROWS)))


def required_tasks(rows: DataFrame, row_count: int | None = None) -> int:
    """Return the number of tasks `rows` needs. Spark coalesces partitions but never adds any.

    Triggers a count unless `row_count` is provided.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS))
    )
    return max(
        1, math.ceil((rows.count() if row_count is None else row_count) / rows_per_task)
    )


def estimated_shards(rows: DataFrame) -> int:
    """Estimate the number of full shards in a stored table, erring high, without running a job."""
    return estimated_bytes(rows) // (_MIN_ROW_BYTES * get_shard_rows(rows.sparkSession))


def collect_skewed_counts(key_counts: DataFrame) -> DataFrame | None:
    """Return the rows whose `count` exceeds the shard size as a local DataFrame, or None."""
    spark = key_counts.sparkSession
    skewed_counts = key_counts.filter(F.col("count") > get_shard_rows(spark))
    arrow_table = (
        skewed_counts.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS).toArrow()
    )
    return (
        spark.createDataFrame(arrow_table, key_counts.schema)
        if arrow_table.num_rows
        else None
    )


def find_skewed_keys(rows: DataFrame, key: str) -> DataFrame | None:
    """Return the `key` values with more rows than the shard size, and their `count`, or None."""
    return (
        collect_skewed_counts(rows.groupBy(key).count())
        if estimated_shards(rows)
        else None
    )


class KeySalter:
    """Salts a join key, splitting the skewed values in the first column of `heavy` into shards.

    `columns` lists the salt columns to add to the join keys. Without skewed keys it is empty, and
    `scatter` and `replicate` are no-ops.
    """

    def __init__(
        self,
        key: str,
        heavy: DataFrame | None,
        shards: str | None = None,
        name: str = "salt",
    ):
        """Set the number of shards per skewed key, by default its `count` over the shard size.

        To override the default, pass `shards`, a SQL expression evaluated on `heavy`.
        """
        self._key = key
        self.columns = [] if heavy is None else [name]
        if heavy is not None:
            spark = heavy.sparkSession
            requested_shards = F.ceil(
                F.expr(shards or f"count / {get_shard_rows(spark)}")
            )
            capped_shards = F.least(
                requested_shards, F.lit(4 * shuffle_partitions(spark))
            )
            self._shards = F.broadcast(
                heavy.select(heavy.columns[0], capped_shards).toDF(key, "shards")
            )

    @classmethod
    def of(cls, rows: DataFrame, key: str) -> KeySalter:
        """Create a salter by counting `rows` per key to detect skew."""
        return cls(key, find_skewed_keys(rows, key))

    def _salted(self, rows: DataFrame, salt: Column) -> DataFrame:
        if not self.columns:
            return rows
        with_shard_counts = rows.join(self._shards, self._key, "left").fillna(
            {"shards": 1}
        )
        return with_shard_counts.select(*rows.columns, salt.alias(*self.columns))

    def scatter(self, rows: DataFrame) -> DataFrame:
        """Assign distinct `rows` to shards by content hash, so task retries are deterministic."""
        return self._salted(rows, F.pmod(F.xxhash64(*rows.columns), "shards"))

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Copy each row to every shard of its key."""
        return self._salted(rows, F.expr("explode(sequence(0, shards - 1))"))

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Inner or left join the skewed `rows` to a `lookup` table with few rows per key."""
        join_keys = [self._key, *also_on, *self.columns]
        return (
            self.scatter(rows)
            .join(self.replicate(lookup), join_keys, how)
            .drop(*self.columns)
        )


def salted_lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join distinct `rows` to a `lookup` table with few rows per key, salting the skewed keys."""
    return KeySalter.of(rows, key).join(rows, lookup, how)


def grid_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join two DataFrames that may both have many distinct rows per key.

    Keys with a large join output are salted on both sides, so each task produces one cell of the
    `(left_salt, right_salt)` grid.
    """
    spark = left.sparkSession
    tagged_keys = left.select(key, F.lit(True).alias("is_left")).union(
        right.select(key, F.lit(False))
    )
    skewed_counts = collect_skewed_counts(
        tagged_keys.groupBy(key)
        .agg(
            F.expr("count_if(is_left) AS lefts"),
            F.expr("count_if(NOT is_left) AS rights"),
        )
        .withColumn("count", F.expr("double(lefts) * rights"))
    )
    if skewed_counts is None:
        return left.join(right, key)

    rows_per_side = math.isqrt(get_shard_rows(spark))
    left_salter = KeySalter(key, skewed_counts, f"lefts / {rows_per_side}", "left_salt")
    right_salter = KeySalter(
        key, skewed_counts, f"rights / {rows_per_side}", "right_salt"
    )
    salt_columns = left_salter.columns + right_salter.columns
    salted_left = right_salter.replicate(left_salter.scatter(left))
    salted_right = left_salter.replicate(right_salter.scatter(right))
    # Cells have small inputs but large outputs, so prevent partition coalescing and broadcast joins.
    repartitioned = salted_left.repartition(
        shuffle_partitions(spark), key, *salt_columns
    ).hint("merge")
    return repartitioned.join(salted_right, [key, *salt_columns]).drop(*salt_columns)


def with_group_aggregates(rows: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add per-group SQL `aggregates` to each row.

    Unlike a window function, this does not shuffle a whole group into a single partition.
    """
    agg_columns = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    return salted_lookup_join(rows, rows.groupBy(key).agg(*agg_columns), key)


def _repartition_by_key(rows: DataFrame, key: str, num_tasks: int) -> DataFrame:
    has_enough_partitions = num_tasks <= shuffle_partitions(rows.sparkSession)
    return (
        rows.repartition(key)
        if has_enough_partitions
        else rows.repartition(num_tasks, key)
    )


def transform_by_group_size(
    rows: DataFrame, key: str, small: Transformation, large: Transformation
) -> DataFrame:
    """Apply `small` to groups that fit in one task and `large` to skewed groups.

    `key` must be non-null, and both transformations must compute the same result. `small` receives
    rows partitioned by `key`, so its per-group operations need no further shuffle. Only skewed
    groups incur the cost of splitting. For large inputs, the partition count grows beyond the
    session's shuffle partitions to keep task size bounded.
    """
    skewed_counts = find_skewed_keys(rows, key)
    num_tasks = required_tasks(rows) if estimated_shards(rows) else 1
    if skewed_counts is None:
        return small(_repartition_by_key(rows, key, num_tasks))
    skewed_keys = F.broadcast(skewed_counts.select(key))
    small_result = small(
        _repartition_by_key(rows.join(skewed_keys, key, "left_anti"), key, num_tasks)
    )
    return small_result.unionByName(
        large(rows.join(skewed_keys, key, "left_semi")).select(small_result.columns)
    )
