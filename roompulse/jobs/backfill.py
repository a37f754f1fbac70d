"""Rebuild leaderboard snapshots from the observation history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse import schemas
from roompulse.functions.clock import BATCH_SECONDS, EPOCH, timestamp_ntz_literal
from roompulse.functions.heat import overflows
from roompulse.operators.leaderboards import (
    BOARD_SIZE,
    category_heat,
    top_categories,
    top_hosts,
)
from roompulse.operators.observations import assign_batches
from roompulse.operators.running_boards import distinct_batches
from roompulse.operators.skew import collect_skewed_counts, get_shard_rows
from roompulse.scratch import cached
from roompulse.sinks.boards import (
    CATEGORY_TABLE,
    HOST_TABLE,
    CategoryBoards,
    HostBoards,
)
from roompulse.sinks.tables import PartitionedTable, by_day
from roompulse.storage import Location

# Partition column for history tables partitioned by arrival date.
ARRIVAL_DATE = "arrival_date"


def _host_leaderboards(observations: DataFrame, totals: DataFrame, k: int) -> DataFrame:
    """Compute `top_hosts`, applying skew handling only to the keys that are skewed in `totals`."""
    spark = observations.sparkSession
    key_cols = ["batch_ts", "cate"]
    row_counts = totals.select(*key_cols, F.col("observations").alias("count"))
    total_rows = row_counts.agg(F.sum("count")).first()[0] or 0
    # Each task runs every ranking step, so target half a shard per task regardless of input size.
    num_tasks = (
        2 * total_rows // get_shard_rows(spark) + spark.sparkContext.defaultParallelism
    )
    skewed_counts = collect_skewed_counts(row_counts)
    if skewed_counts is None:
        return top_hosts(observations, k, num_tasks)
    skewed_keys = F.broadcast(skewed_counts.select(key_cols))
    unskewed_boards = top_hosts(
        observations.join(skewed_keys, key_cols, "left_anti"), k, num_tasks
    )
    return unskewed_boards.union(
        top_hosts(observations.join(skewed_keys, key_cols, "left_semi"), k)
    )


class Backfill:
    """Writes the snapshots that the live service would have stored under `output`.

    Rows are assigned to batches by arrival time. A run overwrites every batch present in its
    input and leaves the others unchanged, so the input must contain complete batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        batch_seconds: int = BATCH_SECONDS,
        board_size: int = BOARD_SIZE,
    ):
        self.category_boards = CategoryBoards(spark, output / CATEGORY_TABLE)
        self.host_boards = HostBoards(spark, output / HOST_TABLE)
        self.quarantine = PartitionedTable(
            spark,
            output / "rejected_observations",
            f"batch_ts timestamp_ntz, {schemas.HEAT_HISTORY}, reason string",
            by_day("batch_ts"),
        )
        self._batch_seconds = batch_seconds
        self._board_size = board_size

    def between(
        self, history: DataFrame, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Filter `history` to the batches that ran from `start` to `end`, inclusive.

        Spark does not push `timestamp_ntz` predicates down to Parquet, so this is a full scan
        unless the history is partitioned by `ARRIVAL_DATE`, which enables partition pruning.
        """
        interval = timedelta(seconds=self._batch_seconds)
        is_partitioned = ARRIVAL_DATE in history.columns
        if start:
            lower_bound = start + (EPOCH - start) % interval - interval
            history = history.filter(
                F.col("arrived_at") >= timestamp_ntz_literal(lower_bound)
            )
            history = (
                history.filter(F.col(ARRIVAL_DATE) >= lower_bound.date())
                if is_partitioned
                else history
            )
        if end:
            upper_bound = end - (end - EPOCH) % interval
            history = history.filter(
                F.col("arrived_at") < timestamp_ntz_literal(upper_bound)
            )
            history = (
                history.filter(F.col(ARRIVAL_DATE) <= upper_bound.date())
                if is_partitioned
                else history
            )
        return history

    def run(
        self, history: DataFrame, categories: bool = True, hosts: bool = True
    ) -> None:
        """Quarantine rows with a null category or heat, and write leaderboards from the valid rows.

        A total that overflows 64 bits is null on its leaderboard; its exact value is quarantined.
        """
        observations = assign_batches(history, self._batch_seconds)
        k = self._board_size
        is_valid = F.expr("cate IS NOT NULL AND hot IS NOT NULL")
        reason = F.expr("IF(cate IS NULL, 'no_cate', 'bad_hot')")
        # Totals of invalid rows also have a null category or heat, but still identify their batches.
        with cached(category_heat(observations)) as totals:
            batches = distinct_batches(totals)
            overflowed_totals = totals.filter(is_valid & overflows("hot")).selectExpr(
                "batch_ts", "cate", "concat('total_overflow: ', hot) AS reason"
            )
            rejected = observations.filter(~is_valid).withColumn("reason", reason)
            self.quarantine.replace(
                batches,
                rejected.unionByName(overflowed_totals, allowMissingColumns=True),
            )
            if categories:
                self.category_boards.store(
                    batches, top_categories(totals.filter(is_valid), k)
                )
            if hosts:
                boards = _host_leaderboards(
                    observations.filter(is_valid), totals.filter(is_valid), k
                )
                self.host_boards.store(batches, boards)
