"""Category and host leaderboard snapshot tables, shared by the live service and the backfill."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.functions.ids import safe_folder_name
from roompulse.operators import snapshots
from roompulse.sinks.batch_tables import BatchTable
from roompulse.sinks.tables import WriteLayout, Staging
from roompulse.storage import Location

CATEGORY_TABLE = "cate_hot"
HOST_TABLE = "cate_top_host"


class CategoryBoards(BatchTable):
    """One `{timeStamp, list: [{name, hot}]}` document per batch."""

    SCHEMA = "batch_ts timestamp_ntz, timeStamp string, list array<struct<name string, hot bigint>>"

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(
            spark, location, self.SCHEMA, layout=WriteLayout.FILE_PER_PARTITION
        )

    def store(
        self, batches: DataFrame, leaderboard: DataFrame, staging: Staging | None = None
    ) -> None:
        """Overwrite only the given `batches` with `leaderboard`, the output of `top_categories`."""
        self.replace(batches, snapshots.category_snapshots(leaderboard), staging)

    def entries(self) -> DataFrame:
        """Read the stored snapshots as one row per leaderboard entry."""
        return snapshots.category_entries(self.read())


class HostBoards(BatchTable):
    """One `{time, list: [{host, hot}]}` document per batch and category.

    The table is partitioned by category. Documents also store `cate`, since sanitizing a category
    for use as a folder name can change it.
    """

    SCHEMA = (
        "batch_ts timestamp_ntz, cate string, time string, "
        "list array<struct<host string, hot bigint>>"
    )

    def __init__(self, spark: SparkSession, location: Location):
        partitions = {"category": safe_folder_name("cate")}
        super().__init__(
            spark, location, self.SCHEMA, partitions, WriteLayout.FILE_PER_PARTITION
        )

    def store(
        self, batches: DataFrame, leaderboard: DataFrame, staging: Staging | None = None
    ) -> None:
        """Overwrite only the given `batches` with `leaderboard`, the output of `top_hosts`."""
        self.replace(batches, snapshots.host_snapshots(leaderboard), staging)

    def entries(self) -> DataFrame:
        """Read the stored snapshots as one row per leaderboard entry."""
        return snapshots.host_entries(self.read())

    def destination(self, category: str) -> Location:
        """Return the partition location that contains only the documents for `category`."""
        folder_df = (
            self._spark.range(1)
            .select(F.lit(category).alias("cate"))
            .select(safe_folder_name("cate"))
        )
        return self.location / f"category={folder_df.first()[0]}"


def publish(documents: DataFrame, target: Location, table: str) -> None:
    """Append `documents` to any Spark data source, substituting `table` for `{table}` in options.

    Writes are append-only, so a retry or a late file appends a batch's document again. For each
    `batch_ts` (and `cate`, if present), the last document written is the complete one.
    """
    options = {
        key: value.replace("{table}", table) for key, value in target.options.items()
    }
    path = (target / table).path if target.path else None
    replace(target, options=options).writer(documents).save(path, mode="append")
