"""The room document table, maintained by upserting recrawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse import schemas
from roompulse.operators.recrawls import (
    fetched_versions,
    latest_versions,
    stored_versions,
)
from roompulse.sinks.room_table import COMPACTION_INTERVAL, RoomTable
from roompulse.storage import Location


class RoomStore(RoomTable):
    """Stores the latest version of every room.

    Closed rooms are retained as tombstones, so a late-arriving older fetch cannot reopen them.
    `seeded` marks the rooms from the initial load.
    """

    SCHEMA = (
        f"rid bigint, name string, anchor_friends {schemas.FRIEND_LIST}, closed boolean, "
        "crawled_at timestamp_ntz, source_id bigint, seeded boolean"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, location, self.SCHEMA, fold_every)

    def seed(self, docs: DataFrame) -> None:
        """Initialize the table from stored room documents."""
        versions = latest_versions(stored_versions(docs))
        self.base.overwrite_partitions(versions.withColumn("seeded", F.lit(True)))

    def documents(self) -> DataFrame:
        """Return the open rooms with an `outcome` column: kept, updated or inserted."""
        outcome_sql = (
            "IF(crawled_at IS NULL, 'kept', IF(seeded, 'updated', 'inserted'))"
        )
        open_rooms = (
            self.read().filter("NOT closed").withColumn("outcome", F.expr(outcome_sql))
        )
        return open_rooms.drop("closed", "seeded")


def select_upserts(recrawls: DataFrame, existing_rooms: DataFrame) -> DataFrame:
    """Return each room's latest fetch as a `RoomStore` row, if newer than any existing row."""
    existing_versions = existing_rooms.selectExpr(
        "rid", "seeded", "(crawled_at, source_id) AS held"
    )
    return (
        latest_versions(fetched_versions(recrawls))
        .join(existing_versions, "rid", "left")
        .filter("held.crawled_at IS NULL OR (crawled_at, source_id) > held")
        .drop("held")
        .fillna({"seeded": False})
    )
