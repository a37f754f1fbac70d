"""Follower counts maintained incrementally from a stream of recrawled room documents."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse import schemas
from roompulse.operators.recrawls import follower_counts
from roompulse.scratch import cached
from roompulse.sinks.room_store import RoomStore, select_upserts
from roompulse.sinks.room_table import COMPACTION_INTERVAL, RoomTable
from roompulse.storage import Location, glob_first
from roompulse.streaming.runner import MicroBatch, StreamOptions, start_stream


def _strip_friend_details(docs: DataFrame) -> DataFrame:
    """Set friend names and avatars to null, since they are not needed for counting."""
    entries = F.expr(
        "transform(anchor_friends, entry -> (entry.rid, NULL, NULL, entry.is_mutual))"
    )
    return docs.withColumn("anchor_friends", entries.cast(schemas.FRIEND_LIST))


def _sum_follower_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("rid").agg(
        F.sum("followers").alias("followers"),
        F.sum("mutual_followers").alias("mutual_followers"),
    )


class FollowerCounts(RoomTable):
    """Follower and mutual follower counts for each room in another room's friend list."""

    SCHEMA = "rid bigint, followers bigint, mutual_followers bigint"

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, location, self.SCHEMA, fold_every, live="followers > 0")

    def follow(
        self, docs: DataFrame, recrawls: DataFrame, options: StreamOptions
    ) -> StreamingQuery:
        """Seed the counts from `docs` on the first run, then update from the `recrawls` stream."""
        room_store = RoomStore(self._spark, options.state("rooms"), self._fold_every)
        if glob_first(self._spark, options.progress) is None:
            room_store.seed(_strip_friend_details(docs))
            self.base.overwrite_partitions(follower_counts(room_store.base.read()))
        return start_stream(
            _strip_friend_details(recrawls), partial(self._apply, room_store), options
        )

    def _apply(self, room_store: RoomStore, batch: MicroBatch) -> None:
        """Update the counts by retracting changed rooms' old edges and adding their new ones."""
        for table in (room_store, self):
            table.open_version(batch.epoch, batch.staging)
        with (
            cached(room_store.lookup(batch.rows, before=batch.epoch)) as existing_rooms,
            cached(select_upserts(batch.rows, existing_rooms)) as upserts,
        ):
            superseded_counts = follower_counts(
                existing_rooms.join(upserts, "rid", "left_semi")
            )
            retractions = superseded_counts.selectExpr(
                "rid", "-followers", "-mutual_followers"
            )
            deltas = _sum_follower_counts(follower_counts(upserts).union(retractions))
            with cached(
                deltas.filter("followers <> 0 OR mutual_followers <> 0")
            ) as nonzero_deltas:
                previous_counts = self.lookup(nonzero_deltas, before=batch.epoch)
                self.put(
                    _sum_follower_counts(previous_counts.union(nonzero_deltas)),
                    batch.epoch,
                )
            room_store.put(upserts, batch.epoch)
