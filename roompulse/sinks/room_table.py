"""A merge-on-read table with one row per room. Updates write only the changed rooms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.operators.ordering import top_k
from roompulse.sinks.tables import PartitionedTable, Staging, hash_bucket
from roompulse.storage import Location, glob_paths

COMPACTION_INTERVAL = 100
BUCKETS = 32


class RoomTable:
    """A table keyed by `rid`. Changes are appended as numbered versions and merged on read.

    Even a small update touches nearly every bucket of a large table, so changes are compacted into
    the base only once per *generation* of `fold_every` versions, when the next generation begins.
    `fold_every` must not change during the table's lifetime. A change that fails the SQL predicate
    `live` deletes its room. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        fold_every: int = COMPACTION_INTERVAL,
        live: str = "true",
    ):
        self.location = location
        self._spark = spark
        self._fold_every = fold_every
        self._live = live
        base_partitions = {"part": hash_bucket(BUCKETS, "rid")}
        self.base = PartitionedTable(
            spark, location / "generation=base", schema, base_partitions
        )
        partition_exprs = {
            "generation": f"string(version DIV {fold_every})",
            "part": "string(version)",
        }
        change_partitions = {name: F.expr(sql) for name, sql in partition_exprs.items()}
        self.changes = PartitionedTable(
            spark, location, f"{schema}, version bigint", change_partitions
        )

    def _highest(self, pattern: str) -> int:
        """Return the largest numeric partition value among paths matching `pattern`, or -1."""
        paths = glob_paths(self._spark, (self.location / pattern).path)
        values = (path.rpartition("=")[2] for path in paths)
        return max((int(value) for value in values if value.isdigit()), default=-1)

    def _unfolded(self, before: int | None = None) -> DataFrame:
        """Return each room's latest change in the newest generation.

        Earlier generations are already compacted into the base.
        """
        first_version = self._highest("generation=*") * self._fold_every
        changes = self.changes.read(
            near=self._spark.sql(f"VALUES ({first_version}L) AS wanted(version)")
        )
        if before is not None:
            changes = changes.filter(F.col("version") < before)
        return top_k(changes, ["rid"], [F.desc("version")], 1).drop("version", "pos")

    def read(
        self, near: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rooms, or their state prior to the open version `before`.

        The keys in `near` prune base partitions, so the result may also include other rooms.
        """
        changed_df = self._unfolded(before)
        unchanged_df = self.base.read(near).join(changed_df, "rid", "left_anti")
        return unchanged_df.unionByName(changed_df.filter(self._live))

    def lookup(self, rooms: DataFrame, before: int | None = None) -> DataFrame:
        """Like `read`, but return only the rows whose `rid` is in `rooms`."""
        return self.read(rooms, before).join(rooms, "rid", "left_semi")

    def open_version(
        self, epoch: int | None = None, staging: Staging | None = None
    ) -> int:
        """Return the version to write, compacting first if due. Call before reading for an update.

        Streaming jobs pass their `epoch`, so a retry overwrites the same version.
        """
        latest_generation = self._highest("generation=*")
        version = (
            self._highest(f"generation={latest_generation}/part=*") + 1
            if epoch is None
            else epoch
        )
        if 0 <= latest_generation < version // self._fold_every:
            changed_df = self._unfolded()
            self.base.replace(
                changed_df.select("rid"), changed_df.filter(self._live), staging
            )
        return version

    def put(self, df: DataFrame, version: int) -> None:
        """Upsert or delete the rooms in `df` under the open `version`. Expects one row per room."""
        self.changes.overwrite_partitions(
            df.withColumn("version", F.lit(version).cast("bigint"))
        )
