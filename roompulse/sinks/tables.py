"""Partitioned tables with idempotent writes, so retries neither lose nor duplicate rows."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roompulse.scratch import materialize
from roompulse.session import shuffle_partitions
from roompulse.storage import (
    Location,
    ManagedFolder,
    glob_first,
    read_text_file,
    write_text_file,
)

Partitions = Mapping[str, Column]


def by_day(time_col: str) -> Partitions:
    """Partition by the date of `time_col`."""
    return {"day": F.expr(f"coalesce(string(date({time_col})), 'unknown')")}


def by_hour(time_col: str) -> Partitions:
    """Partition by the date and hour of `time_col`."""
    hour_sql = f"concat(date({time_col}), 'T', lpad(hour({time_col}), 2, '0'))"
    return {"hour": F.expr(f"coalesce({hour_sql}, 'unknown')")}


def hash_bucket(num_buckets: int, *columns: str) -> Column:
    """Hash `columns` evenly into `num_buckets` buckets and return the bucket ID as a string."""
    return F.pmod(F.xxhash64(*columns), num_buckets).cast("string")


class WriteLayout(Enum):
    """How rows are distributed across write tasks."""

    # For partitions of any size: small ones are coalesced and large ones are split.
    BALANCED = auto()
    # For many partitions of bounded size: one file each, written in parallel.
    FILE_PER_PARTITION = auto()
    # For rows already clustered by partition: no shuffle.
    AS_GIVEN = auto()


def export(rows: DataFrame, target: Location) -> DataFrame:
    """Write `rows` to a new table and read it back. Fails if the table already exists."""
    target.writer(rows).save(target.path)
    return target.reader(rows.sparkSession, rows.schema).load(target.path)


class Staging:
    """Stages a micro-batch's table rewrites until the batch completes.

    Partition overwrites are not atomic. A retried batch republishes its staged rewrite instead of
    recomputing it from a partially written table. Once all rewrites are published, they are
    replaced by a commit marker that tells a retry to skip the batch.
    """

    def __init__(self, spark: SparkSession, folder: str, epoch: int):
        self._spark = spark
        self._folder = folder
        self._epoch = epoch
        self._written: list[ManagedFolder] = []

    def _label(self, table: Location) -> str:
        return f"{self._epoch}-{hashlib.sha256(table.path.encode()).hexdigest()[:16]}"

    def find(self, table: Location) -> DataFrame | None:
        """Return the fully staged rewrite of `table` from an earlier attempt, or None."""
        marker = glob_first(
            self._spark, f"{self._folder}/{self._label(table)}-*/_SUCCESS"
        )
        return (
            self._spark.read.parquet(marker.removesuffix("_SUCCESS"))
            if marker
            else None
        )

    def write(self, table: Location, rows: DataFrame) -> DataFrame:
        """Stage `rows` as the rewrite of `table`."""
        attempt_folder = ManagedFolder(self._spark, self._folder, self._label(table))
        self._written.append(attempt_folder)
        write_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        return export(rows, Location(attempt_folder.path, options=write_options))

    @property
    def is_finished(self) -> bool:
        """Whether an earlier attempt published all of its staged rewrites."""
        return (
            read_text_file(self._spark, f"{self._folder}/finished")
            == f"{self._epoch}\n"
        )

    def finish(self) -> None:
        """Write the commit marker and delete this instance's staged data, if it staged any."""
        if self._written:
            write_text_file(self._spark, f"{self._folder}/finished", f"{self._epoch}\n")
        while self._written:
            self._written.pop().remove()


class Table(ABC):
    """A file-based table at `location`, updated by dynamic partition overwrite.

    Concurrent writers are not supported. The first column of `schema` must never be null: Spark
    overwrites only partitions that receive a row, so an emptied partition is given an all-null
    placeholder row, which `read` filters out.
    """

    def __init__(
        self, spark: SparkSession, location: Location, schema: str, layout: WriteLayout
    ):
        self.location = location
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._layout = layout
        self._is_row = F.col(self._schema.names[0]).isNotNull()

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions that may contain the keys in `near`."""
        if near is not None:
            return self._load(self._folders(near))
        return self._load(self.location.path if self._exists() else None)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the rows that match `keys`, using all of its columns as the join key."""
        return self.read(keys).join(keys, keys.columns, "left_semi")

    @abstractmethod
    def _folders(self, near: DataFrame) -> str | None:
        """Return a glob for the partitions that may contain the keys in `near`, or None."""

    def _exists(self) -> bool:
        return glob_first(self._spark, (self.location / "*=*").path) is not None

    def _load(self, path_glob: str | None) -> DataFrame:
        if path_glob is None:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self.location.reader(self._spark, self._schema)
        return reader.load(path_glob, recursiveFileLookup=True).filter(self._is_row)

    def _placed(self, rows: DataFrame, partitions: Partitions) -> DataFrame:
        return rows.select(
            *self._schema.names, *(col.alias(name) for name, col in partitions.items())
        )

    def _levels(self, df: DataFrame) -> list[str]:
        return df.columns[len(self._schema) :]

    def _resume(self, staging: Staging | None) -> bool:
        staged_df = staging.find(self.location) if staging else None
        if staged_df is not None:
            self._publish(staged_df)
        return staged_df is not None

    def _replace(
        self,
        path_glob: str | None,
        keys: DataFrame,
        rows: DataFrame,
        partitions: Partitions,
        staging: Staging | None,
    ) -> None:
        if path_glob is None:
            self._overwrite(self._placed(rows, partitions))
        else:
            existing_df = self._load(path_glob)
            unmatched_df = existing_df.join(keys, keys.columns, "left_anti")
            self._rewrite(
                existing_df,
                unmatched_df.union(rows.select(unmatched_df.columns)),
                partitions,
                staging,
            )

    def _rewrite(
        self,
        existing_df: DataFrame,
        rows: DataFrame,
        partitions: Partitions,
        staging: Staging | None,
    ) -> None:
        placeholders = (
            self._placed(existing_df, partitions).select(*partitions).distinct()
        )
        output_df = self._placed(rows, partitions).unionByName(
            placeholders, allowMissingColumns=True
        )
        self._publish(
            staging.write(self.location, output_df)
            if staging
            else materialize(output_df)
        )

    def _publish(self, staged_df: DataFrame) -> None:
        rows = staged_df.filter(self._is_row)
        partition_cols = self._levels(staged_df)
        nonempty_partitions = rows.select(partition_cols).distinct()
        placeholders = staged_df.filter(~self._is_row).join(
            nonempty_partitions, partition_cols, "left_anti"
        )
        self._overwrite(rows.unionByName(placeholders))

    def _overwrite(self, df: DataFrame) -> None:
        partition_cols = self._levels(df)
        if self._layout is WriteLayout.BALANCED:
            df = df.hint("rebalance", *partition_cols)
        elif self._layout is WriteLayout.FILE_PER_PARTITION:
            df = df.repartition(shuffle_partitions(self._spark), *partition_cols)
        writer = self.location.writer(df).partitionBy(*partition_cols)
        writer.save(
            self.location.path, mode="overwrite", partitionOverwriteMode="dynamic"
        )


class PartitionedTable(Table):
    """A table whose `partitions` map each partition column to a string-valued expression.

    The first partition column must be derivable from the key alone, so that lookups can prune
    partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        partitions: Partitions,
        layout: WriteLayout = WriteLayout.BALANCED,
    ):
        super().__init__(spark, location, schema, layout)
        self._partitions = dict(partitions)

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Write `rows`, fully overwriting the partitions they belong to."""
        self._overwrite(self._placed(rows, self._partitions))

    def replace(
        self, keys: DataFrame, rows: DataFrame, staging: Staging | None = None
    ) -> None:
        """Replace existing rows that match `keys` with `rows`. Every new row must match `keys`."""
        if not self._resume(staging):
            self._replace(self._folders(keys), keys, rows, self._partitions, staging)

    def update(
        self,
        near: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        staging: Staging | None = None,
    ) -> None:
        """Apply `transform` to the partitions for the keys in `near`; exactly once with `staging`."""
        if not self._resume(staging):
            existing_df = self.read(near)
            self._rewrite(
                existing_df, transform(existing_df), self._partitions, staging
            )

    def _folders(self, near: DataFrame) -> str | None:
        if not self._exists():
            return None
        (partition_col, partition_expr), *subpartitions = self._partitions.items()
        values_df = near.select(partition_expr)
        value_rows = (values_df if near.isLocal() else values_df.distinct()).collect()
        glob_values = ",".join(
            sorted({value for (value,) in value_rows if value is not None})
        )
        segments = [
            f"{partition_col}={{{glob_values}}}",
            *(f"{name}=*" for name, _ in subpartitions),
        ]
        pattern = (self.location / "/".join(segments)).path
        return pattern if glob_values and glob_first(self._spark, pattern) else None


class EpochLog(PartitionedTable):
    """A streaming append log. Each micro-batch has its own partitions, so retries are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        partitions: Partitions,
        layout: WriteLayout = WriteLayout.BALANCED,
    ):
        epoch_partitions = {**partitions, "micro_batch": F.expr("string(epoch)")}
        super().__init__(
            spark, location, f"{schema}, epoch bigint", epoch_partitions, layout=layout
        )

    def append(self, rows: DataFrame, epoch: int) -> None:
        """Write `rows` to the partitions for micro-batch `epoch`."""
        self.overwrite_partitions(rows.withColumn("epoch", F.lit(epoch).cast("bigint")))
