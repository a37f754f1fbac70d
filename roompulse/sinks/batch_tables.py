"""Tables partitioned by batch time, so new batches can be added without rewriting earlier ones.

Each write creates a *time range* partition named after its first and last batch. A live job adds
one partition per batch, while a catch-up or backfill adds one per day. Ranges are nested under
their hour, or their day if they span multiple hours, to keep file listings small during lookups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from datetime import datetime
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.sinks.tables import WriteLayout, Partitions, Staging, Table
from roompulse.storage import Location, glob_paths

_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"


class _TimeRange(NamedTuple):
    first: datetime
    last: datetime

    @classmethod
    def of(cls, folder: str) -> _TimeRange:
        bounds = folder.rpartition("=")[2].split("-")
        return cls(*(datetime.strptime(bound, _TIMESTAMP_FORMAT) for bound in bounds))

    @property
    def period(self) -> str:
        hour = self.first.isoformat(timespec="hours")
        return hour if self.first.hour == self.last.hour else str(self.first.date())

    @property
    def batches(self) -> str:
        return "-".join(bound.strftime(_TIMESTAMP_FORMAT).zfill(15) for bound in self)

    def holds_any(self, timestamps: Sequence[datetime]) -> bool:
        index = bisect_left(timestamps, self.first)
        return index < len(timestamps) and timestamps[index] <= self.last


def _new_time_ranges(
    timestamps: Sequence[datetime], existing: Sequence[_TimeRange]
) -> list[_TimeRange]:
    """Group uncovered sorted `timestamps` into the fewest same-day ranges disjoint from `existing`."""
    range_ends = [time_range.last for time_range in existing]
    new_ranges = []
    for (_, index), group in groupby(
        timestamps, lambda ts: (ts.date(), bisect_left(range_ends, ts))
    ):
        uncovered = [
            ts for ts in group if index == len(existing) or ts < existing[index].first
        ]
        new_ranges += [_TimeRange(uncovered[0], uncovered[-1])] if uncovered else []
    return new_ranges


def _range_partition_sql(
    time_col: str, ranges: Sequence[_TimeRange], level: str
) -> str:
    """Build a SQL expression that binary-searches sorted `ranges` for a row's partition value."""
    if len(ranges) == 1:
        return f"'{getattr(ranges[0], level)}'"
    left = ranges[: len(ranges) // 2]
    right = ranges[len(ranges) // 2 :]
    branches = ", ".join(
        _range_partition_sql(time_col, half, level) for half in (left, right)
    )
    return f"IF({time_col} < TIMESTAMP_NTZ '{right[0].first}', {branches})"


class _RangePartitionedTable(Table):
    """A table range-partitioned by batch time, which must be the first column of `schema`.

    `routes` defines additional partition columns that precede `period`.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        schema: str,
        routes: Partitions | None = None,
        layout: WriteLayout = WriteLayout.BALANCED,
    ):
        super().__init__(spark, location, schema, layout)
        self._time = self._schema.names[0]
        self._routes = dict(routes or {})

    def _times(self, keys: DataFrame) -> list[datetime]:
        """Collect the sorted distinct batch timestamps, at most one per batch interval."""
        timestamps_df = keys.select(self._time)
        rows = (timestamps_df if keys.isLocal() else timestamps_df.distinct()).collect()
        return sorted({ts for (ts,) in rows})

    def _pattern(self, folders: set[str]) -> str:
        segments = [
            *(f"{column}=*" for column in self._routes),
            "{" + ",".join(sorted(folders)) + "}",
        ]
        return (self.location / "/".join(segments)).path

    def _stored(self, timestamps: Sequence[datetime]) -> list[_TimeRange]:
        """List existing ranges, sorted, in the day and hour partitions `timestamps` span each day."""
        periods = set()
        for day, group in groupby(timestamps, datetime.date):
            hours = [ts.hour for ts in group]
            periods |= {
                str(day),
                *(f"{day}T{hour:02}" for hour in range(hours[0], hours[-1] + 1)),
            }
        pattern = self._pattern({f"period={period}/batches=*" for period in periods})
        return (
            sorted(set(map(_TimeRange.of, glob_paths(self._spark, pattern))))
            if periods
            else []
        )

    def _folders_of(self, ranges: Sequence[_TimeRange]) -> str | None:
        folders = {
            f"period={time_range.period}/batches={time_range.batches}"
            for time_range in ranges
        }
        return self._pattern(folders) if folders else None

    def _folders(self, near: DataFrame) -> str | None:
        timestamps = self._times(near)
        return self._folders_of(
            [r for r in self._stored(timestamps) if r.holds_any(timestamps)]
        )

    def _partitions_for(self, ranges: Sequence[_TimeRange]) -> Partitions:
        exprs = {
            name: _range_partition_sql(self._time, sorted(ranges), name)
            for name in ("period", "batches")
        }
        return self._routes | {name: F.expr(sql) for name, sql in exprs.items()}


class BatchTable(_RangePartitionedTable):
    """Stores one copy of each batch. A range is rewritten only when a batch within it is replaced."""

    def replace(
        self, batches: DataFrame, rows: DataFrame, staging: Staging | None = None
    ) -> None:
        """Overwrite only the given `batches` with `rows`. Every row must belong to one of them."""
        if self._resume(staging) or not (timestamps := self._times(batches)):
            return
        existing_ranges = self._stored(timestamps)
        affected_ranges = [r for r in existing_ranges if r.holds_any(timestamps)]
        partitions = self._partitions_for(
            affected_ranges + _new_time_ranges(timestamps, existing_ranges)
        )
        self._replace(
            self._folders_of(affected_ranges), batches, rows, partitions, staging
        )


class BatchLog(_RangePartitionedTable):
    """An append log of per-batch rows. A retried micro-batch overwrites its own partitions."""

    def append(self, batches: DataFrame, rows: DataFrame, epoch: int) -> None:
        """Write `rows` for micro-batch `epoch`. Every row must belong to one of `batches`."""
        if timestamps := self._times(batches):
            partitions = self._partitions_for(_new_time_ranges(timestamps, []))
            self._overwrite(
                self._placed(rows, {**partitions, "micro_batch": F.lit(str(epoch))})
            )
