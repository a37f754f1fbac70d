"""Tables updated incrementally from a stream of typed observations."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse import schemas
from roompulse.functions.clock import (
    CRAWL_SLOT_SECONDS,
    HOUR,
    MINUTE,
    duration,
    epoch_seconds,
    window_start,
)
from roompulse.functions.heat import EXACT_SUM_TYPE, sum_heat, reported
from roompulse.operators.skew import required_tasks
from roompulse.scratch import cached
from roompulse.session import shuffle_partitions
from roompulse.sinks.room_table import COMPACTION_INTERVAL, RoomTable
from roompulse.sinks.tables import (
    EpochLog,
    WriteLayout,
    PartitionedTable,
    by_day,
    by_hour,
    hash_bucket,
)
from roompulse.storage import Location
from roompulse.streaming.runner import MicroBatch, StreamOptions, start_stream

ALLOWED_LATENESS = 30 * MINUTE
UNTIMED_BUCKETS = 64


class CrawlTimeHeat:
    """Category `totals` per ten-minute crawl-time window, with late data stored in `late_rows`.

    A row is late if it arrives more than `allowed_delay` seconds after its window ends. With a
    watermark, lateness would depend on micro-batch boundaries and late rows would be silently
    dropped. Here it depends only on the row, and each micro-batch adds to the stored totals.
    """

    _SUMS = {
        "observations": "bigint",
        "hot": EXACT_SUM_TYPE,
        "late_observations": "bigint",
        "late_hot": EXACT_SUM_TYPE,
    }

    def __init__(
        self,
        spark: SparkSession,
        output: Location,
        allowed_delay: int = ALLOWED_LATENESS,
    ):
        sum_fields = ", ".join(f"{name} {dtype}" for name, dtype in self._SUMS.items())
        totals_ddl = f"window_start timestamp_ntz, cate string, {sum_fields}"
        late_ddl = f"window_start timestamp_ntz, {schemas.HEAT_HISTORY}"
        self.totals = PartitionedTable(
            spark, output / "totals", totals_ddl, by_day("window_start")
        )
        self.late_rows = EpochLog(
            spark, output / "late_rows", late_ddl, by_day("window_start")
        )
        self._deadline = CRAWL_SLOT_SECONDS + allowed_delay

    def follow(self, observations: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that updates both tables from the `observations` stream."""
        windowed = (
            observations.dropna(subset=["cate", "hot", "crawled_at"])
            .withColumn("window_start", window_start("crawled_at", CRAWL_SLOT_SECONDS))
            .withColumn(
                "late", F.expr("arrived_at - window_start") > duration(self._deadline)
            )
        )
        return start_stream(windowed, self._add, options, cache=False)

    def report(self) -> DataFrame:
        """Return `totals` as bigints, with null on overflow. The table retains the exact values."""
        return self.totals.read().select(
            "window_start", "cate", *map(reported, self._SUMS)
        )

    def _merged(self, partial_totals: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in self._SUMS)
        return partial_totals.groupBy("window_start", "cate").agg(*sum_exprs)

    def _add(self, batch: MicroBatch) -> None:
        self.late_rows.append(batch.rows.filter("late"), batch.epoch)
        batch_totals = batch.rows.groupBy("window_start", "cate").agg(
            F.expr("count_if(NOT late) AS observations"),
            sum_heat("IF(late, 0, hot)").alias("hot"),
            F.expr("count_if(late) AS late_observations"),
            sum_heat("IF(late, hot, 0)").alias("late_hot"),
        )
        with cached(batch_totals) as delta:
            self.totals.update(
                delta, lambda stored: self._merged(stored.union(delta)), batch.staging
            )


def _range_starts(hourly_counts: Mapping[int, int], range_size: int) -> list[float]:
    """Return the start, in hours, of each `range_size`-row range, assuming uniform rows per hour."""
    starts, offset = [], 0
    for hour, count in sorted(hourly_counts.items()):
        starts += [
            hour + row / count for row in range(-offset % range_size, count, range_size)
        ]
        offset += count
    return starts


class DistinctObservations(EpochLog):
    """Deduplicated observations, each with its earliest arrival time.

    Duplicates can arrive arbitrarily late, so a state store would have to retain the full history.
    Rows are deduplicated against the table instead: duplicates share a crawl time, so only the
    hourly partitions present in a micro-batch are read. Rows with a null crawl time are
    hash-bucketed by content.

    If files are processed out of order, a duplicate may have an earlier arrival time than the
    stored row. That time is written to a side table, which `observations` merges on read.
    """

    IDENTITY = ("cate", "name", "hot", "rid", "crawled_at")
    SCHEMA = (
        "arrived_at timestamp_ntz, cate string, name string, hot bigint, rid bigint, "
        "crawled_at timestamp_ntz"
    )

    def __init__(self, spark: SparkSession, location: Location):
        bucket = F.concat(
            F.lit("unknown-"), hash_bucket(UNTIMED_BUCKETS, *self.IDENTITY)
        )
        hour = F.when(F.isnull("crawled_at"), bucket).otherwise(
            by_hour("crawled_at")["hour"]
        )
        super().__init__(
            spark, location, self.SCHEMA, {"hour": hour}, WriteLayout.AS_GIVEN
        )
        self._earlier = EpochLog(
            spark, location / "_earlier_arrivals/log", self.SCHEMA, {"hour": hour}
        )

    def follow(self, observations: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start a query that deduplicates the `observations` stream and appends new rows."""
        return start_stream(observations, self._add, options, cache=False)

    def observations(self) -> DataFrame:
        """Return each distinct observation with its earliest arrival time."""
        joined = self._with_arrival_in(
            self.read(), self._first_arrivals(self._earlier.read())
        )
        return joined.selectExpr(
            *self.IDENTITY, "least(arrived_at, other_arrival) AS arrived_at"
        )

    def _first_arrivals(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.IDENTITY).agg(F.min("arrived_at").alias("arrived_at"))

    def _with_arrival_in(self, df: DataFrame, other: DataFrame) -> DataFrame:
        join_condition = F.expr(
            " AND ".join(f"own.{c} <=> other.{c}" for c in self.IDENTITY)
        )
        joined = df.alias("own").join(other.alias("other"), join_condition, "left")
        return joined.selectExpr("own.*", "other.arrived_at AS other_arrival")

    def _crawl_times(self, df: DataFrame) -> DataFrame:
        """Count rows by crawl time, or by content when the crawl time is null."""
        is_untimed = F.isnull("crawled_at")
        content_cols = (
            F.when(is_untimed, F.col(name)).alias(name) for name in self.IDENTITY[:-1]
        )
        return df.groupBy(*content_cols, "crawled_at").count()

    def _in_hour_ranges(self, df: DataFrame, crawl_counts: DataFrame) -> DataFrame:
        """Range-partition `df` by hour, balanced using `crawl_counts`, and add a `task` column.

        `repartitionByRange` would need one or two extra scans for sampling. A row's offset within
        its hour is a hash of its content, which splits skewed hours while co-locating duplicates.
        """
        bucket = hash_bucket(UNTIMED_BUCKETS, *self.IDENTITY).cast("bigint")
        hour = F.coalesce(F.floor(epoch_seconds(F.col("crawled_at")) / HOUR), bucket)
        hourly_counts = dict(crawl_counts.groupBy(hour).sum("count").collect())
        total_rows = sum(hourly_counts.values())
        num_tasks = max(
            required_tasks(df, total_rows), self._spark.sparkContext.defaultParallelism
        )
        starts = _range_starts(hourly_counts, math.ceil(total_rows / num_tasks)) or [0]

        bucketizer = Bucketizer(
            splits=[-math.inf, *starts, math.inf], inputCol="at", outputCol="task"
        )
        keyed = df.withColumn(
            "at", hour + F.pmod(F.hash(*self.IDENTITY), 2**20) / 2**20
        )
        bucketed = bucketizer.transform(keyed).select(
            *df.columns, F.col("task").cast("int")
        )
        return bucketed.repartitionById(num_tasks, "task")

    def _compared(
        self, df: DataFrame, stored: DataFrame, crawl_counts: DataFrame | None = None
    ) -> DataFrame:
        """Return the earliest arrivals in `df`, with `other_arrival` from any `stored` duplicate.

        A single range shuffle on crawl time co-locates duplicates and clusters rows by hour.
        Pass `_crawl_times(df)` as `crawl_counts` to avoid scanning `df` twice.
        """
        combined = df.select(*self.IDENTITY, "arrived_at").unionByName(
            stored.selectExpr(*self.IDENTITY, "arrived_at AS other_arrival"),
            allowMissingColumns=True,
        )
        crawl_counts = self._crawl_times(df) if crawl_counts is None else crawl_counts
        stored_counts = stored.select(*self.IDENTITY, F.lit(1).alias("count"))
        partitioned = self._in_hour_ranges(
            combined, crawl_counts.unionByName(stored_counts)
        )
        min_exprs = (
            F.min(name).alias(name) for name in ("arrived_at", "other_arrival")
        )
        merged = (
            partitioned.groupBy("task", *self.IDENTITY).agg(*min_exprs).drop("task")
        )
        return merged.filter("arrived_at IS NOT NULL")

    def _add(self, batch: MicroBatch) -> None:
        # Semi-join on crawl time first so most stored rows skip the shuffle on the full key.
        is_untimed = F.isnull("crawled_at")
        join_key = F.xxhash64(
            "crawled_at", F.when(is_untimed, F.xxhash64(*self.IDENTITY))
        )
        with cached(self._crawl_times(batch.rows)) as crawl_counts:
            stored = self.read(crawl_counts).filter(F.col("epoch") < batch.epoch)
            keys = crawl_counts.select(join_key.alias("moment"))
            candidates = stored.withColumn("moment", join_key).join(
                keys, "moment", "left_semi"
            )
            with cached(
                self._compared(batch.rows, candidates, crawl_counts)
            ) as arrivals:
                self._earlier.append(
                    arrivals.filter("arrived_at < other_arrival"), batch.epoch
                )
                self.append(arrivals.filter("other_arrival IS NULL"), batch.epoch)


def room_status(observations: DataFrame) -> DataFrame:
    """Return each room's latest observation, first-seen time and peak heat (batch or streaming).

    The latest observation has the greatest crawl time. Ties are broken by heat descending, then
    by category and name ascending, nulls last.
    """
    sort_key = """struct(
        TIMESTAMP_NTZ '1970-01-01 00:00:00' - crawled_at AS age, ~hot AS coldness,
        cate IS NULL AS no_cate, cate, name IS NULL AS no_name, name)"""
    rooms = (
        observations.dropna(subset=["rid", "hot", "crawled_at"])
        .groupBy("rid")
        .agg(
            F.expr(f"min({sort_key}) AS latest"),
            F.min("crawled_at").alias("first_seen"),
            F.max("crawled_at").alias("last_seen"),
            F.max("hot").alias("peak_hot"),
        )
    )
    latest_exprs = ["latest.cate", "latest.name", "~latest.coldness AS hot"]
    return rooms.selectExpr("rid", *latest_exprs, "first_seen", "last_seen", "peak_hot")


class RoomStatus(RoomTable):
    """Table that materializes `room_status`."""

    SCHEMA = (
        "rid bigint, cate string, name string, hot bigint, "
        "first_seen timestamp_ntz, last_seen timestamp_ntz, peak_hot bigint"
    )

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, location, self.SCHEMA, fold_every)

    def follow(self, observations: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Upsert the rooms observed in each micro-batch. The state holds one row per room."""

        def upsert(batch: MicroBatch) -> None:
            self.put(batch.rows, self.open_version(batch.epoch, batch.staging))

        # This coalesce does not reduce the partition count. It hides the aggregate's output
        # ordering, which causes Spark 4.1 to fail when reading a cached micro-batch.
        updates = room_status(observations).coalesce(
            shuffle_partitions(observations.sparkSession)
        )
        return start_stream(updates, upsert, options, output_mode="update")
