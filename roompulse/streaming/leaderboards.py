"""Streaming leaderboards: parse one input directory once and write to multiple outputs.

A *batch* contains all rows that arrive in one interval. Spark micro-batches usually align with
batches, but a backlog can put many batches in one micro-batch, and a file that arrives during
listing can split a batch. Each micro-batch therefore logs small partial aggregates, and the
affected batches are ranked from the full log. Results depend only on arrival times, not on
triggers, restarts or retries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.heat import EXACT_SUM_TYPE, overflows
from roompulse.operators import observations, snapshots
from roompulse.operators.leaderboards import (
    BOARD_SIZE,
    category_heat,
    select_host_candidates,
    merge_totals,
    rank_candidates,
    top_categories,
)
from roompulse.operators.running_boards import (
    day_boards,
    day_to_date_totals,
    day_totals,
    distinct_batches,
    expand_batch_range,
    batches_to_end_of_day,
    sliding_totals,
)
from roompulse.scratch import cached
from roompulse.sinks.batch_tables import BatchLog, BatchTable
from roompulse.sinks.boards import (
    CATEGORY_TABLE,
    HOST_TABLE,
    CategoryBoards,
    HostBoards,
    publish,
)
from roompulse.sinks.reports import print_preview
from roompulse.sinks.tables import EpochLog, PartitionedTable, by_day
from roompulse.sources.feed import read_feed_stream
from roompulse.storage import Location
from roompulse.streaming.runner import MicroBatch, StreamOptions, start_stream

_TOTALS_SCHEMA = f"batch_ts timestamp_ntz, cate string, hot {EXACT_SUM_TYPE}"
_CANDIDATES_SCHEMA = (
    "batch_ts timestamp_ntz, cate string, band bigint, name string, hot bigint"
)


class FeedUpdate:
    """Changes from one micro-batch. Each partial aggregate is logged lazily on first access."""

    def __init__(
        self, spark: SparkSession, batch: MicroBatch, options: StreamOptions, size: int
    ):
        self._spark = spark
        self._epoch = batch.epoch
        self._options = options
        self.board_size = size
        self.batch_seconds = options.interval_seconds
        self.staging = batch.staging
        self.observations = observations.assign_batches(
            observations.valid_lines(batch.rows), options.interval_seconds
        )
        self.batches = distinct_batches(self.observations)
        self.rejects = [observations.rejected_lines(batch.rows)]

    def note_overflows(self, totals: DataFrame, reason: str) -> None:
        """Quarantine the exact values of overflowing `totals`, which leaderboards show as null."""
        overflow_df = totals.filter(overflows("hot")).selectExpr(
            "'' AS file", "batch_ts AS arrived_at", "to_json(struct(cate, hot)) AS line"
        )
        self.rejects.append(overflow_df.withColumn("reason", F.lit(reason)))

    def _logged(self, name: str, schema: str, summary: DataFrame) -> BatchLog:
        log = BatchLog(self._spark, self._options.state(name), schema)
        log.append(self.batches, summary, self._epoch)
        return log

    @cached_property
    def _totals_log(self) -> BatchLog:
        return self._logged("totals", _TOTALS_SCHEMA, category_heat(self.observations))

    def totals_of(self, batches: DataFrame) -> DataFrame:
        """Return category totals for `batches`, including all data received so far."""
        return merge_totals(self._totals_log.lookup(batches))

    @cached_property
    def totals(self) -> DataFrame:
        """Category totals for the affected batches."""
        totals = self.totals_of(self.batches)
        self.note_overflows(totals, "total_overflow")
        return totals

    @cached_property
    def day_totals(self) -> DataFrame:
        """Category totals for the affected dates, updated incrementally rather than recomputed."""
        location = self._options.state("day_totals")
        table = PartitionedTable(
            self._spark, location, _TOTALS_SCHEMA, by_day("batch_ts")
        )
        delta = category_heat(self.observations).drop("observations")
        table.update(
            self.batches, lambda stored: day_totals(stored.union(delta)), self.staging
        )
        return table.read(self.batches)

    @cached_property
    def host_board(self) -> DataFrame:
        """Host leaderboards for the affected batches."""
        candidates = select_host_candidates(self.observations, self.board_size)
        merged = self._logged("contenders", _CANDIDATES_SCHEMA, candidates).lookup(
            self.batches
        )
        return rank_candidates(merged, self.board_size)


Output = Callable[[FeedUpdate], None]


def preview_output(emit: Callable[[str], None] = print) -> Output:
    """Return an output that prints one category total per batch."""
    return lambda update: print_preview(update.totals, emit)


def category_output(table: CategoryBoards) -> Output:
    """Return an output that stores each batch's top categories by heat."""
    return lambda update: table.store(
        update.batches, top_categories(update.totals, update.board_size), update.staging
    )


def host_output(table: HostBoards) -> Output:
    """Return an output that stores each batch's top hosts by heat per category."""
    return lambda update: table.store(update.batches, update.host_board, update.staging)


def publishing_output(target: Location) -> Output:
    """Return an output that appends both snapshots to any Spark data source. See `publish`."""

    def publish_snapshots(update: FeedUpdate) -> None:
        categories = top_categories(update.totals, update.board_size)
        publish(snapshots.category_snapshots(categories), target, CATEGORY_TABLE)
        publish(snapshots.host_snapshots(update.host_board), target, HOST_TABLE)

    return publish_snapshots


class SlidingBoards(BatchTable):
    """Output that stores the top categories over the last `length` batches after each interval."""

    SCHEMA = "window_end timestamp_ntz, pos int, cate string, hot bigint"

    def __init__(self, spark: SparkSession, location: Location, length: int = 5):
        super().__init__(spark, location, self.SCHEMA)
        self._length = length

    def __call__(self, update: FeedUpdate) -> None:
        seconds = update.batch_seconds
        lookback = self._length - 1
        ends = expand_batch_range(update.batches, 0, lookback, seconds)
        totals = update.totals_of(
            expand_batch_range(update.batches, lookback, lookback, seconds)
        )
        windows = sliding_totals(totals, self._length, seconds).join(
            ends, "batch_ts", "left_semi"
        )
        update.note_overflows(windows, "window_total_overflow")
        boards = top_categories(windows, update.board_size).toDF(*self._schema.names)
        self.replace(ends.toDF("window_end"), boards, update.staging)


class DayToDateBoards(BatchTable):
    """Output that stores the top categories since midnight after each batch."""

    SCHEMA = (
        "batch_ts timestamp_ntz, pos int, cate string, day_hot bigint, batch_hot bigint"
    )

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, self.SCHEMA)

    def __call__(self, update: FeedUpdate) -> None:
        seconds = update.batch_seconds
        recent_totals = update.totals_of(batches_to_end_of_day(update.batches, seconds))
        running_totals = day_to_date_totals(update.day_totals, recent_totals, seconds)
        update.note_overflows(running_totals, "day_total_overflow")
        boards = day_boards(running_totals, update.board_size)
        self.replace(distinct_batches(recent_totals), boards, update.staging)


class InfluenceBoards(BatchTable):
    """Output that stores host leaderboards enriched with `influence` from `influence_by_name`."""

    SCHEMA = (
        "batch_ts timestamp_ntz, cate string, pos int, host string, hot bigint, "
        "matches bigint, influence double"
    )

    def __init__(self, spark: SparkSession, location: Location, influence: DataFrame):
        super().__init__(spark, location, self.SCHEMA)
        self._influence = influence

    def __call__(self, update: FeedUpdate) -> None:
        with cached(update.host_board) as board:
            # count() gives the planner accurate size statistics, so it can broadcast a small
            # leaderboard instead of shuffling the influence table for every batch.
            if board.count():
                matched_influence = self._influence.join(board, "host", "left_semi")
                enriched = board.join(matched_influence, "host", "left").fillna(
                    {"matches": 0}
                )
                self.replace(update.batches, enriched, update.staging)


def line_quarantine(spark: SparkSession, location: Location) -> EpochLog:
    """Return the quarantine table of raw invalid lines with their file and rejection reason.

    Totals that overflow 64 bits are also stored here as JSON, with their batch timestamp and an
    empty `file`.
    """
    schema = "file string, arrived_at timestamp_ntz, line string, reason string"
    return EpochLog(spark, location, schema, by_day("arrived_at"))


def start_outputs(
    lines: DataFrame,
    outputs: Sequence[Output],
    quarantine: Location,
    options: StreamOptions,
    board_size: int = BOARD_SIZE,
) -> StreamingQuery:
    """Parse the `lines` stream, quarantine invalid lines and update all `outputs` in order."""
    spark = lines.sparkSession
    quarantine_log = line_quarantine(spark, quarantine)

    def process_batch(batch: MicroBatch) -> None:
        update = FeedUpdate(spark, batch, options, board_size)
        for output in () if update.batches.isEmpty() else outputs:
            output(update)
        quarantine_log.append(
            reduce(DataFrame.unionByName, update.rejects), batch.epoch
        )

    classified = observations.drop_valid_text(observations.classify_lines(lines))
    return start_stream(classified, process_batch, options)


def start_service(
    spark: SparkSession,
    feed: str,
    categories: Location,
    hosts: Location,
    quarantine: Location,
    options: StreamOptions,
    board_size: int = BOARD_SIZE,
    emit: Callable[[str], None] = print,
    extra_outputs: Sequence[Output] = (),
    source_options: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Stream from the `feed` directory, print previews and store both leaderboards."""
    outputs = [
        preview_output(emit),
        category_output(CategoryBoards(spark, categories)),
        host_output(HostBoards(spark, hosts)),
        *extra_outputs,
    ]
    lines = read_feed_stream(spark, feed, **(source_options or {}))
    return start_outputs(lines, outputs, quarantine, options, board_size)
