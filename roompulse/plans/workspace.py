"""Temporary workspaces for queries that run a job end to end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roompulse.scratch import create_scratch_folder
from roompulse.session import session_sized_for
from roompulse.sources.feed import read_feed_stream, read_record_stream
from roompulse.storage import Location
from roompulse.streaming.replay import (
    RATE_LIMIT_OPTIONS,
    deliver_lines,
    deliver_records,
    replay,
)
from roompulse.streaming.runner import StreamOptions

Job = Callable[[DataFrame, StreamOptions], StreamingQuery]


def create_workspace(spark: SparkSession) -> Location:
    """Create a scratch location for a job's tables, deleted when the application exits."""
    return Location(create_scratch_folder(spark, "job").path)


def create_feed_and_options(spark: SparkSession) -> tuple[str, StreamOptions]:
    """Return a new input folder and stream options to process all available data, then stop."""
    return create_workspace(spark).path, StreamOptions(
        create_workspace(spark).path, until_drained=True
    )


def stream_lines(lines: DataFrame, job: Job) -> None:
    """Replay archived `lines` through `job` as text files."""
    spark = session_sized_for(lines)
    feed_path, options = create_feed_and_options(spark)
    replay(
        lines,
        lambda chunk: deliver_lines(chunk, feed_path),
        lambda: job(read_feed_stream(spark, feed_path, **RATE_LIMIT_OPTIONS), options),
    )


def stream_records(records: DataFrame, job: Job) -> None:
    """Replay archived typed `records` through `job`."""
    spark = session_sized_for(records)
    feed_path, options = create_feed_and_options(spark)
    replay(
        records,
        lambda chunk: deliver_records(chunk, feed_path),
        lambda: job(
            read_record_stream(spark, feed_path, records.schema, **RATE_LIMIT_OPTIONS),
            options,
        ),
    )
