"""Replay an archive through a streaming job to rebuild its tables or test a change.

The archive is split in half by arrival time and written unchanged to the job's input directory,
earlier half first. After each half, the job resumes from its checkpoint, processes all available
data and stops. This takes three scans and one restart regardless of archive size.
`RATE_LIMIT_OPTIONS` limits the micro-batch size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.clock import (
    BATCH_SECONDS,
    HOUR,
    epoch_seconds,
    window_start,
    timestamp_ntz_literal,
)
from roompulse.sources.feed import ARRIVAL_STAMP

# Options for the job's file source.
RATE_LIMIT_OPTIONS = {"maxBytesPerTrigger": str(32 * 2**30)}


def deliver_lines(lines: DataFrame, folder: str, seconds: int = BATCH_SECONDS) -> None:
    """Append `lines` to a feed directory as text files, partitioned by arrival interval."""
    partition_col = epoch_seconds(window_start("arrived_at", seconds)).alias(
        ARRIVAL_STAMP
    )
    rebalanced = lines.select(partition_col, "line").hint("rebalance", ARRIVAL_STAMP)
    rebalanced.write.mode("append").partitionBy(ARRIVAL_STAMP).text(folder)


def deliver_records(df: DataFrame, folder: str) -> None:
    """Append typed records to a feed directory as Parquet files, clustered by arrival hour."""
    hourly = df.withColumn(ARRIVAL_STAMP, window_start("arrived_at", HOUR))
    hourly.hint("rebalance", ARRIVAL_STAMP).drop(ARRIVAL_STAMP).write.mode(
        "append"
    ).parquet(folder)


def split_at_median_arrival(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows before the approximate median arrival minute and rows at or after it."""
    minutes = df.select(window_start("arrived_at", BATCH_SECONDS).alias("minute"))
    median = minutes.agg(
        F.percentile_approx("minute", 0.5, accuracy=200).cast("string")
    ).first()[0]
    is_before_median = F.col("arrived_at") < timestamp_ntz_literal(median)
    return df.filter(is_before_median), df.filter(~is_before_median)


def replay(
    df: DataFrame,
    deliver: Callable[[DataFrame], None],
    resume: Callable[[], StreamingQuery],
) -> None:
    """Replay the stored table `df` in the two halves given by `split_at_median_arrival`.

    `resume` must start the job with `until_drained` enabled.
    """
    for half in split_at_median_arrival(df):
        deliver(half)
        resume().awaitTermination()
