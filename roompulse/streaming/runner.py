"""Start streaming queries that update tables through `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.clock import BATCH_SECONDS
from roompulse.scratch import cached
from roompulse.sinks.tables import Staging
from roompulse.storage import Location


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint and trigger settings for a streaming query.

    `checkpoint` is a shared directory holding all state needed to resume; use one per set of
    output tables. With `until_drained`, the query processes all available data and then stops.
    """

    checkpoint: str
    interval_seconds: int = BATCH_SECONDS
    until_drained: bool = False

    def state(self, name: str) -> Location:
        """Return the location of the state table `name` under the checkpoint directory."""
        return Location(self.checkpoint) / name

    @property
    def progress(self) -> str:
        """Spark's `checkpointLocation`, which exists once the query has been started."""
        return self.state("progress").path


@dataclass(frozen=True)
class MicroBatch:
    """The data for one trigger. A retry receives the same `rows`, `epoch` and `staging`."""

    rows: DataFrame
    epoch: int
    staging: Staging


def start_stream(
    stream: DataFrame,
    batch_handler: Callable[[MicroBatch], None],
    options: StreamOptions,
    output_mode: str = "append",
    cache: bool = True,
) -> StreamingQuery:
    """Call `batch_handler` for each micro-batch of `stream`, resuming from the checkpoint.

    Disable `cache` for streams that only read Parquet, where rescanning is cheaper than caching.
    """

    def process_batch(batch_df: DataFrame, epoch: int) -> None:
        staging = Staging(stream.sparkSession, options.state("staging").path, epoch)
        with cached(batch_df) if cache else nullcontext():
            if cache:
                # Force evaluation: state is committed only when rows are read, and a retry may
                # not otherwise read them.
                batch_df.count()
            if not staging.is_finished:
                batch_handler(MicroBatch(batch_df, epoch, staging))
                staging.finish()

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    if options.until_drained:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{options.interval_seconds} seconds")
    return writer.start(checkpointLocation=options.progress)
