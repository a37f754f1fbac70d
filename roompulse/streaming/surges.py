"""Alerts for hosts whose heat spikes above its rolling baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roompulse.functions.clock import epoch_seconds
from roompulse.operators.observations import parse_observations
from roompulse.operators.running_boards import distinct_batches, expand_batch_range
from roompulse.sinks.batch_tables import BatchLog, BatchTable
from roompulse.storage import Location
from roompulse.streaming.runner import MicroBatch, StreamOptions, start_stream

BASELINE_BATCHES = 5
MIN_BASELINE_BATCHES = 3
SURGE_FACTOR = 3

_PEAKS_SCHEMA = "batch_ts timestamp_ntz, host string, hot bigint"


def _peak_heat_per_host(readings: DataFrame) -> DataFrame:
    return readings.groupBy("batch_ts", "host").agg(F.max("hot").alias("hot"))


def detect_surges(readings: DataFrame, batch_seconds: int) -> DataFrame:
    """Return per-batch host peaks that are at least `SURGE_FACTOR` times a positive `baseline`."""
    host_window = Window.partitionBy("host").orderBy(epoch_seconds(F.col("batch_ts")))
    trailing = host_window.rangeBetween(-BASELINE_BATCHES * batch_seconds, -1)
    heat_sum = F.sum(F.col("hot").cast("decimal(19)"))
    return (
        _peak_heat_per_host(readings)
        .withColumns(
            {"summed": heat_sum.over(trailing), "batches": F.count("*").over(trailing)}
        )
        .filter(f"batches >= {MIN_BASELINE_BATCHES} AND summed > 0")
        .filter(f"CAST(hot AS decimal(19)) * batches >= {SURGE_FACTOR} * summed")
        .selectExpr("batch_ts", "host", "hot", "double(summed) / batches AS baseline")
    )


class SurgeAlerts(BatchTable):
    """Alert table with one row per batch and surging host."""

    SCHEMA = f"{_PEAKS_SCHEMA}, baseline double"

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, self.SCHEMA)

    def follow(self, lines: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Update the table from the `lines` stream, accepting arbitrarily late files.

        Each host's peak per batch is logged in the checkpoint. Each micro-batch recomputes alerts
        for the batches it contains and for later batches whose baselines depend on them.
        """
        log = BatchLog(self._spark, options.state("peaks"), _PEAKS_SCHEMA)
        seconds = options.interval_seconds
        lookback = BASELINE_BATCHES

        def process_batch(batch: MicroBatch) -> None:
            input_batches = distinct_batches(batch.rows)
            log.append(input_batches, _peak_heat_per_host(batch.rows), batch.epoch)
            readings = log.lookup(
                expand_batch_range(input_batches, lookback, lookback, seconds)
            )
            affected = expand_batch_range(input_batches, 0, lookback, seconds)
            to_recompute = distinct_batches(
                readings.join(affected, "batch_ts", "left_semi")
            )
            alerts = detect_surges(readings, seconds).join(
                to_recompute, "batch_ts", "left_semi"
            )
            self.replace(to_recompute, alerts, batch.staging)

        hosts = parse_observations(lines, seconds).filter("name IS NOT NULL")
        return start_stream(
            hosts.selectExpr("batch_ts", "name AS host", "hot"), process_batch, options
        )
