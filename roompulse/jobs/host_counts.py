"""Daily distinct-host sketches per category, persisted to avoid rescanning earlier days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.operators.sketches import daily_host_sketches, host_estimates
from roompulse.sinks.tables import PartitionedTable, by_day
from roompulse.storage import Location


class HostSketches(PartitionedTable):
    """Stores one bounded-size sketch per category and crawl date."""

    SCHEMA = "cate string, crawl_date date, observations bigint, hosts binary"

    def __init__(self, spark: SparkSession, location: Location):
        super().__init__(spark, location, self.SCHEMA, by_day("crawl_date"))

    def add_days(self, history: DataFrame) -> None:
        """Write sketches for complete crawl dates. Rerunning a date with late rows overwrites it."""
        self.overwrite_partitions(daily_host_sketches(history))

    def estimates(self) -> DataFrame:
        """Estimate daily and cumulative distinct host counts per category."""
        return host_estimates(self.read())
