"""Load archived crawl lines into a typed table and a quarantine table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse.operators.observations import (
    classify_lines,
    drop_valid_text,
    rejected_lines,
    valid_lines,
)
from roompulse.scratch import cached
from roompulse.sinks.tables import WriteLayout, PartitionedTable, by_hour
from roompulse.storage import Location

_ORIGIN_SCHEMA = "file_id bigint, line_no bigint, arrived_at timestamp_ntz"


class LineIngest:
    """Maintains `observations` and `quarantine` under `output`, partitioned by arrival hour."""

    def __init__(self, spark: SparkSession, output: Location):
        def build_table(name: str, columns_ddl: str) -> PartitionedTable:
            # Input files are ordered by arrival time, so the partitioned write needs no shuffle.
            schema = f"{_ORIGIN_SCHEMA}, {columns_ddl}"
            partitioning = by_hour("arrived_at")
            return PartitionedTable(
                spark, output / name, schema, partitioning, layout=WriteLayout.AS_GIVEN
            )

        self.observations = build_table(
            "observations", "cate string, name string, hot bigint"
        )
        self.quarantine = build_table("quarantine", "line string, reason string")

    def run(self, lines: DataFrame) -> None:
        """Parse `lines` once and upsert each into either `observations` or `quarantine`."""
        keys = lines.select("arrived_at", "file_id", "line_no")
        with cached(drop_valid_text(classify_lines(lines))) as classified:
            self.observations.replace(keys, valid_lines(classified))
            self.quarantine.replace(keys, rejected_lines(classified))
