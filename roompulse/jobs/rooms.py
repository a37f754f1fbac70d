"""Jobs that maintain and export the room collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse import schemas
from roompulse.operators.rooms import normalize_rooms, rejected_records
from roompulse.sinks.room_store import RoomStore, select_upserts
from roompulse.sinks.tables import PartitionedTable, by_day, export
from roompulse.storage import Location


def load_rooms(docs: DataFrame, output: Location) -> tuple[DataFrame, DataFrame]:
    """Write the tables `rooms` and `quarantine` under `output`, and return them as stored."""
    return (
        export(normalize_rooms(docs), output / "rooms"),
        export(rejected_records(docs), output / "quarantine"),
    )


class RoomCollection:
    """Maintains the current room documents under `output`, quarantining rows with a null `rid`."""

    def __init__(self, spark: SparkSession, output: Location):
        self.store = RoomStore(spark, output / "rooms")
        self.rejected_fetches = PartitionedTable(
            spark,
            output / "rejected_fetches",
            schemas.ROOM_RECRAWLS,
            by_day("crawled_at"),
        )
        self.rejected_documents = output / "rejected_documents"

    def create(self, docs: DataFrame) -> None:
        """Initialize the collection from `docs`. Fails if one already exists under `output`."""
        export(docs.filter("rid IS NULL"), self.rejected_documents)
        self.store.seed(docs)

    def merge(self, recrawls: DataFrame) -> None:
        """Upsert rooms or mark them closed. Handles out-of-order and duplicate fetches."""
        rejected = recrawls.filter("rid IS NULL").dropDuplicates(["fetch_id"])
        self.rejected_fetches.replace(
            rejected.select("crawled_at", "fetch_id"), rejected
        )
        version = self.store.open_version()
        self.store.put(select_upserts(recrawls, self.store.lookup(recrawls)), version)
