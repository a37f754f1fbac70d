"""Reader for room documents from any Spark data source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse import schemas
from roompulse.storage import Location


def read_room_documents(
    spark: SparkSession, source: Location, camel_case: bool = False
) -> DataFrame:
    """Read nested room documents as `(doc_seq, rid, name, anchor_friends)`.

    With `camel_case`, the source fields are `anchorFriends` and `isMutual`, as in an export of the
    crawler's document store. Other fields are ignored. `doc_seq` determines which occurrence of a
    room comes first and falls back to `rid` when missing.
    """
    schema = schemas.CAMEL_CASE_ROOM_DOCS if camel_case else schemas.ROOM_DOCS
    friends = F.col("anchorFriends" if camel_case else "anchor_friends")
    docs = source.reader(spark, schema).load(source.path)
    return docs.select(
        F.coalesce("doc_seq", "rid").alias("doc_seq"),
        "rid",
        "name",
        friends.cast(schemas.FRIEND_LIST).alias("anchor_friends"),
    )
