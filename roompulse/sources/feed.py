"""Batch and streaming readers for the crawler's landing folders.

A text file's arrival time defaults to its modification time. Copying does not preserve that, so
an enclosing folder named `arrived=SECONDS` (wall-clock seconds since 1970) overrides it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roompulse.functions.clock import from_epoch_seconds

ARRIVAL_STAMP = "arrived"

_TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
# By default, Spark silently skips files more than a week older than the newest file.
_UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "1000000d"}


def _with_arrival_time(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    marker = f"/{ARRIVAL_STAMP}="
    seconds = F.substring_index(F.substring_index(path, marker, -1), "/", 1).try_cast(
        "bigint"
    )
    path_time = F.when(path.contains(marker), from_epoch_seconds(seconds))
    modification_time = F.col("_metadata.file_modification_time").cast("timestamp_ntz")
    return text_df.select(
        path.alias("file"),
        F.coalesce(path_time, modification_time).alias("arrived_at"),
        F.rtrim("value", F.lit("\r")).alias("line"),
    )


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines currently in `folder` as `(file, arrived_at, line)`."""
    return _with_arrival_time(spark.read.options(**_TEXT_OPTIONS).text(folder))


def read_feed_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream `(file, arrived_at, line)` rows from existing and new files in `folder`.

    `options` are passed to Spark's file source. Use `maxFilesPerTrigger` to rate-limit catch-up
    after an outage. File age is unlimited unless `maxFileAge` is set to bound the number of
    filenames that Spark tracks.
    """
    reader = spark.readStream.options(
        **_TEXT_OPTIONS | _UNLIMITED_FILE_AGE_OPTIONS | options
    )
    return _with_arrival_time(reader.text(folder))


def read_record_stream(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream typed rows from existing and new Parquet files in `folder`."""
    return (
        spark.readStream.schema(schema)
        .options(**_UNLIMITED_FILE_AGE_OPTIONS | options)
        .parquet(folder)
    )
