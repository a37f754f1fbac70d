"""Readers for the four archive tables, each stored as `NAME.parquet` in the archive folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roompulse import schemas
from roompulse.storage import Location


def table_location(folder: str, table_name: str) -> Location:
    """Return the location of `table_name` in the archive at `folder`."""
    return Location(str(folder)) / f"{table_name}.parquet"


def _read(spark: SparkSession, folder: str, table_name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(table_location(folder, table_name).path)


def heat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw crawl file lines, with each file's arrival time."""
    return _read(spark, folder, "heat_lines", schemas.HEAT_LINES)


def heat_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read typed heat observations with their room, category and timestamps."""
    return _read(spark, folder, "heat_history", schemas.HEAT_HISTORY)


def room_docs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored room documents with their friend lists."""
    return _read(spark, folder, "room_docs", schemas.ROOM_DOCS)


def room_recrawls(spark: SparkSession, folder: str) -> DataFrame:
    """Read the recrawled room documents, which supersede the stored ones."""
    return _read(spark, folder, "room_recrawls", schemas.ROOM_RECRAWLS)
