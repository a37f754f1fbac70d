"""Storage locations and file utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A path together with the Spark data source that reads and writes it.

    `path` is None for sources configured entirely through `options`, such as databases.
    """

    path: str | None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __truediv__(self, name: str) -> Location:
        return replace(self, path=f"{self.path.rstrip('/')}/{name}")

    def reader(self, spark: SparkSession, schema: StructType | str) -> DataFrameReader:
        return spark.read.format(self.format).options(**self.options).schema(schema)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.format).options(**self.options)


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def glob_first(spark: SparkSession, pattern: str) -> str | None:
    """Return the first path that matches the glob `pattern`, or None."""
    file_system, path = _resolve(spark, pattern)
    matches = file_system.globStatus(path)
    return matches[0].getPath().toString() if matches else None


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return all paths that match the glob `pattern`."""
    file_system, path = _resolve(spark, pattern)
    matches = file_system.globStatus(path)
    if not matches:
        return []
    # Join the paths into one string in the JVM to avoid a Py4J call per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(matches)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a small text file, returning an empty string if it does not exist."""
    file_system, hadoop_path = _resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return ""
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write `text` to a small file, overwriting any existing content."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


class ManagedFolder:
    """A new, uniquely named folder. These are the only folders that the library ever removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        file_system, path = _resolve(self._spark, self.path)
        file_system.delete(path, True)

    def remove_on_exit(self) -> None:
        file_system, path = _resolve(self._spark, self.path)
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
