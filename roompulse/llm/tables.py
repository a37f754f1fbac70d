"""Helpers for materializing intermediate tables and passing input rows through as structs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roompulse.scratch import create_scratch_folder
from roompulse.storage import ManagedFolder

_WRITE_CONF = {
    # A stored table survives executor loss, so its shuffle files can be cleaned up immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows contain full texts, so default-sized batches would use much of a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # The JVM does not JIT-compile larger methods, so Spark should split such generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}
_PARQUET_OPTIONS = {
    # Readers batch thousands of rows regardless of their size, but never more than one row group.
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    # Most columns are high-cardinality hashes or texts, whose dictionaries would be discarded.
    "parquet.enable.dictionary": False,
}

_working_folders: ContextVar[list[ManagedFolder]] = ContextVar("working_folders")


@dataclass(frozen=True)
class StoredTable:
    """A table in the shared checkpoint folder, with the metrics observed while writing it."""

    rows: DataFrame
    figures: dict[str, Any]
    folder: ManagedFolder

    def free(self) -> None:
        """Delete the table's files. `rows` cannot be read afterwards."""
        self.folder.remove()


@contextmanager
def _use_write_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in _WRITE_CONF}
    try:
        for key, value in _WRITE_CONF.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def store(rows: DataFrame, **metrics: str) -> StoredTable:
    """Write `rows` to the shared folder, observing the SQL aggregates `metrics` in one pass."""
    spark = rows.sparkSession
    observation = Observation()
    folder = create_scratch_folder(spark, "corpus")
    _working_folders.get([]).append(folder)
    if metrics:
        rows = rows.observe(
            observation, *(F.expr(sql).alias(n) for n, sql in metrics.items())
        )
    with _use_write_conf(spark):
        rows.write.options(**_PARQUET_OPTIONS).parquet(folder.path)
    stored_df = spark.read.schema(rows.schema).parquet(folder.path)
    return StoredTable(stored_df, observation.get if metrics else {}, folder)


def store_result(compute: Callable[[], DataFrame]) -> StoredTable:
    """Store the result of `compute`, then delete the intermediate tables it stored."""
    folders: list[ManagedFolder] = []
    token = _working_folders.set(folders)
    try:
        result_df = compute()
    finally:
        _working_folders.reset(token)
    result_table = store(result_df)
    for folder in folders:
        folder.remove()
    return result_table


def create_local_table(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side `rows` that Spark reads without Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns to identify a row even when ids are null or duplicated."""
    inputs = []
    for name, dtype in rows.dtypes:
        is_hashable = "map<" not in dtype and "variant" not in dtype
        inputs += [
            column(name).isNull(),
            column(name) if is_hashable else F.to_json(column(name)),
        ]
    return F.xxhash64(*inputs)


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate `rows` into `(row_hash, row)`. The struct prevents column name collisions."""
    nested_df = rows.select(
        row_hash(rows).alias("row_hash"), F.struct("*").alias("row")
    )
    return nested_df.dropDuplicates(["row_hash"])


def flatten_row(nested_df: DataFrame, **updates: Column) -> DataFrame:
    """Flatten the `row` struct into columns, replacing or appending the columns in `updates`."""
    row = F.col("row")
    for name, value in updates.items():
        row = row.withField(name, value)
    return nested_df.select(F.inline(F.array(row)))


def flatten_row_with_text(
    nested_df: DataFrame, text: Column, **updates: Column
) -> DataFrame:
    """Apply `flatten_row` with a new `text`, recomputing `n_chars` if that column exists."""
    flat_df = flatten_row(nested_df, text=text, **updates)
    dtype = dict(flat_df.dtypes).get("n_chars")
    return (
        flat_df.withColumn("n_chars", F.length("text").cast(dtype))
        if dtype
        else flat_df
    )
