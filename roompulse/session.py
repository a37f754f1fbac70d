"""Spark session setup, size estimation and parallelism tuning."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column costs more than planning a graph iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_MIN_SCAN_SPLIT_BYTES = 4 * 2**20


def build_session(
    name: str = "roompulse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName(name).config(
        map=DEFAULT_SETTINGS | dict(settings or {})
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    # Default to RocksDB to keep streaming state (one row per room or host) off the JVM heap.
    if not spark.sparkContext.getConf().contains(_STATE_STORE_SETTING):
        spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job.

    Use it only for performance tuning; results must not depend on it.
    """
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition `df` if it is too small to use every core. Call before expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or estimated_bytes(df) >= num_cores * _MIN_SCAN_SPLIT_BYTES:
        return df
    return df.repartition(num_cores)


def session_sized_for(df: DataFrame) -> SparkSession:
    """Return the session of `df`, or a copy with fewer shuffle partitions if `df` is small.

    AQE coalesces partitions for batch queries, but not for streaming state or cached DataFrames.
    """
    spark = df.sparkSession
    estimated_splits = estimated_bytes(df) // _MIN_SCAN_SPLIT_BYTES
    num_partitions = max(estimated_splits, spark.sparkContext.defaultParallelism)
    if num_partitions >= shuffle_partitions(spark):
        return spark
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    new_session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return new_session
