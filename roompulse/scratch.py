"""Intermediate tables in the cluster's shared checkpoint folder.

Writing a result and reading it back truncates its lineage, protects against executor loss and
gives the optimizer accurate size statistics, so only tables known to be small are broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roompulse.storage import ManagedFolder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], ManagedFolder] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roompulse-"))
    return sc.getCheckpointDir()


def _application_key(spark: SparkSession) -> tuple[str, str]:
    return spark.sparkContext.applicationId, shared_folder(spark)


def create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    """Allocate a unique folder under the checkpoint folder, deleted when the application exits."""
    app_key = _application_key(spark)
    if app_key not in _application_folders:
        folder = ManagedFolder(spark, shared_folder(spark), "roompulse")
        folder.remove_on_exit()
        _application_folders[app_key] = folder
    return ManagedFolder(spark, _application_folders[app_key].path, label)


def release_scratch(spark: SparkSession) -> None:
    """Free this application's scratch space early. Results computed so far become unreadable."""
    folder = _application_folders.pop(_application_key(spark), None)
    if folder:
        folder.remove()


def _write(
    rows: DataFrame, path: str, figures: dict[str, str]
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    if figures:
        rows = rows.observe(
            observation, *(F.expr(sql).alias(name) for name, sql in figures.items())
        )
    rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df, observation.get if figures else {}


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it."""
    return materialize_with_metrics(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **figures: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and evaluate the SQL aggregates in `figures` in the same pass."""
    return _write(rows, create_scratch_folder(rows.sparkSession, "table").path, figures)


class LoopState:
    """Checkpointed state of an iterative algorithm. Only the latest checkpoint is retained."""

    def __init__(self) -> None:
        self._folder: ManagedFolder | None = None

    def save(self, rows: DataFrame, **figures: str) -> tuple[DataFrame, dict[str, Any]]:
        """Like `materialize_with_metrics`, but the previously saved table becomes unreadable."""
        previous_folder, self._folder = self._folder, create_scratch_folder(
            rows.sparkSession, "state"
        )
        result = _write(rows, self._folder.path, figures)
        if previous_folder:
            previous_folder.remove()
        return result

    def free(self) -> None:
        """Delete the current checkpoint. The last saved table becomes unreadable."""
        if self._folder:
            self._folder.remove()
        self._folder = None


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, have Spark delete shuffle files as soon as each write completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
