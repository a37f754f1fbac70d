"""Human-readable previews and reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.functions.heat import reported
from roompulse.operators.leaderboards import preview_totals


def print_preview(
    totals: DataFrame, emit: Callable[[str], None] = print, n: int = 1
) -> DataFrame:
    """Print `n` category totals per batch, one per line, and return those rows."""
    preview_df = preview_totals(totals, n)
    for row in sorted(preview_df.collect()):
        emit(f"{row.batch_ts:%Y-%m-%d %H:%M:%S} ({row.cate},{row.hot})")
    return preview_df.withColumn("hot", reported("hot"))


def write_rank_report(report: DataFrame, folder: str) -> None:
    """Write one line per vertex: `(id,rank)`, followed by the name if known.

    Reading the part files in filename order yields the vertices in `pos` order. Line breaks
    in names are replaced with spaces.
    """
    name = F.translate(F.coalesce("name", F.lit("")), "\r\n", "  ")
    line = F.concat(F.expr("concat('(', id, ',', rank, ')')"), name)
    report.orderBy("pos").select(line).write.text(folder)


def read_rank_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parse a rank report into `(id, rank, name)` rows. Missing names become empty strings."""
    id_text, rank_text, name = (
        F.regexp_extract("value", r"(?s)^\((-?\d+),([^)]+)\)(.*)", group)
        for group in (1, 2, 3)
    )
    return spark.read.text(folder).select(
        id_text.cast("bigint").alias("id"),
        rank_text.cast("double").alias("rank"),
        name.alias("name"),
    )
