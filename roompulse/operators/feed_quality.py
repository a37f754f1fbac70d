"""Data quality checks for the crawl feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.functions.ids import set_fingerprint
from roompulse.operators.observations import STATUSES, assign_batches, classify_lines
from roompulse.operators.ordering import running_totals, value_bucket
from roompulse.operators.skew import salted_lookup_join, with_group_aggregates
from roompulse.scratch import materialize, materialize_with_metrics


def batch_quality(lines: DataFrame) -> DataFrame:
    """Count each batch's files, lines by status, and valid lines that are unnamed or duplicates."""
    batched = assign_batches(lines)
    file_counts = batched.groupBy("batch_ts").agg(
        F.count_distinct("file_id").alias("files")
    )
    # Compare lines by SHA-256 digest to shuffle only 32 bytes per line.
    digest = "IF(status = 'valid', unhex(sha2(line, 256)), NULL)"
    line_counts = (
        classify_lines(batched)
        .groupBy("batch_ts")
        .agg(
            F.count("*").alias("total_lines"),
            *(
                F.expr(f"count_if(status = '{status}')").alias(status)
                for status in STATUSES
            ),
            F.expr("count_if(status = 'valid' AND name IS NULL) AS nameless"),
            F.expr(f"count_if(status = 'valid') - count(DISTINCT {digest}) AS repeats"),
        )
    )
    return file_counts.join(line_counts, "batch_ts")


def _summarize_files(lines: DataFrame, position_col: str) -> DataFrame:
    return lines.groupBy("file_id").agg(
        F.count("*").alias("total_lines"),
        F.min("arrived_at").alias("arrived_at"),
        set_fingerprint(position_col, "line").alias("content"),
        F.expr(
            f"min({position_col}) <> 1 OR max({position_col}) <> count(*) AS has_gaps"
        ),
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Return each file's line count, arrival time and order-sensitive fingerprint, `content`.

    Files with lines numbered 1, 2, 3, ... take one pass and shuffle no text. Others are renumbered first.
    """
    files, metrics = materialize_with_metrics(
        _summarize_files(lines, "line_no"), gaps="count_if(has_gaps)"
    )
    if metrics["gaps"]:
        lines_to_renumber = salted_lookup_join(
            lines, files.filter("has_gaps").select("file_id"), "file_id"
        )
        sliced = lines_to_renumber.withColumns(
            {"slice": value_bucket("line_no"), "lines": F.lit(1)}
        )
        renumbered = running_totals(sliced, ["file_id"], ["line_no"], "lines")
        recomputed = _summarize_files(renumbered, "lines_upto")
        files = materialize(files.filter("NOT has_gaps").unionByName(recomputed))
    return files.drop("has_gaps")


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find duplicate files and pair each with the earliest file that has the same content."""
    files = with_group_aggregates(
        file_fingerprints(lines), "content", original="min(struct(arrived_at, file_id))"
    )
    return files.filter("file_id <> original.file_id").selectExpr(
        "file_id",
        "original.file_id AS original_id",
        "total_lines",
        "arrived_at",
        "original.arrived_at AS original_arrived_at",
    )
