"""Parse raw crawl text into typed observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.functions.clock import BATCH_SECONDS, batch_time
from roompulse.functions.parsing import is_blank, parse_line_fields
from roompulse.session import ensure_parallelism

FIELDS = ("cate", "name", "hot")
REJECT_REASONS = ("malformed", "no_cate", "bad_hot")
STATUSES = ("blank", *REJECT_REASONS, "valid")


def split_lines(df: DataFrame, column: str = "line") -> DataFrame:
    """Split `column` into one row per non-blank line, for sources that deliver whole files or messages."""
    return df.withColumn(column, F.explode(F.split(column, r"\r?\n"))).filter(
        ~is_blank(column)
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a validation `status` to each `line`, plus `cate`, `name` and `hot` for valid lines.

    The first matching status applies: `blank`, `malformed` (not exactly one JSON object),
    `no_cate`, `bad_hot` (no usable number), then `valid`. The `name` field is optional.
    """
    parsed = ensure_parallelism(lines).select("*", parse_line_fields("line"))
    status = (
        F.when(
            ~F.col("is_object"),
            F.when(is_blank("line"), "blank").otherwise("malformed"),
        )
        .when(F.isnull("cate"), "no_cate")
        .when(F.isnull("hot"), "bad_hot")
        .otherwise("valid")
    )
    field_exprs = (
        f"IF(status = 'valid', {field}, NULL) AS {field}" for field in FIELDS
    )
    return parsed.withColumn("status", status).selectExpr(
        *lines.columns, "status", *field_exprs
    )


def drop_valid_text(classified: DataFrame) -> DataFrame:
    """Null out the raw text of valid lines so the result is cheap to cache."""
    return classified.withColumn("line", F.expr("IF(status = 'valid', NULL, line)"))


def valid_lines(classified: DataFrame) -> DataFrame:
    """Filter classified lines to valid observations."""
    return classified.filter("status = 'valid'").drop("status", "line")


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Return the raw lines to quarantine with their rejection `reason`, excluding blank lines."""
    rejected = classified.filter(F.col("status").isin(*REJECT_REASONS))
    return rejected.drop(*FIELDS).withColumnRenamed("status", "reason")


def assign_batches(df: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Add `batch_ts`, the end of the interval in which the row arrived."""
    return df.withColumn("batch_ts", batch_time("arrived_at", batch_seconds))


def parse_observations(
    lines: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Parse valid `lines` into `cate`, `name` and `hot`, and add `batch_ts`."""
    return assign_batches(valid_lines(classify_lines(lines)), batch_seconds)
