"""Sliding-window and day-to-date category leaderboards, built from per-batch totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import BATCH_SECONDS, HOUR, duration
from roompulse.functions.heat import reported
from roompulse.operators.leaderboards import BOARD_SIZE, merge_totals
from roompulse.operators.ordering import top_k


def distinct_batches(df: DataFrame) -> DataFrame:
    """Collect the distinct `batch_ts` values into a local DataFrame that needs no job to read.

    The result has at most one row per batch interval.
    """
    batches = df.select("batch_ts").distinct()
    return df.sparkSession.createDataFrame(batches.toArrow(), batches.schema)


def _explode_batch_range(
    df: DataFrame, before: int, after: int, batch_seconds: int
) -> DataFrame:
    batch_ts = F.col("batch_ts")
    start = batch_ts - duration(before * batch_seconds)
    end = batch_ts + duration(after * batch_seconds)
    return df.withColumn(
        "batch_ts", F.explode(F.sequence(start, end, duration(batch_seconds)))
    )


def expand_batch_range(
    batches: DataFrame, before: int, after: int, batch_seconds: int
) -> DataFrame:
    """Return the distinct `batch_ts` values within `[-before, +after]` intervals of any batch."""
    return distinct_batches(_explode_batch_range(batches, before, after, batch_seconds))


def _first_batch_per_day(batches: DataFrame) -> DataFrame:
    by_date = batches.groupBy(F.expr("date(batch_ts) AS date"))
    return by_date.agg(F.min("batch_ts").alias("batch_ts"))


def batches_to_end_of_day(batches: DataFrame, batch_seconds: int) -> DataFrame:
    """Generate every `batch_ts` from each date's first batch in `batches` to the end of that day."""
    candidates = _explode_batch_range(
        _first_batch_per_day(batches), 0, 24 * HOUR // batch_seconds, batch_seconds
    )
    return distinct_batches(candidates.filter("date(batch_ts) = date"))


def sliding_totals(
    totals: DataFrame, length: int, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Sum category totals over a sliding window of `length` batches ending at each `batch_ts`."""
    return merge_totals(_explode_batch_range(totals, 0, length - 1, batch_seconds))


def day_totals(totals: DataFrame) -> DataFrame:
    """Return daily totals per category, keyed by the category's first `batch_ts` of the day."""
    grouped = totals.groupBy(F.expr("date(batch_ts) AS date"), "cate")
    daily_totals = grouped.agg(
        F.min("batch_ts").alias("batch_ts"), F.sum("hot").alias("hot")
    )
    return daily_totals.select("batch_ts", "cate", "hot")


def day_to_date_totals(
    daily_totals: DataFrame,
    recent_totals: DataFrame,
    batch_seconds: int = BATCH_SECONDS,
) -> DataFrame:
    """Return each category's day-to-date `hot` and its `batch_hot` for every recent batch.

    `daily_totals` holds the current `day_totals`, and `recent_totals` the totals of each day's
    latest batches. Their difference gives the opening totals, so earlier batches are not read.
    If a category is missing from a batch, its running total is forward-filled.
    """
    first_batches = _first_batch_per_day(recent_totals).toDF("date", "start")
    opening_totals = day_totals(
        daily_totals.union(recent_totals.selectExpr("batch_ts", "cate", "-hot"))
    )
    opening_with_start, recent_with_start = (
        df.withColumn("date", F.expr("date(batch_ts)")).join(first_batches, "date")
        for df in (opening_totals, recent_totals)
    )
    totals = opening_with_start.filter("batch_ts < start").union(recent_with_start)

    window = Window.partitionBy("date", "cate").orderBy("batch_ts")
    step = duration(batch_seconds)
    last_batch_ts = F.max("batch_ts").over(Window.partitionBy("date"))
    return (
        totals.select(
            "cate",
            F.struct("batch_ts", "hot").alias("latest"),
            F.sum("hot").over(window).alias("hot"),
            F.greatest("batch_ts", "start").alias("since"),
            F.coalesce(F.lead("batch_ts").over(window) - step, last_batch_ts).alias(
                "until"
            ),
        )
        .filter("since <= until")
        .withColumn("batch_ts", F.explode(F.sequence("since", "until", step)))
        .join(recent_totals, "batch_ts", "left_semi")
        .selectExpr(
            "batch_ts",
            "cate",
            "hot",
            "IF(latest.batch_ts = batch_ts, latest.hot, 0) batch_hot",
        )
    )


def day_boards(running_totals: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Return the top `k` categories per batch from `day_to_date_totals`."""
    top_categories = top_k(running_totals, ["batch_ts"], [F.desc("hot"), "cate"], k)
    return top_categories.select(
        "batch_ts",
        "pos",
        "cate",
        reported("hot").alias("day_hot"),
        reported("batch_hot"),
    )
