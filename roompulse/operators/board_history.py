"""Track leaderboard changes between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.clock import BATCH_SECONDS, duration
from roompulse.operators.ordering import number_rows
from roompulse.operators.snapshots import category_snapshots


def rank_changes(leaderboard: DataFrame) -> DataFrame:
    """Compare each category leaderboard after the first with the previous one, regardless of gaps."""
    snapshots = category_snapshots(leaderboard).selectExpr(
        "batch_ts", "list.name AS cates"
    )
    numbered = number_rows(snapshots, ["batch_ts"])
    paired = numbered.join(
        numbered.selectExpr("pos + 1 AS pos", "cates AS earlier"), "pos"
    )
    return (
        paired.withColumn("cate", F.explode(F.array_union("cates", "earlier")))
        .selectExpr(
            "batch_ts",
            "cate",
            "int(nullif(array_position(cates, cate), 0)) AS pos",
            "int(nullif(array_position(earlier, cate), 0)) AS prev_pos",
        )
        .selectExpr(
            "*",
            """CASE WHEN prev_pos IS NULL THEN 'entered'
                    WHEN pos IS NULL THEN 'left'
                    WHEN pos < prev_pos THEN 'up'
                    WHEN pos > prev_pos THEN 'down'
                    ELSE 'same' END AS movement""",
        )
    )


def host_streaks(
    leaderboard: DataFrame, batch_seconds: int = BATCH_SECONDS
) -> DataFrame:
    """Find streaks of consecutive batches in which a host is on a category's leaderboard.

    Each window partition holds at most a few rows per batch, regardless of the source data size.
    """
    host_window = Window.partitionBy("cate", "host").orderBy("batch_ts")
    gap = F.col("batch_ts") - F.lag("batch_ts").over(host_window)
    with_breaks = leaderboard.withColumn("is_break", gap > duration(batch_seconds))
    return (
        with_breaks.withColumn("streak", F.count_if("is_break").over(host_window))
        .groupBy("cate", "host", "streak")
        .agg(
            F.min("batch_ts").alias("first_ts"),
            F.max("batch_ts").alias("last_ts"),
            F.count_distinct("batch_ts").alias("batches"),
            F.min("pos").alias("best_pos"),
            F.max("hot").alias("peak_hot"),
        )
        .drop("streak")
    )
