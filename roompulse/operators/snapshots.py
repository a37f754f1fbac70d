"""Convert leaderboards between flat rows and nested snapshot documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.clock import minute_label

PAGE_SIZE = 1_000


def _nest_entries(
    entries: DataFrame, keys: Sequence[Column | str], entry: Column
) -> DataFrame:
    """Collect each non-empty group's entries into a `list` column ordered by `pos`."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("pos", entry.alias("entry"))))
    return entries.groupBy(*keys).agg(sorted_entries["entry"].alias("list"))


def category_snapshots(leaderboard: DataFrame) -> DataFrame:
    """Build one `{timeStamp, list: [{name, hot}]}` document per non-empty batch."""
    nested = _nest_entries(
        leaderboard, ["batch_ts"], F.struct(F.col("cate").alias("name"), "hot")
    )
    return nested.select(
        "batch_ts", minute_label("batch_ts").alias("timeStamp"), "list"
    )


def host_snapshots(leaderboard: DataFrame) -> DataFrame:
    """Build one `{time, list: [{host, hot}]}` document per batch and category."""
    nested = _nest_entries(leaderboard, ["batch_ts", "cate"], F.struct("host", "hot"))
    return nested.select(
        "batch_ts", "cate", minute_label("batch_ts").alias("time"), "list"
    )


def host_pages(ranked_hosts: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Paginate full host rankings into documents of up to `page_size` entries to bound their size."""
    page = F.expr(f"(pos - 1) DIV {page_size} + 1").alias("page")
    return _nest_entries(
        ranked_hosts, ["batch_ts", "cate", page], F.struct("name", "hot")
    )


def _explode_entries(snapshots: DataFrame, *columns: str) -> DataFrame:
    exploded = snapshots.select("*", F.posexplode("list").alias("index", "entry"))
    return exploded.selectExpr(*columns, "index + 1 AS pos", "entry.*")


def category_entries(snapshots: DataFrame) -> DataFrame:
    """Flatten category snapshots into `(batch_ts, time_label, pos, name, hot)` rows."""
    return _explode_entries(snapshots, "batch_ts", "timeStamp AS time_label")


def host_entries(snapshots: DataFrame) -> DataFrame:
    """Flatten host snapshots into `(batch_ts, cate, time_label, pos, host, hot)` rows."""
    return _explode_entries(snapshots, "batch_ts", "cate", "time AS time_label")
