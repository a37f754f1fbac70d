"""Per-batch leaderboards of categories and hosts.

Observations have the schema `(batch_ts, cate, name, hot)`, where only `name` is nullable. Batches
are processed independently, so the same code handles both live and archived data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.heat import sum_heat, reported
from roompulse.operators.ordering import (
    Order,
    number_runs,
    assign_range_slices,
    top_k,
    value_bucket,
)
from roompulse.scratch import materialize

BOARD_SIZE = 10

_BOARD_KEYS = ("batch_ts", "cate")


def _host_rank_order() -> Order:
    return [F.desc("hot"), "name"]


def category_heat(observations: DataFrame) -> DataFrame:
    """Return the observation count and exact sum of `hot` per batch and category."""
    return observations.groupBy(*_BOARD_KEYS).agg(
        F.count("*").alias("observations"), sum_heat("hot").alias("hot")
    )


def merge_totals(partial_totals: DataFrame) -> DataFrame:
    """Sum partial category totals within each batch."""
    return partial_totals.groupBy(*_BOARD_KEYS).agg(F.sum("hot").alias("hot"))


def top_categories(totals: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Return each batch's top `k` category totals, ranked in `pos` with ties broken by category.

    A total that overflows bigint keeps its correct rank, but its `hot` is null.
    """
    top = top_k(totals, ["batch_ts"], [F.desc("hot"), "cate"], k)
    return top.select("batch_ts", "pos", "cate", reported("hot"))


def preview_totals(totals: DataFrame, n: int = 1) -> DataFrame:
    """Return the totals of each batch's first `n` categories by name, as a liveness check."""
    return top_k(totals, ["batch_ts"], ["cate"], n).select("batch_ts", "cate", "hot")


def select_host_candidates(observations: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Select the distinct named observations that can affect a host leaderboard of size `k`.

    A row outranked by `k` distinct hosts cannot reach the leaderboard, regardless of other
    observations, so candidates from partial batches can safely be unioned. Only the top `k` hosts
    in each heat bucket (`band`) are kept.

    The input is scanned once and partially aggregated per host before the shuffle. This distributes
    even a heavily skewed category across all tasks, and each task emits only its local top hosts.
    """
    named = observations.filter("name IS NOT NULL")
    # Each set holds values from one bucket, so its size is bounded however often a host is observed.
    hosts = named.groupBy(*_BOARD_KEYS, value_bucket("hot").alias("band"), "name").agg(
        F.max("hot").alias("hot"), F.collect_set("hot").alias("readings")
    )
    top_per_bucket = top_k(hosts, [*_BOARD_KEYS, "band"], _host_rank_order(), k)
    return top_per_bucket.select(
        *_BOARD_KEYS, "band", "name", F.explode("readings").alias("hot")
    )


def _top_k_runs(entries: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    previous_name = F.lag("name").over(
        Window.partitionBy(*keys).orderBy(*_host_rank_order())
    )
    run_starts = entries.withColumn("previous", previous_name).filter(
        "NOT previous <=> name"
    )
    return top_k(run_starts, keys, _host_rank_order(), k)


def rank_candidates(candidates: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Build host leaderboards from the output of `select_host_candidates`.

    Heat buckets are contiguous ranges of the sort order. Each is first limited to `k` entries, so
    only those entries are shuffled to the task that ranks the category.
    """
    leaderboard = _top_k_runs(
        _top_k_runs(candidates, [*_BOARD_KEYS, "band"], k), _BOARD_KEYS, k
    )
    return leaderboard.select(*_BOARD_KEYS, "pos", F.col("name").alias("host"), "hot")


def top_hosts(
    observations: DataFrame, k: int = BOARD_SIZE, num_partitions: int | None = None
) -> DataFrame:
    """Return the top `k` host entries per batch and category as `(batch_ts, cate, pos, host, hot)`.

    Consecutive entries for the same host are deduplicated, so `a 9, a 8, b 7, a 6` becomes
    `a 9, b 7, a 6`.

    By default, each leaderboard is computed across all tasks and then merged, to handle skew. If all
    groups are known to be small, set `num_partitions` to partition by leaderboard in a single shuffle.
    """
    if num_partitions is None:
        return rank_candidates(select_host_candidates(observations, k), k)
    candidates = select_host_candidates(
        observations.repartition(num_partitions, *_BOARD_KEYS), k
    )
    # Each leaderboard is already in one partition, so rank it as a single bucket to save a sort.
    return rank_candidates(candidates.withColumn("band", F.lit(0)), k)


def rank_host_observations(
    observations: DataFrame, tiebreak_cols: Sequence[str] = ()
) -> DataFrame:
    """Rank named observations by descending heat within each batch and category, as `pos`.

    `board_pos` is the rank on the full host leaderboard, or null if the previous row has the same
    host. `tiebreak_cols` distinguish otherwise identical observations, so that many duplicates can
    be distributed across several tasks.
    """
    named = observations.filter("name IS NOT NULL").select(
        *_BOARD_KEYS, "name", "hot", *tiebreak_cols
    )
    # The sort samples its input first, so materialize it to avoid parsing everything twice.
    sliced = assign_range_slices(
        materialize(named), [*_BOARD_KEYS, *_host_rank_order(), *tiebreak_cols]
    )
    numbered = number_runs(sliced, _BOARD_KEYS, ["slice_pos"], "name")
    return numbered.selectExpr(
        *_BOARD_KEYS, "pos", "name", "hot", "IF(starts_run, run, NULL) board_pos"
    )


def collapse_adjacent_hosts(observations: DataFrame) -> DataFrame:
    """Return full host leaderboards, with no size limit, as `(batch_ts, cate, pos, host, hot)`."""
    entries = rank_host_observations(
        observations.select(*_BOARD_KEYS, "name", "hot").distinct()
    )
    return entries.filter("board_pos IS NOT NULL").selectExpr(
        *_BOARD_KEYS, "board_pos AS pos", "name AS host", "hot"
    )


def top_distinct_hosts(observations: DataFrame, k: int = BOARD_SIZE) -> DataFrame:
    """Return the top `k` distinct hosts per batch and category, ranked by peak heat."""
    hosts = (
        observations.filter("name IS NOT NULL")
        .groupBy(*_BOARD_KEYS, F.col("name").alias("host"))
        .agg(F.max("hot").alias("hot"), F.count("*").alias("observations"))
    )
    top = top_k(hosts, _BOARD_KEYS, [F.desc("hot"), "host"], k)
    return top.select(*_BOARD_KEYS, "pos", "host", "hot", "observations")


def top_deduplicated_categories(
    observations: DataFrame, k: int = BOARD_SIZE
) -> DataFrame:
    """Return the category leaderboard with hosts deduplicated, alongside the raw rank and total.

    Each host contributes its peak heat. Unnamed observations cannot be deduplicated, so all count.
    """
    hosts = observations.groupBy(*_BOARD_KEYS, "name").agg(
        F.max("hot").alias("peak"), sum_heat("hot").alias("summed")
    )
    totals = hosts.groupBy(*_BOARD_KEYS).agg(
        F.expr("sum(IF(name IS NULL, summed, peak)) AS hot"),
        F.sum("summed").alias("raw_hot"),
    )
    raw_rank_window = Window.partitionBy("batch_ts").orderBy(F.desc("raw_hot"), "cate")
    ranked = totals.withColumn("raw_pos", F.row_number().over(raw_rank_window))
    top = top_k(ranked, ["batch_ts"], [F.desc("hot"), "cate"], k)
    return top.select(
        "batch_ts", "pos", "cate", reported("hot"), "raw_pos", reported("raw_hot")
    )
