"""Category summaries whose size does not grow with the number of observations."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roompulse.functions.heat import sum_heat, reported
from roompulse.operators.ordering import top_k

# 2**14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
HOST_SKETCH_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000


def _group_by_category_day(history: DataFrame, required_column: str):
    observations = history.dropna(subset=["cate", "crawled_at", required_column])
    return observations.groupBy(
        "cate", F.col("crawled_at").cast("date").alias("crawl_date")
    )


def daily_host_sketches(history: DataFrame) -> DataFrame:
    """Count named `observations` and build a mergeable HLL sketch of `hosts` per category and day."""
    # Hash names first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("name"), HOST_SKETCH_BITS)
    return _group_by_category_day(history, "name").agg(
        F.count("*").alias("observations"), sketch.alias("hosts")
    )


def host_estimates(sketches: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct host counts using only `daily_host_sketches`."""
    cumulative_sketch = F.hll_union_agg("hosts").over(
        Window.partitionBy("cate").orderBy("crawl_date")
    )
    return sketches.select(
        "cate",
        "crawl_date",
        "observations",
        F.hll_sketch_estimate("hosts").alias("day_hosts"),
        F.hll_sketch_estimate(cumulative_sketch).alias("hosts_to_date"),
    )


def heat_quantiles(history: DataFrame) -> DataFrame:
    """Compute exact min and max heat and approximate p50, p90 and p99 per category and day."""
    quantiles = F.percentile_approx("hot", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return _group_by_category_day(history, "hot").agg(
        F.count("*").alias("observations"),
        F.min("hot").alias("min_hot"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(["p50", "p90", "p99"])
        ),
        F.max("hot").alias("max_hot"),
    )


def heavy_hitter_hosts(history: DataFrame, min_percent: int = 1) -> DataFrame:
    """Return the hosts with at least `min_percent` percent of their category's positive heat.

    The sums use map-side aggregation, so the result is exact without a sketch. At most
    `100 / min_percent` hosts per category can qualify, and only those are joined to its total.
    """
    host_totals = (
        history.dropna(subset=["cate", "name"])
        .filter("hot > 0")
        .groupBy("cate", F.col("name").alias("host"))
        .agg(sum_heat("hot").alias("host_hot"))
    )
    category_totals = host_totals.groupBy("cate").agg(
        F.sum("host_hot").alias("cate_hot")
    )
    candidates = top_k(
        host_totals,
        ["cate"],
        [F.desc("host_hot"), "host"],
        math.ceil(100 / min_percent),
    )
    meets_threshold = f"host_hot * 100BD >= cate_hot * {min_percent}BD"
    heavy_hitters = candidates.join(category_totals, "cate").filter(meets_threshold)
    return heavy_hitters.select(
        "cate", "host", reported("host_hot"), reported("cate_hot")
    )
