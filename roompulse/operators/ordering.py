"""Ranks, running totals and consecutive runs within groups of any size.

A standard window sorts a whole group in one task. This module splits each group into *slices*:
contiguous ranges of its sort order, identified by an ascending `slice` column. Windows run within
each slice, and results are combined using one summary row per slice. Group keys must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roompulse.operators.skew import KeySalter, transform_by_group_size
from roompulse.scratch import materialize

Order = Sequence[Column | str]

BUCKET_WIDTH = 2**16


def top_k(df: DataFrame, keys: Sequence[str], order_by: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based row number in `pos`.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark also applies the limit
    before the shuffle, so each task emits at most `k` rows per group regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("pos", position).filter(F.col("pos") <= k)


def value_bucket(value_col: str) -> Column:
    """Bucket the integer `value_col` into ranges of `BUCKET_WIDTH` values, for use as a slice ID."""
    return F.shiftright(value_col, BUCKET_WIDTH.bit_length() - 1)


def assign_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition `df` into evenly sized slices by `order_by`, which should be unique per row.

    Adds `slice` and the row's position within it, `slice_pos`. Partition boundaries are sampled and
    non-deterministic, so the result is materialized.
    """
    # The lower 33 bits of the generated ID hold the row index within the partition.
    position = F.monotonically_increasing_id() % 2**33 + 1
    columns = {"slice": F.spark_partition_id(), "slice_pos": position}
    return materialize(df.orderBy(*order_by).withColumns(columns))


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add a global 1-based row number, `pos`. Only one count per shuffle partition is collected."""
    sliced = assign_range_slices(df, order_by)
    sizes = dict(sliced.groupBy("slice").count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    position = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[slice] + slice_pos"
    )
    return sliced.select(position.alias("pos"), *df.columns)


def running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Order, *value_cols: str
) -> DataFrame:
    """Add a cumulative sum and a group total for each column in `value_cols`.

    `df` must have a `slice` column. The new columns are named `<column>_upto` and `<column>_total`.
    """
    frame = (Window.unboundedPreceding, Window.currentRow)
    group_window = Window.partitionBy(*keys)
    cross_slice_window = group_window.orderBy("slice").rowsBetween(*frame)
    slice_window = (
        Window.partitionBy(*keys, "slice").orderBy(*order_by).rowsBetween(*frame)
    )

    slice_totals = df.groupBy(*keys, "slice").agg(
        *(F.sum(c).alias(c) for c in value_cols)
    )
    offsets = slice_totals.select(
        *keys,
        "slice",
        *(
            (F.sum(c).over(cross_slice_window) - F.col(c)).alias(f"{c}_carried")
            for c in value_cols
        ),
        *(F.sum(c).over(group_window).alias(f"{c}_total") for c in value_cols),
    )
    return df.join(offsets, [*keys, "slice"]).select(
        *df.columns,
        *(
            (F.col(f"{c}_carried") + F.sum(c).over(slice_window)).alias(f"{c}_upto")
            for c in value_cols
        ),
        *(f"{c}_total" for c in value_cols),
    )


def percent_ranks(df: DataFrame, **value_exprs: Column) -> DataFrame:
    """Add a column per entry in `value_exprs` with the fraction of rows that have a smaller value.

    Expects distinct rows and integer values. Ranking uses a histogram, so ties do not cause skew.
    """
    names = list(value_exprs)
    unpivoted = materialize(
        df.withColumns(value_exprs).unpivot(df.columns, names, "_scale", "_value")
    )
    histogram = unpivoted.groupBy("_scale", "_value").count()
    sliced = histogram.withColumn("slice", F.floor(F.col("_value") / BUCKET_WIDTH))
    value_ranks = running_totals(sliced, ["_scale"], ["_value"], "count").selectExpr(
        "_scale", "_value", "(count_upto - count) / count_total AS _fraction"
    )
    ranked = KeySalter.of(unpivoted, "_value").join(
        unpivoted, value_ranks, also_on=["_scale"]
    )
    fractions = (
        F.expr(f"max(IF(_scale = '{name}', _fraction, NULL)) AS {name}")
        for name in names
    )
    return ranked.groupBy(df.columns).agg(*fractions)


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Order, value_col: str
) -> DataFrame:
    """Number each group's runs of consecutive rows with the same non-null `value_col`.

    `df` must have a `slice` column. Adds the row number `pos` and run number `run` (both 1-based),
    the `previous` row's value, and a `starts_run` flag.
    """
    slice_window = Window.partitionBy(*keys, "slice").orderBy(*order_by)
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")

    local_runs = df.withColumns(
        {
            "local_pos": F.row_number().over(slice_window),
            "local_previous": F.lag(value_col).over(slice_window),
        }
    ).withColumn(
        "local_changes",
        F.count_if(F.col(value_col) != F.col("local_previous")).over(slice_window),
    )
    slice_stats = (
        local_runs.groupBy(*keys, "slice")
        .agg(
            F.count("*").alias("length"),
            F.max("local_changes").alias("changes"),
            F.min_by(value_col, "local_pos").alias("opening"),
            F.max_by(value_col, "local_pos").alias("closing"),
        )
        .withColumn("carried_value", F.lag("closing").over(cross_slice_window))
    )
    new_runs = F.expr("changes + int(NOT opening <=> carried_value)")
    offsets = slice_stats.select(
        *keys,
        "slice",
        "carried_value",
        (F.sum("length").over(cross_slice_window) - F.col("length")).alias(
            "carried_rows"
        ),
        (F.sum(new_runs).over(cross_slice_window) - F.col("changes")).alias(
            "opening_run"
        ),
    )
    previous_value = F.coalesce("local_previous", "carried_value")
    return local_runs.join(offsets, [*keys, "slice"]).select(
        *df.columns,
        F.expr("carried_rows + local_pos AS pos"),
        F.expr("opening_run + local_changes AS run"),
        previous_value.alias("previous"),
        (~previous_value.eqNullSafe(F.col(value_col))).alias("starts_run"),
    )


def histogram_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact median of the integer `value_col` per `key` using a sliced histogram.

    Returns `(key, size, low, high, median)`; `low` and `high` are the two middle values. Spark's
    built-in `median` would hold all of a key's distinct values in a single task's memory.
    """
    histogram = (
        df.groupBy(key, value_col).count().withColumn("slice", value_bucket(value_col))
    )
    return (
        running_totals(histogram, [key], [value_col], "count")
        .filter(
            "2 * count_upto >= count_total AND 2 * (count_upto - count) <= count_total"
        )
        .groupBy(key)
        .agg(
            F.max("count_total").alias("size"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
        .withColumn("median", F.expr("low / 2 + high / 2"))
    )


def medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Return `(key, median)` for the non-null integer `value_col`; only skewed keys use a histogram."""
    return transform_by_group_size(
        df.select(key, value_col),
        key,
        small=lambda groups: groups.groupBy(key).agg(
            F.median(value_col).alias("median")
        ),
        large=lambda groups: histogram_medians(groups, key, value_col),
    )
