"""Scalable ranking within groups, and range joins on the resulting ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.operators.ordering import running_totals
from roompulse.session import shuffle_partitions


def with_running_offset(df: DataFrame, group_col: str, amount: Column) -> DataFrame:
    """Add `ahead`, the exclusive prefix sum of `amount` per `group_col`, which must be non-null.

    Rows are ordered by `row_hash`. Its leading bits split each group into even slices, so no task
    sorts an entire group. The result does not depend on the number of slices.
    """
    bits = shuffle_partitions(df.sparkSession).bit_length() + 1
    sliced_df = df.withColumns(
        {"slice": F.shiftright("row_hash", 64 - bits), "amount": amount}
    )
    totals_df = running_totals(sliced_df, [group_col], ["row_hash"], "amount")
    return totals_df.select(*df.columns, F.expr("amount_upto - amount AS ahead"))


def join_rank_ranges(df: DataFrame, group_col: str, ranges: DataFrame) -> DataFrame:
    """Join each row to the range containing its rank in its group, adding its offset as `place`.

    `ranges` must contain the group column, `first_rank` and `places`. It is broadcast, so the
    caller must ensure that its size is bounded.
    """
    ranked_df = with_running_offset(df, group_col, F.lit(1)).join(
        F.broadcast(ranges), group_col
    )
    offsets_df = ranked_df.withColumn("place", F.expr("ahead - first_rank"))
    return offsets_df.filter("place >= 0 AND place < places")
