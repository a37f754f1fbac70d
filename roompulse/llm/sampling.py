"""Bounded sampling of labelled rows for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, size: int) -> DataFrame:
    """Return up to `size` distinct rows with the smallest hashes, ordered by hash.

    A plain top-k would fetch `size` rows from every task. To avoid that, `df` is counted first and
    pre-filtered to roughly twice the sample size.
    """
    df, row_hash = df.distinct(), F.xxhash64(*df.columns)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)
