"""Cluster near-duplicates from hash buckets without enumerating every pair in a bucket.

Near-duplicates share many buckets, and one cluster may hold a third of the corpus. Each bucket is
therefore merged into its leader's *neighbourhood*. Members are first compared near that leader,
and only the *outliers* left unconnected are then compared with the whole neighbourhood. Skipped
pairs are already connected, so the clusters match those of an all-pairs comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.graph.build import Graph
from roompulse.graph.components import connected_components
from roompulse.llm.tables import store
from roompulse.operators.skew import salted_lookup_join
from roompulse.session import shuffle_partitions


def with_summary(df: DataFrame, key: str, **aggregates: str) -> DataFrame:
    """Add per-group SQL `aggregates` to each row without moving a whole group to one task.

    The summary is stored first, so Spark can also split skewed keys that are too small to salt.
    """
    agg_exprs = (F.expr(sql).alias(name) for name, sql in aggregates.items())
    return salted_lookup_join(df, store(df.groupBy(key).agg(*agg_exprs)).rows, key)


def neighbourhoods(postings: DataFrame, rank: Column) -> DataFrame:
    """Return distinct `(leader, id)` pairs such that IDs sharing a `bucket` also share a leader.

    A bucket's leader is the member with the lowest `rank`.
    """
    leaders = postings.groupBy("bucket").agg(
        F.min(F.struct(rank, "id")).id.alias("leader"),
        F.expr("min(id) < max(id) AS shared"),
    )
    shared_buckets = store(leaders.filter("shared")).rows
    members = salted_lookup_join(
        postings.select("bucket", "id"), shared_buckets, "bucket"
    )
    return members.select("leader", "id").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Return `(id, component)` for every vertex in the stored `edges(src, dst)`."""
    graph = Graph(edges.selectExpr("src AS id").limit(0), edges)
    return store(connected_components(graph).select("id", "component")).rows


def merge_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Update `labels` with additional stored `edges` between components or unlabelled IDs."""
    if edges.isEmpty():
        return labels
    mapping = components(edges)
    remapped = salted_lookup_join(
        labels, mapping.toDF("component", "target"), "component", "left"
    )
    return store(
        mapping.union(
            remapped.selectExpr("id", "coalesce(target, component)")
        ).distinct()
    ).rows


def with_components(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each row's `component`, defaulting to its own `id` if it is missing from `labels`."""
    labelled = salted_lookup_join(df, labels, "id", "left")
    return labelled.withColumn("component", F.coalesce("component", "id"))


def flag_outliers(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the members of neighbourhoods that span several components, with their `component`.

    The `stray` column flags members outside the neighbourhood's largest component.
    """
    labelled = store(with_components(members, labels)).rows
    component_sizes = labelled.groupBy("leader", "component").count()
    largest = component_sizes.groupBy("leader").agg(
        F.max(F.struct("count", "component")).component.alias("largest"),
        F.expr("count(*) > 1 AS divided"),
    )
    multi_component = salted_lookup_join(
        labelled, store(largest.filter("divided")).rows, "leader"
    )
    return multi_component.select(
        *labelled.columns, F.expr("component <> largest AS stray")
    )


def num_parts_sql(load_sql: str) -> str:
    """Build SQL for a group's partition count, where `load_sql` is its size in small tiles.

    Each member is replicated to one tile per partition. To limit replication, large groups get
    partitions up to eight times as large before they get more of them.
    """
    return f"greatest(ceil({load_sql} / 8), least(ceil({load_sql}), 16))"


def assign_tiles(members: DataFrame) -> DataFrame:
    """Split each group into `parts` partitions and replicate members to the tiles of their `part`.

    A tile `(low, high)` compares two partitions, or one with itself, so each pair of members
    belongs to exactly one tile.
    """
    replicated = members.selectExpr(
        "*", "pmod(id, parts) part", "explode(sequence(0, parts - 1)) other"
    )
    tile_columns = {
        "low": F.least("part", "other"),
        "high": F.greatest("part", "other"),
    }
    return replicated.withColumns(tile_columns).drop("other", "parts")


def tile_pair_mask(tile: pa.Table) -> np.ndarray:
    """Return a symmetric mask of the row pairs that a tile from `assign_tiles` must compare."""
    side = tile["id" if tile["low"][0] == tile["high"][0] else "part"].to_numpy()
    return side[:, None] != side


def map_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    compare_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `compare_fn` to each tile.

    Tiles are small but expensive to compare, so an explicit repartition prevents Spark from
    coalescing their tasks.
    """
    repartitioned = tiles.repartition(shuffle_partitions(tiles.sparkSession), *keys)
    return repartitioned.groupBy(*keys).applyInArrow(compare_fn, schema)
