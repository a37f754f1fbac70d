"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam 2018).

Each shard has many virtual nodes on a hash ring. A key is assigned to the next node clockwise,
skipping nodes whose shard is full. All keys between two adjacent nodes (an *arc*) share a probe
sequence, so placement is planned from per-arc counts and rows get slots by their rank in the arc.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.llm.arrays import hash_arrays
from roompulse.llm.ranks import join_rank_ranges
from roompulse.llm.tables import (
    column,
    create_local_table,
    row_hash,
    store,
    flatten_row,
)


class HashRing:
    """Virtual nodes in clockwise order. A node's position does not depend on the other shards."""

    def __init__(self, shards: int, nodes_per_shard: int):
        owners, replicas = np.divmod(
            np.arange(shards * nodes_per_shard), nodes_per_shard
        )
        positions = hash_arrays(owners, replicas)
        ring_order = np.argsort(positions)
        self.positions = positions[ring_order]
        self.owners = owners[ring_order].tolist()

    def arc(self, key: Column) -> Column:
        """Return the index of the first node at or after the key's hash."""
        positions = self.positions

        def find_next_node(hashes: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(positions, hashes.to_numpy()) % len(positions)
            )

        return F.arrow_udf(find_next_node, "long")(
            F.shiftrightunsigned(F.xxhash64(key), 1)
        )


class SlotRange(NamedTuple):
    """A contiguous range of slots in one shard, assigned to keys from one arc."""

    arc: int
    first_rank: int
    places: int
    shard: int
    first_slot: int


def shard_capacities(num_rows: int, shards: int, slack: float) -> list[int]:
    """Return capacities that differ by at most one and sum to `1 + slack` times `num_rows`."""
    base_capacity, remainder = divmod(num_rows + int(num_rows * slack), shards)
    return [base_capacity + (shard < remainder) for shard in range(shards)]


def plan_shard_placement(
    arc_sizes: Mapping[int, int], owners: Sequence[int], capacities: Sequence[int]
) -> list[SlotRange]:
    """Allocate slot ranges for `arc_sizes[arc]` keys per arc, up to `capacities[shard]` per shard.

    An oversubscribed shard accepts the same fraction of each request, and the rest overflows along
    the ring. Every round but the last fills a shard, so an arc has at most one range per shard.
    """
    loads, ranges = [0] * len(capacities), []
    pending = [(arc, arc, count) for arc, count in sorted(arc_sizes.items())]
    while pending:
        requests_by_shard = defaultdict(list)
        for arc, node, count in pending:
            while loads[owners[node]] == capacities[owners[node]]:
                node = (node + 1) % len(owners)
            requests_by_shard[owners[node]].append((arc, node, count))
        pending = []
        for shard, requests in requests_by_shard.items():
            demand = sum(count for _, _, count in requests)
            for arc, node, count in requests:
                available = min(capacities[shard] - loads[shard], demand)
                quota = (2 * count * available + demand) // (2 * demand)
                if quota:
                    ranges.append(
                        SlotRange(
                            arc, arc_sizes[arc] - count, quota, shard, loads[shard]
                        )
                    )
                if quota < count:
                    pending.append((arc, node, count - quota))
                loads[shard] += quota
                demand -= count
    return ranges


def assign_shards(
    df: DataFrame,
    key_col: str,
    shards: int,
    slack: float = 0.0,
    nodes_per_shard: int = 256,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, both zero-based and contiguous.

    No shard exceeds the mean load by more than the fraction `slack`, rounded up to a whole row.
    With zero slack, loads differ by at most one. More slack means fewer rows are reassigned when
    shards or rows are added.

    All input columns are preserved, except that existing `shard` and `slot` columns are replaced.
    Null is a valid key. Rows that share a key, including duplicate rows, each take a slot and
    overflow like distinct keys. Empty input produces empty output.
    """
    if shards < 1 or slack < 0:
        raise ValueError("there must be a shard, and slack must not be negative")
    ring = HashRing(shards, nodes_per_shard)
    arc = ring.arc(column(key_col)).alias("arc")
    staged = store(
        df.select(F.struct("*").alias("row"), row_hash(df).alias("row_hash"), arc)
    )
    arc_sizes = dict(staged.rows.groupBy("arc").count().collect())
    ranges = plan_shard_placement(
        arc_sizes, ring.owners, shard_capacities(sum(arc_sizes.values()), shards, slack)
    )
    schema = ", ".join(f"{field} long" for field in SlotRange._fields)
    assigned_df = join_rank_ranges(
        staged.rows, "arc", create_local_table(df.sparkSession, ranges, schema)
    )
    return flatten_row(
        assigned_df, shard=F.col("shard").cast("int"), slot=F.expr("first_slot + place")
    )


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted slot range in each file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
