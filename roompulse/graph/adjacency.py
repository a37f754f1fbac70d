"""Pre-partitioned, cached edges for the repeated joins in iterative graph algorithms."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from roompulse.operators.skew import KeySalter
from roompulse.scratch import materialize_with_metrics
from roompulse.session import shuffle_partitions

# Iterations chained into one query plan between checkpoints. A higher value reduces writes
# but increases planning time and may run extra iterations after convergence.
STEPS_PER_CHECKPOINT = 4

_MIN_PARTITION_EDGES = 25_000
_MAX_PARTITION_EDGES = 20_000_000


def _partitions_for(num_edges: int, configured_partitions: int) -> int:
    """Return the configured partition count, adjusted to avoid tiny or oversized partitions."""
    capped_partitions = min(
        configured_partitions, num_edges // _MIN_PARTITION_EDGES + 1
    )
    return max(capped_partitions, math.ceil(num_edges / _MAX_PARTITION_EDGES))


class Adjacency:
    """Distinct `edges(src, dst, ...)`, partitioned and sorted by source once and then cached.

    Each iteration shuffles vertex state and aggregated messages, never the edges. Skewed sources
    are salted across several partitions. A lost cache block is recomputed from the materialized
    `edges` table. Use as a context manager, which unpersists the cache on exit.
    """

    def __init__(self, edges: DataFrame):
        self.edges, metrics = materialize_with_metrics(edges, size="count(*)")
        self.size = metrics["size"]
        self._salt = KeySalter.of(self.edges, "src")
        self._keys = ["src", *self._salt.columns]
        num_partitions = _partitions_for(
            self.size, shuffle_partitions(edges.sparkSession)
        )
        partitioned_edges = self._salt.scatter(self.edges).repartition(
            num_partitions, *self._keys
        )
        self._by_source = partitioned_edges.sortWithinPartitions(*self._keys)

    def __enter__(self) -> Adjacency:
        self._by_source.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._by_source.unpersist()

    def send(self, state: DataFrame) -> DataFrame:
        """Send each row of `state` as a message along the outgoing edges of its `id`.

        In the result, `id` is the receiver and `src` is the sender. Edge columns are included.
        """
        senders = self._salt.replicate(state.withColumnRenamed("id", "src"))
        messages = self._by_source.join(senders, self._keys).drop(*self._salt.columns)
        return messages.withColumnRenamed("dst", "id")
