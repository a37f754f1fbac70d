"""Mix sources to target weights, in blocks of a fixed number of words.

Each source's documents are concatenated and split into blocks. Every output shard samples its
per-source slot counts from a multinomial. A source's n-th slot holds the n-th block of a
pseudorandom permutation, with a new permutation for each epoch over the source, and blocks are
joined to slots by index. No block is repeated until all others from its source have been used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.binding import let
from roompulse.llm.arrays import hash_arrays
from roompulse.llm.ranks import with_running_offset
from roompulse.llm.tables import (
    distinct_rows,
    create_local_table,
    row_hash,
    store,
    flatten_row_with_text,
)
from roompulse.llm.text import WORD_PATTERN, words
from roompulse.session import shuffle_partitions

# The plan has one row per source and shard. Exceeding this limit raises; sources are never dropped.
MAX_SOURCES = 100_000

_SLOTS_PER_TASK_ROW = 50_000
_FEISTEL_ROUNDS = 4
_WHITE_SPACE = " \t\n\x0b\f\r"

WeightFunction = Callable[[list[str | None]], Sequence[float]]


def capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: Fraction, max_epochs: int
) -> list[Fraction]:
    """Allocate `total` by weight, redistributing any excess over `max_epochs` * source size."""
    shares = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(shares)
    active_sources = (source for source, share in enumerate(shares) if share)
    for source in sorted(
        active_sources, key=lambda source: sizes[source] / shares[source]
    ):
        targets[source] = min(
            total * shares[source] / remaining_weight, max_epochs * sizes[source]
        )
        total = total - targets[source]
        remaining_weight = remaining_weight - shares[source]
    return targets


def _slots_needed(target_words: int, size: int, block_words: int) -> int:
    full_epochs, remainder = divmod(target_words, max(size, 1))
    return full_epochs * -(-size // block_words) + -(-remainder // block_words)


def draw_counts(quotas: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """Sample a matrix of slot counts, with a row per evenly sized shard and a column per source.

    Counts come from a multinomial weighted by the remaining `quotas`. Draws that exceed a quota are
    resampled, so counts vary between shards but sum exactly to the quotas.
    """
    rng = np.random.default_rng(seed)
    remaining = np.array(quotas, np.int64)
    counts = np.zeros((shards, len(remaining)), np.int64)
    for shard in range(shards):
        free_slots = -(-remaining.sum() // (shards - shard))
        while free_slots:
            drawn = np.minimum(
                rng.multinomial(free_slots, remaining / remaining.sum()), remaining
            )
            counts[shard] += drawn
            remaining = remaining - drawn
            free_slots = free_slots - drawn.sum()
    return counts


def permute(indexes: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """Map `indexes` through pseudorandom permutations of `range(size)`, selected by `keys`.

    Uses a Feistel network over the next power of four, with cycle walking for results that fall
    outside the range. Input indexes that are already out of range are returned unchanged.
    """
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    keys = np.broadcast_to(keys, indexes.shape)
    result = indexes.copy()
    pending = np.flatnonzero(indexes < size)
    while len(pending):
        high = result[pending] >> half_bits
        low = result[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            high, low = low, high ^ (
                hash_arrays(keys[pending], round_index, low) & mask
            )
        result[pending] = high << half_bits | low
        pending = pending[result[pending] >= size]
    return result


def _slot_runs(counts: np.ndarray) -> list[tuple[int, ...]]:
    """Return `(shard, shard_slots, first_slot, stream, first_draw, slots)` per nonzero count."""
    shard, stream = np.nonzero(counts)
    first_slot, first_draw = (
        (counts.cumsum(axis) - counts)[shard, stream] for axis in (1, 0)
    )
    shard_slots = counts.sum(axis=1)[shard]
    columns = shard, shard_slots, first_slot, stream, first_draw, counts[shard, stream]
    return list(zip(*(column.tolist() for column in columns)))


def _fill_slots(runs: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Assign a block to each slot, returning `(shard, slot, stream, epoch, block, filled)`.

    `filled` is the number of words used from the block. A source's partial block comes last in each
    epoch, and its final slot is truncated to match the target.
    """

    def assign_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (row for batch in batches for row in batch.to_pylist()):
            offsets = np.arange(
                run["skip"], min(run["skip"] + _SLOTS_PER_TASK_ROW, run["slots"])
            )
            size = run["source_size"]
            epoch, index = np.divmod(
                run["first_draw"] + offsets, -(-size // block_words)
            )
            epoch_words = np.minimum(size, run["wanted"] - epoch * size)
            shard_key = hash_arrays(seed, run["shard"])
            epoch_keys = hash_arrays(seed, run["stream"], epoch)
            yield pa.record_batch(
                {
                    "shard": np.full(len(offsets), run["shard"], np.int32),
                    "slot": permute(
                        run["first_slot"] + offsets, run["shard_slots"], shard_key
                    ),
                    "stream": np.full(len(offsets), run["stream"]),
                    "epoch": epoch,
                    "block": permute(index, size // block_words, epoch_keys),
                    "filled": np.minimum(
                        block_words, epoch_words - index * block_words
                    ),
                }
            )

    chunk_starts = F.expr(f"sequence(0, slots - 1, {_SLOTS_PER_TASK_ROW})")
    chunks = runs.withColumn("skip", F.explode(chunk_starts))
    shuffled = chunks.repartition(
        shuffle_partitions(runs.sparkSession), "shard", "stream", "skip"
    )
    schema = "shard int, slot long, stream long, epoch long, block long, filled long"
    # Materialise the slots, or Spark would size them from the small input and broadcast them.
    return store(shuffled.mapInArrow(assign_blocks, schema)).rows


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of `docs`.

    `layout` has one row per document; `ahead` is its word offset in its source's `stream`. `spans`
    has one row per document and slot: `length` words from `start`, at `position` in the slot.
    """

    docs: DataFrame
    layout: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `(doc_id, size, source_size, target, taken, source)` per row, counting repeats."""
        join_keys = ["stream", "ahead", "size"]
        sampled_counts = self.spans.groupBy(join_keys).agg(
            F.sum("length").alias("taken")
        )
        return self.layout.join(sampled_counts, join_keys, "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def _with_excerpts(self, *fields: str) -> DataFrame:
        """Return the `row`, its sorted `spans` and their text `excerpts` per document and epoch."""
        spans = F.sort_array(
            F.collect_list(F.struct("start", "length", *fields))
        ).alias("spans")
        sampled = self.spans.groupBy("row_hash", "ahead", "size", "epoch").agg(
            spans, F.sum("length").alias("taken")
        )
        raw_words = F.regexp_extract_all(
            "row.text", F.lit(f"{WORD_PATTERN}[{_WHITE_SPACE}]*"), 0
        )

        def extract_spans(tokens: Column) -> Column:
            slices = F.transform(
                "spans", lambda span: F.slice(tokens, span.start + 1, span.length)
            )
            return F.transform(slices, lambda part: F.concat_ws("", part))

        excerpts = let(raw_words, extract_spans)
        return sampled.join(distinct_rows(self.docs), "row_hash").withColumn(
            "excerpts", excerpts
        )

    def documents(self) -> DataFrame:
        """Return the mix with the schema of `docs`, one row per sampled document and epoch.

        A partially sampled document keeps only the sampled words, with `n_chars` updated to match.
        """
        partial_text = F.btrim(F.concat_ws("", "excerpts"), F.lit(_WHITE_SPACE))
        text = F.when(F.expr("taken = size"), F.col("row.text")).otherwise(partial_text)
        return flatten_row_with_text(self._with_excerpts(), text)

    def blocks(self) -> DataFrame:
        """Return `(shard, slot, source, texts)` per block, with one text per document in it."""
        excerpts = self._with_excerpts("shard", "slot", "position").select(
            "row.source", F.inline(F.arrays_zip("spans", "excerpts"))
        )
        text = F.btrim("excerpts", F.lit(_WHITE_SPACE)).alias("text")
        texts = F.sort_array(F.collect_list(F.struct("spans.position", text))).text
        return excerpts.groupBy("spans.shard", "spans.slot", "source").agg(
            texts.alias("texts")
        )


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    shards: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `fraction` times the corpus word count, meeting each source's target exactly.

    `weight_fn` takes the `source` values sorted by code point, nulls last, and returns their
    weights. No word is sampled more than `max_epochs` times. The result is deterministic for the
    given rows and `seed`.

    Null is treated as a separate source. Null or empty text has size 0 and is never sampled; long
    text spans several blocks. Duplicate rows and rows with null ids are treated as ordinary
    documents. `MixPlan.documents` preserves all other columns, regardless of name. Empty input
    produces no rows.
    """
    spark = docs.sparkSession
    size = F.size(words("text")).cast("long").alias("size")
    doc_sizes = store(
        docs.select("doc_id", "source", size, row_hash(docs).alias("row_hash"))
    ).rows
    source_totals = doc_sizes.groupBy("source").sum("size").take(MAX_SOURCES + 1)
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(
            f"a mix can weigh {MAX_SOURCES} sources; group them more coarsely"
        )
    source_totals.sort(key=lambda row: (row.source is None, row.source))
    names = [row[0] for row in source_totals]
    sizes = [row[1] for row in source_totals]

    targets = capped_targets(
        sizes, weight_fn(names), Fraction(fraction) * sum(sizes), max_epochs
    )
    target_words = [round(target) for target in targets]
    sources = create_local_table(
        spark,
        list(zip(names, range(len(names)), sizes, map(float, targets), target_words)),
        "name string, stream long, source_size long, target double, wanted long",
    )
    quotas = [
        _slots_needed(*source, block_words) for source in zip(target_words, sizes)
    ]
    runs = create_local_table(
        spark,
        _slot_runs(draw_counts(quotas, shards, seed)),
        "shard int, shard_slots long, first_slot long, stream long, first_draw long, slots long",
    )
    slots = _fill_slots(runs.join(F.broadcast(sources), "stream"), block_words, seed)

    streams = doc_sizes.join(F.broadcast(sources), F.expr("source <=> name")).drop(
        "name", "wanted"
    )
    layout = store(with_running_offset(streams, "stream", F.col("size"))).rows
    block_ids_sql = (
        f"sequence(ahead DIV {block_words}, (ahead + size - 1) DIV {block_words})"
    )
    doc_blocks = layout.filter("size > 0").withColumn(
        "block", F.explode(F.expr(block_ids_sql))
    )
    block_start = f"block * {block_words}"
    span_start = f"greatest(ahead, block * {block_words})"
    spans = doc_blocks.join(slots, ["stream", "block"]).selectExpr(
        *("shard", "slot", "epoch", "doc_id", "row_hash", "stream", "ahead", "size"),
        f"{span_start} - {block_start} AS position",
        f"{span_start} - ahead AS start",
        f"least(ahead + size, {block_start} + filled) - {span_start} AS length",
    )
    return MixPlan(docs, layout, spans.filter("length > 0"))
