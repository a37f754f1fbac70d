"""Corpus-wide word and n-gram counts, without a Spark row per occurrence.

The corpus is stored once as *blocks*: rows that hold the words of a few megabytes of documents.
Each block pre-aggregates its keys and emits one packed row of partial counts per key range. These
are shuffled by range and summed, and the results are shuffled back by block. However frequent a
key is, it costs one entry per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from roompulse.llm.arrays import (
    hash_arrays,
    pack_arrays,
    release_memory,
    releasing,
    split_words,
    sum_by,
    text_chunks,
    unpack,
)
from roompulse.llm.tables import StoredTable, store
from roompulse.session import shuffle_partitions

KEYS_PER_RANGE = 1_000_000

# Partial counts with this block ID contribute to the totals but get no lookup result.
NO_BLOCK = -1

Arrays = Sequence[np.ndarray]


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in text_chunks(batches):
        words = split_words(pc.ascii_lower(chunk["text"]))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64) >> 1
        docs = chunk.drop_columns("text").to_struct_array()
        yield pa.record_batch(
            {
                "n_words": [len(words.codes)],
                "n_entries": [len(hashes)],
                "data": [pack_arrays(hashes.view(np.int64), words.codes, words.counts)],
                "docs": pa.ListArray.from_arrays([0, len(docs)], docs),
            }
        )


def build_word_blocks(docs: DataFrame) -> StoredTable:
    """Split each ASCII-lowercased `text` into words and store them as `(block, data, docs)`.

    `data` packs the hashes of the block's vocabulary, each word's vocabulary index, and the word
    count per document. `docs` holds the remaining columns. The result's `figures` are the total
    number of `words` and of vocabulary `entries` across all blocks.
    """
    docs_type = ArrayType(docs.drop("text").schema.toNullable())
    schema = StructType.fromDDL("n_words long, n_entries long, data binary").add(
        "docs", docs_type
    )
    blocks = docs.mapInArrow(_encode_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )
    return store(
        blocks, words="ifnull(sum(n_words), 0)", entries="ifnull(sum(n_entries), 0)"
    )


@dataclass(frozen=True)
class KeyRanges:
    """Equal-width ranges of the hashed keys below `2 ** bits`, each small enough for one task."""

    count: int
    bits: int

    @classmethod
    def for_blocks(
        cls, blocks: StoredTable, metric: str = "words", bits: int = 63
    ) -> KeyRanges:
        """Choose the number of ranges from the key count in `blocks.figures[metric]`."""
        num_keys = blocks.figures[metric]
        parallelism = min(
            shuffle_partitions(blocks.rows.sparkSession),
            32 * num_keys // KEYS_PER_RANGE,
        )
        return cls(max(parallelism, num_keys // KEYS_PER_RANGE) + 1, bits)

    def tallies(
        self, blocks: DataFrame, count_fn: Callable[[Arrays, pa.Array], Arrays]
    ) -> DataFrame:
        """Compute each block's partial counts and split them by key range.

        `count_fn(data, docs)` must return sorted distinct keys, followed by their count arrays.
        """
        range_starts = [
            (index << self.bits) // self.count for index in range(self.count)
        ]

        def split_by_range(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, data, docs in zip(*batch.columns):
                    keys, *counts = count_fn(unpack(data.as_py()), docs.values)
                    offsets = np.append(np.searchsorted(keys, range_starts), len(keys))
                    non_empty = np.flatnonzero(np.diff(offsets))
                    deltas = np.diff(keys, prepend=0)
                    deltas[offsets[non_empty]] = 0
                    spans = [
                        slice(offsets[index], offsets[index + 1]) for index in non_empty
                    ]
                    packed = [
                        pack_arrays(deltas[span], *(a[span] for a in counts))
                        for span in spans
                    ]
                    yield pa.record_batch(
                        {
                            "key_range": non_empty,
                            "block": np.full(len(non_empty), block.as_py()),
                            "first_key": keys[offsets[non_empty]],
                            "data": pa.array(packed, pa.binary()),
                        }
                    )
            release_memory()

        schema = "key_range long, block long, first_key long, data binary"
        return blocks.select("block", "data", "docs").mapInArrow(split_by_range, schema)


def _sum_key_range(partials: pa.Table) -> tuple[Arrays, np.ndarray, np.ndarray]:
    """Sum the partial counts of one key range.

    Returns the distinct keys with their totals, each input key's index among the distinct keys,
    and the offsets of the input rows within that index array.
    """
    unpacked = [unpack(data.as_py()) for data in partials["data"]]
    offsets = np.cumsum([0, *(len(arrays[0]) for arrays in unpacked)])
    for arrays, first_key in zip(unpacked, partials["first_key"].to_pylist()):
        arrays[0] = first_key + np.cumsum(arrays[0])
    input_keys, *counts = map(np.concatenate, zip(*unpacked))
    del unpacked

    keys, inverse = np.unique(input_keys, return_inverse=True)
    return (
        [keys, *(sum_by(inverse, values, len(keys)) for values in counts)],
        inverse,
        offsets,
    )


def sum_partial_counts(partial_counts: DataFrame) -> DataFrame:
    """Pack each range's keys and totals into the `data` of a `NO_BLOCK` row for re-aggregation."""

    @releasing
    def sum_range(partials: pa.Table) -> pa.Table:
        totals, _, _ = _sum_key_range(partials)
        return pa.table({"block": [NO_BLOCK], "data": [pack_arrays(*totals)]})

    range_totals = partial_counts.groupBy("key_range").applyInArrow(
        sum_range, "block long, data binary"
    )
    return range_totals.withColumn("docs", F.array().cast("array<long>"))


def lookup_global_totals(
    partial_counts: DataFrame,
    lookup_fn: Callable[..., Arrays],
    metric_names: Sequence[str] = (),
) -> StoredTable:
    """Sum partial counts by key and store `lookup_fn(keys, *totals)` for each block's keys.

    An ownership mask is appended to the result arrays: it is 1 for exactly one of the blocks that
    contain the key, its *owner*. The first `len(metric_names)` arrays are not returned to the
    blocks. They are summed over all keys and exposed in `figures` under those names.
    """

    @releasing
    def lookup_range(partials: pa.Table) -> pa.Table:
        # Order blocks differently in each range to spread ownership of frequent keys across them.
        sort_keys = hash_arrays(
            partials["block"].to_numpy(), partials["key_range"].to_numpy()
        )
        partials = partials.take(np.argsort(sort_keys))
        (keys, *totals), inverse, offsets = _sum_key_range(partials)
        results = lookup_fn(keys, *totals)
        owner = np.empty(len(keys), np.int64)
        owner[inverse] = np.arange(len(inverse))

        packed, sums = [], []
        for block, start, end in zip(
            partials["block"].to_pylist(), offsets, offsets[1:]
        ):
            values = [array[inverse[start:end]] for array in results]
            is_owner = owner[inverse[start:end]] == np.arange(start, end)
            packed.append(
                b""
                if block == NO_BLOCK
                else pack_arrays(*values[len(metric_names) :], is_owner)
            )
            sums.append(
                [int(array[is_owner].sum()) for array in values[: len(metric_names)]]
            )
        output = partials.select(["block", "key_range"]).append_column(
            "data", pa.array(packed)
        )
        return output.append_column("sums", pa.array(sums, pa.list_(pa.int64())))

    schema = "block long, key_range long, data binary, sums array<long>"
    metrics = {
        name: f"coalesce(sum(sums[{index}]), 0)"
        for index, name in enumerate(metric_names)
    }
    lookup = store(
        partial_counts.groupBy("key_range").applyInArrow(lookup_range, schema),
        **metrics,
    )
    # Filter out NO_BLOCK rows only after storing, because the metrics include the keys they own.
    return replace(lookup, rows=lookup.rows.filter(F.col("block") != NO_BLOCK))


def map_blocks_with_totals(
    blocks: DataFrame,
    lookups: Sequence[StoredTable],
    map_fn: Callable[..., dict],
    schema: str,
) -> DataFrame:
    """Apply `map_fn(data, docs, *results)` to each block and return its columns plus `block`.

    There is one result per table in `lookups`: a list of arrays in the order of the block's keys.
    The list is empty if the block emitted no keys.
    """
    num_lookups = len(lookups)

    @releasing
    def map_block(block: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        lookup_rows = lookup_rows.sort_by("key_range")
        results = []
        for lookup_id in range(num_lookups):
            packed = (
                lookup_rows["data"]
                .filter(pc.equal(lookup_rows["topic"], lookup_id))
                .to_pylist()
            )
            results.append(
                [np.concatenate(arrays) for arrays in zip(*map(unpack, packed))]
            )
        output = pa.table(
            map_fn(unpack(block["data"][0].as_py()), block["docs"][0].values, *results)
        )
        return output.append_column(
            "block", pa.repeat(block["block"][0], output.num_rows)
        )

    tagged_lookups = (
        lookup.rows.select(
            "block", "key_range", "data", F.lit(lookup_id).alias("topic")
        )
        for lookup_id, lookup in enumerate(lookups)
    )
    grouped = blocks.select("block", "data", "docs").groupBy("block")
    cogrouped = grouped.cogroup(
        reduce(DataFrame.union, tagged_lookups).groupBy("block")
    )
    return cogrouped.applyInArrow(map_block, f"{schema}, block long")
