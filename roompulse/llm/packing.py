"""Best-fit packing of tokenised documents into training sequences, planned on a length histogram.

Best-fit decreasing treats equal-length pieces as interchangeable, so it only needs their counts
(cf. Krell et al. 2021). The plan is a list of slot ranges that scales with the sequence length,
not the corpus size. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roompulse.llm.arrays import split_words, text_chunks
from roompulse.llm.ranks import join_rank_ranges
from roompulse.llm.tables import create_local_table, row_hash, store, flatten_row

ID_TYPE = np.dtype("<u4")

# Limit the cache by bytes rather than entries, since words can be arbitrarily long.
_CACHE_BYTES = 48 * 2**20
_WORDS_PER_CALL = 2000


def _to_binary_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split `ids` into one binary value per pair of consecutive `bounds`."""
    offsets = pa.py_buffer((bounds * ID_TYPE.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(ids)]
    )


class _WordEncoder:
    """Caches token ids per distinct word, for tokenizers that encode each word independently."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()

    def _spell(self, words: pa.Array) -> pa.Array:
        encoded = self.tokenizer.encode(
            words.tolist(), is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(np.array(encoded.word_ids), np.arange(len(words) + 1))
        return _to_binary_array(np.array(encoded.ids, ID_TYPE), bounds)

    def _look_up(self, vocab: pa.Array) -> pa.Array:
        """Return each word's token ids. The cache never evicts, as frequent words appear early."""
        cache_hits = self._known.filter(pc.is_in(self._known["word"], vocab))
        misses = vocab.filter(pc.invert(pc.is_in(vocab, cache_hits["word"])))
        batches = (
            misses.slice(i, _WORDS_PER_CALL)
            for i in range(0, len(misses), _WORDS_PER_CALL)
        )
        ids = pa.chunked_array(map(self._spell, batches), pa.binary()).combine_chunks()
        new_entries = pa.table({"word": misses, "ids": ids})
        if self._known.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries])
        return lookup["ids"].take(pc.index_in(vocab, lookup["word"])).combine_chunks()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        words = split_words(texts)
        encoded_words = self._look_up(words.vocabulary.cast(pa.string()))
        _, offsets, data = encoded_words.take(words.codes).buffers()
        bounds = (
            np.frombuffer(offsets, np.int32, len(words.codes) + 1) // ID_TYPE.itemsize
        )
        return (
            np.frombuffer(data or b"", ID_TYPE, bounds[-1]),
            bounds[np.cumsum(words.counts)],
        )


def _encode_whole(
    tokenizer: Tokenizer, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    encodings = (
        tokenizer.encode(text.as_py() or "", add_special_tokens=False) for text in texts
    )
    ids = [np.array(encoding.ids, ID_TYPE) for encoding in encodings]
    return np.concatenate(ids), np.cumsum([len(part) for part in ids])


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each `text`, append `end_id`, and split into pieces of at most `capacity` tokens.

    Returns `(doc_id, piece, start, length, ids)`; `ids` holds little-endian unsigned 32-bit
    integers. Every row produces its own pieces, including duplicates and rows with null ids. Null
    or empty text produces only `end_id`. Other columns are ignored.

    `by_word` is several times faster. It produces the same ids if the tokenizer drops whitespace
    and never merges across it. The tokenizer file is read on the driver.
    """
    tokenizer_json = Path(tokenizer_file).read_text("utf-8")
    broadcast = docs.sparkSession.sparkContext.broadcast({"json": tokenizer_json})

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so the encoder's word cache persists too.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _WordEncoder(
                Tokenizer.from_str(broadcast.value["json"])
            )
        encoder = broadcast.value["encoder"]
        encode = (
            encoder.encode if by_word else partial(_encode_whole, encoder.tokenizer)
        )
        for chunk in text_chunks(batches):
            ids, ends = encode(chunk["text"])
            ids = np.insert(ids, ends, end_id)
            sizes = np.diff(ends, prepend=0) + 1
            piece_counts = -(-sizes // capacity)
            doc_index = np.repeat(np.arange(len(sizes)), piece_counts)
            piece = (
                np.arange(len(doc_index))
                - (np.cumsum(piece_counts) - piece_counts)[doc_index]
            )
            length = np.minimum(capacity, sizes[doc_index] - piece * capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece.astype(np.int32),
                    "start": piece * capacity,
                    "length": length,
                    "ids": _to_binary_array(ids, np.append(0, np.cumsum(length))),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode_and_split, schema
    )


class SlotRange(NamedTuple):
    """Slots for equal-length pieces in consecutive sequences, `per_sequence` adjacent in each."""

    length: int
    first_rank: int
    places: int
    first_sequence: int
    per_sequence: int
    first_offset: int


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan a best-fit decreasing packing for `histogram[length]` pieces of each length.

    Sequences with the same layout form one group. Each length adds at most three groups, and any
    group it fills loses over half its free space, giving O(capacity * log capacity) slot ranges.
    """
    groups: list[tuple[int, int, int]] = (
        []
    )  # (free space, first sequence, count), fullest first
    slot_ranges, next_id = [], 0
    for length in sorted(histogram, reverse=True):
        rank = 0
        while remaining := histogram[length] - rank:
            best_fit = bisect_left(groups, (length,))
            if best_fit < len(groups):
                free_space, first_id, count = groups.pop(best_fit)
            else:
                free_space = capacity
                first_id = next_id
                count = -(-remaining // (capacity // length))
                next_id += count
            per_seq = min(free_space // length, remaining)
            used = min(count, remaining // per_seq)
            slot_ranges.append(
                SlotRange(
                    length,
                    rank,
                    used * per_seq,
                    first_id,
                    per_seq,
                    capacity - free_space,
                )
            )
            rank += used * per_seq
            insort(groups, (free_space - per_seq * length, first_id, used))
            if used < count:
                insort(groups, (free_space, first_id + used, count - used))
    return slot_ranges


def pack_best_fit(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within it, leaving no gaps between pieces.

    Existing columns with these two names are overwritten; all others are preserved. Rows of equal
    `length` are assigned slots in hash order, and each duplicate gets its own slot. Empty input
    produces empty output. Rows whose `length` is null or not between 1 and `capacity` cannot be
    packed and get nulls in both columns.
    """
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    nested = pieces.select(
        F.struct("*").alias("row"),
        row_hash(pieces).alias("row_hash"),
        length.alias("length"),
    )
    rows = store(nested).rows
    valid_rows = rows.filter("length IS NOT NULL")
    plan = plan_best_fit(dict(valid_rows.groupBy("length").count().collect()), capacity)
    schema = ", ".join(f"{field} long" for field in SlotRange._fields)
    packed = join_rank_ranges(
        valid_rows, "length", create_local_table(pieces.sparkSession, plan, schema)
    )
    return flatten_row(
        packed.unionByName(rows.filter("length IS NULL"), allowMissingColumns=True),
        sequence_id=F.expr("first_sequence + place DIV per_sequence"),
        offset=F.expr("first_offset + place % per_sequence * length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into `(sequence_id, ids, lengths)`, keeping lengths for masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.length AS lengths",
        )
    )
