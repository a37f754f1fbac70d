from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from roompulse.llm import packing, queries
from roompulse.llm.corpus import tokenizer_file
from roompulse.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    plan_best_fit,
    token_pieces,
)
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    edge_case_documents,
    random_text,
)


def reference_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    for doc_id, text, *_ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = np.array(token_ids[start : start + capacity], "<u4")
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def tokens_per_sequence(slots, capacity):
    """Return sorted sequence lengths, asserting `(sequence, offset, length)` slots have no gaps."""
    token_counts = defaultdict(int)
    for sequence, offset, length in sorted(slots):
        assert offset == token_counts[sequence] and offset + length <= capacity
        token_counts[sequence] += length
    return sorted(token_counts.values())


def reference_best_fit(lengths, capacity):
    bins = []
    for length in sorted(lengths, reverse=True):
        best_load = max((load for load in bins if load + length <= capacity), default=0)
        if best_load:
            bins.remove(best_load)
        bins.append(best_load + length)
    return sorted(bins)


def test_histogram_plan_matches_reference_best_fit():
    rng = random.Random(1)
    for _ in range(200):
        lengths = rng.choices(
            rng.sample(range(1, 41), rng.randint(1, 9)), k=rng.randint(0, 150)
        )
        slots = [
            (
                run.first_sequence + sequence,
                run.first_offset + slot * run.length,
                run.length,
            )
            for run in plan_best_fit(Counter(lengths), 40)
            for sequence, slot in (
                divmod(rank, run.per_sequence) for rank in range(run.places)
            )
        ]
        assert sorted(length for *_, length in slots) == sorted(lengths)
        assert tokens_per_sequence(slots, 40) == reference_best_fit(lengths, 40)


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(2)
    histogram = {length: rng.randrange(1, 10**10) for length in range(1, 2049)}
    assert len(plan_best_fit(histogram, 2048)) < 4 * 2048


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_edge_case_rows_round_trip_through_packing(spark, name, by_word):
    chunks_df = token_pieces(
        edge_case_documents(spark), tokenizer_file(f"{name}.json"), 1000, 0, by_word
    )
    packed_df = pack_best_fit(chunks_df, 1000)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    unpacked = [
        (
            *row[:4],
            sequences[row.sequence_id][4 * row.offset : 4 * (row.offset + row.length)],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(
        unpacked, list(reference_chunks(EDGE_CASE_ROWS, f"{name}.json", 1000))
    )


def test_query_matches_reference_chunks_and_best_fit_packing(spark, corpus):
    rows = queries.packed_sequences(spark, corpus).collect()
    docs = [
        row.values() for row in pq.read_table(f"{corpus}/documents.parquet").to_pylist()
    ]
    expected = [
        (*c[:4], zlib.crc32(c[4]))
        for c in reference_chunks(docs, "word_bpe_49k.json", 2048)
    ]
    assert_same_rows([row[:5] for row in rows], expected)
    token_counts = tokens_per_sequence(
        [(row.sequence_id, row.offset, row.length) for row in rows], 2048
    )
    assert token_counts == reference_best_fit([row.length for row in rows], 2048)


def test_chunks_with_invalid_lengths_are_not_assigned_a_slot(spark):
    chunks_df = make_df(
        spark, [(n, "own") for n in (None, 0, 9, 8)], "length int, offset string"
    )
    expected = [(None, None, None), (0, None, None), (9, None, None), (8, 0, 0)]
    assert_same_rows(pack_best_fit(chunks_df, 8), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_best_fit(queries.training_pieces(documents(spark, [])), 2048).collect()
        == []
    )


def test_word_encoder_cache_stays_within_size_limit_for_long_words(monkeypatch):
    monkeypatch.setattr(packing, "_CACHE_BYTES", 50_000)
    rng = random.Random(3)
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    encoder = packing._WordEncoder(tokenizer)
    for text in [random_text(rng, 200).replace(" ", "/") for _ in range(40)] * 2:
        token_ids, _ = encoder.encode(pa.array([text]))
        assert (
            token_ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert 0 < encoder._known.nbytes <= 50_000
