from __future__ import annotations

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from roompulse.llm import arrays
from tests.llm.samples import reference_connected_components, words

HYPOTHESIS_SETTINGS = settings(
    max_examples=60, deadline=None, derandomize=True, database=None
)


@HYPOTHESIS_SETTINGS
@given(st.lists(st.lists(st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(lists):
    packed = arrays.pack_arrays(*(np.array(values, np.int64) for values in lists))
    assert [values.tolist() for values in arrays.unpack(packed)] == lists


@HYPOTHESIS_SETTINGS
@given(st.lists(st.none() | st.text("ab \t\n\x0b\f\r\x1c\x85 é"), min_size=1))
def test_split_words_splits_on_ascii_whitespace_only(texts):
    result = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    assert result.counts.tolist() == [len(words(text)) for text in texts]
    assert result.vocabulary.take(result.codes).to_pylist() == sum(
        map(words, texts), []
    )


def test_text_chunks_splits_by_size_and_preserves_rows(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 10)
    batch = pa.record_batch({"text": ["abcd", None, "abcdefg", "x" * 50, "", "y"]})
    chunks = [
        chunk["text"].to_pylist() for chunk in arrays.text_chunks([batch, batch[:0]])
    ]
    assert chunks == [["abcd", None, "abcdefg"], ["x" * 50], ["", "y"]]


@HYPOTHESIS_SETTINGS
@given(st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)), max_size=14))
def test_spanning_links_preserves_connected_components(edges):
    adjacency = np.zeros((12, 12), bool)
    for edge in edges:
        adjacency[edge] = True
    forest = list(zip(*arrays.spanning_links(adjacency)))
    assert len(forest) < 12
    assert reference_connected_components(
        range(12), forest
    ) == reference_connected_components(range(12), edges)


def test_text_chunks_releases_memory_between_chunks():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    chunks = arrays.text_chunks([pa.record_batch({"text": ["a b"]})] * 2)
    next(chunks)
    allocations = [np.ones(8000) for _ in range(2000)]
    # Retain a few arrays to fragment the heap so the allocator cannot trim it automatically.
    allocations = allocations[49::50]
    rss_before = get_rss_bytes()
    next(chunks)
    assert rss_before - get_rss_bytes() > 64 * 2**20
