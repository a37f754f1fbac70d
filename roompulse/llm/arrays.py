"""Arrow and NumPy helpers that run inside Spark tasks."""

from __future__ import annotations

import ctypes
import inspect
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

CHUNK_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class Words(NamedTuple):
    """The words of several texts, concatenated and dictionary-encoded."""

    vocabulary: pa.Array
    codes: np.ndarray  # each word's index in the vocabulary
    counts: np.ndarray  # words per text


def release_memory() -> None:
    """Release unused memory to the operating system.

    Spark reuses Python workers across jobs, so their allocators would otherwise retain peak memory.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def releasing(work: Callable[..., pa.Table]) -> Callable[..., pa.Table]:
    """Wrap the grouped or cogrouped map function `work` to run `release_memory` after each call."""

    def wrapper(*groups: pa.Table) -> pa.Table:
        result = work(*groups)
        release_memory()
        return result

    # Spark inspects the signature to decide which arguments to pass.
    wrapper.__signature__ = inspect.signature(work)
    return wraps(work)(wrapper)


def text_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into even chunks of about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        num_chunks = max(1, round(sizes.sum() / CHUNK_BYTES))
        chunk_ids = (np.cumsum(sizes) - sizes) * num_chunks // (sizes.sum() + 1)
        starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)]):
            release_memory()
            yield batch.slice(start, end - start)
    release_memory()


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace, treating nulls as empty."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.not_equal(pc.binary_length(tokens), 0)
    text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
    encoded = tokens.filter(is_word).dictionary_encode()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), counts)


def hash_arrays(*parts: np.ndarray | int) -> np.ndarray:
    """Hash integer arrays element-wise into non-negative 63-bit integers."""
    state = np.zeros(1, np.uint64)
    for part in parts:
        state = state + _GAMMA + np.asarray(part, np.int64).view(np.uint64)
        state = (state ^ (state >> 30)) * _FIRST
        state = (state ^ (state >> 27)) * _SECOND
        state ^= state >> 31
    return (state >> 1).view(np.int64)


def sum_by(group_ids: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """Return the integer sum of `values` for each group id in `range(length)`."""
    return np.bincount(group_ids, values, length).astype(np.int64)


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Split arrays of non-negative integers into byte planes and compress them with Zstandard."""
    header, planes = [len(arrays)], []
    for array in arrays:
        values = np.ascontiguousarray(array, "<i8")
        width = (int(values.max(initial=0)).bit_length() + 7) // 8
        header += [len(values), width]
        planes += [values.view(np.uint8)[byte::8].tobytes() for byte in range(width)]
    planes.insert(0, np.array(header, "<i8").tobytes())
    stream = zstandard.ZstdCompressor(level=1).compressobj(size=sum(map(len, planes)))
    blocks = [
        stream.compress(p) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for p in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes) -> list[np.ndarray]:
    """Decompress the output of `pack_arrays` into 64-bit integer arrays."""
    data = zstandard.decompress(packed)
    num_arrays = int.from_bytes(data[:8], "little")
    arrays, offset = [], 8 + 16 * num_arrays
    for length, width in (
        np.frombuffer(data, "<i8", 2 * num_arrays, 8).reshape(-1, 2).tolist()
    ):
        values = np.zeros(length, "<i8")
        for byte in range(width):
            values.view(np.uint8)[byte::8] = np.frombuffer(
                data, np.uint8, length, offset
            )
            offset += length
        arrays.append(values)
    return arrays


def spanning_links(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each non-root vertex to its connected component's root, given a boolean adjacency matrix."""
    adjacency = adjacency | adjacency.T
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(adjacency)))
    return non_roots, roots[non_roots]
