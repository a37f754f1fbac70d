"""Exact Jaccard self-join of word n-gram sets, using prefix filtering on token combinations.

Shingles are ordered by ascending corpus frequency, and two similar sets must share a shingle in
their prefixes. Indexing a frequent shingle would generate too many candidate pairs, so for the
high-frequency classes the prefix is extended and combinations of two or three shingles are indexed
instead (Wang, Xiao, Qin, Wang, Zhang and Ishikawa 2016). Sets that share such a signature are then
verified. Shingles and sets are identified by 63-bit and 64-bit hashes, respectively.
"""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roompulse.llm.arrays import hash_arrays, spanning_links
from roompulse.llm.blocks import (
    Arrays,
    KeyRanges,
    lookup_global_totals,
    map_blocks_with_totals,
    build_word_blocks,
)
from roompulse.llm.groups import (
    components,
    map_tiles,
    merge_components,
    neighbourhoods,
    tile_pair_mask,
    num_parts_sql,
    assign_tiles,
    with_components,
    flag_outliers,
    with_summary,
)
from roompulse.llm.tables import distinct_rows, row_hash, store, flatten_row
from roompulse.operators.skew import salted_lookup_join

# A shingle's frequency level is ceil(log2(count)). Shingles are indexed individually up to the
# first of these levels, in pairs up to the second, and in triples above it.
CLASS_LEVELS = (4, 10)

# Shingles per side of a verification tile. Each set adds a fixed overhead of `_SET_WEIGHT`.
TILE_SHINGLES = 2**17
_SET_WEIGHT = 1000
_COLUMNS_PER_PRODUCT = 2**13


def _shingle_sets(words: Arrays, width: int) -> tuple[list[int], dict[int, np.ndarray]]:
    """Return each document's shingle set id, and a mapping from set id to sorted shingles."""
    hashes, codes, counts = words
    # Pad documents shorter than `width` so that they produce exactly one shingle.
    padding = np.where(counts > 0, np.maximum(width - counts, 0), 0)
    tokens = np.insert(hashes[codes], np.repeat(np.cumsum(counts), padding), 0)
    shingles = hash_arrays(*(np.roll(tokens, -shift) for shift in range(width)))
    ids, sets, start = [], {}, 0
    for length in (counts + padding).tolist():
        doc_set = np.sort(shingles[start : start + max(length - width + 1, 0)])
        doc_set = np.append(doc_set[:1], doc_set[1:][doc_set[1:] != doc_set[:-1]])
        ids.append(xxhash.xxh3_64_intdigest(doc_set.tobytes()) - 2**63)
        sets[ids[-1]] = doc_set
        start += length
    return ids, sets


def _band_signatures(
    shingles: list[int], arities: list[int], band: int, threshold: Fraction
) -> list[tuple[int, int]]:
    """Return signatures of ordered `shingles` for pairs whose smaller size has bit length `band`.

    Each frequency class is hash-partitioned into groups to limit the combinations in a long prefix.
    A set that shares no k-combination of a group contains at most k - 1 of its shingles. The prefix
    ends once a set with no shared signature can no longer reach the threshold. Each signature is
    paired with its `room`: the maximum overlap with a set that shares no earlier signature.
    """
    min_size = 1 << (band - 1)
    # Each pair group and triple group together extend the prefix by at most three shingles.
    max_groups = (math.ceil(threshold * min_size) - 1) // 3
    group_count = min(max_groups, max(1, math.floor((1 - threshold) * min_size)))
    max_overlap = len(shingles)
    min_overlap = math.ceil(threshold * len(shingles))
    groups, signatures = defaultdict(list), []
    for shingle, arity in zip(shingles, arities):
        if max_overlap < min_overlap:
            break
        if arity == 1 or not group_count:
            signatures.append((hash((band, shingle)), max_overlap))
            max_overlap -= 1
            continue
        group = groups[arity, shingle % group_count]
        if len(group) >= arity - 1:
            for earlier in combinations(group, arity - 1):
                signatures.append((hash((band, shingle, *earlier)), max_overlap))
            max_overlap -= 1
        group.append(shingle)
    return signatures


def signatures(
    shingles: np.ndarray, levels: np.ndarray, threshold: Fraction
) -> list[tuple]:
    """Return `(bucket, room)` pairs for a sorted set. Sets reaching `threshold` share a bucket."""
    min_overlap = math.ceil(threshold * len(shingles))
    num_shared = np.count_nonzero(levels)
    if not 0 < min_overlap <= num_shared:
        return []
    order = np.argsort(levels, kind="stable")
    ordered = (
        shingles[order].tolist(),
        (np.searchsorted(CLASS_LEVELS, levels[order]) + 1).tolist(),
    )
    bands = range(min_overlap.bit_length(), len(shingles).bit_length() + 1)
    entries = chain.from_iterable(
        _band_signatures(*ordered, band, threshold) for band in bands
    )
    # Level 0 shingles are unique to this set. They count toward the prefix but need no index entry.
    return [
        (bucket, max_overlap)
        for bucket, max_overlap in entries
        if max_overlap <= num_shared
    ]


def _count_shingles(words: Arrays, docs: pa.Array, width: int, shift: int) -> Arrays:
    _, sets = _shingle_sets(words, width)
    return np.unique(np.concatenate(list(sets.values())) >> shift, return_counts=True)


def _levels(keys: np.ndarray, counts: np.ndarray) -> Arrays:
    return [np.frexp(counts - 1)[1]]


def _index_block(
    words: Arrays,
    docs: pa.Array,
    answer: Arrays,
    width: int,
    shift: int,
    threshold: Fraction,
) -> dict:
    ids, sets = _shingle_sets(words, width)
    _, index = np.unique(
        np.concatenate(list(sets.values())) >> shift, return_inverse=True
    )
    bounds = np.cumsum([len(shingles) for shingles in sets.values()])
    levels = dict(zip(sets, np.split(answer[0][index] if answer else index, bounds)))
    # Index only the first occurrence of each distinct set in the block.
    doc_sigs = [
        signatures(sets[i], levels.pop(i), threshold) if i in levels else []
        for i in ids
    ]
    packed_sets = [
        sets[i].tobytes() if sigs else None for i, sigs in zip(ids, doc_sigs)
    ]
    signature_type = pa.struct([("bucket", pa.int64()), ("room", pa.int64())])
    return {
        "doc_id": docs.field("doc_id"),
        "row_hash": docs.field("row_hash"),
        "id": pa.array(ids, pa.int64()),
        "size": [len(sets[i]) for i in ids],
        "signatures": pa.array(doc_sigs, pa.list_(signature_type)),
        "shingles": pa.array(packed_sets, pa.binary()),
    }


def _build_index(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Index each document's set `id` and `size`, plus signatures and shingles if it can match."""
    id_cols = F.col("doc_id").cast("long"), row_hash(docs).alias("row_hash")
    blocks = build_word_blocks(docs.select(*id_cols, "text"))
    # Counts are only used for ordering, so a few collisions from truncated hashes are harmless.
    bits = blocks.figures["words"].bit_length() + 5
    ranges = KeyRanges.for_blocks(blocks, bits=bits)
    settings = {"width": width, "shift": 63 - bits}
    levels = lookup_global_totals(
        ranges.tallies(blocks.rows, partial(_count_shingles, **settings)), _levels
    )
    schema = """doc_id long, row_hash long, id long, size long,
        signatures array<struct<bucket: long, room: long>>, shingles binary"""
    index_fn = partial(_index_block, **settings, threshold=threshold)
    index = store(map_blocks_with_totals(blocks.rows, [levels], index_fn, schema))
    blocks.free()
    levels.free()
    return index.rows


def _distinct_sets(index: DataFrame) -> DataFrame:
    """Return `(id, size, shingles)` for each distinct set that has signatures."""
    indexed = index.filter("shingles IS NOT NULL")
    return indexed.select("id", "size", "shingles").dropDuplicates(["id"])


def _weight_sql(tile_shingles: int) -> str:
    return f"(size + {_SET_WEIGHT}) / {tile_shingles}"


def _candidates(index: DataFrame, threshold: Fraction) -> DataFrame:
    """Return `(leader, id, size, shingles)` neighbourhoods covering every similar pair of sets."""
    postings = store(index.select("id", "size", F.inline("signatures")).distinct()).rows
    numerator, denominator = threshold.as_integer_ratio()
    candidates = with_summary(
        postings, "bucket", smallest="min(size)", sets="count(*)"
    ).filter(
        f"sets > 1 AND room * {numerator + denominator} >= {numerator} * (size + smallest)"
    )
    # Prefer the set with the fewest unique shingles as leader, since most others resemble it.
    members = store(neighbourhoods(store(candidates).rows, F.expr("size - room"))).rows
    return store(salted_lookup_join(members, _distinct_sets(index), "id")).rows


def _similarity_mask(tile: pa.Table, threshold: Fraction) -> np.ndarray:
    """Return a mask of the tile's pairs reaching `threshold`, using membership matrix products."""
    sets = [np.frombuffer(packed, np.int64) for packed in tile["shingles"].to_pylist()]
    sizes = np.array([len(shingles) for shingles in sets])
    _, index, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = counts[index] > 1
    rows = np.repeat(np.arange(len(sets)), sizes)[shared]
    chunks, columns = np.divmod(
        (np.cumsum(counts > 1) - 1)[index[shared]], _COLUMNS_PER_PRODUCT
    )
    overlap = np.zeros((len(sets), len(sets)), np.int64)
    for chunk in range(chunks.max(initial=-1) + 1):
        in_chunk = chunks == chunk
        membership = np.zeros((len(sets), columns[in_chunk].max() + 1), np.float32)
        membership[rows[in_chunk], columns[in_chunk]] = 1
        overlap += (membership @ membership.T).astype(np.int64)
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (numerator + denominator) >= numerator * (sizes[:, None] + sizes)


def _verify_candidates(tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return materialised spanning edges that connect only the similar sets within each tile."""

    def find_edges(tile: pa.Table) -> pa.Table:
        src, dst = spanning_links(_similarity_mask(tile, threshold))
        return pa.table({"src": tile["id"].take(src), "dst": tile["id"].take(dst)})

    keys = ["leader", "part", "other_part"]
    return store(map_tiles(tiles, keys, find_edges, "src long, dst long")).rows


def _find_components(
    members: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Find connected components of similar sets, splitting neighbourhoods larger than a tile."""
    weight = _weight_sql(tile_shingles)
    sized = with_summary(members, "leader", parts=f"ceil(sum({weight}))")
    # Replicate the leader to every part so that near-duplicates stay connected across parts.
    part_sql = (
        "explode(IF(id = leader, sequence(0, parts - 1), array(pmod(id, parts))))"
    )
    edges = _verify_candidates(
        sized.selectExpr("*", f"{part_sql} AS part", "0 AS other_part"), threshold
    )
    labels = components(edges)
    oversized = sized.filter("parts > 1")
    if oversized.isEmpty():
        return labels

    flagged = store(flag_outliers(oversized, labels), size="count(*)")
    if not flagged.figures["size"]:
        return labels
    outlier_parts_sql = f"ceil(sum({weight}) FILTER (WHERE stray))"
    grid = with_summary(flagged.rows, "leader", stray_parts=outlier_parts_sql)
    # Compare every part of the members with every part of the outliers.
    member_tiles = grid.selectExpr(
        "*",
        "pmod(id, parts) AS part",
        "explode(sequence(0, stray_parts - 1)) AS other_part",
    )
    outlier_tiles = grid.filter("stray").selectExpr(
        "*",
        "explode(sequence(0, parts - 1)) AS part",
        "pmod(id, stray_parts) AS other_part",
    )
    tiles = outlier_tiles.union(member_tiles).withColumn("id", F.col("component"))
    return merge_components(
        labels, _verify_candidates(tiles, threshold).filter("src <> dst")
    )


def _link_counts(
    index: DataFrame, labels: DataFrame, threshold: Fraction, tile_shingles: int
) -> DataFrame:
    """Return `(id, n_links)`, counting each set's other matching documents within its component."""

    def count_tile_links(tile: pa.Table) -> pa.Table:
        linked = _similarity_mask(tile, threshold) & tile_pair_mask(tile)
        return pa.table({"id": tile["id"], "links": linked @ tile["count"].to_numpy()})

    doc_counts = store(index.groupBy("id").count()).rows
    members = store(
        _distinct_sets(index).join(labels, "id").join(doc_counts, "id")
    ).rows
    sized = with_summary(
        members, "component", parts=num_parts_sql(f"sum({_weight_sql(tile_shingles)})")
    )
    tile_counts = map_tiles(
        assign_tiles(sized),
        ["component", "low", "high"],
        count_tile_links,
        "id long, links long",
    )
    partial_counts = tile_counts.union(doc_counts.selectExpr("id", "count - 1"))
    return store(partial_counts.groupBy("id").agg(F.sum("links").alias("n_links"))).rows


def jaccard_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Group documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    Returns `(doc_id, n_shingles, component_id, kept, row_hash)` for every row. `component_id` is
    the smallest `doc_id` in the connected component, and `kept` marks that document. A-Z is
    lower-cased. `count_links` adds `n_links`, the number of other rows that match directly. Unlike
    grouping, this requires comparing every pair of distinct texts in a group.

    A text shorter than `width` produces one shingle. Null texts and texts without words never
    match, and long texts are not truncated. Rows that share an id are treated as separate
    documents, and duplicate rows get the same result. Null ids sort last; a group with only null
    ids has a null `component_id`. Other columns only break ties. Empty input gives empty output.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("the threshold must be in (0, 1] and the width at least 1")
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    index = _build_index(docs, width, exact_threshold)
    labels = _find_components(
        _candidates(index, exact_threshold), exact_threshold, tile_shingles
    )

    rows = index.select("doc_id", "row_hash", "id", "size")
    labelled = store(with_components(rows.filter("size > 0"), labels)).rows
    if count_links:
        counts = _link_counts(index, labels, exact_threshold, tile_shingles)
        labelled = store(salted_lookup_join(labelled, counts, "id")).rows
    sort_key = "struct(doc_id IS NULL AS anonymous, doc_id, row_hash)"
    grouped = with_summary(labelled, "component", first=f"min({sort_key})")
    empty_docs = rows.filter("size = 0").selectExpr(
        "*", f"{sort_key} AS first", "0L AS n_links"
    )
    return grouped.unionByName(empty_docs, allowMissingColumns=True).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "row_hash = first.row_hash AS kept",
        "row_hash",
        *(["n_links"] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one unchanged row per `jaccard_groups` group, also deduplicating identical rows."""
    kept_hashes = (
        jaccard_groups(docs, width, threshold)
        .filter("kept")
        .select("row_hash")
        .distinct()
    )
    return flatten_row(
        distinct_rows(docs).join(store(kept_hashes).rows, "row_hash", "left_semi")
    )
