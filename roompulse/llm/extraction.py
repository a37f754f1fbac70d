"""Main text extraction from web pages, using a suffix array over each host's pages.

The tags and words of a host's pages are concatenated and their suffixes are sorted. Adjacent
suffixes with a long common prefix indicate a repeated substring. If it occurs on enough distinct
pages it belongs to the site template, and the blocks it covers are removed. Unique text is kept.
Large hosts are split into partitions, whose counts are summed before any page is filtered.
Pages are shuffled once, into one stored row per partition, and the counts are joined to those rows.

Repetition alone cannot distinguish rotating ads and reader comments from an article, or a
syndicated paragraph from a template. Explicit markup is therefore used too: it excludes
non-content elements, and inside a marked article a substring must occur on nearly all pages to be
removed.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from roompulse.llm.arrays import hash_arrays, split_words, sum_by
from roompulse.llm.markup import Block, Zone, read_blocks
from roompulse.llm.tables import store, store_result
from roompulse.session import estimated_bytes, ensure_parallelism, shuffle_partitions

PART_BYTES = 2 * 2**20
# Fixed overhead added to each page's size, since even an empty page has a processing cost.
_PAGE_BYTES = 8 * 1024
# Broadcast up to this many hosts, hashes or counts to avoid shuffling the pages.
_BROADCAST_ENTRIES = 2 * 2**20
# Larger tables are shuffled in up to _MAX_PASSES passes, each freeing disk space for the next.
_PASS_BYTES = 32 * 2**20
_MAX_PASSES = 4

_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
# A block counts as covered if this fraction of its words is. The rest may be a date or a counter.
_COVERED_SHARE = 0.8


@dataclass(frozen=True)
class BoilerplateThresholds:
    """Minimum token length and distinct pages per host for a substring to count as boilerplate."""

    min_tokens: int = 8
    unmarked_pages: int = 2
    template_share: float = 0.8
    template_pages: int = 5

    def template(self, num_editions: int) -> int:
        """Return how many of a host's distinct pages must contain a template substring."""
        return max(self.template_pages, math.ceil(self.template_share * num_editions))


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes of non-negative `tokens` by their first `depth` tokens (prefix doubling).

    Returns the start offsets in sorted order, and whether each suffix matches the previous one on
    all `depth` tokens. The first pass compares as many tokens as fit in one sort key, and later
    passes only break the remaining ties.
    """
    size = len(tokens)
    bits = (int(tokens.max(initial=0)) + 1).bit_length()
    prefix_len = min(depth, 63 // bits)
    ranks = np.append(tokens.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = ranks[:size]
    for shift in range(1, prefix_len):
        keys = keys << bits | ranks[shift : shift + size]
    starts = np.arange(size)
    tied = np.arange(size)
    equals_prev = np.zeros(size, bool)
    while True:
        order = np.argsort(keys)
        starts[tied] = reordered = starts[tied[order]]
        equals_prev[tied] = same_key = np.diff(keys[order], prepend=-1) == 0
        if prefix_len == depth:
            return starts, equals_prev
        # Tied suffixes are ranked by their first position, which stays valid as other ties split.
        ranks[reordered] = np.maximum.accumulate(np.where(same_key, 0, tied + 1))
        tied = tied[_tie_mask(same_key)]
        step = min(prefix_len, depth - prefix_len)
        keys = ranks[starts[tied]] * (size + 1) + ranks[starts[tied] + step]
        prefix_len += step


def _tie_mask(equals_prev: np.ndarray) -> np.ndarray:
    """Flag the sorted items that equal either neighbour, given which equal their predecessor."""
    return equals_prev | np.roll(equals_prev, -1)


def _count_pages_sharing(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, totals: np.ndarray | int = 0
) -> np.ndarray:
    """For each token, count distinct pages with the `length`-token substring that starts there."""
    starts, equals_prev = suffix_array(tokens, length)
    is_repeated = _tie_mask(equals_prev)
    starts = starts[is_repeated]
    substring_ids = np.cumsum(~equals_prev[is_repeated]) - 1
    occurrences = np.sort(
        substring_ids * (page_ids.max(initial=0) + 1) + page_ids[starts]
    )
    counts = sum_by(substring_ids, np.diff(occurrences, prepend=-1) > 0, len(starts))
    support = np.maximum(np.ones(len(tokens), np.int64), totals)
    np.maximum.at(counts, substring_ids, support[starts])
    support[starts] = counts[substring_ids]
    return support


def count_pages_covering(
    tokens: np.ndarray, page_ids: np.ndarray, length: int, totals: np.ndarray | int = 0
) -> np.ndarray:
    """Return the highest distinct page count of any `length`-token substring covering each token.

    `totals` may supply counts that include additional pages, indexed by substring start offset.
    A substring's count only needs to be set at one of its occurrences.
    """
    support = _count_pages_sharing(tokens, page_ids, length, totals)
    for _ in range(length - 1):
        support[1:] = np.maximum(support[1:], support[:-1])
    return support


def _main_zone(blocks: list[Block]) -> Zone:
    return max([Zone.OPEN, *(block.zone for block in blocks)])


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `html` with its `edition` (a hash of the main text) and its compressed `blocks`."""
    compressor = zstandard.ZstdCompressor(level=1)
    for batch in batches:
        editions, compressed = [], []
        for html in batch["html"]:
            blocks = read_blocks((html.as_py() or b"").decode(errors="replace"))
            # Pages with the same main text count as one page served under several URLs.
            zone = _main_zone(blocks)
            main_text = "\n".join(block.text for block in blocks if block.zone == zone)
            editions.append(xxh3_64_intdigest(main_text.encode()) >> 1)
            compressed.append(
                compressor.compress(json.dumps(blocks, ensure_ascii=False).encode())
            )
        output = batch.drop_columns("html").append_column(
            "edition", pa.array(editions, pa.int64())
        )
        yield output.append_column("blocks", pa.array(compressed, pa.binary()))


def _entries_to_table(entries: pa.ListScalar) -> pa.Table:
    return pa.Table.from_struct_array(entries.values)


class _HostPartition:
    """Parsed pages from one host, with their tags and words concatenated into `tokens`."""

    def __init__(self, row: pa.StructScalar):
        self.row, self.host = row, row["host"].as_py()
        self.rows = rows = _entries_to_table(row["pages"])
        decoded = (
            json.loads(zstandard.decompress(page.as_py())) for page in rows["blocks"]
        )
        self.pages = [[Block(*fields) for fields in page] for page in decoded]
        self.editions, edition_indices = np.unique(
            rows["edition"].to_numpy(), return_inverse=True
        )
        texts, text_editions, ends = [], [], []
        for edition_idx, blocks in zip(edition_indices.tolist(), self.pages):
            texts += [
                segment for block in blocks for segment in (block.tags, block.text)
            ]
            ends.append(len(texts))
            texts += ["<>", ""]
            text_editions += [edition_idx] * (2 * len(blocks) + 2)

        self.vocabulary, codes, self.counts = split_words(
            pa.array(texts, pa.large_string())
        )
        self.owners = np.repeat(text_editions, self.counts)
        self.tokens = codes.astype(np.int64)
        # End each page with a unique sentinel token so that repeats cannot cross page boundaries.
        self.tokens[np.cumsum(self.counts)[ends] - 1] = len(
            self.vocabulary
        ) + np.arange(len(ends))

    def substrings(
        self, length: int, starts: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Hash the host and the `length` tokens at each start; -1 if they cross a page boundary."""
        seed = xxh3_64_intdigest(self.host.encode())
        vocab_size = len(self.vocabulary)
        codes = np.append(self.tokens.clip(max=vocab_size), np.full(length, vocab_size))
        columns = [codes[shift : shift - length][starts] for shift in range(length)]
        # Hashing is the expensive step, so skip words that do not occur in these substrings.
        used = np.zeros(vocab_size + 1, bool)
        for column in columns:
            used[column] = True
        used = np.flatnonzero(used[:vocab_size])
        words = (
            self.vocabulary.take(used)
            .cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
        )
        hashes = np.full(vocab_size + 1, -1)
        hashes[used] = (
            np.fromiter(map(xxh3_64_intdigest, words, repeat(seed)), np.uint64) >> 1
        )
        weighted_sum = sign_bits = 0
        for column, factor in zip(columns, hash_arrays(np.arange(length)) | 1):
            token_hashes = hashes[column]
            weighted_sum += token_hashes * factor
            sign_bits |= token_hashes
        return np.where(sign_bits < 0, -1, weighted_sum & (2**63 - 1))


def _candidate_substrings(
    part: _HostPartition, repeats: BoilerplateThresholds
) -> pa.Table:
    """Return each `substring` in a partition whose host-wide count could affect the output.

    On an unmarked page, every substring is a candidate. Elsewhere only the template matters, and a
    substring on a given fraction of the host's pages reaches that fraction in some partition.
    """
    rows = part.rows
    min_pages = repeats.template(part.row["editions"].as_py())
    page_counts = _count_pages_sharing(part.tokens, part.owners, repeats.min_tokens)
    is_frequent = (
        page_counts * part.row["host_pages"].as_py() >= min_pages * rows.num_rows
    )
    unmarked = rows["edition"].to_numpy()[
        [_main_zone(page) == Zone.OPEN for page in part.pages]
    ]
    is_candidate = is_frequent | np.isin(part.editions, unmarked)[part.owners]
    hashes = part.substrings(repeats.min_tokens, np.flatnonzero(is_candidate))
    return pa.table([pa.array(hashes[hashes >= 0]).unique()], ["substring"])


def _count_substrings(part: _HostPartition, length: int) -> pa.Table:
    """Count the distinct pages in a partition that contain each substring.

    Returns `(part, start, substring, edition, pages)`, where `start` is the token offset of one
    occurrence. Editions listed in `scattered` also occur in other partitions, so they get separate
    rows that can be deduplicated before summing.
    """
    shared_editions = _entries_to_table(part.row["scattered"])
    num_editions = len(part.editions)
    hashes, inverse = np.unique(part.substrings(length), return_inverse=True)
    starts = np.empty(len(hashes), np.int32)
    starts[inverse] = np.arange(len(inverse))
    occurrences = np.sort(inverse * num_editions + part.owners)
    hash_idx, edition_idx = np.divmod(
        occurrences[np.diff(occurrences, prepend=-1) > 0], num_editions
    )
    is_shared = np.isin(part.editions, shared_editions["edition"].to_numpy())
    group_keys = hash_idx * (num_editions + 1) + np.where(
        is_shared[edition_idx], edition_idx, num_editions
    )
    keys, page_counts = np.unique(group_keys[hashes[hash_idx] >= 0], return_counts=True)
    hash_idx, edition_idx = np.divmod(keys, num_editions + 1)
    edition = pa.array(
        part.editions.take(edition_idx, mode="clip"), mask=edition_idx == num_editions
    )
    locations = [pa.repeat(part.row["part"], len(keys)), starts[hash_idx]]
    columns = [*locations, hashes[hash_idx], edition, page_counts]
    return pa.table(columns, ["part", "start", "substring", "edition", "pages"])


def _covered_blocks(
    part: _HostPartition,
    repeats: BoilerplateThresholds,
    totals: pa.Table,
    num_editions: int,
) -> Iterator[tuple[bool, bool]]:
    """Return `(covered by repeats, covered by the template)` flags for each block of each page.

    `totals(start, pages)` and `num_editions` are host-wide values.
    """
    host_counts = np.zeros(len(part.tokens), np.int64)
    host_counts[totals["start"].to_numpy()] = totals["pages"].to_numpy()
    support = count_pages_covering(
        part.tokens, part.owners, repeats.min_tokens, host_counts
    )
    segment_ids = np.repeat(np.arange(len(part.counts)), part.counts)
    sizes = part.counts[1::2]

    def flag_covered(min_pages: int) -> list[bool]:
        covered_words = np.bincount(
            segment_ids, support >= min_pages, len(part.counts)
        )[1::2]
        return (covered_words >= _COVERED_SHARE * sizes)[sizes > 0].tolist()

    return zip(
        flag_covered(repeats.unmarked_pages),
        flag_covered(repeats.template(num_editions)),
    )


def _main_text(blocks: list[Block], coverage: list[tuple[bool, bool]]) -> str:
    zone = _main_zone(blocks)
    main_blocks = [
        (block, *flags) for block, flags in zip(blocks, coverage) if block.zone == zone
    ]
    if zone > Zone.OPEN:
        full_text = " ".join(block.text for block, _, _ in main_blocks)
        unique_text = " ".join(
            block.text for block, _, is_template in main_blocks if not is_template
        )
        # An article that is mostly repeated on other pages is syndicated content, not a template.
        return unique_text if 2 * len(unique_text) >= len(full_text) else full_text
    prose = [entry for entry in main_blocks if not entry[0].linked]
    fallback = " ".join(
        block.text for block, _, is_template in prose if not is_template
    )
    return (
        " ".join(block.text for block, is_repeated, _ in prose if not is_repeated)
        or fallback
    )


def _with_join_hint(table: DataFrame, entries: int) -> DataFrame:
    return table.hint("broadcast" if entries <= _BROADCAST_ENTRIES else "merge")


def _join_host_columns(rows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Left join the columns of `hosts`, which has at most one row per host."""
    hosts = store(hosts).rows
    return rows.join(_with_join_hint(hosts, hosts.count()), "host", "left")


def _with_entry_list(parts: DataFrame, name: str, entries: DataFrame) -> DataFrame:
    """Collect the stored `entries` by `part` and add them as the array column `name`."""
    entry_list = F.collect_list(F.struct(*entries.drop("part").columns)).alias(name)
    entries_by_part = _with_join_hint(
        entries.groupBy("part").agg(entry_list), entries.count()
    )
    return parts.join(entries_by_part, "part", "left").withColumn(
        name, F.coalesce(name, F.array())
    )


def _map_host_partitions(
    parts: DataFrame,
    map_fn: Callable[[_HostPartition], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield from map_fn(_HostPartition(row)).to_batches()

    return parts.mapInArrow(map_batches, schema)


def _build_host_partitions(pages: DataFrame, part_bytes: int) -> DataFrame:
    """Store pages as `(part, host, host_pages, pages)`; `host_pages` is null for unsplit hosts."""
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST, 1), F.lit("")).alias(
        "host"
    )
    with_host = pages.select("page_id", "url", host, F.col("html").cast("binary"))
    page_size = F.coalesce(F.octet_length("html"), F.lit(0)) + _PAGE_BYTES
    hosts = with_host.groupBy("host").agg(
        F.ceil(F.sum(page_size) / part_bytes).alias("parts"),
        F.count("*").alias("host_pages"),
    )
    partition_key = F.expr(
        "xxhash64(host, pmod(xxhash64(page_id, url, html), coalesce(parts, 1)))"
    )
    with_host_stats = _join_host_columns(
        ensure_parallelism(with_host), hosts.filter("parts > 1")
    )
    keyed = with_host_stats.withColumn("part", partition_key).drop("parts")
    schema = (
        keyed.drop("html")
        .schema.toNullable()
        .add("edition", "long")
        .add("blocks", "binary")
    )
    page_list = F.collect_list(F.struct("page_id", "url", "edition", "blocks")).alias(
        "pages"
    )
    num_passes = min(_MAX_PASSES, 1 + estimated_bytes(pages) // _PASS_BYTES)

    def run_pass(index: int) -> DataFrame:
        parsed = keyed.filter(F.pmod("part", num_passes) == index).mapInArrow(
            _parse_pages, schema
        )
        repartitioned = parsed.repartition(
            shuffle_partitions(pages.sparkSession), "part"
        )
        return store(
            repartitioned.groupBy("part", "host", "host_pages").agg(page_list)
        ).rows

    return reduce(DataFrame.union, map(run_pass, range(num_passes)))


def _host_substring_counts(
    parts: DataFrame, edition_parts: DataFrame, repeats: BoilerplateThresholds
) -> DataFrame:
    """Return `(part, start, pages)` for each partition's candidates that repeat within its host."""
    find_candidates = partial(_candidate_substrings, repeats=repeats)
    candidates = store(
        _map_host_partitions(parts, find_candidates, "substring long").distinct()
    ).rows
    candidates = _with_join_hint(candidates, candidates.count())

    multi_part = edition_parts.groupBy("host", "edition").count().filter("count > 1")
    shared_editions = edition_parts.join(
        multi_part, ["host", "edition"], "left_semi"
    ).select("part", "edition")
    count_fn = partial(_count_substrings, length=repeats.min_tokens)
    schema = "part long, start int, substring long, edition long, pages long"
    partials = _map_host_partitions(
        _with_entry_list(parts, "scattered", store(shared_editions).rows),
        count_fn,
        schema,
    )
    counts = store(partials.join(candidates, "substring", "left_semi")).rows

    local_counts = counts.filter("edition IS NULL")
    shared_counts = counts.filter("edition IS NOT NULL")
    deduplicated = local_counts.drop("part", "start").union(
        shared_counts.drop("part", "start").distinct()
    )
    totals = deduplicated.groupBy("substring").agg(F.sum("pages").alias("pages"))
    repeated = store(totals.filter("pages > 1")).rows.hint("shuffle_hash")
    locations = local_counts.drop("edition", "pages").union(
        shared_counts.drop("edition", "pages").distinct()
    )
    return locations.join(repeated, "substring").drop("substring")


def extract_main_text(
    pages: DataFrame,
    repeats: BoilerplateThresholds = BoilerplateThresholds(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Return `(page_id, url, text)` for every row, joining its main text blocks with single spaces.

    A host with more than `part_bytes` of `html` is hashed into partitions of about that size, each
    with its own suffix array. Page counts per substring are summed over the whole host, so the
    output does not depend on the partitioning. A page is never split. `pages` is scanned several
    times, so it must be deterministic.

    Null `html` gives an empty text. A page without a host in its `url` is not compared with others.
    Duplicate rows count as one page and get the same text, and IDs may be null. Other columns are
    ignored. Empty input gives empty output.
    """

    def extract_partition(part: _HostPartition) -> pa.Table:
        num_editions = part.row["editions"].as_py() or len(part.editions)
        coverage = _covered_blocks(
            part, repeats, _entries_to_table(part.row["totals"]), num_editions
        )
        texts = [
            _main_text(
                blocks,
                [next(coverage) if part.host else (False, False) for _ in blocks],
            )
            for blocks in part.pages
        ]
        page_keys = part.rows.select(["page_id", "url"])
        return page_keys.append_column("text", pa.array(texts, pa.string()))

    parts = _build_host_partitions(pages, part_bytes)
    # The suffix array of a single-partition host already gives host-wide totals.
    is_split = "host_pages IS NOT NULL AND host <> ''"
    edition_parts = parts.filter(is_split).selectExpr(
        "host", "explode(pages.edition) AS edition", "part"
    )
    edition_parts = store(edition_parts.distinct()).rows
    edition_counts = edition_parts.groupBy("host").agg(
        F.count_distinct("edition").alias("editions")
    )
    parts = _join_host_columns(parts, edition_counts)
    totals = store_result(
        lambda: _host_substring_counts(parts.filter(is_split), edition_parts, repeats)
    ).rows
    schema = pages.select("page_id", "url").schema.toNullable().add("text", "string")
    return _map_host_partitions(
        _with_entry_list(parts, "totals", totals), extract_partition, schema
    )
