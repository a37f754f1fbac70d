"""Fuzzy line deduplication using only native Spark expressions.

Exact duplicates are merged first. Candidates among the distinct lines come from two kinds of
blocking key: pigeonhole keys, at least one of which survives small edits, and probabilistic keys
that tolerate many edits (phrases and, for lines with few long words, MinHash LSH bands).
Candidates are verified by edit distance, and each connected component keeps its first occurrence.

Lines that quote the same passage are all candidates for each other, and only edit distance can tell
them apart. To avoid materialising their pairs, they are partitioned into tiles and compared there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.binding import let
from roompulse.llm.edit_distance import similar
from roompulse.llm.groups import (
    components,
    merge_components,
    neighbourhoods,
    num_parts_sql,
    flag_outliers,
    with_summary,
)
from roompulse.llm.phrases import phrase_keys
from roompulse.llm.simhash import (
    BUCKETS,
    LETTER_PATTERN,
    letter_keys,
    normalise,
    simhash,
)
from roompulse.llm.sketches import (
    SKETCH_COLUMNS,
    lsh_bands,
    sketches_differ,
    sketches_match,
    compute_minhash_sketches,
)
from roompulse.llm.tables import store, store_result, flatten_row_with_text
from roompulse.llm.text import WORD_PATTERN
from roompulse.operators.skew import (
    KeySalter,
    grid_join,
    collect_skewed_counts,
    salted_lookup_join,
)
from roompulse.session import estimated_bytes, shuffle_partitions

_PASS_BYTES = 8 * 2**20
# Pairs are materialised for neighbourhoods with up to this many outliers; the rest use tiles.
_LISTED_STRAYS = 16
# Letters per side of a small tile. Each line adds a fixed overhead, as short lines also cost time.
_TILE_LETTERS = 2**15
_LINE_LETTERS = 32
# Maximum leaders tracked per line in a tile. Pairs sharing only untracked ones are compared again.
_CARRIED_LEADERS = 32


def _document_hash() -> Column:
    return F.xxhash64("doc_id", "text").alias("document")


def _line_occurrences(docs: DataFrame) -> DataFrame:
    """Return normalised `(doc_id, document, line_no, text, id)` per line with a letter or digit."""
    line_cols = F.posexplode(F.split("text", "\n")).alias("line_no", "text")
    lines = docs.select("doc_id", _document_hash(), "text").select(
        "doc_id", "document", line_cols
    )
    normalised = lines.filter(F.col("text").rlike(LETTER_PATTERN)).withColumn(
        "text", normalise(F.col("text"))
    )
    return normalised.withColumn("id", F.xxhash64("text"))


def _drop_singleton_buckets(postings: DataFrame) -> DataFrame:
    """Filter `postings(id, bucket)` to buckets with more than one posting."""
    shared_buckets = store(
        postings.groupBy("bucket").count().filter("count > 1").select("bucket")
    )
    filtered = store(
        postings.join(shared_buckets.rows.hint("shuffle_hash"), "bucket", "left_semi")
    ).rows
    shared_buckets.free()
    return filtered


def _neighbours(crowded: DataFrame, lines: DataFrame) -> DataFrame:
    """Map postings to `(leader, id)`, preferring the most frequent line as the likely original."""
    duplicate_counts = (
        lines.filter("copies > 1").select("id", "copies").hint("shuffle_hash")
    )
    return neighbourhoods(
        crowded.join(duplicate_counts, "id", "left"), -F.coalesce("copies", F.lit(1))
    )


def _pigeonhole_candidates(lines: DataFrame) -> DataFrame:
    signatures = store(
        simhash(lines.selectExpr("id", "text AS line")).select("id", *BUCKETS)
    ).rows
    postings = signatures.select(
        "id", F.stack(F.lit(len(BUCKETS)), *BUCKETS).alias("bucket")
    )
    letter_postings = store(
        lines.select("id", F.explode(letter_keys(F.col("text"))).alias("bucket"))
    ).rows
    return _neighbours(
        _drop_singleton_buckets(
            postings.filter("bucket IS NOT NULL").union(letter_postings)
        ),
        lines,
    )


def _num_passes(table: DataFrame) -> int:
    """Return the number of passes to split `table` into, to limit peak shuffle disk usage."""
    return min(len(SKETCH_COLUMNS), 1 + estimated_bytes(table) // _PASS_BYTES)


def _phrase_and_band_candidates(
    lines: DataFrame, line_phrases: DataFrame, sketches: DataFrame
) -> DataFrame:
    postings = line_phrases.select("id", F.explode("keys").alias("bucket"))
    passes = _num_passes(line_phrases.select("id"))
    batches = [postings.filter(F.pmod("bucket", passes) == i) for i in range(passes)]
    passes = _num_passes(sketches)
    batches += [
        lsh_bands(sketches, range(i, len(SKETCH_COLUMNS), passes))
        for i in range(passes)
    ]
    return _neighbours(
        reduce(DataFrame.union, map(_drop_singleton_buckets, batches)), lines
    )


def _texts(lines: DataFrame, pairs: DataFrame) -> DataFrame:
    """Materialise `(id, text)` for the `lines` referenced by either column of `pairs`."""
    line_ids = store(pairs.selectExpr("explode(array(*)) AS id").distinct()).rows
    return store(
        lines.select("id", "text").join(line_ids.hint("shuffle_hash"), "id")
    ).rows


def _verify_candidates(
    pairs: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return `(src, dst)` edges for the `pairs` whose lines `id` and `other_id` are similar.

    The `own` and `other` columns hold the two lines' sketches.
    """
    sketch_mismatch = sketches_differ("own", "other").alias("doubtful")
    pairs = store(
        pairs.select("id", "other_id", "src", "dst", sketch_mismatch).distinct()
    ).rows
    texts = _texts(lines, pairs.select("id", "other_id"))
    text_pairs = salted_lookup_join(
        salted_lookup_join(pairs, texts, "id"),
        texts.toDF("other_id", "other"),
        "other_id",
    )
    edges = text_pairs.filter(
        similar(F.col("text"), F.col("other"), similarity, F.col("doubtful"))
    )
    return store(edges.select("src", "dst").distinct()).rows


def _is_likely_match(similarity: float) -> Column:
    """Prefilter by length and sketch without reading text, as most LSH collisions are spurious."""
    lengths = ("own.letters", "other.letters")
    similar_length = F.least(*lengths) >= F.greatest(*lengths) * similarity - 1e-6
    return F.when(
        similar_length, F.expr("keyed AND other_keyed") | sketches_match("own", "other")
    )


def _select_outliers(members: DataFrame, *extra_exprs: str) -> DataFrame:
    """Select the outliers in `members`, aliased as the right side of a pair, plus `extra_exprs`."""
    aliases = (
        "id AS other_id",
        "component AS dst",
        "own AS other",
        "keyed AS other_keyed",
    )
    return members.filter("stray").selectExpr("leader", *aliases, *extra_exprs)


def _needs_comparison(similarity: float) -> Column:
    """Return whether to compare a member with an outlier, skipping mirrored outlier pairs."""
    is_new_pair = F.expr("component <> dst AND (NOT stray OR component < dst)")
    return F.when(is_new_pair, _is_likely_match(similarity))


def _links_in_tiles(
    members: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return `(src, dst)` outlier edges, comparing `members` in a `height` by `width` tile grid.

    A pair that shares several neighbourhoods is compared in the one with the smallest leader.
    """
    leaders = members.groupBy("id").agg(
        F.expr("sort_array(collect_list(leader)) AS leaders")
    )
    num_earlier = f"least(int(array_position(leaders, leader)) - 1, {_CARRIED_LEADERS})"
    enriched = members.join(lines.join(leaders.hint("shuffle_hash"), "id"), "id")
    enriched = store(
        enriched.selectExpr("*", f"slice(leaders, 1, {num_earlier}) earlier").drop(
            "leaders"
        )
    ).rows

    left = enriched.selectExpr(
        "*", "pmod(id, height) AS y", "explode(sequence(0, width - 1)) AS x"
    )
    tile_exprs = ("pmod(id, width) AS x", "explode(sequence(0, height - 1)) AS y")
    right = _select_outliers(
        enriched, "text AS other_text", "earlier AS other_earlier", *tile_exprs
    )
    # Pairs with matching sketches pass the prefilter in every neighbourhood that they share.
    already_compared = F.arrays_overlap("earlier", "other_earlier") & sketches_match(
        "own", "other"
    )
    is_similar = similar(
        F.col("text"), F.col("other_text"), similarity, sketches_differ("own", "other")
    )
    is_match = F.when(
        _needs_comparison(similarity), F.when(~already_compared, is_similar)
    )
    # Tiles have small inputs but expensive joins, so prevent partition coalescing and broadcasts.
    tile_keys = ["leader", "x", "y"]
    repartitioned = left.repartition(
        shuffle_partitions(members.sparkSession), *tile_keys
    ).hint("merge")
    return (
        repartitioned.join(right, tile_keys)
        .filter(is_match)
        .selectExpr("component AS src", "dst")
        .distinct()
    )


def _outlier_links(
    flagged: DataFrame, lines: DataFrame, similarity: float
) -> DataFrame:
    """Return `(src, dst)` edges between outliers and other components in their neighbourhoods."""
    weight = f"(own.letters + {_LINE_LETTERS}) / {_TILE_LETTERS}"
    sizes = flagged.groupBy("leader").agg(
        F.count_if("stray").alias("strays"),
        F.expr(num_parts_sql(f"sum({weight})")).alias("height"),
        F.expr(num_parts_sql(f"sum(IF(stray, {weight}, 0))")).alias("width"),
    )
    grids = store(sizes.filter(F.col("strays") > _LISTED_STRAYS).drop("strays")).rows

    untiled = flagged.join(grids, "leader", "left_anti")
    pairs = grid_join(untiled, _select_outliers(untiled), "leader").filter(
        _needs_comparison(similarity)
    )
    edges = _verify_candidates(
        pairs.withColumnRenamed("component", "src"), lines, similarity
    )
    if grids.isEmpty():
        return edges
    members = store(salted_lookup_join(flagged, grids, "leader")).rows
    return edges.union(store(_links_in_tiles(members, lines, similarity)).rows)


def _candidates(
    lines: DataFrame, line_phrases: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return `(leader, id, keyed)` for lines sharing a phrase, band or pigeonhole key (`keyed`)."""
    pigeonhole = store_result(lambda: _pigeonhole_candidates(lines)).rows.withColumn(
        "keyed", F.lit(True)
    )
    probabilistic = _phrase_and_band_candidates(
        lines, line_phrases, sketches
    ).withColumn("keyed", F.lit(False))
    candidates = pigeonhole.union(probabilistic).filter("id <> leader")
    return candidates.groupBy("leader", "id").agg(F.max("keyed").alias("keyed"))


def _find_components(lines: DataFrame, similarity: float) -> DataFrame:
    """Find connected components of similar lines, comparing with leaders and then outliers."""
    line_phrases = store(phrase_keys(lines))
    lsh_sketches = store(
        compute_minhash_sketches(line_phrases.rows.filter("text IS NOT NULL"))
    ).rows
    candidates = store_result(
        lambda: _candidates(lines, line_phrases.rows, lsh_sketches)
    ).rows
    line_phrases.free()
    # Only candidate lines are shuffled from here. Those with many long words still need a sketch.
    texts = _texts(lines, candidates.select("leader", "id"))
    unsketched = texts.join(
        lsh_sketches.select("id").hint("shuffle_hash"), "id", "left_anti"
    )
    sketches = lsh_sketches.union(store(compute_minhash_sketches(unsketched)).rows)
    features = sketches.select("id", F.struct("letters", *SKETCH_COLUMNS).alias("own"))

    leaders = features.selectExpr("id AS leader", "own AS other", "true AS other_keyed")
    likely_matches = (
        KeySalter.of(candidates, "leader")
        .join(candidates.join(features, "id"), leaders)
        .filter(_is_likely_match(similarity))
    )
    pairs = likely_matches.selectExpr(
        "id", "leader AS other_id", "id AS src", "leader AS dst", "own", "other"
    )
    labels = store_result(
        lambda: components(_verify_candidates(pairs, texts, similarity))
    ).rows

    flagged = store_result(
        lambda: flag_outliers(candidates, labels).join(features, "id")
    ).rows
    return merge_components(labels, _outlier_links(flagged, texts, similarity))


def _distinct_lines(occurrences: DataFrame) -> DataFrame:
    """Materialise `(id, text, copies)`. Large inputs use two passes to halve peak shuffle size."""
    passes = min(2, _num_passes(occurrences))
    line_counts = occurrences.groupBy("id", "text").agg(F.count("*").alias("copies"))
    batches = (
        store(line_counts.filter(F.pmod("id", passes) == i)).rows for i in range(passes)
    )
    return reduce(DataFrame.union, batches)


def find_duplicate_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Return `(doc_id, document, line_no)` for all but the first line of each duplicate group.

    `line_no` is zero-based, and `document` is a hash of `doc_id` and `text`.
    """
    all_lines = store(_line_occurrences(docs))
    lines = _distinct_lines(all_lines.rows)
    occurrences = store(all_lines.rows.drop("text")).rows
    all_lines.free()
    labels = store_result(lambda: _find_components(lines, similarity)).rows

    exact_labels = (
        lines.filter("copies > 1").join(labels, "id", "left_anti").select("id", "id")
    )
    duplicate_labels = store(labels.union(exact_labels)).rows.hint("shuffle_hash")
    salter = KeySalter(
        "id", collect_skewed_counts(lines.selectExpr("id", "copies AS count"))
    )
    labelled = store(salter.join(occurrences, duplicate_labels)).rows
    sort_key = "struct(doc_id IS NULL AS anonymous, doc_id, document, line_no)"
    duplicates = with_summary(labelled, "component", first=f"min({sort_key})").filter(
        f"{sort_key} > first"
    )
    return duplicates.select("doc_id", "document", "line_no")


def dedup_lines(
    docs: DataFrame, similarity: float = 0.8, drop_emptied: bool = False
) -> DataFrame:
    """Remove lines from `docs` that are exact or near duplicates of an earlier line in the corpus.

    Lines are ordered by `doc_id`, nulls last, then by position. They are split on line feeds and
    may be any length. Lines without a letter or digit are always kept, so null and empty texts are
    unchanged. With `drop_emptied`, documents that lose all their words are also dropped.

    A line is only removed after a verified match. Candidate generation is probabilistic and tuned
    for word-level edits down to a `similarity` of 0.8: it misses a few pairs near that threshold,
    and many pairs in which most words have a typo.

    All columns are preserved regardless of name, and `n_chars` is updated to match the new text.
    Rows with the same `doc_id` and `text` are treated as one document and get the same result; a
    hash breaks ties between other rows that share an id. Empty input gives empty output.
    """
    line_numbers = F.collect_set("line_no").alias("dropped")
    duplicates_by_doc = (
        find_duplicate_lines(docs, similarity).groupBy("document").agg(line_numbers)
    )
    lines_to_drop = store(duplicates_by_doc).rows.hint("shuffle_hash")

    def rebuild_text(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.concat_ws(
            "\n", F.transform(line_numbers, lambda line_no: lines[line_no])
        )

    text = F.col("row.text")
    is_unchanged = F.isnull("dropped")
    edited = F.array(
        F.when(is_unchanged, text).otherwise(let(F.split(text, "\n"), rebuild_text))
    )
    if drop_emptied:
        edited = F.filter(
            edited, lambda new_text: is_unchanged | new_text.rlike(WORD_PATTERN)
        )
    nested_docs = docs.select(F.struct("*").alias("row"), _document_hash()).join(
        lines_to_drop, "document", "left"
    )
    return flatten_row_with_text(
        nested_docs.select("row", F.explode(edited).alias("edited")), F.col("edited")
    )
