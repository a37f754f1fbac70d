"""MinHash sketches of normalised lines, using only native Spark expressions.

A SimHash block rarely matches after several edits. However, when a fifth of a line's words are
replaced, the two versions' six-byte shingles still have a Jaccard similarity of about 0.5. Each of
the 64 MinHash values matches with that probability, and only one of 64 four-value bands must match.
"""

from __future__ import annotations

import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.session import shuffle_partitions

GRAM_BYTES = 6
NUM_MINHASHES = 64
# MinHash values are truncated to one byte and packed eight per column.
SKETCH_COLUMNS = [f"sketch_{i}" for i in range(NUM_MINHASHES // 8)]

# Offsets from a band's start. Pairwise distances are unique, so two bands share at most one value.
_BAND_OFFSETS = (0, 1, 4, 6)
# Lines with fewer matching MinHash values would share a band in under 8% of cases anyway.
_MIN_MATCHING_HASHES = 14
# Updating the min aggregates costs more than hashing, so each row batches several shingles.
_GRAMS_PER_ROW = 8
_SEEDS = random.Random(0).sample(range(-(2**31) + 1, 2**31), NUM_MINHASHES)


def compute_minhash_sketches(lines: DataFrame) -> DataFrame:
    """Return `id`, `letters` (the text length) and `SKETCH_COLUMNS` for `lines(id, text)`."""
    num_partitions = shuffle_partitions(lines.sparkSession)
    # Repartition first, since texts are cheaper to shuffle than their unpacked MinHash values.
    padded_df = lines.repartition(num_partitions, "id").selectExpr(
        "id", "length(text) AS letters", "binary(concat(' ', text, ' ')) AS bytes"
    )
    starts_df = padded_df.selectExpr(
        "*", f"greatest(length(bytes) - {GRAM_BYTES - 1}, 1) AS last"
    )
    starts_df = starts_df.selectExpr(
        "*", f"explode(sequence(1, last, {_GRAMS_PER_ROW})) AS start"
    )
    offsets = range(_GRAMS_PER_ROW)
    grams = (
        f"substring(bytes, least(start + {offset}, last), {GRAM_BYTES})"
        for offset in offsets
    )
    hashes = (
        f"int(shiftright(xxhash64({gram}), 32)) AS gram_{n}"
        for n, gram in enumerate(grams)
    )
    grams_df = starts_df.selectExpr("id", "letters", *hashes)
    seeded_hashes = (
        ", ".join(f"gram_{offset} ^ {seed}" for offset in offsets) for seed in _SEEDS
    )
    minhashes = (
        F.expr(f"min(least({args})) AS min_{n}") for n, args in enumerate(seeded_hashes)
    )
    lanes = [
        f"shiftleft(coalesce(min_{n}, 0) & 255L, {n % 8 * 8})"
        for n in range(NUM_MINHASHES)
    ]
    packed = (
        f"{' | '.join(lanes[8 * n : 8 * n + 8])} AS {name}"
        for n, name in enumerate(SKETCH_COLUMNS)
    )
    # Coalesce splits codegen into two stages, as the fused code would be too large to compile.
    minhashes_df = (
        grams_df.groupBy("id", "letters").agg(*minhashes).coalesce(num_partitions)
    )
    return minhashes_df.selectExpr("id", "letters", *packed)


def lsh_bands(sketches: DataFrame, col_indices: range) -> DataFrame:
    """Return `(id, bucket)` for bands starting in the given sketch columns. Bands wrap around."""
    args = ", ".join(
        f"{n}L, {SKETCH_COLUMNS[n]}, {SKETCH_COLUMNS[(n + 1) % len(SKETCH_COLUMNS)]}"
        for n in col_indices
    )
    stacked_df = sketches.selectExpr(
        "id", f"stack({len(col_indices)}, {args}) AS (number, own, after)"
    )
    starts_df = stacked_df.selectExpr("*", "explode(sequence(0, 7)) AS lane")
    window = "shiftrightunsigned(own, 8 * lane) | shiftleft(shiftleft(after, 8), 56 - 8 * lane)"
    mask = sum(255 << 8 * offset for offset in _BAND_OFFSETS)
    bucket = f"(({window}) & {mask}L) | shiftleft(8 * number + lane, 56) AS bucket"
    return starts_df.selectExpr("id", bucket)


def _count_differing_hashes(left: str, right: str) -> Column:
    mismatch_counts = []
    for name in SKETCH_COLUMNS:
        xor = f"({left}.{name} ^ {right}.{name})"
        mask = f"{0x0F0F0F0F0F0F0F0F}L"
        # OR each byte's nibbles together. Adding 0x0F then carries only if the byte is non-zero.
        carries = f"((({xor} | shiftright({xor}, 4)) & {mask}) + {mask}) & ~{mask}"
        mismatch_counts.append(f"bit_count({carries})")
    return F.expr(" + ".join(mismatch_counts))


def sketches_match(left: str, right: str) -> Column:
    """Check whether two sketch structs share more values than a chance band collision would."""
    return _count_differing_hashes(left, right) <= NUM_MINHASHES - _MIN_MATCHING_HASHES


def sketches_differ(left: str, right: str) -> Column:
    """Check whether two sketch structs share fewer values than near-duplicates typically do."""
    return _count_differing_hashes(left, right) > NUM_MINHASHES // 2
