"""SimHash fingerprints and blocking keys for lines, using only native Spark expressions.

A line is normalised to its lower-cased alphanumeric tokens. Its SimHash has four blocks and uses
sparse projections: each word votes on the bits of only one block. Replacing a word therefore
changes at most two blocks, and by the pigeonhole principle the other two still match. In long
lines, the majority vote tolerates additional edits.

Lines with few long words have few or no features, so every line also gets character-based keys.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.binding import let

LETTER_PATTERN = r"[\p{L}\p{M}\p{N}]"
BLOCKS = 4
BUCKETS = {f"bucket_{a}_{b}": (a, b) for a, b in combinations(range(BLOCKS), 2)}

# Match runs of single-spaced words. Possessive quantifiers avoid backtracking, so any length works.
_CLAUSE_PATTERN = f"{LETTER_PATTERN}++(?: {LETTER_PATTERN}++)*+"

# Shorter words are mostly stop words, which would make all lines in a language look similar.
MIN_FEATURE_LETTERS = 4

# Up to this length, a similarity of 0.8 allows at most two edits.
_SHORT_LETTERS = 14

# Each sum packs the vote counts for four bits into separate lanes, so five sums give a block 20
# sign bits. A lane overflows only above 2,047 votes, and does so identically for the same words.
LANE_BITS = 11
_SUMS = 5
_LANE_ONES = sum(1 << lane * LANE_BITS for lane in range(4))


def normalise(line: Column) -> Column:
    return F.concat_ws(
        " ", F.regexp_extract_all(F.lower(line), F.lit(_CLAUSE_PATTERN), 0)
    )


def _extract_lanes(value: Column, shift: int) -> Column:
    return F.shiftright(value, shift).bitwiseAND(_LANE_ONES)


def _vote_aggregates(block: int) -> list[Column]:
    """Build a block's vote aggregates. Doubles hold the lanes exactly and avoid overflow checks."""
    word_hash = F.col(f"voter_{block}")
    terms = {
        f"votes_{block}_{shift}": _extract_lanes(word_hash, shift)
        for shift in range(_SUMS)
    }
    terms[f"voters_{block}"] = word_hash != 0
    totals = [
        F.coalesce(F.sum(v.cast("double")), F.lit(0.0)).alias(n)
        for n, v in terms.items()
    ]
    return [
        *totals,
        F.xxhash64(F.max(F.shiftright(word_hash, 40))).alias(f"tie_break_{block}"),
    ]


def _majority_bits(block: int) -> Column:
    """Return the majority vote for each bit of a block, or null if the block has no words.

    An even word count gets a tie-breaking vote, since ties would otherwise bias bits towards zero.
    """
    num_words = F.floor(f"voters_{block}")
    msb = LANE_BITS - 1
    tie_breaker = F.when(
        num_words.bitwiseAND(1) == 0, F.col(f"tie_break_{block}")
    ).otherwise(0)
    # Offset each lane so that its most significant bit is set by more than half of the votes.
    offset = F.bitwise_not(F.shiftright(num_words, 1)).bitwiseAND(2**msb - 1) * float(
        _LANE_ONES
    )
    signs = F.lit(0)
    for shift in range(_SUMS):
        votes = F.floor(
            offset
            + F.col(f"votes_{block}_{shift}")
            + _extract_lanes(tie_breaker, shift)
        )
        signs = signs.bitwiseOR(F.shiftleft(_extract_lanes(votes, msb), shift))
    return F.when(num_words > 0, signs)


def _bucket_key(block_a: int, block_b: int) -> Column:
    """Return the bucket key for a pair of blocks, or null if they have under two words in total.

    If one block is empty, the other's sign bits are too short a key, so its vote counts are used.
    """
    keys = [f"shiftleft(signs_{block_a}, {_SUMS}) | signs_{block_b}"]
    for block in (block_a, block_b):
        vote_cols = ", ".join(f"votes_{block}_{shift}" for shift in range(_SUMS))
        keys.append(f"IF(voters_{block} > 1, xxhash64({vote_cols}), NULL)")
    return F.expr(
        f"coalesce({', '.join(keys)}) ^ {(block_a * BLOCKS + block_b) << 56}L"
    )


def simhash(lines: DataFrame) -> DataFrame:
    """Replace a normalised `line` with its sign bits and `BUCKETS`, keyed by all other columns."""
    keys = lines.drop("line").columns
    words = lines.select(
        *keys, F.posexplode_outer(F.split("line", " ")).alias("place", "word")
    )
    is_feature = f"length(word) >= {MIN_FEATURE_LETTERS}"
    # Keep the first word even if it is not a feature, so that every line has a row.
    hashed_df = words.filter(f"{is_feature} OR coalesce(place, 0) = 0").selectExpr(
        *keys, f"IF({is_feature}, shiftrightunsigned(xxhash64(word), 1), 0) AS voter"
    )
    hashes = (
        f"IF(shiftright(voter, 61) = {b}, voter, 0) AS voter_{b}" for b in range(BLOCKS)
    )
    aggs = (agg for block in range(BLOCKS) for agg in _vote_aggregates(block))
    signs = {f"signs_{block}": _majority_bits(block) for block in range(BLOCKS)}
    signs_df = (
        hashed_df.selectExpr(*keys, *hashes).groupBy(keys).agg(*aggs).withColumns(signs)
    )
    return signs_df.select(
        *keys, *signs, *(_bucket_key(*pair).alias(n) for n, pair in BUCKETS.items())
    )


def letter_keys(text: Column) -> Column:
    """Return the distinct character-based blocking keys of a normalised `text`.

    Two short texts with a similarity of 0.8 match after deleting up to a fifth of the characters
    from each. Two longer texts at edit distance one share either their first or their second half.
    """
    return let(F.length(text), partial(_letter_keys, text))


def _letter_keys(text: Column, size: Column) -> Column:
    def delete_each_char(value: Column, start: Column) -> Column:
        """Return each single-character deletion of `value` from `start` on, then `value` itself."""
        positions = F.sequence(start, F.length(value) + 1)
        return F.transform(positions, lambda pos: F.overlay(value, F.lit(""), pos, 1))

    deletes_1 = delete_each_char(text, F.lit(1))
    deletes_2 = F.flatten(
        F.transform(deletes_1, lambda value, i: delete_each_char(value, i + 1))
    )
    variants = (
        F.when(size < 5, F.array(text)).when(size < 10, deletes_1).otherwise(deletes_2)
    )
    deletion_keys = F.transform(variants, lambda variant: F.xxhash64(variant))
    # An insertion can shift the midpoint, so also split as if the text were one character shorter.
    splits = [
        (side, F.shiftright(size - d, 1)) for side in (F.left, F.right) for d in (0, 1)
    ]
    half_keys = F.array(
        *(F.xxhash64(side(text, n), F.lit(side is F.left)) for side, n in splits)
    )
    keys = F.when(size > _SHORT_LETTERS, half_keys).when(
        size < _SHORT_LETTERS, deletion_keys
    )
    return F.array_distinct(keys.otherwise(F.concat(half_keys, deletion_keys)))
