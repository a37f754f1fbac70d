"""Build phrase-based blocking keys for normalised lines, using only Spark expressions.

Long lines in the same language share so many short substrings that their LSH bands collide by
chance, and these collisions grow quadratically with corpus size. They rarely share a *phrase*: a
skip-gram of nearby long words. Replacing a fifth of a line's words preserves about a third of its
phrases, and a match only needs one of them to be among the smallest hashes of both versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.llm.simhash import MIN_FEATURE_LETTERS

PHRASE_KEYS = 20

# Word offsets from the start of a phrase. Gaps make some phrases robust to evenly spaced edits.
_SKIP_GRAM_OFFSETS = ((0, 1, 2, 3), (0, 1, 3, 4), (0, 2, 4, 6))
# Phrase keys only suffice for lines with this many distinct long words and one per this many bytes.
_MIN_WORDS = 16
_BYTES_PER_WORD = 16


def _phrase_hashes(shape: tuple[int, ...]) -> Column:
    """Hash every phrase with the offsets in `shape`. `from_n` holds the words from offset n on."""
    leading_words = ", ".join(f"from_{offset}[start]" for offset in shape[:-1])
    return F.expr(
        f"transform(from_{shape[-1]}, (word, start) -> xxhash64({leading_words}, word))"
    )


def phrase_keys(lines: DataFrame) -> DataFrame:
    """Map `lines(id, text)` to `(id, keys, text)`. `text` is null unless more keys are needed."""
    long_words = (
        f"filter(split(text, ' '), word -> length(word) >= {MIN_FEATURE_LETTERS})"
    )
    # Explode a single-element array so the words are evaluated once, not at every reference.
    word_hashes = (
        f"explode(array(transform({long_words}, word -> xxhash64(word)))) AS words"
    )
    offsets = sorted(set().union(*_SKIP_GRAM_OFFSETS))
    suffixes = ", ".join(
        f"slice(words, {n + 1}, size(words)) AS from_{n}" for n in offsets
    )
    hashed_lines = lines.selectExpr("id", "text", word_hashes)
    hashes = F.array_distinct(F.concat(*map(_phrase_hashes, _SKIP_GRAM_OFFSETS)))
    has_min_words = f"size(array_distinct(words)) >= {_MIN_WORDS}"
    has_coverage = (
        f"{has_min_words} AND octet_length(text) <= {_BYTES_PER_WORD}L * size(words)"
    )
    return hashed_lines.selectExpr("*", f"inline(array(struct({suffixes})))").select(
        "id",
        F.slice(F.sort_array(hashes), 1, PHRASE_KEYS).alias("keys"),
        F.expr(f"IF({has_coverage}, NULL, text) AS text"),
    )
