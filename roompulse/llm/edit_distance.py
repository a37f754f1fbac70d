"""An exact edit similarity check in pure Spark expressions that usually avoids quadratic time."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from roompulse.functions.binding import let

# Up to this length, the exact distance is cheaper to compute than any bound.
_SHORT_LETTERS = 128
# Long texts are first compared in segments of this length.
_SEGMENT_LETTERS = 500
# Above this length, the linear-time bounds are checked first, even for uncertain pairs.
_UNCERTAIN_PAIR_LETTERS = 2000
# Prefixes are probed with substrings of this length, at these multiples of the maximum distance.
_PROBE_LETTERS = 12
_PROBE_STEPS = (0, 0.5, 1, 1.5)


def _missing_letters_lower_bound(a: Column, b: Column) -> Column:
    """Lower-bound the edit distance by counting the longer text's characters the other lacks."""

    def add_common_count(acc: Column, char: Column) -> Column:
        return acc + F.least(
            *(F.length(t) - F.length(F.replace(t, char)) for t in (a, b))
        )

    max_length = F.greatest(F.length(a), F.length(b))
    common_count = F.aggregate(
        F.array_distinct(F.split(a, "")), F.lit(0), add_common_count
    )
    return F.when(max_length > _UNCERTAIN_PAIR_LETTERS, max_length - common_count)


def _prefix_lower_bound(a: Column, b: Column, max_edits: Column) -> Column:
    """Lower-bound the edit distance by comparing prefixes.

    Trimming the same number of characters from the end of both texts never increases the distance.
    The prefixes are just long enough for unrelated texts to differ by more than `max_edits`.
    """
    trim = F.greatest(F.length(a), F.length(b)) - (max_edits * 1.5).cast("int")
    return F.when(
        trim > 0,
        F.levenshtein(*(F.left(text, F.length(text) - trim) for text in (a, b))),
    )


def _orient_by_mismatch(a: Column, b: Column, max_edits: Column) -> Column:
    """Return both texts, reversed if their prefixes are more similar than their suffixes.

    Reversing both preserves the edit distance.
    """

    def count_matches(source: Column, target: Column) -> Column:
        starts = ((max_edits * step).cast("int") + 1 for step in _PROBE_STEPS)
        probes = (F.substring(source, start, _PROBE_LETTERS) for start in starts)
        return sum(
            F.contains(F.left(target, max_edits * 2), probe).cast("int")
            for probe in probes
        )

    def choose_orientation(rev: Column) -> Column:
        return F.when(
            count_matches(a, b) > count_matches(rev[0], rev[1]), rev
        ).otherwise(F.array(a, b))

    return let(F.array(F.reverse(a), F.reverse(b)), choose_orientation)


def _is_within_distance(a: Column, b: Column, max_edits: Column) -> Column:
    """Check whether the exact distance is at most `max_edits`, trying the prefix bound first."""
    within_limit = F.call_function("levenshtein", a, b, max_edits) >= 0
    return F.when(_prefix_lower_bound(a, b, max_edits) > max_edits, False).otherwise(
        within_limit
    )


def _piecewise_upper_bound(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance of long texts by summing it over evenly split segments."""
    num_segments = F.ceil(F.length(a) / _SEGMENT_LETTERS)

    def add_distance(acc: Column, index: Column) -> Column:
        sizes = [F.ceil(F.length(text) / num_segments) for text in (a, b)]
        x, y = (
            F.substring(text, index * size + 1, size)
            for text, size in zip((a, b), sizes)
        )
        return acc + F.levenshtein(x, y)

    return F.when(
        num_segments > 2,
        F.aggregate(F.sequence(F.lit(0), num_segments - 1), F.lit(0), add_distance),
    )


def _greedy_distance(a: Column, b: Column) -> Column:
    """Upper-bound the edit distance of two word arrays with a single-pass greedy alignment.

    Each word of `a` is matched to the next equal word nearby in `b`, and the gaps between matches
    count as edits. The lookahead window grows with the length of the current gap.
    """

    def add_gap_cost(state: Column, num_words: Column) -> Column:
        skipped_chars = F.length(
            F.concat_ws(" ", F.slice(b, state[0], num_words), F.lit(""))
        )
        return state[2] + F.greatest(state[1], skipped_chars)

    def align_word(state: Column, word: Column) -> Column:
        pos, gap, cost = state[0], state[1], state[2]

        def next_state(offset: Column) -> Column:
            matched = F.array(pos + offset, F.lit(0), add_gap_cost(state, offset - 1))
            unmatched = F.array(pos, gap + F.length(word) + 1, cost)
            return F.when(offset > 0, matched).otherwise(unmatched)

        match_offset = F.array_position(
            F.slice(b, pos, 2 + F.shiftright(gap, 2)), word
        ).cast("int")
        aligned = F.when(
            F.get(b, pos - 1) == word, F.array(pos + 1, F.lit(0), cost + gap)
        )
        return aligned.otherwise(let(match_offset, next_state))

    initial_state = F.lit([1, 0, 0]).cast("array<int>")
    return F.aggregate(
        a, initial_state, align_word, lambda state: add_gap_cost(state, F.size(b))
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Drop the common prefix of the two word arrays in `pair` and reverse what remains."""

    def reverse_suffixes(start: Column) -> Column:
        return F.transform(
            pair, lambda line: F.reverse(F.slice(line, start, F.size(line)))
        )

    matches = F.zip_with(pair[0], pair[1], lambda x, y: x.eqNullSafe(y))
    return let(
        F.array_position(F.array_append(matches, False), False).cast("int"),
        reverse_suffixes,
    )


def similar(
    a: Column, b: Column, threshold: float, uncertain: Column | bool = False
) -> Column:
    """Check whether `1 - edit distance / max length >= threshold` for two normalised lines.

    Edit distance takes quadratic time, so the common prefix and suffix are stripped first, and the
    exact distance is computed only if the cheap bounds are inconclusive.
    An `uncertain` pair, such as two lines that quote the same passage, is compared directly,
    starting from the end that differs more. This hint affects run time only, never the result.
    """
    max_length = F.greatest(F.length(a), F.length(b))

    def compare_with_bounds(max_edits: Column, words: Column, texts: Column) -> Column:
        length_a = F.length(texts[0])
        length_b = F.length(texts[1])
        return (
            F.when(F.greatest(length_a, length_b) <= max_edits, True)
            .when(F.abs(length_a - length_b) > max_edits, False)
            .when(_greedy_distance(words[0], words[1]) <= max_edits, True)
            .when(_missing_letters_lower_bound(texts[0], texts[1]) > max_edits, False)
            .when(_piecewise_upper_bound(texts[0], texts[1]) <= max_edits, True)
            .otherwise(_is_within_distance(texts[0], texts[1], max_edits))
        )

    def compare_words(max_edits: Column, words: Column) -> Column:
        texts = F.transform(words, lambda line: F.concat_ws(" ", line, F.lit("")))
        return let(texts, partial(compare_with_bounds, max_edits, words))

    def check_distance(max_edits: Column) -> Column:
        direct_check = let(
            _orient_by_mismatch(a, b, max_edits),
            lambda p: _is_within_distance(p[0], p[1], max_edits),
        )
        stripped = let(
            F.array(F.split(a, " "), F.split(b, " ")), _strip_common_prefix_and_reverse
        )
        bounded_check = let(
            let(stripped, _strip_common_prefix_and_reverse),
            partial(compare_words, max_edits),
        )
        return (
            F.when(max_length <= _SHORT_LETTERS, _is_within_distance(a, b, max_edits))
            .when(
                F.lit(uncertain) & (max_length <= _UNCERTAIN_PAIR_LETTERS), direct_check
            )
            .otherwise(bounded_check)
        )

    return let(F.floor(max_length * (1 - threshold) + 1e-9).cast("int"), check_distance)
