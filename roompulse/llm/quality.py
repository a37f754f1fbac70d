"""Quality rules: a decision list of threshold conjunctions, learned from labelled statistics.

Sequential covering grows one rule on two thirds of the examples, prunes it on the remaining third,
removes the covered examples and repeats (Fürnkranz and Widmer 1994; Cohen 1995). Statistics and
predictions are Spark expressions, so executors run no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.functions.binding import let
from roompulse.llm.sampling import bounded_sample
from roompulse.llm.tables import store
from roompulse.llm.text import WORD_PATTERN, null_to_empty, words

REPEAT_WINDOW = 8
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Features available to rules, as SQL expressions over the `text_statistics` columns.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "word_count": "double(n_words)",
    # Unlike the type-token ratio, this barely decreases with length for good-quality text.
    "vocabulary_exponent": "ln(n_distinct_words + 2) / ln(n_words + 2)",
    "rare_mark_share": "n_rare_marks / greatest(word_chars, 1)",
    "non_letter_share": "n_non_letters / greatest(word_chars, 1)",
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
}


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by windows that occur more than once."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            before = F.get(sorted_entries, index - 1)
            after = F.get(sorted_entries, index + 1)
            return (entry.window == before.window) | (entry.window == after.window)

        return F.sort_array(F.filter(sorted_entries, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts, lambda s, i: F.least(F.get(starts, i + 1) - s, width)
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, length: acc + length)

    width = F.lit(REPEAT_WINDOW)
    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    return let(let(F.sort_array(entries), find_duplicate_starts), count_covered_words)


def _count_repeated_words(tokens: Column) -> Column:
    starts = F.sequence(F.lit(1), F.size(tokens) - REPEAT_WINDOW + 1)
    windows = F.transform(
        starts, lambda s: F.concat_ws(" ", F.slice(tokens, s, REPEAT_WINDOW))
    )
    n_repeated = let(
        windows,
        lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), _count_words_in_repeated_windows(w)
        ),
    )
    return F.coalesce(F.when(F.size(tokens) > REPEAT_WINDOW, n_repeated), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and counts over the full `text` of each row. All counts are 0 for null text.

    Lines are split on line feeds and counted only if they contain a word. `n_dup_lines` counts
    duplicates of earlier lines. `n_repeat_words` counts words in repeated eight-word windows.
    `n_rare_marks` counts ASCII punctuation other than full stops, commas, apostrophes and hyphens.
    """
    text = null_to_empty("text")

    def compute_counts(parts: Column) -> Column:
        metrics = {
            "n_words": F.size(parts.words),
            "word_chars": F.length(F.concat_ws("", parts.words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_words(parts.words),
            "n_lines": F.size(parts.lines),
            "n_distinct_words": F.size(F.array_distinct(parts.words)),
            "n_rare_marks": F.regexp_count(text, F.lit(r"[\p{Punct}&&[^.,'-]]")),
            "n_non_letters": F.regexp_count(text, F.lit(r"[^\p{L}\x20\x09-\x0D]")),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    parts = F.struct(words(text).alias("words"), lines.alias("lines"))
    return docs.select(
        "doc_id", F.inline_outer(F.transform(F.array(parts), compute_counts))
    )


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold!r}D"

    def holds(self, examples: np.ndarray) -> np.ndarray:
        return (
            examples[:, list(FEATURES).index(self.feature)] > self.threshold
        ) == self.above


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules that override a default prediction. A rule matches if all conditions hold."""

    rules: tuple[Rule, ...]
    keeps_by_default: bool

    def sql(self) -> str:
        """Build a `CASE` over `FEATURES` that returns the first matching rule's text, or null."""
        predicates = [
            " AND ".join(condition.sql() for condition in rule) for rule in self.rules
        ]
        branches = " ".join(
            f"WHEN {predicate} THEN '{predicate}'" for predicate in predicates
        )
        return f"CASE {branches} END" if predicates else "CAST(NULL AS STRING)"

    def judge(self, statistics: DataFrame) -> DataFrame:
        """Add the first matching `rule` and a `passes` flag to each row of `text_statistics`."""
        features = statistics.withColumns(
            {name: F.expr(sql) for name, sql in FEATURES.items()}
        )
        classified = features.select(
            *statistics.columns, F.expr(self.sql()).alias("rule")
        )
        return classified.withColumn(
            "passes", F.isnull("rule") == self.keeps_by_default
        )


def _covers(rule: Rule, examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _best_condition(examples: np.ndarray, targets: np.ndarray) -> Condition | None:
    """Return the threshold condition with the highest FOIL gain, or None if no gain is positive."""
    best, best_gain = None, 1e-9
    for feature, values in zip(FEATURES, examples.T):
        levels, index = np.unique(values, return_inverse=True)
        hits = np.cumsum(np.bincount(index, targets))[:-1]
        rows = np.cumsum(np.bincount(index))[:-1]
        split_counts = {
            False: (hits, rows),
            True: (targets.sum() - hits, len(targets) - rows),
        }
        for above, (n_positive, n_covered) in split_counts.items():
            gains = n_positive * np.log(
                np.maximum(n_positive, 1) / n_covered / targets.mean()
            )
            if gains.max(initial=0) > best_gain:
                split = gains.argmax()
                best = Condition(
                    feature, above, float(levels[split : split + 2].mean())
                )
                best_gain = gains[split]
    return best


def _grow_rule(examples: np.ndarray, targets: np.ndarray, max_conditions: int) -> Rule:
    rule: Rule = ()
    while len(rule) < max_conditions and targets.any():
        condition = _best_condition(examples, targets)
        if condition is None:
            break
        covered = condition.holds(examples)
        rule = (*rule, condition)
        examples = examples[covered]
        targets = targets[covered]
    return rule


def _margin(rule: Rule, examples: np.ndarray, targets: np.ndarray) -> int:
    """Return the rule's true positive count minus its false positive count."""
    covered_targets = targets[_covers(rule, examples)]
    return 2 * int(covered_targets.sum()) - len(covered_targets)


def fit_decision_list(
    examples: np.ndarray,
    is_good: np.ndarray,
    max_conditions: int = 4,
    min_margin: int = 2,
) -> DecisionList:
    """Learn rules for the minority class from shuffled `examples` with one column per feature."""
    keeps_by_default = bool(2 * is_good.sum() >= len(is_good))
    targets, rules = is_good != keeps_by_default, []
    while targets.any():
        holdout = np.arange(len(targets)) % 3 == 2
        unpruned_rule = _grow_rule(
            examples[~holdout], targets[~holdout], max_conditions
        )
        if not unpruned_rule:
            break
        # `max` breaks ties in favour of the shortest prefix.
        prefixes = [
            unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)
        ]
        rule = max(
            prefixes, key=lambda p: _margin(p, examples[holdout], targets[holdout])
        )
        fails_holdout = _margin(rule, examples[holdout], targets[holdout]) < 0
        if fails_holdout or _margin(rule, examples, targets) < min_margin:
            break
        rules.append(rule)
        uncovered = ~_covers(rule, examples)
        examples, targets = examples[uncovered], targets[uncovered]
    return DecisionList(tuple(rules), keeps_by_default)


def learn_rules(
    statistics: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DecisionList:
    """Fit a decision list to `labels.quality` (1 is good) on at most `max_examples` rows.

    Examples are sampled by hash. Null labels are ignored, and a document with conflicting labels
    is treated as bad. With no examples, every document passes.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("good")).dropna()
    )
    features = statistics.selectExpr(
        "doc_id", *(f"{sql} AS {n}" for n, sql in FEATURES.items())
    )
    sample = bounded_sample(
        store(features.join(doc_labels, "doc_id")).rows, max_examples
    )
    rows = sample.select(*FEATURES, "good").collect()
    data = np.array(rows, float).reshape(-1, len(FEATURES) + 1)
    # Require a margin of at least 0.1% of the examples to avoid fitting label noise.
    return fit_decision_list(
        data[:, :-1], data[:, -1] > 0, min_margin=max(2, len(data) // 1000)
    )


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Learn rules from the labelled documents and apply them to all documents.

    Returns the `text_statistics`, `rule` and `passes` for every row, including duplicates and null
    ids. Null text is treated as empty, and long text is not truncated. Columns other than `doc_id`
    and `text` are ignored, and empty input produces empty output.
    """
    statistics = store(text_statistics(docs)).rows
    return learn_rules(statistics, labels, max_examples).judge(statistics)
