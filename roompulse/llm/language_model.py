"""Perplexity under a hierarchical Pitman-Yor bigram model (Teh 2006).

This module uses Chinese restaurant process terminology. Each context (the preceding word) is a
restaurant, the tokens that follow it are its customers, and their word types are its dishes. Each
table contributes one customer to a shared root restaurant, whose base distribution is uniform over
the vocabulary plus one unknown word. Predictions depend on the seating only through the table count
per dish, so the Gibbs sampler resamples that count for all of a dish's customers at once. Dishes
are resampled in parallel, conditioned on the other dishes' table counts from the previous sweep,
and Spark aggregates the counts per restaurant between sweeps.

A singleton bigram always has one table. Singletons are aggregated per word once, so a sweep only
shuffles the repeated bigrams, their words, and one entry per vocabulary word.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roompulse.llm.arrays import hash_arrays, pack_arrays, sum_by
from roompulse.llm.blocks import (
    NO_BLOCK,
    Arrays,
    KeyRanges,
    lookup_global_totals,
    sum_partial_counts,
    map_blocks_with_totals,
    build_word_blocks,
)
from roompulse.llm.tables import StoredTable, store

# Above this many customers, a dish's table count is sampled from a large-count approximation.
EXACT_CUSTOMERS = 256

# Key of the end-of-text token, which is also the context of a text's first word.
_BOUNDARY = 0
_SEATING_SCHEMA = "data binary, docs array<long>"
_INITIAL_SEATING_SCHEMA = (
    f"{_SEATING_SCHEMA}, word_counts binary, repeated_pairs binary"
)
_ROOT_METRICS = ("tokens", "vocabulary", "customers", "tables")


@dataclass(frozen=True)
class Prior:
    """The parameters of a Pitman-Yor process, and its conditional distribution of table counts."""

    discount: float
    strength: float

    def _log_stirling(self) -> np.ndarray:
        """Return log generalised Stirling numbers, indexed by `[customers, tables]`."""
        logs = np.full((EXACT_CUSTOMERS + 1, EXACT_CUSTOMERS + 1), -np.inf)
        logs[1, 1] = 0
        for customers in range(1, EXACT_CUSTOMERS):
            tables = np.arange(1, customers + 1)
            log_existing = logs[customers, tables] + np.log(
                customers - self.discount * tables
            )
            logs[customers + 1, tables] = np.logaddexp(
                logs[customers, tables - 1], log_existing
            )
            logs[customers + 1, customers + 1] = 0
        return logs

    def _large_count_mean(
        self, customers: np.ndarray, weight: np.ndarray, base: np.ndarray
    ):
        """Approximate the mean table count at the seating generating function's saddle point."""
        discount = self.discount
        low = np.full(len(customers), -700.0)
        high = -1e-12
        for _ in range(50):
            middle = (low + high) / 2
            rate = customers * np.exp((1 - discount) * middle) / -np.expm1(middle)
            table_factor = -np.expm1(discount * middle)
            above = rate * (1 - base * table_factor) > weight * base
            low = np.where(above, low, middle)
            high = np.where(above, middle, high)
        return 1 + rate * table_factor / discount

    def draw_tables(
        self,
        customers: np.ndarray,
        other_tables: np.ndarray,
        base: np.ndarray,
        noise: np.ndarray,
    ) -> np.ndarray:
        """Sample each dish's table count, given its restaurant's `other_tables` and its `base`.

        `base` is the base probability. `noise` is a 63-bit hash per dish for deterministic retries.
        """
        weight = self.strength + self.discount * other_tables
        quantile = ((noise >> 11) + 0.5) / 2**52
        tables = np.minimum(customers, 1)
        log_stirling = self._log_stirling()
        for width in 1 << np.arange(1, EXACT_CUSTOMERS.bit_length()):
            dishes = np.flatnonzero((customers > width // 2) & (customers <= width))
            new_table_weight = (
                weight[dishes, None] + self.discount * np.arange(width)
            ) * base[dishes, None]
            log_weights = log_stirling[customers[dishes], 1 : width + 1] + np.log(
                new_table_weight
            ).cumsum(axis=1)
            cdf = np.exp(log_weights - log_weights.max(axis=1, keepdims=True)).cumsum(
                axis=1
            )
            tables[dishes] = 1 + (cdf < cdf[:, -1:] * quantile[dishes, None]).sum(
                axis=1
            )

        large = np.flatnonzero(customers > EXACT_CUSTOMERS)
        mean = self._large_count_mean(customers[large], weight[large], base[large])
        stddev = np.sqrt((mean - 1) * np.maximum(1 - mean / customers[large], 0))
        deviate = np.log(quantile[large] / (1 - quantile[large])) * np.sqrt(3) / np.pi
        tables[large] = np.clip(np.rint(mean + stddev * deviate), 1, customers[large])
        return tables


class _WordTotals(NamedTuple):
    """Corpus-wide counts for a block's words under one seating."""

    root_customers: np.ndarray
    root_tables: np.ndarray
    own_tables: np.ndarray


class _Seating(NamedTuple):
    """Sampler state for the repeated bigrams that a block owns, along with their words."""

    words: np.ndarray
    context: np.ndarray
    dish: np.ndarray
    customers: np.ndarray
    tables: Arrays  # one array per retained sweep; only the latest sweep during burn-in

    @classmethod
    def of(cls, data: Arrays) -> _Seating:
        words, context, dish, customers, *tables = data
        return cls(words, context, dish, customers, tables)

    def row(self) -> dict:
        data = pack_arrays(
            self.words, self.context, self.dish, self.customers, *self.tables
        )
        return {"data": [data], "docs": pa.array([[]], pa.list_(pa.int64()))}


def _vocabulary(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's sorted word keys, including the end token, and their inverse indices."""
    return np.unique(np.append(hashes, _BOUNDARY), return_inverse=True)


class _Bigrams:
    """A block's tokens and its distinct `(context, dish)` bigrams, sorted by key."""

    def __init__(self, words: Arrays, docs: pa.Array):
        hashes, codes, counts = words
        self.words, word_indices = _vocabulary(hashes)
        self.tokens = np.insert(
            word_indices[codes], np.cumsum(counts), word_indices[-1]
        )
        self.lengths = counts + 1
        held_out = docs.field("held_out").to_numpy(zero_copy_only=False)
        self.training = np.repeat(~held_out, self.lengths)

        contexts = np.roll(self.tokens, 1)
        keys = hash_arrays(self.words[contexts], self.words[self.tokens])
        self.keys, self.pair = np.unique(keys, return_inverse=True)
        self.context, self.dish = np.empty((2, len(self.keys)), np.int64)
        self.context[self.pair], self.dish[self.pair] = contexts, self.tokens


def _count_pairs(words: Arrays, docs: pa.Array) -> Arrays:
    bigrams = _Bigrams(words, docs)
    return bigrams.keys, sum_by(bigrams.pair, bigrams.training, len(bigrams.keys))


def _count_sampled_tables(data: Arrays, docs: pa.Array) -> Arrays:
    seating = _Seating.of(data)
    keys = hash_arrays(seating.words[seating.context], seating.words[seating.dish])
    return keys, sum(seating.tables)


def _request_pair_totals(data: Arrays, docs: pa.Array) -> Arrays:
    """Return zero counts in the `_count_sampled_tables` format, used only to look up totals."""
    (keys,) = data
    return keys, np.zeros_like(keys)


def _count_word_tables(sweeps: int, data: Arrays, docs: pa.Array) -> Arrays:
    """Count each word's tables as dish and context in the last `sweeps`, with zero occurrences."""
    seating = _Seating.of(data)
    size = len(seating.words)
    roles = (seating.dish, seating.context)
    sums = (
        sum_by(role, tables, size)
        for tables in seating.tables[-sweeps:]
        for role in roles
    )
    return seating.words, np.zeros_like(seating.words), *sums


def _count_word_occurrences(sweeps: int, data: Arrays, docs: pa.Array) -> Arrays:
    """Return the fixed occurrence and singleton counts in the `_count_word_tables` format."""
    words, occurrences, dish_singletons, context_singletons = data
    return [words, occurrences] + [dish_singletons, context_singletons] * sweeps


def _request_word_totals(sweeps: int, words: Arrays, docs: pa.Array) -> Arrays:
    """Return zero counts for every word in a block, in the `_count_word_tables` format."""
    keys, _ = _vocabulary(words[0])
    return [keys] + [np.zeros_like(keys)] * (1 + 2 * sweeps)


def _totals(keys: np.ndarray, *totals: np.ndarray) -> Arrays:
    return totals


def _initial_seating(words: Arrays, docs: pa.Array, pairs: Arrays) -> dict:
    """Initialise each repeated bigram that this block owns with ceil(sqrt(customers)) tables.

    Data that is constant across sweeps goes in separate columns: the block's `word_counts`, and
    `repeated_pairs`, the keys of its bigrams that occur more than once in the training corpus.
    """
    bigrams, (customers, owned) = _Bigrams(words, docs), pairs
    singleton = owned * customers == 1
    repeated = owned * customers > 1
    size = len(bigrams.words)
    pair_words = np.append(bigrams.context[repeated], bigrams.dish[repeated])
    unique_words, word_indices = np.unique(pair_words, return_inverse=True)
    context, dish = np.split(word_indices, 2)
    tables = np.ceil(np.sqrt(customers[repeated]))
    seating = _Seating(
        bigrams.words[unique_words], context, dish, customers[repeated], [tables]
    )
    word_counts = pack_arrays(
        bigrams.words,
        sum_by(bigrams.tokens, bigrams.training, size),
        np.bincount(bigrams.dish[singleton], minlength=size),
        np.bincount(bigrams.context[singleton], minlength=size),
    )
    repeated_pairs = pack_arrays(bigrams.keys[customers > 1])
    return seating.row() | {
        "word_counts": [word_counts],
        "repeated_pairs": [repeated_pairs],
    }


@dataclass(frozen=True)
class Sampler:
    """Gibbs sampler with a prior per level. Discards `burn_in` sweeps, then averages `samples`."""

    context: Prior = Prior(discount=0.8, strength=10.0)
    root: Prior = Prior(discount=0.6, strength=10.0)
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def _root_probability(
        self, words: _WordTotals, root_stats: dict[str, int]
    ) -> np.ndarray:
        discount = self.root.discount
        strength = self.root.strength
        backoff_mass = (strength + discount * root_stats["tables"]) / (
            root_stats["vocabulary"] + 1
        )
        discounted_counts = words.root_customers - discount * words.root_tables
        return (discounted_counts + backoff_mass) / (strength + root_stats["customers"])

    def seat_root(
        self,
        stats_by_sweep: dict[int, dict | None],
        keys: np.ndarray,
        occurrences: np.ndarray,
        *totals,
    ) -> Arrays:
        """Sample root table counts for one key range of words, over one or more sweeps.

        `stats_by_sweep` holds the root statistics before each sweep. New ones come from the last.
        """
        word_totals = []
        for (sweep, root_stats), customers, own_tables in zip(
            stats_by_sweep.items(), totals[::2], totals[1::2]
        ):
            tables = np.minimum(customers, 1)
            if root_stats:
                other_tables = np.full(len(keys), root_stats["tables"] - 1)
                uniform = np.full(len(keys), 1 / (root_stats["vocabulary"] + 1))
                noise = hash_arrays(self.seed, sweep, keys)
                tables = self.root.draw_tables(customers, other_tables, uniform, noise)
            word_totals += _WordTotals(customers, tables, own_tables)
        # Occurrences are the same in every sweep, and only scoring needs them.
        scoring_counts = [occurrences] if sweep == self.burn_in + self.samples else []
        metrics = occurrences, occurrences > 0, customers, tables
        return *metrics, *word_totals, *scoring_counts

    def seat_contexts(
        self,
        sweep: int,
        root_stats: dict[str, int],
        data: Arrays,
        docs: pa.Array,
        word_totals: Arrays,
    ) -> dict:
        """Resample the table counts of the bigrams that one block owns."""
        seating = _Seating.of(data)
        if not word_totals:
            return seating.row()
        words = _WordTotals(*word_totals[:3])
        tables = self.context.draw_tables(
            seating.customers,
            words.own_tables[seating.context] - seating.tables[-1],
            self._root_probability(words, root_stats)[seating.dish],
            hash_arrays(
                self.seed,
                sweep,
                seating.words[seating.context],
                seating.words[seating.dish],
            ),
        )
        retained_samples = seating.tables if sweep > self.burn_in + 1 else []
        return seating._replace(tables=[*retained_samples, tables]).row()

    def score(
        self, sample_stats: list[dict], words: Arrays, docs: pa.Array, *lookups: Arrays
    ) -> dict:
        """Score a block's documents using predictive probabilities averaged over the samples."""
        (customers, _), sampled_tables, (*word_totals, occurrences, _) = lookups
        bigrams = _Bigrams(words, docs)
        discount = self.context.discount
        strength = self.context.strength
        tables = customers.astype(float)
        if sampled_tables:
            tables[customers > 1] = sampled_tables[0] / self.samples
        mass = customers - discount * tables
        for sample, root_stats in enumerate(sample_stats):
            totals = _WordTotals(*word_totals[3 * sample : 3 * sample + 3])
            backoff = (strength + discount * totals.own_tables) / self.samples
            mass += (
                backoff[bigrams.context]
                * self._root_probability(totals, root_stats)[bigrams.dish]
            )
        # Each occurrence of a word is followed by one token, so its count is its context's total.
        probability = mass / (strength + occurrences[bigrams.context])
        unigram_prob = (occurrences + 1) / (
            root_stats["tokens"] + root_stats["vocabulary"] + 1
        )

        starts = np.cumsum(bigrams.lengths) - bigrams.lengths
        return {
            "doc_id": docs.field("doc_id"),
            "held_out": docs.field("held_out"),
            "n_tokens": bigrams.lengths,
            "n_known": np.add.reduceat(
                np.minimum(occurrences, 1)[bigrams.tokens], starts
            ),
            "train_tokens": np.full(len(docs), root_stats["tokens"]),
            "base_score": np.add.reduceat(
                np.log10(unigram_prob)[bigrams.tokens], starts
            ),
            "score": np.add.reduceat(np.log10(probability)[bigrams.pair], starts),
        }


def _clear_block_ids(seating: StoredTable) -> DataFrame:
    return seating.rows.withColumn("block", F.lit(NO_BLOCK))


def _partial_word_counts(
    ranges: KeyRanges, counts: StoredTable, seating: DataFrame, sweeps: int
) -> DataFrame:
    """Union the fixed per-word `counts` with table counts from the last `sweeps` of `seating`."""
    fixed_counts = ranges.tallies(counts.rows, partial(_count_word_occurrences, sweeps))
    return fixed_counts.union(
        ranges.tallies(seating, partial(_count_word_tables, sweeps))
    )


def _run_chain(
    blocks: StoredTable, sampler: Sampler
) -> tuple[list[StoredTable], list[dict]]:
    """Run the Gibbs chain and return `Sampler.score` lookups and per-sample root statistics."""
    pair_ranges = KeyRanges.for_blocks(blocks)
    word_ranges = KeyRanges.for_blocks(blocks, "entries")
    pair_totals = lookup_global_totals(
        pair_ranges.tallies(blocks.rows, _count_pairs), _totals
    )
    initial = store(
        map_blocks_with_totals(
            blocks.rows, [pair_totals], _initial_seating, _INITIAL_SEATING_SCHEMA
        )
    )
    block_counts = initial.rows.withColumn("data", F.col("word_counts"))
    counts = store(
        sum_partial_counts(
            word_ranges.tallies(block_counts, partial(_count_word_occurrences, 1))
        )
    )

    seating, stats_by_sweep = initial, {0: None}
    sweeps = range(1, sampler.burn_in + sampler.samples + 1)
    for sweep in sweeps:
        partial_counts = _partial_word_counts(word_ranges, counts, seating.rows, 1)
        sample_root = partial(sampler.seat_root, {sweep - 1: stats_by_sweep[sweep - 1]})
        totals = lookup_global_totals(partial_counts, sample_root, _ROOT_METRICS)
        previous, stats_by_sweep[sweep] = seating, totals.figures
        sample_contexts = partial(sampler.seat_contexts, sweep, totals.figures)
        seating = store(
            map_blocks_with_totals(
                previous.rows, [totals], sample_contexts, _SEATING_SCHEMA
            )
        )
        totals.free()
        if previous is not initial:
            previous.free()

    repeated_pairs = initial.rows.withColumn("data", F.col("repeated_pairs"))
    requests = pair_ranges.tallies(repeated_pairs, _request_pair_totals)
    partial_counts = pair_ranges.tallies(
        _clear_block_ids(seating), _count_sampled_tables
    )
    table_totals = lookup_global_totals(requests.union(partial_counts), _totals)
    initial.free()

    # Blocks fetch word totals for all retained sweeps at once, so scale the range count to match.
    # Randomness comes only from hashes, so the earlier root samples are reproduced exactly.
    ranges = replace(word_ranges, count=word_ranges.count * sampler.samples)
    requests = ranges.tallies(
        blocks.rows, partial(_request_word_totals, sampler.samples)
    )
    partial_counts = _partial_word_counts(
        ranges, counts, _clear_block_ids(seating), sampler.samples
    )
    retained = sweeps[sampler.burn_in :]
    sample_root = partial(
        sampler.seat_root, {sweep: stats_by_sweep[sweep] for sweep in retained}
    )
    totals = lookup_global_totals(
        requests.union(partial_counts), sample_root, _ROOT_METRICS
    )
    counts.free()
    seating.free()
    return [pair_totals, table_totals, totals], [
        stats_by_sweep[sweep] for sweep in retained[1:]
    ] + [totals.figures]


def score_texts(
    docs: DataFrame, held_out: Column, sampler: Sampler = Sampler()
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document's full `text`.

    Tokens are the words, with A-Z lower-cased, plus one end token. Returns per row: `doc_id`,
    `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score` (log10
    probability under add-one unigrams), `score` (the same under the model) and `perplexity`.

    A null or empty text contains only the end token. Rows with a null `held_out` are used for
    training. Duplicate rows count each time, ids may be null, and other columns are ignored. With
    no training rows, every score is 0. Empty input gives empty output. Results do not depend on
    partitioning.
    """
    if sampler.samples < 1:
        raise ValueError("at least one sweep must be sampled")
    held_out_col = F.coalesce(held_out, F.lit(False)).alias("held_out")
    blocks = build_word_blocks(
        docs.select(F.col("doc_id").cast("long"), held_out_col, "text")
    )
    lookups, sample_stats = _run_chain(blocks, sampler)
    schema = """doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long,
        base_score double, score double"""
    score_fn = partial(sampler.score, sample_stats)
    scores = store(
        map_blocks_with_totals(blocks.rows, lookups, score_fn, schema).drop("block")
    ).rows
    for table in (blocks, *lookups):
        table.free()
    return scores.withColumn("perplexity", F.expr("pow(10, -score / n_tokens)"))
