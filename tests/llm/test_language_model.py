from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roompulse.llm import queries
from roompulse.llm.arrays import hash_arrays
from roompulse.llm.blocks import KeyRanges
from roompulse.llm.language_model import Prior, Sampler, score_texts
from tests.compare import assert_same_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    corpus_database,
    documents,
    edge_case_documents,
    words,
)

SHORT_CHAIN = Sampler(burn_in=0, samples=2)


def table_distribution(prior, customers, other_tables, base):
    """Compute the exact table-count distribution for one dish in a Chinese restaurant process."""
    weights = np.ones(1)
    for seated in range(customers):
        tables = np.arange(seated + 1)
        new_table_weights = (
            weights * (prior.strength + prior.discount * (other_tables + tables)) * base
        )
        weights = np.append(
            weights * (seated - prior.discount * tables), 0
        ) + np.append(0, new_table_weights)
        weights /= weights.sum()
    return weights


def make_docs_in_separate_blocks(spark, rows):
    rdd = spark.sparkContext.parallelize(rows, len(rows))
    return spark.createDataFrame(rdd, "doc_id long, text string")


@pytest.mark.parametrize("customers", [0, 1, 2, 7, 256, 257, 3000])
@pytest.mark.parametrize(("other_tables", "base"), [(20, 0.1), (5000, 0.02)])
def test_table_counts_follow_chinese_restaurant_process(customers, other_tables, base):
    prior, num_samples = Prior(0.7, 2.0), 5000
    params = (np.full(num_samples, value) for value in (customers, other_tables, base))
    table_counts = prior.draw_tables(*params, hash_arrays(np.arange(num_samples)))
    expected_probs = table_distribution(prior, customers, other_tables, base)
    assert table_counts.mean() == pytest.approx(
        expected_probs @ np.arange(customers + 1), rel=0.04
    )
    if customers <= 256:
        frequencies = np.bincount(table_counts, minlength=customers + 1) / num_samples
        assert frequencies == pytest.approx(expected_probs, abs=0.025)


def test_scores_match_closed_form_for_corpus_without_repeats(spark):
    sampler = Sampler(Prior(0.5, 1.0), Prior(0.25, 2.0), burn_in=1, samples=2)
    docs = documents(spark, [(1, "A b"), (2, "a new")])
    actual = dict(
        score_texts(docs, F.expr("doc_id = 2"), sampler)
        .select("doc_id", "score")
        .collect()
    )

    p_unknown = (2 + 0.25 * 3) / 4 / (2 + 3)
    p_known = (1 - 0.25) / (2 + 3) + p_unknown
    p_seen_bigram = (1 - 0.5 + (1 + 0.5) * p_known) / (1 + 1)
    expected = {
        1: p_seen_bigram**3,
        2: p_seen_bigram * (1 + 0.5) * p_unknown / (1 + 1) * p_known,
    }
    assert actual == pytest.approx(
        {doc_id: math.log10(prob) for doc_id, prob in expected.items()}
    )


def test_scores_depend_on_word_order_but_not_partitioning(spark):
    rng = random.Random(1)

    def generate_random_walk():
        positions = np.cumsum(rng.choices([1, 2], k=60))
        return [f"w{position % 30}" for position in positions]

    texts = [generate_random_walk() for _ in range(600)] + [
        rng.sample(generate_random_walk(), 60)
    ]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    single_partition_df, multi_partition_df = (
        score_texts(docs.repartition(n), F.expr("doc_id >= 599"), SHORT_CHAIN)
        for n in (1, 7)
    )
    ordered, shuffled = (
        single_partition_df.filter("held_out").orderBy("doc_id").collect()
    )

    assert_same_rows(single_partition_df, multi_partition_df)
    assert 2 < ordered.perplexity < 2.6 and shuffled.perplexity > 100
    assert ordered.score > ordered.base_score


def test_query_matches_reference_sql_and_beats_unigram_baseline_on_held_out_docs(
    spark, corpus
):
    database = corpus_database(corpus)
    ids = [
        doc_id
        for (doc_id,) in database.execute("SELECT doc_id FROM documents").fetchall()
    ]
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in ids]
    database.register("folds", pa.table({"doc_id": ids, "held_out": held_out}))

    actual = queries.language_model_scores(spark, corpus)
    expected = database.execute(queries.UNIGRAM_SCORES_SQL).fetchall()
    assert_same_rows(actual.drop("score", "perplexity"), expected)
    assert (
        actual.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_scores_every_edge_case_row(spark):
    rows = score_texts(
        edge_case_documents(spark), F.expr("doc_id = 4"), SHORT_CHAIN
    ).collect()
    lengths = [
        (doc_id, doc_id == 4, len(words(text)) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    num_train_tokens = sum(length for _, held_out, length in lengths if not held_out)
    assert_same_rows(
        [row[:5] for row in rows], [(*row, row[2], num_train_tokens) for row in lengths]
    )
    assert all(-math.inf < row.score < 0 for row in rows)


def test_seeded_scores_are_deterministic_for_duplicate_null_and_empty_rows_across_blocks(
    spark,
):
    # Synthetic texts. Some blocks have no repeated bigrams, and some are assigned none.
    rows = [
        (1, "a b a b a b c", -4.946056215097326),
        (1, "a b a b a b c", -4.946056215097326),
        (1, "b c a", -3.159592587749901),
        (None, "c a b", -2.9075103556583763),
        (2, None, -0.6896509403978666),
        (3, "", -0.6896509403978666),
        (4, "a b new c", -4.079022155416223),
        (5, "once only", -2.7430444724833043),
        (6, "x " * 300, -8.184382991032217),
    ]
    docs = make_docs_in_separate_blocks(spark, [row[:2] for row in rows])
    actual = score_texts(docs, F.expr("doc_id = 4"), Sampler(burn_in=1, samples=3))
    assert_same_rows(
        actual.select("doc_id", "n_tokens", "score"),
        [(doc_id, len(words(text)) + 1, score) for doc_id, text, score in rows],
    )


def test_blocks_emit_singleton_bigrams_once_and_other_words_twice(spark, monkeypatch):
    emitted_keys = spark.sparkContext.accumulator(0)
    original_tallies = KeyRanges.tallies

    def tallies_spy(ranges, blocks, tally):
        def tally_spy(data, docs):
            keys, *counts = tally(data, docs)
            emitted_keys.add(len(keys))
            return keys, *counts

        return original_tallies(ranges, blocks, tally_spy)

    monkeypatch.setattr(KeyRanges, "tallies", tallies_spy)
    # All texts use the same vocabulary, ordered so that no two texts share a bigram.
    vocab_size, num_blocks, num_sweeps = 101, 8, 2
    texts = [
        [f"w{n * step % vocab_size}" for n in range(1, vocab_size)]
        for step in range(1, num_blocks + 1)
    ]
    docs = make_docs_in_separate_blocks(spark, list(enumerate(map(" ".join, texts))))
    assert (
        score_texts(docs, F.lit(False), Sampler(burn_in=0, samples=num_sweeps)).count()
        == num_blocks
    )
    assert (
        emitted_keys.value
        <= 3 * num_blocks * vocab_size + (num_sweeps + 1) * vocab_size
    )


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_scores_are_zero_without_training_rows(spark, rows):
    actual = score_texts(
        documents(spark, rows), F.lit(True), Sampler(burn_in=0, samples=1)
    )
    assert_same_rows(actual, [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)] * len(rows))
