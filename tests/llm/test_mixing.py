from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from roompulse.llm import queries
from roompulse.llm.mixing import capped_targets, draw_counts, mix_sources, permute
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import documents, random_text, words


def test_excess_is_redistributed_until_no_target_exceeds_its_cap():
    # Uncapped: 500, 200, 100, 200. Source 2 exceeds its cap only after source 1's excess is added.
    targets = capped_targets([10, 100, 445, 445, 0], [5, 2, 1, 2, 0], Fraction(1000), 3)
    assert targets == [30, 300, Fraction(670, 3), Fraction(1340, 3), 0]


@pytest.mark.parametrize("size", [0, 1, 2, 5, 16, 17, 1000])
def test_indexes_are_permuted_within_their_range(size):
    perm_a, perm_b = (
        permute(np.arange(size + 1), size, np.array([key])) for key in (1, 2)
    )
    assert sorted(perm_a[:size]) == list(range(size)) and perm_a[size] == size
    assert size < 16 or (perm_a != perm_b).mean() > 0.5


def test_shard_counts_have_multinomial_variance_and_exact_totals():
    counts = draw_counts([50_000, 30_000, 20_000, 3, 0], 100, seed=0)
    assert counts.sum(axis=0).tolist() == [50_000, 30_000, 20_000, 3, 0]
    assert set(counts.sum(axis=1)) == {1000, 1001}
    assert counts[:, 0].std() == pytest.approx((1000 * 0.5 * 0.5) ** 0.5, rel=0.25)


def test_blocks_documents_and_usage_are_consistent(spark):
    rng = random.Random(1)
    sources = ["a"] * 3 + ["b"] * 30 + ["c"] * 60 + [None] * 27
    rows = [
        (i, random_text(rng, rng.randint(0, 70)), source)
        for i, source in enumerate(sources)
    ]
    mix = mix_sources(
        documents(spark, rows), queries.source_weights, block_words=16, shards=5
    )
    blocks = mix.blocks().collect()
    usage = mix.usage().toPandas().set_index("doc_id")
    word_counts = Counter(
        word for block in blocks for text in block.texts for word in words(text)
    )

    assert word_counts == Counter(
        word for row in mix.documents().collect() for word in words(row.text)
    )
    assert all(
        usage.taken[i] == sum(word_counts[word] for word in words(text))
        for i, text, _ in rows
    )
    for source in set(sources):
        counts = [
            word_counts[word]
            for _, text, doc_source in rows
            if doc_source == source
            for word in words(text)
        ]
        assert max(counts) <= min(min(counts) + 1, 3)
        assert sum(counts) == round(usage.target[sources.index(source)])
    assert sum(len(words(" ".join(block.texts))) != 16 for block in blocks) <= 3 * len(
        set(sources)
    )
    blocks_per_shard = Counter(block.shard for block in blocks)
    assert sorted(block[:2] for block in blocks) == [
        (s, n) for s in range(5) for n in range(blocks_per_shard[s])
    ]


def test_query_meets_targets_and_is_deterministic(spark, corpus):
    first_run_df = queries.source_mix(spark, corpus)
    by_source = first_run_df.toPandas().groupby("source")
    assert (by_source.taken.sum() - by_source.target.first()).abs().max() <= 0.5
    assert by_source.target.first().sum() == pytest.approx(
        by_source.source_size.first().sum()
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    assert_same_rows(queries.source_mix(other_session, corpus), first_run_df)


def test_reports_usage_for_every_edge_case_row(spark):
    mix = mix_sources(samples.edge_case_documents(spark), queries.source_weights)
    usage = mix.usage().collect()
    mixed_docs = mix.documents().collect()
    assert_same_rows(
        [row[:2] for row in usage],
        [(i, len(words(t))) for i, t, _ in samples.EDGE_CASE_ROWS],
    )
    assert all(row.taken == 3 * row.size for row in usage if row.source != "b")
    assert [row.text for row in mixed_docs].count(samples.REPEATED_TEXT) == 6
    assert all(row.n_chars == len(row.text) for row in mixed_docs)
    samples.assert_extra_columns_preserved(mixed_docs)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_returns_empty_mix(spark, rows):
    mix = mix_sources(documents(spark, rows), queries.source_weights)
    assert mix.documents().collect() == []
    assert_same_rows(mix.usage(), [(1, 0, 0, 0.0, 0, "web")] * len(rows))
