from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from roompulse.llm import queries
from roompulse.llm.jaccard import drop_near_duplicates, jaccard_groups, signatures
from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import (
    documents,
    replace_random_words,
    edge_case_documents,
    random_text,
)


def shingles(text, width):
    tokens = samples.words(text, lower=True)
    return {
        tuple(tokens[s : s + width])
        for s in range(max(len(tokens) - width + 1, bool(tokens)))
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature_with_sufficient_overlap_bound(threshold):
    rng = np.random.default_rng(0)
    for _ in range(500):
        union_size = int(rng.integers(1, 140))
        tokens = np.sort(rng.choice(2**62, union_size, replace=False))
        levels = rng.choice(rng.choice([1, 4, 5, 10, 11, 20], 2), union_size)
        # Worst case: the tokens in the symmetric difference sort first.
        diff_indices = np.argsort(levels, kind="stable")[
            : int(union_size * (1 - threshold))
        ]
        split_mask = rng.random(len(diff_indices)) < rng.random()
        a, b = (
            dict(
                signatures(
                    np.delete(tokens, removed), np.delete(levels, removed), threshold
                )
            )
            for removed in (diff_indices[split_mask], diff_indices[~split_mask])
        )
        assert max(
            min(a[key], b[key]) for key in a.keys() & b.keys()
        ) >= union_size - len(diff_indices)


def test_one_shared_frequent_shingle_does_not_create_a_candidate_pair():
    left = np.arange(0, 200, 2)
    right = np.append(0, np.arange(1, 199, 2))
    for level, is_candidate in [(2, True), (7, False), (15, False)]:
        a, b = (
            dict(signatures(s, np.full(100, level), Fraction(9, 10)))
            for s in (left, right)
        )
        assert bool(a.keys() & b.keys()) == is_candidate


@pytest.mark.parametrize(
    ("session", "width", "percent", "tile"),
    [("spark", 3, 90, 2**17), ("salting_spark", 2, 70, 5000)],
)
def test_groups_match_brute_force(request, session, width, percent, tile):
    rng = random.Random(width)
    texts = [" ".join(rng.choices("aAbc", k=rng.randint(0, 14))) for _ in range(150)]
    for length in (40, 130):
        original = random_text(rng, length)
        texts += [
            replace_random_words(rng, original, rng.randint(1, 7)) for _ in range(60)
        ]
    base_words = random_text(rng, 200).split()
    texts += [
        " ".join(base_words[start : start + 100]) for start in range(0, 100, 4)
    ] + texts[140:170]
    rng.shuffle(texts)

    sets = [shingles(text, width) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    components = samples.reference_connected_components(range(len(sets)), edges)
    docs = documents(request.getfixturevalue(session), enumerate(texts))
    actual = jaccard_groups(docs, width, percent / 100, tile, count_links=True).drop(
        "row_hash"
    )
    degree = Counter(node for edge in edges for node in edge)
    assert_same_rows(
        actual, [(i, len(sets[i]), c, i == c, degree[i]) for i, c in components.items()]
    )


def test_query_matches_reference_sql(spark, corpus):
    expected = (
        samples.corpus_database(corpus).execute(queries.NEAR_COPY_GROUPS_SQL).fetchall()
    )
    assert_same_rows(queries.near_copy_groups(spark, corpus), expected)


def test_assigns_a_group_to_every_edge_case_row(spark):
    actual = jaccard_groups(edge_case_documents(spark)).select(
        "doc_id", "n_shingles", "component_id"
    )
    expected = [
        (i, len(shingles(text, 5)), -7 if i == 4 else i)
        for i, text, _ in samples.EDGE_CASE_ROWS
    ]
    assert_same_rows(actual, expected)


def test_drop_near_duplicates_keeps_one_unmodified_row_per_group(spark):
    actual = drop_near_duplicates(edge_case_documents(spark)).collect()
    expected = {(doc_id, text) for doc_id, text, _ in samples.EDGE_CASE_ROWS} - {
        (4, "One")
    }
    assert_same_rows([row[:2] for row in actual], list(expected))
    samples.assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert jaccard_groups(documents(spark, [])).collect() == []
