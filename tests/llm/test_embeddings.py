from __future__ import annotations

import math

import numpy as np
import pytest

from roompulse.llm import queries
from roompulse.llm.embeddings import embedding_groups, choose_lsh_params
from tests.builders import make_df
from tests.compare import assert_same_rows
from tests.llm.samples import reference_connected_components, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.mark.parametrize("vectors", [10, 10**6, 10**11])
def test_lsh_params_meet_target_miss_rate_at_any_scale(vectors):
    num_tables, num_bits = choose_lsh_params(vectors, 0.98, 1e-4)
    assert 2**num_bits > vectors
    assert (1 - (1 - math.acos(0.98) / math.pi) ** num_bits) ** num_tables <= 1e-4


def test_edges_and_groups_match_brute_force(salting_spark):
    rng = np.random.default_rng(1)
    centroids = rng.standard_normal((40, 24))[
        np.append(np.zeros(100, int), rng.integers(40, size=200))
    ]
    vectors = (centroids + rng.standard_normal(centroids.shape) * 0.14).astype(
        np.float32
    )
    vectors[-30:], labels = vectors[90:120], rng.integers(2, size=300)
    normalised = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (normalised @ normalised.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(300), np.argwhere(adjacency).tolist()
    )

    df = make_df(
        salting_spark,
        zip(range(300), vectors.tolist(), labels.tolist()),
        VECTORS_SCHEMA,
    )
    actual = embedding_groups(df, miss_rate=1e-7, tile_vectors=8)
    assert_same_rows(
        actual,
        [(i, int(adjacency[i].sum()) - 1, c, i == c) for i, c in components.items()],
    )


def test_invalid_vectors_never_match_and_valid_duplicates_always_match(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 2], None),
        (21, [1, 2], None),
        (22, [1, 2, 0], 1),
        (23, [1, 2], 2),
    ]
    singletons = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (31, [1, 2], 1),
        (31, [1, 2], 1),
        (None, [1e38, 2e38], 1),
        (30, [1e-40, 2e-40], 1),
    ]
    duplicates = [
        (31, 3, 30, False),
        (31, 3, 30, False),
        (None, 3, 30, False),
        (30, 3, 30, True),
    ]
    actual = embedding_groups(
        with_conflicting_columns(make_df(spark, rows, VECTORS_SCHEMA))
    )
    assert_same_rows(actual, singletons + duplicates)


def test_query_returns_one_row_per_vector(spark, corpus):
    actual = queries.near_copy_vectors(spark, corpus)
    assert actual.count() == spark.read.parquet(f"{corpus}/embeddings.parquet").count()


def test_empty_input_returns_no_rows(spark):
    assert embedding_groups(make_df(spark, [], VECTORS_SCHEMA)).collect() == []
