"""Test graph algorithms against brute-force reference implementations, with and without salting."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest
from roompulse.graph import components, cores, suggestions
from roompulse.graph.adjacency import Adjacency
from roompulse.graph.embeddings import compute_room_embeddings
from roompulse.graph.pagerank import converged_pagerank, pagerank
from roompulse.graph.similarity import find_similar_rooms
from roompulse.graph.suggestions import suggest_friends
from roompulse.scratch import LoopState
from tests.brute_force import ReferenceGraph, roc_auc
from tests.builders import make_df, graph
from tests.compare import assert_same_rows, physical_plan

ISOLATED_VERTICES = [900, 900, 2**32 - 1]


def ring_edges(vertices):
    return list(pairwise([*vertices, vertices[0]]))


def mixed_edges():
    """Build random edges plus hubs, linked cycles, a clique, parallel edges and self-loops."""
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    edges += [(v, hub) for hub in (1, 2, 3) for v in rng.sample(range(60), 30)]
    edges += [(hub, v) for hub in (1, 2, 3) for v in rng.sample(range(70), 25)]
    edges += (
        ring_edges([-3, -2, -1])
        + ring_edges([100, 101])
        + ring_edges([110, 111, 112])
        + [(-1, 100), (101, 110)]
    )
    edges += list(combinations(range(200, 206), 2))
    return edges + edges[:20] + [(300, 300), (5, 5)]


def community_edges(num_communities, community_size, friends_per_vertex, seed):
    """Build random intra-community edges and link every third vertex to a random vertex."""
    rng = random.Random(seed)
    sources = [
        v
        for v in range(num_communities * community_size)
        for _ in range(friends_per_vertex)
    ]
    internal_edges = [
        (v, v - v % community_size + rng.randrange(community_size)) for v in sources
    ]
    return internal_edges + [
        (v, rng.randrange(num_communities * community_size))
        for v in range(0, num_communities * community_size, 3)
    ]


EDGES = mixed_edges()
REFERENCE_GRAPH = ReferenceGraph(EDGES, ISOLATED_VERTICES)


@pytest.fixture(params=["spark", "salting_spark"])
def mixed(request):
    return graph(request.getfixturevalue(request.param), EDGES, ISOLATED_VERTICES)


def test_pagerank_counts_parallel_edges_and_self_loops(mixed):
    assert_same_rows(
        pagerank(mixed, 5, 0.2), list(REFERENCE_GRAPH.pagerank(5, 0.2).items())
    )


def test_pagerank_recovers_from_loss_of_all_cached_blocks(spark, monkeypatch):
    jsc = spark.sparkContext._jsc
    original_save = LoopState.save
    evicted_rdd_ids = []

    def evict_blocks_then_save(loop, df, **metrics):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
            evicted_rdd_ids.append(rdd_id)
        return original_save(loop, df, **metrics)

    monkeypatch.setattr(LoopState, "save", evict_blocks_then_save)
    ranks_df = pagerank(graph(spark, EDGES, ISOLATED_VERTICES), 6, 0.2)
    assert evicted_rdd_ids
    assert_same_rows(ranks_df, list(REFERENCE_GRAPH.pagerank(6, 0.2).items()))


@pytest.mark.parametrize("arguments", [(0, 0.1), (3, -0.1), (3, 1.5)])
def test_pagerank_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        pagerank(graph(spark, EDGES), *arguments)


def test_converged_pagerank_is_within_tolerance_for_every_vertex(spark):
    ranks = dict(converged_pagerank(graph(spark, EDGES, ISOLATED_VERTICES)).collect())
    assert ranks == pytest.approx(REFERENCE_GRAPH.pagerank(300, 0.15), rel=1e-3)


def test_connected_components(mixed):
    assert_same_rows(
        components.connected_components(mixed), REFERENCE_GRAPH.components()
    )


def test_strongly_connected_and_closed_components(mixed):
    assert_same_rows(
        components.strong_components(mixed), REFERENCE_GRAPH.strong_components()
    )


def test_components_converge_on_long_chains_without_one_iteration_per_edge(spark):
    edges = ring_edges(range(1500)) + list(pairwise(range(2000, 2100)))
    chain_graph = graph(spark, edges)
    reference = ReferenceGraph(edges)
    assert_same_rows(
        components.connected_components(chain_graph), reference.components()
    )
    assert_same_rows(
        components.strong_components(chain_graph), reference.strong_components()
    )


def test_core_numbers(mixed):
    assert_same_rows(cores.core_numbers(mixed), REFERENCE_GRAPH.cores())


def test_suggestions_do_not_enumerate_paths_through_any_of_200_hubs(
    salting_spark, monkeypatch
):
    rng = random.Random(8)
    original_two_hop_paths = suggestions.two_hop_paths
    path_dfs = []
    edges = [(1000 + v, hub) for hub in range(200) for v in rng.sample(range(30), 4)]
    edges += [(hub, 2000 + v) for hub in range(200) for v in rng.sample(range(40), 4)]

    def spy_two_hop_paths(first_hop, second_hop):
        path_dfs.append(original_two_hop_paths(first_hop, second_hop))
        return path_dfs[-1]

    monkeypatch.setattr(suggestions, "two_hop_paths", spy_two_hop_paths)
    assert_same_rows(
        suggest_friends(graph(salting_spark, edges), 3),
        ReferenceGraph(edges).suggestions(3),
    )
    assert [df.count() for df in path_dfs] == [0]


@pytest.mark.parametrize("k", [2, 10])
def test_suggestions_count_all_paths_through_hubs(mixed, k):
    assert_same_rows(suggest_friends(mixed, k), REFERENCE_GRAPH.suggestions(k))


@pytest.mark.parametrize(
    ("session", "threshold"), [("spark", 0.35), ("salting_spark", 0.6)]
)
def test_finds_all_similar_room_pairs(request, session, threshold):
    rng = random.Random(4)
    friend_lists = [rng.sample(range(14), rng.randint(2, 11)) + [99] for _ in range(70)]
    edges = [
        (100 + room, friend)
        for room, friends in enumerate(friend_lists + friend_lists[:8] * 3)
        for friend in friends
    ]
    edges_df = make_df(
        request.getfixturevalue(session), edges, "rid bigint, friend_rid bigint"
    )
    assert_same_rows(
        find_similar_rooms(edges_df, threshold),
        ReferenceGraph(edges).similar_pairs(threshold, 5),
    )


def test_embeddings_predict_held_out_links_despite_a_high_degree_hub(spark):
    rng = random.Random(6)
    pairs = sorted(
        {
            (min(a, b), max(a, b))
            for a, b in community_edges(20, 25, 5, seed=7)
            if a != b
        }
    )
    rng.shuffle(pairs)
    held_out_edges = pairs[:200]
    train_edges = pairs[200:] + [(v, 999) for v in range(0, 500, 2)]
    vectors = dict(
        compute_room_embeddings(graph(spark, train_edges, [*range(500), -4])).collect()
    )

    assert len(vectors) == 502
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, rel=1e-5)
    negative_pairs = [rng.sample(range(500), 2) for _ in held_out_edges]
    similarities = [
        np.dot(vectors[a], vectors[b]) for a, b in held_out_edges + negative_pairs
    ]
    assert roc_auc(similarities, [True] * 200 + [False] * 200) > 0.9


def test_long_k_core_peeling_cascade_does_not_reaggregate_remaining_candidates(
    spark, monkeypatch
):
    edges = [*combinations(range(25), 2), *pairwise(range(24, 38)), (30, 50), (50, 51)]
    original_save, plans = LoopState.save, []

    def spy_save(loop, df, **metrics):
        plans.append(physical_plan(df))
        return original_save(loop, df, **metrics)

    monkeypatch.setattr(LoopState, "save", spy_save)
    assert_same_rows(
        cores.core_numbers(graph(spark, edges)), ReferenceGraph(edges).cores()
    )
    assert sum("sum(support" in plan for plan in plans) == 1


def test_converged_vertices_stop_sending_messages(spark, monkeypatch):
    edges = [(v, 0) for v in range(1, 20)] + [(0, 50)]
    original_send = Adjacency.send
    sender_counts = []

    def spy_send(adjacency, state):
        sender_counts.append(state.count())
        return original_send(adjacency, state)

    monkeypatch.setattr(Adjacency, "send", spy_send)
    ranks = dict(converged_pagerank(graph(spark, edges)).collect())
    assert ranks == pytest.approx(ReferenceGraph(edges).pagerank(300, 0.15))
    assert sender_counts[-1] == 0


def test_embeddings_enable_shuffle_file_cleanup_for_each_hop(spark, monkeypatch):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    session = spark.newSession()
    original_save = LoopState.save
    conf_values = []
    session.conf.set(conf_key, "false")

    def spy_save(loop, df, **metrics):
        conf_values.append(session.conf.get(conf_key))
        return original_save(loop, df, **metrics)

    monkeypatch.setattr(LoopState, "save", spy_save)
    assert (
        compute_room_embeddings(
            graph(session, ring_edges([1, 2, 3])), dimensions=4, hops=2
        ).count()
        == 3
    )
    assert conf_values == ["true", "true"] and session.conf.get(conf_key) == "false"
