from __future__ import annotations

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roompulse.functions.clock import batch_time, minute_label
from roompulse.operators import leaderboards, snapshots
from roompulse.operators.ordering import BUCKET_WIDTH
from tests import brute_force
from tests.builders import at, make_df, observations
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def two_batches(spark):
    first_batch = [
        ("game", "ann", 100),
        ("game", "ann", 90),
        ("game", "bo", 80),
        ("game", "ann", 70),
        ("音乐", "di", 50),
        ("音乐", "cy", 50),
        ("a/b", "ed", 100),
    ]
    second_batch = [
        ("game", "bo", 5),
        ("huge", None, 2_000_000_000),
        ("huge", None, 2_000_000_000),
    ]
    return observations(
        spark, [(1, *row) for row in first_batch] + [(3, *row) for row in second_batch]
    )


def test_totals_reset_each_batch_and_ties_are_broken_by_category(two_batches):
    leaderboard_df = leaderboards.top_categories(
        leaderboards.category_heat(two_batches), k=2
    )
    assert_same_rows(
        leaderboard_df,
        [
            (at(1), 1, "game", 340),
            (at(1), 2, "a/b", 100),
            (at(3), 1, "huge", 4_000_000_000),
            (at(3), 2, "game", 5),
        ],
    )


def test_totals_overflowing_bigint_are_ranked_by_exact_value_and_output_as_null(spark):
    max_bigint = 2**63 - 1
    five_e18 = 5 * 10**18
    nine_e18 = 9 * 10**18
    heats = {
        "a": [five_e18, five_e18],
        "b": [nine_e18, nine_e18],
        "fits": [max_bigint, max_bigint, -max_bigint, -3],
        "low": [-max_bigint, -max_bigint],
    }
    observations_df = observations(
        spark, [(1, cate, None, hot) for cate in heats for hot in heats[cate]]
    )
    totals_df = leaderboards.category_heat(observations_df)
    assert dict(totals_df.select("cate", "hot").collect()) == {
        c: sum(h) for c, h in heats.items()
    }

    expected = [
        (1, "b", None),
        (2, "a", None),
        (3, "fits", max_bigint - 3),
        (4, "low", None),
    ]
    for leaderboard_df in (
        leaderboards.top_categories(totals_df),
        leaderboards.top_deduplicated_categories(observations_df),
    ):
        assert_same_rows(leaderboard_df.select("pos", "cate", "hot"), expected)


def test_top_hosts_deduplicates_only_consecutive_entries_of_a_host(two_batches):
    assert_same_rows(
        leaderboards.top_hosts(two_batches),
        [
            (at(1), "game", 1, "ann", 100),
            (at(1), "game", 2, "bo", 80),
            (at(1), "game", 3, "ann", 70),
            (at(1), "音乐", 1, "cy", 50),
            (at(1), "音乐", 2, "di", 50),
            (at(1), "a/b", 1, "ed", 100),
            (at(3), "game", 1, "bo", 5),
        ],
    )


def test_snapshots_match_the_stored_document_schemas(two_batches):
    game_df = two_batches.filter("cate = 'game' AND hot = 5")
    categories_df = snapshots.category_snapshots(leaderboards.top_categories(game_df))
    hosts_df = snapshots.host_snapshots(leaderboards.top_hosts(game_df))

    def to_document(snapshot_df):
        return json.loads(snapshot_df.select(F.to_json(F.struct("*"))).first()[0])

    assert to_document(categories_df.drop("batch_ts")) == {
        "timeStamp": "02:03",
        "list": [{"name": "game", "hot": 5}],
    }
    assert to_document(hosts_df.drop("batch_ts", "cate")) == {
        "time": "02:03",
        "list": [{"host": "bo", "hot": 5}],
    }


def test_long_host_lists_are_paginated_in_order(two_batches):
    pages_df = snapshots.host_pages(
        leaderboards.rank_host_observations(two_batches.filter("hot > 60")), 3
    )
    assert_same_rows(
        pages_df.filter("cate = 'game'").select("page", "list.hot"),
        [(1, [100, 90, 80]), (2, [70])],
    )


def test_batch_times_and_labels_ignore_daylight_saving(spark):
    times = [
        at(29.999),
        at(30),
        datetime(2024, 3, 11, 23, 59, 59),
        datetime(1969, 12, 31, 8, 0, 1),
    ]
    batches_df = make_df(
        spark, [(time,) for time in times], "arrived_at timestamp_ntz"
    ).select(batch_time("arrived_at").alias("batch_ts"))
    assert_same_rows(
        batches_df.withColumn("label", minute_label("batch_ts")),
        [
            (at(30), "02:30"),
            (at(31), "02:31"),
            (datetime(2024, 3, 12), "00:00"),
            (datetime(1969, 12, 31, 8, 1), "08:01"),
        ],
    )


# Heat values cluster around bucket boundaries, and the entries are skewed towards one host.
HEAT = st.sampled_from(
    [
        bucket * BUCKET_WIDTH + offset
        for bucket in range(-1, 3)
        for offset in range(-3, 4)
    ]
)
CATEGORIES = st.lists(
    st.lists(st.tuples(st.sampled_from("aaaabcde"), HEAT), max_size=40),
    min_size=20,
    max_size=30,
)


@pytest.fixture(scope="module", params=["spark", "salting_spark"])
def session(request):
    return request.getfixturevalue(request.param)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(categories=CATEGORIES, k=st.integers(1, 5))
def test_host_leaderboards_match_a_full_sort_regardless_of_batch_split(
    session, categories, k
):
    rows = [
        (1, str(cate), *entry)
        for cate, entries in enumerate(categories)
        for entry in entries
    ]

    def build_expected_rows(board_size):
        return [
            (at(1), str(cate), pos, *entry)
            for cate, entries in enumerate(categories)
            for pos, entry in enumerate(brute_force.host_board(entries, board_size), 1)
        ]

    left_df, right_df = (
        leaderboards.select_host_candidates(observations(session, rows[i::2]), k)
        for i in (0, 1)
    )
    assert_same_rows(
        leaderboards.top_hosts(observations(session, rows), k), build_expected_rows(k)
    )
    assert_same_rows(
        leaderboards.rank_candidates(left_df.union(right_df), k), build_expected_rows(k)
    )
    full_ranking_df = leaderboards.collapse_adjacent_hosts(observations(session, rows))
    assert_same_rows(full_ranking_df, build_expected_rows(None))
