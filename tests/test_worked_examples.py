"""Test report queries on small inputs against manually calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from roompulse.plans.catalog import QUERIES
from tests import builders
from tests.brute_force import ReferenceGraph
from tests.builders import at, make_friend, line
from tests.compare import assert_same_rows

HOUR, DAY = 60, 24 * 60
FIRST = date(2024, 3, 10)
SECOND = date(2024, 3, 11)
LARGE_LONG = 9 * 10**18

TABLES = {
    "lines": ("heat_lines", builders.heat_lines),
    "history": ("heat_history", builders.history),
    "docs": ("room_docs", builders.room_docs),
    "recrawls": ("room_recrawls", builders.recrawls),
}


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query. Input tables persist across calls in a test."""

    def run_query(name, **tables):
        for key, rows in tables.items():
            table_name, build_df = TABLES[key]
            build_df(spark, rows).coalesce(1).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def make_observation(rid, minute, hot=1, cate="a", name="x", delay=0):
    return cate, name, hot, rid, minute, minute + delay


def build_friend_lists(edges):
    return [(src, [make_friend(dst)]) for src, dst in edges]


def compute_reference_pagerank(edges, rooms=()):
    return ReferenceGraph(edges, rooms).pagerank(3, 0.001)


def test_rollup_sums_heat_and_counts_distinct_rooms(run):
    history = [
        make_observation(1, 0, 5),
        make_observation(1, HOUR, -1),
        make_observation(None, HOUR, 2),
        make_observation(1, 0, 7, ""),
    ]
    midnight = at(-2 * HOUR)
    assert_same_rows(
        run("category_heat_rollup", history=history),
        [
            ("cate_hour", "a", at(0), 1, 1, 5, 5),
            ("cate_hour", "a", at(HOUR), 2, 1, 1, 2),
            ("cate_hour", "", at(0), 1, 1, 7, 7),
            ("cate_day", "a", midnight, 3, 1, 6, 5),
            ("cate_day", "", midnight, 1, 1, 7, 7),
            ("cate", "a", None, 3, 1, 6, 5),
            ("cate", "", None, 1, 1, 7, 7),
            ("day", None, midnight, 4, 1, 13, 7),
            ("total", None, None, 4, 1, 13, 7),
        ],
    )


def test_heat_curve_fills_missing_hours_and_uses_24_hour_lookback(run):
    curve_df = run(
        "category_heat_curve",
        history=[
            make_observation(1, 0, 48),
            make_observation(1, DAY, 72),
            make_observation(2, DAY, 24, "b"),
        ],
    )
    filled_rows = [
        ("a", at(hour * HOUR), 0, None, 48 / (hour + 1), None) for hour in range(1, 24)
    ]
    observed_rows = [
        ("a", at(0), 48, 1.0, 48.0, None),
        ("a", at(DAY), 72, 0.75, 3.0, 24),
    ]
    assert_same_rows(curve_df.filter("cate = 'a'"), filled_rows + observed_rows)


def test_time_of_day_profile_averages_each_slot_over_dates_with_data(run):
    history = [
        make_observation(1, 0, 4),
        make_observation(1, 9.9, 6),
        make_observation(2, 5, 4),
        make_observation(1, 2 * DAY, 1),
        make_observation(1, 10, -1),
    ]
    expected = [("a", "02:00", 2, 1.5, 2, 5.5), ("a", "02:10", 1, 1.0, 1, -1.0)]
    assert_same_rows(run("category_time_of_day_profile", history=history), expected)


def test_concentration_is_zero_for_rooms_with_equal_heat(run):
    uniform_rows = [make_observation(rid, 0, 5) for rid in range(20)]
    nonuniform_rows = [
        make_observation(rid, 0, hot, "b")
        for rid, hot in [(1, 1), (2, 2), (3, 3), (3, 1), (4, 0)]
    ]
    expected = [
        ("a", FIRST, 20, 100, 0.5, 10, 0.0),
        ("b", FIRST, 3, 6, 1.0, 1, (1 + 2 + 1) / 18),
    ]
    assert_same_rows(
        run("heat_concentration", history=uniform_rows + nonuniform_rows), expected
    )


def test_report_totals_are_null_on_long_overflow(run):
    history = [
        make_observation(rid, minute, LARGE_LONG, cate)
        for rid in (1, 2)
        for minute in (0, DAY)
        for cate in "aA"
    ]
    total_column_by_query = {
        "category_heat_rollup": "total_hot",
        "heat_concentration": "total_hot",
        "approx_heavy_hosts": "cate_hot",
        "category_spelling_variants": "hot",
        "category_heat_curve": "hot",
        "category_heat_forecast": "actual_hot",
        "stream_crawl_time_heat": "hot",
    }
    profile_df = run("category_time_of_day_profile", history=history)
    assert {row.avg_hot for row in profile_df.collect()} == {1.8e19}
    for name, column in total_column_by_query.items():
        assert {row[column] for row in run(name).collect()} - {0} == {None}, name


def test_daily_top_rooms_selects_earliest_row_with_peak_heat(run):
    history = [
        make_observation(1, 5, 9, None),
        make_observation(1, 5, 9, "z"),
        make_observation(1, 6, 9),
        make_observation(0, 7, 9),
        make_observation(1, DAY, -1),
    ]
    assert_same_rows(
        run("daily_top_rooms", history=history),
        [
            (FIRST, 1, 0, "x", "a", 9, at(7)),
            (FIRST, 2, 1, "x", "z", 9, at(5)),
            (SECOND, 1, 1, "x", "a", -1, at(DAY)),
        ],
    )


def test_trending_rooms_requires_hour_over_hour_increase(run):
    trending_rows = [
        make_observation(1, 0, 2),
        make_observation(1, 59, 3),
        make_observation(1, HOUR, 10),
    ]
    non_trending_rows = [
        make_observation(2, 0),
        make_observation(2, HOUR),
        make_observation(3, 0),
        make_observation(3, 2 * HOUR, 9),
        make_observation(3, HOUR, 9, "b"),
    ]
    assert_same_rows(
        run("trending_rooms", history=trending_rows + non_trending_rows),
        [(at(HOUR), "a", 1, 1, 10, 3, 7)],
    )


def test_outliers_exceed_median_by_more_than_ten_mads(run):
    heat_by_room = {
        1: [*range(1, 10), 31],
        2: [*range(1, 11), 36],
        3: [*range(8), 999],
        4: [5] * 9 + [99],
    }
    history = [
        make_observation(rid, minute, hot)
        for rid in heat_by_room
        for minute, hot in enumerate(heat_by_room[rid])
    ]
    assert_same_rows(run("heat_outliers", history=history), [(1, at(9), 31, 5.5, 2.5)])


def test_gap_of_exactly_thirty_minutes_does_not_split_session(run):
    history = [
        make_observation(1, 0, 4),
        make_observation(1, 30, 2),
        make_observation(1, 30, 3, "b"),
        make_observation(1, 60.01, None, None),
    ]
    expected = [(1, at(0), at(30), 2, 4, 2), (1, at(60.01), at(60.01), 1, None, 0)]
    assert_same_rows(run("room_live_sessions", history=history), expected)


def test_name_history_starts_new_version_when_name_reverts(run):
    names = [(0, "x"), (1, "x"), (2, ""), (2, "x"), (3, "x")]
    history = [make_observation(1, minute, name=name) for minute, name in names]
    expected = [
        (1, 1, "x", at(0), at(2)),
        (1, 2, "", at(2), at(3)),
        (1, 3, "x", at(3), None),
    ]
    assert_same_rows(run("room_name_history", history=history), expected)


def test_category_switches_counts_transitions_and_distinct_rooms(run):
    history = [
        make_observation(1, day * DAY, cate=cate) for day, cate in enumerate("ababaA")
    ]
    expected = [("a", "b", 2, 1, 2 / 3), ("a", "A", 1, 1, 1 / 3), ("b", "a", 2, 1, 1.0)]
    assert_same_rows(run("category_switches", history=history), expected)


def test_retention_includes_days_with_no_retained_rooms(run):
    history = [
        make_observation(1, 0),
        make_observation(1, 1),
        make_observation(2, 0),
        make_observation(2, 2 * DAY),
    ]
    expected = [(FIRST, 0, 2, 2, 1.0), (FIRST, 1, 2, 0, 0.0), (FIRST, 2, 2, 1, 0.5)]
    assert_same_rows(run("room_retention", history=history), expected)


def test_heavy_hosts_have_at_least_one_percent_of_category_heat(run):
    host_heat_pairs = [
        ("big", 981),
        ("edge", 5),
        ("edge", 5),
        ("small", 9),
        ("big", -1),
        (None, 50),
    ]
    result_df = run(
        "approx_heavy_hosts",
        history=[
            make_observation(1, 0, hot, name=name) for name, hot in host_heat_pairs
        ],
    )
    assert_same_rows(result_df, [("a", "big", 981, 1000), ("a", "edge", 10, 1000)])


def test_crawl_health_reports(run):
    history = [
        make_observation(1, 0, delay=1),
        make_observation(1, 19, delay=1.5),
        make_observation(1, 40, 7, "A ", delay=3 * DAY),
    ]
    assert_same_rows(run("crawl_outages", history=history), [(at(20), at(40), 2)])
    assert_same_rows(run("category_spelling_variants"), [("A ", "a", 1, 7)])
    delays_df = run("arrival_delay_profile").filter("wait_minutes IN (1, 2880)")
    assert_same_rows(delays_df, [(FIRST, 1, 1, 3, 1 / 3), (FIRST, 2880, 2, 3, 2 / 3)])


def test_rank_moves_compare_against_previous_leaderboard(run):
    leaderboards = {0: "abcd", 30: "baec"}
    files = [
        (minute, [line(cate, None, -pos) for pos, cate in enumerate(f"s{categories}")])
        for minute, categories in leaderboards.items()
    ]
    expected_moves = [
        ("s", 1, 1, "same"),
        ("b", 2, 3, "up"),
        ("a", 3, 2, "down"),
        ("c", 5, 4, "down"),
    ]
    expected_moves += [("e", 4, None, "entered"), ("d", None, 5, "left")]
    assert_same_rows(
        run("category_rank_moves", lines=files),
        [(at(31), *move) for move in expected_moves],
    )


def test_minute_without_data_ends_leaderboard_streak(run):
    lines_with_duplicate_host = [
        line("a", "x", 9),
        line("a", "y", 8),
        line("a", "x", 7),
    ]
    files = [
        (0, lines_with_duplicate_host),
        (1, [line("a", "x", 1)]),
        (3, [line("a", "x", 2)]),
    ]
    assert_same_rows(
        run("host_board_streaks", lines=files),
        [
            ("a", "x", at(1), at(2), 2, 1, 9),
            ("a", "y", at(1), at(1), 1, 2, 8),
            ("a", "x", at(4), at(4), 1, 1, 2),
        ],
    )


def test_deduplicated_leaderboards_count_each_host_once(run):
    files = [
        (
            0,
            [
                line("a", "x", 5),
                line("a", "x", 4),
                line("b", None, 3),
                line("b", None, 3),
            ],
        )
    ]
    assert_same_rows(
        run("distinct_host_leaderboard", lines=files), [(at(1), "a", 1, "x", 5, 2)]
    )
    expected = [(at(1), 1, "b", 6, 2, 6), (at(1), 2, "a", 5, 1, 9)]
    assert_same_rows(run("deduplicated_category_leaderboard"), expected)


def test_feed_quality_classifies_lines_by_first_failed_check(run):
    # The invalid lines are synthetic test data.
    invalid_lines = [" \t", "{", "{}", line("a", "x", "")]
    valid_line = line("a", None, 1)
    files = [
        (0, [*invalid_lines, valid_line]),
        (0.5, [valid_line, f" {valid_line}"]),
        (1, [""]),
    ]
    expected = [(at(1), 2, 7, 1, 1, 1, 1, 3, 3, 1), (at(2), 1, 1, 1, 0, 0, 0, 0, 0, 0)]
    assert_same_rows(run("feed_quality_per_batch", lines=files), expected)


def test_duplicate_files_require_same_lines_in_same_order(run):
    files = [
        (5, ["a", "b"]),
        (1, ["a", "b"]),
        (0, ["b", "a"]),
        (1, ["a", "b"]),
        (0, ["a", "b", ""]),
    ]
    expected = [(1, 2, 2, at(5), at(1)), (4, 2, 2, at(1), at(1))]
    assert_same_rows(run("duplicate_feed_files", lines=files), expected)


def test_audits_mutual_flags_and_lists_uncrawled_rooms(run):
    docs = [
        (
            1,
            [
                make_friend(2, mutual=True),
                make_friend(3, mutual=True),
                make_friend(9),
                make_friend(9, "later", True),
            ],
        ),
        (
            2,
            [
                make_friend(1),
                make_friend(3, mutual=False),
                make_friend(2),
                make_friend(9),
            ],
        ),
        (3, None),
    ]
    assert_same_rows(run("uncrawled_rooms", docs=docs), [(9, None, 2, 1)])
    expected = [
        (1, 2, True, "confirmed"),
        (1, 3, True, "not_returned"),
        (1, 9, True, "unknown"),
    ]
    expected += [
        (2, 1, False, "not_flagged"),
        (2, 3, False, "one_way"),
        (2, 9, False, "unknown"),
    ]
    assert_same_rows(run("mutual_flag_audit"), expected)


def test_category_friend_flows_computes_lift(run):
    history = [
        make_observation(1, 0),
        make_observation(2, 0),
        make_observation(2, 0, cate="b"),
        make_observation(3, 0, cate="b"),
    ]
    docs = build_friend_lists([(1, 2), (1, 3), (3, 1), (3, 2), (1, 9)])
    result_df = run("category_friend_flows", docs=docs, history=history)
    expected = [
        ("a", "a", 1, 0.5, 2 / 3),
        ("a", "b", 1, 0.5, 2.0),
        ("b", "a", 2, 1.0, 4 / 3),
    ]
    assert_same_rows(result_df, expected)


def test_friends_live_together_counts_shared_slots_without_matching_null_categories(
    run,
):
    history = [
        make_observation(1, 0),
        make_observation(2, 9),
        make_observation(1, 10, cate=None),
        make_observation(2, 10, cate=None),
        make_observation(2, 20),
    ]
    result_df = run(
        "friends_live_together",
        docs=build_friend_lists([(1, 2), (1, 3)]),
        history=[*history, make_observation(3, 30)],
    )
    assert_same_rows(result_df, [(1, 2, 2, 1, 2 / 3)])


def test_heat_personalized_pagerank_propagates_only_along_outgoing_edges(run):
    history = [make_observation(1, 0, hot) for hot in (1, 4, 0, -1)]
    result_df = run(
        "heat_personalized_influence",
        docs=build_friend_lists([(1, 2), (3, 1)]),
        history=history,
    )
    assert_same_rows(
        result_df, [(1, 2.5, 3 / 1.85), (2, 0.0, 3 * 0.85 / 1.85), (3, 0.0, 0.0)]
    )


def test_category_pagerank_uses_subgraphs_and_ties_share_percentile(run):
    edges = [(1, 2), (3, 2), (2, 4)]
    history = [
        make_observation(1, 0, 5),
        make_observation(2, 0, 1),
        make_observation(2, 0, 2),
        make_observation(3, 0, 5, "b"),
    ]
    category_ranks = compute_reference_pagerank([(1, 2)])
    global_ranks = compute_reference_pagerank(edges)
    result_df = run(
        "category_top_influencers", docs=build_friend_lists(edges), history=history
    )
    assert_same_rows(
        result_df,
        [
            ("a", 1, 2, category_ranks[2]),
            ("a", 2, 1, category_ranks[1]),
            ("b", 1, 3, 1.0),
        ],
    )
    metrics_by_room = {1: (5.0, 0.0, 1 / 3), 2: (1.5, 2 / 3, 0.0), 3: (5.0, 0.0, 1 / 3)}
    expected = [
        (rid, global_ranks[rid], *metrics) for rid, metrics in metrics_by_room.items()
    ]
    assert_same_rows(run("influence_versus_heat"), expected)


def test_recrawl_updates_friend_links_and_pagerank(run):
    edges = [(1, 2), (3, 1)]
    recrawls = [
        (1, 1, [make_friend(4), make_friend(3)], None, 5, 5),
        (2, 1, [], None, 4, 9),
    ]
    recrawls += [(3, 3, [make_friend(1)], True, 5, 5)]
    expected_changes = [
        (1, 2, "removed"),
        (1, 3, "added"),
        (1, 4, "added"),
        (3, 1, "removed"),
    ]
    assert_same_rows(
        run("friend_link_changes", docs=build_friend_lists(edges), recrawls=recrawls),
        expected_changes,
    )
    old_ranks = compute_reference_pagerank(edges)
    new_ranks = compute_reference_pagerank([(1, 3), (1, 4)])
    assert_same_rows(
        run("influence_after_recrawl"),
        [(rid, old_ranks.get(rid), new_ranks.get(rid)) for rid in range(1, 5)],
    )


def test_influence_join_on_shared_name_does_not_duplicate_leaderboard_rows(run):
    docs = [
        (
            1,
            [
                make_friend(2, "x"),
                make_friend(3, "x"),
                make_friend(3, "y"),
                make_friend(4, ""),
            ],
        )
    ]
    files = [(0, [line("a", "x", 3), line("a", "y", 2), line("a", "", 1)])]
    max_pagerank = compute_reference_pagerank([(1, 2), (1, 3), (1, 3), (1, 4)])[3]
    expected = [(1, "x", 3, 2, max_pagerank), (2, "y", 2, 0, None), (3, "", 1, 0, None)]
    result_df = run("stream_leaderboard_with_influence", docs=docs, lines=files)
    assert_same_rows(result_df, [(at(1), "a", *entry) for entry in expected])
