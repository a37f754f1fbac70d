"""Test batch job output, quarantined records and rerun behaviour."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from roompulse.graph.build import build_friend_graph
from roompulse.jobs.backfill import Backfill
from roompulse.jobs.influence import report_influence
from roompulse.jobs.ingest import LineIngest
from roompulse.jobs.rooms import RoomCollection, load_rooms
from roompulse.sinks.batch_tables import BatchTable
from roompulse.sinks.room_table import RoomTable
from roompulse.storage import Location
from tests import brute_force
from tests.builders import (
    at,
    make_df,
    make_friend,
    heat_lines,
    history,
    line,
    recrawls,
    room_docs,
)
from tests.compare import assert_same_rows, physical_plan
from tests.odd_archive import CATEGORIES


def test_ingest_quarantines_invalid_lines_unchanged_and_is_idempotent(spark, tmp_path):
    # The malformed lines are synthetic test data.
    files = [(0, [line("a", "x", "1,200"), "", " {oops"]), (1, [line("b", None, 2)])]
    ingest = LineIngest(spark, Location(str(tmp_path)))
    for file_id in (1, 2, 1):
        ingest.run(heat_lines(spark, files).filter(f"file_id = {file_id}"))

    expected = [(1, 1, at(0), "a", "x", 1200), (2, 1, at(1), "b", None, 2)]
    assert_same_rows(ingest.observations.read(), expected)
    assert_same_rows(ingest.quarantine.read(), [(1, 3, at(0), " {oops", "malformed")])


def test_backfill_overwrites_only_the_batches_in_its_input(spark, tmp_path):
    backfill = Backfill(spark, Location(str(tmp_path)))
    initial = [
        ("kept", "a", 1, 1, 0, 0),
        ("gone", "b", 2, 1, 0, 1),
        ("gone", "c", 3, 1, 0, 1500),
    ]
    corrected = [("new", "d", 4, 1, 0, 1.5), (None, "c", 3, 1, 0, 1500)]
    for rows in (initial + [("kept", "a", None, 1, 0, 1)], corrected):
        backfill.run(history(spark, rows))

    assert_same_rows(
        backfill.category_boards.entries(),
        [(at(1), "02:01", 1, "kept", 1), (at(2), "02:02", 1, "new", 4)],
    )
    assert_same_rows(
        backfill.host_boards.entries(),
        [(at(1), "kept", "02:01", 1, "a", 1), (at(2), "new", "02:02", 1, "d", 4)],
    )
    rejected_df = backfill.quarantine.read().select("batch_ts", "reason")
    assert_same_rows(rejected_df, [(at(1501), "no_cate")])


def test_backfill_quarantines_the_exact_value_of_an_overflowing_total(spark, tmp_path):
    backfill = Backfill(spark, Location(str(tmp_path)))
    backfill.run(history(spark, [("a", "x", 9 * 10**18, 1, 0, 0)] * 2), hosts=False)
    assert_same_rows(
        backfill.category_boards.entries(), [(at(1), "02:01", 1, "a", None)]
    )
    rejected_df = backfill.quarantine.read().select("cate", "reason")
    assert_same_rows(rejected_df, [("a", "total_overflow: 18000000000000000000")])


def backfill_hosts(history_df, folder, monkeypatch):
    """Backfill host leaderboards and return the stored entries and the documents' physical plan."""
    backfill = Backfill(history_df.sparkSession, Location(str(folder)))
    plans = []
    original_replace = backfill.host_boards.replace

    def spy_replace(batches, documents, staging):
        plans.append(physical_plan(documents))
        original_replace(batches, documents, staging)

    monkeypatch.setattr(backfill.host_boards, "replace", spy_replace)
    backfill.run(history_df, categories=False)
    return backfill.host_boards.entries().select("cate", "pos", "host", "hot"), plans[0]


@pytest.mark.parametrize("boards", [0, 90])
def test_backfill_shuffles_small_leaderboards_once_into_enough_partitions(
    salting_spark, tmp_path, monkeypatch, boards
):
    history_df = history(salting_spark, [("a", "x", n, 1, 0, n) for n in range(boards)])
    entries_df, plan = backfill_hosts(history_df, tmp_path, monkeypatch)

    assert_same_rows(entries_df, [("a", 1, "x", n) for n in range(boards)])
    if boards:
        (num_partitions,) = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
        assert (
            int(num_partitions) >= 20
            and plan.count("Sort [") == 2
            and "Broadcast" not in plan
        )


def test_backfill_repartitions_skewed_leaderboard_and_ranks_edge_cases_on_both_paths(
    salting_spark, tmp_path, monkeypatch
):
    edge_cases = [("a", 9), ("a", 9), ("a", 8), ("", 7), ("a", -6)]
    entries_by_category = {
        "": edge_cases,
        "heavy": edge_cases + [("star", 10_000 * n) for n in range(1, 40)],
    }
    rows = [
        (cate, *entry)
        for cate, entries in entries_by_category.items()
        for entry in entries
    ]
    rows += [
        (cate, *entry)
        for cate in entries_by_category
        for entry in [(None, 8), ("b", None)]
    ]
    rows += [(None, "a", 1)] * 20
    history_df = history(salting_spark, [(*row, None, None, 0) for row in rows])
    entries, plan = backfill_hosts(history_df, tmp_path, monkeypatch)

    assert_same_rows(
        entries,
        [
            (cate, pos, *entry)
            for cate, observations in entries_by_category.items()
            for pos, entry in enumerate(brute_force.host_board(observations, 10), 1)
        ],
    )
    assert len(re.findall(r"Exchange hashpartitioning\(.*name#", plan)) == 1


def test_batches_can_be_overwritten_in_any_grouping(spark, tmp_path):
    schema = "batch_ts timestamp_ntz, run int"
    expected = {}
    table = BatchTable(spark, Location(str(tmp_path)), schema)
    for run, minutes in enumerate(
        [[5], [130, 70], [1, 8, 100, 200, 1500], [5, 61, 70], [2, 300]]
    ):
        df = make_df(spark, [(at(minute), run) for minute in minutes], schema)
        table.replace(df.select("batch_ts"), df)
        expected |= {at(minute): run for minute in minutes}
    batch_to_clear_df = make_df(spark, [(at(1500),)], "batch_ts timestamp_ntz")
    table.replace(batch_to_clear_df, make_df(spark, [], schema))
    del expected[at(1500)]
    assert_same_rows(table.read(), list(expected.items()))


def test_room_table_reads_are_consistent_across_compaction(spark, tmp_path):
    schema, expected = "rid bigint, n int", {}
    table = RoomTable(
        spark, Location(str(tmp_path)), schema, fold_every=2, live="n > 0"
    )
    for changes in [{1: 1, 2: 1}, {1: 2, 3: 1}, {2: 0}, {4: 1}, {}, {3: 0, 2: 5}]:
        table.put(make_df(spark, changes.items(), schema), table.open_version())
        expected |= changes
        assert_same_rows(table.read(), [(rid, n) for rid, n in expected.items() if n])
    assert_same_rows(table.base.read(), [(1, 2), (3, 1), (4, 1)])


def test_backfill_range_selects_whole_batches(spark, tmp_path):
    history_df = history(spark, [("a", "a", hot, 1, 0, hot / 2) for hot in range(8)])
    backfill = Backfill(spark, Location(str(tmp_path)))
    for first, last in [(2, 3), (1.2, 3.9)]:
        selected_rows = backfill.between(history_df, at(first), at(last)).collect()
        assert [row.hot for row in selected_rows] == [2, 3, 4, 5]


@pytest.mark.parametrize("file_format", ["parquet", "json", "orc"])
def test_each_category_round_trips_through_its_own_partition(
    spark, tmp_path, file_format
):
    categories = [*CATEGORIES, "..", "GAME", "__HIVE_DEFAULT_PARTITION__", "{a,b}*"]
    backfill = Backfill(spark, Location(str(tmp_path), file_format))
    backfill.run(history(spark, [(cate, "a", 1, 1, 0, 0) for cate in categories]))

    boards = backfill.host_boards
    assert_same_rows(
        boards.entries(), [(at(1), cate, "02:01", 1, "a", 1) for cate in categories]
    )
    assert len(list(Path(boards.location.path).glob("category=*"))) == len(categories)
    partition = boards.destination("a/b")
    assert "/category=a_b-" in partition.path
    assert_same_rows(
        partition.reader(spark, "cate string").load(partition.path).select("cate"),
        [("a/b",)],
    )


def test_load_rooms_preserves_friend_order_and_quarantines_missing_ids(spark, tmp_path):
    friends = [
        make_friend(9),
        None,
        make_friend(-1),
        make_friend(None, "lost"),
        make_friend(9),
    ]
    docs_df = room_docs(spark, [(-1, friends), (None, [make_friend(4)]), (5, None)])
    rooms_df, quarantine_df = load_rooms(docs_df, Location(str(tmp_path)))

    assert_same_rows(
        rooms_df.select("id", "friends.rid"), [(2**32 - 1, [9, -1, 9]), (5, [])]
    )
    assert_same_rows(
        quarantine_df.select("doc_seq", "reason", "positions", "entries.name"),
        [
            (1, "friend_without_rid", [2, 4], [None, "lost"]),
            (2, "room_without_rid", [1], [None]),
        ],
    )


def test_negative_id_maps_to_two_vertices_unless_friend_ids_are_unsigned(spark):
    docs_df = room_docs(spark, [(-1, [make_friend(-1)])])
    assert_same_rows(build_friend_graph(docs_df).vertices(), [(-1,), (2**32 - 1,)])
    assert_same_rows(
        build_friend_graph(docs_df, unsigned_friends=True).vertices(), [(2**32 - 1,)]
    )


def test_recrawl_merge_is_order_independent_and_idempotent(spark, tmp_path):
    collection = RoomCollection(spark, Location(str(tmp_path)))
    collection.create(
        room_docs(spark, [(1, []), (2, []), (3, []), (3, [make_friend(8)]), (None, [])])
    )
    newer_fetches = [
        (10, 1, [make_friend(7), None, make_friend(6)], None, 5, 5),
        (11, 2, None, True, 5, 5),
        (12, 4, [], True, 5, 5),
        (13, None, [], False, 5, 5),
    ]
    late_fetches = [
        (20, 1, [], False, 4, 9),
        (21, 2, [], False, 4, 9),
        (22, 4, None, False, 6, 9),
    ]
    for fetches in (newer_fetches, late_fetches, newer_fetches + newer_fetches):
        collection.merge(recrawls(spark, fetches))

    assert_same_rows(
        collection.store.documents().select(
            "rid", "anchor_friends.rid", "source_id", "outcome"
        ),
        [
            (1, [7, None, 6], 10, "updated"),
            (3, [8], 4, "kept"),
            (4, None, 22, "inserted"),
        ],
    )
    assert_same_rows(collection.rejected_fetches.read().select("fetch_id"), [(13,)])
    assert spark.read.parquet(collection.rejected_documents.path).count() == 1
    with pytest.raises(AnalysisException):
        collection.create(room_docs(spark, []))


def test_builds_influence_report_from_exported_json_documents(spark, tmp_path):
    friends_by_room = {
        1: [(2, "bo"), (3, "cy"), (2, "bo2")],
        2: [(3, "cy2"), (9, "zed\nz")],
        3: [(1, "ann"), (3, "cy3"), (None, "nobody")],
        4: [],
        6: [(1, "ann2")],
    }
    docs = [
        {
            "rid": rid,
            "name": "unused",
            "anchorFriends": [{"rid": f, "name": n} for f, n in friends],
        }
        for rid, friends in reversed(friends_by_room.items())
    ]
    (tmp_path / "rooms.json").write_text(
        "\n".join(map(json.dumps, [*docs, {"rid": 5}, {}]))
    )
    source = Location(str(tmp_path / "rooms.json"), "json")
    target = Location(str(tmp_path / "out"))
    messages = []
    report_df = report_influence(
        spark, source, target, camel_case=True, emit=messages.append
    )

    rows = report_df.orderBy("pos").collect()
    expected_names = [None, None, None, "bo", "zed\nz", "ann", "cy"]
    assert [(row.id, row.name) for row in rows] == list(
        zip([4, 5, 6, 2, 9, 1, 3], expected_names)
    )
    expected_ranks = [
        0.002207,
        0.002207,
        0.002207,
        0.983848,
        1.104258,
        1.657304,
        3.247970,
    ]
    assert [row.rank for row in rows] == pytest.approx(expected_ranks, abs=1e-6)
    assert messages == ["Edge num: 8", "Vertex num: 6"]

    text = "".join(
        part.read_text() for part in sorted(tmp_path.glob("out/report/part-*"))
    )
    expected_labels = ["", "", "", "bo", "zed z", "ann", "cy"]
    assert text.splitlines() == [
        f"({r.id},{r.rank}){label}" for r, label in zip(rows, expected_labels)
    ]
    assert spark.read.parquet((target / "quarantine").path).count() == 2
    with pytest.raises(AnalysisException):
        report_influence(spark, source, target, camel_case=True)
