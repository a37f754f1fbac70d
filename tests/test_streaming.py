"""Tests for streaming jobs across restarts, crashes and edge-case micro-batch boundaries."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta
from functools import partial
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException

from roompulse import schemas
from roompulse.jobs.rooms import RoomCollection
from roompulse.operators.skew import TASK_ROWS_SETTING
from roompulse.sinks.boards import CategoryBoards, HostBoards
from roompulse.sinks.tables import Table
from roompulse.sources import archive
from roompulse.sources.feed import read_feed, read_feed_stream, read_record_stream
from roompulse.storage import Location
from roompulse.streaming import leaderboards
from roompulse.streaming.followers import FollowerCounts
from roompulse.streaming.observations import (
    CrawlTimeHeat,
    DistinctObservations,
    RoomStatus,
)
from roompulse.streaming.replay import (
    deliver_lines,
    deliver_records,
    split_at_median_arrival,
)
from roompulse.streaming.runner import MicroBatch, StreamOptions
from roompulse.streaming.surges import SurgeAlerts
from tests.builders import (
    at,
    make_friend,
    heat_lines,
    history,
    line,
    recrawls,
    room_docs,
)
from tests.compare import assert_same_rows, physical_plan


class StreamingHarness:
    """Test harness that manages a streaming job's feed, output and checkpoint directories."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        (root / "feed").mkdir()
        self.feed = str(root / "feed")
        self.out = Location(str(root / "out"))
        self.options = StreamOptions(str(root / "checkpoint"), until_drained=True)
        self.previews = []

    def drop_lines(self, *files):
        deliver_lines(heat_lines(self.spark, files), self.feed)

    def start_service(self, options=None):
        locations = (self.out / name for name in ("categories", "hosts", "quarantine"))
        return leaderboards.start_service(
            self.spark,
            self.feed,
            *locations,
            options or self.options,
            emit=self.previews.append,
        )

    def serve(self):
        self.start_service().awaitTermination()

    def run_outputs(self, *outputs):
        lines_df = read_feed_stream(self.spark, self.feed)
        quarantine = self.out / "quarantine"
        leaderboards.start_outputs(
            lines_df, outputs, quarantine, self.options
        ).awaitTermination()

    def follow(self, job, df, schema=schemas.HEAT_HISTORY):
        if df is not None:
            deliver_records(df, self.feed)
        job(
            read_record_stream(self.spark, self.feed, schema), self.options
        ).awaitTermination()

    def categories(self):
        return (
            CategoryBoards(self.spark, self.out / "categories")
            .entries()
            .drop("time_label")
        )

    def hosts(self):
        return HostBoards(self.spark, self.out / "hosts").entries().drop("time_label")

    def files(self):
        return sorted((self.root / "out").rglob("*"))

    def stored(self):
        """Return the size of each data file in the output and checkpoint directories, by path."""
        files = (
            path
            for subdir in ("out", "checkpoint")
            for path in (self.root / subdir).rglob("part-*")
        )
        return {path: path.stat().st_size for path in files}

    def staged(self):
        return list(self.root.glob("checkpoint/staging/*-*"))


@pytest.fixture
def site(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job mid-overwrite of a given table, leaving a partial write."""

    def run_with_crash(path_suffix, job):
        original_overwrite = Table._overwrite

        def overwrite_and_fail(table, df):
            if not table.location.path.endswith(path_suffix):
                return original_overwrite(table, df)
            original_overwrite(table, df.limit(1))
            raise OSError("simulated crash")

        with monkeypatch.context() as patch:
            patch.setattr(Table, "_overwrite", overwrite_and_fail)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                job()

    return run_with_crash


def test_service_recovers_batch_interrupted_between_writes(site, crash):
    # The non-JSON line is synthetic test data.
    site.drop_lines((0.1, [line("game", "a", 9), line("game", "a", 7), "", "<html>"]))
    site.serve()
    site.drop_lines(
        (0.9, [line("game", "b", 8)]), (2, [line("042", None, 5), line(None, "c", 1)])
    )
    crash("hosts", site.serve)
    site.serve()

    assert_same_rows(site.categories(), [(at(1), 1, "game", 24), (at(3), 1, "042", 5)])
    assert_same_rows(
        site.hosts(),
        [
            (at(1), "game", 1, "a", 9),
            (at(1), "game", 2, "b", 8),
            (at(1), "game", 3, "a", 7),
        ],
    )
    quarantine_df = leaderboards.line_quarantine(
        site.spark, site.out / "quarantine"
    ).read()
    assert_same_rows(
        quarantine_df.select("line", "reason"),
        [("<html>", "malformed"), (line(None, "c", 1), "no_cate")],
    )
    assert site.previews[-2:] == [
        "2024-03-10 02:01:00 (game,24)",
        "2024-03-10 02:03:00 (042,5)",
    ]

    files_before = site.files()
    site.serve()
    assert site.files() == files_before


def test_batch_without_valid_lines_produces_no_leaderboards_or_previews(site):
    site.drop_lines((0, ["", "{}"]))
    site.serve()
    assert not [
        path
        for path in site.files()
        if path.is_file() and "quarantine" not in path.parts
    ]
    assert site.previews == []


@pytest.mark.parametrize(
    ("minute", "entry"), [(2, (at(3), 1, "c", 1)), (1, (at(2), 2, "c", 1))]
)
def test_crash_during_append_or_overwrite_preserves_earlier_snapshots(
    site, crash, minute, entry
):
    site.drop_lines((0, [line("a", "x", 1)]), (1, [line("b", "x", 2)]))
    output = leaderboards.category_output(
        CategoryBoards(site.spark, site.out / "categories")
    )
    site.run_outputs(output)
    site.drop_lines((minute, [line("c", "x", 1)]))
    crash("categories", partial(site.run_outputs, output))
    site.run_outputs(output)

    assert_same_rows(site.categories(), [(at(1), 1, "a", 1), (at(2), 1, "b", 2), entry])


def test_new_minute_appends_and_late_line_rewrites_only_its_partition(site):
    for minute in (0, 1, 2):
        sizes_before = site.stored()
        site.drop_lines((minute, [line("a", "x", 1)]))
        site.serve()
        assert sizes_before.items() < site.stored().items()

    sizes_before = site.stored()
    site.drop_lines((1, [line("a", "y", 1)]))
    site.serve()
    rewritten_partitions = {
        path.parent.name for path in sizes_before.keys() - site.stored().keys()
    }
    assert rewritten_partitions == {"batches=20240310T020200-20240310T020200"}
    assert site.staged() == []


def test_total_overflowing_64_bits_is_quarantined_without_precision_loss(site):
    output = leaderboards.category_output(
        CategoryBoards(site.spark, site.out / "categories")
    )
    for heat_values, expected_total in [
        ([9 * 10**18] * 2, None),
        ([-9 * 10**18], 9 * 10**18),
    ]:
        site.drop_lines((0, [line("a", "x", hot) for hot in heat_values]))
        site.run_outputs(output)
        assert_same_rows(site.categories(), [(at(1), 1, "a", expected_total)])

    quarantine_df = leaderboards.line_quarantine(
        site.spark, site.out / "quarantine"
    ).read()
    expected_row = ('{"cate":"a","hot":18000000000000000000}', "total_overflow")
    assert_same_rows(quarantine_df.select("line", "reason"), [expected_row])


def test_plain_file_uses_modification_time_as_arrival_time(site):
    arrived_at = datetime(2024, 3, 11, 23, 59, 30)
    mtime = arrived_at.replace(
        tzinfo=ZoneInfo(site.spark.conf.get("spark.sql.session.timeZone"))
    )
    feed_file = site.root / "feed" / "page.txt"
    feed_file.write_bytes(b"one\r\ntwo\rstill two\n")
    os.utime(feed_file, (mtime.timestamp(), mtime.timestamp()))

    actual_df = read_feed(site.spark, site.feed).select("arrived_at", "line")
    assert_same_rows(actual_df, [(arrived_at, "one"), (arrived_at, "two\rstill two")])


def test_running_service_ingests_new_files(site):
    query = site.start_service(
        StreamOptions(site.options.checkpoint, interval_seconds=1)
    )
    try:
        for hot in (1, 2, 3):
            temp_file = site.root / "draft"
            temp_file.write_text(line("game", "a", hot))
            temp_file.rename(site.root / "feed" / f"page-{hot}.txt")
            deadline = time.monotonic() + 120
            while (
                query.isActive
                and len(site.previews) < hot
                and time.monotonic() < deadline
            ):
                time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()

    rows = site.categories().orderBy("batch_ts").collect()
    assert [row.hot for row in rows] == [1, 2, 3]
    assert rows[-1].batch_ts - rows[0].batch_ts < timedelta(minutes=5)
    assert site.staged() == []


def test_late_data_corrects_sliding_and_day_to_date_leaderboards(site):
    sliding = leaderboards.SlidingBoards(site.spark, site.out / "sliding", length=2)
    day_to_date = leaderboards.DayToDateBoards(site.spark, site.out / "day")
    on_time_files = [(1, [line("a", None, 1)]), (4, [line("a", None, 2)])]
    for files in (on_time_files, [(0, [line("b", None, 5)])]):
        site.drop_lines(*files)
        site.run_outputs(sliding, day_to_date)

    expected_sliding = [(1, 1, "b", 5), (2, 1, "b", 5), (2, 2, "a", 1), (3, 1, "a", 1)]
    expected_sliding += [(5, 1, "a", 2), (6, 1, "a", 2)]
    assert_same_rows(
        sliding.read(), [(at(minute), *rest) for minute, *rest in expected_sliding]
    )
    expected_day_to_date = [(1, 1, "b", 5, 5), (2, 1, "b", 5, 0), (2, 2, "a", 1, 1)]
    expected_day_to_date += [(5, 1, "b", 5, 0), (5, 2, "a", 3, 2)]
    assert_same_rows(
        day_to_date.read(),
        [(at(minute), *rest) for minute, *rest in expected_day_to_date],
    )


def test_surge_alert_uses_pre_restart_baseline_and_is_stored_once(site):
    alerts = SurgeAlerts(site.spark, site.out)
    baseline_files = [
        (minute, [line("a", "steady", 10), line("b", "steady", 4)])
        for minute in (0, 2, 4)
    ]
    new_host_files = [(minute, [line("a", "new", 1)]) for minute in (3, 4)]
    surge_files = [(5, [line("a", "steady", 30), line("a", "new", 99)])]
    for files in (
        baseline_files + new_host_files,
        surge_files,
        [(5.5, [line("b", "steady", 31)])],
    ):
        site.drop_lines(*files)
        alerts.follow(
            read_feed_stream(site.spark, site.feed), site.options
        ).awaitTermination()

    assert_same_rows(alerts.read(), [(at(6), "steady", 31, 10.0)])


def test_file_one_hour_late_still_raises_or_retracts_alert(site):
    alerts = SurgeAlerts(site.spark, site.out)
    on_time_files = [
        (minute, [line("a", "x", hot)])
        for minute, hot in [(0, 1), (1, 1), (3, 9), (62, 1)]
    ]
    on_time_files += [
        (minute, [line("a", "y", hot)]) for minute, hot in enumerate([1, 1, 1, 9])
    ]
    for files, host in [
        (on_time_files, "y"),
        ([(2, [line("a", "x", 1), line("a", "y", 8)])], "x"),
    ]:
        site.drop_lines(*files)
        alerts.follow(
            read_feed_stream(site.spark, site.feed), site.options
        ).awaitTermination()
        assert_same_rows(alerts.read(), [(at(4), host, 9, 1.0)])


def test_replaying_uncommitted_batch_is_idempotent(site):
    job = CrawlTimeHeat(site.spark, site.out)
    site.follow(job.follow, history(site.spark, [("a", "x", 1, 1, 0, 1)]))
    for commit in site.root.glob("checkpoint/progress/commits/*0*"):
        commit.unlink()
    site.follow(job.follow, None)

    assert_same_rows(job.report(), [(at(0), "a", 1, 1, 0, 0)])
    assert site.staged() == []


def test_window_totals_count_each_row_exactly_once_after_crash(site, crash):
    job = CrawlTimeHeat(site.spark, site.out)
    site.follow(
        job.follow,
        history(site.spark, [("a", "x", 1, 1, 0, 1), ("b", "x", 2, 1, 0, 1)]),
    )
    boundary_row = ("a", "x", 10, 1, 9, 40)
    late_row = ("a", "x", 100, 1, 9, 40.01)
    second_batch_df = history(site.spark, [boundary_row, late_row])
    crash("totals", lambda: site.follow(job.follow, second_batch_df))
    site.follow(job.follow, None)

    assert_same_rows(
        job.report(), [(at(0), "a", 2, 11, 1, 100), (at(0), "b", 1, 2, 0, 0)]
    )
    assert_same_rows(
        job.late_rows.read().select("hot", "arrived_at"), [(100, at(40.01))]
    )


def test_duplicates_are_detected_after_restart_and_crash(site, crash):
    table = DistinctObservations(site.spark, site.out)
    existing_row = ("a", "x", 1, 1, 0)
    null_row = (None,) * 5
    site.follow(
        table.follow,
        history(site.spark, [(*existing_row, 2), (*existing_row, 1), (*null_row, 1)]),
    )
    late_rows = [
        (*row, 10**6)
        for row in (existing_row, null_row, ("a", "x", 2, 1, 0), ("a", "x", 3, 1, 0))
    ]
    crash("out", lambda: site.follow(table.follow, history(site.spark, late_rows)))
    site.follow(table.follow, None)

    assert_same_rows(
        table.read().select("hot", "arrived_at"),
        [(1, at(1)), (None, at(1)), (2, at(10**6)), (3, at(10**6))],
    )


def test_eight_day_old_file_is_ingested_and_updates_earliest_arrival(site):
    table = DistinctObservations(site.spark, site.out)
    site.follow(
        table.follow,
        history(site.spark, [("a", "x", hot, 1, None, 9) for hot in range(9)]),
    )
    existing_files = set((site.root / "feed").iterdir())
    old_mtime = time.time() - 8 * 24 * 3600
    deliver_records(
        history(site.spark, [("a", "x", hot, 1, None, 1) for hot in (8, 9)]), site.feed
    )
    for path in set((site.root / "feed").iterdir()) - existing_files:
        os.utime(path, (old_mtime, old_mtime))
    site.follow(table.follow, None)

    expected = [(hot, at(9 if hot < 8 else 1)) for hot in range(10)]
    assert_same_rows(table.observations().select("hot", "arrived_at"), expected)
    assert len(list(site.root.glob("out/hour=unknown-*"))) > 5


def test_late_row_updates_aggregates_but_not_latest_status_after_crash(site, crash):
    table = RoomStatus(site.spark, site.out)
    on_time_rows = [("a", "x", 5, 1, 10, 10), ("a", "y", 1, 2, 10, 10)]
    site.follow(table.follow, history(site.spark, on_time_rows))
    late_df = history(site.spark, [("b", "z", 50, 1, 0, 20)])
    crash("out", lambda: site.follow(table.follow, late_df))
    site.follow(table.follow, history(site.spark, [("c", "z", 2, 1, 5, 30)]))

    assert_same_rows(
        table.read(),
        [(1, "a", "x", 5, at(0), at(10), 50), (2, "a", "y", 1, at(10), at(10), 1)],
    )


@pytest.mark.parametrize(
    ("table", "fold_every"), [("out", 2), ("rooms", 1), ("generation=base", 1)]
)
def test_followers_are_retracted_exactly_once_after_crash(
    site, crash, table, fold_every
):
    large_rid = 2**30
    friend_lists = {
        1: [make_friend(large_rid), make_friend(3)],
        2: [make_friend(3)],
        4: [make_friend(2)],
    }
    docs_df = room_docs(site.spark, friend_lists.items())
    counts = FollowerCounts(site.spark, site.out, fold_every)

    def process_recrawls(*rows):
        job = partial(counts.follow, docs_df)
        site.follow(job, recrawls(site.spark, rows), schemas.ROOM_RECRAWLS)

    process_recrawls((1, 2, [make_friend(3, mutual=True)], None, 5, 5))
    crash(table, lambda: process_recrawls((2, 1, [make_friend(2)], False, 5, 6)))
    stale_recrawls = [
        (3, 1, [make_friend(large_rid)], False, 4, 7),
        (4, 2, [], True, 4, 7),
    ]
    process_recrawls(*stale_recrawls, (5, 4, [make_friend(2)], True, 5, 7))

    assert_same_rows(counts.read(), [(2, 1, 0), (3, 1, 1)])


@pytest.mark.parametrize("job", ["status", "followers", "documents"])
def test_single_room_update_has_low_write_amplification(site, data, job):
    spark = site.spark
    archive_dir = str(data / "sf0.1")
    docs_df = archive.room_docs(spark, archive_dir)
    history_df = archive.heat_history(spark, archive_dir)
    rid = docs_df.filter("size(anchor_friends) = 3").agg({"rid": "max"}).first()[0]
    recrawl_df = recrawls(spark, [(1, rid, [make_friend(1)], False, 10**5, 10**5)])
    if job == "status":
        run = partial(site.follow, RoomStatus(spark, site.out).follow)
        initialize = partial(run, history_df)
        apply_update = partial(run, history(spark, [("a", "x", 1, rid, 0, 0)]))
    elif job == "followers":
        follower_job = partial(FollowerCounts(spark, site.out).follow, docs_df)
        run = partial(site.follow, follower_job, schema=schemas.ROOM_RECRAWLS)
        initialize = partial(run, None)
        apply_update = partial(run, recrawl_df)
    else:
        collection = RoomCollection(spark, site.out)
        initialize = partial(collection.create, docs_df)
        apply_update = partial(collection.merge, recrawl_df)

    initialize()
    sizes_before = site.stored()
    apply_update()
    assert sizes_before.items() < site.stored().items()
    assert sum(site.stored().values()) < 1.05 * sum(sizes_before.values())


def test_median_split_covers_archive_in_arrival_order(spark):
    df = history(spark, [("a", "x", n, 1, 0, n // 3) for n in range(30)])
    early, late = (
        [row.hot for row in split_df.collect()]
        for split_df in split_at_median_arrival(df)
    )
    assert (early, late) == (list(range(12)), list(range(12, 30)))


def test_new_and_stored_observations_are_compared_in_one_shuffle(site):
    existing_row = ("a", "x", 1, 1, 0)
    null_row = (None,) * 5
    new_df = history(
        site.spark,
        [(*existing_row, 3), (*existing_row, 2), (*null_row, 5), (*null_row, 4)],
    )
    stored_df = history(site.spark, [(*existing_row, 1), ("a", "x", 2, 1, 0, 1)])
    compared_df = DistinctObservations(site.spark, site.out)._compared(
        new_df, stored_df
    )

    assert physical_plan(compared_df).count("Exchange") == 1
    actual_df = compared_df.select("hot", "arrived_at", "other_arrival")
    assert_same_rows(actual_df, [(1, at(2), at(1)), (None, at(4), None)])


def test_deduplication_reads_micro_batch_twice_regardless_of_contents(site):
    table = DistinctObservations(site.spark, site.out)
    rows_read = site.spark.sparkContext.accumulator(0)
    edge_cases = [
        ("a", "x", 1, 1, 0),
        (None,) * 5,
        ("", None, -1, 1, -(10**8)),
        (None, "", -1, 1, None),
    ]
    new_row = ("a", "x", 2, 1, 0)
    batches = [
        [],
        [(*row, 5) for row in edge_cases * 2],
        [],
        [(*row, 3) for row in (*edge_cases[:2], new_row)],
    ]
    for batch_id, batch_rows in enumerate(batches):
        batch_df = history(site.spark, batch_rows)
        instrumented_df = batch_df.rdd.map(lambda row: rows_read.add(1) or row).toDF(
            batch_df.schema
        )
        table._add(MicroBatch(instrumented_df, batch_id, None))

    assert rows_read.value == 2 * sum(map(len, batches))
    expected = [(*row, 3) for row in (*edge_cases[:2], new_row)] + [
        (*row, 5) for row in edge_cases[2:]
    ]
    actual_df = table.observations()
    assert_same_rows(actual_df, history(site.spark, expected).select(actual_df.columns))


def test_skewed_crawl_time_is_partitioned_evenly_with_duplicates_colocated(site):
    session = site.spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "200")
    skewed_rows = [("a", "x", hot, 1, 0) for hot in range(3000)]
    other_rows = [("a", "x", n, 1, 7 * n if n % 4 else None) for n in range(1, 501)]
    new_df = history(session, [(*row, 2) for row in skewed_rows[:500] + other_rows])
    stored_df = history(session, [(*row, 1) for row in skewed_rows])
    compared_df = DistinctObservations(session, site.out)._compared(new_df, stored_df)

    actual = compared_df.selectExpr(
        "other_arrival", "spark_partition_id() AS task"
    ).collect()
    duplicate_task_ids = [row.task for row in actual if row.other_arrival]
    assert (len(actual), len(duplicate_task_ids)) == (1000, 500)
    assert (
        len(set(duplicate_task_ids)) >= 17
        and max(map(duplicate_task_ids.count, duplicate_task_ids)) < 60
    )
