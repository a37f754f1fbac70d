from __future__ import annotations

import pytest

from roompulse.cli import main
from roompulse.plans import leaderboards
from roompulse.plans.catalog import QUERIES
from roompulse.sinks.boards import CategoryBoards, HostBoards
from roompulse.storage import Location
from roompulse.streaming.replay import deliver_lines
from tests.builders import at, make_friend, heat_lines, line, room_docs
from tests.compare import assert_same_rows, run_sql


def test_every_query_is_listed_with_a_description(capsys):
    main(["list"])
    listed_queries = [
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_queries] == list(QUERIES)
    assert all(description.endswith(".") for _, description in listed_queries)


def test_live_command_honours_interval_board_size_and_format(spark, tmp_path):
    files = [(0, [line("a", "x", 1), line("b", "y", 2)]), (4, [line("a", "z", 5)])]
    deliver_lines(heat_lines(spark, files), f"{tmp_path}/feed")
    flags = "--interval 300 --board-size 1 --format json --until-drained"
    main(["live", f"{tmp_path}/feed", "--output", f"{tmp_path}/out", *flags.split()])

    output = Location(f"{tmp_path}/out", "json")
    categories_df = CategoryBoards(spark, output / "cate_hot").entries()
    hosts_df = HostBoards(spark, output / "cate_top_host").entries()
    assert_same_rows(categories_df, [(at(5), "02:05", 1, "a", 6)])
    assert_same_rows(hosts_df.select("cate", "host"), [("a", "z"), ("b", "y")])


def test_optional_leaderboards_and_alerts_are_built_from_the_same_feed(spark, tmp_path):
    files = [(minute, [line("a", "x", hot)]) for minute, hot in enumerate([1, 1, 1, 3])]
    feed_dir, docs_dir, output_dir = (
        f"{tmp_path}/{name}" for name in ("feed", "docs", "out")
    )
    deliver_lines(heat_lines(spark, files), feed_dir)
    room_docs(spark, [(1, [make_friend(1, "x")])]).write.parquet(docs_dir)
    extra_flags = ["--sliding", "2", "--since-midnight", "--influence-from", docs_dir]
    main(["live", feed_dir, "--output", output_dir, "--until-drained", *extra_flags])
    main(["surges", feed_dir, "--output", f"{output_dir}/alerts", "--until-drained"])

    def read_max(table, column):
        return (
            spark.read.parquet(f"{output_dir}/{table}").agg({column: "max"}).first()[0]
        )

    assert read_max("sliding_boards", "hot") == 4
    assert read_max("day_boards", "day_hot") == 6
    assert read_max("influence_boards", "influence") == 1
    assert read_max("alerts", "hot") == 3


def test_backfill_command_rebuilds_a_range_of_batches(spark, data, tmp_path):
    archive = data / "sf0.001"
    flags = "--first 2024-03-10T02:00 --last 2024-03-10T21:01"
    main(
        [
            "backfill",
            f"{archive}/heat_history.parquet",
            "--output",
            str(tmp_path),
            *flags.split(),
        ]
    )

    sql = leaderboards.CATEGORY_LEADERBOARD_BACKFILL_SQL
    range_filter = "batch_ts BETWEEN '2024-03-10 02:00' AND '2024-03-10 21:01'"
    expected = run_sql(archive, f"{sql} WHERE {range_filter}")
    stored_df = CategoryBoards(spark, Location(f"{tmp_path}/cate_hot")).entries()
    assert_same_rows(stored_df, expected.fetchall())


def test_influence_command_forwards_pagerank_parameters(spark, data, tmp_path, capsys):
    source = f"{data}/sf0.001/room_docs.parquet"
    flags = "--iterations 1 --reset-probability 1"
    main(["influence", source, "--output", str(tmp_path), *flags.split()])

    assert capsys.readouterr().out.startswith("Edge num: ")
    lines = spark.read.text(f"{tmp_path}/report").collect()
    assert lines and all(",1.0)" in row.value for row in lines)


def test_documents_are_published_to_a_sink_configured_by_options(spark, tmp_path):
    settings = f"path={tmp_path}/store/{{table}}", "compression=gzip"
    options = [f"--publish-option={setting}" for setting in settings]
    command = [
        "live",
        f"{tmp_path}/feed",
        "--output",
        f"{tmp_path}/out",
        "--until-drained",
    ]
    for minute in (0, 1):
        deliver_lines(
            heat_lines(spark, [(minute, [line("a", "x", minute)])]), f"{tmp_path}/feed"
        )
        main(
            [
                *command,
                "--option",
                "compression=zstd",
                "--publish-format",
                "json",
                *options,
            ]
        )

    categories_df, hosts_df = (
        spark.read.json(f"{tmp_path}/store/{table}")
        for table in ("cate_hot", "cate_top_host")
    )
    assert_same_rows(
        categories_df.select("timeStamp", "list.hot"), [("02:01", [0]), ("02:02", [1])]
    )
    assert_same_rows(hosts_df.select("cate", "list.host"), [("a", ["x"])] * 2)
    assert list(tmp_path.glob("store/cate_hot/*.json.gz"))
    assert list(tmp_path.rglob("*.zstd.parquet"))


def test_room_documents_are_read_from_a_source_configured_by_options(
    spark, tmp_path, capsys
):
    (tmp_path / "rooms.json").write_text(
        '[\n{"rid": 1,\n"anchor_friends": [{"rid": 2}]}\n]'
    )
    options = [
        "--source-option",
        f"path={tmp_path}/rooms.json",
        "--source-option",
        "multiLine=true",
    ]
    main(
        [
            "influence",
            "--source-format",
            "json",
            *options,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert capsys.readouterr().out == "Edge num: 1\nVertex num: 1\n"


def test_query_command_writes_named_query_results(spark, data, tmp_path):
    main(["query", "graph_counts", f"{data}/sf0.001", "--output", f"{tmp_path}/counts"])
    assert spark.read.parquet(f"{tmp_path}/counts").first().edge_num > 0


@pytest.mark.parametrize(
    ("arguments", "table"),
    [
        ("ingest {archive}/heat_lines.parquet", "observations"),
        ("sketch-hosts {archive}/heat_history.parquet", ""),
        (
            "merge-rooms {archive}/room_recrawls.* --create-from {archive}/room_docs.*",
            "rooms",
        ),
        ("follow {archive}/heat_history.* --table room-status --until-drained", ""),
        (
            "followers {archive}/room_recrawls.* {archive}/room_docs.parquet --until-drained",
            "",
        ),
    ],
)
def test_other_commands_populate_their_output_tables(
    spark, data, tmp_path, arguments, table
):
    main(
        [*arguments.format(archive=data / "sf0.001").split(), "--output", str(tmp_path)]
    )
    assert spark.read.parquet(str(tmp_path / table)).count() > 0


@pytest.mark.parametrize(
    "arguments", ["query nothing here", "live feed --output out --interval 0"]
)
def test_invalid_arguments_are_rejected_before_spark_starts(arguments):
    with pytest.raises(SystemExit):
        main(arguments.split())
