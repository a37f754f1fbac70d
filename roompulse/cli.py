"""Leaderboards, influence ranks and reports from the crawl of a live-video site."""

from __future__ import annotations

from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from roompulse import schemas
from roompulse.functions.clock import BATCH_SECONDS
from roompulse.graph.influence import influence_by_name
from roompulse.graph.pagerank import ITERATIONS, RESET_PROBABILITY
from roompulse.jobs.backfill import Backfill
from roompulse.jobs.host_counts import HostSketches
from roompulse.jobs.influence import report_influence
from roompulse.jobs.ingest import LineIngest
from roompulse.jobs.rooms import RoomCollection
from roompulse.operators.leaderboards import BOARD_SIZE
from roompulse.plans.catalog import QUERIES
from roompulse.scratch import materialize
from roompulse.session import build_session
from roompulse.sinks.boards import CATEGORY_TABLE, HOST_TABLE
from roompulse.sinks.tables import export
from roompulse.sources.feed import read_feed_stream, read_record_stream
from roompulse.storage import Location
from roompulse.streaming import leaderboards
from roompulse.streaming.followers import FollowerCounts
from roompulse.streaming.observations import (
    CrawlTimeHeat,
    DistinctObservations,
    RoomStatus,
)
from roompulse.streaming.runner import StreamOptions
from roompulse.streaming.surges import SurgeAlerts

Command = Callable[[SparkSession, Namespace], None]

OBSERVATION_TABLES = {
    "crawl-time-heat": CrawlTimeHeat,
    "distinct": DistinctObservations,
    "room-status": RoomStatus,
}


def _output_location(args: Namespace) -> Location:
    return Location(args.output, args.format, dict(args.option))


def _read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _stream_options(args: Namespace) -> StreamOptions:
    checkpoint = args.checkpoint or (_output_location(args) / "_checkpoint").path
    return StreamOptions(checkpoint, args.interval, args.until_drained)


def _rate_limit_options(args: Namespace) -> dict[str, str]:
    limits = {"maxFilesPerTrigger": args.max_files, "maxFileAge": args.max_file_age}
    return {name: str(limit) for name, limit in limits.items() if limit}


def live(spark: SparkSession, args: Namespace) -> None:
    """Watch the crawl folder and store the category and host leaderboards of every batch."""
    output, extras = _output_location(args), []
    if args.sliding:
        extras.append(
            leaderboards.SlidingBoards(spark, output / "sliding_boards", args.sliding)
        )
    if args.since_midnight:
        extras.append(leaderboards.DayToDateBoards(spark, output / "day_boards"))
    if args.influence_from:
        ranks = materialize(
            influence_by_name(
                _read_parquet(spark, args.influence_from, schemas.ROOM_DOCS)
            )
        )
        extras.append(
            leaderboards.InfluenceBoards(spark, output / "influence_boards", ranks)
        )
    if args.publish_format:
        target = Location(None, args.publish_format, dict(args.publish_option))
        extras.append(leaderboards.publishing_output(target))
    leaderboards.start_service(
        spark,
        args.feed,
        categories=replace(
            output, path=args.categories or (output / CATEGORY_TABLE).path
        ),
        hosts=replace(output, path=args.hosts or (output / HOST_TABLE).path),
        quarantine=output / "rejected_lines",
        options=_stream_options(args),
        board_size=args.board_size,
        extra_outputs=extras,
        source_options=_rate_limit_options(args),
    ).awaitTermination()


def surges(spark: SparkSession, args: Namespace) -> None:
    """Watch the crawl folder and store an alert whenever a host's heat triples."""
    lines = read_feed_stream(spark, args.feed, **_rate_limit_options(args))
    SurgeAlerts(spark, _output_location(args)).follow(
        lines, _stream_options(args)
    ).awaitTermination()


def follow(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of typed observations in Parquet and keep a table current."""
    stream = read_record_stream(
        spark, args.feed, schemas.HEAT_HISTORY, **_rate_limit_options(args)
    )
    table = OBSERVATION_TABLES[args.table](spark, _output_location(args))
    table.follow(stream, _stream_options(args)).awaitTermination()


def followers(spark: SparkSession, args: Namespace) -> None:
    """Watch a folder of recrawled documents in Parquet and keep the follower counts current."""
    docs = _read_parquet(spark, args.docs, schemas.ROOM_DOCS)
    stream = read_record_stream(
        spark, args.feed, schemas.ROOM_RECRAWLS, **_rate_limit_options(args)
    )
    table = FollowerCounts(spark, _output_location(args))
    table.follow(docs, stream, _stream_options(args)).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild both leaderboards from the observation history."""
    job = Backfill(spark, _output_location(args), args.interval, args.board_size)
    history = job.between(
        _read_parquet(spark, args.history, schemas.HEAT_HISTORY), args.first, args.last
    )
    job.run(history)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Load archived crawl lines into a typed table and a quarantine."""
    LineIngest(spark, _output_location(args)).run(
        _read_parquet(spark, args.lines, schemas.HEAT_LINES)
    )


def influence(spark: SparkSession, args: Namespace) -> None:
    """Rank all rooms by PageRank and write the named report."""
    report_influence(
        spark,
        Location(args.source, args.source_format, dict(args.source_option)),
        _output_location(args),
        args.iterations,
        args.reset_probability,
        args.camel_case,
        args.unsigned_friends,
    )


def merge_rooms(spark: SparkSession, args: Namespace) -> None:
    """Merge recrawled documents into the room collection."""
    collection = RoomCollection(spark, _output_location(args))
    if args.create_from:
        collection.create(_read_parquet(spark, args.create_from, schemas.ROOM_DOCS))
    collection.merge(_read_parquet(spark, args.recrawls, schemas.ROOM_RECRAWLS))


def sketch_hosts(spark: SparkSession, args: Namespace) -> None:
    """Add whole days of history to the stored host sketches and show the estimates."""
    table = HostSketches(spark, _output_location(args))
    table.add_days(_read_parquet(spark, args.history, schemas.HEAT_HISTORY))
    table.estimates().orderBy("crawl_date", "hosts_to_date", ascending=False).show()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on an archive folder; show its first rows, or write all to --output."""
    result = QUERIES[args.name](spark, args.archive)
    if args.output:
        export(result, _output_location(args))
    else:
        result.show(truncate=60)


def _positive(text: str) -> int:
    if not text.isdigit() or int(text) < 1:
        raise ArgumentTypeError(f"{text!r} is not a positive whole number")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not key or not separator:
        raise ArgumentTypeError(f"{text!r} is not KEY=VALUE")
    return key, value


def build_parser() -> ArgumentParser:
    settings = {
        "action": "append",
        "default": [],
        "type": _setting,
        "metavar": "KEY=VALUE",
    }
    parser = ArgumentParser(prog="roompulse", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def command(run: Command, **inputs: str) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(run=run)
        for argument, meaning in inputs.items():
            added.add_argument(argument, help=meaning)
        added.add_argument(
            "--output", required=run is not query, help="folder to write to"
        )
        added.add_argument(
            "--format", default="parquet", help="file format of the output tables"
        )
        added.add_argument(
            "--option", **settings, help="option of that format; may be repeated"
        )
        return added

    def stream(run: Command, **inputs: str) -> ArgumentParser:
        added = command(run, feed="folder to watch", **inputs)
        added.add_argument(
            "--interval", type=_positive, default=BATCH_SECONDS, metavar="SECONDS"
        )
        added.add_argument("--checkpoint", help="default: OUTPUT/_checkpoint")
        added.add_argument(
            "--max-files", type=_positive, help="files per trigger at most"
        )
        added.add_argument(
            "--max-file-age", help="skip files this far behind the newest, as in 7d"
        )
        added.add_argument(
            "--until-drained", action="store_true", help="catch up, then stop"
        )
        return added

    add = stream(live).add_argument
    add("--board-size", type=_positive, default=BOARD_SIZE)
    add("--categories", help=f"default: OUTPUT/{CATEGORY_TABLE}")
    add("--hosts", help=f"default: OUTPUT/{HOST_TABLE}")
    add(
        "--sliding",
        type=_positive,
        metavar="BATCHES",
        help="also rank over this many batches",
    )
    add(
        "--since-midnight",
        action="store_true",
        help="also rank the day's running totals",
    )
    add(
        "--influence-from",
        metavar="DOCS",
        help="also store host boards with influence ranks",
    )
    add(
        "--publish-format",
        help="also append the documents through this Spark data source",
    )
    add(
        "--publish-option",
        **settings,
        help="its option; {table} stands for the table's name",
    )

    stream(surges)
    stream(follow).add_argument("--table", required=True, choices=OBSERVATION_TABLES)
    stream(followers, docs="room documents to start from")

    add = command(backfill, history="typed observations").add_argument
    add("--interval", type=_positive, default=BATCH_SECONDS, metavar="SECONDS")
    add("--board-size", type=_positive, default=BOARD_SIZE)
    add(
        "--first",
        type=datetime.fromisoformat,
        help="time of the first batch to rebuild",
    )
    add("--last", type=datetime.fromisoformat, help="time of the last batch to rebuild")

    add = command(influence).add_argument
    add(
        "source",
        nargs="?",
        help="room documents, unless the source's options locate them",
    )
    add("--source-format", default="parquet", help="any Spark data source")
    add("--source-option", **settings, help="option of that source; may be repeated")
    add("--iterations", type=_positive, default=ITERATIONS)
    add("--reset-probability", type=float, default=RESET_PROBABILITY)
    add(
        "--camel-case",
        action="store_true",
        help="the fields are anchorFriends and isMutual",
    )
    add(
        "--unsigned-friends",
        action="store_true",
        help="read friend ids as unsigned too",
    )

    add = command(merge_rooms, recrawls="recrawled documents").add_argument
    add(
        "--create-from",
        metavar="DOCS",
        help="first create the collection from these documents",
    )

    command(ingest, lines="archived crawl lines")
    command(sketch_hosts, history="typed observations of whole crawl dates")

    add = command(query).add_argument
    add("name", choices=QUERIES, metavar="name", help="see the list command")
    add("archive", help="folder with the archive tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in QUERIES.items():
            print(f"{name:36}{function.__doc__}")
    else:
        args.run(build_session(f"roompulse-{args.command}"), args)
