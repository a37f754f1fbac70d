"""Builders for small test datasets."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roompulse import schemas
from roompulse.graph.build import Graph

START = datetime(2024, 3, 10, 2, 0)


def at(minutes: float) -> datetime:
    """Return the timezone-naive timestamp `minutes` after `START`."""
    return START + timedelta(minutes=minutes)


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def line(cate: object, name: object, hot: object) -> str:
    return json.dumps({"cate": cate, "name": name, "hot": hot}, ensure_ascii=False)


def heat_lines(
    spark: SparkSession, files: Iterable[tuple[float, Sequence[str]]]
) -> DataFrame:
    """Build a heat-line archive from one `(arrival minute, lines)` tuple per file."""
    rows = [
        (file_id, line_no, at(minute), text)
        for file_id, (minute, lines) in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]
    return make_df(spark, rows, schemas.HEAT_LINES)


def observations(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build observations from `(batch minute, cate, name, hot)` tuples."""
    schema = "batch_ts timestamp_ntz, cate string, name string, hot bigint"
    return make_df(spark, [(at(minute), *rest) for minute, *rest in rows], schema)


def history(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build heat history from `(cate, name, hot, rid, crawl minute, arrival minute)` tuples."""
    timestamped_rows = [
        (
            *values,
            None if crawl_minute is None else at(crawl_minute),
            at(arrival_minute),
        )
        for *values, crawl_minute, arrival_minute in rows
    ]
    return make_df(spark, timestamped_rows, schemas.HEAT_HISTORY)


def make_friend(
    rid: int | None, name: str | None = None, mutual: bool | None = None
) -> dict:
    return {"rid": rid, "name": name, "avatar": "a.png", "is_mutual": mutual}


def room_docs(spark: SparkSession, docs: Iterable[tuple]) -> DataFrame:
    """Build room documents from `(rid, friend list)` tuples given in storage order."""
    rows = [
        (seq, rid, f"own-{seq}", friends) for seq, (rid, friends) in enumerate(docs, 1)
    ]
    return make_df(spark, rows, schemas.ROOM_DOCS)


def recrawls(spark: SparkSession, fetches: Iterable[tuple]) -> DataFrame:
    """Build recrawls from `(fetch_id, rid, friend list, closed, crawl minute, arrival minute)`."""
    rows = [
        (
            fetch_id,
            rid,
            f"fetched-{fetch_id}",
            friends,
            closed,
            at(crawl_minute),
            at(arrival_minute),
        )
        for fetch_id, rid, friends, closed, crawl_minute, arrival_minute in fetches
    ]
    return make_df(spark, rows, schemas.ROOM_RECRAWLS)


def graph(
    spark: SparkSession, edges: Iterable[tuple], rooms: Iterable[int] = ()
) -> Graph:
    return Graph(
        make_df(spark, [(room,) for room in rooms], "id bigint"),
        make_df(spark, edges, "src bigint, dst bigint"),
    )
