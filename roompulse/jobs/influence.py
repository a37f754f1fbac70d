"""Build the influence report, a ranked list of rooms and their names, from room documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roompulse.graph.influence import named_ranks, order_ranks
from roompulse.graph.pagerank import ITERATIONS, RESET_PROBABILITY
from roompulse.operators.rooms import valid_documents, friend_count, rejected_records
from roompulse.sinks.reports import write_rank_report
from roompulse.sinks.tables import export
from roompulse.sources.documents import read_room_documents
from roompulse.storage import Location


def report_influence(
    spark: SparkSession,
    source: Location,
    target: Location,
    iterations: int = ITERATIONS,
    reset_probability: float = RESET_PROBABILITY,
    camel_case: bool = False,
    unsigned_friends: bool = False,
    emit: Callable[[str], None] = print,
) -> DataFrame:
    """Rank the rooms in `source` and return `(pos, id, rank, name)`, least influential first.

    Emits the edge and vertex counts, and writes the text `report` and a `quarantine` of the
    records without `rid` under `target`. An existing report is never overwritten.
    """
    docs = read_room_documents(spark, source, camel_case)
    export(rejected_records(docs), target / "quarantine")

    edge_count, vertex_count = (
        valid_documents(docs).agg(F.sum(friend_count()), F.count("*")).first()
    )
    emit(f"Edge num: {edge_count or 0}")
    emit(f"Vertex num: {vertex_count}")

    report = order_ranks(
        named_ranks(docs, iterations, reset_probability, unsigned_friends)
    )
    write_rank_report(report, (target / "report").path)
    return report
