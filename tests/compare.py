"""Assertion helpers for query results and physical plans."""

from __future__ import annotations

import math
import re

import duckdb
from pyspark.sql import DataFrame

TABLES = ("heat_lines", "heat_history", "room_docs", "room_recrawls")

SQL_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute `sql` in an in-process DuckDB with views over the archive tables in `folder`."""
    connection = duckdb.connect()
    for table in TABLES:
        connection.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    return connection.execute(sql)


def _sort_key(row: tuple) -> tuple:
    return tuple(repr(value) for value in row if not isinstance(value, float))


def _close(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_same_rows(found: DataFrame | list, wanted: DataFrame | list) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    found, wanted = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (found, wanted)
    )
    for row, expected in zip(found, wanted):
        assert len(row) == len(expected) and all(map(_close, row, expected)), (
            row,
            expected,
        )
    assert len(found) == len(wanted), (len(found), len(wanted))


def assert_matches_sql(
    columns: list[tuple[str, str]], rows: list, folder: str, sql: str
) -> None:
    """Assert that the schema and rows match the result of `sql` on the archive in `folder`."""
    reference = run_sql(folder, sql)
    expected = [(name, str(dtype)) for name, dtype, *_ in reference.description]
    assert [(name, SQL_TYPES[dtype]) for name, dtype in columns] == expected, (
        columns,
        expected,
    )
    assert_same_rows(rows, reference.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Execute `df` and count the rows output by its file scans. The plan must have no shuffles."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no cross joins, Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan
    ), plan
    assert not re.search(
        r"windowspecdefinition\((specified|\S+ (ASC|DESC) NULLS)", plan
    ), plan
