"""Registry of named queries and their reference SQL."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roompulse.plans import (
    feed,
    history,
    influence,
    leaderboards,
    live,
    models,
    network,
    rooms,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (feed, leaderboards, live, history, rooms, influence, network, models)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the reference SQL for the query `name`, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
