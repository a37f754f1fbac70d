"""Let-bindings for column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for `body`. Inside a lambda, Spark would evaluate it at every use."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]
