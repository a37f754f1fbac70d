"""Overflow-safe heat aggregation.

Two bad readings near the bigint limit would overflow a plain sum, and a streaming job would fail
on them again at every restart. Totals are therefore kept and compared as exact decimals. They are
cast to bigint only for output, and become null on overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_SUM_TYPE = "decimal(38,0)"

_UINT32_RANGE = 2**32


def sum_heat(heat_col: str) -> Column:
    """Sum the bigint column `heat_col` as `EXACT_SUM_TYPE`.

    The high and low 32-bit halves are summed separately for performance.
    """
    high, low = (
        F.sum(F.expr(f"{heat_col} {operator} {_UINT32_RANGE}"))
        for operator in ("DIV", "%")
    )
    return (high.cast("decimal(19)") * _UINT32_RANGE + low).cast(EXACT_SUM_TYPE)


def reported(total: str) -> Column:
    """Cast the decimal column `total` to bigint, keeping its name. Return null on overflow."""
    return F.col(total).try_cast("bigint").alias(total)


def overflows(total: str) -> Column:
    """Check whether `total` is outside the bigint range and would be reported as null."""
    return ~F.col(total).between(-(2**63), 2**63 - 1)
