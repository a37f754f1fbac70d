"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc` and `date_format` convert these values through the session time zone, which shifts
times that fall in a daylight saving gap. These expressions are independent of the time zone.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
BATCH_SECONDS = MINUTE
CRAWL_SLOT_SECONDS = 10 * MINUTE

EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime | str | None) -> Column:
    """Return a `timestamp_ntz` literal. A plain literal would be an instant in the local zone."""
    return F.lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")


def window_start(time_col: str, seconds: int) -> Column:
    """Return the tumbling window start for `time_col`. Spark drops rows with a null timestamp."""
    return F.window(time_col, f"{seconds} seconds")["start"]


def batch_time(arrival_col: str, seconds: int = BATCH_SECONDS) -> Column:
    """Return the time of the batch that processes an arrival: the end of its tumbling window."""
    return F.window(arrival_col, f"{seconds} seconds")["end"]


def duration(seconds: int) -> Column:
    """Return an interval to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a `timestamp_ntz` to whole wall-clock seconds since 1970."""
    return (timestamp - timestamp_ntz_literal(EPOCH)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since 1970 to a `timestamp_ntz`. This is the inverse of `epoch_seconds`."""
    return timestamp_ntz_literal(EPOCH) + seconds.cast("interval second")


def minute_label(time_col: str) -> Column:
    """Format `time_col` as a 24-hour `HH:mm` snapshot label."""
    return F.concat_ws(
        ":", F.lpad(F.hour(time_col), 2, "0"), F.lpad(F.minute(time_col), 2, "0")
    )
