"""Exact arithmetic on ``timestamp_ntz`` columns.

``date_trunc`` and ``timestampdiff`` convert through the session time zone, which shifts values
around daylight-saving changes. These helpers use intervals instead and ignore that setting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def epoch_micros(timestamp_col: str) -> Column:
    """Convert a timestamp column to microseconds since the Unix epoch."""
    return F.expr(f"({timestamp_col} - {_EPOCH}) div {_ONE_MICROSECOND}")


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return F.expr(_EPOCH) + F.expr(_ONE_MICROSECOND) * micros


def floor_to(micros: Column, width: int) -> Column:
    """Round ``micros`` down to a multiple of ``width`` microseconds."""
    return micros - F.pmod(micros, F.lit(width))


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the hour."""
    return from_epoch_micros(floor_to(epoch_micros(timestamp_col), HOUR))


def date_of(timestamp_col: str) -> Column:
    """Return the calendar date of a timestamp column."""
    return F.col(timestamp_col).cast("date")
