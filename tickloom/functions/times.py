"""Epoch-aligned time arithmetic in UTC, independent of the session time zone.

Durations are integer microseconds, matching Spark's timestamp precision.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# The first millisecond of the year 10000.
MAX_EPOCH_MS_EXCLUSIVE = 253_402_300_800_000


def floor_div(number: Column, divisor: Column | int) -> Column:
    """Divide integers exactly, rounding towards negative infinity. ``divisor`` must be positive."""
    return F.call_function(
        "div", number - F.pmod(number, F.lit(divisor)), F.lit(divisor)
    )


def slot_index(timestamp: Column | str, width: Column | int) -> Column:
    """Return the index of the time bucket containing ``timestamp``, counted from the epoch."""
    return floor_div(F.unix_micros(timestamp), width)


def slot_start(timestamp: Column | str, width: Column | int) -> Column:
    """Return the start of the time bucket containing ``timestamp``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def slot_end(timestamp: Column | str, width: int) -> Column:
    """Return the exclusive end of the time bucket containing ``timestamp``."""
    return add_micros(slot_start(timestamp, width), width)


def add_micros(timestamp: Column | str, duration: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + duration)


def timestamp_lit(micros: int) -> Column:
    """Create a timestamp literal from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(slot_index(timestamp, DAY).cast("int"))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return the milliseconds from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), MILLISECOND)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1970 to 9999."""
    return F.when(
        (millis >= 0) & (millis < MAX_EPOCH_MS_EXCLUSIVE), F.timestamp_millis(millis)
    )


def batch_time() -> Column:
    """Return the current timestamp, truncated to milliseconds.

    In a streaming query this is the micro-batch timestamp, which is unchanged on replay.
    """
    return slot_start(F.current_timestamp(), MILLISECOND)
