"""Date and time arithmetic in the session time zone, which this library sets to UTC."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def truncate_to_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return F.date_trunc("hour", timestamp)


def truncate_to_week(date: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return F.date_sub(date, F.weekday(date))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact over the full 64-bit range."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed duration from ``start`` to ``end`` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def whole_intervals_between(
    start: Column | str, end: Column | str, interval: timedelta
) -> Column:
    """Return the signed number of intervals from ``start`` to ``end``, rounded down."""
    return floor_div(micros_between(start, end), to_micros(interval))


def slot_number(
    timestamp: Column | str, duration: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the index of the timestamp's slot (tumbling window). Slot 0 starts ``offset`` after the epoch."""
    return floor_div(F.unix_micros(timestamp) - to_micros(offset), to_micros(duration))


def slot_start(
    slot: Column, duration: timedelta, offset: timedelta = timedelta(0)
) -> Column:
    """Return the start timestamp for a slot index produced by ``slot_number``."""
    return F.timestamp_micros(slot * to_micros(duration) + to_micros(offset))
