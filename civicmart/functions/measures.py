"""Business metric definitions for the fact tables, shared to keep reports consistent."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# An arrival is on time from one minute early to five minutes late, inclusive.
ON_TIME_SECONDS = (-60, 300)


def in_ranges(value: Column, ranges: Iterable[tuple[int, int]]) -> Column:
    """Check whether the value falls within any of the inclusive ranges."""
    return reduce(or_, (value.between(low, high) for low, high in ranges))


def is_on_time(delay_col: str = "arrival_delay_seconds") -> Column:
    """Check whether a delay is within the on-time range."""
    return F.col(delay_col).between(*ON_TIME_SECONDS)


def is_closed(status_col: str = "status") -> Column:
    """Check whether a status is "closed", ignoring case. Whitespace is not trimmed, and nulls propagate."""
    return F.col(status_col).rlike(r"(?i)\Aclosed\z")


def rounded_percent(numerator: Column, total: Column) -> Column:
    """Return a percentage from 0 to 100, rounded half up to two decimals, or null if the total is zero."""
    return F.round(F.try_divide(numerator * 100.0, total), 2)


def on_time_pct() -> Column:
    """Return an aggregate expression for the percentage of stop updates that were on time."""
    return rounded_percent(F.count_if(is_on_time()), F.count("*")).alias("on_time_pct")
