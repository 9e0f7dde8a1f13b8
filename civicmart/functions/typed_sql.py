"""SQL that turns text, or a JSON leaf, into numbers and times.

Every parser gives null for what it cannot read, whatever the session's ANSI mode. ``strict`` and
``require_readable`` turn that null into a failure that names the field and the value.
"""

from collections.abc import Callable

from civicmart.functions.json_sql import quote, scalar

Parser = Callable[[str], str]

# A cast alone would also take "NaN", "12f", a bare date or a zone suffix.
_NUMBER_PATTERN = r"^\s*[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_MINUTE_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_SECOND_TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,3})?\z"

# Timestamps are 64-bit microseconds.
_MAX_EPOCH_SECONDS = (2**63 - 1) // 1_000_000


def integer(text: str) -> str:
    """A 64-bit integer. A fraction is not rounded; it is unreadable."""
    return f"try_cast({text} AS BIGINT)"


def number(text: str) -> str:
    """A decimal number, as a double."""
    return _cast_if_matching(text, _NUMBER_PATTERN, "DOUBLE")


def minute_time(text: str) -> str:
    """A UTC time written as ``YYYY-MM-DDTHH:MM``."""
    return _cast_if_matching(text, _MINUTE_TIMESTAMP_PATTERN, "TIMESTAMP")


def second_time(text: str) -> str:
    """A UTC time written as ``YYYY-MM-DDTHH:MM:SS``, with optional milliseconds."""
    return _cast_if_matching(text, _SECOND_TIMESTAMP_PATTERN, "TIMESTAMP")


def epoch_time(text: str) -> str:
    """A time written as whole seconds since 1970."""
    seconds = integer(text)
    in_range = (
        f"{seconds} >= -{_MAX_EPOCH_SECONDS} AND {seconds} <= {_MAX_EPOCH_SECONDS}"
    )
    return f"IF({in_range}, timestamp_seconds({seconds}), NULL)"


def unreadable(leaf: str, parse: Parser) -> str:
    """Whether the leaf holds a scalar that the parser cannot read. Never null."""
    return f"({parse(leaf)} IS NULL AND {scalar(leaf)} IS NOT NULL)"


def parse_or_fail(leaf: str, parse: Parser, field: str) -> str:
    """The parsed value. A missing value is null, and an unreadable one fails the job."""
    return f"coalesce({parse(leaf)}, IF({scalar(leaf)} IS NULL, NULL, {_raise_parse_error(leaf, field)}))"


def require_parseable(leaf: str, parse: Parser, field: str) -> str:
    """A condition that keeps every row but fails the job on an unreadable value.

    Unlike a ``strict`` column, it is evaluated even for rows that a later filter drops.
    """
    return f"IF({unreadable(leaf, parse)}, {_raise_parse_error(leaf, field)}, true)"


def _cast_if_matching(text: str, pattern: str, sql_type: str) -> str:
    return f"IF({text} RLIKE {quote(pattern)}, try_cast({text} AS {sql_type}), NULL)"


def _raise_parse_error(leaf: str, field: str) -> str:
    return f"raise_error(concat({quote(f'Unreadable {field}: ')}, {scalar(leaf)}))"
