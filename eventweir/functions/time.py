"""Duration and event-time helpers.

Timestamps have millisecond resolution. All functions operate on instants, so results are independent of the
session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
    timestamp_millis,
    unix_millis,
    window,
)

Duration = int | str
"""A number of milliseconds, or a string such as ``"10 seconds"``."""

_UNIT_MILLIS = {
    "millisecond": 1,
    "second": 1_000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}
_DURATION = re.compile(rf"(-?\d+) *({'|'.join(_UNIT_MILLIS)})s?")


def millis(duration: Duration) -> int:
    """Convert a duration to milliseconds."""
    if isinstance(duration, int):
        return duration
    match = _DURATION.fullmatch(duration.strip())
    if not match:
        raise ValueError(f"{duration!r} is not a duration such as '10 seconds'")
    return int(match[1]) * _UNIT_MILLIS[match[2]]


def to_positive_millis(duration: Duration) -> int:
    """Convert a duration to milliseconds, raising ``ValueError`` if it is not positive."""
    if millis(duration) <= 0:
        raise ValueError(f"{duration!r} is not a positive duration")
    return millis(duration)


def count_steps(size: Duration, step: Duration) -> int:
    """Return ``size`` divided by ``step``, raising ``ValueError`` if there is a remainder."""
    num_steps, remainder = divmod(to_positive_millis(size), to_positive_millis(step))
    if remainder:
        raise ValueError(f"{step!r} does not divide {size!r}")
    return num_steps


def format_interval(duration: Duration) -> str:
    """Format a duration as an interval string for ``window`` and ``withWatermark``."""
    return f"{millis(duration)} milliseconds"


def floor_to_multiple(value: Column, width: int) -> Column:
    """Round ``value`` toward negative infinity to a multiple of ``width``."""
    return value - pmod(value, lit(width))


def floor_time(timestamp: Column | str, size: Duration) -> Column:
    """Return the start of the epoch-aligned window of length ``size`` that contains ``timestamp``."""
    return timestamp_millis(
        floor_to_multiple(unix_millis(timestamp), to_positive_millis(size))
    )


def shift_time(timestamp: Column | str, offset: Duration) -> Column:
    """Shift ``timestamp`` by ``offset``, which may be negative."""
    return timestamp_millis(unix_millis(timestamp) + millis(offset))


def millis_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in milliseconds."""
    return unix_millis(end) - unix_millis(start)


def time_window(size: Duration, slide: Duration | None = None) -> Column:
    """Return the half-open, epoch-aligned windows containing ``ts``, as a column named ``window``."""
    return window("ts", format_interval(size), format_interval(slide or size))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC, e.g. ``2024-05-17 20:00:01.25``.

    Trailing zeros are trimmed, leaving at least one fractional digit.
    """
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    text = date_format(
        timestamp_add("MILLISECOND", unix_millis(timestamp), epoch),
        "yyyy-MM-dd HH:mm:ss.SSS",
    )
    return regexp_replace(text, "0{1,2}$", "")
