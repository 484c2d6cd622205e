"""``TIMESTAMP_NTZ`` arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestampdiff`` convert through the session time zone and give wrong results
around DST transitions, so timestamps are measured as intervals from a fixed midnight instead. This
origin precedes every valid timestamp, so integer division always rounds down.
"""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

Duration = str | timedelta
TimestampLike = str | date | datetime

_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNITS = {"s": "seconds", "min": "minutes", "h": "hours", "d": "days"}


def as_timedelta(duration: Duration) -> timedelta:
    """Convert a duration such as ``30s``, ``15min``, ``6h`` or ``1d`` to a timedelta."""
    if isinstance(duration, timedelta):
        return duration
    match = re.fullmatch(r"(\d+)([a-z]+)", duration)
    if not match or match[2] not in _UNITS:
        raise ValueError(f"{duration!r} is not a whole number of {', '.join(_UNITS)}")
    return timedelta(**{_UNITS[match[2]]: int(match[1])})


def to_micros(duration: Duration) -> int:
    """Convert a duration to microseconds."""
    return as_timedelta(duration) // timedelta(microseconds=1)


def interval(duration: Duration) -> Column:
    """Convert a duration to an interval literal."""
    return expr(_interval_sql(to_micros(duration)))


def timestamp(value: TimestampLike) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal. A date without a time is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{datetime.fromisoformat(str(value))}'")


def bin_index(time: str, step: Duration) -> Column:
    """Return the index of the bin ``[start, start + step)`` that contains column ``time``."""
    return expr(_floor_index_sql(time, to_micros(step)))


def next_bin_index(time: str, step: Duration) -> Column:
    """Return the index of the first bin that starts at or after column ``time``."""
    return expr(_ceil_index_sql(time, to_micros(step)))


def bin_start(index_col: str, step: Duration) -> Column:
    """Return the start timestamp of the bin whose index is in ``index_col``."""
    return expr(_start(f"`{index_col}`", to_micros(step)))


def floor_time(time: str, step: Duration) -> Column:
    """Round column ``time`` down to a bin boundary."""
    return expr(_start(_floor_index_sql(time, to_micros(step)), to_micros(step)))


def ceil_time(time: str, step: Duration) -> Column:
    """Round column ``time`` up to a bin boundary."""
    return expr(_start(_ceil_index_sql(time, to_micros(step)), to_micros(step)))


def seconds_between(start_col: str, end_col: str) -> Column:
    """Return the seconds from ``start_col`` to ``end_col``, including fractional seconds."""
    return expr(f"((`{end_col}` - `{start_col}`) div {_interval_sql(1)}) / 1e6D")


def _interval_sql(micros: int) -> str:
    return f"(INTERVAL {micros} MICROSECONDS)"


def _floor_index_sql(time: str, step: int) -> str:
    return f"((`{time}` - {_ORIGIN}) div {_interval_sql(step)})"


def _ceil_index_sql(time: str, step: int) -> str:
    return f"((`{time}` - {_ORIGIN} + {_interval_sql(step - 1)}) div {_interval_sql(step)})"


def _start(index_sql: str, step: int) -> str:
    return f"{_ORIGIN} + {_interval_sql(step)} * {index_sql}"
