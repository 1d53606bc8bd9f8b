"""UTC date and time expressions for epoch milliseconds.

All expressions use integer arithmetic or TIMESTAMP_NTZ, so results are independent of the session
time zone and daylight saving time. Arguments are column names or SQL expressions.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofweek,
    expr,
    greatest,
    least,
    lit,
    trunc,
    when,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
HOURS_PER_WEEK = 7 * 24

EPOCH = date(1970, 1, 1)

# Approximate maximum offset from the epoch for a timestamp stored as 64-bit microseconds.
_MAX_TIMESTAMP_SECONDS = 9 * 10**12


def epoch_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - EPOCH).days * DAY_MS


def time_bucket(width: int, ts: str = "ts") -> Column:
    """Return the bucket index of ``ts``, negative before 1970. ``width`` has the unit of ``ts``."""
    return expr(f"({ts}) div {width} - if(({ts}) % {width} < 0, 1, 0)")


def epoch_second(ts: str = "ts") -> Column:
    """Convert ``ts`` to epoch seconds, truncating toward zero."""
    return expr(f"({ts}) div {SECOND_MS}")


def fits_timestamp(seconds: str) -> Column:
    """Check that epoch seconds are in timestamp range. Times sent in nanoseconds overflow it."""
    return expr(
        f"{seconds} >= -{_MAX_TIMESTAMP_SECONDS} AND {seconds} < {_MAX_TIMESTAMP_SECONDS}"
    )


def seconds_to_timestamp(seconds: str) -> Column:
    """Convert epoch seconds to a UTC TIMESTAMP_NTZ, or null if out of range."""
    timestamp = expr(f"TIMESTAMP_NTZ'{EPOCH}' + ({seconds}) * INTERVAL '1' SECOND")
    return when(fits_timestamp(seconds), timestamp)


def start_time(ts: str = "ts") -> Column:
    """Return the event time truncated to seconds, the join key from facts to the time dimension."""
    return seconds_to_timestamp(f"({ts}) div {SECOND_MS}")


def timestamp_literal(value: date | datetime) -> Column:
    """Convert a UTC date or naive datetime to a literal independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ'{value.isoformat()}'")


def utc_date(ts: str = "ts") -> Column:
    return date_from_unix_date(time_bucket(DAY_MS, ts).try_cast("int"))


def is_calendar_date(column: str) -> str:
    """Return a SQL predicate for Python's date range. Times sent in microseconds exceed it."""
    return f"`{column}` BETWEEN DATE'{date.min}' AND DATE'{date.max}'"


def clamp_to_calendar_date(epoch_day: Column) -> Column:
    """Convert an epoch day to a date, clamped to the range accepted by ``is_calendar_date``."""
    min_day, max_day = (lit((day - EPOCH).days) for day in (date.min, date.max))
    return date_from_unix_date(greatest(least(epoch_day, max_day), min_day).cast("int"))


def utc_hour(ts: str = "ts") -> Column:
    return expr(f"int(pmod({ts}, {DAY_MS}) div {HOUR_MS})")


def week_start(ts: str = "ts") -> Column:
    """Return the Monday of the UTC week."""
    return trunc(utc_date(ts), "week")


def weekday(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_on_epoch_days(epoch_days: Iterable[int], ts: str = "ts") -> Column:
    """Match the given UTC epoch days with range predicates that allow Parquet row group pruning."""
    ranges: list[list[int]] = []
    for day in sorted(set(epoch_days)):
        if ranges and ranges[-1][1] == day:
            ranges[-1][1] += 1
        else:
            ranges.append([day, day + 1])
    predicates = [
        f"{ts} >= {start * DAY_MS} AND {ts} < {end * DAY_MS}" for start, end in ranges
    ]
    return expr(" OR ".join(predicates) or "false")


def is_on_dates(dates: Iterable[date], ts: str = "ts") -> Column:
    return is_on_epoch_days(((day - EPOCH).days for day in dates), ts)
