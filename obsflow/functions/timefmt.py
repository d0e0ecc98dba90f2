"""Time expressions: labels, bounds and shifts. The session zone is UTC (see ``session``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms used throughout: report time, month key, feed time.
REPORT_TIME = "yyyy-MM-dd HH:mm:ss"
MONTH_KEY = "yyyy_MM"
FEED_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def format_timestamp(ts: Column) -> Column:
    """Whole seconds, fraction cut off: ``2024-11-18 01:02:03``."""
    return F.date_format(ts, REPORT_TIME)


def month_label(ts: Column, prefix: str = "") -> Column:
    """The ``yyyy_MM`` month key of a time, optionally prefixed."""
    label = F.date_format(ts, MONTH_KEY)
    return F.concat(F.lit(prefix), label) if prefix else label


def shift_days(ts: Column, days: int) -> Column:
    """Add (or with a negative count, subtract) whole days."""
    return ts + F.make_dt_interval(F.lit(days))


def clock(as_of: str | dt.datetime | None = None) -> Column:
    """The given time as a timestamp, or the query start time when None."""
    if as_of is None:
        return F.current_timestamp()
    return F.lit(as_of).cast("timestamp")


def as_timestamp(value: str | dt.datetime | dt.date) -> Column:
    """A literal bound: a bare date means its midnight UTC."""
    return F.lit(str(value)).cast("timestamp")


def night_of(ts: Column) -> Column:
    """Observing night: the UTC date of the time minus 12 hours (noon to noon)."""
    return F.to_date(ts - F.expr("INTERVAL 12 HOURS"))


def month_key(day: dt.date) -> str:
    """The ``yyyy_MM`` key of a date, on the driver."""
    return f"{day.year:04d}_{day.month:02d}"


def add_month_key(key: str, months: int) -> str:
    """Shift a ``yyyy_MM`` key by calendar months."""
    year, month = int(key[:4]), int(key[5:7])
    index = year * 12 + (month - 1) + months
    return f"{index // 12:04d}_{index % 12 + 1:02d}"


def month_bounds(key: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open ``[first of month, first of next month)`` of a key."""
    start = dt.datetime(int(key[:4]), int(key[5:7]), 1)
    nxt = add_month_key(key, 1)
    return start, dt.datetime(int(nxt[:4]), int(nxt[5:7]), 1)
