"""Calendar helpers: trailing windows and timestamp literals.

Sale times are zone-less (``timestamp_ntz``); bounds are built as zone-less
literals so comparisons do not depend on the session time zone and reach the
Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or an ISO string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def ntz(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal for midnight of a date or for a datetime."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast(T.TimestampNTZType())


def utc_instant(value: dt.date | dt.datetime) -> Column:
    """A ``timestamp`` literal for midnight UTC of a date (or a UTC datetime)."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    seconds = int(value.replace(tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def day_range(c: str | Column, first: dt.date, last: dt.date) -> Column:
    """``c`` falls on a calendar day from ``first`` to ``last`` inclusive."""
    col = F.col(c) if isinstance(c, str) else c
    return (col >= ntz(first)) & (col < ntz(last + dt.timedelta(days=1)))


def trailing_window(c: str | Column, as_of: dt.date, days: int) -> Column:
    """From midnight of ``as_of - days`` to before midnight of ``as_of + 1``.

    That is ``days + 1`` calendar dates, the partial day ``as_of`` included.
    """
    return day_range(c, as_of - dt.timedelta(days=days), as_of)


def utc_trailing_window(c: str | Column, as_of: dt.date, days: int) -> Column:
    """As :func:`trailing_window` for a UTC ``timestamp`` column."""
    col = F.col(c) if isinstance(c, str) else c
    lo = as_of - dt.timedelta(days=days)
    hi = as_of + dt.timedelta(days=1)
    return (col >= utc_instant(lo)) & (col < utc_instant(hi))


def utc_day(c: str | Column) -> Column:
    """Calendar day of a ``timestamp`` in UTC, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c) if isinstance(c, str) else c) / 86400).cast("int"))
