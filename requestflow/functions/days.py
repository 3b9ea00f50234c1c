"""Day windows.

A day is a calendar day on the wall clock: ``[D 00:00, D+1 00:00)``.  The
half-open bound keeps the last millisecond of a day inside and the first
instant of the next day outside.  Bounds are literals, so filters on bare
columns reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(day: str | dt.date) -> dt.date:
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day)[:10])


def as_datetime(instant: str | dt.datetime) -> dt.datetime:
    if isinstance(instant, dt.datetime):
        return instant
    return dt.datetime.fromisoformat(str(instant))


def day_bounds(day: str | dt.date) -> tuple[dt.datetime, dt.datetime]:
    """The first instant of ``day`` and of the day after it."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return start, start + dt.timedelta(days=1)


def previous_day(as_of: str | dt.datetime) -> dt.date:
    """The calendar day before ``as_of``: what a morning run reports on."""
    return as_datetime(as_of).date() - dt.timedelta(days=1)


def ts_literal(value: dt.datetime) -> Column:
    """A wall-clock instant as a ``timestamp_ntz`` literal.

    Built from text, so neither the Python process's nor the session's time
    zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def in_day(c: Column | str, day: str | dt.date) -> Column:
    """True when the timestamp column lies within ``day``; null never matches."""
    c = F.col(c) if isinstance(c, str) else c
    start, end = day_bounds(day)
    return (c >= ts_literal(start)) & (c < ts_literal(end))


def text_in_day(c: Column | str, day: str | dt.date) -> Column:
    """Cheap text pre-filter for ISO time text on ``day``.

    Any text that parses to an instant of ``day`` starts with the day's ISO
    date, so it sorts within ``[D, D+1)`` as text.  The comparison is pushed
    down to Parquet and prunes row groups before any parsing happens; callers
    still apply the exact test on the parsed value.
    """
    c = F.col(c) if isinstance(c, str) else c
    d = as_date(day)
    return (c >= F.lit(d.isoformat())) & (c < F.lit((d + dt.timedelta(days=1)).isoformat()))


def days_in_range(spark, first: str | dt.date, last: str | dt.date):
    """One row per calendar date from ``first`` to ``last`` inclusive."""
    a, b = as_date(first), as_date(last)
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(a), F.lit(b), F.expr("interval 1 day"))).alias("report_date")
    )
