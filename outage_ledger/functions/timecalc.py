"""Time arithmetic on zone-less timestamps; nothing here depends on the session zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(value) -> Column:
    """A timestamp_ntz literal from a datetime, date or ISO text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_datetime(value) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def time_text(t: Column) -> Column:
    """``HH:mm:ss`` as stored.  (``date_format`` would shift times that the session zone skips.)"""
    return F.substring(t.cast("string"), 12, 8)


def stamp_text(t: Column) -> Column:
    """``yyyyMMdd'T'HHmmss`` and microseconds, as stored."""
    text = t.cast("string")
    return F.concat(F.translate(F.substring(text, 1, 10), "-", ""), F.lit("T"), F.translate(time_text(t), ":", ""),
                    F.rpad(F.substring(text, 21, 6), 6, "0"))


def minute_boundaries(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end``: both are cut to the
    minute, then subtracted.  00:00:59 to the next midnight is 1440."""
    return (
        F.datediff(F.to_date(end), F.to_date(start)) * 1440
        + (F.hour(end) - F.hour(start)) * 60
        + (F.minute(end) - F.minute(start))
    ).cast("int")


def elapsed_minutes(start: Column, end: Column) -> Column:
    """Exact elapsed minutes, with fractions, between two zone-less timestamps."""
    return (epoch_micros(end) - epoch_micros(start)).cast("double") / 60_000_000.0


def epoch_micros(t: Column) -> Column:
    """Microseconds since 1970-01-01 of a zone-less timestamp, from its calendar
    parts (functions that pass through the session zone would shift times that
    fall in a daylight-saving gap)."""
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long")
    whole = ((days * 24 + F.hour(t)) * 60 + F.minute(t)) * 60
    return whole * 1_000_000 + (F.extract(F.lit("SECOND"), t) * 1_000_000).cast("long")


def time_bucket(t: Column, seconds: int) -> Column:
    """Index of the fixed-length bucket holding ``t``."""
    return F.floor(epoch_micros(t) / F.lit(seconds * 1_000_000)).cast("long")


def month_floor(t: Column) -> Column:
    """First instant of the calendar month of ``t``, as timestamp_ntz."""
    return F.to_timestamp_ntz(F.date_format(F.trunc(F.to_date(t), "month"), "yyyy-MM-dd"))


def month_starts(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Calendar month starts from the month of ``first`` to that of ``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        out.append(dt.datetime(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def next_month(t: dt.datetime) -> dt.datetime:
    return dt.datetime(t.year + 1, 1, 1) if t.month == 12 else dt.datetime(t.year, t.month + 1, 1)


def previous_month_window(as_of: dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """The calendar month before the month of ``as_of`` (the default report window)."""
    this_month = dt.datetime(as_of.year, as_of.month, 1)
    prev = dt.datetime(this_month.year - 1, 12, 1) if this_month.month == 1 else dt.datetime(
        this_month.year, this_month.month - 1, 1)
    return prev, this_month


def resolve_window(start, end, as_of) -> tuple[dt.datetime, dt.datetime]:
    """The caller's bounds when both are given, else the previous calendar month."""
    if start is not None and end is not None:
        return to_datetime(start), to_datetime(end)
    return previous_month_window(to_datetime(as_of))


def relative_window(as_of, timeline: str) -> tuple[dt.datetime, dt.datetime]:
    """From midnight of one day, seven days or one calendar month before the
    clock's date, to midnight of the clock's date.  '30d' is the calendar month."""
    clock = to_datetime(as_of)
    end = dt.datetime(clock.year, clock.month, clock.day)
    if timeline == "24h":
        start = end - dt.timedelta(days=1)
    elif timeline == "7d":
        start = end - dt.timedelta(days=7)
    elif timeline == "30d":
        y, m = (end.year - 1, 12) if end.month == 1 else (end.year, end.month - 1)
        import calendar

        day = min(end.day, calendar.monthrange(y, m)[1])
        start = dt.datetime(y, m, day)
    else:
        raise ValueError(f"unknown timeline {timeline!r}; use '24h', '7d' or '30d'")
    return start, end


EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def truncate_ntz(t: Column, unit: str) -> Column:
    """Cut a zone-less timestamp to the ``unit`` ('minute' or 'hour') from its
    calendar parts; ``date_trunc`` would pass through the session zone."""
    minute = F.minute(t) if unit.lower() == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), minute, F.lit(0))


def from_epoch_micros(c: Column) -> Column:
    """Zone-less timestamp from microseconds since 1970-01-01."""
    return F.timestamp_add("MICROSECOND", c, F.expr(EPOCH_NTZ))
