"""Measurement intervals as zone-less timestamps.

Local dates and times are standard time without a zone, so every clock time
exists.  Timestamps are built from their parts with ``try_make_timestamp_ntz``
rather than parsed with a pattern: the result never depends on the session
time zone, invalid text gives null, and no daylight-saving shift applies.  Text
rendering uses ``format_string`` over the parts for the same reason.

One ``rlike`` checks the layout; the parts are then read by position with
``substring``, which costs far less per row than a capturing regex.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"
TIME_PATTERN = r"^([0-9]{2}):([0-9]{2})$"
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]$"

HOURLY_LENGTH_MINUTES = 59
DAILY_LENGTH_MINUTES = 23 * 60 + 59


# (start, length) of each numeric part in the fixed-width layouts above.
DATE_PARTS = ((1, 4), (6, 2), (9, 2))
TIME_PARTS = ((1, 2), (4, 2))


def _part(text: Column, where: tuple[int, int]) -> Column:
    return F.substring(text, where[0], where[1]).try_cast("int")


def _valid(text: Column, pattern: str) -> Column:
    return F.coalesce(text.rlike(pattern), F.lit(False))


def hourly_start(date_local: Column, time_local: Column) -> Column:
    """``yyyy-MM-dd`` date plus ``HH:MM`` time; null when either is not valid."""
    ok = _valid(date_local, DATE_PATTERN) & _valid(time_local, TIME_PATTERN)
    y, m, d = (_part(date_local, p) for p in DATE_PARTS)
    hh, mm = (_part(time_local, p) for p in TIME_PARTS)
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, hh, mm, F.lit(0)))


def daily_start(date_local: Column) -> Column:
    """Local midnight of a ``yyyy-MM-dd`` date; null when it is not a valid date."""
    ok = _valid(date_local, DATE_PATTERN)
    y, m, d = (_part(date_local, p) for p in DATE_PARTS)
    return F.when(ok, F.try_make_timestamp_ntz(y, m, d, F.lit(0), F.lit(0), F.lit(0)))


def local_date(date_local: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` text; null when it is not a valid date."""
    return F.when(_valid(date_local, DATE_PATTERN), date_local.try_cast("date"))


def plus_minutes(ts: Column, minutes: int) -> Column:
    return ts + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(minutes))


def hourly_end(start: Column) -> Column:
    return plus_minutes(start, HOURLY_LENGTH_MINUTES)


def daily_end(start: Column, legacy: bool = False) -> Column:
    """Inclusive end of a day; ``legacy=True`` gives the old 00:59 end."""
    return plus_minutes(start, HOURLY_LENGTH_MINUTES if legacy else DAILY_LENGTH_MINUTES)


def interval_start(averaging: str, date_local: Column, time_local: Column | None) -> Column:
    if averaging == "hourly":
        return hourly_start(date_local, time_local)
    if averaging == "daily":
        return daily_start(date_local)
    raise ValueError(f"averaging must be 'hourly' or 'daily', not {averaging!r}")


def interval_end(averaging: str, start: Column, legacy_daily_end: bool = False) -> Column:
    if averaging == "hourly":
        return hourly_end(start)
    if averaging == "daily":
        return daily_end(start, legacy_daily_end)
    raise ValueError(f"averaging must be 'hourly' or 'daily', not {averaging!r}")


def hours_between(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated toward zero, without any zone.

    ``timestamp_diff`` applies the session zone's daylight-saving rules even to
    zone-less values; counting days and clock minutes does not.
    """
    minutes = (F.datediff(end.cast("date"), start.cast("date")) * 1440
               + (F.hour(end) * 60 + F.minute(end)) - (F.hour(start) * 60 + F.minute(start)))
    return (minutes / 60).cast("int")


def clock_minutes(ts: Column) -> Column:
    """Minutes on the clock from the start of 1970 to ``ts``, without any zone."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 1440 + F.hour(ts) * 60 + F.minute(ts)


def text_minutes(date_local: Column, time_local: Column) -> Column:
    """``clock_minutes(hourly_start(date_local, time_local))`` without building a timestamp.

    It is several times cheaper per row where only the number is needed.
    """
    days = F.datediff(local_date(date_local), F.lit("1970-01-01").cast("date")).cast("long")
    hh, mm = (_part(time_local, p) for p in TIME_PARTS)
    return F.when(_valid(time_local, CLOCK_PATTERN), days * 1440 + hh * 60 + mm)


def month_first_text(ts: Column) -> Column:
    """``MM/dd/yyyy HH:mm`` with zero padding, independent of the session zone."""
    return F.when(ts.isNotNull(), F.format_string(
        "%02d/%02d/%04d %02d:%02d", F.month(ts), F.dayofmonth(ts), F.year(ts),
        F.hour(ts), F.minute(ts)))


def iso_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a zone-less timestamp."""
    return F.when(ts.isNotNull(), F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(ts), F.month(ts), F.dayofmonth(ts),
        F.hour(ts), F.minute(ts), F.second(ts)))


def calendar_columns(start: Column) -> list[Column]:
    """Year, month, day and hour of an interval start (hour 0 for daily starts)."""
    return [
        F.year(start).alias("year"),
        F.month(start).alias("month"),
        F.dayofmonth(start).alias("day"),
        F.hour(start).alias("hour"),
    ]
