"""Time literals and calendar helpers.

Trip times carry no time zone, so every literal is built as ``timestamp_ntz``
from text: the value never shifts with the session or the Python time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TimeLike = str | dt.date | dt.datetime


def _text(value: TimeLike) -> str:
    if isinstance(value, dt.datetime):
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.strftime("%Y-%m-%d 00:00:00")
    return str(value)


def ts_ntz(value: TimeLike) -> Column:
    """A ``timestamp_ntz`` literal; folded to a constant by the optimizer."""
    return F.lit(_text(value)).cast("timestamp_ntz")


def date_lit(value: TimeLike) -> Column:
    """A ``date`` literal."""
    return F.lit(_text(value)[:10]).cast("date")


def to_datetime(value: TimeLike) -> dt.datetime:
    """Parse a window bound given as text, date or datetime."""
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


def in_window(col: Column, start: TimeLike, end: TimeLike) -> Column:
    """Half-open window ``[start, end)``; a NULL time never passes."""
    return (col >= ts_ntz(start)) & (col < ts_ntz(end))


def seconds_between(start: str, end: str) -> Column:
    """Seconds from one wall-clock time to another; a change of clocks between them does not count."""
    return (F.col(end) - F.col(start)).cast("interval second").cast("decimal(18,6)").cast("double")


def month_starts(start: TimeLike, end: TimeLike, include_end: bool = True) -> list[dt.date]:
    """First days of the months from ``start``'s month to ``end``'s month.

    The list length is the number of months in the range, not a data size, so
    it is safe to build on the driver.
    """
    first = to_datetime(start).date().replace(day=1)
    last_dt = to_datetime(end)
    last = last_dt.date().replace(day=1)
    if not include_end and last_dt == dt.datetime(last.year, last.month, 1):
        last = add_months(last, -1)
    out = []
    cur = first
    while cur <= last:
        out.append(cur)
        cur = add_months(cur, 1)
    return out


def add_months(day: dt.date, months: int) -> dt.date:
    """First of the month ``months`` after ``day``'s month."""
    index = day.year * 12 + (day.month - 1) + months
    return dt.date(index // 12, index % 12 + 1, 1)


def month_windows(start: TimeLike, end: TimeLike) -> list[tuple[dt.datetime, dt.datetime]]:
    """Month-aligned half-open windows covering ``[start, end)``."""
    out = []
    for first in month_starts(start, end, include_end=False):
        nxt = add_months(first, 1)
        out.append((dt.datetime(first.year, first.month, 1), dt.datetime(nxt.year, nxt.month, 1)))
    return out


def file_month(name: Column) -> Column:
    """First day of the ``YYYY-MM`` month written in a monthly file name."""
    return F.to_date(F.regexp_extract(name, r"(\d{4}-\d{2})", 1), "yyyy-MM")
