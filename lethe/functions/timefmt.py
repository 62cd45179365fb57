"""Time expressions: run timestamps, console-style date text and second boundaries."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: datetime | str) -> Column:
    """A timestamp without time zone, independent of the session time zone."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_literal(value: date | str) -> Column:
    text = value.isoformat() if isinstance(value, date) else str(value)
    return F.lit(text).cast("date")


def console_datetime_text(ts: Column) -> Column:
    """Timestamp as the database console prints a datetime cast to text.

    Three-letter English month, the day right-aligned in two characters, the year, the hour on
    a 12-hour clock right-aligned in two characters, ':', two-digit minutes and AM or PM, e.g.
    ``Jan 25 2022  2:44AM``.
    """
    hour12 = ((F.hour(ts) + F.lit(11)) % 12) + 1
    return F.format_string("%s %2d %d %2d:%s%s", F.date_format(ts, "MMM"), F.dayofmonth(ts),
                           F.year(ts), hour12, F.date_format(ts, "mm"), F.date_format(ts, "a"))


def seconds_crossed(start: Column, end: Column) -> Column:
    """Whole-second boundaries crossed from ``start`` to ``end``.

    Both ends are truncated to the second first, which is how the database counts a
    difference in seconds; plain elapsed seconds can be one short.
    """
    return _epoch_second(end) - _epoch_second(start)


def _epoch_second(ts: Column) -> Column:
    # Whole seconds since 1970-01-01 00:00:00, floored; stays in wall-clock time (no zone).
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.floor(F.timestamp_diff("MICROSECOND", epoch, ts) / F.lit(1000000)).cast("long")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Elapsed time in seconds with microsecond precision."""
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(1e6)
