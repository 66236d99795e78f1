"""Column expressions shared by the reports and the feed jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half up to 2 places, exactly, as a double.

    For non-negative integer inputs this is ``((200a + b) div 2b) / 100``; integer
    division keeps the rounding exact (``201/200`` gives 1.01).  A zero or null
    denominator gives null.  For a percentage pass ``100 * a``.
    """
    a = numerator.cast("long")
    b = denominator.cast("long")
    return (F.call_function("div", a * 200 + b, F.nullif(b * 2, F.lit(0))) / 100).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded half up to 2 places."""
    return ratio(part.cast("long") * 100, whole)


def ts_lit(value: dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.lit(value.replace(tzinfo=None)).cast("timestamp_ntz")


def date_lit(value: dt.date) -> Column:
    return F.lit(value.isoformat()).cast("date")


def midnight(value: dt.datetime) -> dt.datetime:
    return dt.datetime(value.year, value.month, value.day)


def as_midnight(c: Column) -> Column:
    """A date (or timestamp) column as a ``timestamp_ntz`` at midnight of its day."""
    return F.to_date(c).cast("timestamp_ntz")


def unicode_strip(c: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces, tabs and newlines included."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def address_key(c: Column) -> Column:
    """An address or domain without outer white space, lower-cased, for matching; null if nothing is left."""
    return F.nullif(F.lower(unicode_strip(c)), F.lit(""))


def remove_whitespace(c: Column) -> Column:
    """Remove every white-space character, Unicode included."""
    return F.regexp_replace(c, r"(?U)\s+", "")


def sunday_shifted_week_start(c: Column) -> Column:
    """Week start (a date) as ``date - (DAYOFWEEK - 2)`` with Sunday = 1.

    Monday to Saturday map to their Monday; a Sunday moves forward to the next
    Monday.  ``iso_week_start`` gives the ISO form instead.
    """
    d = F.to_date(c)
    return F.date_sub(d, F.dayofweek(d) - 2)


def iso_week_start(c: Column) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.to_date(c).cast("timestamp_ntz")).cast("date")


def week_label(start: Column, arrow: str = " → ", span_days: int = 6) -> Column:
    """``'yyyy-MM-dd → yyyy-MM-dd'`` for a week start column."""
    return F.concat(F.date_format(start, "yyyy-MM-dd"), F.lit(arrow),
                    F.date_format(F.date_add(start, span_days), "yyyy-MM-dd"))


def monday_on_or_before(day: dt.date) -> dt.date:
    return day - dt.timedelta(days=day.weekday())


def calendar_weeks(start: dt.date, end: dt.date, clip: bool) -> list[tuple[dt.date, dt.date, str]]:
    """Weeks ``S = start, start + 7, ...`` while ``S <= end``, labelled ``'S_to_E'``.

    ``E`` is ``S + 6``, clipped to ``end`` when ``clip``.  The list is bounded by the
    range length, which the caller fixes.
    """
    weeks = []
    s = start
    while s <= end:
        e = s + dt.timedelta(days=6)
        if clip and e > end:
            e = end
        weeks.append((s, e, f"{s.isoformat()}_to_{e.isoformat()}"))
        s += dt.timedelta(days=7)
    return weeks


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """Broadcast ``df`` only when a count proves it holds at most ``max_rows`` rows.

    Larger inputs are returned as they are, so the planner (with AQE) chooses a
    shuffle join from runtime statistics.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
