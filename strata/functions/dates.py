"""Date column expressions: compact integer dates, calendar checks, ages and months."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def has_date_shape(c: ColumnOrName) -> Column:
    """True for a positive integer of exactly eight digits (the sign and length check)."""
    c = _col(c)
    return c.between(10_000_000, 99_999_999)


def _parts(c: Column) -> tuple[Column, Column, Column]:
    return (c / 10000).cast("int"), ((c / 100).cast("int") % 100), c % 100


def _month_start(c: Column) -> Column:
    """First day of the value's month, with year and month clamped into range so the
    expression can never fail, whatever the evaluation order."""
    y, m, _ = _parts(c)
    return F.make_date(F.least(F.greatest(y, F.lit(1)), F.lit(9999)), F.least(F.greatest(m, F.lit(1)), F.lit(12)), F.lit(1))


def is_calendar_int(c: ColumnOrName) -> Column:
    """True for an eight-digit positive ``yyyyMMdd`` integer naming a real calendar day.
    Pure integer arithmetic: month 1-12 and day 1 to the month's last day."""
    c = _col(c)
    _, m, d = _parts(c)
    return has_date_shape(c) & m.between(1, 12) & (d >= 1) & (d <= F.dayofmonth(F.last_day(_month_start(c))))


def int_to_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer to date; NULL when NULL, not positive, not eight digits
    or not a real calendar date.  Built from the digits with integer arithmetic, so no
    text is formatted or parsed per row."""
    c = _col(c)
    _, _, d = _parts(c)
    day = F.least(F.greatest(d, F.lit(1)), F.lit(31))
    return F.when(is_calendar_int(c), F.date_add(_month_start(c), day - 1))


def int_to_date_strict(c: ColumnOrName) -> Column:
    """Like :func:`int_to_date`, but an eight-digit value that is no calendar date fails
    the query (whatever the session's ANSI setting)."""
    c = _col(c)
    bad = has_date_shape(c) & ~is_calendar_int(c)
    message = F.concat(F.lit("impossible yyyyMMdd date: "), c.cast("string"))
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(int_to_date(c))


def is_not_calendar(c: ColumnOrName) -> Column:
    """True for an eight-digit positive integer that is no real ``yyyyMMdd`` date."""
    c = _col(c)
    return has_date_shape(c) & ~is_calendar_int(c)


def iso_text_to_date(c: ColumnOrName) -> Column:
    """Strict ``yyyy-MM-dd`` text to date; NULL when the text is no real date in that form."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(c), "month")


def months_between_starts(later: ColumnOrName, earlier: ColumnOrName) -> Column:
    """Whole calendar months from one month start to another."""
    a, b = _col(later), _col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def completed_years(born: ColumnOrName, on: _dt.date) -> Column:
    """Completed years of age from ``born`` to the day ``on``."""
    b = _col(born)
    on_lit = F.lit(on)
    had_birthday = (F.month(b) < on.month) | ((F.month(b) == on.month) & (F.dayofmonth(b) <= on.day))
    return (F.year(on_lit) - F.year(b) - F.when(had_birthday, 0).otherwise(1)).cast("int")


def null_after(c: ColumnOrName, day: _dt.date) -> Column:
    """The date, or NULL when it is later than ``day`` (``day`` itself is kept)."""
    c = _col(c)
    return F.when(c <= F.lit(day), c)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))
