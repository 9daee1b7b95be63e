"""Weekly calendar expressions.

Weeks are ISO weeks keyed by their Monday as a ``DateType``; ``YYYYWW``
integers are derived for display and never subtracted as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def monday(col: Column | str) -> Column:
    """Monday of the ISO week holding a date or timestamp (UTC session)."""
    return F.to_date(F.date_trunc("week", F.col(col) if isinstance(col, str) else col))


def iso_week_period(col: Column | str) -> Column:
    """ISO week-year * 100 + ISO week number of a date."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.extract(F.lit("YEAROFWEEK"), c) * 100 + F.weekofyear(c)).cast("int")


def weeks_between(start: Column | str, end: Column | str) -> Column:
    """Signed whole weeks from ``start`` to ``end`` (floor of days / 7)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.floor(F.datediff(e, s) / 7).cast("int")


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "year")


def period_monday(period: Column | str) -> Column:
    """Monday of a ``YYYYWW`` period, or null where that is no ISO week (week 0, or 53 in a year of 52 weeks)."""
    p = F.col(period) if isinstance(period, str) else period
    year, week = F.floor(p / 100).cast("int"), (p % 100).cast("int")
    # The 4th of January always lies in week 1.
    first = monday(F.make_date(F.when(year.between(1, 9999), year), F.lit(1), F.lit(4)))
    day = F.date_add(first, (week - 1) * 7)
    return F.when((week >= 1) & (iso_week_period(day) == p), day)


def month_period(col: Column | str) -> Column:
    """``YYYYMM`` of a date as a number."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 100 + F.month(c)).cast("int")
