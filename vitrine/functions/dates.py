"""Calendar expressions, all built from Spark's own date functions.

They run inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """Calendar date of a timestamp or date text; the time of day is dropped."""
    return F.to_date(_col(c))


def date_key(d: Column | str) -> Column:
    """The date as the integer yyyyMMdd."""
    return F.date_format(_col(d), "yyyyMMdd").cast("int")


def month_key(d: Column | str) -> Column:
    """The date's month as text 'yyyy-MM'."""
    return F.date_format(_col(d), "yyyy-MM")


def month_start(d: Column | str) -> Column:
    """First day of the date's month."""
    return F.trunc(_col(d), "month")


def month_name(d: Column | str) -> Column:
    """Full English month name, e.g. 'September'."""
    return F.date_format(_col(d), "MMMM")


def iso_week(d: Column | str) -> Column:
    """ISO week number 1-53; 2024-12-30 is week 1."""
    return F.weekofyear(_col(d))


def iso_year(d: Column | str) -> Column:
    """ISO week-numbering year; 2024-12-30 belongs to 2025."""
    return F.extract(F.lit("YEAROFWEEK"), _col(d)).cast("int")


def week_start(d: Column | str) -> Column:
    """Monday of the date's ISO week."""
    return F.date_trunc("week", _col(d)).cast("date")


def shift_months(d: Column | str, months: int) -> Column:
    """Move a date by whole months, clamping to the month's last day."""
    return F.add_months(_col(d), months)


def season(d: Column | str) -> Column:
    """Meteorological season of a date: Dec-Feb winter, Mar-May spring,
    Jun-Aug summer, Sep-Nov autumn."""
    m = F.month(_col(d))
    return (
        F.when(m.isin(12, 1, 2), "winter")
        .when(m.isin(3, 4, 5), "spring")
        .when(m.isin(6, 7, 8), "summer")
        .otherwise("autumn")
    )


SEASONS = ("winter", "spring", "summer", "autumn")


def months_between_starts(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from one month start to another."""
    return F.months_between(_col(later), _col(earlier)).cast("int")
