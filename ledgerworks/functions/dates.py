"""Date helpers: validity tests, spines, report periods and text dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def lit_date(value) -> Column:
    return F.lit(as_date(value))


def valid_on(day: Column, start: Column, end: Column, open_end_null: bool = True) -> Column:
    """Inclusive validity test; with ``open_end_null`` a NULL end is open."""
    upper = (end.isNull() | (day <= end)) if open_end_null else (day <= end)
    return (start <= day) & upper


def date_spine(start: Column, end: Column) -> Column:
    """Every day from start to end inclusive, as an array (explode it)."""
    return F.sequence(start, end, F.expr("INTERVAL 1 DAY"))


def report_period(report_date) -> tuple[dt.date, dt.date]:
    """Form 101 period of a report date: one month back, up to the day before.

    A calendar month only when the report date is the 1st; month ends clamp
    like ``add_months``.
    """
    d = as_date(report_date)
    year, month = (d.year, d.month - 1) if d.month > 1 else (d.year - 1, 12)
    last = (dt.date(year + (month // 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    from_date = dt.date(year, month, min(d.day, last))
    return from_date, d - dt.timedelta(days=1)


# Text date formats accepted in product extracts.
TEXT_DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy")


def parse_text_date(text: Column, formats: tuple[str, ...] = TEXT_DATE_FORMATS) -> Column:
    """Parse a text date in any of ``formats``; NULL for NULL or unparseable text."""
    trimmed = F.trim(text)
    return F.coalesce(*[F.try_to_date(trimmed, fmt) for fmt in formats])
