"""Date and calendar column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate a date or timestamp to the first day of its ``week`` (Monday), ``month``, ``quarter`` or ``year``."""
    return F.trunc(F.to_date(date_col), grain)


def month_name(date_col: Column | str) -> Column:
    """Return the full English month name."""
    return F.date_format(date_col, "MMMM")


def calendar_parts(date_col: Column | str) -> dict[str, Column]:
    """Return the year, month number and month name of a date as a mapping for ``withColumns``."""
    return {
        "year": F.year(date_col),
        "month_number": F.month(date_col),
        "month_name": month_name(date_col),
    }


def month_index(date_col: Column | str, origin: Column | str) -> Column:
    """Return the number of calendar months from ``origin`` to ``date_col``; 31 December to 1 January counts as 1."""
    return (
        (F.year(date_col) - F.year(origin)) * 12 + F.month(date_col) - F.month(origin)
    )


def week_index(week_start: Column | str, origin: Column | str) -> Column:
    """Return the number of weeks from ``origin`` to ``week_start``, both Mondays."""
    return (F.datediff(week_start, origin) / 7).cast("int")


def add_weeks(week_start: Column | str, weeks: Column) -> Column:
    """Add the given number of weeks to a date."""
    return F.date_add(week_start, (weeks * 7).cast("int"))


def days_since(date_col: Column | str, reference_date: Column | str) -> Column:
    """Return the number of days from ``date_col`` to ``reference_date``."""
    return F.datediff(reference_date, date_col)


def month_range(start: Column | str, end: Column | str, step: int = 1) -> Column:
    """Return an array of month start dates from ``start`` to ``end`` inclusive, ``step`` months apart."""
    offsets = F.sequence(F.lit(0), month_index(end, start), F.lit(step))
    return F.transform(offsets, lambda offset: F.add_months(start, offset))
