"""Date and timestamp expressions for loans and clients."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal. Plain ``lit`` would shift it by the local time zone."""
    return F.lit(timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def on_or_after_day(timestamp_col: str, day: date) -> Column:
    """Check whether the timestamp is on or after ``day``. Supports predicate pushdown."""
    return F.col(timestamp_col) >= timestamp_literal(datetime.combine(day, time.min))


def on_or_before_day(timestamp_col: str, day: date) -> Column:
    """Check whether the timestamp is at or before the end of ``day``."""
    return F.col(timestamp_col) <= timestamp_literal(datetime.combine(day, time.max))


def before_day(timestamp_col: str, day: date) -> Column:
    """Check whether the timestamp is before the start of ``day``."""
    return on_or_before_day(timestamp_col, day - timedelta(days=1))


def in_date_range(
    timestamp_col: str, first_day: date | None, last_day: date | None
) -> Column:
    """Check whether the timestamp is within an inclusive date range. None means unbounded."""
    start_filter = (
        on_or_after_day(timestamp_col, first_day) if first_day else F.lit(True)
    )
    return (
        start_filter & on_or_before_day(timestamp_col, last_day)
        if last_day
        else start_filter
    )


def month_start(date_col: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so consecutive months differ by one."""
    return (F.year(date_col) - 1970) * 12 + F.month(date_col) - 1


def month_from_number(month_index: Column | str) -> Column:
    """Convert a :func:`month_number` value to the first day of that month."""
    return F.add_months(F.lit(date(1970, 1, 1)), month_index)


def age_in_years(as_of: date) -> Column:
    """Return the client's age in completed 365-day years."""
    return F.floor(F.datediff(F.lit(as_of), "birth_date") / DAYS_PER_YEAR).cast("int")
