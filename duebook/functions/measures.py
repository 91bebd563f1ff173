"""Sums and ratios with consistent rounding and empty-group handling across reports."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def total(column: Column | str, where: Column | None = None) -> Column:
    """Sum an integer column, optionally filtered by ``where``. An empty sum is 0, not null."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(
        F.sum(column if where is None else F.when(where, column)), F.lit(0)
    )


def totals(*col_names: str) -> list[Column]:
    """Return the :func:`total` of each column, aliased to the column's name."""
    return [total(name).alias(name) for name in col_names]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, exact over the entire ``bigint`` range."""
    return F.call_function("div", dividend, F.lit(divisor))


def percent(numerator: str, denominator: str) -> Column:
    """Return a percentage rounded half up to two decimal places, or null if ``denominator`` is 0.

    Uses integer arithmetic because doubles round cases such as 23 / 160 incorrectly.
    """
    divisor = F.when(F.col(denominator) != 0, F.col(denominator) * 2)
    basis_points = integer_divide(
        F.col(numerator) * 20_000 + F.col(denominator), divisor
    )
    return (basis_points * F.lit(Decimal("0.01"))).cast("decimal(5,2)")
