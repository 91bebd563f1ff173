"""Column expressions for a loan's term and monthly repayment schedule."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.dates import month_number


def term_months() -> Column:
    """Return the number of calendar months the loan spans, including partial months."""
    return month_number("loan_end_date") - month_number("loan_start_date") + 1


def flat_instalment(term: Column) -> Column:
    """Divide the principal over ``term`` months without interest, rounding half to even."""
    return F.bround(F.col("loan_amount") / term).cast("int")


def due_day(instalment_number: Column) -> Column:
    """Return the due date of the given instalment.

    Months are always added to the start date and clamped to month end: January 31, February 28,
    March 31.
    """
    return F.add_months("loan_start_date", instalment_number - 1)


def month_offset() -> Column:
    """Return the due month minus the payment number, which is constant within a monthly loan."""
    return (month_number("payment_date") - F.col("payment_number")).alias(
        "month_offset"
    )


def instalments_due_before(day: date) -> Column:
    """Count the instalments due before ``day`` without generating the schedule."""
    elapsed_months = month_number(F.lit(day)) - month_number("loan_start_date")
    due_in_cutoff_month = (due_day(elapsed_months + 1) < F.lit(day)).cast("int")
    return F.greatest(
        F.lit(0), F.least(elapsed_months + due_in_cutoff_month, "payment_numbers")
    )


def sequence_up_to(stop: Column) -> Column:
    """Return the array 1..``stop``. Empty if ``stop`` < 1, where ``sequence`` would count down."""
    return F.when(stop >= 1, F.sequence(F.lit(1), stop)).otherwise(
        F.array().cast("array<int>")
    )
