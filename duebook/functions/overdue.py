"""Column expressions that identify overdue payments, for payments joined to their loans.

The late and underpaid checks are strict and apply to each instalment independently: there is no
grace period, and overpayments never carry over to the next instalment.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from duebook.functions.dates import month_start

PAYMENT_STATES = ("on_time", "late", "short", "both")


def is_late(payment: str = "") -> Column:
    """Check whether the payment was made strictly after its due timestamp."""
    return F.col(f"{payment}payment_fact_date") > F.col(f"{payment}payment_date")


def is_underpaid(payment: str = "") -> Column:
    """Check whether the amount paid is less than the loan's instalment."""
    return F.col(f"{payment}paid_fact_amount") < F.col("paid_amount")


def is_overdue(payment: str = "") -> Column:
    """Check for a late or underpaid payment. ``payment`` is the column prefix for struct fields."""
    return is_late(payment) | is_underpaid(payment)


def payment_state(late: Column) -> Column:
    """Classify the payment as one of :data:`PAYMENT_STATES`, given its ``late`` flag."""
    underpaid = is_underpaid()
    return (
        F.when(late & underpaid, "both")
        .when(late, "late")
        .when(underpaid, "short")
        .otherwise("on_time")
    )


def payment_state_index(late: Column) -> Column:
    """Return the payment's zero-based index in :data:`PAYMENT_STATES`, given its ``late`` flag."""
    return F.when(late, 1).otherwise(0) + F.when(is_underpaid(), 2).otherwise(0)


def payment_state_name(state_index: Column) -> Column:
    """Map a :func:`payment_state_index` value to its name in :data:`PAYMENT_STATES`."""
    return F.get(F.lit(list(PAYMENT_STATES)), state_index)


def days_late() -> Column:
    """Return the payment delay in calendar days, or 0 if paid any time on or before the due day."""
    return F.greatest(F.datediff("payment_fact_date", "payment_date"), F.lit(0))


def shortfall() -> Column:
    """Return the unpaid amount of the instalment, floored at 0."""
    return F.greatest(
        F.col("paid_amount").cast("bigint") - F.col("paid_fact_amount"), F.lit(0)
    )


def due_period() -> Column:
    """Return the payment's reporting period: its due month, regardless of when it was paid."""
    return month_start("payment_date").alias("period")
