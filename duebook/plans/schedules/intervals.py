"""Infer each loan's repayment interval. Most loans are monthly, but no column records this."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.instalments import due_day, instalments_due_before
from duebook.model import LOAN_KEY

# Sentinel for a calendar month, which has no fixed number of days.
MONTHLY = 0

DAYS_PER_WEEK = 7


def with_intervals(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the inferred ``interval_days``: :data:`MONTHLY` or a multiple of seven days.

    Uses a weighted vote so that a rescheduled due date does not skew the result. Each recorded due
    date votes for the interval implied by its offset from the start date. The end date counts as
    the final due date at half weight, which determines the interval for loans too new to have other
    votes. Loans with a tie or no votes default to monthly.
    """
    due_date_expr = "to_date(payment_date) AS payment_date"
    payment_votes = payments.selectExpr(
        *LOAN_KEY, "payment_number", due_date_expr, "2 AS votes"
    )
    end_date_votes = loans.selectExpr(
        *LOAN_KEY, "payment_numbers", "to_date(loan_end_date)", "1"
    )
    payment_number = F.col("payment_number")
    avg_days = F.datediff("payment_date", "loan_start_date") / (payment_number - 1)
    interval = F.when(F.col("payment_date") == due_day(payment_number), MONTHLY).when(
        (avg_days > 0) & (avg_days % DAYS_PER_WEEK == 0), avg_days.cast("int")
    )
    inferred_intervals = (
        payment_votes.union(end_date_votes)
        .where(payment_number > 1)
        .join(loans.select(*LOAN_KEY, "loan_start_date"), LOAN_KEY)
        .groupBy(*LOAN_KEY, interval.alias("days"))
        .agg(F.sum(F.when(F.isnotnull(interval), F.col("votes"))).alias("votes"))
        .groupBy(*LOAN_KEY)
        .agg(F.expr("max_by(days, struct(votes, -days)) AS interval_days"))
    )
    return loans.join(inferred_intervals, LOAN_KEY, "left").fillna(
        MONTHLY, ["interval_days"]
    )


def instalment_due_date(payment_number: Column) -> Column:
    """Return the due date of instalment ``payment_number``, using the loan's ``interval_days``."""
    interval = F.col("interval_days")
    fixed_interval_date = F.date_add(
        "loan_start_date", F.try_multiply(payment_number.cast("int") - 1, interval)
    )
    return F.when(interval == MONTHLY, due_day(payment_number)).otherwise(
        fixed_interval_date
    )


def count_instalments_due_before(as_of: date) -> Column:
    """Count the instalments due before ``as_of``, using the loan's ``interval_days``."""
    interval = F.col("interval_days")
    fixed_interval_count = F.ceil(
        F.try_divide(F.datediff(F.lit(as_of), "loan_start_date"), interval)
    ).cast("int")
    clamped_count = F.greatest(
        F.lit(0), F.least(fixed_interval_count, "payment_numbers")
    )
    return F.when(interval == MONTHLY, instalments_due_before(as_of)).otherwise(
        clamped_count
    )
