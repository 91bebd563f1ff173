"""Distinct loan counts per month without shuffling one row per loan and month.

A *run* is a group of one loan's payments with the same attributes, packed into a bitmask of due
months. Besides the loan's columns, ``status`` and ``paid_fact_amount``, it has two more masks:

* ``first_due``: its months in which no earlier run of the loan has a payment.
* ``first_overdue``: its overdue months in which no earlier run of the loan is overdue.

Each loan-month is thus flagged in exactly one run, and a distinct count becomes a plain count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.dates import month_number
from duebook.functions.instalments import month_offset
from duebook.functions.overdue import is_late, is_underpaid
from duebook.model import LOAN_KEY
from duebook.operators.packing import pack_bitmask


def payment_runs(
    payments: DataFrame,
    loans: DataFrame,
    loan_key: Sequence[str] = LOAN_KEY,
    order: Sequence[str] = (),
) -> DataFrame:
    """Build runs from the payments that have a loan, packing them before the join to loans.

    ``order`` lists payment columns that are retained and used to order each loan's runs.
    """
    packed = _pack_by_month(
        payments, *loan_key, *order, "paid_fact_amount", is_late().alias("late")
    )
    runs = packed.join(loans, list(loan_key)).withColumn(
        "status", F.col("late") | is_underpaid()
    )
    return _flag_first_occurrences(runs, loan_key, order)


def mart_runs(mart: DataFrame) -> DataFrame:
    """Build runs from payments that already have ``loan_amount`` and ``status``."""
    runs = _pack_by_month(mart, *LOAN_KEY, "loan_amount", "paid_fact_amount", "status")
    return _flag_first_occurrences(runs, LOAN_KEY, order=())


def overdue_mask() -> Column:
    """Return the run's month mask if it is overdue, otherwise 0."""
    return F.when(F.col("status"), F.col("mask")).otherwise(0)


def _pack_by_month(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    # A loan's payments due in the same month have different offsets, so they are not deduplicated.
    month = month_number("payment_date").alias("month")
    return pack_bitmask(payments.select(*group_cols, month_offset(), month), "month")


def _flag_first_occurrences(
    runs: DataFrame, loan_key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    block_window = Window.partitionBy(*loan_key, "block").orderBy(
        *order, "month_offset", "mask"
    )
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)

    def exclude_seen(month_mask: Column) -> Column:
        seen_mask = F.coalesce(F.bit_or(month_mask).over(preceding_window), F.lit(0))
        return month_mask.bitwiseAND(F.bitwise_not(seen_mask))

    first_masks = {
        "first_due": exclude_seen(F.col("mask")),
        "first_overdue": exclude_seen(overdue_mask()),
    }
    return runs.withColumns(first_masks)
