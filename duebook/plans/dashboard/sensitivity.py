"""Sensitivity of the overdue rate to the thresholds of the overdue rule.

The report treats a payment as overdue even if it is one minute late or one rouble short. This
module measures the impact of a grace period or shortfall tolerance before the rule is changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import percent, total
from duebook.functions.overdue import days_late, shortfall
from duebook.model import LOAN_KEY, Book
from duebook.operators.portfolio import filter_loans_with_client
from duebook.plans.dashboard.report import pct_overdue_loans
from duebook.sources.tables import read_dataset


def _required_grace_days() -> Column:
    """Return the minimum grace period, in whole days, for a payment to count as on time."""
    shifted_due_date = F.col("payment_date") + F.make_dt_interval(days_late())
    return days_late() + (F.col("payment_fact_date") > shifted_due_date).cast("int")


def compare_rules(
    book: Book, grace_days: Sequence[int], tolerances: Sequence[int]
) -> DataFrame:
    """Count overdue payments and loans for each grace period and tolerance (in roubles).

    Each combination stays a column until the final step, so the payments are scanned only once.
    """
    if not grace_days or not tolerances or min(*grace_days, *tolerances) < 0:
        raise ValueError(
            "give at least one grace period and one tolerance, none of them negative"
        )
    rules = {
        f"rule_{index}": pair
        for index, pair in enumerate(product(grace_days, tolerances))
    }

    def count_overdue(name: str) -> Column:
        days, tolerance = rules[name]
        return total(
            "copies", (F.col("grace_needed") > days) | (shortfall() > tolerance)
        ).alias(name)

    def summarize_rule(name: str) -> Column:
        days, tolerance = rules[name]
        return F.struct(
            F.lit(days).alias("grace_days"),
            F.lit(tolerance).alias("tolerance"),
            total("payment_count").alias("payment_count"),
            total(name).alias("overdue_count"),
            F.count("*").alias("total_loans"),
            F.count_if(F.col(name) > 0).alias("total_overdue_loans"),
        )

    pct_overdue = percent("overdue_count", "payment_count").alias("pct_overdue")
    return (
        book.payments.groupBy(
            *LOAN_KEY, "paid_fact_amount", _required_grace_days().alias("grace_needed")
        )
        .agg(F.count("*").alias("copies"))
        .join(filter_loans_with_client(book.loans, book.clients), LOAN_KEY)
        .groupBy(*LOAN_KEY)
        .agg(total("copies").alias("payment_count"), *map(count_overdue, rules))
        .agg(F.array(*map(summarize_rule, rules)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .select("*", pct_overdue, pct_overdue_loans())
    )


def overdue_rule_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    grace_days: Sequence[int] = (0, 1, 3, 10, 30),
    tolerances: Sequence[int] = (0, 100, 1_000),
) -> DataFrame:
    """Compute the overdue rate under different grace periods and shortfall tolerances."""
    return compare_rules(read_dataset(spark, data_dir), grace_days, tolerances)
