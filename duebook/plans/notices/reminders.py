"""Plan reminders for upcoming instalments and measure notice coverage of overdue payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import on_or_after_day, on_or_before_day
from duebook.functions.instalments import sequence_up_to
from duebook.functions.measures import percent, total
from duebook.functions.overdue import due_period, shortfall
from duebook.functions.scorecard import STANDARD_SCORECARD, Scorecard
from duebook.model import CLIENT_KEY, EXPORT_DAY, LOAN_KEY, PAYMENT_KEY, Book
from duebook.operators.merge import unseen
from duebook.operators.portfolio import join_clients, loan_totals, payment_facts
from duebook.plans.notices.outbox import is_delivered
from duebook.plans.schedules.intervals import (
    count_instalments_due_before,
    instalment_due_date,
    with_intervals,
)
from duebook.sources.tables import read_dataset, read_notices

# A loan qualifies for reminders for this many days after the due date of an overdue payment.
RECENT_DAYS = 90


def instalments_between(
    loans: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Explode loans into one row per instalment due in the inclusive date range.

    ``loans`` must have an ``interval_days`` column.
    """
    prior_count = count_instalments_due_before(start_date)
    in_range_count = (
        count_instalments_due_before(end_date + timedelta(days=1)) - prior_count
    )
    return (
        loans.withColumn("place", F.explode(sequence_up_to(in_range_count)))
        .withColumn("payment_number", (prior_count + F.col("place")).cast("smallint"))
        .withColumn("due_day", instalment_due_date(F.col("payment_number")))
        .drop("place")
    )


def plan_reminders(
    book: Book, as_of: date, days: int, scorecard: Scorecard = STANDARD_SCORECARD
) -> DataFrame:
    """Return unpaid, at-risk instalments due in the next ``days`` days, each with a reason."""
    payments_to_date = book.payments.where(on_or_before_day("payment_fact_date", as_of))
    loans = with_intervals(book.loans, payments_to_date)
    upcoming = instalments_between(
        loans, as_of + timedelta(days=1), as_of + timedelta(days)
    )
    recent_payments = payments_to_date.where(
        on_or_after_day("payment_date", as_of - timedelta(RECENT_DAYS))
    )
    overdue_counts = loan_totals(recent_payments, book.loans).select(
        *LOAN_KEY, F.col("overdue_count").alias("recent_overdue")
    )
    contacts = book.clients.select(
        *CLIENT_KEY, "phone", scorecard.points(as_of).alias("risk_points")
    )
    reason = F.when(F.col("recent_overdue") > 0, "recently overdue")
    reason = reason.when(scorecard.is_high_risk(F.col("risk_points")), "high risk")
    return (
        unseen(join_clients(upcoming, contacts), payments_to_date, PAYMENT_KEY)
        .join(overdue_counts, LOAN_KEY, "left")
        .fillna(0, ["recent_overdue"])
        .select(
            *PAYMENT_KEY,
            "due_day",
            F.col("paid_amount").alias("amount_due"),
            "phone",
            "risk_points",
            "recent_overdue",
            reason.alias("reason"),
        )
        .where(F.isnotnull("reason"))
    )


def monthly_coverage(book: Book, notices: DataFrame) -> DataFrame:
    """Compute notice coverage of overdue payments and mean days to first notice, per due month."""
    first_delivered = F.min(F.when(is_delivered(), F.col("sent_at"))).alias(
        "notified_at"
    )
    attempts = notices.groupBy(*PAYMENT_KEY).agg(
        F.lit(True).alias("attempted"), first_delivered
    )
    return (
        payment_facts(book)
        .where("status")
        .join(attempts, PAYMENT_KEY, "left")
        .groupBy(due_period())
        .agg(
            F.count("*").alias("overdue_count"),
            F.count("attempted").alias("attempted_count"),
            F.count("notified_at").alias("notified_count"),
            F.avg(F.datediff("notified_at", "payment_date")).alias(
                "mean_days_to_notice"
            ),
            total(shortfall(), where=F.isnull("notified_at")).alias(
                "unnotified_shortfall"
            ),
        )
        .withColumn("pct_notified", percent("notified_count", "overdue_count"))
    )


def upcoming_reminders(
    spark: SparkSession, data_dir: str, *, as_of: date = EXPORT_DAY, days: int = 30
) -> DataFrame:
    """List reminders for upcoming instalments of recently overdue loans and high-risk clients."""
    return plan_reminders(read_dataset(spark, data_dir), as_of, days)


def notice_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many of each month's overdue payments had a delivered notice, and how soon."""
    return monthly_coverage(
        read_dataset(spark, data_dir), read_notices(spark, data_dir)
    )
