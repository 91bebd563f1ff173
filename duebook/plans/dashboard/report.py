"""The main report (overdue loan rate by month and amount bucket) and its drill-downs.

``runs`` are packed payments, from a book or from the mart: see :mod:`duebook.operators.runs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import AMOUNT_BUCKETS, Band, amount_bucket
from duebook.functions.dates import month_from_number
from duebook.functions.measures import percent, total
from duebook.functions.overdue import days_late, is_late, payment_state, shortfall
from duebook.model import LOAN_KEY, PAYMENTS, Book
from duebook.operators.packing import holds, unpack_bitmask
from duebook.operators.portfolio import flag_payments, filter_loans_with_client
from duebook.operators.runs import overdue_mask, payment_runs
from duebook.sources.tables import read_dataset

REPORT_VIEW = "vw_overdue_by_month_and_amount"
REPORT_KEY = ["period", "loan_amount_bucket"]
OVERDUE_MEASURES = ["total_loans", "total_overdue_loans", "sum_overdue_payments"]


def pct_overdue_loans() -> Column:
    """Return overdue loans as a percentage of total loans, the report's primary metric."""
    return percent("total_overdue_loans", "total_loans").alias("pct_overdue_loans")


def book_runs(book: Book) -> DataFrame:
    """Build runs from the payments that have a matching loan and client."""
    return payment_runs(
        book.payments, filter_loans_with_client(book.loans, book.clients)
    )


def aggregate_report(
    runs: DataFrame,
    buckets: Sequence[Band] = AMOUNT_BUCKETS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate exact loan and payment counts and amounts by month and amount bucket.

    If the runs are ordered by the ``also_by`` columns, a loan is counted only in the first
    ``also_by`` group in which it appears for that month.
    """
    return (
        unpack_bitmask(runs.select("*", amount_bucket(buckets)), "month")
        .groupBy("month", "loan_amount_bucket", *also_by)
        .agg(
            F.count_if(holds("first_due", "month")).alias("total_loans"),
            F.count_if(holds("first_overdue", "month")).alias("total_overdue_loans"),
            F.count("*").alias("payment_count"),
            total("loan_amount").alias("sum_issued_loans"),
            total("paid_fact_amount", where=F.col("status")).alias(
                "sum_overdue_payments"
            ),
        )
        .withColumn("period", month_from_number("month"))
        .drop("month")
    )


def overdue_report(
    runs: DataFrame, buckets: Sequence[Band] = AMOUNT_BUCKETS
) -> DataFrame:
    """Build the report in a single pass over the payments, ordered by month and bucket label.

    ``sum_issued_loans`` adds the principal once per payment, so it is not new lending and must not
    be summed across months. ``sum_overdue_payments`` is the amount paid on overdue payments, not
    the outstanding debt.
    """
    report = aggregate_report(runs, buckets).select(
        "period",
        F.year("period").alias("year"),
        F.month("period").alias("month"),
        "loan_amount_bucket",
        "total_loans",
        "total_overdue_loans",
        pct_overdue_loans(),
        "sum_issued_loans",
        "sum_overdue_payments",
    )
    return report.orderBy(*REPORT_KEY)


def build_report_sql(mart_table: str, buckets: Sequence[Band] = AMOUNT_BUCKETS) -> str:
    """Build the report's SQL query over a mart table, suitable for a persistent catalog view."""
    bucket_cases = " ".join(
        (
            f"ELSE '{label}'"
            if high is None
            else f"WHEN loan_amount <= {high} THEN '{label}'"
        )
        for label, _, high in buckets
    )
    return f"""
        SELECT period, year(period) AS year, month(period) AS month, loan_amount_bucket,
            count(*) AS total_loans,
            count_if(overdue) AS total_overdue_loans,
            CAST((count_if(overdue) * 20000 + count(*)) DIV (2 * count(*)) * 0.01 AS decimal(5, 2))
                AS pct_overdue_loans,
            sum(issued) AS sum_issued_loans,
            sum(overdue_paid) AS sum_overdue_payments
        FROM (
            SELECT trunc(payment_date, 'month') AS period, CASE {bucket_cases} END AS loan_amount_bucket,
                client_id, loan_name, bool_or(status) AS overdue, sum(loan_amount) AS issued,
                sum(IF(status, paid_fact_amount, 0)) AS overdue_paid
            FROM {mart_table}
            GROUP BY ALL
        )
        GROUP BY period, loan_amount_bucket
        ORDER BY period, loan_amount_bucket"""


def register_report(runs: DataFrame, view_name: str = REPORT_VIEW) -> DataFrame:
    """Register the report as a temporary view and return it."""
    report = overdue_report(runs)
    report.createOrReplaceTempView(view_name)
    return report


def list_overdue_loan_months(runs: DataFrame) -> DataFrame:
    """Return one row per loan and month with an overdue payment, unpacking only those months."""
    overdue_months = F.bit_or(overdue_mask()).over(
        Window.partitionBy(*LOAN_KEY, "block")
    )
    period = month_from_number("month").alias("period")
    return (
        unpack_bitmask(
            runs.withColumn("mask", F.col("mask").bitwiseAND(overdue_months)), "month"
        )
        .groupBy(*LOAN_KEY, period, "loan_amount", amount_bucket())
        .agg(
            F.count("*").alias("payment_count"),
            F.count_if("status").alias("overdue_count"),
            total("paid_fact_amount", where=F.col("status")).alias("overdue_paid"),
        )
    )


def list_overdue_payments(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return late or underpaid payments with their reason, days late and shortfall."""
    overdue = flag_payments(payments, loans).where("status")
    return overdue.select(
        *PAYMENTS.columns,
        payment_state(is_late()).alias("reason"),
        days_late().alias("days_late"),
        shortfall().alias("shortfall"),
    )


def overdue_by_month_and_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overdue rate by month and amount bucket, and register it as a temporary view."""
    return register_report(book_runs(read_dataset(spark, data_dir)))


def overdue_loan_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that the report counts as overdue, one row per loan and month."""
    return list_overdue_loan_months(book_runs(read_dataset(spark, data_dir)))


def overdue_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every overdue payment with its reason, delay and shortfall."""
    book = read_dataset(spark, data_dir)
    return list_overdue_payments(book.payments, book.loans)
