"""The dashboard's trend chart and KPI cards for the selected filters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import in_buckets
from duebook.functions.dates import month_number, in_date_range
from duebook.functions.measures import total, totals
from duebook.model import Book
from duebook.operators.portfolio import (
    loan_totals,
    mart_loan_totals,
    filter_loans_with_client,
)
from duebook.plans.dashboard.report import (
    book_runs,
    pct_overdue_loans,
    aggregate_report,
)
from duebook.sources.tables import read_dataset


def compute_monthly_trend(
    book: Book, buckets: Sequence[str] | None = None
) -> DataFrame:
    """Compute the monthly overdue rate across the given buckets, with MoM and YoY changes.

    A change is null when the calendar month it is compared with had no payments.
    """
    report = aggregate_report(
        book_runs(replace(book, loans=book.loans.where(in_buckets(buckets))))
    )
    monthly_totals = report.groupBy("period").agg(
        *totals("total_loans", "total_overdue_loans")
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    month_window = Window.orderBy(month_number("period"))

    def rate_change(months: int) -> Column:
        prior_rate = F.first("pct_overdue_loans").over(
            month_window.rangeBetween(-months, -months)
        )
        return (F.col("pct_overdue_loans") - prior_rate).cast("decimal(5,2)")

    changes = {"month_change": rate_change(1), "year_change": rate_change(12)}
    return monthly_totals.select("*", pct_overdue_loans()).withColumns(changes)


def compute_kpis(
    source: Book | DataFrame,
    first_day: date,
    last_day: date,
    buckets: Sequence[str] | None = None,
) -> DataFrame:
    """Compute KPIs for book or mart payments due in a date range, counting each loan once."""
    date_filter = in_date_range("payment_date", first_day, last_day)
    bucket_filter = in_buckets(buckets)
    if isinstance(source, Book):
        matched_loans = filter_loans_with_client(
            source.loans.where(bucket_filter), source.clients
        )
        loans = loan_totals(source.payments.where(date_filter), matched_loans)
    else:
        loans = mart_loan_totals(source.where(date_filter & bucket_filter))
    kpis = loans.agg(
        F.count("*").alias("total_loans"),
        F.count_if(F.col("overdue_count") > 0).alias("total_overdue_loans"),
        total("loan_amount").alias("principal"),
        *totals("overdue_paid", "shortfall"),
    )
    amount_cols = ["principal", "overdue_paid", "shortfall"]
    return kpis.select(
        "total_loans", "total_overdue_loans", pct_overdue_loans(), *amount_cols
    )


def overdue_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: Sequence[str] | None = ("До 100 000", "До 500 000"),
) -> DataFrame:
    """Return the trend chart data: the monthly overdue rate for the selected amount buckets."""
    return compute_monthly_trend(read_dataset(spark, data_dir), buckets)


def period_kpis(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2023, 1, 1),
    last_day: date = date(2023, 12, 31),
    buckets: Sequence[str] | None = None,
) -> DataFrame:
    """Return the KPI cards for a date range: loans, overdue loans, principal and overdue debt."""
    return compute_kpis(read_dataset(spark, data_dir), first_day, last_day, buckets)
