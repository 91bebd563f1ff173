"""Joins and aggregations of clients, loans and payments shared by the reports.

One client may own a third of all loans and payments, but one loan has at most 65,536 payments,
because ``payment_number`` is a ``smallint`` and unique per loan. To avoid skew, payments are only
shuffled by loan, and loans are joined to clients with salting or after aggregation by client.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duebook.functions.dates import month_from_number
from duebook.functions.instalments import month_offset
from duebook.functions.measures import total, totals
from duebook.functions.overdue import (
    days_late,
    is_late,
    is_overdue,
    is_underpaid,
    shortfall,
)
from duebook.model import (
    CLIENT_KEY,
    LOAN_KEY,
    LOANS,
    MART_COLUMNS,
    PAYMENT_KEY,
    PAYMENTS,
    Book,
)
from duebook.operators.packing import pack_bitmask, unpack_bitmask
from duebook.operators.sizing import (
    fits_broadcast,
    is_bucketed,
    repartition_if_small,
    estimate_partitions,
)
from duebook.operators.skew import join_skewed

# A payment takes a few bytes on disk, but hundreds in memory during sorting and aggregation.
PAYMENT_BYTES_PER_TASK = 4 << 20


def estimate_payment_partitions(payments: DataFrame) -> int:
    """Estimate the partition count that bounds per-task memory at one row per payment."""
    return estimate_partitions(payments, PAYMENT_BYTES_PER_TASK)


def repartition_payments(book: Book) -> Book:
    """Repartition payments for a job that writes all of them; see :func:`repartition_if_small`."""
    return replace(
        book, payments=repartition_if_small(book.payments, LOAN_KEY, busy_share=0.5)
    )


def join_clients(loans: DataFrame, clients: DataFrame, how: str = "inner") -> DataFrame:
    """Join rows that have a loan key to a table with one row per client."""
    return join_skewed(loans, clients, CLIENT_KEY, how, spread_by=["loan_name"])


def filter_loans_with_client(loans: DataFrame, clients: DataFrame) -> DataFrame:
    """Return the loans that have a matching client."""
    return join_clients(loans, clients.select(*CLIENT_KEY), "left_semi")


def owners(clients: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the clients that have at least one loan in ``loans``."""
    return clients.join(loans.select(*CLIENT_KEY).distinct(), CLIENT_KEY, "left_semi")


def filter_payments_by_loans(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return the payments that have a matching loan."""
    return payments.join(loans.select(*LOAN_KEY), LOAN_KEY, "left_semi")


def flag_payments(
    payments: DataFrame, loans: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join payments to their loans and add ``status``, which is true if overdue.

    A ``left`` join also keeps payments without a loan, with a null ``status``.
    """
    status = (
        is_overdue()
        if how == "inner"
        else F.when(F.isnotnull("paid_amount"), is_overdue())
    )
    return payments.join(loans, LOAN_KEY, how).withColumn("status", status)


def payment_outcomes(
    payments: DataFrame, loans: DataFrame, *keep: Column | str
) -> DataFrame:
    """Flag payments like :func:`flag_payments`, for analyses that do not need exact timestamps.

    ``payment_date`` is truncated to a date, and ``late`` replaces ``payment_fact_date``. Most of a
    loan's payments then share the same values, so they can be packed if the join needs a shuffle.
    ``keep`` selects additional payment columns.
    """
    outcome_cols = [*PAYMENT_KEY, "paid_fact_amount", is_late().alias("late"), *keep]
    if fits_broadcast(loans):
        due_date = F.to_date("payment_date").alias("payment_date")
        joined = payments.select(*outcome_cols, due_date).join(loans, LOAN_KEY)
    else:
        outcomes = payments.select(
            *outcome_cols, month_offset(), F.dayofmonth("payment_date").alias("day")
        )
        due_month = month_from_number(F.col("month_offset") + F.col("payment_number"))
        packed = pack_bitmask(outcomes, "payment_number")
        if not is_bucketed(payments):
            # Spark would size the join's partitions by the packed size, not the unpacked size.
            packed = packed.repartition(
                estimate_payment_partitions(payments), *LOAN_KEY
            )
        joined = (
            unpack_bitmask(packed.join(loans, LOAN_KEY), "payment_number")
            .withColumn("payment_date", F.date_add(due_month, F.col("day") - 1))
            .drop("month_offset", "day")
        )
    return joined.withColumn("status", F.col("late") | is_underpaid())


def loan_histories(payments: DataFrame, loans: DataFrame) -> DataFrame:
    """Return :func:`payment_outcomes` partitioned by loan, in partitions small enough to sort.

    A broadcast join does not repartition the payments, and Spark would size a window's shuffle by
    its compressed bytes, capped at the session's shuffle partition count.
    """
    outcomes = payment_outcomes(payments, loans)
    if fits_broadcast(loans) and not is_bucketed(payments):
        return outcomes.repartition(estimate_payment_partitions(payments), *LOAN_KEY)
    return outcomes


def payment_facts(book: Book) -> DataFrame:
    """Return :func:`payment_outcomes` for the payments that have both a loan and a client."""
    return payment_outcomes(
        book.payments, filter_loans_with_client(book.loans, book.clients)
    )


def join_payments_with_clients(
    book: Book, join_loans: Callable[[DataFrame, DataFrame], DataFrame] = flag_payments
) -> DataFrame:
    """Join payments to loans using ``join_loans``, and add the client columns."""
    if fits_broadcast(book.clients):
        return join_loans(book.payments, book.loans).join(book.clients, CLIENT_KEY)
    return join_loans(book.payments, join_clients(book.loans, book.clients))


def mart_rows(book: Book) -> DataFrame:
    """Build one denormalised row per payment that has both a loan and a client."""
    clients = book.clients.select(
        *(name for name in book.clients.columns if name in MART_COLUMNS)
    )
    loans = book.loans.select(*LOANS.columns)
    payments = book.payments.select(*PAYMENTS.columns)
    return join_payments_with_clients(Book(clients, loans, payments)).select(
        *MART_COLUMNS
    )


def aggregate_payments(payments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compute ``payment_count`` and ``paid_total`` for each ``key`` that has payments."""
    return payments.groupBy(*key).agg(
        F.count("*").alias("payment_count"),
        total("paid_fact_amount").alias("paid_total"),
    )


def loan_totals(
    payments: DataFrame, loans: DataFrame, keep: Sequence[str] = ("loan_amount",)
) -> DataFrame:
    """Compute overdue totals for each loan that has payments, retaining its ``keep`` columns.

    Overdue status depends on the amount paid and the late flag, which most of a loan's payments
    share. Pre-aggregating on those two columns leaves few rows to join.
    """
    pre_aggregated = payments.groupBy(
        *LOAN_KEY, "paid_fact_amount", is_late().alias("late")
    ).agg(
        F.count("*").alias("copies"),
        F.max(days_late()).alias("days_late"),
        F.max("payment_date").alias("last_due"),
    )
    overdue = F.col("late") | is_underpaid()
    row_count = F.col("copies")
    return (
        pre_aggregated.join(loans, LOAN_KEY)
        .groupBy(*LOAN_KEY, *keep)
        .agg(
            total(row_count).alias("payment_count"),
            total(row_count, where=overdue).alias("overdue_count"),
            total(row_count * F.col("paid_fact_amount"), where=overdue).alias(
                "overdue_paid"
            ),
            total(row_count * shortfall()).alias("shortfall"),
            F.max("days_late").alias("max_days_late"),
            F.to_date(F.max(F.when(overdue, F.col("last_due")))).alias(
                "last_overdue_day"
            ),
        )
    )


def mart_loan_totals(mart: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`loan_totals` from the mart without a join, grouped by loan and ``also_by``."""
    overdue = F.col("status")
    return mart.groupBy(*LOAN_KEY, "loan_amount", *also_by).agg(
        F.count("*").alias("payment_count"),
        F.count_if(overdue).alias("overdue_count"),
        total("paid_fact_amount", where=overdue).alias("overdue_paid"),
        total(shortfall()).alias("shortfall"),
        F.max(days_late()).alias("max_days_late"),
        F.to_date(F.max(F.when(overdue, F.col("payment_date")))).alias(
            "last_overdue_day"
        ),
    )


def aggregate_by_client(loans: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`loan_totals` by client."""
    overdue = F.col("overdue_count") > 0
    return (
        loans.groupBy(*CLIENT_KEY)
        .agg(
            F.count("*").alias("total_loans"),
            F.count_if(overdue).alias("overdue_loans"),
            total("loan_amount").alias("principal"),
            total("loan_amount", where=overdue).alias("overdue_principal"),
            *totals("payment_count", "overdue_count", "shortfall"),
            F.max("max_days_late").alias("max_days_late"),
            F.max("last_overdue_day").alias("last_overdue_day"),
        )
        .withColumn("overdue_rate", F.col("overdue_count") / F.col("payment_count"))
    )


def client_totals(book: Book) -> DataFrame:
    """Return one row per client that has payments, with the client's columns and overdue totals."""
    return aggregate_by_client(loan_totals(book.payments, book.loans)).join(
        book.clients, CLIENT_KEY
    )
