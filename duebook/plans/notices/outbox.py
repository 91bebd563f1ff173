"""Find overdue payments without a delivered notice and queue them in a daily run."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.dates import on_or_before_day
from duebook.functions.measures import totals
from duebook.functions.overdue import days_late, shortfall
from duebook.model import CLIENT_KEY, PAYMENT_KEY, PAYMENTS, Book, pick_columns
from duebook.operators.portfolio import join_payments_with_clients
from duebook.sources.folders import materialize, new_scratch_path
from duebook.sources.store import Store, Table
from duebook.sources.tables import read_dataset, read_notices

OUTBOX = Table(
    "queued_payments",
    {"run_day": "date", "phone": "string"}
    | pick_columns(PAYMENTS.columns, PAYMENT_KEY)
    | {"payment_date": "date", "shortfall": "bigint"},
)

# The last days before the export, including a rerun and a skipped day, as happens in production.
RECENT_RUN_DAYS = (
    date(2025, 6, 27),
    date(2025, 6, 28),
    date(2025, 6, 28),
    date(2025, 6, 30),
)


def is_delivered() -> Column:
    """Return whether a notice was delivered to the client."""
    return F.col("outcome") == "delivered"


def notified_payments(notices: DataFrame) -> DataFrame:
    """Return the distinct keys of payments with a delivered notice."""
    return notices.where(is_delivered()).select(*PAYMENT_KEY).distinct()


def overdue_with_contacts(book: Book) -> DataFrame:
    """Return overdue payments that match a client, with their shortfall and contact details."""
    contacts = book.clients.select(*CLIENT_KEY, "fio", "phone")
    overdue = join_payments_with_clients(replace(book, clients=contacts)).where(
        "status"
    )
    return overdue.select(
        *PAYMENTS.columns, "fio", "phone", shortfall().alias("shortfall")
    )


def unnotified_payments(book: Book, notices: DataFrame) -> DataFrame:
    """Return overdue payments without a delivered notice, with the number of earlier attempts."""
    attempts = notices.groupBy(*PAYMENT_KEY).agg(
        F.count_distinct("notice_id").alias("earlier_attempts"),
        F.count_if(is_delivered()).alias("deliveries"),
    )
    return (
        overdue_with_contacts(book)
        .join(attempts, PAYMENT_KEY, "left")
        .fillna(0, ["earlier_attempts", "deliveries"])
        .where(F.col("deliveries") == 0)
        .withColumn("days_late", days_late())
        .select(
            *PAYMENT_KEY, "fio", "phone", "days_late", "shortfall", "earlier_attempts"
        )
    )


def enqueue_daily_notices(
    outbox: Store, overdue: DataFrame, notices: DataFrame, run_date: date
) -> None:
    """Queue overdue payments made by ``run_date``, skipping those queued or notified by then.

    Every run scans the full :func:`overdue_with_contacts` output, so the next run catches up on a
    skipped day. Running on or before the last run date is a no-op, so a client gets at most one
    message per day.
    """
    run_number = run_date.year * 10_000 + run_date.month * 100 + run_date.day
    if run_number <= outbox.last_load():
        return
    notified_keys = notified_payments(
        notices.where(on_or_before_day("sent_at", run_date))
    )
    processed_keys = notified_keys.unionByName(outbox.read(OUTBOX).select(*PAYMENT_KEY))
    candidates = overdue.where(on_or_before_day("payment_fact_date", run_date))
    to_enqueue = candidates.join(processed_keys, PAYMENT_KEY, "left_anti").withColumn(
        "run_day", F.lit(run_date)
    )
    outbox.commit({OUTBOX: to_enqueue}, run_number)


def queued_messages(outbox: Store) -> DataFrame:
    """Aggregate queued payments into one message per run date and client."""
    messages = outbox.read(OUTBOX).groupBy("run_day", *CLIENT_KEY, "phone")
    return messages.agg(
        F.count("*").alias("payment_count"),
        *totals("shortfall"),
        F.min("payment_date").alias("oldest_due_day"),
    )


def notification_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overdue payments that still need a notice, with contact details."""
    return unnotified_payments(
        read_dataset(spark, data_dir), read_notices(spark, data_dir)
    )


def daily_notification_run(
    spark: SparkSession,
    data_dir: str,
    *,
    days: Sequence[date] = RECENT_RUN_DAYS,
    output: str | None = None,
) -> DataFrame:
    """Run the daily check for each of ``days``, and return all the messages in the outbox."""
    outbox = Store(spark, output or new_scratch_path(spark, "outbox"))
    overdue = materialize(
        overdue_with_contacts(read_dataset(spark, data_dir)), "overdue-payments"
    )
    for run_date in days:
        enqueue_daily_notices(outbox, overdue, read_notices(spark, data_dir), run_date)
    return queued_messages(outbox)
