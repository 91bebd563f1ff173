"""Incrementally update the overdue report, debtor totals and overdue alerts from a payment stream.

Each job tracks the payments and months it has processed in per-loan bitmasks. A micro-batch uses
only its new payments and those bitmasks, and writes only the results that change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from duebook.functions.dates import month_number
from duebook.functions.measures import totals
from duebook.functions.overdue import due_period, shortfall
from duebook.model import (
    ARRIVAL_COLUMNS,
    CLIENT_KEY,
    LOAN_KEY,
    LOANS,
    PAYMENT_KEY,
    pick_columns,
)
from duebook.operators.merge import first_unlisted, unseen
from duebook.operators.packing import pack_bitmask
from duebook.operators.portfolio import (
    flag_payments,
    loan_totals,
    filter_loans_with_client,
    owners,
)
from duebook.operators.runs import payment_runs
from duebook.plans.dashboard.refresh import (
    LOAN_MONTHS,
    STORED_REPORT,
    append_new_payments,
    apply_report_increment,
    loan_months,
)
from duebook.plans.dashboard.report import (
    REPORT_KEY,
    OVERDUE_MEASURES,
    pct_overdue_loans,
)
from duebook.plans.notices.outbox import notified_payments
from duebook.plans.warehouse.payment_keys import loan_bitmask_table
from duebook.sources.store import Load, Store, Table
from duebook.streaming.runner import start_loads

_ADDITIVE_MEASURES = ["payment_count", "overdue_count", "overdue_loans", "shortfall"]

CLIENT_TOTALS = Table(
    "client_totals",
    {"client_id": "bigint"}
    | dict.fromkeys(_ADDITIVE_MEASURES, "bigint")
    | {"last_overdue_day": "date"},
    upsert_on=CLIENT_KEY,
)
ALERTS = Table(
    "alerts",
    pick_columns(LOANS.columns, LOAN_KEY)
    | {"period": "date"}
    | ARRIVAL_COLUMNS
    | {"payment_number": "smallint", "shortfall": "bigint"},
)
ALERTED_MONTHS = loan_bitmask_table("alerted_months", "mask")


def start_overdue_report(
    payments: DataFrame,
    clients: DataFrame,
    loans: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Keep :func:`current_report` up to date. Late-arriving payments can update any month."""
    loans_with_client = filter_loans_with_client(loans, clients)

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        apply_report_increment(load, batch_df, loans_with_client)

    return start_loads(payments, store, write_batch, every)


def current_report(store: Store) -> DataFrame:
    """Return the overdue report for the payments :func:`start_overdue_report` has processed."""
    return store.read(STORED_REPORT).select(
        *REPORT_KEY, *OVERDUE_MEASURES, pct_overdue_loans()
    )


def _compute_client_deltas(
    new_payments: DataFrame, state: DataFrame, loans: DataFrame
) -> DataFrame:
    """Compute the change in client totals for each loan in ``new_payments``."""
    already_overdue = state.where("overdue_months != 0").select(
        *LOAN_KEY, F.lit(True).alias("was_overdue")
    )
    newly_overdue = F.expr("bigint(overdue_count > 0 AND was_overdue IS NULL)")
    return (
        loan_totals(new_payments, loans)
        .join(already_overdue.distinct(), LOAN_KEY, "left")
        .withColumn("overdue_loans", newly_overdue)
        .select(*CLIENT_TOTALS.columns)
    )


def start_debtor_totals(
    payments: DataFrame, loans: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Incrementally update the store's :data:`CLIENT_TOTALS`."""

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        new_payments = append_new_payments(load, batch_df, loans)
        deltas = _compute_client_deltas(
            new_payments, store.read(LOAN_MONTHS, new_payments), loans
        )
        combined = owners(store.read(CLIENT_TOTALS), new_payments).unionByName(deltas)
        last_overdue = F.max("last_overdue_day").alias("last_overdue_day")
        new_totals = combined.groupBy(*CLIENT_KEY).agg(
            *totals(*_ADDITIVE_MEASURES), last_overdue
        )
        months = loan_months(payment_runs(new_payments, loans))
        load.write_all({CLIENT_TOTALS: new_totals, LOAN_MONTHS: months})

    return start_loads(payments, store, write_batch, every)


def start_overdue_alerts(
    payments: DataFrame,
    loans: DataFrame,
    notices: DataFrame,
    store: Store,
    every: str | None = None,
) -> StreamingQuery:
    """Append the first unnotified overdue payment per loan and month to :data:`ALERTS`."""
    notified = notified_payments(notices)

    def write_batch(load: Load, batch_df: DataFrame) -> None:
        new_payments = append_new_payments(load, batch_df, loans)
        overdue = unseen(
            flag_payments(new_payments, loans).where("status"), notified, PAYMENT_KEY
        )
        candidates = overdue.select("*", due_period(), shortfall().alias("shortfall"))
        month = month_number("period").alias("month")
        alerted = store.read(ALERTED_MONTHS, new_payments)
        new_alerts = first_unlisted(
            candidates.select(*ALERTS.columns, month), alerted, "month"
        )
        written_alerts = load.write(ALERTS, new_alerts)
        load.write(
            ALERTED_MONTHS,
            pack_bitmask(written_alerts.select(*LOAN_KEY, month), "month"),
        )

    return start_loads(payments, store, write_batch, every)
