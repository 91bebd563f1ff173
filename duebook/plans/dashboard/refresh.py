"""Incremental refresh of the stored overdue report.

New payments are often backdated by years, so they can affect nearly every month. They affect few
loans, though, and two bitmasks per loan track the months in which it has already been counted. An
incremental load reads those masks and the packed payment keys, and never rescans earlier payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.measures import percent, totals
from duebook.functions.validity import is_well_formed
from duebook.model import LOAN_KEY, PAYMENT_KEY, PAYMENTS, Book
from duebook.operators.merge import first_unlisted, new_rows, union_all
from duebook.operators.portfolio import (
    filter_loans_with_client,
    filter_payments_by_loans,
)
from duebook.operators.runs import overdue_mask, payment_runs
from duebook.plans.dashboard.report import (
    REPORT_KEY,
    OVERDUE_MEASURES,
    aggregate_report,
)
from duebook.plans.warehouse.payment_keys import (
    PAYMENT_KEYS,
    loan_bitmask_table,
    pack_payment_keys,
)
from duebook.sources.folders import new_scratch_path
from duebook.sources.store import SEED_LOAD_NUMBER, Load, Store, Table
from duebook.sources.tables import read_dataset, read_feed

_MEASURES = [*OVERDUE_MEASURES, "added_payments"]

STORED_REPORT = Table(
    "overdue_report",
    {"period": "date", "loan_amount_bucket": "string"}
    | dict.fromkeys(_MEASURES, "bigint"),
    upsert_on=REPORT_KEY,
)
ADDED_PAYMENTS = Table("added_payments", PAYMENTS.feed_columns)
LOAN_MONTHS = loan_bitmask_table("loan_months", "due_months", "overdue_months")


def _filter_well_formed(feed: DataFrame) -> DataFrame:
    return feed.where(is_well_formed(PAYMENTS)).select(*PAYMENTS.feed_columns)


def append_new_payments(load: Load, feed: DataFrame, loans: DataFrame) -> DataFrame:
    """Append and return the first well-formed row of each new payment with a matching loan."""
    new_payments = first_unlisted(
        _filter_well_formed(feed), load.store.read(PAYMENT_KEYS, feed)
    )
    added_payments = load.write(
        ADDED_PAYMENTS, filter_payments_by_loans(new_payments, loans)
    )
    load.write(PAYMENT_KEYS, pack_payment_keys(added_payments))
    return added_payments


def loan_months(runs: DataFrame) -> DataFrame:
    """Aggregate runs into the due and overdue month bitmasks stored in :data:`LOAN_MONTHS`."""
    return runs.groupBy(*LOAN_KEY, "block").agg(
        F.bit_or("mask").alias("due_months"),
        F.bit_or(overdue_mask()).alias("overdue_months"),
    )


def compute_report_delta(runs: DataFrame, counted_months: DataFrame) -> DataFrame:
    """Compute each report row's delta from new ``runs``, without recounting loan months."""
    uncounted_masks = {
        "first_due": F.expr("first_due & ~coalesce(due_months, 0)"),
        "first_overdue": F.expr("first_overdue & ~coalesce(overdue_months, 0)"),
    }
    delta = aggregate_report(
        runs.join(counted_months, [*LOAN_KEY, "block"], "left").withColumns(
            uncounted_masks
        )
    )
    return delta.withColumnRenamed("payment_count", "added_payments").select(
        *STORED_REPORT.columns
    )


def apply_report_increment(load: Load, feed: DataFrame, loans: DataFrame) -> None:
    """Merge the feed's new payments into the stored report, rewriting only the affected months."""
    added_payments = append_new_payments(load, feed, loans)
    runs = payment_runs(added_payments, loans)
    delta = compute_report_delta(runs, load.store.read(LOAN_MONTHS, added_payments))
    affected_rows = (
        load.store.read(STORED_REPORT)
        .unionByName(delta.withColumn("touched", F.lit(True)), allowMissingColumns=True)
        .withColumn("touched", F.bool_or("touched").over(Window.partitionBy("period")))
        .where("touched")
    )
    report = affected_rows.groupBy(*REPORT_KEY).agg(*totals(*_MEASURES))
    load.write_all({STORED_REPORT: report, LOAN_MONTHS: loan_months(runs)})


def refresh_report(store: Store, book: Book, feed: DataFrame) -> DataFrame:
    """Seed the report from the book if needed, merge in the feed's new payments, and return it.

    ``added_payments`` counts the payments in each row that came from feeds rather than the book.
    """
    loans = filter_loans_with_client(book.loans, book.clients)
    if not store.loads():
        runs = payment_runs(book.payments, loans)
        seed_tables = {
            STORED_REPORT: aggregate_report(runs).withColumn(
                "added_payments", F.lit(0)
            ),
            LOAN_MONTHS: loan_months(runs),
            PAYMENT_KEYS: pack_payment_keys(book.payments),
            ADDED_PAYMENTS: store.read(ADDED_PAYMENTS),
        }
        store.commit(seed_tables, SEED_LOAD_NUMBER)
    with store.load() as load:
        apply_report_increment(load, feed, loans)
    return store.read(STORED_REPORT)


def find_restated_months(book: Book, feed: DataFrame) -> DataFrame:
    """Return the overdue rate before and after each batch, for every month it adds payments to."""
    # The book's payments have a null batch number, so they sort before all feed batches.
    payments = union_all(
        [book.payments, new_rows(_filter_well_formed(feed), book.payments, PAYMENT_KEY)]
    )
    runs = payment_runs(
        payments, filter_loans_with_client(book.loans, book.clients), order=["batch_no"]
    )
    running_window = Window.partitionBy("period").orderBy("batch_no")
    loan_count = F.col("total_loans")
    overdue_count = F.col("total_overdue_loans")
    return (
        aggregate_report(runs, also_by=["batch_no"])
        .groupBy("batch_no", "period")
        .agg(*totals("payment_count", "total_loans", "total_overdue_loans"))
        .select(
            "batch_no",
            "period",
            F.col("payment_count").alias("added_payments"),
            (F.sum(loan_count).over(running_window) - loan_count).alias("loans_before"),
            (F.sum(overdue_count).over(running_window) - overdue_count).alias(
                "overdue_before"
            ),
            F.sum(loan_count).over(running_window).alias("loans_after"),
            F.sum(overdue_count).over(running_window).alias("overdue_after"),
        )
        .where(F.isnotnull("batch_no"))
        .withColumn("pct_before", percent("overdue_before", "loans_before"))
        .withColumn("pct_after", percent("overdue_after", "loans_after"))
    )


def report_incremental_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Incrementally refresh a stored overdue report with new, often backdated payments."""
    store = Store(spark, output or new_scratch_path(spark, "report"))
    return refresh_report(
        store, read_dataset(spark, data_dir), read_feed(spark, data_dir, PAYMENTS)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each batch's backdated payments changed the overdue rate of earlier months."""
    return find_restated_months(
        read_dataset(spark, data_dir), read_feed(spark, data_dir, PAYMENTS)
    )
