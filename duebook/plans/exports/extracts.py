"""Subsets of the loan book that include every selected loan's payments and client."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.draws import DEFAULT_SEED, Draws
from duebook.model import CLIENT_KEY, LOAN_KEY, Book
from duebook.operators.ordering import with_position
from duebook.operators.portfolio import (
    aggregate_payments,
    join_clients,
    filter_loans_with_client,
    owners,
    filter_payments_by_loans,
)
from duebook.plans.exports.whole_book import LOAN_ORDER
from duebook.sources.folders import materialize, new_scratch_path
from duebook.sources.tables import read_dataset, write_dataset

# Top-k results are merged in a single task. Above this row count, use a range-partitioned sort.
MAX_TOP_K = 10_000


def earliest_loans(loans: DataFrame, count: int) -> DataFrame:
    """Return the first ``count`` loans by start date, with their ``position``."""
    if count > MAX_TOP_K:
        earliest = with_position(loans, LOAN_ORDER).where(F.col("position") <= count)
    else:
        position = F.row_number().over(Window.orderBy(*LOAN_ORDER))
        earliest = (
            loans.orderBy(*LOAN_ORDER).limit(count).withColumn("position", position)
        )
    return materialize(earliest, "earliest-loans")


def extract_earliest_loans(book: Book, count: int, output: str) -> DataFrame:
    """Write the earliest loans with their payments and clients, and return a per-loan summary."""
    loans = earliest_loans(book.loans, count)
    extract = Book(
        owners(book.clients, loans),
        loans,
        filter_payments_by_loans(book.payments, loans),
    )
    extract = write_dataset(extract, output)
    return (
        join_clients(loans, extract.clients, "left")
        .join(aggregate_payments(extract.payments, LOAN_KEY), LOAN_KEY, "left")
        .fillna(0, ["payment_count", "paid_total"])
        .select(
            *LOAN_KEY,
            F.col("position").cast("int"),
            "fio",
            "payment_count",
            "paid_total",
        )
        .withColumn("extract_clients", F.lit(extract.clients.count()).cast("bigint"))
    )


def sample_clients(book: Book, share: float, seed: int) -> Book:
    """Return a deterministic sample of clients, with all their loans and payments.

    Sampling is keyed on ``client_id`` alone, so each table is filtered as it is scanned.
    """
    is_sampled = Draws(seed, CLIENT_KEY).happens("sample", share)
    clients = book.clients.where(is_sampled)
    loans = filter_loans_with_client(book.loans.where(is_sampled), clients)
    return Book(
        clients, loans, filter_payments_by_loans(book.payments.where(is_sampled), loans)
    )


def summarize_clients(book: Book) -> DataFrame:
    """Return the loan count, payment count and total amount paid for each client."""
    loan_counts = book.loans.groupBy(*CLIENT_KEY).agg(F.count("*").alias("loan_count"))
    return (
        book.clients.select(*CLIENT_KEY)
        .join(loan_counts, CLIENT_KEY, "left")
        .join(aggregate_payments(book.payments, CLIENT_KEY), CLIENT_KEY, "left")
        .fillna(0)
    )


def earliest_loans_extract(
    spark: SparkSession, data_dir: str, *, count: int = 100, output: str | None = None
) -> DataFrame:
    """Extract the earliest loans with their payments and clients as a self-contained dataset."""
    output_dir = output or new_scratch_path(spark, "extract")
    return extract_earliest_loans(read_dataset(spark, data_dir), count, output_dir)


def sample_portfolio(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.1,
    seed: int = DEFAULT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Write a deterministic client-level sample for testing loads and reports."""
    sample = sample_clients(read_dataset(spark, data_dir), share, seed)
    return summarize_clients(
        write_dataset(sample, output or new_scratch_path(spark, "sample"))
    )
