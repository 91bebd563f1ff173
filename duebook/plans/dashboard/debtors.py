"""Debtor reports: client summary, demographic profile and top debtors by region."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from duebook.functions.bands import in_buckets, text_or_unknown
from duebook.functions.dates import in_date_range
from duebook.functions.measures import percent, total
from duebook.model import CLIENT_KEY, Book
from duebook.operators.merge import last_per_key
from duebook.operators.portfolio import (
    client_totals,
    mart_loan_totals,
    aggregate_by_client,
)
from duebook.sources.tables import read_dataset

PROFILE_DIMENSIONS = ("region", "gender", "job_type")


def list_debtors(source: Book | DataFrame) -> DataFrame:
    """Return one row per client with an overdue payment in a book or a mart.

    For a mart, the name and region are the snapshot stored on the client's latest overdue payment.
    """
    if isinstance(source, Book):
        clients = client_totals(source)
    else:
        by_version = source.where("status").groupBy(*CLIENT_KEY, "fio", "region")
        client_versions = by_version.agg(F.max("payment_date").alias("due"))
        latest_versions = last_per_key(
            client_versions, CLIENT_KEY, ["due", "fio", "region"]
        )
        clients = aggregate_by_client(mart_loan_totals(source)).join(
            latest_versions, CLIENT_KEY
        )
    return clients.where(F.col("overdue_count") > 0).select(
        "client_id",
        "fio",
        "region",
        "total_loans",
        "overdue_loans",
        "overdue_principal",
        "overdue_count",
        "shortfall",
        "max_days_late",
        "last_overdue_day",
    )


def profile_debtors(
    source: Book | DataFrame, year: int, dimensions: Sequence[str] = PROFILE_DIMENSIONS
) -> DataFrame:
    """Count overdue payments due in ``year`` per client dimension value, and dense-rank the values.

    A book provides current client attributes; a mart provides the snapshot stored on each payment.
    """
    in_year = in_date_range("payment_date", date(year, 1, 1), date(year, 12, 31))
    if isinstance(source, Book):
        debtors = client_totals(
            replace(source, payments=source.payments.where(in_year))
        )
        debtor_count = F.count("*")
    else:
        by_version = source.where(in_year & F.col("status")).groupBy(
            *CLIENT_KEY, *dimensions
        )
        debtors = by_version.agg(F.count("*").alias("overdue_count"))
        debtor_count = F.count_distinct(*CLIENT_KEY)
    value_counts = (
        debtors.where(F.col("overdue_count") > 0)
        .withColumns({name: text_or_unknown(name) for name in dimensions})
        .unpivot(
            [*CLIENT_KEY, "overdue_count"],
            list(dimensions),
            "dimension",
            "dimension_value",
        )
        .groupBy("dimension", "dimension_value")
        .agg(
            total("overdue_count").alias("overdue_count"),
            debtor_count.alias("debtor_count"),
        )
    )
    # Free-text values have unbounded cardinality, so the window ranks distinct counts instead.
    # For n payments there are fewer than sqrt(2n) distinct counts.
    dim_window = Window.partitionBy("dimension")
    ranks = (
        value_counts.groupBy("dimension", "overdue_count")
        .agg(F.sum("overdue_count").alias("tied_payments"))
        .withColumn("all_payments", F.sum("tied_payments").over(dim_window))
        .withColumn(
            "value_rank",
            F.dense_rank().over(dim_window.orderBy(F.desc("overdue_count"))),
        )
    )
    share = percent("overdue_count", "all_payments").alias("share_pct")
    ranked = value_counts.join(ranks, ["dimension", "overdue_count"])
    return ranked.select(*value_counts.columns, share, "value_rank")


def rank_debtors_by_region(book: Book, top_n: int) -> DataFrame:
    """Return each region's ``top_n`` clients by shortfall, with the region's total shortfall."""
    debtors = client_totals(book).where(F.col("shortfall") > 0)
    debtors = debtors.withColumn("region", text_or_unknown("region"))
    # Filtering directly on row_number lets Spark apply the top-N limit in each task before the
    # shuffle. A sum over the same window would prevent that, so totals are aggregated separately.
    region_window = Window.partitionBy("region").orderBy(
        F.desc("shortfall"), "client_id"
    )
    ranked = debtors.withColumn("place", F.row_number().over(region_window))
    region_totals = debtors.groupBy("region").agg(
        total("shortfall").alias("region_shortfall")
    )
    return (
        ranked.where(F.col("place") <= top_n)
        .join(region_totals, "region")
        .select("region", "place", "client_id", "fio", "shortfall", "region_shortfall")
    )


def debtor_summary(
    spark: SparkSession, data_dir: str, *, buckets: Sequence[str] | None = None
) -> DataFrame:
    """List clients with overdue loans for the dashboard, optionally filtered by amount bucket."""
    book = read_dataset(spark, data_dir)
    return list_debtors(replace(book, loans=book.loans.where(in_buckets(buckets))))


def debtor_profile(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Profile debtors by ranking regions, genders and job types by a year's overdue payments."""
    return profile_debtors(read_dataset(spark, data_dir), year)


def top_debtors_by_region(
    spark: SparkSession, data_dir: str, *, places: int = 10
) -> DataFrame:
    """List the clients with the largest unpaid shortfall in each region."""
    return rank_debtors_by_region(read_dataset(spark, data_dir), places)
