"""Measure drift between client attributes in the mart and their current values in core.

Each mart row holds a snapshot of the client's attributes from when the payment was loaded, so
charts by region or job type differ between the mart and core. This module counts the stale rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import percent, total
from duebook.model import CLIENT_KEY, CLIENTS, MART_COLUMNS, omit_columns
from duebook.operators.portfolio import client_totals
from duebook.plans.warehouse.core_merges import current_clients
from duebook.sources.tables import read_dataset, read_feed

FROZEN_COLUMNS = [
    name for name in omit_columns(CLIENTS.columns, *CLIENT_KEY) if name in MART_COLUMNS
]


def get_mart_client_versions(mart: DataFrame) -> DataFrame:
    """Return each client version in the mart with its total and overdue payment counts."""
    return mart.groupBy(*CLIENT_KEY, *FROZEN_COLUMNS).agg(
        F.count("*").alias("payment_count"), F.count_if("status").alias("overdue_count")
    )


def compute_attribute_drift(snapshots: DataFrame, clients: DataFrame) -> DataFrame:
    """Count the clients and mart rows with a stale value, returning one row per snapshot column."""

    def compare_column(name: str) -> Column:
        differs = ~F.col(name).eqNullSafe(F.col(f"current.{name}"))
        return F.struct(F.lit(name).alias("column_name"), differs.alias("stale"))

    current = clients.select(*CLIENT_KEY, F.struct(*FROZEN_COLUMNS).alias("current"))
    comparisons = F.inline(F.array(*map(compare_column, FROZEN_COLUMNS)))
    is_stale = F.col("stale")
    return (
        snapshots.join(current, CLIENT_KEY)
        .select(*CLIENT_KEY, "payment_count", "overdue_count", comparisons)
        .groupBy("column_name")
        .agg(
            F.count_distinct(F.when(is_stale, F.col("client_id"))).alias(
                "changed_clients"
            ),
            total("payment_count").alias("mart_rows"),
            total("payment_count", where=is_stale).alias("stale_rows"),
            total("overdue_count", where=is_stale).alias("stale_overdue_rows"),
        )
        .withColumn("pct_stale", percent("stale_rows", "mart_rows"))
    )


def mart_attribute_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the book's mart rows made stale by later deliveries, per client column."""
    book = read_dataset(spark, data_dir)
    clients = current_clients(book.clients, read_feed(spark, data_dir, CLIENTS))
    return compute_attribute_drift(client_totals(book), clients)
