"""Per-load row counts, computed from the stored warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duebook.functions.measures import totals
from duebook.model import CLIENTS, LOANS
from duebook.operators.merge import union_all
from duebook.plans.warehouse.layers import CORE, MART, Warehouse
from duebook.plans.warehouse.strict_load import load_delivery
from duebook.sources.deliveries import Deliveries
from duebook.sources.literals import literal_frame


def summarize_load_history(warehouse: Warehouse) -> DataFrame:
    """Count the new clients, loans, payments and overdue payments in each load."""
    one = F.lit(1)
    loads = [(load_no,) for load_no in warehouse.loads()]
    versions_by_client = warehouse.read_loads(CORE[CLIENTS]).groupBy(*CLIENTS.key)
    count_dfs = [
        literal_frame(warehouse.spark, loads, {"load_no": "int"}),
        versions_by_client.agg(
            F.min("load_no").alias("load_no"), one.alias("new_clients")
        ),
        warehouse.read_loads(CORE[LOANS]).select("load_no", one.alias("new_loans")),
        warehouse.read_loads(MART).select(
            "load_no",
            one.alias("new_payments"),
            F.col("status").cast("int").alias("new_overdue"),
        ),
    ]
    by_load = union_all(count_dfs).groupBy(F.col("load_no").alias("batch_no"))
    return by_load.agg(
        *totals("new_clients", "new_loans", "new_payments", "new_overdue")
    )


def count_rows_after_loads(warehouse: Warehouse) -> DataFrame:
    """Return the row counts of core clients, core loans and the mart after each load.

    Rows are never deleted, so the counts are running totals of the inserts.
    """
    cumulative_window = Window.orderBy("batch_no")
    return summarize_load_history(warehouse).select(
        "batch_no",
        F.sum("new_clients").over(cumulative_window).alias("core_clients"),
        F.sum("new_loans").over(cumulative_window).alias("core_loans"),
        F.sum("new_payments").over(cumulative_window).alias("mart_rows"),
    )


def load_deliveries_sequentially(
    warehouse: Warehouse, deliveries: Deliveries, batch_numbers: Sequence[int]
) -> DataFrame:
    """Attempt to load each delivery in order, returning its outcome and the resulting row counts."""
    requests = []
    for request_no, batch_no in enumerate(batch_numbers, start=1):
        outcome = load_delivery(warehouse, deliveries, batch_no).outcome
        requests.append((request_no, batch_no, outcome.value, warehouse.last_load()))
    schema = {
        "request_no": "int",
        "batch_no": "int",
        "outcome": "string",
        "last_batch": "int",
    }
    row_counts = count_rows_after_loads(warehouse).withColumnRenamed(
        "batch_no", "last_batch"
    )
    return (
        literal_frame(warehouse.spark, requests, schema)
        .join(row_counts, "last_batch", "left")
        .fillna(0)
        .select(*schema, "core_clients", "core_loans", "mart_rows")
    )
