"""Load valid rows into the warehouse and quarantine invalid ones."""

from __future__ import annotations

import logging
from contextlib import closing
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duebook.functions.measures import total
from duebook.functions.validity import describe_validation_errors
from duebook.model import (
    ARRIVAL_COLUMNS,
    CLIENT_KEY,
    CLIENTS,
    LOANS,
    PAYMENTS,
    Book,
    Entity,
)
from duebook.operators.merge import last_per_key, union_all
from duebook.operators.portfolio import repartition_payments
from duebook.operators.skew import split_by_parent
from duebook.plans.warehouse.layers import (
    CORE,
    MART,
    STAGING,
    Warehouse,
    to_quarantine_rows,
)
from duebook.sources.deliveries import Deliveries, delivered_file_name
from duebook.sources.folders import new_scratch_path
from duebook.sources.store import SEED_LOAD_NUMBER, Table
from duebook.sources.tables import list_batch_numbers, read_dataset

log = logging.getLogger(__name__)

_CONTROL_AMOUNTS = {
    CLIENTS: "income",
    LOANS: "loan_amount",
    PAYMENTS: "paid_fact_amount",
}


def split_invalid(df: DataFrame, entity: Entity) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into valid rows (null ``fault``) and quarantine rows."""
    is_invalid = F.isnotnull("fault")
    quarantined = to_quarantine_rows(df.where(is_invalid), entity, F.col("fault"))
    return df.where(~is_invalid).drop("fault"), quarantined


def split_orphans(
    df: DataFrame, entity: Entity, parents: DataFrame, parent: Entity
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with a match in ``parents`` and quarantine rows for the orphans."""
    matched, orphans = split_by_parent(
        df, parents, parent.key, spread_by=["row_id", *entity.key]
    )
    return matched, to_quarantine_rows(
        orphans, entity, f"no parent among the {parent.name}"
    )


def _remove_orphans(warehouse: Warehouse, batch: Book) -> tuple[Book, list[DataFrame]]:
    """Split off loans and payments whose parent is in neither ``batch`` nor the core layer."""
    client_keys = warehouse.read_keys(CORE[CLIENTS]).union(
        batch.clients.select(*CLIENT_KEY).distinct()
    )
    loans, orphan_loans = split_orphans(batch.loans, LOANS, client_keys, CLIENTS)
    core_loan_keys = warehouse.read(CORE[LOANS]).select(*LOANS.key)
    loan_keys = core_loan_keys.union(loans.select(*LOANS.key).distinct())
    payments, orphan_payments = split_orphans(
        batch.payments, PAYMENTS, loan_keys, LOANS
    )
    return Book(batch.clients, loans, payments), [orphan_loans, orphan_payments]


def _load_valid_rows(
    warehouse: Warehouse, batch_no: int, batch: Book, load_ts: datetime | None
) -> None:
    """Load valid rows and quarantine invalid or orphaned ones. Clients are keyed by ID only."""
    valid, invalid = zip(*(split_invalid(df, entity) for entity, df in batch.items()))
    accepted, orphans = _remove_orphans(warehouse, Book(*valid))
    incoming = replace(accepted, clients=last_per_key(accepted.clients, CLIENT_KEY))
    warehouse.merge(
        batch_no, incoming, CLIENT_KEY, union_all([*invalid, *orphans]), load_ts
    )


def load_pending_with_quarantine(
    warehouse: Warehouse, deliveries: Deliveries, load_ts: datetime | None = None
) -> list[int]:
    """Load the valid rows of pending deliveries, and return the loaded batch numbers.

    Loading stops before the first delivery that is still in progress, leaving it for a later run.
    A delivery may omit an entity, and batch numbers may have gaps. A late delivery numbered below
    one that is already loaded raises an error.
    """
    pending = sorted(set(deliveries.numbers()) - set(warehouse.loads()))
    ready = list(
        takewhile(lambda batch_no: not deliveries.is_arriving(batch_no), pending)
    )
    with closing(deliveries.landed_in_turn(ready)) as batches:
        for batch_no, batch in zip(ready, batches):
            _load_valid_rows(warehouse, batch_no, batch, load_ts)
    if ready != pending:
        log.warning(
            "stopped at delivery %d, which has not fully arrived", pending[len(ready)]
        )
    if not ready:
        warehouse.refresh_views()
    return ready


def load_feeds(
    warehouse: Warehouse, feeds: Book, load_ts: datetime | None = None
) -> list[int]:
    """Load pending batches from typed feed tables, like :func:`load_pending_with_quarantine`."""
    batch_numbers = list_batch_numbers(
        union_all(feed.select("batch_no") for feed in feeds.frames())
    )
    pending = sorted(set(batch_numbers) - set(warehouse.loads()))

    def prepare_batch(batch_no: int, entity: Entity) -> DataFrame:
        audit_columns = {
            "fault": describe_validation_errors(entity),
            "file_name": delivered_file_name(entity),
        }
        return (
            feeds[entity]
            .where(F.col("batch_no") == batch_no)
            .withColumns(audit_columns)
        )

    for batch_no in pending:
        _load_valid_rows(
            warehouse, batch_no, Book.build(partial(prepare_batch, batch_no)), load_ts
        )
    return pending


def load_export(
    warehouse: Warehouse, book: Book, load_ts: datetime | None = None
) -> None:
    """Seed an empty warehouse from an exported book as load 0, so that delivery 1 can follow.

    The book's keys must be unique. Orphaned loans and payments are quarantined.
    """
    if SEED_LOAD_NUMBER in warehouse.loads():
        return
    null_arrival_columns = {
        name: F.lit(None).cast(dtype) for name, dtype in ARRIVAL_COLUMNS.items()
    }

    def add_delivery_metadata(entity: Entity) -> DataFrame:
        return book[entity].withColumns(
            null_arrival_columns | {"file_name": F.lit(f"{entity.name}.json")}
        )

    accepted, orphans = _remove_orphans(warehouse, Book.build(add_delivery_metadata))
    incoming = repartition_payments(accepted)
    quarantined = union_all(orphans)
    warehouse.merge(
        SEED_LOAD_NUMBER, incoming, CLIENT_KEY, quarantined, load_ts, unique=True
    )


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, amount total and overdue count. Layers must reconcile."""

    def summarize_table(table: Table, amount_column: str) -> DataFrame:
        layer, name = table.name.split("/")
        overdue_count = (
            F.count_if("status")
            if "status" in table.columns
            else F.lit(None).cast("bigint")
        )
        return warehouse.read(table).agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            total(amount_column).alias("amount_total"),
            overdue_count.alias("overdue_rows"),
        )

    table_specs = [
        (layer[entity], amount_column)
        for layer in (STAGING, CORE)
        for entity, amount_column in _CONTROL_AMOUNTS.items()
    ]
    return union_all(
        summarize_table(*spec)
        for spec in [*table_specs, (MART, _CONTROL_AMOUNTS[PAYMENTS])]
    )


def warehouse_first_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Set up the warehouse, seed it from the exported book, and return its control totals."""
    warehouse = Warehouse(spark, output or new_scratch_path(spark, "warehouse"))
    warehouse.set_up()
    load_export(warehouse, read_dataset(spark, data_dir))
    return control_totals(warehouse)
